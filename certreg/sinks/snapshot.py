"""Snapshot publication: several tables written aside, then exposed together.

Each table version is written under ``<root>/<table>/v=<version>``; nothing that a
reader may be using is ever overwritten.  Once every table of a run is written, one
commit row naming the version, its tables and their locations is appended to
``<root>/_commits``.  A reader takes, for each table, the highest committed version, so
a failed or stopped run leaves the previous snapshot in place.

A commit can also name files that already exist: an unchanged table, the earlier rows of a
log, or a table whose declared columns grew.  Such files are never copied; columns that they
lack are read as nulls.  This assumes one writer per root.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from certreg.session import read_if_present

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType(), False),
    T.StructField("tables", T.ArrayType(T.StringType()), False),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("locations", T.MapType(T.StringType(), T.ArrayType(T.StringType())), False),
    T.StructField("schemas", T.MapType(T.StringType(), T.StringType()), False),
])


def new_version() -> str:
    """Sortable version label: UTC time to the microsecond plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class Published(NamedTuple):
    """The current version of a table: its label, where its files lie, and its declared schema if it has one."""

    version: str
    locations: list[str]
    schema: str | None


class SnapshotStore:
    """Versioned Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, Published] | None = None

    def table_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    def _latest(self) -> dict[str, Published]:
        """The current version of each table (one small row per commit).

        Read once and refreshed by this store's own commits (one writer per root).
        """
        if self._known is None:
            commits = read_if_present(self.spark, f"{self.root}/_commits", COMMIT_SCHEMA)
            rows = [] if commits is None else (
                commits.select("version", "locations", "schemas", F.explode("tables").alias("t"))
                .groupBy("t").agg(F.max_by(F.struct("version", F.col("locations")[F.col("t")].alias("locations"),
                                                    F.col("schemas")[F.col("t")].alias("schema")), "version").alias("c")).collect())
            self._known = {r.t: Published(*r.c) for r in rows}
        return self._known

    def versions(self) -> dict[str, str]:
        """Latest committed version of each table."""
        return {t: p.version for t, p in self._latest().items()}

    def locations(self, name: str) -> list[str]:
        """Where the files of a table's current version lie."""
        if name not in self._latest():
            raise KeyError(f"no published version of {name!r} under {self.root}")
        return self._latest()[name].locations

    def exists(self, name: str) -> bool:
        return name in self._latest()

    def read(self, name: str) -> DataFrame:
        paths, schema = self.locations(name), self._latest()[name].schema
        reader = self.spark.read.schema(T.StructType.fromJson(json.loads(schema))) if schema else self.spark.read
        return reader.parquet(*paths)

    def _commit(self, version: str, locations: dict[str, list[str]], schemas: dict[str, str]) -> None:
        commit = self.spark.createDataFrame(
            [(version, list(locations), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), locations, schemas)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        known = self._latest()
        for name, paths in locations.items():
            known[name] = Published(version, paths, schemas.get(name))

    def publish(self, tables: dict[str, DataFrame], version: str | None = None, beside: dict[str, str] | None = None) -> str:
        """Write every table, then commit them together; returns the version.

        The tables are written as concurrent Spark jobs, so small writes share the
        executors; the commit follows only when every write has succeeded.  Tables that
        already lie somewhere can join the commit by location (``beside``).
        """
        version = version or new_version()
        paths = {name: self.table_path(name, version) for name in tables}

        def write(name: str) -> None:
            tables[name].write.mode("overwrite").parquet(paths[name])

        with ThreadPoolExecutor(max_workers=max(1, min(4, len(tables)))) as pool:
            for f in [pool.submit(write, n) for n in tables]:
                f.result()
        self._commit(version, {n: [p] for n, p in {**(beside or {}), **paths}.items()}, {})
        return version

    def register(self, locations: dict[str, str], schemas: dict[str, T.StructType] | None = None) -> str:
        """Commit existing Parquet tables by location, without copying them.

        ``schemas`` declares columns that a table's files may lack.
        """
        version = new_version()
        self._commit(version, {n: [p] for n, p in locations.items()}, {n: s.json() for n, s in (schemas or {}).items()})
        return version

    def append(self, name: str, rows: DataFrame) -> str:
        """Add ``rows`` to a table; its earlier files stay as they are."""
        if not self.exists(name):
            return self.publish({name: rows})
        version, current = new_version(), self.read(name).schema
        path = self.table_path(name, version)
        rows.select(*(F.col(f.name).cast(f.dataType) for f in current)).write.parquet(path)
        self._commit(version, {name: [*self.locations(name), path]}, {name: current.json()})
        return version
