"""Inputs of one run over a folder of tables: catalog, chosen exports, run and current records."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from certreg.operators import catalog as cat
from certreg.operators import records as rec


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<tables_dir>/<name>.parquet`` (a file or a folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def listed(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the files and folders that lie directly in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(f.getPath().toString() for f in files)


def stored_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """Names of the tables that the folder holds now."""
    return [p.rsplit("/", 1)[-1].removesuffix(".parquet") for p in listed(spark, tables_dir) if p.endswith(".parquet")]


class RunInputs:
    """The records one sync run reads: latest export per register, in load order."""

    def __init__(self, spark: SparkSession, tables_dir: str | None,
                 registers: list[tuple[str, str]] | None = None,
                 records: DataFrame | None = None, exports: list[Row] | None = None):
        """``records`` and ``exports`` replace the folder's record table and export choice,
        for runs that read export files instead of the record table."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.registers = registers or cat.REGISTERS
        self._records = records
        self._exports = exports

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def table_path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("export_catalog")

    @cached_property
    def fiche_xml(self) -> DataFrame:
        return self._records if self._records is not None else self.table("fiche_xml")

    @cached_property
    def exports(self) -> list[Row]:
        if self._exports is not None:
            return self._exports
        return cat.resolve_exports(self.catalog, self.registers)

    def export_id(self, register: str = "RNCP") -> int:
        return next(e.resource_pos for e in self.exports if e.register == register)

    def run_records(self) -> DataFrame:
        """Raw record rows of the latest exports, with ``reg_rank`` and ``register``."""
        return rec.run_records(self.fiche_xml, self.exports)

    def keyed(self, paths: list[str]) -> DataFrame:
        """Run records with a usable key, every occurrence, parsed on ``paths``."""
        return rec.keyed_records(self.run_records(), paths)

    def current(self, paths: list[str]) -> DataFrame:
        """The current copy (largest record_id) of each key of the run."""
        return rec.current_records(self.keyed(paths))

    def current_values(self, columns: list[str], paths: list[str] | None = None, **values: Column) -> DataFrame:
        """Current records: the given published columns, and ``values`` read from ``paths`` of each record.

        Both are computed before the latest copy is chosen, so whole records are not shuffled.
        """
        keyed = self.keyed(rec.paths_for(columns) + list(paths or []))
        return rec.current_records(keyed.select("numero_fiche", "record_id", "register", *rec.fiche_columns(F.col("fiche"), columns),
                                                *(v.alias(name) for name, v in values.items())))
