"""Session helpers: a configured SparkSession and the shared folder for job outputs."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "certreg",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session set up for the register jobs: UTC clock, AQE, no UI, case-sensitive XML tags."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.caseSensitive": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    ckpt = spark.conf.get(CHECKPOINT_CONF, None)
    if ckpt:
        spark.sparkContext.setCheckpointDir(ckpt)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs, staging tables and stream checkpoints go below it, so they survive the
    loss of any executor.  The setting is read from the session, never invented here.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder."""
    return f"{work_root(spark)}/certreg-runs/{job}-{uuid.uuid4().hex[:12]}"


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def materialize(df, job: str = "stage"):
    """Write ``df`` once below the shared work folder and return it read back.

    Used where one computed input (typically parsed records) feeds several branches of a
    plan: each branch then reads the written table instead of recomputing the parse, and
    the lineage is cut, so a lost executor recomputes only from the table.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
