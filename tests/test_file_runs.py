"""Runs that start from files.  All exports, pages and rows here are made up for the tests."""

import json
import zipfile

import pytest

from certreg.operators.skew import per_key
from pyspark.sql import functions as F


def _archive(path, *keys):
    fiches = "".join(f"<FICHE><NUMERO_FICHE>{k}</NUMERO_FICHE></FICHE>" for k in keys)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("export.xml", f"<FICHES>{fiches}</FICHES>")


def test_a_hot_key_is_split_when_joined_to_its_aggregate(spark):
    conf = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB", "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 200_000, 1, 16).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("key"), F.rand(1).alias("x"))
        joined = rows.join(per_key(rows, "key", F.count("*").alias("n")), "key")
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
