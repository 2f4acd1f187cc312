"""Aggregates that are joined back to rows in which a few keys may hold most of the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_key(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """``key`` and named ``aggregates`` of ``rows`` per key, ready for a join on ``key``.

    Adaptive execution splits a hot key only where both sides of a join were shuffled for
    it, and a grouping on the join key needs no further shuffle.  The key returned here is
    therefore an aggregate itself: one small row per key is shuffled once more, and the
    many rows of a hot key on the other side can be spread over tasks.
    """
    grouped = rows.groupBy(F.col(key).alias("_group")).agg(F.max(key).alias(key), *aggregates)
    return grouped.drop("_group")
