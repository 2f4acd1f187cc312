"""Helpers for tables that a job writes for itself and for joins of long texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certreg.session import new_run_dir

#: Bits of a key filter: one megabyte, whatever the number of keys.
FILTER_BITS = 1 << 23


class Scratch:
    """Intermediate tables of one run, in a folder of its own below the shared work folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.made = spark, new_run_dir(spark, job), set()

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and return them read back, so that their lineage ends here."""
        path = f"{self.root}/{name}"
        rows.write.parquet(path)
        self.made.add(name)
        return self.spark.read.parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote and nothing will read again."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            if name in self.made:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self.made.remove(name)


def key_bits(keys: DataFrame, key: str) -> np.ndarray:
    """A bitmap of fixed size in which the bit of every key (an evenly spread hash) is set; see :func:`has_bit`."""
    place = F.pmod(F.col(key), F.lit(FILTER_BITS))
    held = keys.select(place.alias("bit")).groupBy(F.expr("bit div 64").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[held["at"].to_numpy()] = held["bits"].to_numpy()
    return bits.view(np.uint64)


def has_bit(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned key may be among those of a bitmap; if not, it surely is not."""
    at = keys % np.uint64(FILTER_BITS)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def least_frequent_known(counts: DataFrame, limit: int) -> tuple[int, bool]:
    """The smallest power of two that at most ``limit`` rows reach with their ``n``, and whether rows above 1 stay below it."""
    sizes = counts.where("n > 1").groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, total = 1 << 62, 0
    for size in sizes:
        total += size["count"]
        if total > limit:
            return least, True
        least = 1 << size["power"]
    return least, False


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose key may be among ``keys``, and those whose key surely is not.

    Only the first part needs to be joined, so most long texts need no shuffle.  The
    filter is a bitmap of fixed size, which is why it can be broadcast.  With very many
    keys it lets more rows through, and the join still decides.
    """
    at, word, held = (_unused(name, rows.columns) for name in ("at", "word", "bits"))
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bits = (keys.select(place.alias(at)).groupBy(F.expr(f"{at} div 64").alias(word))
            .agg(F.expr(f"bit_or(shiftleft(1L, cast({at} % 64 as int)))").alias(held)))
    marked = rows.withColumn(at, place).withColumn(word, F.expr(f"{at} div 64")).join(F.broadcast(bits), word, "left")
    known = F.expr(f"(coalesce({held}, 0L) & shiftleft(1L, cast({at} % 64 as int))) <> 0")
    return marked.where(known).select(*map(_quoted, rows.columns)), marked.where(~known).select(*map(_quoted, rows.columns))


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _unused(name: str, columns: list[str]) -> str:
    """A column name like ``name`` that the table does not have, in any case."""
    taken = {c.lower() for c in columns}
    while name in taken:
        name += "_"
    return name
