"""Keyed merges: each operator is a pure function of DataFrames returning the next table.

Parquet tables have no MERGE or DELETE, so a merge is expressed as joins and the
result is written as a new snapshot.  Keys that may be null are compared null-safely
(``<=>``), which Spark still plans as an equi-join (sort-merge or broadcast hash), never
as a nested loop.  Sources are reduced to one row per key with ``max_by`` before the
join, so a join never multiplies rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certreg.operators.records import running_offsets


def _null_safe_on(left: str, right: str, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def latest_per_key(rows: DataFrame, keys: list[str], order: str | list[str], values: list[str]) -> DataFrame:
    """One row per key (null a key value of its own) holding ``values`` of the last row by ``order``."""
    order_col = F.struct(*order) if isinstance(order, list) else F.col(order)
    pick = F.max_by(F.struct(*values), order_col).alias("_v")
    return rows.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Insert new keys and overwrite every source column of existing keys, nulls included.

    ``source`` holds one row per key.  Keys only in the target keep their row; nothing
    is deleted.  Output columns: the target's, in order, then source-only columns.
    """
    src_cols = [c for c in source.columns if c != key]
    tgt_cols = [c for c in target.columns if c != key]
    s = source.withColumn("_in_source", F.lit(True))
    j = target.alias("t").join(s.alias("s"), on=key, how="full_outer")
    hit = F.col("s._in_source").isNotNull()

    def pick(c: str) -> Column:
        if c in src_cols and c in tgt_cols:
            return F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
        if c in src_cols:
            return F.col(f"s.{c}").alias(c)
        return F.col(f"t.{c}").alias(c)

    order = tgt_cols + [c for c in src_cols if c not in tgt_cols]
    return j.select(F.col(key), *[pick(c) for c in order])


def coalesce_merge(rows: DataFrame, keys: list[str], order: list[str],
                   first_cols: list[str], last_known_cols: list[str]) -> DataFrame:
    """Merge rows sharing a key: ``first_cols`` from the first row in ``order`` (even null),
    ``last_known_cols`` from the last row where that column is not null."""
    o = F.struct(*order)
    aggs = [F.min_by(c, o).alias(c) for c in first_cols]
    aggs += [F.max_by(c, F.when(F.col(c).isNotNull(), o)).alias(c) for c in last_known_cols]
    return rows.groupBy(*keys).agg(*aggs)


def mirror(target: DataFrame, source: DataFrame, keys: list[str], update_cols: list[str],
           change: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Make ``target`` follow ``source`` (one row per key): delete missing keys, update
    ``update_cols`` of matched rows (nulls too), insert new keys with other columns null.

    Matched rows come from an inner join, which AQE can split on either side when one
    key is hot; new and deleted keys come from anti joins against distinct keys, which
    combine map-side.  Returns (result, deleted target rows).  A column named ``change``,
    if asked for, says of each row whether it was updated or inserted.
    """
    cond = _null_safe_on("s", "t", keys)
    matched = source.alias("s").join(target.alias("t"), cond, "inner").select(*[
        (F.col(f"s.{c}") if c in keys or c in update_cols else F.col(f"t.{c}")).alias(c) for c in target.columns])
    target_keys = target.select(*keys).distinct()
    new = source.alias("s").join(target_keys.alias("t"), cond, "left_anti").select(*[
        (F.col(c) if c in keys or c in update_cols else F.lit(None).cast(f.dataType)).alias(c)
        for c, f in zip(target.columns, target.schema)])
    deleted = target.alias("t").join(source.select(*keys).alias("s"), _null_safe_on("t", "s", keys), "left_anti")
    if change:
        matched, new = matched.withColumn(change, F.lit("updated")), new.withColumn(change, F.lit("inserted"))
    return matched.unionByName(new), deleted


def cascade_delete(children: DataFrame, deleted_parents: DataFrame, key: str = "numero_fiche") -> DataFrame:
    """Children whose parent key was not deleted."""
    gone = deleted_parents.select(key).where(F.col(key).isNotNull()).distinct()
    return children.join(gone, key, "left_anti")


def merge_children(target: DataFrame, source: DataFrame, keys: list[str], update_col: str,
                   order: str = "row_id", delete_missing: bool = False, id_col: str = "id",
                   last_id: int | None = None, change: str | None = None) -> DataFrame:
    """Merge source rows into a child table with serial ids.

    Matched target rows take ``update_col`` from the last source row of their key.
    Source rows with an unknown key are all inserted (duplicates too), with ids
    continuing after the largest target id (or ``last_id``, the last id ever given, when
    rows were removed before) in ``order``.  Stale target rows stay unless ``delete_missing``.
    A column named ``change``, if asked for, says whether a row was kept, updated or inserted.
    """
    latest = latest_per_key(source, keys, order, [update_col]).withColumn("_hit", F.lit(True))
    j = target.alias("t").join(latest.alias("s"), _null_safe_on("t", "s", keys),
                               "inner" if delete_missing else "left")
    hit = F.col("s._hit").isNotNull()
    updated = j.select(*[
        (F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")) if c == update_col else F.col(f"t.{c}")).alias(c)
        for c in target.columns], *([F.when(hit, "updated").otherwise("kept").alias(change)] if change else []))
    new_rows = source.alias("s").join(target.select(*keys).distinct().alias("t"), _null_safe_on("s", "t", keys),
                                      "left_anti")
    # The largest existing id is a single value, read once on the driver.
    max_id = last_id if last_id is not None else (target.agg(F.max(id_col)).first()[0] or 0)
    numbered = running_offsets(new_rows.withColumn("_one", F.lit(1)).withColumn("_rank", F.lit(0)),
                               "_one", rank="_rank", order=order)
    inserted = numbered.select(*[
        ((F.col("offset") + F.lit(max_id + 1)).cast("long") if f.name == id_col
         else F.col(f.name) if f.name in new_rows.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.schema], *([F.lit("inserted").alias(change)] if change else []))
    return updated.unionByName(inserted)


def update_matched(target: DataFrame, source: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of target rows whose key is in ``source`` (one row per key), nulls too.
    No row is added or removed."""
    s = source.select(key, *columns).withColumn("_hit", F.lit(True))
    j = target.alias("t").join(s.alias("s"), on=key, how="left")
    hit = F.col("_hit").isNotNull()
    return j.select(*[F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) if c in columns
                      else F.col(c) if c == key else F.col(f"t.{c}") for c in target.columns])


def add_missing_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add absent ``columns`` as null strings, keep present ones, order as ``columns`` then extras."""
    present = set(df.columns)
    ordered = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    extras = [F.col(c) for c in df.columns if c not in columns]
    return df.select(*ordered, *extras)


def conform_columns(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Exactly ``columns`` by case-sensitive name (absent ones null), after ``keep`` columns."""
    present = set(df.columns)
    return df.select(*(keep or []), *[F.col(c) if c in present else F.lit(None).cast("string").alias(c)
                                      for c in columns])
