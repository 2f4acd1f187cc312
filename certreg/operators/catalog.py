"""Catalog operators: resource rows and the choice of which export to read.

The publisher's catalog lists every file it has published, with late republications
further down.  These operators pick exports by title, creation time or date.  Each is
a single scan with a partial aggregation, whatever the catalog size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Title markers of the two XML registers, with their short names.
RNCP_PREFIX = "export-fiches-rncp-v4-1"
RS_PREFIX = "export-fiches-rs-v4-1"
REGISTERS = [("RNCP", RNCP_PREFIX), ("RS", RS_PREFIX)]


class MissingExportError(ValueError):
    """No catalog entry matches a required export prefix."""


def catalog_scan(catalog: DataFrame) -> DataFrame:
    """Resource rows with missing title, url or created_at as ''."""
    return catalog.select(
        "resource_pos",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("title", "url", "created_at")])


def _prefix_matches(catalog: DataFrame, prefixes: list[str]) -> DataFrame:
    """One row per (catalog row, prefix its title contains), without a join."""
    arr = F.array(*[F.lit(p) for p in prefixes])
    matched = F.filter(arr, lambda p: F.col("title").contains(p))
    return (catalog.where(F.col("title").isNotNull())
            .withColumn("prefix", F.explode(matched)))


def latest_by_title(catalog: DataFrame, prefixes: list[str] | None = None) -> DataFrame:
    """Per prefix, the row with the greatest title; equal titles go to the last listed."""
    prefixes = prefixes or [p for _, p in REGISTERS]
    m = _prefix_matches(catalog, prefixes)
    best = F.max_by(F.struct("resource_pos", "title", "url"), F.struct("title", "resource_pos"))
    return (m.groupBy("prefix").agg(best.alias("b"))
            .select("prefix", "b.resource_pos", "b.title", "b.url"))


def previous_by_title(catalog: DataFrame, prefixes: list[str] | None = None) -> DataFrame:
    """Per prefix, the latest export among titles strictly smaller than the latest title."""
    prefixes = prefixes or [p for _, p in REGISTERS]
    m = _prefix_matches(catalog, prefixes)
    latest = m.groupBy("prefix").agg(F.max("title").alias("latest_title"))
    best = F.max_by(F.struct("resource_pos", "title", "url"), F.struct("title", "resource_pos"))
    # One row per prefix on the right side: a broadcast of bounded size.
    return (m.join(F.broadcast(latest), "prefix")
            .where(F.col("title") < F.col("latest_title"))
            .groupBy("prefix").agg(best.alias("b"))
            .select("prefix", "b.resource_pos", "b.title", "b.url"))


def resolve_exports(catalog: DataFrame, registers: list[tuple[str, str]] | None = None,
                    previous: bool = False) -> list[Row]:
    """Chosen export per register as rows (register, rank, prefix, resource_pos, title).

    Collects at most one row per register.  A register without any export is an error.
    """
    registers = registers or REGISTERS
    prefixes = [p for _, p in registers]
    pick = previous_by_title if previous else latest_by_title
    found = {r.prefix: r for r in pick(catalog, prefixes).collect()}
    out = []
    for rank, (name, prefix) in enumerate(registers):
        if prefix not in found:
            if previous:
                continue
            raise MissingExportError(f"no export in the catalog matches {prefix!r}")
        r = found[prefix]
        out.append(Row(register=name, rank=rank, prefix=prefix,
                       resource_pos=r.resource_pos, title=r.title, url=r.url))
    return out


def latest_by_created(catalog: DataFrame, prefix: str = RNCP_PREFIX) -> DataFrame:
    """The row with the greatest created_at text (null as ''); ties go to the first listed."""
    created = F.coalesce(F.col("created_at"), F.lit(""))
    best = F.max_by(F.struct("resource_pos", "title", "url", "created_at"),
                    F.struct(created, -F.col("resource_pos")))
    return (catalog.where(F.col("title").contains(prefix))
            .groupBy().agg(best.alias("b"), F.count("*").alias("n"))
            .where(F.col("n") > 0)
            .select(F.lit(prefix).alias("prefix"), "b.resource_pos", "b.title", "b.url",
                    "b.created_at"))


def export_for_date(catalog: DataFrame, prefix: str = RNCP_PREFIX,
                    start: str = "2025-01-01", end: str = "2026-12-31") -> DataFrame:
    """Per date in [start, end], the first listed export whose title has the prefix and date.

    The dates a title carries are read from the title itself (every YYYY-MM-DD substring
    that is a real calendar day), so no table of dates is joined to the catalog.
    """
    found = F.regexp_extract_all(F.col("title"), F.lit(r"(?=([0-9]{4}-[0-9]{2}-[0-9]{2}))"), 1)
    dated = (catalog.where(F.col("title").contains(prefix))
             .select("resource_pos", "title", "url", F.explode(F.array_distinct(found)).alias("d")))
    day = F.try_to_date(F.col("d"), "yyyy-MM-dd")
    valid = (F.date_format(day, "yyyy-MM-dd") == F.col("d")) & day.between(F.lit(start).cast("date"),
                                                                          F.lit(end).cast("date"))
    first = F.min_by(F.struct("resource_pos", "title", "url"), F.col("resource_pos"))
    return (dated.where(valid).groupBy(F.col("d").alias("run_date")).agg(first.alias("b"))
            .select("run_date", "b.resource_pos", "b.title", "b.url"))
