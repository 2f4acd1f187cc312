"""Lookups and previews over one export, and the catalog views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certreg.functions import nested
from certreg.functions.text import raw_text, text_preview
from certreg.functions.xml import element, elements, first
from certreg.operators import catalog as cat
from certreg.operators import records as rec
from certreg.plans.run import RunInputs, read_table
from certreg.schemas import DETAIL_COLUMNS
from certreg.sources.xml import parse_records

DETAIL_TAGS = [c.upper() for c in DETAIL_COLUMNS]


def record_lookup(spark: SparkSession, tables_dir: str, ids: list[str] | DataFrame | None = None,
                  export_id: int | None = None) -> DataFrame:
    """Look up record numbers in one export: title, details, raw ROME and NSF lists.

    ``ids`` is a list or a one-column DataFrame of record numbers (by default every
    published record number); matching is exact on the raw key, first record wins.
    """
    run = RunInputs(spark, tables_dir)
    export_id = run.export_id("RNCP") if export_id is None else export_id
    if ids is None:
        wanted = run.table("stored_fiches").select("numero_fiche")
    elif isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias("numero_fiche"))
    else:
        wanted = spark.createDataFrame([(i,) for i in ids], "numero_fiche string")
    wanted = wanted.distinct()
    records = run.fiche_xml.where(F.col("export_id") == F.lit(export_id))
    parsed = parse_records(records, ["NUMERO_FICHE", "INTITULE", *DETAIL_TAGS, "CODES_ROME", "CODES_NSF"],
                           where=lambda f: rec.raw_key(f).isNotNull())
    keyed = parsed.withColumn("numero_fiche", rec.raw_key(F.col("fiche")))
    # Only requested keys are kept before the per-key pick, so the shuffle carries matches only.
    hits = keyed.join(wanted, "numero_fiche", "left_semi")
    firsts = (hits.groupBy("numero_fiche")
              .agg(F.min_by(F.struct("record_id", "fiche"), "record_id").alias("m"))
              .select("numero_fiche", "m.record_id", "m.fiche"))
    r = F.col("fiche")
    out = wanted.join(firsts, "numero_fiche", "left")
    return out.select(
        "numero_fiche", F.col("record_id").isNotNull().alias("found"), "record_id",
        raw_text(element(r, "INTITULE")).alias("intitule"),
        *[raw_text(element(r, t)).alias(c) for c, t in zip(DETAIL_COLUMNS, DETAIL_TAGS)],
        nested.raw_rome_codes(r).alias("codes_rome"), nested.nsf_codes(r).alias("codes_nsf"))


def head_sample(spark: SparkSession, tables_dir: str, n: int = 5, export_id: int | None = None) -> DataFrame:
    """Preview of the first ``n`` records of one export (a limit is the feature here)."""
    run = RunInputs(spark, tables_dir)
    export_id = run.export_id("RNCP") if export_id is None else export_id
    head = run.fiche_xml.where(F.col("export_id") == F.lit(export_id)).orderBy("record_id").limit(n)
    parsed = parse_records(head, ["NUMERO_FICHE", "INTITULE", "ACTIVITES_VISEES", "CAPACITES_ATTESTEES",
                                  "SECTEURS_ACTIVITE", "TYPE_EMPLOI_ACCESSIBLES", "CODES_ROME"])
    r = F.col("fiche")

    def raw(tag: str):
        return raw_text(element(r, tag))

    codes = F.transform(elements(r, "CODES_ROME/ROME"), lambda e: raw_text(first(e.getField("CODE"))))
    return parsed.select(
        "record_id", raw("NUMERO_FICHE").alias("numero_fiche"), raw("INTITULE").alias("intitule"),
        text_preview(raw("ACTIVITES_VISEES")).alias("activites_preview"),
        text_preview(raw("CAPACITES_ATTESTEES")).alias("capacites_preview"),
        raw("SECTEURS_ACTIVITE").alias("secteurs_activite"),
        text_preview(raw("TYPE_EMPLOI_ACCESSIBLES")).alias("emplois_preview"),
        nested.non_empty(codes).alias("rome_codes"))


def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog listing as resource rows, missing fields as ''."""
    return cat.catalog_scan(read_table(spark, tables_dir, "export_catalog"))


def latest_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest export of each register prefix by greatest title; a missing register is an error."""
    catalog = read_table(spark, tables_dir, "export_catalog")
    cat.resolve_exports(catalog)
    return cat.latest_by_title(catalog)


def latest_by_created(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recently created RNCP export by its created_at text."""
    return cat.latest_by_created(read_table(spark, tables_dir, "export_catalog"))


def export_for_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each date of the default range, the first listed RNCP export carrying it."""
    return cat.export_for_date(read_table(spark, tables_dir, "export_catalog"))


# DuckDB SQL stating what the catalog views return, for tests.
CATALOG_SCAN_SQL = """
SELECT resource_pos, coalesce(title, '') AS title, coalesce(url, '') AS url,
       coalesce(created_at, '') AS created_at
FROM export_catalog
"""

LATEST_BY_TITLE_SQL = """
SELECT p.prefix, c.resource_pos, c.title, c.url
FROM (VALUES ('export-fiches-rncp-v4-1'), ('export-fiches-rs-v4-1')) AS p(prefix)
JOIN export_catalog c ON c.title IS NOT NULL AND strpos(c.title, p.prefix) > 0
QUALIFY row_number() OVER (PARTITION BY p.prefix ORDER BY c.title DESC, c.resource_pos DESC) = 1
"""

LATEST_BY_CREATED_SQL = """
SELECT 'export-fiches-rncp-v4-1' AS prefix, resource_pos, title, url, created_at
FROM export_catalog
WHERE strpos(title, 'export-fiches-rncp-v4-1') > 0
ORDER BY coalesce(created_at, '') DESC, resource_pos ASC
LIMIT 1
"""

EXPORT_FOR_DATE_SQL = """
WITH days AS (
  SELECT strftime(d, '%Y-%m-%d') AS run_date
  FROM generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT d.run_date, c.resource_pos, c.title, c.url
FROM days d
JOIN export_catalog c
  ON strpos(c.title, 'export-fiches-rncp-v4-1') > 0 AND strpos(c.title, d.run_date) > 0
QUALIFY row_number() OVER (PARTITION BY d.run_date ORDER BY c.resource_pos) = 1
"""
