"""Table maintenance and audits over published tables: counts, status, integrity, run log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certreg.functions.text import row_bytes as row_bytes_expr
from certreg.functions.text import siret_digits
from certreg.operators import merge
from certreg.operators.skew import per_key
from certreg.plans.run import read_table, stored_tables, table_path
from certreg.schemas import EVOLVED_COLUMNS, FICHES_COLUMNS, TABLE_SCHEMAS
from certreg.sinks.snapshot import SnapshotStore

PUBLISHED = ["stored_fiches", "stored_certificateurs", "stored_partenaires", "stored_blocs", "sync_status"]
CHILD_TABLES = ["stored_certificateurs", "stored_partenaires", "stored_blocs"]
# Tables emptied by the truncation job; the block table is not on the list.
TRUNCATED = ["stored_fiches", "stored_certificateurs", "stored_partenaires"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table; an empty table reports 0."""
    return _union([df.select(F.lit(n).alias("table_name"), F.count("*").alias("row_count"))
                   for n, df in tables.items()])


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each published table."""
    return count_rows({n: read_table(spark, tables_dir, n) for n in PUBLISHED})


def table_status(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """For each name: whether a table matches it (ignoring case), its rows, whether it has data."""
    names = names or ["stored_fiches", "STORED_FICHES", "stored_certificateurs", "stored_partenaires",
                      "stored_blocs", "sync_status", "fiches_archive"]
    existing = {n.lower(): n for n in stored_tables(spark, tables_dir)}
    counts = {}
    for n in names:
        real = existing.get(n.lower())
        counts[n] = read_table(spark, tables_dir, real) if real else None
    frames = []
    for n, df in counts.items():
        if df is None:
            frames.append(spark.range(1).select(F.lit(n).alias("table_name"), F.lit(False).alias("exists"),
                                                F.lit(None).cast("long").alias("row_count")))
        else:
            frames.append(df.select(F.lit(n).alias("table_name"), F.lit(True).alias("exists"),
                                    F.count("*").alias("row_count")))
    out = _union(frames)
    return out.withColumn("has_data", F.coalesce(F.col("row_count") > 0, F.lit(False)))


def orphan_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose record number has no row in the fiches table."""
    parents = per_key(read_table(spark, tables_dir, "stored_fiches"), "numero_fiche")
    frames = [read_table(spark, tables_dir, t).join(parents, "numero_fiche", "left_anti")
              .groupBy("numero_fiche").agg(F.count("*").alias("child_rows"))
              .select(F.lit(t).alias("table_name"), "numero_fiche", "child_rows") for t in CHILD_TABLES]
    return _union(frames)


def row_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTF-8 size of each fiches row written as text (null counted as 'None')."""
    df = read_table(spark, tables_dir, "stored_fiches")
    return df.select("numero_fiche", row_bytes_expr([F.col(c) for c in FICHES_COLUMNS]).alias("row_bytes"))


def siret_prefix_search(spark: SparkSession, tables_dir: str, prefix: str = "90000000") -> DataFrame:
    """Partner rows whose digits-only SIRET starts with ``prefix``."""
    df = read_table(spark, tables_dir, "stored_partenaires")
    return (df.where(F.col("siret_partenaire").isNotNull())
            .withColumn("siret_digits", siret_digits(F.col("siret_partenaire")))
            .where(F.col("siret_digits").startswith(prefix))
            .select("id", "numero_fiche", "nom_partenaire", "siret_partenaire", "siret_digits"))


def utc_wall_clock(ts: str) -> Column:
    """The timestamp shifted so that formatting it in the session time zone shows UTC."""
    return F.to_utc_timestamp(F.col(ts), F.current_timezone())


def sync_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly summary of the run log (months in UTC)."""
    log = read_table(spark, tables_dir, "sync_status")
    return (log.groupBy(F.date_format(utc_wall_clock("synced_at"), "yyyy-MM").alias("month"))
            .agg(F.count("*").alias("runs"), F.avg("duration_seconds").cast("double").alias("avg_duration_seconds"),
                 F.max("fiches").alias("max_fiches"), F.max("synced_at").alias("last_synced_at")))


def missed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Morning and evening sync slots without any run-log row, between the first and last run."""
    log = read_table(spark, tables_dir, "sync_status").select(utc_wall_clock("synced_at").alias("t"))
    slot = F.when(F.hour("t") < 12, "morning").otherwise("evening")
    filled = log.select(F.to_date("t").alias("day"), slot.alias("slot")).distinct()
    bounds = log.agg(F.min(F.to_date("t")).alias("lo"), F.max(F.to_date("t")).alias("hi"))
    # One row per calendar day of the log's span, generated from its two bounds.
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    slots = days.select("day", F.explode(F.array(F.lit("morning"), F.lit("evening"))).alias("slot"))
    return slots.join(filled, ["day", "slot"], "left_anti")


def schema_evolve(df: DataFrame) -> DataFrame:
    """Add absent evolved fiches columns as nulls; present columns are never overwritten."""
    missing_ok = [c for c in FICHES_COLUMNS if c in df.columns or c in EVOLVED_COLUMNS]
    return merge.add_missing_columns(df, missing_ok)


def schema_evolve_job(spark: SparkSession, tables_dir: str, store: SnapshotStore) -> DataFrame:
    """Declare the widened fiches schema for the files as they are, and return the table."""
    current = read_table(spark, tables_dir, "stored_fiches")
    store.register({"stored_fiches": table_path(tables_dir, "stored_fiches")}, {"stored_fiches": schema_evolve(current).schema})
    return store.read("stored_fiches")


def bootstrap_tables(spark: SparkSession, tables_dir: str, store: SnapshotStore,
                     existing: list[str] | None = None) -> DataFrame:
    """Create each missing published table with its declared schema; keep existing ones.

    ``existing`` names tables of ``tables_dir`` already published (by default those it holds); they
    are registered in the store unchanged, so their rows are kept.
    """
    existing = [n for n in stored_tables(spark, tables_dir) if n in PUBLISHED] if existing is None else existing
    known = [n for n in existing if not store.exists(n)]
    if known:
        store.register({n: table_path(tables_dir, n) for n in known})
    created = []
    missing = {}
    for name, schema in TABLE_SCHEMAS.items():
        if store.exists(name):
            created.append((name, False))
        else:
            missing[name] = spark.createDataFrame([], schema)
            created.append((name, True))
    if missing:
        store.publish(missing)
    frames = [store.read(n).select(
        F.lit(n).alias("table_name"), F.lit(c).alias("created"), F.count("*").alias("row_count"))
        for n, c in created]
    return _union(frames)


def truncate_tables(spark: SparkSession, tables_dir: str, store: SnapshotStore,
                    names: list[str] | None = None) -> DataFrame:
    """Empty the listed tables keeping their schemas; other tables keep their rows."""
    names = TRUNCATED if names is None else names
    inputs = {n: read_table(spark, tables_dir, n)
              for n in ["stored_fiches", "stored_certificateurs", "stored_partenaires", "stored_blocs"]}
    store.publish({n: df.limit(0) for n, df in inputs.items() if n in names},
                  beside={n: table_path(tables_dir, n) for n in inputs if n not in names})
    return _union([store.read(n).select(
        F.lit(n).alias("table_name"), F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count")) for n, df in inputs.items()])


# DuckDB SQL stating what the table audits return, for tests.
TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in PUBLISHED)

TABLE_STATUS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS table_name, true AS exists, count(*) AS row_count, count(*) > 0 AS has_data "
     f"FROM {n.lower()}" for n in ["stored_fiches", "STORED_FICHES", "stored_certificateurs",
                                    "stored_partenaires", "stored_blocs", "sync_status"]]
    + ["SELECT 'fiches_archive', false, CAST(NULL AS BIGINT), false"])

ORPHAN_CHILDREN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, c.numero_fiche, count(*) AS child_rows FROM {t} c "
    f"WHERE NOT EXISTS (SELECT 1 FROM stored_fiches f WHERE f.numero_fiche = c.numero_fiche) "
    f"GROUP BY c.numero_fiche" for t in CHILD_TABLES)

ROW_BYTES_SQL = ("SELECT numero_fiche, CAST("
                 + " + ".join(f"strlen(coalesce({c}, 'None'))" for c in FICHES_COLUMNS)
                 + " AS BIGINT) AS row_bytes FROM stored_fiches")

SIRET_PREFIX_SEARCH_SQL = """
SELECT id, numero_fiche, nom_partenaire, siret_partenaire,
       regexp_replace(siret_partenaire, '[^0-9]', '', 'g') AS siret_digits
FROM stored_partenaires
WHERE siret_partenaire IS NOT NULL
  AND starts_with(regexp_replace(siret_partenaire, '[^0-9]', '', 'g'), '90000000')
"""

SYNC_HISTORY_SQL = """
SELECT strftime(timezone('UTC', synced_at), '%Y-%m') AS month, count(*) AS runs,
       CAST(avg(duration_seconds) AS DOUBLE) AS avg_duration_seconds, max(fiches) AS max_fiches,
       max(synced_at) AS last_synced_at
FROM sync_status GROUP BY 1
"""

MISSED_RUNS_SQL = """
WITH logged AS (SELECT timezone('UTC', synced_at) AS t FROM sync_status),
filled AS (SELECT DISTINCT CAST(t AS DATE) AS day,
                  CASE WHEN hour(t) < 12 THEN 'morning' ELSE 'evening' END AS slot FROM logged),
span AS (SELECT min(CAST(t AS DATE)) AS lo, max(CAST(t AS DATE)) AS hi FROM logged),
days AS (SELECT CAST(d AS DATE) AS day FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(d)),
slots AS (SELECT day, slot FROM days, (VALUES ('morning'), ('evening')) AS s(slot))
SELECT day, slot FROM slots EXCEPT SELECT day, slot FROM filled
"""

SCHEMA_EVOLVE_SQL = "SELECT " + ", ".join(FICHES_COLUMNS) + " FROM stored_fiches"

TRUNCATE_TABLES_SQL = """
SELECT 'stored_fiches' AS table_name, CAST(0 AS BIGINT) AS row_count, 32 AS column_count
UNION ALL SELECT 'stored_certificateurs', 0, 4
UNION ALL SELECT 'stored_partenaires', 0, 5
UNION ALL SELECT 'stored_blocs', count(*), 6 FROM stored_blocs
"""

BOOTSTRAP_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, false AS created, count(*) AS row_count FROM {n}" for n in PUBLISHED)
