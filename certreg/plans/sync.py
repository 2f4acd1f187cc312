"""Sync plans: the run's records into the four published tables, and reports about a run.

A run reads the latest RNCP and RS exports.  Records keep every occurrence for the
child tables and parse totals; the fiches table keeps the last occurrence of a key in
load order and is upserted into the previous table, never deleting.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from certreg.functions.text import raw_text
from certreg.functions.xml import element
from certreg.operators import catalog as cat
from certreg.operators import merge
from certreg.operators import records as rec
from certreg.plans.run import RunInputs, read_table, stored_tables
from certreg.schemas import DETAIL_COLUMNS, FICHES_COLUMNS, SYNC_STATUS_SCHEMA, TABLE_SCHEMAS
from certreg.session import materialize
from certreg.sinks.snapshot import SnapshotStore, new_version
from certreg.sources.xml import parse_records

# Label written to the run log for syncs from the public register exports.
SYNC_SOURCE = "france-competences-datagouv"

NON_KEY_COLUMNS = [c for c in FICHES_COLUMNS if c != "numero_fiche"]
ALL_RUN_PATHS = (rec.paths_for(FICHES_COLUMNS) + rec.CERTIFIER_PATHS + rec.PARTNER_PATHS
                 + rec.BLOCK_PATHS)


def certifier_rows(keyed: DataFrame) -> DataFrame:
    """Certifier rows of keyed records: one per SIRET within each record."""
    return keyed.select("reg_rank", "record_id", "numero_fiche",
                        F.posexplode(rec.certifier_entries(F.col("fiche"))).alias("pos", "c")
                        ).select("reg_rank", "record_id", "pos", "numero_fiche", "c.*")


def merged_certifiers(certifiers: DataFrame) -> DataFrame:
    """Published certifier table: first name and last known website per (record, SIRET)."""
    return merge.coalesce_merge(certifiers, ["numero_fiche", "siret_certificateur"],
                                ["reg_rank", "record_id", "pos"], ["nom_certificateur"], ["site_internet"])


def partner_table(keyed: DataFrame, write_first: bool = True) -> DataFrame:
    rows = rec.numbered_children(keyed, rec.partner_entries(F.col("fiche")), write_first=write_first)
    return rows.select("id", "numero_fiche", "nom_partenaire", "siret_partenaire", "habilitation_partenaire")


def block_table(keyed: DataFrame, write_first: bool = True) -> DataFrame:
    rows = rec.numbered_children(keyed, rec.block_entries(F.col("fiche")), write_first=write_first)
    return rows.select("id", "numero_fiche", "bloc_competences_code", "bloc_competences_libelle",
                       "liste_competences", "modalites_evaluation")


def total_columns(f: Column) -> list[Column]:
    """Aggregates over parsed records: how many there are, and their child rows."""
    def total(arr: Column) -> Column:
        return F.coalesce(F.sum(F.coalesce(F.size(arr), F.lit(0))), F.lit(0)).cast("long")

    return [F.count(F.lit(1)).alias("fiches"), total(rec.certifier_entries(f)).alias("certificateurs"),
            total(rec.partner_entries(f)).alias("partenaires"), total(rec.block_entries(f)).alias("blocs")]


def parse_totals(keyed: DataFrame) -> DataFrame:
    """Records and child rows parsed by a run (after key filter and SIRET collapse)."""
    return keyed.agg(*total_columns(F.col("fiche")))


def upsert_source(keyed: DataFrame) -> DataFrame:
    """One flattened row per key: the last occurrence in load order."""
    flat = keyed.select("reg_rank", "record_id", *rec.fiche_columns(F.col("fiche")))
    return rec.last_by_load_order(flat).select(*FICHES_COLUMNS)


def upserted_fiches(stored_fiches: DataFrame, keyed: DataFrame) -> DataFrame:
    target = merge.add_missing_columns(stored_fiches, FICHES_COLUMNS)
    return merge.upsert(target, upsert_source(keyed), "numero_fiche")


# Registered views over a folder of tables -------------------------------------------------

def _keyed(spark: SparkSession, tables_dir: str, paths: list[str]) -> DataFrame:
    return RunInputs(spark, tables_dir).keyed(paths)


def explode_certifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One certifier row per distinct SIRET within each keyed record of the run."""
    rows = certifier_rows(_keyed(spark, tables_dir, rec.CERTIFIER_PATHS))
    return rows.select("record_id", "numero_fiche", "siret_certificateur", "nom_certificateur", "site_internet")


def explode_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilt partner table: every PARTENAIRE of the run's keyed records, numbered in load order."""
    return partner_table(_keyed(spark, tables_dir, rec.PARTNER_PATHS))


def explode_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilt skill-block table: every BLOC_COMPETENCES of the run's keyed records, numbered."""
    return block_table(_keyed(spark, tables_dir, rec.BLOCK_PATHS))


def coalesce_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published certifier table of a run."""
    return merged_certifiers(certifier_rows(_keyed(spark, tables_dir, rec.CERTIFIER_PATHS)))


def sync_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse totals of a sync run, as logged."""
    paths = rec.CERTIFIER_PATHS + rec.PARTNER_PATHS + rec.BLOCK_PATHS
    return parse_totals(_keyed(spark, tables_dir, paths))


def upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published fiches after upserting the run's records (last occurrence wins, no delete)."""
    keyed = _keyed(spark, tables_dir, rec.paths_for(FICHES_COLUMNS))
    return upserted_fiches(read_table(spark, tables_dir, "stored_fiches"), keyed)


def changed_columns(before: str, after: str, columns: list[str]) -> Column:
    """Names of the columns whose values differ (null-safe), in the given order."""
    flags = [F.when(~F.col(f"{before}.{c}").eqNullSafe(F.col(f"{after}.{c}")), F.lit(c)) for c in columns]
    return F.array_compact(F.array(*flags))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key of the upserted table: inserted, updated, unchanged or retained."""
    keyed = _keyed(spark, tables_dir, rec.paths_for(FICHES_COLUMNS))
    stored = merge.add_missing_columns(read_table(spark, tables_dir, "stored_fiches"), FICHES_COLUMNS)
    source = upsert_source(keyed).withColumn("_src", F.lit(True))
    before = stored.withColumn("_old", F.lit(True))
    j = source.alias("a").join(before.alias("b"), "numero_fiche", "full_outer")
    diff = changed_columns("b", "a", NON_KEY_COLUMNS)
    in_src, in_old = F.col("a._src").isNotNull(), F.col("b._old").isNotNull()
    change = (F.when(~in_old, "inserted").when(~in_src, "retained")
              .when(F.size(diff) > 0, "updated").otherwise("unchanged"))
    cols = (F.when(~in_old, F.lit(None).cast("array<string>"))
            .when(~in_src, F.array().cast("array<string>")).otherwise(diff))
    return j.select("numero_fiche", change.alias("change"), cols.alias("changed_columns"))


def _latest_and_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (register, key): its last occurrence in the latest export (``a``) and in the
    previous one (``b``), each null when absent, plus presence flags.

    Both exports of every register are read in one scan, parsed once and reduced in one
    aggregation, with no self-join.
    """
    run = RunInputs(spark, tables_dir)
    latest = run.exports
    previous = [p for p in cat.resolve_exports(run.catalog, run.registers, previous=True)
                if any(p.register == x.register for x in latest)]
    latest_ids = [e.resource_pos for e in latest]
    keyed = rec.keyed_records(rec.run_records(run.fiche_xml, latest + previous), rec.paths_for(FICHES_COLUMNS))
    is_latest = F.col("export_id").isin(latest_ids)
    flat = keyed.select("register", is_latest.alias("is_latest"), "record_id", *rec.fiche_columns(F.col("fiche")))
    row = F.struct(*NON_KEY_COLUMNS)
    return (flat.groupBy("register", "numero_fiche")
            .agg(F.max_by(row, F.when(F.col("is_latest"), F.col("record_id"))).alias("a"),
                 F.max_by(row, F.when(~F.col("is_latest"), F.col("record_id"))).alias("b"),
                 F.max(F.col("is_latest").cast("int")).alias("in_a"),
                 F.max((~F.col("is_latest")).cast("int")).alias("in_b")))


def export_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys present in the previous and latest export of a register, with changed columns."""
    rows = _latest_and_previous(spark, tables_dir).where((F.col("in_a") == 1) & (F.col("in_b") == 1))
    return rows.select("register", "numero_fiche", changed_columns("b", "a", NON_KEY_COLUMNS).alias("changed_columns"))


def export_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per register: keys added, removed, changed and unchanged from the previous export to the latest.

    Each export counts a key's last occurrence, with fields as flattened for publication.
    """
    rows = _latest_and_previous(spark, tables_dir)
    in_a, in_b = F.col("in_a") == 1, F.col("in_b") == 1
    changed = F.size(changed_columns("b", "a", NON_KEY_COLUMNS)) > 0
    kind = (F.when(~in_b, "added").when(~in_a, "removed").when(changed, "changed").otherwise("unchanged"))
    return rows.groupBy("register").agg(*[F.count(F.when(kind == k, 1)).alias(k)
                                          for k in ["added", "removed", "changed", "unchanged"]])


def duplicate_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered more than once within one export, and whether the copies are identical."""
    df = parse_records(read_table(spark, tables_dir, "fiche_xml"), ["NUMERO_FICHE"],
                       where=lambda f: rec.record_key(f).isNotNull())
    # Digests stand for the texts, which then need not move.
    keyed = df.select("export_id", "record_id", rec.record_key(F.col("fiche")).alias("numero_fiche"),
                      F.sha2("record_xml", 256).alias("digest"))
    return (keyed.groupBy("export_id", "numero_fiche")
            .agg(F.count("*").alias("occurrences"),
                 (F.min("digest") == F.max("digest")).alias("identical"),
                 F.min("record_id").alias("first_record_id"), F.max("record_id").alias("last_record_id"))
            .where(F.col("occurrences") > 1))


def export_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export: records, keyless records, distinct and repeated keys, catalog title."""
    df = parse_records(read_table(spark, tables_dir, "fiche_xml"), ["NUMERO_FICHE"])
    per_key = (df.select("export_id", rec.record_key(F.col("fiche")).alias("k"))
               .groupBy("export_id", "k").agg(F.count("*").alias("n")))
    prof = per_key.groupBy("export_id").agg(
        F.sum("n").cast("long").alias("records"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("keyless"),
        F.count("k").alias("distinct_keys"),
        F.count(F.when(F.col("k").isNotNull() & (F.col("n") > 1), 1)).alias("repeated_keys"))
    titles = read_table(spark, tables_dir, "export_catalog").select(
        F.col("resource_pos").alias("export_id"), "title")
    return prof.join(titles, "export_id", "left").select("export_id", "title", "records", "keyless",
                                                         "distinct_keys", "repeated_keys")


def key_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming keyed records split into keys already published and new keys."""
    df = parse_records(read_table(spark, tables_dir, "fiche_xml"), ["NUMERO_FICHE"],
                       where=lambda f: rec.record_key(f).isNotNull())
    keyed = df.select("record_id", "export_id", rec.record_key(F.col("fiche")).alias("numero_fiche"))
    known = read_table(spark, tables_dir, "stored_fiches").select("numero_fiche").distinct() \
        .withColumn("known", F.lit(True))
    return (keyed.join(known, "numero_fiche", "left")
            .select("record_id", "export_id", "numero_fiche", F.coalesce("known", F.lit(False)).alias("known")))


# Detail enrichment ---------------------------------------------------------------------------

DETAIL_TAGS = [c.upper() for c in DETAIL_COLUMNS]


def raw_detail_rows(records: DataFrame) -> DataFrame:
    """Raw key and seven raw detail texts of records whose raw key is not null."""
    df = parse_records(records, ["NUMERO_FICHE", *DETAIL_TAGS], where=lambda f: rec.raw_key(f).isNotNull())
    r = F.col("fiche")
    return df.select("record_id", rec.raw_key(r).alias("numero_fiche"),
                     *[raw_text(element(r, t)).alias(c) for c, t in zip(DETAIL_COLUMNS, DETAIL_TAGS)])


def enrich_fiches(stored_fiches: DataFrame, detail_rows: DataFrame) -> DataFrame:
    """Existing rows take the seven details of their key's last record; nothing is added."""
    latest = merge.latest_per_key(detail_rows, ["numero_fiche"], "record_id", DETAIL_COLUMNS)
    target = merge.add_missing_columns(stored_fiches, FICHES_COLUMNS)
    return merge.update_matched(target, latest, "numero_fiche", DETAIL_COLUMNS)


def publish_enrichment(stored: DataFrame, detail_rows: DataFrame, store: SnapshotStore) -> tuple[int, int]:
    """Publish the enriched fiches; returns how many records met a known key, and how many did not.

    Both are counted while the rows are written, so the export is parsed once.
    """
    read, met = Observation("read"), Observation("met")
    last = F.max_by(F.struct(*DETAIL_COLUMNS), "record_id").alias("last")
    per_key = detail_rows.groupBy("numero_fiche").agg(last, F.count("*").alias("records")).select("numero_fiche", "last.*", "records")
    per_key = materialize(per_key.observe(read, F.sum("records").alias("n")), "details")
    target = merge.add_missing_columns(stored, FICHES_COLUMNS).withColumn("records", F.lit(None).cast("long"))
    enriched = merge.update_matched(target, per_key, "numero_fiche", [*DETAIL_COLUMNS, "records"])
    store.publish({"stored_fiches": enriched.observe(met, F.sum("records").alias("n")).drop("records")})
    updated = met.get["n"] or 0
    return updated, (read.get["n"] or 0) - updated


def _export_records(run: RunInputs, export_id: int) -> DataFrame:
    return run.fiche_xml.where(F.col("export_id") == F.lit(export_id))


def enrich_details(spark: SparkSession, tables_dir: str, export_id: int | None = None) -> DataFrame:
    """Stored fiches' seven detail columns after enrichment from one export."""
    run = RunInputs(spark, tables_dir)
    export_id = run.export_id("RNCP") if export_id is None else export_id
    rows = raw_detail_rows(_export_records(run, export_id))
    return enrich_fiches(run.table("stored_fiches"), rows).select("numero_fiche", *DETAIL_COLUMNS)


def enrichment_job(spark: SparkSession, tables_dir: str, store: SnapshotStore,
                   export_id: int | None = None) -> DataFrame:
    """Add absent detail columns, enrich existing fiches from one export, publish, count."""
    run = RunInputs(spark, tables_dir)
    export_id = run.export_id("RNCP") if export_id is None else export_id
    stored = current_table(store, run, "stored_fiches")
    rows = raw_detail_rows(_export_records(run, export_id))
    return spark.createDataFrame([publish_enrichment(stored, rows, store)], "updated long, not_found long")


def daily_detail_update(spark: SparkSession, tables_dir: str, store: SnapshotStore,
                        run_date: str) -> DataFrame:
    """Legacy daily job: the run date's RNCP export overwrites matching rows' details."""
    run = RunInputs(spark, tables_dir)
    bootstrap(store, run)
    found = cat.export_for_date(run.catalog, cat.RNCP_PREFIX, run_date, run_date).collect() if run_date else []
    schema = "export_id bigint, processed bigint, total bigint"
    if not found:
        return spark.createDataFrame([], schema)
    export_id = found[0].resource_pos
    records = _export_records(run, export_id)
    stored = store.read("stored_fiches")
    rows = raw_detail_rows(records)
    store.publish({"stored_fiches": enrich_fiches(stored, rows)})
    n = records.agg(F.count("*").alias("n"))
    return n.select(F.lit(export_id).cast("long").alias("export_id"), F.col("n").alias("processed"),
                    F.col("n").alias("total"))


# Publication ---------------------------------------------------------------------------------

def current_table(store: SnapshotStore, run: RunInputs, name: str) -> DataFrame:
    """The published version of a table, or the folder's copy when nothing is published yet."""
    return store.read(name) if store.exists(name) else run.table(name)


def bootstrap(store: SnapshotStore, run: RunInputs | None = None) -> list[tuple[str, bool]]:
    """Register each missing table: the folder's copy by location if it has one, else empty."""
    created, known, empty = [], {}, {}
    held = stored_tables(store.spark, run.tables_dir) if run is not None else []
    for name, schema in TABLE_SCHEMAS.items():
        if store.exists(name):
            created.append((name, False))
        elif name in held:
            known[name] = run.table_path(name)
            created.append((name, False))
        else:
            empty[name] = store.spark.createDataFrame([], schema)
            created.append((name, True))
    if known:
        store.register(known)
    if empty:
        store.publish(empty)
    return created


def publish_run(run: RunInputs, store: SnapshotStore, clock=lambda: datetime.now(timezone.utc)) -> tuple[DataFrame, DataFrame]:
    """Publish the four tables of a run, then log it; returns the log row and the run's parsed records.

    The run's records are parsed once and written as a staging table next to the
    snapshot, and counted on the way; the four tables are built from it and published
    together, and the run-log row is appended only after publication.
    """
    started, spark, totals = time.monotonic(), store.spark, Observation("totals")
    keyed = run.keyed(ALL_RUN_PATHS).observe(totals, *total_columns(F.col("fiche")))
    normalized = keyed.select("reg_rank", "record_id", "export_id", "numero_fiche", "fiche")
    staging = f"{store.root}/_staging/{new_version()}"
    normalized.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    bootstrap(store, run if run.tables_dir else None)  # only once every record could be read

    fiches = upserted_fiches(store.read("stored_fiches"), staged)
    certifiers = merged_certifiers(certifier_rows(staged)).select(
        "numero_fiche", "siret_certificateur", "nom_certificateur", "site_internet")
    store.publish({
        "stored_fiches": fiches,
        "stored_certificateurs": certifiers,
        "stored_partenaires": partner_table(staged, write_first=False),
        "stored_blocs": block_table(staged, write_first=False),
    })
    counts, duration = totals.get, int(time.monotonic() - started)
    next_id = (store.read("sync_status").agg(F.max("id")).first()[0] or 0) + 1
    row = spark.createDataFrame([(next_id, clock(), *(counts[c] for c in ("fiches", "certificateurs", "partenaires", "blocs")),
                                  duration, SYNC_SOURCE)], SYNC_STATUS_SCHEMA)
    store.append("sync_status", row)
    return row.drop("id"), staged


def full_sync(spark: SparkSession, tables_dir: str | None, store: SnapshotStore,
              clock=lambda: datetime.now(timezone.utc), run: RunInputs | None = None) -> DataFrame:
    """Scheduled sync: latest exports → upserted fiches, rebuilt children, one run-log row."""
    return publish_run(run or RunInputs(spark, tables_dir), store, clock)[0]


def published_records(store: SnapshotStore, staged: DataFrame) -> DataFrame:
    """Every published record with the export of the run that gave it (null if none) and its child rows."""
    out = store.read("stored_fiches").select("numero_fiche", "intitule", "actif")
    given = F.max_by("export_id", F.struct("reg_rank", "record_id")).alias("export_id")
    out = out.join(staged.groupBy("numero_fiche").agg(given), "numero_fiche", "left")
    names = ("certificateurs", "partenaires", "blocs")
    for name in names:
        rows = store.read(f"stored_{name}").groupBy("numero_fiche").agg(F.count("*").alias(name))
        out = out.join(rows, "numero_fiche", "left")
    return out.na.fill(0, list(names))
