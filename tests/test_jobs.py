"""Publishing jobs: full sync, reruns, failed runs, enrichment, CSV sync and table upkeep."""

import os

import pytest
from pyspark.sql import functions as F

from certreg.plans import csv_sync, sync, tables
from certreg.sinks.snapshot import SnapshotStore


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _copy_tables(spark, src, dst, names, fiche_xml=None):
    for n in names:
        df = fiche_xml if (n == "fiche_xml" and fiche_xml is not None) else spark.read.parquet(f"{src}/{n}.parquet")
        df.write.parquet(f"{dst}/{n}.parquet")
    return dst


SYNC_TABLES = ["export_catalog", "fiche_xml", "stored_fiches", "stored_certificateurs", "stored_partenaires",
               "stored_blocs", "sync_status"]


def test_full_sync_publishes_the_four_tables_and_a_log_row(spark, sf001, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "pub"))
    row = sync.full_sync(spark, sf001, store).first()
    totals = sync.sync_totals(spark, sf001).first()
    assert (row.fiches, row.certificateurs, row.partenaires, row.blocs) == tuple(totals)
    assert row.source == sync.SYNC_SOURCE and row.duration_seconds >= 0
    assert _rows(store.read("stored_fiches")) == _rows(sync.upsert(spark, sf001))
    assert _rows(store.read("stored_partenaires")) == _rows(sync.explode_partners(spark, sf001))
    assert _rows(store.read("stored_blocs")) == _rows(sync.explode_blocks(spark, sf001))
    assert _rows(store.read("stored_certificateurs")) == _rows(sync.coalesce_merge(spark, sf001))
    log = store.read("sync_status")
    assert log.count() == spark.read.parquet(f"{sf001}/sync_status.parquet").count() + 1

    before = {n: _rows(store.read(n)) for n in ["stored_fiches", "stored_certificateurs", "stored_partenaires",
                                               "stored_blocs"]}
    sync.full_sync(spark, sf001, store)
    assert {n: _rows(store.read(n)) for n in before} == before
    ids = [r.id for r in store.read("sync_status").orderBy(F.desc("id")).limit(2).collect()]
    assert ids[0] == ids[1] + 1


def test_a_failed_run_leaves_the_snapshot(spark, sf001, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "pub"))
    sync.full_sync(spark, sf001, store)
    published = store.versions()
    records = spark.read.parquet(f"{sf001}/fiche_xml.parquet")
    cut = F.when(F.col("record_id") == F.lit(records.agg(F.max("record_id")).first()[0]),
                 F.expr("substring(record_xml, 1, length(record_xml) - 20)")).otherwise(F.col("record_xml"))
    broken = _copy_tables(spark, sf001, os.path.join(scratch, "broken"), SYNC_TABLES,
                          records.withColumn("record_xml", cut))
    with pytest.raises(Exception):
        sync.full_sync(spark, broken, store)
    # A fresh reader of the same folder sees the snapshot as it was.
    assert SnapshotStore(spark, store.root).versions() == published


def test_enrichment_job(spark, sf001, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "pub"))
    counts = sync.enrichment_job(spark, sf001, store).first()
    details = sync.enrich_details(spark, sf001)
    published = store.read("stored_fiches")
    assert _rows(published.select(*details.columns)) == _rows(details)
    assert published.count() == spark.read.parquet(f"{sf001}/stored_fiches.parquet").count()
    assert counts.updated > 0 and counts.not_found >= 0


def test_csv_sync_job_cascades_deleted_fiches(spark, sf001, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "csv"))
    counts = {r.table_name: r.row_count for r in csv_sync.csv_sync_job(spark, sf001, store).collect()}
    assert counts["stored_fiches"] == csv_sync.sync_records(spark, sf001).count()
    stored = spark.read.parquet(f"{sf001}/stored_fiches.parquet")
    _, deleted = csv_sync.sync_fiches(stored, spark.read.parquet(f"{sf001}/csv_fiches.parquet"))
    gone = {r.numero_fiche for r in deleted.collect()}
    partners = store.read("stored_partenaires")
    stored_partners = spark.read.parquet(f"{sf001}/stored_partenaires.parquet")
    kept_old = {r.id for r in partners.collect()} & {r.id for r in stored_partners.collect()}
    assert not any(r.numero_fiche in gone for r in stored_partners.collect() if r.id in kept_old)
    assert set(counts) == {"stored_fiches", "stored_certificateurs", "stored_partenaires", "stored_blocs"}


def test_bootstrap_and_truncate_are_idempotent(spark, sf001, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "boot"))
    first = _rows(tables.bootstrap_tables(spark, sf001, store))
    assert all(not created for _, created, _ in first)
    assert _rows(tables.bootstrap_tables(spark, sf001, store)) == first
    empty = SnapshotStore(spark, os.path.join(scratch, "empty"))
    made = _rows(tables.bootstrap_tables(spark, sf001, empty, existing=[]))
    assert all(created and n == 0 for _, created, n in made)
    t = SnapshotStore(spark, os.path.join(scratch, "trunc"))
    once = _rows(tables.truncate_tables(spark, sf001, t))
    assert _rows(tables.truncate_tables(spark, sf001, t)) == once
    assert dict((n, c) for n, c, _ in once)["stored_fiches"] == 0


def test_schema_evolve_adds_only_absent_columns(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/stored_fiches.parquet")
    narrow = stored.drop("voies_acces", "activites_visees", "lien_url_description")
    widened = tables.schema_evolve(narrow)
    assert widened.columns == stored.columns
    assert widened.where(F.col("voies_acces").isNotNull()).count() == 0
    assert _rows(tables.schema_evolve(widened)) == _rows(widened)
    assert _rows(tables.schema_evolve(stored)) == _rows(stored)
