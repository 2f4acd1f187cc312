"""Publishing jobs run over a folder of tables, each into a fresh folder of its own.

Each function takes (spark, tables_dir), reads the folder's tables as the previously
published state and publishes its result below the shared work folder named by
``spark.checkpoint.dir``, never into the input folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from certreg.plans import csv_sync, history, sync, tables
from certreg.plans.run import RunInputs
from certreg.session import new_run_dir
from certreg.sinks.snapshot import SnapshotStore


def _store(spark: SparkSession, job: str) -> SnapshotStore:
    return SnapshotStore(spark, new_run_dir(spark, job))


def full_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled sync of the latest exports; returns the appended run-log row."""
    return sync.full_sync(spark, tables_dir, _store(spark, "full_sync"))


def upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the upserted fiches next to the child tables; returns the published fiches."""
    store, run = _store(spark, "upsert"), RunInputs(spark, tables_dir)
    children = ("stored_certificateurs", "stored_partenaires", "stored_blocs")
    store.publish({"stored_fiches": sync.upsert(spark, tables_dir)}, beside={t: run.table_path(t) for t in children})
    return store.read("stored_fiches")


def sync_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the mirrored fiches and the child tables without rows of deleted fiches."""
    return csv_sync.publish_records(spark, tables_dir, _store(spark, "sync_records"))


def enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail enrichment from the latest RNCP export; returns updated / not found counts."""
    return sync.enrichment_job(spark, tables_dir, _store(spark, "enrichment"))


def daily_detail_update(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Legacy daily detail update; the run date defaults to the date in the latest RNCP title."""
    if run_date is None:
        latest = RunInputs(spark, tables_dir).exports[0]
        m = re.search(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", latest.title or "")
        run_date = m.group(0) if m else ""
    return sync.daily_detail_update(spark, tables_dir, _store(spark, "daily_update"), run_date)


def csv_sync_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror of the four CSV exports; returns the published row counts."""
    return csv_sync.csv_sync_job(spark, tables_dir, _store(spark, "csv_sync"))


def bootstrap_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create missing published tables; returns what was created and the row counts."""
    return tables.bootstrap_tables(spark, tables_dir, _store(spark, "bootstrap"))


def schema_evolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published fiches widened with any absent evolved columns."""
    return tables.schema_evolve_job(spark, tables_dir, _store(spark, "schema_evolve"))


def truncate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty the fiches, certifier and partner tables; returns counts and column counts."""
    return tables.truncate_tables(spark, tables_dir, _store(spark, "truncate"))


def certification_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every record over the delivered exports, and when it held."""
    return history.certification_history(spark, tables_dir, _store(spark, "history"))
