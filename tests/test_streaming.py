"""Streaming jobs reach the batch results, across stops and restarts."""

import os

from pyspark.sql import functions as F

from certreg.plans import sync
from certreg.plans.run import RunInputs
from certreg.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(spark, sf001, folder, parts):
    """Write the record table as ``parts`` files in record_id order; returns their folders."""
    records = spark.read.parquet(f"{sf001}/fiche_xml.parquet")
    ids = sorted(r.record_id for r in records.select("record_id").collect())
    cuts = [ids[len(ids) * i // parts] for i in range(parts)] + [ids[-1] + 1]
    out = []
    for i in range(parts):
        part = records.where((F.col("record_id") >= cuts[i]) & (F.col("record_id") < cuts[i + 1]))
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _move_into(src_dirs, dst):
    os.makedirs(dst, exist_ok=True)
    for d in src_dirs:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(dst, os.path.basename(d) + ".parquet"))


def test_streams_restart_and_match_batch(spark, sf001, scratch):
    parts = _split(spark, sf001, os.path.join(scratch, "parts"), 5)
    source = os.path.join(scratch, "source")
    work = os.path.join(scratch, "work")
    run = RunInputs(spark, sf001)
    stored = spark.read.parquet(f"{sf001}/stored_fiches.parquet")
    _move_into(parts[:2], source)
    jobs.sync_totals_stream(spark, source, run.exports, work, max_files_per_trigger=1)
    jobs.partner_counts_stream(spark, source, work, max_files_per_trigger=1)
    jobs.upsert_stream(spark, source, run.exports, stored, work, max_files_per_trigger=1, fold_every=2)
    # The query stopped after the first files; more arrive and it resumes from its checkpoint.
    _move_into(parts[2:], source)
    totals = jobs.sync_totals_stream(spark, source, run.exports, work, max_files_per_trigger=2)
    counts = jobs.partner_counts_stream(spark, source, work, max_files_per_trigger=2)
    fiches = jobs.upsert_stream(spark, source, run.exports, stored, work, max_files_per_trigger=2, fold_every=2)
    assert _rows(totals) == _rows(sync.sync_totals(spark, sf001))
    assert _rows(fiches) == _rows(sync.upsert(spark, sf001))
    records = spark.read.parquet(f"{sf001}/fiche_xml.parquet")
    batch = jobs.partner_counts_stream(spark, f"{sf001}/fiche_xml.parquet*", os.path.join(scratch, "once"))
    assert _rows(counts) == _rows(batch)
    assert sum(r.partner_rows for r in counts.collect()) > 0 and records.count() > 0


def test_upsert_batches_write_the_whole_table_only_when_folding(spark, sf001, scratch):
    parts = _split(spark, sf001, os.path.join(scratch, "parts"), 4)
    source, work = os.path.join(scratch, "source"), os.path.join(scratch, "work")
    _move_into(parts, source)
    run = RunInputs(spark, sf001)
    stored = spark.read.parquet(f"{sf001}/stored_fiches.parquet")
    fiches = jobs.upsert_stream(spark, source, run.exports, stored, work, max_files_per_trigger=1, fold_every=3)
    assert sorted(os.listdir(os.path.join(work, "fiches"))) == ["batch=000000000000", "batch=000000000003"]
    changes = spark.read.parquet(os.path.join(work, "fiches_changes"))
    delivered = run.keyed([]).select("numero_fiche").distinct().count()
    assert {r.batch for r in changes.select("batch").distinct().collect()} <= {1, 2}
    assert 0 < changes.count() <= delivered
    assert _rows(fiches) == _rows(sync.upsert(spark, sf001))
