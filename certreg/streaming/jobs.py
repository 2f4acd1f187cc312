"""Structured Streaming versions of the sync: records arrive as files of record rows.

The source is a Parquet file stream of (record_id, export_id, record_xml).  Progress
lives in a checkpoint folder below the shared work folder, so a stopped or failed query
restarts where it left off without losing or repeating rows.  Sinks are
``foreachBatch`` writers that write one version per batch id; a replayed batch
overwrites its own version with the same content, so output is exactly-once.

* partner counts: a stateful streaming aggregation (state in the checkpoint);
* sync totals: a stateful global aggregation of parse totals;
* fiches upsert: a batch writes only the rows it changes; every few batches these are folded
  into a new version of the whole table.  Readers merge the last such version with the changes
  since, keeping per key the row latest in load order, so batch boundaries do not change the
  result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from certreg.functions.text import clean_text, siret_digits
from certreg.functions.xml import elements, first
from certreg.operators import merge
from certreg.operators import records as rec
from certreg.plans.run import RunInputs
from certreg.plans.sync import parse_totals
from certreg.schemas import FICHES_COLUMNS
from certreg.session import new_run_dir, read_if_present
from certreg.sources.xml import parse_records

RECORD_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("export_id", T.LongType()),
    T.StructField("record_xml", T.StringType()),
])


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of record rows from Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _versions_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")
    return write


def _latest_version(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    df = _versions(spark, out_dir, schema)
    last = df.agg(F.max("batch")).first()[0]
    return df.where(F.col("batch") == F.lit(last)).drop("batch")


def _versions(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All written versions, told apart by ``batch``; no rows before the first one is written."""
    schema = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    found = read_if_present(spark, out_dir, schema)
    return spark.createDataFrame([], schema) if found is None else found


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


PARTNER_COUNTS_SCHEMA = T.StructType([T.StructField("siret_digits", T.StringType()),
                                      T.StructField("partner_rows", T.LongType())])


def partner_counts_stream(spark: SparkSession, source: str, work_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running partner rows per digits-only SIRET over every delivered record; returns the latest totals."""
    recs = parse_records(record_stream(spark, source, max_files_per_trigger), ["PARTENAIRES/PARTENAIRE"])
    sirets = F.transform(elements(F.col("fiche"), "PARTENAIRES/PARTENAIRE"),
                         lambda e: siret_digits(clean_text(first(e.getField("SIRET_PARTENAIRE")))))
    counts = (recs.select(F.explode(sirets).alias("siret_digits"))
              .where(F.col("siret_digits").isNotNull() & (F.col("siret_digits") != ""))
              .groupBy("siret_digits").agg(F.count("*").alias("partner_rows")))
    out = f"{work_dir}/partner_counts"
    _run(counts.writeStream.outputMode("complete").foreachBatch(_versions_writer(out)), f"{work_dir}/_ckpt_partners")
    return _latest_version(spark, out, PARTNER_COUNTS_SCHEMA)


TOTALS_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in
                              ["fiches", "certificateurs", "partenaires", "blocs"]])


def sync_totals_stream(spark: SparkSession, source: str, exports, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running parse totals over the run's keyed records; returns the latest totals."""
    stream = rec.run_records(record_stream(spark, source, max_files_per_trigger), exports)
    keyed = rec.keyed_records(stream, rec.CERTIFIER_PATHS + rec.PARTNER_PATHS + rec.BLOCK_PATHS)
    totals = parse_totals(keyed)
    out = f"{work_dir}/sync_totals"
    _run(totals.writeStream.outputMode("complete").foreachBatch(_versions_writer(out)), f"{work_dir}/_ckpt_totals")
    return _latest_version(spark, out, TOTALS_SCHEMA)


def upsert_stream(spark: SparkSession, source: str, exports, stored_fiches: DataFrame, work_dir: str,
                  max_files_per_trigger: int | None = None, fold_every: int = 16) -> DataFrame:
    """Keep the fiches table current from streamed records; returns the latest table.

    The first batch and every ``fold_every``-th after it write the whole table, the others only the
    keys they hold, so a batch costs what it brings.  Restarts keep the same ``fold_every``.
    Every row carries the load position (register rank, record_id) that set its key, so a
    batch only replaces rows that come earlier in load order.
    """
    stream = rec.run_records(record_stream(spark, source, max_files_per_trigger), exports)
    tables, changes = f"{work_dir}/fiches", f"{work_dir}/fiches_changes"
    initial = merge.add_missing_columns(stored_fiches, FICHES_COLUMNS).select(*FICHES_COLUMNS).withColumns(
        {"_rank": F.lit(-1), "_record_id": F.lit(-1).cast("long")})

    def apply(batch: DataFrame, batch_id: int) -> None:
        keyed = rec.keyed_records(batch, rec.paths_for(FICHES_COLUMNS))
        rows = keyed.select(F.col("reg_rank").alias("_rank"), F.col("record_id").alias("_record_id"),
                            *rec.fiche_columns(F.col("fiche")))
        fold = batch_id % fold_every == 0
        if fold:
            rows = _table_and_changes(spark, tables, changes, initial, batch_id).unionByName(rows)
        _versions_writer(tables if fold else changes)(_latest_rows(rows), batch_id)

    _run(stream.writeStream.foreachBatch(apply), f"{work_dir}/_ckpt_upsert")
    return _latest_rows(_table_and_changes(spark, tables, changes, initial)).select(*FICHES_COLUMNS)


def _latest_rows(rows: DataFrame) -> DataFrame:
    """Per key the row latest in load order."""
    others = [c for c in rows.columns if c != "numero_fiche"]
    return (rows.groupBy("numero_fiche").agg(F.max_by(F.struct(*others), F.struct("_rank", "_record_id")).alias("r"))
            .select("numero_fiche", "r.*"))


def _table_and_changes(spark: SparkSession, tables: str, changes: str, initial: DataFrame,
                       before: int | None = None) -> DataFrame:
    """Rows of the last whole table, or of the initial one, and of all changes since (below batch ``before``, if given).

    A version that cannot be read is an error: starting again from the initial table would
    lose the updates of all batches.
    """
    def written(folder: str) -> DataFrame:
        df = _versions(spark, folder, initial.schema)
        return df if before is None else df.where(F.col("batch") < F.lit(before))

    whole = written(tables)
    last = whole.agg(F.max("batch")).first()[0]
    table = initial if last is None else whole.where(F.col("batch") == F.lit(last)).drop("batch")
    since = written(changes).where(F.col("batch") > F.lit(-1 if last is None else last)).drop("batch")
    return table.unionByName(since)


# Registered views over a folder of tables -------------------------------------------------

def _source(tables_dir: str) -> str:
    # A glob, so the record table may be a single file or a folder of files.
    return f"{tables_dir.rstrip('/')}/fiche_xml.parquet*"


def stream_partner_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partner_counts_stream(spark, _source(tables_dir), new_run_dir(spark, "stream_partner_counts"))


def stream_sync_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    exports = RunInputs(spark, tables_dir).exports
    return sync_totals_stream(spark, _source(tables_dir), exports, new_run_dir(spark, "stream_sync_totals"))


def stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = RunInputs(spark, tables_dir)
    return upsert_stream(spark, _source(tables_dir), run.exports, run.table("stored_fiches"),
                         new_run_dir(spark, "stream_upsert"))
