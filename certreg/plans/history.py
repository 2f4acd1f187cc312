"""The history of the register: every version of a certification over successive exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certreg.operators import catalog as cat
from certreg.operators import records as rec
from certreg.plans.run import RunInputs
from certreg.schemas import FICHES_COLUMNS
from certreg.sinks.snapshot import SnapshotStore

CONTENT = [c for c in FICHES_COLUMNS if c != "numero_fiche"]


def export_days(catalog: DataFrame, delivered: DataFrame, registers: list[tuple[str, str]]) -> DataFrame:
    """Per register its delivered exports in order: export_id, place (1, 2, ...), day, and day_after of the next one.

    The catalog holds one row per export, so the window over a register is small.
    """
    named = F.array_compact(F.array(*(F.when(F.col("title").contains(prefix), F.lit(register)) for register, prefix in registers)))
    exports = (catalog.join(delivered, catalog["resource_pos"] == delivered["export_id"], "left_semi")
               .select(F.col("resource_pos").alias("export_id"), "title", F.explode(named).alias("register")))
    in_order = Window.partitionBy("register").orderBy("title", "export_id")
    day = F.nullif(F.regexp_extract("title", "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0), F.lit(""))
    return exports.select("register", "export_id", F.row_number().over(in_order).alias("place"), day.alias("day"),
                          F.lead(day).over(in_order).alias("day_after"))


def versions(rows: DataFrame) -> DataFrame:
    """One row per version of ``rows`` (register, numero_fiche, place, day, day_after and the content columns).

    A version lasts as long as consecutive exports deliver the same content.  A window
    holds one record's copies, one per export.
    """
    copies = Window.partitionBy("register", "numero_fiche").orderBy("place")
    content = F.struct(*CONTENT)
    same = (F.lag("place").over(copies) == F.col("place") - 1) & F.lag(content).over(copies).eqNullSafe(content)
    numbered = (rows.withColumn("begins", (~F.coalesce(same, F.lit(False))).cast("long"))
                .withColumn("version", F.sum("begins").over(copies)))
    return (numbered.groupBy("register", "numero_fiche", "version")
            .agg(F.min_by(F.struct("day", *CONTENT), "place").alias("first"), F.max_by("day_after", "place").alias("valid_to"))
            .select("register", "numero_fiche", "version", F.col("first.day").alias("valid_from"), "valid_to", *(f"first.{c}" for c in CONTENT)))


def certification_history(spark: SparkSession, tables_dir: str, store: SnapshotStore) -> DataFrame:
    """Write every version of every record, and return when each held, with its title and status."""
    run = RunInputs(spark, tables_dir)
    exports = export_days(run.catalog, run.fiche_xml.select("export_id").distinct(), cat.REGISTERS)
    keyed = rec.keyed_records(run.fiche_xml.join(F.broadcast(exports), "export_id"), rec.paths_for(FICHES_COLUMNS))
    flat = keyed.select("register", "place", "day", "day_after", "record_id", *rec.fiche_columns(F.col("fiche")))
    latest = F.max_by(F.struct("day", "day_after", *CONTENT), "record_id").alias("last")
    rows = flat.groupBy("register", "numero_fiche", "place").agg(latest).select("register", "numero_fiche", "place", "last.*")
    store.publish({"certification_history": versions(rows)})
    return store.read("certification_history").select("register", "numero_fiche", "version", "valid_from", "valid_to", "intitule", "actif")
