"""Partner organisations behind accreditations: repaired SIRETs, and what a sync changes for whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certreg.functions.text import siret_digits
from certreg.operators import records as rec
from certreg.operators.skew import per_key
from certreg.plans.run import RunInputs, read_table
from certreg.plans.sync import explode_partners
from certreg.session import materialize


def usable_siret(c: Column) -> Column:
    """The 14 digits of a SIRET, whatever else is written between them; null if there are more or fewer."""
    return F.when(F.length(siret_digits(c)) == 14, siret_digits(c))


def with_known_siret(rows: DataFrame) -> DataFrame:
    """Add ``own`` (the row's usable SIRET) and ``by_name``, the only SIRET that rows of its name have.

    ``rows`` has nom_partenaire and siret_partenaire and is read several times.  Only rows
    that lack a SIRET are joined.  A name's SIRETs are reduced to two values before the
    join, so that the rows of a very common name can be split over tasks.
    """
    rows = rows.withColumn("own", usable_siret(F.col("siret_partenaire"))).withColumn("name", F.lower("nom_partenaire"))
    lacks = F.col("own").isNull() & F.col("name").isNotNull()
    known = per_key(rows.where("own is not null and name is not null"), "name", F.min("own").alias("low"), F.max("own").alias("high"))
    repaired = rows.where(lacks).join(known.where("low = high").select("name", F.col("low").alias("by_name")), "name", "left")
    return rows.where(~lacks).withColumn("by_name", F.lit(None).cast("string")).unionByName(repaired)


def partner_siret_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's partner rows with SIRETs as 14 digits, completed from rows of the same name where only one fits."""
    rows = with_known_siret(materialize(explode_partners(spark, tables_dir), "partners"))
    origin = F.when(F.col("own").isNotNull(), "own").when(F.col("by_name").isNotNull(), "name").otherwise("none")
    return rows.select("id", "numero_fiche", "nom_partenaire", F.col("siret_partenaire").alias("siret_given"),
                       F.coalesce("own", "by_name").alias("siret_partenaire"), origin.alias("origin"))


def accreditation_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accreditations that organisations gain, lose or change when the run replaces the partner table."""
    columns = ["numero_fiche", "nom_partenaire", "siret_partenaire", "habilitation_partenaire"]
    keyed = RunInputs(spark, tables_dir).keyed(rec.PARTNER_PATHS)
    run = materialize(keyed.select("numero_fiche", rec.partner_entries(F.col("fiche")).alias("partners")), "run_partners")
    before = read_table(spark, tables_dir, "stored_partenaires").select(*columns, F.lit(False).alias("is_after"))
    after = run.select("numero_fiche", F.inline("partners")).select(*columns, F.lit(True).alias("is_after"))
    rows = with_known_siret(materialize(before.unionByName(after), "both_partners"))
    rows = rows.withColumn("organisation", F.coalesce("own", "by_name", "name")).where("organisation is not null")

    def held(side: Column) -> tuple[Column, Column]:
        return F.max(side), F.array_sort(F.collect_set(F.when(side, F.col("habilitation_partenaire"))))

    (in_before, old), (in_after, new) = held(~F.col("is_after")), held(F.col("is_after"))
    pairs = rows.groupBy("numero_fiche", "organisation").agg(
        in_before.alias("in_before"), old.alias("old"), in_after.alias("in_after"), new.alias("new"))
    change = F.when(~F.col("in_before"), "granted").when(~F.col("in_after"), "withdrawn").when(F.col("old") != F.col("new"), "changed")
    delivered = run.select("numero_fiche").distinct().withColumn("delivered", F.lit(True))
    return (pairs.withColumn("change", change).where("change is not null").join(delivered, "numero_fiche", "left")
            .select("numero_fiche", "organisation", "change", F.when(F.col("in_before"), F.col("old")).alias("habilitations_before"),
                    F.when(F.col("in_after"), F.col("new")).alias("habilitations_after"),
                    F.coalesce("delivered", F.lit(False)).alias("delivered")))
