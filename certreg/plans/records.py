"""Per-record views of the XML records: one output row per delivered record.

Each function reads the record table of a folder (``fiche_xml``: export_id,
record_id, record_xml) and parses only the tags it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certreg.functions import nested
from certreg.functions.text import clean_text, format_date, raw_text, recode_status
from certreg.functions.xml import count_elements, element, has_element
from certreg.operators import records as rec
from certreg.plans.run import read_table
from certreg.schemas import DETAIL_COLUMNS
from certreg.sources.xml import parse_records

CHILD_COUNTS = {
    "certifier_elements": "CERTIFICATEURS/CERTIFICATEUR",
    "partner_elements": "PARTENAIRES/PARTENAIRE",
    "block_elements": "BLOCS_COMPETENCES/BLOC_COMPETENCES",
}
DETAIL_TAGS = [c.upper() for c in DETAIL_COLUMNS]


def _parsed(spark: SparkSession, tables_dir: str, paths: list[str], where=None) -> DataFrame:
    return parse_records(read_table(spark, tables_dir, "fiche_xml"), paths, where=where)


def xml_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its cleaned key and child element counts; malformed XML fails."""
    df = _parsed(spark, tables_dir, ["NUMERO_FICHE", *CHILD_COUNTS.values(), *DETAIL_TAGS])
    r = F.col("fiche")
    detail = sum((F.when(has_element(r, t), 1).otherwise(0) for t in DETAIL_TAGS), F.lit(0))
    return df.select("record_id", "export_id", rec.record_key(r).alias("numero_fiche"),
                     *[count_elements(r, p).alias(n) for n, p in CHILD_COUNTS.items()],
                     detail.cast("int").alias("detail_elements"))


def flatten_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 published fiches columns of every keyed record, one row per occurrence."""
    keyed = _parsed(spark, tables_dir, rec.paths_for(rec.FICHES_COLUMNS),
                    where=lambda f: rec.record_key(f).isNotNull())
    # Record order of the flattened tuple: id_fiche comes before the key.
    order = ["id_fiche", "numero_fiche"] + [c for c in rec.FICHES_COLUMNS if c not in ("id_fiche", "numero_fiche")]
    return keyed.select("record_id", "export_id", *rec.fiche_columns(F.col("fiche"), order))


def keyless_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records dropped for lacking a usable key, with the children dropped along."""
    df = _parsed(spark, tables_dir, ["NUMERO_FICHE", *CHILD_COUNTS.values()],
                 where=lambda f: rec.record_key(f).isNull())
    r = F.col("fiche")
    state = F.when(has_element(r, "NUMERO_FICHE"), F.lit("blank")).otherwise(F.lit("absent"))
    return (df
            .select("record_id", "export_id", state.alias("key_state"),
                    *[count_elements(r, p).alias(n) for n, p in CHILD_COUNTS.items()]))


def detail_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw key and seven raw, untrimmed detail texts of each record with a raw key."""
    df = _parsed(spark, tables_dir, ["NUMERO_FICHE", *DETAIL_TAGS], where=lambda f: rec.raw_key(f).isNotNull())
    r = F.col("fiche")
    return (df.withColumn("numero_fiche", rec.raw_key(r))
            .select("record_id", "export_id", "numero_fiche",
                    *[raw_text(element(r, t)).alias(c) for c, t in zip(DETAIL_COLUMNS, DETAIL_TAGS)]))


def record_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five dates of each record rewritten from ISO to French day/month/year text."""
    df = _parsed(spark, tables_dir, [rec.TEXT_PATHS[c] for c in rec.DATE_COLUMNS])
    return df.select("record_id", *[format_date(clean_text(element(F.col("fiche"), rec.TEXT_PATHS[c]))).alias(c)
                                    for c in rec.DATE_COLUMNS])


def record_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ACTIF flag as read and recoded to ACTIVE / INACTIVE."""
    df = _parsed(spark, tables_dir, ["ACTIF"])
    raw = clean_text(element(F.col("fiche"), "ACTIF"))
    return df.select("record_id", raw.alias("actif_raw"), recode_status(raw).alias("actif"))


def access_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six access-route flags (null when none is open) and the jury composition."""
    df = _parsed(spark, tables_dir, rec.NESTED_PATHS["voies_acces"])
    r = F.col("fiche")
    return df.select("record_id", nested.access_routes(r).alias("voies_acces"),
                     nested.jury_composition(r).alias("composition_jury"))


def promotion_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly graduate statistics, digit-only integers, newest year first."""
    df = _parsed(spark, tables_dir, rec.NESTED_PATHS["statistiques"])
    return df.select("record_id", nested.promotion_stats(F.col("fiche")).alias("statistiques"))


def rome_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupation codes and labels in document order, entries without code dropped."""
    df = _parsed(spark, tables_dir, rec.NESTED_PATHS["codes_rome"])
    return df.select("record_id", nested.rome_codes(F.col("fiche")).alias("codes_rome"))


def nsf_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-field codes as raw, unfiltered pairs."""
    df = _parsed(spark, tables_dir, ["CODES_NSF"])
    return df.select("record_id", nested.nsf_codes(F.col("fiche")).alias("codes_nsf"))


def equivalences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct declared equivalent record numbers in first-seen order."""
    df = _parsed(spark, tables_dir, rec.NESTED_PATHS["correspondances"])
    return df.select("record_id", nested.equivalences(F.col("fiche")).alias("correspondances"))


def publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Official-journal publications: general, creation then other decrees, French dates."""
    df = _parsed(spark, tables_dir, rec.NESTED_PATHS["publications_jo"])
    return df.select("record_id", nested.publications(F.col("fiche")).alias("publications_jo"))


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nested values of each keyed record as published JSON text."""
    cols = ["voies_acces", "statistiques", "codes_rome", "correspondances", "publications_jo"]
    df = _parsed(spark, tables_dir, rec.paths_for(cols), where=lambda f: rec.record_key(f).isNotNull())
    return df.select("record_id", *rec.fiche_columns(F.col("fiche"), cols))
