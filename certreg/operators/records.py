"""Record operators: run selection, key filtering, current copies, flattening, children.

Load order is (register rank, record_id): the RNCP export first, then RS, each in
delivery order.  Operators never rely on the physical row order of a DataFrame; the
order is carried in columns and used by aggregates (max_by / min_by) and by bucketed
windows, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from certreg.functions import nested
from certreg.functions.text import (
    certifier_key, clean_text, format_date, raw_text, recode_status)
from certreg.functions.xml import element, elements, first
from certreg.schemas import DETAIL_COLUMNS, FICHES_COLUMNS
from certreg.session import materialize
from certreg.sources.xml import parse_records

KEY_PATH = "NUMERO_FICHE"

# Published text columns and the FICHE path each is read from.
TEXT_PATHS = {
    "id_fiche": "ID_FICHE",
    "numero_fiche": "NUMERO_FICHE",
    "intitule": "INTITULE",
    "abrege_libelle": "ABREGE/CODE",
    "abrege_intitule": "ABREGE/LIBELLE",
    "nomenclature_europe_niveau": "NOMENCLATURE_EUROPE/NIVEAU",
    "nomenclature_europe_intitule": "NOMENCLATURE_EUROPE/LIBELLE",
    "accessible_nouvelle_caledonie": "ACCESSIBLE_NOUVELLE_CALEDONIE",
    "accessible_polynesie_francaise": "ACCESSIBLE_POLYNESIE_FRANCAISE",
    "date_dernier_jo": "DATE_DERNIER_JO",
    "date_decision": "DATE_DECISION",
    "date_fin_enregistrement": "DATE_FIN_ENREGISTREMENT",
    "date_effet": "DATE_EFFET",
    "type_enregistrement": "TYPE_ENREGISTREMENT",
    "validation_partielle": "VALIDATION_PARTIELLE",
    "actif": "ACTIF",
    "date_limite_delivrance": "DATE_LIMITE_DELIVRANCE",
    "duree_enregistrement": "DUREE_ENREGISTREMENT",
    "lien_url_description": "LIEN_URL_DESCRIPTION",
    **{c: c.upper() for c in DETAIL_COLUMNS},
}
DATE_COLUMNS = ["date_dernier_jo", "date_decision", "date_fin_enregistrement", "date_effet",
                "date_limite_delivrance"]
NESTED_PATHS = {
    "voies_acces": ["SI_JURY_FI", "SI_JURY_CA", "SI_JURY_FC", "SI_JURY_CQ", "SI_JURY_CL", "SI_JURY_VAE"],
    "composition_jury": ["SI_JURY_FI", "SI_JURY_CA", "SI_JURY_FC", "SI_JURY_CQ", "SI_JURY_CL", "SI_JURY_VAE"],
    "statistiques": ["STATISTIQUES_PROMOTIONS"],
    "codes_rome": ["CODES_ROME"],
    "correspondances": ["CORRESPONDANCES"],
    "publications_jo": ["PUBLICATION_DECRET_GENERAL", "PUBLICATION_DECRET_CREATION",
                        "PUBLICATION_DECRET_AUTRE"],
}
NESTED_VALUES = {
    "voies_acces": nested.access_routes,
    "statistiques": nested.promotion_stats,
    "codes_rome": nested.rome_codes,
    "correspondances": nested.equivalences,
    "publications_jo": nested.publications,
}
CERTIFIER_PATHS = ["CERTIFICATEURS/CERTIFICATEUR"]
PARTNER_PATHS = ["PARTENAIRES/PARTENAIRE"]
BLOCK_PATHS = ["BLOCS_COMPETENCES/BLOC_COMPETENCES"]


def paths_for(columns: list[str]) -> list[str]:
    """FICHE paths needed to compute the given published columns."""
    out: list[str] = [KEY_PATH]
    for c in columns:
        if c in TEXT_PATHS:
            out.append(TEXT_PATHS[c])
        else:
            out.extend(NESTED_PATHS[c])
    return list(dict.fromkeys(out))


def fiche_column(rec: Column, name: str) -> Column:
    """One published fiches column computed from a parsed record."""
    if name in NESTED_VALUES:
        return nested.json_text(NESTED_VALUES[name](rec))
    if name == "composition_jury":
        return nested.jury_composition(rec)
    value = clean_text(element(rec, TEXT_PATHS[name]))
    if name in DATE_COLUMNS:
        return format_date(value)
    if name == "actif":
        return recode_status(value)
    return value


def fiche_columns(rec: Column, columns: list[str] | None = None) -> list[Column]:
    """Published fiches columns (all 32 by default), named, from a parsed record."""
    return [fiche_column(rec, c).alias(c) for c in (FICHES_COLUMNS if columns is None else columns)]


def record_key(rec: Column) -> Column:
    """Cleaned record number: first NUMERO_FICHE stripped; blank or absent is null."""
    return clean_text(element(rec, KEY_PATH))


def run_records(fiche_xml: DataFrame, exports: list[Row]) -> DataFrame:
    """Rows of the chosen exports, tagged with register name and load rank.

    The export ids are literals, so the filter reaches the Parquet scan.
    """
    ids = [e.resource_pos for e in exports]
    rank = F.lit(None).cast("int")
    register = F.lit(None).cast("string")
    for e in reversed(exports):
        rank = F.when(F.col("export_id") == e.resource_pos, F.lit(e.rank)).otherwise(rank)
        register = F.when(F.col("export_id") == e.resource_pos, F.lit(e.register)).otherwise(register)
    return (fiche_xml.where(F.col("export_id").isin(ids))
            .withColumn("reg_rank", rank).withColumn("register", register))


def keyed_records(records: DataFrame, paths: list[str]) -> DataFrame:
    """Parse ``paths`` (plus the key) and keep records with a usable key."""
    parsed = parse_records(records, list(dict.fromkeys([KEY_PATH, *paths])),
                           where=lambda f: record_key(f).isNotNull())
    return parsed.withColumn("numero_fiche", record_key(F.col("fiche"))).drop("record_xml")


def current_records(keyed: DataFrame) -> DataFrame:
    """The copy with the largest record_id per key.

    A max_by aggregation combines map-side, so a key repeated many times never sends
    all of its copies to one task.
    """
    others = [c for c in keyed.columns if c != "numero_fiche"]
    latest = F.max_by(F.struct(*others), F.col("record_id")).alias("_r")
    return keyed.groupBy("numero_fiche").agg(latest).select("numero_fiche", "_r.*")


def last_by_load_order(rows: DataFrame, key: str = "numero_fiche") -> DataFrame:
    """The last row per key in load order (register rank, then record_id)."""
    others = [c for c in rows.columns if c != key]
    latest = F.max_by(F.struct(*others), F.struct("reg_rank", "record_id")).alias("_r")
    return rows.groupBy(key).agg(latest).select(key, "_r.*")


def certifier_entries(rec: Column) -> Column:
    """Certifier entries of a record, one per SIRET, the first entry of a SIRET winning whole."""
    entries = elements(rec, "CERTIFICATEURS/CERTIFICATEUR")
    mapped = F.transform(entries, lambda e: F.struct(
        certifier_key(clean_text(first(e.getField("SIRET_CERTIFICATEUR")))).alias("siret_certificateur"),
        clean_text(first(e.getField("NOM_CERTIFICATEUR"))).alias("nom_certificateur"),
        clean_text(first(e.getField("SITE_INTERNET"))).alias("site_internet"),
    ))
    keys = F.transform(mapped, lambda x: x.siret_certificateur)
    return F.filter(mapped, lambda x, i: F.array_position(keys, x.siret_certificateur) == i + 1)


def partner_entries(rec: Column) -> Column:
    """Every PARTENAIRE of a record, empty ones included, cleaned."""
    entries = elements(rec, "PARTENAIRES/PARTENAIRE")
    return F.transform(entries, lambda e: F.struct(
        clean_text(first(e.getField("NOM_PARTENAIRE"))).alias("nom_partenaire"),
        clean_text(first(e.getField("SIRET_PARTENAIRE"))).alias("siret_partenaire"),
        clean_text(first(e.getField("HABILITATION_PARTENAIRE"))).alias("habilitation_partenaire"),
    ))


def block_entries(rec: Column) -> Column:
    """Every BLOC_COMPETENCES of a record, cleaned, no filter or dedup."""
    entries = elements(rec, "BLOCS_COMPETENCES/BLOC_COMPETENCES")
    return F.transform(entries, lambda e: F.struct(
        clean_text(first(e.getField("CODE"))).alias("bloc_competences_code"),
        clean_text(first(e.getField("LIBELLE"))).alias("bloc_competences_libelle"),
        clean_text(first(e.getField("LISTE_COMPETENCES"))).alias("liste_competences"),
        clean_text(first(e.getField("MODALITES_EVALUATION"))).alias("modalites_evaluation"),
    ))


def running_offsets(rows: DataFrame, weight: str, rank: str = "reg_rank", order: str = "record_id",
                    bucket_width: int = 1 << 16, out: str = "offset") -> DataFrame:
    """Add ``out`` = sum of ``weight`` over all rows before each row in (rank, order).

    ``order`` must be unique within a rank.  Rows are cut into fixed-width ranges of
    ``order``; a window runs inside each range (at most ``bucket_width`` rows per task)
    and the range starts come from a running sum over one row per range.  No window
    ever spans the whole table.
    """
    b = F.floor(F.col(order) / F.lit(bucket_width))
    r = rows.withColumn("_bucket", b)
    totals = r.groupBy(rank, "_bucket").agg(F.sum(weight).alias("_total"))
    before = Window.orderBy(rank, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(rank, "_bucket",
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(rank, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = r.withColumn("_local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    return (local.join(starts, [rank, "_bucket"])
            .withColumn(out, (F.col("_start") + F.col("_local")).cast("long"))
            .drop("_bucket", "_start", "_local"))


def numbered_children(records: DataFrame, entries: Column, first_id: int = 1, write_first: bool = True) -> DataFrame:
    """Explode child entries and number them first_id, first_id+1, ... in load order.

    ``records`` holds one row per run record with ``reg_rank``, ``record_id`` and
    ``numero_fiche``.  Output: ``id``, ``numero_fiche``, ``record_id`` and the entry fields.
    Only the numbers of children pass through the windows that order them; the children
    are joined to their record's first number afterwards.  They are read twice and thus
    written once, unless ``records`` already reads a written table (``write_first=False``).
    """
    with_children = records.select("reg_rank", "record_id", "numero_fiche", entries.alias("_children")).where(F.size("_children") > 0)
    if write_first:
        with_children = materialize(with_children, "children")
    sizes = with_children.select("reg_rank", "record_id", F.size("_children").cast("long").alias("_n"))
    offsets = running_offsets(sizes, "_n").select("reg_rank", "record_id", "offset")
    exploded = with_children.join(offsets, ["reg_rank", "record_id"]).select(
        "record_id", "numero_fiche", "offset", F.posexplode("_children").alias("_pos", "_c"))
    return exploded.select(
        (F.col("offset") + F.col("_pos") + F.lit(first_id)).cast("long").alias("id"),
        "numero_fiche", "record_id", "_c.*")


def raw_key(rec: Column) -> Column:
    """Untrimmed text of the first NUMERO_FICHE; absent or empty is null."""
    return raw_text(element(rec, KEY_PATH))
