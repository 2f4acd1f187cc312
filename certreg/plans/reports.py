"""Reports over the current register: the latest copy of each key in the latest exports.

All reports group with partial (map-side) aggregation, so a hot key such as one
partner network present in a large share of records is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certreg.functions import nested
from certreg.functions.text import MISSING_TOKENS, clean_text, siret_digits
from certreg.functions.xml import element, elements, first
from certreg.operators import records as rec
from certreg.operators.graph import connected_components, nearest_goals
from certreg.operators.similarity import jaccard_pairs, word_set
from certreg.operators.skew import per_key
from certreg.plans.run import RunInputs, read_table
from certreg.session import materialize, new_run_dir


def _active() -> Column:
    """Recoded status exactly 'ACTIVE'."""
    return F.col("actif") == F.lit("ACTIVE")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _current(spark: SparkSession, tables_dir: str, columns: list[str], paths: list[str] | None = None,
             **values: Column) -> DataFrame:
    return RunInputs(spark, tables_dir).current_values(columns, paths, **values)


def level_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per European level: current records, active ones, partner rows of the active ones."""
    partners = F.coalesce(F.size(elements(F.col("fiche"), "PARTENAIRES/PARTENAIRE")), F.lit(0))
    cur = _current(spark, tables_dir, ["nomenclature_europe_niveau", "actif"], rec.PARTNER_PATHS, partners=partners)
    return (cur.groupBy("nomenclature_europe_niveau")
            .agg(F.count("*").alias("records"), _count_if(_active()).alias("active_records"),
                 F.sum(F.when(_active(), F.col("partners")).otherwise(0)).cast("long").alias("partner_rows")))


def register_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records per register and recoded status."""
    cur = _current(spark, tables_dir, ["actif"])
    return cur.groupBy("register", "actif").agg(F.count("*").alias("records"))


def certifier_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per certifier SIRET: current records, active ones and its most frequent name.

    A current record holds at most one row per SIRET, so counting rows per (SIRET, name)
    and summing per SIRET gives distinct records; one chain of aggregations, one parse.
    """
    cur = _current(spark, tables_dir, ["actif"], rec.CERTIFIER_PATHS, entries=rec.certifier_entries(F.col("fiche")))
    rows = cur.select("actif", F.explode("entries").alias("c"))
    by_name = (rows.groupBy("c.siret_certificateur", "c.nom_certificateur")
               .agg(F.count("*").alias("n"), _count_if(_active()).alias("a")))
    named = F.when(F.col("nom_certificateur").isNotNull(), F.struct(-F.col("n"), F.col("nom_certificateur")))
    return (by_name.groupBy("siret_certificateur")
            .agg(F.sum("n").cast("long").alias("records"), F.sum("a").cast("long").alias("active_records"),
                 F.min_by("nom_certificateur", named).alias("nom_certificateur")))


def partner_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per digits-only partner SIRET: records, active records, rows and accreditation kinds.

    Each record adds one marked row per distinct SIRET to its partner rows.  Counting the
    marked rows gives distinct records in a single aggregation.
    """
    partners = F.transform(
        F.filter(rec.partner_entries(F.col("fiche")), lambda p: p.siret_partenaire.isNotNull()),
        lambda p: F.struct(siret_digits(p.siret_partenaire).alias("siret_digits"),
                           p.habilitation_partenaire.alias("habilitation"), F.lit(False).alias("record")))
    cur = _current(spark, tables_dir, ["actif"], rec.PARTNER_PATHS, partners=partners)
    once = F.transform(F.array_distinct("partners.siret_digits"), lambda s: F.struct(
        s.alias("siret_digits"), F.lit(None).cast("string").alias("habilitation"), F.lit(True).alias("record")))
    return (cur.select("actif", F.inline(F.concat("partners", once))).groupBy("siret_digits")
            .agg(_count_if(F.col("record")).alias("records"), _count_if(F.col("record") & _active()).alias("active_records"),
                 _count_if(~F.col("record")).alias("partner_rows"),
                 F.array_sort(F.collect_set("habilitation")).alias("habilitations")))


def top_partners(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k partners with the most active current records (a top-k report)."""
    reach = partner_reach(spark, tables_dir)
    top = reach.orderBy(F.col("active_records").desc(), F.col("records").desc(),
                        F.col("siret_digits").asc()).limit(k)
    # At most k rows remain, so ranking them in one partition is bounded.
    w = Window.orderBy(F.col("active_records").desc(), F.col("records").desc(), F.col("siret_digits").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "siret_digits",
                      "active_records", "records")


def rome_code_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupation code: records listing it, active ones, usual label, record numbers."""
    cur = _current(spark, tables_dir, ["actif"], rec.NESTED_PATHS["codes_rome"], codes=nested.rome_codes(F.col("fiche")))
    # The entries feed two aggregations; they are written once so that records are parsed once.
    e = materialize(cur.select("numero_fiche", "actif", F.inline("codes")), "rome_entries")
    counts = (e.groupBy("code")
              .agg(F.array_sort(F.collect_set("numero_fiche")).alias("numero_fiches"),
                   F.size(F.collect_set(F.when(_active(), F.col("numero_fiche")))).cast("long").alias("active_records"))
              .withColumn("records", F.size("numero_fiches").cast("long")))
    labels = (e.where(F.col("libelle").isNotNull()).groupBy("code", "libelle").agg(F.count("*").alias("n"))
              .groupBy("code").agg(F.min_by("libelle", F.struct(-F.col("n"), F.col("libelle"))).alias("libelle")))
    return counts.join(labels, "code", "left").select("code", "records", "active_records", "libelle",
                                                      "numero_fiches")


def nsf_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records per training-field code."""
    codes = F.transform(elements(F.col("fiche"), "CODES_NSF/NSF"), lambda x: clean_text(first(x.getField("CODE"))))
    cur = _current(spark, tables_dir, ["actif"], ["CODES_NSF"], codes=F.array_distinct(codes))
    e = cur.select("actif", F.explode("codes").alias("code")).where(F.col("code").isNotNull())
    return e.groupBy("code").agg(F.count("*").alias("records"), _count_if(_active()).alias("active_records"))


def _stats_entries(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    cur = _current(spark, tables_dir, columns, rec.NESTED_PATHS["statistiques"], entries=nested.promotion_stats(F.col("fiche")))
    return cur.select("numero_fiche", *columns, F.inline("entries"))


def promotion_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per promotion year: records reporting it, entries, graduates overall and by VAE."""
    e = _stats_entries(spark, tables_dir, [])
    return (e.groupBy("annee")
            .agg(F.count_distinct("numero_fiche").alias("records"), F.count("*").alias("entries"),
                 F.sum("certifies").cast("long").alias("certifies"),
                 F.sum("certifies_vae").cast("long").alias("certifies_vae")))


def insertion_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per European level: statistics entries and mean employment rates."""
    e = _stats_entries(spark, tables_dir, ["nomenclature_europe_niveau"])
    return (e.groupBy("nomenclature_europe_niveau")
            .agg(F.count("*").alias("entries"),
                 F.avg("insertion_6mois").cast("double").alias("avg_insertion_6mois"),
                 F.avg("insertion_2ans").cast("double").alias("avg_insertion_2ans")))


def registration_expiry_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active current records per month their registration ends (null when unreadable)."""
    cur = _current(spark, tables_dir, ["date_fin_enregistrement", "actif"])
    d = F.col("date_fin_enregistrement")
    ok = d.rlike(r"^(0[1-9]|[12][0-9]|3[01])/(0[1-9]|1[0-2])/[0-9]{4}\z")
    month = F.when(ok, F.concat(F.substring(d, 7, 4), F.lit("-"), F.substring(d, 4, 2)))
    return cur.where(_active()).groupBy(month.alias("month")).agg(F.count("*").alias("active_records"))


def route_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per access route: current records open through it, and the active ones (six rows)."""
    names = [n for n, _ in nested.ROUTES]
    wide = _current(spark, tables_dir, ["actif"], rec.NESTED_PATHS["voies_acces"],
                    **dict(zip(names, nested.route_flags(F.col("fiche")), strict=True)))
    sums = []
    for n in names:
        sums += [_count_if(F.col(n)).alias(f"{n}_open"), _count_if(F.col(n) & _active()).alias(f"{n}_active")]
    agg = wide.agg(*sums)
    rows = F.array(*[F.struct(F.lit(n).alias("route"), F.col(f"{n}_open").alias("open_records"),
                              F.col(f"{n}_active").alias("active_open_records")) for n in names])
    return agg.select(F.inline(rows))


def broken_equivalences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared equivalences whose target is not a current record."""
    cur = materialize(_current(spark, tables_dir, [], rec.NESTED_PATHS["correspondances"],
                               targets=nested.equivalences(F.col("fiche"))), "equivalences")
    edges = cur.select("numero_fiche", F.explode("targets").alias("target"))
    keys = cur.select(F.col("numero_fiche").alias("target"))
    return (edges.where(F.col("target") != F.col("numero_fiche"))
            .join(keys, "target", "left_anti").select("numero_fiche", "target").distinct())


def partner_siret_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner SIRETs of current records classed valid, formatted, missing or other."""
    cur = _current(spark, tables_dir, [], rec.PARTNER_PATHS, partners=rec.partner_entries(F.col("fiche")))
    p = cur.select("numero_fiche", F.explode("partners.siret_partenaire").alias("siret_partenaire"))
    s = F.col("siret_partenaire")
    cls = (F.when(s.isNull(), "missing").when(s.rlike(r"^[0-9]{14}\z"), "valid")
           .when(F.replace(s, F.lit(" "), F.lit("")).rlike(r"^[0-9]{14}\z"), "formatted")
           .otherwise("other"))
    return (p.groupBy(cls.alias("class"))
            .agg(F.count("*").alias("partner_rows"), F.count_distinct("numero_fiche").alias("records")))


def certifier_site_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Certifier SIRETs given more than one distinct website by the current records."""
    entries = F.transform(elements(F.col("fiche"), "CERTIFICATEURS/CERTIFICATEUR"), lambda e: F.struct(
        clean_text(first(e.getField("SIRET_CERTIFICATEUR"))).alias("siret"),
        clean_text(first(e.getField("SITE_INTERNET"))).alias("site")))
    cur = _current(spark, tables_dir, [], rec.CERTIFIER_PATHS, entries=entries)
    e = (cur.select("numero_fiche", F.inline("entries"))
         .where(F.col("siret").isNotNull() & F.col("site").isNotNull()))
    return (e.groupBy(F.col("siret").alias("siret_certificateur"))
            .agg(F.array_sort(F.collect_set("site")).alias("sites"),
                 F.count_distinct("numero_fiche").alias("records"))
            .where(F.size("sites") >= 2))


def csv_xml_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose title or raw status differs between the CSV export and the current XML."""
    cur = _current(spark, tables_dir, ["intitule"], ["ACTIF"], actif_xml=clean_text(element(F.col("fiche"), "ACTIF")))
    xml = cur.select("numero_fiche", F.col("intitule").alias("intitule_xml"), "actif_xml")
    csv = read_table(spark, tables_dir, "csv_fiches")

    def cleaned(c: str) -> Column:
        return clean_text(F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)))

    csv = csv.select("row_id", cleaned("Numero_Fiche").alias("numero_fiche"),
                     cleaned("Intitule").alias("intitule_csv"), cleaned("Actif").alias("actif_csv"))
    latest = (csv.where(F.col("numero_fiche").isNotNull()).groupBy("numero_fiche")
              .agg(F.max_by(F.struct("intitule_csv", "actif_csv"), "row_id").alias("c"))
              .select("numero_fiche", "c.*"))
    same = (F.col("intitule_xml").eqNullSafe(F.col("intitule_csv"))
            & F.col("actif_xml").eqNullSafe(F.col("actif_csv")))
    return (xml.join(latest, "numero_fiche").where(~same)
            .select("numero_fiche", "intitule_xml", "intitule_csv", "actif_xml", "actif_csv"))


def approx_partners_per_level(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per European level: exact current records and estimated distinct partner SIRETs.

    Records keep one row even without partners, and the first row of each is counted, so
    both figures come from one aggregation over one parse.
    """
    digits = F.transform(F.filter(rec.partner_entries(F.col("fiche")), lambda p: p.siret_partenaire.isNotNull()),
                         lambda p: siret_digits(p.siret_partenaire))
    cur = _current(spark, tables_dir, ["nomenclature_europe_niveau"], rec.PARTNER_PATHS, digits=digits)
    rows = cur.select("nomenclature_europe_niveau", F.posexplode_outer("digits").alias("at", "siret_digits"))
    return (rows.groupBy("nomenclature_europe_niveau")
            .agg(_count_if(F.coalesce("at", F.lit(0)) == 0).alias("records"),
                 F.approx_count_distinct("siret_digits", rsd).cast("double").alias("distinct_partners")))


def detail_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per detail column: non-null texts and approximate 50th, 90th, 99th percentile lengths."""
    from certreg.schemas import DETAIL_COLUMNS
    lengths = F.array(*[F.struct(F.lit(c).alias("column_name"), F.char_length(v).alias("len"))
                        for c, v in zip(DETAIL_COLUMNS, rec.fiche_columns(F.col("fiche"), DETAIL_COLUMNS), strict=True)])
    long = _current(spark, tables_dir, [], rec.paths_for(DETAIL_COLUMNS), lengths=lengths).select(F.inline("lengths"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    out = long.groupBy("column_name").agg(F.count("len").alias("non_null"), q.alias("q"))
    return out.select("column_name", "non_null", *[F.get("q", i).cast("int").alias(n)
                                                   for i, n in enumerate(["p50", "p90", "p99"])])


def equivalence_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of transitively equivalent record numbers, with the smallest as class name."""
    cur = materialize(_current(spark, tables_dir, [], rec.NESTED_PATHS["correspondances"],
                               targets=nested.equivalences(F.col("fiche"))), "equivalences")
    edges = cur.select(F.col("numero_fiche").alias("a"), F.explode("targets").alias("b"))
    nodes = cur.select(F.col("numero_fiche").alias("node"))
    comp = connected_components(spark, nodes, edges, new_run_dir(spark, "components"))
    sizes = per_key(comp, "component", F.count("*").alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("numero_fiche"), "component", "component_size")


def active_replacements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest active records that each inactive one's declared equivalences lead to, and in how many steps."""
    cur = materialize(_current(spark, tables_dir, ["actif"], rec.NESTED_PATHS["correspondances"],
                               targets=nested.equivalences(F.col("fiche"))), "equivalences")
    known = cur.select(F.col("numero_fiche").alias("b"))
    edges = cur.select(F.col("numero_fiche").alias("a"), F.explode("targets").alias("b")).join(known, "b", "left_semi")
    active = cur.where(_active()).select(F.col("numero_fiche").alias("node"))
    found = nearest_goals(spark, edges, active, new_run_dir(spark, "replacements"))
    return (cur.where(F.col("actif") == "INACTIVE").select("numero_fiche")
            .join(found.select(F.col("node").alias("numero_fiche"), F.col("goal").alias("replacement"), "steps"), "numero_fiche", "left"))


def near_duplicate_titles(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of current records whose title word sets have Jaccard similarity >= threshold."""
    cur = _current(spark, tables_dir, ["intitule"]).where(F.col("intitule").isNotNull())
    docs = materialize(cur.select(F.col("numero_fiche").alias("id"), word_set(F.col("intitule")).alias("words")),
                       "title_words")
    return jaccard_pairs(docs, threshold).select(F.col("id_a").alias("numero_a"), F.col("id_b").alias("numero_b"),
                                                 "similarity")
