"""Nested values of a record: access routes, statistics, codes, equivalences, publications.

Each function maps a parsed FICHE struct column to an array or struct column with
higher-order functions (transform / filter / array_sort), so no row leaves the JVM and
nothing shuffles.  A list that ends up empty is returned as null, as published.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from certreg.functions.text import clean_text, digits_to_int, format_date, raw_text
from certreg.functions.xml import element, elements, first

# Access routes: published flag name and the jury element describing it, in priority order
# (initial training, apprenticeship, continuing training, qualification contract,
# free candidate, prior-learning validation).
ROUTES = [
    ("fi", "SI_JURY_FI"),
    ("ca", "SI_JURY_CA"),
    ("fc", "SI_JURY_FC"),
    ("cq", "SI_JURY_CQ"),
    ("cl", "SI_JURY_CL"),
    ("vae", "SI_JURY_VAE"),
]

# Decree groups of official-journal publications, in published order.
DECREES = ["PUBLICATION_DECRET_GENERAL", "PUBLICATION_DECRET_CREATION", "PUBLICATION_DECRET_AUTRE"]


def non_empty(arr: Column) -> Column:
    """The array, or null when it is null or empty."""
    return F.when(F.size(arr) > 0, arr)


def route_flags(rec: Column) -> list[Column]:
    """Six booleans, true when SI_JURY_xx/ACTIF is exactly 'Oui'."""
    return [
        F.coalesce(clean_text(element(rec, f"{tag}/ACTIF")) == F.lit("Oui"), F.lit(False)).alias(name)
        for name, tag in ROUTES
    ]


def access_routes(rec: Column) -> Column:
    """Struct of the six route flags, or null when no route is open."""
    flags = route_flags(rec)
    any_open = flags[0]
    for f in flags[1:]:
        any_open = any_open | f
    return F.when(any_open, F.struct(*flags))


def jury_composition(rec: Column) -> Column:
    """First non-blank jury composition in route order, even from a closed route."""
    return F.coalesce(*[clean_text(element(rec, f"{tag}/COMPOSITION")) for _, tag in ROUTES])


def promotion_stats(rec: Column) -> Column:
    """Yearly statistics with a year, digit-only integers, sorted by year (text) descending.

    Equal years keep document order: the comparator falls back on the entry position.
    """
    entries = elements(rec, "STATISTIQUES_PROMOTIONS/STATISTIQUES_PROMOTION")

    def measure(e: Column, tag: str) -> Column:
        return digits_to_int(clean_text(first(e.getField(tag))))

    mapped = F.transform(entries, lambda e, i: F.struct(
        clean_text(first(e.getField("ANNEE"))).alias("annee"),
        measure(e, "NOMBRE_CERTIFIES").alias("certifies"),
        measure(e, "NOMBRE_CERTIFIES_VAE").alias("certifies_vae"),
        measure(e, "TAUX_INSERTION_GLOBAL_6MOIS").alias("insertion_6mois"),
        measure(e, "TAUX_INSERTION_METIER_2ANS").alias("insertion_2ans"),
        i.alias("pos"),
    ))
    kept = F.filter(mapped, lambda x: x.annee.isNotNull())
    ordered = F.array_sort(kept, lambda a, b: (
        F.when(a.annee > b.annee, -1).when(a.annee < b.annee, 1)
        .when(a.pos < b.pos, -1).when(a.pos > b.pos, 1).otherwise(0)))
    out = F.transform(ordered, lambda x: F.struct(
        x.annee.alias("annee"), x.certifies.alias("certifies"), x.certifies_vae.alias("certifies_vae"),
        x.insertion_6mois.alias("insertion_6mois"), x.insertion_2ans.alias("insertion_2ans")))
    return non_empty(out)


def rome_codes(rec: Column) -> Column:
    """(code, libelle) of each ROME entry that has a code, document order, repeats kept."""
    entries = elements(rec, "CODES_ROME/ROME")
    mapped = F.transform(entries, lambda e: F.struct(
        clean_text(first(e.getField("CODE"))).alias("code"),
        clean_text(first(e.getField("LIBELLE"))).alias("libelle"),
    ))
    return non_empty(F.filter(mapped, lambda x: x.code.isNotNull()))


def raw_rome_codes(rec: Column) -> Column:
    """Raw (code, libelle) of every ROME entry, unfiltered; null when there is none."""
    entries = elements(rec, "CODES_ROME/ROME")
    return non_empty(F.transform(entries, lambda e: F.struct(
        raw_text(first(e.getField("CODE"))).alias("code"),
        raw_text(first(e.getField("LIBELLE"))).alias("libelle"),
    )))


def nsf_codes(rec: Column) -> Column:
    """Raw (code, intitule) of every NSF entry, unfiltered; null when there is none."""
    entries = elements(rec, "CODES_NSF/NSF")
    return non_empty(F.transform(entries, lambda e: F.struct(
        raw_text(first(e.getField("CODE"))).alias("code"),
        raw_text(first(e.getField("INTITULE"))).alias("intitule"),
    )))


def equivalences(rec: Column) -> Column:
    """Distinct declared equivalent record numbers in first-seen order; self-references stay."""
    entries = elements(rec, "CORRESPONDANCES/CORRESPONDANCE")
    values = F.transform(entries, lambda e: clean_text(element(e, "DESTINATION/NUMERO_FICHE")))
    return non_empty(F.array_distinct(F.array_compact(values)))


def publications(rec: Column) -> Column:
    """Publications of the general, creation then other decrees; needs a title; French dates."""
    groups = []
    for decree in DECREES:
        entries = elements(rec, f"{decree}/PUBLICATION_JO")
        mapped = F.transform(entries, lambda e: F.struct(
            clean_text(first(e.getField("TITRE"))).alias("titre"),
            format_date(clean_text(first(e.getField("DATE_PUBLICATION_JO")))).alias("date"),
        ))
        groups.append(F.coalesce(F.filter(mapped, lambda x: x.titre.isNotNull()),
                                 F.array().cast("array<struct<titre:string,date:string>>")))
    return non_empty(F.concat(*groups))


def json_text(c: Column) -> Column:
    """JSON text of a nested value with null members written out; SQL null stays null."""
    return F.to_json(c, {"ignoreNullFields": "false"})
