"""Declared shapes: the FICHE element tree and the published table schemas.

The XML tree lists every tag the jobs read.  Each element is declared as an array so
that the first occurrence of a repeated tag can be taken (Spark keeps the last one for
a scalar field).  Unknown tags are ignored by the parser and missing ones become null.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Element tree of one FICHE record: a tag maps to None for a text leaf, or to the
# tree of its children.
FICHE_TREE: dict = {
    "ID_FICHE": None,
    "NUMERO_FICHE": None,
    "INTITULE": None,
    "ABREGE": {"CODE": None, "LIBELLE": None},
    "NOMENCLATURE_EUROPE": {"NIVEAU": None, "LIBELLE": None},
    "ACCESSIBLE_NOUVELLE_CALEDONIE": None,
    "ACCESSIBLE_POLYNESIE_FRANCAISE": None,
    "DATE_DERNIER_JO": None,
    "DATE_DECISION": None,
    "DATE_FIN_ENREGISTREMENT": None,
    "DATE_EFFET": None,
    "TYPE_ENREGISTREMENT": None,
    "VALIDATION_PARTIELLE": None,
    "ACTIF": None,
    "ACTIVITES_VISEES": None,
    "CAPACITES_ATTESTEES": None,
    "SECTEURS_ACTIVITE": None,
    "TYPE_EMPLOI_ACCESSIBLES": None,
    "REGLEMENTATIONS_ACTIVITES": None,
    "OBJECTIFS_CONTEXTE": None,
    "PREREQUIS_ENTREE_FORMATION": None,
    "SI_JURY_FI": {"ACTIF": None, "COMPOSITION": None},
    "SI_JURY_CA": {"ACTIF": None, "COMPOSITION": None},
    "SI_JURY_FC": {"ACTIF": None, "COMPOSITION": None},
    "SI_JURY_CQ": {"ACTIF": None, "COMPOSITION": None},
    "SI_JURY_CL": {"ACTIF": None, "COMPOSITION": None},
    "SI_JURY_VAE": {"ACTIF": None, "COMPOSITION": None},
    "STATISTIQUES_PROMOTIONS": {
        "STATISTIQUES_PROMOTION": {
            "ANNEE": None,
            "NOMBRE_CERTIFIES": None,
            "NOMBRE_CERTIFIES_VAE": None,
            "TAUX_INSERTION_GLOBAL_6MOIS": None,
            "TAUX_INSERTION_METIER_2ANS": None,
        }
    },
    "CODES_ROME": {"ROME": {"CODE": None, "LIBELLE": None}},
    "CODES_NSF": {"NSF": {"CODE": None, "INTITULE": None}},
    "CORRESPONDANCES": {"CORRESPONDANCE": {"DESTINATION": {"NUMERO_FICHE": None}}},
    "PUBLICATION_DECRET_GENERAL": {"PUBLICATION_JO": {"TITRE": None, "DATE_PUBLICATION_JO": None}},
    "PUBLICATION_DECRET_CREATION": {"PUBLICATION_JO": {"TITRE": None, "DATE_PUBLICATION_JO": None}},
    "PUBLICATION_DECRET_AUTRE": {"PUBLICATION_JO": {"TITRE": None, "DATE_PUBLICATION_JO": None}},
    "DATE_LIMITE_DELIVRANCE": None,
    "DUREE_ENREGISTREMENT": None,
    "LIEN_URL_DESCRIPTION": None,
    "CERTIFICATEURS": {
        "CERTIFICATEUR": {"SIRET_CERTIFICATEUR": None, "NOM_CERTIFICATEUR": None, "SITE_INTERNET": None}
    },
    "PARTENAIRES": {
        "PARTENAIRE": {"NOM_PARTENAIRE": None, "SIRET_PARTENAIRE": None, "HABILITATION_PARTENAIRE": None}
    },
    "BLOCS_COMPETENCES": {
        "BLOC_COMPETENCES": {"CODE": None, "LIBELLE": None, "LISTE_COMPETENCES": None, "MODALITES_EVALUATION": None}
    },
}


def _prune(tree: dict, paths: list[list[str]]) -> dict:
    out: dict = {}
    for path in paths:
        node, sub = tree, out
        for i, tag in enumerate(path):
            if node is None or tag not in node:
                raise KeyError(f"unknown FICHE path: {'/'.join(path)}")
            child = node[tag]
            if i == len(path) - 1:
                # A leaf, or a whole element with its full subtree.
                sub[tag] = child
            else:
                if sub.get(tag) is None:
                    sub[tag] = {}
                sub, node = sub[tag], child
    return out


def _to_type(tree: dict) -> T.StructType:
    fields = []
    for tag, child in tree.items():
        inner = T.StringType() if child is None else _to_type(child)
        fields.append(T.StructField(tag, T.ArrayType(inner, True), True))
    return T.StructType(fields)


def fiche_schema(paths: list[str] | None = None) -> T.StructType:
    """Read schema for FICHE elements, limited to ``paths`` ("A/B/C"; all tags when None).

    Narrow schemas keep the XML parser from materialising values a job never uses.
    """
    if paths is None:
        return _to_type(FICHE_TREE)
    return _to_type(_prune(FICHE_TREE, [p.split("/") for p in paths]))


# Columns of the published fiches table, in published order.
FICHES_COLUMNS = [
    "numero_fiche", "id_fiche", "intitule", "abrege_libelle", "abrege_intitule",
    "nomenclature_europe_niveau", "nomenclature_europe_intitule",
    "accessible_nouvelle_caledonie", "accessible_polynesie_francaise",
    "date_dernier_jo", "date_decision", "date_fin_enregistrement", "date_effet",
    "type_enregistrement", "validation_partielle", "actif",
    "activites_visees", "capacites_attestees", "secteurs_activite", "type_emploi_accessibles",
    "reglementations_activites", "objectifs_contexte", "prerequis_entree_formation",
    "voies_acces", "composition_jury", "statistiques", "codes_rome", "correspondances",
    "publications_jo", "date_limite_delivrance", "duree_enregistrement", "lien_url_description",
]

# The seven long detail texts of a record.
DETAIL_COLUMNS = [
    "activites_visees", "capacites_attestees", "secteurs_activite", "type_emploi_accessibles",
    "reglementations_activites", "objectifs_contexte", "prerequis_entree_formation",
]

# Columns the current sync added to an older fiches table (text first, then JSON).
EVOLVED_COLUMNS = DETAIL_COLUMNS + [
    "composition_jury", "date_limite_delivrance", "duree_enregistrement", "lien_url_description",
    "voies_acces", "statistiques", "codes_rome", "correspondances", "publications_jo",
]

# The 16 columns of the CSV standard export, as headed in the file.
CSV_FICHES_COLUMNS = [
    "Id_Fiche", "Numero_Fiche", "Intitule", "Abrege_Libelle", "Abrege_Intitule",
    "Nomenclature_Europe_Niveau", "Nomenclature_Europe_Intitule", "Accessible_Nouvelle_Caledonie",
    "Accessible_Polynesie_Francaise", "Date_dernier_jo", "Date_Decision", "Date_Fin_Enregistrement",
    "Date_Effet", "Type_Enregistrement", "Validation_Partielle", "Actif",
]
CSV_CERTIFIERS_COLUMNS = ["Numero_Fiche", "Siret_Certificateur", "Nom_Certificateur"]
CSV_PARTNERS_COLUMNS = ["Numero_Fiche", "Nom_Partenaire", "Siret_Partenaire", "Habilitation_Partenaire"]
CSV_BLOCKS_COLUMNS = ["Numero_Fiche", "Bloc_Competences_Code", "Bloc_Competences_Libelle"]


def _strings(names: list[str]) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


FICHES_SCHEMA = T.StructType(_strings(FICHES_COLUMNS))
CERTIFIERS_SCHEMA = T.StructType(
    _strings(["numero_fiche", "siret_certificateur", "nom_certificateur", "site_internet"])
)
PARTNERS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True)]
    + _strings(["numero_fiche", "nom_partenaire", "siret_partenaire", "habilitation_partenaire"])
)
BLOCKS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True)]
    + _strings(["numero_fiche", "bloc_competences_code", "bloc_competences_libelle",
                "liste_competences", "modalites_evaluation"])
)
SYNC_STATUS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("synced_at", T.TimestampType(), True),
    T.StructField("fiches", T.LongType(), True),
    T.StructField("certificateurs", T.LongType(), True),
    T.StructField("partenaires", T.LongType(), True),
    T.StructField("blocs", T.LongType(), True),
    T.StructField("duration_seconds", T.LongType(), True),
    T.StructField("source", T.StringType(), True),
])

# Published tables and their declared schemas.
TABLE_SCHEMAS = {
    "stored_fiches": FICHES_SCHEMA,
    "stored_certificateurs": CERTIFIERS_SCHEMA,
    "stored_partenaires": PARTNERS_SCHEMA,
    "stored_blocs": BLOCKS_SCHEMA,
    "sync_status": SYNC_STATUS_SCHEMA,
}
