"""A small hand-written export with the awkward cases: padding, repeats, empty elements."""

import json

import pytest

from certreg.operators import records as rec
from certreg.plans import sync as S
from tests_support import GOLDEN

@pytest.fixture(scope="module")
def keyed(spark):
    rows = [(0, i + 1, 0, "RNCP", x) for i, x in enumerate(GOLDEN)]
    df = spark.createDataFrame(rows, "reg_rank int, record_id long, export_id long, register string, record_xml string")
    return rec.keyed_records(df.repartition(3), S.ALL_RUN_PATHS)


def test_flattened_values(keyed):
    flat = {r["numero_fiche"]: r for r in
            (x.asDict() for x in keyed.select(*rec.fiche_columns(keyed.fiche)).collect())}
    assert set(flat) == {"RNCP1", "RS2"}
    a, b = flat["RNCP1"], flat["RS2"]
    assert (a["id_fiche"], a["intitule"], a["abrege_libelle"], a["abrege_intitule"]) == ("001", "Pâtissier", "CAP", "Certificat")
    assert (a["date_decision"], a["date_effet"], a["actif"], b["actif"]) == ("45/13/2024", "01/02/2020", "ACTIVE", "oui")
    assert a["activites_visees"] == "<p>Cuire</p>"
    assert json.loads(a["voies_acces"]) == {"fi": False, "ca": False, "fc": False, "cq": False, "cl": False, "vae": True}
    assert a["composition_jury"] == "Jury A"
    assert [(s["annee"], s["certifies"]) for s in json.loads(a["statistiques"])] == [("2022", None), ("2020", 7), ("2020", 0)]
    assert json.loads(a["codes_rome"]) == [{"code": "D1104", "libelle": None}]
    assert json.loads(a["correspondances"]) == ["RS9", "RS2"]
    assert json.loads(a["publications_jo"]) == [{"titre": "A", "date": "04/03/2019"}, {"titre": "B", "date": None}]
    assert all(b[c] is None for c in ["voies_acces", "statistiques", "codes_rome", "correspondances", "publications_jo"])


def test_children_and_totals(keyed):
    certs = sorted(tuple(r)[3:] for r in S.certifier_rows(keyed).collect())
    assert certs == [("RNCP1", "", "X", None), ("RNCP1", "01", "First", None)]
    partners = sorted(tuple(r) for r in S.partner_table(keyed).collect())
    assert partners == [(1, "RNCP1", "P", "012 345", None), (2, "RNCP1", "P", "012 345", None),
                        (3, "RNCP1", None, None, None)]
    assert [tuple(r) for r in S.block_table(keyed).collect()] == [(1, "RNCP1", "BC01", "Bases", None, None)]
    assert tuple(S.parse_totals(keyed).first()) == (2, 2, 3, 1)


def test_malformed_record_fails(spark):
    df = spark.createDataFrame([(0, 1, 0, "RNCP", "<FICHE><NUMERO_FICHE>RNCP1</FICHE>")],
                               "reg_rank int, record_id long, export_id long, register string, record_xml string")
    with pytest.raises(Exception):
        rec.keyed_records(df, ["NUMERO_FICHE"]).collect()


def test_tags_are_case_sensitive(spark):
    df = spark.createDataFrame([(0, 1, 0, "RNCP", "<FICHE><numero_fiche>low</numero_fiche></FICHE>")],
                               "reg_rank int, record_id long, export_id long, register string, record_xml string")
    assert rec.keyed_records(df, ["NUMERO_FICHE"]).count() == 0
