"""Search tables, partner organisations, replacements and history against plain-Python computations."""

import collections
import json
import math
import os
import random
import re
import unicodedata

import pandas as pd
import pytest
from certreg.operators.graph import nearest_goals
from certreg.plans import history, organisations, search, sync
from certreg.plans.run import RunInputs
from certreg.schemas import FICHES_COLUMNS
from certreg.sinks.snapshot import SnapshotStore


def plain_words(text):
    """Letters and decimal digits of the decomposed text without its accents."""
    kept = "".join(c for c in unicodedata.normalize("NFD", text or "") if unicodedata.category(c) != "Mn").lower()
    return "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in kept).split()


def without_tags(text):
    out, at = [], 0
    while at < len(text):
        name = text[at + 1:at + 3].removeprefix("/")[:1]
        end = text.find(">", at) if text[at] == "<" and name.isascii() and name.isalpha() else -1
        out.append(" " if end >= 0 else text[at])
        at = end + 1 if end >= 0 else at + 1
    return "".join(out)


def test_nested_documents(spark, folder, scratch):
    got = {r.numero_fiche: r for r in search.search_documents(spark, folder).collect()}
    fiches, *children = (pd.read_parquet(os.path.join(folder, f"stored_{t}.parquet")).astype(object) for t in ("fiches", "certificateurs", "partenaires", "blocs"))
    assert set(got) == set(fiches.numero_fiche)
    for name, rows in zip(("certificateurs", "partenaires", "blocs"), children, strict=True):
        rows, want = rows.where(rows.notna(), None), collections.defaultdict(list)
        for r in rows.sort_values("id" if "id" in rows else "siret_certificateur").drop(columns="id", errors="ignore").to_dict("records"):
            want[r.pop("numero_fiche")].append(tuple(r.values()))
        for key, document in got.items():
            held = None if document[name] is None else [tuple(e) for e in document[name]]
            assert held == want[key] or sorted(held, key=repr) == sorted(want[key], key=repr) if want.get(key) else held is None
    row = spark.createDataFrame([("RNCP1", '[{"code": "A"}]', None)], "numero_fiche string, codes_rome string, statistiques string")
    search.write_documents(row, f"{scratch}/documents")
    assert [json.loads(r.value) for r in spark.read.text(f"{scratch}/documents").collect()] == [
        {"numero_fiche": "RNCP1", "codes_rome": [{"code": "A"}], "statistiques": None}]


def steps_from(edges, goals):
    """Nearest goals of every node by walking outwards from each."""
    after = collections.defaultdict(set)
    for a, b in edges:
        after[a].add(b)
    out = set()
    for start in {a for a, _ in edges} - goals:
        seen, level, steps = {start}, {start}, 0
        while level and not level & goals:
            level, steps = {b for a in level for b in after[a]} - seen, steps + 1
            seen |= level
        out |= {(start, goal, steps) for goal in level & goals}
    return out


@pytest.mark.parametrize("local", [200_000, 5])
def test_nearest_goals_on_random_graphs(spark, scratch, local):
    r = random.Random(3)
    edges = [(f"n{r.randrange(60)}", f"n{r.randrange(60)}") for _ in range(70)] + [("x", "x"), ("x", "y"), ("y", "x")]
    goals = {f"n{i}" for i in range(0, 60, 7)}
    got = nearest_goals(spark, spark.createDataFrame(edges, "a string, b string"), spark.createDataFrame([(g,) for g in goals], "node string"), scratch, local)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == steps_from(edges, goals)


def test_long_chains_need_few_jobs(spark, scratch):
    edges = [(f"n{i}", f"n{i + d}") for i in range(1000) for d in (1, -1)]
    got = nearest_goals(spark, spark.createDataFrame(edges, "a string, b string"), spark.createDataFrame([("n1000",)], "node string"), scratch)
    assert {r.node: r.steps for r in got.collect()} == {f"n{i}": 1000 - i for i in range(1000)}


def usable(siret):
    digits = re.sub("[^0-9]", "", siret or "")
    return digits if len(digits) == 14 else None


def by_name(rows):
    known = collections.defaultdict(set)
    for name, siret in rows:
        if name is not None and usable(siret):
            known[name.lower()].add(usable(siret))
    return {name: min(sirets) for name, sirets in known.items() if len(sirets) == 1}


def test_partner_sirets_are_completed_by_name(spark, folder):
    rows = sync.explode_partners(spark, folder).collect()
    known = by_name((r.nom_partenaire, r.siret_partenaire) for r in rows)
    want = set()
    for r in rows:
        own, named = usable(r.siret_partenaire), known.get((r.nom_partenaire or "").lower()) if r.nom_partenaire is not None else None
        want.add((r.id, r.numero_fiche, r.nom_partenaire, r.siret_partenaire, own or named, "own" if own else "name" if named else "none"))
    got = [tuple(r) for r in organisations.partner_siret_repair(spark, folder).collect()]
    assert len(got) == len(rows) and set(got) == want


def test_accreditation_changes(spark, folder):
    run = RunInputs(spark, folder)
    stored = [(r.numero_fiche, r.nom_partenaire, r.siret_partenaire, r.habilitation_partenaire) for r in run.table("stored_partenaires").collect()]
    new = [(r.numero_fiche, r.nom_partenaire, r.siret_partenaire, r.habilitation_partenaire) for r in sync.explode_partners(spark, folder).collect()]
    known, delivered = by_name((r[1], r[2]) for r in stored + new), {r.numero_fiche for r in run.keyed([]).select("numero_fiche").collect()}

    def held(rows):
        out = collections.defaultdict(set)
        for key, name, siret, kind in rows:
            organisation = usable(siret) or (known.get(name.lower(), name.lower()) if name is not None else None)
            if organisation is not None:
                out[key, organisation] |= {kind} - {None}
        return out

    before, after, want = held(stored), held(new), {}
    for pair in {*before, *after}:
        a, b = (sorted(side[pair]) if pair in side else None for side in (before, after))
        if a != b:
            want[pair] = ("granted" if a is None else "withdrawn" if b is None else "changed", a, b, pair[0] in delivered)
    rows = organisations.accreditation_changes(spark, folder).collect()
    assert len(rows) == len(want) and {(r[0], r[1]): tuple(r[2:]) for r in rows} == want


def test_versions_follow_consecutive_exports(spark, scratch):
    """Made-up exports: record A changes, goes back and is left out once; B appears late."""
    xml = "<FICHE><NUMERO_FICHE>{}</NUMERO_FICHE><INTITULE>{}</INTITULE></FICHE>"
    held = [(0, "A", "x"), (1, "A", "x"), (1, "A", "y"), (2, "A", "y"), (2, "B", "b"), (4, "A", "y"), (4, "B", "b"), (9, "A", "z")]
    spark.createDataFrame([(i, e, xml.format(k, t)) for i, (e, k, t) in enumerate(held)] + [(90, 3, xml.format("C", "c"))],
                          "record_id long, export_id long, record_xml string").write.parquet(f"{scratch}/fiche_xml.parquet")
    days = {0: "2026-01-01", 1: "2026-01-02", 2: "2026-01-03", 3: "2026-01-04", 4: "2026-01-05"}
    catalog = [(i, f"export-fiches-rncp-v4-1-{d}.zip") for i, d in days.items()] + [(9, "other"), (7, "export-fiches-rncp-v4-1-2026-01-09")]
    spark.createDataFrame(catalog, "resource_pos long, title string").write.parquet(f"{scratch}/export_catalog.parquet")
    store = SnapshotStore(spark, f"{scratch}/out")
    got = sorted(tuple(r)[1:6] for r in history.certification_history(spark, scratch, store).collect())
    assert got == [("A", 1, "2026-01-01", "2026-01-02", "x"), ("A", 2, "2026-01-02", "2026-01-04", "y"), ("A", 3, "2026-01-05", None, "y"),
                   ("B", 1, "2026-01-03", "2026-01-04", "b"), ("B", 2, "2026-01-05", None, "b"), ("C", 1, "2026-01-04", "2026-01-05", "c")]
    assert set(FICHES_COLUMNS) <= set(store.read("certification_history").columns)
