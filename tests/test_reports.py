"""Reports over current records against plain-Python computations on the same tables."""

import collections
import itertools
import os
import re

import pandas as pd
from pyspark.sql import functions as F
from certreg.functions.text import MISSING_TOKENS


def _rows(df):
    return sorted((tuple(x) if not isinstance(x, list) else tuple(x) for x in r) for r in df.collect())


def _active(c):
    return c["flat"]["actif"] == "ACTIVE"


def test_jaccard_pairs_with_many_copies(spark):
    from certreg.operators.similarity import jaccard_pairs, word_set
    # Made-up titles: a block of identical copies, near copies and unrelated ones.
    titles = ([("c%03d" % i, "Gestion de la paie") for i in range(40)]
              + [("n1", "gestion de la PAIE avancee"), ("n2", "Gestion  de la paie"), ("u1", "Cuisine")])
    df = spark.createDataFrame(titles, "id string, t string").select("id", word_set(F.col("t")).alias("words"))
    got = {(r.id_a, r.id_b): r.similarity for r in jaccard_pairs(df, 0.8).collect()}
    words = {i: set(t.lower().split()) for i, t in titles}
    want = {}
    for a, b in itertools.combinations(sorted(words), 2):
        j = len(words[a] & words[b]) / len(words[a] | words[b])
        if j >= 0.8:
            want[(a, b)] = j
    assert set(got) == set(want) and all(abs(got[p] - want[p]) < 1e-12 for p in want)


def test_components_of_a_long_chain_and_a_hub(spark, scratch):
    from certreg.operators.graph import connected_components
    chain = [("n%04d" % i, "n%04d" % (i + 1)) for i in range(300)]
    hub = [("h", "x%04d" % i) for i in range(500)]
    edges = spark.createDataFrame(chain + hub, "a string, b string")
    nodes = spark.createDataFrame([("lonely",)], "node string")
    got = {r.node: r.component for r in connected_components(spark, nodes, edges, os.path.join(scratch, "cc")).collect()}
    assert got["lonely"] == "lonely"
    assert {got["n%04d" % i] for i in range(301)} == {"n0000"}
    assert {got["x%04d" % i] for i in range(500)} | {got["h"]} == {"h"}
