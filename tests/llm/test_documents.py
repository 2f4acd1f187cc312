"""Operators on documents against brute force.  All texts here are made up for the tests."""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from certreg.llm import likelihood, near_copies, packing, passages, quality, templates
from certreg.llm.fm_index import FMIndex
from certreg.llm.tables import split_by_keys
from certreg.llm.words import words

WORD = re.compile("[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(n, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices("ka lo mi ren ta é".split(), k=3)) for _ in range(n))


def corpus():
    """Copies, near copies, shared passages, repeats within one text, and odd rows."""
    base, passage = prose(200, 1), prose(70, 2)
    rows = [(1, base), (2, base), (3, base.upper()), (4, None), (5, ""), (6, " \n\t"), (7, "one two"), (8, "One  two"), (9, passage * 2)]
    for i in range(10, 30):
        near = base.split()
        for at in random.Random(i).sample(range(200), i - 9):
            near[at] = f"x{i}"
        rows += [(i, " ".join(near)), (i + 100, f"{prose(40, i)}\n{passage}\xa0{prose(30, i + 50)}")]
    return [*rows, (200, prose(60_000, 3)), (2, base)]


def test_words_are_runs_between_ascii_white_space():
    texts = [t for _, t in corpus()]
    found = [[w.data[a:b].tobytes().decode() for a, b in zip(w.starts[w.first[i]:w.first[i + 1]], w.ends[w.first[i]:w.first[i + 1]], strict=True)]
             for w in words(pa.array(texts), size=900) for i in range(len(w.first) - 1)]
    assert found == [WORD.findall(t or "") for t in texts]


def test_near_copies_match_all_pairs(documents):
    rows = corpus()
    sets = {}
    for i, text in rows:
        w = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_copies.near_copy_groups(documents(rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_signatures_estimate_similarity():
    a, b = np.arange(900, dtype=np.uint64), np.arange(300, 1200, dtype=np.uint64)
    signature = near_copies.superminhash(np.repeat([0, 1], 900), np.r_[a, b], 2, 256)
    assert abs((signature[0] == signature[1]).mean() - 0.5) < 0.1


def test_index_finds_the_least_owner_of_every_window():
    r = np.random.default_rng(0)
    text = r.integers(1, 4, 400)
    text[[99, 199, 299, 399]] = 0
    owner = np.repeat([5, 2, 9, 4], 100)
    pattern = np.r_[text[210:240], r.integers(1, 4, 60), text[20:60]]
    place, found = FMIndex(text, owner, 8).least_owners(pattern, np.array([0]), np.array([len(pattern)]))
    want = {}
    for i in range(len(pattern) - 7):
        held = [owner[j] for j in range(393) if (text[j:j + 8] == pattern[i:i + 8]).all()]
        if held:
            want[i] = min(held)
    assert dict(zip(place.tolist(), found.tolist(), strict=True)) == want


@pytest.mark.parametrize("crowd", [2000, 1])
def test_repeated_passages_match_brute_force(documents, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    rows = corpus()
    held, first, want = {i: WORD.findall(t or "") for i, t in rows}, {}, {}
    for i in sorted(held):
        gone = set()
        for j in range(len(held[i]) - 49):
            if first.setdefault(tuple(held[i][j:j + 50]), i) < i:
                gone.update(range(j, j + 50))
        want[i] = [w for j, w in enumerate(held[i]) if j not in gone]
    got = passages.cut_repeats(documents(rows)).collect()
    assert len(got) == len(rows)
    assert {r.row.doc_id: WORD.findall(r.text or "") for r in got} == want
    left = passages.without_repeats(documents(rows))
    assert left.columns == documents(rows).columns
    assert {r.doc_id for r in left.collect()} == {i for i in held if want[i] or not held[i]}


def test_a_common_notice_is_not_searched_once_per_document(documents, monkeypatch):
    search, notice = passages._search, prose(60, 1)

    def search_few(stretches):
        assert len(stretches) < 50
        return search(stretches)

    monkeypatch.setattr(passages, "CROWD", 20)
    monkeypatch.setattr(passages, "_search", search_few)
    rows = documents([(i, f"{prose(40, i + 2)} a{i} {notice} b{i} {prose(40, i + 500)}") for i in range(60)])
    assert {r.row.doc_id: r.n_removed for r in passages.cut_repeats(rows).collect()} == {i: 60 * (i > 0) for i in range(60)}


def test_very_long_white_space_is_packed(documents, tokenizers):
    rows = documents([(1, "a" + " " * 999_999), (2, "\n" * 999_999 + "b"), (3, "c")])
    got = packing.pack(rows, os.path.join(tokenizers, "byte_bpe_50k.tiktoken")).groupBy("doc_id").agg({"length": "sum"}).collect()
    assert {r[0] for r in got} == {1, 2, 3} and all(r[1] > 400_000 for r in got if r[0] < 3)


def test_columns_of_any_name_keep_their_values(spark):
    rows = spark.createDataFrame([(1, 5, "x", 7), (2, 6, "y", 8)], "doc_id long, at long, `a.b` string, bits long")
    some, others = split_by_keys(rows, rows.where("doc_id = 1"), "doc_id")
    assert sorted(map(tuple, some.unionByName(others).collect())) == [(1, 5, "x", 7), (2, 6, "y", 8)]


def test_pieces_restore_every_document(documents, tokenizers):
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    rows = [*corpus()[:-1], (300, "a<|endoftext|>b  　漢字 I'll 12,5\r\n")]
    got = packing.pack(documents(rows), os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), window=64).collect()
    for i, text in dict(rows).items():
        pieces = sorted({(r.start, bytes(r.ids)) for r in got if r.doc_id == i})
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u2").tolist() == [*exact.encode(text or "", add_special_tokens=False).ids, 1]
    places = sorted((r.sequence_id * 64 + r.offset, r.length) for r in got)
    assert [p for p, _ in places] == np.cumsum([0, *(n for _, n in places)]).tolist()[:-1]


def test_changed_questions_are_found_if_they_change_consistently(spark, documents):
    ask = "If Mary has {} apples and gives {} of them to Tom, how many {} does Mary carry home when Tom is gone?"
    items = spark.createDataFrame([(1, ask.format(12, 5, "kg")), (2, None), (3, "too short")], "item_id long, text string")
    other = ask.format(40, 7, "pounds").replace("Mary", "Anna").replace("Tom", "Paul")
    rows = [(1, prose(50, 1) + " " + ask.format(12, 5, "kg") + " " + prose(9, 2)), (2, f"x {other} y"),
            (3, other.replace("Anna carry", "Lisa carry")), (4, prose(500, 3)), (5, None), (6, ""), (7, "too short")]
    found = templates.find_questions(documents(rows), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1)}
    kept = templates.without_questions(documents(rows), items)
    assert kept.columns == documents(rows).columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 7}


def test_questions_are_found_with_more_or_fewer_words(spark, documents):
    ask = "how many red apples does the old farmer {} carry to the market each day if he sells {} of them and eats the rest at home"
    items = spark.createDataFrame([(1, ask.format("Tom", "5"))], "item_id long, text string")
    rows = [(1, ask.format("Uncle Tom", "1 000")), (2, ask.format("Tom", "5").replace("market", "big market")), (3, prose(90, 1))]
    assert {r.doc_id for r in templates.find_questions(documents(rows), items).collect()} == {1, 2}


def test_questions_are_found_in_any_case(spark, documents):
    ask = "Does Mary meet Tom in Paris? Élodie and Paul say No. When Anna asks Lisa, Mark nods."
    items = spark.createDataFrame([(1, ask)], "item_id long, text string")
    found = templates.find_questions(documents([(1, ask.lower()), (2, ask.upper()), (3, ask)]), items).collect()
    assert {(r.doc_id, r.share) for r in found} == {(1, 1.0), (2, 1.0), (3, 1.0)}


def test_a_phrase_of_very_many_questions_costs_little():
    shared = "what is the right answer to the question that the teacher asks the class about"
    asks = [f"{shared} {prose(12, i)} {i}?" for i in range(20_000)]
    questions = templates.Questions(list(range(len(asks))), pa.array(asks), 0.75)
    text = " ".join([*asks[:800], *[shared] * 300])
    tracemalloc.start()
    found = {item for w in words(pa.array([text])) for _, item, *_ in questions.find(w)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == set(range(800)) and peak < 1 << 30


def test_quality_is_learned_from_labels(spark, documents):
    good = [(i, prose(40, i).capitalize() + ".") for i in range(60)]
    bad = [(i, " ".join(f"{w}!!" for w in prose(40, i).upper().split())) for i in range(60, 120)]
    rows = documents([*good, *bad, (500, None), (501, ""), (1, good[1][1])])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(None, 1), (999, None)], "doc_id long, quality int")
    score = {r.doc_id: r.score for r in quality.score_documents(rows, labels).collect()}
    assert all((score[i] >= 0.5) == (i < 60) for i in range(120)) and score[500] == score[501]
    kept = quality.good_documents(rows, labels)
    assert kept.columns == rows.columns and set(range(60)) == {r.doc_id for r in kept.collect() if r.doc_id < 500}
    assert {r.score for r in quality.score_documents(rows, labels.where("quality = 1")).collect()} == {0.5}


def test_likely_neighbours_score_higher(documents):
    rows = [(i, "red fox runs home " * 60) for i in range(40)] + [(90, "home red runs fox fox home " * 40), (91, None), (92, "")]
    docs = documents(rows)
    net = likelihood.train(docs)
    got = {r.doc_id: r for r in likelihood.score_documents(docs, net).collect()}
    assert got[0].mean_log_probability > got[90].mean_log_probability
    assert got[91].n_words == got[92].n_words == 0 and got[91].mean_log_probability is None
    slope_of = lambda net: likelihood.log_probabilities(net, *net.classes(next(words(pa.array([rows[0][1]]))))).sum()
    assert slope_of(net) < 0


@pytest.mark.parametrize("known", [1_000_000, 0])
def test_rare_words_of_one_form_score_by_their_own_frequency(documents, monkeypatch, known):
    """More words than the vocabulary holds occur ten times; of two others, one is more usual."""
    monkeypatch.setattr(likelihood, "KNOWN_WORDS", known)
    usual = " ".join("".join(chr(97 + i // 26 ** k % 26) for k in range(3)) for i in range(1000))
    rows = [(i, usual) for i in range(10)] + [(20, "aaa baa zorpal caa daa"), (21, "aaa baa zorpil caa daa"), (22, "zorpal x zorpal"), (23, "x zorpal")]
    docs = documents([*rows, (24, None)])
    got = {r.doc_id: r for r in likelihood.score_documents(docs, likelihood.train(docs)).collect()}
    assert len(got) == 15 and got[24].log_likelihood == 0
    assert got[20].log_likelihood - got[21].log_likelihood == pytest.approx(np.log(4), abs=1e-4)


def test_empty_tables_give_empty_results(spark, documents, tokenizers):
    none = documents([])
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (near_copies.near_copy_groups(none), passages.without_repeats(none), templates.find_questions(none, items),
                   packing.pack(none, os.path.join(tokenizers, "byte_bpe_50k.tiktoken")), quality.score_documents(none, labels),
                   quality.good_documents(none, labels), likelihood.score_documents(none, likelihood.train(none))):
        assert result.count() == 0


def test_near_copies_below_the_threshold_are_told_apart_before_their_sets_are_compared(spark):
    # Documents 0 to 19 hold runs 0 to 399; the others have replaced 80 of these by runs that others have too.
    own = [(i, list(range(400))) for i in range(20)]
    own += [(20 + i, [*range(320), *(1000 + (40 * i + j) % 320 for j in range(80))]) for i in range(20)]
    own.append((40, [*range(380), *range(1000, 1020)]))
    sets = spark.createDataFrame(own, "id long, runs array<long>")
    apart = sets.select(F.lit(7).cast("long").alias("bucket"), "id", F.when(F.col("id") < 20, 0).otherwise(F.col("id")).cast("long").alias("component"))
    found = near_copies._open_pairs(apart, near_copies._outlines(apart.select("id"), sets), 75)
    pairs = {(r.a, r.b) for r in found.collect()}
    linked = {(a, b) for a, x in own for b, y in own if a < b and b >= 20 and 4 * len({*x} & {*y}) >= 3 * len({*x} | {*y})}
    assert linked <= pairs and len(pairs - linked) < 40
