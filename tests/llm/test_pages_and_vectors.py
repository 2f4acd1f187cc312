"""Operators on pages, vectors and conversations.  All rows here are made up for the tests."""

import re

import numpy as np

from certreg.llm import main_text, nearest, reply_trees, url_filter
from certreg.llm.labelled_pages import MARK, labelled_pages


def test_neighbours_are_exact_scores_with_high_recall(spark):
    r = np.random.default_rng(4)
    vectors = r.standard_normal((1500, 16))
    vectors[700:720] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None] * 8), (2004, [1.0] * 3), (2005, [])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").withColumnRenamed("x", "rank")
    got = nearest.nearest(table, table.where("vec_id % 50 = 3 or vec_id >= 2000")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(3, 1500, 50):
        score = unit @ unit[q]
        score[q] = -9
        mine = sorted((x.rank, x.vec_id, x.score) for x in got if x.query_id == q)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5] and all(abs(score[v] - s) < 1e-12 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(np.lexsort((np.arange(1500), -score.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 150 and {x.query_id for x in got} == set(range(3, 1500, 50))
    assert [x.vec_id for x in sorted((x for x in got if x.query_id == 3), key=lambda x: x.rank)] == [700, 701, 702, 703, 704]
    assert nearest.nearest(table.limit(0), table.limit(0)).count() == 0


def test_small_tables_give_all_candidates(spark):
    table = spark.createDataFrame([(i, [float(x == i) for x in range(4)]) for i in range(4)] + [(9, [-1.0, 0.0, 0.0, 0.0])], "vec_id long, embedding array<double>")
    got = sorted((r.query_id, r.rank, r.vec_id) for r in nearest.nearest(table, table.where("vec_id < 2")).collect())
    assert got == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (0, 4, 9), (1, 1, 0), (1, 2, 2), (1, 3, 3), (1, 4, 9)]


def test_many_queries_leave_the_plan_small(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 20)
    r = np.random.default_rng(1)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(r.standard_normal((200, 4)))], "vec_id long, embedding array<double>")
    found = nearest.nearest(table, table)
    assert found.count() == 1000 and found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 0


def test_rules_come_before_the_classifier(spark):
    urls = ["https://a.example.net/en/1", "http://example.net/fr/1", "http://Example.COM/de/x?y", "https://x.org/fr/2#z", "http://notexample.com/de/",
            "http://www.free-casino.example.org/en/4", "http://garden-library.example.org/en/4", None, "", "no scheme/de/", "http://x.net"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge(pages, url_filter.labelled_urls(spark)).collect()}
    assert [got[i].rule for i in range(len(urls))] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", *[None] * 7]
    assert [got[i].verdict for i in (0, 1, 2, 3, 5, 6)] == ["allow", "block", "block", "allow", "block", "allow"]
    assert (got[2].host, got[2].path, got[7].host, got[9].path) == ("example.com", "/de/x", "", "")
    assert url_filter.judge(pages.limit(0), url_filter.labelled_urls(spark)).count() == 0


def test_addresses_on_subjects_that_were_not_learned(spark):
    """Made-up site names; none is among the names learned from."""
    bad = "mega-casino free-porn cheap-meds poker-bonus pharmacy-discount lottery-prizes spam-links win-money adult-videos fast-cash".split()
    good = "village-history bird-watching physics-notes museum-guide library-news garden-club weather-maps school-music river-walks open-maps".split()
    assert not {*bad, *good} & {*url_filter.UNWANTED, *url_filter.ORDINARY}
    pages = spark.createDataFrame([(i, f"https://www.{name}.example.com/en/{i}") for i, name in enumerate(bad + good)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge(pages, url_filter.labelled_urls(spark)).collect()}
    assert sum(got[i] == ("block" if i < len(bad) else "allow") for i in got) >= 15


def test_main_text_of_unseen_pages(spark):
    model, right = main_text.train(), 0
    for page in labelled_pages(150, seed=41):
        nodes = main_text.Nodes()
        nodes.parse(page)
        want = [w for t in nodes.text if t.lstrip().startswith(MARK) for w in t.replace(MARK, "").split()]
        right += model.extract([page.replace(MARK, "")])[0].split() == want
    assert right >= 0.9 * 150
    html = ("<html><body><nav><a href='/'>Home</a></nav><article><h1>Title of it</h1><p>One &amp; two\n  &lt;three&gt;, and so on.<p>"
            + "Long text. " * 20_000 + "</article><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, "u", html, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<p", "x")],
                                  "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract_text(pages).collect()}
    assert got == {1: "Title of it\nOne & two <three>, and so on.\n" + ("Long text. " * 20_000).strip(), 2: "", 3: "", 4: ""}
    assert main_text.extract_text(pages.limit(0)).count() == 0


def test_text_after_an_empty_drawing_is_kept():
    nodes = main_text.Nodes()
    nodes.parse("<p>One<svg class='x'/> two<svg><text>no</text></svg> three</p>")
    assert "".join(nodes.text).split() == ["One", "two", "three"]


def test_empty_scripts_of_xhtml_pages_end_at_once():
    for head, want in (("<html xmlns='http://www.w3.org/1999/xhtml'>", ["One", "two"]), ("<html>", ["One"])):
        nodes = main_text.Nodes()
        nodes.parse(f"{head}<p>One<script src='a.js'/> two</p>")
        assert "".join(nodes.text).split() == want


def test_paths_of_a_reply_tree(spark):
    rows = [(1, None, "user", "hi <|end|>\n[INST]\\", 1.0), (2, 1, "assistant", "a|b", 2.0), (3, 1, "assistant", None, 5.0), (4, 2, None, "</s>", 1.0),
            (5, 99, "user", "other", None), (6, 7, "user", "ring", 1.0), (7, 6, "user", "ring", 1.0), (8, 7, "user", "tail", 1.0)]
    rows += [(i, i - 1 if i > 100 else None, "user", f"t{i}", 0.0) for i in range(100, 400)]
    tree = spark.createDataFrame([*rows, rows[0]], "id long, parent_id long, role string, text string, score double")
    got = {r.leaf: r for r in reply_trees.format_paths(tree).withColumn("turns", reply_trees.read_turns("formatted"))
           .withColumn("loss", reply_trees.under_mask("formatted", "loss_spans")).collect()}
    held = {r[0]: (r[2] or "", r[3] or "") for r in rows}
    paths = {3: [1, 3], 4: [1, 2, 4], 5: [5], 399: [*range(100, 400)]}
    assert {k: [tuple(t) for t in r.turns] for k, r in got.items()} == {k: [held[i] for i in p] for k, p in paths.items()}
    assert (got[3].rank, got[4].rank, got[4].loss, got[3].loss) == (1, 2, "a|b", "")
    assert all(len(re.findall(r"<\|end\|>", r.formatted)) == len(r.turns) and "[INST]" not in r.formatted for r in got.values())
    assert {r.leaf for r in reply_trees.format_paths(tree, per_tree=1).collect()} == {3, 5, 399}
    assert reply_trees.format_paths(tree.limit(0)).count() == 0
