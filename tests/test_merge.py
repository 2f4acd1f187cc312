"""Merge operators on small hand-made tables, including null and repeated keys."""

from pyspark.sql import functions as F

from certreg.operators import merge
from certreg.operators.records import running_offsets


def _rows(df, order=None):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_overwrites_nulls_and_keeps_target_only_keys(spark):
    target = spark.createDataFrame([("A", "a", "keep"), ("B", "b", "keep")], "k string, v string, extra string")
    source_rows = spark.createDataFrame([("B", None, 1), ("C", "c1", 2), ("C", "c2", 3)], "k string, v string, o int")
    source = merge.latest_per_key(source_rows, ["k"], "o", ["v"])
    got = _rows(merge.upsert(target, source, "k"))
    assert got == _rows(spark.createDataFrame([("A", "a", "keep"), ("B", None, "keep"), ("C", "c2", None)],
                                              "k string, v string, extra string"))


def test_coalesce_merge_first_name_last_known_site(spark):
    rows = spark.createDataFrame([("k", "s", "n1", "s1", 1), ("k", "s", "n2", "s2", 2), ("k", "s", "n3", None, 3)],
                                 "k string, siret string, nom string, site string, o int")
    got = merge.coalesce_merge(rows, ["k", "siret"], ["o"], ["nom"], ["site"]).collect()
    assert [tuple(r) for r in got] == [("k", "s", "n1", "s2")]


def test_mirror_deletes_updates_inserts_with_null_keys(spark):
    target = spark.createDataFrame([(None, "t0", "d0"), ("1", "t1", "d1"), ("2", "t2", "d2")],
                                   "id string, title string, detail string")
    source = spark.createDataFrame([(None, "s0"), ("2", None), ("3", "s3")], "id string, title string")
    result, deleted = merge.mirror(target, source, ["id"], ["title"])
    assert _rows(result) == sorted([(None, "s0", "d0"), ("2", None, "d2"), ("3", "s3", None)], key=repr)
    assert _rows(deleted) == [("1", "t1", "d1")]


def test_cascade_delete(spark):
    children = spark.createDataFrame([("A", 1), ("B", 2), ("Z", 3)], "numero_fiche string, x int")
    deleted = spark.createDataFrame([("B",), (None,)], "numero_fiche string")
    assert _rows(merge.cascade_delete(children, deleted)) == [("A", 1), ("Z", 3)]


def test_merge_children_keeps_stale_rows_and_numbers_inserts(spark):
    target = spark.createDataFrame([(1, "F", "p", "old"), (2, "F", "q", "old")],
                                   "id long, numero_fiche string, nom string, hab string")
    source = spark.createDataFrame([(10, "F", "q", "new1"), (11, "F", "q", "new2"), (12, "F", "r", "x"),
                                    (13, "F", "r", "y"), (14, None, None, "z")],
                                   "row_id long, numero_fiche string, nom string, hab string")
    keys = ["numero_fiche", "nom"]
    kept = _rows(merge.merge_children(target, source, keys, "hab"))
    assert kept == sorted([(1, "F", "p", "old"), (2, "F", "q", "new2"), (3, "F", "r", "x"), (4, "F", "r", "y"),
                           (5, None, None, "z")], key=repr)
    mirrored = _rows(merge.merge_children(target, source, keys, "hab", delete_missing=True))
    assert (1, "F", "p", "old") not in mirrored and len(mirrored) == 4


def test_update_matched_adds_no_rows(spark):
    target = spark.createDataFrame([("A", "a", "x"), ("B", "b", "y")], "k string, d string, other string")
    source = spark.createDataFrame([("A", None), ("Z", "z")], "k string, d string")
    assert _rows(merge.update_matched(target, source, "k", ["d"])) == [("A", None, "x"), ("B", "b", "y")]


def test_running_offsets_match_a_sequential_sum(spark):
    rows = [(r, i, (i * 7) % 5) for r in (0, 1) for i in range(0, 3000, 3)]
    df = spark.createDataFrame(rows, "reg_rank int, record_id long, n long").repartition(7)
    got = {(r.reg_rank, r.record_id): r.offset for r in running_offsets(df, "n", bucket_width=64).collect()}
    total, want = 0, {}
    for r, i, n in sorted(rows):
        want[(r, i)] = total
        total += n
    assert got == want


def test_results_do_not_depend_on_partitioning(spark):
    rows = [("k%d" % (i % 37), i, "v%d" % i) for i in range(2000)]
    base = spark.createDataFrame(rows, "k string, o long, v string")
    outs = {tuple(sorted(tuple(r) for r in merge.latest_per_key(base.repartition(n), ["k"], "o", ["v"]).collect()))
            for n in (1, 3, 16)}
    assert len(outs) == 1
    assert dict(list(outs)[0])["k0"] == "v1998"


def test_hot_key_is_combined_before_the_shuffle(spark):
    # A third of the rows share one key; the aggregation plan combines map-side.
    rows = [("hot" if i % 3 == 0 else "k%d" % i, i, str(i)) for i in range(3000)]
    df = merge.latest_per_key(spark.createDataFrame(rows, "k string, o long, v string"), ["k"], "o", ["v"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan
    assert df.where(F.col("k") == "hot").first().v == "2997"


def test_sync_outputs_do_not_depend_on_shuffle_partitions(spark, sf001):
    from certreg.plans import sync

    def run():
        return (sorted(tuple(r) for r in sync.explode_partners(spark, sf001).collect()),
                sorted((tuple(r) for r in sync.upsert(spark, sf001).collect()), key=repr),
                sorted(tuple(r) for r in sync.coalesce_merge(spark, sf001).collect()))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = run()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
