"""Groups of near copies: SuperMinHash signatures, banding, exact checks, union of links.

A document's set holds its distinct runs of five words (A-Z read as a-z).  Each run draws
one random rank per signature slot, and the ranks of one run are a permutation plus a
fraction, so that slots are negatively correlated and estimates vary less than with
independent minima (Ertl 2017).  Most documents need only the first one or two ranks.

Documents with the same set are one from the start.  The others meet in buckets of equal
signature bands.  In each bucket every document is compared with the first one only; what
these links join is settled.  Of the pairs of a bucket that are still in different groups,
those that bounds on their sets leave open are then compared too.  A large group of near
copies thus costs a few comparisons each, and no link between different texts is lost.
Every link is confirmed on the full sets.

With 32 bands of 4 slots a pair at the threshold of 0.75 shares no bucket in about 5 of a
million cases.  A document of one to four words has its whole sequence as its only run.
Documents without words or text have an empty set and stand alone.  Of rows that share a
doc_id the links of one count for all.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certreg.llm.tables import Scratch, split_by_keys
from certreg.llm.words import distinct, mix, words
from certreg.operators.graph import connected_components
from certreg.session import new_run_dir

RUN, BANDS, ROWS = 5, 32, 4
SLOTS = BANDS * ROWS
#: Classes of runs, in 64s, by which pairs are told apart before their sets are compared: a few for every pair, more for what these leave.
PARTS, FINE = 8, 32
_LEVEL = 24  # a slot holds rank << 24 | fraction


def superminhash(row: np.ndarray, element: np.ndarray, n_rows: int, slots: int = SLOTS) -> np.ndarray:
    """Signatures (n_rows, slots) of sets given as (row, element hash) pairs, rows ascending.

    In round j every element offers the rank j, plus a fraction, to the slot at place j of
    its own permutation.  A row is done once no slot could still get a lower value.
    """
    out = np.full((n_rows, slots), np.iinfo(np.uint32).max, np.uint32)
    places = None
    for rank in range(slots):
        draw = mix(element + np.uint64(rank * 0x632BE59BD9B4E019 & (1 << 64) - 1))
        pick = rank + ((draw >> np.uint64(32)) * np.uint64(slots - rank) >> np.uint64(32)).astype(np.int64)
        here = np.arange(len(row))
        slot = pick if places is None else places[here, pick].astype(np.int64)
        value = (np.uint64(rank << _LEVEL) | (draw & np.uint64((1 << _LEVEL) - 1))).astype(np.uint32)
        np.minimum.at(out.reshape(-1), row * slots + slot, value)
        open_ = (out.max(axis=1) >= (rank + 1) << _LEVEL)[row]
        if not open_.any():
            break
        row, element, pick, slot = row[open_], element[open_], pick[open_], slot[open_]
        if places is None:
            places = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(row), 1))
        else:
            places = places[open_]
        here = np.arange(len(row))
        places[here, pick] = places[here, rank]
        places[here, rank] = slot
    return out


def _runs(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for w in words(column, lower=True):
        yield w.rows, *distinct(*w.grams(RUN, short=True))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to the set's size, two sums that tell equal sets, and band hashes."""
    for batch in batches:
        for rows, row, run in _runs(batch.column(1)):
            n = rows.stop - rows.start
            signature = superminhash(row, run, n).astype(np.uint64).reshape(n, BANDS, ROWS)
            band = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                band = mix(band * np.uint64(0x9E3779B97F4A7C15) + signature[..., i])
            size = np.bincount(row, minlength=n)
            sums = []
            for seed in (1, 2):
                total = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(run + np.uint64(seed)), dtype=np.uint64)]
                ends = np.cumsum(size)
                sums.append((total[ends] - total[ends - size]).view(np.int64))
            yield pa.record_batch({
                "doc_id": batch.column(0)[rows], "n_shingles": pa.array(size.astype(np.int64)), "one": pa.array(sums[0]),
                "two": pa.array(sums[1]), "bands": pa.array([b.tobytes() for b in band], pa.binary())})


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64)
        yield pa.record_batch({"bucket": pa.array(keys), "id": pa.array(np.repeat(batch.column(0).to_numpy(), BANDS))})


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, row, run in _runs(batch.column(1)):
            cut = np.searchsorted(row, np.arange(rows.stop - rows.start + 1))
            yield pa.record_batch({"id": batch.column(0)[rows], "runs": pa.ListArray.from_arrays(
                pa.array(cut.astype(np.int32)), pa.array(run.view(np.int64)))})


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets share at least ``percent`` of their union."""
    def side(name: str) -> DataFrame:
        asked = split_by_keys(sets, pairs.select(F.col(name).alias("id")), "id")[0]
        return asked.select(F.col("id").alias(name), F.col("runs").alias(f"{name}_runs"))

    shared = F.size(F.array_intersect("a_runs", "b_runs"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", shared.alias("shared"), (F.size("a_runs") + F.size("b_runs")).alias("both"))
            .where(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * percent).select("a", "b"))


def _apart(buckets: DataFrame, group: DataFrame) -> DataFrame:
    """(bucket, id, component) of the buckets whose documents are in different groups."""
    held = buckets.select("bucket", "id").join(group.withColumnRenamed("node", "id"), "id")
    mixed = held.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return held.join(mixed.select("bucket"), "bucket")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, size, runs that others have too) to id, size, their number and the classes they fall in."""
    for batch in batches:
        runs, n = batch.column(2), len(batch)
        count = np.diff(runs.offsets.to_numpy())
        marks = np.zeros((n, 64 * FINE), bool)
        marks[np.repeat(np.arange(n), count), mix(runs.flatten().to_numpy().view(np.uint64)) % np.uint64(64 * FINE)] = True
        fine = np.packbits(marks, axis=1).view(np.int64)
        parts = np.bitwise_or.reduce(fine.reshape(n, FINE // PARTS, PARTS), axis=1)
        yield pa.record_batch({"id": batch.column(0), "size": batch.column(1), "common": pa.array(count.astype(np.int64)),
                               "fine": pa.FixedSizeListArray.from_arrays(pa.array(fine.reshape(-1)), FINE).cast(pa.list_(pa.int64())),
                               **{f"p{i}": pa.array(parts[:, i]) for i in range(PARTS)}})


def _outlines(ids: DataFrame, sets: DataFrame) -> DataFrame:
    """id, size, common (runs that another of ``ids`` has too) and the classes of these runs as bits."""
    near = split_by_keys(sets, ids, "id")[0].join(ids, "id", "left_semi")
    alone = (near.select("id", F.explode("runs").alias("run")).groupBy("run").agg(F.min("id").alias("id"), F.max("id").alias("last"))
             .where("id = last").groupBy("id").agg(F.collect_list("run").alias("own")))
    common = F.coalesce(F.array_except("runs", "own"), "runs")
    return near.join(alone, "id", "left").select("id", F.size("runs").cast("long").alias("size"), common.alias("runs")).mapInArrow(
        _fingerprints, ", ".join(["id long, size long, common long, fine array<long>", *(f"p{i} long" for i in range(PARTS))]))


def _open_pairs(apart: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """(a, b): documents of one bucket that are in different groups and could be linked.

    Runs that only one document has are in no intersection.  Of the others, each class that
    one document has and the other lacks holds a run outside the intersection.  This bounds
    the similarity from above, so that most pairs below the threshold are never formed.
    In a large group of near copies a run often shares its class with another one, so pairs
    that few classes leave open are held against more of them.
    """
    left = apart.join(outlines, "id")
    right = left.select("bucket", *(F.col(c).alias(f"{c}_b") for c in left.columns if c != "bucket"))
    lacks = lambda x, y: sum((F.bit_count(F.col(f"p{i}{x}").bitwiseAND(F.bitwise_not(f"p{i}{y}"))) for i in range(PARTS)), F.lit(0))
    lacks_fine = lambda x, y: F.aggregate(F.zip_with(f"fine{x}", f"fine{y}", lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))), F.lit(0), lambda n, k: n + k)
    # shared / (size + size_b - shared) >= percent / 100, solved for shared; the cheap tests come first.
    enough = lambda shared: shared * (100 + percent) >= (F.col("size") + F.col("size_b")) * percent
    met = left.join(right, (left["bucket"] == right["bucket"]) & (F.col("component") < F.col("component_b"))
                    & enough(F.col("common")) & enough(F.col("common_b"))
                    & enough(F.col("common") - lacks("", "_b")) & enough(F.col("common_b") - lacks("_b", ""))
                    & enough(F.col("common") - lacks_fine("", "_b")) & enough(F.col("common_b") - lacks_fine("_b", "")))
    return met.select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct()


def near_copy_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable) for every row of ``docs``."""
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "near-copies")
    texts = docs.select("doc_id", "text")
    signed = scratch.write("signatures", texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, one long, two long, bands binary"))
    equal = ["n_shingles", "one", "two"]
    first = scratch.write("first", signed.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("id")))
    firsts = signed.join(first.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    dealt = firsts.select("doc_id", "bands").mapInArrow(_buckets, "bucket long, id long")
    heads = scratch.write("heads", dealt.groupBy("bucket").agg(F.min("id").alias("head"), F.max("id").alias("last"))
                          .where("head < last").drop("last"))
    buckets = scratch.write("buckets", split_by_keys(dealt, heads, "bucket")[0].join(heads, "bucket"))
    met = scratch.write("met", buckets.select(F.col("id").alias("doc_id")).distinct())
    sets = scratch.write("sets", split_by_keys(texts, met, "doc_id")[0].join(met, "doc_id", "left_semi")
                         .dropDuplicates(["doc_id"]).mapInArrow(_full_sets, "id long, runs array<long>"))

    tried = scratch.write("tried", buckets.where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct())
    links = scratch.write("links", confirmed(tried, sets, percent))
    nodes = sets.select(F.col("id").alias("node"))
    group = scratch.write("group", connected_components(spark, nodes, links, new_run_dir(spark, "groups")))
    apart = scratch.write("apart", _apart(buckets, group))
    outlines = scratch.write("outlines", _outlines(apart.select("id").distinct(), sets))
    rest = scratch.write("rest", _open_pairs(apart, outlines, percent).join(tried, ["a", "b"], "left_anti"))
    more = scratch.write("more", confirmed(rest, sets, percent))
    if not more.isEmpty():
        group = scratch.write("groups", connected_components(spark, nodes, links.unionByName(more), new_run_dir(spark, "groups")))
    scratch.drop("heads", "buckets", "met", "sets", "tried", "links", "apart", "outlines", "rest", "more")
    return (signed.select("doc_id", *equal).join(first, equal, "left").join(group, F.col("id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy group of every document; the first document of each group is kept."""
    groups = near_copy_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
