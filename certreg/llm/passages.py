"""Remove passages that an earlier document already has, with FM-indexes over shards.

A window is ``WINDOW`` consecutive words of one document.  Every word that lies in a window
which also starts in a document with a smaller doc_id is removed.

Searching every document in every shard would cost the square of the corpus, so documents
are first cut into stretches by content.  The least hash among the 25-word runs of a window
is its anchor, and neighbouring windows with one anchor form a stretch.  Equal windows have
equal anchors, hence:

1. Anchors found in one document only are dropped, with most of the text.
2. Of equal stretches the first document's stands for all: the others are removed whole.
3. The remaining stretches go to shards by their anchor.  Each shard builds an FM-index of
   its stretches and streams them through backward search, which finds for every window the
   smallest document that has it.

An anchor with many different stretches, such as a license line followed by other text
each time, would overload a shard.  Its windows are grouped by their own hash instead: the
first document that has a window keeps it, and the others find theirs by a join.  Distinct
windows have nothing more in common, so they need no shard.

Null and empty texts have no words.  Texts shorter than a window stay as they are.  Rows of
one doc_id count as one document; each keeps its row.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certreg.llm.fm_index import FMIndex
from certreg.llm.tables import Scratch, split_by_keys
from certreg.llm.words import Words, slice_hashes, words
from certreg.session import materialize

WINDOW, ANCHOR = 50, 25
#: Most windows in a stretch; longer ones are cut, which changes no result.
LONGEST = 256
#: Different stretches of one anchor that may share a shard.
CROWD = 2000
#: Words indexed at once.
SHARD_WORDS = 400_000
_STRETCH = 0xA24BAED4963EE407


def stretches(w: Words) -> tuple[np.ndarray, ...]:
    """(row, first word, windows, anchor, hash) of every stretch of some rows."""
    n = len(w.hashes)
    if n < WINDOW:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    start = np.arange(n - ANCHOR + 1)
    least, reach, runs = slice_hashes(w.hashes, start, start + ANCHOR, _STRETCH), 1, WINDOW - ANCHOR + 1
    while reach < runs:  # least of 1, 2, 4, ... neighbours, at last of all runs of a window
        step = min(reach, runs - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    row = w.row_of_word()[:len(least)]
    at = np.flatnonzero(np.arange(len(least)) + WINDOW <= w.first[row + 1])
    row, anchor = row[at], least[at]
    new = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (anchor[1:] != anchor[:-1])]) if len(at) else at
    size = np.diff(np.r_[new, len(at)])
    parts = -(-size // LONGEST)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    new, size = np.repeat(new, parts) + within * LONGEST, np.minimum(np.repeat(size, parts) - within * LONGEST, LONGEST)
    first = at[new]
    return row[new], first - w.first[row[new]], size, anchor[new], slice_hashes(w.hashes, first, first + size + WINDOW - 1, _STRETCH)


def _list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in words(batch.column(1)):
            row, at, size, anchor, content = stretches(w)
            yield pa.record_batch({"doc_id": batch.column(0)[w.rows].take(pa.array(row)), "at": pa.array(at.astype(np.int32)),
                                   "size": pa.array(size.astype(np.int32)), "anchor": pa.array(anchor.view(np.int64)),
                                   "content": pa.array(content.view(np.int64))})


def _deal(shards: int):
    """(doc_id, text, wanted stretches) to one row a stretch, with its words and shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(1)):
                out: dict[str, list] = {k: [] for k in ("shard", "doc_id", "at", "words")}
                wanted = batch.column(2)[w.rows].to_pylist()
                for doc, first, many in zip(batch.column(0)[w.rows].to_pylist(), w.first, wanted, strict=False):
                    for s in many:
                        held = w.hashes[first + s["at"]:first + s["at"] + s["size"] + WINDOW - 1]
                        for k, v in zip(out, (s["anchor"] % shards, doc, s["at"], held.tobytes()), strict=True):
                            out[k].append(v)
                yield pa.record_batch({k: pa.array(v, pa.binary() if k == "words" else pa.int64()) for k, v in out.items()})
    return run


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, wanted stretches) to one row for every window of the stretches."""
    for batch in batches:
        for w in words(batch.column(1)):
            wanted = batch.column(2)[w.rows]
            row = np.repeat(np.arange(len(wanted)), pc.list_value_length(wanted).to_numpy())
            at, size = (wanted.flatten().field(k).to_numpy().astype(np.int64) for k in ("at", "size"))
            at = np.repeat(at, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            row = np.repeat(row, size)
            start = np.unique((w.first[row] + at)[at + WINDOW <= w.counts[row]])
            row = np.searchsorted(w.first, start, "right") - 1
            yield pa.record_batch({"doc_id": batch.column(0)[w.rows].take(pa.array(row)), "from": pa.array(start - w.first[row]),
                                   "window": pa.array(slice_hashes(w.hashes, start, start + WINDOW, _STRETCH).view(np.int64))})


def _common_windows(texts: DataFrame, wanted: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_id, from, to): windows of the ``wanted`` stretches that an earlier document has."""
    windows = scratch.write("windows", split_by_keys(texts, wanted, "doc_id")[0].join(wanted, "doc_id").mapInArrow(
        _list_windows, "doc_id long, from long, window long"))
    common = scratch.write("common", windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high"))
    again = scratch.write("again", split_by_keys(windows, common, "window")[0].join(common, "window").where("doc_id > low").select(
        "doc_id", "from", (F.col("from") + WINDOW).alias("to")))
    scratch.drop("windows", "common")
    return again


def search_shard(docs: np.ndarray, at: np.ndarray, held: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """(doc_id, from, to): words of each stretch that an earlier document of the shard has."""
    size = np.array([len(x) // 8 for x in held])
    text = np.unique(np.frombuffer(b"".join(held), np.uint64), return_inverse=True)[1].astype(np.int64) + 1
    ends = np.cumsum(size + 1) - 1  # a separator follows every stretch
    starts = ends - size
    with_gaps = np.zeros(int(size.sum()) + len(size), np.int64)
    inside = np.ones(len(with_gaps), bool)
    inside[ends] = False
    with_gaps[inside] = text
    index = FMIndex(with_gaps, np.repeat(docs, size + 1), WINDOW)
    place, owner = index.least_owners(with_gaps, starts, ends)
    of = np.searchsorted(ends, place)
    again = owner < docs[of]
    place, of = np.sort(place[again]), np.sort(of[again])
    new = np.flatnonzero(np.r_[True, (np.diff(place) != 1) | (np.diff(of) != 0)]) if len(place) else place
    last = np.r_[new[1:], len(place)] - 1 if len(place) else place
    begin = place[new] - starts[of[new]] + at[of[new]]
    yield docs[of[new]], begin, begin + place[last] - place[new] + WINDOW


def _search(table: pa.Table) -> pa.Table:
    """Spans to remove from the stretches of one shard."""
    docs, at = table["doc_id"].to_numpy(), table["at"].to_numpy()
    found = list(search_shard(docs, at, table["words"].to_pylist()))
    return pa.table({k: np.concatenate(v) for k, v in zip(("doc_id", "from", "to"), zip(*found), strict=True)})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, from, to): word ranges of ``docs`` (doc_id, text) that an earlier document has."""
    texts, scratch = docs.select("doc_id", "text"), Scratch(docs.sparkSession, "passages")
    cut = scratch.write("all", texts.mapInArrow(_list_stretches, "doc_id long, at int, size int, anchor long, content long"))
    shared = scratch.write("anchors", cut.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                           .where("low < high").select("anchor"))
    cut = scratch.write("shared", split_by_keys(cut, shared, "anchor")[0].join(shared, "anchor"))
    scratch.drop("all", "anchors")
    first = scratch.write("first", cut.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"), F.first("size").alias("size")))
    known = cut.drop("size").join(first, ["anchor", "content"])
    copies = scratch.write("copies", known.where("doc_id > first").select(
        "doc_id", F.col("at").cast("long").alias("from"), (F.col("at") + F.col("size") + (WINDOW - 1)).cast("long").alias("to")))
    many = scratch.write("many", first.groupBy("anchor").agg(
        (F.count("*") > CROWD).alias("crowded"), F.sum(F.col("size") + (WINDOW - 1)).alias("words"), F.count("*").alias("n")).where("n > 1"))
    total = many.agg(F.sum(F.when(~F.col("crowded"), F.col("words"))).alias("words"), F.max("crowded").alias("crowded")).first()
    shards = max(1, -(-(total["words"] or 0) // SHARD_WORDS))

    def wanted(name: str, anchors: DataFrame) -> DataFrame:
        return scratch.write(name, known.where("doc_id = first").join(anchors, "anchor").groupBy("doc_id").agg(
            F.collect_list(F.struct("at", "size", "anchor")).alias("wanted")))

    some = wanted("wanted", many.where(~F.col("crowded")))
    dealt = split_by_keys(texts, some, "doc_id")[0].join(some, "doc_id").mapInArrow(
        _deal(shards), "shard long, doc_id long, at long, words binary")
    found = scratch.write("found", dealt.groupBy("shard").applyInArrow(_search, "doc_id long, from long, to long")).unionByName(copies)
    if total["crowded"]:
        found = found.unionByName(_common_windows(texts, wanted("crowded", many.where("crowded")), scratch))
    scratch.drop("shared", "first", "many", "wanted", "crowded")
    return found


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, text, spans) to the row, the text without the spans, and word counts.

    What stays keeps its white space; the parts on either side of a removed span are put
    on lines of their own.
    """
    for batch in batches:
        for w in words(batch.column(1)):
            texts, total, gone = [], [], []
            whole = batch.column(1)[w.rows].to_pylist()
            for i, spans in enumerate(batch.column(2)[w.rows].to_pylist()):
                low, high = int(w.first[i]), int(w.first[i + 1])
                text, stays = whole[i], np.ones(high - low + 2, bool)
                stays[[0, -1]] = False
                for span in spans or ():
                    stays[span["from"] + 1:span["to"] + 1] = False
                if spans:
                    edge = np.flatnonzero(stays[1:] != stays[:-1]) + low
                    text = b"\n".join(w.data[w.starts[a]:w.ends[b - 1]].tobytes()
                                      for a, b in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True)).decode()
                texts.append(text)
                total.append(high - low)
                gone.append(high - low - int(stays.sum()))
            yield pa.record_batch({"row": batch.column(0)[w.rows], "text": pa.array(texts, pa.string()),
                                   "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(gone, pa.int64())})


def cut_repeats(docs: DataFrame) -> DataFrame:
    """row (the other columns of ``docs``), text (what is left of it), n_words and n_removed."""
    spans = materialize(repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("spans")), "spans")
    rows = docs.select("doc_id", F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"), "text")
    some, others = split_by_keys(rows, spans, "doc_id")
    held = some.join(spans, "doc_id", "left").unionByName(others, allowMissingColumns=True)
    row = held.schema["row"].dataType.simpleString()
    return held.select("row", "text", "spans").mapInArrow(_remove, f"row {row}, text string, n_words long, n_removed long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages; documents that held nothing else are left out."""
    cut = cut_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    return cut.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as a digest of its kept words joined by one space."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    space = r"[\x20\x09-\x0D]+"
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), space, " "))  # takes spaces only
    return cut_repeats(docs).select(F.col("row.doc_id").alias("doc_id"), "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
