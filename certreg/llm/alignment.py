"""Align two tokenizers' views of the same texts, and count which ids stand for each other.

Both tokenizers cover the same bytes.  Wherever a token of either ends at the same byte, the
text can be cut; the tokens between two cuts form a group, and every token of one side is
linked with every token of the other.  Counts of linked id pairs over all documents then say
which id of the second vocabulary is the usual partner of an id of the first.

Cuts are found for many documents in lockstep.  One state vector holds a pair of pointers for
each document.  A step compares the ends of all pairs of tokens at once, notes the cuts with
the links they close, and moves on whichever token ends first.  Finished documents leave the
vector.  A long document runs as several, which begin at places where both sides end.

Most pairs are few and frequent: the counts of the most frequent ones are broadcast up to a
fixed number, and only rarer pairs that occur in several documents are joined.

Texts that are null or empty, and texts that either tokenizer does not give back byte for
byte, have no tokens and zeros in every column.  Strings of special tokens are plain text.
Repeated rows count as documents of their own; empty tables give empty results; extra columns
are ignored; long texts are handled whole.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certreg.llm.packing import token_ids, tokenizer
from certreg.llm.tables import Scratch, least_frequent_known
from certreg.llm.words import pieces, text_bytes

#: Tokens after which a long document gets a further place in the state vector.
LANE = 512
#: Bytes of text aligned at once; a longer document is still handled whole.
TEXT_BYTES = 1 << 20
#: Pairs whose counts are broadcast: 12 MB.
KNOWN_PAIRS = 750_000
#: Groups with more links than this are counted by their distinct ids.
LARGE_GROUP = 64
#: A pair of ids is one number: the first id times this, plus the second.
SIDE = 1 << 20
ENCODED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, links array<long>")


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, ... for size[i] numbers each."""
    return np.repeat(first, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)


class Vocabularies:
    """Both tokenizers, the bytes of every id and its text in a written group."""

    def __init__(self, ranks_path: str, pieces_path: str):
        import sentencepiece

        self.path, bpe = ranks_path, tokenizer(ranks_path)
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        first = [bpe.decode_single_token_bytes(i) for i in range(bpe.n_vocab)]
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        second = [bytes([int(x[3:5], 16)]) if self.second.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self.sizes = tuple(np.array([len(x) for x in side]) for side in (first, second))
        self.second_bytes, self.second_at = np.frombuffer(b"".join(second), np.uint8), np.cumsum(self.sizes[1]) - self.sizes[1]
        # Each id followed by a comma or by the sign that ends its side of a group.
        self.written = [f"{i}{end}" for side, last in ((first, "|"), (second, ";")) for i in range(len(side)) for end in (",", last)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none if either side stands for other bytes than the text."""
        first = token_ids(self.path, f" {text}", special=False).astype(np.int64)
        second = self.second.encode(text, return_type="numpy").astype(np.int64)
        whole = b" " + text.encode()
        # The first side cuts the text's own bytes, so that it can only lack some.
        if (self.sizes[0][first].sum() != len(whole)
                or self.second_bytes[_spread(self.second_at[second], self.sizes[1][second])].tobytes() != whole):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return first, second


@lru_cache(maxsize=1)
def vocabularies(ranks_path: str, pieces_path: str) -> Vocabularies:
    return Vocabularies(ranks_path, pieces_path)


def lanes(a_end: np.ndarray, b_end: np.ndarray, a_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First tokens on both sides of every lane: one a document, and more within long ones."""
    size = np.diff(np.r_[a_first, len(a_end)])
    more = np.maximum(size - 1, 0) // LANE
    after = np.repeat(a_first, more) + LANE * (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1)
    last = np.repeat(a_first + size, more) - 1
    near = np.minimum(after[:, None] + np.arange(32), last[:, None])  # one of these tokens mostly ends a group
    at = np.minimum(np.searchsorted(b_end, a_end[near]), len(b_end) - 1)
    both = (b_end[at] == a_end[near]) & (near < last[:, None])
    found = near[both.any(axis=1), both[both.any(axis=1)].argmax(axis=1)] + 1
    a = np.unique(np.r_[a_first, found])
    return a, np.searchsorted(b_end, np.where(a, a_end[a - 1], 0), "right")


def cut_points(a_end: np.ndarray, b_end: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens on both sides that end at the same byte, in order.

    Lane i begins with the tokens ``a[i]`` and ``b[i]`` and ends where the next one begins.
    """
    stop, found_a, found_b = np.r_[a[1:], len(a_end)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(a):
        x, y = a_end[a], b_end[b]
        cut = np.flatnonzero(x == y)
        found_a.append(a[cut])
        found_b.append(b[cut])
        a, b = a + (x <= y), b + (y <= x)
        left = a < stop
        if not left.all():
            a, b, stop = a[left], b[left], stop[left]
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


def linked_ids(a: np.ndarray, b: np.ndarray, starts: tuple[np.ndarray, np.ndarray], sizes: tuple[np.ndarray, np.ndarray],
               doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, pair, links) for the distinct id pairs that the groups of each document link."""
    (a_at, b_at), (m, n) = starts, sizes
    small = m * n <= LARGE_GROUP
    of_a = _spread(a_at[small], m[small])
    times = np.repeat(n[small], m[small])
    pair = np.repeat(a[of_a], times) * SIDE + b[_spread(np.repeat(b_at[small], m[small]), times)]
    docs, pairs, links = [np.repeat(doc[small], (m * n)[small])], [pair], [np.ones(len(pair), np.int64)]
    for g in np.flatnonzero(~small).tolist():
        (x, many_x), (y, many_y) = (np.unique(ids[at[g]:at[g] + size[g]], return_counts=True)
                                    for ids, at, size in ((a, a_at, m), (b, b_at, n)))
        pairs.append((x[:, None] * SIDE + y).ravel())
        links.append((many_x[:, None] * many_y).ravel())
        docs.append(np.full(len(pairs[-1]), doc[g]))
    docs, pairs, links = (np.concatenate(x) for x in (docs, pairs, links))
    key = docs * SIDE ** 2 + pairs  # few documents at a time
    order = np.argsort(key)
    key = key[order]
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else order
    return key[new] // SIDE ** 2, key[new] % SIDE ** 2, np.add.reduceat(links[order], new) if len(new) else links


def _align(v: Vocabularies, texts: list[str | None]) -> dict[str, pa.Array]:
    """Columns of ``ENCODED`` after doc_id for some texts."""
    empty = np.zeros(0, np.int64)
    ids = [v.encode(t) if t else (empty, empty) for t in texts]
    count = [np.array([len(x[side]) for x in ids], np.int64) for side in (0, 1)]
    a, b = (np.concatenate([x[side] for x in ids]) if ids else empty for side in (0, 1))
    a_end, b_end = np.cumsum(v.sizes[0][a]), np.cumsum(v.sizes[1][b])
    first = np.cumsum(count[0]) - count[0]
    last_a, last_b = cut_points(a_end, b_end, *lanes(a_end, b_end, first[count[0] > 0])) if len(a) else (empty, empty)
    starts = np.r_[0, last_a[:-1] + 1][:len(last_a)], np.r_[0, last_b[:-1] + 1][:len(last_b)]
    sizes = last_a + 1 - starts[0], last_b + 1 - starts[1]
    doc = np.searchsorted(np.cumsum(count[0]), last_a, "right")
    links = np.zeros(len(texts), np.int64)
    np.add.at(links, doc, sizes[0] * sizes[1])
    # The written form: the tokens of each group, first side before second.
    code = np.zeros(len(a) + len(b), np.int64)
    ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    ends_a[last_a], ends_b[last_b] = 1, 1
    code[np.arange(len(a)) + np.repeat(starts[1], sizes[0])] = 2 * a + ends_a
    code[np.arange(len(b)) + np.repeat(last_a + 1, sizes[1])] = 2 * (b + len(v.sizes[0])) + ends_b
    edge, digests = np.r_[0, np.cumsum(count[0] + count[1])].tolist(), []
    for low, high in zip(edge, edge[1:], strict=False):
        written = "".join(map(v.written.__getitem__, code[low:high].tolist()))
        digests.append(hashlib.sha256(written[:-1].encode()).hexdigest() if written else "")
    of, pairs, many = linked_ids(a, b, starts, sizes, doc)
    offsets = pa.array(np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32))
    return {"n_a": pa.array(count[0]), "n_b": pa.array(count[1]), "n_groups": pa.array(np.bincount(doc, minlength=len(texts))),
            "n_links": pa.array(links), "groups_sha256": pa.array(digests, pa.string()),
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs)), "links": pa.ListArray.from_arrays(offsets, pa.array(many))}


def _encode(ranks_path: str, pieces_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, row = vocabularies(ranks_path, pieces_path), TaskContext.get().partitionId() << 40
        for batch in batches:
            for low, high in pieces(text_bytes(batch.column(1))[1], TEXT_BYTES, len(batch)):
                some = batch.slice(low, high - low)
                yield pa.record_batch({"row": pa.array(np.arange(row, row + len(some))), "doc_id": some.column(0),
                                       **_align(v, some.column(1).to_pylist())})
                row += len(some)
    return run


def _add_counts(known) -> Iterator[pa.RecordBatch]:
    """Sum the known counts of each document's pairs; hand on the pairs that are not known."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, highest = known.value
        for batch in (whole.slice(low, 1000) for whole in batches for low in range(0, len(whole), 1000)):
            held, offsets = batch.column("pairs"), np.r_[0, np.cumsum(pc.list_value_length(batch.column("pairs")).to_numpy())]
            mine, links = held.flatten().to_numpy(), batch.column("links").flatten().to_numpy()
            at = np.minimum(np.searchsorted(pair, mine), len(pair) - 1)
            found = pair[at] == mine
            n = np.where(found, count[at], 1)  # pairs of one document, until the others are joined
            best = np.r_[0, np.cumsum(links * (n == highest[mine // SIDE]))]
            total, others = np.r_[0, np.cumsum(links * n)], np.r_[0, np.cumsum(~found)]
            open_ = pa.StructArray.from_arrays([pa.array(mine[~found]), pa.array(links[~found])], ["pair", "links"])
            columns = {c: batch.column(c) for c in ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links")}
            yield pa.record_batch({**columns, "n_best": pa.array(np.diff(best[offsets])), "count_sum": pa.array(np.diff(total[offsets])),
                                   "groups_sha256": batch.column("groups_sha256"), "others": pa.ListArray.from_arrays(pa.array(others[offsets].astype(np.int32)), open_)})
    return run


def align_tokenizers(docs: DataFrame, ranks_path: str, pieces_path: str) -> tuple[DataFrame, DataFrame]:
    """Align every row of ``docs`` (doc_id, text); also count the id pairs.

    The first table has one row a document: doc_id, tokens of both sides (n_a, n_b), n_groups,
    n_links, n_best (links to the most usual partner of the first id), count_sum (the counts of
    all its links) and a digest of its groups.  The second holds first_id, second_id and n, the
    number of documents that link them.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "alignment")
    encoded = scratch.write("encoded", docs.select("doc_id", "text").mapInArrow(_encode(ranks_path, pieces_path), ENCODED))
    counts = scratch.write("counts", encoded.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")))
    first = F.expr(f"pair div {SIDE}")
    top = counts.groupBy(first.alias("first_id")).agg(F.max("n").alias("highest"))  # one row an id of the vocabulary
    least, more_pairs = least_frequent_known(counts, KNOWN_PAIRS)
    frequent, highest = counts.where(F.col("n") >= least).orderBy("pair").toArrow(), top.toArrow()
    most = np.zeros(1 + max(highest["first_id"].to_pylist(), default=0), np.int64)
    most[highest["first_id"].to_numpy()] = highest["highest"].to_numpy()
    # A pair that no document has keeps the search below from an empty list.
    known = spark.sparkContext.broadcast((np.r_[frequent["pair"].to_numpy(), 1 << 62], np.r_[frequent["n"].to_numpy(), 0], most))
    kept = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    summed = encoded.mapInArrow(_add_counts(known), f"row long, {kept}, others array<struct<pair: long, links: long>>")
    if more_pairs:
        summed = scratch.write("summed", summed)
        rarer = counts.where((F.col("n") > 1) & (F.col("n") < least)).join(F.broadcast(top), first == F.col("first_id"))
        more = summed.select("row", F.inline("others")).join(rarer, "pair").groupBy("row").agg(
            F.sum(F.col("links") * (F.col("n") - 1)).alias("more"),
            F.sum(F.when(F.col("n") == F.col("highest"), F.col("links")).otherwise(0)).alias("more_best"))
        summed = (summed.join(more, "row", "left").withColumn("n_best", F.expr("n_best + coalesce(more_best, 0)"))
                  .withColumn("count_sum", F.expr("count_sum + coalesce(more, 0)")))
    partners = counts.select(first.alias("first_id"), F.expr(f"pair % {SIDE}").alias("second_id"), "n")
    return summed.select(*(c.split()[0] for c in kept.split(", "))), partners


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document read by a byte-level and by a piece-based tokenizer, and how well they agree."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))[0]
