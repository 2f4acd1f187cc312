"""Rank documents for many questions at once by the words they share, term at a time.

Documents are read once and written as inverted blocks: for some thousand documents the
places of every word that any question asks for.  Sums over all blocks give the corpus
statistics.  Each block then answers all questions, and the best documents of all blocks are
the best of all: scores are exact, so no document is ranked by an estimate.

Within a block a question takes its words one at a time, rarest first.  Each word adds to the
scores of the documents that hold it, and a document seen first gets a new accumulator.  Once
the words that remain could not lift a new document to the k-th best partial score, no
more accumulators are made, those that cannot reach it are dropped, and the frequent words
that follow only update the few that are left.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case.
A word that n of N documents hold weighs w = floor(1000 ln((2N + 2) / (2n + 1))); a document
scores w (10^9 tf div (1000 tf + 8 m)) for each word of the question, where m is 25 plus 75
times its length over the mean length.

Null and empty texts have no words: such documents are no part of N, such questions have no
result.  Rows that repeat a question give its result once; rows with the same item_id and
different texts are one question.  Equal scores go to the smaller doc_id, null first; repeated
documents each take a rank.  An empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certreg.llm.tables import Scratch, has_bit, key_bits
from certreg.llm.words import SIGNS, distinct, words

#: Documents and word places of a block; a longer document has a block of its own.
BLOCK_ROWS, BLOCK_PLACES = 16_384, 1 << 20
#: Different words of the questions that a block answers at once: about 8 MB, which are broadcast.
QUESTION_WORDS = 250_000
BLOCKS = ("docs array<long>, sizes array<long>, words array<struct<word: long, held: long>>, "
          "doc binary, times binary")
_FIELDS = pa.struct([("word", pa.int64()), ("held", pa.int64())])


def _question_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in words(batch.column(1), lower=True, between=SIGNS):
            yield pa.record_batch({"item_id": batch.column(0)[w.rows].take(pa.array(w.row_of_word())), "word": pa.array(w.hashes.view(np.int64))})


def _block(docs: list[pa.Array], sizes: list[np.ndarray], held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    doc, word, times = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.argsort(word, kind="stable")  # documents stay in order within a word
    word = word[order]
    new = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(word) else order
    entries = pa.StructArray.from_arrays([pa.array(word[new].view(np.int64)), pa.array(np.diff(np.r_[new, len(word)]))], fields=list(_FIELDS))
    whole = [pa.concat_arrays(docs), pa.array(np.concatenate(sizes)), entries]
    return pa.record_batch([*(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in whole),
                            pa.array([doc[order].astype("<u4").tobytes()]), pa.array([times[order].astype("<u4").tobytes()])],
                           ["docs", "sizes", "words", "doc", "times"])


def _invert(asked) -> Iterator[pa.RecordBatch]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, sizes, held, n_docs, n_places = [], [], [], 0, 0
        for batch in batches:
            for w in words(batch.column(1), lower=True, between=SIGNS):
                wanted = has_bit(asked.value, w.hashes)
                row, word, times = distinct(w.row_of_word()[wanted], w.hashes[wanted], counts=True)
                docs.append(batch.column(0)[w.rows])
                sizes.append(w.counts.astype(np.int64))
                held.append((row + n_docs, word, times))
                n_docs, n_places = n_docs + len(w.counts), n_places + len(row)
                if n_docs >= BLOCK_ROWS or n_places >= BLOCK_PLACES:
                    yield _block(docs, sizes, held)
                    docs, sizes, held, n_docs, n_places = [], [], [], 0, 0
        if docs:
            yield _block(docs, sizes, held)
    return run


def best_in_block(starts: np.ndarray, doc: np.ndarray, gain: np.ndarray, most: np.ndarray, at: np.ndarray, weight: np.ndarray,
                  ties: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best documents of a block for one question, best first, and their scores.

    Word i of the block lies in the documents ``doc[starts[i]:starts[i + 1]]`` and gives each
    its ``gain``, ``most[i]`` at most.  The question asks for the words ``at``, rarest first.
    """
    score = np.zeros(len(ties), np.int64)
    rest = np.r_[np.cumsum((weight * most[at])[::-1])[::-1], 0].tolist()  # what the words from here on can add
    left = None  # all accumulators, once no more are made
    for i, (word, w) in enumerate(zip(at.tolist(), weight.tolist(), strict=True)):
        if left is None and i and len(score) > k:
            least = int(np.partition(score, len(score) - k)[len(score) - k])
            if least > rest[i]:
                left = np.flatnonzero(score + rest[i] >= least)
        here = slice(starts[word], starts[word + 1])
        if left is None:
            score[doc[here]] += w * gain[here]
        else:
            place = np.minimum(np.searchsorted(doc[here], left), here.stop - here.start - 1)
            has = doc[here][place] == left
            score[left[has]] += w * gain[here][place[has]]
    left = np.flatnonzero(score) if left is None else left
    if len(left) > k:
        left = left[score[left] >= np.partition(score[left], len(left) - k)[len(left) - k]]
    left = left[np.lexsort((ties[left], -score[left]))][:k]
    return left, score[left]


def _answer(documents: int, length: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            docs, sizes, known, items = (block.column(c)[0].values for c in ("docs", "sizes", "words", "items"))
            doc, times = (np.frombuffer(block.column(c)[0].as_py(), "<u4").astype(np.int64) for c in ("doc", "times"))
            if not len(doc):
                continue
            # Python integers, since the product may need more than 64 bits.
            m = np.array([25 + 75 * n * documents // length for n in sizes.to_pylist()])
            gain = 1_000_000_000 * times // (1000 * times + 8 * m[doc])
            word, held = (known.field(c).to_numpy() for c in ("word", "held"))
            by_word = np.argsort(word)  # blocks sort words as unsigned numbers
            starts = np.r_[0, np.cumsum(held)]
            most = np.maximum.reduceat(gain, starts[:-1])
            ties = docs.fill_null(np.iinfo(np.int64).min).to_numpy()
            found: list[tuple] = []
            for row in range(len(items)):
                asked = items[row]["words"].values
                want, weight = (asked.field(c).to_numpy() for c in ("word", "weight"))
                place = by_word[np.minimum(np.searchsorted(word, want, sorter=by_word), len(word) - 1)]
                has = word[place] == want
                best, score = best_in_block(starts, doc, gain, most, place[has], weight[has], ties, k)
                found.append((np.full(len(best), row), best, score))
            row, best, score = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.record_batch({"item_id": items.field("item_id").take(pa.array(row)), "doc_id": docs.take(pa.array(best)), "score": pa.array(score)})
    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k best of ``docs`` for each of ``items``.

    ``docs`` holds doc_id and text, ``items`` item_id and text.
    """
    spark, schema = docs.sparkSession, "item_id long, doc_id long, score long"
    scratch = Scratch(spark, "lexical")
    asked = scratch.write("asked", items.select("item_id", "text").distinct().mapInArrow(_question_words, "item_id long, word long")
                          .groupBy("item_id", "word").agg(F.count("*").alias("times")))
    wanted = spark.sparkContext.broadcast(key_bits(asked, "word"))
    blocks = scratch.write("blocks", docs.select("doc_id", "text").mapInArrow(_invert(wanted), BLOCKS))
    add = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    total = blocks.agg(F.sum(F.size(F.filter("sizes", lambda n: n > 0))).alias("documents"), F.sum(add).alias("length")).first()
    if not total["length"]:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    held = blocks.select(F.inline("words")).groupBy("word").agg(F.sum("held").alias("held"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total["documents"] + 2) / (2 * F.col("held") + 1)))
    weighed = asked.join(held, "word").select("item_id", F.struct(
        F.col("held"), F.col("word"), (weight * F.col("times")).alias("weight")).alias("word"))
    questions = weighed.groupBy("item_id").agg(F.array_sort(F.collect_list("word")).alias("words"))  # the rarest first
    groups = -(-asked.count() // QUESTION_WORDS)
    grouped = scratch.write("questions", questions.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("group")).agg(
        F.collect_list(F.struct("item_id", "words")).alias("items")))
    found = spark.createDataFrame([], schema)
    for group in range(groups):  # usually one; blocks meet the questions where they lie
        met = blocks.withColumn("group", F.explode(F.array(F.lit(group).cast("long")))).join(
            F.broadcast(grouped.where(F.col("group") == group)), "group")
        found = found.unionByName(met.select("docs", "sizes", "words", "doc", "times", "items").mapInArrow(
            _answer(total["documents"], total["length"], k), schema))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark question."""
    return rank_documents(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))
