"""Score documents by masked pseudo-likelihood: how well each word fits between its neighbours.

A small network sees the two words before and the two after a hidden word and gives every
class of words a probability.  A document's score is the sum of the log-probabilities of
all its words, each hidden in turn; the mean per word compares documents of any length.

Word counts over the whole corpus choose the vocabulary: the most frequent words have a
class of their own, all others share classes by their form.  Every partition then trains
its own copy of the network on all its documents, from the same start, and the copies are
averaged by their number of words.  Everything that is learned thus covers every document.

A word that shares its class is scored as the class, given the neighbours, times the word,
given the class.  The second factor comes from the counts of all words, a table that grows
with the corpus and stays distributed.  The counts of the most frequent words, a fixed number,
are broadcast; only the rarer words of a document that occur elsewhere too are joined with the
table.  A word that training never saw counts as seen once.

A class is predicted in two steps of ``SIDE`` choices, the second given the first, which
costs far less than one choice among ``SIDE ** 2``.

Null and empty texts have no words: their score is 0 and their mean null.  An empty table
gives an empty result; repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certreg.llm.quality import forms
from certreg.llm.tables import FILTER_BITS, has_bit, key_bits, least_frequent_known
from certreg.llm.words import Words, words
from certreg.session import materialize

SIDE = 32
CLASSES = SIDE * SIDE
#: Classes of words outside the vocabulary; one more stands for the edge of a document.
SHARED = 63
HIDDEN = 16
REACH = (-2, -1, 1, 2)
STEP, BATCH = 0.15, 4096
#: Words outside the vocabulary whose counts are broadcast: 12 MB.
KNOWN_WORDS = 1_000_000
_FORM = np.uint64(0x9FB21C651E98DF25)


def _shared_class(w: Words) -> np.ndarray:
    """Class of every word if it is outside the vocabulary."""
    return (forms(w) % np.uint64(SHARED)).astype(np.int64) + 1


@dataclass
class Network:
    """Classes of known words (sorted hashes) and the weights, kept in one flat array.

    ``within`` is the logarithm of the number of words in each shared class, 0 for known
    words; ``counts`` says how often each word occurs in each form.
    """

    known: np.ndarray
    known_class: np.ndarray
    flat: np.ndarray
    within: np.ndarray
    counts: DataFrame | None = None

    SHAPES = (("near", (len(REACH), CLASSES, HIDDEN)), ("high", (HIDDEN, SIDE)), ("high_bias", (SIDE,)),
              ("low", (HIDDEN, SIDE)), ("low_bias", (SIDE, SIDE)))

    def parts(self, flat: np.ndarray | None = None) -> dict[str, np.ndarray]:
        """Named views of the weights."""
        out, at = {}, 0
        for name, shape in self.SHAPES:
            size = int(np.prod(shape))
            out[name] = (self.flat if flat is None else flat)[at:at + size].reshape(shape)
            at += size
        return out

    def classes(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """Class of every word, with the edge class two places around each row, and where words are."""
        at = np.minimum(np.searchsorted(self.known, w.hashes), len(self.known) - 1)
        found = np.where(self.known[at] == w.hashes, self.known_class[at], _shared_class(w))
        place = np.arange(len(found)) + 2 * (w.row_of_word() + 1)
        out = np.zeros(len(found) + 2 * len(w.first), np.int64)
        out[place] = found
        return out, place


def _start(counts: pa.Table) -> Network:
    """A network that knows how frequent each class is and nothing of neighbours."""
    order = np.argsort(counts["word"].to_numpy())
    known, n = counts["word"].to_numpy()[order].view(np.uint64), counts["n"].to_numpy()[order].astype(float)
    by_hash = np.argsort(known)
    net = Network(known[by_hash], np.arange(len(known)) + SHARED + 1, np.zeros(sum(int(np.prod(s)) for _, s in Network.SHAPES), np.float32),
                  np.zeros(CLASSES))
    share = np.full(CLASSES, n.sum() / SHARED)  # about half of all words are outside the vocabulary
    share[[0, *net.known_class]] = 1
    share[net.known_class] += n[by_hash]
    grid, parts, rng = share.reshape(SIDE, SIDE), net.parts(), np.random.default_rng(5)
    parts["high_bias"][:] = np.log(grid.sum(axis=1) / grid.sum())
    parts["low_bias"][:] = np.log(grid / grid.sum(axis=1, keepdims=True))
    for name in ("near", "high", "low"):
        parts[name][:] = rng.standard_normal(parts[name].shape) * 0.1
    return net


def _forward(p: dict[str, np.ndarray], text: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hidden layer, both choices of the word at each place, and the scores of all choices."""
    hidden = p["near"][0][text[place + REACH[0]]]
    for i, d in enumerate(REACH[1:], 1):
        hidden += p["near"][i][text[place + d]]
    np.tanh(hidden, out=hidden)
    high, low = text[place] // SIDE, text[place] % SIDE
    first, second = hidden @ p["high"], hidden @ p["low"]
    first += p["high_bias"]
    second += p["low_bias"][high]
    return hidden, high, low, first, second


def log_probabilities(net: Network, text: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Log-probability of the word at each place, given its neighbours."""
    p, out, one = net.parts(), [np.zeros(0)], np.ones(SIDE, np.float32)
    for i in range(0, len(place), BATCH):
        _, high, low, first, second = _forward(p, text, place[i:i + BATCH])
        here = np.arange(len(high))
        chosen = first[here, high] + second[here, low]
        out.append((chosen - np.log((np.exp(first, out=first) @ one) * (np.exp(second, out=second) @ one))).astype(float))
    return np.concatenate(out)


def _sum_rows(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum of the value rows that share a row number."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")  # a radix sort
    new = np.flatnonzero(np.r_[True, np.diff(rows[order]) != 0])
    out = np.zeros((n, values.shape[1]), np.float32)
    out[rows[order][new]] = np.add.reduceat(values[order], new, axis=0)
    return out


def train_step(net: Network, memory: np.ndarray, text: np.ndarray, place: np.ndarray) -> None:
    """One step against the mean loss at ``place``; ``memory`` sums squared slopes (AdaGrad)."""
    p = net.parts()
    hidden, high, low, first, second = _forward(p, text, place)
    for scores in (first, second):
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
    here, slope = np.arange(len(place)), np.zeros_like(net.flat)
    first[here, high] -= 1
    second[here, low] -= 1
    g = net.parts(slope)
    g["high"][:], g["high_bias"][:] = hidden.T @ first, first.sum(axis=0)
    g["low"][:], g["low_bias"][:] = hidden.T @ second, _sum_rows(high, second, SIDE)
    back = (first @ p["high"].T + second @ p["low"].T) * (1 - hidden * hidden)
    for i, d in enumerate(REACH):
        g["near"][i] = _sum_rows(text[place + d], back, CLASSES)
    slope /= np.float32(len(place))
    memory += slope * slope
    net.flat -= np.float32(STEP) * slope / (np.sqrt(memory) + np.float32(1e-4))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in words(batch.column(0), lower=True):
            form = _shared_class(w)
            _, at, n = np.unique(w.hashes + form.astype(np.uint64) * _FORM, return_index=True, return_counts=True)
            yield pa.record_batch({"word": pa.array(w.hashes[at].view(np.int64)), "form": pa.array(form[at]), "n": pa.array(n)})


def train(docs: DataFrame) -> Network | None:
    """Learn from every text of ``docs``; None if there are no words at all."""
    texts = docs.select("text")
    counts = materialize(texts.mapInArrow(_count_words, "word long, form long, n long").groupBy("word", "form").agg(F.sum("n").alias("n")), "words")
    frequent = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(CLASSES - SHARED - 1).toArrow()
    if not len(frequent):
        return None
    start = _start(frequent)
    rare = counts.where(~F.col("word").isin(frequent["word"].to_pylist())).groupBy("form").agg(F.sum("n").alias("n")).toArrow()
    start.within[rare["form"].to_numpy()] = np.log(rare["n"].to_numpy() + 1)  # one more for words not seen
    held = docs.sparkSession.sparkContext.broadcast(start)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = replace(held.value, flat=held.value.flat.copy())
        memory, total, rng = np.zeros_like(net.flat), 0, np.random.default_rng(11)
        for batch in batches:
            for w in words(batch.column(0), lower=True):
                text, place = net.classes(w)
                total += len(place)
                place = rng.permutation(place)
                for i in range(0, len(place), BATCH):
                    train_step(net, memory, text, place[i:i + BATCH])
        if total:
            yield pa.record_batch({"at": pa.array(np.arange(len(net.flat))), "weight": pa.array(net.flat.astype(float) * total),
                                   "words": pa.array(np.full(len(net.flat), total))})

    mean = (texts.mapInArrow(local, "at long, weight double, words long").groupBy("at")
            .agg((F.sum("weight") / F.sum("words")).alias("weight")).toArrow())
    flat = np.zeros_like(start.flat)
    flat[mean["at"].to_numpy()] = mean["weight"].to_numpy()
    return replace(start, flat=flat, counts=counts)


def _frequent(counts: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and logarithms of the counts of words that occur ``least`` times or more."""
    held = counts.where(F.col("n") >= least).toArrow()
    # The last key belongs to no word and keeps the search from an empty list.
    key = np.r_[held["word"].to_numpy().view(np.uint64) + held["form"].to_numpy().astype(np.uint64) * _FORM, np.uint64(2 ** 64 - 1)]
    order = np.argsort(key)
    return key[order], np.r_[np.log(held["n"].to_numpy()), 0].astype(np.float32)[order]


def score_documents(docs: DataFrame, net: Network | None) -> DataFrame:
    """doc_id, n_words, log_likelihood (sum over all words) and mean_log_probability."""
    spark = docs.sparkSession
    counts = net.counts if net else spark.createDataFrame([], "word long, form long, n long")
    least, more_words = least_frequent_known(counts, KNOWN_WORDS)
    rarer = counts.where((F.col("n") > 1) & (F.col("n") < least)).select("word", "form", F.log("n").alias("log_n"))
    bits = key_bits(rarer, "word") if more_words else np.zeros(FILTER_BITS // 64, np.uint64)
    held = spark.sparkContext.broadcast((net and replace(net, counts=None), *_frequent(counts, least), bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (net, keys, log_n, bits), done = held.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            for w in words(batch.column(1), lower=True):
                each, row = np.zeros(len(w.hashes)), w.row_of_word()
                asked, form = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if len(w.hashes):
                    text, place = net.classes(w)
                    each = log_probabilities(net, text, place) - net.within[text[place]]
                    rare = np.flatnonzero(text[place] <= SHARED)
                    form = text[place][rare]
                    key = w.hashes[rare] + form.astype(np.uint64) * _FORM
                    at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                    known = keys[at] == key
                    each[rare[known]] += log_n[at[known]]
                    unknown = ~known & has_bit(bits, w.hashes[rare])
                    asked, form = rare[unknown], form[unknown]
                n = len(w.counts)
                others = pa.StructArray.from_arrays([pa.array(w.hashes[asked].view(np.int64)), pa.array(form)], ["word", "form"])
                edge = pa.array(np.searchsorted(row[asked], np.arange(n + 1)).astype(np.int32))
                yield pa.record_batch({"row": pa.array(np.arange(done, done + n)), "doc_id": batch.column(0)[w.rows],
                                       "n_words": pa.array(w.counts.astype(np.int64)),
                                       "log_likelihood": pa.array(np.bincount(row, each, n).astype(float)),
                                       "others": pa.ListArray.from_arrays(edge, others)})
                done += n

    scored = docs.select("doc_id", "text").mapInArrow(
        run, "row long, doc_id long, n_words long, log_likelihood double, others array<struct<word: long, form: long>>")
    if more_words:
        scored = materialize(scored, "scored")
        more = scored.select("row", F.inline("others")).join(rarer, ["word", "form"]).groupBy("row").agg(F.sum("log_n").alias("more"))
        scored = scored.join(more, "row", "left").withColumn("log_likelihood", F.expr("log_likelihood + coalesce(more, 0)"))
    return scored.select("doc_id", "n_words", "log_likelihood", F.when(
        F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("mean_log_probability"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_documents(docs, train(docs))
