"""Naive Bayes support vectors: a linear quality classifier on word and word-form n-grams.

A document is the set of its hashed n-grams: its words, and runs of one to three word
forms (capitals, digits, closing signs, repetition of the word before).  Every n-gram
indicator is scaled by the logarithm of how much more often it occurs in good documents
than in bad ones (Wang and Manning 2012), and a hinge loss is minimised on these vectors
by dual coordinate descent (Hsieh et al. 2008).

N-gram counts come from all labelled documents.  The linear model itself is fitted on at
most ``SAMPLE`` of them, chosen by a hash of their id.  Every text is read whole and only
once: the n-gram sets are written and then serve for counting, fitting and scoring.

Null and empty texts have no n-grams and get the score that the model gives to nothing.
Labels that are null or belong to no document are ignored; of repeated labels the lowest
counts.  Without labels of both kinds every score is 0.5.  Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certreg.llm.tables import Scratch
from certreg.llm.words import Words, mix, words
from certreg.session import materialize

N_FEATURES = 1 << 16
#: Most labelled documents the linear model is fitted on.
SAMPLE = 12_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def forms(w: Words) -> np.ndarray:
    """A number for the form of each word, the same for words that look alike."""
    def share(member: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(member)]
        return total[w.ends] - total[w.starts]

    if not len(w.starts):
        return np.zeros(0, np.uint64)
    size, last = w.ends - w.starts, w.data[w.ends - 1]
    before = w.data[np.maximum(w.ends - 2, w.starts)]
    upper = share((w.data >= 65) & (w.data < 91))
    sign = lambda b: np.where(_LETTER[b], 0, b).astype(np.int64)
    same = np.r_[False, w.hashes[1:] == w.hashes[:-1]]
    same[w.first[:-1][w.first[:-1] < len(same)]] = False
    code = sign(last) | sign(before) << 8 | np.minimum(upper, 2) << 16 | (share((w.data >= 48) & (w.data < 58)) > 0) << 18
    return mix((code | same << 19 | (size > 20) << 20 | (share(_LETTER[w.data]) == 0) << 21).astype(np.uint64))


def gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, grams): the distinct feature numbers, two bytes each."""
    for batch in batches:
        for w in words(batch.column(1), lower=True):
            rows, shaped = len(w.first) - 1, replace(w, hashes=forms(w))
            seen = np.zeros(rows * N_FEATURES, bool)
            for kind, (row, gram) in enumerate((w.grams(1), *(shaped.grams(n) for n in (1, 2, 3)))):
                seen[row * N_FEATURES + (mix(gram + np.uint64(kind)) % np.uint64(N_FEATURES)).astype(np.int64)] = True
            at = np.flatnonzero(seen)
            cut = np.searchsorted(at, np.arange(rows + 1) * N_FEATURES) * 2
            held = (at % N_FEATURES).astype("<u2").tobytes()
            yield pa.record_batch({"doc_id": batch.column(0)[w.rows], "grams": pa.array(
                [held[a:b] for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary())})


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either class that hold each n-gram, summed over a task."""
    total = np.zeros((2, N_FEATURES), np.int64)
    for batch in batches:
        for good, grams in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            total[good, np.frombuffer(grams, "<u2")] += 1
    at = np.flatnonzero(total.any(axis=0))
    yield pa.record_batch({"gram": pa.array(at), "bad": pa.array(total[0, at]), "good": pa.array(total[1, at])})


@dataclass(frozen=True)
class Model:
    """Weights per n-gram, the constant, and the logistic curve from margins to scores."""

    ratio: np.ndarray
    weights: np.ndarray
    constant: float = 0.0
    slope: float = 0.0
    shift: float = 0.0

    def vector(self, grams: np.ndarray) -> np.ndarray:
        """Scaled indicators of one document, of length one."""
        x = self.ratio[grams]
        return x / max(np.sqrt(x @ x), 1e-9)

    def margin(self, grams: np.ndarray) -> float:
        return float(self.vector(grams) @ self.weights[grams]) + self.constant

    def scores(self, sets: list[bytes]) -> np.ndarray:
        margins = np.array([self.margin(np.frombuffer(s, "<u2")) for s in sets])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def log_count_ratios(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    """log(share of the n-gram among good counts / among bad counts), each count one higher."""
    good, bad = good + 1.0, bad + 1.0
    return np.log((good / good.sum()) / (bad / bad.sum()))


def fit(ratio: np.ndarray, sets: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 12) -> Model:
    """Minimise |w|^2 / 2 + cost * sum of hinge losses, one dual variable at a time.

    Both classes carry the same total cost, however many rows they have.
    """
    model = Model(ratio, np.zeros(len(ratio)))
    xs, y = [model.vector(s) for s in sets], np.where(good, 1.0, -1.0)
    most = cost * len(y) / (2 * np.where(good, good.sum(), (~good).sum()))
    w, constant, alpha, rng = model.weights, 0.0, np.zeros(len(y)), np.random.default_rng(1)
    norms = np.array([x @ x + 1 for x in xs])
    for _ in range(rounds):
        for i in rng.permutation(len(y)):
            slack = y[i] * (xs[i] @ w[sets[i]] + constant) - 1
            new = min(max(alpha[i] - slack / norms[i], 0.0), most[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[sets[i]] += step * xs[i]
                constant += step
                alpha[i] = new
    margins = np.array([x @ w[s] for x, s in zip(xs, sets, strict=True)]) + constant
    a, b = np.ones(len(y)), np.zeros(2)
    share, a = most / most.sum(), np.stack([margins, a], axis=1)
    for _ in range(30):  # Newton steps for the logistic curve, slightly damped towards zero
        p = 1 / (1 + np.exp(-np.clip(a @ b, -30, 30)))
        slope = a.T @ (share * (p - good)) + 1e-3 * b
        b -= np.linalg.solve(a.T @ (a * (share * p * (1 - p))[:, None]) + 1e-3 * np.eye(2), slope)
    return Model(ratio, w, constant, float(b[0]), float(b[1]))


def train(sets: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``labels`` (doc_id, quality) and the n-gram ``sets`` of all documents."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("good"))
    counts = (known.join(sets, "doc_id").select("good", "grams")
              .mapInArrow(_class_counts, "gram long, bad long, good long")
              .groupBy("gram").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow())
    both = np.zeros((2, N_FEATURES))
    both[:, counts["gram"].to_numpy()] = counts["bad"].to_numpy(), counts["good"].to_numpy()
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    rows = sets.join(F.broadcast(sample), "doc_id").select("good", "grams").toArrow()
    good = rows["good"].to_numpy().astype(bool)
    if good.all() or not good.any():
        return Model(np.zeros(N_FEATURES), np.zeros(N_FEATURES))
    return fit(log_count_ratios(*both), [np.frombuffer(x, "<u2") for x in rows["grams"].to_pylist()], good)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text); 1 is best."""
    sets = materialize(docs.select("doc_id", "text").mapInArrow(gram_sets, "doc_id long, grams binary"), "gram-sets")
    model = docs.sparkSession.sparkContext.broadcast(train(sets, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(model.value.scores(batch.column(1).to_pylist()))})

    return sets.mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores ``least`` or more."""
    scratch = Scratch(docs.sparkSession, "quality")
    sets = scratch.write("sets", docs.select("doc_id", "text").mapInArrow(gram_sets, "doc_id long, grams binary"))
    model = docs.sparkSession.sparkContext.broadcast(train(sets, labels))
    scratch.drop("sets")
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.record_batch([pa.nulls(len(batch)), batch.column(at)], ["doc_id", "text"])
            scores = [model.value.scores(part.column(1).to_pylist()) for part in gram_sets(iter([texts]))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) >= least))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """A third of all ids, whose labels are kept for measuring and never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
