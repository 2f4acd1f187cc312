"""Approximate nearest neighbours by cosine: multiprobe p-stable hashing, exact reranking.

Vectors are scaled to length one, where the nearest by angle is the nearest by distance.
Each of several tables cuts the space into cells: ``floor((a . x + b) / width)`` for a few
Gaussian directions a.  A query visits, in every table, its own cell and then neighbouring
ones in the order in which they are likely to hold a near vector: the smaller the squared
distances from the query to the cell walls it has to cross, the earlier (Lv et al. 2007).
Whatever shares a visited cell is compared with the query exactly, in double precision.

Queries are handled in blocks of a fixed size.  A block's visited cells and vectors are
broadcast, all rows stream past them where they lie, and each batch of rows returns at
most ``k`` rows a query; no vector is shuffled and no list of candidates is ever stored.
What a block finds is written before the next one starts, so that neither the driver nor the
plan ever holds more than one.  Queries whose cells held fewer than ``k`` rows, as happens in
small tables, are compared with all rows.

Vectors that are null, of another length than most, all zero, or that hold a null or a
non-finite component take no part.  Equal scores go to the smaller id; repeated ids are
kept.  An empty table, or one without usable queries, gives an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certreg.llm.tables import Scratch

RESULT = "query_id long, vec_id long, score double"
#: Queries broadcast at once: with 1,000 dimensions a block holds 16 MB.
BLOCK = 2048
#: Pairs compared at once.
PAIRS = 1 << 17


@dataclass(frozen=True)
class Cells:
    """Hash tables: how many, directions in each, width of a cell, cells visited in each."""

    tables: int = 16
    directions: int = 8
    width: float = 1.5
    probes: int = 150
    seed: int = 7

    def project(self, unit: np.ndarray) -> np.ndarray:
        """Positions along every direction in cell widths: (rows, tables, directions)."""
        rng = np.random.default_rng(self.seed)
        a = rng.standard_normal((unit.shape[1], self.tables * self.directions))
        b = rng.random(self.tables * self.directions)
        return (unit @ (a / self.width) + b).reshape(len(unit), self.tables, self.directions)

    def keys(self, cells: np.ndarray) -> np.ndarray:
        """One number per cell: (..., tables, directions) integers to (..., tables)."""
        odd = np.random.default_rng(self.seed + 1).integers(1, 1 << 62, (self.tables, self.directions)) * 2 + 1
        return (cells.astype(np.int64) * odd).sum(axis=-1) + np.arange(self.tables)

    def steps(self) -> np.ndarray:
        """Which walls a visit may cross, as -1, 0 or 1 per rank of wall distance.

        Rank r is the r-th nearest of the 2 * directions walls; a set never crosses both
        walls of one direction, which ``visits`` checks.  Sets are listed by the distance
        expected of them, four times as many as are visited.
        """
        m = self.directions
        expected = np.array([r * (r + 1) / (4 * (m + 1) * (m + 2)) if r <= m else
                             1 - (2 * m + 1 - r) / (m + 1) + (2 * m + 1 - r) * (2 * m + 2 - r) / (4 * (m + 1) * (m + 2))
                             for r in range(1, 2 * m + 1)])
        sets = [s for size in range(min(m, 5) + 1) for s in itertools.combinations(range(2 * m), size)]
        sets.sort(key=lambda s: expected[list(s)].sum())
        out = np.zeros((min(4 * self.probes, len(sets)), 2 * m))
        for i, s in enumerate(sets[:len(out)]):
            out[i, list(s)] = 1
        return out

    def visits(self, unit: np.ndarray) -> np.ndarray:
        """Keys of the visited cells of each query, likeliest first: (rows, tables, probes)."""
        at = self.project(unit)
        home = np.floor(at)
        walls = np.concatenate([at - home, 1 - (at - home)], axis=-1)  # down, then up
        rank = np.argsort(walls, axis=-1)
        near = np.take_along_axis(walls, rank, axis=-1) ** 2
        steps, m = self.steps(), self.directions
        cost = near @ steps.T
        move = np.zeros((*rank.shape[:2], len(steps), 2 * m), dtype=np.int8)
        np.put_along_axis(move, np.broadcast_to(rank[:, :, None, :], move.shape),
                          np.broadcast_to(steps.astype(np.int8), move.shape), axis=-1)
        cost[(move[..., :m] & move[..., m:]).any(axis=-1)] = np.inf
        best = np.argsort(cost, axis=-1, kind="stable")[..., :self.probes]
        moved = np.take_along_axis(move[..., m:] - move[..., :m], best[..., None], axis=2)
        cells = home[:, :, None, :] + moved
        return np.swapaxes(self.keys(np.swapaxes(cells, 1, 2)), 1, 2)


def usable(vector: Column) -> Column:
    """Whether a vector can have an angle."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    finite = ~F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(wide, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best rows of each query, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    q = query[order]
    first = np.flatnonzero(np.r_[True, q[1:] != q[:-1]]) if len(q) else np.zeros(0, int)
    rank = np.arange(len(q)) - np.repeat(first, np.diff(np.r_[first, len(q)]))
    return order[rank < k]


def candidates(cells: Cells, probe_keys: np.ndarray, probe_query: np.ndarray, n_queries: int,
               unit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, row) pairs that share a visited cell in any table, each once."""
    keys = cells.keys(np.floor(cells.project(unit)))
    low, high = np.searchsorted(probe_keys, keys, "left"), np.searchsorted(probe_keys, keys, "right")
    hits = (high - low).sum(axis=1)
    start = 0
    while start < len(unit):
        end = max(start + 1, int(np.searchsorted(np.cumsum(hits[start:]), PAIRS, "right")) + start)
        n = (high - low)[start:end]
        at = np.repeat(low[start:end].ravel(), n.ravel()) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n.ravel(), n.ravel())
        row = np.repeat(np.repeat(np.arange(start, end), cells.tables), n.ravel())
        pair = np.unique(row * n_queries + probe_query[at])
        yield pair % n_queries, pair // n_queries
        start = end


def all_pairs(n_queries: int, n_rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every (query, row) pair, some rows at a time."""
    step = max(1, PAIRS // n_queries)
    for low in range(0, n_rows, step):
        rows = np.arange(low, min(low + step, n_rows))
        yield np.tile(np.arange(n_queries), len(rows)), np.repeat(rows, n_queries)


def _search(query_ids: np.ndarray, queries: np.ndarray, cells: Cells | None, k: int):
    """Compare a block of queries with rows that share a visited cell, or with all rows if there are no cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = _unit(queries)
        if cells:
            visits = np.concatenate([cells.visits(asked[i:i + 64]) for i in range(0, len(asked), 64)])
            probe_query = np.repeat(np.arange(len(queries)), visits[0].size)
            order = np.argsort(visits.ravel(), kind="stable")
            probe_keys, probe_query = visits.ravel()[order], probe_query[order]
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            if len(ids):
                unit = _unit(_matrix(batch.column(1)))
                pairs = candidates(cells, probe_keys, probe_query, len(queries), unit) if cells else all_pairs(len(queries), len(unit))
                for q, row in pairs:
                    other = query_ids[q] != ids[row]
                    q, row = q[other], row[other]
                    score = np.einsum("ij,ij->i", asked[q], unit[row])
                    best = [np.concatenate(x) for x in zip(best, (q, ids[row], score), strict=True)]
                    keep = _best(*best, k)
                    best = [x[keep] for x in best]
        yield pa.record_batch([pa.array(query_ids[best[0]]), pa.array(best[1]), pa.array(best[2])],
                              ["query_id", "vec_id", "score"])
    return run


def _search_blocks(rows: DataFrame, asked: DataFrame, cells: Cells | None, k: int, scratch: Scratch, name: str) -> DataFrame:
    """What all rows answer to all queries, ``BLOCK`` queries at a time."""
    blocks = -(-asked.count() // BLOCK)
    found = rows.sparkSession.createDataFrame([], RESULT)
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if len(some):
            search = _search(some["vec_id"].to_numpy(), _matrix(some["embedding"].combine_chunks()), cells, k)
            found = scratch.write(f"{name}/block={block}", rows.mapInArrow(search, RESULT))
    return found if blocks < 2 else rows.sparkSession.read.parquet(f"{scratch.root}/{name}").drop("block")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, cells: Cells | None = None) -> DataFrame:
    """The k nearest found of each query: query_id, rank (from 1), vec_id, score.

    Both tables hold vec_id and embedding; a row is never its own neighbour.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "nearest")
    rows, asked = (t.select("vec_id", "embedding").where(usable(F.col("embedding"))) for t in (vectors, queries))
    size = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    found = spark.createDataFrame([], RESULT)
    if size is not None:
        rows, asked = (t.where(F.size("embedding") == size["n"]) for t in (rows, asked))
        found = _search_blocks(rows, asked, cells or Cells(), k, scratch, "near")
        full = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
        lacking = scratch.write("lacking", asked.join(full, "vec_id", "left_anti"))
        again = _search_blocks(rows, lacking, None, k, scratch, "all")
        found = found.join(lacking.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(again)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(rows, rows.where(F.col("vec_id") % 50 == 0))
