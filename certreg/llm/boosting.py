"""Gradient-boosted regression trees for yes-or-no questions, in numpy.

Features are cut into at most 32 bins.  Every tree has a fixed depth, so a tree is three
short arrays and a million rows pass through it without a Python loop over rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class Boosted:
    """Trees as heaps: node i asks ``x[feature] > bound`` and goes on to 2i + 1 or 2i + 2."""

    features: np.ndarray
    bounds: np.ndarray
    leaves: np.ndarray
    base: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, bound, leaf in zip(self.features, self.bounds, self.leaves, strict=True):
            at = np.zeros(len(x), np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                at = 2 * at + 1 + (x[rows, feature[at]] > bound[at])
            total += leaf[at - len(feature)]
        return total


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, least: float = 2.0) -> Boosted:
    """Minimise the logistic loss by second-order boosting; ``least`` damps small leaves."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(cut, c, "left") for cut, c in zip(cuts, x.T, strict=True)], axis=1)
    width, inner = x.shape[1], 2 ** depth - 1
    base = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    score, out = np.full(len(y), base), ([], [], [])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        first, second = y - p, p * (1 - p)
        feature, bound, at = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for level in range(depth):
            low, n = 2 ** level - 1, 2 ** level
            cell = (((at - low)[:, None] * width + np.arange(width)) * BINS + binned).ravel()
            sums = [np.bincount(cell, np.repeat(v, width), n * width * BINS).reshape(n, width, BINS).cumsum(axis=2)
                    for v in (first, second)]
            gain = sum((g ** 2) / (h + least) for g, h in (sums, [s[..., -1:] - s for s in sums]))
            best = gain[..., :-1].reshape(n, -1).argmax(axis=1)
            for i, b in enumerate(best):
                f, k = divmod(int(b), BINS - 1)
                if k < len(cuts[f]):
                    feature[low + i], bound[low + i] = f, cuts[f][k]
            at = 2 * at + 1 + (x[np.arange(len(y)), feature[at]] > bound[at])
        leaf = at - inner
        value = rate * np.bincount(leaf, first, inner + 1) / (np.bincount(leaf, second, inner + 1) + least)
        score += value[leaf]
        for held, new in zip(out, (feature, bound, value), strict=True):
            held.append(new)
    return Boosted(*map(np.array, out), base)
