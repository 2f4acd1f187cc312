"""A compressed full-text index over numbered words, searched for many patterns at once.

The index is the Burrows-Wheeler transform of the text, held in a wavelet matrix: one bit
per word and level, packed into 64-bit numbers with running counts.  A pattern is searched
from its last word to its first.  All operations take arrays of positions, so the cost per
word of a pattern is a few numpy steps shared by every pattern.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Suffixes sorted by at least their first ``depth`` words, and ranks by 1, 2, 4, ... words."""
    n, ranks, reach = len(text), {}, 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    ranks[1] = rank
    order = np.argsort(rank, kind="stable")
    while reach < depth:
        after = np.zeros(n, np.int64)
        after[:n - reach] = rank[reach:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.r_[0, key[order][1:] != key[order][:-1]]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        reach *= 2
        ranks[reach] = rank
    return order, ranks


class Wavelet:
    """How often a word occurs before a position, for words numbered from 0."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels, self.bits, self.counts, self.zeros = max(1, int(n_symbols - 1).bit_length()), [], [], []
        for level in range(self.levels - 1, -1, -1):
            bit = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.r_[bit, np.zeros(64 - len(bit) % 64, bool)], bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.counts.append(np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.zeros.append(int(len(bit) - bit.sum()))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (_ONE << (at & 63).astype(np.uint64)) - _ONE
        return self.counts[level][word] + np.bitwise_count(self.bits[level][word] & below)

    def rank(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each symbol before ``low`` and before ``high``."""
        start = np.zeros(len(symbol), np.int64)
        for level in range(self.levels):
            one = (symbol >> (self.levels - 1 - level) & 1).astype(bool)

            def down(at: np.ndarray) -> np.ndarray:
                ones = self._ones(level, at)
                return np.where(one, self.zeros[level] + ones, at - ones)

            start, low, high = down(start), down(low), down(high)
        return low - start, high - start


class FMIndex:
    """Index of a text of numbered words; word 0 separates passages and is never searched.

    ``owner`` gives a number for every position, such as the document it belongs to.
    """

    def __init__(self, text: np.ndarray, owner: np.ndarray, window: int):
        self.window = window
        order, ranks = suffix_order(text, window + 1)
        n_symbols = int(text.max()) + 1
        self.first = np.r_[0, np.cumsum(np.bincount(text, minlength=n_symbols))]
        self.wavelet = Wavelet(text[order - 1], n_symbols)
        # Suffixes that share their first ``window`` words form one block.
        half = 1 << (window.bit_length() - 1)
        later = np.minimum(order + window - half, len(text) - 1)
        new = np.r_[True, (np.diff(ranks[half][order]) != 0) | (np.diff(ranks[half][later]) != 0)]
        self.block = np.cumsum(new) - 1
        self.edge = np.r_[np.flatnonzero(new), len(text)]
        self.least = np.minimum.reduceat(owner[order], self.edge[:-1])

    def least_owners(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics of patterns ``text[start:end]``, as far as they reach a window.

        Returns (position, owner) for every position of a pattern from which at least
        ``window`` words occur in the index: the least owner of such an occurrence.
        """
        starts, at, right, every = starts.copy(), ends.copy(), ends.copy(), self.first[-1]
        low, high = np.zeros(len(at), np.int64), np.full(len(at), every)
        places, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(at):
            at = at - 1
            word = text[at]
            a, b = self.wavelet.rank(word, low, high)
            low, high = self.first[word] + a, self.first[word] + b
            lost = low >= high
            if lost.any():  # no match ends here and reaches this far: try the next end to the left
                right = np.where(lost, right - 1, right)
                at = np.where(lost, right, at)
                low, high = np.where(lost, 0, low), np.where(lost, every, high)
            full = ~lost & (right - at >= self.window)
            if full.any():
                block = self.block[low[full]]
                low[full], high[full], right[full] = self.edge[block], self.edge[block + 1], at[full] + self.window
                places.append(at[full])
                owners.append(self.least[block])
            going = (at > starts) & (right - starts >= self.window)
            if not going.all():
                at, starts, right, low, high = (x[going] for x in (at, starts, right, low, high))
        return np.concatenate(places), np.concatenate(owners)
