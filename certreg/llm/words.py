"""Words and word n-grams of whole Arrow text columns, hashed with numpy.

A word is a maximal run of bytes other than space and the control characters tab to
carriage return.  In UTF-8 these bytes never occur inside a longer character, so words
are found on the raw bytes of a column and no Python loop runs over rows or words.

Hashes are sums ``sum(code[b_j] * base**j)`` modulo 2**64, so that the hash of any slice
comes from two prefix sums; a final bit mix spreads them.  They depend on the content
only: every executor and every run gives the same word the same number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes and rows handled at once; a longer document is still handled whole.
CHUNK_BYTES, CHUNK_ROWS = 1 << 18, 128

_U = np.uint64
_BASE_BYTE, _BASE_WORD = 0x9E3779B97F4A7C1B, 0xD1342543DE82EF93
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x.astype(_U, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_CODE = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
_CODE_LOWER = _CODE.copy()
_CODE_LOWER[65:91] = _CODE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
#: ASCII signs and white space: what parts words of letters and digits only.
SIGNS = np.zeros(256, dtype=bool)
SIGNS[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = True


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; base is odd, so its inverse exists."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        row = np.full(max(n, 1 << 16), base, dtype=_U)
        row[0] = 1
        have = np.multiply.accumulate(row)
        if n <= 4 * CHUNK_BYTES:  # one huge word must not pin its table for good
            _powers[base] = have
    return have[:n]


def slice_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of codes[start:end] for each pair; equal slices get equal hashes.

    ``starts`` ascend, so that a long document needs sums over one part of it at a time.
    """
    out = np.zeros(len(starts), dtype=_U)
    cuts = [*np.searchsorted(starts, np.arange(0, len(codes), CHUNK_BYTES)).tolist(), len(starts)]
    for a, b in pairwise(cuts):
        if a < b:
            low, high = int(starts[a]), int(ends[a:b].max())
            total = np.zeros(high - low + 1, dtype=_U)
            np.cumsum(codes[low:high] * _power(base, high - low), out=total[1:])
            back = _power(pow(base, -1, 1 << 64), high - low + 1)
            begin, end = starts[a:b] - low, ends[a:b] - low
            out[a:b] = mix((total[end] - total[begin]) * back[begin] + (end - begin).astype(_U))
    return out


@dataclass
class Words:
    """Words of some consecutive rows: row i owns words first[i] to first[i + 1]."""

    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def grams(self, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(row, hash) of every run of n words inside one row, in order.

        With ``short``, a row of 1 to n - 1 words gives its whole sequence as one gram.
        """
        counts = self.counts
        many = np.maximum(counts - n + 1, (counts > 0) if short else 0)
        row = np.repeat(np.arange(len(counts)), many)
        at = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) + self.first[row]
        return row, slice_hashes(self.hashes, at, np.minimum(at + n, self.first[row + 1]), _BASE_WORD)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes, offsets) of a text column; null counts as empty text."""
    column = (pc.fill_null(column, "") if column.null_count else column).cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def pieces(offsets: np.ndarray, size: int = CHUNK_BYTES, rows: int = CHUNK_ROWS) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes and few rows; every row is in one of them, whole."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        high = min(high, low + rows, n)
        yield low, high
        low = high


def words(column: pa.Array, lower: bool = False, size: int = CHUNK_BYTES, between: np.ndarray = _SPACE) -> Iterator[Words]:
    """The words of every row, a few rows at a time; ``lower`` reads A-Z as a-z.

    ``between`` says which bytes part words, by default white space.
    """
    data, offsets = text_bytes(column)
    for low, high in pieces(offsets, size):
        part = data[offsets[low]:offsets[high]]
        edge = offsets[low:high + 1] - offsets[low]
        inside = np.zeros(len(part) + 1, dtype=bool)
        inside[:-1] = ~between[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cut = edge[:-1][edge[:-1] < len(part)]
        begins[cut] = inside[cut]  # the last word of one row never joins the first of the next
        last = inside[:-1].copy()
        last &= ~inside[1:] | begins[1:]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(last) + 1
        hashes = slice_hashes((_CODE_LOWER if lower else _CODE)[part], starts, ends, _BASE_BYTE)
        yield Words(slice(low, high), part, starts, ends, np.searchsorted(starts, edge), hashes)


def distinct(row: np.ndarray, value: np.ndarray, counts: bool = False) -> tuple[np.ndarray, ...]:
    """Distinct (row, value) pairs, sorted, with how often each occurs if asked; row is ascending in the input."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    times = (np.diff(np.r_[np.flatnonzero(new), len(row)]),) if counts else ()
    return row[new], value[new], *times
