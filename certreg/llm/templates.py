"""Find benchmark questions in documents, also with other numbers, names or units.

Every word becomes its lower-case core, or a typed placeholder if it is a number, a
capitalised name (not a word all in capitals) or a unit of measurement.  A run of names or of
numbers is one placeholder, so that "Uncle Tom" can stand for "Tom".  A question is present
where at least 75 % of its five-word windows occur, in places that differ by a few words at
most, and where its slots are filled consistently: a name that occurs twice in the question
must be replaced by the same word both times.

A window also counts if its words agree in any case, so that a text in lower case or in
capitals is found.  One with fewer than two ordinary words says little about a question and
counts only then.

Questions are broadcast in blocks of bounded size; documents stream past each block where
they lie, so no document is shuffled and any number of questions can be searched.  A text is
first searched for each question's rarest windows, just so many that a question without any
of them cannot be present.  A phrase that thousands of questions share thus costs nothing.

Null and empty texts hold no question.  Questions of fewer than five words are too short
to tell and are ignored.  Repeated rows on either side are reported for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certreg.llm.words import Words, mix, slice_hashes, words

RUN = 5
#: Words by which the parts of a question may have moved against each other.
BAND = 8
#: Questions broadcast at once.
BLOCK = 20_000
#: Matching windows handled at once.
HITS = 1 << 20
#: Units that a question may exchange for one another.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound "
         "pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week "
         "weeks month months year years cent cents dollar dollars euro euros percent degree degrees metre metres meter meters "
         "kilometer kilometers kilometre kilometres mph kmh celsius fahrenheit").split()

_WORD, _CORE = 0xC2B2AE3D27D4EB4F, 0x9E3779B97F4A7C1B
NUMBER, NAME, UNIT = (np.uint64(k) for k in (11, 22, 33))
_LETTER, _LOWER = np.zeros(256, bool), np.arange(256, dtype=np.uint64) + np.uint64(1)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER[65:91] = _LOWER[97:123]
_LOWER = mix(_LOWER)


@dataclass
class Templates:
    """Cores of words, which of them fill a slot, and where each word or run of names or numbers begins.

    ``typed`` and ``plain`` hold the hashes of windows of such parts and of cores; ``part`` and
    ``at`` say with which part or word they begin.
    """

    core: np.ndarray
    slot: np.ndarray
    begins: np.ndarray
    part: np.ndarray
    typed: np.ndarray
    telling: np.ndarray
    at: np.ndarray
    plain: np.ndarray


def _cores(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends without the signs around it, and its hash."""
    place, n = np.flatnonzero(_LETTER[w.data]), len(w.data)
    low, high = np.searchsorted(place, w.starts), np.searchsorted(place, w.ends)
    place = np.r_[place, n]
    has = high > low
    start, end = np.where(has, place[low], w.starts), np.where(has, place[high - 1] + 1, w.ends)
    data = w.data.copy()
    data[1:][(w.data[:-1] == 0xC3) & (w.data[1:] < 0x9F) & (w.data[1:] != 0x97)] += 32  # accented capitals
    return start, end, slice_hashes(_LOWER[data], start, end, _CORE)


def _unit_hashes() -> np.ndarray:
    return np.sort(_cores(next(words(pa.array([" ".join(UNITS)]))))[2])


def templates(w: Words, units: np.ndarray) -> Templates:
    start, end, core = _cores(w)
    first = w.data[np.minimum(start, max(len(w.data) - 1, 0))] if len(start) else np.zeros(0, np.uint8)
    template = core.copy()
    second = w.data[np.minimum(start + 1, max(len(w.data) - 1, 0))] if len(start) else first
    template[(first >= 65) & (first < 91) & (second >= 97) & (end - start > 1)] = NAME
    template[np.isin(core, units)] = UNIT
    template[(first >= 48) & (first < 58)] = NUMBER
    row = w.row_of_word()
    more = np.zeros(len(core), bool)
    more[1:] = (template[1:] == template[:-1]) & np.isin(template[1:], (NAME, NUMBER)) & (row[1:] == row[:-1])
    begins = np.flatnonzero(~more)

    def starts(row: np.ndarray) -> np.ndarray:
        return np.flatnonzero(row[RUN - 1:] == row[:max(len(row) - RUN + 1, 0)])

    part, at = starts(row[begins]), starts(row)
    ordinary = np.r_[0, np.cumsum(template[begins] == core[begins])]
    return Templates(core, template != core, np.r_[begins, len(core)], part, slice_hashes(template[begins], part, part + RUN, _WORD),
                     ordinary[part + RUN] - ordinary[part] >= 2, at, slice_hashes(core, at, at + RUN, _WORD) + np.uint64(1))


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, ... for size[i] numbers each."""
    return np.repeat(first, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)


def _parts(size: np.ndarray) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about ``HITS``, and one entry at least."""
    total, low = np.cumsum(size), 0
    while low < len(size):
        high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + HITS, "right")))
        yield slice(low, high)
        low = high


def _in_row(window: np.ndarray, row: np.ndarray) -> np.ndarray:
    """One number for a window in a row."""
    return mix(window + row.astype(np.uint64) * np.uint64(_WORD))


class Questions:
    """Windows of some questions, sorted for lookup."""

    def __init__(self, ids: list[int], texts: pa.Array, share: float):
        self.units, self.share = _unit_hashes(), share
        self.ids, self.first, self.windows, held, done = np.array(ids, np.int64), [0], np.zeros(len(ids), np.int64), [], 0
        core, slot, begins = [], [], []
        for w in words(texts):
            t, row = templates(w, self.units), w.row_of_word()
            size = np.diff(t.begins)[t.part]
            typed = np.repeat(t.begins[t.part], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            # A question of fewer parts than a window has can only be told by its words.
            few = ~np.isin(row[t.at], row[typed])
            counted = few | np.isin(t.at, typed)
            telling = np.repeat(t.telling, size)
            by_word = counted
            self.windows += np.bincount(row[t.at[counted]] + w.rows.start, minlength=len(ids))
            for at, window in ((typed[telling], np.repeat(t.typed, size)[telling]), (t.at[by_word], t.plain[by_word])):
                held.append((window, row[at] + w.rows.start, at - w.first[row[at]]))
            core.append(t.core)
            slot.append(t.slot)
            begins.append(t.begins[:-1] + done)
            self.first.extend((w.first[1:] + done).tolist())
            done += len(t.core)
        self.core, self.slot, self.begins, self.first = *(np.concatenate(x) for x in (core, slot, [*begins, [done]])), np.array(self.first)
        window, item, at = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(item, kind="stable")
        self.window, self.item, self.at = window[order], item[order], at[order]
        self.first_window = np.searchsorted(self.item, np.arange(len(ids) + 1))
        rare = self._rarest()
        order = np.argsort(self.window[rare], kind="stable")
        self.rare_window, self.rare_item = self.window[rare][order], self.item[rare][order]

    def _rarest(self) -> np.ndarray:
        """Windows of which each question that is present has at least one: the rarest places beyond the share that may be missing."""
        if not len(self.window):
            return np.zeros(0, bool)
        _, same, many = np.unique(self.window, return_inverse=True, return_counts=True)
        place, of = np.unique(self.item * (int(self.at.max()) + 1) + self.at, return_inverse=True)
        item = place // (int(self.at.max()) + 1)
        usual = np.bincount(of, many[same])
        order = np.lexsort((usual, item))
        rank = np.empty(len(place), np.int64)
        rank[order] = np.arange(len(place)) - np.searchsorted(item, item[order])
        enough = np.ceil(self.share * self.windows).astype(np.int64)
        return (rank <= np.bincount(item, minlength=len(self.windows))[item] - enough[item])[of]

    def _candidates(self, row: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, question) pairs that share a rare window, each once."""
        low, high = np.searchsorted(self.rare_window, window, "left"), np.searchsorted(self.rare_window, window, "right")
        some, pairs, n = np.flatnonzero(high > low), [np.zeros(0, np.int64)], len(self.ids)
        for part in _parts((high - low)[some]):
            at = some[part]
            size = high[at] - low[at]
            pairs.append(np.unique(np.repeat(row[at], size) * n + self.rare_item[_spread(low[at], size)]))
        pair = np.unique(np.concatenate(pairs))
        return pair // max(n, 1), pair % max(n, 1)

    def find(self, w: Words) -> Iterator[tuple[int, int, int, float]]:
        """(row, question, first word, share of its windows) for every question that some rows hold."""
        t = templates(w, self.units)
        window, at = np.r_[t.typed[t.telling], t.plain], np.r_[t.begins[t.part[t.telling]], t.at]
        row_of_word = w.row_of_word()
        rows, items = self._candidates(row_of_word[at], window)
        if not len(rows):
            return
        held = _in_row(window, row_of_word[at])
        order = np.argsort(held, kind="stable")
        held, size = held[order], np.diff(self.first_window)[items]
        for part in _parts(size):
            of = np.repeat(np.arange(part.start, part.stop), size[part])
            asked = _spread(self.first_window[items[part]], size[part])
            wanted = _in_row(self.window[asked], rows[of])
            low, high = np.searchsorted(held, wanted, "left"), np.searchsorted(held, wanted, "right")
            # Cut between questions, so that each is judged by all of its windows.
            each = np.bincount(of - part.start, high - low, part.stop - part.start).astype(np.int64)
            edge = np.searchsorted(of, np.arange(part.start, part.stop + 1))
            for few in _parts(each):
                here = slice(edge[few.start], edge[few.stop])
                n = (high - low)[here]
                hit = order[_spread(low[here], n)]
                yield from self._matches(t, w, row_of_word, np.repeat(asked[here], n), at[hit], hit < t.telling.sum())

    def _matches(self, t: Templates, w: Words, row_of_word: np.ndarray, held: np.ndarray, given: np.ndarray,
                 typed: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Questions among windows that match: ``held`` of the questions, at the words ``given`` of the texts."""
        if not len(held):
            return
        item, asked = self.item[held], self.at[held]
        row, begin = row_of_word[given], given - asked
        order = np.lexsort((begin, item, row))
        row, item, asked, given, typed, begin = (x[order] for x in (row, item, asked, given, typed, begin))
        group = np.cumsum(np.r_[0, (np.diff(row) != 0) | (np.diff(item) != 0)])
        key = group * (np.ptp(begin) + BAND + 1) + begin - begin.min()
        end = np.searchsorted(key, key + BAND, "right")
        maybe = np.flatnonzero((end - np.arange(len(key)) >= self.share * self.windows[item]) & np.r_[True, np.diff(key) != 0])
        places = [(-len(np.unique(asked[i:end[i]])), i) for i in maybe.tolist()]
        taken: dict[int, list[int]] = {}
        for count, i in sorted(places):  # the fullest place first; others near it are the same question again
            here, mine, near = slice(i, end[i]), int(item[i]), taken.setdefault(int(group[i]), [])
            if -count < self.share * self.windows[mine] or any(abs(begin[i] - x) <= BAND for x in near):
                continue
            offset, many = np.unique(begin[here], return_counts=True)
            main = int(offset[many.argmax()])
            by_distance = np.argsort(np.abs(begin[here] - main), kind="stable")
            by_distance = by_distance[typed[here][by_distance]]
            if self.consistent(t, asked[here][by_distance] + self.first[mine], given[here][by_distance]):
                near.append(int(begin[i]))
                yield int(row[i]), mine, max(0, main - int(w.first[row[i]])), -count / int(self.windows[mine])

    def consistent(self, t: Templates, asked: np.ndarray, given: np.ndarray) -> bool:
        """Whether each filled-in word of the question became one and the same word throughout.

        Windows that begin at ``asked`` and ``given`` match.  A run of names or numbers that
        became longer or shorter is not compared, as its words have no counterparts.
        """
        ours, theirs = ((np.searchsorted(begins, at, "right") - 1)[:, None] + np.arange(RUN)
                        for begins, at in ((self.begins, asked), (t.begins, given)))
        ours, first = np.unique(ours, return_index=True)
        theirs = theirs.ravel()[first]
        size = self.begins[ours + 1] - self.begins[ours]
        same = self.slot[self.begins[ours]] & (size == t.begins[theirs + 1] - t.begins[theirs])
        size, ours, theirs = size[same], self.begins[ours[same]], t.begins[theirs[same]]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        pairs = np.stack([self.core[np.repeat(ours, size) + within], t.core[np.repeat(theirs, size) + within]])
        return len(np.unique(pairs, axis=1).T) <= len(np.unique(pairs[0]))


def _blocks(items: DataFrame, share: float) -> Iterator[Questions]:
    """The questions, at most about ``BLOCK`` at a time."""
    items = items.select("item_id", "text").where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    blocks = -(-items.count() // BLOCK)
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if len(some):
            yield Questions(some["item_id"].to_pylist(), some["text"].combine_chunks(), share)


def find_questions(docs: DataFrame, items: DataFrame, share: float = 0.75) -> DataFrame:
    """doc_id, item_id, first_word and share of every question of ``items`` found in ``docs``."""
    schema = "doc_id long, item_id long, first_word long, share double"

    def search(held):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for w in words(batch.column(1)):
                    found = list(held.value.find(w))
                    row, item, at, part = zip(*found, strict=True) if found else ((),) * 4
                    yield pa.record_batch({
                        "doc_id": batch.column(0)[w.rows].take(pa.array(row, pa.int64())),
                        "item_id": pa.array(held.value.ids[list(item)], pa.int64()), "first_word": pa.array(at, pa.int64()),
                        "share": pa.array(part, pa.float64())})
        return run

    found = docs.sparkSession.createDataFrame([], schema)
    for questions in _blocks(items, share):
        held = docs.sparkSession.sparkContext.broadcast(questions)
        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search(held), schema))
    return found


def without_questions(docs: DataFrame, items: DataFrame, share: float = 0.75) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text holds no question."""
    at, schema = docs.columns.index("text"), docs.schema

    def clean(held) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                for w in words(batch.column(at)):
                    keep[[row + w.rows.start for row, *_ in held.value.find(w)]] = False
                yield batch.filter(pa.array(keep))
        return run

    for questions in _blocks(items, share):
        docs = docs.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(questions)), schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions: one row per document with the questions found."""
    found = find_questions(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("share").alias("share"))
