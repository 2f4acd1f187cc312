"""Find the licences that texts name: identifier tags, notice phrases and licence expressions.

One Aho-Corasick automaton looks for notice phrases in a text's words, another for tags such
as ``SPDX-License-Identifier:`` in the text itself.  What follows a tag is a licence
expression, like ``(MIT OR GPL-2.0-only) AND CC-BY-4.0``.  A shunting-yard parser evaluates it
to a number that says how freely the text may be reused: ``or`` leaves the reader the freer
side, ``and`` binds to the stricter one, and an exception after ``with`` loosens a licence.

A word is a run of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case.
Texts are searched whole.  Null and empty texts name nothing: no words, empty lists, freedom 0.
A text that repeats a phrase any number of times gives one entry with the number of places.
Repeated rows are reported each, empty tables give empty results, extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licences told apart, and how freely each lets a text be reused (1: with attribution at most).
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "zlib": 1.0, "unlicense": 1.0, "cc0": 1.0, "cc-by": 1.0,
    "mpl": 0.7, "epl": 0.7, "lgpl": 0.7, "cc-by-sa": 0.5, "gpl": 0.5, "agpl": 0.4,
    "cc-by-nd": 0.2, "cc-by-nc": 0.2, "cc-by-nc-sa": 0.2, "cc-by-nc-nd": 0.1, "reserved": 0.0,
}
#: An exception makes a licence at least this free.
EXCEPTION = 0.7
#: Plain names, counted wherever they stand.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Other names and sentences of licence notices.  Of several that begin at one word the longest counts.
NOTICES = {
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd", "bsd license": "bsd", "isc license": "isc",
    "permission to use copy modify and or distribute this software": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "mozilla public license": "mpl", "eclipse public license": "epl",
    "lesser general public license": "lgpl", "library general public license": "lgpl", "affero general public license": "agpl",
    "cc0": "cc0", "cc by": "cc-by", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa", "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by", "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd", "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "all rights reserved": "reserved",
}
TAGS = ("spdx-license-identifier:", "license-expression:", "license:", "licence:")
RESULT = ("doc_id long, n_words long, phrases array<struct<phrase string, label string, places long, first_word long, last_word long>>, "
          "expressions array<string>, labels array<string>, freedom double")

_BINDS = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t\"'`]*([()]|[a-z0-9](?:[a-z0-9.+:-]*[a-z0-9+])?)")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).translate(_LOWER)


@lru_cache(maxsize=1)
def automata():
    """The automata for phrases, each between two spaces, and for tags."""
    import ahocorasick

    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase in (*NAMES, *NOTICES):
        phrases.add_word(f" {phrase} ", phrase)
    for tag in TAGS:
        tags.add_word(tag, tag)
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def licence(identifier: str) -> str | None:
    """The licence that an identifier such as ``gpl-2.0-only`` belongs to."""
    known = [x for x in FREEDOM if identifier == x or identifier.startswith((f"{x}-", f"{x}+"))]
    return max(known, key=len, default=None)


def evaluate(text: str, at: int = 0) -> tuple[str, set[str], float]:
    """The licence expression that begins at ``at``: its tokens, its licences, its freedom.

    The longest start that is an expression counts, so that text after it does no harm; an
    open bracket ends with it.  Unknown licences allow nothing.
    """
    values: list[float] = []
    waiting: list[str] = []
    read: list[str] = []
    named: set[str] = set()
    wants_licence = True

    def apply() -> None:
        operator = waiting.pop()
        if operator != "(":
            right, left = values.pop(), values.pop()
            values.append(min(left, right) if operator == "and" else max(left, right))

    while found := _TOKEN.match(text, at):
        token, at = found[1], found.end()
        if wants_licence:
            if token in _BINDS or token == ")" or (token == "(" and waiting[-1:] == ["with"]):
                break
            if token == "(":
                waiting.append(token)
            else:
                known = licence(token)
                if waiting[-1:] == ["with"]:
                    values.append(EXCEPTION if values[-1] else 0.0)
                else:
                    values.append(FREEDOM.get(known, 0.0))
                    named |= {known} - {None}
                wants_licence = False
        elif token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif token in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[token]:
                apply()
            waiting.append(token)
            wants_licence = True
        else:
            break
        read.append(token)
    while wants_licence and waiting:  # nothing follows the last operator or brackets
        wants_licence = waiting.pop() == "("
        read.pop()
    while waiting:
        apply()
    return " ".join(read), named, values[0] if values else 0.0


def scan(text: bytes) -> tuple:
    """What one text names, in the order of ``RESULT`` without doc_id."""
    phrases, tags = automata()
    held = b" ".join(text.translate(_WORDS).split())
    places: dict[str, list[int]] = {}
    longest: dict[int, str] = {}
    for end, phrase in phrases.iter(f" {held.decode('latin-1')} "):
        start = end - len(phrase) - 1
        if phrase in NAMES:
            places.setdefault(phrase, []).append(start)
        else:
            longest[start] = phrase  # ends ascend, so the longest comes last
    for start, phrase in longest.items():
        places.setdefault(phrase, []).append(start)
    gaps = np.flatnonzero(np.frombuffer(held, np.uint8) == 32) if held else np.zeros(0, int)
    found = []
    for phrase, starts in sorted(places.items()):
        first, last = np.searchsorted(gaps, [min(starts), max(starts)]).tolist()
        found.append((phrase, NAMES.get(phrase) or NOTICES[phrase], len(starts), first, last))
    labels: set[str] = set()
    expressions: dict[str, float] = {}
    lower = text.translate(_LOWER).decode("latin-1")
    for end, _ in tags.iter(lower):
        read, named, value = evaluate(lower, end + 1)
        if named:
            expressions[read] = value
            labels |= named
    freedom = [*expressions.values(), *(FREEDOM[label] for _, label, *_ in found if label not in labels)]
    labels |= {label for _, label, *_ in found}
    return len(gaps) + bool(held), found, sorted(expressions), sorted(labels), min(freedom, default=0.0)


def _scan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entry = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), *((k, pa.int64()) for k in ("places", "first_word", "last_word"))]))
    types = (pa.int64(), entry, pa.list_(pa.string()), pa.list_(pa.string()), pa.float64())
    names = ["doc_id", "n_words", "phrases", "expressions", "labels", "freedom"]
    for batch in batches:
        for low in range(0, len(batch), 256):
            some = batch.slice(low, 256)
            rows = [scan(text or b"") for text in some.column(1).cast(pa.binary()).to_pylist()]
            columns = [[tuple_[i] for tuple_ in rows] for i in range(len(types))]
            columns[1] = [[dict(zip(("phrase", "label", "places", "first_word", "last_word"), x, strict=True)) for x in row] for row in columns[1]]
            yield pa.record_batch([some.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)


def find_licences(docs: DataFrame) -> DataFrame:
    """The licences that each row of ``docs`` (doc_id, text) names.

    ``phrases`` holds one entry for each phrase found, with the number of its places and the
    first and last of them in words from 0; ``expressions`` the expressions after tags;
    ``labels`` all licences; ``freedom`` (0 to 1) how freely the strictest of them lets the
    text be reused, 0 if none is named.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan_all, RESULT)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document, with the places of the three plainest names counted apart."""
    found = find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    plain = F.filter("phrases", lambda x: x["phrase"].isin(*NAMES))
    return found.select(
        "doc_id", "n_words", F.aggregate(plain, F.lit(0).cast("long"), lambda n, x: n + x["places"]).alias("n_base"),
        F.array_min(F.transform(plain, lambda x: x["first_word"])).alias("first_word"),
        F.array_max(F.transform(plain, lambda x: x["last_word"])).alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(plain, lambda x: x["label"])))).alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"), F.col("freedom").alias("score"))
