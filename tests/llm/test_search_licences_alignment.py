"""Licence scans, ranked search and tokenizer alignment against brute force.  All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from certreg.llm import alignment, lexical, licences

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(n, seed, syllables="ka lo mi ren ta é"):
    r = random.Random(seed)
    return " ".join("".join(r.choices(syllables.split(), k=r.choice((1, 1, 2)))) for _ in range(n))


@pytest.mark.parametrize(("text", "read", "named", "freedom"), [
    ("mit", "mit", {"mit"}, 1.0),
    ("mit or gpl-2.0-only and cc-by-nc-4.0", "mit or gpl-2.0-only and cc-by-nc-4.0", {"mit", "gpl", "cc-by-nc"}, 1.0),
    ("(mit or gpl-2.0-only) and cc-by-nc-4.0", "( mit or gpl-2.0-only ) and cc-by-nc-4.0", {"mit", "gpl", "cc-by-nc"}, 0.2),
    ("gpl-2.0+ with classpath-exception-2.0", "gpl-2.0+ with classpath-exception-2.0", {"gpl"}, 0.7),
    ("gpl-3.0 and mit with x-exception or lgpl-2.1", "gpl-3.0 and mit with x-exception or lgpl-2.1", {"gpl", "mit", "lgpl"}, 0.7),
    (" \"apache-2.0\" */", "apache-2.0", {"apache"}, 1.0),
    ("mit this file is free", "mit", {"mit"}, 1.0), ("mit or (", "mit", {"mit"}, 1.0), ("((bsd-3-clause", "( ( bsd-3-clause", {"bsd"}, 1.0),
    ("in-house and mit", "in-house and mit", {"mit"}, 0.0), ("mit )", "mit", {"mit"}, 1.0), ("or mit", "", set(), 0.0), ("(((", "", set(), 0.0), ("", "", set(), 0.0),
])
def test_licence_expressions(text, read, named, freedom):
    assert licences.evaluate(text) == (read, named, freedom)


def test_licence_names_stand_where_words_do(documents):
    parts = ["MIT", "license", "License,", "apache", "general", "GNU General  Public\nLICENSE", "mit\x00license", "é", "public", "7"]
    rows = [(i, " ".join(random.Random(i).choices(parts, k=i % 40))) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "mitlicense mit licenses"), (903, "MIT License " * 50_000), (1, rows[1][1])]
    got = licences.find_licences(documents(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = dict(rows)[r.doc_id] or ""
        held, want = WORD.findall(text.translate(LOWER)), {}
        for name in licences.NAMES:
            n = len(name.split())
            at = [i for i in range(len(held) - n + 1) if held[i] == name.split()[0] and held[i:i + n] == name.split()]
            if at:
                want[name] = (len(at), at[0], at[-1])
        assert r.n_words == len(held)
        assert {p.phrase: (p.places, p.first_word, p.last_word) for p in r.phrases if p.phrase in licences.NAMES} == want


def test_tags_notices_and_the_strictest_licence(documents):
    rows = [(1, "// SPDX-License-Identifier: (MIT OR GPL-2.0-only)\nint x;"), (2, "Shared under CC BY-NC-SA 4.0"), (3, "License: see below. All rights reserved."),
            (4, "the GNU Lesser General Public License"), (5, "License: MIT\nlicense: agpl-3.0-or-later"), (6, "nothing here")]
    got = {r.doc_id: (r.labels, r.expressions, r.freedom) for r in licences.find_licences(documents(rows)).collect()}
    assert got == {1: (["gpl", "mit"], ["( mit or gpl-2.0-only )"], 1.0), 2: (["cc-by-nc-sa"], [], 0.2), 3: (["reserved"], [], 0.0),
                   4: (["gpl", "lgpl"], [], 0.5), 5: (["agpl", "mit"], ["agpl-3.0-or-later", "mit"], 0.4), 6: ([], [], 0.0)}


@pytest.mark.parametrize("block", [16_384, 130])
def test_ranked_documents_match_a_full_scoring(spark, documents, monkeypatch, block):
    monkeypatch.setattr(lexical, "BLOCK_ROWS", block)
    monkeypatch.setattr(lexical, "QUESTION_WORDS", 40 if block < 200 else 250_000)
    rows = [(i, prose(random.Random(i).randint(1, 80), i) + ("" if i % 9 else " rare") + (" common" if i % 50 else "")) for i in range(700)]
    rows += [(900, None), (901, ""), (902, "... !"), (903, rows[5][1]), (904, rows[5][1].upper()), (905, prose(20_000, 1))]
    asked = [(1, "rare common ka ka"), (2, None), (3, "nowhere"), (4, prose(30, 5)), (5, "Common, common; rare-ta é"), (6, rows[5][1]), (7, "rare")]
    terms = {i: WORD.findall((t or "").translate(LOWER)) for i, t in rows}
    held = {i: Counter(t) for i, t in terms.items() if t}
    n_docs, length, df = len(held), sum(map(len, terms.values())), Counter(w for c in held.values() for w in c)
    want = []
    for item, text in asked:
        score = {}
        for i, c in held.items():
            m = 25 + 75 * len(terms[i]) * n_docs // length
            score[i] = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m))
                           for w in WORD.findall((text or "").translate(LOWER)) if c[w])
        best = sorted((i for i in score if score[i] > 0), key=lambda i: (-score[i], i))[:10]
        want += [(item, rank, i, score[i]) for rank, i in enumerate(best, 1)]
    items = spark.createDataFrame([*asked, asked[0]], "item_id long, text string")
    got = lexical.rank_documents(documents(rows), items)
    assert sorted(map(tuple, got.collect())) == want


def aligned(text, folder):
    """(groups of first ids, second ids) by comparing byte offsets; None if a side reads other bytes."""
    import sentencepiece
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    exact.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    decode = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    a, b = exact.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    a_bytes = [bytes(decode[c] for c in exact.id_to_token(i)) for i in a]
    names = [pieces.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(x[3:5], 16)]) if re.fullmatch("<0x..>", x) else x.replace("▁", " ").encode() for x in names]
    if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return None
    ends = [np.cumsum([len(x) for x in side]).tolist() for side in (a_bytes, b_bytes)]
    groups, done = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        upto = [side.index(end) + 1 for side in ends]
        groups.append((a[done[0]:upto[0]], b[done[1]:upto[1]]))
        done = upto
    return groups


@pytest.mark.parametrize("known", [750_000, 40])
def test_alignment_matches_byte_offsets(documents, tokenizers, monkeypatch, known):
    monkeypatch.setattr(alignment, "KNOWN_PAIRS", known)
    monkeypatch.setattr(alignment, "LANE", 40)
    odd = [None, "", " ", "  two  spaces \t\n\n end ", "a<|endoftext|>b</s><s>", "漢字かな交じり文 😀👩‍👩‍👧", "a▁b", "\x00\x07 ctrl", "ﬁ ½ ①", "é é",
           "abababab" * 60, "Hello, world! " * 40, prose(900, 4), "x" * 999, " " * 300 + "x"]
    rows = [*enumerate(odd), *((i, prose(60, i % 40, "the ing er tion un believ able s")) for i in range(100, 180))]
    groups = {i: aligned(t or "", tokenizers) for i, t in rows}
    count = Counter(p for g in groups.values() for p in {p for a, b in g or () for p in product(a, b)})
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    docs, partners = alignment.align_tokenizers(documents(rows), *(os.path.join(tokenizers, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")))
    got = {r.doc_id: r for r in docs.collect()}
    assert {(r.first_id, r.second_id): r.n for r in partners.collect()} == dict(count)
    assert len(got) == len(rows)
    for i, held in groups.items():
        links = [p for a, b in held or () for p in product(a, b)]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in held or ())
        want = (sum(len(a) for a, _ in held or ()), sum(len(b) for _, b in held or ()), len(held or ()), len(links),
                sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if held else "")
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == want, (i, dict(rows)[i])


def test_a_very_long_gap_is_read(documents, tokenizers):
    text = "a" + " " * 999_999 + "b" + "\n" * 300_000
    docs, _ = alignment.align_tokenizers(documents([(1, text)]), *(os.path.join(tokenizers, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")))
    assert docs.first().n_a > 500_000


def test_empty_tables_give_empty_results(spark, documents, tokenizers):
    none, items = documents([]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert licences.find_licences(none).count() == 0
    assert lexical.rank_documents(none, items).count() == 0
    assert lexical.rank_documents(documents([(1, "a b")]), items.limit(0)).count() == 0
    docs, partners = alignment.align_tokenizers(none, *(os.path.join(tokenizers, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")))
    assert docs.count() == partners.count() == 0
