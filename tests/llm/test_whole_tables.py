"""The queries over a folder of tables, column by column against brute force.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from certreg.llm import packing, passages, quality

WORD = re.compile("[^\x20\x09-\x0D]+")


def prose(n, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices("ka lo mi ren ta so".split(), k=3)) for _ in range(n))


@pytest.fixture
def folder(spark, documents, scratch):
    """Good documents, bad ones, copies, a shared passage, a benchmark question, and odd rows."""
    passage, question = prose(60, 1), "How many boats does the old captain of the northern harbour own if two of his nine boats sank last winter?"
    good = [(i, prose(60, i + 10).capitalize() + ".") for i in range(80)]
    rows = [*good, *((i, " ".join(f"{w}!!" for w in prose(40, i).upper().split())) for i in range(100, 150)),
            (200, good[3][1]), (201, f"{prose(50, 900)} {passage} {prose(50, 901)}."), (202, f"{prose(50, 902)} {passage} {prose(50, 903)}."),
            (203, f"{prose(50, 904)} {question}"), (300, None), (301, ""), (302, f"{passage} \u0085"), (303, " a  b\n")]
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in [*range(80), *range(100, 150)]], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, dict(rows)


def test_kept_words(spark, folder):
    path, rows = folder
    held, first = {i: WORD.findall(t or "") for i, t in rows.items()}, {}
    got = {r.doc_id: r for r in passages.unrepeated_documents(spark, path).collect()}
    for i in sorted(held):
        gone = {k for j in range(len(held[i]) - 49) if first.setdefault(tuple(held[i][j:j + 50]), i) < i for k in range(j, j + 50)}
        kept = " ".join(w for j, w in enumerate(held[i]) if j not in gone)
        assert tuple(got[i])[1:4] == (len(held[i]), len(gone), hashlib.sha256(kept.encode()).hexdigest()), i


def test_checksums_of_pieces(spark, folder, tokenizers):
    path, rows = folder
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    got = packing.packed_documents(spark, path).collect()
    assert {r.doc_id for r in got} == set(rows)
    for r in got:
        ids = [*packing.tokenizer(ranks).encode_ordinary(rows[r.doc_id] or ""), 1]
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())


def test_held_out_documents(spark, folder):
    got = quality.document_quality(spark, folder[0]).collect()
    assert {r.doc_id: r.held_out for r in got} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in folder[1]}
    assert all(r.predicted == (r.score >= 0.5) == (r.doc_id < 100) for r in got if r.doc_id < 150)


def test_the_whole_pipeline(spark, folder):
    path, rows = folder
    packed = corpus_pipeline.run(spark, path).collect()
    kept = {r.doc_id for r in packed}
    assert kept - {300, 301, 302, 303} == {*range(80), 201, 202}
    size = {r.doc_id: r.doc_tokens for r in packed}
    assert size[202] < 0.8 * size[201]  # the shared passage is left in the first document only
