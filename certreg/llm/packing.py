"""Pack tokenised documents into fixed windows: concatenate every document, then cut.

Two passes.  The first tokenises each document once and writes its ids (two bytes each),
together with the number of ids before it in its partition.  Partition totals, one row
per partition, are summed into global offsets.  The second pass reads the ids and cuts
them wherever the global offset reaches a multiple of the window: a document that crosses
a boundary gives one piece on either side.  All windows but the last are full, so nothing
is padded in between, and no task ever sees more than one batch of documents.

Null text counts as empty: such a document still holds its closing id.  Tables without
rows give no pieces.  Repeated rows are packed as often as they occur.  Extra columns of
the input are ignored.  Texts of any length are read whole.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certreg.session import materialize

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
CLOSING_ID = 1


@lru_cache(maxsize=1)
def tokenizer(path: str):
    """The byte-level BPE whose ranks lie in ``path``; its end marker inside a text is one id."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


#: White space that the pattern of the rank tokenizer cannot take at once.
LONG_GAP = re.compile(r"(?<!\s)\s{100000}")


@lru_cache(maxsize=1)
def slow_tokenizer(path: str):
    """The same tokenizer from its JSON file, which lies beside the rank file."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(f"{os.path.splitext(path)[0]}.json")


def token_ids(path: str, text: str, special: bool = True) -> np.ndarray:
    """Ids of a text; its end markers are one id each if ``special``, otherwise plain text."""
    if len(text) >= 100_000 and LONG_GAP.search(text):
        slow = slow_tokenizer(path)
        slow.encode_special_tokens = not special
        return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)
    return tokenizer(path).encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, row = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for low in range(0, len(batch), 500):
                some = batch.slice(low, 500)
                ids = [np.append(token_ids(path, t or ""), CLOSING_ID).astype("<u2") for t in some.column(1).to_pylist()]
                sizes = np.array([len(x) for x in ids], np.int64)
                yield pa.record_batch({
                    "part": pa.array(np.full(len(ids), part, np.int64)), "row": pa.array(np.arange(row, row + len(ids))),
                    "doc_id": some.column(0), "before": pa.array(before + np.cumsum(sizes) - sizes),
                    "doc_tokens": pa.array(sizes), "ids": pa.array([x.tobytes() for x in ids], pa.binary())})
                before, row = before + int(sizes.sum()), row + len(ids)
    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(low, 500) for whole in batches for low in range(0, len(whole), 500)):
            out: dict[str, list] = {k: [] for k in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")}
            for doc, at, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                n, start = len(ids) // 2, 0
                while start < n:
                    sequence, offset = divmod(at + start, window)
                    length = min(n - start, window - offset)
                    for k, v in zip(out, (doc, start, length, ids[2 * start:2 * (start + length)], n, sequence, offset), strict=True):
                        out[k].append(v)
                    start += length
            yield pa.record_batch({k: pa.array(v, pa.binary() if k == "ids" else pa.int64()) for k, v in out.items()})
    return run


def pack(docs: DataFrame, ranks_path: str, window: int = 2048) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text): which ids lie where in which sequence.

    Returns doc_id, start (ids of the document before the piece), length, ids (two bytes
    each, little-endian), doc_tokens, sequence_id and offset (position in the sequence).
    """
    held = materialize(docs.select("doc_id", "text").mapInArrow(
        _encode(ranks_path), "part long, row long, doc_id long, before long, doc_tokens long, ids binary"), "token-ids")
    totals = held.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    # One row per partition of the first pass, whatever the number of documents.
    starts = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    placed = held.join(F.broadcast(starts), "part").select("doc_id", (F.col("base") + F.col("before")).alias("at"), "ids")
    return placed.mapInArrow(_cut(window), "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                           "sequence_id long, offset long")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        crc = [zlib.crc32(np.frombuffer(x, "<u2").astype("<u4").tobytes()) for x in batch.column("ids").to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids_crc32", pa.array(crc, pa.int64()))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2,048 ids, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(docs, ranks).mapInArrow(_checksums, "doc_id long, start long, length long, ids_crc32 long, "
                                                    "doc_tokens long, sequence_id long, offset long")
