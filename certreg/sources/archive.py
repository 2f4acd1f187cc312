"""Zipped exports and saved catalog pages.

Spark cannot open ZIP archives, so archives are listed with ``binaryFile`` (paths only,
the content column is never read) and unpacked on the executors with ``mapInPandas``:
each task opens its archives through ``pyarrow.fs`` as seekable files, streams their XML
members and cuts them into FICHE records, emitting Arrow batches of a bounded number of
rows.  Neither the driver nor a task holds a whole archive in memory.  A small archive is
read by one task, and its records are redistributed before parsing.

A large member is read in pieces by many tasks.  Packed text is a row of blocks that may
copy from the 32 KB of text before them.  So tasks first look for places where a block
starts, then find out how each piece's last text depends on the text before the piece.
With that, every piece can be unpacked on its own, and is checked against the member's CRC.
"""

from __future__ import annotations

import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = "archive string, member string, member_pos int, record_pos long, record_xml string"
RECORD_COLUMNS = ["archive", "member", "member_pos", "record_pos", "record_xml"]
BATCH_ROWS = 2000
#: Packed bytes of a member that one task reads.
PIECE = 32 << 20
#: Packed bytes read at a time, and those that must unpack to show that a block starts.
STEP, PROBE = 1 << 18, 1 << 17
#: Bytes of text before a block from which it may copy.
WINDOW = 1 << 15
PIECE_SCHEMA = ("archive string, member string, member_pos int, root string, start long, stop long, "
                "before binary, length long, first boolean, record_pos long")
#: A document's first element after its prolog.
ROOT_START = r"^\uFEFF?(?:\s*<\?[^>]*\?>|\s*<!--(?:(?!-->)[\s\S])*-->|\s*<!DOCTYPE[^>]*>)*\s*<([A-Za-z_][\w.:-]*)"


class CutMemberError(ValueError):
    """An archive member ends before the element that it began with is closed."""


def split_records(stream, tag: str = "FICHE", chunk: int = 1 << 20) -> Iterator[str]:
    """Yield each ``<tag>...</tag>`` element of a UTF-8 XML byte stream, in order.

    An empty ``<tag/>`` holds nothing and gives no record.  A stream that ends before its
    root element is closed raises an error, so that a cut export is never taken for whole.
    """
    return _cut(iter(lambda: stream.read(chunk), b""), tag)


def _cut(texts: Iterable[bytes], tag: str = "FICHE", root: str | None = None, first: bool = True, length: int | None = None) -> Iterator[str]:
    """The elements of a document, or of a piece of it that is ``length`` bytes long.

    ``texts`` go on after the piece, up to the document's end.  The element that is open where
    a piece ends belongs to it, and so does one that starts there; the next piece leaves them out.
    """
    end, start = f"</{tag}>".encode(), re.compile(rf"<{tag}(?:\s[^<>]*)?(?<!/)>")
    buf, before = b"", 0
    for text in texts:
        buf += text
        if root is None and (found := re.search(ROOT_START, buf.decode(errors="ignore"))):
            root = found[1]
        at = 0
        while (i := buf.find(end, at)) >= 0:
            if first and (m := start.search(piece := buf[at:i + len(end)].decode())):
                yield piece[m.start():]
            first, at = True, i + len(end)
            if length is not None and before + i >= length:
                return
        buf, before = buf[at:], before + at
    closed = re.search(r"</([^<>\s]+)\s*>(?:\s|<!--(?:(?!-->)[\s\S])*-->)*$", buf.decode(errors="strict" if first else "ignore"))
    if root is None or closed is None or closed[1] != root:
        raise CutMemberError("an XML member of an archive ends early")


def xml_members(names: list[str], mode: str) -> list[str]:
    """Members read from an archive: names ending in lower-case '.xml', first or all."""
    if mode not in ("first", "all"):
        raise ValueError("mode must be 'first' or 'all'")
    xml = [n for n in names if n.endswith(".xml")]
    return xml[:1] if mode == "first" else xml


def open_archive(path: str):
    """A seekable file for a path as Spark lists it (``file:/...``, ``hdfs://...``, ...)."""
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    fs, inner = pafs.FileSystem.from_uri(path)
    return fs.open_input_file(inner)


def _unpack(mode: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for pdf in batches:
            for path in pdf["path"]:
                with open_archive(path) as raw, zipfile.ZipFile(raw) as z:
                    for mpos, name in enumerate(xml_members(z.namelist(), mode)):
                        with z.open(name) as f:
                            for rpos, text in enumerate(split_records(f)):
                                rows.append((path, name, mpos, rpos, text))
                                if len(rows) >= BATCH_ROWS:
                                    yield pd.DataFrame(rows, columns=RECORD_COLUMNS)
                                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=RECORD_COLUMNS)
    return run


def _members(mode: str) -> Callable[[str], list[dict]]:
    """Members to read from an archive; those to be read in pieces have a ``start``."""
    def run(path: str) -> list[dict]:
        found = []
        with open_archive(path) as raw, zipfile.ZipFile(raw) as z:
            for mpos, name in enumerate(xml_members(z.namelist(), mode)):
                info, m = z.getinfo(name), {"archive": path, "member": name, "member_pos": mpos}
                if info.compress_size > PIECE and info.compress_type == zipfile.ZIP_DEFLATED and not info.flag_bits & 1:
                    with z.open(name) as f:
                        root = re.search(ROOT_START, f.read(1 << 20).decode(errors="ignore"))
                    raw.seek(info.header_offset)
                    start = info.header_offset + 30 + sum(struct.unpack("<26x2H", raw.read(30)))
                    if root:
                        m |= {"root": root[1], "start": start, "stop": start + info.compress_size, "size": info.file_size, "crc": info.CRC}
                found.append(m)
        return found
    return run


def _unpacked(path: str, start: int, stop: int, before: bytes) -> Iterator[bytes]:
    """Text of the blocks from ``start`` to ``stop``, given the text before them."""
    unpacker = zlib.decompressobj(-15, zdict=before)
    with open_archive(path) as raw:
        raw.seek(start)
        while start < stop and (data := raw.read(min(STEP, stop - start))):
            start += len(data)
            yield unpacker.decompress(data)


def _unpacks(data: memoryview) -> bool:
    unpacker = zlib.decompressobj(-15, zdict=bytes(WINDOW))
    try:
        unpacker.decompress(data)
    except zlib.error:
        return False
    return not unpacker.eof


def _block_start(place: tuple[str, int, int]) -> int | None:
    """The first byte of a stretch of packed text at which a block starts."""
    path, start, stop = place
    with open_archive(path) as raw:
        for at in range(start, stop, STEP):
            raw.seek(at)
            data = memoryview(raw.read(STEP + PROBE))
            for i in range(min(STEP, stop - at)):
                if data[i] & 7 == 4 and _unpacks(data[i:i + PROBE]):  # a block with its own code, not the last one
                    return at + i
    return None


def _last_text(place: tuple[str, int, int]) -> tuple[int, bytes, bytes]:
    """Length of a piece's text, and its last 32 KB unpacked after two made-up texts that differ in every byte.

    Where both results agree, they are text.  Elsewhere the byte is copied from the text
    before the piece, and the two values together name its place there.
    """
    low = np.arange(WINDOW) & 255
    high = np.arange(WINDOW) >> 8 | np.where(low < 128, 128, 0)
    length, ends = 0, []
    for marks in (low, high):
        length, end = 0, marks.astype(np.uint8).tobytes()
        for text in _unpacked(*place, end):
            length, end = length + len(text), (end + text[-WINDOW:])[-WINDOW:]
        ends.append(end)
    return length, *ends


def _filled_in(low: bytes, high: bytes, before: bytes) -> bytes:
    """The last text of a piece, from what :func:`_last_text` found and the text before the piece."""
    a, b = (np.frombuffer(x, np.uint8).astype(int) for x in (low, high))
    return np.where(a == b, a, np.frombuffer(before, np.uint8)[a | (b & 127) << 8]).astype(np.uint8).tobytes()


def _piece_records(p: dict, seen: Callable[[bytes], None] = lambda text: None) -> Iterator[str]:
    def texts() -> Iterator[bytes]:
        for text in _unpacked(p["archive"], p["start"], p["stop"], p["before"]):
            seen(text)
            yield text
    return _cut(texts(), root=p["root"], first=p["first"], length=p["length"])


def _summary(p: dict) -> tuple[int, int]:
    """CRC-32 of a piece's text, and its number of records."""
    crc, left = 0, p["length"]

    def seen(text: bytes) -> None:
        nonlocal crc, left
        crc, left = zlib.crc32(text[:left], crc), max(0, left - len(text))

    records = sum(1 for _ in _piece_records(p, seen))
    return crc, records


def joined_crc(first: int, second: int, length: int) -> int:
    """CRC-32 of two texts in a row, from that of each and the length of the second."""
    def times(a: int, b: int) -> int:
        product = 0
        for i in range(31, -1, -1):
            product ^= b if a >> i & 1 else 0
            b = b >> 1 ^ (0xEDB88320 if b & 1 else 0)
        return product

    shift, power = 1 << 31, 1 << 23
    while length:
        shift, power, length = times(shift, power) if length & 1 else shift, times(power, power), length >> 1
    return times(shift, first) ^ second


def _pieces(spark: SparkSession, paths: list[str], mode: str) -> list[dict]:
    """The members of large archives, in pieces where they are large themselves."""
    def each(do: Callable, items: list) -> list:
        return spark.sparkContext.parallelize(items, len(items)).map(do).collect() if items else []

    members = [m for found in each(_members(mode), paths) for m in found]
    large = [m for m in members if "start" in m]
    places = [(k, at, min(at + PIECE, m["stop"] - PROBE)) for k, m in enumerate(large) for at in range(m["start"] + PIECE, m["stop"] - PROBE, PIECE)]
    starts = [[m["start"]] for m in large]
    for (k, *_), start in zip(places, each(_block_start, [(large[k]["archive"], a, b) for k, a, b in places]), strict=True):
        starts[k] += [] if start is None else [start]
    bounds = [(m, a, b) for m, some in zip(large, starts, strict=True) for a, b in zip(some, [*some[1:], m["stop"]], strict=True)]
    pieces, before = [], b""
    for (m, a, _), (length, low, high) in zip(bounds, each(_last_text, [(m["archive"], a, b) for m, a, b in bounds]), strict=True):
        before = bytes(WINDOW) if a == m["start"] else before
        pieces.append(m | {"start": a, "before": before, "length": length, "first": a == m["start"]})
        before = _filled_in(low, high, before)
    crc = size = records = 0
    for p, (part, count) in zip(pieces, each(_summary, pieces), strict=True):
        crc, size, records = (part, p["length"], 0) if p["first"] else (joined_crc(crc, part, p["length"]), size + p["length"], records)
        p["record_pos"], records = records, records + count
        p["sums"] = crc, size
    for p, after in zip(pieces, [*pieces[1:], {"first": True}], strict=True):
        if after["first"] and p["sums"] != (p["crc"], p["size"]):
            raise zipfile.BadZipFile(f"Bad CRC-32 for file {p['member']!r} of {p['archive']}")
    return [m for m in members if "start" not in m] + pieces


def _unpack_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for p in pdf.astype(object).to_dict("records"):
            if pd.isna(p["start"]):
                with open_archive(p["archive"]) as raw, zipfile.ZipFile(raw) as z, z.open(p["member"]) as f:
                    yield from _in_batches(p, 0, split_records(f))
            else:
                yield from _in_batches(p, p["record_pos"], _piece_records(p))


def _in_batches(p: dict, pos: int, texts: Iterator[str]) -> Iterator[pd.DataFrame]:
    while some := list(islice(texts, BATCH_ROWS)):
        yield pd.DataFrame({"archive": p["archive"], "member": p["member"], "member_pos": p["member_pos"],
                            "record_pos": range(pos, pos + len(some)), "record_xml": some})
        pos += len(some)



def read_zip_records(spark: SparkSession, path: str, mode: str = "first") -> DataFrame:
    """FICHE records of the XML members of the ZIP archives under ``path``.

    ``mode`` 'first' reads the first member whose name ends in '.xml' (case-sensitive),
    'all' every such member in archive order.  Output: archive, member, member_pos,
    record_pos (document order within the member) and record_xml.
    """
    xml_members([], mode)
    # The unpacking code needs only the standard library and pandas; shipping it by value
    # lets executors run it without this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("path", "length")
    sizes = {r.path: r.length for r in files.collect()}
    large = [p for p, size in sizes.items() if size > PIECE]
    # Archives are spread over tasks, so that several are unpacked at once.
    tasks = max(1, spark.sparkContext.defaultParallelism, sum(size for size in sizes.values() if size <= PIECE) // PIECE)
    small = files.where(F.col("length") <= PIECE).select("path").repartition(tasks)
    # One task unpacks a small archive whole, so its records are dealt out before anyone parses them.
    records = small.mapInPandas(_unpack(mode), RECORD_SCHEMA).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    if not large:
        return records
    names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
    rows = [tuple(p.get(c) for c in names) for p in _pieces(spark, large, mode)]
    pieces = spark.createDataFrame(spark.sparkContext.parallelize(rows, max(1, len(rows))), PIECE_SCHEMA)
    return records.unionByName(pieces.mapInPandas(_unpack_pieces, RECORD_SCHEMA))


def read_catalog_pages(spark: SparkSession, path: str) -> DataFrame:
    """Saved catalog pages (JSON with a ``data`` list of resources) as resource rows.

    A missing field becomes '', a page without ``data`` gives no rows.  ``resource_pos``
    is the position within the page; ``page`` is the file it came from.
    """
    schema = "data array<struct<title:string,url:string,created_at:string>>"
    pages = spark.read.schema(schema).option("multiLine", "true").json(path) \
        .withColumn("page", F.col("_metadata.file_path"))
    rows = pages.select("page", F.posexplode("data").alias("resource_pos", "r"))
    return rows.select("page", F.col("resource_pos").cast("long").alias("resource_pos"),
                       *[F.coalesce(F.col(f"r.{c}"), F.lit("")).alias(c) for c in ("title", "url", "created_at")])
