"""XML sources: parse FICHE record text, and read whole export files into records.

Records travel as text (``record_xml``, one ``<FICHE>`` element per row) with their
export and delivery position, and are parsed with ``from_xml`` against a fixed schema
in FAILFAST mode, so a malformed record fails the job instead of being skipped.  Tags
are matched case-sensitively, which needs ``spark.sql.caseSensitive`` until the query has
run.  ``certreg.session.build_session`` sets it; elsewhere the parser does, with a warning.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certreg.schemas import fiche_schema

# Parser options: fail on malformed XML, keep surrounding spaces (values are cleaned
# explicitly, and raw projections need the untrimmed text).
XML_OPTIONS = {"mode": "FAILFAST", "ignoreSurroundingSpaces": "false"}

RECORD_TAG = "FICHE"
PARSE_PARTITIONS = "spark.certreg.parsePartitions"
#: Bytes of files whose records one task parses, where records are dealt out.
PARSE_BYTES = 32 << 20

#: The start of a record that has content, and a document's first element after its prolog.
RECORD_START = r"<FICHE(?:\s[^<>]*)?(?<!/)>"
ROOT_START = r"^\uFEFF?(?:\s*<\?[^>]*\?>|\s*<!--(?:(?!-->)[\s\S])*-->|\s*<!DOCTYPE[^>]*>)*\s*<([A-Za-z_][\w.:-]*)"


def use_case_sensitive_tags(spark: SparkSession) -> None:
    """XML tag names are case-sensitive; Spark's XML parser follows spark.sql.caseSensitive."""
    if spark.conf.get("spark.sql.caseSensitive", "false").lower() != "true":
        warnings.warn("spark.sql.caseSensitive is now on for this session: XML tags need it, and column names "
                      "must be written in their exact case", stacklevel=3)
        spark.conf.set("spark.sql.caseSensitive", "true")


def parse_fiche(xml: Column, paths: list[str] | None = None) -> Column:
    """Parsed FICHE struct of a record's XML text, limited to ``paths``."""
    return F.from_xml(xml, fiche_schema(paths), XML_OPTIONS)


def spread(df: DataFrame) -> DataFrame:
    """Deal records out before they are parsed, if the session asks for it; normally they stay where they lie.

    A table of many files is read by many tasks, and moving its texts would cost a shuffle
    of the whole table.  ``spark.certreg.parsePartitions`` names a number of partitions for
    small tables that lie in a single file, whose records would all be parsed by one task.
    Large files get more partitions, so that a task's share does not grow with them.
    """
    partitions = int(df.sparkSession.conf.get(PARSE_PARTITIONS, None) or 0)
    if not partitions or df.isStreaming:
        return df
    return df.repartition(max(partitions, _file_bytes(df) // PARSE_BYTES))


def _file_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads."""
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(p)) for p in df.inputFiles()]
    return sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths)


def parse_records(df: DataFrame, paths: list[str] | None = None, where=None,
                  xml_col: str = "record_xml", out: str = "fiche") -> DataFrame:
    """Add the parsed FICHE struct of each record as column ``out``.

    ``where`` (a function of the parsed struct column) keeps only matching records.
    It is applied inside a generator, because a plain filter on a parsed field would be
    pushed below the parse and make every record be parsed twice.
    """
    use_case_sensitive_tags(df.sparkSession)
    parsed = parse_fiche(F.col(xml_col), paths)
    if where is None:
        return spread(df).withColumn(out, parsed)
    return spread(df).select("*", F.explode(F.filter(F.array(parsed), where)).alias(out))


def read_export_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Split reader: records of XML export files, in file then document order.

    Each file is read as text cut after every ``</FICHE>``, so a large file splits
    across many tasks.  Returns ``export_id`` (position of the file in ``paths``),
    ``record_id`` (increasing in document order within a file), ``record_xml`` and
    ``file_path``.  Assumes UTF-8, no DTD entities and no literal ``</FICHE>`` inside
    CDATA or comments; an empty ``<FICHE/>`` holds nothing and gives no record.  Use :func:`check_complete` before trusting the records.
    """
    chunks = read_parts(spark, paths)
    body = F.regexp_extract("value", f"(?s)({RECORD_START}.*)$", 1)
    return (chunks.where(body != "")
            .select("export_id", "record_id",
                    F.concat(body, F.lit(f"</{RECORD_TAG}>")).alias("record_xml"),
                    "file_path"))


def read_parts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Text of XML files in parts (``value``), each up to the end of a record, in order of ``record_id``."""
    frames = []
    for rank, path in enumerate(paths):
        df = (spark.read.option("lineSep", f"</{RECORD_TAG}>").text(path)
              .select("value",
                      F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_block_start").alias("block_start")))
        # Document order: file, then split start, then position inside the split.
        # A split holds fewer than 2^24 records, and a file stays below 2^39 bytes.
        within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        frames.append(df.select(
            F.lit(rank).cast("long").alias("export_id"),
            (F.col("block_start") * F.lit(1 << 24) + within).alias("record_id"),
            "value", "file_path"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_complete(spark: SparkSession, paths: list[str]) -> list[str]:
    """Paths whose text does not end by closing the element it began with (cut files)."""
    ends = (read_parts(spark, paths).groupBy("export_id")
            .agg(F.min_by("value", "record_id").alias("head"), F.max_by("value", "record_id").alias("tail")))
    root = F.regexp_extract("head", ROOT_START, 1)
    closed = F.regexp_extract("tail", r"</([^<>\s]+)\s*>(?:\s|<!--(?:(?!-->)[\s\S])*-->)*$", 1)
    whole = {r.export_id for r in ends.where((root != "") & (root == closed)).select("export_id").collect()}
    return [p for i, p in enumerate(paths) if i not in whole]


def read_xml_native(spark: SparkSession, path: str, paths: list[str] | None = None) -> DataFrame:
    """Spark's own XML file reader: one parsed ``fiche`` struct per FICHE element.

    Simpler than the split reader but reads each file in a single task; prefer
    :func:`read_export_files` for large files.
    """
    use_case_sensitive_tags(spark)
    df = (spark.read.format("xml").options(rowTag=RECORD_TAG, **XML_OPTIONS)
          .schema(fiche_schema(paths)).load(path))
    return df.select(F.struct(*[F.col(c) for c in df.columns]).alias("fiche"))
