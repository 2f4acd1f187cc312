"""CSV exports: semicolon files read with every field as text, missing-value tokens as null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certreg.functions.text import null_tokens

# Target table of a CSV export, chosen by the first substring its path contains
# (case-sensitive), in this order.
CSV_ROUTES = [
    ("Certificateurs", "stored_certificateurs"),
    ("Standard", "stored_fiches"),
    ("Partenaires", "stored_partenaires"),
    ("Blocs", "stored_blocs"),
]


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a semicolon CSV export: header row, quoted fields with doubled quotes, line
    breaks inside quotes, every column a string, tokens as null, ``row_id`` in file order."""
    df = (spark.read.option("header", "true").option("sep", ";").option("quote", '"')
          .option("escape", '"').option("multiLine", "true").option("inferSchema", "false")
          .csv(path))
    # A multi-line CSV file is read by one task, so the id follows the file's line order.
    return csv_scan(df.withColumn("row_id", F.monotonically_increasing_id()))


def csv_scan(df: DataFrame, keep: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """Missing-value tokens become null in every text column; other values stay exactly."""
    return df.select(*[F.col(c) if c in keep or dict(df.dtypes)[c] != "string"
                       else null_tokens(F.col(c)).alias(c) for c in df.columns])


def route_expr(path: Column) -> Column:
    """Target table of a CSV file path, or null when no marker matches."""
    expr = F.lit(None).cast("string")
    for marker, table in reversed(CSV_ROUTES):
        expr = F.when(path.contains(marker), F.lit(table)).otherwise(expr)
    return expr


def csv_route(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Add the target table of each file listed in ``files``."""
    return files.withColumn("target_table", route_expr(F.col(path_col)))
