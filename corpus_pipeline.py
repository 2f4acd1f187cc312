"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before it kept and is written before the next
one starts, so a lost executor never repeats more than one stage:

1. quality: documents that the classifier rejects go.
2. near_copies: of each group of near copies the first document stays.
3. passages: passages that an earlier document has are cut out.
4. benchmark: documents that hold a benchmark question go.
5. packing: what is left is tokenised and cut into sequences of 2,048 ids.

All stages but the last keep the columns of ``documents``.  Empty tables pass through.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certreg.llm.near_copies import near_copy_groups
from certreg.llm.packing import pack
from certreg.llm.passages import without_repeats
from certreg.llm.quality import good_documents, held_out
from certreg.llm.tables import split_by_keys
from certreg.llm.templates import without_questions
from certreg.session import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of good quality, judged by the labels that are not held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return good_documents(docs, labels.where(~held_out(F.col("doc_id"))))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    copies = materialize(near_copy_groups(docs).where("doc_id <> component_id").select("doc_id"), "copies")
    some, others = split_by_keys(docs, copies, "doc_id")
    return some.join(copies, "doc_id", "left_anti").select(docs.columns).unionByName(others)


def passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of fifty words or more that an earlier document has."""
    left = without_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return without_questions(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 ids."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality), ("near_copies", near_copies), ("passages", passages), ("benchmark", benchmark), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
