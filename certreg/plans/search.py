"""Tables behind a certification search: word index, ranked answers and nested documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certreg.functions.text import search_words, without_markup
from certreg.operators.merge import add_missing_columns
from certreg.plans.run import RunInputs, read_table
from certreg.schemas import DETAIL_COLUMNS, FICHES_COLUMNS
from certreg.session import materialize, new_run_dir

#: Fiches columns that hold JSON text.
JSON_COLUMNS = ("voies_acces", "statistiques", "codes_rome", "correspondances", "publications_jo")


def word_index(records: DataFrame) -> DataFrame:
    """Word counts of ``records`` (numero_fiche, intitule and the detail texts), one row per word and record.

    Records are already partitioned by their number, so that counting moves no word.
    """
    details = F.concat_ws(" ", *(without_markup(F.col(c)) for c in DETAIL_COLUMNS))
    words = records.select("numero_fiche", search_words(F.col("intitule")).alias("title"), search_words(details).alias("text"))
    each = words.select("numero_fiche", F.inline(F.concat(
        F.transform("title", lambda w: F.struct(w.alias("word"), F.lit(1).alias("title"))),
        F.transform("text", lambda w: F.struct(w.alias("word"), F.lit(0).alias("title"))))))
    return each.groupBy("numero_fiche", "word").agg(F.sum("title").cast("long").alias("title_count"),
                                                    F.sum(1 - F.col("title")).cast("long").alias("text_count"))


def search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which current records contain a word, and how often in title and detail texts."""
    current = RunInputs(spark, tables_dir).current_values(["intitule", *DETAIL_COLUMNS])
    return word_index(current).select("word", "numero_fiche", "title_count", "text_count")


def rank_records(index: DataFrame, records: int, phrases: DataFrame, k: int = 10) -> DataFrame:
    """The k best of ``records`` records for each of ``phrases`` (column phrase), by BM25 over a word index.

    Only index rows of words that a phrase asks for are joined.
    """
    asked = phrases.select("phrase", F.explode(F.array_distinct(search_words(F.col("phrase")))).alias("word"))
    counts = index.select("word", "numero_fiche", (F.col("title_count") + F.col("text_count")).alias("tf"))
    length = counts.groupBy("numero_fiche").agg(F.sum("tf").alias("length"))
    total = length.agg(F.sum("length")).first()[0] or 0
    known = counts.join(asked.select("word").distinct(), "word", "left_semi")
    held = known.groupBy("word").agg(F.count("*").alias("df"))
    rarity = F.log(1 + (records - F.col("df") + 0.5) / (F.col("df") + 0.5))
    gain = rarity * 2.2 * F.col("tf") / (F.col("tf") + 0.3 + 0.9 * F.col("length") * records / total)
    scored = (known.join(asked.join(held, "word"), "word").join(length, "numero_fiche")
              .groupBy("phrase", "numero_fiche").agg(F.round(F.sum(gain), 6).alias("score")))
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy(F.desc("score"), "numero_fiche"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("phrase", "rank", "numero_fiche", "score")


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten current records that match each occupation name of the nomenclature best."""
    current = RunInputs(spark, tables_dir).current_values(["intitule", *DETAIL_COLUMNS])
    current = materialize(current.select("numero_fiche", "intitule", *DETAIL_COLUMNS), "current_texts")
    index = materialize(word_index(current), "word_index")
    codes = read_table(spark, tables_dir, "rome_fiches").select(F.inline("codes_rome"))
    phrases = codes.where("code is not null and libelle is not null").select(F.col("libelle").alias("phrase")).distinct()
    return rank_records(index, current.count(), phrases)


def _keep(columns: list[str]) -> Callable[[Column], Column]:
    return lambda entry: F.struct(*(entry[c].alias(c) for c in columns))


def nested_documents(fiches: DataFrame, certifiers: DataFrame, partners: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every fiches row with its certifiers (by SIRET), partners and skill blocks (by id) as lists."""
    out = fiches
    for name, rows, order in (("certificateurs", certifiers, None), ("partenaires", partners, "id"), ("blocs", blocks, "id")):
        columns = [c for c in rows.columns if c not in ("id", "numero_fiche")]
        entry = F.struct(*([order] if order else []), *columns)
        lists = rows.groupBy("numero_fiche").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
        out = out.join(lists.select("numero_fiche", F.transform("entries", _keep(columns)).alias(name)), "numero_fiche", "left")
    return out


def write_documents(documents: DataFrame, path: str) -> None:
    """Write one JSON document a line, with stored JSON texts as JSON values and nulls kept."""
    held = documents.select(*(F.try_parse_json(F.col(c)).alias(c) if c in JSON_COLUMNS else F.col(c) for c in documents.columns))
    held.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).write.text(path)


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested document per published record, also written as JSON for the search site to load."""
    fiches, *children = (read_table(spark, tables_dir, f"stored_{t}") for t in ("fiches", "certificateurs", "partenaires", "blocs"))
    documents = materialize(nested_documents(add_missing_columns(fiches, FICHES_COLUMNS), *children), "documents")
    write_documents(documents, new_run_dir(spark, "search_documents"))
    return documents.select("numero_fiche", "intitule", "actif", "certificateurs", "partenaires", "blocs")
