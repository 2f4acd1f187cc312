"""Exact set-similarity self-join on word sets (Jaccard), with prefix filtering.

Words are ordered globally from rarest to most frequent.  Two sets with Jaccard
similarity of at least t must share a word among the first ``n - ceil(t * n) + 1`` words
of each (Chaudhuri et al. 2006; Bayardo et al. 2007), so candidate pairs come from an
equi-join on those prefix words only, filtered by the size bound
``t * |A| <= |B| <= |A| / t``.  Candidates are then verified exactly, so no qualifying
pair is missed and none is returned wrongly.  Frequent words, which would create large
join groups, fall at the end of the order and rarely enter a prefix.

Documents with identical word sets (copies) are collapsed to one set before the join,
so a set held by many documents is compared once; its documents' pairs (similarity 1)
and their pairs with similar sets are expanded only for the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certreg.functions.text import WHITESPACE
from certreg.operators.skew import per_key


def word_set(text: Column) -> Column:
    """Distinct lower-cased maximal runs of non-white-space characters."""
    ws = "".join(f"\\x{{{ord(c):04x}}}" for c in WHITESPACE)
    words = F.split(F.lower(text), f"[{ws}]+")
    return F.array_distinct(F.filter(words, lambda w: w != F.lit("")))


def jaccard_pairs(docs: DataFrame, threshold: float = 0.8, id_col: str = "id", set_col: str = "words") -> DataFrame:
    """Pairs (id_a < id_b) of documents whose word-set Jaccard similarity is >= threshold."""
    d = (docs.select(F.col(id_col).alias("doc"), F.array_sort(F.col(set_col)).alias("words"))
         .where(F.size("words") > 0)
         .withColumn("set_id", F.sha2(F.to_json("words"), 256)))
    sets = d.select(F.col("set_id").alias("id"), "words").dropDuplicates(["id"])
    docs_by_set = d.select("doc", "set_id")
    set_pairs = _set_pairs(sets, threshold)
    a = docs_by_set.select(F.col("doc").alias("doc_a"), F.col("set_id").alias("id_a"))
    b = docs_by_set.select(F.col("doc").alias("doc_b"), F.col("set_id").alias("id_b"))
    both = (set_pairs.unionByName(set_pairs.select(F.col("id_b").alias("id_a"), F.col("id_a").alias("id_b"),
                                                   "similarity"))
            .unionByName(sets.select(F.col("id").alias("id_a"), F.col("id").alias("id_b"),
                                     F.lit(1.0).alias("similarity"))))
    pairs = both.join(a, "id_a").join(b, "id_b").where(F.col("doc_a") < F.col("doc_b"))
    return pairs.select(F.col("doc_a").alias("id_a"), F.col("doc_b").alias("id_b"), "similarity")


def _set_pairs(d: DataFrame, threshold: float) -> DataFrame:
    """Pairs (id_a < id_b) of distinct word sets with Jaccard similarity >= threshold."""
    d = d.withColumn("n", F.size("words"))
    tokens = d.select("id", "n", F.explode("words").alias("w"))
    freq = per_key(tokens, "w", F.count("*").alias("f"))
    ranked = tokens.join(freq, "w").withColumn(
        "r", F.row_number().over(Window.partitionBy("id").orderBy("f", "w")))
    # Prefix length for threshold t: n - ceil(t * n) + 1 (computed with a tolerance for rounding).
    need = F.ceil(F.col("n") * F.lit(threshold) - F.lit(1e-9))
    prefix = ranked.where(F.col("r") <= F.col("n") - need + 1).select("id", "n", "w")
    a, b = prefix.alias("a"), prefix.alias("b")
    cand = (a.join(b, F.col("a.w") == F.col("b.w"))
            .where((F.col("a.id") < F.col("b.id"))
                   & (F.col("b.n") >= F.col("a.n") * threshold - 1e-9)
                   & (F.col("a.n") >= F.col("b.n") * threshold - 1e-9))
            .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).distinct())
    full = d.select("id", "words")
    pairs = (cand.join(full.withColumnRenamed("id", "id_a").withColumnRenamed("words", "wa"), "id_a")
             .join(full.withColumnRenamed("id", "id_b").withColumnRenamed("words", "wb"), "id_b"))
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.size(F.array_union("wa", "wb"))
    sim = (inter / union).cast("double")
    return pairs.select("id_a", "id_b", sim.alias("similarity")).where(F.col("similarity") >= F.lit(threshold))

