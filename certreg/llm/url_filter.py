"""Judge page addresses: fixed host and path rules first, else a trained classifier.

The classifier is a logistic regression on hashed character n-grams of host and path.  It
is fitted on a small labelled table of addresses and then applied to every row.  Features
and scores are DataFrame functions and Spark ML stages, so no Python runs on executors.

A url without ``://`` (null and empty ones too) has an empty host and an empty path; no
rule fits it and the classifier judges two empty texts.  Repeated rows are judged alike,
an empty table gives an empty result, and extra columns are ignored.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict by host and path prefix.  A rule holds for its host and all subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Hashed n-gram columns; 2**16 keeps collisions rare for lower-case hosts and paths.
N_FEATURES = 1 << 16
N_GRAMS = (3, 4, 5)

#: Labelled addresses to learn from, made up for this purpose: names of unwanted sites
#: and of ordinary ones, each given as several addresses by ``labelled_urls``.
UNWANTED = ("online-pharmacy", "casino-bonus", "free-money", "hot-singles", "fast-loans", "replica-watches", "adult-cams", "miracle-diet",
            "diet-pills", "bet-now", "buy-followers", "cheap-viagra", "cheap-tickets-now", "win-prizes", "crack-keygen", "payday-cash", "link-farm",
            "content-farm", "porn-videos", "casino-games", "sports-bets", "poker-win", "free-gifts", "lottery-win", "ad-server", "banner-ads",
            "click-track", "tracking-pixel", "best-bets", "free-trial", "discount-meds", "spam-mails", "slots-jackpot", "free-iphone", "cheap-followers")
#: The most usual English words of four letters or more, since most hosts are built from everyday words.
EVERYDAY = ("that have with this from they will would there their what about which when make like time just know take people into year "
            "your good some could them other than then look only come over think also back after work first well even want because these "
            "give most thing world life hand part child place week case point government company number group problem fact").split()
ORDINARY = ("city-library", "garden-notes", "open-science", "river-news", "school-board", "history-museum", "bike-repair", "weather-station",
            "cooking-at-home", "music-archive", "travel-diary", "language-course", "north-county", "public-health", "chess-club", "local-theatre",
            "mountain-hut", "town-hall", "university", "astronomy", "botany", "mathematics", "gazette", "parliament", "orchestra", "railway-times",
            "harbour", "architecture", "philosophy", "carpentry", "kindergarten", "bibliotheque", "patrimoine", "recettes", "wanderung", "zeitung",
            "rathaus", "biblioteca", "noticias", "ayuntamiento", "nation", "method", "lighthouse", "weaving", "statistics", "earth", "tradition",
            *EVERYDAY, *(f"{a}-{b}" for a, b in pairwise(EVERYDAY)))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, label) with label 1.0 for unwanted addresses."""
    forms = ("https://www.{}.example.com/en/{}", "http://{}.example.org/fr/{}.html", "https://blog.{}.example.net/de/{}?page=2",
             "http://m.{}.example.com/es/{}/")
    return spark.createDataFrame(
        [(form.format(name, 37 * i + 11), label) for label, names in ((1.0, UNWANTED), (0.0, ORDINARY))
         for i, name in enumerate(names) for form in forms], "url string, label double")


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host, up to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host (or a parent domain of it) and path prefix fit, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{prefix}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def n_grams(host: Column, path: Column) -> Column:
    """Character n-grams of both parts; their ends are marked, digits count as one sign."""
    def grams(text: Column, mark: str) -> list[Column]:
        held = F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]", "0"), F.lit("$"))
        return [F.transform(F.sequence(F.lit(1), F.greatest(F.length(held) - (n - 1), F.lit(1))),
                            lambda i, n=n: F.concat(F.lit(mark), F.substring(held, i, F.lit(n)))) for n in N_GRAMS]
    return F.concat(*grams(host, "h"), *grams(path, "p"))


def _features(urls: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=N_FEATURES, binary=True, inputCol="_grams", outputCol="_features").transform(
        urls.withColumn("_grams", n_grams(F.col("host"), F.col("path"))))


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier on (url, label); the table is small by purpose."""
    rows = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "label")
    share = labelled.agg(F.avg("label")).first()[0]  # both kinds count alike, however many there are
    rows = rows.withColumn("_weight", F.when(F.col("label") == 1.0, 1 - share).otherwise(share))
    return LogisticRegression(weightCol="_weight", featuresCol="_features", labelCol="label", predictionCol="_unwanted",
                              probabilityCol="_probability", rawPredictionCol="_raw",
                              regParam=0.01, maxIter=50).fit(_features(rows).coalesce(1))


def judge(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url)."""
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rules = RULES if rules is None else rules
    rule = rule_for(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    learned = F.when(F.col("_unwanted") == 1.0, "block").otherwise("allow")
    return train(labelled).transform(_features(rows)).withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, learned).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, judged by address alone."""
    return judge(spark.read.parquet(f"{tables_dir}/pages.parquet"), labelled_urls(spark))
