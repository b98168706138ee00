"""Quality classifier with site priors: hierarchical empirical Bayes.

A logistic regression on length-independent statistics of the text turns each document into evidence for or
against good quality. How likely a document of a site is good before its text is read depends on the site,
so the posterior combines the evidence with the rate of good documents on its host and on its path there. Few
documents say little about a site: the path's rate is shrunk towards the host's, and the host's towards that of
the whole corpus. How strongly is estimated from the corpus itself, by how much sites differ beyond chance.
Rates are grouped sums of all documents, summed up on the map side; a document's own evidence is left out of the
rates it is judged by.

Defined results for odd input: NULL text is an empty text; a NULL host or path is a value of its own; repeated
rows are judged alike; labels that are NULL, or whose document is missing, are ignored; without labels of both
kinds nothing can be learned, so quality is NULL and every document is kept; an empty table gives an empty
result; further columns are left alone.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.text import keep_rows, let, read, row_key, words
from tillwise.sources.tables import work_root

#: Posterior probability of good quality from which a document is kept.
MIN_QUALITY = 0.5
FEATURES = ("length", "word_length", "symbols", "shouting", "digits", "variety")


def _features(text: Column) -> Column:
    """Statistics of the whole text as a struct of ``FEATURES``."""
    text = F.coalesce(text, F.lit(""))

    def share(pattern_of_others: str, scale: Column) -> Column:
        return F.log1p(20 * F.char_length(F.regexp_replace(text, pattern_of_others, "")) / scale)

    def measured(found: Column) -> Column:
        n, chars = F.size(found) + 1, F.char_length(text) + 20
        return F.struct(
            F.log(n).alias("length"),
            F.log((F.char_length(text) + 100) / (n + 20)).alias("word_length"),
            share(r"[^#*$%&|<>{}\[\]=~^\\]+", chars).alias("symbols"),
            share(r"[^A-Z!?]+", chars).alias("shouting"),
            share(r"[^0-9]+", chars).alias("digits"),
            # Distinct words grow as a power of all words; the power hardly depends on the length.
            (F.log(F.size(F.array_distinct(found)) + 10) / F.log(n + 9)).alias("variety"),
        )

    return let(words(text), measured)


def _log_odds(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def learn_evidence(features: DataFrame, labels: DataFrame) -> tuple[Column, float] | None:
    """Fits the regression on all labelled documents; returns the log-odds of good quality as an expression
    over ``FEATURES``, and the rate of good documents among the labelled. None without labels of both kinds."""
    known = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("label"))
    labelled = features.join(known, "doc_id").select(*FEATURES, "label")
    total, rate = labelled.agg(F.count("*"), F.avg("label")).first()
    if not total or rate in (0.0, 1.0):
        return None
    points = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled)
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(points)
    terms = [float(w) * F.col(f) for w, f in zip(model.coefficients, FEATURES, strict=True)]
    return sum(terms, F.lit(float(model.intercept))), rate


def _strength(between: float, within: float, groups: int, total: int, mean: float) -> float:
    """How many documents the prior counts for: the fewer, the more groups differ beyond chance."""
    real = max(between - within * groups / total, 1e-6)
    return min(max(mean * (1 - mean) / real - 1, 1.0), 1e6)


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """Posterior quality of every row of ``docs`` (doc_id, text, and the columns named ``host`` and ``path``).

    ``labels`` has doc_id and quality (0 or 1) for some documents. Returns doc_id, row_key, evidence (from the
    text alone, 0 to 1), host_rate, path_rate (both shrunk), quality (the posterior) and kept.
    """
    work_root(docs.sparkSession)
    key = {c: F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")) for c, name in (("host", host), ("path", path))}
    features = docs.select(
        "doc_id",
        row_key(F.col("text")).alias("row_key"),
        *[k.alias(c) for c, k in key.items()],
        _features(F.col("text")).alias("f"),
    ).select("doc_id", "row_key", "host", "path", *[f"f.{f}" for f in FEATURES])
    features = features.checkpoint()  # far smaller than the texts, and read several times
    learned = learn_evidence(features, labels)
    if learned is None:
        nothing = [F.lit(None).cast("double").alias(c) for c in ("evidence", "host_rate", "path_rate", "quality")]
        return features.select("doc_id", "row_key", *nothing, F.lit(True).alias("kept"))

    log_odds, labelled_rate = learned
    judged = features.select("doc_id", "row_key", "host", "path", log_odds.alias("log_odds")).withColumn(
        "evidence", _probability(F.col("log_odds"))
    )
    paths = judged.groupBy("host", "path").agg(
        F.count("*").alias("path_n"), F.sum("evidence").alias("path_sum"), F.sum(F.col("evidence") ** 2).alias("squares")
    )
    hosts = paths.groupBy("host").agg(F.sum("path_n").alias("host_n"), F.sum("path_sum").alias("host_sum"))
    sites = paths.join(hosts, "host").checkpoint()
    total, good, squares, n_paths, n_hosts, path_gap, host_squares = sites.agg(
        F.sum("path_n"),
        F.sum("path_sum"),
        F.sum("squares"),
        F.count("*"),
        F.count_distinct("host"),
        F.sum(F.col("path_n") * (F.col("path_sum") / F.col("path_n") - F.col("host_sum") / F.col("host_n")) ** 2),
        F.sum(F.col("path_n") * (F.col("host_sum") / F.col("host_n")) ** 2),
    ).first()
    if not total:
        return judged.selectExpr(
            "doc_id", "row_key", "evidence", "evidence host_rate", "evidence path_rate", "evidence quality", "true kept"
        )
    mean = good / total
    within = max(squares / total - mean**2, 1e-6)
    host_strength = _strength(host_squares / total - mean**2, within, n_hosts, total, mean)
    path_strength = _strength(path_gap / total, within, n_paths, total, mean)

    host_rate = (F.col("host_sum") - F.col("evidence") + host_strength * mean) / (F.col("host_n") - 1 + host_strength)
    path_rate = (F.col("path_sum") - F.col("evidence") + path_strength * F.col("host_rate")) / (
        F.col("path_n") - 1 + path_strength
    )
    # The regression's log-odds contain the rate among labelled documents; the site's rate takes its place.
    posterior = F.col("log_odds") - _log_odds(F.lit(labelled_rate)) + _log_odds(F.col("path_rate"))
    return (
        judged.join(sites, ["host", "path"])
        .withColumn("host_rate", host_rate)
        .withColumn("path_rate", path_rate)
        .withColumn("quality", _probability(posterior))
        .withColumn("kept", F.col("quality") >= MIN_QUALITY)
        .select("doc_id", "row_key", "evidence", "host_rate", "path_rate", "quality", "kept")
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`classify` keeps, with all their columns."""
    return keep_rows(docs, classify(docs, labels).where("kept").select("doc_id", "row_key"))


def run_quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior quality of every document, learned from the labelled ones."""
    return classify(read(spark, folder, "documents"), read(spark, folder, "labels")).drop("row_key")
