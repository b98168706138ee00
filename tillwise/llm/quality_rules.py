"""Quality rules: fixed limits, then a robust search for outliers in each language and source.

Every text is summed up in a few counts. Texts that are too short, or mostly repetition, fail outright. The
counts of the others become a vector of length-independent statistics. For each (language, source) group a
minimum covariance determinant (MCD) estimate gives the centre and spread of the group's ordinary documents,
unmoved by junk as long as that is less than half of the group; documents far from that centre by Mahalanobis
distance are rejected. Estimates are made from different texts, each counted once, as copies of one text would
otherwise pass for the ordinary documents of their source. A group's estimate is drawn towards those of its language
and of the whole corpus, the more so the fewer documents it has. Everything runs as built-in expressions and grouped
aggregates, so a source that holds a third of the corpus is summed up on the map side like any other.

Defined results for odd input: NULL text counts as having no words and fails; NULL language or source is a
value of its own; repeated rows are judged alike; an empty table gives an empty result; columns beyond those
named are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.text import keep_rows, let, read, row_key, words
from tillwise.sources.tables import work_root

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Share of a group whose covariance determinant is minimised; the rest may be arbitrary junk. With more than
#: half, junk beyond the remaining share would enter the core and widen it until the junk looks ordinary.
CORE_SHARE = 0.5
#: Concentration steps: each re-estimates the group from the documents nearest to the last estimate.
CONCENTRATION_STEPS = 3
#: The wider estimate counts as much as so many documents in the core of a group.
SHRINKAGE_DOCS = 25
#: Group of all documents. The names of other groups are empty or start with '=' or a line break.
WHOLE_CORPUS = "*"
#: Parts in which each group meets its estimates, so that a dominant source isn't joined in one task.
PARTS = 32
#: Squared Mahalanobis distance from which a document is an outlier. Far above the chi-square quantiles of
#: normal data, as clean text has heavier tails.
MAX_SQUARED_DISTANCE = 60.0

#: Statistic: the spread that is always tolerated. Most groups have no symbols or repeated lines at all, and
#: a zero variance would make the first '&' an outlier.
STATISTICS = {"word_length": 0.05, "symbols": 0.1, "capitals": 0.05, "repeats": 0.3}
#: So many times that spread is assumed of a corpus about which nothing is known.
UNKNOWN_SPREAD = 5


def _window_hashes(words: Column) -> Column:
    """A hash for every run of ``WINDOW_WORDS`` words, built by joining neighbours of 1, 2 and 4 words."""

    def joined(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    hashes, span = F.transform(words, lambda w: F.xxhash64(w)), 1
    while span < WINDOW_WORDS:
        hashes, span = joined(hashes, span), 2 * span
    return F.slice(hashes, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))


def _words_in_repeated_windows(windows: Column) -> Column:
    """How many words lie in a window whose hash occurs at least twice, from the window hashes in order."""

    def covered(pairs: Column) -> Column:
        twice = F.filter(
            pairs, lambda p, i: (p["h"] == F.get(pairs, i - 1)["h"]) | (p["h"] == F.get(pairs, i + 1)["h"])
        )
        return let(
            F.sort_array(F.transform(twice, lambda p: p["at"])),
            lambda at: F.aggregate(
                F.transform(
                    at,
                    lambda p, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW_WORDS))),
                ),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        let(pairs, covered)
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang, source): its counts, all over the whole text.

    Returns doc_id, row_key, lang, source, n_words, word_chars, n_symbols, n_capitals, n_dup_lines and
    n_repeat_words (words inside 8-word windows that occur at least twice in the text).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        "doc_id",
        row_key(F.col("text")).alias("row_key"),
        "lang",
        "source",
        words(F.col("text")).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace(text, r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
    )
    ids = ("doc_id", "row_key", "lang", "source")
    hashed = split.select(
        *ids,
        "n_symbols",
        "n_capitals",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _window_hashes(F.col("words")).alias("windows"),
    )
    counts = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_dup_lines")
    return hashed.select(*ids, *counts, _words_in_repeated_windows(F.col("windows")).alias("n_repeat_words"))


def _vector() -> dict[str, Column]:
    """The transformed statistics. Rates are smoothed towards ordinary text by 50 words, so that short
    documents aren't outliers by chance, and their logarithms keep ratios comparable."""
    n = F.col("n_words") + 50
    return {
        "word_length": F.log((F.col("word_chars") + 250) / n),
        "symbols": F.log1p(10 * F.col("n_symbols") / n),
        "capitals": F.log1p(10 * F.col("n_capitals") / (F.col("word_chars") + 250)),
        "repeats": F.log1p(10 * F.col("n_repeat_words") / n),
    }


def _squared_distance() -> Column:
    """Mahalanobis distance from the group's centre: forward substitution in the Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(f"m_{name}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * solved[j]
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _with_cholesky(estimates: DataFrame) -> DataFrame:
    """Adds the Cholesky factor l_i_j of each group's covariance c_i_j, with the tolerated spread added."""
    names = list(STATISTICS)
    out = estimates
    for i, name in enumerate(names):
        for j in range(i + 1):
            value = F.coalesce(F.col(f"c_{i}_{j}"), F.lit(0.0))
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            if i == j:
                least = STATISTICS[name] ** 2
                value = F.sqrt(F.greatest(value + least, F.lit(least)))
            else:
                value = value / F.col(f"l_{j}_{j}")
            out = out.withColumn(f"l_{i}_{j}", value)
    return out.select("grp", "n_core", *[f"m_{n}" for n in names], *[c for c in out.columns if c.startswith("l_")])


def _for_each_part(groups: DataFrame) -> DataFrame:
    return groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))


def _moments(members: DataFrame) -> DataFrame:
    names = list(STATISTICS)
    return members.groupBy("grp").agg(
        F.count("*").alias("n_core"),
        *[F.avg(n).alias(f"m_{n}") for n in names],
        *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i in range(len(names)) for j in range(i + 1)],
    )


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates for each ``grp`` of ``vectors`` (grp, part, statistics): centre
    m_*, covariance c_*, and the size of the core as ``n_core``.

    Starts from coordinate-wise medians and quartile ranges, then repeats the concentration step: keep the
    ``CORE_SHARE`` of the group nearest to the estimate, and estimate anew from those. Each step can only
    lower the determinant of the covariance. Estimates are checkpointed between steps (a row per group).
    """
    names = list(STATISTICS)
    quartiles = vectors.groupBy("grp").agg(
        F.count("*").alias("n_core"), *[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in names]
    )
    spread = {i: ((F.col(n)[2] - F.col(n)[0]) / 1.349) ** 2 for i, n in enumerate(names)}
    estimates = _with_cholesky(
        quartiles.select(
            "grp",
            "n_core",
            *[F.col(n)[1].alias(f"m_{n}") for n in names],
            *[
                (spread[i] if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
                for i in range(len(names))
                for j in range(i + 1)
            ],
        )
    ).checkpoint()
    for step in range(1, CONCENTRATION_STEPS + 1):
        measured = vectors.join(_for_each_part(estimates), ["grp", "part"]).select(
            "grp", "part", *names, _squared_distance().alias("d2")
        )
        reach = measured.groupBy("grp").agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("reach"))
        core = measured.join(_for_each_part(reach), ["grp", "part"]).where(F.col("d2") <= F.col("reach"))
        moments = _moments(core)
        estimates = (moments if step == CONCENTRATION_STEPS else _with_cholesky(moments)).checkpoint()
    return estimates


def _drawn_together(groups: DataFrame, estimates: DataFrame) -> DataFrame:
    """For each row of ``groups`` (grp, lang_key, ...): the centre and covariance of the group, weighed against those of
    its language, weighed against those of the corpus, weighed against a wide spread."""
    names = list(STATISTICS)
    covariances = [f"c_{i}_{j}" for i in range(len(names)) for j in range(i + 1)]
    columns = [f"m_{n}" for n in names] + covariances
    wide = {f"c_{i}_{i}": F.lit((UNKNOWN_SPREAD * least) ** 2) for i, least in enumerate(STATISTICS.values())}
    out = groups.withColumn("corpus_key", F.lit(WHOLE_CORPUS))
    before: dict[str, Column] = {}
    for level, key in enumerate(("corpus_key", "lang_key", "grp")):
        named = estimates.select(F.col("grp").alias(f"g{level}"), F.col("n_core").alias(f"n{level}"), *[F.col(c).alias(f"{c}_{level}") for c in columns])
        out = out.join(named, out[key] == named[f"g{level}"])
        own = F.col(f"n{level}") / (F.col(f"n{level}") + SHRINKAGE_DOCS)
        wider = before or {c: wide.get(c, F.lit(0.0)) if c in covariances else F.col(f"{c}_0") for c in columns}
        for c in columns:
            out = out.withColumn(f"{c}_{level}", own * F.col(f"{c}_{level}") + (1 - own) * wider[c])
        before = {c: F.col(f"{c}_{level}") for c in columns}
    return out.select(*groups.columns, F.col("n2").alias("n_core"), *[before[c].alias(c) for c in columns])


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text, lang, source).

    Adds to :func:`text_counts`: base_failed (too few words, or mostly repeated windows), squared_distance
    (NULL for failed documents) and kept.
    """
    work_root(docs.sparkSession)
    # The counts cost far more than all later steps, which read them several times.
    counts = text_counts(docs).checkpoint()
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    lang, source = (F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in ("lang", "source"))
    part = F.pmod(F.xxhash64("row_key"), F.lit(PARTS)).cast("int")
    keys = {"base_failed": failed, "lang_key": lang, "grp": F.concat_ws("\n", lang, source), "part": part}
    judged = counts.withColumns(keys | _vector())
    # Each text counts once in its group, its language and the corpus.
    texts = judged.where(~F.col("base_failed")).select("lang_key", "grp", "part", "row_key", *STATISTICS).distinct()
    levels = F.explode(F.array_distinct(F.array("grp", "lang_key", F.lit(WHOLE_CORPUS)))).alias("grp")
    estimates = robust_estimates(texts.select(levels, "part", *STATISTICS))
    groups = texts.select("grp", "lang_key").distinct()
    by_group = _with_cholesky(_drawn_together(groups, estimates)).checkpoint()
    measured = judged.join(_for_each_part(by_group), ["grp", "part"], "left")
    distance = F.when(~F.col("base_failed"), _squared_distance())
    kept = ~F.col("base_failed") & (F.coalesce(F.col("squared_distance"), F.lit(0.0)) <= MAX_SQUARED_DISTANCE)
    return (
        measured.withColumn("squared_distance", distance)
        .withColumn("kept", kept)
        .select(*counts.columns, "base_failed", "squared_distance", "kept")
    )


def keep_ordinary(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass :func:`judge`, with all their columns."""
    return keep_rows(docs, judge(docs).where("kept").select("doc_id", "row_key"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = judge(read(spark, folder, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "squared_distance")
