"""Texts that are a few edits apart, found through shared keys instead of comparing all pairs."""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Texts longer than this are looked up by their parts, as the ways to leave out letters grow with a power of the length.
LONG_TEXT = 40
#: Keys that a task sorts at once, few enough to stay in memory.
KEYS_PER_TASK = 4_000_000


def _shortened(texts: DataFrame, distance: int) -> DataFrame:
    """(text, key): a hash of the text and of all that is left of it without up to ``distance`` characters."""
    rest = texts.select("text", F.col("text").alias("rest"), F.lit(1).alias("start"))
    levels = [rest]
    for _ in range(distance):
        places = F.explode(F.sequence("start", F.length("rest"))).alias("at")
        # Of equal letters in a row, leaving out the first is enough.
        shorter = (
            levels[-1]
            .filter(F.length("rest") >= F.col("start"))
            .select("text", "rest", "start", places)
            .filter("at = start OR substr(rest, at, 1) <> substr(rest, at - 1, 1)")
            .select("text", F.expr("left(rest, at - 1) || substr(rest, at + 1)").alias("rest"), F.col("at").alias("start"))
        )
        levels.append(shorter)
    return reduce(DataFrame.union, levels).select("text", F.xxhash64("rest").alias("key"))


def _parts(texts: DataFrame, distance: int, probe: bool) -> DataFrame:
    """(text, key): hashes of the text's ``distance + 1`` equal parts, at least one of which no near text has changed.

    With ``probe``, the places where near texts of any possible length could have such a part.
    """
    n, slack = distance + 1, distance if probe else 0
    around = F.sequence(F.lit(-slack), F.lit(slack))
    placed = (
        texts.select("text", F.explode(around).alias("longer"))
        .select("text", (F.length("text") + F.col("longer")).alias("size"), F.explode(F.sequence(F.lit(0), F.lit(distance))).alias("part"))
        .select("text", "size", "part", F.explode(around).alias("shift"))
    )
    first = f"CAST(part * size DIV {n} AS INT)"
    length = f"CAST((part + 1) * size DIV {n} AS INT) - {first}"
    at = f"{first} + shift"
    content = F.expr(f"substr(text, {at} + 1, {length})")
    return placed.filter(f"{at} >= 0").select("text", F.xxhash64("size", "part", content).alias("key"))


def near_texts(texts: DataFrame, others: DataFrame, distance: int) -> DataFrame:
    """(text, other, distance) for every text of ``texts`` (text) and ``others`` (text) that are at most ``distance``
    edits apart: single characters inserted, deleted or replaced. Equal texts are 0 apart.

    Two texts that are so near have a common rest after up to ``distance`` characters are left out of each. Texts
    are joined on hashes of these rests, and the distance of those that meet is then measured. Equal texts would
    meet in all their rests, so they are joined as they are.
    """
    texts, others = (df.select("text").filter("text IS NOT NULL").distinct() for df in (texts, others))
    short, long = F.length("text") <= LONG_TEXT, F.length("text") > LONG_TEXT - distance
    keyed = _shortened(texts.filter(short), distance).union(_parts(texts.filter(long), distance, probe=True))
    index = _shortened(others.filter(short), distance).union(_parts(others.filter(long), distance, probe=False))
    edits = F.levenshtein("text", "other", distance)
    met = keyed.join(index.withColumnRenamed("text", "other"), "key").filter("text <> other").withColumn("distance", edits)
    near = met.filter("distance >= 0").select("text", "other", "distance").distinct()
    return texts.join(others, "text").select("text", F.col("text").alias("other"), F.lit(0).alias("distance")).unionByName(near)


def near_pairs(texts: DataFrame, distance: int) -> DataFrame:
    """(text, other, distance) for every two different texts of ``texts`` (text) that are at most ``distance`` edits apart,
    with the smaller one as ``text``.

    Finds what :func:`near_texts` finds for a table and itself, but every key is shuffled and sorted once instead of
    once for each side, in as many tasks as keep the sort in memory. Most keys belong to one text only and end there.
    """
    texts = texts.select("text").filter("text IS NOT NULL").distinct()
    short, long = texts.filter(F.length("text") <= LONG_TEXT), texts.filter(F.length("text") > LONG_TEXT - distance)
    key = Window.partitionBy("key")
    shared = (
        _shortened(short, distance)
        .repartition(_tasks_for_keys(short, distance), "key")
        .withColumns({"least": F.min("text").over(key), "greatest": F.max("text").over(key)})
        .filter("least < greatest")
        .groupBy("key")
        .agg(F.collect_set("text").alias("texts"))
    )
    met = shared.select("texts", F.explode("texts").alias("text")).select("text", F.explode(F.expr("filter(texts, t -> t > text)")).alias("other"))
    index = _parts(long, distance, probe=False).withColumnRenamed("text", "other")
    met_in_parts = _parts(long, distance, probe=True).join(index, "key").filter("text < other").select("text", "other")
    edits = F.levenshtein("text", "other", distance)
    return met.unionByName(met_in_parts).withColumn("distance", edits).filter("distance >= 0").distinct()


def _tasks_for_keys(texts: DataFrame, distance: int) -> int:
    """The number of tasks for the keys of :func:`_shortened`, from the ways to leave out letters of each text."""
    ways = [F.lit(1.0)]
    for left_out in range(distance):
        ways.append(ways[-1] * F.greatest(F.length("text") - left_out, F.lit(0)) / (left_out + 1))
    keys = texts.agg(F.sum(reduce(lambda a, b: a + b, ways))).first()[0] or 0
    return max(texts.sparkSession.sparkContext.defaultParallelism, ceil(keys / KEYS_PER_TASK))
