"""Allow and block lists of URLs, looked up through a blocked Bloom filter.

A rule names a host and the beginning of a path. It fits the host with all its subdomains, and the longest rule
that fits decides. Every URL therefore stands for several keys that could be listed: each parent domain with
each beginning of the path. Nearly all of these keys are not listed, and a Bloom filter of fixed size, small
enough to be sent to every executor, discards them on the spot. In a blocked filter all bits of a key lie in one
block, so one lookup answers. The few keys that pass go to an exact join, which removes false positives.

Lists may be long; when they outgrow the filter, more keys reach the exact join and results stay the same. URLs
are looked up once for each host and path, however many pages share them.

Defined results for odd input: a NULL URL, or one without '://', has an empty host and path and fits no rule;
repeated rows are judged alike; with an empty list every URL gets the default verdict; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.text import read

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
#: The house list: host, beginning of the path, verdict.
HOUSE_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]

#: Blocks of the filter, of four 64-bit words each: 2 MB, good for about a million rules.
FILTER_BLOCKS = 1 << 16
WORDS = 4


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path, without query and fragment; both empty for NULL or without '://'."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return _lower_ascii(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS)).cast("int")


def _bits(key: Column) -> list[Column]:
    """One bit in each word of the key's block."""
    mixed = F.xxhash64(F.lit("bits"), key)
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(mixed, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
        for i in range(WORDS)
    ]


def bloom_filter(keys: DataFrame) -> DataFrame:
    """The filter of the column ``key``: a row for each block in use, ``FILTER_BLOCKS`` at most."""
    bits = keys.select(_block(F.col("key")).alias("block"), *[b.alias(f"b{i}") for i, b in enumerate(_bits(F.col("key")))])
    return bits.groupBy("block").agg(*[F.bit_or(f"b{i}").alias(f"w{i}") for i in range(WORDS)])


def apply_rules(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Adds host, path, rule and verdict to ``pages`` (page_id, url).

    ``rules`` has host, path and verdict. ``rule`` is the longest one that fits, written as host and path, and
    NULL where none does; then the verdict is ``default``.
    """
    listed = (
        rules.where("host <> '' AND path IS NOT NULL AND verdict IS NOT NULL")
        .groupBy(F.concat(_lower_ascii(F.col("host")), "path").alias("key"))
        .agg(F.max("verdict").alias("listed_verdict"))  # 'block' wins where one rule is listed twice
    )
    # Only beginnings of the lengths that occur in the list can be listed.
    lengths = [r[0] for r in rules.where("path IS NOT NULL").select(F.char_length("path")).distinct().collect()]
    host, path = host_and_path(F.col("url"))
    located = pages.select("page_id", host.alias("host"), path.alias("path"))

    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(F.split("host", r"\."), i, F.size(labels)), ".")
    )
    fitting = F.filter(F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>"), lambda n: n <= F.char_length("path"))
    keys = (
        located.where("host <> ''")
        .select("host", "path")
        .distinct()
        .select("host", "path", F.explode(domains).alias("domain"), fitting.alias("fitting"))
        .select("host", "path", "domain", F.explode("fitting").alias("n"))
        .select("host", "path", F.concat("domain", F.expr("left(path, n)")).alias("key"))
    )
    filters = F.broadcast(bloom_filter(listed.select("key")))
    possible = keys.withColumn("block", _block(F.col("key"))).join(filters, "block")
    for i, bit in enumerate(_bits(F.col("key"))):
        possible = possible.where(F.col(f"w{i}").bitwiseAND(bit) != 0)
    fits = possible.select("host", "path", "key").join(listed, "key")
    best = fits.groupBy("host", "path").agg(
        F.max_by(F.struct("key", "listed_verdict"), F.struct(F.char_length("key"), "key")).alias("best")
    )
    return located.join(best, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("best.key").alias("rule"),
        F.coalesce("best.listed_verdict", F.lit(default)).alias("verdict"),
    )


def run_url_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the house list on every page."""
    return apply_rules(read(spark, folder, "pages"), spark.createDataFrame(HOUSE_RULES, RULE_SCHEMA))
