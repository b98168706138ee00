"""Exact duplicates, found by comparing documents as lists of their chunks.

Texts count as equal if they are the same once all ASCII white space is gone. Each such text is cut into chunks
at borders that its own characters set, so that texts which share a passage share its chunks too, wherever the
passage stands. Every different chunk is moved once and compared in full with the chunks of the same hash, which
makes the hash (or, where chunks clash, the hash and a number) a verified identifier. A document's recipe is the
list of its chunks' identifiers in order. Equal recipes mean equal texts, so groups are formed on recipes, about
a hundredth of the texts' size, and whole documents stay where they are.

Defined results for odd input: a NULL text is equal to an empty or blank one; a NULL doc_id stays only if no row
of the group with a text as long has an id; of rows that repeat whole, one stays; an empty table gives an empty
result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.text import read, row_key, unused_name
from tillwise.sources.tables import work_root

#: A chunk ends, after 256 characters at least and 4096 at most, where every second of five characters is the same:
#: a border that any script has, and that depends on nothing but the characters around it.
CHUNK = r"(?s).{256,4091}?(.).\1.\1|.{1,4096}"

#: Rows of a large group are dealt over so many parts.
PARTS = 64


def without_space(text: Column) -> Column:
    """The text without white space of ASCII; an empty one for NULL."""
    bare = F.coalesce(text, F.lit(""))
    for space in " \n\r\t\x0b\x0c":
        bare = F.replace(bare, F.lit(space), F.lit(""))
    return bare


def chunks(bare: Column) -> Column:
    """The text in pieces, with nothing left out; none for an empty text."""
    return F.regexp_extract_all(bare, F.lit(CHUNK), F.lit(0))


def _clashes(docs: DataFrame, chunk_hash: Callable[[Column], Column]) -> DataFrame | None:
    """Chunks that share their hash with another one, numbered from 1 in each hash but for the first, which needs no
    number: (id, chunk, number). None if all hashes are unique, as they nearly always are."""
    found = docs.select(F.explode(chunks(without_space(F.col("text")))).alias("chunk"))
    stored = found.select(chunk_hash(F.col("chunk")).alias("id"), "chunk").distinct()
    shared = stored.groupBy("id").count().where("count > 1").select("id").checkpoint()
    if shared.isEmpty():
        return None
    order = Window.partitionBy("id").orderBy("chunk")
    numbered = stored.join(shared, "id", "left_semi").withColumn("number", F.row_number().over(order) - 1)
    return numbered.where("number > 0")


def recipes(docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) as (doc_id, row_key, n_chars, text_sha256, recipe).

    ``n_chars`` counts the characters of the whole text, ``text_sha256`` is the digest of the text without white
    space. ``recipe`` has the hashes of the chunks in order, and the places and numbers of those that clash.
    """
    bare = without_space(F.col("text"))
    rows = (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            row_key(F.col("text")).alias("row_key"),
            F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
            bare.alias("bare"),
        )
        .withColumn("text_sha256", F.sha2("bare", 256))
        .withColumn("ids", F.transform(chunks(F.col("bare")), lambda chunk: chunk_hash(chunk)))
        .drop("bare")
    )
    numbers = F.array().cast("array<struct<at:int,number:int>>")
    clashes = _clashes(docs, chunk_hash)
    if clashes is not None:
        pieces = docs.select("doc_id", row_key(F.col("text")).alias("row_key"), F.posexplode(chunks(bare)).alias("at", "chunk"))
        found = (
            pieces.withColumn("id", chunk_hash(F.col("chunk")))
            .join(clashes, ["id", "chunk"])
            .groupBy(F.col("doc_id").alias("numbered_id"), F.col("row_key").alias("numbered_key"))
            .agg(F.array_sort(F.collect_set(F.struct("at", "number"))).alias("numbers"))
        )
        same = F.col("doc_id").eqNullSafe(F.col("numbered_id")) & (F.col("row_key") == F.col("numbered_key"))
        rows = rows.join(found, same, "left")
        numbers = F.coalesce("numbers", numbers)
    return rows.select(
        "doc_id", "row_key", "n_chars", "text_sha256", F.struct("ids", numbers.alias("numbers")).alias("recipe")
    )


def exact_duplicates(docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): the group of equal texts it is in.

    Returns doc_id, row_key, keep_id (the doc_id of the row that stays: the one with the most characters, then with
    the smallest id), group_size, kept and text_sha256. One row of each group is kept.
    """
    work_root(docs.sparkSession)
    # Inverting all bits turns the order of the ids round, without overflow.
    standing = F.struct("n_chars", F.bitwise_not("doc_id").alias("low_id"), F.monotonically_increasing_id().alias("row"))
    rows = recipes(docs, chunk_hash).withColumn("standing", standing).checkpoint()
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("standing"), F.lit(PARTS)))
    # A group's rows meet its result in many tasks: only one row for each part goes by the recipe alone.
    parts = dealt.groupBy("recipe", "part").agg(F.max("standing").alias("best"), F.count("*").alias("size"))
    groups = parts.groupBy("recipe").agg(F.max("best").alias("best"), F.sum("size").alias("group_size"))
    by_part = parts.select("recipe", "part").join(groups, "recipe")
    return dealt.join(by_part, ["recipe", "part"]).select(
        "doc_id",
        "row_key",
        F.bitwise_not("best.low_id").alias("keep_id"),
        "group_size",
        (F.col("standing") == F.col("best")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns."""
    key = unused_name(docs, "row_key")
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("row_key").alias("kept_key"))
    keyed = docs.withColumn(key, row_key(F.col("text")))
    same = keyed["doc_id"].eqNullSafe(kept["kept_id"]) & (keyed[key] == kept["kept_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to and whether it stays."""
    found = exact_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
