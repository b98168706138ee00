"""Expressions over whole texts that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``: one Parquet file, or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space; an empty array for NULL or blank text."""
    # Splitting at one plain character is much faster than splitting at a pattern.
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(spaced, " "), "")


def row_key(text: Column) -> Column:
    """With the document id, tells rows apart even where ids repeat or are NULL."""
    return F.xxhash64(text.isNull(), text)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or the first longer one that no column of ``df`` has, whatever the case of its letters."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` (doc_id, row_key) names, with all their columns."""
    named = kept.select(F.col("doc_id").alias("kept_id"), F.col("row_key").alias("kept_key"))
    same = docs["doc_id"].eqNullSafe(named["kept_id"]) & (row_key(docs["text"]) == named["kept_key"])
    return docs.join(named, same, "left_semi")
