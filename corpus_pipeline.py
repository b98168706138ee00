"""Prepares a corpus for training: drops poor and odd documents and near copies, then packs the rest.

Each stage takes (session, documents, folder of input tables) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import packing, quality_classifier, quality_rules, simhash
from tillwise.llm.text import read
from tillwise.sources.tables import new_run_folder


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text and site speak for good quality."""
    return quality_classifier.keep_good(docs, read(spark, sf_dir, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the fixed limits that are no outliers in their language and source."""
    return quality_rules.keep_ordinary(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer_file())


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; each stage's result is kept under the work folder."""
    docs = read(spark, sf_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
