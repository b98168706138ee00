"""Language identification by nearest centroid.

A text becomes a vector of its character n-grams (one to three characters, hashed), weighted by TF-IDF and
normalised. Each language has several centroids, found by spherical k-means, since one language holds several
kinds of text. The prediction is the language of the centroid with the greatest cosine; texts further from it
than nearly all of the texts it was learned from are marked as rejected.

The model is fitted on a bounded sample of labelled documents (``SAMPLE_DOCS``, spread evenly over languages and
chosen by a hash of the id); every document is then classified over its whole text.

Defined results for odd input: NULL text, or text without a letter, is 'und' with score 0, and so is everything
when there is nothing to learn from; repeated rows are classified alike; an empty table gives an empty result;
further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.text import read

DIMENSIONS = 4096
CENTROIDS = 4
SAMPLE_DOCS = 4000
#: Parts in which each language is first ranked to draw the sample.
SAMPLE_PARTS = 64
UNDETERMINED = "und"
#: Characters that are turned into n-grams at a time, which bounds the memory for very long texts.
BLOCK = 1 << 18

_OTHERS = re.compile(r"[\W\d_]+")


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def count_ngrams(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three letters, or word borders, occurs in the whole text."""
    counts = np.zeros(DIMENSIONS, np.int64)
    text = _OTHERS.sub(" ", text)
    # A block starts with the last two characters of the one before; what lies within them counts there.
    for at in range(0, len(text), BLOCK):
        start = max(at - 2, 0)
        codes = np.frombuffer(text[start : at + BLOCK].lower().encode("utf-32-le"), np.uint32).astype(np.uint32)
        fresh, hashed = at - start, np.zeros(len(codes), np.uint32)
        for n in range(1, 4):
            if len(codes) < n:
                break
            hashed = (hashed[: len(codes) - n + 1] * np.uint32(0x01000193)) ^ (codes[n - 1 :] + np.uint32(n))
            mixed = (hashed * np.uint32(0x9E3779B1)) >> np.uint32(20)
            counts += np.bincount(mixed[max(fresh - n + 1, 0) :], minlength=DIMENSIONS)
    return counts


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.sqrt(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (unit vectors, a row each) with their languages and the least cosine that each accepts."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine (0 to 1), and whether the text is too far from anything learned."""
        if not self.languages or text is None or not _has_letter(text):
            return UNDETERMINED, 0.0, True
        cosines = self.centroids @ _weighted(count_ngrams(text), self.idf)
        best = int(cosines.argmax())
        return self.languages[best], float(min(max(cosines[best], 0.0), 1.0)), bool(cosines[best] < self.least[best])


def _clusters(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means; starts from vectors far apart, so that equal input gives equal output."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack((centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]))
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.vstack([vectors[nearest == i].sum(axis=0) for i in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learns from at most ``sample_docs`` rows of ``labelled`` (doc_id, text, lang), taken equally from all
    languages."""
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    languages = usable.select("lang").distinct().count()
    wanted = max(sample_docs // max(languages, 1), 1)
    chosen = usable.select("doc_id", "lang").distinct().withColumn("lot", F.xxhash64("doc_id"))
    # The first of each part, then the first of those: a common language isn't ranked in one task.
    for keys in (["lang", F.pmod("lot", F.lit(SAMPLE_PARTS))], ["lang"]):
        nth = F.row_number().over(Window.partitionBy(*keys).orderBy("lot", "doc_id"))
        chosen = chosen.withColumn("nth", nth).where(F.col("nth") <= wanted).drop("nth")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            kept = rows.filter(pa.array([_has_letter(t.as_py()) for t in rows.column("text")], pa.bool_()))
            counts = [count_ngrams(t.as_py()).astype("<i4").tobytes() for t in kept.column("text")]
            columns = [kept.column("doc_id"), kept.column("lang"), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "counts"])

    # At most ``sample_docs`` ids (or one for each language) are sent to the texts, which stay where they are.
    texts = usable.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select(F.col("doc_id").cast("long"), "lang", "text")
    counted = texts.mapInArrow(count, "doc_id long, lang string, counts binary")
    # One text for each id, even if a table repeats ids.
    sample = counted.groupBy("doc_id", "lang").agg(F.min("counts").alias("counts"))
    rows = sorted((r["lang"], bytes(r["counts"])) for r in sample.collect())
    if not rows:
        return LanguageModel(np.ones(DIMENSIONS), np.empty((0, DIMENSIONS)), [], np.empty(0))
    counts = np.vstack([np.frombuffer(c, "<i4") for _, c in rows]).astype(np.float32)
    idf = (np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors, names = _weighted(counts, idf), np.array([lang for lang, _ in rows])
    centroids, owners, least = [], [], []
    for lang in sorted(set(names)):
        own = vectors[names == lang]
        centres = _clusters(own, CENTROIDS)
        cosines = own @ centres.T
        for i in range(len(centres)):
            members = cosines[cosines.argmax(axis=1) == i, i]
            least.append(0.8 * np.quantile(members, 0.01) if len(members) else 0.0)
        centroids.append(centres)
        owners += [str(lang)] * len(centres)
    return LanguageModel(idf, np.vstack(centroids), owners, np.array(least))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = shared.value.predict
        for rows in batches:
            found = [predict(t.as_py()) for t in rows.column("text")]
            columns = [pa.array([f[i] for f in found], k) for i, k in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "rejected"])

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document. A quarter of them, by a checksum of the id, is held out from learning."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
