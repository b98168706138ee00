"""Packs tokenised documents into training sequences of fixed length by best-two-fit.

A sequence is filled greedily, largest piece first. Then its smallest piece is taken out again if two unpacked
pieces fill the space it leaves more tightly. Which sequence a piece of some length goes to doesn't matter,
only how many pieces of each length there are. So the packing is decided on the counts by length (at most one
row per possible length, whatever the corpus size), where equal sequences are made in one step, and pieces
then find their places by their rank among those of equal length. Ranks are counted in slices of each length,
so that a length which a third of all documents share is not ranked in one task.

Defined results for odd input: NULL text is an empty document, of one end token; repeated rows are packed as
often as they occur; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.bpe import SPLIT_PATTERN, byte_characters
from tillwise.llm.text import read
from tillwise.sources.tables import work_root

SEQUENCE_TOKENS = 2048
END_TOKEN = 0


@lru_cache(maxsize=1)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file: ``vocabulary`` is JSON with the ids of its tokens, which are their
    ranks, and those of the tokens that were added to them."""
    to_byte = {name: b for b, name in enumerate(byte_characters())}
    learned, added = json.loads(vocabulary)
    ranks = {bytes(to_byte[c] for c in token): i for token, i in learned.items() if all(c in to_byte for c in token)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """The pieces of every document (doc_id, text): its token ids and an end token, cut only where longer than
    ``size``. All pieces of a cut document but the first are full.

    Returns doc_id, piece, start, length and ids_crc32 (of the little-endian 32-bit ids), and the ids
    themselves if ``with_ids``. Added tokens of the file that a text spells out, such as ``<|endoftext|>``, become
    their own ids.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = json.load(file)
    added = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    learned = {k: i for k, i in model["model"]["vocab"].items() if k not in added}
    vocabulary = docs.sparkSession.sparkContext.broadcast(json.dumps([learned, added]))  # as large as the tokenizer's file at most

    schema = "doc_id long, piece int, start long, length int, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(vocabulary.value).encode_to_numpy
        for rows in batches:
            out: list[tuple] = []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text"), strict=True):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), END_TOKEN).astype("<u4")
                first = (len(ids) - 1) % size + 1
                bounds = [0, *range(first, len(ids) + 1, size)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    part = ids[a:b]
                    out.append((doc_id, piece, a, b - a, zlib.crc32(part.tobytes()), *[part.tolist()] * with_ids))
            if out:
                names = [c.split()[0] for c in schema.split(", ")]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
                columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=False)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> Iterator[tuple[list[int], int]]:
    """Best-two-fit on the number of pieces by length: yields (lengths in one sequence, number of such)."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    lengths = np.arange(size + 1)

    while left.any():
        free = left.copy()
        fill: list[int] = []
        gap = size
        while (fits := np.flatnonzero(free[: gap + 1])).size:
            best = int(fits[-1])
            times = min(gap // best, int(free[best]))
            fill += [best] * times
            free[best] -= times
            gap -= best * times
        if gap and len(fill) > 1:
            smallest = fill[-1]
            room = gap + smallest
            # For each first piece, the largest second one that still fits and is no larger.
            largest = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            below = np.concatenate(([0], largest[:-1]))
            first = np.flatnonzero(free[:room])
            first = first[first > 0]
            second = largest[np.minimum(first, room - first)]
            alone = (second == first) & (free[first] < 2)
            second = np.where(alone, below[first], second)
            both = np.where(second > 0, first + second, 0)
            if both.size and both.max() > smallest:
                at = int(both.argmax())
                fill = [*fill[:-1], int(first[at]), int(second[at])]
        used, per = np.unique(fill, return_counts=True)
        times = int((left[used] // per).min())
        left[used] -= per * times
        yield fill, times


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to ``pieces`` (doc_id, piece, length up to ``size``, ...)."""
    work_root(pieces.sparkSession)
    stored = pieces.checkpoint()  # tokenised once, read by each of the steps below
    counts = {r["length"]: r["n"] for r in stored.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots: list[tuple[int, int, int, int, int]] = []  # length, first rank, how many, first sequence, offset
    ranked, sequences = dict.fromkeys(counts, 0), 0
    for fill, times in plan_sequences(counts, size):
        offset = 0
        for length in fill:
            slots.append((length, ranked[length], times, sequences, offset))
            ranked[length] += times
            offset += length
        sequences += times
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 5)
    plan = pieces.sparkSession.sparkContext.broadcast(table)  # grows with the number of lengths, not of pieces

    # As many slices as rows in each, for the most common length.
    slices = 1 + math.isqrt(max(counts.values(), default=0))
    order = [F.col(c) for c in ("doc_id", "piece", "start", "ids_crc32") if c in pieces.columns]
    sliced = stored.withColumn("slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    sizes = sliced.groupBy("length", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "slice").orderBy(*order)
    ranks = (
        sliced.withColumn("rank", F.row_number().over(within) - 1)
        .join(bases, ["length", "slice"])
        .withColumn("rank", F.col("rank") + F.col("base"))
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slot_length, first, _, sequence, offset = plan.value.T
        wide = 1 << 40
        at = np.searchsorted(slot_length * wide + first, length.to_numpy(np.int64) * wide + rank, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank - first[at], "offset": offset[at]})

    placed = ranks.withColumn("at", place("length", "rank"))
    return placed.select(*pieces.columns, "at.sequence_id", "at.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenises and packs ``docs`` (doc_id, text): one row per piece, with its sequence and offset."""
    return pack(token_pieces(docs, tokenizer_file, size), size).withColumn("length", F.col("length").cast("long"))


def default_tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, placed in sequences of 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"), default_tokenizer_file())
