"""SimHash near-duplicates, found by covering locality-sensitive hashing.

A text's fingerprint has 64 bits, each the majority vote of the hashes of its word shingles, so texts that
share most of their shingles differ in few bits. Two fingerprints within the maximum distance must be found
without comparing all pairs. Plain bit sampling misses some; here the bit masks are structured so that none
is missed: every bit position gets a vector of ``distance + 1`` bits, and the mask of a table (one for each
non-zero vector) keeps the positions whose vector has an odd product with the table's. The few positions in
which two close fingerprints differ cannot span the whole vector space, so some table's mask leaves them all
out and both meet in one bucket of it.

A bucket holds fingerprints, never documents: copies have been folded into one row before. Its members are
linked by a spanning forest, not by all their pairs. A bucket with more fingerprints than one task should
compare is dealt out anew: the bits that its mask left out are covered once more in the same way, which leaves
at most 2 ** 16 different fingerprints in a bucket.

Defined results for odd input: a text without words, or NULL, has fingerprint zero and is linked like any
other; a NULL doc_id is fingerprinted but belongs to no component; repeated rows share their component; an
empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.components import connected_components
from tillwise.llm.text import read, row_key, unused_name
from tillwise.sources.tables import work_root

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Fingerprints of one bucket that are compared directly; larger buckets are covered a second time.
DIRECT_COMPARE = 2048

#: Parts over which the fingerprints of a component are dealt, so that a very large one is spread over tasks.
PARTS = 32

#: A fingerprint of more than one in so many rows is common. Fewer than that many can be, so a list of them is small.
COMMON_SHARE = 1000

#: Shingles that are hashed at a time, which bounds the memory for very long texts.
BLOCK = 1 << 16

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the whole text over shingles of lower-cased words, repeats included."""
    found = (text or "").encode().translate(_LOWER).split()  # bytes split at ASCII white space alone
    if not found:
        return 0
    size = min(shingle_words, len(found))
    total, votes = len(found) - size + 1, np.zeros(BITS, np.int64)
    digest, join = xxhash.xxh64_digest, b" ".join
    for at in range(0, total, BLOCK):
        part = found[at : at + BLOCK + size - 1]
        shingles = zip(*(part[i:] for i in range(size)), strict=False)
        hashes = np.frombuffer(b"".join([digest(join(s), HASH_SEED) for s in shingles]), np.uint8)
        votes += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, row_key, bits) for every row; ``bits`` is the fingerprint as a signed 64-bit integer."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in rows.column("text")], np.uint64)
            ids = [rows.column("doc_id"), rows.column("row_key")]
            yield pa.RecordBatch.from_arrays([*ids, pa.array(bits.view(np.int64))], ["doc_id", "row_key", "bits"])

    keyed = docs.select(F.col("doc_id").cast("long"), row_key(F.col("text")).alias("row_key"), "text")
    return keyed.mapInArrow(mark, "doc_id long, row_key long, bits long")


def covering_masks(positions: list[int], distance: int) -> np.ndarray:
    """Masks over ``positions`` such that for any ``distance`` of them, some mask leaves all of them out."""
    vectors = [1 + i % ((1 << (distance + 1)) - 1) for i in range(len(positions))]
    tables = range(1, 1 << (distance + 1))
    return np.array(
        [sum(1 << p for p, v in zip(positions, vectors, strict=True) if (v & t).bit_count() % 2) for t in tables],
        np.uint64,
    )


def _forest(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Edges of a spanning forest that links all values within ``distance`` bits of each other."""
    edges: list[tuple[int, int]] = []
    rest = values
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            node = frontier.pop()
            near = np.bitwise_count(rest ^ node) <= distance
            if near.any():
                found = rest[near]
                edges.extend((int(node), int(other)) for other in found)
                frontier.extend(found)
                rest = rest[~near]
    return edges


def _linked(dealt: DataFrame, masks: np.ndarray, distance: int, most: int | None) -> DataFrame:
    """Links (a, b) within the buckets of ``dealt`` (table, bits); a bucket is a table and its masked bits.

    Rows of buckets with more than ``most`` members come back as (table, a) with NULL ``b``, as they stream by.
    """
    mask = F.element_at(F.array(*[F.lit(m) for m in masks.view(np.int64).tolist()]), F.col("table") + 1)
    bucket = (F.col("table"), F.col("bits").bitwiseAND(mask))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables, bits = np.empty(0, np.int64), np.empty(0, np.uint64)  # the bucket that may go on
        large = None  # its table and key, once it is known to be too large
        for rows in itertools.chain(batches, [None]):
            if rows is not None:
                tables = np.concatenate((tables, rows["table"].to_numpy(np.int64)))
                bits = np.concatenate((bits, rows["bits"].to_numpy(np.int64).view(np.uint64)))
            if not len(bits):
                continue
            keys = bits & masks[tables]
            starts = np.flatnonzero(np.concatenate(([True], (np.diff(tables) != 0) | (np.diff(keys) != 0))))
            ends = np.append(starts[1:], len(bits))
            sizes = ends - starts
            too_many = np.zeros(len(starts), bool) if most is None else sizes > most
            too_many[0] |= large == (tables[0], keys[0])
            last = len(starts) - 1
            goes_on = rows is not None and not too_many[last]
            large = (tables[starts[last]], keys[starts[last]]) if too_many[last] else None
            edges: list[tuple[int, int]] = []
            for i in np.flatnonzero((sizes > 1) & ~too_many)[: -1 if goes_on and sizes[last] > 1 else None]:
                edges += _forest(bits[starts[i] : ends[i]], distance)
            if edges:
                pairs = np.array(edges, np.uint64).view(np.int64)
                yield pd.DataFrame({"table": -1, "a": pairs[:, 0], "b": pairs[:, 1]}).drop_duplicates()
            if too_many.any():
                out = np.repeat(too_many, sizes)
                over = pd.DataFrame({"table": tables[out], "a": bits[out].view(np.int64)})
                yield over.assign(b=pd.array([None] * len(over), "Int64"))
            keep = starts[last] if goes_on else len(bits)
            tables, bits = tables[keep:], bits[keep:]

    placed = dealt.select("table", "bits").repartition(*bucket).sortWithinPartitions(*bucket)
    return placed.mapInPandas(link, "table int, a long, b long")


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE, most: int = DIRECT_COMPARE) -> DataFrame:
    """Edges (a, b) that connect all distinct ``bits`` of ``fingerprints`` within ``distance`` bits."""
    masks = covering_masks(list(range(BITS)), distance)
    inner = [covering_masks([i for i in range(BITS) if not (int(m) >> i) & 1], distance) for m in masks]
    both = np.concatenate([own | m for own, m in zip(inner, masks, strict=True)])
    tables = F.explode(F.sequence(F.lit(0), F.lit(len(masks) - 1)))
    first = _linked(fingerprints.select("bits", tables.alias("table")), masks, distance, most).checkpoint()
    crowded = first.where("b IS NULL").select(F.col("a").alias("bits"), F.col("table").alias("outer"), tables.alias("inner"))
    again = crowded.select("bits", (F.col("outer") * len(masks) + F.col("inner")).alias("table"))
    second = _linked(again, both, distance, None)
    return first.where("b IS NOT NULL").unionByName(second).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its fingerprint and its component.

    Returns doc_id, row_key, fingerprint (16 hexadecimal digits), component_id, the smallest doc_id that can be
    reached over links between fingerprints within ``distance`` bits, the document itself included, and
    component_key, the smallest row_key with that doc_id there: different texts may share a doc_id.
    """
    work_root(docs.sparkSession)
    marked = with_fingerprints(docs, shingle_words).checkpoint()
    first = F.min(F.struct("doc_id", "row_key")).alias("first")
    distinct = marked.where("doc_id IS NOT NULL").groupBy("bits").agg(first, F.count("*").alias("copies")).checkpoint()
    components = connected_components(near_links(distinct, distance))
    part = F.pmod(F.xxhash64("bits"), F.lit(PARTS)).cast("int").alias("part")
    linked = distinct.join(components, distinct["bits"] == components["node"]).select("bits", "component", "first", part)
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    reached = linked.join(smallest.select("component", "smallest", every_part), ["component", "part"]).select("bits", "smallest")
    # A fingerprint without links is a component of its own.
    by_bits = (
        distinct.join(reached, "bits", "left")
        .select("bits", "copies", F.coalesce("smallest", "first").alias("smallest"))
        .checkpoint()
    )
    # Rows with a common fingerprint stay where they are; only the others are brought together by fingerprint.
    common = by_bits.where(F.col("copies") * COMMON_SHARE > marked.count()).select("bits", "smallest")
    rows = marked.join(F.broadcast(common), "bits", "left")
    known = F.col("doc_id").isNull() | F.col("smallest").isNotNull()
    others = rows.where(~known).drop("smallest").join(by_bits.drop("copies"), "bits")
    return rows.where(known).unionByName(others).select(
        "doc_id",
        "row_key",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("smallest.doc_id")).alias("component_id"),
        F.when(F.col("doc_id").isNotNull(), F.col("smallest.row_key")).alias("component_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """One document of each component, that with the smallest doc_id, with all its columns. Rows without a
    doc_id cannot be told to be anyone's copy and stay; repeated rows leave one. Different texts that share a
    doc_id are documents of their own."""
    found = near_duplicates(docs, shingle_words, distance)
    copies = found.where("doc_id <> component_id OR row_key <> component_key").select("doc_id", "row_key")
    key = unused_name(docs, "own_row_key")
    keyed = docs.where(F.col("doc_id").isNotNull()).withColumn(key, row_key(F.col("text")))
    same = (keyed["doc_id"] == copies["doc_id"]) & (keyed[key] == copies["row_key"])
    named = keyed.join(copies, same, "left_anti").dropDuplicates(["doc_id", key]).drop(key)
    return named.unionByName(docs.where(F.col("doc_id").isNull())).select(*docs.columns)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")
