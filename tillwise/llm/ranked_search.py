"""Ranked lexical search of many items over all documents, by descending two trees at once.

A document is a vector with the worth of each of its terms, damped for repeats and length; an item is a vector with
the rarity weight of its terms. The score is their product. Items form a tree that is split by the terms they share,
and so do the documents of a batch, sorted by their weightiest terms. Every node holds the largest value of each
coordinate below it, so the product of two nodes is at least the score of any item and document below them. If it is
less than the weakest score that each of these items has already reached with its k-th document, the whole pair of
branches is left out. No document that belongs in the result can be lost, whatever the order.

Items pass through the driver in blocks of bounded length, and each block is searched in all documents. Tasks hand on
the k best documents of each item.

Defined results for odd input: texts without terms, or NULL, neither count nor match; documents without a doc_id
count in the statistics but are not listed; repeated documents and repeated items are ranked each on their own; no
documents or no items give an empty result; further columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.text import read
from tillwise.sources.tables import work_root

BEST = 10
#: Characters of the items that are searched at a time; a longer item is searched alone.
BLOCK_CHARS = 1 << 24
#: Nodes below a node of the document tree.
FAN = 8
#: So many products of a weight and a worth add up exactly in a double.
EXACT_TERMS = 1 << 17

FOUND = "at int, doc_id long, score long"

#: UTF-8 bytes of terms stay, with A to Z in lower case: digits, letters and all beyond ASCII. The others are spaces.
_TERMS = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """All terms of the whole text, in order."""
    return (text or "").encode().translate(_TERMS).split()


def _bags(docs: DataFrame, index: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) of every row: all its terms counted, and those in ``index`` one by one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lengths, ends, places, counts = [], [0], [], []
            for text in rows.column("text"):
                found = terms(text.as_py())
                known = [(index[t], n) for t, n in Counter(found).items() if t in index]
                lengths.append(len(found))
                places += [t for t, _ in known]
                counts += [n for _, n in known]
                ends.append(len(places))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (places, counts)]
            columns = [rows.column("doc_id"), pa.array(lengths, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    schema = "doc_id long, n long, terms array<int>, counts array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema)


@dataclass
class ItemNode:
    """Items of one branch: their places, all their terms, and the branches below, none for a single item."""

    items: np.ndarray
    terms: np.ndarray
    below: list[ItemNode]


def item_tree(items: list[np.ndarray], at: np.ndarray) -> ItemNode:
    """The tree over the items ``at``, each an array of terms. A branch is split by the term that most nearly half of
    its items have, so that items with common terms stay together."""
    held, n = np.unique(np.concatenate([items[i] for i in at]), return_counts=True)
    if len(at) == 1:
        return ItemNode(at, held, [])
    split = np.array([False] * len(at))
    if len(held):
        term = held[np.argmin(np.abs(2 * n - len(at)))]
        split = np.array([term in items[i] for i in at])
    if split.all() or not split.any():  # the same terms throughout
        split = np.arange(len(at)) < len(at) // 2
    return ItemNode(at, held, [item_tree(items, at[split]), item_tree(items, at[~split])])


class _Level:
    """Nodes of the document tree that are equally deep, with the largest worth of each term below them."""

    def __init__(self, nodes: np.ndarray, terms: np.ndarray, worth: np.ndarray, n_terms: int) -> None:
        order = np.lexsort((nodes, terms))
        nodes, terms, worth = nodes[order], terms[order], worth[order]
        new = np.flatnonzero(np.concatenate(([True], (np.diff(nodes) != 0) | (np.diff(terms) != 0))))
        self.nodes, self.terms, self.worth = nodes[new], terms[new], np.maximum.reduceat(worth, new)
        self.size = int(nodes.max()) + 1
        self.starts = np.searchsorted(self.terms, np.arange(n_terms + 1))

    def products(self, terms: np.ndarray, weights: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """For each of the ``wanted`` nodes, the sum of the worth of ``terms`` times their weights; 0 for the others."""
        total = np.zeros(self.size, np.int64)
        for at in range(0, len(terms), EXACT_TERMS):
            part = terms[at : at + EXACT_TERMS]
            sizes = self.starts[part + 1] - self.starts[part]
            entries = np.arange(sizes.sum()) + np.repeat(self.starts[part] - np.cumsum(sizes) + sizes, sizes)
            entries = entries[wanted[self.nodes[entries]]]
            values = self.worth[entries] * weights[self.terms[entries]]
            total += np.bincount(self.nodes[entries], values, self.size).astype(np.int64)
        return total


class Search:
    """The best documents found so far for each item, and the descent that looks for better ones."""

    def __init__(self, root: ItemNode, weights: np.ndarray, best: int) -> None:
        self.root, self.weights, self.best = root, weights, best
        self.scores = [np.empty(0, np.int64) for _ in root.items]
        self.ids = [np.empty(0, np.int64) for _ in root.items]
        self.bars = np.ones(len(root.items), np.int64)  # a document needs at least this score
        self.scored = 0  # pairs of an item and a document

    def add(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, worth: np.ndarray) -> None:
        """Search a batch: the doc_id of each document, and the place in it, term and worth of each entry."""
        value = worth * self.weights[terms]
        top = np.lexsort((-value, docs))
        top = top[np.concatenate(([True], np.diff(docs[top]) != 0))]  # the weightiest entry of each document
        order = np.lexsort((value[top], terms[top]))
        place = np.empty(int(docs.max()) + 1, np.int64)
        place[docs[top][order]] = np.arange(len(order))
        self.doc_ids = ids[docs[top][order]]
        levels = [_Level(place[docs], terms, worth, len(self.weights))]
        while len(levels) < 2 or levels[-1].size > FAN:
            last = levels[-1]
            levels.append(_Level(last.nodes // FAN, last.terms, last.worth, len(self.weights)))
        self.levels = levels
        self._descend(self.root, len(levels) - 1, np.ones(levels[-1].size, bool))

    def _descend(self, node: ItemNode, level: int, wanted: np.ndarray) -> None:
        """Look below the pairs of ``node`` and the ``wanted`` document nodes of ``level``."""
        bounds = self.levels[level].products(node.terms, self.weights, wanted)
        alive = bounds >= self.bars[node.items].min()
        if not alive.any():
            return
        if node.below:
            # Documents are looked at one by one only for single items.
            lower = max(level - 1, 1)
            for child in node.below:
                self._descend(child, lower, self._below(lower, alive) if lower < level else alive)
        elif level:
            # The most promising branches first: they raise the bar for the others.
            first = np.zeros(len(alive), bool)
            first[np.argsort(-bounds)[:FAN]] = True
            self._descend(node, level - 1, self._below(level - 1, alive & first))
            rest = alive & ~first & (bounds >= self.bars[node.items[0]])
            if rest.any():
                self._descend(node, level - 1, self._below(level - 1, rest))
        else:
            self.scored += int(wanted.sum())
            self._keep(int(node.items[0]), bounds[alive], self.doc_ids[alive])

    def _below(self, level: int, above: np.ndarray) -> np.ndarray:
        return np.repeat(above, FAN)[: self.levels[level].size]

    def _keep(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores[item], scores)), np.concatenate((self.ids[item], ids))
        order = np.lexsort((ids, -scores))[: self.best]
        self.scores[item], self.ids[item] = scores[order], ids[order]
        if len(order) == self.best:
            self.bars[item] = self.scores[item][-1]


def _search_block(docs: DataFrame, texts: list[str | None], start: int, best: int) -> DataFrame:
    """(at, doc_id, score): each task's best documents for the items, which are numbered from ``start``."""
    index: dict[bytes, int] = {}
    items = [np.array(sorted({index.setdefault(t, len(index)) for t in terms(text)}), np.int64) for text in texts]
    bags = _bags(docs, index).checkpoint()
    with_terms, all_terms = bags.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(index), np.int64)
    for term, found in bags.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * with_terms + 2) / (2 * found + 1)))
    root = item_tree(items, np.arange(len(items)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(root, weights, best)
        for rows in batches:
            lists = rows.column("terms")
            if not len(lists.flatten()):
                continue
            sizes = np.diff(lists.offsets.to_numpy())
            docs = np.repeat(np.arange(rows.num_rows), sizes)
            damping = np.array([10 + 90 * n * with_terms // all_terms for n in rows.column("n").to_pylist()], np.int64)
            counts = rows.column("counts").flatten().to_numpy().astype(np.int64)
            worth = 1_000_000_000 * counts // (1000 * counts + 8 * damping[docs])
            found.add(rows.column("doc_id").to_numpy(), docs, lists.flatten().to_numpy().astype(np.int64), worth)
        at = np.repeat(np.arange(len(items), dtype=np.int32) + start, [len(s) for s in found.scores])
        columns = [pa.array(at, pa.int32()), pa.array(np.concatenate(found.ids)), pa.array(np.concatenate(found.scores))]
        yield pa.RecordBatch.from_arrays(columns, ["at", "doc_id", "score"])

    return bags.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, FOUND)


def best_documents(items: DataFrame, docs: DataFrame, best: int = BEST, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """For each row of ``items`` (item_id, text) the ``best`` documents of ``docs`` (doc_id, text) with a score above 0.

    Returns item_id, rank (from 1), doc_id and score; of equal scores the smaller doc_id comes first.
    """
    spark = docs.sparkSession
    work_root(spark)
    found, names = [], []
    texts: list[str | None] = []
    start = length = 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        if texts and length + len(text or "") > block_chars:
            found.append(_search_block(docs, texts, start, best))
            start, length, texts = start + len(texts), 0, []
        names.append((start + len(texts), item_id))
        texts.append(text)
        length += len(text or "")
    if texts:
        found.append(_search_block(docs, texts, start, best))
    every = reduce(DataFrame.unionByName, found, spark.createDataFrame([], FOUND))
    best_first = Window.partitionBy("at").orderBy(F.desc("score"), "doc_id")
    ranked = every.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= best)
    named = spark.createDataFrame(names, f"at int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(named, "at").select("item_id", "rank", "doc_id", "score")


def run_best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read(spark, folder, "benchmark"), read(spark, folder, "documents"))
