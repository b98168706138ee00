"""Exact duplicates, ranked search and spelling variants against plain Python versions. All texts and words here
are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import ranked_search, recipes, spelling

DOCS = "doc_id long, text string, kept string"


def plain_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    return {key: (min(members)[2], len(members)) for key, members in groups.items()}


def odd_texts():
    rng = random.Random(3)
    words = ["pan", "kiwi", "brot", "été", "日本語の文", "𝒳y", "abababab"]
    long = [" ".join(rng.choices(words, k=3000)) for _ in range(4)]
    texts = [None, "", " \n\t", "a b", "ab", "a b", "AB", "x" * 9000, "x" * 9001, *long]
    texts += [long[0].replace(" ", "\n", 50), long[0] + "!", long[1][:-1], " " + long[2]]
    ids = [*range(40, 40 + len(texts)), None, 7, 7, 3]
    return [(i, t, "x") for i, t in zip(ids, [*texts, "a b", long[3], long[3], "ab "], strict=True)]


# A hash of the length alone makes many chunks clash.
@pytest.mark.parametrize("chunk_hash", [F.xxhash64, lambda c: F.length(c).cast("long")], ids=["hash", "clashes"])
def test_groups_of_equal_texts(spark, chunk_hash):
    rows = odd_texts()
    want = plain_groups(rows)
    found = recipes.exact_duplicates(spark.createDataFrame(rows, DOCS), chunk_hash).collect()
    assert len(found) == len(rows) and sum(r["kept"] for r in found) == len(want)
    by_digest = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in want.items()}
    assert {r["text_sha256"]: (r["keep_id"], r["group_size"]) for r in found} == by_digest
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])


def test_dropping_exact_duplicates(spark):
    rows = odd_texts()
    docs = spark.createDataFrame(rows, DOCS).withColumn("row_key", F.lit(1)).withColumn("recipe", F.lit(None))
    left = recipes.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, (r["doc_id"] for r in left.collect()))) == sorted(str(i) for i, _ in plain_groups(rows).values())
    assert recipes.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_chunks_lose_nothing_and_follow_the_content():
    text = "".join(random.Random(4).choices("abcdefgh", k=50_000))
    pattern = re.compile(recipes.CHUNK)
    cut = [m.group() for m in pattern.finditer(text)]
    moved = [m.group() for m in pattern.finditer("new start" + text)]
    assert "".join(cut) == text
    assert len(set(cut) & set(moved)) > 0.8 * len(cut)


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark):
    rng = random.Random(5)
    stems = ["aabbaa", "kettle", "säcken", "bananas", "ÿÿÿÿÿÿ", "a×b÷cd"]
    counts = {}
    for stem in stems:
        word = stem
        for step in range(40):
            counts.setdefault(word, rng.choice([5, 6, 30, 30, 160, 900, 5000]))
            at, letter = rng.randrange(len(word)), rng.choice("abkté")
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
            word = stem if len(word) < 4 or step % 9 == 0 else word
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    want = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert set(map(tuple, found)) == want and len(found) == len(want)
    assert any(form[w] and form[form[w]] for w in counts)  # some chains are longer than one step


def test_word_counts_of_odd_texts(spark, monkeypatch):
    texts = [None, "", "Banane banane\nBANANE,banane_bananE", "été-été ÉTÉSSS étésss", "日banane本", "short pi", "x" * 70_000] + ["ÉTÉSSS"] * 5
    pattern = re.compile("[A-Za-zÀ-ÿ]+")
    lower = {i: i + 32 for i in range(65, 91)}
    want = Counter(w.translate(lower) for t in texts for w in pattern.findall(t or ""))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert found == {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0


def plain_search(items, docs, best):
    lower = {i: i + 32 for i in range(65, 91)}

    def bag(text):
        return Counter(t.translate(lower) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))

    bags = [(doc_id, bag(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, found in bags:
            m = 10 + 90 * found.total() * n_docs // n_terms
            shared = [t for t in bag(text) if t in found]
            weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in shared]
            score = sum(w * (10**9 * found[t] // (1000 * found[t] + 8 * m)) for w, t in zip(weights, shared, strict=True))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -less) for rank, (less, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return result


@pytest.mark.parametrize("block_chars", [ranked_search.BLOCK_CHARS, 200])
def test_ranked_search_equals_scoring_every_pair(spark, block_chars):
    rng = random.Random(6)
    words = [f"{rng.choice(['Pan', 'öl', 'x', '本'])}{i}" for i in range(120)]

    def text(topic, size):
        return " ".join(rng.choice(words[topic * 20 : topic * 20 + 20] if rng.random() < 0.7 else words) for _ in range(size))

    docs = [(i * 7 % 3001, text(i % 6, rng.randrange(1, 60))) for i in range(3000)]
    docs += [(3100 + i, docs[5][1]) for i in range(30)] + [(5000, None), (5001, ""), (5002, "-- !"), (None, docs[0][1])]
    docs += [docs[8], (6000, text(2, 20_000))]
    items = [(f"q{i}", text(i % 6, rng.randrange(1, 12))) for i in range(40)]
    items += [("same", docs[5][1]), ("same", docs[5][1]), ("none", None), ("unknown", "zzz"), (None, words[3])]
    found = ranked_search.best_documents(
        spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, at int"),
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int").repartition(3),
        block_chars=block_chars,
    )
    assert Counter(map(tuple, found.collect())) == Counter(plain_search(items, docs, 10))


def test_ranked_search_without_rows(spark):
    items = spark.createDataFrame([("a", "b c")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "b c")], "doc_id long, text string")
    assert ranked_search.best_documents(items, docs.limit(0)).count() == 0
    assert ranked_search.best_documents(items.limit(0), docs).count() == 0


def test_branches_are_left_out():
    rng = np.random.default_rng(7)
    items = [np.sort(rng.choice(50, 6, False)) + 50 * (i % 10) for i in range(40)]
    search = ranked_search.Search(ranked_search.item_tree(items, np.arange(40)), np.full(500, 1000), 10)
    docs = np.repeat(np.arange(8000), 20)
    search.add(np.arange(8000), docs, rng.integers(0, 50, len(docs)) + docs % 10 * 50, rng.integers(1, 1000, len(docs)))
    assert search.scored < 0.1 * 40 * 8000
