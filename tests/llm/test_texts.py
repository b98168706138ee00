"""Operators that judge, fingerprint or tokenise single texts, against plain Python versions. All texts here
are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import tiktoken
from pyspark.sql import functions as F

from tillwise.llm import bpe, language, merkle, quality_classifier, quality_rules
from tillwise.llm.text import words

DOCS = "doc_id long, text string, lang string, source string, text_hash string, words string"
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h " * 3, "x\n\nx\nx\n\n\ny", "#$%&|<> a*", "é 漢字 😀\x0bz"]


def made_up_text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 8))) for _ in range(n)) + "."


def documents(spark, texts, lang="en", source="a"):
    """Rows with further columns whose names clash with names that the operators use inside."""
    return spark.createDataFrame([(i, t, lang, source, "mine", "mine") for i, t in enumerate(texts)], DOCS)


def counts(text):
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered)


def test_text_counts_match_plain_python(spark):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *("\n".join(rng.choice(["a b c d e f g h i", "j k", ""]) for _ in range(9)) for _ in range(60))]
    rows = quality_rules.text_counts(documents(spark, texts)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows} == {i: counts(t) for i, t in enumerate(texts)}


def test_rules_reject_outliers_of_a_source_and_keep_the_rest(spark):
    rng = random.Random(5)
    clean = [made_up_text(rng, 60) for _ in range(150)]
    junk = [t.replace(" ", "## $$ ") for t in clean[:20]]
    rows = quality_rules.judge(documents(spark, clean + junk)).collect()
    assert [r["doc_id"] for r in rows if r["kept"]] and {r["doc_id"] for r in rows if r["kept"]} == set(range(150))


def test_rules_reject_junk_that_is_a_large_share_of_a_source(spark):
    rng = random.Random(5)
    clean = [made_up_text(rng, 60) for _ in range(120)]
    mixed = [t.replace(" ", "## $$ ") for t in clean[:80]]  # 40 % of the source
    few, most = mixed[:1] * 52, mixed[:1] * 280  # 30 % and 70 % of the source
    for junk in (mixed, few, most):
        rows = quality_rules.judge(documents(spark, clean + junk)).collect()
        assert {r["doc_id"] for r in rows if r["kept"]} == set(range(120))


def test_rules_judge_rare_languages_by_the_whole_corpus(spark):
    rng = random.Random(5)
    clean = [made_up_text(rng, 60) for _ in range(120)]
    common, rare = documents(spark, clean[:110]), [*clean[110:], clean[0].replace(" ", "## $$ ")]
    for lang in (None, "xx"):
        rows = quality_rules.judge(common.union(documents(spark, rare, lang=lang, source="b"))).collect()
        judged = [r for r in rows if r["source"] == "b"]
        assert len(rows) == 121 and all(r["squared_distance"] is not None for r in rows)
        assert {r["doc_id"] for r in judged if r["kept"]} == set(range(10))


def test_groups_are_judged_alike_at_every_size(spark):
    rng = random.Random(6)
    clean = [made_up_text(rng, 60) for _ in range(200)]
    junk = [clean[0].replace(" ", "## $$ "), clean[1].replace(" ", " & ** ## ")]
    for size in (1, 8, 49, 50, 51):
        tables = [documents(spark, clean[:100]), documents(spark, [*clean[100 : 100 + size], *junk], source="b")]
        rows = quality_rules.judge(tables[0].union(tables[1])).collect()
        assert {r["doc_id"] for r in rows if r["source"] == "b" and r["kept"]} == set(range(size))
        assert sum(r["kept"] for r in rows) == 100 + size


def test_rules_on_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS, lang=None, source=None)
    assert not any(r["kept"] for r in quality_rules.judge(docs).collect())
    long = documents(spark, [made_up_text(random.Random(1), 40)] * 2, lang=None)
    assert quality_rules.keep_ordinary(long).columns == long.columns
    assert quality_rules.keep_ordinary(long).count() == 2
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_classifier_separates_held_out_documents_and_uses_the_site(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        good = i % 4 != 0
        text = made_up_text(rng, 50)
        rows.append((i, text if good else text.upper().replace(" ", "!! "), "en", "good.site" if good else "bad.site"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality_classifier.classify(docs, labels).collect()}
    assert all(found[i]["kept"] == (i % 4 != 0) for i in range(200, 400))
    assert found[1]["host_rate"] > 0.8 > 0.2 > found[0]["host_rate"]


def test_classifier_without_labels_keeps_everything(spark):
    docs = documents(spark, ODD_TEXTS, source=None)
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    kept = quality_classifier.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == len(ODD_TEXTS)
    assert quality_classifier.classify(docs.limit(0), labels).count() == 0


def test_merkle_fingerprints(spark):
    a = "First one. Second one.\nThird.\n\nAnother section. With two sentences."
    texts = [a, a, a.replace("Third", "3rd"), a.replace("\n\n", "\n"), *ODD_TEXTS]
    marked = documents(spark, texts).select("doc_id", "text", merkle.fingerprint(F.col("text")).alias("f"))
    prints = [r["f"] for r in marked.orderBy("doc_id").collect()]
    for one, f in zip(texts, prints, strict=True):
        assert [g == f for g in prints] == [(one or "") == (t or "") for t in texts]
    pair = spark.createDataFrame([(prints[0], prints[2], prints[1])], "a string, b string, c string")
    row = pair.select(merkle.likeness(pair.a, pair.b), merkle.likeness(pair.a, pair.c), merkle.edited_sections(pair.a, pair.b)).first()
    assert 0.5 < row[0] < 1 and row[1] == 1.0
    assert [(e["section"], e["paragraphs"]) for e in row[2]] == [(0, [2])]


def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_bpe_equals_the_rank_encoder_and_decodes_exactly():
    tokens = bpe.read_ranks(rank_file())
    ranks = {token: rank for rank, token in enumerate(tokens)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, rng = bpe.ByteBpe(tokens), random.Random(11)
    pool = "aàb éZ0١9²\n\t  \x1c\x85\u3000 ▁漢字かな😀'sll$$%_\x00\u200b"
    texts = ["", "a" * 3000, " " * 500 + "x", "<|endoftext|>", "<unk>"]
    texts += ["".join(rng.choice(pool) for _ in range(rng.randrange(50))) for _ in range(500)]
    for text in texts:
        ids = codec.encode(text)
        assert ids == plain.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_bpe_over_tables(spark):
    docs = documents(spark, ODD_TEXTS)
    decoded = bpe.decode(bpe.encode(docs, rank_file()), rank_file()).collect()
    assert {r["doc_id"]: bytes(r["data"]).decode() for r in decoded} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert all(r["exact"] for r in bpe.round_trip(docs, rank_file()).collect())


def test_language_on_held_out_texts(spark):
    rng, letters = random.Random(13), {"aa": "abcdef", "bb": "uvwxyz"}

    def text(lang):
        return " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(30))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 80"), sample_docs=60)
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang and 0 < found[i]["score"] <= 1 for i, _, lang in rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3"), (4, "漢字" * 9)], "doc_id long, text string")
    odd_found = {r["doc_id"]: r for r in language.identify(odd, model).collect()}
    assert [odd_found[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3 and odd_found[4]["rejected"]
    untaught = language.fit(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify(docs, untaught).collect()} == {"und"}


def test_language_sample_is_bounded_where_ids_repeat(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "_weighted", lambda counts, idf, known=language._weighted: seen.append(len(counts)) or known(counts, idf))
    docs = spark.createDataFrame([(i // 300, f"text {i} of many", "aa") for i in range(900)], "doc_id long, text string, lang string")
    assert language.fit(docs, sample_docs=10).languages and seen == [3]


def test_language_counts_do_not_depend_on_blocks(monkeypatch):
    text = "abcdefg hij" * 50
    whole = language.count_ngrams(text)
    monkeypatch.setattr(language, "BLOCK", 7)
    assert (language.count_ngrams(text) == whole).all()


def test_words(spark):
    rows = documents(spark, ODD_TEXTS).select("text", words(F.col("text")).alias("found")).collect()
    assert all(r["found"] == re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "") for r in rows)
