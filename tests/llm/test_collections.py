"""Operators that relate documents, pages or turns to each other, against plain Python versions. All texts,
chat turns and URLs here are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import xxhash
import zstandard
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from tillwise.llm import chat, packing, simhash, url_rules, warc
from tillwise.llm.components import connected_components


def grouped(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = grouped({n for e in edges for n in e if e[0] != e[1]}, edges)
    assert {r["node"]: r["component"] for r in found} == want and len(found) == len(want)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = [w for w in lower.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(found[i : i + 4]) for i in range(max(len(found) - 3, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprint_is_the_majority_of_shingle_hashes(monkeypatch):
    texts = [None, "", "One", "a b c", "a b c d", "É A\tb\x0bC d E f", "a b c d " * 20]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    monkeypatch.setattr(simhash, "BLOCK", 3)
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("most", [simhash.DIRECT_COMPARE, 20])
def test_every_link_within_the_distance_is_found(spark, most):
    rng, values = random.Random(2), set()
    for group in range(40):
        centre = rng.getrandbits(64)
        for _ in range(300 if group == 0 else 4):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))))
    bits = np.array(sorted(values), np.uint64)
    edges = [(i, i + 1 + int(j)) for i in range(len(bits)) for j in np.flatnonzero(np.bitwise_count(bits[i + 1 :] ^ bits[i]) <= 4)]
    want = Counter(Counter(grouped(range(len(bits)), edges).values()).values())
    links = simhash.near_links(spark.createDataFrame(pd.DataFrame({"bits": bits.view(np.int64)})), 4, most)
    sizes = Counter(r["component"] for r in connected_components(links).collect())
    found = Counter(sizes.values())
    found[1] += len(bits) - sum(sizes.values())
    assert +found == +want


def test_near_duplicates_on_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text, "x"), (3, text, "x"), (3, text, "x"), (9, text.replace("w7 ", "other "), "x"), (None, text, "x"), (1, None, None), (2, "", None), (4, "lone words here", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 3), (None, None), (1, 1), (2, 1), (4, 4)}
    docs = docs.withColumn("own_row_key", F.lit(1)).withColumn("row_key", F.lit("x"))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and Counter(r["doc_id"] for r in kept.collect()) == Counter([3, None, 1, 4])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share", [1, 4, simhash.COMMON_SHARE])
def test_common_fingerprints_give_the_same_components(spark, monkeypatch, share):
    monkeypatch.setattr(simhash, "COMMON_SHARE", share)
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abc"]
    rows = [(i, texts[0] if i % 2 else texts[1 + i % 3 // 2]) for i in range(1, 40)] + [(None, texts[0])] * 9
    smallest = {text: min(i for i, t in rows if i and t == text) for text in texts}
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = Counter((i, smallest[text] if i else None) for i, text in rows)
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == want


def test_texts_that_share_an_id_are_judged_apart(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, d), (3, d), (4, d), (5, b), (6, a + " end"), (6, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs, distance=2)
    found = sorted((r["doc_id"], r["text"]) for r in kept.where("text NOT LIKE '% end'").collect())
    assert found == [(1, a), (2, b), (3, c), (3, d)]


def test_packing_plans_use_every_piece_once():
    rng = random.Random(3)
    for counts in ({5: 3}, {2048: 2, 1: 1}, {1024: 3, 1023: 1, 1: 9}, {i: rng.randrange(9) for i in range(1, 2049)}):
        used, sequences = Counter(), 0
        for fill, times in packing.plan_sequences(counts):
            assert sum(fill) <= 2048
            used.update(dict.fromkeys(fill, 0))
            for length in fill:
                used[length] += times
            sequences += times
        assert used == +Counter(counts)
        assert sequences <= 1 + 1.05 * sum(k * v for k, v in counts.items()) / 2048


def test_two_better_fitting_pieces_replace_the_smallest():
    # Greedy filling gives 60 + 30; 60 + 25 + 15 leaves no gap.
    assert [sorted(f) for f, _ in packing.plan_sequences({60: 1, 30: 1, 25: 1, 15: 1}, 100)][0] == [15, 25, 60]


def test_packed_documents(spark):
    texts = [None, "", "a b", "a b", "word " * 5000, *(f"text {i} " * (i % 40) for i in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("text", "text")
    rows = packing.pack_documents(docs, packing.default_tokenizer_file()).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
    for placed in places.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048
    assert set(pieces) == set(range(len(texts))) and pieces[0] == [(0, 0, 1)]
    assert [p[2] for p in sorted(pieces[4])][1:] == [2048] * (len(pieces[4]) - 1)
    assert packing.pack_documents(docs.limit(0), packing.default_tokenizer_file()).count() == 0


def test_token_ids_are_those_of_the_tokenizer_file(spark):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer_file())
    texts = ["a<|endoftext|>b", "<|endoftext|>", "x  <|endoftext|>  y\n\n <|endo", "It's 12 été  \n 漢字😀", " lead", "a\u00a0b   ", "z" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.token_pieces(docs, packing.default_tokenizer_file(), with_ids=True).collect()
    found = defaultdict(list)
    for piece in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        found[piece["doc_id"]] += piece["ids"]
        assert piece["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece["ids"]))
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_snapshots_of_longer_conversations_are_dropped(spark):
    def turns(conv_id, *texts):
        return [(conv_id, i, "user" if i % 2 == 0 else "assistant", t, "extra") for i, t in enumerate(texts)]

    rows = turns(1, "hi", "hello") + turns(2, "hi", "hello", "bye") + turns(3, "hi", "hello", "bye") + turns(4, "hi", "no")
    rows += turns(5, "hello", "hi", "bye") + turns(6, None) + turns(7, "") + turns(None, "lost") + turns(4, "hi", "no")
    logged = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    found = {r["conv_id"]: r for r in chat.render_conversations(logged).collect()}
    assert set(found) == {2, 4, 5, 6, 7} and found[4]["n_turns"] == 2
    assert found[4]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    assert chat.render_conversations(logged.limit(0)).count() == 0


def test_longest_rule_decides(spark):
    urls = [None, "no scheme", "http://COM/", "https://a.example.com/en/x?q#f", "http://www.example.com/en/", "http://example.com", "http://example.com/de", "http://notexample.org/en/", "x://b.net/es/1", "x://net/es", "http://a.b.net/fr/://"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)] + [(4, urls[4], "mine")], "page_id long, url string, key string")
    rules = spark.createDataFrame(url_rules.HOUSE_RULES, url_rules.RULE_SCHEMA)
    rows = url_rules.apply_rules(pages, rules).collect()
    want = [None, None, "com/", "example.com/en/", "www.example.com/en/", None, "com/", None, "net/es/", None, "net/fr/"]
    assert len(rows) == len(urls) + 1 and {r["page_id"]: r["rule"] for r in rows} == dict(enumerate(want))
    assert {r["page_id"] for r in rows if r["verdict"] == "block"} == {3, 8, 10}
    assert {r["verdict"] for r in url_rules.apply_rules(pages, rules.limit(0), "block").collect()} == {"block"}


def test_a_full_bloom_filter_changes_nothing(spark, monkeypatch):
    pages = spark.createDataFrame([(i, f"http://h{i}.org/p/{i}") for i in range(300)], "page_id long, url string")
    rules = spark.createDataFrame([(f"h{i}.org", "/p", "block") for i in range(0, 300, 3)], url_rules.RULE_SCHEMA)
    monkeypatch.setattr(url_rules, "FILTER_BLOCKS", 1)
    rows = url_rules.apply_rules(pages, rules).collect()
    assert {r["page_id"] for r in rows if r["verdict"] == "block"} == set(range(0, 300, 3))


def test_archives_return_what_was_written(spark, scratch):
    long = "<p>made up</p>" * 20
    rows = [(1, "http://a/", "short"), (2, None, "short"), (5, "http://b/\r\nX: 1", long), (3, "http://c/", long), (4, "http://d/", None), (None, "http://e/", long), (6, "http://f/", "é" * 9000)]
    pages = spark.createDataFrame(rows * 1 + [(i, f"http://g/{i}", f"{i}" * 50) for i in range(10, 60)], "page_id long, url string, html string")
    folder = f"file://{scratch}/archives"
    assert warc.write_archives(pages, folder) == len(rows) + 50
    found = warc.read_archives(spark, folder).collect()
    assert len(found) == len(rows) + 50 and not any(r["error"] for r in found)
    by_id = {r["page_id"]: r for r in found}
    assert (by_id[5]["record_type"], by_id[5]["refers_to"], by_id[5]["payload_bytes"]) == ("revisit", 3, len(long))
    assert [by_id[i]["record_type"] for i in (1, 2, 3, None)] == ["response"] * 4
    assert bytes(by_id[6]["payload"]).decode() == "é" * 9000 and by_id[4]["payload_bytes"] == 0
    warc.write_archives(pages, folder)  # a repeated write replaces the archives
    assert warc.read_archives(spark, folder).count() == len(rows) + 50
    assert warc.write_archives(pages.limit(0), f"{folder}-none") == 0


def test_damaged_records_are_reported():
    good = warc.format_record(1, "http://a/", b"payload", "0" * 64, None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(good)[-1] == "wrong payload digest"
    assert warc.parse_record(good[:-1])[-1] == "wrong length"
    assert warc.parse_record(b"GET / HTTP/1.1\r\n\r\n")[-1] == "not a WARC record"
    assert warc.parse_record(good.replace(b"WARC-Date", b"Other"))[-1] == "missing warc-date"
    with pytest.raises(zstandard.ZstdError):
        list(warc.read_frames(zstandard.compress(good)[:-3]))


def test_records_after_a_damaged_stretch_are_read(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"made up {i} " * 30) for i in range(60)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"file://{scratch}/whole")
    (path,) = Path(f"{scratch}/whole").glob("part-*")
    ids = [r["page_id"] for r in warc.read_archives(spark, f"file://{scratch}/whole").collect()]
    data = bytearray(path.read_bytes())
    starts = [m.start() for m in re.finditer(re.escape(warc.ZSTD_MAGIC), data)][-60:]
    for i in (10, 11, 30):  # deliberately corrupted: the headers of three frames, two of them neighbours
        data[starts[i] + 4 : starts[i] + 12] = b"\xff" * 8
    Path(f"{scratch}/damaged").mkdir()
    Path(f"{scratch}/damaged/a.warc.zst").write_bytes(data[:-3])  # and the last frame is cut off
    found = warc.read_archives(spark, f"file://{scratch}/damaged").collect()
    assert [r["page_id"] for r in found if not r["error"]] == ids[:10] + ids[12:30] + ids[31:59]
    assert [i for i, r in enumerate(found) if r["error"]] == [10, 29, 58]
