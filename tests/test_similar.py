"""Near texts against measuring every pair. All names are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tillwise.operators import near_pairs, near_texts, similar
from tillwise.operators.similar import LONG_TEXT
from tillwise.plans import contacts
from tillwise.sources import TABLE_SCHEMAS


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def altered(rng, text, times):
    for _ in range(times):
        at, letter = rng.randrange(len(text) + 1), rng.choice("abnøй ")
        text = rng.choice([text[:at] + letter + text[at:], text[:at] + text[at + 1 :], text[:at] + letter + text[at + 1 :]])
    return text


def made_up_names():
    rng = random.Random(9)
    stems = ["", "a", "anna", "bøbø baan", "x" * (LONG_TEXT - 1), "ab" * 20, "long " * 15, "".join(rng.choices("abn", k=90))]
    return sorted({altered(rng, stem, rng.randrange(5)) for stem in stems for _ in range(18)})


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_near_texts_equal_comparing_all(spark, distance):
    names = made_up_names()
    texts, others = names[::2] + names[:9], names[1::2] + names[:9]
    want = {(a, b, edits(a, b)) for a in texts for b in others if edits(a, b) <= distance}
    left, right = (spark.createDataFrame([(t,) for t in [*side, None]], "text string") for side in (texts, others))
    found = list(map(tuple, near_texts(left, right, distance).collect()))
    assert set(found) == want and len(found) == len(want)


@pytest.mark.parametrize("distance", [0, 2])
def test_near_pairs_equal_comparing_all(spark, distance):
    names = made_up_names()
    want = {(a, b, edits(a, b)) for a in names for b in names if a < b and edits(a, b) <= distance}
    texts = spark.createDataFrame([(t,) for t in [*names, *names[:9], None]], "text string")
    found = list(map(tuple, near_pairs(texts, distance).collect()))
    assert set(found) == want and len(found) == len(want)


def test_keys_of_contact_names_are_made_once_and_dealt_by_size(spark, monkeypatch):
    texts = spark.createDataFrame([("abcd",), ("a",), ("",)], "text string")
    monkeypatch.setattr(similar, "KEYS_PER_TASK", 0.5)
    # 1 + 4 + 6 ways to leave out up to two of four letters, 1 + 1 for one letter, and 1 for none.
    assert similar._tasks_for_keys(texts, 2) == 28
    people = spark.createDataFrame([(1, "Anna", None, dt.datetime(2024, 1, 1))], TABLE_SCHEMAS["contacts"])
    plan = contacts.contact_duplicates(people)._jdf.queryExecution().optimizedPlan().toString()
    # The step that leaves out a second letter.
    assert plan.count("explode(sequence(start") == 1


def test_contact_duplicates(spark):
    when = dt.datetime(2024, 1, 1)
    people = [(i * 37 % 1009, name, None, when) for i, name in enumerate(made_up_names()[::3])]
    people += [(2000, " Anna\t", " A@example.com", when), (1999, "ANNA", "a@EXAMPLE.com ", when), (1998, "anna", "b@example.com", when)]
    want = set()
    for a in people:
        for b in people:
            distance = edits(a[1].strip().lower(), b[1].strip().lower())
            if a[0] < b[0] and distance <= 2:
                same = bool(a[2] and b[2] and a[2].strip().lower() == b[2].strip().lower())
                want.add((a[0], b[0], a[1], b[1], distance, same))
    found = contacts.contact_duplicates(spark.createDataFrame(people, TABLE_SCHEMAS["contacts"])).collect()
    assert set(map(tuple, found)) == want and len(found) == len(want)
    assert sum(row["same_email"] for row in found) == 1
