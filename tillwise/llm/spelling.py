"""Spelling variants: each word with the much more common word that it is one slip away from.

Two words are near if one inserted, deleted or replaced character turns one into the other. Near words are found
without comparing pairs, through permuterm rotations: a mark is set at the end of each word and the word is turned
so that any of its places comes last. Words that differ in that place alone agree in everything before it, and a word
that lacks the character altogether has just that beginning as a rotation of its own. So all near words share a
key: a rotation less its last character, or a whole rotation. The rows of one key differ in a single character,
so there are at most as many as the alphabet has letters.

Defined results for odd input: a NULL text has no words; repeated rows count each time; an empty table gives an
empty result; further columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.tables import work_root

LEAST_LENGTH = 6
LEAST_COUNT = 5
#: A near word is a word's usual form if it is at least this many times as common.
FORM_RATIO = 5

#: Different words counted in a task before the counts are handed on.
HELD_WORDS = 1 << 20

#: Latin-1 has one byte for each character: letters, A to Z in lower case, stay and all others become spaces.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): the runs of the letters A to Z, a to z and U+00C0 to U+00FF in all whole texts, with A to Z in
    lower case, that have ``least_length`` characters and occur ``least_count`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            long = {w.decode("latin-1"): n for w, n in held.items() if len(w) >= least_length}
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

        for rows in batches:
            for text in rows.column("text"):
                held.update((text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split())
                if len(held) > HELD_WORDS:
                    yield counted()
        yield counted()

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """For every word of ``words`` (word, n; each word once) that has near words: how many, as ``n_near``, and the
    most common of them (ties: the first in code point order) as ``best`` (less, word), with ``less`` = -n."""
    place = F.posexplode(F.split("word", "")).alias("at", "letter")
    turned = words.select("word", "n", place).withColumn("before", F.expr("left(word, at)"))
    # Where a letter is doubled, leaving out either one gives the same word; only the first counts.
    lacking = turned.select(
        F.concat(F.expr("substr(word, at + 2)"), F.lit("$"), "before").alias("key"),
        "word",
        "n",
        F.when(F.expr("right(before, 1)") == F.col("letter"), "again").otherwise("lacking").alias("kind"),
    )
    starts = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    whole = words.select("word", "n", starts).select(
        F.concat(F.expr("substr(word, at + 1)"), F.lit("$"), F.expr("left(word, at)")).alias("key"),
        "word",
        "n",
        F.lit("whole").alias("kind"),
    )
    member = F.struct((-F.col("n")).alias("less"), "word", "kind")
    groups = lacking.unionByName(whole).groupBy("key").agg(F.collect_list(member).alias("members")).where("size(members) > 1")
    others = F.expr(
        "filter(members, m -> m.word <> own.word AND NOT (own.kind = 'again' AND m.kind = 'whole')"
        " AND NOT (own.kind = 'whole' AND m.kind = 'again'))"
    )
    near = groups.select(F.explode("members").alias("own"), "members").select("own.word", others.alias("near"))
    best = F.array_min(F.transform("near", lambda m: F.struct(m["less"].alias("less"), m["word"].alias("word"))))
    return near.groupBy("word").agg(F.sum(F.size("near")).cast("long").alias("n_near"), F.min(best).alias("best")).where("n_near > 0")


def _followed(forms: DataFrame) -> DataFrame:
    """(word, root) for every row of ``forms`` (word, form): the form that has no form itself. Each step doubles the
    length of the way that is covered."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = reached.join(onward, "root", "left").checkpoint()
        if joined.where("further IS NOT NULL").isEmpty():
            return reached
        reached = joined.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """For every word of ``words`` (word, n): its usual form, if any, and the end of the chain of forms.

    Returns word, form (the most common near word, if it occurs at least ``ratio`` times as often), root (the word
    itself if it has no form), n, n_near and form_n, the form's n.
    """
    work_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    common = -F.col("best.less") >= ratio * F.col("n")
    judged = words.join(near_words(words), "word", "left").select(
        "word",
        F.when(common, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = _followed(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
