"""Merkle fingerprints of documents: equal roots mean equal texts, differing branches locate edits.

A text is cut into sections at blank lines and sections into paragraphs at line ends; long paragraphs are cut
once more after sentences, so that an edit in a text of one line doesn't change everything. No character is
dropped. Each paragraph is hashed; a section's hash is made from those of its paragraphs, and the root from
those of the sections. The fingerprint is the root followed by the paragraph hashes, section by section, so two
texts can be compared, and edits found, from their fingerprints alone.

Defined results for odd input: NULL is an empty text; repeated rows have equal fingerprints; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.llm.text import let

#: Ends a section: a line end followed by at least one empty line.
SECTION_END = r"(?<=\n\n)(?!\n)"
#: A paragraph, or a sentence of it, or 100 characters without an end, with all that follows up to the next one.
PARAGRAPH = r"[^.!?\n]{1,100}+[.!?\n]*+|[.!?\n]++"
#: Hexadecimal digits of a paragraph's hash.
DIGITS = 16


def _hash(text: Column) -> Column:
    return F.left(F.sha2(text, 256), F.lit(DIGITS))


def fingerprint(text: Column) -> Column:
    """The Merkle fingerprint of a text: ``root:paragraphs/paragraphs/...``, a group for each section."""
    sections = F.transform(
        F.split(F.coalesce(text, F.lit("")), SECTION_END),
        lambda s: F.array_join(F.transform(F.regexp_extract_all(s, F.lit(PARAGRAPH), F.lit(0)), _hash), ""),
    )
    return let(
        sections,
        lambda found: F.concat(
            F.sha2(F.array_join(F.transform(found, lambda s: F.sha2(s, 256)), ""), 256), F.lit(":"), F.array_join(found, "/")
        ),
    )


def root(fingerprint: Column) -> Column:
    """The root hash, which alone tells whether two texts are equal."""
    return F.substring_index(fingerprint, ":", 1)


def paragraphs(fingerprint: Column) -> Column:
    """The paragraph hashes of a fingerprint, in order, over all sections."""
    return F.regexp_extract_all(F.substring_index(fingerprint, ":", -1), F.lit("[0-9a-f]{%d}" % DIGITS), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """How many paragraphs two fingerprints share, of those that the longer one has: 0 to 1, 1 for equal texts."""

    def compare(found: Column) -> Column:
        most = F.greatest(F.size(F.array_distinct(found["a"])), F.size(F.array_distinct(found["b"])), F.lit(1))
        return F.size(F.array_intersect(found["a"], found["b"])) / most

    pairs = F.struct(paragraphs(one).alias("a"), paragraphs(other).alias("b"))
    return F.when(root(one) == root(other), F.lit(1.0)).otherwise(let(pairs, compare))


def edited_sections(one: Column, other: Column) -> Column:
    """Where ``other`` differs from ``one``: for each section of ``other`` that ``one`` lacks, its number and
    the numbers of its paragraphs that ``one`` lacks, both from 0. Equal branches aren't looked into."""

    def sections(value: Column) -> Column:
        return F.split(F.substring_index(value, ":", -1), "/")

    def compare(known: Column) -> Column:
        numbered = F.transform(sections(other), lambda s, i: F.struct(i.alias("section"), s.alias("hashes")))
        changed = F.filter(numbered, lambda s: ~F.array_contains(known["sections"], s["hashes"]))
        return F.transform(
            changed,
            lambda s: F.struct(
                s["section"].alias("section"),
                F.filter(
                    F.transform(
                        F.regexp_extract_all(s["hashes"], F.lit("[0-9a-f]{%d}" % DIGITS), F.lit(0)),
                        lambda p, i: F.when(~F.array_contains(known["paragraphs"], p), i),
                    ),
                    lambda i: i.isNotNull(),
                ).alias("paragraphs"),
            ),
        )

    return let(F.struct(sections(one).alias("sections"), paragraphs(one).alias("paragraphs")), compare)
