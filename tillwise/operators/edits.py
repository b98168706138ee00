"""Replaying a log of keyed inserts, updates and deletes against a snapshot, in order, with windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def replay_edits(
    snapshot: DataFrame,
    edits: DataFrame,
    key: str,
    values: Sequence[str],
    stamp: str,
    time_col: str,
    id_col: str,
    op_col: str = "op",
) -> DataFrame:
    """Apply ``edits`` to ``snapshot`` per ``key`` in (``time_col``, ``id_col``) order.

    ``snapshot`` has ``key``, ``values`` and ``stamp``; ``edits`` has ``key``, ``id_col``, ``time_col``,
    ``values`` and ``op_col`` holding exactly ``insert``, ``update`` or ``delete``. Semantics: an insert
    of an absent key makes it present with the edit's values; an update of a present key replaces its
    values; a delete of a present key removes it; any other edit has no effect. An effective insert or
    update stamps the row with the edit's time.

    Returns one row per edit and one per snapshot row (``_is_edit`` false) with:
    ``_present_before``, ``_effective``, ``_held`` (struct of ``values`` and ``stamp`` held just before the
    row), and on the last row of each key ``_is_last``, ``_present_after`` and ``_after`` (the final state).

    Without any per-row Python: an insert or delete sets presence whatever came before, and an update
    keeps it, so presence before an edit is whether the latest earlier insert-or-delete was an insert.
    The values held are those of the latest earlier effective insert or update. The snapshot row enters
    as an insert ordered before every edit. All windows share one partitioning and ordering, so the
    plan sorts the key's rows once; a key with many edits is streamed through the sort, not collected.
    """
    state = F.struct(*[F.col(c) for c in values], F.col(stamp))
    base = snapshot.select(
        F.col(key),
        F.lit("insert").alias("_op"),
        *[F.col(c) for c in values],
        F.col(stamp),
        F.lit(False).alias("_is_edit"),
        F.lit(None).cast(edits.schema[time_col].dataType).alias(time_col),
        F.lit(None).cast(edits.schema[id_col].dataType).alias(id_col),
    )
    logged = edits.select(
        F.col(key),
        F.col(op_col).alias("_op"),
        *[F.col(c) for c in values],
        F.col(time_col).alias(stamp),
        F.lit(True).alias("_is_edit"),
        F.col(time_col),
        F.col(id_col),
    )
    rows = base.unionByName(logged)
    order = Window.partitionBy(key).orderBy(F.col("_is_edit"), F.col(time_col), F.col(id_col))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    presence_op = F.when(F.col("_op") != "update", F.col("_op"))
    rows = rows.withColumn(
        "_present_before", F.coalesce(F.last(presence_op, ignorenulls=True).over(earlier) == "insert", F.lit(False))
    ).withColumn(
        "_effective",
        F.when(F.col("_op") == "insert", ~F.col("_present_before")).otherwise(F.col("_present_before")),
    )
    setting = F.when(F.col("_effective") & (F.col("_op") != "delete"), state)
    return rows.select(
        "*",
        F.last(setting, ignorenulls=True).over(earlier).alias("_held"),
        F.last(setting, ignorenulls=True).over(upto).alias("_after"),
        F.coalesce(F.last(presence_op, ignorenulls=True).over(upto) == "insert", F.lit(False)).alias(
            "_present_after"
        ),
        F.lead(F.lit(1)).over(order).isNull().alias("_is_last"),
    )


def final_rows(replayed: DataFrame, key: str, values: Sequence[str], stamp: str) -> DataFrame:
    """From the rows of :func:`replay_edits`, each key that is present at the end, with ``values`` and ``stamp``."""
    return replayed.filter(F.col("_is_last") & F.col("_present_after")).select(
        key, *[F.col(f"_after.{c}").alias(c) for c in (*values, stamp)]
    )


def apply_edits(
    snapshot: DataFrame,
    edits: DataFrame,
    key: str,
    values: Sequence[str],
    stamp: str,
    time_col: str,
    id_col: str,
    op_col: str = "op",
) -> DataFrame:
    """The snapshot after :func:`replay_edits`: one row per key present at the end, with ``key``,
    ``values`` and ``stamp``.

    Only keys that have edits are replayed; the rest of the snapshot passes through an anti join
    untouched, so the windows sort the edit batch and its keys' rows, not the whole table.
    """
    touched = edits.select(key).distinct()
    untouched = snapshot.join(touched, key, "left_anti")
    replayed = replay_edits(
        snapshot.join(touched, key, "left_semi"), edits, key, values, stamp, time_col, id_col, op_col
    )
    return untouched.select(key, *values, stamp).unionByName(final_rows(replayed, key, values, stamp))
