"""Per-group picks and rankings that stay correct and parallel when one group is huge."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.tables import work_root


#: Rows that a task groups or sorts at once, where a query deals them out by :func:`tasks_for`.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame) -> int:
    """The number of partitions for ``df`` that keeps what one task holds the same, however large the table is.

    For use with ``repartition`` before rows are grouped: the session's fixed number of shuffle partitions would let
    the memory of each task grow with the table. Counts the rows, which for a stored table reads no column.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_TASK))


def earliest_per_group(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    latest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the ``value_col`` at the earliest (or latest) ``time_col``.

    Ties on the time go to the smallest value. Rows with a NULL time or value are ignored.

    Two hash aggregations instead of a window: the first collapses each (key, time) to its smallest
    value and spreads a hot key over many tasks by time; the second keeps one time per key with
    ``min_by``/``max_by``. Both have fixed-width buffers, so they combine map-side and never sort or
    gather a whole group.
    """
    per_time = (
        df.filter(F.col(time_col).isNotNull() & F.col(value_col).isNotNull())
        .groupBy(*keys, time_col)
        .agg(F.min(value_col).alias(value_col))
    )
    pick = F.max_by if latest else F.min_by
    edge = F.max if latest else F.min
    return per_time.groupBy(*keys).agg(
        pick(value_col, time_col).alias(value_col),
        edge(time_col).alias(time_col),
    )


def nearest_event(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    time_col: str,
    anchor_col: str,
    value_col: str,
    direction: str = "after",
    inclusive: bool = True,
) -> DataFrame:
    """As-of join: per anchor key, the event nearest to the anchor time in one direction.

    ``direction='after'`` takes the earliest event at or after the anchor (strictly after when not
    ``inclusive``); ``'before'`` takes the latest one at or before it. Ties on the time go to the
    smallest value. Keys without such an event, or with a NULL anchor, have no row.

    Events are first reduced to one row per (key, time), so a key holding a large share of the events
    reaches the join as at most one row per distinct time.
    """
    if direction not in ("after", "before"):
        raise ValueError("direction must be 'after' or 'before'")
    per_time = (
        events.filter(F.col(time_col).isNotNull() & F.col(value_col).isNotNull())
        .groupBy(key, time_col)
        .agg(F.min(value_col).alias(value_col))
    )
    anchored = anchors.select(key, anchor_col).filter(F.col(anchor_col).isNotNull())
    t, a = F.col(time_col), F.col(anchor_col)
    if direction == "after":
        cond = t >= a if inclusive else t > a
    else:
        cond = t <= a if inclusive else t < a
    paired = per_time.join(anchored, key).filter(cond)
    return earliest_per_group(paired, [key], time_col, value_col, latest=(direction == "before"))


def latest_up_to(
    anchors: DataFrame, events: DataFrame, key: str, time_col: str, value_col: str, result_col: str, span: str = "week"
) -> DataFrame:
    """As-of join for many anchors per key: every row of ``anchors`` with the latest event at or before its time.

    Adds ``result_col``, a struct (time, value); ties on the time go to the smallest value. It is NULL for anchors
    without such an event, a key or a time. All rows of ``anchors`` stay, repeated ones included.

    Anchors and events are merged into one order and the last event is carried along. This happens apart for each key
    and ``span`` of time, which spreads a key with very many rows; the last event before each span is handed to it as
    its first row.
    """
    per_time = (
        events.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull() & F.col(value_col).isNotNull())
        .groupBy(key, time_col)
        .agg(F.min(value_col).alias(value_col))
    )
    within = F.date_trunc(span, time_col).alias("_span")
    event = F.struct(F.col(time_col).alias("time"), F.col(value_col).alias("value")).alias("_event")
    happened = per_time.select(key, within, time_col, event)
    waiting = anchors.select("*", within, F.lit(True).alias("_anchor"))

    lasts = happened.groupBy(key, "_span").agg(F.max_by("_event", time_col).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        waiting.select(key, "_span").distinct().join(lasts, [key, "_span"], "full_outer")
        .select(key, "_span", F.last("_last", ignorenulls=True).over(earlier).alias("_event"))
        .filter("_event IS NOT NULL")
    )
    merged = waiting.unionByName(happened, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    in_order = Window.partitionBy(key, "_span").orderBy(F.col(time_col).asc_nulls_first(), F.col("_anchor").asc_nulls_first())
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        merged.withColumn(result_col, F.last("_event", ignorenulls=True).over(upto))
        .filter("_anchor")
        .select(*anchors.columns, result_col)
    )


def sums_of_greater(df: DataFrame, value_col: str, result_col: str) -> tuple[DataFrame, Decimal]:
    """``df`` with ``result_col``: the sum of ``value_col`` (a decimal, never NULL) over all rows with a greater value;
    and the sum over all rows.

    A running total over one global order, without bringing it to one task: the different values are cut into ranges,
    only the ranges' sums reach the driver, and each range starts from the sum of those above it.
    """
    work_root(df.sparkSession)
    values = df.groupBy(value_col).agg(F.sum(value_col).alias("_sum")).repartitionByRange(F.desc(value_col))
    ranged = values.withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = dict(ranged.groupBy("_range").agg(F.sum("_sum")).collect())
    above, starts = Decimal(0), []
    for place in range(max(sums, default=0) + 1):
        starts.append(F.lit(above).cast("decimal(38,2)"))
        above += sums.get(place, 0)
    before = Window.partitionBy("_range").orderBy(F.desc(value_col)).rowsBetween(Window.unboundedPreceding, -1)
    greater = F.coalesce(F.sum("_sum").over(before), F.lit(0)) + F.element_at(F.array(*starts), F.col("_range") + 1)
    return df.join(ranged.select(value_col, greater.cast("decimal(38,2)").alias(result_col)), value_col), above


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order_by`` order, numbered 1..n in ``position_col``.

    Written as ``row_number() <= n`` so that Spark plans a partial group limit before the shuffle:
    each map task forwards at most ``n`` rows per group, however large the group.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(position_col, F.row_number().over(w).cast("bigint")).filter(F.col(position_col) <= n)


# Ranges of the tie-break in which equal values are numbered apart.
TIE_RANGES = 256


def ranks_by_value(
    df: DataFrame,
    partition_by: str,
    value_col: str,
    tiebreak_col: str,
    row_col: str = "row_num",
    rank_col: str = "rank",
    dense_col: str = "dense_rank",
) -> DataFrame:
    """Row number, rank and dense rank within ``partition_by`` by ``value_col`` descending, NULLs last.

    ``row_col`` breaks ties by ascending ``tiebreak_col`` (numeric, which should be unique, NULLs last); ranks
    ignore the tie-break. Partitions compare exactly and a NULL partition value forms one partition.

    Instead of one window per partition (a single task per country, say), rows are counted per partition,
    value and range of the tie-break. Only these counts are windowed by partition: running sums give the rows
    before each range, and with them the ranks. Row numbers then need order only inside a range, so neither a
    large partition nor a value that most of its rows share is sorted in one task.
    """
    low, high = df.agg(F.min(tiebreak_col), F.max(tiebreak_col)).first()
    width = 1.0 if low is None else (high - low) / TIE_RANGES + 1
    piece = F.coalesce(F.floor((F.col(tiebreak_col) - F.lit(low)) / width), F.lit(TIE_RANGES)).cast("int")
    pieced = df.withColumn("_piece", piece)
    by_value = Window.partitionBy("_c_part").orderBy(F.col("_c_value").desc_nulls_last())
    by_piece = Window.partitionBy("_c_part").orderBy(F.col("_c_value").desc_nulls_last(), "_c_piece")
    before = F.sum("_rows").over(by_piece.rowsBetween(Window.unboundedPreceding, -1))
    counts = (
        pieced.groupBy(
            F.col(partition_by).alias("_c_part"), F.col(value_col).alias("_c_value"), F.col("_piece").alias("_c_piece")
        )
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_before", F.coalesce(before, F.lit(0)))
        .withColumn(dense_col, F.dense_rank().over(by_value).cast("bigint"))
        .withColumn(rank_col, F.min("_before").over(Window.partitionBy("_c_part", "_c_value")) + 1)
    )
    same = (
        F.col(partition_by).eqNullSafe(F.col("_c_part"))
        & F.col(value_col).eqNullSafe(F.col("_c_value"))
        & (F.col("_piece") == F.col("_c_piece"))
    )
    within = Window.partitionBy(partition_by, value_col, "_piece").orderBy(F.col(tiebreak_col).asc_nulls_last())
    numbered = pieced.join(counts, same).withColumn(
        row_col, (F.col("_before") + F.row_number().over(within)).cast("bigint")
    )
    return numbered.drop("_c_part", "_c_value", "_c_piece", "_rows", "_before", "_piece")
