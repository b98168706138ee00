"""Row-level table changes on immutable files: insert, update, delete, tombstones, merge, constraints.

Parquet files cannot be changed in place, so every change yields a new DataFrame (a new snapshot) that
the caller writes to a new location. Each operator is a single lazy projection, filter or join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_with_defaults(table: DataFrame, rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Append ``rows``; table columns that ``rows`` lacks take ``defaults`` (or NULL)."""
    filled = rows
    for field in table.schema.fields:
        if field.name not in rows.columns:
            filled = filled.withColumn(field.name, defaults.get(field.name, F.lit(None)).cast(field.dataType))
    return table.unionByName(filled.select(*[F.col(f.name).cast(f.dataType) for f in table.schema.fields]))


def update_where(
    table: DataFrame,
    condition: Column,
    values: Mapping[str, Column],
    touch: str | None = None,
    now: Column | None = None,
) -> DataFrame:
    """Assign ``values`` where ``condition`` holds; every assignment sees the old row.

    With ``touch``, that column is set to ``now`` on every matched row, even when no value changes.
    """
    hit = F.coalesce(condition, F.lit(False))
    assigned = dict(values)
    if touch is not None:
        assigned[touch] = now if now is not None else F.current_timestamp()
    return table.select(
        *[
            F.when(hit, assigned[c].cast(table.schema[c].dataType)).otherwise(F.col(c)).alias(c)
            if c in assigned
            else F.col(c)
            for c in table.columns
        ]
    )


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; a NULL condition keeps the row."""
    return table.filter(~F.coalesce(condition, F.lit(False)))


def tombstones(table: DataFrame, condition: Column, stamp: str, now: Column) -> DataFrame:
    """The rows :func:`delete_where` removes, stamped with the time of deletion in ``stamp``."""
    return table.filter(F.coalesce(condition, F.lit(False))).withColumn(stamp, now)


def require_unique_keys(df: DataFrame, key: str, side: str) -> None:
    """Raise ``ValueError`` if ``key`` is NULL on some row or repeats. Runs one aggregation."""
    stats = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), 1).otherwise(0)).alias("repeated_keys"),
    ).first()
    null_rows, repeated = (stats["null_rows"] or 0), (stats["repeated_keys"] or 0)
    if null_rows or repeated:
        raise ValueError(f"{side}: {null_rows} rows with a NULL {key} and {repeated} repeated {key} values")


def merge_by_key(
    target: DataFrame,
    source: DataFrame,
    key: str,
    update_columns: Sequence[str] | None = None,
    action_col: str = "action",
) -> DataFrame:
    """Classify every key of ``target`` and ``source`` and give the row each merge branch leaves.

    * ``update`` - the key is in both: ``update_columns`` take the source's values (a source NULL
      overwrites), other target columns keep the target's values. Every match counts as an update.
    * ``insert`` - only in the source: ``update_columns`` from the source, other target columns NULL.
    * ``delete`` - only in the target: the target row as it was.

    ``update_columns`` defaults to every non-key target column. The merged table is the rows whose
    action is not ``delete``. Presence comes from literal flags, never from nullable payload columns.
    Keys should be unique and non-NULL on both sides (see :func:`require_unique_keys`).
    """
    columns = [c for c in target.columns if c != key]
    updates = list(update_columns) if update_columns is not None else columns
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in columns], F.lit(True).alias("_in_t"))
    s = source.select(key, *[F.col(c).alias(f"_s_{c}") for c in updates], F.lit(True).alias("_in_s"))
    both = F.col("_in_t").isNotNull() & F.col("_in_s").isNotNull()
    only_source = F.col("_in_t").isNull()
    action = F.when(both, "update").when(only_source, "insert").otherwise("delete")
    joined = t.join(s, key, "full_outer")
    out = []
    for c in columns:
        dtype = target.schema[c].dataType
        if c in updates:
            value = F.when(F.col("_in_s").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}"))
        else:
            value = F.when(only_source, F.lit(None).cast(dtype)).otherwise(F.col(f"_t_{c}"))
        out.append(value.cast(dtype).alias(c))
    return joined.select(F.col(key), *out, action.alias(action_col))


def constraint_violations(
    table: DataFrame,
    key: str,
    max_lengths: Mapping[str, int],
    rule_col: str = "rule",
    count_col: str = "offending_rows",
) -> DataFrame:
    """One row per key value and broken rule, with the number of rows breaking it.

    Rules: ``null_key``, ``duplicate_key`` (the key is on more than one row) and ``<column>_too_long``
    for each column longer than its limit in ``max_lengths``, counted in characters. NULL values break
    no length rule. A valid table gives no rows. One grouped aggregation, combined map-side.
    """
    per_key = table.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            F.sum(F.when(F.length(c) > limit, 1).otherwise(0)).alias(f"_long_{c}")
            for c, limit in max_lengths.items()
        ],
    )
    rules = [
        F.struct(F.lit("null_key").alias("r"), F.when(F.col(key).isNull(), F.col("_rows")).alias("n")),
        F.struct(
            F.lit("duplicate_key").alias("r"),
            F.when(F.col(key).isNotNull() & (F.col("_rows") > 1), F.col("_rows")).alias("n"),
        ),
    ] + [
        F.struct(F.lit(f"{c}_too_long").alias("r"), F.when(F.col(f"_long_{c}") > 0, F.col(f"_long_{c}")).alias("n"))
        for c in max_lengths
    ]
    return (
        per_key.select(key, F.explode(F.array(*rules)).alias("_v"))
        .filter(F.col("_v.n").isNotNull())
        .select(key, F.col("_v.r").alias(rule_col), F.col("_v.n").cast("bigint").alias(count_col))
    )
