"""Reusable relational building blocks. Each takes and returns DataFrames and plans lazily."""

from tillwise.operators.grouping import (
    earliest_per_group,
    latest_up_to,
    nearest_event,
    ranks_by_value,
    sums_of_greater,
    tasks_for,
    top_n_per_group,
)
from tillwise.operators.changes import (
    constraint_violations,
    delete_where,
    insert_with_defaults,
    merge_by_key,
    require_unique_keys,
    tombstones,
    update_where,
)
from tillwise.operators.edits import apply_edits, replay_edits
from tillwise.operators.similar import near_pairs, near_texts

__all__ = [
    "apply_edits",
    "constraint_violations",
    "delete_where",
    "earliest_per_group",
    "insert_with_defaults",
    "latest_up_to",
    "merge_by_key",
    "near_pairs",
    "near_texts",
    "nearest_event",
    "ranks_by_value",
    "replay_edits",
    "require_unique_keys",
    "sums_of_greater",
    "tasks_for",
    "tombstones",
    "top_n_per_group",
    "update_where",
]
