"""Streaming checkout: decide cart requests as they arrive and keep bills current.

Every batch publishes the sessions it adds to, each as a whole snapshot, to a change log: its distinct requests so
far, up to the first ``done``, with their decisions. These snapshots are also the state that later batches build on.
All sessions of a batch are decided together, by the plan of the batch job (``tillwise.plans.checkout``), in ``seq``
order, so rows that arrive late, after rows with a higher ``seq``, or twice, end in exactly the batch result. Readers
take the newest snapshot per session, and bills are worked out from these decisions. Rows after the first ``done``
are forgotten: an earlier one may still arrive, but no later row can count again.

For streams that watch single sessions, this module also has the rules for one session at a time: cut at the first
``done`` (any case), match items ignoring case without trimming, read quantities as an optional sign and ASCII
digits after trimming spaces, and allocate per item with no partial fills.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tillwise.functions.numbers import within_bigint
from tillwise.operators.allocation import decide_group
from tillwise.operators.grouping import tasks_for
from tillwise.plans.checkout import DONE_WORD, cart_lines, decided_requests, final_bill
from tillwise.sources import read_table
from tillwise.sources.tables import new_run_folder
from tillwise.streaming.common import ChangelogSink, latest_rows, read_stream, run_to_completion

_WHOLE = re.compile(r"[+-]?[0-9]+")

REQUEST_STATE = (
    "seqs ARRAY<BIGINT>, texts ARRAY<STRING>, qtys ARRAY<STRING>, "
    "items ARRAY<STRING>, prices ARRAY<BIGINT>, stocks ARRAY<BIGINT>"
)
#: Columns of the snapshots. Compacting them needs all: the texts are what later batches build on.
DECISION_COLUMNS = (
    "session_id BIGINT, seq BIGINT, item STRING, quantity BIGINT, status STRING, stock_after BIGINT, "
    "item_text STRING, qty_text STRING"
)


def _whole_number(text) -> int | None:
    if text is None or (isinstance(text, float) and pd.isna(text)):
        return None
    trimmed = str(text).strip(" ")
    if not _WHOLE.fullmatch(trimmed):
        return None
    value = int(trimmed)
    return value if value == within_bigint(value) else None


def _value(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def _row(values) -> tuple:
    """One request as stored in state: (seq, item_text, qty_text, item, price, stock), with the numbers as
    ints (a pandas column holding NULLs arrives as floats, which a BIGINT state field would not keep)."""
    seq, text, qty, item, price, stock = (_value(v) for v in values)
    return (
        int(seq),
        text,
        qty,
        item,
        None if price is None else int(price),
        None if stock is None else int(stock),
    )


def _is_done(text: str | None) -> bool:
    return str(text).lower() == DONE_WORD


def decide_session(rows: list[tuple]) -> list[tuple]:
    """Decisions of one session's distinct rows, given sorted by seq as (seq, item_text, qty_text, item,
    price, stock) where item, price and stock come from the catalog match (NULL when none), as tuples of
    (seq, item, quantity, status, stock_after, price)."""
    decisions: list[list] = []
    by_item: dict[str, list[int]] = {}
    opening: dict[str, int] = {}
    for seq, text, qty, item, price, stock in rows:
        if _is_done(text):
            break
        if item is None:
            decisions.append([seq, None, None, "not_found", None, None])
            continue
        quantity = _whole_number(qty)
        if quantity is None:
            decisions.append([seq, item, None, "invalid_quantity", None, price])
            continue
        by_item.setdefault(item, []).append(len(decisions))
        opening[item] = int(stock)
        decisions.append([seq, item, quantity, "valid", None, price])
    for item, positions in by_item.items():
        statuses, after = decide_group([decisions[p][2] for p in positions], opening[item])
        for p, status, left in zip(positions, statuses, after):
            decisions[p][3], decisions[p][4] = status, left
    return [tuple(d) for d in decisions]


def accepted_quantities(decisions: list[tuple]) -> dict[tuple[str, int], int]:
    """The accepted quantity of each item and its price."""
    quantities: dict[tuple[str, int], int] = {}
    for _, item, quantity, status, _, price in decisions:
        if status == "accepted":
            quantities[item, price] = quantities.get((item, price), 0) + quantity
    return quantities


REQUEST_FIELDS = ("seq", "item_text", "qty_text", "item", "price", "stock")


def _merge_state(batches: Iterator[pd.DataFrame], state: GroupState) -> tuple[list[tuple], bool]:
    """The session's distinct rows up to its first ``done``, sorted by seq, and whether this trigger changed them."""
    known = [_row(values) for values in zip(*state.get)] if state.exists else []
    rows = {row[0]: row for row in known}
    for batch in batches:
        for values in zip(*(batch[f].tolist() for f in REQUEST_FIELDS)):
            row = _row(values)
            rows.setdefault(row[0], row)
    end = min((seq for seq, text, *_ in rows.values() if _is_done(text)), default=None)
    ordered = [rows[seq] for seq in sorted(rows) if end is None or seq <= end]
    changed = [row[0] for row in ordered] != [row[0] for row in known]
    if changed:
        state.update(tuple(list(column) for column in zip(*ordered)))
    return ordered, changed


def _decision_step(key, batches, state: GroupState) -> Iterator[pd.DataFrame]:
    """One session's new snapshot, ended by an empty row, for use with ``applyInPandasWithState``."""
    rows, changed = _merge_state(batches, state)
    if not changed:
        return
    decided = [d[:5] for d in decide_session(rows)] + [(None, None, None, None, None)]
    columns = list(zip(*decided))
    yield pd.DataFrame(
        {
            "session_id": pd.array([key[0]] * len(decided), dtype="Int64"),
            "seq": pd.array(columns[0], dtype="Int64"),
            "item": pd.Series(columns[1], dtype=object),
            "quantity": pd.array(columns[2], dtype="Int64"),
            "status": pd.Series(columns[3], dtype=object),
            "stock_after": pd.array(columns[4], dtype="Int64"),
        }
    )


def matched_requests(
    spark: SparkSession, source_folder: str, store_stock: DataFrame, max_files_per_trigger: int | None, *more: Column
) -> DataFrame:
    """Arriving requests, each joined (stream to static, catalog broadcast after a size check) with the
    catalog item it names ignoring case, so the state function needs no lookup of its own. ``more`` columns are
    taken from the requests."""
    catalog = store_stock.select(F.lower("item").alias("_match"), "item", "price", "stock")
    requests = read_stream(spark, source_folder, "cart_requests", max_files_per_trigger)
    return (
        requests.withColumn("_match", F.lower("item_text"))
        .join(catalog, "_match", "left")
        .select("session_id", "seq", "item_text", "qty_text", "item", "price", "stock", *more)
    )


def session_requests(earlier: DataFrame, arrived: DataFrame) -> DataFrame:
    """All distinct requests, up to and with the first ``done``, of the sessions to which ``arrived`` adds any.

    ``earlier`` holds what was kept of the sessions before. Sessions that only got copies, or rows after their end,
    are left out.
    """
    columns = ("session_id", "seq", "item_text", "qty_text")
    known = earlier.join(arrived.select("session_id"), "session_id", "left_semi").select(*columns, F.lit(False).alias("_new"))
    session = Window.partitionBy("session_id")
    done = F.when(F.lower("item_text") == DONE_WORD, F.col("seq"))
    return (
        known.unionByName(arrived.select(*columns, F.lit(True).alias("_new")))
        .repartition(tasks_for(arrived), "session_id")
        .groupBy("session_id", "seq")
        .agg(F.min(F.struct("_new", "item_text", "qty_text")).alias("_request"))
        .select("session_id", "seq", "_request.*")
        .withColumn("_end", F.min(done).over(session))
        .filter("_end IS NULL OR seq <= _end")
        .withColumn("_changed", F.max("_new").over(session))
        .filter("_changed")
        .select(*columns)
    )


def start_stock_allocation(
    spark: SparkSession, source_folder: str, store_stock: DataFrame, state_folder: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start deciding requests as they arrive; snapshots go to ``<state>/decisions``."""
    log = f"{state_folder}/decisions"
    sink = ChangelogSink(log)

    def decide(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again after a failure must not build on what it wrote itself.
        earlier = latest_rows(batch.sparkSession, log, ["session_id"], DECISION_COLUMNS, before=batch_id)
        sink(decided_requests(session_requests(earlier, batch), store_stock, "item_text", "qty_text"), batch_id)

    return (
        read_stream(spark, source_folder, "cart_requests", max_files_per_trigger)
        .writeStream.foreachBatch(decide)
        .option("checkpointLocation", f"{state_folder}/_checkpoints/decisions")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_stock_allocation(spark: SparkSession, state_folder: str) -> DataFrame:
    """Current decisions: the newest snapshot of every session, without the ``done`` that ends it."""
    snapshots = latest_rows(spark, f"{state_folder}/decisions", ["session_id"], DECISION_COLUMNS)
    return snapshots.filter(F.lower("item_text") != DONE_WORD).drop("item_text", "qty_text")


def current_final_bill(spark: SparkSession, state_folder: str, shoppers: DataFrame, store_stock: DataFrame) -> DataFrame:
    """Current bills of all deliverable shoppers, from the newest decisions of their sessions (0 if none)."""
    return final_bill(shoppers, cart_lines(current_stock_allocation(spark, state_folder), store_stock))


def run_stream_stock_allocation(spark: SparkSession, folder: str) -> DataFrame:
    state = new_run_folder(spark, "stream-stock-allocation")
    run_to_completion(start_stock_allocation(spark, folder, read_table(spark, folder, "store_stock"), state))
    return current_stock_allocation(spark, state)


def run_stream_final_bill(spark: SparkSession, folder: str) -> DataFrame:
    state = new_run_folder(spark, "stream-final-bill")
    store_stock = read_table(spark, folder, "store_stock")
    run_to_completion(start_stock_allocation(spark, folder, store_stock, state))
    return current_final_bill(spark, state, read_table(spark, folder, "shoppers"), store_stock)
