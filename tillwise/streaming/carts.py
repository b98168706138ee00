"""Carts that shoppers have left, published while requests still arrive.

A session is watched from its first request on. Each new row recomputes its cart, like in the other checkout streams,
and sets a timer for the moment at which the shopper will have been quiet for long enough. Time is that of the
requests themselves: it moves on with the latest ``typed_at`` of the whole stream, in milliseconds. When a timer
ends, the cart is published; a later row withdraws or corrects it, and ``done`` ends the session for good. Rows count
however late they arrive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tillwise.plans.checkout import ALLOCATION_CTES, DONE_WORD
from tillwise.sources import read_table
from tillwise.sources.tables import new_run_folder
from tillwise.streaming.checkout import REQUEST_FIELDS, REQUEST_STATE, accepted_quantities, decide_session, matched_requests
from tillwise.streaming.common import ROCKSDB, ChangelogSink, latest_rows, run_to_completion, start_stateful

QUIET_TIME = dt.timedelta(minutes=30)
GREATEST_DECIMAL = 10**38 - 1
CART_COLUMNS = "session_id BIGINT, last_typed BIGINT, items BIGINT, cart_value DECIMAL(38,0)"


class QuietCarts(StatefulProcessor):
    """Per session: its distinct requests, the latest ``typed_at``, the time of its timer (0 for none), whether its cart
    is published, and whether it is over, after which the requests are forgotten. A published row with no items
    withdraws the cart."""

    def __init__(self, quiet_time: dt.timedelta) -> None:
        self.quiet = quiet_time // dt.timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("cart", f"{REQUEST_STATE}, last BIGINT, timer BIGINT, published BOOLEAN, finished BOOLEAN")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        requests, last, timer, published, finished = self._stored()
        known = len(requests)
        for row in rows:
            requests.setdefault(row["seq"], tuple(row[f] for f in REQUEST_FIELDS))
            last = max(last, row["typed_micros"])
        if finished or len(requests) == known:
            return
        if timer:
            self.handle.deleteTimer(timer)
        finished = any(str(text).lower() == DONE_WORD for _, text, *_ in requests.values())
        items, value = (0, 0) if finished else self._cart(requests)
        quiet_from = -(-(last + self.quiet) // 1000)
        show = items > 0 and quiet_from <= timerValues.getCurrentWatermarkInMs()
        timer = quiet_from if items and not show else 0
        if timer:
            self.handle.registerTimer(timer)
        self._store({} if finished else requests, last, timer, show, finished)
        if show or published:
            yield self._published(key, last, items if show else 0, value if show else 0)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        requests, last, *_ = self._stored()
        self._store(requests, last, 0, True, False)
        yield self._published(key, last, *self._cart(requests))

    def close(self) -> None:
        pass

    def _stored(self) -> tuple[dict[int, tuple], int, int, bool, bool]:
        if not self.state.exists():
            return {}, -(2**63), 0, False, False
        *columns, last, timer, published, finished = self.state.get()
        return {row[0]: row for row in zip(*columns, strict=True)}, last, timer, published, finished

    def _store(self, requests: dict[int, tuple], last: int, timer: int, published: bool, finished: bool) -> None:
        columns = zip(*requests.values(), strict=True) if requests else [()] * len(REQUEST_FIELDS)
        self.state.update((*map(list, columns), last, timer, published, finished))

    def _cart(self, requests: dict[int, tuple]) -> tuple[int, int]:
        bought = accepted_quantities(decide_session([requests[seq] for seq in sorted(requests)]))
        value = sum(quantity * price for (_, price), quantity in bought.items())
        return len(bought), max(-GREATEST_DECIMAL, min(value, GREATEST_DECIMAL))

    def _published(self, key: tuple, last: int, items: int, value: int) -> Row:
        return Row(session_id=key[0], last_typed=last, items=items, cart_value=Decimal(value))


def start_abandoned_carts(
    spark: SparkSession, source_folder: str, store_stock: DataFrame, state_folder: str,
    quiet_time: dt.timedelta = QUIET_TIME, trigger: dict | None = None, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start watching for carts that are left; changes go to ``<state>/abandoned``."""
    micros = F.unix_micros("typed_at")
    requests = matched_requests(spark, source_folder, store_stock, max_files_per_trigger, micros.alias("typed_micros"))
    # Only the clock follows this column. Rows behind it are not dropped, as the watched rows do not carry it.
    clock = F.timestamp_millis(F.ceil(F.col("typed_micros") / 1000).cast("long"))
    watched = requests.withColumn("clock", clock).withWatermark("clock", "0 seconds").drop("clock")
    carts = watched.groupBy("session_id").transformWithState(QuietCarts(quiet_time), CART_COLUMNS, "Update", "EventTime")
    writer = (
        carts.writeStream.outputMode("update")
        .foreachBatch(ChangelogSink(f"{state_folder}/abandoned"))
        .option("checkpointLocation", f"{state_folder}/_checkpoints/abandoned")
        .trigger(**(trigger or {"availableNow": True}))
    )
    return start_stateful(spark, writer.start, state_partitions, ROCKSDB)


def current_abandoned_carts(spark: SparkSession, state_folder: str) -> DataFrame:
    """The carts that are published at the moment."""
    carts = latest_rows(spark, f"{state_folder}/abandoned", ["session_id"], CART_COLUMNS).filter("items > 0")
    return carts.select("session_id", F.timestamp_micros("last_typed").alias("last_typed_at"), "items", "cart_value")


def run_abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    state = new_run_folder(spark, "abandoned-carts")
    run_to_completion(start_abandoned_carts(spark, folder, read_table(spark, folder, "store_stock"), state))
    return current_abandoned_carts(spark, state)


# The final result in DuckDB SQL, over views named after the input tables; tests compare the two.
ABANDONED_CARTS_SQL = f"""
WITH RECURSIVE {ALLOCATION_CTES}
SELECT session_id, last_typed_at AT TIME ZONE 'UTC' AS last_typed_at, count(*) AS items,
       CAST(sum(amount) AS DECIMAL(38,0)) AS cart_value
FROM lines JOIN (SELECT session_id, max(typed_at) AS last_typed_at FROM cart_requests GROUP BY session_id) USING (session_id)
WHERE session_id NOT IN (SELECT session_id FROM cuts)
  AND last_typed_at <= (SELECT max(typed_at) FROM cart_requests) - INTERVAL 30 MINUTE
GROUP BY ALL
"""
