"""Streaming jobs end in their batch result when the input arrives in several files, out of order, with
re-delivered rows, and when the job is stopped and restarted from its checkpoints in between."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_folder
from tillwise import streaming
from tillwise.plans import checkout, contacts, loyalty, sales
from tillwise.sources import read_table, table_path
from tillwise.streaming import carts
from tillwise.streaming import checkout as checkout_stream

FOLDER = data_folder("odd")


def _write_parts(source: str, name: str, table: pa.Table, parts: int, first: int) -> None:
    """Write rows [first part .. parts) of ``table`` split evenly as numbered files."""
    size = (table.num_rows + parts - 1) // parts
    for i in range(first, parts):
        chunk = table.slice(i * size, size)
        pq.write_table(chunk, os.path.join(source, f"{name}-{i:03d}.parquet"))


def _arrival_order(name: str, redeliver: bool) -> pa.Table:
    """The table's rows in a scrambled arrival order; with ``redeliver`` some rows come twice."""
    table = pq.read_table(table_path(FOLDER, name))
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
    scrambled = table.take(order)
    if redeliver:
        scrambled = pa.concat_tables([scrambled, scrambled.slice(0, max(1, table.num_rows // 20))])
    return scrambled


def _run_in_two_sessions(start, name: str, redeliver: bool, scratch: str, spark, *args, between=None):
    source = os.path.join(scratch, "source")
    state = os.path.join(scratch, "state")
    os.makedirs(source)
    rows = _arrival_order(name, redeliver)
    _write_parts(source, name, rows.slice(0, rows.num_rows // 2), 2, 0)
    for q in _as_list(start(spark, source, *args, state, max_files_per_trigger=1)):
        streaming.common.run_to_completion(q)
    if between is not None:
        between(state)
    rest = rows.slice(rows.num_rows // 2)
    size = (rest.num_rows + 1) // 2
    for i in range(2):
        pq.write_table(rest.slice(i * size, size), os.path.join(source, f"{name}-late-{i:03d}.parquet"))
    for q in _as_list(start(spark, source, *args, state, max_files_per_trigger=1)):
        streaming.common.run_to_completion(q)
    return state


def _as_list(q):
    return q if isinstance(q, list) else [q]


def test_purchase_ingest_survives_restart(spark, scratch):
    state = _run_in_two_sessions(streaming.start_purchases_ingest, "purchases", False, scratch, spark)
    assert_same_rows(streaming.ingested_sales(spark, state), FOLDER, sales.PURCHASES_INGEST_SQL)
    quarantine = spark.read.parquet(f"{state}/quarantine")
    raw = read_table(spark, FOLDER, "purchases")
    invalid = raw.filter("customer_id IS NULL OR order_date IS NULL OR product_id IS NULL").count()
    assert quarantine.count() == invalid
    assert quarantine.filter("reason IS NULL").count() == 0


def test_customer_spend_survives_restart(spark, scratch):
    menu = read_table(spark, FOLDER, "menu")
    state = _run_in_two_sessions(streaming.start_customer_spend, "purchases", False, scratch, spark, menu)
    assert_same_rows(streaming.current_customer_spend(spark, state), FOLDER, loyalty.CUSTOMER_SPEND_SQL)


def test_compacted_change_log_reads_the_same(spark, scratch):
    menu = read_table(spark, FOLDER, "menu")
    bases = []

    def compact_log(state):
        bases.append(
            streaming.common.compact(
                spark, f"{state}/customer_spend", ["customer_id"],
                "customer_id STRING, total_items BIGINT, total_spend BIGINT",
            )
        )

    state = _run_in_two_sessions(
        streaming.start_customer_spend, "purchases", False, scratch, spark, menu, between=compact_log
    )
    assert bases and bases[0] is not None
    assert_same_rows(streaming.current_customer_spend(spark, state), FOLDER, loyalty.CUSTOMER_SPEND_SQL)


def test_daily_sales_revise_late_days(spark, scratch):
    menu = read_table(spark, FOLDER, "menu")
    state = _run_in_two_sessions(streaming.start_daily_product_sales, "purchases", False, scratch, spark, menu)
    assert_same_rows(
        streaming.current_daily_product_sales(spark, state, menu), FOLDER, sales.DAILY_PRODUCT_SALES_SQL
    )


def test_daily_sales_keep_no_buyers_in_task_memory_and_count_repeated_batches_once(spark, scratch):
    menu, state = read_table(spark, FOLDER, "menu"), f"{scratch}/state"
    streaming.common.run_to_completion(streaming.start_daily_product_sales(spark, FOLDER, menu, state))
    stores = [folder for folder, _, _ in os.walk(state) if os.path.basename(folder) == "state" and folder != state]
    assert stores == []
    # As if the batch had failed after its write and been run again.
    spark.read.parquet(f"{state}/daily_units").write.parquet(f"{scratch}/again")
    spark.read.parquet(f"{scratch}/again").write.mode("append").parquet(f"{state}/daily_units")
    assert_same_rows(streaming.current_daily_product_sales(spark, state, menu), FOLDER, sales.DAILY_PRODUCT_SALES_SQL)


@pytest.mark.parametrize("redeliver", [False, True])
def test_stock_allocation_stream_equals_batch(spark, scratch, redeliver):
    stock = read_table(spark, FOLDER, "store_stock")
    state = _run_in_two_sessions(streaming.start_stock_allocation, "cart_requests", redeliver, scratch, spark, stock)
    assert_same_rows(streaming.current_stock_allocation(spark, state), FOLDER, checkout.STOCK_ALLOCATION_SQL)


def test_final_bill_stream_equals_batch(spark, scratch):
    stock = read_table(spark, FOLDER, "store_stock")
    state = _run_in_two_sessions(streaming.start_stock_allocation, "cart_requests", True, scratch, spark, stock)
    shoppers = read_table(spark, FOLDER, "shoppers")
    assert_same_rows(streaming.current_final_bill(spark, state, shoppers, stock), FOLDER, checkout.FINAL_BILL_SQL)


def test_sessions_forget_what_follows_their_end(spark, scratch):
    """Requests are made up. Rows after the first ``done`` leave the state, and an earlier ``done`` may still come."""
    state, columns = _FakeState(), ["seq", "item_text", "qty_text", "item", "price", "stock"]

    def step(*seqs_and_texts):
        rows = [(seq, text, "1", None if text == "DONE" else "Tea", 4, 9) for seq, text in seqs_and_texts]
        found = list(checkout_stream._decision_step((7,), iter([pd.DataFrame(rows, columns=columns)]), state))
        return [seq for snapshot in found for seq in snapshot["seq"].dropna()], list(state.get[0])

    assert step((5, "tea"), (1, "tea"), (9, "tea")) == ([1, 5, 9], [1, 5, 9])
    assert step((6, "DONE")) == ([1, 5], [1, 5, 6])
    assert step((8, "tea"), (9, "tea"), (5, "tea")) == ([], [1, 5, 6])
    assert step((3, "DONE"), (2, "tea")) == ([1, 2], [1, 2, 3])


def test_sessions_are_decided_together_and_keep_nothing_past_their_end(spark, scratch):
    """Requests are made up. There is no call or state store entry for each session; the snapshots are the state."""
    stock = spark.createDataFrame([("Tea", 4, 9)], "item STRING, price BIGINT, stock BIGINT")
    source, state = f"{scratch}/in", f"{scratch}/state"
    os.makedirs(source)

    def after(*seqs_and_texts):
        rows = [(7, seq, text, "4", dt.datetime(2024, 5, 1)) for seq, text in seqs_and_texts]
        batch = spark.createDataFrame(rows, "session_id BIGINT, seq BIGINT, item_text STRING, qty_text STRING, typed_at TIMESTAMP")
        batch.write.parquet(f"{source}/cart_requests-{len(os.listdir(source))}.parquet")
        streaming.common.run_to_completion(streaming.start_stock_allocation(spark, source, stock, state))
        decided = streaming.current_stock_allocation(spark, state).orderBy("seq").collect()
        kept = streaming.latest_rows(spark, f"{state}/decisions", ["session_id"], checkout_stream.DECISION_COLUMNS)
        return [(r["seq"], r["stock_after"]) for r in decided], sorted(r["seq"] for r in kept.collect())

    assert after((5, "tea"), (1, "tea"), (9, "tea")) == ([(1, 5), (5, 1), (9, 1)], [1, 5, 9])
    assert after((6, "DONE")) == ([(1, 5), (5, 1)], [1, 5, 6])
    written = spark.read.parquet(f"{state}/decisions").count()
    assert after((8, "tea"), (9, "tea"), (5, "tea")) == ([(1, 5), (5, 1)], [1, 5, 6])
    assert spark.read.parquet(f"{state}/decisions").count() == written
    assert after((3, "DONE"), (2, "tea")) == ([(1, 5), (2, 1)], [1, 2, 3])
    assert after((1, "tea"), (0, "done")) == ([], [0])
    assert [folder for folder, _, _ in os.walk(state) if os.path.basename(folder) == "state" and folder != state] == []


def test_a_batch_run_again_builds_on_earlier_ones_only(spark, scratch):
    """Rows are made up. The second batch counts as half written, and a base may reach up to it."""
    log, schema = f"{scratch}/log", "k BIGINT, v STRING"
    for batch_id, value in enumerate(["first", "half written"]):
        streaming.common.ChangelogSink(log)(spark.createDataFrame([(1, value)], schema), batch_id)

    def seen(before):
        return [r["v"] for r in streaming.latest_rows(spark, log, ["k"], schema, before=before).collect()]

    assert (seen(0), seen(1), seen(2)) == ([], ["first"], ["half written"])
    streaming.compact(spark, log, ["k"], schema)
    assert (seen(0), seen(1), seen(2)) == ([], ["first"], ["half written"])


def test_contact_upsert_stream_equals_batch(spark, scratch):
    start = read_table(spark, FOLDER, "contacts")
    state = _run_in_two_sessions(streaming.start_contact_upsert, "contact_edits", True, scratch, spark, start)
    assert_same_rows(streaming.current_contacts(spark, state, start), FOLDER, contacts.CONTACT_EDITS_APPLY_SQL)
    assert_same_rows(streaming.current_tombstones(spark, state), FOLDER, contacts.CONTACT_TOMBSTONES_SQL)


EDITS = "edit_id BIGINT, cid BIGINT, op STRING, name STRING, email STRING, changed_at TIMESTAMP"


def _edits(spark, *rows):
    """Made-up edits, stamped in minutes after noon."""
    noon = dt.datetime(2024, 7, 1, 12)
    return spark.createDataFrame([(*r[:4], None, noon + dt.timedelta(minutes=r[4])) for r in rows], EDITS)


def test_all_edits_of_a_contact_give_its_state(spark):
    start = spark.createDataFrame([(1, "Ann", None, None), (2, "Bo", None, None)], "cid BIGINT, name STRING, email STRING, last_change TIMESTAMP")
    edits = _edits(spark, (5, 1, "update", "Anna", 3), (4, 1, "delete", None, 4), (6, 3, "insert", "Cy", 1), (6, 3, "insert", "Cy", 1))
    states = {r["cid"]: r for r in streaming.contacts.contact_states(start, edits).collect()}
    assert set(states) == {1, 3}
    assert not states[1]["present"] and [r["name"] for r in states[1]["removed"]] == ["Anna"]
    assert (states[3]["present"], states[3]["name"], states[3]["removed"]) == (True, "Cy", [])


def test_late_edits_correct_and_withdraw_deletions(spark, scratch):
    start = spark.createDataFrame([(1, "Ann", None, None), (2, "Bo", None, None)], "cid BIGINT, name STRING, email STRING, last_change TIMESTAMP")
    os.makedirs(f"{scratch}/in")

    def after(*rows):
        _edits(spark, *rows).write.parquet(f"{scratch}/in/contact_edits-{len(os.listdir(f'{scratch}/in'))}.parquet")
        for query in streaming.start_contact_upsert(spark, f"{scratch}/in", start, f"{scratch}/state"):
            streaming.common.run_to_completion(query)
        return sorted((r["cid"], r["name"]) for r in streaming.current_tombstones(spark, f"{scratch}/state").collect())

    assert after((1, 1, "delete", None, 5), (2, 2, "delete", None, 5), (3, 3, "delete", None, 5)) == [(1, "Ann"), (2, "Bo")]
    # An earlier update changes what was removed, and an earlier insert gives the third deletion something to remove.
    assert after((4, 1, "update", "Anna", 4), (5, 3, "insert", "Cy", 4), (2, 2, "delete", None, 5)) == [(1, "Anna"), (2, "Bo"), (3, "Cy")]
    # An earlier deletion takes the place of the later one.
    assert after((6, 3, "delete", None, 4)) == [(1, "Anna"), (2, "Bo"), (3, "Cy")]


class _FakeState:
    """Stands in for Spark's per-key state in a direct call of a state function."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_streams_read_tables_stored_as_folders(spark, scratch):
    purchases = read_table(spark, FOLDER, "purchases")
    source = os.path.join(scratch, "source")
    # The newest dates come first, so that every later file is late.
    purchases.repartitionByRange(4, F.col("order_date").desc()).write.parquet(f"{source}/purchases.parquet")
    menu, state = read_table(spark, FOLDER, "menu"), os.path.join(scratch, "state")
    streaming.common.run_to_completion(
        streaming.start_daily_product_sales(spark, source, menu, state, max_files_per_trigger=1)
    )
    assert_same_rows(
        streaming.current_daily_product_sales(spark, state, menu), FOLDER, sales.DAILY_PRODUCT_SALES_SQL
    )


def test_invalid_edits_are_set_aside_once(spark, scratch):
    edits = read_table(spark, FOLDER, "contact_edits")
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    for part in ("a", "b"):
        edits.coalesce(1).write.parquet(f"{source}/contact_edits-{part}.parquet")
    contacts_now = read_table(spark, FOLDER, "contacts")
    for query in streaming.start_contact_upsert(spark, source, contacts_now, state, max_files_per_trigger=1):
        streaming.common.run_to_completion(query)
    found = [r[0] for r in spark.read.parquet(f"{state}/quarantine").select("edit_id").collect()]
    want = {r[0] for r in contacts.quarantined_edits(edits).select("edit_id").collect()}
    assert sorted(found) == sorted(want)


def test_starting_streams_leaves_the_session_setting_alone(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    menu = read_table(spark, FOLDER, "menu")
    query = streaming.start_customer_spend(spark, FOLDER, menu, os.path.join(scratch, "state"), state_partitions=3)
    streaming.common.run_to_completion(query)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_abandoned_carts_survive_restart(spark, scratch):
    stock = read_table(spark, FOLDER, "store_stock")
    state = _run_in_two_sessions(streaming.start_abandoned_carts, "cart_requests", True, scratch, spark, stock)
    assert_same_rows(streaming.current_abandoned_carts(spark, state), FOLDER, carts.ABANDONED_CARTS_SQL)


def test_left_carts_are_published_corrected_and_withdrawn(spark, scratch):
    """Shoppers and times are made up: minutes after noon, in the order in which the rows arrive."""
    stock = spark.createDataFrame([("Soap", 3, 5), ("Tea", 4, 9)], "item STRING, price BIGINT, stock BIGINT")
    noon = dt.datetime(2024, 5, 1, 12)
    os.makedirs(f"{scratch}/in")

    def after(*rows):
        typed = [(s, seq, item, qty, noon + dt.timedelta(minutes=minute)) for s, seq, item, qty, minute in rows]
        batch = spark.createDataFrame(typed, "session_id BIGINT, seq BIGINT, item_text STRING, qty_text STRING, typed_at TIMESTAMP")
        batch.write.parquet(f"{scratch}/in/cart_requests-{len(os.listdir(f'{scratch}/in'))}.parquet")
        streaming.common.run_to_completion(streaming.start_abandoned_carts(spark, f"{scratch}/in", stock, f"{scratch}/state"))
        return sorted((r[0], r[2], int(r[3])) for r in streaming.current_abandoned_carts(spark, f"{scratch}/state").collect())

    assert after((1, 1, "soap", "2", 0), (2, 1, "tea", "1", 1), (3, 1, "rope", None, 0), (4, 1, "tea", "2", 29)) == []
    # Session 1 has been quiet for exactly 30 minutes, session 2 for 29; session 3 has nothing in its cart.
    assert after((4, 2, "tea", "2", 30)) == [(1, 1, 6)]
    # A late row corrects the cart of session 1, and the clock moves on for session 2.
    assert after((1, 2, "tea", "1", 0), (4, 3, "tea", "2", 31)) == [(1, 2, 10), (2, 1, 4)]
    # Session 1 goes on; session 2 turns out to have finished long ago, and stays out.
    assert after((1, 3, "tea", "1", 32), (2, 9, "Done", None, 1)) == []
    assert after((2, 3, "tea", "1", 2), (5, 1, "x", None, 90)) == [(1, 2, 14), (4, 1, 24)]
