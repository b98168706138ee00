"""Whole jobs: what they write, that every input row lands somewhere, and that a rerun replaces what
readers see instead of appending to it."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from tillwise.plans import checkout, contacts, menu, orders, sales
from tillwise.session import scale_settings
from tillwise.sources import Tables, latest_version
from tillwise.sources.tables import job_folder

ODD = data_folder("odd")


def test_purchase_ingest_quarantines_and_reruns(spark, scratch):
    t = Tables(spark, ODD)
    first = sales.purchases_ingest(t.purchases, scratch)
    quarantine = latest_version(spark, f"{scratch}/quarantine")
    assert first.count() + quarantine.count() == t.purchases.count()
    reasons = {r[0] for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_customer_id", "null_order_date", "null_product_id"} and reasons
    assert quarantine.filter((F.col("reason") == "null_product_id") & F.col("order_date").isNull()).count() == 0
    second = sales.purchases_ingest(t.purchases, scratch)
    assert second.count() == first.count()
    assert second.exceptAll(first).count() == 0


def test_menu_feed_quarantine_keeps_the_text(spark, scratch):
    t = Tables(spark, ODD)
    loaded = menu.menu_feed_load_job(t.menu_feed, scratch)
    bad = latest_version(spark, f"{scratch}/feed_quarantine")
    assert bad.filter(F.col("price_text").isNull()).count() == 0
    assert loaded.count() + bad.count() == t.menu_feed.select("product_id").distinct().count()


def test_contact_job_writes_snapshot_tombstones_and_rejections(spark, scratch):
    t = Tables(spark, ODD)
    snapshot = contacts.contact_edits_apply(t.contacts, t.contact_edits, scratch)
    assert snapshot.groupBy("cid").count().filter("count > 1").count() == 0
    for table in ("tombstones", "quarantine", "no_effect"):
        assert latest_version(spark, f"{scratch}/{table}").count() > 0
    reasons = {r[0] for r in latest_version(spark, f"{scratch}/quarantine").select("reason").distinct().collect()}
    assert reasons <= {"null_cid", "bad_op"}
    assert t.contacts.count() == spark.read.schema("cid BIGINT").parquet(os.path.join(ODD, "contacts.parquet")).count()


def test_checkout_job_writes_every_table_and_reruns(spark, scratch):
    t = Tables(spark, ODD)
    bills = checkout.checkout_batch(t.store_stock, t.cart_requests, t.shoppers, scratch)
    for table in ("decisions", "cart_lines", "bills", "undeliverable"):
        assert latest_version(spark, f"{scratch}/{table}").count() > 0
    again = checkout.checkout_batch(t.store_stock, t.cart_requests, t.shoppers, scratch)
    assert again.exceptAll(bills).count() == 0 and bills.exceptAll(again).count() == 0


def test_a_failed_job_leaves_all_its_earlier_tables_visible(spark, scratch, monkeypatch):
    t = Tables(spark, ODD)
    names = ("decisions", "cart_lines", "bills", "undeliverable")
    checkout.checkout_batch(t.store_stock, t.cart_requests, t.shoppers, scratch)
    before = [latest_version(spark, f"{scratch}/{name}").count() for name in names]

    def fail(*_):
        raise OSError("made-up failure before the last table")

    monkeypatch.setattr(checkout, "undeliverable_sessions", fail)
    with pytest.raises(OSError):
        checkout.checkout_batch(t.store_stock, t.cart_requests.limit(0), t.shoppers.limit(0), scratch)
    assert [latest_version(spark, f"{scratch}/{name}").count() for name in names] == before


def test_rerun_of_a_registered_job_replaces_its_tables(spark):
    folder = data_folder("odd")
    out = job_folder(spark, "purchases-ingest", folder)
    stored = [sales.run_purchases_ingest(spark, folder).count() for _ in range(2)]
    assert stored == [latest_version(spark, f"{out}/sales").count()] * 2


def test_report_is_stored_sorted(spark, scratch):
    t = Tables(spark, data_folder("sf0.01"))
    orders.order_totals_report(t.accounts, t.order_headers, t.order_lines, scratch)
    version = sorted(glob.glob(f"{scratch}/version=*"))[-1]
    amounts = []
    for path in sorted(glob.glob(f"{version}/*.parquet")):
        amounts += [(a is None, -(a or 0), c) for a, c in zip(*pq.read_table(path, columns=["total_amount", "customer_number"]).to_pydict().values())]
    assert amounts == sorted(amounts)


def test_scale_settings_size_partitions_from_input():
    small = scale_settings(10 * 1024 * 1024, total_cores=8)
    huge = scale_settings(100 * 1024**4, total_cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(huge["spark.sql.shuffle.partitions"]) == 819200
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_command_line_runs_a_query_into_a_versioned_table(spark, scratch):
    from tillwise.cli import available_queries, main

    assert len(available_queries()) >= 67
    assert main(["order_status_summary", "--input", data_folder("sf0.001"), "--output", f"{scratch}/out"]) == 0
    assert latest_version(spark, f"{scratch}/out").count() > 0
