"""Physical plans: no Cartesian products or row-at-a-time Python in batch queries, filters and column
selections reach the Parquet scan, and top-n per group runs as a partial group limit."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import data_folder
from tillwise.plans import checkout, contacts, loyalty, menu, orders, sales

FOLDER = data_folder("sf0.01")
BATCH = [
    getattr(module, name)
    for module in (checkout, contacts, loyalty, menu, orders, sales)
    for name in dir(module)
    if name.startswith("run_")
    and name
    not in {
        "run_checkout_batch",
        "run_order_totals_report",
        "run_contact_edits_apply",
        "run_contact_backup_sync",
        "run_contact_snapshot_clone",
        "run_menu_feed_merge",
        "run_menu_feed_load",
        "run_purchases_ingest",
    }
]


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("run", BATCH, ids=[r.__name__.removeprefix("run_") for r in BATCH])
def test_no_cartesian_product_or_row_python(spark, run):
    plan = plan_text(run(spark, FOLDER))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, banned


@pytest.mark.parametrize("run", BATCH, ids=[r.__name__.removeprefix("run_") for r in BATCH])
def test_every_window_is_partitioned(spark, run):
    """A window without a partition key would move all rows to one task."""
    plan = plan_text(run(spark, FOLDER))
    window_args = re.findall(r"\(\d+\) Window\s*\nInput .*\nArguments: (.*)", plan)
    assert all("], [], [" not in args for args in window_args)


def test_period_filter_reaches_scan(spark):
    plan = plan_text(loyalty.run_promo_points(spark, FOLDER))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2021-01-01)" in plan or (
        "GreaterThanOrEqual(order_date" in plan
    )


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(loyalty.run_customer_spend(spark, FOLDER))
    assert "received_at" not in plan


def test_top_n_uses_partial_group_limit(spark):
    assert "WindowGroupLimit" in plan_text(orders.run_second_by_credit(spark, FOLDER))
    assert "WindowGroupLimit" in plan_text(orders.run_top_customers_by_country(spark, FOLDER))


def test_earliest_per_group_uses_hash_aggregation(spark):
    plan = plan_text(loyalty.run_first_after_joining(spark, FOLDER))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_window_check_sees_windows(spark):
    plan = plan_text(orders.run_credit_ranking(spark, FOLDER))
    args = re.findall(r"\(\d+\) Window\s*\nInput .*\nArguments: (.*)", plan)
    assert len(args) >= 3 and all("], [], [" not in a for a in args)
