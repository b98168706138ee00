"""Approximate queries against exact answers computed here: distinct counts within 5%, percentiles whose
rank lies within 1% of the row count of the asked rank."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from tests.conftest import data_folder
from tillwise.plans import loyalty, orders, sales
from tillwise.sources import Tables

FOLDER = data_folder("sf0.01")


def test_product_buyers_within_five_percent(spark):
    t = Tables(spark, FOLDER)
    exact = dict(
        t.purchases.join(t.menu.select("product_id"), "product_id")
        .groupBy("product_id")
        .agg(F.count_distinct("customer_id"))
        .collect()
    )
    got = {r["product_id"]: r["buyers_estimate"] for r in sales.approx_product_buyers(t.purchases, t.menu).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_monthly_customers_within_five_percent(spark):
    t = Tables(spark, FOLDER)
    month = F.trunc("order_date", "month")
    exact = dict(
        t.purchases.filter(F.col("order_date").isNotNull()).groupBy(month).agg(F.count_distinct("customer_id")).collect()
    )
    got = {r["month"]: r["customers_estimate"] for r in sales.approx_monthly_active_customers(t.purchases).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def _rank_ok(values: list, fraction: float, answer) -> bool:
    n = len(values)
    lo, hi = bisect.bisect_left(values, answer) + 1, bisect.bisect_right(values, answer)
    target = fraction * n
    return lo <= hi and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_spend_percentiles_rank_within_one_percent(spark):
    t = Tables(spark, FOLDER)
    spends = sorted(
        r[0] for r in loyalty.customer_spend(t.purchases, t.menu).select("total_spend").dropna().collect()
    )
    rows = sales.approx_spend_percentiles(t.purchases, t.menu).collect()
    assert sorted(r["percentile"] for r in rows) == [0.5, 0.9, 0.99]
    assert all(_rank_ok(spends, r["percentile"], r["spend"]) for r in rows)


def test_order_amount_quantiles_rank_within_one_percent(spark):
    t = Tables(spark, FOLDER)
    priced = t.order_lines.filter(F.col("quantity_ordered").isNotNull() & F.col("price_each").isNotNull())
    amounts = sorted(
        r[0]
        for r in orders.order_amounts(priced).join(t.order_headers, "order_number", "left_semi").select("amount").collect()
    )
    rows = orders.approx_order_amount_quantiles(t.order_headers, t.order_lines).collect()
    assert sorted(r["fraction"] for r in rows) == [0.25, 0.5, 0.75, 0.95]
    assert all(_rank_ok(amounts, r["fraction"], r["amount"]) for r in rows)
