"""The demand forecast against what was really sold, and the stock that sessions would have needed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_folder
from tillwise.plans import checkout, demand
from tillwise.sources import TABLE_SCHEMAS, Tables, latest_version

CUTOFF = demand.FORECAST_CUTOFF


def test_forecast_beats_the_last_four_weeks(spark, scratch):
    t = Tables(spark, data_folder("sf0.1"))
    forecast = {tuple(r[:2]): r[2] for r in demand.demand_forecast(t.purchases, t.menu, f"{scratch}/f").collect()}
    products = [r[0] for r in t.menu.select("product_id").collect()]
    starts = [CUTOFF + dt.timedelta(weeks=w) for w in range(4)]
    assert set(forecast) == {(p, s) for p in products for s in starts} and min(forecast.values()) >= 0

    week = F.floor(F.datediff("order_date", F.lit(CUTOFF)) / 7)
    actual = {(r[0], r[1]): r[2] for r in t.purchases.groupBy("product_id", week).agg(F.count("*")).collect()}
    recent = t.purchases.filter((F.col("received_at") < F.lit(CUTOFF)) & (week < 0) & (week >= -4))
    simple = dict(recent.groupBy("product_id").agg(F.count("*") / 4).collect())
    errors = [
        sum(abs(guess(p, w) - actual.get((p, w), 0)) for p in products for w in range(4))
        for guess in (lambda p, w: forecast[p, starts[w]], lambda p, w: simple.get(p, 0))
    ]
    assert errors[0] < 0.95 * errors[1]


def test_forecast_knows_nothing_of_later_rows(spark, scratch):
    t = Tables(spark, data_folder("sf0.01"))
    found = [
        {tuple(r[:2]): round(r[2], 9) for r in demand.demand_forecast(rows, t.menu, f"{scratch}/{n}").collect()}
        for n, rows in enumerate([t.purchases, t.purchases.filter(F.col("received_at") < F.lit(CUTOFF))])
    ]
    assert found[0] == found[1]
    nothing = demand.demand_forecast(t.purchases.limit(0), t.menu, f"{scratch}/none")
    assert {r[0] for r in nothing.select("units_forecast").collect()} == {0.0}


def test_rejected_rows_keep_their_source(spark, scratch):
    t = Tables(spark, data_folder("odd"))
    demand.combined_sales_load(t.purchases, t.till_lines, t.memberships, t.menu, scratch)
    bad = latest_version(spark, f"{scratch}/quarantine")
    assert bad.filter("source = 'purchases'").count() == t.purchases.filter("order_date IS NULL OR product_id IS NULL").count()
    assert bad.filter("source = 'till_lines' AND reason = 'bad_date_text'").count() > 0


def test_needed_stock_follows_running_sums(spark):
    """Items and sessions are made up: the needs for tea are 16, 11 and 0."""
    stock = spark.createDataFrame([("Tea", 3, 12), ("Jam", 4, 5)], TABLE_SCHEMAS["store_stock"])
    typed = [(1, "7"), (1, "9"), (2, "7"), (2, "-5"), (2, "9"), (3, "-4"), (4, "many")]
    requests = spark.createDataFrame(
        [(s, n, "tea", q, dt.datetime(2024, 1, 1)) for n, (s, q) in enumerate(typed)], TABLE_SCHEMAS["cart_requests"]
    )

    def levels(percent):
        return {tuple(r) for r in checkout.store_restock_levels(requests, stock, percent).collect()}

    assert levels(95) == {("Tea", 12, 3, 2, 16), ("Jam", 5, 0, 0, None)}
    assert levels(66) == {("Tea", 12, 3, 2, 11), ("Jam", 5, 0, 0, None)}
    assert levels(33) == {("Tea", 12, 3, 2, 0), ("Jam", 5, 0, 0, None)}
