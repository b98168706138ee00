"""What one task holds must not grow with the table: larger tables are dealt over more tasks."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth

from tillwise.operators import grouping
from tillwise.plans import customers, loyalty, visits
from tillwise.sources import TABLE_SCHEMAS


def _purchases(spark, rows=400):
    """Made-up purchases: 40 customers, each with ten in consecutive weeks."""
    start = dt.date(2024, 1, 1)
    made = [(f"c{i % 40}", start + dt.timedelta(weeks=i // 40), 1 + i % 3, dt.datetime(2025, 1, 1)) for i in range(rows)]
    return spark.createDataFrame(made, TABLE_SCHEMAS["purchases"])


def test_visit_streaks_are_dealt_by_size(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 10)
    found = customers.visit_streaks(_purchases(spark))
    assert found.rdd.getNumPartitions() == 40
    assert {tuple(r)[1:] for r in found.collect()} == {(10, dt.date(2024, 1, 1), dt.date(2024, 3, 4))}


def test_monthly_statements_are_dealt_by_size(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 10)
    menu = spark.createDataFrame([(i, f"dish {i}", 5, "made up") for i in (1, 2, 3)], TABLE_SCHEMAS["menu"])
    members = spark.createDataFrame([("c1", dt.date(2024, 1, 1))], TABLE_SCHEMAS["memberships"])
    found = loyalty.monthly_points_statement(_purchases(spark), menu, members)
    assert found.rdd.getNumPartitions() == 40
    rows = {(r["customer_id"], r["month"].month): (r["items"], r["spend"], r["total_points"]) for r in found.collect()}
    assert rows["c1", 1] == (5, 25, 300) and rows["c2", 1] == (5, 25, 250) and len(rows) == 120


def test_visits_for_meal_sets_are_dealt_by_size(spark, monkeypatch):
    """Twelve made-up visits with the same three products each."""
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 2)
    used = []
    monkeypatch.setattr(visits, "FPGrowth", lambda **options: used.append(options) or FPGrowth(**options))
    lines = [(v, p, None, p, "2024-01-01", "1") for v in range(12) for p in (1, 2, 3)]
    raw = spark.createDataFrame(lines, TABLE_SCHEMAS["till_lines"])
    assert [tuple(r) for r in visits.meal_sets(raw).collect()] == [([1, 2, 3], 12)]
    assert used[0]["numPartitions"] == 18
