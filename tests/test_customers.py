"""How customers come and go, and what they buy together, against plain Python versions. All customers, dates and
visits here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from tillwise.operators import latest_up_to, sums_of_greater
from tillwise.plans import customers, visits
from tillwise.sources import TABLE_SCHEMAS, Tables

FIRST = dt.date(2023, 12, 20)
RECEIVED = dt.datetime(2024, 3, 1)


def made_up_purchases(seed, n):
    rng = random.Random(seed)
    days = [None, *(FIRST + dt.timedelta(days=d) for d in range(70))]
    return [(rng.choice(["house", "house", "a", "b", "c", "d"]), rng.choice(days), rng.choice([1, 2, None]), RECEIVED) for _ in range(n)]


def test_latest_event_for_many_anchors(spark):
    rng = random.Random(10)
    events = [(rng.choice(["hot", "a", "b", None]), FIRST + dt.timedelta(days=rng.randrange(0, 300, 7)), rng.randrange(99)) for _ in range(150)]
    events += [("hot", None, 1), ("a", FIRST, None)]
    anchors = [(c, d, p) for c, d, p, _ in made_up_purchases(11, 150)] * 2
    anchors += [("hot", FIRST + dt.timedelta(days=rng.randrange(-9, 400)), 5) for _ in range(400)] + [(None, FIRST, 1), ("new", FIRST, 1)]
    want = Counter()
    for key, day, extra in anchors:
        known = [(-(e[1].toordinal()), e[2]) for e in events if None not in (key, day, *e) and e[0] == key and e[1] <= day]
        best = min(known, default=None)
        want[key, day, extra, best and (dt.date.fromordinal(-best[0]), best[1])] += 1
    found = latest_up_to(
        spark.createDataFrame(anchors, "k string, day date, extra long").repartition(3),
        spark.createDataFrame(events, "k string, day date, v long"), "k", "day", "v", "latest",
    )
    assert Counter((r[0], r[1], r[2], r[3] and tuple(r[3])) for r in found.collect()) == want
    # The rows of one key are spread over tasks.
    assert found.filter("k = 'hot'").select(F.spark_partition_id()).distinct().count() > 1


def test_sums_of_greater_values(spark):
    rng = random.Random(12)
    values = [Decimal(rng.choice([5, 70, 70, rng.randrange(1, 10**6)])) / 100 for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v decimal(38,2)")
    found, whole = sums_of_greater(df, "v", "above")
    totals, above, want = Counter(), Decimal(0), {}
    for v in values:
        totals[v] += v
    for v in sorted(totals, reverse=True):
        want[v], above = above, above + totals[v]
    assert whole == sum(values)
    assert Counter((r["v"], r["above"]) for r in found.collect()) == Counter((v, want[v]) for v in values)
    assert sums_of_greater(df.limit(0), "v", "above")[0].count() == 0


def test_streaks_and_return_odds(spark):
    rows = made_up_purchases(13, 160)
    days = defaultdict(set)
    for customer, day, *_ in rows:
        if day:
            days[customer].add(day)
    purchases = spark.createDataFrame(rows, TABLE_SCHEMAS["purchases"])

    streaks = set()
    for customer, seen in days.items():
        weeks = {d - dt.timedelta(days=d.weekday()) for d in seen}
        runs = []
        for week in weeks:
            length = next(n for n in range(1, 99) if week + dt.timedelta(weeks=n) not in weeks)
            runs.append((length, week + dt.timedelta(weeks=length - 1), week))
        length, last, first = max(runs)
        streaks.add((customer, length, first, last))
    assert set(map(tuple, customers.visit_streaks(purchases).collect())) == streaks

    newest, gaps = max(max(seen) for seen in days.values()), []
    for seen in days.values():
        ordered = sorted(seen)
        gaps += [((b - a).days, True) for a, b in zip(ordered, ordered[1:])] + [((newest - ordered[-1]).days, False)]
    away, want = 1.0, {}
    for length in sorted({g for g, ended in gaps if ended}):
        at_risk, returned = sum(g >= length for g, _ in gaps), gaps.count((length, True))
        away *= 1 - returned / at_risk
        want[length] = (at_risk, returned, away)
    found = {r[0]: r[1:] for r in customers.return_odds(purchases, horizon=3).collect()}
    assert {n: r[:2] for n, r in found.items()} == {n: w[:2] for n, w in want.items()}
    for length, (_, _, still_away, chance) in found.items():
        later = want[max(n for n in want if n <= length + 3)][2]
        assert still_away == pytest.approx(want[length][2])
        assert chance == (pytest.approx(1 - later / still_away) if still_away else None)


def test_return_odds_when_everyone_came_back(spark):
    rows = [("a", FIRST, 1, RECEIVED), ("a", FIRST + dt.timedelta(days=4), 1, RECEIVED)]
    found = customers.return_odds(spark.createDataFrame(rows, TABLE_SCHEMAS["purchases"])).collect()
    assert list(map(tuple, found)) == [(4, 1, 1, 0.0, None)]


def test_rolling_customers_grow_day_by_day(spark, scratch):
    purchases = Tables(spark, data_folder("sf0.01")).purchases
    days = purchases.filter("order_date IS NOT NULL").select("customer_id", "order_date").distinct()
    newest = days.agg(F.max("order_date")).first()[0]
    windows = F.explode(F.sequence("order_date", F.least(F.date_add("order_date", 27), F.lit(newest)))).alias("day")
    exact = dict(days.select("customer_id", windows).groupBy("day").agg(F.count_distinct("customer_id")).collect())

    def close(found, wanted):
        estimates = dict(map(tuple, found.collect()))
        return set(estimates) == set(wanted) and all(abs(estimates[d] - n) <= 0.05 * n for d, n in wanted.items())

    assert close(customers.rolling_active_customers(purchases, f"{scratch}/all"), exact)
    middle = dt.datetime(2023, 1, 1)
    early = customers.rolling_active_customers(purchases.filter(F.col("received_at") < middle), f"{scratch}/parts")
    assert early.count() < len(exact)
    assert close(customers.rolling_active_customers(purchases, f"{scratch}/parts"), exact)
    # The second call stored only what had been received since the first.
    versions = spark.read.parquet(f"{scratch}/parts").groupBy("version").agg(F.min("received_upto").alias("upto")).orderBy("version")
    assert versions.collect()[1]["upto"] >= middle - dt.timedelta(days=1)


def test_meal_sets_equal_counting_all_sets(spark):
    rng = random.Random(14)
    lines = []
    for visit in range(300):
        taken = {p for p in range(1, 9) if rng.random() < 0.3} | ({1, 3, 5, 7} if rng.random() < 0.2 else set())
        lines += [(visit, n, None, p, "2024-01-01", "1") for n, p in enumerate([*taken, *taken])]
    lines += [(999, n, None, n, "2024-01-01", "1") for n in range(1, 46)] + [(5, 99, None, 8, "2024-01-01", "0")]
    sets = defaultdict(set)
    for visit, _, _, product, _, quantity in lines:
        if quantity == "1":
            sets[visit].add(product)
    counts = Counter(c for s in sets.values() for size in range(3, 9) for c in combinations(sorted(s & set(range(1, 9))), size))
    raw = spark.createDataFrame(lines, TABLE_SCHEMAS["till_lines"])
    for least in (None, 25):
        want = {c: n for c, n in counts.items() if n >= (least or 10)}
        found = {tuple(r["products"]): r["visits"] for r in visits.meal_sets(raw, least).collect()}
        assert found == want and len(want) > 5
    assert visits.meal_sets(raw.limit(0)).count() == 0
