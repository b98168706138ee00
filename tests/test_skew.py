"""Skewed inputs built here: one customer holds a third of all purchases, one country most accounts, and
one credit limit a large block of ties. Results must still equal the SQL statements exactly. All ids,
names and values are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows
from tillwise.plans import loyalty, orders
from tillwise.sources import Tables

START = dt.date(2021, 1, 1)


@pytest.fixture(scope="module")
def skewed_folder(tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("skewed"))
    rng = np.random.default_rng(7)
    n = 30_000
    hot = rng.random(n) < 1 / 3
    customers = np.where(hot, "C0000000001", [f"C{i:010d}" for i in rng.integers(2, 400, n)])
    days = rng.integers(0, 120, n)
    products = rng.integers(1, 25, n)
    order_dates = [None if i % 97 == 0 else START + dt.timedelta(days=int(d)) for i, d in enumerate(days)]
    product_ids = [None if i % 89 == 0 else int(p) for i, p in enumerate(products)]
    received = [dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)] * n
    pq.write_table(
        pa.table(
            {
                "customer_id": pa.array(customers.tolist(), pa.string()),
                "order_date": pa.array(order_dates, pa.date32()),
                "product_id": pa.array(product_ids, pa.int64()),
                "received_at": pa.array(received, pa.timestamp("us", tz="UTC")),
            }
        ),
        os.path.join(folder, "purchases.parquet"),
    )
    names = ["gyoza" if p % 5 == 0 else f"dish{p}" for p in range(1, 21)]
    pq.write_table(
        pa.table(
            {
                "product_id": pa.array(list(range(1, 21)), pa.int64()),
                "product_name": pa.array(names, pa.string()),
                "price": pa.array([None if p == 7 else p * 3 for p in range(1, 21)], pa.int32()),
                "category": pa.array(["main"] * 20, pa.string()),
            }
        ),
        os.path.join(folder, "menu.parquet"),
    )
    members = [f"C{i:010d}" for i in range(1, 400, 2)]
    joins = [None if i % 13 == 0 else START + dt.timedelta(days=int(10 + i % 60)) for i in range(len(members))]
    pq.write_table(
        pa.table({"customer_id": pa.array(members, pa.string()), "join_date": pa.array(joins, pa.date32())}),
        os.path.join(folder, "memberships.parquet"),
    )
    m = 5_000
    countries = np.where(rng.random(m) < 0.8, "FR", rng.choice(["US", "us", "DE "], m))
    limits = np.where(rng.random(m) < 0.6, 150000, rng.integers(0, 300, m) * 500)
    pq.write_table(
        pa.table(
            {
                "customer_number": pa.array(rng.permutation(m).astype("int64") + 1000, pa.int64()),
                "customer_name": pa.array([f"acct{i}" for i in range(m)], pa.string()),
                "country": pa.array([None if i % 211 == 0 else c for i, c in enumerate(countries)], pa.string()),
                "credit_limit": pa.array(
                    [None if i % 101 == 0 else Decimal(int(v)).quantize(Decimal("0.01")) for i, v in enumerate(limits)],
                    pa.decimal128(12, 2),
                ),
            }
        ),
        os.path.join(folder, "accounts.parquet"),
    )
    return folder


QUERIES = [
    (loyalty.run_customer_spend, loyalty.CUSTOMER_SPEND_SQL),
    (loyalty.run_visit_days, loyalty.VISIT_DAYS_SQL),
    (loyalty.run_first_purchase, loyalty.FIRST_PURCHASE_SQL),
    (loyalty.run_favourite_products, loyalty.FAVOURITE_PRODUCTS_SQL),
    (loyalty.run_first_after_joining, loyalty.FIRST_AFTER_JOINING_SQL),
    (loyalty.run_last_before_joining, loyalty.LAST_BEFORE_JOINING_SQL),
    (loyalty.run_spend_before_joining, loyalty.SPEND_BEFORE_JOINING_SQL),
    (loyalty.run_bonus_week_flags, loyalty.BONUS_WEEK_FLAGS_SQL),
    (loyalty.run_points_ledger, loyalty.POINTS_LEDGER_SQL),
    (loyalty.run_monthly_points_statement, loyalty.MONTHLY_POINTS_STATEMENT_SQL),
    (loyalty.run_customer_loyalty_profile, loyalty.CUSTOMER_LOYALTY_PROFILE_SQL),
    (loyalty.run_member_conversion_summary, loyalty.MEMBER_CONVERSION_SUMMARY_SQL),
]


@pytest.mark.parametrize("run, sql", QUERIES, ids=[r.__name__.removeprefix("run_") for r, _ in QUERIES])
def test_hot_customer(spark, skewed_folder, run, sql):
    assert_same_rows(run(spark, skewed_folder), skewed_folder, sql)


def test_big_tie_block_ranks(spark, skewed_folder):
    accounts = Tables(spark, skewed_folder).accounts
    assert_same_rows(orders.credit_ranking(accounts), skewed_folder, orders.CREDIT_RANKING_SQL)


def test_second_row_in_a_dominant_country(spark, skewed_folder):
    assert_same_rows(orders.second_by_credit(Tables(spark, skewed_folder).accounts), skewed_folder, orders.SECOND_BY_CREDIT_SQL)
