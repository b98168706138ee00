"""Hand-worked answers of the reports and audits. All names, ids and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.test_golden import rows
from tillwise.plans import contacts, loyalty, menu, orders, sales
from tillwise.sources import TABLE_SCHEMAS


def march(day, month=3):
    return dt.date(2022, month, day)


@pytest.fixture(scope="module")
def tables(spark):
    """Purchases, menu and memberships; product 99 is on no menu and product 3 has no price."""
    bought = [
        ("K", march(4), 1, march(4)),
        ("K", march(5), 1, march(6)),
        ("K", march(11), 4, march(15)),
        ("K", march(12), 4, march(20, 4)),
        ("K", march(12), 3, march(12)),
        ("M", march(7), 2, march(10)),
        ("M", None, 2, march(10)),
        ("M", march(7), 99, march(7)),
        (" k", march(5), 99, march(5)),
        (" k", march(5), 99, march(5)),
        ("zz", march(6), None, march(6)),
    ]
    at_noon = [(*sale, dt.datetime.combine(received, dt.time(12))) for *sale, received in bought]
    dishes = [(1, "dal", 7, "main"), (2, "pho", 9, "soup"), (3, "taco", None, "snack"), (4, "gyoza", 5, "snack")]
    members = [("K", march(5)), ("M", None), ("Q", march(1))]
    return (
        spark.createDataFrame(at_noon, TABLE_SCHEMAS["purchases"]),
        spark.createDataFrame(dishes, TABLE_SCHEMAS["menu"]),
        spark.createDataFrame(members, TABLE_SCHEMAS["memberships"]),
    )


def test_ids_and_products_that_do_not_match(tables):
    purchases, dishes, members = tables
    assert rows(sales.orphan_purchases(purchases, dishes), "*") == [(99, 3, 2, march(5), march(7))]
    assert rows(sales.customer_id_variants(purchases, members), "*") == [(" k", "K", 2, True), ("zz", "ZZ", 1, False)]


def test_arrival_lag(tables):
    assert rows(sales.purchase_arrival_lag(tables[0]), "*") == [
        (march(1), "1-3", 2), (march(1), "4-30", 1), (march(1), "same_day", 6), (march(1), "unknown_date", 1),
        (march(1, 4), "over_30", 1),
    ]


def test_visits_and_products_of_each_customer(tables):
    purchases = tables[0]
    assert rows(loyalty.customer_visit_dates(purchases), "*") == [
        (" k", march(5)), ("K", march(4)), ("K", march(5)), ("K", march(11)), ("K", march(12)), ("M", None), ("M", march(7)),
        ("zz", march(6)),
    ]
    assert rows(loyalty.customer_product_counts(purchases), "*") == [
        (" k", 99, 2), ("K", 1, 2), ("K", 3, 1), ("K", 4, 2), ("M", 2, 2), ("M", 99, 1)
    ]


def test_points_of_each_purchase(tables):
    # The first week of K runs from the 5th to the 11th; gyoza always earns double points.
    assert rows(loyalty.points_ledger(*tables), "*") == [
        ("K", march(4), 1, 7, 10, 70), ("K", march(5), 1, 7, 20, 140), ("K", march(11), 4, 5, 20, 100),
        ("K", march(12), 3, None, 10, None), ("K", march(12), 4, 5, 20, 100),
        ("M", None, 2, 9, 10, 90), ("M", march(7), 2, 9, 10, 90),
    ]


def test_members_before_and_after_joining(tables):
    assert rows(loyalty.member_conversion_summary(*tables), "*") == [
        ("K", march(5), 1, 7, 4, 17), ("Q", march(1), 0, None, 0, None)
    ]


def test_profile_of_each_buyer(tables):
    # id, items, spend, days, first and last day, member, joined, points, favourite product
    assert rows(loyalty.customer_loyalty_profile(*tables), "*") == [
        (" k", 2, None, 1, march(5), march(5), False, None, None, 99),
        ("K", 5, 24, 4, march(4), march(12), True, march(5), 340, 1),
        ("M", 3, 18, 1, march(7), march(7), True, None, 180, 2),
        ("zz", 0, None, 1, march(6), march(6), False, None, None, None),
    ]


def test_order_lines_with_problems(spark):
    headers = spark.createDataFrame(
        [(10, 1, march(1), "Shipped"), (11, None, None, "On Hold"), (12, 2, march(2), None)], TABLE_SCHEMAS["order_headers"]
    )
    good, unknown = (10, 1, "P1", 5, Decimal("2.00")), (10, 2, "P1", None, Decimal("1.00"))
    lines = spark.createDataFrame([good, good, good, unknown, unknown, (99, 1, "P1", 1, None)], TABLE_SCHEMAS["order_lines"])
    assert rows(orders.orders_without_lines(headers, lines), "*") == [(11, None, None, "On Hold"), (12, 2, march(2), None)]
    assert rows(orders.order_lines_audit(lines, headers), "*") == [
        ("null_price", 1), ("null_quantity", 2), ("orphan_order", 1), ("repeated_row", 3)
    ]


def test_best_accounts_of_each_country(spark):
    amounts = {1: ("FR", 10), 2: ("FR", 30), 3: ("FR", 10), 4: (None, 5), 5: (None, 7), 6: ("US", None)}
    accounts = [(n, f"Firm {n}", country, None) for n, (country, _) in amounts.items()]
    headers = [(n * 10, n, march(1), "Shipped") for n in amounts]
    lines = [(n * 10, 1, "P1", 1, Decimal(amount)) for n, (_, amount) in amounts.items() if amount]
    book = [
        spark.createDataFrame(data, TABLE_SCHEMAS[name])
        for name, data in (("accounts", accounts), ("order_headers", headers), ("order_lines", lines))
    ]
    found = orders.top_customers_by_country(*book, k=2)
    assert rows(found, "country", "position", "customer_number", "total_amount") == [
        (None, 1, 5, 7), (None, 2, 4, 5), ("FR", 1, 2, 30), ("FR", 2, 1, 10)
    ]


def test_contacts_that_break_rules(spark):
    people = [(1, "x" * 20, None), (2, "x" * 21, "e" * 31), (3, "ok", "e" * 30), (3, "ø" * 21, None), (None, "a", None)]
    table = spark.createDataFrame([(*p, None) for p in people], TABLE_SCHEMAS["contacts"])
    assert rows(contacts.contact_constraint_violations(table), "*") == [
        (None, "null_key", 1), (2, "email_too_long", 1), (2, "name_too_long", 1), (3, "duplicate_key", 2), (3, "name_too_long", 1)
    ]


def test_feed_changes_the_menu(spark, tables, scratch):
    sent = dt.datetime(2022, 3, 1)
    feed = [(1, "dal", "7", "main", sent), (2, "pho ga", "9", "noodles", sent), (5, "bao", "3", "snack", sent)]
    feed = spark.createDataFrame(feed, TABLE_SCHEMAS["menu_feed"])
    assert rows(menu.menu_feed_merge(tables[1], feed, scratch), "*") == [
        (1, "dal", 7, "main", "update"), (2, "pho ga", 9, "soup", "update"), (3, "taco", None, "snack", "delete"),
        (4, "gyoza", 5, "snack", "delete"), (5, "bao", 3, None, "insert"),
    ]
    assert rows(menu.menu_price_changes(tables[1], feed), "*") == [(2, "pho", "pho ga", 9, 9, 0)]
