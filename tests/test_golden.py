"""Hand-worked answers on small tables built here, including odd rows (NULLs, retired products,
padded ids, repeated rows). All names, ids and values below are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwise.plans import backups, checkout, contacts, loyalty, orders
from tillwise.operators import delete_where, insert_with_defaults, merge_by_key, tombstones, update_where
from tillwise.sources import TABLE_SCHEMAS, latest_version, materialize, publish
from tillwise.streaming import current_final_bill, current_stock_allocation, start_stock_allocation
from tillwise.streaming.common import run_to_completion

D = dt.date
T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 1, 2)


def _order(row):
    return tuple((v is not None, v) for v in row)


def rows(df, *cols):
    """The rows as sorted tuples; NULLs sort first."""
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_order)


# --------------------------------------------------------------------------------------------- loyalty


@pytest.fixture(scope="module")
def seed(spark):
    menu = spark.createDataFrame(
        [(1, "dal", 7, "main"), (2, "pho", 9, "soup"), (3, "taco", 4, "snack")], TABLE_SCHEMAS["menu"]
    )
    members = spark.createDataFrame([("K", D(2022, 3, 5)), ("M", D(2022, 3, 8))], TABLE_SCHEMAS["memberships"])
    bought = {
        "K": [(3, 2, 3), (3, 4, 1), (3, 4, 1), (3, 5, 2), (3, 12, 3), (4, 1, 1)],
        "M": [(3, 1, 2), (3, 6, 3), (3, 8, 3), (3, 15, 1)],
        "P": [(3, 3, 2), (3, 3, 1), (3, 20, 2), (3, 21, 1)],
    }
    sales = spark.createDataFrame(
        [(c, D(2022, m, d), p, T0) for c, items in bought.items() for m, d, p in items], TABLE_SCHEMAS["purchases"]
    )
    return sales, menu, members


def test_spend_and_visits(seed):
    sales, menu, members = seed
    assert rows(loyalty.customer_spend(sales, menu), "*") == [("K", 6, 38), ("M", 4, 24), ("P", 4, 32)]
    assert rows(loyalty.member_spend(members, sales, menu), "*") == [("K", 6, 38), ("M", 4, 24)]
    assert rows(loyalty.visit_days(sales), "*") == [("K", 5), ("M", 4), ("P", 3)]


def test_products(seed):
    sales, menu, _ = seed
    assert rows(loyalty.first_purchase(sales, menu), "customer_id", "product_name", "order_date") == [
        ("K", "taco", D(2022, 3, 2)),
        ("M", "pho", D(2022, 3, 1)),
        ("P", "dal", D(2022, 3, 3)),
    ]
    assert rows(loyalty.top_product(sales, menu), "*") == [(1, "dal", 6)]
    assert rows(loyalty.favourite_products(sales), "*") == [("K", 1, 3), ("M", 3, 2), ("P", 1, 2), ("P", 2, 2)]


def test_around_joining(seed):
    sales, menu, members = seed
    assert rows(loyalty.first_after_joining(sales, members), "*") == [("K", 2, D(2022, 3, 5)), ("M", 3, D(2022, 3, 8))]
    assert rows(loyalty.last_up_to_joining(sales, members), "*") == [("K", 2, D(2022, 3, 5)), ("M", 3, D(2022, 3, 8))]
    assert rows(loyalty.last_before_joining(sales, members), "*") == [("K", 1, D(2022, 3, 4)), ("M", 3, D(2022, 3, 6))]
    assert rows(loyalty.spend_before_joining(sales, members, menu), "*") == [("K", 3, 18), ("M", 2, 13)]


def test_points(seed):
    sales, menu, members = seed
    rates = loyalty.product_point_rates(menu, bonus="taco")
    assert rows(rates, "product_id", "points_rate") == [(1, 10), (2, 10), (3, 20)]
    assert rows(loyalty.loyalty_points(sales, menu, bonus="taco"), "*") == [("K", 460, 38), ("M", 320, 24), ("P", 320, 32)]
    # K: tacos 80 + 80, dal before the first week 140, pho in it 180. M: 90 + 80 + 80, and 70 a day too late.
    period = {"bonus": "taco", "start": D(2022, 3, 1), "end": D(2022, 3, 31)}
    assert rows(loyalty.promo_points(sales, menu, members, **period), "*") == [("K", 480), ("M", 320)]
    assert rows(loyalty.promo_points(sales, menu, members, customers=["K"], **period), "*") == [("K", 480)]
    monthly = loyalty.monthly_points_statement(sales, menu, members, bonus="taco")
    march = {r[0]: r[4] for r in rows(monthly.filter(F.col("month") == D(2022, 3, 1)), "*")}
    assert march["K"] == 480 and march["M"] == 320


def test_retention_shows_months_and_cohorts_without_buyers(spark, seed):
    sales, _, _ = seed
    members = spark.createDataFrame(
        [("K", D(2022, 3, 5)), ("M", D(2022, 3, 8)), ("Z", D(2022, 2, 1)), ("Y", D(2022, 9, 1)), ("X", None)],
        TABLE_SCHEMAS["memberships"],
    )
    assert rows(loyalty.member_monthly_retention(sales, members), "*") == [
        (D(2022, 2, 1), 0, 1, 0), (D(2022, 2, 1), 1, 1, 0), (D(2022, 2, 1), 2, 1, 0),
        (D(2022, 3, 1), 0, 2, 2), (D(2022, 3, 1), 1, 2, 1),
        (D(2022, 9, 1), 0, 1, 0),
    ]


def test_odd_purchase_rows(spark, seed):
    _, menu, _ = seed
    # Made-up dirty rows: a padded id, a NULL date, a NULL product, a retired product and a repeated row.
    odd = spark.createDataFrame(
        [
            (" A", D(2021, 1, 1), 1, T0),
            ("A", None, 2, T0),
            ("A", D(2021, 1, 2), None, T0),
            ("A", D(2021, 1, 3), 99, T0),
            ("A", D(2021, 1, 3), 99, T0),
        ],
        TABLE_SCHEMAS["purchases"],
    )
    members = spark.createDataFrame([("A", None), ("Z", D(2021, 1, 1))], TABLE_SCHEMAS["memberships"])
    assert rows(loyalty.customer_spend(odd, menu), "*") == [(" A", 1, 7), ("A", 3, 9)]
    assert rows(loyalty.visit_days(odd), "*") == [(" A", 1), ("A", 2)]
    assert rows(loyalty.member_spend(members, odd, menu), "*") == [("A", 3, 9), ("Z", 0, None)]
    assert rows(loyalty.first_after_joining(odd, members), "*") == []
    flags = rows(loyalty.bonus_week_flags(odd, members), "in_bonus_week")
    assert flags == [(False,)] * 4


# ---------------------------------------------------------------------------------------------- orders


@pytest.fixture(scope="module")
def order_book(spark):
    accounts = spark.createDataFrame(
        [
            (1, "Acme", "FR", Decimal("900.00")),
            (2, "Bolt", "FR", Decimal("900.00")),
            (3, "Cora", "FR", Decimal("500.00")),
            (4, "Dune", "US", Decimal("100.00")),
        ],
        TABLE_SCHEMAS["accounts"],
    )
    headers = spark.createDataFrame(
        [(o, c, D(2024, 1, 1), "Shipped") for o, c in [(10, 1), (11, 1), (12, 2), (13, 2), (14, 3)]],
        TABLE_SCHEMAS["order_headers"],
    )
    lines = spark.createDataFrame(
        [
            (10, 1, "P1", 31, Decimal("2.00")),
            (10, 2, "P2", 30, Decimal("1.50")),
            (11, 1, "P1", 29, Decimal("1.00")),
            (12, 1, "P3", 10, Decimal("5.00")),
            (12, 2, "P4", None, Decimal("3.00")),
        ],
        TABLE_SCHEMAS["order_lines"],
    )
    return accounts, headers, lines


def test_order_totals(order_book):
    a, h, l = order_book
    want = [(1, "Acme", 2, Decimal("136.00")), (2, "Bolt", 1, Decimal("50.00"))]
    assert rows(orders.customer_order_totals(a, h, l), "*") == want
    assert rows(orders.customer_totals_from_lines(a, h, l), "*") == want
    grand = rows(orders.customer_orders_grand_total(a, h, l), "customer_number", "total_orders", "total_amount")
    assert grand == [(1, 2, Decimal("186.00")), (2, 2, Decimal("186.00")), (3, 1, Decimal("186.00")), (4, 0, Decimal("186.00"))]
    own = rows(orders.customer_orders_own_total(a, h, l), "customer_number", "total_orders", "total_amount")
    assert own == [(1, 2, Decimal("136.00")), (2, 2, Decimal("50.00")), (3, 1, None), (4, 0, None)]


def test_credit_ranks(order_book):
    a, _, _ = order_book
    ranks = rows(orders.credit_ranking(a), "customer_name", "row_num", "credit_rank", "credit_dense_rank")
    assert ranks == [("Acme", 1, 1, 1), ("Bolt", 2, 1, 1), ("Cora", 3, 3, 2), ("Dune", 1, 1, 1)]
    assert rows(orders.second_by_credit(a), "customer_name") == [("Bolt",)]


def test_credit_ranks_with_null_country_and_limit(spark):
    # Made-up accounts: a NULL country forms one partition and NULL limits rank after all others.
    a = spark.createDataFrame(
        [(1, "a", None, None), (2, "b", None, Decimal("5.00")), (3, "c", None, None), (4, "d", "fr", Decimal("1.00"))],
        TABLE_SCHEMAS["accounts"],
    )
    ranks = rows(orders.credit_ranking(a), "customer_number", "row_num", "credit_rank", "credit_dense_rank")
    assert ranks == [(1, 2, 2, 2), (2, 1, 1, 1), (3, 3, 2, 2), (4, 1, 1, 1)]


def test_quantity_bands(order_book):
    _, _, l = order_book
    assert rows(orders.quantity_bands(l), "quantity_ordered", "remarks") == sorted(
        [
            (31, "The quantity is greater than 30"),
            (30, "The quantity is 30"),
            (29, "The quantity is under 30"),
            (10, "The quantity is under 30"),
            (None, "The quantity is under 30"),
        ],
        key=_order,
    )


# -------------------------------------------------------------------------------------- synchronisation


@pytest.fixture(scope="module")
def sync_scenario(spark):
    start = spark.createDataFrame(
        [(n, f"user{n}", f"u{n}@example.com", T0) for n in (1, 2, 3)], TABLE_SCHEMAS["contacts"]
    )
    edits = spark.createDataFrame(
        [
            (1, 1, "update", "user1", "new@example.com", T1),
            (2, 2, " DELETE", None, None, T1),
            (3, 4, "insert", "user4", "u4@example.com", T1),
            (3, 4, "insert", "user4", "u4@example.com", T1),
            (4, None, "update", "x", "x", T1),
            (5, 3, "merge", "x", "x", T1),
            (6, 9, "update", "x", "x", T1),
        ],
        TABLE_SCHEMAS["contact_edits"],
    )
    return start, edits


def test_edit_batch(sync_scenario):
    start, edits = sync_scenario
    assert rows(contacts.applied_contacts(start, edits), "*") == [
        (1, "user1", "new@example.com", T1),
        (3, "user3", "u3@example.com", T0),
        (4, "user4", "u4@example.com", T1),
    ]
    assert rows(contacts.contact_tombstones(start, edits), "*") == [(2, "user2", "u2@example.com", T1)]
    assert rows(contacts.edit_batch_validation(start, edits), "edit_id", "reason") == [
        (4, "null_cid"), (5, "bad_op"), (6, "missing_target")
    ]


def test_delete_insert_delete_gives_two_tombstones(spark):
    start = spark.createDataFrame([(7, "n", "e", T0)], TABLE_SCHEMAS["contacts"])
    later = [T1 + dt.timedelta(hours=h) for h in range(4)]
    edits = spark.createDataFrame(
        [
            (13, 7, "delete", None, None, later[2]),
            (10, 7, "delete", None, None, later[0]),
            (11, 7, "insert", "m", "f", later[1]),
            (12, 7, "insert", "z", "z", later[1]),
        ],
        TABLE_SCHEMAS["contact_edits"],
    )
    assert rows(contacts.contact_tombstones(start, edits), "*") == [(7, "m", "f", later[2]), (7, "n", "e", later[0])]
    assert rows(contacts.edit_batch_validation(start, edits), "edit_id", "reason") == [(12, "insert_existing")]
    assert rows(contacts.applied_contacts(start, edits), "*") == []


def test_backup_sync(spark, sync_scenario, scratch):
    start, edits = sync_scenario
    report = contacts.contact_backup_sync(start, edits, scratch)
    assert rows(report, "cid", "action") == [(1, "update"), (2, "delete"), (3, "update"), (4, "insert")]
    backup = latest_version(spark, f"{scratch}/backup")
    assert rows(backup, "*") == rows(contacts.applied_contacts(start, edits), "*")
    again = contacts.sync_actions(backup, backup)
    assert {r[0] for r in rows(again, "action")} == {"update"}


def test_backup_is_merged_into_by_every_run(spark, sync_scenario, scratch):
    start, edits = sync_scenario
    contacts.contact_backup_sync(start, edits, scratch)
    after = latest_version(spark, f"{scratch}/contacts")
    later = spark.createDataFrame([(9, 1, "delete", None, None, T1)], TABLE_SCHEMAS["contact_edits"])
    report = contacts.contact_backup_sync(after, later, scratch)
    assert rows(report, "cid", "action") == [(1, "delete"), (3, "update"), (4, "update")]
    assert rows(latest_version(spark, f"{scratch}/backup"), "cid") == [(3,), (4,)]


def test_daily_sync_goes_on_after_the_last_finished_day(spark, sync_scenario, scratch, monkeypatch):
    start, edits = sync_scenario
    T2 = T1 + dt.timedelta(days=1, hours=23)
    later = [(7, 1, "delete", None, None, T2), (8, 3, "update", "user3", "u3@example.com", T2), (9, 8, "delete", None, None, T2)]
    edits = edits.unionByName(spark.createDataFrame(later, TABLE_SCHEMAS["contact_edits"]))
    first, second = (T1.date(), 2, 1, 1, 1, 3), (T2.date(), 2, 1, 0, 1, 2)

    commit, committed = backups.commit_version, []

    def commit_one_day(*args):
        if committed:
            raise OSError("made-up failure on the second day")
        committed.append(args)
        return commit(*args)

    monkeypatch.setattr(backups, "commit_version", commit_one_day)
    with pytest.raises(OSError):
        backups.contact_daily_backup_sync(start, edits, scratch)
    assert rows(backups.stored_backup(spark, scratch), "cid") == [(1,), (3,), (4,)]
    monkeypatch.undo()
    for _ in range(2):
        assert rows(backups.contact_daily_backup_sync(start, edits, scratch), "*") == [first, second]
        assert rows(backups.stored_backup(spark, scratch), "*") == rows(contacts.applied_contacts(start, edits), "*")
    assert rows(latest_version(spark, f"{scratch}/quarantine"), "edit_id", "reason") == [(4, "null_cid"), (5, "bad_op")]


def test_late_edits_reach_the_backup(spark, sync_scenario, scratch):
    start, edits = sync_scenario
    T2, T3 = T1 + dt.timedelta(days=1), T1 + dt.timedelta(days=2)
    late = [(20, 3, "delete", None, None, T1), (21, 4, "update", "late", None, T1), (22, 6, "insert", "six", None, T2)]
    new = [(23, 4, "update", "newest", "n", T3)]
    late, new = (spark.createDataFrame(r, TABLE_SCHEMAS["contact_edits"]) for r in (late, new))

    def days(seen):
        return rows(backups.contact_daily_backup_sync(start, seen, scratch), "sync_date", "backup_rows")

    def restored(day):
        return rows(backups.contact_backup_restore(spark, scratch, day, f"{scratch}/restored"), "*")

    assert days(edits) == [(T1.date(), 3)]
    on_time = restored(T1.date())
    # The next day takes up what came late for the day before.
    seen = edits.unionByName(late)
    assert days(seen) == [(T1.date(), 3), (T2.date(), 3)]
    assert restored(T2.date()) == rows(contacts.applied_contacts(start, seen), "*")
    assert restored(T1.date()) == on_time and restored(T0.date()) == rows(start, "*")
    seen = seen.unionByName(new)
    assert days(seen) == [(T1.date(), 3), (T2.date(), 3), (T3.date(), 3)]
    # Without a next day, the last one is backed up again.
    again = seen.unionByName(spark.createDataFrame([(24, 1, "delete", None, None, T2)], edits.schema))
    assert days(again) == [(T1.date(), 3), (T2.date(), 3), (T3.date(), 2)]
    assert restored(T3.date()) == rows(contacts.applied_contacts(start, again), "*")
    assert restored(T2.date()) == rows(contacts.applied_contacts(start, edits.unionByName(late)), "*")


def test_daily_sync_of_an_empty_table(spark, scratch):
    nobody = spark.createDataFrame([], TABLE_SCHEMAS["contacts"])
    edits = spark.createDataFrame([(1, 5, "delete", None, None, T1)], TABLE_SCHEMAS["contact_edits"])
    assert rows(backups.contact_daily_backup_sync(nobody, edits, scratch), "*") == [(T1.date(), 0, 0, 0, 0, 0)]
    assert rows(backups.contact_daily_backup_sync(nobody, edits.limit(0), f"{scratch}/none"), "*") == []


def test_an_empty_table_reads_back(spark, scratch):
    publish(spark.createDataFrame([], TABLE_SCHEMAS["contacts"]), f"{scratch}/none")
    found = latest_version(spark, f"{scratch}/none")
    assert found.count() == 0 and found.columns == ["cid", "name", "email", "last_change"]


def test_merge_rejects_repeated_keys(spark, sync_scenario):
    start, _ = sync_scenario
    with pytest.raises(ValueError):
        contacts.sync_actions(start.unionByName(start), start)


# -------------------------------------------------------------------------------------------- checkout


@pytest.fixture(scope="module")
def shop(spark):
    stock = spark.createDataFrame(
        [("Oat milk", 4, 10), ("Crème", 7, 1), ("Rye bread", 12, 5), ("Eggs", 2, 0)], TABLE_SCHEMAS["store_stock"]
    )
    typed = [
        (1, 1, "oat milk", "7"), (1, 2, "OAT MILK", "5"), (1, 3, "Oat Milk", "3"), (1, 4, "candle", None),
        (1, 5, "rye bread", "2"), (1, 6, "dONE", None), (1, 7, "rye bread", "1"),
        (2, 1, "crème", "2"), (2, 2, "CRÈME", "-1"), (2, 3, "crème", "2"), (2, 4, "eggs", "0"),
        (2, 5, " rye bread", "1"),
        (4, 1, "rye bread", "1"), (4, 1, "rye bread", "1"),
        (5, 1, "eggs", "one"), (5, 2, "rye bread", " +5 "), (5, 3, "rye bread", "1\n"),
    ]
    requests = spark.createDataFrame([(*r, T0) for r in typed], TABLE_SCHEMAS["cart_requests"])
    shoppers = spark.createDataFrame(
        [(s, f"shopper{s}", f"lane {s}", d) for s, d in [(1, "12"), (2, "16"), (3, "30"), (4, "31"), (5, "15"), (6, "near")]],
        TABLE_SCHEMAS["shoppers"],
    )
    return stock, requests, shoppers


def test_allocation(shop):
    stock, requests, _ = shop
    got = rows(checkout.stock_allocation(requests, stock), "session_id", "seq", "status", "stock_after")
    assert got == [
        (1, 1, "accepted", 3), (1, 2, "insufficient_stock", 3), (1, 3, "accepted", 0), (1, 4, "not_found", None),
        (1, 5, "accepted", 3),
        (2, 1, "insufficient_stock", 1), (2, 2, "accepted", 2), (2, 3, "accepted", 0), (2, 4, "accepted", 0),
        (2, 5, "not_found", None),
        (4, 1, "accepted", 4),
        (5, 1, "invalid_quantity", None), (5, 2, "accepted", 0), (5, 3, "invalid_quantity", None),
    ]


def test_carts_and_bills(shop):
    stock, requests, shoppers = shop
    decisions = checkout.stock_allocation(requests, stock)
    lines = checkout.cart_lines(decisions, stock)
    assert rows(lines, "session_id", "line_no", "item", "quantity", "amount") == [
        (1, 1, "Oat milk", 10, 40), (1, 2, "Rye bread", 2, 24),
        (2, 1, "Crème", 1, 7), (2, 2, "Eggs", 0, 0),
        (4, 1, "Rye bread", 1, 12),
        (5, 1, "Rye bread", 5, 60),
    ]
    bills = checkout.final_bill(shoppers, lines)
    assert rows(bills, "session_id", "subtotal", "delivery_fee", "total") == [
        (1, 64, 50, 114), (2, 7, 100, 107), (3, 0, 100, 100), (5, 60, 50, 110)
    ]
    assert rows(checkout.undeliverable_sessions(shoppers), "session_id", "distance_km") == [(4, 31), (6, None)]
    text = rows(checkout.bill_line_text(shoppers, lines), "*")
    assert text[0] == (1, 1, "Oat milk - 10 pcs - Rs 4 each")
    assert all(r[0] != 4 for r in text)
    remaining = rows(checkout.remaining_stock(decisions, stock), "*")
    assert remaining == [
        (1, "Oat milk", 0), (1, "Rye bread", 3), (2, "Crème", 0), (2, "Eggs", 0), (4, "Rye bread", 4),
        (5, "Eggs", 0), (5, "Rye bread", 0),
    ]


def test_summaries_of_the_shop(shop):
    stock, requests, shoppers = shop
    decisions = checkout.stock_allocation(requests, stock)
    assert rows(checkout.catalog_listing(stock), "*") == [
        ("Crème", 7, 1), ("Eggs", 2, 0), ("Oat milk", 4, 10), ("Rye bread", 12, 5)
    ]
    # item, valid, accepted and refused requests, units, sessions, revenue
    assert rows(checkout.item_demand_summary(decisions, stock), "*") == [
        ("Crème", 3, 2, 1, 1, 1, 7), ("Eggs", 1, 1, 0, 0, 1, 0), ("Oat milk", 3, 2, 1, 10, 1, 40),
        ("Rye bread", 3, 3, 0, 8, 3, 96),
    ]
    bills = checkout.final_bill(shoppers, checkout.cart_lines(decisions, stock))
    # session, typed, finished, kept, not found, bad quantity, accepted, refused, billed
    assert rows(checkout.session_funnel(requests, decisions, bills), "*") == [
        (1, 7, True, 5, 1, 0, 3, 1, True), (2, 5, False, 5, 1, 0, 3, 1, True), (4, 1, False, 1, 0, 0, 1, 0, False),
        (5, 3, False, 3, 0, 2, 1, 0, True),
    ]


@pytest.mark.parametrize("typed", ["-999999999999999999", "-9223372036854775808"])
def test_a_huge_typed_quantity_harms_no_other_session(spark, shop, scratch, typed):
    stock, requests, shoppers = shop
    more = spark.createDataFrame(
        [(3, 1, "rye bread", typed, T0), (3, 2, "rye bread", typed, T0), (3, 3, "oat milk", "1", T0)], requests.schema
    )
    both = requests.unionByName(more)
    least = -(2**63)
    units = 2 * int(typed)

    def others(df, column="session_id"):
        return [r for r in rows(df, "*") if r[df.columns.index(column)] != 3]

    decided, before = checkout.stock_allocation(both, stock), checkout.stock_allocation(requests, stock)
    lines, lines_before = checkout.cart_lines(decided, stock), checkout.cart_lines(before, stock)
    bills = checkout.final_bill(shoppers, lines)
    assert others(lines) == rows(lines_before, "*")
    assert others(bills) == others(checkout.final_bill(shoppers, lines_before))
    assert others(checkout.remaining_stock(decided, stock)) == rows(checkout.remaining_stock(before, stock), "*")
    own = [r for r in rows(lines, "session_id", "item", "quantity", "amount") if r[0] == 3]
    assert own == [(3, "Oat milk", 1, 4), (3, "Rye bread", max(units, least), least)]
    assert rows(bills.filter("session_id = 3"), "subtotal", "total") == [(least + 4, least + 104)]
    summary = {r[0]: r[4:] for r in rows(checkout.item_demand_summary(decided, stock), "*")}
    assert summary["Rye bread"] == (max(units + 8, least), 4, least) and summary["Oat milk"] == (11, 2, 44)

    both.write.parquet(f"{scratch}/in/cart_requests.parquet")
    run_to_completion(start_stock_allocation(spark, f"{scratch}/in", stock, f"{scratch}/a"))
    assert rows(current_stock_allocation(spark, f"{scratch}/a"), "*") == rows(decided, "*")
    assert rows(current_final_bill(spark, f"{scratch}/a", shoppers, stock), "*") == rows(bills, "*")


def test_table_change_operators_replay_the_sync_exercise(spark, scratch):
    """Insert three rows with a default stamp, back them up, update, delete, insert, then merge."""
    schema = TABLE_SCHEMAS["contacts"]
    empty = spark.createDataFrame([], schema)
    seeded = insert_with_defaults(
        empty,
        spark.createDataFrame([(n, f"user{n}", f"u{n}@example.com") for n in (1, 2, 3)], "cid BIGINT, name STRING, email STRING"),
        {"last_change": F.lit(T0)},
    )
    publish(seeded, f"{scratch}/backup")
    backup = latest_version(spark, f"{scratch}/backup")
    changed = update_where(
        seeded, F.col("cid") == 1, {"email": F.lit("new@example.com")}, touch="last_change", now=F.lit(T1)
    )
    removed = tombstones(changed, F.col("cid") == 2, "last_change", F.lit(T1))
    changed = delete_where(changed, F.col("cid") == 2)
    changed = insert_with_defaults(
        changed, spark.createDataFrame([(4, "user4", "u4@example.com")], "cid BIGINT, name STRING, email STRING"),
        {"last_change": F.lit(T1)},
    )
    assert rows(removed, "cid", "last_change") == [(2, T1)]
    assert rows(backup, "cid", "email") == [(1, "u1@example.com"), (2, "u2@example.com"), (3, "u3@example.com")]
    merged = merge_by_key(backup, changed, "cid")
    assert rows(merged, "cid", "email", "last_change", "action") == [
        (1, "new@example.com", T1, "update"),
        (2, "u2@example.com", T0, "delete"),
        (3, "u3@example.com", T0, "update"),
        (4, "u4@example.com", T1, "insert"),
    ]
    snapshot = materialize(changed, "current_contacts")
    assert rows(spark.table("current_contacts"), "cid") == [(1,), (3,), (4,)]
    assert snapshot.count() == 3


def test_selected_column_merge_keeps_unlisted_columns(spark):
    target = spark.createDataFrame([(1, "tea", 3, "old"), (2, "bun", 4, "old")], "product_id INT, product_name STRING, price INT, note STRING")
    source = spark.createDataFrame([(1, "chai", None, "new"), (3, "pie", 6, "new")], "product_id INT, product_name STRING, price INT, note STRING")
    merged = merge_by_key(target, source, "product_id", update_columns=["product_name", "price"])
    assert rows(merged.filter("action != 'delete'"), "product_id", "product_name", "price", "note") == [
        (1, "chai", None, "old"),
        (3, "pie", 6, None),
    ]
