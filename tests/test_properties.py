"""Laws that must hold whatever the data: generated inputs checked against brute-force answers, and
identities between queries on the shared tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_folder
from tillwise.operators import merge_by_key
from tillwise.plans import checkout, orders
from tillwise.sources import Tables

FOLDER = data_folder("sf0.01")

requests_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.sampled_from(["a", "b"]), st.integers(-3, 12)), min_size=1, max_size=40
)


def brute_force(reqs, opening):
    """Walk each (group, item) in order, the way a clerk would, with a dict of remaining stock."""
    left = {}
    out = {}
    for i, (group, item, qty) in enumerate(reqs):
        remaining = left.get((group, item), opening[item])
        if qty <= remaining:
            remaining -= qty
            out[i] = ("accepted", remaining)
        else:
            out[i] = ("insufficient_stock", remaining)
        left[(group, item)] = remaining
    return out


def test_stock_never_negative_and_accounts_balance(spark):
    t = Tables(spark, FOLDER)
    decisions = checkout.stock_allocation(t.cart_requests, t.store_stock)
    assert decisions.filter(F.col("stock_after") < 0).count() == 0
    remaining = checkout.remaining_stock(decisions, t.store_stock)
    last = (
        decisions.filter(F.col("stock_after").isNotNull())
        .groupBy("session_id", "item")
        .agg(F.max_by("stock_after", "seq").alias("last"))
    )
    mismatched = remaining.join(last, ["session_id", "item"]).filter(F.col("remaining") != F.col("last"))
    assert mismatched.count() == 0


def test_order_totals_agree_three_ways(spark):
    t = Tables(spark, FOLDER)
    a, h, l = t.accounts, t.order_headers, t.order_lines
    direct = orders.customer_order_totals(a, h, l)
    via_lines = orders.customer_totals_from_lines(a, h, l).withColumnRenamed("total_amount_sum", "total_amount")
    assert direct.exceptAll(via_lines).count() == 0 and via_lines.exceptAll(direct).count() == 0
    own = orders.customer_orders_own_total(a, h, l).agg(F.sum("total_amount")).first()[0]
    grand = orders.customer_orders_grand_total(a, h, l).select("total_amount").first()[0]
    strays = (
        h.join(a.select("customer_number"), "customer_number", "left_anti")
        .join(l, "order_number")
        .agg(F.sum(F.col("quantity_ordered") * F.col("price_each")))
        .first()[0]
    )
    assert own + (strays or 0) == grand


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    target=st.dictionaries(st.integers(0, 8), st.one_of(st.none(), st.text("ab", max_size=3)), max_size=6),
    source=st.dictionaries(st.integers(0, 8), st.one_of(st.none(), st.text("ab", max_size=3)), max_size=6),
)
def test_full_merge_equals_source_and_is_idempotent(spark, target, source):
    schema = "k INT, v STRING"
    t = spark.createDataFrame(list(target.items()), schema)
    s = spark.createDataFrame(list(source.items()), schema)
    merged = merge_by_key(t, s, "k")
    actions = {r["k"]: r["action"] for r in merged.collect()}
    assert actions == {
        k: "update" if k in target and k in source else "insert" if k in source else "delete"
        for k in set(target) | set(source)
    }
    kept = merged.filter(F.col("action") != "delete").drop("action")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(source.items(), key=str)
    again = merge_by_key(kept, s, "k")
    assert {r["action"] for r in again.collect()} <= {"update"}


def test_results_survive_repartitioning(spark):
    t = Tables(spark, FOLDER)
    once = checkout.stock_allocation(t.cart_requests, t.store_stock)
    shuffled = checkout.stock_allocation(t.cart_requests.repartition(7, "seq"), t.store_stock)
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0


def test_dates_are_whole_days(spark):
    t = Tables(spark, FOLDER)
    assert dict(t.purchases.dtypes)["order_date"] == "date"
    assert isinstance(t.purchases.select("order_date").dropna().first()[0], dt.date)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    accounts=st.lists(
        st.tuples(st.sampled_from(["fr", "us", None]), st.one_of(st.none(), st.sampled_from([1, 2, 3]))),
        min_size=1,
        max_size=60,
    ),
)
def test_ranks_equal_a_sorted_walk(spark, accounts):
    from tillwise.operators import ranks_by_value

    df = spark.createDataFrame(
        [(n, c, v) for n, (c, v) in enumerate(accounts)], "id BIGINT, country STRING, v INT"
    )
    got = {
        r["id"]: (r["row_num"], r["rank"], r["dense_rank"])
        for r in ranks_by_value(df, "country", "v", "id").collect()
    }
    want = {}
    for country in {c for c, _ in accounts}:
        members = sorted(
            [(n, v) for n, (c, v) in enumerate(accounts) if c == country],
            key=lambda nv: (nv[1] is None, -(nv[1] or 0), nv[0]),
        )
        values = [v for _, v in members]
        for pos, (n, v) in enumerate(members, start=1):
            higher = [w for w in values if (v is None and w is not None) or (w is not None and v is not None and w > v)]
            want[n] = (pos, len(higher) + 1, len(set(higher)) + 1)
    assert got == want


edit_strategy = st.lists(
    st.tuples(
        st.integers(0, 3),
        st.sampled_from(["insert", "update", "delete"]),
        st.integers(0, 5),
        st.sampled_from(["a", "b", None]),
    ),
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edits=edit_strategy, start_keys=st.sets(st.integers(0, 3), max_size=4))
def test_edit_replay_equals_a_step_by_step_walk(spark, edits, start_keys):
    from tillwise.operators import apply_edits, replay_edits

    t0 = dt.datetime(2024, 1, 1)
    snapshot_rows = [(k, f"n{k}", t0) for k in sorted(start_keys)]
    edit_rows = [(i, k, op, v, t0 + dt.timedelta(hours=h)) for i, (k, op, h, v) in enumerate(edits)]
    snapshot = spark.createDataFrame(snapshot_rows, "k INT, v STRING, ts TIMESTAMP")
    log = spark.createDataFrame(edit_rows, "id INT, k INT, op STRING, v STRING, at TIMESTAMP")

    state = {k: (v, ts) for k, v, ts in snapshot_rows}
    tombs, no_effect = [], []
    for i, k, op, v, at in sorted(edit_rows, key=lambda r: (r[4], r[0])):
        present = k in state
        if op == "insert" and not present:
            state[k] = (v, at)
        elif op == "update" and present:
            state[k] = (v, at)
        elif op == "delete" and present:
            tombs.append((k, state.pop(k)[0], at))
        else:
            no_effect.append(i)

    final = apply_edits(snapshot, log, "k", ["v"], "ts", "at", "id")
    assert sorted(map(tuple, final.collect())) == sorted((k, v, ts) for k, (v, ts) in state.items())
    replay = replay_edits(snapshot, log, "k", ["v"], "ts", "at", "id")
    got_tombs = replay.filter("_is_edit AND _op = 'delete' AND _effective").select("k", "_held.v", "at").collect()
    assert sorted(map(tuple, got_tombs), key=str) == sorted(tombs, key=str)
    got_no_effect = replay.filter("_is_edit AND NOT _effective").select("id").collect()
    assert sorted(r[0] for r in got_no_effect) == sorted(no_effect)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    events=st.lists(
        st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 9)), st.one_of(st.none(), st.integers(1, 5))),
        max_size=30,
    ),
    anchors=st.dictionaries(st.integers(0, 4), st.one_of(st.none(), st.integers(0, 9)), max_size=5),
    direction=st.sampled_from(["after", "before"]),
    inclusive=st.booleans(),
)
def test_nearest_event_equals_brute_force(spark, events, anchors, direction, inclusive):
    from tillwise.operators import nearest_event

    base = dt.date(2021, 1, 1)

    def day(d):
        return None if d is None else base + dt.timedelta(days=d)

    ev = spark.createDataFrame([(k, day(t), v) for k, t, v in events], "k INT, t DATE, v INT")
    an = spark.createDataFrame([(k, day(a)) for k, a in anchors.items()], "k INT, a DATE")
    got = {r["k"]: (r["t"], r["v"]) for r in nearest_event(ev, an, "k", "t", "a", "v", direction, inclusive).collect()}

    want = {}
    for k, a in anchors.items():
        if a is None:
            continue
        ok = [
            (t, v)
            for kk, t, v in events
            if kk == k and t is not None and v is not None
            and ((t > a or (inclusive and t == a)) if direction == "after" else (t < a or (inclusive and t == a)))
        ]
        if ok:
            best_t = min(t for t, _ in ok) if direction == "after" else max(t for t, _ in ok)
            want[k] = (day(best_t), min(v for t, v in ok if t == best_t))
    assert got == want
