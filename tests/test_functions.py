"""Column functions on typed text: what reads as a whole number, fee tiers, canonical ids, bill lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwise.functions import bill_line_text, canonical_customer_id, delivery_fee, parse_whole_number

WHOLE_NUMBERS = [
    ("7", 7),
    (" 14 ", 14),
    ("+9", 9),
    ("-3", -3),
    ("007", 7),
    ("-0", 0),
    ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None),
    ("1,000", None),
    ("2.5", None),
    ("two", None),
    ("", None),
    ("  ", None),
    ("+", None),
    ("5 km", None),
    ("\t5", None),
    ("٣", None),
    ("１２", None),
    (None, None),
]


@pytest.mark.parametrize("text, value", WHOLE_NUMBERS)
def test_whole_numbers(spark, text, value):
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(parse_whole_number("t")).first()[0] == value


def test_int_range_for_prices(spark):
    df = spark.createDataFrame([("2147483647",), ("2147483648",), ("-2147483648",)], "t STRING")
    assert [r[0] for r in df.select(parse_whole_number("t", "int")).collect()] == [2147483647, None, -2147483648]


@pytest.mark.parametrize(
    "km, fee", [(-4, 50), (0, 50), (15, 50), (16, 100), (30, 100), (31, None), (None, None)]
)
def test_delivery_fee_tiers(spark, km, fee):
    df = spark.createDataFrame([(km,)], "d BIGINT")
    assert df.select(delivery_fee("d")).first()[0] == fee


def test_custom_fee_tiers(spark):
    df = spark.createDataFrame([(5,), (8,), (12,)], "d BIGINT")
    fees = [r[0] for r in df.select(delivery_fee("d", [(10, 30), (5, 10)])).collect()]
    assert fees == [10, 30, None]


@pytest.mark.parametrize(
    "raw, canonical",
    [("C0000000017", "C0000000017"), (" C01", "C01"), ("c01 ", "C01"), ("\tc01\n", "C01"), ("c 01", "C 01")],
)
def test_canonical_customer_id(spark, raw, canonical):
    df = spark.createDataFrame([(raw,)], "c STRING")
    assert df.select(canonical_customer_id("c")).first()[0] == canonical


def test_bill_line_keeps_the_store_spelling(spark):
    df = spark.createDataFrame([("Açaí", 3, 40), ("Fig", -1, 5)], "item STRING, q BIGINT, p BIGINT")
    assert [r[0] for r in df.select(bill_line_text("item", "q", F.col("p"))).collect()] == [
        "Açaí - 3 pcs - Rs 40 each",
        "Fig - -1 pcs - Rs 5 each",
    ]


def test_text_rows_load_into_a_declared_schema(spark):
    from tillwise.sources import coerce_to_schema

    # Made-up seed rows typed as text, the way a script would insert them.
    text = spark.createDataFrame(
        [("A", "2021-01-01", "1"), ("B", " 2021-01-09 ", "2"), ("C", "2021-02-30", "3"), ("D", None, "x"), ("E", None, None)],
        "customer_id STRING, order_date STRING, product_id STRING",
    )
    typed, rejected = coerce_to_schema(text, "customer_id STRING, order_date DATE, product_id BIGINT")
    assert [tuple(r) for r in typed.orderBy("customer_id").collect()] == [
        ("A", dt.date(2021, 1, 1), 1),
        ("B", dt.date(2021, 1, 9), 2),
        ("E", None, None),
    ]
    assert dict((r[0], r[1]) for r in rejected.select("customer_id", "reason").collect()) == {
        "C": "bad_order_date",
        "D": "bad_product_id",
    }
    assert dict(typed.dtypes) == {"customer_id": "string", "order_date": "date", "product_id": "bigint"}
