"""Loading raw files into typed tables, setting aside rows that cannot be loaded.

Every row ends in exactly one of two outputs: the typed table or the quarantine, which keeps the row
with a ``reason``. Nothing is deduplicated here unless the table's own key says rows are copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.functions import parse_whole_number


def first_null_reason(columns: Sequence[str]) -> Column:
    """Name of the first column in ``columns`` that is NULL, as ``'null_<column>'``; NULL if none is."""
    reason = None
    for c in columns:
        step = F.lit(f"null_{c}")
        reason = F.when(F.col(c).isNull(), step) if reason is None else reason.when(F.col(c).isNull(), step)
    return reason


def split_purchases(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) purchases. A purchase needs a customer, a date and a product; a product that
    is missing from the menu is still a purchase. Identical rows all stay: each is one unit bought."""
    reason = first_null_reason(["customer_id", "order_date", "product_id"])
    tagged = raw.withColumn("reason", reason)
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return valid, quarantine


def split_menu_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantine) rows of the supplier's menu feed.

    Rows sent twice (same product id) are copies and count once (``distinct``). A NULL price text loads as a NULL
    price; otherwise, after trimming spaces, it must be an optional sign and ASCII digits within the
    int range. Anything else is quarantined with its text and the reason ``bad_price_text``.
    """
    once = feed.distinct()
    price = parse_whole_number("price_text", "int")
    ok = F.col("price_text").isNull() | price.isNotNull()
    tagged = once.withColumn("price", price).withColumn("_ok", ok)
    loaded = tagged.filter("_ok").select("product_id", "product_name", "price", "category", "sent_at")
    quarantine = tagged.filter(~F.col("_ok")).select(
        "product_id", "product_name", "price_text", "category", "sent_at", F.lit("bad_price_text").alias("reason")
    )
    return loaded, quarantine


def coerce_to_schema(text: DataFrame, ddl: str) -> tuple[DataFrame, DataFrame]:
    """(typed, rejected) rows of a table delivered as text, loaded into the declared schema ``ddl``.

    Each declared column is read from the text column of the same name with ``try_cast`` (surrounding
    spaces ignored); text columns keep their spaces. A row whose non-NULL text does not fit its type is rejected whole, with ``reason``
    naming the first such column as ``bad_<column>``; NULL text loads as NULL. Every input row lands in
    exactly one output.
    """
    schema = StructType.fromDDL(ddl)

    def read(f: StructField) -> Column:
        return F.col(f.name) if isinstance(f.dataType, StringType) else F.trim(F.col(f.name)).try_cast(f.dataType)

    typed_cols = [read(f).alias(f.name) for f in schema.fields]
    reason = None
    for f in schema.fields:
        bad = F.col(f.name).isNotNull() & read(f).isNull()
        step = F.lit(f"bad_{f.name}")
        reason = F.when(bad, step) if reason is None else reason.when(bad, step)
    tagged = text.withColumn("reason", reason)
    typed = tagged.filter(F.col("reason").isNull()).select(*typed_cols)
    rejected = tagged.filter(F.col("reason").isNotNull())
    return typed, rejected
