"""Sales reporting over the purchase table: ingest, daily product sales, orphaned products,
approximate distinct counts and percentiles, and hand-keyed customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import canonical_customer_id
from tillwise.plans.loyalty import customer_spend
from tillwise.sources import Tables, split_purchases
from tillwise.sources.tables import JobOutput, job_folder

# Relative standard deviation asked of the HyperLogLog++ sketches; 1% keeps results well inside 5%.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: the rank error is at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
SPEND_PERCENTILES = (0.5, 0.9, 0.99)


def purchases_ingest(raw: DataFrame, out_folder: str) -> DataFrame:
    """Write valid purchases as the ``sales`` table and the rest to ``quarantine`` under ``out_folder``.

    Each run commits a new version of both tables (a rerun replaces what readers see). Returns the
    newly written sales table, read back, so callers start from stored data instead of the raw plan.
    """
    valid, quarantine = split_purchases(raw)
    out = JobOutput(raw.sparkSession, out_folder)
    stored = out.write(valid, "sales")
    out.write(quarantine, "quarantine")
    out.commit()
    return stored


def daily_product_sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units, revenue and distinct buyers per day and menu product.

    Rows are first reduced to one per (day, product, customer), so ``buyers`` is a plain count of the
    second aggregation instead of a distinct count, and both aggregations combine map-side.
    """
    products = menu.select("product_id", "product_name", "price")
    per_buyer = (
        purchases.filter(F.col("order_date").isNotNull())
        .join(products.select("product_id", "price"), "product_id")
        .groupBy("order_date", "product_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("units"), F.sum(F.col("price").cast("bigint")).alias("revenue"))
    )
    per_day = per_buyer.groupBy("order_date", "product_id").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("buyers"),
    )
    return per_day.join(products.select("product_id", "product_name"), "product_id").select(
        "order_date", "product_id", "product_name", "units", "revenue", "buyers"
    )


def orphan_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Products sold but missing from the menu, with units, distinct buyers and first and last dates."""
    orphans = purchases.filter(F.col("product_id").isNotNull()).join(
        menu.select("product_id"), "product_id", "left_anti"
    )
    per_buyer = orphans.groupBy("product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return per_buyer.groupBy("product_id").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.count(F.lit(1)).cast("bigint").alias("buyers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def approx_product_buyers(purchases: DataFrame, menu: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers per menu product, from mergeable HyperLogLog++ sketches."""
    names = menu.select("product_id", "product_name")
    on_menu = purchases.join(names.select("product_id"), "product_id", "left_semi")
    estimates = on_menu.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers_estimate")
    )
    return estimates.join(names, "product_id").select("product_id", "product_name", "buyers_estimate")


def approx_monthly_active_customers(purchases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per calendar month (first day of the month)."""
    return (
        purchases.filter(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))
    )


def approx_spend_percentiles(
    purchases: DataFrame, menu: DataFrame, percentiles=SPEND_PERCENTILES, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Approximate percentiles of total spend per buyer, one row per percentile."""
    spend = customer_spend(purchases, menu).filter(F.col("total_spend").isNotNull())
    values = F.percentile_approx("total_spend", list(percentiles), accuracy)
    wanted = F.array(*[F.lit(float(p)) for p in percentiles])
    return (
        spend.agg(values.alias("_values"))
        .select(F.arrays_zip(wanted.alias("percentile"), F.col("_values").alias("spend")).alias("_pairs"))
        .select(F.explode("_pairs").alias("_p"))
        .select(F.col("_p.percentile").alias("percentile"), F.col("_p.spend").cast("bigint").alias("spend"))
    )


def customer_id_variants(purchases: DataFrame, memberships: DataFrame) -> DataFrame:
    """Customer ids keyed with stray white space or lower case, beside their canonical form.

    ``canonical_known`` tells whether the canonical id exists exactly in purchases or memberships. The
    variants are few, so the known-id lookup is a semi join against them instead of a full id scan join.
    """
    ids = purchases.select("customer_id")
    variants = (
        ids.withColumn("canonical_id", canonical_customer_id("customer_id"))
        .filter(F.col("customer_id") != F.col("canonical_id"))
        .groupBy("customer_id", "canonical_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("units"))
    )
    known = (
        ids.unionByName(memberships.select("customer_id"))
        .join(variants.select(F.col("canonical_id").alias("customer_id")), "customer_id", "left_semi")
        .distinct()
        .select(F.col("customer_id").alias("_known"))
    )
    return variants.join(known, F.col("canonical_id") == F.col("_known"), "left").select(
        "customer_id", "canonical_id", "units", F.col("_known").isNotNull().alias("canonical_known")
    )


def customer_id_rekey(purchases: DataFrame, memberships: DataFrame) -> DataFrame:
    """Every purchase under its customer's canonical id, where that id is known to exist, and ``keyed_id``, the id
    as it was keyed.

    Only rows whose id is not canonical are looked up; all others, the house account's among them, pass through
    without a shuffle.
    """
    keyed = F.col("customer_id")
    variant = F.coalesce(keyed != canonical_customer_id(keyed), F.lit(False))
    confirmed = customer_id_variants(purchases, memberships).filter("canonical_known").select("customer_id", "canonical_id")
    rest = ("order_date", "product_id", "received_at")
    moved = (
        purchases.filter(variant)
        .join(confirmed, "customer_id", "left")
        .select(F.coalesce("canonical_id", "customer_id").alias("customer_id"), keyed.alias("keyed_id"), *rest)
    )
    return purchases.filter(~variant).select("customer_id", keyed.alias("keyed_id"), *rest).unionByName(moved)


def run_customer_id_rekey(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_id_rekey(t.purchases, t.memberships)


def purchase_arrival_lag(purchases: DataFrame) -> DataFrame:
    """Purchase rows per load month (UTC calendar month of ``received_at``) and arrival lag band: how
    many whole UTC days after the sale the row was loaded. Bands: ``same_day`` (0 days or fewer),
    ``1-3``, ``4-30``, ``over_30`` and ``unknown_date`` for rows without an order date. Days are counted
    from epoch seconds, so the result does not depend on the session time zone."""
    load_day = F.floor(F.unix_seconds("received_at") / F.lit(86400))
    sale_day = F.datediff(F.col("order_date"), F.lit("1970-01-01").cast("date"))
    lag = load_day - sale_day
    band = (
        F.when(F.col("order_date").isNull(), F.lit("unknown_date"))
        .when(lag <= 0, F.lit("same_day"))
        .when(lag <= 3, F.lit("1-3"))
        .when(lag <= 30, F.lit("4-30"))
        .otherwise(F.lit("over_30"))
    )
    month = F.trunc(F.date_from_unix_date(load_day.cast("int")), "month")
    return purchases.groupBy(month.alias("load_month"), band.alias("lag_band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("purchase_rows")
    )


def run_purchase_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_arrival_lag(Tables(spark, folder).purchases)


def run_purchases_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return purchases_ingest(Tables(spark, folder).purchases, job_folder(spark, "purchases-ingest", folder))


def run_daily_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return daily_product_sales(t.purchases, t.menu)


def run_orphan_purchases(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return orphan_purchases(t.purchases, t.menu)


def run_approx_product_buyers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_product_buyers(t.purchases, t.menu)


def run_approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx_monthly_active_customers(Tables(spark, folder).purchases)


def run_approx_spend_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_spend_percentiles(t.purchases, t.menu)


def run_customer_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_id_variants(t.purchases, t.memberships)


# The same results in DuckDB SQL, over views named after the input tables; tests compare the two.

PURCHASES_INGEST_SQL = """
SELECT customer_id, order_date, product_id, received_at AT TIME ZONE 'UTC' AS received_at FROM purchases
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
"""

DAILY_PRODUCT_SALES_SQL = """
SELECT p.order_date, p.product_id, m.product_name,
       CAST(count(*) AS BIGINT) AS units, CAST(sum(m.price) AS BIGINT) AS revenue,
       CAST(count(DISTINCT p.customer_id) AS BIGINT) AS buyers
FROM purchases p JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL
GROUP BY p.order_date, p.product_id, m.product_name
"""

ORPHAN_PURCHASES_SQL = """
SELECT p.product_id, CAST(count(*) AS BIGINT) AS units,
       CAST(count(DISTINCT p.customer_id) AS BIGINT) AS buyers,
       min(p.order_date) AS first_date, max(p.order_date) AS last_date
FROM purchases p
WHERE p.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM menu m WHERE m.product_id = p.product_id)
GROUP BY p.product_id
"""

CUSTOMER_ID_VARIANTS_SQL = r"""
WITH v AS (
  SELECT customer_id, upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS canonical_id,
         CAST(count(*) AS BIGINT) AS units
  FROM purchases GROUP BY customer_id)
SELECT customer_id, canonical_id, units,
       canonical_id IN (SELECT customer_id FROM purchases UNION SELECT customer_id FROM memberships)
         AS canonical_known
FROM v WHERE customer_id <> canonical_id
"""

PURCHASE_ARRIVAL_LAG_SQL = """
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(load_day AS INTEGER)) AS DATE) AS load_month,
       CASE WHEN order_date IS NULL THEN 'unknown_date'
            WHEN load_day - (order_date - DATE '1970-01-01') <= 0 THEN 'same_day'
            WHEN load_day - (order_date - DATE '1970-01-01') <= 3 THEN '1-3'
            WHEN load_day - (order_date - DATE '1970-01-01') <= 30 THEN '4-30'
            ELSE 'over_30' END AS lag_band,
       CAST(count(*) AS BIGINT) AS purchase_rows
FROM (SELECT order_date, CAST(floor(epoch(received_at) / 86400) AS BIGINT) AS load_day FROM purchases)
GROUP BY ALL
"""

CUSTOMER_ID_REKEY_SQL = r"""
WITH p AS (SELECT *, upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS canonical_id FROM purchases)
SELECT CASE WHEN canonical_id IN (SELECT customer_id FROM purchases UNION SELECT customer_id FROM memberships)
            THEN canonical_id ELSE customer_id END AS customer_id,
       customer_id AS keyed_id, order_date, product_id, received_at AT TIME ZONE 'UTC' AS received_at
FROM p
"""
