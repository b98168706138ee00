"""Restaurant loyalty analytics: spend, visits, favourites, purchases around joining, and points.

Inputs: ``purchases`` (one row per unit bought; identical rows are separate purchases and are never
merged), ``menu`` (small product dimension, unique ``product_id``) and ``memberships`` (one row per
member). Customer ids always compare exactly: a padded or lower-cased id is a different buyer.

Scale notes. One house account can hold a large share of all purchases. Aggregations combine map-side
before shuffling, so a hot customer costs one partial row per task. Where purchases meet
``memberships`` (a table that grows with the customer base), purchases are first reduced to one row
per (customer, day), which spreads a hot customer over many tasks by date before the join on customer.
Spark broadcasts the menu, or members, where their size in bytes allows it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators import earliest_per_group, nearest_event, tasks_for
from tillwise.sources import Tables

# Loyalty scheme constants: the bonus product earns BASE_RATE * BONUS_FACTOR points per currency unit,
# everything else BASE_RATE; in the first WEEK_DAYS days after joining every product earns the bonus rate.
BONUS_PRODUCT = "gyoza"
BASE_RATE = 10
BONUS_FACTOR = 2
WEEK_DAYS = 7
# The promotion period that promo_points reports on, both ends included.
PROMO_START = _dt.date(2021, 1, 1)
PROMO_END = _dt.date(2021, 1, 31)


def _menu_prices(menu: DataFrame) -> DataFrame:
    return menu.select("product_id", "price")


# ---------------------------------------------------------------------------------------------------
# Spend and visits
# ---------------------------------------------------------------------------------------------------


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Items bought and money spent per buyer, members or not.

    ``total_items`` counts rows with a product id, including retired products missing from the menu;
    ``total_spend`` sums the menu price of known products and is NULL when no price adds to it.
    """
    return (
        purchases.join(_menu_prices(menu), "product_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("product_id").cast("bigint").alias("total_items"),
            F.sum("price").cast("bigint").alias("total_spend"),
        )
    )


def member_spend(memberships: DataFrame, purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Items and spend per loyalty member, starting from the member list; members who never bought
    get 0 items and NULL spend, and buyers who are not members are left out."""
    spend = customer_spend(purchases, menu)
    return (
        memberships.select("customer_id")
        .join(spend, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("total_items", F.lit(0)).cast("bigint").alias("total_items"),
            F.col("total_spend"),
        )
    )


def visit_days(purchases: DataFrame) -> DataFrame:
    """Number of distinct non-NULL purchase dates per customer (0 when every date is NULL)."""
    return purchases.groupBy("customer_id").agg(F.count_distinct("order_date").cast("bigint").alias("visit_days"))


def customer_visit_dates(purchases: DataFrame) -> DataFrame:
    """The distinct (customer, purchase date) pairs; a NULL date forms one pair per customer."""
    return purchases.select("customer_id", "order_date").distinct()


# ---------------------------------------------------------------------------------------------------
# Products
# ---------------------------------------------------------------------------------------------------


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's earliest purchase of a menu product (ties to the smallest product id)."""
    names = menu.select("product_id", "product_name")
    on_menu = purchases.join(names.select("product_id"), "product_id", "left_semi")
    first = earliest_per_group(on_menu, ["customer_id"], "order_date", "product_id")
    return first.join(names, "product_id").select("customer_id", "product_id", "product_name", "order_date")


def top_product(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most purchased menu products, most first, ties to the smallest product id."""
    counts = (
        purchases.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("purchases"))
    )
    return (
        counts.join(menu.select("product_id", "product_name"), "product_id")
        .select("product_id", "product_name", "purchases")
        .orderBy(F.col("purchases").desc(), F.col("product_id").asc())
        .limit(k)
    )


def customer_product_counts(purchases: DataFrame) -> DataFrame:
    """How many times each customer bought each product (NULL products ignored, unknown ones kept)."""
    return (
        purchases.filter(F.col("product_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("purchases"))
    )


def favourite_products(purchases: DataFrame) -> DataFrame:
    """Each customer's most bought products, all ties kept.

    The window runs over per-(customer, product) counts, so a customer's partition is bounded by the
    number of distinct products, however many purchases the customer made.
    """
    counts = customer_product_counts(purchases)
    most = F.max("purchases").over(Window.partitionBy("customer_id"))
    return counts.withColumn("_most", most).filter(F.col("purchases") == F.col("_most")).drop("_most")


# ---------------------------------------------------------------------------------------------------
# Around the join date
# ---------------------------------------------------------------------------------------------------


def first_after_joining(purchases: DataFrame, memberships: DataFrame) -> DataFrame:
    """The first product each member bought on or after the join date (ties: smallest product id)."""
    return nearest_event(
        purchases, memberships, "customer_id", "order_date", "join_date", "product_id", "after", inclusive=True
    ).select("customer_id", "product_id", "order_date")


def last_up_to_joining(purchases: DataFrame, memberships: DataFrame) -> DataFrame:
    """The last product each member bought on or before the join date, the join day included."""
    return nearest_event(
        purchases, memberships, "customer_id", "order_date", "join_date", "product_id", "before", inclusive=True
    ).select("customer_id", "product_id", "order_date")


def last_before_joining(purchases: DataFrame, memberships: DataFrame) -> DataFrame:
    """The last product each member bought strictly before the join date."""
    return nearest_event(
        purchases, memberships, "customer_id", "order_date", "join_date", "product_id", "before", inclusive=False
    ).select("customer_id", "product_id", "order_date")


# ---------------------------------------------------------------------------------------------------
# Points
# ---------------------------------------------------------------------------------------------------


def product_point_rates(
    menu: DataFrame, bonus: str = BONUS_PRODUCT, base: int = BASE_RATE, factor: int = BONUS_FACTOR
) -> DataFrame:
    """Every menu row with ``points_rate``: ``base * factor`` for the bonus name (exact match), else ``base``."""
    rate = F.when(F.col("product_name") == F.lit(bonus), F.lit(base * factor)).otherwise(F.lit(base))
    return menu.withColumn("points_rate", rate.cast("int"))


def daily_baskets(purchases: DataFrame, menu: DataFrame, bonus: str = BONUS_PRODUCT) -> DataFrame:
    """Per (customer, day): menu items bought, their spend, and their points at the product rates.

    Only rows whose product is on the menu count. This is the pre-aggregation that joins with the
    membership table use: a customer becomes at most one row per day before any shuffle on customer.
    """
    rates = product_point_rates(menu, bonus).select("product_id", "price", "points_rate")
    price = F.col("price").cast("bigint")
    return (
        purchases.join(rates, "product_id")
        .groupBy("customer_id", "order_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("items"),
            F.sum(price).alias("spend"),
            F.sum(price * F.col("points_rate")).alias("points"),
        )
    )


def _in_first_week(order_date: str, join_date: str, week_days: int):
    return F.coalesce(
        F.col(order_date).between(F.col(join_date), F.date_add(F.col(join_date), week_days - 1)), F.lit(False)
    )


def loyalty_points(purchases: DataFrame, menu: DataFrame, bonus: str = BONUS_PRODUCT) -> DataFrame:
    """Points and spend per buyer, members or not, at the product rates; NULL prices add nothing."""
    rates = product_point_rates(menu, bonus).select("product_id", "price", "points_rate")
    price = F.col("price").cast("bigint")
    return (
        purchases.join(rates, "product_id")
        .groupBy("customer_id")
        .agg(
            F.sum(price * F.col("points_rate")).cast("bigint").alias("total_points"),
            F.sum(price).cast("bigint").alias("total_spend"),
        )
    )


def promo_points(
    purchases: DataFrame,
    menu: DataFrame,
    memberships: DataFrame,
    bonus: str = BONUS_PRODUCT,
    start: _dt.date = PROMO_START,
    end: _dt.date = PROMO_END,
    week_days: int = WEEK_DAYS,
    customers: Sequence[str] | None = None,
) -> DataFrame:
    """Members' points for purchases dated in [start, end]: every product earns the bonus rate from the
    join date to ``week_days - 1`` days later, otherwise the product rate. Rates never stack; a NULL join
    date means no bonus week. Optionally restricted to a list of customer ids."""
    in_period = purchases.filter(F.col("order_date").between(F.lit(start), F.lit(end)))
    members = memberships
    if customers is not None:
        in_period = in_period.filter(F.col("customer_id").isin(list(customers)))
        members = members.filter(F.col("customer_id").isin(list(customers)))
    days = daily_baskets(in_period, menu, bonus).join(members, "customer_id")
    bonus_rate = BASE_RATE * BONUS_FACTOR
    day_points = F.when(
        _in_first_week("order_date", "join_date", week_days), F.col("spend") * F.lit(bonus_rate)
    ).otherwise(F.col("points"))
    return days.groupBy("customer_id").agg(F.sum(day_points).cast("bigint").alias("total_points"))


def bonus_week_flags(purchases: DataFrame, memberships: DataFrame, week_days: int = WEEK_DAYS) -> DataFrame:
    """Every purchase by a member, with the join date and whether it falls in the member's first week.

    A row-level join: one output row per purchase row. Memberships are broadcast while small; beyond
    that the join shuffles and adaptive execution splits a hot customer's partition.
    """
    members = memberships.select("customer_id", "join_date")
    return purchases.join(members, "customer_id").select(
        "customer_id",
        "order_date",
        "product_id",
        "join_date",
        _in_first_week("order_date", "join_date", week_days).alias("in_bonus_week"),
    )


def _ledger_rate(week_days: int):
    return F.when(_in_first_week("order_date", "join_date", week_days), F.lit(BASE_RATE * BONUS_FACTOR)).otherwise(
        F.col("points_rate")
    )


def points_ledger(
    purchases: DataFrame, menu: DataFrame, memberships: DataFrame, bonus: str = BONUS_PRODUCT, week_days: int = WEEK_DAYS
) -> DataFrame:
    """Points of every purchase of a menu product under the first-week rule, with no period limit."""
    rates = product_point_rates(menu, bonus).select("product_id", "price", "points_rate")
    members = memberships.select("customer_id", "join_date")
    rate = _ledger_rate(week_days).cast("int")
    return (
        purchases.join(rates, "product_id")
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            "order_date",
            "product_id",
            "price",
            rate.alias("points_rate"),
            (F.col("price").cast("bigint") * rate).alias("points"),
        )
    )


def monthly_points_statement(
    purchases: DataFrame, menu: DataFrame, memberships: DataFrame, bonus: str = BONUS_PRODUCT, week_days: int = WEEK_DAYS
) -> DataFrame:
    """Per customer and calendar month: items, spend and points under the ledger's first-week rule.

    Rows are placed by customer and day first, which spreads a customer with very many purchases, and then by customer.
    """
    n = tasks_for(purchases)
    dated = purchases.filter(F.col("order_date").isNotNull()).repartition(n, "customer_id", "order_date")
    days = daily_baskets(dated, menu, bonus).repartition(n, "customer_id")
    days = days.join(memberships.select("customer_id", "join_date"), "customer_id", "left")
    day_points = F.when(
        _in_first_week("order_date", "join_date", week_days), F.col("spend") * F.lit(BASE_RATE * BONUS_FACTOR)
    ).otherwise(F.col("points"))
    return days.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("items").cast("bigint").alias("items"),
        F.sum("spend").cast("bigint").alias("spend"),
        F.sum(day_points).cast("bigint").alias("total_points"),
    )


# ---------------------------------------------------------------------------------------------------
# Membership effects and profiles
# ---------------------------------------------------------------------------------------------------


def spend_before_joining(purchases: DataFrame, memberships: DataFrame, menu: DataFrame) -> DataFrame:
    """Menu items and spend of each member strictly before the join date; members with none have no row."""
    days = daily_baskets(purchases, menu).join(memberships.select("customer_id", "join_date"), "customer_id")
    return (
        days.filter(F.col("order_date") < F.col("join_date"))
        .groupBy("customer_id")
        .agg(
            F.sum("items").cast("bigint").alias("total_items"),
            F.sum("spend").cast("bigint").alias("total_spend"),
        )
    )


def member_conversion_summary(purchases: DataFrame, menu: DataFrame, memberships: DataFrame) -> DataFrame:
    """For each member with a join date: menu items and spend before joining against on or after it."""
    members = memberships.filter(F.col("join_date").isNotNull()).select("customer_id", "join_date")
    days = daily_baskets(purchases.filter(F.col("order_date").isNotNull()), menu).join(members, "customer_id")
    before = F.col("order_date") < F.col("join_date")
    split = days.groupBy("customer_id").agg(
        F.sum(F.when(before, F.col("items"))).alias("items_before"),
        F.sum(F.when(before, F.col("spend"))).alias("spend_before"),
        F.sum(F.when(~before, F.col("items"))).alias("items_after"),
        F.sum(F.when(~before, F.col("spend"))).alias("spend_after"),
    )
    return members.join(split, "customer_id", "left").select(
        "customer_id",
        "join_date",
        F.coalesce("items_before", F.lit(0)).cast("bigint").alias("items_before"),
        F.col("spend_before").cast("bigint").alias("spend_before"),
        F.coalesce("items_after", F.lit(0)).cast("bigint").alias("items_after"),
        F.col("spend_after").cast("bigint").alias("spend_after"),
    )


def customer_loyalty_profile(
    purchases: DataFrame, menu: DataFrame, memberships: DataFrame, bonus: str = BONUS_PRODUCT
) -> DataFrame:
    """One row per buyer: items, spend, visit days, first and last dates, membership, points at the
    product rates, and the favourite product (most rows, ties to the smallest id)."""
    rates = product_point_rates(menu, bonus).select("product_id", "price", "points_rate")
    price = F.col("price").cast("bigint")
    per_day = (
        purchases.join(rates, "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(
            F.count("product_id").alias("items"),
            F.sum(price).alias("spend"),
            F.sum(price * F.col("points_rate")).alias("points"),
        )
    )
    per_customer = per_day.groupBy("customer_id").agg(
        F.sum("items").cast("bigint").alias("total_items"),
        F.sum("spend").cast("bigint").alias("total_spend"),
        F.count("order_date").cast("bigint").alias("visit_days"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("points").cast("bigint").alias("total_points"),
    )
    counts = customer_product_counts(purchases)
    best = Window.partitionBy("customer_id").orderBy(F.col("purchases").desc(), F.col("product_id").asc())
    favourite = (
        counts.withColumn("_pos", F.row_number().over(best))
        .filter(F.col("_pos") == 1)
        .select("customer_id", F.col("product_id").alias("favourite_product_id"))
    )
    members = memberships.select("customer_id", "join_date", F.lit(True).alias("_member"))
    return (
        per_customer.join(favourite, "customer_id", "left")
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            "total_items",
            "total_spend",
            "visit_days",
            "first_order_date",
            "last_order_date",
            F.coalesce("_member", F.lit(False)).alias("is_member"),
            "join_date",
            "total_points",
            "favourite_product_id",
        )
    )


def member_monthly_retention(purchases: DataFrame, memberships: DataFrame) -> DataFrame:
    """Join-month cohorts: per calendar month of joining and each month after it (0 = the join month),
    the cohort's size and how many of its members bought anything in that month, down to none. Months run to
    the latest month with purchases, and at least to the join month.

    Members need a join date; purchases count from the join month on, whatever the product. Purchases are
    first reduced to one row per (customer, month), so a hot customer reaches the join as one row per month.
    """
    months = (
        purchases.filter(F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("_month"))
        .distinct()
    )
    members = memberships.filter(F.col("join_date").isNotNull()).select(
        "customer_id", F.trunc("join_date", "month").alias("join_month")
    )
    cohorts = members.groupBy("join_month").agg(F.count(F.lit(1)).alias("cohort_members"))
    months_after = F.months_between("_month", "join_month").cast("bigint")
    active = (
        months.join(members, "customer_id")
        .filter(F.col("_month") >= F.col("join_month"))
        .groupBy("join_month", months_after.alias("months_after"))
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    last = months.agg(F.max("_month")).first()[0]
    until = F.greatest(F.months_between(F.lit(last).cast("date"), "join_month").cast("bigint"), F.lit(0))
    observed = cohorts.withColumn("months_after", F.explode(F.sequence(F.lit(0).cast("bigint"), until)))
    return observed.join(active, ["join_month", "months_after"], "left").select(
        "join_month",
        "months_after",
        F.col("cohort_members").cast("bigint").alias("cohort_members"),
        F.coalesce("active_members", F.lit(0)).cast("bigint").alias("active_members"),
    )


# ---------------------------------------------------------------------------------------------------
# Entry points over a folder of input tables
# ---------------------------------------------------------------------------------------------------


def run_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_spend(t.purchases, t.menu)


def run_member_spend(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return member_spend(t.memberships, t.purchases, t.menu)


def run_visit_days(spark: SparkSession, folder: str) -> DataFrame:
    return visit_days(Tables(spark, folder).purchases)


def run_customer_visit_dates(spark: SparkSession, folder: str) -> DataFrame:
    return customer_visit_dates(Tables(spark, folder).purchases)


def run_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return first_purchase(t.purchases, t.menu)


def run_top_product(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_product(t.purchases, t.menu)


def run_customer_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    return customer_product_counts(Tables(spark, folder).purchases)


def run_favourite_products(spark: SparkSession, folder: str) -> DataFrame:
    return favourite_products(Tables(spark, folder).purchases)


def run_first_after_joining(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return first_after_joining(t.purchases, t.memberships)


def run_last_up_to_joining(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return last_up_to_joining(t.purchases, t.memberships)


def run_last_before_joining(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return last_before_joining(t.purchases, t.memberships)


def run_spend_before_joining(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return spend_before_joining(t.purchases, t.memberships, t.menu)


def run_product_point_rates(spark: SparkSession, folder: str) -> DataFrame:
    return product_point_rates(Tables(spark, folder).menu)


def run_loyalty_points(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty_points(t.purchases, t.menu)


def run_promo_points(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return promo_points(t.purchases, t.menu, t.memberships)


def run_bonus_week_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return bonus_week_flags(t.purchases, t.memberships)


def run_points_ledger(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return points_ledger(t.purchases, t.menu, t.memberships)


def run_monthly_points_statement(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return monthly_points_statement(t.purchases, t.menu, t.memberships)


def run_customer_loyalty_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_loyalty_profile(t.purchases, t.menu, t.memberships)


def run_member_monthly_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return member_monthly_retention(t.purchases, t.memberships)


def run_member_conversion_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return member_conversion_summary(t.purchases, t.menu, t.memberships)


# ---------------------------------------------------------------------------------------------------
# The same results in DuckDB SQL, over views named after the input tables. Each statement gives a query's
# result directly, without the pre-aggregations above, and the tests compare the two.
# ---------------------------------------------------------------------------------------------------

CUSTOMER_SPEND_SQL = """
SELECT p.customer_id,
       CAST(count(p.product_id) AS BIGINT) AS total_items,
       CAST(sum(m.price) AS BIGINT) AS total_spend
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""

MEMBER_SPEND_SQL = """
SELECT b.customer_id,
       CAST(count(p.product_id) AS BIGINT) AS total_items,
       CAST(sum(m.price) AS BIGINT) AS total_spend
FROM memberships b
LEFT JOIN purchases p ON p.customer_id = b.customer_id
LEFT JOIN menu m ON p.product_id = m.product_id
GROUP BY b.customer_id
"""

VISIT_DAYS_SQL = """
SELECT customer_id, CAST(count(DISTINCT order_date) AS BIGINT) AS visit_days
FROM purchases GROUP BY customer_id
"""

CUSTOMER_VISIT_DATES_SQL = "SELECT DISTINCT customer_id, order_date FROM purchases"

FIRST_PURCHASE_SQL = """
SELECT customer_id, product_id, product_name, order_date FROM (
  SELECT p.customer_id, p.product_id, m.product_name, p.order_date,
         row_number() OVER (PARTITION BY p.customer_id ORDER BY p.order_date, p.product_id) AS rn
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.order_date IS NOT NULL
) WHERE rn = 1
"""

TOP_PRODUCT_SQL = """
SELECT m.product_id, m.product_name, CAST(count(*) AS BIGINT) AS purchases
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY m.product_id, m.product_name
ORDER BY purchases DESC, m.product_id
LIMIT 1
"""

CUSTOMER_PRODUCT_COUNTS_SQL = """
SELECT customer_id, product_id, CAST(count(*) AS BIGINT) AS purchases
FROM purchases WHERE product_id IS NOT NULL
GROUP BY customer_id, product_id
"""

FAVOURITE_PRODUCTS_SQL = f"""
WITH counts AS ({CUSTOMER_PRODUCT_COUNTS_SQL})
SELECT c.customer_id, c.product_id, c.purchases
FROM counts c
JOIN (SELECT customer_id, max(purchases) AS most FROM counts GROUP BY customer_id) t
  ON c.customer_id = t.customer_id AND c.purchases = t.most
"""


def _around_joining_sql(comparison: str, direction: str) -> str:
    return f"""
SELECT customer_id, product_id, order_date FROM (
  SELECT p.customer_id, p.product_id, p.order_date,
         row_number() OVER (PARTITION BY p.customer_id ORDER BY p.order_date {direction}, p.product_id) AS rn
  FROM purchases p JOIN memberships b ON p.customer_id = b.customer_id
  WHERE p.order_date IS NOT NULL AND b.join_date IS NOT NULL AND p.product_id IS NOT NULL
    AND p.order_date {comparison} b.join_date
) WHERE rn = 1
"""


FIRST_AFTER_JOINING_SQL = _around_joining_sql(">=", "ASC")
LAST_UP_TO_JOINING_SQL = _around_joining_sql("<=", "DESC")
LAST_BEFORE_JOINING_SQL = _around_joining_sql("<", "DESC")

SPEND_BEFORE_JOINING_SQL = """
SELECT p.customer_id, CAST(count(*) AS BIGINT) AS total_items, CAST(sum(m.price) AS BIGINT) AS total_spend
FROM purchases p
JOIN memberships b ON p.customer_id = b.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date < b.join_date
GROUP BY p.customer_id
"""

PRODUCT_POINT_RATES_SQL = """
SELECT product_id, product_name, price, category,
       CAST(CASE WHEN product_name = 'gyoza' THEN 20 ELSE 10 END AS INTEGER) AS points_rate
FROM menu
"""

LOYALTY_POINTS_SQL = """
SELECT p.customer_id,
       CAST(sum(CAST(m.price AS BIGINT) * CASE WHEN m.product_name = 'gyoza' THEN 20 ELSE 10 END) AS BIGINT)
         AS total_points,
       CAST(sum(m.price) AS BIGINT) AS total_spend
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""

PROMO_POINTS_SQL = """
SELECT p.customer_id,
       CAST(sum(CAST(m.price AS BIGINT) * CASE
             WHEN p.order_date BETWEEN b.join_date AND b.join_date + 6 THEN 20
             WHEN m.product_name = 'gyoza' THEN 20
             ELSE 10 END) AS BIGINT) AS total_points
FROM purchases p
JOIN memberships b ON p.customer_id = b.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date BETWEEN DATE '2021-01-01' AND DATE '2021-01-31'
GROUP BY p.customer_id
"""

BONUS_WEEK_FLAGS_SQL = """
SELECT p.customer_id, p.order_date, p.product_id, b.join_date,
       COALESCE(p.order_date BETWEEN b.join_date AND b.join_date + 6, false) AS in_bonus_week
FROM purchases p JOIN memberships b ON p.customer_id = b.customer_id
"""

POINTS_LEDGER_SQL = """
SELECT customer_id, order_date, product_id, price, CAST(rate AS INTEGER) AS points_rate,
       CAST(price AS BIGINT) * rate AS points
FROM (
  SELECT p.customer_id, p.order_date, p.product_id, m.price,
         CASE WHEN p.order_date BETWEEN b.join_date AND b.join_date + 6 THEN 20
              WHEN m.product_name = 'gyoza' THEN 20 ELSE 10 END AS rate
  FROM purchases p
  JOIN menu m ON p.product_id = m.product_id
  LEFT JOIN memberships b ON p.customer_id = b.customer_id
)
"""

MONTHLY_POINTS_STATEMENT_SQL = f"""
SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS items, CAST(sum(price) AS BIGINT) AS spend,
       CAST(sum(points) AS BIGINT) AS total_points
FROM ({POINTS_LEDGER_SQL})
WHERE order_date IS NOT NULL
GROUP BY customer_id, date_trunc('month', order_date)
"""

CUSTOMER_LOYALTY_PROFILE_SQL = f"""
WITH spend AS ({CUSTOMER_SPEND_SQL}),
visits AS (
  SELECT customer_id, count(DISTINCT order_date) AS visit_days,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM purchases GROUP BY customer_id),
points AS ({LOYALTY_POINTS_SQL}),
counts AS ({CUSTOMER_PRODUCT_COUNTS_SQL}),
favourite AS (
  SELECT customer_id, product_id FROM (
    SELECT customer_id, product_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY purchases DESC, product_id) AS rn
    FROM counts) WHERE rn = 1)
SELECT s.customer_id, s.total_items, s.total_spend, CAST(v.visit_days AS BIGINT) AS visit_days,
       v.first_order_date, v.last_order_date, b.customer_id IS NOT NULL AS is_member, b.join_date,
       pt.total_points, f.product_id AS favourite_product_id
FROM spend s
JOIN visits v ON v.customer_id = s.customer_id
LEFT JOIN memberships b ON b.customer_id = s.customer_id
LEFT JOIN points pt ON pt.customer_id = s.customer_id
LEFT JOIN favourite f ON f.customer_id = s.customer_id
"""

MEMBER_CONVERSION_SUMMARY_SQL = """
SELECT b.customer_id, b.join_date,
       CAST(count(CASE WHEN x.order_date < b.join_date THEN 1 END) AS BIGINT) AS items_before,
       CAST(sum(CASE WHEN x.order_date < b.join_date THEN x.price END) AS BIGINT) AS spend_before,
       CAST(count(CASE WHEN x.order_date >= b.join_date THEN 1 END) AS BIGINT) AS items_after,
       CAST(sum(CASE WHEN x.order_date >= b.join_date THEN x.price END) AS BIGINT) AS spend_after
FROM memberships b
LEFT JOIN (
  SELECT p.customer_id, p.order_date, m.price
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.order_date IS NOT NULL
) x ON x.customer_id = b.customer_id
WHERE b.join_date IS NOT NULL
GROUP BY b.customer_id, b.join_date
"""

MEMBER_MONTHLY_RETENTION_SQL = """
WITH members AS (
  SELECT customer_id, CAST(date_trunc('month', join_date) AS DATE) AS join_month
  FROM memberships WHERE join_date IS NOT NULL),
months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM purchases WHERE order_date IS NOT NULL),
cohorts AS (SELECT join_month, count(*) AS cohort_members FROM members GROUP BY join_month)
SELECT o.join_month, CAST(o.months_after AS BIGINT) AS months_after,
       CAST(o.cohort_members AS BIGINT) AS cohort_members,
       CAST((SELECT count(*) FROM months x JOIN members m ON m.customer_id = x.customer_id
             WHERE m.join_month = o.join_month
               AND date_diff('month', m.join_month, x.month) = o.months_after) AS BIGINT) AS active_members
FROM (SELECT *, unnest(range(greatest(coalesce(
        date_diff('month', join_month, (SELECT max(month) FROM months)), 0), 0) + 1)) AS months_after
      FROM cohorts) o
"""
