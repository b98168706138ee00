"""What was sold over both tills, and what will be: the combined sales table and the demand forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.plans.sales import customer_id_rekey
from tillwise.plans.visits import LOADED_CTE, split_till_lines
from tillwise.sources import Tables, publish, read_version, split_purchases
from tillwise.sources.tables import JobOutput, job_folder

FORECAST_CUTOFF = dt.date(2024, 10, 1)
FORECAST_WEEKS = 4
#: After so many weeks a sale counts half; the forecast takes whichever would have done best lately.
HALF_LIVES = (4, 13, 52)
#: Nearly all purchases are received within so many days.
LATEST_ARRIVAL = 90


def combined_sales_load(purchases: DataFrame, till_lines: DataFrame, memberships: DataFrame, menu: DataFrame, out_folder: str) -> DataFrame:
    """Write one sales table from both tills: units by day, customer and product, and what they cost on the menu.

    Purchases go under their customer's canonical id. Guests of the till, without an id, count as one customer. Rows
    that either load rejects go to ``quarantine`` as JSON, with their source and the reason. A rerun replaces what
    readers see. Returns the stored sales.
    """
    valid, bad_purchases = split_purchases(purchases)
    lines, bad_lines = split_till_lines(till_lines)
    key = ("order_date", "customer_id", "product_id")
    none = F.lit(0).cast("decimal(19,0)")
    bought = customer_id_rekey(valid, memberships.unionByName(purchases.select("customer_id"), allowMissingColumns=True))
    units = bought.select(*key, F.lit(1).alias("purchase_units"), none.alias("till_units")).unionByName(
        lines.select(*key, F.lit(0).alias("purchase_units"), F.col("quantity").cast("decimal(19,0)").alias("till_units"))
    )
    sales = units.groupBy(*key).agg(
        F.sum("purchase_units").alias("purchase_units"), F.sum("till_units").cast("decimal(38,0)").alias("till_units")
    )
    amount = (F.col("purchase_units") + F.col("till_units")) * F.col("price")
    priced = sales.join(menu.select("product_id", "price"), "product_id", "left")

    def rejected(rows: DataFrame, source: str, reason: Column) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), reason.alias("reason"), F.to_json(F.struct("*")).alias("row"))

    out = JobOutput(purchases.sparkSession, out_folder)
    stored = out.write(priced.select(*key, "purchase_units", "till_units", amount.cast("decimal(38,0)").alias("amount")), "sales")
    bad = rejected(bad_purchases, "purchases", F.col("reason"))
    out.write(bad.unionByName(rejected(bad_lines, "till_lines", F.concat(F.lit("bad_"), "bad_column"))), "quarantine")
    out.commit()
    return stored


def _weekly_rates(purchases: DataFrame, cutoff: dt.date) -> DataFrame:
    """(product_id, half_life, rate): units a week that each product sells, by the rows received before ``cutoff``.

    Weeks are counted back from the cutoff. The last ones are not complete, as some rows arrive late; each week counts
    for the share of its rows that usually has arrived by then.
    """
    seen = purchases.filter((F.col("received_at") < F.lit(cutoff)) & (F.col("order_date") < F.lit(cutoff)))
    age = F.datediff(F.lit(cutoff), "order_date")
    lag = F.greatest(F.lit(0), F.datediff(F.to_date("received_at"), "order_date"))
    # Sales are complete once they are old enough; how late they came tells what is still missing of newer ones.
    arrivals = (
        seen.filter(age > LATEST_ARRIVAL)
        .groupBy(F.least(lag, F.lit(LATEST_ARRIVAL)).alias("lag"))
        .agg(F.count("*").alias("n"))
        .agg(F.collect_list(F.struct("lag", "n")).alias("lags"), F.sum("n").alias("all"))
    )
    arrived = F.expr("aggregate(filter(lags, l -> l.lag < age), 0L, (sum, l) -> sum + l.n) / all")
    ages = F.explode(F.sequence(F.lit(1), F.lit(7 * ((LATEST_ARRIVAL + 7) // 7)))).alias("age")
    shares = (
        arrivals.select("lags", "all", ages)
        .groupBy(F.floor((F.col("age") - 1) / 7).alias("week"))
        .agg(F.avg(F.coalesce(arrived, F.lit(1.0))).alias("share"))
    )
    sold = seen.groupBy("product_id", F.floor((age - 1) / 7).alias("week")).agg(F.count("*").alias("units"))
    # A product counts from the week of its first sale on, weeks without a sale included.
    weeks = sold.groupBy("product_id").agg(F.max("week").alias("first")).select(
        "product_id", F.explode(F.sequence(F.lit(0).cast("long"), "first")).alias("week")
    )
    half_life = F.explode(F.array(*map(F.lit, HALF_LIVES))).alias("half_life")
    weighed = (
        weeks.join(sold, ["product_id", "week"], "left")
        .join(shares, "week", "left")
        .select("*", half_life)
        .withColumn("weight", F.pow(F.lit(0.5), F.col("week") / F.col("half_life")))
    )
    units, exposure = F.coalesce("units", F.lit(0)), F.coalesce("share", F.lit(1.0))
    return weighed.groupBy("product_id", "half_life").agg(
        F.try_divide(F.sum(units * F.col("weight")), F.sum(exposure * F.col("weight"))).alias("rate")
    )


def _best_half_life(purchases: DataFrame, cutoff: dt.date) -> int:
    """The half-life whose forecast, made four weeks before ``cutoff``, is closest to what has been sold since."""
    start = cutoff - dt.timedelta(weeks=FORECAST_WEEKS)
    since = purchases.filter((F.col("received_at") < F.lit(cutoff)) & F.col("order_date").between(start, cutoff - dt.timedelta(days=1)))
    actual = since.groupBy("product_id").agg(F.count("*").alias("units"))
    error = F.abs(F.coalesce("units", F.lit(0)) - FORECAST_WEEKS * F.col("rate"))
    tried = _weekly_rates(purchases, start).join(actual, "product_id", "left").groupBy("half_life").agg(F.sum(error).alias("error"))
    best = tried.orderBy("error", "half_life").first()
    return best["half_life"] if best else HALF_LIVES[-1]


def demand_forecast(purchases: DataFrame, menu: DataFrame, out_path: str, cutoff: dt.date = FORECAST_CUTOFF) -> DataFrame:
    """Write the expected units of every menu product in each of the four weeks from ``cutoff`` on, and return them.

    Learned only from purchases received before the cutoff: a weighted mean of the product's weekly sales in which
    older weeks count less. How much less is decided by a trial on the last four weeks.
    """
    on_menu = purchases.join(menu.select("product_id"), "product_id", "left_semi").filter("order_date IS NOT NULL")
    rates = _weekly_rates(on_menu, cutoff).filter(F.col("half_life") == _best_half_life(on_menu, cutoff))
    starts = F.explode(F.array(*[F.lit(cutoff + dt.timedelta(weeks=w)) for w in range(FORECAST_WEEKS)])).alias("week_start")
    forecast = menu.select("product_id", starts).join(rates, "product_id", "left")
    version = publish(forecast.select("product_id", "week_start", F.coalesce("rate", F.lit(0.0)).alias("units_forecast")), out_path)
    return read_version(menu.sparkSession, out_path, version)


def run_combined_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return combined_sales_load(t.purchases, t.till_lines, t.memberships, t.menu, job_folder(spark, "combined-sales", folder))


def run_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return demand_forecast(t.purchases, t.menu, job_folder(spark, "demand-forecast", folder))


# The same result in DuckDB SQL, over views named after the input tables; tests compare the two.
COMBINED_SALES_LOAD_SQL = rf"""
WITH {LOADED_CTE},
known AS (SELECT customer_id FROM purchases UNION SELECT customer_id FROM memberships),
units AS (
  SELECT order_date, CASE WHEN canonical IN (SELECT * FROM known) THEN canonical ELSE customer_id END AS customer_id, product_id,
         1 AS bought, 0 AS taken
  FROM (SELECT *, upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS canonical FROM purchases)
  WHERE order_date IS NOT NULL AND product_id IS NOT NULL
  UNION ALL SELECT order_date, customer_id, product_id, 0, quantity FROM loaded),
sales AS (SELECT order_date, customer_id, product_id, CAST(sum(bought) AS BIGINT) AS purchase_units,
                 CAST(sum(taken) AS DECIMAL(38,0)) AS till_units FROM units GROUP BY ALL)
SELECT s.*, CAST((purchase_units + till_units) * price AS DECIMAL(38,0)) AS amount FROM sales s LEFT JOIN menu USING (product_id)
"""
