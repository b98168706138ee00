"""How customers come and go: who is active, how regularly they buy, and how likely they are to return.

All queries first reduce the purchases to one row per customer and day or week, so what is kept for one customer, the
house account included, is limited by the calendar. A NULL date belongs to no day and is left out, except where every
purchase has its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators import latest_up_to, tasks_for
from tillwise.plans.loyalty import customer_visit_dates
from tillwise.plans.visits import LOADED_CTE, sold_lines
from tillwise.sources import Tables
from tillwise.sources.tables import commit_version, has_version, job_folder, new_version_stamp, write_version

ACTIVE_DAYS = 28
RETURN_HORIZON = 30
#: Sketches of 2 ** 14 registers: the error of an estimate is usually below 1 %, and 5 % is out of reach.
SKETCH_BITS = 14


def last_visit_before_purchase(purchases: DataFrame, till_lines: DataFrame) -> DataFrame:
    """Every purchase with the same customer's latest till visit up to that day; of several on a day, the one with the
    smallest id. Identical purchases all keep their rows."""
    visits = sold_lines(till_lines).select("customer_id", "order_date", "visit_id")
    rows = purchases.select("customer_id", "order_date", "product_id")
    return latest_up_to(rows, visits, "customer_id", "order_date", "visit_id", "visit").select(
        *rows.columns,
        F.col("visit.value").alias("visit_id"),
        F.col("visit.time").alias("visit_date"),
        F.datediff("order_date", "visit.time").alias("days_since_visit"),
    )


def store_daily_buyers(purchases: DataFrame, path: str) -> None:
    """Add a sketch of each day's buyers to the table at ``path``, from the purchases received since the last call.

    A late row adds a sketch to the day of its sale. Sketches of one day merge, and taking a purchase in twice changes
    nothing, so rows received in the very moment up to which the last call read are read again.
    """
    spark = purchases.sparkSession
    new = purchases
    if has_version(spark, path):
        seen = spark.read.schema("received_upto TIMESTAMP").parquet(f"{path}/_versions").agg(F.max("received_upto")).first()[0]
        if seen is not None:
            new = purchases.filter(F.col("received_at") >= F.lit(seen))
    version = new_version_stamp()
    buyers = F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers")
    per_day = new.groupBy("order_date").agg(buyers, F.max("received_at").alias("received_upto"))
    stored = write_version(per_day, path, version)
    upto = stored.agg(F.max("received_upto")).first()[0]
    commit_version(spark, path, version, {"received_upto": upto}, "received_upto TIMESTAMP")


def rolling_active_customers(purchases: DataFrame, path: str, window: int = ACTIVE_DAYS) -> DataFrame:
    """Estimated number of different buyers in the ``window`` days up to each date, from the stored sketches, after
    the new purchases have been added to them."""
    store_daily_buyers(purchases, path)
    sketches = purchases.sparkSession.read.schema("order_date DATE, buyers BINARY").parquet(path).filter("order_date IS NOT NULL")
    newest = sketches.agg(F.max("order_date")).scalar()
    last = F.least(F.date_add("order_date", window - 1), newest)
    return (
        sketches.select(F.explode(F.sequence("order_date", last)).alias("day"), "buyers")
        .groupBy("day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("customers_estimate"))
    )


def visit_streaks(purchases: DataFrame) -> DataFrame:
    """Each customer's longest run of consecutive weeks (from Monday) with a purchase; of equally long ones the latest.

    Rows are placed by customer and week first, which spreads a customer with very many purchases, and then by customer.
    """
    n = tasks_for(purchases)
    weeks = (
        purchases.filter("order_date IS NOT NULL")
        .select("customer_id", F.trunc("order_date", "week").alias("week"))
        .repartition(n, "customer_id", "week")
        .distinct()
        .repartition(n, "customer_id")
    )
    # Weeks of one run are as many weeks after their run's start as they are rows after its first row.
    nth = F.row_number().over(Window.partitionBy("customer_id").orderBy("week"))
    runs = weeks.withColumn("start", F.date_sub("week", nth * 7)).groupBy("customer_id", "start")
    run = F.struct(F.count("*").alias("weeks"), F.max("week").alias("last_week"), F.min("week").alias("first_week"))
    longest = runs.agg(run.alias("run")).groupBy("customer_id").agg(F.max("run").alias("run"))
    return longest.select("customer_id", "run.weeks", "run.first_week", "run.last_week")


def return_odds(purchases: DataFrame, horizon: int = RETURN_HORIZON) -> DataFrame:
    """The chance that a customer who has been quiet for some days buys again within ``horizon`` days.

    Every day with a purchase starts a gap. Gaps that have not ended yet count for as long as they have lasted, so
    that recent customers do not look lost (the Kaplan-Meier estimate).
    """
    days = customer_visit_dates(purchases).filter("order_date IS NOT NULL")
    newest = days.agg(F.max("order_date")).scalar()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = days.select("order_date", following.alias("next"))
    by_length = gaps.groupBy(F.datediff(F.coalesce("next", newest), "order_date").alias("quiet_days")).agg(
        F.count("*").alias("gaps"), F.count("next").alias("returned")
    )
    # From here on there is one row for each length, at most as many as the calendar has days.
    longer = Window.orderBy(F.desc("quiet_days"))
    shorter = Window.orderBy("quiet_days")
    at_risk = by_length.withColumn("at_risk", F.sum("gaps").over(longer)).filter("returned > 0")
    stays = 1 - F.col("returned") / F.col("at_risk")
    away = F.when(F.min(stays).over(shorter) > 0, F.exp(F.sum(F.log(stays)).over(shorter))).otherwise(0.0)
    later = F.last("still_away").over(shorter.rangeBetween(0, horizon))
    return at_risk.select("quiet_days", "at_risk", "returned", away.alias("still_away")).withColumn(
        "return_chance", F.when(F.col("still_away") > 0, 1 - later / F.col("still_away"))
    )


def run_last_visit_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return last_visit_before_purchase(t.purchases, t.till_lines)


def run_rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_active_customers(Tables(spark, folder).purchases, job_folder(spark, "daily-buyers", folder))


def run_visit_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return visit_streaks(Tables(spark, folder).purchases)


def run_return_odds(spark: SparkSession, folder: str) -> DataFrame:
    return return_odds(Tables(spark, folder).purchases)


# The same results in DuckDB SQL, over views named after the input tables; tests compare the two.

LAST_VISIT_BEFORE_PURCHASE_SQL = f"""
WITH {LOADED_CTE},
visits AS (SELECT customer_id, order_date AS visit_date, min(visit_id) AS visit_id FROM loaded
           WHERE customer_id IS NOT NULL AND quantity >= 1 GROUP BY ALL)
SELECT p.customer_id, order_date, product_id, visit_id, visit_date, CAST(order_date - visit_date AS INTEGER) AS days_since_visit
FROM purchases p ASOF LEFT JOIN visits v ON p.customer_id = v.customer_id AND p.order_date >= v.visit_date
"""

VISIT_STREAKS_SQL = """
WITH weeks AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', order_date) AS DATE) AS week FROM purchases
               WHERE order_date IS NOT NULL),
runs AS (
  SELECT customer_id, count(*) AS weeks, min(week) AS first_week, max(week) AS last_week
  FROM (SELECT *, week - CAST(7 * row_number() OVER (PARTITION BY customer_id ORDER BY week) AS INTEGER) AS start FROM weeks)
  GROUP BY customer_id, start)
SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY weeks DESC, last_week DESC) = 1
"""

RETURN_ODDS_SQL = f"""
WITH days AS (SELECT DISTINCT customer_id, order_date FROM purchases WHERE order_date IS NOT NULL),
gaps AS (SELECT order_date, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next FROM days),
lengths AS (SELECT CAST(coalesce(next, (SELECT max(order_date) FROM days)) - order_date AS INTEGER) AS quiet_days,
                   count(*) AS gaps, count(next) AS returned FROM gaps GROUP BY ALL),
risks AS (SELECT quiet_days, CAST(sum(gaps) OVER (ORDER BY quiet_days DESC) AS BIGINT) AS at_risk, returned FROM lengths),
odds AS (SELECT *, product(1 - returned / at_risk) OVER (ORDER BY quiet_days) AS still_away FROM risks WHERE returned > 0)
SELECT *, CASE WHEN still_away > 0 THEN
         1 - last(still_away) OVER (ORDER BY quiet_days RANGE BETWEEN CURRENT ROW AND {RETURN_HORIZON} FOLLOWING) / still_away
       END AS return_chance
FROM odds
"""
