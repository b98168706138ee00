"""Visits recorded by the till: loading its raw text export, visit habits, products bought together and
suggestions.

``till_lines`` holds one row per line of a visit; rows that share ``visit_id`` and ``line_no`` are copies. A line
is loaded when its date and quantity texts can be read and it names a product. Analyses use the loaded lines with
a quantity of one or more; zero and negative quantities are corrections, not sales.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions import parse_iso_date, parse_whole_number
from tillwise.operators import tasks_for
from tillwise.sources import Tables
from tillwise.sources.tables import JobOutput, job_folder, work_root

#: Sets of products are listed if this many visits, or one in so many of all visits, have them.
MEAL_SET_VISITS, MEAL_SET_SHARE = 10, 5000
SUGGESTIONS = 5
#: Suggestions are learned from the lines before this date.
SUGGESTION_CUTOFF = dt.date(2024, 7, 1)
#: Customers and related products are scored in blocks of about so many products bought and pairs of products.
BOUGHT_ROWS, RELATED_PAIRS = 1_000_000, 4_000_000


def split_till_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantine) lines. The quarantine keeps both texts as delivered and names the first column that
    cannot be loaded in ``bad_column``."""
    tagged = raw.distinct().withColumns(
        {"order_date": parse_iso_date("date_text"), "quantity": parse_whole_number("quantity_text")}
    )
    bad = (
        F.when(F.col("order_date").isNull(), F.lit("date_text"))
        .when(F.col("product_id").isNull(), F.lit("product_id"))
        .when(F.col("quantity").isNull(), F.lit("quantity_text"))
    )
    tagged = tagged.withColumn("bad_column", bad)
    loaded = tagged.filter(F.col("bad_column").isNull()).select(
        "visit_id", "line_no", "customer_id", "order_date", "product_id", "quantity"
    )
    return loaded, tagged.filter(F.col("bad_column").isNotNull()).select(*raw.columns, "bad_column")


def till_lines_load(raw: DataFrame, out_folder: str) -> DataFrame:
    """Write the readable lines as the typed table ``visit_lines`` and the others to ``quarantine`` under
    ``out_folder``, as new versions that replace what readers see. Returns the stored lines."""
    loaded, quarantine = split_till_lines(raw)
    out = JobOutput(raw.sparkSession, out_folder)
    stored = out.write(loaded, "visit_lines")
    out.write(quarantine, "quarantine")
    out.commit()
    return stored


def sold_lines(raw: DataFrame) -> DataFrame:
    """Loaded lines that sold at least one unit."""
    return split_till_lines(raw)[0].filter("quantity >= 1")


def customer_visit_rhythm(raw: DataFrame) -> DataFrame:
    """Visits, units and days between visits per known customer.

    ``mean_gap_days`` is NULL for customers seen on a single day; ``days_since_last`` counts up to the newest
    day on which any known customer bought.
    """
    lines = sold_lines(raw).filter(F.col("customer_id").isNotNull())
    newest = lines.agg(F.max("order_date")).scalar()
    per_customer = lines.groupBy("customer_id").agg(
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct("order_date").alias("visit_days"),
        F.sum(F.col("quantity").cast("decimal(19,0)")).cast("decimal(38,0)").alias("units"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    gap = F.datediff("last_date", "first_date") / (F.col("visit_days") - 1)
    return per_customer.select(
        "*",
        F.when(F.col("visit_days") > 1, gap).alias("mean_gap_days"),
        F.datediff(newest, "last_date").alias("days_since_last"),
    )


def _baskets(lines: DataFrame) -> DataFrame:
    """Each visit's different products. Placing rows by visit serves both sides of the join that pairs them."""
    return lines.select("visit_id", "product_id").repartition("visit_id").distinct()


def _pairs(baskets: DataFrame) -> DataFrame:
    """(product_a, product_b, visits_together) for products that share a visit, the smaller id first."""
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    return (
        a.join(b, "visit_id")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("visits_together"))
    )


def _visits_per_product(baskets: DataFrame, product: str, visits: str) -> DataFrame:
    return baskets.groupBy(F.col("product_id").alias(product)).agg(F.count("*").alias(visits))


def products_bought_together(raw: DataFrame) -> DataFrame:
    """Pairs of products that share visits, with ``lift``: how many times more often than if customers
    chose them independently."""
    baskets = _baskets(sold_lines(raw))
    all_visits = baskets.agg(F.count_distinct("visit_id")).scalar()
    return (
        _pairs(baskets)
        .join(_visits_per_product(baskets, "product_a", "visits_a"), "product_a")
        .join(_visits_per_product(baskets, "product_b", "visits_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "visits_together",
            "visits_a",
            "visits_b",
            (F.col("visits_together").cast("double") * all_visits / F.col("visits_a") / F.col("visits_b")).alias("lift"),
        )
    )


def meal_sets(raw: DataFrame, min_visits: float | None = None) -> DataFrame:
    """Sets of three or more products that occur together in at least ``min_visits`` visits, of any size.

    By default that is one in 5,000 visits, and 10 at least. Frequent sets are grown from shared beginnings
    (FP-growth), each task following its own products, so that rare combinations of large orders are never listed.
    """
    # Copies of a line and all lines of a visit are placed together once, for all steps below.
    tasks = tasks_for(raw)
    placed = raw.repartition(tasks, "visit_id")
    visits = sold_lines(placed).groupBy("visit_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    n = visits.count()
    least = math.ceil(max(MEAL_SET_VISITS, n / MEAL_SET_SHARE) if min_visits is None else min_visits)
    if n == 0 or least > n:
        return raw.sparkSession.createDataFrame([], "products ARRAY<BIGINT>, visits BIGINT")
    # Half a visit less, so that rounding cannot turn the share back into a larger number.
    found = FPGrowth(minSupport=(least - 0.5) / n, numPartitions=tasks).fit(visits.select("items")).freqItemsets
    return found.filter(F.size("items") >= 3).select(F.array_sort("items").alias("products"), F.col("freq").alias("visits"))


def _best_in_block(bought: pa.Table, related: pa.Table) -> pa.Table:
    """The best new products of one block's customers among one block's related products; ties to the smaller id."""
    lists = related.column("others").combine_chunks()
    targets, places = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    weights = related.column("weights").combine_chunks().flatten().to_numpy()
    ends = np.cumsum(lists.value_lengths().to_numpy())[:-1]
    rows = dict(zip(related.column("product_id").to_pylist(), zip(np.split(places, ends), np.split(weights, ends))))

    customers = bought.column("customer_id").combine_chunks().dictionary_encode()
    codes, products = customers.indices.to_numpy(), bought.column("product_id").to_numpy()
    order = np.lexsort((products, codes))
    codes, products, times = codes[order], products[order], bought.column("times").to_numpy()[order]
    own = np.searchsorted(targets, products)
    known = np.append(targets, -1)[own] == products if len(targets) else np.zeros(len(products), bool)
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    found_customers, found_products, found_scores = [], [], []
    for start, end in zip(starts, [*starts[1:], len(codes)]):
        scores = np.zeros(len(targets))
        for product, n in zip(products[start:end].tolist(), times[start:end].tolist()):
            if product in rows:
                others, weight = rows[product]
                scores[others] += n * weight
        scores[own[start:end][known[start:end]]] = 0
        least = np.partition(scores, -SUGGESTIONS)[-SUGGESTIONS] if len(scores) > SUGGESTIONS else 0
        best = np.flatnonzero((scores >= least) & (scores > 0))
        best = best[np.argsort(-scores[best], kind="stable")][:SUGGESTIONS]
        found_customers.append(np.full(len(best), codes[start]))
        found_products.append(targets[best])
        found_scores.append(scores[best])
    names = customers.dictionary.take(pa.array(np.concatenate([np.empty(0, np.int32), *found_customers])))
    columns = [names, *(pa.array(np.concatenate([np.empty(0, kind), *c])) for kind, c in ((np.int64, found_products), (float, found_scores)))]
    return pa.Table.from_arrays(columns, ["customer_id", "product_id", "score"])


def _best_related(bought: DataFrame, affinity: DataFrame) -> DataFrame:
    """(customer_id, product_id, score) with each customer's best new products by ``affinity`` (product_id, other,
    weight), at most five from each block of products.

    A score sums the weights of all products that the customer ``bought`` (customer_id, product_id, times). There are
    far more such weights than rows of either table, so they are added up in memory, block by block, and never become
    rows. The blocks' sizes are fixed; only their number grows with the tables.
    """
    parallel = bought.sparkSession.sparkContext.defaultParallelism
    customer_blocks = max(parallel, math.ceil(bought.count() / BOUGHT_ROWS))
    product_blocks = math.ceil(affinity.count() / RELATED_PAIRS) or 1

    def block(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    related = (
        affinity.groupBy("product_id", block("other", product_blocks).alias("p"))
        .agg(F.collect_list(F.struct("other", "weight")).alias("related"))
        .select("product_id", "p", F.col("related.other").alias("others"), F.col("related.weight").alias("weights"))
        .withColumn("c", every(customer_blocks))
    )
    customers = bought.withColumns({"c": block("customer_id", customer_blocks), "p": every(product_blocks)})
    return (
        customers.groupBy("c", "p")
        .cogroup(related.groupBy("c", "p"))
        .applyInArrow(_best_in_block, "customer_id string, product_id long, score double")
    )


def menu_suggestions(raw: DataFrame, menu: DataFrame, cutoff: dt.date = SUGGESTION_CUTOFF) -> DataFrame:
    """Up to five menu products for every customer who bought from the menu before ``cutoff``, none of which
    they had bought by then, best first.

    A product scores by how often it shares visits with what the customer buys, in proportion to both products'
    visits; common products are damped by the square root only, as they are likelier to be bought at all. The
    most visited products fill up the list of customers for whom too few share a visit with their own.
    """
    lines = (
        sold_lines(raw)
        .filter(F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(cutoff)))
        .join(menu.select("product_id"), "product_id", "left_semi")
    )
    work_root(raw.sparkSession)
    # A row for each customer and product, read by all steps below.
    bought = lines.groupBy("customer_id", "product_id").agg(F.count("*").alias("times")).checkpoint()
    baskets = _baskets(lines)
    pairs = _pairs(baskets)
    both_ways = pairs.selectExpr("product_a product_id", "product_b other", "visits_together").unionByName(
        pairs.selectExpr("product_b product_id", "product_a other", "visits_together")
    )
    affinity = (
        both_ways.join(_visits_per_product(baskets, "product_id", "own"), "product_id")
        .join(_visits_per_product(baskets, "other", "others"), "other")
        .select("product_id", "other", (F.col("visits_together") / F.col("own") / F.sqrt("others")).alias("weight"))
        .checkpoint()
    )
    best_first = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    # Among the n + 5 most visited products, a customer who bought n has not bought at least five. This window
    # orders the menu, a small table, as a whole.
    ranked = (
        menu.select("product_id")
        .distinct()
        .join(_visits_per_product(baskets, "product_id", "visits"), "product_id", "left")
        .select(F.row_number().over(Window.orderBy(F.desc_nulls_last("visits"), "product_id")).alias("place"), "product_id")
    )
    fillers = (
        bought.groupBy("customer_id")
        .agg(F.count("*").cast("int").alias("n"))
        .select("customer_id", F.explode(F.sequence(F.lit(1), F.col("n") + SUGGESTIONS)).alias("place"))
        .join(ranked, "place")
        .select("customer_id", "product_id", (-F.col("place")).cast("double").alias("score"))
    )
    candidates = (
        _best_related(bought, affinity)
        .unionByName(fillers)
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(bought, ["customer_id", "product_id"], "left_anti")
    )
    return (
        candidates.withColumn("position", F.row_number().over(best_first))
        .filter(F.col("position") <= SUGGESTIONS)
        .select("customer_id", "position", "product_id")
    )


def run_till_lines_load(spark: SparkSession, folder: str) -> DataFrame:
    return till_lines_load(Tables(spark, folder).till_lines, job_folder(spark, "till-lines-load", folder))


def run_customer_visit_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    return customer_visit_rhythm(Tables(spark, folder).till_lines)


def run_products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return products_bought_together(Tables(spark, folder).till_lines)


def run_meal_sets(spark: SparkSession, folder: str) -> DataFrame:
    return meal_sets(Tables(spark, folder).till_lines)


def run_menu_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return menu_suggestions(t.till_lines, t.menu)


# The same results in DuckDB SQL, over views named after the input tables; tests compare the two.

LOADED_CTE = """
loaded AS (
  SELECT visit_id, line_no, customer_id, order_date, product_id, quantity
  FROM (SELECT DISTINCT *,
               CASE WHEN regexp_matches(trim(date_text), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND trim(date_text) >= '0001'
                    THEN TRY_CAST(trim(date_text) AS DATE) END AS order_date,
               CASE WHEN regexp_matches(trim(quantity_text), '^[+-]?[0-9]+$')
                    THEN TRY_CAST(trim(quantity_text) AS BIGINT) END AS quantity
        FROM till_lines)
  WHERE order_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL)
"""

TILL_LINES_LOAD_SQL = f"WITH {LOADED_CTE} SELECT * FROM loaded"

CUSTOMER_VISIT_RHYTHM_SQL = f"""
WITH {LOADED_CTE}, used AS (SELECT * FROM loaded WHERE customer_id IS NOT NULL AND quantity >= 1)
SELECT customer_id, count(DISTINCT visit_id) AS visits, count(DISTINCT order_date) AS visit_days,
       CAST(sum(quantity) AS DECIMAL(38,0)) AS units, min(order_date) AS first_date, max(order_date) AS last_date,
       (max(order_date) - min(order_date)) / nullif(count(DISTINCT order_date) - 1, 0) AS mean_gap_days,
       CAST((SELECT max(order_date) FROM used) - max(order_date) AS INTEGER) AS days_since_last
FROM used GROUP BY customer_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {LOADED_CTE}, baskets AS (SELECT DISTINCT visit_id, product_id FROM loaded WHERE quantity >= 1),
n AS (SELECT product_id, count(*) AS visits FROM baskets GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS visits_together
          FROM baskets a JOIN baskets b ON a.visit_id = b.visit_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, visits_together, a.visits AS visits_a, b.visits AS visits_b,
       visits_together * (SELECT count(DISTINCT visit_id) FROM baskets)::DOUBLE / (a.visits * b.visits) AS lift
FROM pairs JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b
"""
