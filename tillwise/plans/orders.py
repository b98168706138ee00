"""Wholesale order analytics: per-account totals, credit rankings, quantity bands and data audits.

Inputs: ``accounts`` (unique ``customer_number``), ``order_headers`` (unique ``order_number``) and
``order_lines`` (the large table; ``(order_number, order_line_number)`` is not unique and repeated lines
each count). Amounts are ``quantity_ordered * price_each`` in exact decimals; a line with a NULL factor
adds nothing and a sum with nothing added is NULL.

Scale notes. Lines are reduced to one row per order before they meet the headers, so every later join
and aggregation works on orders, not lines. Rankings by country avoid one-task-per-country windows:
ranks come from a histogram of limits, and top-n per country uses Spark's partial group limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators import ranks_by_value, sums_of_greater, top_n_per_group
from tillwise.sources import Tables, publish, read_version
from tillwise.sources.tables import job_folder

AMOUNT_TYPE = "decimal(38,2)"
QUANTITY_THRESHOLD = 30
#: Statuses of orders that are still to be delivered or paid.
OPEN_STATUSES = ("In Process", "On Hold", "Disputed")
AMOUNT_FRACTIONS = (0.25, 0.5, 0.75, 0.95)
PERCENTILE_ACCURACY = 10_000


def line_amount() -> Column:
    return F.col("quantity_ordered") * F.col("price_each")


def order_amounts(lines: DataFrame) -> DataFrame:
    """One row per order number that has lines, with the summed line amount (NULL if none adds)."""
    return lines.groupBy("order_number").agg(F.sum(line_amount()).alias("amount"))


def customer_order_totals(accounts: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with lines and their total amount per account; accounts without such orders drop out."""
    matched = order_amounts(lines).join(headers.select("order_number", "customer_number"), "order_number")
    per_account = matched.groupBy("customer_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.sum("amount").cast(AMOUNT_TYPE).alias("total_amount"),
    )
    return per_account.join(accounts.select("customer_number", "customer_name"), "customer_number").select(
        "customer_number", "customer_name", "total_orders", "total_amount"
    )


def line_amounts(accounts: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order line that reaches an account: account, order number and the line amount."""
    return (
        lines.join(headers.select("order_number", "customer_number"), "order_number")
        .join(accounts.select("customer_number", "customer_name"), "customer_number")
        .select("customer_number", "customer_name", "order_number", line_amount().alias("amount"))
    )


def totals_from_lines(amounts: DataFrame) -> DataFrame:
    """Per account in a line-amount table: distinct orders and summed amount.

    Written as two aggregations (per order, then per account), which is how a distinct count beside a
    sum is planned anyway, so the order count needs no distinct-aggregate expansion.
    """
    per_order = amounts.groupBy("customer_number", "customer_name", "order_number").agg(
        F.sum("amount").alias("amount")
    )
    return per_order.groupBy("customer_number", "customer_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.sum("amount").cast(AMOUNT_TYPE).alias("total_amount_sum"),
    )


def customer_totals_from_lines(accounts: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """The per-account order count and amount, by way of the line-amount table."""
    return totals_from_lines(line_amounts(accounts, headers, lines))


def _order_counts(headers: DataFrame) -> DataFrame:
    return headers.groupBy("customer_number").agg(F.count(F.lit(1)).alias("_orders"))


def customer_orders_grand_total(accounts: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every account with its own order count (0 if none) beside the grand total of all order lines
    that match any order, whatever its account. The grand total is a scalar subquery."""
    grand = (
        lines.join(headers.select("order_number"), "order_number", "left_semi")
        .agg(F.sum(line_amount()).cast(AMOUNT_TYPE))
    )
    return accounts.join(_order_counts(headers), "customer_number", "left").select(
        "customer_number",
        "customer_name",
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        grand.scalar().cast(AMOUNT_TYPE).alias("total_amount"),
    )


def customer_orders_own_total(accounts: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every account with its own order count (orders without lines included) and own amount, NULL
    when no line of its orders adds to it."""
    return _own_totals(accounts, headers, lines).drop("country")


def _own_totals(accounts: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    per_order = headers.select("order_number", "customer_number").join(order_amounts(lines), "order_number", "left")
    per_account = per_order.groupBy("customer_number").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("amount").alias("_amount")
    )
    return accounts.join(per_account, "customer_number", "left").select(
        "customer_number",
        "customer_name",
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.col("_amount").cast(AMOUNT_TYPE).alias("total_amount"),
        "country",
    )


def credit_ranking(accounts: DataFrame) -> DataFrame:
    """Row number, rank and dense rank of every account by credit limit within its country.

    Countries compare exactly and NULL is one country; limits run high to low with NULL last; row
    numbers break ties by ascending account number, ranks do not.
    """
    ranked = ranks_by_value(
        accounts,
        "country",
        "credit_limit",
        "customer_number",
        row_col="row_num",
        rank_col="credit_rank",
        dense_col="credit_dense_rank",
    )
    return ranked.select(
        "customer_number", "customer_name", "credit_limit", "country", "row_num", "credit_rank", "credit_dense_rank"
    )


def second_by_credit(accounts: DataFrame, n: int = 2) -> DataFrame:
    """The ``n``-th row of each country in credit ranking order, with its ranks.

    Only the first ``n`` rows of a country matter: a row's rank counts the rows above it, which all come
    earlier. So the plan keeps ``n`` rows per country with a partial group limit before the shuffle and
    ranks the survivors, instead of ranking whole countries.
    """
    order = [F.col("credit_limit").desc_nulls_last(), F.col("customer_number").asc()]
    head = top_n_per_group(accounts, ["country"], order, n, position_col="row_num")
    by_limit = Window.partitionBy("country").orderBy(F.col("credit_limit").desc_nulls_last())
    return (
        head.withColumn("credit_rank", F.rank().over(by_limit).cast("bigint"))
        .withColumn("credit_dense_rank", F.dense_rank().over(by_limit).cast("bigint"))
        .filter(F.col("row_num") == n)
        .select(
            "customer_number",
            "customer_name",
            "credit_limit",
            "country",
            "row_num",
            "credit_rank",
            "credit_dense_rank",
        )
    )


def quantity_bands(lines: DataFrame, threshold: int = QUANTITY_THRESHOLD) -> DataFrame:
    """Label every line as above, equal to or under the threshold; a NULL quantity counts as under."""
    q = F.col("quantity_ordered")
    remarks = (
        F.when(q > threshold, F.lit(f"The quantity is greater than {threshold}"))
        .when(q == threshold, F.lit(f"The quantity is {threshold}"))
        .otherwise(F.lit(f"The quantity is under {threshold}"))
    )
    return lines.select("order_number", "quantity_ordered", remarks.alias("remarks"))


def orders_without_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Order headers whose order number appears on no order line."""
    return headers.join(lines.select("order_number"), "order_number", "left_anti").select(
        "order_number", "customer_number", "order_date", "status"
    )


def order_lines_audit(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Four counts of problem lines: unknown order, NULL quantity, NULL price and repeated rows (a group
    of k identical lines contributes k - 1)."""
    known = headers.select("order_number", F.lit(True).alias("_known"))
    flags = lines.join(known, "order_number", "left").agg(
        F.sum(F.when(F.col("_known").isNull(), 1).otherwise(0)).alias("orphan_order"),
        F.sum(F.when(F.col("quantity_ordered").isNull(), 1).otherwise(0)).alias("null_quantity"),
        F.sum(F.when(F.col("price_each").isNull(), 1).otherwise(0)).alias("null_price"),
    )
    repeated = (
        lines.groupBy(*lines.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .agg(F.sum(F.col("_copies") - 1).alias("repeated_row"))
    )
    issues = ["orphan_order", "null_quantity", "null_price"]
    stacked = flags.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).alias("line_rows")) for i in issues])
        ).alias("_i")
    ).select("_i.issue", "_i.line_rows")
    counted = stacked.unionByName(repeated.select(F.lit("repeated_row").alias("issue"), F.col("repeated_row").alias("line_rows")))
    return counted.select("issue", F.coalesce("line_rows", F.lit(0)).cast("bigint").alias("line_rows"))


def top_customers_by_country(accounts: DataFrame, headers: DataFrame, lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` accounts with the highest own order amount in each country (ties: account number)."""
    own = _own_totals(accounts, headers, lines).filter(F.col("total_amount").isNotNull())
    order = [F.col("total_amount").desc(), F.col("customer_number").asc()]
    return top_n_per_group(own, ["country"], order, k, position_col="position").select(
        "country", "customer_number", "customer_name", "total_amount", "position"
    )


def approx_order_amount_quantiles(
    headers: DataFrame, lines: DataFrame, fractions=AMOUNT_FRACTIONS, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of per-order amounts, over orders with at least one fully priced line."""
    priced = lines.filter(F.col("quantity_ordered").isNotNull() & F.col("price_each").isNotNull())
    amounts = order_amounts(priced).join(headers.select("order_number"), "order_number", "left_semi")
    values = F.percentile_approx("amount", list(fractions), accuracy)
    wanted = F.array(*[F.lit(float(f)) for f in fractions])
    return (
        amounts.agg(values.alias("_values"))
        .select(F.explode(F.arrays_zip(wanted.alias("fraction"), F.col("_values").alias("amount"))).alias("_p"))
        .select(F.col("_p.fraction").alias("fraction"), F.col("_p.amount").cast(AMOUNT_TYPE).alias("amount"))
    )


def account_value_classes(accounts: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Accounts with an order amount above 0, in the classes that bring the first 80 % of it (A), the next 15 % (B)
    and the rest (C). The account that crosses a limit belongs to the higher class; equal amounts share theirs."""
    totals = _own_totals(accounts, headers, lines).filter("total_amount > 0")
    ranked, whole = sums_of_greater(totals, "total_amount", "amount_above")

    def below(percent: int) -> Column:
        return F.col("amount_above") * 100 < F.lit(whole * percent)

    value_class = F.when(below(80), "A").when(below(95), "B").otherwise("C")
    return ranked.select("customer_number", "customer_name", "total_amount", "amount_above", value_class.alias("value_class"))


def run_account_value_classes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return account_value_classes(t.accounts, t.order_headers, t.order_lines)


def order_status_summary(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order status: orders, orders that have lines, their order lines and total amount (NULL when no
    line adds to it). Shows how much value sits in cancelled, disputed or held orders. Lines are reduced
    to one row per order before meeting the headers."""
    per_order = lines.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(line_amount()).alias("_amount")
    )
    joined = headers.select("order_number", "status").join(per_order, "order_number", "left")
    return joined.groupBy("status").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count("_lines").cast("bigint").alias("orders_with_lines"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("order_lines"),
        F.sum("_amount").cast(AMOUNT_TYPE).alias("total_amount"),
    )


def order_totals_report(accounts: DataFrame, headers: DataFrame, lines: DataFrame, out_path: str) -> DataFrame:
    """Write :func:`customer_order_totals` as a new version of the report table at ``out_path``, stored
    ordered by amount (highest first, NULL last) then account, and return the stored rows."""
    report = customer_order_totals(accounts, headers, lines)
    version = publish(report, out_path, sort_by=[F.col("total_amount").desc_nulls_last(), F.col("customer_number")])
    return read_version(accounts.sparkSession, out_path, version)


def credit_exposure(
    accounts: DataFrame, headers: DataFrame, lines: DataFrame, open_statuses: tuple[str, ...] = OPEN_STATUSES
) -> DataFrame:
    """Every account's unfinished orders against its credit limit.

    ``credit_left`` is negative for accounts beyond their limit and NULL for those without one. Accounts without
    open orders have 0 of them, with amount 0.
    """
    unfinished = headers.filter(F.col("status").isin(*open_statuses)).select("order_number", "customer_number")
    per_account = (
        unfinished.join(order_amounts(lines), "order_number", "left")
        .groupBy("customer_number")
        .agg(F.count("*").alias("open_orders"), F.sum("amount").alias("open_amount"))
    )
    amount = F.coalesce("open_amount", F.lit(0)).cast(AMOUNT_TYPE)
    return accounts.join(per_account, "customer_number", "left").select(
        "customer_number",
        "customer_name",
        "credit_limit",
        F.coalesce("open_orders", F.lit(0)).cast("bigint").alias("open_orders"),
        amount.alias("open_amount"),
        (F.col("credit_limit") - amount).cast(AMOUNT_TYPE).alias("credit_left"),
    )


def run_credit_exposure(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return credit_exposure(t.accounts, t.order_headers, t.order_lines)


def run_customer_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_order_totals(t.accounts, t.order_headers, t.order_lines)


def run_customer_totals_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_totals_from_lines(t.accounts, t.order_headers, t.order_lines)


def run_customer_orders_grand_total(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_orders_grand_total(t.accounts, t.order_headers, t.order_lines)


def run_customer_orders_own_total(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_orders_own_total(t.accounts, t.order_headers, t.order_lines)


def run_credit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return credit_ranking(Tables(spark, folder).accounts)


def run_second_by_credit(spark: SparkSession, folder: str) -> DataFrame:
    return second_by_credit(Tables(spark, folder).accounts)


def run_quantity_bands(spark: SparkSession, folder: str) -> DataFrame:
    return quantity_bands(Tables(spark, folder).order_lines)


def run_orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return orders_without_lines(t.order_headers, t.order_lines)


def run_order_lines_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return order_lines_audit(t.order_lines, t.order_headers)


def run_top_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_customers_by_country(t.accounts, t.order_headers, t.order_lines)


def run_approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_order_amount_quantiles(t.order_headers, t.order_lines)


def run_order_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return order_status_summary(t.order_headers, t.order_lines)


def run_order_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = job_folder(spark, "order-totals-report", folder)
    return order_totals_report(t.accounts, t.order_headers, t.order_lines, out)


# The same results in DuckDB SQL, over views named after the input tables; tests compare the two.

CUSTOMER_ORDER_TOTALS_SQL = """
SELECT a.customer_number, a.customer_name,
       CAST(count(DISTINCT h.order_number) AS BIGINT) AS total_orders,
       CAST(sum(l.quantity_ordered * l.price_each) AS DECIMAL(38,2)) AS total_amount
FROM accounts a
JOIN order_headers h ON a.customer_number = h.customer_number
JOIN order_lines l ON h.order_number = l.order_number
GROUP BY a.customer_number, a.customer_name
"""

CUSTOMER_TOTALS_FROM_LINES_SQL = """
SELECT customer_number, customer_name,
       CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount_sum
FROM (
  SELECT a.customer_number, a.customer_name, h.order_number, l.quantity_ordered * l.price_each AS amount
  FROM accounts a
  JOIN order_headers h ON a.customer_number = h.customer_number
  JOIN order_lines l ON h.order_number = l.order_number
)
GROUP BY customer_number, customer_name
"""

CUSTOMER_ORDERS_GRAND_TOTAL_SQL = """
SELECT a.customer_number, a.customer_name,
       CAST((SELECT count(DISTINCT h.order_number) FROM order_headers h
             WHERE h.customer_number = a.customer_number) AS BIGINT) AS total_orders,
       CAST((SELECT sum(l.quantity_ordered * l.price_each)
             FROM order_headers h JOIN order_lines l ON h.order_number = l.order_number) AS DECIMAL(38,2))
         AS total_amount
FROM accounts a
"""

CUSTOMER_ORDERS_OWN_TOTAL_SQL = """
SELECT a.customer_number, a.customer_name,
       CAST(count(DISTINCT h.order_number) AS BIGINT) AS total_orders,
       CAST(sum(l.quantity_ordered * l.price_each) AS DECIMAL(38,2)) AS total_amount
FROM accounts a
LEFT JOIN order_headers h ON a.customer_number = h.customer_number
LEFT JOIN order_lines l ON h.order_number = l.order_number
GROUP BY a.customer_number, a.customer_name
"""

ACCOUNT_VALUE_CLASSES_SQL = f"""
WITH totals AS (SELECT customer_number, customer_name, total_amount FROM ({CUSTOMER_ORDERS_OWN_TOTAL_SQL}) WHERE total_amount > 0),
ranked AS (
  SELECT *, CAST(coalesce(sum(total_amount) OVER (ORDER BY total_amount DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                                                  EXCLUDE GROUP), 0) AS DECIMAL(38,2)) AS amount_above,
         sum(total_amount) OVER () AS whole
  FROM totals)
SELECT * EXCLUDE (whole), CASE WHEN amount_above * 100 < whole * 80 THEN 'A' WHEN amount_above * 100 < whole * 95 THEN 'B' ELSE 'C' END
         AS value_class
FROM ranked
"""

CREDIT_RANKING_SQL = """
SELECT customer_number, customer_name, credit_limit, country,
       CAST(row_number() OVER (PARTITION BY country ORDER BY credit_limit DESC NULLS LAST, customer_number)
            AS BIGINT) AS row_num,
       CAST(rank() OVER (PARTITION BY country ORDER BY credit_limit DESC NULLS LAST) AS BIGINT) AS credit_rank,
       CAST(dense_rank() OVER (PARTITION BY country ORDER BY credit_limit DESC NULLS LAST) AS BIGINT)
         AS credit_dense_rank
FROM accounts
"""

SECOND_BY_CREDIT_SQL = f"SELECT * FROM ({CREDIT_RANKING_SQL}) WHERE row_num = 2"

QUANTITY_BANDS_SQL = """
SELECT order_number, quantity_ordered,
       CASE WHEN quantity_ordered > 30 THEN 'The quantity is greater than 30'
            WHEN quantity_ordered = 30 THEN 'The quantity is 30'
            ELSE 'The quantity is under 30' END AS remarks
FROM order_lines
"""

ORDER_TOTALS_REPORT_SQL = CUSTOMER_ORDER_TOTALS_SQL

ORDERS_WITHOUT_LINES_SQL = """
SELECT order_number, customer_number, order_date, status FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_number = h.order_number)
"""

ORDER_LINES_AUDIT_SQL = """
SELECT 'orphan_order' AS issue, CAST(count(*) AS BIGINT) AS line_rows FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_number = l.order_number)
UNION ALL
SELECT 'null_quantity', CAST(count(*) AS BIGINT) FROM order_lines WHERE quantity_ordered IS NULL
UNION ALL
SELECT 'null_price', CAST(count(*) AS BIGINT) FROM order_lines WHERE price_each IS NULL
UNION ALL
SELECT 'repeated_row', CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM order_lines
  GROUP BY order_number, order_line_number, product_code, quantity_ordered, price_each)
"""

TOP_CUSTOMERS_BY_COUNTRY_SQL = """
WITH own AS (
  SELECT a.customer_number, a.customer_name, a.country,
         CAST(sum(l.quantity_ordered * l.price_each) AS DECIMAL(38,2)) AS total_amount
  FROM accounts a
  LEFT JOIN order_headers h ON a.customer_number = h.customer_number
  LEFT JOIN order_lines l ON h.order_number = l.order_number
  GROUP BY a.customer_number, a.customer_name, a.country),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_amount DESC, customer_number) AS position
  FROM own WHERE total_amount IS NOT NULL)
SELECT country, customer_number, customer_name, total_amount, CAST(position AS BIGINT) AS position
FROM ranked WHERE position <= 3
"""

ORDER_STATUS_SUMMARY_SQL = """
SELECT h.status, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(x.n) AS BIGINT) AS orders_with_lines,
       CAST(COALESCE(sum(x.n), 0) AS BIGINT) AS order_lines,
       CAST(sum(x.amount) AS DECIMAL(38,2)) AS total_amount
FROM order_headers h
LEFT JOIN (SELECT order_number, count(*) AS n, sum(quantity_ordered * price_each) AS amount
           FROM order_lines GROUP BY order_number) x ON x.order_number = h.order_number
GROUP BY h.status
"""

CREDIT_EXPOSURE_SQL = """
WITH unfinished AS (
  SELECT customer_number, order_number FROM order_headers WHERE status IN ('In Process', 'On Hold', 'Disputed')),
per_order AS (
  SELECT u.customer_number, u.order_number, sum(l.quantity_ordered * l.price_each) AS amount
  FROM unfinished u LEFT JOIN order_lines l ON l.order_number = u.order_number GROUP BY ALL)
SELECT a.customer_number, a.customer_name, a.credit_limit, count(p.order_number) AS open_orders,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(38,2)) AS open_amount,
       CAST(a.credit_limit - coalesce(sum(p.amount), 0) AS DECIMAL(38,2)) AS credit_left
FROM accounts a LEFT JOIN per_order p ON p.customer_number = a.customer_number
GROUP BY a.customer_number, a.customer_name, a.credit_limit
"""
