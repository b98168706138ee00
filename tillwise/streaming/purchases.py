"""Streaming purchase jobs: exactly-once ingest, running customer spend and daily product sales.

Late rows (received long after their order date) are ordinary input: no watermark drops them, so every
total equals the batch query over the same rows. The spend keeps its totals in the state store, one row per
customer. Daily sales need every buyer of every day, which is too much for a state store: each batch adds what it
sold to a table, and readers sum it up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators import tasks_for
from tillwise.sources import read_table, split_purchases
from tillwise.sources.tables import new_run_folder
from tillwise.streaming.common import (
    BATCH_COLUMN,
    ChangelogSink,
    latest_rows,
    read_log,
    read_stream,
    run_to_completion,
    start_stateful,
)

SALES_SCHEMA = "customer_id STRING, order_date DATE, product_id BIGINT, received_at TIMESTAMP"


def start_purchases_ingest(
    spark: SparkSession, source_folder: str, state_folder: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the ingest: valid rows append to ``<state>/sales``, invalid ones to ``<state>/quarantine``.

    Both are file sinks with their own checkpoints, which record every committed file, so a restart
    resumes exactly once: no row is lost or written twice.
    """
    raw = read_stream(spark, source_folder, "purchases", max_files_per_trigger)
    valid, quarantine = split_purchases(raw)
    trig = trigger or {"availableNow": True}
    queries = []
    for name, frame in (("sales", valid), ("quarantine", quarantine)):
        queries.append(
            frame.writeStream.format("parquet")
            .option("path", f"{state_folder}/{name}")
            .option("checkpointLocation", f"{state_folder}/_checkpoints/{name}")
            .trigger(**trig)
            .start()
        )
    return queries


def ingested_sales(spark: SparkSession, state_folder: str) -> DataFrame:
    """The sales table written so far (only files committed by the stream are read)."""
    return spark.read.schema(SALES_SCHEMA).parquet(f"{state_folder}/sales")


def start_customer_spend(
    spark: SparkSession, source_folder: str, menu: DataFrame, state_folder: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the running per-customer items and spend; updated totals go to ``<state>/customer_spend``."""
    purchases = read_stream(spark, source_folder, "purchases", max_files_per_trigger)
    totals = (
        purchases.join(menu.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("product_id").cast("bigint").alias("total_items"),
            F.sum("price").cast("bigint").alias("total_spend"),
        )
    )
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(ChangelogSink(f"{state_folder}/customer_spend"))
        .option("checkpointLocation", f"{state_folder}/_checkpoints/customer_spend")
        .trigger(**(trigger or {"availableNow": True}))
    )
    return start_stateful(spark, writer.start, state_partitions)


def current_customer_spend(spark: SparkSession, state_folder: str) -> DataFrame:
    return latest_rows(
        spark,
        f"{state_folder}/customer_spend",
        ["customer_id"],
        "customer_id STRING, total_items BIGINT, total_spend BIGINT",
    )


def start_daily_product_sales(
    spark: SparkSession,
    source_folder: str,
    menu: DataFrame,
    state_folder: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the daily product sales: each batch adds its units and revenue per day, product and buyer to
    ``<state>/daily_units``, so that distinct buyers stay exact and a late row revises its own day whenever it arrives.

    These rows add up; :func:`tillwise.streaming.compact`, which keeps the newest row of a key, is not for them."""
    sink = ChangelogSink(f"{state_folder}/daily_units")

    def add(batch: DataFrame, batch_id: int) -> None:
        placed = batch.repartition(tasks_for(batch), "order_date", "product_id")
        units, revenue = F.count(F.lit(1)).alias("units"), F.sum(F.col("price").cast("bigint")).alias("revenue")
        sink(placed.groupBy("order_date", "product_id", "customer_id").agg(units, revenue), batch_id)

    return (
        read_stream(spark, source_folder, "purchases", max_files_per_trigger)
        .filter(F.col("order_date").isNotNull())
        .join(menu.select("product_id", "price"), "product_id")
        .select("order_date", "product_id", "customer_id", "price")
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{state_folder}/_checkpoints/daily_units")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_daily_product_sales(spark: SparkSession, state_folder: str, menu: DataFrame) -> DataFrame:
    """Sales of all batches so far. A batch that was written twice, after a failure, has the same rows each time and
    counts once."""
    log = read_log(
        spark,
        f"{state_folder}/daily_units",
        "order_date DATE, product_id BIGINT, customer_id STRING, units BIGINT, revenue BIGINT",
    )
    buyer = ("order_date", "product_id", "customer_id")
    per_day = (
        log.repartition(tasks_for(log), "order_date", "product_id")
        .groupBy(*buyer, BATCH_COLUMN)
        .agg(F.max("units").alias("units"), F.max("revenue").alias("revenue"))
        .groupBy(*buyer)
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
        .groupBy("order_date", "product_id")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("buyers"))
    )
    return per_day.join(menu.select("product_id", "product_name"), "product_id").select(
        "order_date", "product_id", "product_name", "units", "revenue", "buyers"
    )


def run_stream_purchases_ingest(spark: SparkSession, folder: str) -> DataFrame:
    state = new_run_folder(spark, "stream-purchases-ingest")
    for query in start_purchases_ingest(spark, folder, state):
        run_to_completion(query)
    return ingested_sales(spark, state)


def run_stream_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    state = new_run_folder(spark, "stream-customer-spend")
    run_to_completion(start_customer_spend(spark, folder, read_table(spark, folder, "menu"), state))
    return current_customer_spend(spark, state)


def run_stream_daily_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    state = new_run_folder(spark, "stream-daily-product-sales")
    menu = read_table(spark, folder, "menu")
    run_to_completion(start_daily_product_sales(spark, folder, menu, state))
    return current_daily_product_sales(spark, state, menu)
