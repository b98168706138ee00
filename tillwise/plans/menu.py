"""Menu maintenance from a supplier's text feed: typed loading with quarantine, and a merge into the menu
where matched products take the feed's name and price, new ones are inserted and missing ones deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import merge_by_key, require_unique_keys
from tillwise.sources import Tables, split_menu_feed
from tillwise.sources.tables import JobOutput, job_folder

# Columns a matched or new product takes from the feed; the category stays the menu's own.
FEED_COLUMNS = ("product_name", "price")


def menu_feed_load(feed: DataFrame) -> DataFrame:
    """Feed rows with a whole-number (or NULL) price, typed; see ``split_menu_feed`` for the rules."""
    loaded, _ = split_menu_feed(feed)
    return loaded


def menu_feed_quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows whose price text is not a whole number, with the text and a reason."""
    _, quarantine = split_menu_feed(feed)
    return quarantine


def menu_merge_actions(menu: DataFrame, loaded_feed: DataFrame) -> DataFrame:
    """One row per product in the menu or the loaded feed, with ``action`` update, insert or delete."""
    require_unique_keys(loaded_feed, "product_id", "menu feed")
    return merge_by_key(menu, loaded_feed, "product_id", update_columns=list(FEED_COLUMNS)).select(
        "product_id", "product_name", "price", "category", "action"
    )


def menu_price_changes(menu: DataFrame, feed: DataFrame) -> DataFrame:
    """Products the loaded feed would change: one row per product in both the menu and the feed whose
    name or price differs (NULL compared as a value), with the old and new name and price and the price
    change (NULL when either price is NULL). Lets a merge be reviewed before it runs."""
    loaded, _ = split_menu_feed(feed)
    new = loaded.select(
        "product_id", F.col("product_name").alias("new_name"), F.col("price").alias("new_price")
    )
    old = menu.select("product_id", F.col("product_name").alias("old_name"), F.col("price").alias("old_price"))
    changed = ~F.col("old_name").eqNullSafe(F.col("new_name")) | ~F.col("old_price").eqNullSafe(F.col("new_price"))
    return (
        old.join(new, "product_id")
        .filter(changed)
        .select(
            "product_id",
            "old_name",
            "new_name",
            "old_price",
            "new_price",
            (F.col("new_price").cast("bigint") - F.col("old_price").cast("bigint")).alias("price_change"),
        )
    )


def menu_feed_merge(menu: DataFrame, feed: DataFrame, out_folder: str) -> DataFrame:
    """Load the feed, merge it into the menu, and write the quarantine, the merge report and the new
    menu (its non-delete rows) under ``out_folder``, committed together. Returns the merge report."""
    out = JobOutput(menu.sparkSession, out_folder)
    loaded, quarantine = split_menu_feed(feed)
    report = out.write(menu_merge_actions(menu, loaded), "merge_report")
    out.write(quarantine, "feed_quarantine")
    out.write(report.filter(F.col("action") != "delete").drop("action"), "menu")
    out.commit()
    return report


def menu_feed_load_job(feed: DataFrame, out_folder: str) -> DataFrame:
    """Write the loaded feed and its quarantine (with the rejected price text) under ``out_folder``, committed
    together, and return the stored loaded rows."""
    out = JobOutput(feed.sparkSession, out_folder)
    loaded, quarantine = split_menu_feed(feed)
    stored = out.write(loaded, "feed")
    out.write(quarantine, "feed_quarantine")
    out.commit()
    return stored


def run_menu_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    return menu_feed_load_job(Tables(spark, folder).menu_feed, job_folder(spark, "menu-feed", folder))


def run_menu_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return menu_price_changes(t.menu, t.menu_feed)


def run_menu_feed_merge(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return menu_feed_merge(t.menu, t.menu_feed, job_folder(spark, "menu-merge", folder))


# The same results in DuckDB SQL, over views named after the input tables; tests compare the two.

MENU_FEED_LOAD_SQL = """
SELECT DISTINCT product_id, product_name, TRY_CAST(trim(price_text) AS INTEGER) AS price, category,
       sent_at AT TIME ZONE 'UTC' AS sent_at
FROM menu_feed
WHERE price_text IS NULL
   OR (regexp_matches(trim(price_text), '^[+-]?[0-9]+$') AND TRY_CAST(trim(price_text) AS INTEGER) IS NOT NULL)
"""

MENU_FEED_MERGE_SQL = f"""
WITH source AS ({MENU_FEED_LOAD_SQL})
SELECT COALESCE(s.product_id, t.product_id) AS product_id,
       CASE WHEN s.product_id IS NOT NULL THEN s.product_name ELSE t.product_name END AS product_name,
       CASE WHEN s.product_id IS NOT NULL THEN s.price ELSE t.price END AS price,
       CASE WHEN t.product_id IS NOT NULL THEN t.category END AS category,
       CASE WHEN s.product_id IS NOT NULL AND t.product_id IS NOT NULL THEN 'update'
            WHEN s.product_id IS NOT NULL THEN 'insert' ELSE 'delete' END AS action
FROM menu t FULL OUTER JOIN source s ON s.product_id = t.product_id
"""

MENU_PRICE_CHANGES_SQL = f"""
WITH source AS ({MENU_FEED_LOAD_SQL})
SELECT t.product_id, t.product_name AS old_name, s.product_name AS new_name,
       t.price AS old_price, s.price AS new_price,
       CAST(s.price AS BIGINT) - CAST(t.price AS BIGINT) AS price_change
FROM menu t JOIN source s ON s.product_id = t.product_id
WHERE t.product_name IS DISTINCT FROM s.product_name OR t.price IS DISTINCT FROM s.price
"""
