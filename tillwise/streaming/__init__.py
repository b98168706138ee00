"""Structured Streaming jobs: each reads a table as a stream of arriving Parquet files, keeps its state
in checkpoints under a state folder, and publishes results that a restart neither loses nor repeats.

``start_*`` functions start a query on (source folder, state folder); ``current_*`` functions read the
published result; ``run_*`` functions process everything available in a folder and return the result.
"""

from tillwise.streaming.carts import current_abandoned_carts, run_abandoned_carts, start_abandoned_carts
from tillwise.streaming.checkout import (
    current_final_bill,
    current_stock_allocation,
    run_stream_final_bill,
    run_stream_stock_allocation,
    start_stock_allocation,
)
from tillwise.streaming.common import compact, latest_rows
from tillwise.streaming.contacts import (
    current_contacts,
    current_tombstones,
    run_stream_contact_tombstones,
    run_stream_contact_upsert,
    start_contact_upsert,
)
from tillwise.streaming.purchases import (
    current_customer_spend,
    current_daily_product_sales,
    ingested_sales,
    run_stream_customer_spend,
    run_stream_daily_product_sales,
    run_stream_purchases_ingest,
    start_customer_spend,
    start_daily_product_sales,
    start_purchases_ingest,
)

__all__ = [
    "compact",
    "latest_rows",
    "current_abandoned_carts",
    "current_contacts",
    "current_customer_spend",
    "current_daily_product_sales",
    "current_final_bill",
    "current_stock_allocation",
    "current_tombstones",
    "ingested_sales",
    "run_abandoned_carts",
    "run_stream_contact_tombstones",
    "run_stream_contact_upsert",
    "run_stream_customer_spend",
    "run_stream_daily_product_sales",
    "run_stream_final_bill",
    "run_stream_purchases_ingest",
    "run_stream_stock_allocation",
    "start_abandoned_carts",
    "start_contact_upsert",
    "start_customer_spend",
    "start_daily_product_sales",
    "start_purchases_ingest",
    "start_stock_allocation",
]
