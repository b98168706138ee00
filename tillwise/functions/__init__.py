"""Column expressions shared by the plans. All are built-in Spark functions, so they stay in codegen."""

from tillwise.functions.text import (
    bill_line_text,
    canonical_customer_id,
    folded,
    parse_iso_date,
    parse_whole_number,
)
from tillwise.functions.fees import DEFAULT_FEE_TIERS, delivery_fee

__all__ = [
    "DEFAULT_FEE_TIERS",
    "bill_line_text",
    "canonical_customer_id",
    "delivery_fee",
    "folded",
    "parse_iso_date",
    "parse_whole_number",
]
