"""Table schemas, typed readers and versioned writers."""

from tillwise.sources.ingest import coerce_to_schema, first_null_reason, split_menu_feed, split_purchases
from tillwise.sources.tables import (
    TABLE_SCHEMAS,
    Tables,
    latest_version,
    materialize,
    publish,
    read_table,
    read_version,
    table_path,
    work_root,
)

__all__ = [
    "coerce_to_schema",
    "first_null_reason",
    "split_menu_feed",
    "split_purchases",
    "TABLE_SCHEMAS", "Tables", "latest_version", "materialize", "publish", "read_table", "read_version", "table_path", "work_root",
]
