"""Reading and writing: Parquet folders, catalog tables, broker messages, streams."""

from ledgerline.sources.messages import encode_keyed_json, in_event_order, keyed_message_sink, ordered_message_sink
from ledgerline.sources.tables import (
    TableMissing,
    load_table,
    parquet_overwrite,
    parquet_scan,
    publish_report,
    snapshot_scan,
    sql_over_view,
    table_location,
    table_replace,
    table_scan,
    table_upsert,
)

__all__ = [
    "TableMissing",
    "encode_keyed_json",
    "in_event_order",
    "keyed_message_sink",
    "load_table",
    "ordered_message_sink",
    "parquet_overwrite",
    "parquet_scan",
    "publish_report",
    "snapshot_scan",
    "sql_over_view",
    "table_location",
    "table_replace",
    "table_scan",
    "table_upsert",
]
