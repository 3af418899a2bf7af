"""Schemas and fixed vocabularies shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields of a transaction, in producer and table order.
TRANSACTION_FIELDS = (
    "transaction_id",
    "user_id",
    "amount",
    "currency",
    "merchant_id",
    "timestamp",
    "ip_address",
)

# Fields other than the id, in table order; used for copy comparison.
PAYLOAD_FIELDS = TRANSACTION_FIELDS[1:]

# Currencies the quality gate accepts, exactly as written.
ACCEPTED_CURRENCIES = ("USD", "EUR", "GBP", "NPR", "JPY")

# Series identity of a broker counter sample.
SERIES_COLUMNS = ("metric", "instance", "topic", "partition")

BYTES_METRIC = "broker_log_written_bytes_total"

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name == "amount" else T.StringType(), True)
        for name in TRANSACTION_FIELDS
    ]
)

# A broker message as the Kafka source (or an offline dump of it) delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

BRONZE_SCHEMA = T.StructType([T.StructField("json_payload", T.StringType(), True)])

GOLD_COLUMNS = (
    "user_id",
    "total_transactions",
    "unique_merchants_visited",
    "total_volume_spent",
    "currency",
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("total_transactions", T.LongType(), False),
        T.StructField("unique_merchants_visited", T.LongType(), False),
        T.StructField("total_volume_spent", T.DoubleType(), True),
        T.StructField("currency", T.StringType(), True),
    ]
)

GATE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType(), False),
        T.StructField("violations", T.LongType(), False),
        T.StructField("total_rows", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)
