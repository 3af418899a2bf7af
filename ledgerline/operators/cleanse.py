"""Bronze to Silver: decode, parse, flatten, deduplicate, then filter.

The order matters and is kept on purpose: duplicates are removed before
the filters run, so a transaction whose kept copy is invalid is dropped
even when another copy would have passed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import all_fields_null, decode_utf8, parse_payload
from ledgerline.schemas import PAYLOAD_FIELDS, TRANSACTION_FIELDS

# Order in which the broker delivered copies: time, then partition, then offset.
ARRIVAL_ORDER = ("broker_time", "partition", "offset")


def decode_payload(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Binary message value as ``json_payload`` text, other columns dropped."""
    return df.select(*keep, decode_utf8("value", strict=False).alias("json_payload"))


def parse_json(df: DataFrame, column: str = "json_payload", into: str = "parsed") -> DataFrame:
    """Add struct column ``into`` holding the seven fields parsed from ``column``."""
    return df.withColumn(into, parse_payload(column))


def flatten_struct(df: DataFrame, column: str = "parsed", keep: Sequence[str] = ()) -> DataFrame:
    """Promote the struct's fields to columns, keeping ``keep`` in front."""
    return df.select(*keep, f"{column}.*")


def filter_positive_amount(df: DataFrame) -> DataFrame:
    """Drop rows whose amount is NULL, zero or negative (NaN and Infinity stay)."""
    return df.where(F.col("amount") > 0)


def filter_currency_present(df: DataFrame) -> DataFrame:
    """Drop rows whose currency is NULL."""
    return df.where(F.col("currency").isNotNull())


def passes_silver_filters() -> Column:
    """The clean table's row filter as one predicate (NULL counts as failing)."""
    return F.coalesce((F.col("amount") > 0) & F.col("currency").isNotNull(), F.lit(False))


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str] = ("transaction_id",),
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key; all NULL keys form one group.

    Without ``order_by`` the surviving copy is the smallest row by the
    remaining columns, which makes reruns repeatable. With ``order_by`` it
    is the first row in that order. Both run as one aggregation with
    map-side partial aggregation, so a hot key (such as the NULL id) is
    reduced to one row per map task before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = list(order_by or []) + [c for c in rest if c not in (order_by or [])]
    kept = df.groupBy(*keys).agg(F.min(F.struct(*ordering)).alias("_kept"))
    return kept.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in rest]).select(*df.columns)


def parse_bronze(bronze: DataFrame) -> DataFrame:
    """Every raw payload parsed into the seven fields; nothing dropped."""
    return flatten_struct(parse_json(bronze, "json_payload"), "parsed")


def parse_messages(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Broker messages parsed into the seven fields with their position.

    A NULL value, or one that is not valid UTF-8, yields all seven NULL.
    ``broker_time`` is the message timestamp.
    """
    extra = ["value"] if keep_value else []
    return messages.select(
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        *extra,
        parse_payload(decode_utf8("value")).alias("parsed"),
    ).select("partition", "offset", "broker_time", *extra, "parsed.*")


def dedup_first_arrival(parsed_messages: DataFrame) -> DataFrame:
    """The earliest-delivered copy of each transaction id, no filter applied.

    Copies are ordered by broker time, then partition, then offset, so the
    result does not depend on how the input is split or ordered.
    """
    cols = ["partition", "offset", *PAYLOAD_FIELDS]
    kept = parsed_messages.groupBy("transaction_id").agg(
        F.min(F.struct(*ARRIVAL_ORDER, *PAYLOAD_FIELDS)).alias("_kept")
    )
    return kept.select("transaction_id", *[F.col(f"_kept.{c}").alias(c) for c in cols])


def silver_cleanse(bronze: DataFrame, order_by: Sequence[str] | None = None) -> DataFrame:
    """Raw payloads to the clean table: parse, flatten, dedup, then filter."""
    parsed = parse_bronze(bronze).select(*TRANSACTION_FIELDS)
    unique = dedup_by_key(parsed, ("transaction_id",), order_by)
    return filter_currency_present(filter_positive_amount(unique))


def silver_from_messages(parsed_messages: DataFrame) -> DataFrame:
    """The clean table a rebuild from broker messages would produce."""
    kept = dedup_first_arrival(parsed_messages).select(*TRANSACTION_FIELDS)
    return filter_currency_present(filter_positive_amount(kept))


def payload_ok(df: DataFrame) -> DataFrame:
    """Add ``payload_ok``: false when no field of the payload parsed."""
    return df.withColumn("payload_ok", ~all_fields_null())
