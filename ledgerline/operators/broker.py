"""Broker-side reports over raw messages: partitions, keys, offsets, timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import event_time, seconds_between, utc_minute_start, value_bytes
from ledgerline.operators.joins import scalar
from ledgerline.operators.sequence import consecutive_pairs
from ledgerline.schemas import TRANSACTION_FIELDS


def partition_message_counts(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, NULL and distinct keys, bytes, offset range, share."""
    per_partition = messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_distinct("key").alias("distinct_keys"),
        F.sum(value_bytes("value")).alias("bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    # One row per topic partition remains, so a whole-table window is small.
    total = F.sum("messages").over(Window.partitionBy())
    return per_partition.withColumn("share", F.col("messages") / total).select(
        "partition", "messages", "null_keys", "distinct_keys", "bytes", "min_offset", "max_offset", "share"
    )


def hot_key_share(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most messages and their share of all traffic."""
    per_key = messages.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("partition").alias("partitions"),
    )
    total = scalar(per_key.agg(F.sum("messages").alias("n")), "n") or 0
    order = [F.col("messages").desc(), F.col("key").asc()]
    top = per_key.where(F.col("key").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("key").cast("string").alias("key_text"),
        "messages",
        (F.col("messages") / F.lit(float(total) if total else None)).alias("share"),
        "partitions",
    )


def offset_gap_report(messages: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Holes between consecutive offsets of each partition."""
    pairs = consecutive_pairs(messages, ["partition"], "offset", block)
    return pairs.where(F.col("offset") - F.col("previous") > 1).select(
        "partition",
        F.col("previous").alias("after_offset"),
        F.col("offset").alias("next_offset"),
        (F.col("offset") - F.col("previous") - 1).alias("missing"),
    )


def ingestion_throughput_per_minute(messages: DataFrame) -> DataFrame:
    """Messages, bytes and distinct keys per UTC minute of broker time."""
    return messages.groupBy(utc_minute_start("timestamp").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(value_bytes("value")).alias("bytes"),
        F.count_distinct("key").alias("distinct_keys"),
    )


LATENESS_BANDS = (
    ("early", None, 0),
    ("on_time", 0, 60),
    ("minutes", 60, 3600),
    ("hours", 3600, 86400),
    ("days", 86400, None),
)


def late_arrival_report(parsed_messages: DataFrame) -> DataFrame:
    """Messages per lateness band (broker time minus event time)."""
    lateness = seconds_between("broker_time", event_time("timestamp"))
    band = F.when(lateness.isNull(), F.lit("no_event_time"))
    for name, lo, hi in LATENESS_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lateness >= lo)
        if hi is not None:
            cond = cond & (lateness < hi)
        band = band.when(cond, F.lit(name))
    return (
        parsed_messages.select(band.alias("band"), lateness.alias("lateness"))
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("messages"), F.max("lateness").alias("max_lateness_seconds"))
    )


def longest_field(prefix: str | None = None):
    """Name of the field with the longest parsed text; earlier field wins ties."""
    items = []
    for i, name in enumerate(TRANSACTION_FIELDS):
        col = F.col(f"{prefix}.{name}" if prefix else name)
        items.append(
            F.struct(
                F.length(col.cast("string")).alias("l"),
                F.lit(-i).alias("o"),
                F.lit(name).alias("n"),
            )
        )
    best = F.array_max(F.array(*items))
    return F.when(best["l"].isNotNull(), best["n"])


def oversized_payloads(messages: DataFrame, limit: int = 1024) -> DataFrame:
    """Messages whose value is longer than ``limit`` bytes."""
    from ledgerline.functions import decode_utf8, parse_payload

    big = messages.where(F.octet_length("value") > limit)
    parsed = big.select(
        "partition",
        "offset",
        F.octet_length("value").cast("int").alias("bytes"),
        parse_payload(decode_utf8("value")).alias("p"),
    )
    return parsed.select(
        "partition",
        "offset",
        "bytes",
        F.col("p.transaction_id").alias("transaction_id"),
        longest_field("p").alias("longest_field"),
    )


def duplicate_transaction_report(parsed_messages_with_value: DataFrame) -> DataFrame:
    """Ids sent more than once: copies, distinct raw payloads, time span, partitions.

    Payloads are compared by their SHA-256 digest, so the distinct count
    shuffles 64 characters per message instead of the payload itself; two
    different payloads of one id colliding is not a practical concern.
    """
    keyed = parsed_messages_with_value.where(F.col("transaction_id").isNotNull())
    return (
        keyed.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.sha2(F.col("value"), 256)).alias("distinct_payloads"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
            F.count_distinct("partition").alias("partitions"),
        )
        .where(F.col("copies") > 1)
    )


# DuckDB statements stating the broker reports over view ``txn_messages``.
PARTITION_MESSAGE_COUNTS_SQL = """
SELECT "partition",
       COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE key IS NULL) AS null_keys,
       COUNT(DISTINCT key) AS distinct_keys,
       CAST(SUM(COALESCE(octet_length(value), 0)) AS BIGINT) AS bytes,
       MIN("offset") AS min_offset,
       MAX("offset") AS max_offset,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM txn_messages GROUP BY "partition"
"""

INGESTION_THROUGHPUT_PER_MINUTE_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us("timestamp") / 60000000) AS BIGINT) * 60000000) AS minute_start,
       COUNT(*) AS messages,
       CAST(SUM(COALESCE(octet_length(value), 0)) AS BIGINT) AS bytes,
       COUNT(DISTINCT key) AS distinct_keys
FROM txn_messages GROUP BY 1
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (
  SELECT DISTINCT "partition", "offset" FROM txn_messages),
p AS (
  SELECT "partition", LAG("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS after_offset,
         "offset" AS next_offset FROM o)
SELECT "partition", after_offset, next_offset, next_offset - after_offset - 1 AS missing
FROM p WHERE next_offset - after_offset > 1
"""

HOT_KEY_SHARE_SQL = """
WITH k AS (
  SELECT key, COUNT(*) AS messages, COUNT(DISTINCT "partition") AS partitions
  FROM txn_messages WHERE key IS NOT NULL GROUP BY key),
t AS (SELECT COUNT(*) AS n FROM txn_messages)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY messages DESC, key ASC) AS INTEGER) AS rank,
       CAST(key AS VARCHAR) AS key_text, messages, messages / t.n AS share, partitions
FROM k, t ORDER BY rank LIMIT 10
"""


def consumer_lag_by_partition(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """How far the landed raw layer trails each topic partition, hour by hour.

    A message counts as landed when its value text occurs among the landed
    payloads; both sides are reduced to a 256-bit hash of the text before
    the join, so the shuffle moves hashes instead of payloads, and the
    landed side is deduplicated first (re-sent copies share one hash). For
    every partition and UTC hour of broker time the report gives the
    newest offset the broker had written by the end of that hour, the
    newest of those that has been landed, the offsets between them, and
    how many messages written so far are not landed. The running figures
    come from a window over one row per (partition, hour), which stays
    small however many messages an hour holds.
    """
    from ledgerline.functions import utc_hour_start

    landed_hashes = (
        landed.where(F.col("json_payload").isNotNull())
        .select(F.sha2(F.col("json_payload"), 256).alias("_h"))
        .distinct()
        .withColumn("_landed", F.lit(True))
    )
    marked = messages.select(
        "partition",
        "offset",
        utc_hour_start("timestamp").alias("hour_start"),
        F.sha2(F.col("value").cast("string"), 256).alias("_h"),
    ).join(landed_hashes, "_h", "left")
    is_landed = F.coalesce(F.col("_landed"), F.lit(False))
    hourly = marked.groupBy("partition", "hour_start").agg(
        F.max("offset").alias("_newest"),
        F.max(F.when(is_landed, F.col("offset"))).alias("_landed_max"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(is_landed).alias("_n_landed"),
    )
    running = Window.partitionBy("partition").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    newest = F.max("_newest").over(running)
    landed_offset = F.max("_landed_max").over(running)
    return hourly.select(
        "partition",
        "hour_start",
        newest.alias("newest_offset"),
        landed_offset.alias("landed_offset"),
        (newest - F.coalesce(landed_offset, F.lit(-1))).alias("offsets_behind"),
        (F.sum("_n").over(running) - F.sum("_n_landed").over(running)).alias("messages_behind"),
    )


def landing_differences(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Payload texts that landed more or less often than they were sent.

    Both sides are counted per text in one aggregation, so repeats and the
    NULL payloads are reduced in each task before the shuffle. Messages that
    are not valid UTF-8 are left out: what their bytes become on landing is
    up to the reader.
    """
    text = F.col("value").cast("string")
    readable = F.coalesce(F.is_valid_utf8(text), F.lit(True))
    sent = messages.where(readable).select(text.alias("json_payload"), F.lit(1).alias("_sent"), F.lit(0).alias("_landed"))
    there = landed.select("json_payload", F.lit(0).alias("_sent"), F.lit(1).alias("_landed"))
    counts = sent.unionByName(there).groupBy("json_payload").agg(
        F.sum("_sent").alias("messages"), F.sum("_landed").alias("landed")
    )
    return counts.where(F.col("messages") != F.col("landed"))


# Landing differences as one statement over views ``txn_messages`` and ``bronze_payloads``.
LANDING_DIFFERENCES_SQL = """
WITH c AS (
  SELECT try(decode(value)) AS json_payload, 1 AS m, 0 AS l FROM txn_messages
  WHERE value IS NULL OR try(decode(value)) IS NOT NULL
  UNION ALL SELECT json_payload, 0, 1 FROM bronze_payloads)
SELECT json_payload, SUM(m)::BIGINT AS messages, SUM(l)::BIGINT AS landed
FROM c GROUP BY json_payload HAVING SUM(m) <> SUM(l)
"""
