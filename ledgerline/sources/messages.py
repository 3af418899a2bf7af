"""Broker messages: encoding rows as keyed JSON and publishing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import event_time
from ledgerline.schemas import TRANSACTION_FIELDS
from ledgerline.session import checkpoint_root


def encode_keyed_json(
    df: DataFrame, key: str = "user_id", fields: tuple[str, ...] = TRANSACTION_FIELDS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Rows as broker messages: UTF-8 key and UTF-8 JSON value.

    NULL fields are written as JSON null, never omitted, and non-ASCII
    text is kept as it is. A NULL key stays NULL. Columns named in ``keep``
    stay beside the message.
    """
    value = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return df.select(
        *keep,
        F.encode(F.col(key), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def keyed_message_sink(
    messages: DataFrame,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    path: str | None = None,
    partitions: int | None = None,
) -> None:
    """Publish key/value messages so that one key's messages share a partition.

    With ``format="kafka"`` the broker partitions by key itself; options
    carry ``kafka.bootstrap.servers`` and ``topic``. Offline, messages are
    hash-partitioned by key before writing, so each key's messages land in
    exactly one output file group, as they would in one topic partition.
    Messages without a key are spread over all partitions.
    """
    options = dict(options or {})
    if format == "kafka":
        messages.select("key", "value").write.format("kafka").options(**options).save()
        return
    if path is None:
        raise ValueError("an offline sink needs a path")
    n = partitions or messages.sparkSession.sparkContext.defaultParallelism
    laid_out = messages.repartition(n, F.when(F.col("key").isNull(), F.xxhash64("value")).otherwise(F.xxhash64("key"))).withColumn(
        "partition", F.spark_partition_id()
    )
    laid_out.write.mode("overwrite").format(format).options(**options).save(path)


def in_event_order(transactions: DataFrame, partitions: int = 12) -> DataFrame:
    """Transactions as messages whose offsets follow event time within each partition.

    Returns ``transaction_id``, ``key``, ``value``, ``partition``, ``offset``
    (from 0, without gaps) and ``user_position``, the message's place from 1
    among those of its key, NULL without a key. Rows without an event time
    come last, equal times go by transaction id.

    Rows are first dealt by ranges of (partition, time), so that a busy
    partition or user is sorted in many tasks; each range then starts counting
    where the ones before it end.
    """
    checkpoint_root(transactions.sparkSession)
    timed = transactions.withColumn("_time", event_time("timestamp"))
    messages = encode_keyed_json(timed, keep=("transaction_id", "_time"))
    spread = F.when(F.col("key").isNull(), F.xxhash64("value")).otherwise(F.xxhash64("key"))
    order = [F.col("_time").asc_nulls_last(), F.col("transaction_id").asc_nulls_first()]
    ranged = (
        messages.withColumn("partition", F.pmod(spread, F.lit(partitions)).cast("int"))
        .repartitionByRange("partition", *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    numbered = _numbered(ranged, "partition", order, "offset").withColumn("offset", F.col("offset") - 1)
    placed = _numbered(numbered, "key", [F.col("offset")], "user_position")
    place = F.when(F.col("key").isNotNull(), F.col("user_position")).alias("user_position")
    return placed.select("transaction_id", "key", "value", "partition", "offset", place)


def _numbered(ranged: DataFrame, group: str, order: list, name: str) -> DataFrame:
    """Number each group's rows from 1 in ``order``, which agrees with the order of ``_range``."""
    ranges = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(F.col(group).alias("_group"), F.col("_range").alias("_in"), F.sum("_rows").over(earlier).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    near = ranged.withColumn("_near", inside)
    same = near[group].eqNullSafe(starts["_group"]) & (near["_range"] == starts["_in"])
    number = F.col("_near") + F.coalesce("_before", F.lit(0).cast("long"))
    return near.join(starts, same).withColumn(name, number).drop("_near", "_group", "_in", "_before")


def ordered_message_sink(messages: DataFrame, path: str) -> None:
    """Write messages that have offsets to an offline topic folder, one folder per partition.

    Each file holds one stretch of offsets in ascending order, so a partition
    is read back in order without sorting more than a stretch at a time.
    """
    laid_out = messages.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
    laid_out.write.partitionBy("partition").parquet(path)
