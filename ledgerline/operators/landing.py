"""How the raw landing folder follows the topic: waiting times, and what a repair changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import named_partitions, offset_map, seconds_between, utc_hour_start
from ledgerline.operators.joins import checked_broadcast
from ledgerline.operators.metrics import exact_percentiles

_PARTITION = ("topic", "partition")


def _reported(progress: DataFrame, *sides: str) -> DataFrame:
    """One row per report and partition that its ``end_offset`` names, with the offsets of ``sides``."""
    maps = progress.select("reported_at", *[offset_map(side).alias(side) for side in sides])
    named = maps.withColumn("_p", F.explode(named_partitions("end_offset")))
    return named.select(
        "_p.topic",
        F.col("_p.partition").try_cast("int").alias("partition"),
        "reported_at",
        *[F.try_element_at(F.try_element_at(F.col(side), F.col("_p.topic")), F.col("_p.partition")).alias(side) for side in sides],
    )


def landed_stretches(progress: DataFrame) -> DataFrame:
    """Stretches of offsets that do not overlap, each with the time at which it first landed.

    Reports repeat or overlap after restarts. Their ends cut each partition
    into stretches, and every report is matched with the stretches it covers
    by their numbers. Returns ``topic``, ``partition``, ``since``, ``until``
    (not included) and ``landed_at``.
    """
    reports = _reported(progress, "start_offset", "end_offset").where(F.col("start_offset") < F.col("end_offset"))
    ends = reports.select(*_PARTITION, F.explode(F.array("start_offset", "end_offset")).alias("since")).distinct()
    order = Window.partitionBy(*_PARTITION).orderBy("since")
    cuts = ends.select("*", F.lead("since").over(order).alias("until"), F.row_number().over(order).alias("_no"))
    first = cuts.select(*_PARTITION, F.col("since").alias("start_offset"), F.col("_no").alias("_from"))
    last = cuts.select(*_PARTITION, F.col("since").alias("end_offset"), F.col("_no").alias("_to"))
    covered = (
        reports.join(first, [*_PARTITION, "start_offset"])
        .join(last, [*_PARTITION, "end_offset"])
        .select(*_PARTITION, "reported_at", F.explode(F.sequence("_from", F.col("_to") - 1)).alias("_no"))
        .groupBy(*_PARTITION, "_no")
        .agg(F.min("reported_at").alias("landed_at"))
    )
    return cuts.join(covered, [*_PARTITION, "_no"]).select(*_PARTITION, "since", "until", "landed_at")


def landing_times(messages: DataFrame, progress: DataFrame, block: int = 1 << 20) -> DataFrame:
    """``landed_at`` of every message, NULL where no report landed its offset.

    A message takes the last stretch that begins at or before its offset.
    Offsets are cut into blocks, and stretches at the blocks' borders, so a
    busy partition is spread over many tasks.
    """

    def number(offset: Column) -> Column:
        return F.floor(offset / F.lit(block)).cast("long")

    pieces = landed_stretches(progress).withColumn("_block", F.explode(F.sequence(number(F.col("since")), number(F.col("until") - 1))))
    marks = pieces.select(
        *_PARTITION,
        "_block",
        F.greatest("since", F.col("_block") * block).alias("offset"),
        F.struct("until", "landed_at").alias("_stretch"),
    )
    sent = messages.select(*_PARTITION, number(F.col("offset")).alias("_block"), "offset", "timestamp", F.lit(True).alias("_sent"))
    # A stretch that begins at a message's own offset comes before it.
    order = Window.partitionBy(*_PARTITION, "_block").orderBy("offset", F.col("_sent").asc_nulls_first())
    near = F.last("_stretch", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        sent.unionByName(marks, allowMissingColumns=True)
        .withColumn("_near", near)
        .where("_sent")
        .select(*_PARTITION, "offset", "timestamp", F.when(F.col("offset") < F.col("_near.until"), F.col("_near.landed_at")).alias("landed_at"))
    )


def landing_wait_times(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Per partition and UTC hour of broker time, how long messages waited until they landed.

    Waits are in seconds, from the broker's time to the first report that
    landed the offset. Percentiles are exact nearest-rank values. Hours of
    which nothing has landed keep their row, with NULL waits.
    """
    hour = F.struct(*_PARTITION, utc_hour_start("timestamp").alias("hour_start")).alias("hour")
    waits = landing_times(messages, progress).select(hour, seconds_between("landed_at", "timestamp").alias("wait"))
    totals = waits.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"), F.count("wait").alias("timed"), F.max("wait").alias("max_wait")
    )
    ranks = exact_percentiles(waits.where(F.col("wait").isNotNull()), "hour", "wait", (0.5, 0.95))
    return totals.join(ranks, "hour", "left").select(
        "hour.*", "messages", "timed", F.col("p50").alias("p50_wait"), F.col("p95").alias("p95_wait"), "max_wait"
    )


def repair_counts(messages: DataFrame, landed: DataFrame, progress: DataFrame) -> DataFrame:
    """For every payload text, how often it had ``landed`` and how often it ``belongs`` in the folder.

    A message is due once the landing stream has passed its offset; the
    others are still to come. Texts of due messages belong there as often as
    they were sent, all other texts as often as they landed: the topic may
    have forgotten them. Messages that are not valid UTF-8 are left out.
    """
    passed = _reported(progress, "end_offset").groupBy(*_PARTITION).agg(F.max("end_offset").alias("_passed"))
    text = F.col("value").cast("string")
    due = (
        messages.where(F.coalesce(F.is_valid_utf8(text), F.lit(True)))
        .join(checked_broadcast(passed), [*_PARTITION])
        .where(F.col("offset") < F.col("_passed"))
        .select(text.alias("json_payload"), F.lit(1).alias("_due"), F.lit(0).alias("_landed"))
    )
    there = landed.select("json_payload", F.lit(0).alias("_due"), F.lit(1).alias("_landed"))
    counts = due.unionByName(there).groupBy("json_payload").agg(F.sum("_due").alias("_due"), F.sum("_landed").alias("landed"))
    return counts.select("json_payload", "landed", F.when(F.col("_due") > 0, F.col("_due")).otherwise(F.col("landed")).alias("belongs"))


def repeated(counts: DataFrame, times: str, at_once: int = 10_000) -> DataFrame:
    """Each row as often as ``times`` says; rows repeated very often are spread over tasks first."""
    rest = [c for c in counts.columns if c != times]
    few = counts.where(F.col(times).between(1, at_once))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col(times) - 1, F.lit(at_once).cast("long")))
    many = counts.where(F.col(times) > at_once).withColumn("_first", parts).repartition("_first", *rest)
    many = many.withColumn(times, F.least(F.lit(at_once), F.col(times) - F.col("_first"))).drop("_first")
    whole = few.unionByName(many)
    return whole.select(*rest, F.explode(F.sequence(F.lit(1).cast("long"), F.col(times))).alias("_copy")).drop("_copy")
