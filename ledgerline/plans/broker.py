"""Broker jobs: message-level reports and counter metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import approx, broker, counters, landing
from ledgerline.plans import inputs
from ledgerline.session import checkpoint_root, run_folder
from ledgerline.sources import encode_keyed_json, in_event_order, keyed_message_sink, ordered_message_sink
from ledgerline.sources.versions import publish_version


def partition_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.partition_message_counts(inputs.messages(spark, tables_dir))


def hot_key_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.hot_key_share(inputs.messages(spark, tables_dir), 10)


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.offset_gap_report(inputs.messages(spark, tables_dir))


def ingestion_throughput_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.ingestion_throughput_per_minute(inputs.messages(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.late_arrival_report(inputs.parsed_messages(spark, tables_dir))


def oversized_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.oversized_payloads(inputs.messages(spark, tables_dir), 1024)


def duplicate_transaction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.duplicate_transaction_report(inputs.parsed_messages(spark, tables_dir, keep_value=True))


def approx_heavy_hitter_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = inputs.parsed_messages(spark, tables_dir)
    return approx.heavy_hitters(parsed, "merchant_id", k=20)


def keyed_message_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean table as keyed messages to an offline topic folder."""
    path = f"{run_folder(spark, 'publish')}/topic"
    keyed_message_sink(encode_keyed_json(inputs.clean(spark, tables_dir)), "parquet", path=path)
    return spark.read.parquet(path).select("key", "value")


def broker_write_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.counter_rate_sum(inputs.counters(spark, tables_dir))


def broker_throughput_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.series_rates(inputs.counters(spark, tables_dir))


def counter_reset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.counter_reset_report(inputs.counters(spark, tables_dir))


def scrape_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.scrape_gap_report(inputs.counters(spark, tables_dir), 22.5)


def consumer_lag_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition and broker hour: how far the landed raw table trails the topic."""
    return broker.consumer_lag_by_partition(inputs.messages(spark, tables_dir), inputs.bronze(spark, tables_dir))


def topic_landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that never landed in the raw folder, and payloads landed too often."""
    return broker.landing_differences(inputs.messages(spark, tables_dir), inputs.bronze(spark, tables_dir))


def ordered_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the clean table into an offline topic, each user's transactions in the order of their event times."""
    path = f"{run_folder(spark, 'replay')}/topic"
    messages = in_event_order(inputs.clean(spark, tables_dir), 12)
    ordered_message_sink(messages, path)
    return spark.read.parquet(path).select(*messages.columns)


def landing_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long messages waited between the broker and the landing folder, by partition and hour."""
    return landing.landing_wait_times(inputs.messages(spark, tables_dir), inputs.landing_progress(spark, tables_dir))


def repair_landing(messages: DataFrame, landed: DataFrame, progress: DataFrame, path: str) -> DataFrame:
    """Publish at ``path`` the landed payloads as they should be, and return them.

    Readers find all old or all new rows. How many rows were added and removed
    is noted in the version. The landing stream's own folder and checkpoint
    stay as they are, so the stream can go on.
    """
    checkpoint_root(messages.sparkSession)
    counts = landing.repair_counts(messages, landed, progress).checkpoint()
    more = F.col("belongs") - F.col("landed")
    changed = counts.agg(F.sum(F.greatest(more, F.lit(0))).alias("added"), F.sum(F.greatest(-more, F.lit(0))).alias("removed")).first()
    notes = {name: str(changed[name] or 0) for name in ("added", "removed")}
    return publish_version(landing.repeated(counts.select("json_payload", "belongs"), "belongs"), path, notes)


def landing_folder_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add payloads that never landed, and remove those that landed too often."""
    tables = (load(spark, tables_dir) for load in (inputs.messages, inputs.bronze, inputs.landing_progress))
    return repair_landing(*tables, f"{run_folder(spark, 'landing_repair')}/payloads")
