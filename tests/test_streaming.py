"""Streams: exactly-once landing across restarts, first-copy dedup, live aggregates."""

import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from ledgerline.schemas import MESSAGE_SCHEMA
from ledgerline.session import run_folder
from ledgerline.sources import parquet_scan
from ledgerline.streaming import bronze
from ledgerline.streaming.common import AVAILABLE_NOW, StreamPaths, run_to_end


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_root):
    return os.path.join(data_root, request.param)


def _msg(partition, offset, seconds, tid, amount, currency="USD", user="u1"):
    payload = json.dumps({"transaction_id": tid, "user_id": user, "amount": amount, "currency": currency,
                          "merchant_id": "m", "timestamp": "2025-06-02T00:00:00Z", "ip_address": "10.0.0.1"})
    return (user.encode(), bytearray(payload.encode()), "card_payments", partition, offset,
            datetime(2025, 6, 2) + timedelta(seconds=seconds), 0)


def _write_segment(spark, topic, i, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{topic}/seg-{i:03d}")


def _stream(spark, topic):
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", "1")
        .option("recursiveFileLookup", "true")
        .parquet(topic)
    )


def test_landing_is_exactly_once_across_restart(spark):
    root = run_folder(spark, "test_landing")
    topic, paths = f"{root}/topic", StreamPaths.under(f"{root}/bronze")
    _write_segment(spark, topic, 0, [_msg(0, 0, 1, "a", 1.0), _msg(0, 1, 2, "a", 1.0)])
    _write_segment(spark, topic, 1, [_msg(1, 0, 3, "b", 2.0)])
    bronze.land_topic(_stream(spark, topic), paths)
    _write_segment(spark, topic, 2, [_msg(1, 1, 4, "c", 3.0), (None, None, "card_payments", 1, 2, datetime(2025, 6, 2), 0)])
    landed = bronze.land_topic(_stream(spark, topic), paths)
    again = bronze.land_topic(_stream(spark, topic), paths)
    assert landed.count() == 5 and again.count() == 5
    assert landed.where(F.col("json_payload").isNull()).count() == 1
    assert landed.where(F.col("json_payload").contains('"a"')).count() == 2


def test_landing_matches_message_values(spark, sf001):
    landed = bronze.bronze_stream_ingest(spark, sf001)
    msgs = spark.read.parquet(os.path.join(sf001, "txn_messages.parquet")).select(
        F.col("value").cast("string").alias("json_payload")
    )
    assert landed.exceptAll(msgs).count() == 0 and msgs.exceptAll(landed).count() == 0


def test_resume_requires_existing_checkpoint(spark):
    root = run_folder(spark, "test_resume")
    topic, paths = f"{root}/topic", StreamPaths.under(f"{root}/bronze")
    _write_segment(spark, topic, 0, [_msg(0, 0, 1, "a", 1.0)])
    with pytest.raises(FileNotFoundError):
        bronze.resume_landing(_stream(spark, topic), paths, AVAILABLE_NOW)
    bronze.land_topic(_stream(spark, topic), paths)
    _write_segment(spark, topic, 1, [_msg(0, 1, 2, "b", 1.0)])
    run_to_end(bronze.resume_landing(_stream(spark, topic), paths, AVAILABLE_NOW))
    assert parquet_scan(spark, paths.output).count() == 2


@pytest.fixture
def split_tables(spark):
    """A tables folder in which each table is a folder of several files; its rows are made up."""
    folder = run_folder(spark, "test_split_tables")
    rows = [_msg(k % 3, k, 20 * k, f"t{k}", float(k - 1), "USD" if k % 2 else "EUR", f"u{k % 4}") for k in range(12)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(3).write.parquet(f"{folder}/txn_messages.parquet")
    return folder
