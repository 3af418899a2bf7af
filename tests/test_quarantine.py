"""Runs that publish passing rows, single-hour reports, and payloads cut inside an object."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from ledgerline.functions import parse_payload
from ledgerline.operators import metrics, quality
from ledgerline.operators.cleanse import silver_from_messages
from ledgerline.plans import gated, gold, inputs
from ledgerline.plans.silver import write_by_event_date
from ledgerline.schemas import TRANSACTION_FIELDS
from ledgerline.session import run_folder, run_table_name
from ledgerline.sources import table_scan


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quarantining_run_publishes_what_passes(spark, sf001):
    parsed = inputs.parsed_messages(spark, sf001)
    run = gated.quarantining_pipeline(spark, parsed, run_table_name("silver"), run_folder(spark, "test_quarantine"))
    published, aside = table_scan(spark, run.table), spark.read.parquet(run.set_aside)
    clean = silver_from_messages(parsed)
    assert all(r["passed"] for r in quality.quality_gate(published).collect())
    assert _same(published.unionByName(aside.select(*TRANSACTION_FIELDS)), clean)
    assert aside.count() > 0 and aside.where(F.size("rules") == 0).count() == 0
    assert _same(spark.read.parquet(run.report), metrics.user_risk_metrics(published))


def test_one_hour_reads_one_day(spark, sf001):
    silver = spark.read.parquet(os.path.join(sf001, "cleansed_transactions.parquet"))
    dated = write_by_event_date(silver, run_table_name("by_date"), run_folder(spark, "test_hour"))
    hour = datetime(2025, 6, 3, 10)
    report = gold.report_for_hour(dated, hour)
    assert report.count() > 0
    assert _same(report, metrics.hourly_risk_metrics(silver).where(F.col("hour_start") == F.lit(hour)))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2025-06-03" in plan


def test_payload_cut_anywhere_gives_no_field(spark):
    # Made-up payload with nested values, cut at every position.
    full = '{"transaction_id":"a","amount":1.0,"currency":{"x":"yz","w":[1,{"q":2}]},"user_id":"u"}'
    rows = spark.createDataFrame([(full[:i],) for i in range(len(full))] + [(full + " more",)], "t string")
    parsed = [r["p"] for r in rows.select(parse_payload("t").alias("p")).collect()]
    assert parsed[-1]["transaction_id"] == "a" and parsed[-1]["user_id"] == "u"
    assert all(p is None or all(v is None for v in p) for p in parsed[:-1])
