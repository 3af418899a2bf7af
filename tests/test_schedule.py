"""Made-up hourly runs against a rebuild of the clean table for each hour."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleanse, metrics, quality
from ledgerline.plans import history, inputs
from ledgerline.session import run_folder
from ledgerline.sources import TableMissing
from ledgerline.sources.versions import read_version

RULES = ("amount_positive", "currency_allowed", "transaction_id_not_null")


def _utc(time):
    return time.astimezone(timezone.utc)


def test_runs_equal_rebuilds(spark, sf0001):
    parsed = inputs.parsed_messages(spark, sf0001).cache()
    runs = history.hourly_schedule_backfill(spark, sf0001)
    assert runs.columns == ["run_time", "new_messages", "clean_rows", *RULES, "published", "report_time"]
    rows = runs.orderBy("run_time").collect()
    assert sum(r["new_messages"] for r in rows) == parsed.count()
    published = None
    for k, row in enumerate(rows):
        published = row["run_time"] if row["published"] else published
        assert row["report_time"] == published
        if k in (0, 1, 2, len(rows) // 2, len(rows) - 1):
            seen = parsed.where(F.col("broker_time") < F.timestamp_seconds(F.lit(int(row["run_time"].timestamp()))))
            clean = cleanse.silver_from_messages(seen)
            found = {r["rule"]: r["violations"] for r in quality.gate_report(clean, quality.default_rules()).collect()}
            assert row["clean_rows"] == clean.count() and {n: row[n] for n in RULES} == found
    parsed.unpersist()


def _messages(spark, rows):
    start = datetime(2025, 6, 2, tzinfo=timezone.utc)
    columns = "partition int, offset long, timestamp timestamp, value binary"
    made = [(0, k, start + timedelta(minutes=m), bytearray(json.dumps(v).encode())) for k, (m, v) in enumerate(rows)]
    return start, cleanse.parse_messages(spark.createDataFrame(made, columns))


def _payment(name, currency="USD"):
    return {"transaction_id": name, "user_id": "u", "amount": 2.5, "currency": currency, "merchant_id": "m"}


def test_report_of_the_latest_passing_run_stays(spark):
    # Made-up payments: a message on the full hour belongs to the next run; the third run meets an unknown currency.
    start, parsed = _messages(spark, [(5, _payment("a")), (60, _payment("b")), (61, _payment("a", "XXX")), (250, _payment("c", "XXX"))])
    path = f"{run_folder(spark, 'test')}/report"
    runs = history.make_up_runs(parsed, path).orderBy("run_time").collect()
    hours = [int((_utc(r["run_time"]) - start).total_seconds()) // 3600 for r in runs]
    assert hours == [1, 2, 5]
    assert [(r["new_messages"], r["clean_rows"], r["currency_allowed"], r["published"]) for r in runs] == [
        (1, 1, 0, True), (2, 2, 0, True), (1, 3, 1, False)
    ]
    assert [r["report_time"] for r in runs] == [runs[0]["run_time"], runs[1]["run_time"], runs[1]["run_time"]]
    report = read_version(spark, path)
    expected = metrics.user_risk_metrics(cleanse.silver_from_messages(parsed.where("offset < 3")))
    assert report.exceptAll(expected).count() == 0 and report.count() == 1


def test_no_run_passes_and_no_messages(spark):
    # Made-up payment in an unknown currency.
    _, parsed = _messages(spark, [(5, _payment("a", "XXX"))])
    path = f"{run_folder(spark, 'test')}/report"
    assert [r["report_time"] for r in history.make_up_runs(parsed, path).collect()] == [None]
    with pytest.raises(TableMissing):
        read_version(spark, path)
    assert history.make_up_runs(parsed.limit(0), path).count() == 0
