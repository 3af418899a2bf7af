"""Report publishing, partitioned replacement, far dates and strict JSON, on rows made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.event_time import utc_date
from ledgerline.operators import cleanse, metrics
from ledgerline.operators.profiles import strict_json_object
from ledgerline.schemas import TRANSACTION_SCHEMA
from ledgerline.sources.tables import publish_report, table_replace


def test_second_replace_leaves_no_old_partition(spark, tmp_path):
    for days in ("ab", "bc"):
        rows = spark.createDataFrame([(k, d) for k, d in enumerate(days)], "n int, day string")
        table_replace(rows, "replaced_by_day", str(tmp_path), partition_by=("day",))
    assert sorted(map(tuple, spark.table("replaced_by_day").collect())) == [(0, "b"), (1, "c")]


def test_failed_write_keeps_the_old_report(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "report")
    publish_report(spark.range(3), path)
    monkeypatch.setattr("pyspark.sql.DataFrameWriter.parquet", lambda *a, **k: (_ for _ in ()).throw(OSError("disk full")))
    with pytest.raises(OSError):
        publish_report(spark.range(5), path)
    monkeypatch.undo()
    assert spark.read.parquet(path).count() == 3
    assert publish_report(spark.range(4), path).count() == 4


def test_last_microsecond_of_a_far_day(spark):
    row = spark.sql("SELECT timestamp'2300-01-01T23:59:59.999999Z' AS t").select(utc_date("t").alias("d")).first()
    assert row["d"] == datetime.date(2300, 1, 1)


@pytest.mark.parametrize("text, strict", [('{"a":1}', True), (' {"a":1} ', True), ('{"a":1} {"x":1}', False), ('{"a":1} junk}', False)])
def test_nothing_may_follow_the_object(spark, text, strict):
    rows = spark.createDataFrame([(text,)], "p string")
    assert rows.select(F.coalesce(strict_json_object("p"), F.lit(False)).alias("s")).first()["s"] is strict


def test_latest_hour_and_merchant_activity(spark):
    times = ["2025-06-02T10:59:59Z", "2025-06-02T11:00:00Z", "2025-06-02T13:59:00+02:00", "late"]
    rows = [(f"t{k}", "u", 2.0 + k, "USD", "m" if k else None, t, None) for k, t in enumerate(times)]
    clean = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    (report,) = metrics.latest_hour_report(clean).collect()
    assert (report["total_transactions"], report["total_volume_spent"]) == (2, 7.0)
    activity = {r["merchant_id"]: (r["transactions"], r["customers"], r["volume"]) for r in metrics.merchant_activity(clean).collect()}
    assert activity == {None: (1, 1, 2.0), "m": (3, 1, 12.0)}
