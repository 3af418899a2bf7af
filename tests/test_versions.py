"""Versioned folders, bucketed merges, the daily load and the report's history."""

import glob
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleanse, metrics, quality
from ledgerline.plans import history, inputs
from ledgerline.session import run_folder
from ledgerline.sources import TableMissing
from ledgerline.sources import versions as v


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def files(path):
    return set(glob.glob(f"{path}/_data/**/*.parquet", recursive=True))


@pytest.fixture
def path(spark):
    return f"{run_folder(spark, 'test')}/table"


def test_readers_find_the_last_whole_version(spark, path, monkeypatch):
    with pytest.raises(TableMissing):
        v.read_version(spark, path)
    v.publish_version(spark.range(3), path)
    with pytest.raises(Exception):
        v.publish_version(spark.range(5).select(F.raise_error(F.lit("broken")).alias("id")), path)
    assert v.read_version(spark, path).count() == 3

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as crash:
        # The new data is written, but the process ends before the version is named.
        crash.setattr(v, "commit_version", stop)
        with pytest.raises(KeyboardInterrupt):
            v.publish_version(spark.range(7), path)
    assert v.read_version(spark, path).count() == 3
    v.publish_version(v.read_version(spark, path).unionByName(spark.range(10, 12)), path)
    assert v.read_version(spark, path).count() == 5 and v.read_version(spark, path, 1).count() == 3


def test_of_two_writers_one_has_to_repeat(spark, path):
    v.publish_version(spark.range(3), path)
    seen = v.find_version(spark, path)
    late = v.Version(seen.number + 1, seen.folders, seen.schema)
    v.publish_version(spark.range(4), path)
    with pytest.raises(v.VersionTaken):
        v.commit_version(spark, path, late)
    assert v.read_version(spark, path).count() == 4 and v.version_numbers(spark, path) == [1, 2]


def test_a_merge_leaves_other_buckets_alone(spark, path):
    table = "id string, amount double"
    rows = [(str(k), float(k)) for k in range(500)] + [(None, -1.0)]
    v.merge_by_key(spark.createDataFrame(rows, table), path, "id", buckets=16)
    before, first = files(path), v.find_version(spark, path)
    v.merge_by_key(spark.createDataFrame([("7", 70.0), (None, -2.0), ("new", 1.0)], table), path, "id")
    second = v.find_version(spark, path)
    assert before <= files(path) and len(first.folders) == 16
    assert 1 <= sum(first.folders[b] != second.folders[b] for b in first.folders) <= 3
    expected = {**dict(rows), "7": 70.0, None: -2.0, "new": 1.0}
    got = v.read_version(spark, path).collect()
    assert len(got) == len(expected) and dict(map(tuple, got)) == expected
    v.merge_by_key(spark.createDataFrame([], table), path, "id")
    assert v.read_version(spark, path).count() == len(expected)


def test_a_merge_writes_only_its_own_rows(spark, path):
    table = "id string, amount double"
    v.merge_by_key(spark.range(400).selectExpr("cast(id AS string) AS id", "0D AS amount"), path, "id", buckets=2)
    before = files(path)
    v.merge_by_key(spark.createDataFrame([("7", 1.0), (None, 1.0), ("new", 1.0)], table), path, "id")
    assert spark.read.parquet(*(files(path) - before)).count() == 3
    for k in range(2, 6):
        v.merge_by_key(spark.createDataFrame([("7", float(k)), (None, None)], table), path, "id", most_layers=3)
        got = {r["id"]: r["amount"] for r in v.read_version(spark, path).collect()}
        assert len(got) == 402 and (got["7"], got[None], got["new"], got["8"]) == (k, None, 1, 0)
    assert v.read_version(spark, path, 2).where("id = '7' AND amount = 1").count() == 1
    assert max(map(len, v.find_version(spark, path).older.values()), default=0) < 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_load_can_stop_and_go_on(spark, data_root, path, folder):
    parsed = inputs.parsed_messages(spark, os.path.join(data_root, folder))
    expected = {}
    by_day = defaultdict(list)
    for r in parsed.select("partition", "offset", F.date_format("broker_time", "yyyy-MM-dd").alias("day"), "broker_time", "transaction_id", "amount", "currency").collect():
        by_day[r["day"]].append(r)
    for day in sorted(by_day):
        first = {}
        for r in sorted(by_day[day], key=lambda r: (r["broker_time"], r["partition"], r["offset"])):
            first.setdefault(r["transaction_id"], r)
        for key, r in first.items():
            # NaN counts as greater than any number.
            if r["amount"] is not None and not r["amount"] <= 0 and r["currency"] is not None:
                expected[key] = (repr(r["amount"]), r["currency"], day)
    history.load_days(parsed, path, most_days=2, buckets=4)
    table = history.load_days(parsed, path, buckets=4)
    got = table.select("transaction_id", "amount", "currency", F.col("loaded_day").cast("string")).collect()
    assert len(got) == len(expected) and {r[0]: (repr(r[1]), r[2], r[3]) for r in got} == expected
    last = v.find_version(spark, path).number
    assert same(history.load_days(parsed, path), table) and v.find_version(spark, path).number == last


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_holds_the_report_of_every_hour(spark, data_root, folder):
    parsed = inputs.parsed_messages(spark, os.path.join(data_root, folder))
    states = history.report_versions(parsed).cache()
    assert states.groupBy("user_id", "currency", "valid_from").count().where("count > 1").count() == 0
    for hour in ["2025-06-02 01:00:00", "2025-06-04 13:00:00", None]:
        seen = parsed if hour is None else parsed.where(F.col("broker_time") < F.lit(hour).cast("timestamp"))
        passed = quality.with_broken_rules(cleanse.silver_from_messages(seen)).where(F.size("rules") == 0)
        now = F.col("valid_to").isNull()
        if hour is not None:
            time = F.lit(hour).cast("timestamp")
            now = (F.col("valid_from") <= time) & (now | (F.col("valid_to") > time))
        report = metrics.user_risk_metrics(passed)
        held = states.where(now).select(*report.columns)
        assert same(held.drop("total_volume_spent"), report.drop("total_volume_spent"))
        volume = {(r["user_id"], r["currency"]): r["total_volume_spent"] for r in report.collect()}
        # Amounts are added in another order, which can tip a half cent.
        assert all(
            r["total_volume_spent"] == pytest.approx(volume[r["user_id"], r["currency"]], abs=0.011, nan_ok=True) for r in held.collect()
        )
    states.unpersist()
