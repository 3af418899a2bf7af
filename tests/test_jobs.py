"""Laws of the jobs over the real tables, and edge cases on rows the tests build."""

import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleanse, metrics, profiles
from ledgerline.plans import broker, gated, gold, profiles as profile_jobs, silver
from ledgerline.schemas import GOLD_COLUMNS, TRANSACTION_FIELDS
from ledgerline.session import run_folder, run_table_name
from ledgerline.sources import table_scan


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_row_count_audit_laws(spark, sf001):
    stages = {r["stage"]: r["row_count"] for r in silver.silver_row_count_audit(spark, sf001).collect()}
    bronze = spark.read.parquet(os.path.join(sf001, "bronze_payloads.parquet"))
    assert stages["loaded"] == bronze.count()
    assert stages["loaded"] >= stages["parsed"]
    assert stages["loaded"] >= stages["distinct_ids"] >= stages["retained"] == stages["scanned"]


def test_incremental_merge_laws(spark, sf001):
    current = spark.read.parquet(os.path.join(sf001, "cleansed_transactions.parquet"))
    batch = cleanse.silver_cleanse(spark.read.parquet(os.path.join(sf001, "bronze_payloads.parquet")))
    merged = silver.silver_incremental_merge(spark, sf001)
    assert merged.count() == merged.select("transaction_id").distinct().count()
    ids = batch.select(F.col("transaction_id").alias("b"))
    new_ids = ids.join(current, ids["b"].eqNullSafe(current["transaction_id"]), "left_anti").count()
    assert merged.count() == current.count() + new_ids
    untouched = current.join(ids, current["transaction_id"].eqNullSafe(ids["b"]), "left_anti")
    assert untouched.subtract(merged).count() == 0


def test_incremental_refresh_equals_full_recompute(spark, sf001):
    refreshed = gold.gold_incremental_refresh(spark, sf001)
    current = spark.read.parquet(os.path.join(sf001, "cleansed_transactions.parquet"))
    batch = cleanse.silver_cleanse(spark.read.parquet(os.path.join(sf001, "bronze_payloads.parquet")))
    full = metrics.user_risk_metrics(silver.merge_clean(current, batch))
    assert _same(refreshed.select(*GOLD_COLUMNS), full)


def test_by_event_date_partitions(spark, sf001):
    out = silver.silver_by_event_date(spark, sf001)
    clean = spark.read.parquet(os.path.join(sf001, "cleansed_transactions.parquet"))
    assert _same(out.drop("event_date"), clean)
    files = out.inputFiles()
    assert any("event_date=__HIVE_DEFAULT_PARTITION__" in f for f in files)
    assert all("event_date=" in f for f in files)


def test_snapshot_diff_laws(spark, sf001):
    diff = silver.silver_snapshot_diff(spark, sf001)
    assert diff.count() == diff.select("transaction_id").distinct().count()
    assert diff.where((F.col("change") != "changed") & (F.size("fields") > 0)).count() == 0
    assert diff.where((F.col("change") == "changed") & (F.size("fields") == 0)).count() == 0


def test_snapshot_diff_null_and_nan_equal(spark):
    # Made-up rows: one id changes, a NULL id and a NaN amount stay equal.
    cols = "transaction_id string, user_id string, amount double, currency string, merchant_id string, timestamp string, ip_address string"
    old = spark.createDataFrame([("a", "u", float("nan"), "USD", None, "t", None), (None, "u", 1.0, "USD", "m", "t", "i"), ("c", "u", 1.0, "USD", "m", "t", "i")], cols)
    new = spark.createDataFrame([("a", "u", float("nan"), "USD", None, "t", None), (None, "u", 1.0, "USD", "m", "t", "i"), ("c", "v", 2.0, "USD", "m", "t", "i"), ("d", "u", 1.0, "USD", "m", "t", "i")], cols)
    got = {r["transaction_id"]: (r["change"], r["fields"]) for r in silver.snapshot_diff(old, new).collect()}
    assert got == {"c": ("changed", ["user_id", "amount"]), "d": ("added", [])}


def test_rejects_plus_clean_equal_messages(spark, sf001):
    rejects = silver.silver_rejects_quarantine(spark, sf001)
    msgs = spark.read.parquet(os.path.join(sf001, "txn_messages.parquet"))
    clean = cleanse.silver_from_messages(cleanse.parse_messages(msgs))
    assert rejects.count() + clean.count() == msgs.count()
    assert {r["reason"] for r in rejects.select("reason").distinct().collect()} <= {"unparseable", "duplicate", "amount", "currency"}


def test_malformed_quarantine(spark):
    payloads = ['{"transaction_id":"a"}', "", None, "{}", '{"x":1}', "[1]", '{"amount":"bad","currency":"X"}']
    df = spark.createDataFrame([(p,) for p in payloads], "json_payload string")
    got = sorted("<null>" if r["json_payload"] is None else r["json_payload"] for r in silver.malformed_payloads(df).collect())
    assert got == sorted(["", "<null>", "{}", '{"x":1}', "[1]"])


def test_conflicting_duplicates(spark):
    def p(tid, amount, currency="USD", user="u"):
        return json.dumps({"transaction_id": tid, "user_id": user, "amount": amount, "currency": currency})

    rows = [p("a", 1.0), p("a", 1.0), p("b", 1.0), p("b", -1.0), p("c", 1.0, user="x"), p("c", 1.0, user="y"), p("c", 1.0, user="y"),
            '{"transaction_id":"n","amount":NaN}', '{"transaction_id":"n","amount":NaN}']
    df = cleanse.parse_bronze(spark.createDataFrame([(r,) for r in rows], "json_payload string"))
    got = {r["transaction_id"]: (r["copies"], r["variants"], r["fields"], r["outcome_depends_on_copy"])
           for r in profiles.conflicting_duplicates(df).collect()}
    assert got == {"b": (2, 2, ["amount"], True), "c": (3, 2, ["user_id"], False)}


def test_currency_profile_sums_to_input(spark, sf001):
    prof = profile_jobs.currency_code_profile(spark, sf001)
    bronze = spark.read.parquet(os.path.join(sf001, "bronze_payloads.parquet"))
    assert prof.agg(F.sum("rows")).collect()[0][0] == bronze.count()
    rows = {r["currency"]: r for r in prof.collect()}
    assert rows[None]["accepted"] is None and rows["USD"]["accepted"]
    for cur, r in rows.items():
        if cur is not None and cur.strip().upper() == "USD":
            assert r["normalized"] == "USD" and r["normalized_accepted"]


def test_unknown_keys_strict_objects_only(spark):
    payloads = ['{"transaction_id":"a","device":{"os":"x"},"Amount":1}', "{'channel':'web'}", '{"channel":"web"} junk',
                '[{"channel":"web"}]', ' {"channel":"app"} ', '{"transaction_id":"b"}']
    df = spark.createDataFrame([(p,) for p in payloads], "json_payload string")
    got = {r["key_name"]: (r["rows"], r["share"]) for r in profiles.payload_unknown_keys(df).collect()}
    assert got == {"device": (1, 1 / 3), "Amount": (1, 1 / 3), "channel": (1, 1 / 3)}


def test_event_time_audit_sums_to_table(spark, sf001):
    audit = profile_jobs.event_time_parse_audit(spark, sf001)
    clean = spark.read.parquet(os.path.join(sf001, "cleansed_transactions.parquet"))
    assert audit.agg(F.sum("rows")).collect()[0][0] == clean.count()


def test_column_profile(spark):
    df = spark.createDataFrame([("a", " ", float("nan"), "USD", None, "", "x"), ("b", "", float("nan"), "usd", None, None, "xyz")],
                               "transaction_id string, user_id string, amount double, currency string, merchant_id string, timestamp string, ip_address string")
    got = {r["column_name"]: (r["nulls"], r["blanks"], r["distinct_values"], r["max_length"]) for r in profiles.silver_column_profile(df).collect()}
    assert got["amount"] == (0, 0, 1, None)
    assert got["user_id"] == (0, 2, 2, 1)
    assert got["merchant_id"] == (2, 0, 0, None)
    assert got["ip_address"] == (0, 0, 2, 3)


def test_late_arrival_bands_cover_every_message(spark, sf001):
    bands = broker.late_arrival_report(spark, sf001)
    total = spark.read.parquet(os.path.join(sf001, "txn_messages.parquet")).count()
    assert bands.agg(F.sum("messages")).collect()[0][0] == total


def test_offset_gap_law(spark, sf001):
    gaps = broker.offset_gap_report(spark, sf001)
    msgs = spark.read.parquet(os.path.join(sf001, "txn_messages.parquet"))
    per = msgs.groupBy("partition").agg(F.count_distinct("offset").alias("n"), (F.max("offset") - F.min("offset") + 1).alias("span"))
    missing = gaps.groupBy("partition").agg(F.sum("missing").alias("m"))
    joined = per.join(missing, "partition", "left").fillna(0, ["m"])
    assert joined.where(F.col("m") + F.col("n") != F.col("span")).count() == 0


def test_offset_gaps_across_blocks(spark):
    from ledgerline.operators.broker import offset_gap_report

    offsets = [0, 1, 2, 7, 8, 15, 16, 40, 41, 1000]
    df = spark.createDataFrame([(0, o) for o in offsets] + [(1, 5), (1, 9)], "partition int, offset long")
    got = sorted(tuple(r) for r in offset_gap_report(df, block=4).collect())
    assert got == [(0, 2, 7, 4), (0, 8, 15, 6), (0, 16, 40, 23), (0, 41, 1000, 958), (1, 5, 9, 3)]


def test_duplicate_report(spark, sf001):
    dup = broker.duplicate_transaction_report(spark, sf001)
    assert dup.where(F.col("copies") < 2).count() == 0
    assert dup.where(F.col("distinct_payloads") > F.col("copies")).count() == 0


def test_gated_run_publishes_only_on_pass(spark):
    def p(tid, currency):
        return json.dumps({"transaction_id": tid, "user_id": "u", "amount": 5.0, "currency": currency, "merchant_id": "m"})

    root = run_folder(spark, "test_gated")
    gold_path, table = f"{root}/gold", run_table_name("silver")
    good = spark.createDataFrame([(p("a", "USD"),), (p("b", "EUR"),)], "json_payload string")
    run = gated.gated_pipeline(spark, good, table, f"{root}/silver", gold_path)
    assert run.passed and spark.read.parquet(gold_path).count() == 2
    bad = spark.createDataFrame([(p("c", "usd"),)], "json_payload string")
    run = gated.gated_pipeline(spark, bad, table, f"{root}/silver", gold_path)
    assert not run.passed
    assert sorted(r["currency"] for r in spark.read.parquet(gold_path).collect()) == ["EUR", "USD"]
    assert table_scan(spark, table).count() == 1
    counts = {r["rule"]: r["violations"] for r in run.report.collect()}
    assert counts["currency_allowed"] == 1 and {r["total_rows"] for r in run.report.collect()} == {1}


def test_gated_run_stops_when_build_fails(spark):
    root = run_folder(spark, "test_gated_fail")
    broken = spark.createDataFrame([("x",)], "json_payload string").select(
        F.raise_error(F.lit("unreadable landing folder")).cast("string").alias("json_payload")
    )
    with pytest.raises(Exception):
        gated.gated_pipeline(spark, broken, run_table_name("silver"), f"{root}/silver", f"{root}/gold")
    assert not os.path.exists(f"{root}/gold".replace("file:", ""))


def test_silver_table_has_seven_columns(spark, sf001):
    assert silver.silver_cleanse_replace(spark, sf001).columns == list(TRANSACTION_FIELDS)


def test_gated_command_exit_status(spark):
    def p(tid, currency):
        return json.dumps({"transaction_id": tid, "user_id": "u", "amount": 5.0, "currency": currency, "merchant_id": "m"})

    root = run_folder(spark, "test_gated_cli")
    spark.createDataFrame([(p("a", "USD"),)], "json_payload string").write.parquet(f"{root}/bronze_ok")
    spark.createDataFrame([(p("a", "XXX"),)], "json_payload string").write.parquet(f"{root}/bronze_bad")
    table = run_table_name("silver")
    args = ["--silver-table", table, "--silver-root", f"{root}/silver", "--gold", f"{root}/gold"]
    assert gated.main(["--bronze", f"{root}/bronze_ok", *args]) == 0
    assert gated.main(["--bronze", f"{root}/bronze_bad", *args]) == 1
    assert spark.read.parquet(f"{root}/gold").collect()[0]["currency"] == "USD"


def test_scheduled_commands_chain(spark, sf001):
    from ledgerline.plans import gold as gold_jobs
    from ledgerline.plans import silver as silver_jobs
    from ledgerline.streaming import bronze as bronze_stream

    root = run_folder(spark, "test_commands")
    topic = f"{root}/topic"
    spark.read.parquet(os.path.join(sf001, "txn_messages.parquet")).write.parquet(topic)
    assert bronze_stream.main(["--format", "parquet", "--source", topic, "--output", f"{root}/bronze", "--available-now"]) == 0
    landed = spark.read.parquet(f"{root}/bronze/data")
    assert landed.count() == spark.read.parquet(topic).count()
    table = run_table_name("silver")
    assert silver_jobs.main(["--bronze", f"{root}/bronze/data", "--table", table, "--root", f"{root}/silver"]) == 0
    assert gold_jobs.main(["--table", table, "--gold", f"{root}/gold", "--show", "0"]) == 0
    expected = metrics.user_risk_metrics(cleanse.silver_cleanse(landed))
    assert _same(spark.read.parquet(f"{root}/gold"), expected)


def test_rerun_changes_nothing(spark, sf001):
    bronze = spark.read.parquet(os.path.join(sf001, "bronze_payloads.parquet"))
    # Keep only rows the gate accepts so the run publishes its report.
    bronze = bronze.where(
        F.get_json_object("json_payload", "$.currency").isin("USD", "EUR", "GBP", "NPR", "JPY")
        & F.get_json_object("json_payload", "$.transaction_id").isNotNull()
    )
    root = run_folder(spark, "test_rerun")
    table, gold_path = run_table_name("silver"), f"{root}/gold"
    first = gated.gated_pipeline(spark, bronze, table, f"{root}/silver", gold_path)
    assert first.passed, first.report.collect()
    silver_1, gold_1 = table_scan(spark, table).collect(), spark.read.parquet(gold_path).collect()
    second = gated.gated_pipeline(spark, bronze, table, f"{root}/silver", gold_path)
    assert first.passed and second.passed
    assert first.build.snapshot != second.build.snapshot
    assert sorted(map(tuple, table_scan(spark, table).collect()), key=repr) == sorted(map(tuple, silver_1), key=repr)
    assert sorted(map(tuple, spark.read.parquet(gold_path).collect()), key=repr) == sorted(map(tuple, gold_1), key=repr)
