"""The quality gate: rule semantics, one-pass report, enforcement and contract checks."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.plans import quality as quality_jobs
from ledgerline.schemas import TRANSACTION_SCHEMA
from ledgerline.sources import TableMissing


def _rows(spark, rows):
    full = [(r + (None,) * 7)[:7] for r in rows]
    return spark.createDataFrame(full, TRANSACTION_SCHEMA)


def _counts(report):
    return {r["rule"]: r["violations"] for r in report.collect()}


def test_rule_semantics(spark):
    df = _rows(
        spark,
        [
            ("a", "u", -1.0, "USD"),
            ("b", "u", 0.0, "usd"),
            ("c", "u", float("nan"), " USD"),
            ("", "u", None, None),
            (None, "u", 5.0, "XXX"),
            ("d", "u", 5.0, "JPY"),
        ],
    )
    report = quality.quality_gate(df)
    assert _counts(report) == {"amount_positive": 2, "currency_allowed": 3, "transaction_id_not_null": 1}
    assert {r["total_rows"] for r in report.collect()} == {6}
    with pytest.raises(quality.QualityGateFailed):
        quality.enforce(report)


def test_empty_table_passes_with_zeros(spark):
    report = quality.quality_gate(_rows(spark, []))
    rows = report.collect()
    assert all(r["violations"] == 0 and r["passed"] and r["total_rows"] == 0 for r in rows)
    quality.enforce(report)


def test_missing_table_fails(spark):
    with pytest.raises(TableMissing):
        quality.run_gate_on_table(spark, "no_such_table_anywhere")


def test_extended_rules_keep_first_three_counts(spark, sf001):
    base = _counts(quality_jobs.quality_gate_report(spark, sf001))
    extended = _counts(quality_jobs.extended_quality_gate(spark, sf001))
    assert {k: extended[k] for k in base} == base
    assert set(extended) == set(base) | {
        "transaction_id_blank",
        "amount_not_finite",
        "user_id_null",
        "merchant_id_null",
        "timestamp_unreadable",
        "transaction_id_repeated",
    }


def test_repeated_ids_count_rows(spark):
    df = _rows(spark, [("a",), ("a",), ("b",), (None,), (None,)])
    assert _counts(quality.quality_gate(df, [quality.check_id_repeated()])) == {"transaction_id_repeated": 2}


def test_blocking_rows_agree_with_report(spark, sf001):
    report = _counts(quality_jobs.quality_gate_report(spark, sf001))
    blocking = quality_jobs.gate_blocking_rows(spark, sf001)
    per_rule = {
        r["rule"]: r["n"]
        for r in blocking.select(F.explode("rules").alias("rule")).groupBy("rule").agg(F.count("*").alias("n")).collect()
    }
    for rule, violations in report.items():
        assert per_rule.get(rule, 0) == violations


def test_contract_violations(spark):
    df = _rows(
        spark,
        [
            ("a", "u", 1.0, "USD", "m", "t", "ip"),
            ("b", "u", float("nan"), "USD", "m", "t", "ip"),
            ("c", "u", float("inf"), "", "m", "bad", "ip"),
            (None, None, None, None, None, None, None),
            ("d", "u", -2.0, "USD", None, "t", "ip"),
        ],
    ).withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id())
    got = [(r["violations"], r["valid"]) for r in quality.contract_violations(df).orderBy("offset").collect()]
    assert got == [
        ([], True),
        (["amount"], False),
        ([], True),
        (["transaction_id", "user_id", "amount", "currency", "merchant_id", "timestamp", "ip_address"], False),
        (["amount", "merchant_id"], False),
    ]


def test_gate_reads_table_once(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "cleansed_transactions.parquet"))
    plan = quality.gate_report(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_validate_contract_with_custom_rules(spark):
    df = _rows(spark, [("a", "u", 5.0, "usd", "m", "t", "ip"), (None, "u", -1.0, "USD", "m", "t", "ip")])
    lower = quality.Rule("currency_upper", F.col("currency") != F.upper(F.col("currency")))
    out = quality.validate_contract(df, ("transaction_id", "amount"), [quality.amount_not_positive_rule(), lower])
    got = [r["violations"] for r in out.orderBy(F.col("transaction_id").asc_nulls_last()).collect()]
    assert got == [["currency_upper"], ["transaction_id", "amount"]]


def test_row_count_audit(spark):
    base = spark.range(10)
    out = {r["stage"]: r["row_count"] for r in quality.row_count_audit({"all": base, "even": base.where("id % 2 = 0")}).collect()}
    assert out == {"all": 10, "even": 5}


def test_gate_command_exit_status(spark):
    from ledgerline.plans.quality import main
    from ledgerline.session import run_folder, run_table_name
    from ledgerline.sources import table_replace

    good, bad = run_table_name("good"), run_table_name("bad")
    table_replace(_rows(spark, [("a", "u", 1.0, "USD")]), good, run_folder(spark, "cli"))
    table_replace(_rows(spark, [("a", "u", 1.0, "usd")]), bad, run_folder(spark, "cli"))
    assert main([good]) == 0
    assert main([bad]) == 1
    assert main(["missing_table_for_cli"]) == 1
    assert main([good, "--extended"]) == 1


def test_missing_table_folder_fails_the_job(spark, tmp_path):
    with pytest.raises(TableMissing):
        quality_jobs.quality_gate_report(spark, str(tmp_path / "nowhere"))
