"""Quality jobs: the gate over the clean table and checks on raw messages."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.plans import inputs
from ledgerline.schemas import ACCEPTED_CURRENCIES
from ledgerline.sources import TableMissing, table_scan


def quality_gate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-rule report over the clean table (see ``enforce`` to stop a run)."""
    return quality.quality_gate(inputs.clean(spark, tables_dir), quality.default_rules(ACCEPTED_CURRENCIES))


def extended_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate with the further rules, accepted codes read from the code list."""
    marked = quality.with_accepted_currency(inputs.clean(spark, tables_dir), inputs.currency_codes(spark, tables_dir))
    return quality.quality_gate(marked, quality.extended_rules(F.col("currency_accepted")))


def gate_blocking_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.gate_blocking_rows(inputs.clean(spark, tables_dir))


def quality_gate_on_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three rules over parsed, unfiltered broker messages."""
    return quality.quality_gate(inputs.parsed_messages(spark, tables_dir))


def producer_contract_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.contract_violations(inputs.parsed_messages(spark, tables_dir))


def daily_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate rule counts per UTC event date of the clean table."""
    return quality.daily_quality_trend(inputs.clean(spark, tables_dir))


def main(argv: list[str] | None = None) -> int:
    """Gate a catalog table from the command line; exit status 1 on failure."""
    import argparse

    parser = argparse.ArgumentParser(description="Check a clean table against the quality gate")
    parser.add_argument("table")
    parser.add_argument("--extended", action="store_true", help="also apply the further rules")
    parser.add_argument("--codes", help="currency code list (Parquet) whose accepted codes the gate allows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    allowed = F.col("currency_accepted") if args.codes else ACCEPTED_CURRENCIES
    rules = quality.extended_rules(allowed) if args.extended else quality.default_rules(allowed)
    try:
        table = table_scan(spark, args.table)
        if args.codes:
            table = quality.with_accepted_currency(table, spark.read.parquet(args.codes))
        report = quality.quality_gate(table, rules)
    except TableMissing as exc:
        print(f"table missing: {exc}", file=sys.stderr)
        return 1
    report.show(truncate=False)
    try:
        quality.enforce(report)
    except quality.QualityGateFailed as exc:
        print(str(exc), file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
