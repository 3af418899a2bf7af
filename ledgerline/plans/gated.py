"""One scheduled run: rebuild Silver, gate it, and publish Gold only on a pass."""

from __future__ import annotations

import sys
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.operators.cleanse import silver_from_messages
from ledgerline.plans import inputs
from ledgerline.plans.gold import write_gold
from ledgerline.plans.silver import SilverBuild, build_silver_table
from ledgerline.schemas import TRANSACTION_FIELDS
from ledgerline.session import run_folder, run_table_name
from ledgerline.sources import parquet_overwrite, publish_report, snapshot_scan, table_replace, table_scan

CHECKED_ROWS = (
    "transaction_id string, user_id string, amount double, currency string, "
    "merchant_id string, timestamp string, ip_address string, rules array<string>"
)


@dataclass
class GatedRun:
    """Outcome of one run: the build, the gate report, and whether Gold was written."""

    build: SilverBuild
    report: DataFrame
    passed: bool
    gold_written: bool


def gated_pipeline(
    spark: SparkSession,
    bronze: DataFrame,
    silver_table: str,
    silver_root: str,
    gold_path: str,
    rules: list[quality.Rule] | None = None,
    provider: str = "parquet",
) -> GatedRun:
    """Rebuild the clean table, check the snapshot just written, then maybe publish Gold.

    The gate reads the very snapshot this run wrote, not whatever the
    table name points at later, and Gold is computed from that same
    snapshot. On a failed gate the report folder is left untouched. A
    failure while building the clean table propagates before any check.
    """
    build = build_silver_table(spark, bronze, silver_table, silver_root, provider)
    snapshot = snapshot_scan(spark, silver_table, build.snapshot, provider)
    report = quality.quality_gate(snapshot, rules)
    passed = all(r["passed"] for r in report.collect())
    if passed:
        write_gold(snapshot, gold_path)
    return GatedRun(build=build, report=report, passed=passed, gold_written=passed)


def gated_hourly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the gated pipeline over all raw payloads and return the gate report."""
    root = run_folder(spark, "gated")
    run = gated_pipeline(
        spark, inputs.bronze(spark, tables_dir), run_table_name("silver"), f"{root}/silver", f"{root}/gold"
    )
    return run.report


@dataclass
class QuarantiningRun:
    """Where one quarantining run put its published rows, set-aside rows and report."""

    table: str
    set_aside: str
    report: str


def quarantining_pipeline(spark: SparkSession, parsed_messages: DataFrame, table: str, root: str) -> QuarantiningRun:
    """Publish the clean rows that pass every gate rule and set the others aside.

    The checked rows are written once, split by outcome, so the published
    table, the set-aside rows and the report all come from the same rows.
    Nothing is repaired, and no other copy replaces a row that was set aside.
    The set-aside rows are safe in their folder before the table is replaced.
    """
    checked_rows = quality.with_broken_rules(silver_from_messages(parsed_messages))
    checked = f"{root}/checked-{uuid.uuid4().hex}"
    parquet_overwrite(checked_rows.withColumn("passed", F.size("rules") == 0), checked, ("passed",))
    rows = spark.read.schema(f"{CHECKED_ROWS}, passed boolean").parquet(checked)
    run = QuarantiningRun(table, f"{root}/set_aside", f"{root}/user_risk_metrics")
    publish_report(rows.where(~F.col("passed")).drop("passed"), run.set_aside)
    table_replace(rows.where("passed").select(*TRANSACTION_FIELDS), table, f"{root}/published")
    write_gold(table_scan(spark, table), run.report)
    return run


def quarantining_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run from topic to report that one bad row cannot block; returns the published table."""
    run = quarantining_pipeline(
        spark, inputs.parsed_messages(spark, tables_dir), run_table_name("silver"), run_folder(spark, "quarantining")
    )
    return table_scan(spark, run.table)


def main(argv: list[str] | None = None) -> int:
    """Scheduler entry point: exit status 1 when the gate fails."""
    import argparse

    parser = argparse.ArgumentParser(description="Rebuild, gate and publish the transaction reports")
    parser.add_argument("--bronze", required=True, help="raw landing folder")
    parser.add_argument("--silver-table", required=True)
    parser.add_argument("--silver-root", required=True, help="folder for clean-table snapshots")
    parser.add_argument("--gold", required=True, help="report folder")
    parser.add_argument("--provider", default="parquet", choices=["parquet", "iceberg", "delta"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    run = gated_pipeline(
        spark, spark.read.parquet(args.bronze), args.silver_table, args.silver_root, args.gold, provider=args.provider
    )
    run.report.show(truncate=False)
    if not run.passed:
        print("quality gate failed; report not published", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
