"""Gold jobs: the per-user risk report, its rankings, rollups and incremental refresh."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import approx, metrics
from ledgerline.operators.joins import checked_broadcast
from ledgerline.plans import inputs
from ledgerline.plans.silver import cleansed_batch, merge_clean, write_by_event_date
from ledgerline.schemas import GOLD_COLUMNS
from ledgerline.session import run_folder, run_table_name
from ledgerline.sources import publish_report


def write_gold(silver: DataFrame, path: str) -> DataFrame:
    """Compute the report over ``silver`` and overwrite the report folder with it."""
    return publish_report(metrics.user_risk_metrics(silver), path)


def gold_user_risk_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-user-and-currency report as Parquet and return it."""
    path = f"{run_folder(spark, 'gold')}/user_risk_metrics"
    return write_gold(inputs.clean(spark, tables_dir), path)


def merchant_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, distinct customers and volume per merchant and currency."""
    return metrics.merchant_activity(inputs.clean(spark, tables_dir))


def report_for_hour(dated: DataFrame, hour: datetime) -> DataFrame:
    """The report of the UTC hour starting at ``hour``, reading only that day's files.

    ``dated`` is the clean table partitioned by ``event_date``; ``hour``
    without a time zone is taken as UTC.
    """
    start = hour.replace(tzinfo=hour.tzinfo or timezone.utc).astimezone(timezone.utc)
    day = dated.where(F.col("event_date") == F.lit(start.date()))
    return metrics.hourly_risk_metrics(day).where(F.col("hour_start") == F.timestamp_seconds(F.lit(int(start.timestamp()))))


def gold_hourly_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event hour's per-user report, from the clean table partitioned by event date."""
    root = run_folder(spark, "gold_hourly")
    dated = write_by_event_date(inputs.clean(spark, tables_dir), run_table_name("silver_by_date"), root)
    return metrics.hourly_risk_metrics(dated)


def latest_hour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-user report for the latest event hour."""
    return metrics.latest_hour_report(inputs.clean(spark, tables_dir))


def gold_top_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.gold_top_spenders(metrics.user_risk_metrics(inputs.clean(spark, tables_dir)))


def top_spenders_per_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_spenders_per_currency(metrics.user_risk_metrics(inputs.clean(spark, tables_dir)))


def gold_currency_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.gold_currency_rollup(inputs.clean(spark, tables_dir))


def currency_volume_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.currency_volume_summary(inputs.clean(spark, tables_dir))


def hourly_volume_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.hourly_volume_by_currency(inputs.clean(spark, tables_dir))


def user_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.user_daily_spend(inputs.clean(spark, tables_dir))


def merchant_risk_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.merchant_risk_metrics(inputs.clean(spark, tables_dir))


def user_currency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.user_currency_mix(inputs.clean(spark, tables_dir))


def user_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.user_first_last_seen(inputs.clean(spark, tables_dir))


def exact_amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.exact_amount_percentiles(inputs.clean(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles(inputs.clean(spark, tables_dir))


def approx_distinct_merchants_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_merchants_per_user(inputs.clean(spark, tables_dir))


def approx_distinct_users_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_users_per_hour(inputs.clean(spark, tables_dir))


def touched_groups(current: DataFrame, batch_clean: DataFrame) -> DataFrame:
    """(user, currency) groups that a merge of ``batch_clean`` changes.

    These are the groups of the incoming rows plus the groups of the
    current rows they replace (an id may move to another user or currency).
    """
    ids = batch_clean.select(F.col("transaction_id").alias("_bid"))
    replaced = current.join(ids, current["transaction_id"].eqNullSafe(ids["_bid"]), "left_semi")
    return (
        batch_clean.select("user_id", "currency")
        .unionByName(replaced.select("user_id", "currency"))
        .distinct()
    )


def refresh_gold(current_report: DataFrame, current: DataFrame, batch_clean: DataFrame) -> DataFrame:
    """The report after merging ``batch_clean``, recomputing only touched groups."""
    merged = merge_clean(current, batch_clean)
    touched = checked_broadcast(
        touched_groups(current, batch_clean).withColumnRenamed("user_id", "_u").withColumnRenamed("currency", "_c")
    )
    on_merged = merged["user_id"].eqNullSafe(touched["_u"]) & merged["currency"].eqNullSafe(touched["_c"])
    recomputed = metrics.user_risk_metrics(merged.join(touched, on_merged, "left_semi"))
    on_report = current_report["user_id"].eqNullSafe(touched["_u"]) & current_report["currency"].eqNullSafe(touched["_c"])
    kept = current_report.join(touched, on_report, "left_anti")
    return kept.select(*GOLD_COLUMNS).unionByName(recomputed.select(*GOLD_COLUMNS))


def gold_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the report for the groups a raw batch touches and publish it.

    The current report is first written from the current clean table; the
    refresh then replaces it in place, and a failure while computing the
    refresh leaves the published report as it was.
    """
    current = inputs.clean(spark, tables_dir)
    path = f"{run_folder(spark, 'gold_refresh')}/user_risk_metrics"
    report = write_gold(current, path)
    batch_clean = cleansed_batch(inputs.bronze(spark, tables_dir))
    return publish_report(refresh_gold(report, current, batch_clean), path)


def main(argv: list[str] | None = None) -> int:
    """Write the per-user-and-currency report from a clean table."""
    import argparse

    from ledgerline.sources import table_scan

    parser = argparse.ArgumentParser(description="Write the per-user risk report")
    parser.add_argument("--table", required=True, help="clean catalog table")
    parser.add_argument("--gold", required=True, help="report folder to overwrite")
    parser.add_argument("--show", type=int, default=5, help="print this many top spenders")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    report = write_gold(table_scan(spark, args.table), args.gold)
    if args.show:
        metrics.gold_top_spenders(report, args.show).show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
