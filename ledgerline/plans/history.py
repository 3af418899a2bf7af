"""Long loads and long memories: a clean table filled day by day, and every version of the report."""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import round_money, utc_date, utc_hour_start
from ledgerline.operators import cleanse, metrics, quality
from ledgerline.plans import inputs
from ledgerline.schemas import TRANSACTION_FIELDS
from ledgerline.session import checkpoint_root, run_folder
from ledgerline.sources.versions import find_version, merge_by_key, publish_version, read_version


def load_days(parsed_messages: DataFrame, path: str, most_days: int | None = None, buckets: int = 64) -> DataFrame | None:
    """Merge parsed broker messages into the clean table at ``path``, one UTC day after another.

    Each day is cleansed on its own and committed wholly or not at all,
    together with its date, so a load that stopped goes on after the last day
    it committed. With ``most_days`` it stops after so many days. Returns the
    table, or None while nothing is loaded.
    """
    spark = parsed_messages.sparkSession
    done = find_version(spark, path)
    days = [row[0] for row in parsed_messages.select(utc_date(F.col("broker_time")).alias("day")).distinct().orderBy("day").collect()]
    left = [day for day in days if done is None or day > date.fromisoformat(done.notes["day"])]
    for day in left[:most_days]:
        # Bounds on the stored time itself let the scan skip other days.
        start = int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp())
        since, until = (F.timestamp_seconds(F.lit(start + k * 86_400)) for k in (0, 1))
        rows = cleanse.silver_from_messages(parsed_messages.where((F.col("broker_time") >= since) & (F.col("broker_time") < until)))
        merge_by_key(rows.withColumn("loaded_day", F.lit(day)), path, "transaction_id", buckets, {"day": day.isoformat()})
    return read_version(spark, path) if find_version(spark, path) else None


def clean_table_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill an empty clean table from the topic day by day."""
    return load_days(inputs.parsed_messages(spark, tables_dir), f"{run_folder(spark, 'backfill')}/transactions")


def report_versions(parsed_messages: DataFrame) -> DataFrame:
    """Every state of the per-user-and-currency report, had it been renewed at each full UTC hour.

    A run at an hour sees the messages with an earlier broker time. The first
    copy of a transaction that arrives is the one that counts, so a row that
    was published once stays, and the report of any hour is a running total
    over the hours before. ``valid_to`` is NULL for rows that still hold.
    """
    first = cleanse.dedup_by_key(parsed_messages, ("transaction_id",), cleanse.ARRIVAL_ORDER)
    clean = cleanse.filter_currency_present(cleanse.filter_positive_amount(first))
    broken = [F.coalesce(rule.violates, F.lit(False)) for rule in quality.default_rules()]
    passed = clean.where(~reduce(or_, broken))
    run = F.timestamp_seconds(F.floor(F.unix_micros("broker_time") / 3_600_000_000) * 3600 + 3600)
    group = ["user_id", "currency"]
    rows = passed.select(*group, "transaction_id", "merchant_id", "amount", run.alias("valid_from"))
    hours = rows.groupBy(*group, "valid_from").agg(F.count("transaction_id").alias("n"), F.sum("amount").alias("volume"))
    # A merchant counts from the hour of its first transaction in the group.
    visits = (
        rows.where(F.col("merchant_id").isNotNull())
        .groupBy(*group, "merchant_id")
        .agg(F.min("valid_from").alias("valid_from"))
        .groupBy(*group, "valid_from")
        .agg(F.count(F.lit(1)).alias("merchants"))
    )
    changes = hours.unionByName(visits, allowMissingColumns=True).groupBy(*group, "valid_from").agg(
        *(F.sum(name).alias(name) for name in ("n", "volume", "merchants"))
    )
    order = Window.partitionBy(*group).orderBy("valid_from")
    states = changes.select(
        *group,
        "valid_from",
        F.struct(
            F.coalesce(F.sum("n").over(order), F.lit(0)).alias("total_transactions"),
            F.coalesce(F.sum("merchants").over(order), F.lit(0)).alias("unique_merchants_visited"),
            round_money(F.sum("volume").over(order)).alias("total_volume_spent"),
        ).alias("state"),
    ).withColumn("before", F.lag("state").over(order))
    changed = states.where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(*group, "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "state.*")


def report_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of the report so that its readers always find a whole one."""
    path = f"{run_folder(spark, 'report_history')}/user_risk_metrics"
    return publish_version(report_versions(inputs.parsed_messages(spark, tables_dir)), path)


def _next_run(time: str) -> Column:
    """The full UTC hour after a broker time, at which a run first sees the message."""
    return utc_hour_start(time) + F.expr("INTERVAL 1 HOUR")


def _first_clean(parsed_messages: DataFrame) -> DataFrame:
    """Clean rows of first copies. A first copy stays first whatever arrives later, so every run agrees on them."""
    first = cleanse.dedup_by_key(parsed_messages, ("transaction_id",), cleanse.ARRIVAL_ORDER)
    return cleanse.filter_currency_present(cleanse.filter_positive_amount(first))


def scheduled_runs(parsed_messages: DataFrame) -> DataFrame:
    """What each hourly run would have found: clean rows, violations of each gate rule, and whether it published.

    A run sees the messages with an earlier broker time; hours without new
    messages have no run. Since clean rows are only ever added, all runs come
    from one count per hour and running totals over the hours, instead of one
    rebuild a run. ``report_time`` is the latest run so far that published.
    """
    rules = quality.default_rules()
    names = ["clean_rows", *(rule.name for rule in rules)]
    arrived = parsed_messages.groupBy(_next_run("broker_time").alias("run_time")).agg(F.count(F.lit(1)).alias("new_messages"))
    found = _first_clean(parsed_messages).groupBy(_next_run("broker_time").alias("run_time")).agg(
        F.count(F.lit(1)).alias("clean_rows"), *[F.count_if(F.coalesce(rule.violates, F.lit(False))).alias(rule.name) for rule in rules]
    )
    # One row per hour, so a single window over all of them stays small.
    so_far = Window.orderBy("run_time").rowsBetween(Window.unboundedPreceding, 0)
    runs = arrived.join(found, "run_time", "left").select(
        "run_time", "new_messages", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in names]
    )
    passed = F.greatest(*[F.col(rule.name) for rule in rules]) == 0
    runs = runs.withColumn("published", passed)
    return runs.withColumn("report_time", F.max(F.when(F.col("published"), F.col("run_time"))).over(so_far))


def make_up_runs(parsed_messages: DataFrame, report_path: str) -> DataFrame:
    """Make up all missed runs, and leave the report of the latest one that passed at ``report_path``.

    Only that report is computed, since each would have replaced the one
    before. If no run passed, ``report_path`` stays as it is.
    """
    checkpoint_root(parsed_messages.sparkSession)
    runs = scheduled_runs(parsed_messages).checkpoint()
    latest = runs.groupBy().agg(F.max("report_time").alias("at"), F.unix_seconds(F.max("report_time")).alias("seconds")).first()
    if latest["at"] is not None:
        seen = _first_clean(parsed_messages.where(F.col("broker_time") < F.timestamp_seconds(F.lit(latest["seconds"]))))
        publish_version(metrics.user_risk_metrics(seen), report_path, {"run_time": str(latest["seconds"])})
    return runs


def hourly_schedule_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hourly run over the topic, and since when the gate has kept the report from being renewed."""
    return make_up_runs(inputs.parsed_messages(spark, tables_dir), f"{run_folder(spark, 'schedule')}/user_risk_metrics")
