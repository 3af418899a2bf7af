"""Approximate aggregates with stated error bounds.

Distinct counts use Spark's built-in theta sketches, which keep every value
while a group is small, so small counts are exact: partial sketches are
merged across tasks, so a hot user costs one sketch per task, not a shuffle
of its merchants. Quantiles use ``percentile_approx`` and heavy hitters
``approx_top_k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import event_time, round_money, utc_hour_start
from ledgerline.operators.metrics import finite_amounts

# log2 of the values a sketch keeps: 2^16 give about 0.4% relative standard
# error, so a 2% bound holds with a wide margin.
SKETCH_LG_K = 16


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K):
    """Estimated number of distinct non-NULL values (0 for none)."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(col), lg_k))


def approx_distinct_merchants_per_user(silver: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """The per-user-and-currency report with merchants estimated by sketch."""
    return silver.groupBy("user_id", "currency").agg(
        F.count("transaction_id").alias("total_transactions"),
        approx_distinct("merchant_id", lg_k).alias("approx_merchants"),
        round_money(F.sum("amount")).alias("total_volume_spent"),
    ).select("user_id", "currency", "total_transactions", "approx_merchants", "total_volume_spent")


def approx_distinct_users_per_hour(silver: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Rows and estimated distinct users per UTC event hour."""
    timed = silver.withColumn("_t", event_time("timestamp")).where(F.col("_t").isNotNull())
    return timed.groupBy(utc_hour_start("_t").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("transactions"),
        approx_distinct("user_id", lg_k).alias("approx_users"),
    )


def approx_amount_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p95 and p99 of finite amounts per currency, rank error below n / accuracy."""
    q = F.percentile_approx("amount", [0.5, 0.95, 0.99], accuracy)
    return (
        finite_amounts(silver)
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("finite_rows"), q.alias("_q"))
        .select(
            "currency",
            "finite_rows",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
    )


def heavy_hitters(df: DataFrame, column: str, k: int = 20, tracked: int = 100_000) -> DataFrame:
    """The ``k`` most frequent non-NULL values, by Spark's frequent-items sketch.

    Each task keeps at most ``tracked`` values and only sketches are merged.
    Counts are exact while there are fewer distinct values than the sketch
    tracks, and off by a small share of all rows beyond that.
    """
    values = df.select(F.col(column).cast("string").alias("item")).where(F.col("item").isNotNull())
    top = values.agg(F.call_function("approx_top_k", F.col("item"), F.lit(k), F.lit(tracked)).alias("top")).select(F.inline("top"))
    order = Window.orderBy(F.col("count").desc(), F.col("item").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        F.col("item").alias(column),
        F.col("count").cast("long").alias("approx_messages"),
    )
