"""Broker counter metrics: write rates, resets and missed scrapes.

A series is ``(metric, instance, topic, partition)``. Samples with a NULL
or NaN value are ignored and identical repeated samples count once. Each
series' step between consecutive samples is the increase of a monotone
counter, or the new value alone where the counter fell (a restart).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import seconds_between
from ledgerline.schemas import BYTES_METRIC, SERIES_COLUMNS

SERIES = list(SERIES_COLUMNS)


def usable_samples(samples: DataFrame) -> DataFrame:
    """Samples with a real value, each distinct sample once."""
    return (
        samples.where(F.col("value").isNotNull() & ~F.isnan("value"))
        .select(*SERIES, "ts", "value")
        .dropDuplicates([*SERIES, "ts"])
    )


def with_previous(samples: DataFrame) -> DataFrame:
    """Add the previous sample's time and value within each series."""
    w = Window.partitionBy(*SERIES).orderBy("ts")
    return samples.withColumn("prev_ts", F.lag("ts").over(w)).withColumn(
        "prev_value", F.lag("value").over(w)
    )


def counter_steps(samples: DataFrame) -> DataFrame:
    """Each usable sample with its step from the previous one (NULL for the first)."""
    prev = with_previous(usable_samples(samples))
    step = (
        F.when(F.col("prev_value").isNull(), F.lit(None).cast("double"))
        .when(F.col("value") < F.col("prev_value"), F.col("value"))
        .otherwise(F.col("value") - F.col("prev_value"))
    )
    return prev.withColumn("step", step)


def series_rates(samples: DataFrame, window: str = "60 seconds", slide: str = "15 seconds") -> DataFrame:
    """Per-series rate in every sliding window ``[w, w + window)``.

    Steps are computed once per series; a window's increase is the sum of
    the steps of its samples except its earliest, whose step reaches back
    outside the window. That turns the per-window work into one grouped
    aggregation with map-side combining instead of a window sort per
    sliding window. Series whose samples in a window span zero seconds
    are skipped. Nothing is extrapolated to window edges.
    """
    steps = counter_steps(samples)
    windowed = steps.withColumn("w", F.window("ts", window, slide))
    agg = windowed.groupBy("w", *SERIES).agg(
        F.min("ts").alias("_first_ts"),
        F.max("ts").alias("_last_ts"),
        F.sum(F.coalesce("step", F.lit(0.0))).alias("_steps"),
        F.min(F.struct("ts", F.coalesce("step", F.lit(0.0)).alias("s")))["s"].alias("_first_step"),
    )
    span = seconds_between("_last_ts", "_first_ts")
    return agg.where(span > 0).select(
        F.col("w.start").alias("window_start"),
        *SERIES,
        ((F.col("_steps") - F.col("_first_step")) / span).alias("rate"),
    )


def counter_rate_sum(samples: DataFrame, metric: str = BYTES_METRIC, window: str = "60 seconds", slide: str = "15 seconds") -> DataFrame:
    """Rate of one metric per window, summed across its series."""
    rates = series_rates(samples.where(F.col("metric") == metric), window, slide)
    return rates.groupBy("window_start").agg(F.sum("rate").alias("rate"))


def counter_reset_report(samples: DataFrame) -> DataFrame:
    """Every sample whose value fell below the previous sample's."""
    prev = with_previous(usable_samples(samples))
    return prev.where(F.col("value") < F.col("prev_value")).select(
        *SERIES,
        "ts",
        F.col("prev_value").alias("value_before"),
        F.col("value").alias("value_after"),
    )


def scrape_gap_report(samples: DataFrame, limit_seconds: float = 22.5) -> DataFrame:
    """Stretches longer than ``limit_seconds`` between usable samples of a series."""
    prev = with_previous(usable_samples(samples))
    gap = seconds_between("ts", "prev_ts")
    return prev.where(gap > limit_seconds).select(
        *SERIES,
        F.col("prev_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        gap.alias("seconds"),
    )


# DuckDB statements stating the counter reports over view ``counter_samples``.
_USABLE_SAMPLES_SQL = """
WITH s AS (
  SELECT DISTINCT metric, instance, topic, "partition", ts, value FROM counter_samples
  WHERE value IS NOT NULL AND NOT isnan(value)),
p AS (
  SELECT *, LAG(value) OVER w AS prev_value, LAG(ts) OVER w AS prev_ts
  FROM s WINDOW w AS (PARTITION BY metric, instance, topic, "partition" ORDER BY ts))
"""

COUNTER_RESET_REPORT_SQL = _USABLE_SAMPLES_SQL + """
SELECT metric, instance, topic, "partition", make_timestamp(epoch_us(ts)) AS ts,
       prev_value AS value_before, value AS value_after
FROM p WHERE value < prev_value
"""

SCRAPE_GAP_REPORT_SQL = _USABLE_SAMPLES_SQL + """
SELECT metric, instance, topic, "partition",
       make_timestamp(epoch_us(prev_ts)) AS gap_start, make_timestamp(epoch_us(ts)) AS gap_end,
       (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS seconds
FROM p WHERE (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 > 22.5
"""

BROKER_THROUGHPUT_PER_SERIES_SQL = _USABLE_SAMPLES_SQL + """,
w AS (
  SELECT p.*, (CAST(floor(epoch_us(ts) / 15000000) AS BIGINT) - k) * 15000000 AS w_us
  FROM p, range(0, 4) AS r(k)),
pairs AS (
  SELECT w.*, LAG(value) OVER (PARTITION BY w_us, metric, instance, topic, "partition" ORDER BY ts) AS wprev
  FROM w)
SELECT make_timestamp(w_us) AS window_start, metric, instance, topic, "partition",
       SUM(CASE WHEN wprev IS NULL THEN 0 WHEN value < wprev THEN value ELSE value - wprev END)
         / ((MAX(epoch_us(ts)) - MIN(epoch_us(ts))) / 1e6) AS rate
FROM pairs
GROUP BY w_us, metric, instance, topic, "partition"
HAVING MAX(epoch_us(ts)) > MIN(epoch_us(ts))
"""

BROKER_WRITE_THROUGHPUT_SQL = (
    "WITH per_series AS (" + BROKER_THROUGHPUT_PER_SERIES_SQL + ")\n"
    "SELECT window_start, SUM(rate) AS rate FROM per_series\n"
    "WHERE metric = 'broker_log_written_bytes_total' GROUP BY window_start"
)
