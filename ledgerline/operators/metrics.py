"""Gold reports: per-user, per-currency, per-merchant and per-hour metrics.

All counts skip NULLs the way SQL ``COUNT(col)`` does; a NULL user is a
group of its own; currency text is compared exactly, never converted.
Volumes are sums rounded half away from zero to two places, with NaN and
Infinity carried through. Distinct counts are exact; Spark plans each as
two partial aggregations so a hot user is pre-reduced before shuffling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import event_time, is_finite, round_money, utc_date, utc_hour_start
from ledgerline.functions.event_time import EVENT_TIME_SQL
from ledgerline.operators.joins import checked_broadcast
from ledgerline.schemas import ACCEPTED_CURRENCIES, GOLD_COLUMNS
from ledgerline.sources.tables import sql_over_view


def group_count(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Non-NULL values of ``column`` per group."""
    return df.groupBy(*keys).agg(F.count(column).alias(alias or f"count_{column}"))


def group_count_distinct(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Exact number of distinct non-NULL values of ``column`` per group."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(alias or f"distinct_{column}"))


def group_sum_rounded(df: DataFrame, keys: Sequence[str], column: str, scale: int = 2, alias: str | None = None) -> DataFrame:
    """Sum of ``column`` per group, rounded after summing."""
    return df.groupBy(*keys).agg(round_money(F.sum(column), scale).alias(alias or f"sum_{column}"))


def user_risk_metrics(silver: DataFrame) -> DataFrame:
    """Transactions, distinct merchants and volume per (user, currency)."""
    return (
        silver.groupBy("user_id", "currency")
        .agg(
            F.count("transaction_id").alias("total_transactions"),
            F.count_distinct("merchant_id").alias("unique_merchants_visited"),
            round_money(F.sum("amount")).alias("total_volume_spent"),
        )
        .select(*GOLD_COLUMNS)
    )


def merchant_activity(silver: DataFrame) -> DataFrame:
    """Transactions, distinct customers and volume per merchant and currency."""
    keys = ["merchant_id", "currency"]
    parts = [
        group_count(silver, keys, "transaction_id", "transactions"),
        group_count_distinct(silver, keys, "user_id", "customers"),
        group_sum_rounded(silver, keys, "amount", alias="volume"),
    ]
    out = parts[0]
    for part in parts[1:]:
        same = F.lit(True)
        for k in keys:
            same = same & out[k].eqNullSafe(part[k])
        out = out.join(part, same).select(*[out[c] for c in out.columns], part[part.columns[-1]])
    return out


# Merchant activity as one statement over view ``cleansed_transactions``.
MERCHANT_ACTIVITY_SQL = """
SELECT merchant_id, currency, COUNT(transaction_id) AS transactions,
       COUNT(DISTINCT user_id) AS customers, ROUND(SUM(amount), 2) AS volume
FROM cleansed_transactions GROUP BY merchant_id, currency
"""

# The per-user report for the transactions of one hour, over view ``{view}``.
HOURLY_REPORT_SQL = """
SELECT user_id, currency, COUNT(transaction_id) AS total_transactions,
       COUNT(DISTINCT merchant_id) AS unique_merchants_visited, ROUND(SUM(amount), 2) AS total_volume_spent,
       MAX(hour_start) AS hour_start
FROM {view} GROUP BY user_id, currency
"""


def latest_hour_report(silver: DataFrame) -> DataFrame:
    """The per-user report for the latest UTC event hour in the table, with that hour."""
    timed = silver.withColumn("hour_start", utc_hour_start(event_time("timestamp")))
    latest = timed.agg(F.max("hour_start").alias("latest"))
    rows = timed.join(F.broadcast(latest), F.col("hour_start") == F.col("latest"))
    return sql_over_view(rows, "latest_hour_transactions", HOURLY_REPORT_SQL.format(view="latest_hour_transactions"))


def hourly_risk_metrics(silver: DataFrame) -> DataFrame:
    """The per-user-and-currency report of every UTC event hour; rows without an event time are left out."""
    timed = silver.withColumn("hour_start", utc_hour_start(event_time("timestamp"))).where(F.col("hour_start").isNotNull())
    return (
        timed.groupBy("hour_start", "user_id", "currency")
        .agg(
            F.count("transaction_id").alias("total_transactions"),
            F.count_distinct("merchant_id").alias("unique_merchants_visited"),
            round_money(F.sum("amount")).alias("total_volume_spent"),
        )
        .select("hour_start", *GOLD_COLUMNS)
    )


# The hourly reports as one statement over view ``cleansed_transactions``.
HOURLY_RISK_METRICS_SQL = """
SELECT date_trunc('hour', """ + EVENT_TIME_SQL + """) AS hour_start, user_id, COUNT(transaction_id) AS total_transactions,
       COUNT(DISTINCT merchant_id) AS unique_merchants_visited, ROUND(SUM(amount), 2) AS total_volume_spent, currency
FROM cleansed_transactions WHERE """ + EVENT_TIME_SQL + """ IS NOT NULL GROUP BY 1, user_id, currency
"""


def _volume_order(volume: str) -> list[Column]:
    # Spark orders NaN above every number and Infinity above every finite
    # number, so a plain descending sort ranks them as the reports require.
    return [F.col(volume).desc_nulls_last()]


def top_k(
    df: DataFrame,
    by: str = "total_volume_spent",
    k: int = 5,
    tie_break: Sequence[str] = ("user_id", "currency"),
    rank: str | None = "rank",
) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``tie_break``.

    Planned as a single ``TakeOrderedAndProject``: each task keeps its own
    top ``k`` and only those reach the final merge, with no global sort.
    """
    order = _volume_order(by) + [F.col(c).asc_nulls_last() for c in tie_break]
    top = df.orderBy(*order).limit(k)
    if rank is None:
        return top
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def gold_top_spenders(gold: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` report rows by volume, compared across currencies."""
    return top_k(gold, "total_volume_spent", k, ("user_id", "currency")).select(
        "rank", *GOLD_COLUMNS
    )


def top_spenders_per_currency(gold: DataFrame, k: int = 5, currencies: Sequence[str] = ACCEPTED_CURRENCIES) -> DataFrame:
    """Per accepted currency, its ``k`` users with the largest volume.

    ``row_number() <= k`` over a currency window lets Spark insert a
    partial group limit before the shuffle, so each task sends at most
    ``k`` rows per currency.
    """
    order = _volume_order("total_volume_spent") + [F.col("user_id").asc_nulls_last()]
    w = Window.partitionBy("currency").orderBy(*order)
    return (
        gold.where(F.col("currency").isin(list(currencies)))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("currency", "rank", "user_id", "total_transactions", "unique_merchants_visited", "total_volume_spent")
    )


def gold_currency_rollup(silver: DataFrame) -> DataFrame:
    """Per (user, currency), per currency and grand-total rows in one grouping-sets pass."""
    agg = silver.rollup("currency", "user_id").agg(
        F.grouping_id().alias("_gid"),
        F.count("transaction_id").alias("transactions"),
        F.count_distinct("merchant_id").alias("merchants"),
        round_money(F.sum("amount")).alias("_volume"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("user_currency"))
        .when(F.col("_gid") == 1, F.lit("currency"))
        .otherwise(F.lit("total"))
    )
    return agg.select(
        level.alias("level"),
        "user_id",
        "currency",
        F.col("transactions").cast("long"),
        F.col("merchants").cast("long"),
        F.when(F.col("_gid") == 3, F.lit(None).cast("double")).otherwise(F.col("_volume")).alias("volume"),
    )


def currency_volume_summary(silver: DataFrame) -> DataFrame:
    """Per currency: transactions, distinct users and merchants, total and mean amount."""
    return silver.groupBy("currency").agg(
        F.count("transaction_id").alias("transactions"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("merchant_id").alias("merchants"),
        round_money(F.sum("amount")).alias("total_volume"),
        F.avg("amount").alias("mean_amount"),
    )


def with_event_time(silver: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the parsed event time of each row (NULL when unreadable)."""
    return silver.withColumn(name, event_time("timestamp"))


def hourly_volume_by_currency(silver: DataFrame) -> DataFrame:
    """Transactions and volume per UTC event hour and currency."""
    timed = with_event_time(silver).where(F.col("event_time").isNotNull())
    return timed.groupBy(utc_hour_start("event_time").alias("hour_start"), "currency").agg(
        F.count("transaction_id").alias("transactions"),
        round_money(F.sum("amount")).alias("volume"),
    )


def user_daily_spend(silver: DataFrame) -> DataFrame:
    """Per user, currency and UTC event date: transactions, merchants, volume."""
    timed = with_event_time(silver).where(F.col("event_time").isNotNull())
    return timed.groupBy("user_id", "currency", utc_date("event_time").alias("event_date")).agg(
        F.count("transaction_id").alias("transactions"),
        F.count_distinct("merchant_id").alias("merchants"),
        round_money(F.sum("amount")).alias("volume"),
    )


def merchant_risk_metrics(silver: DataFrame) -> DataFrame:
    """Per merchant: transactions, distinct users and currencies, raw volume."""
    return silver.groupBy("merchant_id").agg(
        F.count("transaction_id").alias("transactions"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("currency").alias("currencies"),
        round_money(F.sum("amount")).alias("volume"),
    )


def user_currency_mix(silver: DataFrame) -> DataFrame:
    """Per user: the currencies paid in, how many, and the busiest one.

    Two aggregation levels: first per (user, currency), which pre-reduces
    a hot user, then per user over at most a handful of currencies.
    """
    per_pair = silver.groupBy("user_id", "currency").agg(F.count("transaction_id").alias("n"))
    return per_pair.groupBy("user_id").agg(
        F.sort_array(F.collect_list("currency")).alias("currencies"),
        F.count("currency").cast("int").alias("currency_count"),
        F.sum("n").cast("long").alias("transactions"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("currency").alias("c")))["c"].alias("top_currency"),
    )


def user_first_last_seen(silver: DataFrame) -> DataFrame:
    """Per user: first and last event time, rows, active UTC days, distinct addresses."""
    timed = with_event_time(silver)
    return timed.groupBy("user_id").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct(utc_date("event_time")).alias("active_days"),
        F.count_distinct("ip_address").alias("distinct_ips"),
    )


def finite_amounts(silver: DataFrame) -> DataFrame:
    """Rows whose amount is a finite number."""
    return silver.where(F.col("amount").isNotNull() & is_finite("amount"))


def _nearest_rank(p: float, n: str):
    """``ceil(p * n)`` in exact integer arithmetic, with ``p`` taken to millionths."""
    millionths = int(round(p * 1_000_000))
    return F.expr(f"(CAST({millionths} AS BIGINT) * `{n}` + 999999) div 1000000")


def exact_percentiles(
    df: DataFrame,
    group: str,
    value: str,
    probs: Sequence[float] = (0.5, 0.95, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Nearest-rank percentiles per group, exactly, without sorting a whole group.

    Ranks are ``ceil(p * n)`` in the ascending list of values. A first pass
    finds approximate bounds just below and above each target rank
    (``percentile_approx`` has rank error at most ``n / accuracy``); a second
    pass counts the rows of each distinct value and searches the ranks in
    those counts between the bounds. No task ever holds a whole group,
    however large one currency is or however many rows share one value. A
    rank that is not found between its bounds raises an error.
    """
    margin = 3.0 / accuracy
    lows = [max(0.0, p - margin) for p in probs]
    highs = [min(1.0, p + margin) for p in probs]
    bounds = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, lows, accuracy).alias("_lo"),
        F.percentile_approx(value, highs, accuracy).alias("_hi"),
    )
    targets = bounds.select(
        group,
        "_n",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_p"),
                        F.col("_lo")[i].alias("_lo"),
                        F.col("_hi")[i].alias("_hi"),
                        _nearest_rank(p, "_n").alias("_rank"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ),
    )
    # One row per (group, percentile): small, but its size is checked
    # before it is broadcast, so a hot group never meets a shuffle join.
    counted = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_rows"))
    joined = counted.join(checked_broadcast(targets), group)
    below = joined.groupBy(group, "_p").agg(
        F.sum(F.when(F.col(value) < F.col("_lo"), F.col("_rows")).otherwise(0)).alias("_below")
    )
    window = joined.where((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
    w = Window.partitionBy(group, "_p").orderBy(value)
    ranked = (
        window.withColumn("_upto", F.sum("_rows").over(w))
        .join(below, [group, "_p"])
        .where(F.col("_rank").between(F.col("_below") + F.col("_upto") - F.col("_rows") + 1, F.col("_below") + F.col("_upto")))
    )
    found = ranked.groupBy(group).pivot("_p", list(range(len(probs)))).agg(F.first(value))
    names = [f"p{int(round(p * 100))}" for p in probs]
    missed = F.raise_error(F.lit("a percentile lies outside its approximate bounds"))
    return bounds.join(found, group, "left").select(
        group,
        F.col("_n").alias("finite_rows"),
        *[F.coalesce(F.col(str(i)), missed).alias(n) for i, n in enumerate(names)],
    )


def exact_amount_percentiles(silver: DataFrame) -> DataFrame:
    """Exact nearest-rank median, p95 and p99 of finite amounts per currency."""
    return exact_percentiles(finite_amounts(silver), "currency", "amount")


# DuckDB statements stating what the reports above return, over the clean
# table registered as view ``cleansed_transactions``; tests compare the
# DataFrame results with them.
USER_RISK_METRICS_SQL = """
SELECT user_id,
       COUNT(transaction_id) AS total_transactions,
       COUNT(DISTINCT merchant_id) AS unique_merchants_visited,
       ROUND(SUM(amount), 2) AS total_volume_spent,
       currency
FROM cleansed_transactions
GROUP BY user_id, currency
"""

CURRENCY_VOLUME_SUMMARY_SQL = """
SELECT currency,
       COUNT(transaction_id) AS transactions,
       COUNT(DISTINCT user_id) AS users,
       COUNT(DISTINCT merchant_id) AS merchants,
       ROUND(SUM(amount), 2) AS total_volume,
       AVG(amount) AS mean_amount
FROM cleansed_transactions
GROUP BY currency
"""

MERCHANT_RISK_METRICS_SQL = """
SELECT merchant_id,
       COUNT(transaction_id) AS transactions,
       COUNT(DISTINCT user_id) AS users,
       COUNT(DISTINCT currency) AS currencies,
       ROUND(SUM(amount), 2) AS volume
FROM cleansed_transactions
GROUP BY merchant_id
"""

GOLD_TOP_SPENDERS_SQL = """
WITH gold AS (""" + USER_RISK_METRICS_SQL + """)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY isnan(total_volume_spent) DESC, total_volume_spent DESC,
                                user_id ASC NULLS LAST, currency ASC) AS INTEGER) AS rank,
       user_id, total_transactions, unique_merchants_visited, total_volume_spent, currency
FROM gold
ORDER BY rank
LIMIT 5
"""

TOP_SPENDERS_PER_CURRENCY_SQL = """
WITH gold AS (""" + USER_RISK_METRICS_SQL + """),
ranked AS (
  SELECT currency,
         CAST(ROW_NUMBER() OVER (PARTITION BY currency ORDER BY isnan(total_volume_spent) DESC,
              total_volume_spent DESC, user_id ASC NULLS LAST) AS INTEGER) AS rank,
         user_id, total_transactions, unique_merchants_visited, total_volume_spent
  FROM gold WHERE currency IN ('USD', 'EUR', 'GBP', 'NPR', 'JPY'))
SELECT * FROM ranked WHERE rank <= 5
"""

GOLD_CURRENCY_ROLLUP_SQL = """
SELECT CASE GROUPING(currency, user_id) WHEN 0 THEN 'user_currency' WHEN 1 THEN 'currency' ELSE 'total' END AS level,
       user_id, currency,
       COUNT(transaction_id) AS transactions,
       COUNT(DISTINCT merchant_id) AS merchants,
       CASE WHEN GROUPING(currency, user_id) = 3 THEN NULL ELSE ROUND(SUM(amount), 2) END AS volume
FROM cleansed_transactions
GROUP BY ROLLUP (currency, user_id)
"""

HOURLY_VOLUME_BY_CURRENCY_SQL = """
WITH t AS (SELECT *, """ + EVENT_TIME_SQL + """ AS event_time FROM cleansed_transactions)
SELECT make_timestamp(CAST(floor(epoch_us(event_time) / 3600000000) AS BIGINT) * 3600000000) AS hour_start,
       currency,
       COUNT(transaction_id) AS transactions,
       ROUND(SUM(amount), 2) AS volume
FROM t WHERE event_time IS NOT NULL
GROUP BY 1, 2
"""

USER_DAILY_SPEND_SQL = """
WITH t AS (SELECT *, """ + EVENT_TIME_SQL + """ AS event_time FROM cleansed_transactions)
SELECT user_id, currency, CAST(event_time AS DATE) AS event_date,
       COUNT(transaction_id) AS transactions,
       COUNT(DISTINCT merchant_id) AS merchants,
       ROUND(SUM(amount), 2) AS volume
FROM t WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
"""

USER_FIRST_LAST_SEEN_SQL = """
WITH t AS (SELECT *, """ + EVENT_TIME_SQL + """ AS event_time FROM cleansed_transactions)
SELECT user_id,
       MIN(event_time) AS first_event_time,
       MAX(event_time) AS last_event_time,
       COUNT(*) AS transactions,
       COUNT(DISTINCT CAST(event_time AS DATE)) AS active_days,
       COUNT(DISTINCT ip_address) AS distinct_ips
FROM t GROUP BY user_id
"""

USER_CURRENCY_MIX_SQL = """
WITH pairs AS (
  SELECT user_id, currency, COUNT(transaction_id) AS n
  FROM cleansed_transactions GROUP BY user_id, currency)
SELECT user_id,
       list_sort(list(currency)) AS currencies,
       CAST(COUNT(currency) AS INTEGER) AS currency_count,
       CAST(SUM(n) AS BIGINT) AS transactions,
       arg_min(currency, (-n, currency)) AS top_currency
FROM pairs GROUP BY user_id
"""

EXACT_AMOUNT_PERCENTILES_SQL = """
WITH f AS (
  SELECT currency, amount,
         ROW_NUMBER() OVER (PARTITION BY currency ORDER BY amount) AS pos,
         COUNT(*) OVER (PARTITION BY currency) AS n
  FROM cleansed_transactions WHERE NOT isnan(amount) AND NOT isinf(amount))
SELECT currency, n AS finite_rows,
       MAX(CASE WHEN pos = CAST(ceil(0.5 * n) AS BIGINT) THEN amount END) AS p50,
       MAX(CASE WHEN pos = CAST(ceil(0.95 * n) AS BIGINT) THEN amount END) AS p95,
       MAX(CASE WHEN pos = CAST(ceil(0.99 * n) AS BIGINT) THEN amount END) AS p99
FROM f GROUP BY currency, n
"""
