"""Data-quality rules, the gate that evaluates them, and contract checks.

A rule is a name and a predicate that is true for a violating row. A NULL
predicate is not a violation, so a NULL amount or currency breaks none of
the default rules. The gate evaluates every rule in one pass over the
table and reports each count; ``enforce`` turns a failing report into an
exception that a scheduler sees as a failed task.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.functions import event_time, is_blank, is_finite
from ledgerline.functions.event_time import EVENT_TIME_SQL
from ledgerline.operators.joins import checked_broadcast
from ledgerline.schemas import ACCEPTED_CURRENCIES, GATE_REPORT_SCHEMA, TRANSACTION_FIELDS
from ledgerline.sources.tables import table_scan

log = logging.getLogger("ledgerline.quality")


@dataclass(frozen=True)
class Rule:
    """A named predicate that is true for a row that breaks the rule."""

    name: str
    violates: Column


class QualityGateFailed(RuntimeError):
    """Raised when any rule of a gate report has violations."""

    def __init__(self, report_rows):
        self.report_rows = report_rows
        failing = [f"{r['rule']}={r['violations']}" for r in report_rows if not r["passed"]]
        super().__init__("quality gate failed: " + ", ".join(failing))


def check_amount_positive(column: str = "amount") -> Rule:
    """Rows whose amount is zero or negative (NaN and NULL are not counted)."""
    return Rule("amount_positive", F.col(column) <= 0)


def check_currency_allowed(column: str = "currency", allowed: Sequence[str] | Column = ACCEPTED_CURRENCIES) -> Rule:
    """Rows whose currency is not exactly one of ``allowed`` (NULL not counted).

    ``allowed`` may also be a boolean column, as ``with_accepted_currency`` adds it.
    """
    accepted = allowed if isinstance(allowed, Column) else F.col(column).isin(list(allowed))
    return Rule("currency_allowed", F.col(column).isNotNull() & ~accepted)


def check_id_not_null(column: str = "transaction_id") -> Rule:
    """Rows whose id is NULL; the empty string is not a violation."""
    return Rule("transaction_id_not_null", F.col(column).isNull())


def default_rules(allowed: Sequence[str] | Column = ACCEPTED_CURRENCIES) -> list[Rule]:
    """The three rules that guard the reports."""
    return [check_amount_positive(), check_currency_allowed(allowed=allowed), check_id_not_null()]


def check_id_blank(column: str = "transaction_id") -> Rule:
    return Rule("transaction_id_blank", is_blank(column))


def check_amount_finite(column: str = "amount") -> Rule:
    return Rule("amount_not_finite", ~is_finite(column))


def check_not_null(column: str) -> Rule:
    return Rule(f"{column}_null", F.col(column).isNull())


def check_timestamp_readable(column: str = "timestamp") -> Rule:
    return Rule("timestamp_unreadable", event_time(column).isNull())


REPEATED_ID_RULE = "transaction_id_repeated"


def check_id_repeated(column: str = "transaction_id") -> Rule:
    """Rows whose non-NULL id occurs more than once.

    The gate counts this rule from one aggregation per id (the sum of the
    copy counts above one), without joining the table back; row-level
    listings add the per-id count with a grouped count joined on the id.
    Neither uses a window, so a hot id never lands in one sorted task.
    """
    return Rule(REPEATED_ID_RULE, F.col("_id_copies") > 1)


def extended_rules(allowed: Sequence[str] | Column = ACCEPTED_CURRENCIES) -> list[Rule]:
    """The default rules followed by the further checks a caller may add."""
    return default_rules(allowed) + [
        check_id_blank(),
        check_amount_finite(),
        check_not_null("user_id"),
        check_not_null("merchant_id"),
        check_timestamp_readable(),
        check_id_repeated(),
    ]


def _with_id_copies(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    if not any(r.name == REPEATED_ID_RULE for r in rules):
        return df
    keyed = df.where(F.col("transaction_id").isNotNull())
    copies = keyed.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_id_copies"))
    # NULL ids never repeat; keeping them out of the join keeps them from
    # all hashing into one shuffle partition.
    unkeyed = df.where(F.col("transaction_id").isNull()).withColumn(
        "_id_copies", F.lit(None).cast("long")
    )
    return keyed.join(copies, "transaction_id", "left").unionByName(unkeyed)


def gate_report(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per rule: ``rule, violations, total_rows, passed``.

    Row-level rules are counted together in a single aggregation over the
    table. The repeated-id rule, when present, is counted from a second
    aggregation of copies per id; the two small results are unioned, never
    joined.
    """
    rules = list(rules if rules is not None else default_rules())
    row_rules = [(i, r) for i, r in enumerate(rules) if r.name != REPEATED_ID_RULE]
    counts = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(r.violates).alias(f"_v{i}") for i, r in row_rules],
    )
    # A typed sentinel entry (rule NULL) keeps the array non-empty and
    # carries the row count when only the repeated-id rule is asked for.
    sentinel = F.struct(
        F.lit(-1).alias("_order"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("long").alias("violations")
    )
    per_rule = F.array(
        *[
            F.struct(F.lit(i).alias("_order"), F.lit(r.name).alias("rule"), F.col(f"_v{i}").cast("long").alias("violations"))
            for i, r in row_rules
        ],
        sentinel,
    )
    long = counts.select(F.inline(per_rule), F.col("total_rows").cast("long"))
    for i, r in enumerate(rules):
        if r.name != REPEATED_ID_RULE:
            continue
        copies = df.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_c"))
        repeated = copies.agg(F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).cast("long").alias("violations"))
        long = long.unionByName(
            repeated.select(F.lit(i).alias("_order"), F.lit(r.name).alias("rule"), "violations",
                            F.lit(None).cast("long").alias("total_rows"))
        )
    # At most one row per rule: a whole-result window is tiny.
    long = long.withColumn("total_rows", F.max("total_rows").over(Window.partitionBy()))
    return long.where(F.col("rule").isNotNull()).orderBy("_order").select(
        "rule",
        "violations",
        "total_rows",
        (F.col("violations") == 0).alias("passed"),
    )


def quality_gate(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Evaluate the gate once and return its report as a small DataFrame.

    The table is scanned exactly once; the handful of report rows are
    brought to the driver so that the decision and the returned report are
    the same numbers.
    """
    rows = [r.asDict() for r in gate_report(df, rules).collect()]
    for r in rows:
        log.info("rule %s: %d violations of %d rows", r["rule"], r["violations"], r["total_rows"])
    if not all(r["passed"] for r in rows):
        log.error("quality gate failed: %s", ", ".join(r["rule"] for r in rows if not r["passed"]))
    return df.sparkSession.createDataFrame(rows, GATE_REPORT_SCHEMA)


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``QualityGateFailed`` when any rule failed; else return the report."""
    rows = [r.asDict() for r in report.collect()]
    if not all(r["passed"] for r in rows):
        raise QualityGateFailed(rows)
    return report


def with_accepted_currency(
    df: DataFrame, currency_codes: DataFrame, column: str = "currency", into: str = "currency_accepted"
) -> DataFrame:
    """Add whether ``column`` is exactly a code that the reference list accepts (false for NULL)."""
    codes = currency_codes.where(F.col("accepted") & F.col("code").isNotNull())
    codes = checked_broadcast(codes.select(F.col("code").alias("_code")).distinct())
    marked = df.join(codes, F.col(column) == F.col("_code"), "left")
    return marked.withColumn(into, F.col("_code").isNotNull()).drop("_code")


def with_broken_rules(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Every row with the names of the rules it breaks, in order, as ``rules``."""
    rules = list(rules if rules is not None else default_rules())
    df = _with_id_copies(df, rules)
    broken = F.array_compact(
        F.array(*[F.when(F.coalesce(r.violates, F.lit(False)), F.lit(r.name)) for r in rules])
    )
    return df.select(*TRANSACTION_FIELDS, broken.alias("rules"))


def gate_blocking_rows(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rows that break at least one rule, with the broken rule names in order."""
    return with_broken_rules(df, rules).where(F.size("rules") > 0)


def validate_contract(
    df: DataFrame,
    required: Sequence[str] = TRANSACTION_FIELDS,
    rules: Sequence[Rule] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add ``violations``: each missing required field, then each broken rule.

    A field is listed when it is NULL; a rule is listed under its own name
    when it is broken, after the fields and before any later field, so a
    rule named like a field reports that field at most once. ``valid`` is
    true exactly when nothing is listed. The check is one projection, so
    valid and invalid rows can be split without a second pass.
    """
    by_name = {r.name: r for r in rules}
    df = _with_id_copies(df, rules)
    items = []
    for name in required:
        missing = F.col(name).isNull()
        if name in by_name:
            missing = missing | F.coalesce(by_name[name].violates, F.lit(False))
        items.append(F.when(missing, F.lit(name)))
    items += [F.when(F.coalesce(r.violates, F.lit(False)), F.lit(r.name)) for r in rules if r.name not in required]
    violations = F.array_compact(F.array(*items))
    cols = list(keep) if keep else df.columns
    return df.select(*cols, violations.alias("violations")).withColumn("valid", F.size("violations") == 0)


def amount_not_positive_rule(column: str = "amount") -> Rule:
    """The producer's amount rule: NULL, NaN, zero and negative amounts break it."""
    c = F.col(column)
    return Rule(column, c.isNull() | F.isnan(c) | (c <= 0))


def contract_violations(parsed: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Check each parsed row against the producer's contract.

    Every NULL field is listed in field order; ``amount`` is also listed,
    once, when it is not greater than zero, NaN included. ``valid`` is true
    exactly when nothing is listed.
    """
    return validate_contract(parsed, TRANSACTION_FIELDS, [amount_not_positive_rule()], keep)


def row_count_audit(stages: dict[str, DataFrame]) -> DataFrame:
    """Rows per named stage, as ``stage, row_count``, computed in one job."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count") for name, df in stages.items()]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def run_gate_on_table(spark: SparkSession, table: str, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Gate report over a catalog table; a missing table raises ``TableMissing``."""
    return quality_gate(table_scan(spark, table), rules)


def daily_quality_trend(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Per UTC event date, the rows and each rule's violations.

    Shows on which days bad rows entered the table; rows without a readable
    event time are reported under a NULL date. One grouped aggregation with
    a ``count_if`` per rule, partially aggregated before the shuffle.
    """
    from ledgerline.functions import utc_date

    rules = list(rules if rules is not None else default_rules())
    dated = df.withColumn("event_date", utc_date(event_time("timestamp")))
    return dated.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(r.violates).alias(r.name) for r in rules],
    )


# DuckDB statements stating the gate's results over view ``cleansed_transactions``.
QUALITY_GATE_REPORT_SQL = """
WITH c AS (
  SELECT COUNT(*) AS total_rows,
         COUNT(*) FILTER (WHERE amount <= 0 AND NOT isnan(amount)) AS a,
         COUNT(*) FILTER (WHERE currency NOT IN ('USD', 'EUR', 'GBP', 'NPR', 'JPY')) AS c,
         COUNT(*) FILTER (WHERE transaction_id IS NULL) AS i
  FROM cleansed_transactions)
SELECT rule, violations, total_rows, violations = 0 AS passed FROM (
  SELECT 'amount_positive' AS rule, a AS violations, total_rows FROM c
  UNION ALL SELECT 'currency_allowed', c, total_rows FROM c
  UNION ALL SELECT 'transaction_id_not_null', i, total_rows FROM c)
"""

GATE_BLOCKING_ROWS_SQL = """
SELECT transaction_id, user_id, amount, currency, merchant_id, "timestamp", ip_address,
       list_filter([CASE WHEN amount <= 0 AND NOT isnan(amount) THEN 'amount_positive' END,
                    CASE WHEN currency NOT IN ('USD', 'EUR', 'GBP', 'NPR', 'JPY') THEN 'currency_allowed' END,
                    CASE WHEN transaction_id IS NULL THEN 'transaction_id_not_null' END], lambda x: x IS NOT NULL) AS rules
FROM cleansed_transactions
WHERE (amount <= 0 AND NOT isnan(amount))
   OR currency NOT IN ('USD', 'EUR', 'GBP', 'NPR', 'JPY')
   OR transaction_id IS NULL
"""

DAILY_QUALITY_TREND_SQL = """
WITH t AS (SELECT *, CAST(""" + EVENT_TIME_SQL + """ AS DATE) AS event_date FROM cleansed_transactions)
SELECT event_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE amount <= 0 AND NOT isnan(amount)) AS amount_positive,
       COUNT(*) FILTER (WHERE currency NOT IN ('USD', 'EUR', 'GBP', 'NPR', 'JPY')) AS currency_allowed,
       COUNT(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id_not_null
FROM t GROUP BY event_date
"""
