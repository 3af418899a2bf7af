"""Profiles of raw and clean data: spellings, columns, formats, schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import event_time, is_blank
from ledgerline.operators.cleanse import passes_silver_filters
from ledgerline.operators.joins import scalar
from ledgerline.operators.quality import with_accepted_currency
from ledgerline.schemas import PAYLOAD_FIELDS, TRANSACTION_FIELDS

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()


def normalize_code(col):
    """Surrounding white space removed, ASCII letters upper-cased."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.translate(trimmed, _LOWER, _UPPER)


def currency_code_profile(parsed: DataFrame, currency_codes: DataFrame) -> DataFrame:
    """Each raw currency spelling: rows, accepted or not, and after normalising."""
    counts = parsed.groupBy("currency").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("normalized", normalize_code(F.col("currency")))
    marked = with_accepted_currency(counts, currency_codes, "currency", "_accepted")
    marked = with_accepted_currency(marked, currency_codes, "normalized", "_normalized_accepted")
    return marked.select(
        "currency",
        "rows",
        F.when(F.col("currency").isNotNull(), F.col("_accepted")).alias("accepted"),
        "normalized",
        F.when(F.col("normalized").isNotNull(), F.col("_normalized_accepted")).alias("normalized_accepted"),
    )


def silver_column_profile(silver: DataFrame) -> DataFrame:
    """Per column: NULLs, blanks, distinct non-NULL values and longest text.

    The table is unpivoted to (column, value) once and reduced in two
    aggregation levels, so distinct counts for all columns share one
    shuffle instead of one expansion per column.
    """
    long = silver.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.col(name).cast("string").alias("v"),
                        F.lit(name == "amount").alias("numeric"),
                    )
                    for name in TRANSACTION_FIELDS
                ]
            )
        )
    )
    per_value = long.groupBy("column_name", "numeric", "v").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(~F.col("numeric") & is_blank("v"), F.col("n")).otherwise(0)).cast("long").alias("blanks"),
        F.count("v").alias("distinct_values"),
        F.max(F.when(~F.col("numeric"), F.char_length("v"))).cast("int").alias("max_length"),
    )


def event_time_parse_audit(silver: DataFrame) -> DataFrame:
    """Rows per timestamp format class, with the range of readable times."""
    ts = F.col("timestamp")
    parsed = event_time(ts)
    cls = (
        F.when(ts.isNull(), F.lit("null"))
        .when(parsed.isNotNull() & ts.endswith("+00:00"), F.lit("utc_offset"))
        .when(parsed.isNotNull() & ts.endswith("Z"), F.lit("z"))
        .when(parsed.isNotNull(), F.lit("other_offset"))
        .when(ts.rlike("^[0-9]+$"), F.lit("epoch_digits"))
        .otherwise(F.lit("unreadable"))
    )
    return (
        silver.select(cls.alias("format_class"), parsed.alias("t"))
        .groupBy("format_class")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("t").alias("min_event_time"),
            F.max("t").alias("max_event_time"),
        )
    )


def strict_json_object(text) -> F.Column:
    """True for text that is exactly one JSON object: double quotes, nothing after it."""
    col = F.col(text) if isinstance(text, str) else text
    # Read as the only element of a list, so that text after the object is an error or a second element.
    variant = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return (
        variant.isNotNull()
        & F.try_variant_get(variant, "$[1]", "variant").isNull()
        & trimmed.startswith("{")
        & trimmed.endswith("}")
        & F.json_object_keys(col).isNotNull()
    )


def payload_unknown_keys(bronze: DataFrame) -> DataFrame:
    """Top-level keys outside the transaction schema, per strict-JSON payload share."""
    strict = bronze.where(F.coalesce(strict_json_object("json_payload"), F.lit(False)))
    considered = scalar(strict.agg(F.count(F.lit(1)).alias("n")), "n")
    keys = strict.select(F.explode(F.array_distinct(F.json_object_keys("json_payload"))).alias("key_name"))
    unknown = keys.where(~F.col("key_name").isin(list(TRANSACTION_FIELDS)))
    return unknown.groupBy("key_name").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "share", F.col("rows") / F.lit(float(considered) if considered else None)
    )


def conflicting_duplicates(parsed: DataFrame) -> DataFrame:
    """Ids whose copies disagree on any field, which fields, and if it matters.

    First reduced to one row per distinct (id, six fields) variant, then
    per id; a field takes more than one value when its smallest and
    largest variant differ (NULL and NaN compare equal to themselves).
    """
    keyed = parsed.where(F.col("transaction_id").isNotNull())
    variants = keyed.groupBy("transaction_id", *PAYLOAD_FIELDS).agg(
        F.count(F.lit(1)).alias("n")
    ).withColumn("passes", passes_silver_filters())
    per_id = variants.groupBy("transaction_id").agg(
        F.sum("n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("variants"),
        *[
            (F.min(F.struct(F.col(f).alias("v"))) != F.max(F.struct(F.col(f).alias("v")))).alias(f"_d_{f}")
            for f in PAYLOAD_FIELDS
        ],
        (F.min("passes") != F.max("passes")).alias("outcome_depends_on_copy"),
    )
    fields = F.array_compact(F.array(*[F.when(F.col(f"_d_{f}"), F.lit(f)) for f in PAYLOAD_FIELDS]))
    return per_id.where(F.col("variants") > 1).select(
        "transaction_id", "copies", "variants", fields.alias("fields"), "outcome_depends_on_copy"
    )
