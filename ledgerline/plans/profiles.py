"""Profiling jobs over raw payloads and the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import profiles
from ledgerline.plans import inputs


def currency_code_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.currency_code_profile(inputs.parsed_bronze(spark, tables_dir), inputs.currency_codes(spark, tables_dir))


def silver_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.silver_column_profile(inputs.clean(spark, tables_dir))


def event_time_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.event_time_parse_audit(inputs.clean(spark, tables_dir))


def payload_unknown_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.payload_unknown_keys(inputs.bronze(spark, tables_dir))


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.conflicting_duplicates(inputs.parsed_bronze(spark, tables_dir))
