"""Loading the platform's tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.cleanse import parse_bronze, parse_messages
from ledgerline.sources import load_table


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "txn_messages")


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "bronze_payloads")


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "cleansed_transactions")


def counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "counter_samples")


def landing_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "landing_progress")


def currency_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "currency_codes")


def parsed_messages(spark: SparkSession, tables_dir: str, keep_value: bool = False) -> DataFrame:
    return parse_messages(messages(spark, tables_dir), keep_value=keep_value)


def parsed_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_bronze(bronze(spark, tables_dir))
