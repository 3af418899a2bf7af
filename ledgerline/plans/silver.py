"""Silver jobs: building, auditing, merging and comparing the clean table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import all_fields_null, event_time, utc_date
from ledgerline.operators import cleanse
from ledgerline.plans import inputs
from ledgerline.schemas import PAYLOAD_FIELDS, TRANSACTION_FIELDS
from ledgerline.session import checkpoint_root, run_folder, run_table_name
from ledgerline.sources import parquet_overwrite, table_replace, table_scan, table_upsert
from ledgerline.sources.versions import merge_by_key, read_version

log = logging.getLogger("ledgerline.silver")


@dataclass
class SilverBuild:
    """What one clean-table build wrote and counted."""

    table: str
    snapshot: str
    loaded: int
    parsed: int
    distinct_ids: int
    retained: int


def build_silver_table(
    spark: SparkSession, bronze: DataFrame, table: str, root: str, provider: str = "parquet"
) -> SilverBuild:
    """Cleanse ``bronze`` and replace ``table`` with the result, counting every stage.

    The counts are collected with ``observe`` during the single write, so
    the build reads Bronze once instead of once per count.
    """
    loaded_obs, dedup_obs, kept_obs = Observation("loaded"), Observation("dedup"), Observation("kept")
    parsed = cleanse.parse_bronze(bronze).observe(
        loaded_obs,
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(~all_fields_null()).alias("parsed"),
    )
    unique = cleanse.dedup_by_key(parsed.select(*TRANSACTION_FIELDS), ("transaction_id",)).observe(
        dedup_obs, F.count(F.lit(1)).alias("distinct_ids")
    )
    kept = cleanse.filter_currency_present(cleanse.filter_positive_amount(unique)).observe(
        kept_obs, F.count(F.lit(1)).alias("retained")
    )
    snapshot = table_replace(kept, table, root, provider)
    build = SilverBuild(
        table=table,
        snapshot=snapshot,
        loaded=int(loaded_obs.get["loaded"]),
        parsed=int(loaded_obs.get["parsed"]),
        distinct_ids=int(dedup_obs.get["distinct_ids"]),
        retained=int(kept_obs.get["retained"]),
    )
    log.info(
        "clean table %s replaced: loaded=%d parsed=%d distinct_ids=%d retained=%d snapshot=%s",
        table, build.loaded, build.parsed, build.distinct_ids, build.retained, snapshot,
    )
    return build


def silver_cleanse_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the clean table from all raw payloads and return it as written."""
    build = build_silver_table(
        spark, inputs.bronze(spark, tables_dir), run_table_name("silver"), run_folder(spark, "silver")
    )
    return table_scan(spark, build.table)


def silver_row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of one build: loaded, parsed, distinct ids, retained, scanned.

    The counts are also written beside the table's snapshots, so each run
    keeps its own record.
    """
    root = run_folder(spark, "silver")
    build = build_silver_table(spark, inputs.bronze(spark, tables_dir), run_table_name("silver"), root)
    scanned = table_scan(spark, build.table).count()
    rows = [
        ("loaded", build.loaded),
        ("parsed", build.parsed),
        ("distinct_ids", build.distinct_ids),
        ("retained", build.retained),
        ("scanned", scanned),
    ]
    audit = spark.createDataFrame(rows, "stage string, row_count bigint")
    parquet_overwrite(audit.coalesce(1), f"{root}/_audit")
    return spark.read.parquet(f"{root}/_audit")


def parse_bronze_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw payload parsed, with ``payload_ok`` false where nothing parsed."""
    return cleanse.payload_ok(inputs.parsed_bronze(spark, tables_dir).select(*TRANSACTION_FIELDS))


def parse_transaction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broker message parsed, with partition, offset and broker time."""
    return inputs.parsed_messages(spark, tables_dir)


def dedup_lowest_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-delivered copy of every transaction id."""
    kept = cleanse.dedup_first_arrival(inputs.parsed_messages(spark, tables_dir))
    return kept.select("transaction_id", "partition", "offset", *PAYLOAD_FIELDS)


def quarantine_rejects(parsed_with_value: DataFrame) -> DataFrame:
    """Every message that does not become a clean row, with the first reason.

    Kept copies are identified by their (partition, offset), a unique key,
    so marking them is a join without hot keys even though all NULL ids
    share one dedup group.
    """
    # Only the arrival order and the two filter outcomes travel through the
    # dedup shuffle, so the kept-copy side parses three fields and shuffles a
    # few fixed-width values per message.
    flags = F.struct(
        "broker_time",
        "partition",
        "offset",
        F.coalesce(F.col("amount") > 0, F.lit(False)).alias("_amount_ok"),
        F.col("currency").isNotNull().alias("_currency_ok"),
    )
    kept = (
        parsed_with_value.groupBy("transaction_id")
        .agg(F.min(flags).alias("_k"))
        .select("_k.partition", "_k.offset", F.lit(True).alias("_kept"), "_k._amount_ok", "_k._currency_ok")
    )
    marked = parsed_with_value.join(kept, ["partition", "offset"], "left")
    reason = (
        F.when(all_fields_null(), F.lit("unparseable"))
        .when(F.col("_kept").isNull(), F.lit("duplicate"))
        .when(~F.coalesce(F.col("_amount_ok"), F.lit(False)), F.lit("amount"))
        .when(~F.col("_currency_ok"), F.lit("currency"))
    )
    return marked.select("partition", "offset", reason.alias("reason"), "value").where(
        F.col("reason").isNotNull()
    )


def silver_rejects_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rejected broker messages, raw value kept, in their own folder."""
    rejects = quarantine_rejects(inputs.parsed_messages(spark, tables_dir, keep_value=True))
    path = f"{run_folder(spark, 'quarantine')}/silver_rejects"
    parquet_overwrite(rejects, path)
    return spark.read.parquet(path)


def malformed_payloads(bronze: DataFrame) -> DataFrame:
    """Raw payloads from which no field parses, repeats kept."""
    parsed = cleanse.parse_json(bronze, "json_payload")
    return parsed.where(all_fields_null("parsed")).select("json_payload")


def malformed_payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write unreadable raw payloads to their own folder and return them."""
    path = f"{run_folder(spark, 'quarantine')}/malformed_payloads"
    parquet_overwrite(malformed_payloads(inputs.bronze(spark, tables_dir)), path)
    return spark.read.parquet(path)


def merge_clean(current: DataFrame, batch_clean: DataFrame) -> DataFrame:
    """Upsert cleansed batch rows into the current clean rows by id (NULL matches NULL)."""
    ids = batch_clean.select(F.col("transaction_id").alias("_bid"))
    untouched = current.join(ids, current["transaction_id"].eqNullSafe(ids["_bid"]), "left_anti")
    return batch_clean.select(*TRANSACTION_FIELDS).unionByName(untouched.select(*TRANSACTION_FIELDS))


def cleansed_batch(batch_bronze: DataFrame) -> DataFrame:
    """A raw batch cleansed once and stored, for jobs that use it several times."""
    checkpoint_root(batch_bronze.sparkSession)
    return cleanse.silver_cleanse(batch_bronze).checkpoint()


def merge_into_table(batch_bronze: DataFrame, table: str) -> DataFrame:
    """Merge a raw batch into an Iceberg or Delta table in one commit, which rewrites only the files it touches."""
    table_upsert(cleansed_batch(batch_bronze).select(*TRANSACTION_FIELDS), table, "transaction_id")
    return table_scan(batch_bronze.sparkSession, table)


def merge_into_buckets(batch_bronze: DataFrame, path: str) -> DataFrame:
    """Merge a raw batch into the bucketed clean table at ``path`` in one commit.

    Only the buckets that hold the batch's ids are rewritten; a merge that
    fails leaves the table as it was.
    """
    merge_by_key(cleanse.silver_cleanse(batch_bronze).select(*TRANSACTION_FIELDS), path, "transaction_id")
    return read_version(batch_bronze.sparkSession, path)


def silver_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all raw payloads into the existing clean table, laid out in buckets of ids."""
    path = f"{run_folder(spark, 'silver_merge')}/transactions"
    merge_by_key(inputs.clean(spark, tables_dir).select(*TRANSACTION_FIELDS), path, "transaction_id")
    return merge_into_buckets(inputs.bronze(spark, tables_dir), path)


def with_event_date(silver: DataFrame) -> DataFrame:
    """Every row plus the UTC date of its event time (NULL when unreadable)."""
    return silver.withColumn("event_date", utc_date(event_time("timestamp")))


def write_by_event_date(silver: DataFrame, table: str, root: str) -> DataFrame:
    """Replace ``table`` with the clean rows partitioned by event date, and read it back.

    The rebalancing shuffle brings a day's rows together, so that a day gets
    few files, and splits busy days over several tasks.
    """
    dated = with_event_date(silver).hint("rebalance", "event_date")
    table_replace(dated, table, root, partition_by=("event_date",))
    return table_scan(silver.sparkSession, table).select(*TRANSACTION_FIELDS, "event_date")


def silver_by_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the clean table partitioned by event date."""
    root = run_folder(spark, "silver_by_date")
    return write_by_event_date(inputs.clean(spark, tables_dir), run_table_name("silver_by_date"), root)


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids added, removed or changed between two clean snapshots, with changed fields."""
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in TRANSACTION_FIELDS]).withColumn("_o", F.lit(True))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in TRANSACTION_FIELDS]).withColumn("_n", F.lit(True))
    both = o.join(n, o["o_transaction_id"].eqNullSafe(n["n_transaction_id"]), "full_outer")
    differs = [F.when(~F.col(f"o_{f}").eqNullSafe(F.col(f"n_{f}")), F.lit(f)) for f in PAYLOAD_FIELDS]
    changed_fields = F.array_compact(F.array(*differs))
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(F.size(changed_fields) > 0, F.lit("changed"))
    )
    return both.select(
        F.coalesce(F.col("o_transaction_id"), F.col("n_transaction_id")).alias("transaction_id"),
        change.alias("change"),
        F.when(change == "changed", changed_fields).otherwise(F.array().cast("array<string>")).alias("fields"),
    ).where(F.col("change").isNotNull())


def silver_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What rebuilding the clean table from broker messages would change."""
    new = cleanse.silver_from_messages(inputs.parsed_messages(spark, tables_dir))
    return snapshot_diff(inputs.clean(spark, tables_dir), new)


def main(argv: list[str] | None = None) -> int:
    """Rebuild the clean table from a raw landing folder."""
    import argparse

    parser = argparse.ArgumentParser(description="Rebuild the clean transaction table from raw payloads")
    parser.add_argument("--bronze", required=True, help="raw landing folder, read by its root")
    parser.add_argument("--table", required=True, help="catalog table to replace")
    parser.add_argument("--root", required=True, help="folder for the table's snapshots")
    parser.add_argument("--provider", default="parquet", choices=["parquet", "iceberg", "delta"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    build_silver_table(spark, spark.read.parquet(args.bronze), args.table, args.root, args.provider)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
