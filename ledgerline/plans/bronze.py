"""Bronze maintenance: compacting the raw landing folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import inputs
from ledgerline.session import run_folder, run_table_name
from ledgerline.sources import table_replace, table_scan

TARGET_FILE_BYTES = 256 * 1024 * 1024


def _input_bytes(df: DataFrame) -> int:
    """Size of the files behind a plain scan, as Spark's own listing has it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def compact(landed: DataFrame, table: str, root: str, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite a landed folder's rows into files of about ``target_file_bytes``.

    Rows are copied unchanged into a new snapshot, and the catalog table
    that readers use is switched to it in one step: a reader sees the old
    files or the new ones, never both. The landing folder and its stream
    checkpoint are not touched, so the landing stream keeps resuming; rows
    it lands later are picked up by the next compaction. ``coalesce`` merges
    input splits without a shuffle.
    """
    files = max(1, math.ceil(_input_bytes(landed) / target_file_bytes))
    table_replace(landed.coalesce(files), table, root)
    return table_scan(landed.sparkSession, table)


def bronze_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the raw payload table into few large files and return it read back."""
    return compact(inputs.bronze(spark, tables_dir), run_table_name("bronze"), run_folder(spark, "bronze"))
