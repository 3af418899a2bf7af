"""Batch storage: Parquet folders and catalog tables.

A clean table is replaced as a whole. With a table format that supports it
(``provider="iceberg"`` or ``"delta"``) that is the format's own atomic
replace. Without one, each replacement is written to a new snapshot folder
and the catalog entry is then pointed at it in one metadata operation:
readers see the old snapshot or the new one, never a mix, and a failed
write leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ledgerline.session import checkpoint_root


class TableMissing(RuntimeError):
    """Raised when a table that a job reads does not exist."""


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``; a missing table raises."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise TableMissing(path) from exc


def parquet_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet folder by its root.

    Reading the root (not a glob) lets Spark honour a streaming sink's
    commit log, so uncommitted files are never read. With ``schema`` an
    empty or not yet created folder reads as an empty table.
    """
    if schema is None:
        return spark.read.parquet(path)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def parquet_overwrite(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the contents of a Parquet folder with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_report(df: DataFrame, path: str) -> DataFrame:
    """Replace a report folder only once the new report is fully written.

    The result is first materialised in the session's reliable checkpoint
    folder and written beside ``path``, and the folders are then switched; if
    anything fails before that, the previous report is untouched. The
    checkpoint also cuts the lineage, so a report may be refreshed from its
    own previous contents.
    """
    checkpoint_root(df.sparkSession)
    ready = df.checkpoint(eager=True)
    fresh = f"{path.rstrip('/')}.new-{uuid.uuid4().hex}"
    ready.write.parquet(fresh)
    _switch_folder(ready.sparkSession, fresh, path.rstrip("/"))
    return ready.sparkSession.read.parquet(path)


def _switch_folder(spark: SparkSession, fresh: str, path: str) -> None:
    """Put a fully written folder in the place of ``path``; the old one is kept beside it."""
    jvm = spark.sparkContext._jvm
    new, now = jvm.org.apache.hadoop.fs.Path(fresh), jvm.org.apache.hadoop.fs.Path(path)
    files = now.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    old = jvm.org.apache.hadoop.fs.Path(f"{path}.old-{uuid.uuid4().hex}")
    had = files.exists(now)
    if had and not files.rename(now, old):
        raise OSError(f"cannot move {path} aside")
    if not files.rename(new, now):
        if had:
            files.rename(old, now)
        raise OSError(f"cannot publish {path}")


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of a catalog table's current snapshot."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    raise TableMissing(name)


def _newest_version(spark: SparkSession, name: str, provider: str) -> str:
    """The version an Iceberg or Delta table is at."""
    if provider == "delta":
        return str(spark.sql(f"DESCRIBE HISTORY {_quote(name)} LIMIT 1").first()["version"])
    newest = spark.table(f"{name}.snapshots").orderBy("committed_at", ascending=False)
    return str(newest.first()["snapshot_id"])


def snapshot_scan(spark: SparkSession, name: str, snapshot: str, provider: str = "parquet") -> DataFrame:
    """Read exactly the snapshot that a write returned, whatever the table holds by now."""
    if provider == "parquet":
        return spark.read.parquet(snapshot)
    version = "versionAsOf" if provider == "delta" else "snapshot-id"
    return spark.read.option(version, snapshot).table(name)


def table_upsert(rows: DataFrame, name: str, key: str) -> None:
    """Merge rows into an Iceberg or Delta table by ``key``, in one commit; NULL keys match each other."""
    rows.createOrReplaceTempView("rows_to_merge")
    rows.sparkSession.sql(
        f"MERGE INTO {_quote(name)} AS kept USING rows_to_merge AS fresh ON kept.{key} <=> fresh.{key} "
        "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
    )


def table_replace(
    df: DataFrame,
    name: str,
    root: str | None = None,
    provider: str = "parquet",
    partition_by: tuple[str, ...] = (),
) -> str:
    """Create or wholly replace catalog table ``name`` with ``df``.

    Returns the snapshot that was written, for ``snapshot_scan``. For
    Parquet, ``root`` is the folder under which snapshot folders are created.
    """
    spark = df.sparkSession
    if provider in ("iceberg", "delta"):
        writer = df.writeTo(name).using(provider)
        if partition_by:
            from pyspark.sql import functions as F

            writer = writer.partitionedBy(*[F.col(c) for c in partition_by])
        writer.createOrReplace()
        return _newest_version(spark, name, provider)
    if root is None:
        raise ValueError("a Parquet table needs a root folder for its snapshots")
    snapshot = f"{root.rstrip('/')}/{name.replace('.', '/')}/snapshot-{uuid.uuid4().hex}"
    parquet_overwrite(df, snapshot, partition_by)
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{snapshot}'")
        spark.sql(f"REFRESH TABLE {_quote(name)}")
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        # Partitions are read off the snapshot's folders: a list kept in the catalog would outlive a switch.
        listed = spark.conf.get("spark.sql.hive.manageFilesourcePartitions")
        spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        try:
            spark.sql(f"CREATE TABLE {_quote(name)} ({columns}) USING parquet{parts} LOCATION '{snapshot}'")
        finally:
            spark.conf.set("spark.sql.hive.manageFilesourcePartitions", listed)
    return snapshot


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read the current snapshot of a catalog table; a missing table raises."""
    try:
        return spark.table(name)
    except AnalysisException as exc:
        raise TableMissing(name) from exc


def sql_over_view(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Name ``df`` as a temporary view and run ``sql`` against it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
