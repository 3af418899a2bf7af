"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources import stream_source


@dataclass(frozen=True)
class StreamPaths:
    """An output folder and the checkpoint that belongs to it."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "StreamPaths":
        return cls(f"{folder}/data", f"{folder}/_checkpoint")


def table_stream(spark: SparkSession, tables_dir: str, name: str = "txn_messages", schema=None) -> DataFrame:
    """Table ``<name>.parquet`` of a tables folder as a stream, whether it is one file or a folder of them.

    Broker messages unless ``schema`` says otherwise.
    """
    # A file stream takes a single file only by a pattern; the braces match just this name.
    return stream_source(spark, "parquet", schema=schema, path=f"{tables_dir.rstrip('/')}/{{{name}}}.parquet")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded (``availableNow``) query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


AVAILABLE_NOW = {"availableNow": True}

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, not in executor memory.

    For state that grows with the stream, such as every id ever seen.
    """
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _DISK_STORE)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def write_batch(rows: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, once.

    A batch that is retried after its folder was completed leaves the files
    alone, since a stream that follows the folder may have read them. Its
    rows are still computed, because that is what updates the query's state.
    """
    folder = f"{output}/batch={batch_id}"
    spark = rows.sparkSession
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    if done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        rows.write.format("noop").mode("overwrite").save()
    else:
        rows.write.mode("overwrite").parquet(folder)
