"""Raw landing: every broker message as JSON text in an append-only folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.cleanse import decode_payload
from ledgerline.schemas import BRONZE_SCHEMA
from ledgerline.session import run_folder
from ledgerline.sources import parquet_scan, stream_append_sink
from ledgerline.streaming.common import AVAILABLE_NOW, StreamPaths, run_to_end, table_stream


def bronze_ingest(source: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Land each message's value as text; nothing parsed, filtered or deduplicated.

    Stateless and append-only: a restart on the same checkpoint resumes
    after the last committed batch, and the sink's commit log keeps a
    batch that was retried from being landed twice.
    """
    return stream_append_sink(decode_payload(source), paths.output, paths.checkpoint, trigger)


def land_topic(source: DataFrame, paths: StreamPaths) -> DataFrame:
    """Run the landing stream over everything available, then read the folder back."""
    run_to_end(bronze_ingest(source, paths, AVAILABLE_NOW))
    return parquet_scan(source.sparkSession, paths.output, BRONZE_SCHEMA)


def bronze_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the whole message table as a stream and return the landed folder."""
    paths = StreamPaths.under(run_folder(spark, "bronze_stream"))
    return land_topic(table_stream(spark, tables_dir), paths)


def resume_landing(source: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Restart the landing stream on an existing checkpoint and output folder.

    The checkpoint records the last committed batch, so the restarted
    stream continues after it and the sink's commit log hides any files a
    stopped batch left behind. A missing checkpoint is an error here: a
    fresh checkpoint on a folder that already holds data would land its
    messages again.
    """
    spark = source.sparkSession
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{paths.checkpoint}/offsets")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(f"no stream checkpoint at {paths.checkpoint}")
    return bronze_ingest(source, paths, trigger)


def main(argv: list[str] | None = None) -> int:
    """Run the landing stream: continuously, or over what is available with ``--available-now``."""
    import argparse

    parser = argparse.ArgumentParser(description="Land broker messages as raw JSON text")
    parser.add_argument("--output", required=True, help="append-only landing folder")
    parser.add_argument("--checkpoint", help="stream checkpoint (default: beside the output)")
    parser.add_argument("--format", default="kafka", help="kafka, or a file format of message dumps")
    parser.add_argument("--source", help="folder of message dumps (file formats)")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE",
                        help="source option, e.g. subscribe=card_payments or kafka.bootstrap.servers=host:9092")
    parser.add_argument("--available-now", action="store_true", help="stop once all available input is landed")
    args = parser.parse_args(argv)
    from pyspark.sql import SparkSession

    from ledgerline.sources import stream_source

    spark = SparkSession.builder.getOrCreate()
    options = dict(item.split("=", 1) for item in args.option)
    source = stream_source(spark, args.format, options, path=args.source)
    checkpoint = args.checkpoint or f"{args.output.rstrip('/')}/_checkpoint"
    paths = StreamPaths(f"{args.output.rstrip('/')}/data", checkpoint)
    query = bronze_ingest(source, paths, AVAILABLE_NOW if args.available_now else None)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
