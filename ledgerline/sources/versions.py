"""Folders whose readers always find one whole version, and tables that are merged bucket by bucket.

Data files are never changed: a write puts new ones into a folder of its own
below ``<path>/_data``. A small numbered file in ``<path>/_versions`` then names
the folders that make up the table from now on. It appears in one step, so
a reader finds the version before or the one after, and a write that fails
at any point leaves the last version as it was. Old versions can still be
read by number; removing them is left to the owner of the folder.

A merge writes only the rows it brings. They lie beside the earlier rows of
their bucket, and a reader takes the newest row of each key.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.sources.tables import TableMissing


class VersionTaken(RuntimeError):
    """Raised when another writer has made a new version in the meantime; the write can be repeated."""


@dataclass(frozen=True)
class Version:
    """One version: its folders by the part of the table they hold, its columns, and notes of the writer.

    ``older`` lists, oldest first, the earlier folders of parts that rows were
    merged into; what they hold counts unless a later folder has the key.
    """

    number: int
    folders: dict[str, str]
    schema: str
    notes: dict[str, str] = field(default_factory=dict)
    older: dict[str, list[str]] = field(default_factory=dict)


def _files(spark: SparkSession, path: str):
    """The file system of ``path`` and the folder of its version files."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_versions")
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def version_numbers(spark: SparkSession, path: str) -> list[int]:
    """All versions of ``path``, oldest first."""
    files, folder = _files(spark, path)
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(int(name) for name in names if name.isdigit())


def find_version(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """The newest version of ``path``, or the one of that number; None if there is none."""
    number = number if number is not None else max(version_numbers(spark, path), default=None)
    files, folder = _files(spark, path)
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(folder, f"{number or 0:012d}")
    if number is None or not files.exists(file):
        return None
    stream = files.open(file)
    try:
        return Version(**json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def commit_version(spark: SparkSession, path: str, version: Version) -> Version:
    """Make ``version`` the newest one, or raise ``VersionTaken`` if its number exists."""
    files, folder = _files(spark, path)
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(folder, f"_{uuid.uuid4().hex}")
    file = jvm.org.apache.hadoop.fs.Path(folder, f"{version.number:012d}")
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps(asdict(version)).encode()))
    stream.close()
    # The file gets its number only once it is complete.
    if files.exists(file) or not files.rename(draft, file):
        files.delete(draft, False)
        raise VersionTaken(f"{path} already has a version {version.number}")
    return version


def read_version(spark: SparkSession, path: str, number: int | None = None, parts: list[str] | None = None) -> DataFrame:
    """The newest version of ``path`` or that of ``number``, whole or only some ``parts`` of it."""
    version = find_version(spark, path, number)
    if version is None:
        raise TableMissing(path)
    return _read(spark, path, version, parts)


def _read(spark: SparkSession, path: str, version: Version, parts: list[str] | None = None) -> DataFrame:
    schema, root = StructType.fromJson(json.loads(version.schema)), path.rstrip("/")
    wanted = {part: folder for part, folder in version.folders.items() if parts is None or part in parts}
    if not wanted:
        return spark.createDataFrame([], schema)
    single = [folder for part, folder in wanted.items() if part not in version.older]
    merged = [folder for part in wanted if part in version.older for folder in (*version.older[part], wanted[part])]
    found = []
    if single:
        found.append(spark.read.schema(schema).parquet(*(f"{root}/{folder}" for folder in single)))
    if merged:
        numbered = StructType([*schema.fields, StructField("merge_no", LongType())])
        rows = spark.read.schema(numbered).parquet(*(f"{root}/{folder}" for folder in merged))
        found.append(_newest(rows, version.notes["key"]).select(*schema.names))
    return reduce(DataFrame.unionByName, found)


def _newest(rows: DataFrame, key: str) -> DataFrame:
    """Of each key, the row that was merged last."""
    rest = [name for name in rows.columns if name not in (key, "merge_no")]
    last = F.max_by(F.struct(*rest), F.coalesce("merge_no", F.lit(0)))
    return rows.groupBy(key).agg(last.alias("_last")).select(key, "_last.*")


def publish_version(df: DataFrame, path: str, notes: dict[str, str] | None = None) -> DataFrame:
    """Replace the whole contents of ``path`` by ``df`` and read them back.

    ``df`` may be computed from the version that it replaces.
    """
    spark, before = df.sparkSession, max(version_numbers(df.sparkSession, path), default=0)
    folder = f"_data/{uuid.uuid4().hex}"
    df.write.parquet(f"{path.rstrip('/')}/{folder}")
    version = commit_version(spark, path, Version(before + 1, {"all": folder}, df.schema.json(), notes or {}))
    return _read(spark, path, version)


def merge_by_key(
    rows: DataFrame, path: str, key: str, buckets: int = 64, notes: dict[str, str] | None = None, most_layers: int = 16
) -> Version:
    """Add ``rows`` to the table at ``path``, each replacing the row of equal ``key``, in one commit.

    The table lies in ``buckets`` by a hash of the key, a number that its first
    write fixes. Only ``rows`` are written, as a new layer of the buckets they
    fall into; a bucket with more than ``most_layers`` is then put together
    into one. No file that is there changes. NULL keys match each other.
    ``rows`` must hold each key once.
    """
    spark = rows.sparkSession
    before = find_version(spark, path)
    if before is None:
        before = Version(0, {}, rows.schema.json(), {"buckets": str(buckets)})
    count, number = int(before.notes["buckets"]), before.number + 1
    folders, older = dict(before.folders), dict(before.older)
    for part, folder in _write_buckets(rows, path, key, count, number).items():
        if part in folders:
            older[part] = [*older.get(part, []), folders[part]]
        folders[part] = folder
    version = Version(number, folders, before.schema, {**before.notes, **(notes or {}), "key": key}, older)
    if full := [part for part, layers in older.items() if len(layers) >= most_layers]:
        folders.update(_write_buckets(_read(spark, path, version, full), path, key, count, number))
        for part in full:
            del older[part]
    return commit_version(spark, path, version)


def _write_buckets(rows: DataFrame, path: str, key: str, count: int, number: int) -> dict[str, str]:
    """Write ``rows`` by bucket into a new folder; return the folders of the buckets that got any."""
    spark, folder = rows.sparkSession, f"_data/{uuid.uuid4().hex}"
    numbered = rows.withColumn("merge_no", F.lit(number).cast("long"))
    dealt = numbered.withColumn("bucket_no", F.pmod(F.xxhash64(key), F.lit(count)).cast("int"))
    # Each bucket's rows come together in few files, large buckets are split over tasks.
    dealt.hint("rebalance", "bucket_no").write.partitionBy("bucket_no").parquet(f"{path.rstrip('/')}/{folder}")
    written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{folder}")
    names = [status.getPath().getName() for status in _files(spark, path)[0].listStatus(written)]
    return {name.partition("=")[2]: f"{folder}/{name}" for name in names if name.startswith("bucket_no=")}
