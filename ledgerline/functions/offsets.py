"""Offset texts of stream progress reports: which partitions they name, and where."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def offset_map(text: str) -> Column:
    """Offset text ``{topic: {partition: offset}}`` as a map; NULL for any other text."""
    whole = F.rtrim(F.col(text)).endswith("}")
    return F.from_json(F.when(whole, F.col(text)), "map<string,map<string,bigint>>")


def named_partitions(offsets: str) -> Column:
    """The (topic, partition) pairs that an offset map names."""
    empty = F.array().cast("array<struct<topic:string,partition:string>>")

    def pairs(entry: Column) -> Column:
        named = F.transform(F.map_keys(entry["value"]), lambda p: F.struct(entry["key"].alias("topic"), p.alias("partition")))
        return F.coalesce(named, empty)

    return F.coalesce(F.flatten(F.transform(F.map_entries(offsets), pairs)), empty)
