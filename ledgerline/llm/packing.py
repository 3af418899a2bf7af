"""Pack tokenized documents into sequences of a fixed length.

Documents longer than a sequence are first cut into full windows. What is
left of each is packed best-fit decreasing: longest first, each into the
open sequence with the least room that still holds it, which a segment
tree over remaining room finds in a few steps.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import slices, stored

LENGTH = 2048

# How the byte-level vocabulary splits text before merging, and its one special token.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"


@cache
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(t): int(n) for t, n in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=merges, special_tokens={_SPECIAL: len(merges)})


def token_ids(text: str, ranks: bytes) -> list[int]:
    """Token ids of ``text``; the special token's name in a text is that token."""
    encoding = _encoding(ranks)
    return encoding.encode(text, allowed_special="all") if _SPECIAL in text else encoding.encode_ordinary(text)


class OpenSequences:
    """Open sequences by the room they have left, as a segment tree of counts."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._tree[node] += by
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self._open[room].append(sequence)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest open sequence with room for ``size``: its room and number."""
        tree, node = self._tree, size + self._leaves
        if not tree[node]:
            # Up to the first right-hand neighbour that holds anything, then down its left-most path.
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node + (not tree[2 * node])
        room = node - self._leaves
        self._change(room, -1)
        return room, self._open[room].pop()


def best_fit_decreasing(sizes: list[int], length: int = LENGTH) -> tuple[list[int], list[int]]:
    """A sequence number and an offset for each piece; no piece is longer than ``length``."""
    sequence, offset, used = [0] * len(sizes), [0] * len(sizes), 0
    rooms = OpenSequences(length)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        found = rooms.take(sizes[k])
        if found is None:
            found, used = (length, used), used + 1
        room, sequence[k] = found
        offset[k] = length - room
        if room > sizes[k]:
            rooms.put(room - sizes[k], sequence[k])
    return sequence, offset


def token_pieces(documents: DataFrame, ranks: bytes, end_id: int = 1, length: int = LENGTH, keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and cut them into windows.

    One row per window: ``doc_id``, its ``start`` and ``length`` in the
    document's ids, ``ids_crc32`` of the ids as little-endian 32-bit
    numbers, the document's ``doc_tokens`` and, if asked for, the ``ids``
    themselves in that form. NULL texts read as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][: 5 + keep_ids]
        for batch in batches:
            for part in slices(batch, size=1 << 22):
                columns = [[] for _ in names]
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = array("I", token_ids(text or "", shared.value))
                    ids.append(end_id)
                    view = memoryview(ids).cast("B")
                    for start in range(0, len(ids), length):
                        piece = view[4 * start : 4 * (start + length)]
                        row = (doc, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece)
                        for column, value in zip(columns, row):
                            column.append(value if value is not piece else bytes(piece))
                types = [pa.int64()] * 5 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def pack(pieces: DataFrame, length: int = LENGTH, group_size: int = 16_384) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    Pieces are dealt at random into groups of about ``group_size`` and each
    group is packed by itself, so a task holds one group whatever the size
    of the corpus; only a group's last sequences can be left part empty.
    Full windows are sequences of their own.
    """
    ready = stored(pieces, "packing")
    groups = ready.count() // group_size + 1
    dealt = ready.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    out = ready.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        sequence, offset = best_fit_decreasing(group.column("length").to_pylist(), length)
        first = group.column("_group")[0].as_py() << 32
        rows = group.drop_columns("_group")
        rows = rows.append_column("sequence_id", pa.array([first + s for s in sequence], pa.int64()))
        return rows.append_column("offset", pa.array(offset, pa.int64()))

    return dealt.groupBy("_group").applyInArrow(place, out)
