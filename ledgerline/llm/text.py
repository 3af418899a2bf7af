"""Vectorised word hashing over Arrow text batches, and small helpers the operators share.

A word is a run of bytes outside the six ASCII white-space characters.
Words are hashed straight from the UTF-8 buffer of a text column, so no
Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.session import run_folder

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BREAK = np.zeros(256, bool)
_BREAK[[x for x in range(128) if not chr(x).isalnum()]] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """``base ** 0, 1, ..., size - 1`` modulo 2**64, kept between calls."""
    kept = _powers.get(base)
    if kept is None or len(kept) < size:
        kept = np.full(max(size, 1 << 16), base, np.uint64)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        _powers[base] = kept
    return kept[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; NULL reads as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Words:
    """The words of a run of texts, found and hashed in their UTF-8 buffer.

    ``start`` and ``end`` are byte positions, ``rows`` the offsets of each
    row's words; words never reach across rows. With ``letters``, ASCII
    punctuation separates words like white space does. Hashes read A to Z
    as a to z unless ``lower`` is false.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True, letters: bool = False):
        self.start = self.end = np.zeros(0, np.int64)
        self.rows = np.zeros(len(offsets), np.int64)
        self._sums = np.zeros(1, np.uint64)
        if not len(data):
            return
        word = ~(_BREAK if letters else _SPACE)[data]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        filled = offsets[:-1] < offsets[1:]
        begins[offsets[:-1][filled]] = word[offsets[:-1][filled]]
        ends[offsets[1:][filled] - 1] = word[offsets[1:][filled] - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.rows = np.searchsorted(self.start, offsets)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * powers(_BASE, len(data)), out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``longest`` bytes."""
        end = self.end if longest is None else np.minimum(self.end, self.start + longest)
        spans = self._sums[end] - self._sums[self.start]
        return mix(spans * powers(_UNBASE, len(self._sums))[self.start])


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each.

    Working arrays then stay small whatever the batch holds; a single row
    longer than that is a slice of its own.
    """
    if not batch.num_rows:
        return
    offsets = utf8(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder below the session's shared root and read it back.

    Later steps then read the table instead of computing it again, also
    after executors are lost.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
