"""Document fingerprints from prefix polynomial hashes.

For a run of texts one array holds the hash of every prefix. The hash of
any span then takes two look-ups, whatever its length: equal spans have
equal hashes, and the longest common opening of two texts is found by
binary search over lengths. A fingerprint holds the hash of the whole text
and the smallest hashes of its short spans, so the likeness of two texts
can be told from their fingerprints alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import mix, slices, utf8

_PRIME = np.uint64((1 << 31) - 1)
_BASES = (1_000_003_109, 734_287_541)
SPAN = 20
SKETCH = 32

_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the Mersenne prime, by shifts."""
    x = (x & _PRIME) + (x >> np.uint64(31))
    x = (x & _PRIME) + (x >> np.uint64(31))
    return np.where(x >= _PRIME, x - _PRIME, x)


def _power_tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo the prime, kept between calls."""
    kept = _tables.get(base)
    if kept is None or len(kept[0]) < size:
        both = []
        for b in (base, pow(base, -1, int(_PRIME))):
            table = np.ones(1, np.uint64)
            while len(table) < max(size, 1 << 16):
                table = np.concatenate([table, _reduced(table * np.uint64(pow(b, len(table), int(_PRIME))))])
            both.append(table)
        kept = _tables[base] = tuple(both)
    return kept[0][:size], kept[1][:size]


class PrefixHashes:
    """Hashes of all prefixes of a byte string modulo a 31-bit prime."""

    def __init__(self, data: np.ndarray, base: int = _BASES[0]):
        power, self._inverse = _power_tables(base, len(data) + 1)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_reduced((data.astype(np.uint64) + np.uint64(1)) * power[:-1]), out=self._prefix[1:])
        self._prefix = _reduced(self._prefix)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the spans from ``start`` to ``end`` (exclusive), wherever they lie."""
        return _reduced((self._prefix[end] + _PRIME - self._prefix[start]) * self._inverse[start])


def common_openings(tables: list[PrefixHashes], a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length in bytes of the longest common opening of the texts at ``a`` and ``b``.

    ``most`` is the shorter length of each pair. The search halves the range
    of lengths for all pairs at once; the hashes of all ``tables`` must agree.
    """
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = np.ones(len(a), bool)
        for table in tables:
            same &= table.spans(a, a + middle) == table.spans(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def fingerprints(tables: list[PrefixHashes], offsets: np.ndarray) -> tuple[list[str], list[frozenset[int]]]:
    """The fingerprint of each text, and the set of span hashes that it holds.

    A fingerprint is a hash of the whole text and its length, then the
    ``SKETCH`` smallest distinct hashes of its ``SPAN``-byte spans (a
    shorter text is one span).
    """
    start, end = offsets[:-1], offsets[1:]
    size = end - start
    whole = [table.spans(start, end) for table in tables]
    count = np.where(size > 0, np.maximum(size - SPAN + 1, 1), 0)
    # Enough of the smallest hashes in all likelihood; texts that repeat themselves are looked at in full.
    limit = np.minimum(4 * SKETCH / np.maximum(count, 1), 1.0) * 2.0**32

    def smallest(rows: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = count[rows]
        row = np.repeat(np.arange(len(rows)), n)
        at = np.arange(n.sum()) + np.repeat(start[rows] - (np.cumsum(n) - n), n)
        value = mix(tables[0].spans(at, np.minimum(at + SPAN, end[rows][row]))) >> np.uint64(32)
        low = value < limit[row]
        row, value = row[low], value[low]
        order = np.lexsort((value, row))
        row, value = row[order], value[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
        return value[new], np.searchsorted(row[new], np.arange(len(rows) + 1))

    value, rows = smallest(np.arange(len(size)), limit)
    few = np.flatnonzero((np.diff(rows) < SKETCH) & (limit < 2.0**32))
    kept = [value[a : min(a + SKETCH, b)] for a, b in zip(rows[:-1], rows[1:])]
    if len(few):
        value, rows = smallest(few, np.full(len(few), 2.0**32))
        for k, a, b in zip(few, rows[:-1], rows[1:]):
            kept[k] = value[a : min(a + SKETCH, b)]
    names = [
        f"{x:08x}{y:08x}{n:x}-" + v.astype(">u4").tobytes().hex() for x, y, n, v in zip(*(w.tolist() for w in whole), size.tolist(), kept)
    ]
    return names, [frozenset(v.tolist()) for v in kept]


def likeness(a: frozenset[int], b: frozenset[int]) -> float:
    """Estimated share of spans that two texts have in common, from 0 to 1."""
    if not a and not b:
        return 1.0
    union = sorted(a | b)[:SKETCH]
    both = sum(x in a and x in b for x in union) / len(union)
    return 2 * both / (1 + both)


def add_fingerprints(rows: DataFrame, text: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """Put fingerprints in place of the texts of each row, and compare them.

    ``fingerprint`` is that of the column ``text``. Each column ``c`` of
    ``others`` gives ``c_fingerprint``, ``c_likeness`` (the estimated share of
    spans that both texts have in common, 0 to 1) and ``c_common`` (bytes of
    the opening they share). Equal texts have equal fingerprints, and a NULL
    text reads as empty. Other columns are kept; those with a name that the
    result needs are replaced.
    """
    names = [text, *others]
    added = ["fingerprint", *(f"{c}_{what}" for c in others for what in ("fingerprint", "likeness", "common"))]
    kept = [c for c in rows.columns if c not in names and c not in added]
    types = {"likeness": "double", "common": "long"}
    results = [F.lit(None).cast(types.get(c.rpartition("_")[2], "string")).alias(c) for c in added]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = _compared([part.column(c) for c in names])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *found], [*kept, *added])

    return rows.select(*kept, *names).mapInArrow(compare, rows.select(*kept, *results).schema)


def _compared(columns: list[pa.Array]) -> list[pa.Array]:
    """The fingerprints of the first column, then those of each other column and how it compares."""
    coded = pa.concat_arrays([c.cast(pa.large_string()).fill_null("") for c in columns]).dictionary_encode()
    data, offsets = utf8(coded.dictionary)
    tables = [PrefixHashes(data, base) for base in _BASES]
    names, sketches = fingerprints(tables, offsets)
    own, *others = coded.indices.to_numpy().reshape(len(columns), -1)
    size = np.diff(offsets)
    found = [pa.array([names[k] for k in own], pa.string())]
    for other in others:
        found += [
            pa.array([names[k] for k in other], pa.string()),
            pa.array([likeness(sketches[a], sketches[b]) for a, b in zip(own, other)], pa.float64()),
            pa.array(common_openings(tables, offsets[own], offsets[other], np.minimum(size[own], size[other]))),
        ]
    return found
