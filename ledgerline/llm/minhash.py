"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A document is the weighted set of its five-word shingles. Each shingle
sends a Poisson stream of arrivals, at a rate equal to its weight, to
random registers; a register keeps the shingle that arrives first. Two
documents agree in a register with a chance equal to their probability
Jaccard similarity. Groups of registers (bands) that agree make candidate
pairs, and only pairs whose exact shingle sets are alike enough are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import Words, mix, slices, stored, utf8
from ledgerline.operators.components import connected_components
from ledgerline.operators.joins import checked_broadcast

SHINGLE = 5
_STEP = 0x9FB21C651E98DF25
# A register's value is also kept in four bits, sixteen to a 64-bit number.
_NIBBLES = 16
_LOW_BITS = 0x1111111111111111


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed shingles of each text in order, their offsets, and a hash of each text's words.

    Letter case and white space do not matter. A text of fewer words than a
    shingle is one shingle; a text without words has none.
    """
    words = Words(*utf8(texts))
    count, hashes = np.diff(words.rows), words.hashes()
    rolled = np.zeros(len(hashes), np.uint64)
    row_end = np.repeat(words.rows[1:], count)
    for k in range(SHINGLE):
        at = np.arange(len(hashes)) + k
        inside = at < row_end
        part = hashes[np.minimum(at, max(len(hashes) - 1, 0))]
        rolled = mix(np.where(inside, rolled * np.uint64(3) + part, rolled))
    keep = np.arange(len(hashes)) <= np.maximum(row_end - SHINGLE, np.repeat(words.rows[:-1], count))
    offsets = np.concatenate([[0], np.cumsum(keep)])[words.rows]
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(words.rows[:-1], count).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + place * np.uint64(_STEP)))])
    whole = mix(sums[words.rows[1:]] - sums[words.rows[:-1]] + count.astype(np.uint64))
    return rolled[keep], offsets, whole


def prob_minhash(element: np.ndarray, weight: np.ndarray, rows: np.ndarray, registers: int) -> np.ndarray:
    """For each weighted set, the element that arrives first in each register.

    ``element`` and ``weight`` hold the sets one after another, ``rows``
    their offsets. Arrivals are drawn up to a time by which nearly all sets
    have filled their registers, since later ones cannot matter; sets with
    an empty register are drawn again up to twice that time. An empty set
    gives zeros.
    """
    out = np.zeros((len(rows) - 1, registers), np.uint64)
    todo = np.flatnonzero(np.diff(rows))
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    total = np.bincount(row, weight, len(rows) - 1)
    horizon = registers * (np.log(registers) + 3) / np.maximum(total, 1e-300)
    while len(todo):
        first = np.full((len(rows) - 1, registers), np.inf)
        chosen = np.zeros(len(rows) - 1, bool)
        chosen[todo] = True
        alive = np.flatnonzero(chosen[row])
        clock, drawn, width = np.zeros(len(alive)), 0, 2
        slots, times, who = [], [], []
        while len(alive):
            draw = mix(element[alive, None] + np.arange(drawn + 1, drawn + width + 1, dtype=np.uint64) * np.uint64(_STEP))
            gap = -np.log(((draw >> np.uint64(12)).astype(float) + 0.5) * 2.0**-52) / weight[alive, None]
            time = clock[:, None] + np.cumsum(gap, axis=1)
            early = time < horizon[row[alive], None]
            at, _ = np.nonzero(early)
            register = mix(draw[early]) % np.uint64(registers)
            slots.append(row[alive[at]] * registers + register.astype(np.int64))
            times.append(time[early])
            who.append(alive[at])
            going = early[:, -1]
            alive, clock, drawn = alive[going], time[going, -1], drawn + width
            width = min(2 * width, 1024)
        slot, time, by = np.concatenate(slots), np.concatenate(times), np.concatenate(who)
        np.minimum.at(first.reshape(-1), slot, time)
        won = time == first.reshape(-1)[slot]
        out.reshape(-1)[slot[won]] = element[by[won]]
        todo = todo[np.isinf(first[todo]).any(axis=1)]
        horizon[todo] *= 2
    return out


def _sketches(texts: pa.Array, bands: int, band_size: int) -> tuple[np.ndarray, ...]:
    """Each text's content hash, number of shingles, band hashes and packed registers.

    Bands are drawn twice: with equal weights, which follows the similarity
    of sets that links are defined by, and with one plus the logarithm of a
    shingle's count. For texts that repeat no shingle both are the same. The
    packed registers are those of equal weights.
    """
    hashes, offsets, whole = shingles(texts)
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    keys, weight = np.unique(row << np.uint64(44) | hashes >> np.uint64(20), return_counts=True)
    sets = np.searchsorted(keys >> np.uint64(44), np.arange(len(texts) + 1, dtype=np.uint64))
    element = mix(keys & np.uint64((1 << 44) - 1))
    firsts = prob_minhash(element, np.ones(len(element)), sets, bands * band_size)
    repeats = np.zeros(len(texts), bool)
    repeats[(keys[weight > 1] >> np.uint64(44)).astype(np.int64)] = True
    some = np.repeat(repeats, np.diff(sets))
    ends = np.concatenate([[0], np.cumsum(np.diff(sets)[repeats])])
    weighted = firsts.copy()
    weighted[repeats] = prob_minhash(element[some], 1 + np.log(weight[some]), ends, bands * band_size) if some.any() else 0
    both = np.concatenate([firsts, weighted], axis=1).reshape(len(texts), 2 * bands, band_size)
    number = np.tile(np.arange(1, bands + 1, dtype=np.uint64), 2)
    band = np.broadcast_to(number * np.uint64(_STEP), both.shape[:2])
    for k in range(band_size):
        band = mix(band * np.uint64(3) + both[:, :, k])
    low = np.zeros((len(texts), -(-bands * band_size // _NIBBLES) * _NIBBLES), np.uint64)
    low[:, : bands * band_size] = mix(firsts) & np.uint64(15)
    shifts = np.arange(0, 64, 4, dtype=np.uint64)
    packed = np.bitwise_or.reduce(low.reshape(len(texts), -1, _NIBBLES) << shifts, axis=2)
    return whole, np.diff(offsets), band, packed


def _agreeing(a: str, b: str, words: int) -> Column:
    """How many packed registers of two documents are equal, unused ones included."""
    equal = F.lit(words * _NIBBLES)
    for k in range(words):
        x = F.element_at(a, k + 1).bitwiseXOR(F.element_at(b, k + 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        equal = equal - F.bit_count(x.bitwiseAND(F.lit(_LOW_BITS)))
    return equal


def near_duplicates(
    documents: DataFrame, threshold: float = 0.8, bands: int = 24, band_size: int = 6
) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row per distinct ``doc_id`` with ``class_id``, the smallest
    id reachable over links, and ``kept``, true for that smallest document.
    Texts with the same words are one class from the start and are compared
    as one. Documents without words (NULL and empty texts included) are
    alike. Rows without an id are left out; rows that share an id are one
    document, and whatever any of them is linked to.

    Within a group of equal bands, every member is first compared with one
    member only; members that are still in different components afterwards
    are then compared with each other where their registers allow a link,
    so large groups of copies cost one comparison per member and links
    between components are still found.
    """
    rows = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                whole, count, *lists = _sketches(part.column("text"), bands, band_size)
                lists = [
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(0, x.size + 1, x.shape[1]), pa.int32()), pa.array(x.reshape(-1).view(np.int64))
                    )
                    for x in lists
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(whole.view(np.int64)), pa.array(count), *lists],
                    ["doc_id", "content", "shingles", "bands", "packed"],
                )

    schema = "doc_id long, content long, shingles long, bands array<long>, packed array<long>"
    sketched = stored(rows.mapInArrow(sketch, schema).withColumn("bands", F.array_distinct("bands")), "minhash")
    same = ["content", "shingles"]
    members = sketched.select("doc_id", *same)
    copied = members.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    copies = members.join(stored(copied.select(*same, "first"), "minhash"), same, "left")
    classes = stored(copies.select("doc_id", F.coalesce("first", "doc_id").alias("first")), "minhash")

    shown = sketched.where(F.col("shingles") > 0).join(
        classes.where(F.col("doc_id") != F.col("first")).select("doc_id"), "doc_id", "left_anti"
    )
    buckets = shown.select("doc_id", F.explode("bands").alias("bucket"))
    middle = F.struct(F.xxhash64("doc_id", "bucket").alias("order"), F.col("doc_id").alias("hub"))
    shared = buckets.groupBy("bucket").agg(F.min(middle).alias("m"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    grouped = stored(buckets.join(shared.select("bucket", F.col("m.hub").alias("hub")), "bucket"), "minhash")

    wanted = checked_broadcast(grouped.select("doc_id").distinct())
    sets = stored(shingle_sets(rows.join(wanted, "doc_id")), "minhash")

    def pair(a: str, b: str) -> list:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    compared = grouped.where(F.col("doc_id") != F.col("hub")).select(*pair("doc_id", "hub")).distinct()
    links = stored(_alike(compared, sets, threshold), "minhash")
    found = connected_components(links)
    placed = grouped.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = (
        placed.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where(F.col("low") != F.col("high"))
        .select("bucket")
    )
    apart = placed.join(mixed, "bucket").join(shown.select("doc_id", "bands", "packed"), "doc_id").join(sets, "doc_id")
    other = apart.select(
        "bucket",
        F.col("doc_id").alias("other"),
        F.col("component").alias("theirs"),
        F.col("bands").alias("their_bands"),
        F.col("packed").alias("their_packed"),
        F.col("shingles").alias("their_shingles"),
    )
    # Links have far more registers in common than this; a pair is taken in the first bucket it shares.
    registers, likely = bands * band_size, threshold - 0.12
    words = -(-registers // _NIBBLES)
    enough = registers * (likely + (1 - likely) / _NIBBLES) + words * _NIBBLES - registers
    first = F.get(F.array_intersect("bands", "their_bands"), F.lit(0)) == F.col("bucket")
    # The branches of a CASE are computed in turn, so sets are compared only where registers agree.
    linked = (
        F.when(F.col("component") >= F.col("theirs"), False)
        .when(_agreeing("packed", "their_packed", words) < enough, False)
        .when(first, _similar("shingles", "their_shingles", threshold))
        .otherwise(False)
    )
    more = stored(apart.join(other, "bucket").where(linked).select(*pair("doc_id", "other")), "minhash")
    joined = classes.where(F.col("doc_id") != F.col("first")).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    final = connected_components(links.unionByName(more))
    # Copies follow their class; an id with several texts joins the classes of all of them.
    repeated = classes.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).count()
    if repeated:
        final = connected_components(links.unionByName(more).unionByName(joined))
    first = classes.groupBy("doc_id").agg(F.min("first").alias("first")) if repeated else classes
    named = first.join(final.withColumnRenamed("id", "first"), "first", "left")
    return named.select(
        "doc_id",
        F.coalesce("component", "first").alias("class_id"),
        (F.col("doc_id") == F.coalesce("component", "first")).alias("kept"),
    )


def shingle_sets(documents: DataFrame) -> DataFrame:
    """The distinct hashed shingles of each document, as ``doc_id`` and ``shingles``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, offsets, _ = shingles(part.column("text"))
                row = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(offsets))
                keys = np.unique(row << np.uint64(32) | hashes >> np.uint64(32))
                ends = np.searchsorted(keys >> np.uint64(32), np.arange(part.num_rows + 1, dtype=np.uint64))
                values = pa.array(keys.astype(np.uint32).view(np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(collect, "doc_id long, shingles array<int>")


def _alike(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets are at least ``threshold`` alike."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(one, "a").join(two, "b").where(_similar("x", "y", threshold)).select("a", "b").distinct()


def _similar(a: str, b: str, threshold: float) -> Column:
    """Whether two sets' common part is at least ``threshold`` of their union."""
    return F.size(F.array_intersect(a, b)) * (1 + threshold) >= threshold * (F.size(a) + F.size(b)) - 1e-9


def keep_one_of_each(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep the first document of each near-duplicate group, with its own columns.

    Rows without an id are kept, since nothing can be said to replace them;
    of rows that repeat an id one is kept.
    """
    groups = near_duplicates(documents, threshold)
    removed = checked_broadcast(groups.where(~F.col("kept")).select("doc_id"))
    left = documents.join(removed, "doc_id", "left_anti").select(*documents.columns)
    ids = documents.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    if ids.where(F.col("n") > 1).limit(1).count():
        named = left.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
        left = named.unionByName(left.where(F.col("doc_id").isNull()))
    return left
