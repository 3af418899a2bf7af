"""Prefix trie of conversations: which openings they share, found in sorted order.

Conversations are sorted by the digests of their turns, so that all that
begin alike lie next to each other. How many turns neighbours share (their
LCP) then tells everything: a prefix of ``d`` turns reaches from one of its
members to the left and to the right as far as no LCP falls below ``d``.
A sparse table of range minima answers that in a few steps for each prefix
on its own, and running totals give the sums over its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import stored
from ledgerline.operators.joins import checked_broadcast

_DIGEST = 16
# Turns that one sorted run holds on average, which bounds the memory of a task.
RUN_TURNS = 1 << 20
# Ids are joined into texts of this many at most before they are hashed in order.
_ID_BITS = 14


class RangeMinimum:
    """Minima of any stretch of an array, from those of all stretches of two, four, eight... values."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while (step := 1 << (len(self._levels) - 1)) * 2 <= len(values):
            last = self._levels[-1]
            self._levels.append(np.minimum(last[:-step], last[step:]))

    def minimum(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The least value from ``start`` up to but not including ``stop``, for each pair."""
        level = np.frexp(stop - start)[1] - 1
        out = np.empty(len(start), self._levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            own = self._levels[k]
            out[at] = np.minimum(own[start[at]], own[stop[at] - (1 << k)])
        return out

    def reach_right(self, start: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """For each start, where the first value below ``floor`` lies, or the end."""
        at = start.copy()
        for k in reversed(range(len(self._levels))):
            own = self._levels[k]
            inside = at < len(own)
            go = inside & (own[np.where(inside, at, 0)] >= floor)
            at = np.where(go, at + (1 << k), at)
        return at

    def reach_left(self, stop: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """For each stop, after which value below ``floor`` the stretch up to it begins."""
        at = stop.copy()
        for k in reversed(range(len(self._levels))):
            from_here = at - (1 << k)
            inside = from_here >= 0
            go = inside & (self._levels[k][np.where(inside, from_here, 0)] >= floor)
            at = np.where(go, from_here, at)
        return at


def shared_openings(paths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many turns each path has in common with the one before it; 0 for the first.

    ``paths`` holds the turns' digests of all paths one after another.
    """
    size = np.diff(starts)
    common = np.minimum(size[1:], size[:-1])
    row = np.repeat(np.arange(len(common)), common)
    place = np.arange(len(row)) - np.repeat(np.cumsum(common) - common, common)
    differ = np.flatnonzero((paths[starts[1:-1][row] + place] != paths[starts[:-2][row] + place]).any(axis=1))
    rows, first = np.unique(row[differ], return_index=True)
    common[rows] = place[differ[first]]
    return np.concatenate([[0], common])


def run_nodes(
    paths: np.ndarray, starts: np.ndarray, words: np.ndarray, copies: np.ndarray, ids: np.ndarray, before: int, after: int
) -> dict[str, np.ndarray]:
    """All prefixes of one sorted run of different paths, with what the run adds to each.

    ``before`` and ``after`` are the turns that the first and the last path
    share with their neighbours in other runs (-1: there is none). The
    sums of a prefix that lies in several runs add up to its own.
    """
    n, size = len(copies), np.diff(starts)
    lcp = np.concatenate([[before], shared_openings(paths, starts)[1:], [after]])
    inner = RangeMinimum(lcp[1:-1]) if n > 1 else None
    # Every path's own end, and every branching point between neighbours.
    member = np.concatenate([np.arange(n), np.arange(1, n)])
    depth = np.concatenate([size, lcp[1:-1]])
    left = inner.reach_left(member, depth) if inner else np.zeros(n, np.int64)
    right = inner.reach_right(member, depth) if inner else np.zeros(n, np.int64)
    # One row per different interval and depth; its repeats are the branches after the first.
    order = np.lexsort((depth, left))
    left, right, depth, branch = left[order], right[order], depth[order], order >= n
    first = np.flatnonzero(np.concatenate([[True], (np.diff(left) != 0) | (np.diff(depth) != 0)]))
    branches = np.add.reduceat(branch.astype(np.int64), first)
    left, right, depth = left[first], right[first], depth[first]
    # The prefixes between an interval's branching point and that of the interval around it have the same members.
    around = np.maximum(np.where(left > 0, lcp[left], -1), np.where(right < n - 1, lcp[right + 1], -1))
    chain = depth - around
    node = np.repeat(np.arange(len(depth)), chain)
    bottom = depth[node]
    deep = bottom - (np.arange(len(node)) - np.repeat(np.cumsum(chain) - chain, chain))
    l, r = left[node], right[node]
    known_before = np.where(l == 0, before, -1)

    said = np.concatenate([[0], np.cumsum(words)])
    total = said[starts[1:]] - said[starts[:-1]]
    above = said[starts[l] + np.maximum(deep - 1, 0)] - said[starts[l]]
    members = np.concatenate([[0], np.cumsum(copies)])
    count = members[r + 1] - members[l]
    spoken = np.concatenate([[0], np.cumsum(copies * total)])
    fresh = np.concatenate([[0], np.cumsum(total - (said[starts[:-1] + np.maximum(lcp[:-1], 0)] - said[starts[:-1]]))])
    known = said[starts[l] + np.maximum(known_before, np.maximum(deep - 1, 0))] - said[starts[l]]
    once = fresh[r + 1] - fresh[l + 1] + total[l] - known
    leaf = np.concatenate([[0], np.cumsum(lcp[1:] < size)])
    grows = (size[l] > deep) & (known_before <= deep)
    # The parent is found by searches of its own, from the same members.
    far = np.maximum(deep - 1, 0)
    from_left, to_right = (inner.reach_left(l, far), inner.reach_right(r, far)) if inner else (l, r)
    least = RangeMinimum(ids)
    return {
        "conv_id": least.minimum(l, r + 1),
        "depth": deep,
        "parent_conv_id": least.minimum(from_left, to_right + 1),
        "n_convs": count,
        "n_children": np.where(deep == bottom, branches[node], 0) + grows,
        "n_leaves": leaf[r + 1] - leaf[l],
        "saved_tokens": spoken[r + 1] - spoken[l] - count * above - once,
        "left_parent": from_left,
        "right_parent": to_right,
        "path": l,
        "whole": size[l] == deep,
        "left_open": (l == 0) & (deep <= before),
        "right_open": (r == n - 1) & (deep <= after),
    }


def _prefix_keys(path: bytes, depth: int) -> np.ndarray:
    """A digest of each prefix of up to ``depth`` turns, the empty one first."""
    digest, keys = hashlib.blake2b(digest_size=_DIGEST), []
    for k in range(depth + 1):
        keys.append(digest.copy().digest())
        digest.update(path[k * _DIGEST : (k + 1) * _DIGEST])
    return np.array([*keys, None], object)[:-1]


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its sorted blocks of ids, whose texts are hashed one after another."""
    open_row, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if open_row is not None and open_row["same"] == row["same"]:
                digest.update(b"," + row["listed"].encode())
                open_row["copies"] += row["copies"]
                continue
            if open_row is not None:
                done.append({**open_row, "ends_sha256": digest.hexdigest()})
            open_row, digest = row, hashlib.sha256(row.pop("listed").encode())
        yield pa.RecordBatch.from_pylist(done, _PATHS)
    if open_row is not None:
        yield pa.RecordBatch.from_pylist([{**open_row, "ends_sha256": digest.hexdigest()}], _PATHS)


_PATHS = pa.schema(
    [("path", pa.binary()), ("words", pa.list_(pa.int64())), ("conv_id", pa.int64()), ("copies", pa.int64()), ("ends_sha256", pa.string())]
)
_NO_ENDS = hashlib.sha256().hexdigest()
_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, key binary, parent_key binary"
)


def _nodes_of_run(run: pa.Table) -> pa.RecordBatch:
    """All prefixes of a run; its first or last row may be a neighbouring run's path, with no copies."""
    copies = run["copies"].to_numpy()
    own = np.flatnonzero(copies)
    first, last = int(own[0]), int(own[-1]) + 1
    path = run["path"].combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(path.buffers()[1], np.int64)[path.offset : path.offset + len(path) + 1]
    turns = np.frombuffer(path.buffers()[2] or b"", np.uint64)[offsets[0] // 8 : offsets[-1] // 8].reshape(-1, _DIGEST // 8)
    starts = (offsets - offsets[0]) // _DIGEST
    common = shared_openings(turns, starts)
    before = int(common[1]) if first else -1
    after = int(common[-1]) if last < len(copies) else -1
    inside = slice(starts[first], starts[last])
    mine = run.slice(first, last - first)
    words = mine["words"].combine_chunks().flatten().to_numpy()
    nodes = run_nodes(
        turns[inside], starts[first : last + 1] - starts[first], words, copies[own], mine["conv_id"].to_numpy(), before, after
    )
    depth, at = nodes["depth"], nodes["path"]
    key, parent = np.full(len(depth), None, object), np.full(len(depth), None, object)
    for side, row, reach in (("left_open", first, before), ("right_open", last - 1, after)):
        if reach >= 0:
            keys = _prefix_keys(path[row].as_py(), reach)
            key[nodes[side]] = keys[depth[nodes[side]]]
            # A prefix of the run's border path hangs from another one; so does whatever branches off there.
            edge = 0 if side == "left_open" else last - first - 1
            touches = (depth > 0) & (depth - 1 <= reach) & (nodes[side.replace("open", "parent")] == edge)
            parent[touches] = keys[depth[touches] - 1]
    ends = np.where(nodes["whole"], mine["ends_sha256"].to_numpy()[at], _NO_ENDS)
    columns = [pa.array(nodes[name]) for name in ("conv_id", "depth")]
    columns.append(pa.array(nodes["parent_conv_id"], mask=depth == 0))
    columns += [pa.array(nodes[name]) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    columns += [pa.array(ends, pa.string()), pa.array(key, pa.binary()), pa.array(parent, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in _NODES.split(", ")])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collect each run, which comes in order, and give its prefixes."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        run = batch.column("run").to_numpy()
        starts = np.flatnonzero(np.diff(run, prepend=run[:1])) if len(run) else []
        for a, b in zip([0, *starts], [*starts, len(run)]):
            part = batch.slice(a, b - a)
            if waiting and len(part) and waiting[0].column("run")[0] != part.column("run")[0]:
                yield _nodes_of_run(pa.Table.from_batches(waiting))
                waiting = []
            if len(part):
                waiting.append(part)
    if waiting:
        yield _nodes_of_run(pa.Table.from_batches(waiting))


def word_count(text: str) -> Column:
    """How many runs of characters other than ASCII white space a text has."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, run_turns: int = RUN_TURNS) -> DataFrame:
    """Every opening that conversations begin with, from the empty one to whole conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    (``conv_id``) adds conversations that may have no turn. Turns are taken by
    number, NULL first, and turns of equal number in an order that depends
    on their contents alone; repeated rows are repeated turns. A NULL role or
    text reads as empty, and rows without a ``conv_id`` are left out.

    One row per different sequence of first turns: ``conv_id``, the smallest
    conversation that begins with it; its ``depth``; ``parent_conv_id``, that of
    the sequence without the last turn; ``n_convs``, how many conversations
    begin with it; ``n_children``, by how many different turns they go on;
    ``n_leaves``, how many different conversations below it nothing goes on
    from; ``saved_tokens``, the words that need not be processed again if all
    sequences below it are kept once; ``ends_sha256``, the SHA-256 digest of the
    comma-joined ascending ids of the conversations that it is the whole of.

    A conversation is held as one digest and one number a turn. Sorted runs
    have about ``run_turns`` turns; only openings that reach across the
    border of a run are put together afterwards.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn").cast("long").alias("turn"),
            F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
            F.coalesce(word_count("text"), F.lit(0)).cast("long").alias("words"),
        ).alias("said"),
    )
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        said = said.unionByName(ids, allowMissingColumns=True)
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id",
        F.unhex(F.array_join(F.transform("said", lambda t: t["digest"]), "")).alias("path"),
        F.transform("said", lambda t: t["words"]).alias("words"),
    )
    blocks = whole.groupBy(F.md5("path").alias("same"), F.shiftright("conv_id", _ID_BITS).alias("block")).agg(
        F.first("path").alias("path"),
        F.first("words").alias("words"),
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("copies"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("listed"),
    )
    listed = blocks.repartition("same").sortWithinPartitions("same", "block")
    schema = "path binary, words array<long>, conv_id long, copies long, ends_sha256 string"
    paths = stored(listed.drop("block").mapInArrow(_hash_ids, schema), "prefixes")

    size = paths.agg(F.coalesce(F.sum(F.size("words") + 1), F.lit(0))).first()[0]
    runs = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // run_turns))
    dealt = stored(paths.repartitionByRange(runs, "path").withColumn("run", F.spark_partition_id()), "prefixes")
    # Each run also gets the last path of the one before and the first path of the one after.
    order = Window.orderBy("run")
    borders = (
        dealt.groupBy("run")
        .agg(F.min("path").alias("low"), F.max("path").alias("high"))
        .select("low", "high", F.lag("run").over(order).alias("left"), F.lead("run").over(order).alias("right"))
    )
    near = borders.select(
        F.inline(F.array(F.struct(F.col("left").alias("run"), F.col("low").alias("path")), F.struct(F.col("right").alias("run"), F.col("high").alias("path"))))
    ).where(F.col("run").isNotNull())
    seen = dealt.unionByName(near.withColumn("copies", F.lit(0).cast("long")), allowMissingColumns=True)
    sorted_runs = seen.repartition(runs, "run").sortWithinPartitions("run", "path")
    nodes = stored(sorted_runs.mapInArrow(_runs, _NODES), "prefixes")

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    across = nodes.where(F.col("key").isNotNull()).groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in sums),
        F.max(F.when(F.col("ends_sha256") != _NO_ENDS, F.col("ends_sha256"))).alias("ends"),
        F.first("parent_key").alias("parent_key"),
    )
    across = across.withColumn("ends_sha256", F.coalesce("ends", F.lit(_NO_ENDS))).drop("ends")
    above = checked_broadcast(across.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("upper")))
    every = nodes.where(F.col("key").isNull()).unionByName(across, allowMissingColumns=True)
    return every.join(above, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("upper", "parent_conv_id").alias("parent_conv_id"), *sums, "ends_sha256"
    )
