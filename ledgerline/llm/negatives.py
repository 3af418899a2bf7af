"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives.

Scores are inner products. Rows are dealt over shards; within a shard they
lie in buckets of similar length, with every coordinate's values sorted.
For an anchor and a least score, a bucket's length gives the least cosine
that can reach it, and so the range in which each coordinate of a match
must lie. The ranges of the anchor's largest coordinates are cut out of
the sorted lists, and only rows that are in all of them are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import stored

# Rows of a bucket, and how many of an anchor's coordinates narrow them down.
_BUCKET = 4096
_FOCUS = 3


class LengthBuckets:
    """Vectors by length, longest first, each bucket with its coordinates in sorted lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        length = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -length))
        self.buckets = []
        for start in range(0, len(ids), _BUCKET):
            at = order[start : start + _BUCKET]
            unit = vectors[at] / np.maximum(length[at], 1e-300)[:, None]
            by_value = np.argsort(unit, axis=0, kind="stable")
            lists = np.take_along_axis(unit, by_value, axis=0)
            self.buckets.append((length[at[0]], ids[at], labels[at], vectors[at], by_value.T.copy(), lists.T.copy()))

    @staticmethod
    def candidates(query: np.ndarray, cosine: float, by_value: np.ndarray, lists: np.ndarray) -> np.ndarray | None:
        """Rows of a bucket whose focus coordinates allow ``cosine`` with a unit query; None: all of them."""
        if cosine <= 0:
            return None
        focus = np.argsort(-np.abs(query), kind="stable")[:_FOCUS]
        q, cosine = query[focus], min(cosine, 1.0)
        slack = np.sqrt(np.maximum((1 - q * q) * (1 - cosine * cosine), 0)) + 1e-9
        # A coordinate may go to the end of the unit sphere if the match then still is close enough.
        low = np.where(q <= -cosine, -1 - 1e-9, q * cosine - slack)
        high = np.where(q >= cosine, 1 + 1e-9, q * cosine + slack)
        spans = [(np.searchsorted(lists[f], a), np.searchsorted(lists[f], b, "right"), f) for f, a, b in zip(focus, low, high)]
        spans = [(a, b, f) for a, b, f in spans if b - a < lists.shape[1]]
        if not spans:
            return None
        spans.sort(key=lambda s: s[1] - s[0])
        met = np.zeros(lists.shape[1], np.int8)
        for a, b, f in spans:
            met[by_value[f, a:b]] += 1
        return np.flatnonzero(met == len(spans))


class Best:
    """The first few rows for one question: highest score first, then smallest id."""

    def __init__(self, most: int, low: float = -np.inf, high: float = np.inf):
        self.most, self.low, self.high = most, low, high
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    @property
    def least(self) -> float:
        """A score below this cannot enter any more."""
        if self.low > self.high:
            return np.inf
        return self.low if len(self.ids) < self.most else max(self.low, self.scores[-1])

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            order = np.lexsort((ids, -scores))[: self.most]
            self.scores, self.ids = scores[order], ids[order]


def search(index: LengthBuckets, anchor: int, label: int, vector: np.ndarray, same: bool, wanted: list[Best]) -> None:
    """Answer questions about an anchor's rows of the same or of other labels in one pass over the buckets."""
    size = np.linalg.norm(vector)
    unit = vector / max(size, 1e-300)
    for longest, ids, labels, vectors, by_value, lists in index.buckets:
        least = min(best.least for best in wanted)
        if least > longest * size * (1 + 1e-9):
            return
        found = None
        if least > 0:
            found = index.candidates(unit, least / (longest * size) * (1 - 1e-9), by_value, lists)
        keep = (labels == label) == same
        keep &= ids != anchor
        rows = np.flatnonzero(keep) if found is None else found[keep[found]]
        # Rows are gathered only if few are left.
        scores = vectors[rows] @ vector if 4 * len(rows) < len(ids) else (vectors @ vector)[rows]
        for best in wanted:
            best.offer(scores, ids[rows])


_FOUND = "anchor_id long, question int, id long, score double"
_KINDS = [pa.int64(), pa.int32(), pa.int64(), pa.float64()]


def _ask(rows: DataFrame, anchors: DataFrame, shards: int, most: int, low_percent: float | None) -> DataFrame:
    """The best rows of each shard for every question of every anchor.

    With ``low_percent``, an anchor asks for rows of other labels, once for
    each score in its ``limits``: up to that score, and down to so many
    percent of it. Without, it asks once, for rows of its own label.
    """
    # Vectors of different lengths have no common shard.
    place = F.size("x").cast("long") * shards
    members = rows.select(
        (place + F.pmod(F.xxhash64("vec_id"), F.lit(shards))).alias("shard"), F.lit(False).alias("asks"), "vec_id", "label", "x",
        F.array().cast("array<double>").alias("limits"),
    )
    sent = anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("k")).select(
        (place + F.col("k")).alias("shard"), F.lit(True).alias("asks"), "vec_id", "label", "x", "limits"
    )
    dealt = members.unionByName(sent).repartition(4 * shards, "shard").sortWithinPartitions("shard", "asks", "vec_id")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, index, waiting = None, None, []
        for batch in batches:
            shard = batch.column("shard").to_numpy()
            key = shard * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(key, prepend=-1)).tolist()
            for a, b in zip(starts, [*starts[1:], len(key)]):
                part = batch.slice(a, b - a)
                ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                x = part.column("x").flatten().to_numpy().reshape(len(ids), -1)
                if shard[a] != now:
                    now, index, waiting = shard[a], None, []
                if not key[a] % 2:
                    waiting.append((ids, labels, x))
                    continue
                if waiting:
                    index, waiting = LengthBuckets(*(np.concatenate(column) for column in zip(*waiting))), []
                if index is None:
                    continue
                found = []
                for anchor, label, vector, limits in zip(ids.tolist(), labels, x, part.column("limits").to_pylist()):
                    wanted = [Best(most)] if low_percent is None else [Best(most, low_percent * s / 100, s) for s in limits]
                    search(index, anchor, label, vector, low_percent is None, wanted)
                    found += [(anchor, k, *hit) for k, best in enumerate(wanted) for hit in zip(best.ids.tolist(), best.scores.tolist())]
                columns = zip(*found) if found else [()] * len(_KINDS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, _KINDS)], [c.split()[0] for c in _FOUND.split(", ")]
                )

    best_first = Window.partitionBy("anchor_id", "question").orderBy(F.desc("score"), "id")
    return dealt.mapInArrow(answer, _FOUND).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    low_percent: float = 80,
    least_shards: int = 8,
    shard_bytes: int = 1 << 26,
) -> DataFrame:
    """Mine hard negatives for every anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` (``vec_id``)
    names the rows that ask. A score is the inner product with the anchor,
    in double precision; higher scores come first, then smaller ids. The
    positives of an anchor are its first ``positives`` other rows of the same
    label. For each, the first ``negatives`` rows of other labels are returned
    that score no more than the positive and at least ``low_percent`` of it:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. An anchor without other rows of its label, or a
    positive without such negatives, gives no row.

    Rows without an id or label take no part, nor do vectors that are NULL or
    empty or hold NULL or non-finite numbers; only vectors of equal length
    are compared. Of rows that repeat an id one counts. The search is exact.

    A shard holds about ``shard_bytes`` of vectors, and there are at least
    ``least_shards`` so that small inputs use the cluster too.
    """
    x = F.col("embedding").cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = stored(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(x) > 0) & ~odd)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), x.alias("x"))).alias("row"))
        .select("vec_id", "row.*"),
        "negatives",
    )
    size = rows.agg(F.coalesce(F.sum(F.size("x")), F.lit(0))).first()[0] * 8
    shards = max(least_shards, -(-size // shard_bytes))
    asking = rows.join(anchors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")
    near = stored(_ask(rows, asking.withColumn("limits", F.array().cast("array<double>")), shards, positives, None), "negatives")
    # Questions are numbered by the positives' rank.
    limits = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("near"))
    again = asking.join(limits, "vec_id").select("vec_id", "label", "x", F.transform("near", lambda n: n["score"]).alias("limits"))
    far = _ask(rows, again, shards, negatives, low_percent)
    asked = near.select("anchor_id", (F.col("rank") - 1).alias("question"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(asked, ["anchor_id", "question"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
