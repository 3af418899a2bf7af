"""Near-duplicate embeddings: small-world graphs per shard, searched by every vector.

Vectors are dealt at random over shards. Each shard builds a hierarchical
navigable small-world graph over leaders, vectors that are not very close
to an earlier leader; the others are listed under their leader. A search
walks the graph with a beam, widened until audits find nearly all planted
neighbours, and compares the query in double precision with all vectors
under every leader that could hold a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import stored
from ledgerline.operators.components import connected_components

_STRIDE = 16
_CLOSE = 0.95


class SmallWorld:
    """A navigable small-world graph over unit vectors, searched in blocks.

    Every ``_STRIDE``-th vector is also in the layer above. Neighbours are
    chosen to point in different directions: one is left out if it is closer
    to a chosen neighbour than to the vector itself.
    """

    def __init__(self, most: int, size: int, degree: int = 12, width: int = 48):
        self.vectors = np.zeros((most, size), np.float32)
        self.count, self.degree, self.width = 0, degree, width
        self._links, n = [], most
        while not self._links or n > 1:
            self._links.append(np.full((n, 2 * degree if not self._links else degree), -1, np.int32))
            n = -(-n // _STRIDE)

    def _step(self, layer: int) -> int:
        return _STRIDE**layer

    def _walk(self, q: np.ndarray, entry: np.ndarray, width: int, layer: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` closest nodes of a layer that a beam from ``entry`` meets, closest first."""
        links, step = self._links[layer], self._step(layer)
        rows = np.arange(len(q))
        met = np.zeros((len(q), -(-self.count // step) + 1), bool)
        ids = np.full((len(q), width), -1, np.int64)
        near = np.full((len(q), width), -2, np.float32)
        fresh = np.zeros((len(q), width), bool)
        ids[:, 0], fresh[:, 0], met[rows, entry] = entry, True, True
        near[:, 0] = np.einsum("ad,ad->a", q, self.vectors[entry * step])
        turns = min(4, width)
        while True:
            rows = rows[fresh[rows].any(axis=1)]
            if not len(rows):
                return ids, near
            open_near = np.where(fresh[rows], near[rows], -3)
            best = np.argpartition(-open_near, turns - 1, axis=1)[:, :turns] if turns < width else np.argsort(-open_near, axis=1)
            at = rows[:, None]
            node = np.where(fresh[at, best], ids[at, best], -1)
            fresh[at, best] = False
            next_ids = np.where(node[:, :, None] >= 0, links[node], -1).reshape(len(rows), -1)
            next_ids.sort(axis=1)
            new = next_ids >= 0
            new[:, 1:] &= next_ids[:, 1:] != next_ids[:, :-1]
            new &= ~met[at, next_ids]
            r, c = np.nonzero(new)
            met[rows[r], next_ids[r, c]] = True
            found = np.full(next_ids.shape, -2, np.float32)
            found[r, c] = np.einsum("ad,ad->a", q[rows[r]], self.vectors[next_ids[r, c] * step])
            all_near = np.concatenate([near[rows], found], axis=1)
            keep = np.argsort(-all_near, axis=1)[:, :width]
            own = np.arange(len(rows))[:, None]
            near[rows] = all_near[own, keep]
            ids[rows] = np.concatenate([ids[rows], next_ids], axis=1)[own, keep]
            fresh[rows] = np.concatenate([fresh[rows], new], axis=1)[own, keep] & (near[rows] > -2)

    def search(self, q: np.ndarray, width: int | None = None, layer: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the nodes closest to each query; -1 where there are fewer."""
        top = next(k for k in reversed(range(len(self._links))) if k == layer or self._step(k) < self.count)
        entry = np.zeros(len(q), np.int64)
        for k in range(top, layer, -1):
            entry = self._walk(q, entry, 4, k)[0][:, 0] * _STRIDE
        return self._walk(q, entry, width or self.width, layer)

    def _chosen(self, ids: np.ndarray, near: np.ndarray, layer: int) -> np.ndarray:
        """From candidates sorted by closeness, those that point in different directions."""
        most = self._links[layer].shape[1]
        x = self.vectors[np.maximum(ids, 0) * self._step(layer)]
        between = x @ x.transpose(0, 2, 1)
        kept = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            hidden = (kept & (between[:, k] > near[:, k, None])).any(axis=1)
            kept[:, k] = (near[:, k] > -2) & ~hidden & (kept.sum(axis=1) < most)
        order = np.argsort(~kept, axis=1, kind="stable")[:, :most]
        own = np.arange(len(ids))[:, None]
        out = np.full((len(ids), most), -1, np.int32)
        out[:, : order.shape[1]] = np.where(kept[own, order], ids[own, order], -1)
        return out

    def add(self, x: np.ndarray) -> None:
        """Insert a block of vectors."""
        old, total = self.count, self.count + len(x)
        self.vectors[old:total] = x
        for layer, links in enumerate(self._links):
            step = self._step(layer)
            new = np.arange(-(-old // step), -(-total // step))
            if not len(new):
                break
            q = self.vectors[new * step]
            mates = q @ q.T
            np.fill_diagonal(mates, -2)
            ids, near = np.broadcast_to(new, mates.shape), mates
            if old:
                found, close = self.search(q, layer=layer)
                ids, near = np.concatenate([found, ids], axis=1), np.concatenate([close, near], axis=1)
            order = np.argsort(-near, axis=1)[:, : self.width]
            own = np.arange(len(new))[:, None]
            links[new] = self._chosen(ids[own, order], near[own, order], layer)
            self._link_back(new, layer)
        self.count = total

    def _link_back(self, new: np.ndarray, layer: int) -> None:
        """Offer each new node to the neighbours it chose, which choose again."""
        links, step = self._links[layer], self._step(layer)
        source = np.repeat(new, links.shape[1])
        target = links[new].reshape(-1).astype(np.int64)
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("ad,ad->a", self.vectors[source * step], self.vectors[target * step])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        nodes, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
        few = place < self.width
        offered = np.full((len(nodes), self.width), -1, np.int64)
        offered[np.searchsorted(nodes, target[few]), place[few]] = source[few]
        ids = np.concatenate([links[nodes].astype(np.int64), offered], axis=1)
        ids.sort(axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        near = np.einsum("ad,amd->am", self.vectors[nodes * step], self.vectors[np.maximum(ids, 0) * step])
        near = np.where(ids >= 0, near, -2)
        order = np.argsort(-near, axis=1)[:, : self.width]
        own = np.arange(len(nodes))[:, None]
        links[nodes] = self._chosen(ids[own, order], near[own, order], layer)


class ShardIndex:
    """One shard's vectors under their leaders, for finding all links of a block of queries."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray, threshold: float, recall: float = 0.99):
        self.ids, self.weights, self.vectors, self.threshold = ids, weights, vectors, threshold
        # A link of the query can be this far from its leader at most.
        self.reach = np.cos(np.arccos(threshold) + np.arccos(_CLOSE)) - 1e-4
        self.graph = SmallWorld(len(ids), vectors.shape[1])
        leader = np.zeros(len(ids), np.int64)
        small = vectors.astype(np.float32)
        for start in range(0, len(ids), 256):
            block = small[start : start + 256]
            own = np.full(len(block), -1)
            if self.graph.count:
                found, near = self.graph.search(block)
                own = np.where(near[:, 0] >= _CLOSE, found[:, 0], -1)
            close = block @ block.T >= _CLOSE
            leads: list[int] = []
            for k in np.flatnonzero(own < 0).tolist():
                before = [j for j in np.flatnonzero(close[k, :k]).tolist() if j in leads] if close[k, :k].any() else []
                own[k] = own[before[0]] if before else self.graph.count + len(leads)
                if not before:
                    leads.append(k)
            leader[start : start + 256] = own
            if leads:
                self.graph.add(block[leads])
        self._members = np.argsort(leader, kind="stable")
        self._bounds = np.searchsorted(leader[self._members], np.arange(self.graph.count + 1))
        self._parent = np.arange(len(ids))
        self._widen(recall)

    def _widen(self, recall: float) -> None:
        """Double the beam until vectors made just near enough to a leader find it."""
        rng = np.random.default_rng(5)
        x = self.graph.vectors[rng.integers(0, self.graph.count, 256)]
        side = rng.normal(size=x.shape)
        side -= (side * x).sum(axis=1, keepdims=True) * x
        side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-12)
        q = (self.threshold * x + (1 - self.threshold**2) ** 0.5 * side).astype(np.float32)
        exact = q @ self.graph.vectors[: self.graph.count].T >= self.reach
        while self.graph.width < self.graph.count:
            found, near = self.graph.search(q)
            if (near >= self.reach).sum() >= recall * exact.sum():
                break
            self.graph.width *= 2

    def _root(self, x: np.ndarray) -> np.ndarray:
        while True:
            up = self._parent[x]
            if (up == x).all():
                return x
            x = up

    def links(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """How many vectors each query links to here, and enough of the links to connect them all."""
        counts, edges = np.zeros(len(ids), np.int64), []
        rows, width = np.arange(len(ids)), self.graph.width
        hits: list[tuple[np.ndarray, np.ndarray]] = []
        small = queries.astype(np.float32)
        while len(rows):
            found, near = self.graph.search(small[rows], width)
            # A beam full of possible leaders may have missed some.
            full = (near[:, -1] >= self.reach) & (width < self.graph.count)
            r, c = np.nonzero((near >= self.reach) & ~full[:, None])
            hits.append((rows[r], found[r, c]))
            rows, width = rows[full], 2 * width
        query, leader = (np.concatenate(x) for x in zip(*hits))
        order = np.argsort(leader, kind="stable")
        query, leader = query[order], leader[order]
        for own in np.split(np.arange(len(leader)), np.flatnonzero(np.diff(leader)) + 1):
            if not len(own):
                continue
            who, k = query[own], leader[own[0]]
            members = self._members[self._bounds[k] : self._bounds[k + 1]]
            for part in np.array_split(members, -(-len(members) // 8192)):
                linked = queries[who] @ self.vectors[part].T >= self.threshold
                linked &= ids[who][:, None] != self.ids[part]
                counts[who] += linked @ self.weights[part]
                for q in np.flatnonzero(linked.any(axis=1)).tolist():
                    others = part[linked[q]]
                    edges.append((int(ids[who[q]]), int(self.ids[others[0]])))
                    roots = np.unique(self._root(others))
                    for other in roots[1:].tolist():
                        self._parent[other] = roots[0]
                        edges.append((int(self.ids[roots[0]]), int(self.ids[other])))
        return counts, edges


def _unit(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def similar_vectors(
    vectors: DataFrame, threshold: float = 0.9, least_shards: int = 8, shard_size: int = 200_000
) -> DataFrame:
    """Link embeddings whose cosine is ``threshold`` or more, and group them.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row per vector:
    ``n_links``, how many other vectors it links to directly, ``component_id``,
    the smallest id reachable over links, and ``kept``, true for that vector.
    Vectors that are NULL, empty or zero or hold NULL or non-finite numbers
    link with nothing; vectors of different lengths do not link. Equal
    vectors are searched for once. Rows without an id are left out, and of
    rows that repeat an id one counts.

    A shard holds ``shard_size`` vectors at most on average, and there are at
    least ``least_shards`` so that small inputs use the cluster too.
    """
    rows = (
        vectors.where(F.col("vec_id").isNotNull())
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x"))
        .groupBy("vec_id")
        .agg(F.min("x").alias("x"))
    )
    odd = F.exists("x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col("x").isNotNull() & ~F.coalesce(odd, F.lit(True)) & F.exists("x", lambda v: v != 0)
    alike = stored(
        rows.where(usable).groupBy("x").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vectors"
    )
    shards = max(least_shards, -(-alike.count() // shard_size))
    dealt = alike.select("vec_id", "copies", "x", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("own"), F.size("x").alias("size"))
    sent = dealt.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")).select(
        "size", "shard", F.lit(True).alias("asks"), "vec_id", "copies", "x"
    )
    members = dealt.select("size", F.col("own").cast("int").alias("shard"), F.lit(False).alias("asks"), "vec_id", "copies", "x")
    ordered = members.unionByName(sent).repartition(4 * shards, "size", "shard").sortWithinPartitions("size", "shard", "asks", "vec_id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, now, waiting = None, None, []
        for batch in batches:
            key = batch.column("size").to_numpy().astype(np.int64) << 32 | batch.column("shard").to_numpy() << 1
            key |= batch.column("asks").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(key, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(key)]):
                part, group, asks = batch.slice(a, b - a), key[a] >> 1, key[a] & 1
                ids, copies = part.column("vec_id").to_numpy(), part.column("copies").to_numpy()
                if not asks:
                    if group != now:
                        index, now, waiting = None, group, []
                    waiting.append((ids, copies, _unit(part.column("x"))))
                    continue
                if group != now:
                    continue  # no vector of this length lies in this shard
                if index is None:
                    index = ShardIndex(*(np.concatenate(c) for c in zip(*waiting)), threshold)
                    waiting = []
                queries = _unit(part.column("x"))
                for start in range(0, len(ids), 512):
                    own = ids[start : start + 512]
                    counts, edges = index.links(own, queries[start : start + 512])
                    some = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([*own[some].tolist(), *(e[0] for e in edges)], pa.int64()),
                            pa.array([*counts[some].tolist(), *(0 for _ in edges)], pa.int64()),
                            pa.array([*(None for _ in some), *(e[1] for e in edges)], pa.int64()),
                        ],
                        ["vec_id", "links", "other"],
                    )

    found = stored(ordered.mapInArrow(search, "vec_id long, links long, other long"), "vectors")
    components = connected_components(found.where(F.col("other").isNotNull()).select("vec_id", "other").distinct())
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = (
        alike.join(links, "vec_id", "left")
        .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "x",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    named = rows.join(groups, "x", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return named.withColumn("kept", F.col("vec_id") == F.col("component_id"))
