"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes, with the
counts of the bytes that followed them. The code length of a text is what
an adaptive-order coder with these frozen counts would need: a byte seen
after the longest context costs its share there; otherwise the coder pays
for an escape and tries the context one byte shorter, down to an even
chance for any byte. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import slices, utf8

UNDETERMINED = "und"
_DEPTH = 3

# Letters in lower case, digits as one, and white space as a blank.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[48:58] = 48
_FOLD[[9, 10, 11, 12, 13]] = 32


def _folded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded bytes with three blanks before each row, and where the rows begin."""
    begins = offsets[:-1] + _DEPTH * np.arange(1, len(offsets))
    out = np.full(len(data) + _DEPTH * len(begins), 32, np.uint8)
    out[np.arange(len(data)) + np.repeat(begins - offsets[:-1], np.diff(offsets))] = _FOLD[data]
    return out, begins


def _grams(data: np.ndarray) -> np.ndarray:
    """Each byte with the three before it, as one number; the first three bytes have none."""
    x = data.astype(np.uint32)
    return x[:-3] << 24 | x[1:-2] << 16 | x[2:-1] << 8 | x[3:]


class ContextTrees:
    """Frozen context trees of several languages, scoring whole texts.

    ``counts`` maps each language to its byte quadruples and their counts;
    the shorter contexts follow from them by summing.
    """

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        # For each order: known grams, the cost of the last byte in each
        # language (NaN: not seen there), known contexts and their escape costs.
        self._seen: list[tuple[np.ndarray, np.ndarray]] = []
        self._escapes: list[tuple[np.ndarray, np.ndarray]] = []
        for order in range(_DEPTH + 1):
            mask = np.uint32((1 << 8 * (order + 1)) - 1)
            tables = []
            for name in self.languages:
                grams, n = counts[name]
                found, at = np.unique(grams & mask, return_inverse=True)
                tables.append((found, np.bincount(at, n)))
            known = np.unique(np.concatenate([t[0] for t in tables]))
            contexts = np.unique(known >> np.uint32(8))
            cost = np.full((len(known), len(tables)), np.nan)
            escape = np.zeros((len(contexts), len(tables)))
            for k, (grams, n) in enumerate(tables):
                context = np.searchsorted(contexts, grams >> np.uint32(8))
                total = np.bincount(context, n, len(contexts))
                kinds = np.bincount(context, minlength=len(contexts))
                cost[np.searchsorted(known, grams), k] = np.log2((total + kinds)[context] / n)
                had = kinds > 0
                escape[had, k] = np.log2((total[had] + kinds[had]) / kinds[had])
            self._seen.append((known, cost))
            self._escapes.append((contexts, escape))
        # Every known quadruple's full cost, found through the numbers of its two byte pairs.
        known = self._seen[_DEPTH][0]
        pairs = np.unique(np.concatenate([known >> np.uint32(16), known & np.uint32(0xFFFF)]))
        self._pair = np.zeros(1 << 16, np.int32)
        self._pair[pairs] = np.arange(1, len(pairs) + 1)
        self._width = len(pairs) + 1
        self._place = np.full(self._width**2, -1, np.int32)
        self._place[self._pair[known >> np.uint32(16)] * self._width + self._pair[known & np.uint32(0xFFFF)]] = np.arange(
            len(known)
        )
        self._cost = self._costs(known, _DEPTH)

    def _costs(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Bits for the last byte of each gram in every language, escapes included."""
        if order < 0:
            return np.full((len(grams), len(self.languages)), 8.0)
        grams = grams & np.uint32((1 << 8 * (order + 1)) - 1)
        known, cost = self._seen[order]
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        out = np.where((known[at] == grams)[:, None], cost[at], np.nan)
        rest = np.isnan(out).any(axis=1)
        if rest.any():
            contexts, escape = self._escapes[order]
            context = grams[rest] >> np.uint32(8)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            paid = np.where((contexts[at] == context)[:, None], escape[at], 0.0) + self._costs(grams[rest], order - 1)
            out[rest] = np.where(np.isnan(out[rest]), paid, out[rest])
        return out

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits for each whole text (rows) in each language (columns)."""
        data, offsets = utf8(texts)
        bits = np.zeros((len(texts), len(self.languages)))
        if not len(data):
            return bits
        folded, begins = _folded(data, offsets)
        pair = self._pair[folded[:-1].astype(np.uint16) << 8 | folded[1:]]
        at = self._place[pair[:-2] * self._width + pair[2:]]
        costs = self._cost[at]
        new = np.flatnonzero(at < 0)
        if len(new):
            x = folded.astype(np.uint32)
            costs[new] = self._costs(x[new] << 24 | x[new + 1] << 16 | x[new + 2] << 8 | x[new + 3], _DEPTH)
        sums = np.zeros((len(costs) + 1, len(self.languages)))
        np.cumsum(costs, axis=0, out=sums[1:])
        first = begins - _DEPTH
        return sums[first + np.diff(offsets)] - sums[first]


def fit_languages(documents: DataFrame, max_texts: int = 2_000) -> ContextTrees | None:
    """Learn context trees from ``text`` and ``lang``.

    Each language learns from at most ``max_texts`` whole texts. Its ids are
    dealt into parts of about 50 chosen texts, so that no task ranks a whole
    language, and those that hash lowest in each part are chosen. Rows with a
    NULL in either column are skipped. Returns None if nothing is left to
    learn from.
    """
    rows = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    parts = max(1, max_texts // 50)
    lowest = Window.partitionBy("lang", "_part").orderBy("_order", "doc_id")
    chosen = (
        rows.select(
            "doc_id",
            "lang",
            F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("_part"),
            F.xxhash64("doc_id", F.lit(parts)).alias("_order"),
        )
        .withColumn("_rank", F.row_number().over(lowest))
        .where(F.col("_rank") <= max_texts // parts)
        .select("doc_id", "lang")
        .distinct()
    )
    texts = rows.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("lang").unique():
                own = batch.filter(pa.compute.equal(batch.column("lang"), name))
                for part in slices(own, size=1 << 22):
                    data, begins = _folded(*utf8(part.column("text")))
                    grams = _grams(data)
                    inside = np.ones(len(grams), bool)
                    # Blanks put before the next text are not part of this one.
                    for back in range(1, _DEPTH + 1):
                        inside[begins[1:] - _DEPTH - back] = False
                    found, n = np.unique(grams[inside], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"],
                    )

    counted = texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    if table.empty:
        return None
    return ContextTrees(
        {name: (own["gram"].to_numpy(np.uint32), own["n"].to_numpy(float)) for name, own in table.groupby("lang")}
    )


def predict_language(documents: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to ``documents``.

    The score is the chance of the winning language given the code lengths,
    all languages being as likely beforehand. A text that is NULL or has no
    letter is ``und`` with score 0, and so is every text if ``trees`` is
    None. Columns of these names that are already there are replaced.
    """
    rows = documents.drop("lang_pred", "lang_score")
    if trees is None:
        return rows.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})
    shared = documents.sparkSession.sparkContext.broadcast(trees)
    out = rows.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages, object)
        for batch in batches:
            for part in slices(batch):
                bits = shared.value.code_lengths(part.column("text"))
                best = bits.argmin(axis=1)
                chance = 1 / np.exp2(np.minimum(bits.min(axis=1, keepdims=True) - bits, 0)).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[best], pa.string()), pa.array(chance)],
                    [*part.schema.names, "lang_pred", "lang_score"],
                )

    found = rows.mapInArrow(predict, out)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns(
        {
            "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED),
            "lang_score": F.when(lettered, F.col("lang_score")).otherwise(0.0),
        }
    )
