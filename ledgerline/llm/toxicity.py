"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its hashed terms: its words and their openings, so
that inflected forms share a term. Besides one weight per term the model
has a short vector per term, and each pair of terms in a text adds the
product of their vectors. It so learns pairs such as an insult beside the
name of a group, which separate weights cannot tell from either alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import Words, mix, slices, utf8

OPENINGS = (4, 5, 6)


def _row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each row's run; rows without values give 0."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[rows[1:]] - sums[rows[:-1]]


def text_terms(texts: pa.Array, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text, and the offsets of its terms.

    With ``among`` (sorted hashes), positions in it are returned and other
    terms are left out.
    """
    words = Words(*utf8(texts), letters=True)
    row = np.repeat(np.arange(len(texts)), np.diff(words.rows))
    long = words.end - words.start
    terms, rows = [words.hashes()], [row]
    for size in OPENINGS:
        has = long > size
        terms.append(mix(words.hashes(size)[has] + np.uint64(size)))
        rows.append(row[has])
    term, row = np.concatenate(terms), np.concatenate(rows)
    if among is not None:
        sieve = np.zeros(1 << 20, bool)
        sieve[among >> np.uint64(44)] = True
        near = sieve[term >> np.uint64(44)]
        term, row = term[near], row[near]
        at = np.minimum(np.searchsorted(among, term), len(among) - 1)
        known = among[at] == term if len(among) else np.zeros(len(term), bool)
        term, row = at[known], row[known]
    order = np.lexsort((term, row))
    term, row = term[order], row[order]
    first = np.ones(len(term), bool)
    first[1:] = (term[1:] != term[:-1]) | (row[1:] != row[:-1])
    return term[first], np.searchsorted(row[first], np.arange(len(texts) + 1))


@dataclass
class FactorizationMachine:
    """Weights, vectors and bias over a sorted list of hashed terms."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, at: np.ndarray, rows: np.ndarray) -> np.ndarray:
        v = self.vectors[at]
        pairs = (_row_sums(v, rows) ** 2 - _row_sums(v * v, rows)).sum(axis=1) / 2
        return self.bias + _row_sums(self.weights[at], rows) + pairs

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of the label for each text, NULL and empty ones included."""
        margin = self.margin(*text_terms(texts, self.terms))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(
    terms: np.ndarray,
    rows: np.ndarray,
    labels: np.ndarray,
    vocabulary: int = 1 << 10,
    least: int = 4,
    clear: float = 4.0,
    size: int = 6,
    epochs: int = 40,
    rate: float = 0.2,
    decay: float = 1e-5,
    seed: int = 11,
) -> FactorizationMachine:
    """Fit a machine to texts given as runs of hashed terms.

    The ``vocabulary`` terms whose rate differs most between the classes,
    among those in at least ``least`` texts and over ``clear`` standard
    errors away from the common rate, get weights and vectors;
    logistic loss is lowered by AdaGrad over shuffled batches.
    """
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    known, at, counts = np.unique(terms, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(labels)), np.diff(rows))
    hits = np.bincount(at, labels[row], len(known))
    pull = np.abs(hits - counts * share) / np.sqrt(counts * share * (1 - share))
    pull[counts < least] = 0
    chosen = np.sort(np.argsort(-pull, kind="stable")[:vocabulary])
    chosen = chosen[pull[chosen] > clear]
    place = np.full(len(known), -1)
    place[chosen] = np.arange(len(chosen))
    at = place[at]
    row, at = row[at >= 0], at[at >= 0]
    starts = np.searchsorted(row, np.arange(len(labels) + 1))
    model = FactorizationMachine(
        known[chosen], bias, np.zeros(len(chosen)), rng.normal(0, 0.01, (len(chosen), size))
    )
    if not len(chosen):
        return model
    seen_w, seen_v, seen_b = np.full(len(chosen), 1e-2), np.full((len(chosen), size), 1e-2), 1e-2
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for some in np.array_split(order, max(1, len(order) // 256)):
            sizes = starts[some + 1] - starts[some]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            own = np.repeat(np.arange(len(some)), sizes)
            x = at[np.repeat(starts[some] - bounds[:-1], sizes) + np.arange(bounds[-1])]
            error = 1 / (1 + np.exp(-np.clip(model.margin(x, bounds), -30, 30))) - labels[some]
            v = model.vectors[x]
            slope = error[own, None] * (_row_sums(v, bounds)[own] - v)
            used, into = np.unique(x, return_inverse=True)
            dw = np.bincount(into, error[own], len(used)) / len(some) + decay * model.weights[used]
            dv = np.stack([np.bincount(into, slope[:, k], len(used)) for k in range(size)], axis=1) / len(some)
            dv += decay * model.vectors[used]
            db = error.mean()
            seen_w[used] += dw * dw
            seen_v[used] += dv * dv
            seen_b += db * db
            model.weights[used] -= rate * dw / np.sqrt(seen_w[used])
            model.vectors[used] -= rate * dv / np.sqrt(seen_v[used])
            model.bias -= rate * db / np.sqrt(seen_b)
    return model


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 8_000) -> FactorizationMachine:
    """Fit the machine to labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; NULL labels are skipped and a
    document labelled more than once counts as toxic if any label says so.
    At most ``max_rows`` labelled documents are used, those whose ids hash
    lowest, so the model stays the same size and fits on one machine
    whatever the corpus. Without any label every text scores one half.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("_toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("_toxic", "text")

    def collect_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                terms, rows = text_terms(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(terms.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("_toxic").cast(pa.int32()), lists], ["toxic", "terms"])

    found = texts.mapInArrow(collect_terms, "toxic int, terms array<long>").toArrow().combine_chunks()
    if not found.num_rows:
        return FactorizationMachine(np.zeros(0, np.uint64), 0.0, np.zeros(0), np.zeros((0, 1)))
    lists = pa.concat_arrays(found.column("terms").chunks)
    terms = lists.flatten().to_numpy().view(np.uint64)
    rows = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    return fit(terms, rows, (found.column("toxic").to_numpy() > 0).astype(float))


def score_toxicity(documents: DataFrame, model: FactorizationMachine, column: str = "toxicity") -> DataFrame:
    """Add ``column`` (0 to 1) to ``documents``, reading each whole text.

    A NULL text scores like an empty one. A column of that name that is
    already there is replaced.
    """
    rows = documents.drop(column)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = rows.select("*", F.lit(0.0).alias(column)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = pa.array(shared.value.scores(part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, column])

    return rows.mapInArrow(score, schema)


def remove_toxic(documents: DataFrame, model: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """Keep the documents that score below ``threshold``, with their own columns."""
    score = "toxicity"
    while score in documents.columns:
        score += "_"
    return score_toxicity(documents, model, score).where(F.col(score) < threshold).select(*documents.columns)
