"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts come from all training documents. The most frequent words sit
in classes of equal size by rank; the others form one class per frequent
word opening. The network predicts the class of the next word and, for
frequent words, the word within its class; within the other classes words
follow their counts, with a share set aside for unseen ones. It is trained
on all training documents: each task back-propagates through windows of its
own texts, starting from shared weights that are averaged after each round.
The network's state is carried from window to window, so a document of any
length gets the probability of its whole text.
"""

from __future__ import annotations

import copy
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import Words, slices, stored, utf8

END = np.uint64(0x0E0F)  # stands for the end of a text among the word hashes
_OPENING = 2
_DISCOUNT = 0.5
_BLOCK = 256


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words of each text with an end after them, hashed openings, and the offsets."""
    words = Words(*utf8(texts))
    rows = words.rows + np.arange(len(words.rows))
    at = np.ones(rows[-1], bool)
    at[rows[1:] - 1] = False
    token, opening = np.full(len(at), END), np.full(len(at), END)
    token[at], opening[at] = words.hashes(), words.hashes(_OPENING)
    return token, opening, rows


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word occurs: ``word``, its ``opening``, and ``n``; ends count as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            token, opening = (np.concatenate(c) for c in zip(*held))
            found, first, n = np.unique(token, return_index=True, return_counts=True)
            columns = [found.view(np.int64), opening[first].view(np.int64), n]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "opening", "n"])

        for batch in batches:
            for part in slices(batch):
                held.append(text_tokens(part.column("text"))[:2])
                size += len(held[-1][0])
                if size > 2_000_000:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    counts = documents.select("text").mapInArrow(count, "word long, opening long, n long")
    return counts.groupBy("word").agg(F.min("opening").alias("opening"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Classes of words, and the counts of the frequent ones.

    ``words`` (sorted hashes), ``counts`` and ``places`` describe the listed
    words; a place is a frequent word's rank, or past those its class.
    ``openings`` are the sorted hashes that name the other classes; the last
    class takes any other opening. ``mass`` and ``unseen`` give, for each
    of these classes, its discounted count and its share for unseen words.
    """

    words: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    frequent: int
    class_size: int
    openings: np.ndarray
    mass: np.ndarray
    unseen: np.ndarray
    tokens: int
    distinct: int

    @property
    def head_classes(self) -> int:
        return -(-self.frequent // self.class_size)

    def opening_class(self, opening: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.openings, opening), max(len(self.openings) - 1, 0))
        return np.where(self.openings[at] == opening, at, len(self.openings)) if len(self.openings) else np.zeros(len(opening), int)

    def look_up(self, token: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token, and its count; -1 for words that are not listed."""
        at = np.minimum(np.searchsorted(self.words, token), len(self.words) - 1)
        listed = self.words[at] == token
        place, count = self.places[at], np.where(listed, self.counts[at], -1)
        place[~listed] = self.frequent + self.opening_class(opening[~listed])
        return place, count


def build_vocabulary(
    counts: DataFrame, frequent: int = 2_000, listed: int = 1 << 17, class_size: int = 50, openings: int = 96
) -> Vocabulary | None:
    """Choose classes from stored word counts. Only the ``listed`` top words are brought together."""
    total = counts.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    if not total["tokens"]:
        return None
    top = counts.orderBy(F.desc("n"), "word").limit(listed).toPandas()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    frequent = min(frequent, len(words))
    heads = [int(w) for w in top["word"][:frequent]]
    spark = counts.sparkSession
    rest = counts.join(F.broadcast(spark.createDataFrame([(w,) for w in heads], "word long")), "word", "left_anti")
    groups = (
        rest.groupBy("opening")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds"), F.sum((F.col("n") == 1).cast("long")).alias("once"))
        .orderBy(F.desc("n"), "opening")
    )
    named = groups.limit(openings).toPandas()
    sums = groups.agg(F.sum("n").alias("n"), F.sum("kinds").alias("kinds"), F.sum("once").alias("once")).first()
    left = [(sums[c] or 0) - int(named[c].sum()) for c in ("n", "kinds", "once")]
    order = np.argsort(named["opening"].to_numpy().astype(np.int64).view(np.uint64))
    mass, kinds, once = (np.append(named[c].to_numpy(float)[order], x) for c, x in zip(("n", "kinds", "once"), left))
    names = named["opening"].to_numpy().astype(np.int64).view(np.uint64)[order]
    out = Vocabulary(
        words, n, np.arange(len(words)), frequent, class_size, names,
        np.maximum(mass - _DISCOUNT * kinds, _DISCOUNT), (once + 0.5) / (mass + 1), total["tokens"], total["distinct"],
    )
    out.places[frequent:] = frequent + out.opening_class(top["opening"].to_numpy().view(np.uint64)[frequent:])
    order = np.argsort(words)
    out.words, out.counts, out.places = words[order], n[order], out.places[order]
    return out


def _lanes(rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts end to end in up to ``most`` lanes of similar length.

    Returns the token at each step (rows) of each lane (columns), -1 past a
    lane's end, and whether a text starts there. Longer lanes come first.
    """
    sizes = np.diff(rows)
    loads = [(0, k) for k in range(min(most, len(sizes)))]
    parts: list[list[int]] = [[] for _ in loads]
    for k in np.argsort(-sizes, kind="stable").tolist():
        load, lane = heapq.heappop(loads)
        parts[lane].append(k)
        heapq.heappush(loads, (load + int(sizes[k]), lane))
    parts = [parts[lane] for _, lane in sorted(loads, reverse=True)]
    at = np.full((max(load for load, _ in loads), len(parts)), -1, np.int64)
    starts = np.zeros(at.shape, bool)
    for lane, texts in enumerate(parts):
        order = np.concatenate([np.arange(rows[k], rows[k + 1]) for k in texts])
        at[: len(order), lane] = order
        starts[np.concatenate([[0], np.cumsum(sizes[texts])[:-1]]), lane] = True
    return at, starts


class RecurrentModel:
    """A gated recurrent unit whose output is factored into classes and words.

    The last row of the output weights is their bias. Working arrays keep
    the lanes or tokens side by side in memory, units one after another.
    """

    def __init__(self, vocabulary: Vocabulary, mass: np.ndarray, size: int = 16, seed: int = 3):
        """``mass`` holds the count of each place: frequent words, then the other classes."""
        rng, v = np.random.default_rng(seed), vocabulary
        self.size, self.frequent, self.class_size, self.heads = size, v.frequent, v.class_size, v.head_classes
        words = np.zeros(self.heads * v.class_size)
        words[: v.frequent] = mass[: v.frequent]
        classes = np.concatenate([words.reshape(self.heads, -1).sum(axis=1), mass[v.frequent :]])
        class_bias = np.log((classes + 0.5) / (classes + 0.5).sum())
        word_bias = np.where(words > 0, np.log(np.maximum(words, 1)), -1e4).reshape(self.heads, 1, -1)
        # Output weights are not zero, since input vectors would then learn nothing from the first window.
        weights = {
            "inputs": rng.normal(0, 0.1, (len(mass), 3 * size)),
            "state": rng.normal(0, size**-0.5, (size, 3 * size)),
            "classes": np.vstack([rng.normal(0, 0.01, (size, len(classes))), class_bias]),
            "words": np.concatenate([rng.normal(0, 0.01, (self.heads, size, v.class_size)), word_bias], axis=1),
        }
        self.weights = {k: x.astype(np.float32) for k, x in weights.items()}
        self.mean, self.spread = ({k: np.zeros_like(x) for k, x in self.weights.items()} for _ in range(2))
        self.turns = 0.0

    def state(self) -> np.ndarray:
        """All that training changes, as one row of numbers that can be averaged."""
        parts = [x.ravel() for group in (self.weights, self.mean, self.spread) for x in group.values()]
        return np.concatenate([np.array([self.turns], np.float32), *parts])

    def restore(self, state: np.ndarray) -> None:
        """Take over what ``state`` gave."""
        self.turns, at = float(state[0]), 1
        for group in (self.weights, self.mean, self.spread):
            for k, x in group.items():
                group[k] = state[at : at + x.size].astype(np.float32).reshape(x.shape)
                at += x.size

    def _advance(self, h: np.ndarray, a: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after ``h`` and words with the input vectors ``a``, and what its slopes need."""
        n, u = self.size, (self.weights["state"].T @ h.T).T
        gates = a[:, : 2 * n] + u[:, : 2 * n]
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        keep, reset, inner = gates[:, :n], gates[:, n:], u[:, 2 * n :]
        new = reset * inner
        new += a[:, 2 * n :]
        np.tanh(new, out=new)
        after = h - new
        after *= keep
        after += new
        return after, keep, reset, new, inner

    def _outputs(self, h: np.ndarray, place: np.ndarray, slopes: dict[str, np.ndarray] | None = None):
        """Natural log chance of each place after state ``h``; with ``slopes``, also the loss's slope in ``h``."""
        classes, words = self.weights["classes"], self.weights["words"]
        # Blocks of tokens, the last one filled up with zeros: small matrix products need no packing.
        n, blocks = len(place), np.zeros((-(-len(place) // _BLOCK), _BLOCK, self.size + 1), h.dtype)
        states = blocks.reshape(-1, self.size + 1)[:n]
        states[:, :-1], states[:, -1] = h, 1
        target = np.where(place < self.frequent, place // self.class_size, place - self.frequent + self.heads)
        logits = blocks @ classes
        out, total = _log_softmax(logits.reshape(-1, classes.shape[1])[:n], target, _moderate(classes))
        back = None
        if slopes is not None:
            plain = states.copy()
            states /= total[:, None]
            slopes["classes"] = (blocks.transpose(0, 2, 1) @ logits).sum(axis=0)
            back = (logits @ classes[:-1].T).reshape(-1, self.size)[:n] / total[:, None]
            states = plain
        order = np.argsort(target.astype(np.min_scalar_type(classes.shape[1])), kind="stable")
        bounds = np.searchsorted(target[order], np.arange(self.heads + 1)).tolist()
        order = order[: bounds[-1]]
        spans = [(k, slice(*ends)) for k, ends in enumerate(zip(bounds, bounds[1:])) if ends[0] < ends[1]]
        states, logits = states[order], np.empty((len(order), self.class_size), logits.dtype)
        for k, span in spans:
            np.matmul(states[span], words[k], out=logits[span])
        inner, total = _log_softmax(logits, place[order] - target[order] * self.class_size, _moderate(words))
        out[order] += inner
        if slopes is not None:
            states /= total[:, None]
            slopes["words"], inner = np.zeros_like(words), np.empty((len(order), self.size), logits.dtype)
            for k, span in spans:
                np.matmul(states[span].T, logits[span], out=slopes["words"][k])
                np.matmul(logits[span], words[k, :-1].T, out=inner[span])
            back[order] += inner / total[:, None]
        return out, back

    def log_chances(self, place: np.ndarray, rows: np.ndarray, at_once: int = 4096, lanes: int = 384) -> np.ndarray:
        """Natural log chance of each token's place, given all before it in its text.

        Windows get longer as texts end, so that each holds about ``at_once`` tokens.
        """
        at, starts = _lanes(rows, lanes)
        out = np.zeros(len(place))
        h, first = np.zeros((self.size, at.shape[1]), np.float32), 0
        while first < len(at):
            going = np.count_nonzero(at[first] >= 0)
            window = slice(first, first + max(at_once // going, 1))
            part, goes_on = at[window, :going], (~starts[window, :going]).astype(np.float32)
            x, real, h = place[part], np.flatnonzero(part >= 0), h[:, :going]
            inputs = self._inputs(x)
            before = np.empty((self.size, *part.shape), np.float32)
            for t in range(len(part)):
                np.multiply(h, goes_on[t], out=before[:, t])
                h = self._advance(before[:, t].T, inputs[t].T)[0].T
            out[part.ravel()[real]] = self._outputs(before.reshape(self.size, -1)[:, real].T, x.ravel()[real])[0]
            first = window.stop
        return out

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        """Input vectors of the places ``x``, by step, unit and lane."""
        return np.ascontiguousarray(self.weights["inputs"][x].transpose(0, 2, 1))

    def slopes(
        self, x: np.ndarray, fresh: np.ndarray, real: np.ndarray, h: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Slopes of the summed loss over one window, the places that occur in it, and the state after it.

        ``x`` holds the places by step and lane, ``fresh`` whether a text
        starts there, ``real`` whether there is a token, ``h`` the lanes'
        states before. Input vectors get slopes only for the places that occur.
        """
        n, w, inputs, kept = self.size, self.weights, self._inputs(x), []
        before, old = np.empty((n, *x.shape), np.float32), (~fresh).astype(np.float32)
        for t in range(len(x)):
            np.multiply(h.T, old[t], out=before[:, t])
            h, *inner = self._advance(before[:, t].T, inputs[t].T)
            kept.append([part.T for part in inner])
        out: dict[str, np.ndarray] = {}
        back, filled = np.zeros((x.size, n), np.float32), np.flatnonzero(real)
        back[filled] = self._outputs(before.reshape(n, -1)[:, filled].T, x.ravel()[filled], out)[1]
        back = np.ascontiguousarray(back.T).reshape(before.shape)
        keep, reset, new, inner = (np.stack(parts, axis=1) for parts in zip(*kept))
        by_new = (1 - keep) * (1 - new * new)
        by_keep = (before - new) * keep * (1 - keep)
        by_reset = inner * reset * (1 - reset)
        goes_on = old * real
        into, d_new = np.empty((3 * n, *x.shape), np.float32), np.empty_like(before)
        later = np.zeros((n, x.shape[1]), np.float32)
        for t in reversed(range(len(x))):
            np.multiply(later, by_new[:, t], out=d_new[:, t])
            np.multiply(later, by_keep[:, t], out=into[:n, t])
            np.multiply(d_new[:, t], by_reset[:, t], out=into[n : 2 * n, t])
            np.multiply(d_new[:, t], reset[:, t], out=into[2 * n :, t])
            later *= keep[:, t]
            later += w["state"] @ into[:, t]
            later += back[:, t]
            later *= goes_on[t]
        out["state"] = before.reshape(n, -1) @ into.reshape(3 * n, -1).T
        into[2 * n :] = d_new  # the reset gate weakens what comes from the state, not from the input
        order = np.argsort(x.ravel().astype(np.min_scalar_type(len(w["inputs"]))), kind="stable")
        seen, first = np.unique(x.ravel()[order], return_index=True)
        out["inputs"] = np.add.reduceat(into.reshape(3 * n, -1).T[order], first)
        return out, seen, h

    def train(self, place: np.ndarray, rows: np.ndarray, rate: float = 0.02, window: int = 16, lanes: int = 160, piece: int = 1024) -> None:
        """Go through the texts once, lowering the loss by Adam; slopes stop at a window's start, states do not.

        Input vectors move only in windows in which their words occur. Texts
        of more than ``piece`` tokens are learned in parts of that length side
        by side, each from an empty state.
        """
        long = np.flatnonzero(np.diff(rows) > piece)
        rows = np.unique(np.concatenate([rows, *(np.arange(rows[k], rows[k + 1], piece) for k in long)]))
        at, starts = _lanes(rows, lanes)
        h = np.zeros((at.shape[1], self.size), np.float32)
        for first in range(0, len(at), window):
            going = np.count_nonzero(at[first] >= 0)
            part, fresh = at[first : first + window, :going], starts[first : first + window, :going]
            real = part >= 0
            slopes, seen, h = self.slopes(place[part], fresh, real, h[:going])
            self.turns += 1
            step, tokens = rate / (1 - 0.9**self.turns), int(real.sum())
            for k, slope in slopes.items():
                rows_of = seen if k == "inputs" else slice(None)
                slope /= tokens
                mean, spread = self.mean[k][rows_of], self.spread[k][rows_of]
                mean += 0.1 * (slope - mean)
                slope *= slope
                slope -= spread
                slope *= 0.01
                spread += slope
                self.mean[k][rows_of], self.spread[k][rows_of] = mean, spread
                size = np.sqrt(spread / (1 - 0.99**self.turns))
                size += 1e-8
                self.weights[k][rows_of] -= step * mean / size


def _moderate(weights: np.ndarray) -> bool:
    """Whether the chances of some word in each class, and their sum, stay within the range of floats.

    States lie between -1 and 1, so weights bound how far a logit can be from its bias, the last row.
    """
    bias, reach = weights[..., -1, :], np.abs(weights[..., :-1, :]).sum(axis=-2)
    return bool((bias + reach).max() < 75 and (bias - reach).max(axis=-1).min() > -75)


def _log_softmax(logits: np.ndarray, target: np.ndarray, moderate: bool) -> tuple[np.ndarray, np.ndarray]:
    """Natural log chance of each row's target column, and the rows' totals.

    ``logits`` become the loss's slopes in them, times the total of their row.
    """
    own = np.arange(len(target))
    if not moderate:
        logits -= logits.max(axis=1, keepdims=True)
    picked = logits[own, target]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], logits.dtype)
    logits[own, target] -= total
    return picked - np.log(total), total


def fit_recurrent(training: DataFrame, vocabulary: Vocabulary, rounds: int = 4, task_tokens: int = 1_000_000) -> RecurrentModel:
    """Train the network on all texts, in ``rounds`` after each of which the tasks' weights are averaged.

    Every corpus is gone through once, a part of it in each round. A task
    gets about ``task_tokens`` at least, so that its weights can settle.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                token, opening, rows = text_tokens(part.column("text"))
                places = vocabulary.look_up(token, opening)[0].astype(np.int32)
                ends = pa.py_buffer((rows * places.itemsize).astype(np.int32))
                packed = pa.Array.from_buffers(pa.binary(), len(rows) - 1, [None, ends, pa.py_buffer(places)])
                yield pa.RecordBatch.from_arrays([part.column("hash"), packed], ["hash", "places"])

    texts = training.select(F.xxhash64("doc_id", "text").alias("hash"), F.coalesce("text", F.lit("")).alias("text"))
    placed = stored(texts.mapInArrow(place, "hash long, places binary"), "scoring")
    mass = np.zeros(vocabulary.frequent + len(vocabulary.mass))
    head = vocabulary.places < vocabulary.frequent
    mass[vocabulary.places[head]] = vocabulary.counts[head]
    mass[vocabulary.frequent :] = vocabulary.mass
    model = RecurrentModel(vocabulary, mass)
    tasks = vocabulary.tokens // task_tokens // rounds + 1
    for turn in range(rounds):
        shared = training.sparkSession.sparkContext.broadcast(model)
        share = placed.where(F.pmod("hash", F.lit(rounds)) == turn).select("places").coalesce(tasks)
        learned = share.mapInArrow(_learner(shared, 0.02 * (1 - 0.9 * (turn + 0.5) / rounds)), _LEARNED)
        # Averaged in steps of 32 states at most, until one is left.
        states = tasks
        while states > 1:
            states = -(-states // 32)
            learned = learned.repartition(states).mapInArrow(_averaged, _LEARNED)
        for row in learned.collect():
            model.restore(np.frombuffer(row["state"], np.float32))
    return model


_LEARNED = "tokens long, state binary"


def _learned(tokens: int, state: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([tokens], pa.int64()), pa.array([state.astype(np.float32).tobytes()], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["tokens", "state"])


def _learner(shared: Broadcast, rate: float, at_once: int = 500_000):
    """A task that trains the shared model on its own texts, about ``at_once`` tokens at a time."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, tokens, held, size = copy.deepcopy(shared.value), 0, [], 0

        def train() -> None:
            sizes = [len(places) for places in held]
            model.train(np.concatenate(held).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]), rate)

        for batch in batches:
            for places in batch.column("places"):
                held.append(np.frombuffer(places.as_buffer(), np.int32))
                size += len(held[-1])
                if size >= at_once:
                    train()
                    tokens, held, size = tokens + size, [], 0
        if size:
            train()
        if tokens + size:
            yield _learned(tokens + size, model.state())

    return learn


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of all states, each weighing as much as the tokens it was trained on."""
    total, tokens = 0.0, 0
    for batch in batches:
        for n, state in zip(batch.column("tokens").to_pylist(), batch.column("state")):
            total = total + n * np.frombuffer(state.as_py(), np.float32).astype(float)
            tokens += n
    if tokens:
        yield _learned(tokens, total / tokens)


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """Score every whole text, learning from the rows where ``training`` holds.

    Returns one row per row of ``documents``: ``doc_id``, ``n_tokens`` (words
    and the end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (each token on its own, by smoothed counts) and ``score``
    (the network's), both as log10 probabilities. A NULL text reads as empty.
    Without training rows ``score`` equals ``base_score``.

    Words outside the list that every task holds are counted per document
    and joined with the corpus counts; none of them is frequent, so no task
    gets many rows of one word.
    """
    spark = documents.sparkSession
    learned = documents.where(training)
    counts = stored(count_words(learned), "scoring")
    vocabulary = build_vocabulary(counts)
    model = fit_recurrent(learned, vocabulary) if vocabulary else None
    tokens, distinct = (vocabulary.tokens, vocabulary.distinct) if vocabulary else (0, 0)
    floor = tokens + 0.5 * (distinct + 1)
    shared = spark.sparkContext.broadcast((vocabulary, model))
    schema = (
        "doc_id long, n_tokens long, n_known long, base_score double, score double, "
        "others array<struct<word:long,class:int,n:int>>"
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        for batch in batches:
            for part in slices(batch, size=1 << 23):
                pieces = [text_tokens(p.column("text")) for p in slices(part)]
                token, opening = (np.concatenate(x) for x in list(zip(*pieces))[:2])
                sizes = np.concatenate([np.diff(p[2]) for p in pieces])
                rows = np.concatenate([[0], np.cumsum(sizes)])
                row = np.repeat(np.arange(len(sizes)), sizes)
                if vocabulary is None:
                    base = model_score = sizes * np.log10(0.5 / floor)
                    empty = pa.array([[]] * len(sizes), pa.list_(pa.struct([("word", pa.int64()), ("class", pa.int32()), ("n", pa.int32())])))
                    known, others = np.zeros(len(sizes), np.int64), empty
                else:
                    place, count = vocabulary.look_up(token, opening)
                    chance = model.log_chances(place, rows) / np.log(10)
                    rare = np.maximum(place - vocabulary.frequent, 0)
                    share = (1 - vocabulary.unseen) / vocabulary.mass
                    within = (place >= vocabulary.frequent) & (count > 0)
                    chance[within] += np.log10((count[within] - _DISCOUNT) * share[rare[within]])
                    found = count > 0
                    known = np.bincount(row[found], minlength=len(sizes))
                    base = np.bincount(row[found], np.log10((count[found] + 0.5) / floor), len(sizes))
                    model_score = np.bincount(row, chance, len(sizes))
                    left = np.flatnonzero(~found)
                    order = left[np.lexsort((token[left], row[left]))]
                    new = np.ones(len(order), bool)
                    new[1:] = (token[order][1:] != token[order][:-1]) | (row[order][1:] != row[order][:-1])
                    first = np.flatnonzero(new)
                    times = np.diff([*first, len(order)]) if len(order) else first
                    one = order[first]
                    values = pa.StructArray.from_arrays(
                        [pa.array(token[one].view(np.int64)), pa.array(rare[one], pa.int32()), pa.array(times, pa.int32())],
                        ["word", "class", "n"],
                    )
                    ends = np.searchsorted(row[one], np.arange(len(sizes) + 1))
                    others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                columns = [part.column("doc_id"), pa.array(sizes), pa.array(known), pa.array(base), pa.array(model_score), others]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score", "others"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id())
    names = ["doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"]
    if vocabulary is None:
        return scored.select(*names)
    ready = stored(scored, "scoring")
    table = F.array(*[F.struct(F.lit(float(m)).alias("mass"), F.lit(float(u)).alias("unseen")) for m, u in zip(vocabulary.mass, vocabulary.unseen)])
    group, n = F.element_at(table, F.col("class") + 1), F.coalesce("count", F.lit(0))
    within = F.when(n > 0, (1 - group["unseen"]) * (n - _DISCOUNT) / group["mass"]).otherwise(group["unseen"])
    rest = (
        ready.select("row", F.inline("others"))
        .join(counts.select("word", F.col("n").alias("count")), "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(n > 0, F.col("n")).otherwise(0)).alias("more_known"),
            F.sum(F.col("n") * F.log10((n + 0.5) / floor)).alias("more_base"),
            F.sum(F.col("n") * F.log10(within)).alias("more_score"),
        )
    )
    both = ready.drop("others").join(rest, "row", "left")
    for name, more in (("n_known", "more_known"), ("base_score", "more_base"), ("score", "more_score")):
        both = both.withColumn(name, F.col(name) + F.coalesce(more, F.lit(0)))
    return both.select(*names)
