"""Mix sources to target weights, in fixed-length blocks of words.

Every source's documents are laid end to end and cut into blocks of equal
length. The mixture is a long row of slots, one block each, dealt over
output shards: each shard draws how many blocks it takes from each source,
and a slot finds its block through a pseudorandom permutation of its
source's block numbers. A source that is wanted more than once goes through
all its blocks before it repeats any.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import mix, slices, stored

BLOCK = 64
WORD = r"[^\x20\x09-\x0D]+"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class Source:
    """One source: its place in the order, its words, and the words wanted from it."""

    number: int
    name: str | None
    size: int
    target: float


def source_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> list[Source]:
    """Share ``share`` times all words among the sources by weight.

    Sources in order of their names (NULL last) take the weights in turn. No
    source gets over ``most`` times its own words; what is left over is
    shared again among the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, free, target = share * sum(sizes.values()), set(names), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > most * sizes[s]}
        for s in full or free:
            target[s] = most * sizes[s] if full else unit * weight[s]
        left -= sum(target[s] for s in full)
        free -= full or free
    return [Source(k, s, sizes[s], target[s]) for k, s in enumerate(names)]


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words, one row per id; rows without an id are left out.

    Of rows that repeat an id, the one with the smallest source and size counts.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "source", words.alias("size"))
    return rows.groupBy("doc_id").agg(F.min(F.struct("source", "size")).alias("row")).select("doc_id", "row.source", "row.size")


def source_blocks(sizes: DataFrame, sources: list[Source], chunks: int = 1024) -> DataFrame:
    """The pieces of each source's blocks: ``source_no``, ``block``, ``doc_id``, ``start`` and ``words``.

    Positions come from running totals in two steps, within ``chunks``
    parts of each source and over the parts, so no task sorts a whole source.
    """
    numbers = sizes.sparkSession.createDataFrame([(s.name, s.number) for s in sources], "name string, source_no int")
    rows = (
        sizes.where(F.col("size") > 0)
        .join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name")))
        .select("source_no", "doc_id", "size", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"))
    )
    part = Window.partitionBy("source_no", "chunk").orderBy("doc_id")
    whole = Window.partitionBy("source_no").orderBy("chunk")
    bases = rows.groupBy("source_no", "chunk").agg(F.sum("size").alias("total"))
    bases = bases.select("source_no", "chunk", (F.sum("total").over(whole) - F.col("total")).alias("base"))
    at = rows.withColumn("within", F.sum("size").over(part) - F.col("size")).join(bases, ["source_no", "chunk"])
    first = (F.col("base") + F.col("within")).alias("first")
    last = F.col("first") + F.col("size")
    return (
        at.select("source_no", "doc_id", "size", first)
        .select("*", F.explode(F.sequence(F.floor(F.col("first") / BLOCK), F.floor((last - 1) / BLOCK))).alias("block"))
        .select(
            "source_no",
            "block",
            "doc_id",
            (F.greatest(F.col("first"), F.col("block") * BLOCK) - F.col("first")).alias("start"),
            (F.least(last, (F.col("block") + 1) * BLOCK) - F.greatest(F.col("first"), F.col("block") * BLOCK)).alias("words"),
            (F.greatest(F.col("first"), F.col("block") * BLOCK) - F.col("block") * BLOCK).alias("place"),
        )
    )


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Pseudorandom permutation of 0 to ``size - 1``, applied to ``index``.

    Four Feistel rounds over the smallest even number of bits that holds
    ``size``; results outside the range go through again.
    """
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x = out[todo]
        left, right = x >> np.uint64(half), x & low
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) & low)
        out[todo] = x = left << np.uint64(half) | right
        todo = todo[x >= size]
    return out.astype(np.int64)


def shard_draw(slots: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many slots of each source one output shard takes, and how many the shards before it took.

    The draw is multinomial, on condition that all shards together take
    exactly ``slots``. Halves of the shards split what their parent got, with
    a seed of their own, so any shard's draw is found alone in a few steps.
    """
    low, high, have, before = 0, shards, slots.copy(), np.zeros_like(slots)
    while high - low > 1:
        middle = (low + high) // 2
        total = int(have.sum())
        here = total * (middle - low) // (high - low)
        rng = np.random.default_rng([seed, low, high])
        part, rest, room = np.zeros_like(have), total, here
        for k, n in enumerate(have.tolist()):
            rest -= n
            part[k] = _drawn(rng, n, rest, room)
            room -= part[k]
        if shard < middle:
            high, have = middle, part
        else:
            low, have, before = middle, have - part, before + part
    return have, before


def _drawn(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """A hypergeometric draw; counts too large for the generator use its normal limit."""
    if good + bad < 10**9:
        return int(rng.hypergeometric(good, bad, sample)) if sample else 0
    total = good + bad
    spread = (sample * (good / total) * (bad / total) * ((total - sample) / max(total - 1, 1))) ** 0.5
    return int(min(max(round(rng.normal(sample * good / total, spread)), sample - bad, 0), good, sample))


def mixture_slots(spark: SparkSession, sources: list[Source], seed: int = 17, shard_slots: int = 1 << 15) -> DataFrame:
    """All slots of the mixture: ``shard``, ``slot``, ``source_no``, ``block``, ``turn`` and ``limit``.

    ``turn`` counts the passes over the source; ``limit`` is how many words
    of the block are taken, all but in each source's last slot.
    """
    wanted = [(s, round(s.target)) for s in sources if s.size and round(s.target)]
    blocks = [-(-s.size // BLOCK) for s, _ in wanted]
    slots, last = [], []
    for (s, words), n in zip(wanted, blocks):
        turns, rest = divmod(words, s.size)
        slots.append(turns * n + -(-rest // BLOCK))
        last.append((rest - 1) % BLOCK + 1 if rest else BLOCK)
    counts = np.array(slots, np.int64)
    shards = int(counts.sum()) // shard_slots + 1
    numbers = [s.number for s, _ in wanted]

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"].tolist():
                taken, before = shard_draw(counts, shards, shard, seed)
                order = np.random.default_rng([seed, shard]).permutation(int(taken.sum()))
                done = 0
                for k, n in enumerate(taken.tolist()):
                    index = np.arange(before[k], before[k] + n)
                    turn, at = index // blocks[k], index % blocks[k]
                    block = np.zeros(n, np.int64)
                    for t in np.unique(turn):
                        own = turn == t
                        block[own] = permuted(at[own], blocks[k], numbers[k] * 1009 + int(t) + seed)
                    limit = np.where(index == slots[k] - 1, last[k], BLOCK)
                    yield pd.DataFrame(
                        {"shard": shard, "slot": order[done : done + n], "source_no": numbers[k], "block": block, "turn": turn, "limit": limit}
                    )
                    done += n

    ids = spark.range(0, shards, 1, min(shards, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return ids.mapInPandas(draw, "shard long, slot long, source_no int, block long, turn long, limit long")


@dataclass(frozen=True)
class Mixture:
    """A mixture of documents: their sizes, the plan for each source, and the pieces in their slots."""

    sizes: DataFrame
    sources: list[Source]
    pieces: DataFrame


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> Mixture:
    """Mix ``documents`` so that each source has its target number of words.

    ``pieces`` has a row for each run of a document's words in a slot:
    ``shard``, ``slot``, ``turn``, ``source_no``, ``doc_id``, ``start`` (in the document's
    words) and ``words``. The number of sources is taken to be small enough
    to list; documents are never brought to one place. Equal inputs give
    equal mixtures.
    """
    sizes = stored(document_sizes(documents), "mixing")
    totals = {r["source"]: r["n"] for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    sources = source_targets(totals, weights, share, most)
    # Slots are drawn from a few shard numbers, so Spark would take them for a small table and broadcast them.
    slots = mixture_slots(documents.sparkSession, sources).hint("merge")
    pieces = slots.join(source_blocks(sizes, sources), ["source_no", "block"]).withColumn(
        "words", F.least("words", F.col("limit") - F.col("place"))
    )
    columns = ["shard", "slot", "turn", "source_no", "doc_id", "start", "words"]
    return Mixture(sizes, sources, pieces.where(F.col("words") > 0).select(*columns))


def words_taken(mixture: Mixture) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mixture takes of it."""
    spark = mixture.sizes.sparkSession
    plan = spark.createDataFrame(
        [(s.name, s.size, float(s.target)) for s in mixture.sources], "name string, source_size long, target double"
    )
    taken = mixture.pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return (
        mixture.sizes.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
        .join(taken.hint("merge"), "doc_id", "left")
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mixed_documents(documents: DataFrame, **plan) -> DataFrame:
    """The mixture as documents, with the columns of ``documents``.

    A document appears once for each pass over its source that takes words
    of it, with the words taken in that pass: its whole text, or the taken
    runs of words joined by line breaks. ``n_chars`` is counted anew for
    cut texts. Documents of which nothing is taken, rows without an id and
    texts without words are not in the mixture. Rows that repeat an id are
    all taken alike, as far as their words go.
    """
    mixture = mix_sources(documents, **plan)
    runs = (
        mixture.pieces.groupBy("doc_id", "turn")
        .agg(F.sum("words").alias("_taken"), F.sort_array(F.collect_list(F.struct("start", "words"))).alias("_runs"))
        .hint("merge")
        .join(mixture.sizes.select("doc_id", "size"), "doc_id")
        .select("doc_id", F.when(F.col("_taken") < F.col("size"), F.col("_runs")).alias("_runs"))
    )
    columns = documents.columns
    rows = documents.where(F.col("doc_id").isNotNull())
    both = rows.join(runs.hint("merge"), "doc_id").select(*columns, "_runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").to_pylist()
                left = part.column("_runs").to_pylist()
                cut_rows = [runs is not None for runs in left]
                texts = [text if runs is None else taken_words(text or "", runs) for text, runs in zip(texts, left)]
                own = {name: part.column(name) for name in columns}
                own["text"] = pa.array(texts, part.schema.field("text").type)
                if "n_chars" in own:
                    sizes = pa.array([len(text or "") for text in texts]).cast(own["n_chars"].type)
                    own["n_chars"] = pc.if_else(pa.array(cut_rows), sizes, own["n_chars"])
                yield pa.RecordBatch.from_arrays(list(own.values()), list(own))

    return both.mapInArrow(cut, documents.schema)


def taken_words(text: str, runs) -> str:
    """The runs of words of ``text`` given by first word and number of words, neighbours joined up."""
    joined: list[list[int]] = []
    for run in runs:
        if joined and joined[-1][1] == run["start"]:
            joined[-1][1] += run["words"]
        else:
            joined.append([run["start"], run["start"] + run["words"]])
    spans = [m.span() for m in _WORD.finditer(text)]
    return "\n".join(text[spans[a][0] : spans[min(b, len(spans)) - 1][1]] for a, b in joined if a < len(spans))
