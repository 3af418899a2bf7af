"""Byte-pair encoding as a stream: tokens leave as soon as no later text can change them.

Which token a word begins with depends on a limited stretch of it. How long
that stretch is follows from the merge list alone: a change at the end of
what has been read can only travel towards the start by merges of rising
rank, each of which moves it by the length of its left part. The longest
such chain is the lookahead. Words are read in windows of twice that
length; tokens that end before the lookahead begins are final, so a word of
any length is encoded in constant memory and in linear time.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import slices

_NEVER = 1 << 62
# Encoded words that are kept for reuse; the store starts anew when it is full.
_KEPT_WORDS = 1 << 20
_BREAK = b"\xff\xff\xff\xff"
# Words of ASCII and accented Latin letters need no normalising but for case, and split by these rules.
_PLAIN = re.compile("[!-~\u00c0-\u012f\u0131-\u017f]+")
_RUNS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u017f]+|[0-9]| |[^ 0-9a-z\u00df-\u00f6\u00f8-\u017f]+")


def sufficient_lookahead(merges: list[tuple[str, str]], sizes: dict[str, int]) -> int:
    """How many symbols after a token's end can still decide whether it stays.

    ``merges`` are in order of rank and ``sizes`` gives each part's length in
    symbols. A merge can carry a change on if its right part begins with the
    left part of an earlier merge that carried it; the lookahead is the
    greatest total length of left parts over all such chains.
    """
    begins: dict[str, str] = {}
    reach: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        if left not in sizes or right not in sizes:
            raise ValueError(f"a merge uses {left!r} or {right!r} before it is made")
        far, part = 0, right
        while part is not None:
            far = max(far, reach.get(part, 0))
            part = begins.get(part)
        reach[left] = max(reach.get(left, 0), sizes[left] + far)
        longest = max(longest, reach[left])
        begins[left + right] = left
        sizes[left + right] = sizes[left] + sizes[right]
    return longest


class Merger:
    """Merges the symbols of words by a tokenizer file's merge list.

    A word is a run of symbols, the last of which carries the word end.
    ``short`` words lie within one window and are merged many at a time;
    longer ones stream through windows.
    """

    short = 64

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str):
        made = {a + b for a, b in merges}
        self.lookahead = sufficient_lookahead(merges, {token: 1 for token in vocab if token not in made})
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges] + [_NEVER], np.int64)
        order = np.argsort(keys)
        self._pairs, self._ranks = keys[order], np.append(np.arange(len(merges)), _NEVER)[order]
        self._made = np.array([vocab[a + b] for a, b in merges] + [0])
        self._rank = dict(zip(keys.tolist(), range(len(merges))))
        self._size = {number: len(token.removesuffix(end)) for token, number in vocab.items()}
        # The byte-level alphabet: printable bytes stand for themselves, the others follow from U+0100.
        hidden = iter(range(256, 512))
        shown = [chr(k if k != 32 and chr(k).isprintable() else next(hidden)) for k in range(256)]
        self._inner = np.array([vocab[c] for c in shown])
        self._last = np.array([vocab[c + end] for c in shown])

    def merge(self, words: list[str]) -> list[bytes]:
        """The token ids of each word, as bytes of little-endian 32-bit numbers."""
        data = [word.encode() for word in words]
        sizes = np.array([len(x) for x in data])
        out = np.empty(len(words), object)
        low = 0
        for high in (8, 16, 32, self.short):
            some = np.flatnonzero((sizes > low) & (sizes <= high))
            low = high
            if len(some):
                out[some] = self._merge_short([data[k] for k in some.tolist()], sizes[some])
        for k in np.flatnonzero(sizes > self.short).tolist():
            out[k] = np.fromiter(self.stream(data[k]), "<u4").tobytes()
        return out.tolist()

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._ranks[at], _NEVER)

    def _merge_short(self, words: list[bytes], sizes: np.ndarray) -> list[bytes]:
        """Merge many words at once: in each step, every word's leftmost pair of lowest rank."""
        wide = int(sizes.max()) + 1
        row = np.repeat(np.arange(len(words)), sizes)
        flat = row * wide + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        symbols = np.frombuffer(b"".join(words), np.uint8)
        parts = np.full(len(words) * wide, -1)
        parts[flat] = self._inner[symbols]
        ends = np.arange(len(words)) * wide + sizes - 1
        parts[ends] = self._last[symbols[np.cumsum(sizes) - 1]]
        after, before = np.arange(1, len(parts) + 1), np.arange(-1, len(parts) - 1)
        ranks = np.full(len(parts), _NEVER)
        inner = np.setdiff1d(flat, ends, assume_unique=True)
        ranks[inner] = self._ranked(parts[inner], parts[inner + 1])
        table, rows = ranks.reshape(-1, wide), np.arange(len(words))
        while len(rows):
            at = rows * wide + table[rows].argmin(axis=1)
            going = ranks[at] != _NEVER
            rows, at = rows[going], at[going]
            gone = after[at]
            parts[at], parts[gone], ranks[gone] = self._made[ranks[at]], -1, _NEVER
            after[at] = after[gone]
            before[after[at]] = at
            for left in (at, before[at[at % wide > 0]]):
                right = parts[after[left]]
                ranks[left] = np.where(right >= 0, self._ranked(parts[left], np.maximum(right, 0)), _NEVER)
        kept = parts >= 0
        ids = parts[kept].astype("<u4").tobytes()
        stops = 4 * np.cumsum(kept.reshape(-1, wide).sum(axis=1))
        return [ids[a:b] for a, b in zip([0, *stops.tolist()], stops.tolist())]

    def stream(self, word: bytes) -> Iterator[int]:
        """The tokens of one word, each as soon as it is final."""
        window: list[int] = []
        at = 0
        while True:
            to = at + 2 * self.lookahead - len(window)
            window += self._inner[np.frombuffer(word[at : min(to, len(word) - 1)], np.uint8)].tolist()
            if to >= len(word):
                yield from self._merge_window([*window, int(self._last[word[-1]])])
                return
            at, size = to, 0
            for token in self._merge_window(list(window)):
                if size + self._size[token] > len(window) - self.lookahead:
                    break
                size += self._size[token]
                yield token
            window = window[size:]

    def _merge_window(self, parts: list[int]) -> list[int]:
        rank = self._rank.get
        ranks = [rank(a << 32 | b, _NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != _NEVER:
            k = ranks.index(best)
            new = int(self._made[best])
            parts[k : k + 2] = [new]
            del ranks[k]
            if k:
                ranks[k - 1] = rank(parts[k - 1] << 32 | new, _NEVER)
            if k < len(ranks):
                ranks[k] = rank(new << 32 | parts[k + 1], _NEVER)
        return parts


class TextDecoder:
    """Turns token ids into text piece by piece.

    Characters whose bytes are spread over tokens are held back until they
    are whole. ``pieces`` holds the bytes of every token, and ``between``
    what stands between two tokens.
    """

    def __init__(self, pieces: list[bytes], between: bytes = b""):
        self._pieces, self._between = pieces, between
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self._begun = False

    def feed(self, ids: Iterable[int]) -> str:
        data = self._between.join(map(self._pieces.__getitem__, ids))
        if data and self._begun:
            data = self._between + data
        self._begun = self._begun or bool(data)
        return self._utf8.decode(data)

    def finish(self) -> str:
        return self._utf8.decode(b"", True)


class Vocabulary:
    """A tokenizer file: how texts become ids and ids become text again.

    The file's model must merge bytes up to a marked word end, and its rules
    must drop white space, so that words can be encoded apart.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        rules, listed = Tokenizer.from_str(file), json.loads(file)
        model = listed["model"]
        self._normal, self._split = rules.normalizer, rules.pre_tokenizer
        if not model["end_of_word_suffix"] or [x for x, _ in self._split.pre_tokenize_str("a b")] != ["a", "b"]:
            raise ValueError("the vocabulary must mark word ends and drop white space")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._merger = Merger(model["vocab"], merges, model["end_of_word_suffix"])
        special = {t["content"]: t["id"] for t in listed["added_tokens"]}
        self._special = {name: number.to_bytes(4, "little") for name, number in special.items()}
        self._names = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._words = dict(self._special)
        self._runs: dict[str, bytes] = {" ": _BREAK}
        tokens = {**model["vocab"], **special}
        self._written = [b""] * (max(tokens.values()) + 1)
        for token, number in tokens.items():
            self._written[number] = token.encode()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as bytes of little-endian 32-bit numbers.

        The names of special tokens in a text are those tokens.
        """
        split = [self._split_words(text) for text in texts]
        new = list(filterfalse(self._words.__contains__, set(chain.from_iterable(split))))
        if new:
            if len(self._words) > _KEPT_WORDS:
                self._words, self._runs = dict(self._special), {" ": _BREAK}
                new = [word for word in set(chain.from_iterable(split)) if word not in self._special]
            self._learn(new)
        return [b"".join(map(self._words.__getitem__, words)) for words in split]

    def _split_words(self, text: str) -> list[str]:
        """The words of a text between white space, and special tokens."""
        if self._names and any(name in text for name in self._special):
            parts = self._names.split(text)
            return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else _words(part))]
        return _words(text)

    def _learn(self, words: list[str]) -> None:
        """Encode new words together and keep them."""
        plain = [word for word in words if _PLAIN.fullmatch(word)]
        runs = _RUNS.findall(" ".join(plain).lower())
        order = plain
        if len(plain) < len(words):
            other = [word for word in words if not _PLAIN.fullmatch(word)]
            order = plain + other
            for word in other:
                # The file's own rules give a run in the byte-level alphabet; its bytes are what is merged.
                normal = self._normal.normalize_str(word)
                found = self._split.pre_tokenize_str(normal)
                runs += [" "] * bool(runs or word is not other[0]) + [normal[a:b] for _, (a, b) in found]
        new = list(filterfalse(self._runs.__contains__, set(runs)))
        self._runs.update(zip(new, self._merger.merge(new)))
        self._words.update(zip(order, b"".join(map(self._runs.__getitem__, runs)).split(_BREAK)))

    def decode(self, ids: bytes, size: int = 1 << 16) -> str:
        """The tokens as the file writes them, one space apart, which is what a file without a decoder asks for."""
        decoder = TextDecoder(self._written, b" ")
        numbers = np.frombuffer(ids, "<u4")
        parts = [decoder.feed(numbers[k : k + size].tolist()) for k in range(0, len(numbers), size)]
        return "".join([*parts, decoder.finish()])


def _words(text: str) -> list[str]:
    """The words of a text between white space.

    Python also splits at four control characters that are not white space,
    so these are kept out of its way.
    """
    if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):
        return re.findall(r"(?:\S|[\x1c-\x1f])+", text)
    return text.split()


@cache
def vocabulary(file: str) -> Vocabulary:
    """The vocabulary of a tokenizer file's text, built once in each process."""
    return Vocabulary(file)


def read_vocabulary(folder: str | None = None) -> str:
    """The word-end vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(documents: DataFrame, file: str, decode: bool = False) -> DataFrame:
    """Encode the text of each row: ``doc_id``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers
    (``numpy.frombuffer(ids, "<u4")``); with ``decode``, ``decoded`` is the text
    they decode to. ``file`` is the text of the vocabulary file. Texts are
    encoded whole, one row in, one row out, repeated rows and NULL ids
    included; a NULL text reads as empty and has no tokens. Other columns are
    left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(shared.value)
        for batch in batches:
            for part in slices(batch):
                ids = known.encode([text or "" for text in part.column("text").to_pylist()])
                columns = [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                names = ["doc_id", "n_tokens", "ids"]
                if decode:
                    columns.append(pa.array([known.decode(x) for x in ids], pa.string()))
                    names.append("decoded")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids binary" + (", decoded string" if decode else "")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, schema)
