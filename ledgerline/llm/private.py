"""Personal data in texts: fixed patterns, and a classifier taught by labelers that vote.

E-mail addresses, IP addresses, card and phone numbers follow fixed rules.
Credentials have no fixed form, so three weak labelers vote on each
candidate: a pattern (does it look like random characters?), a gazetteer
(does a word such as "password" stand before it?) and its context (is it
being assigned?). Expectation-maximisation estimates from all votes how
far each labeler can be trusted, and the resulting soft labels train a
logistic classifier on the candidates' features, which decides.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import slices, stored

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

# Words that announce a credential.
CREDENTIAL_WORDS = frozenset(
    "password passwd passphrase pwd secret token credential credentials apikey api_key access_key secret_key auth".split()
)

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[0-9+/_-]*+[A-Za-z])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9_+/-]{12,}+(?![@.]\w)")
_BEFORE = re.compile(r"""([A-Za-z_]*)(["']?\s?[=:]\s?["']?|\s["']?|["']?)\Z""")
_DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    """Whether a digit string passes the check-digit rule of payment cards."""
    total = 0
    for k, c in enumerate(reversed(digits)):
        n = int(c) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind number, start and end of every span that the fixed rules find.

    Spans of one kind are leftmost and do not overlap; a match that breaks
    its kind's rule is dropped without looking inside it again.
    """
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            free = match.end()
            found.append((0, start, free))
        else:
            free = at + 1
        at = text.find("@", free)
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p) <= 255 or int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split(".")):
            found.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, m.start(), m.end()))
    return found


def candidates(text: str) -> list[tuple[int, int, int]]:
    """Start, end and features of every run that might be a credential.

    The low three bits hold the labelers' votes (pattern, gazetteer,
    context), the others features that only the classifier sees.
    """
    found = []
    if not _DIGIT.search(text):
        return found
    for m in _CANDIDATE.finditer(text):
        value = m[0]
        before = _BEFORE.search(text, max(0, m.start() - 24), m.start())
        digits = sum(c.isdigit() for c in value)
        turns = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
        assigned = "=" in before[2] or ":" in before[2]
        votes = (turns >= 4) | (before[1].lower() in CREDENTIAL_WORDS) << 1 | assigned << 2
        features = (len(value) >= 16) | (4 * digits >= len(value)) << 1 | ('"' in before[2] or "'" in before[2]) << 2
        found.append((m.start(), m.end(), votes | features << 3))
    return found


def labeler_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each vote pattern marks a true span, and each labeler's reliability.

    ``votes`` has a row per pattern and a column per labeler, ``counts`` how
    often each pattern occurs. Labelers are taken to err independently. The
    reliabilities are two rows: how often a labeler votes for a true span
    and for a false one.
    """
    chance = 0.05 + 0.9 * (votes.mean(axis=1) > 0.5)
    for _ in range(rounds):
        weights = np.stack([chance, 1 - chance]) * counts
        rate = (weights @ votes + 1) / (weights.sum(axis=1, keepdims=True) + 2)
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        log = votes @ np.log(rate).T + (1 - votes) @ np.log(1 - rate).T + np.log(prior)
        chance = 1 / (1 + np.exp(np.clip(log[:, 1] - log[:, 0], -50, 50)))
    return chance, rate


def fit_classifier(patterns: dict[int, int], rounds: int = 500) -> frozenset[int]:
    """The feature codes that the trained classifier takes for credentials.

    ``patterns`` counts the candidates of the whole corpus by feature code;
    there are at most 64 codes, so the corpus may have any size.
    """
    if not patterns:
        return frozenset()
    codes = np.array(sorted(patterns))
    counts = np.array([patterns[c] for c in codes.tolist()], float)
    bits = (codes[:, None] >> np.arange(6) & 1).astype(float)
    soft, _ = labeler_posteriors(bits[:, :3], counts)
    x = np.column_stack([bits, np.ones(len(bits))])
    share, weights = counts / counts.sum(), np.zeros(x.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-x @ weights))
        curve = (x * (share * guess * (1 - guess))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(curve, x.T @ (share * (soft - guess)) - 1e-3 * weights)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return frozenset(codes[x @ weights > 0].tolist())


_FOUND = "doc_id long, fixed array<struct<kind:int,start:int,end:int>>, maybe array<struct<start:int,end:int,code:int>>"


def find_candidates(documents: DataFrame) -> DataFrame:
    """Fixed spans and credential candidates of each whole text; NULL reads as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fixed_type = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        maybe_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("code", pa.int32())]))
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            fixed = [[dict(zip(("kind", "start", "end"), s)) for s in fixed_spans(t)] for t in texts]
            maybe = [[dict(zip(("start", "end", "code"), s)) for s in candidates(t)] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(fixed, fixed_type), pa.array(maybe, maybe_type)], ["doc_id", "fixed", "maybe"]
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, _FOUND)


def learn_credentials(found: DataFrame) -> frozenset[int]:
    """Train the span classifier on the candidates of all documents."""
    counts = found.select(F.explode("maybe.code").alias("code")).groupBy("code").count().collect()
    return fit_classifier({r["code"]: r["count"] for r in counts})


def _free(start: int, end: int, taken: list[tuple[int, int, int]]) -> bool:
    return all(end <= a or b <= start for _, a, b in taken)


def personal_data(documents: DataFrame) -> DataFrame:
    """All personal-data spans of each document.

    Returns ``doc_id``, the number of spans of each fixed kind and of
    credentials, and ``spans``: ``kind:start:end`` by kind then start, in
    code points with the end exclusive. ``base_sha256`` is the hash of the
    same list without credentials. A candidate that touches a fixed span is
    left to that span.
    """
    found = stored(find_candidates(documents), "personal-data")
    accepted = learn_credentials(found)
    names = [f"n_{k}" for k in (*KINDS, SECRET)]
    schema = "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", base_sha256 string, spans string"

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hashes, lists = [], [], []
            for fixed, maybe in zip(batch.column("fixed").to_pylist(), batch.column("maybe").to_pylist()):
                spans = sorted((s["kind"], s["start"], s["end"]) for s in fixed)
                secrets = [
                    (s["start"], s["end"]) for s in maybe if s["code"] in accepted and _free(s["start"], s["end"], spans)
                ]
                base = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)
                counts.append([*(sum(s[0] == k for s in spans) for k in range(len(KINDS))), len(secrets)])
                hashes.append(hashlib.sha256(base.encode()).hexdigest())
                lists.append(",".join([*filter(None, [base]), *(f"{SECRET}:{a}:{b}" for a, b in secrets)]))
            columns = [pa.array(c, pa.int64()) for c in zip(*counts)] or [pa.array([], pa.int64())] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns, pa.array(hashes, pa.string()), pa.array(lists, pa.string())],
                ["doc_id", *names, "base_sha256", "spans"],
            )

    return found.mapInArrow(report, schema)


def masked(text: str, accepted: frozenset[int]) -> str:
    """``text`` with each personal-data span replaced by its kind in angle brackets.

    Spans that overlap are replaced together, under the kind of the first.
    """
    spans = fixed_spans(text)
    spans += [(len(KINDS), a, b) for a, b, code in candidates(text) if code in accepted and _free(a, b, spans)]
    out, at, covered = [], 0, -1
    for kind, start, end in sorted(spans, key=lambda s: (s[1], s[0])):
        if start >= covered:
            out += [text[at:start], f"<{(*KINDS, SECRET)[kind].upper()}>"]
        at = covered = max(covered, end)
    return "".join([*out, text[at:]])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by placeholders, keeping every document and column.

    ``n_chars``, where there is one, is counted anew for texts that change.
    """
    accepted = learn_credentials(find_candidates(documents))
    schema = documents.schema

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=1 << 22):
                old = part.column("text").to_pylist()
                new = [t if t is None else masked(t, accepted) for t in old]
                columns = dict(zip(part.schema.names, part.columns))
                columns["text"] = pa.array(new, columns["text"].type)
                if "n_chars" in columns:
                    kept = columns["n_chars"].to_pylist()
                    sizes = [n if a == b else len(b) for n, a, b in zip(kept, old, new)]
                    columns["n_chars"] = pa.array(sizes, columns["n_chars"].type)
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return documents.mapInArrow(mask, schema)
