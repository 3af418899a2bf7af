"""The prefix trie against a plain dictionary of prefixes, on conversations made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerline.llm.prefixes import RangeMinimum, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_trie(chats):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])
        ends[turns].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        words = len(node[-1][1].split()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * words
    return sorted(
        (
            min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
            hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest(),
        )
        for p, m in members.items()
    )


def found(trie):
    return sorted(tuple(-1 if v is None else v for v in row) for row in trie.collect())


def rows(chats):
    return [(conv, k, role, text) for conv, turns in chats.items() for k, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("run_turns", [150, 1 << 20])
def test_random_conversations(spark, run_turns):
    rng = random.Random(run_turns)
    said = [("user", "a b"), ("user", "c"), ("bot", "a  b c"), ("bot", "")]
    chats = {k * 3000 - 9000: tuple(rng.choices(said, k=rng.choice([0, 1, 2, 3, 7]))) for k in range(300)}
    chats |= {10**7 + k: tuple(said[:3]) for k in range(200)}
    turns = spark.createDataFrame(rows(chats), SCHEMA).repartition(5)
    ids = spark.createDataFrame([(k,) for k in chats], "conv_id long")
    assert found(prefix_trie(turns, ids, run_turns)) == plain_trie(chats)


def test_one_long_conversation_and_its_openings(spark):
    talk = tuple(("user", f"turn {k}") for k in range(160))
    chats = {k: talk[: 20 * k] for k in range(1, 9)} | {20: talk[:70] + (("bot", "other"),)}
    got = found(prefix_trie(spark.createDataFrame(rows(chats), SCHEMA), run_turns=120))
    assert [r[:6] for r in got] == [r[:6] for r in plain_trie(chats)]


def test_odd_rows(spark):
    odd = [(1, None, None, "first"), (1, 0, "user", None), (2, 1, "", "first"), (None, 0, "user", "lost"), (3, 5, "x", "y"), (3, 5, "x", "y")]
    turns = spark.createDataFrame([(*r, "kept out") for r in odd], SCHEMA + ", path string")
    chats = {1: (("", "first"), ("user", "")), 2: (("", "first"),), 3: (("x", "y"), ("x", "y"))}
    assert found(prefix_trie(turns)) == plain_trie(chats)
    assert prefix_trie(turns.limit(0)).collect() == []


def test_range_minima():
    x = np.random.default_rng(2).integers(0, 6, 77)
    table = RangeMinimum(x)
    at = np.arange(len(x))
    for floor in range(7):
        right = [next((k for k in range(a, len(x)) if x[k] < floor), len(x)) for a in at]
        left = [next((k + 1 for k in reversed(range(a)) if x[k] < floor), 0) for a in at]
        assert table.reach_right(at, np.full(len(x), floor)).tolist() == right
        assert table.reach_left(at, np.full(len(x), floor)).tolist() == left
    assert all(table.minimum(np.array([a]), np.array([b]))[0] == x[a:b].min() for a in range(70) for b in range(a + 1, 77))
