"""Embedding links against brute force, and chat snapshots on turns made up for the tests."""

import numpy as np

from ledgerline.llm.chat import render_conversations, whole_conversations
from ledgerline.llm.vectors import similar_vectors


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 24))
    x[300:420] = x[0] + 0.25 * rng.normal(size=(120, 24))
    x[500:520] = x[1]
    x[600:700] = x[2:102] * 3
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0] * 23 + [None], [1.0, 2.0]]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(1000 + k, v) for k, v in enumerate(odd)] + [(None, x[0].tolist())]
    got = {r["vec_id"]: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    label = np.arange(len(x))
    while True:
        new = np.where(links, label, len(x)).min(axis=1)
        if (new == label).all():
            break
        label = new
    assert len(got) == len(x) + len(odd)
    assert [got[k]["n_links"] for k in range(len(x))] == (links.sum(axis=1) - 1).tolist()
    assert [got[k]["component_id"] for k in range(len(x))] == label.tolist()
    assert all(got[1000 + k]["n_links"] == 0 and got[1000 + k]["kept"] for k in range(len(odd)))


def test_no_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_snapshots_collapse_into_the_longest(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    chats = {1: talk[:2], 2: talk, 3: talk[:3], 4: talk, 5: [("user", "other")], 6: talk[1:3]}
    rows = [(c, k, *t) for c, turns in chats.items() for k, t in enumerate(turns)] + [(None, 0, "user", "lost"), (5, 0, "user", "other")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert sorted(r["conv_id"] for r in whole_conversations(turns).collect()) == [2, 5, 6]
    text = {r["conv_id"]: r["text"] for r in render_conversations(turns).collect()}
    assert text[5] == "<|user|>\nother\n<|end|>\n" and text[2].endswith("<|unknown|>\nbye\n<|end|>\n")
    assert render_conversations(turns.limit(0)).count() == 0


def test_long_conversations_swallow_all_their_snapshots(spark):
    # One made-up conversation of 3,000 turns, logged again after every 500, and one that parts from it at the end.
    said = [(n, "user" if n % 2 else "assistant", f"turn {n}") for n in range(1, 3001)]
    rows = [(size, *turn) for size in range(500, 3001, 500) for turn in said[:size]]
    rows += [(1, *turn) for turn in said[:700]] + [(1, 701, "user", "something else")]
    got = {r["conv_id"]: r for r in whole_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert {k: r["n_turns"] for k, r in got.items()} == {1: 701, 3000: 3000}
    assert [tuple(t) for t in got[3000]["turns"]] == said
