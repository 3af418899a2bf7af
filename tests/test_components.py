"""Connected components against union-find, on chains built to be slow to label."""

import logging
import random

import pytest

from ledgerline.operators.components import connected_components


def _expected(links, vertices=()):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v in vertices:
        find(v)
    for a, b in links:
        if a is None or b is None:
            continue
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in list(parent)}


def _chain(ids):
    return list(zip(ids, ids[1:]))


def _shuffled():
    ids = list(range(201))
    random.Random(4).shuffle(ids)
    return ids


@pytest.mark.parametrize(
    "ids",
    [_shuffled(), [0, *range(2, 201), 1], list(range(201)), list(range(200, -1, -1))],
    ids=["shuffled", "smallest-at-both-ends", "rising", "falling"],
)
def test_long_chains_settle_in_few_rounds(spark, caplog, ids):
    links = _chain(ids)
    with caplog.at_level(logging.INFO, logger="ledgerline.operators.components"):
        got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == _expected(links)
    assert int(caplog.messages[-1].split()[-2]) <= 12


def test_stars_loners_repeats_and_nulls(spark):
    links = [("m", x) for x in "cdefgh"] + [("m", "c"), ("x", "x"), ("y", None), (None, "z"), ("b", "a")]
    loners = ["q", "m"]
    got = connected_components(
        spark.createDataFrame(links, "a string, b string"), spark.createDataFrame([(v,) for v in [*loners, None]], "v string")
    )
    expected = _expected(links, loners)
    assert dict(got.collect()) == {k: v for k, v in expected.items() if k != "x"}


def test_no_links(spark):
    empty = spark.createDataFrame([], "a long, b long")
    assert connected_components(empty).collect() == []
