"""Trailing windows and consecutive pairs against brute force on made-up rows."""

import math
import random

import pytest

from ledgerline.operators.sequence import consecutive_pairs, trailing_totals


def _expected(rows, key, t, span):
    window = [v for k, tt, v in rows if k == key and t - span < tt <= t]
    values = [v for v in window if v is not None]
    if not values:
        return len(window), 0, None
    if any(math.isnan(v) for v in values) or (float("inf") in values and float("-inf") in values):
        total = float("nan")
    elif float("inf") in values:
        total = float("inf")
    elif float("-inf") in values:
        total = float("-inf")
    else:
        total = sum(values)
    return len(window), len(values), total


@pytest.mark.parametrize("span,grain", [(100, 10), (100, 100), (60, 1)])
def test_trailing_totals_brute_force(spark, span, grain):
    rng = random.Random(span + grain)
    specials = [float("nan"), float("inf"), float("-inf"), None]
    rows = []
    for i in range(600):
        key = rng.choice(["a", "b", None])
        t = rng.randint(0, 2000)
        v = rng.choice(specials) if rng.random() < 0.03 else round(rng.uniform(-50, 50), 2)
        rows.append((key, t, v))
    rows += [("a", 500, 1.0), ("a", 500, 2.0), ("a", 500 + span, 4.0), ("a", 500 - span, 8.0)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    got = trailing_totals(df, ["k"], "t", span, grain, "v").collect()
    assert len(got) == len(rows)
    for r in got:
        n, nv, total = _expected(rows, r["k"], r["t"], span)
        assert (r["_win_rows"], r["_win_values"]) == (n, nv)
        if total is None:
            assert r["_win_sum"] is None
        elif math.isnan(total):
            assert math.isnan(r["_win_sum"])
        else:
            assert r["_win_sum"] == pytest.approx(total, abs=1e-9)


def test_trailing_totals_rejects_uneven_grain(spark):
    with pytest.raises(ValueError):
        trailing_totals(spark.range(1), [], "id", 10, 3)


def test_consecutive_pairs_brute_force(spark):
    rng = random.Random(9)
    rows = [(rng.randint(0, 3), rng.randint(0, 5000)) for _ in range(500)]
    df = spark.createDataFrame(rows, "g int, x long")
    got = sorted(tuple(r) for r in consecutive_pairs(df, ["g"], "x", block=64).collect())
    expected = []
    for g in {g for g, _ in rows}:
        xs = sorted({x for gg, x in rows if gg == g})
        expected += [(g, a, b) for a, b in zip(xs, xs[1:])]
    assert got == sorted(expected)
