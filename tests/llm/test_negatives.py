"""Hard negatives against brute force, on vectors made up for the tests."""

import numpy as np
import pytest

from ledgerline.llm.negatives import Best, LengthBuckets, hard_negatives, search

SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force(rows, anchors, low_percent=80, most=5):
    out = []
    for a, label, x in rows:
        if a not in anchors:
            continue
        scored = sorted((-float(np.dot(x, y)), i, other) for i, other, y in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:most]:
            hard = [r for r in scored if r[2] != label and low_percent * -s <= 100 * -r[0] <= 100 * -s]
            out += [(a, p, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(hard[:most])]
    return sorted(out)


@pytest.mark.parametrize("spread", [2, 40])
def test_all_anchors_match_brute_force(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-60, 60, (12, 16))
    x = centres[rng.integers(0, 12, 700)] + rng.integers(-spread, spread, (700, 16))
    x[100:160] = x[0]
    x[200:260] *= 5
    x[300:310] = 0
    rows = [(k, int(rng.integers(0, 4)), v.astype(float).tolist()) for k, v in enumerate(x)]
    anchors = set(range(0, 700, 10)) | {101, 305}
    odd = [(1000, None, rows[0][2]), (1001, 1, None), (1002, 1, []), (1003, 1, [1.0] * 15 + [None]), (1004, 1, [float("nan")] * 16),
           (None, 1, rows[0][2]), (1005, 1, [1.0, 2.0]), (5, *rows[5][1:])]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    asked = spark.createDataFrame([(k,) for k in [*anchors, 1000, 1005]], "vec_id long")
    got = sorted(tuple(r) for r in hard_negatives(table, asked).collect())
    assert got == brute_force(rows, anchors)
    assert hard_negatives(table.limit(0), asked).collect() == []


def test_sorted_coordinates_leave_few_rows_to_score():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 4))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    index = LengthBuckets(np.arange(4000), np.zeros(4000, int), x)
    _, ids, _, _, by_value, lists = index.buckets[0]
    for q in x[:50]:
        left = index.candidates(q, 0.98, by_value, lists)
        assert len(left) < 400 and set(np.flatnonzero(x @ q >= 0.98)) <= set(ids[left])
        best = Best(3, 0.98)
        search(index, -1, 0, q, True, [best])
        order = np.lexsort((np.arange(4000), -(x @ q)))
        assert best.ids.tolist() == [k for k in order[:3] if x[k] @ q >= 0.98]
