"""Approximate and exact order statistics against brute force on made-up data."""

import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.operators import approx, metrics


def _amounts(spark, n, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cur = "BIG" if i % 3 else rng.choice(["A", "B"])
        rows.append((cur, round(rng.uniform(5, 2500), 2) if i % 17 else 100.0, f"m{rng.randint(0, n)}", f"u{i % 40}"))
    rows += [("A", float("nan"), "m", "u"), ("A", float("inf"), "m", "u"), ("ONE", 7.0, "m", "u")]
    return spark.createDataFrame(rows, "currency string, amount double, merchant_id string, user_id string")


def _nearest_rank(values, p):
    s = sorted(values)
    return s[math.ceil(p * len(s)) - 1]


def test_exact_percentiles_match_brute_force(spark):
    df = _amounts(spark, 30_000)
    got = {r["currency"]: r for r in metrics.exact_amount_percentiles(df).collect()}
    pdf = df.toPandas()
    pdf = pdf[np.isfinite(pdf["amount"])]
    for cur, group in pdf.groupby("currency"):
        vals = group["amount"].tolist()
        row = got[cur]
        assert row["finite_rows"] == len(vals)
        assert row["p50"] == _nearest_rank(vals, 0.5)
        assert row["p95"] == _nearest_rank(vals, 0.95)
        assert row["p99"] == _nearest_rank(vals, 0.99)


def test_approx_quantiles_within_rank_error(spark):
    df = _amounts(spark, 20_000)
    pdf = df.toPandas()
    pdf = pdf[np.isfinite(pdf["amount"])]
    for row in approx.approx_amount_quantiles(df).collect():
        vals = sorted(pdf[pdf["currency"] == row["currency"]]["amount"])
        n = len(vals)
        for p, v in ((0.5, row["p50"]), (0.95, row["p95"]), (0.99, row["p99"])):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(p * n)
            assert positions and min(abs(pos - target) for pos in positions) <= 0.001 * n + 1


def test_sketch_distinct_exact_when_small_and_close_when_large(spark):
    rows = [("small", f"m{i}") for i in range(99)] + [("big", f"m{i}") for i in range(20_000)]
    rows += [("none", None)] + [("big", "m1")] * 500
    df = spark.createDataFrame(rows, "user_id string, merchant_id string").withColumn("currency", F.lit("USD"))
    df = df.withColumn("transaction_id", F.lit("t")).withColumn("amount", F.lit(1.0))
    got = {r["user_id"]: r["approx_merchants"] for r in approx.approx_distinct_merchants_per_user(df).collect()}
    assert got["small"] == 99 and got["none"] == 0
    assert abs(got["big"] - 20_000) <= 0.02 * 20_000


def test_heavy_hitters_bounded_error(spark):
    rng = random.Random(11)
    values = [f"hot{i}" for i in range(30) for _ in range(3000 - 80 * i)]
    values += [f"cold{rng.randint(0, 200_000)}" for _ in range(150_000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "merchant_id string").repartition(16)
    out = approx.heavy_hitters(df, "merchant_id", k=20).collect()
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    n = len(values)
    c20 = sorted(exact.values(), reverse=True)[19]
    names = {r["merchant_id"] for r in out}
    assert len(out) == 20 and [r["rank"] for r in out] == list(range(1, 21))
    for r in out:
        assert abs(r["approx_messages"] - exact[r["merchant_id"]]) <= 0.001 * n
        assert exact[r["merchant_id"]] >= c20 - 0.001 * n
    for name, c in exact.items():
        if c > c20 + 0.001 * n:
            assert name in names


def test_heavy_hitters_on_messages(spark, sf001):
    from ledgerline.plans import broker

    out = broker.approx_heavy_hitter_merchants(spark, sf001).collect()
    assert 0 < len(out) <= 20
    assert os.path.isdir(sf001)


def test_every_small_distinct_count_is_exact(spark):
    rows = spark.range(60_000 * 98).selectExpr("id % 60000 AS g", "concat('m', id) AS merchant")
    counts = rows.groupBy("g").agg(approx.approx_distinct("merchant").alias("n"))
    assert counts.where("n <> 98").count() == 0


def test_percentiles_when_most_rows_share_a_value(spark):
    rows = spark.range(100_000).selectExpr("'USD' AS currency", "CASE WHEN id % 5 < 4 THEN 7.5D ELSE CAST(id AS DOUBLE) END AS amount")
    (got,) = metrics.exact_amount_percentiles(rows).collect()
    values = [7.5 if i % 5 < 4 else float(i) for i in range(100_000)]
    assert [got["p50"], got["p95"], got["p99"]] == [_nearest_rank(values, p) for p in (0.5, 0.95, 0.99)]
