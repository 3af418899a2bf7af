"""Column functions: payload parsing, event time, rounding, text tests."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (
    decode_utf8,
    event_time,
    has_digit,
    is_blank,
    is_finite,
    parse_payload,
    round_money,
    utc_date,
    utc_hour_start,
)

# Payloads and the fields (transaction_id, amount, currency) they parse to.
PAYLOADS = [
    ('{"transaction_id":"a","amount":2,"currency":"U"}', ("a", 2.0, "U")),
    ('{"transaction_id":"a","amount":"1.5","currency":"U"}', ("a", None, "U")),
    ('{"transaction_id":"a","amount":"NaN","currency":"U"}', ("a", "nan", "U")),
    ('{"transaction_id":"a","amount":NaN,"currency":"U"}', ("a", "nan", "U")),
    ('{"transaction_id":"a","amount":"Infinity","currency":"U"}', ("a", float("inf"), "U")),
    ('{"transaction_id":7,"amount":1,"currency":{"z":1}}', ("7", 1.0, '{"z":1}')),
    ('{"transaction_id":"a","amount":1,"currency":"U","e":1}', ("a", 1.0, "U")),
    ('{"Transaction_id":"a","amount":1}', (None, 1.0, None)),
    ("{'transaction_id':'a','amount':1}", ("a", 1.0, None)),
    ('{"transaction_id":"a","amount":1} junk', ("a", 1.0, None)),
    ('{"transaction_id":"a","amo', (None, None, None)),
    ("junk", (None, None, None)),
    ("null", (None, None, None)),
    ("{}", (None, None, None)),
    ('[{"transaction_id":"a"}]', (None, None, None)),
]


def _norm(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def test_parse_payload_edge_cases(spark):
    df = spark.createDataFrame([(p,) for p, _ in PAYLOADS], "t string")
    rows = df.select("t", parse_payload("t").alias("p")).select("t", "p.transaction_id", "p.amount", "p.currency").collect()
    got = {r["t"]: (r["transaction_id"], _norm(r["amount"]), r["currency"]) for r in rows}
    for payload, expected in PAYLOADS:
        assert got[payload] == expected, payload


def test_empty_and_null_payloads_give_null_struct_fields(spark):
    df = spark.createDataFrame([("",), (None,)], "t string")
    rows = df.select(parse_payload("t").alias("p")).select("p.transaction_id", "p.amount").collect()
    assert all(r["transaction_id"] is None and r["amount"] is None for r in rows)


def test_invalid_utf8_decodes_to_null_when_strict(spark):
    # Made-up byte strings: one deliberately not valid UTF-8.
    df = spark.createDataFrame([(bytearray(b"\xff\xfe{}"),), (bytearray(b'{"a":1}'),)], "v binary")
    rows = df.select(decode_utf8("v").alias("s"), decode_utf8("v", strict=False).alias("raw")).collect()
    assert rows[0]["s"] is None and rows[0]["raw"] is not None
    assert rows[1]["s"] == '{"a":1}'


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-06-02T00:05:43.456906+00:00", "2025-06-02 00:05:43.456906"),
        ("2025-06-02T00:05:43Z", "2025-06-02 00:05:43"),
        ("2025-06-02T00:05:43.4+05:45", "2025-06-01 18:20:43.4"),
        ("2025-06-02T00:05:43-03:00", "2025-06-02 03:05:43"),
        ("2025-02-30T00:00:00Z", None),
        ("1717286400000", None),
        ("2025-06-02 00:05:43Z", None),
        ("2025-06-02T00:05:43.1234567Z", None),
        ("2025-06-02T00:05:43+0000", None),
        ("2025-06-02T00:05:43", None),
        ("2025-06-02T24:00:00Z", None),
        (" 2025-06-02T00:05:43Z", None),
        ("", None),
        (None, None),
    ],
)
def test_event_time_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(F.date_format(event_time("t"), "yyyy-MM-dd HH:mm:ss[.SSSSSS]").alias("e")).collect()[0]["e"]
    if expected is None:
        assert got is None
    else:
        assert got.rstrip("0").rstrip(".") == expected.rstrip("0").rstrip(".")


def test_utc_buckets_ignore_session_time_zone(spark):
    df = spark.createDataFrame([("2025-06-02T23:30:00-01:00",)], "t string").select(event_time("t").alias("e"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        row = df.select(utc_date("e").alias("d"), F.unix_micros(utc_hour_start("e")).alias("h")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert str(row["d"]) == "2025-06-03"
    assert row["h"] == 1748908800 * 1_000_000


def test_round_money_half_away_from_zero_and_non_finite(spark):
    df = spark.createDataFrame([(2.675,), (-0.125,), (float("nan"),), (float("inf"),), (None,)], "x double")
    got = [r[0] for r in df.select(round_money("x")).collect()]
    assert got[0] == 2.68 and got[1] == -0.13 and math.isnan(got[2]) and got[3] == float("inf") and got[4] is None


def test_text_and_number_tests(spark):
    df = spark.createDataFrame([("",), ("  ",), ("a",), ("unknown",), ("10.0.0.1",), (None,)], "s string")
    rows = df.select(is_blank("s").alias("b"), has_digit("s").alias("d")).collect()
    assert [r["b"] for r in rows] == [True, True, False, False, False, None]
    assert [r["d"] for r in rows] == [False, False, False, False, True, None]
    nums = spark.createDataFrame([(1.0,), (float("nan"),), (float("-inf"),)], "x double")
    assert [r[0] for r in nums.select(is_finite("x")).collect()] == [True, False, False]
