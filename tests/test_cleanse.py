"""Silver cleansing semantics: parse, dedup before filter, NULL ids, arrival order."""

import json
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ledgerline.operators import cleanse
from ledgerline.schemas import MESSAGE_SCHEMA, TRANSACTION_FIELDS


def _payload(tid, amount, currency, user="u1", merchant="m1"):
    return json.dumps(
        {
            "transaction_id": tid,
            "user_id": user,
            "amount": amount,
            "currency": currency,
            "merchant_id": merchant,
            "timestamp": "2025-06-02T00:00:00Z",
            "ip_address": "10.0.0.1",
        }
    )


def _bronze(spark, payloads):
    return spark.createDataFrame([(p,) for p in payloads], "json_payload string")


def test_copies_collapse_and_unpaid_amounts_go(spark):
    copies = [_payload(f"p{k}", 3.25 + k, "JPY") for k in range(4) for _ in range(k + 1)]
    unpaid = [_payload("refund", -0.01, "JPY"), _payload("void", 0, "EUR"), _payload("blank", None, "EUR")]
    kept = cleanse.silver_cleanse(_bronze(spark, unpaid + copies)).collect()
    assert sorted((r["transaction_id"], r["amount"]) for r in kept) == [(f"p{k}", 3.25 + k) for k in range(4)]


def test_dedup_runs_before_filters(spark):
    # Two copies of one id: the kept (smallest) copy is negative, so the id is lost.
    bronze = _bronze(spark, [_payload("t1", -5.0, "USD"), _payload("t1", 5.0, "USD")])
    assert cleanse.silver_cleanse(bronze).count() == 0
    filtered_first = cleanse.filter_positive_amount(cleanse.parse_bronze(bronze)).dropDuplicates(["transaction_id"])
    assert filtered_first.count() == 1


def test_null_currency_dropped_but_bad_spelling_kept(spark):
    bronze = _bronze(spark, [_payload("a", 1.0, None), _payload("b", 1.0, "usd"), _payload("c", 1.0, "")])
    assert sorted(r["transaction_id"] for r in cleanse.silver_cleanse(bronze).collect()) == ["b", "c"]


def test_null_ids_form_one_group_unparseable_included(spark):
    bronze = _bronze(
        spark,
        [_payload(None, 3.0, "USD", user="x"), _payload(None, 4.0, "USD", user="y"), "not json", None, "{}"],
    )
    out = cleanse.silver_cleanse(bronze).collect()
    assert len(out) <= 1
    unique = cleanse.dedup_by_key(cleanse.parse_bronze(bronze).select(*TRANSACTION_FIELDS))
    assert unique.where(F.col("transaction_id").isNull()).count() == 1


def test_nan_and_infinity_pass_silver(spark):
    bronze = _bronze(
        spark,
        ['{"transaction_id":"n","amount":NaN,"currency":"USD"}', '{"transaction_id":"i","amount":Infinity,"currency":"USD"}'],
    )
    assert sorted(r["transaction_id"] for r in cleanse.silver_cleanse(bronze).collect()) == ["i", "n"]


def test_each_output_row_is_a_parsed_copy(spark, sf001):
    bronze = spark.read.parquet(os.path.join(sf001, "bronze_payloads.parquet"))
    parsed = cleanse.parse_bronze(bronze).select(*TRANSACTION_FIELDS)
    silver = cleanse.silver_cleanse(bronze)
    assert silver.count() == silver.select("transaction_id").distinct().count()
    assert silver.subtract(parsed).count() == 0
    assert silver.where(~(F.col("amount") > 0) | F.col("currency").isNull()).count() == 0


def test_dedup_is_repeatable_and_idempotent(spark, sf001):
    bronze = spark.read.parquet(os.path.join(sf001, "bronze_payloads.parquet"))
    a = cleanse.silver_cleanse(bronze)
    b = cleanse.silver_cleanse(bronze.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    again = cleanse.dedup_by_key(a)
    assert again.exceptAll(a).count() == 0


def _messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_first_arrival_wins_and_split_does_not_matter(spark):
    t0 = datetime(2025, 6, 2)
    def v(amount):
        return bytearray(_payload("dup", amount, "USD").encode())

    rows = [
        (b"u", v(1.0), "card_payments", 3, 10, t0 + timedelta(seconds=5), 0),
        (b"u", v(2.0), "card_payments", 1, 99, t0 + timedelta(seconds=5), 0),
        (b"u", v(3.0), "card_payments", 1, 100, t0 + timedelta(seconds=9), 0),
        (b"u", v(4.0), "card_payments", 0, 1, t0 + timedelta(seconds=7), 0),
    ]
    msgs = _messages(spark, rows)
    kept = cleanse.dedup_first_arrival(cleanse.parse_messages(msgs)).collect()
    assert [(r["partition"], r["offset"], r["amount"]) for r in kept] == [(1, 99, 2.0)]
    shuffled = cleanse.dedup_first_arrival(cleanse.parse_messages(msgs.repartition(3))).collect()
    assert [(r["partition"], r["offset"]) for r in shuffled] == [(1, 99)]


def test_parse_messages_keeps_every_row(spark, sf001):
    msgs = spark.read.parquet(os.path.join(sf001, "txn_messages.parquet"))
    parsed = cleanse.parse_messages(msgs)
    assert parsed.count() == msgs.count()
    assert parsed.select("partition", "offset").distinct().count() == msgs.count()


def test_payloads_without_any_field_are_marked(spark):
    payloads = ['{"amount": 5.0}', '{"other": 1}', "{}", "null", "", "not json", None, '{"currency": null, "user_id": "u"}']
    bronze = spark.createDataFrame([(p,) for p in payloads], "json_payload string").coalesce(1)
    marked = cleanse.payload_ok(cleanse.parse_bronze(bronze)).collect()
    assert [r["payload_ok"] for r in marked] == [True] + [False] * 6 + [True]
