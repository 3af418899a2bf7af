"""Queries without a SQL statement, recomputed in plain Python over the real tables.

The seven fields are taken from Spark's own parse; everything after that
(ordering, grouping, classification) is recomputed independently here.
"""

import json
import math
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from ledgerline.operators import cleanse
from ledgerline.plans import broker, gold, profiles, quality, silver

EVENT_RE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$", re.ASCII)


def py_event_time(text):
    if text is None or not EVENT_RE.match(text):
        return None
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)
    except ValueError:
        return None


def _key(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def parsed_messages(spark, sf001):
    msgs = spark.read.parquet(os.path.join(sf001, "txn_messages.parquet"))
    return [r.asDict() for r in cleanse.parse_messages(msgs, keep_value=True).collect()]


@pytest.fixture(scope="module")
def clean_rows(spark, sf001):
    return [r.asDict() for r in spark.read.parquet(os.path.join(sf001, "cleansed_transactions.parquet")).collect()]


def test_dedup_lowest_offset(spark, sf001, parsed_messages):
    best = {}
    for m in sorted(parsed_messages, key=lambda m: (m["broker_time"], m["partition"], m["offset"])):
        best.setdefault(m["transaction_id"], (m["partition"], m["offset"]))
    got = {r["transaction_id"]: (r["partition"], r["offset"]) for r in silver.dedup_lowest_offset(spark, sf001).collect()}
    assert got == best


def test_late_arrival_bands(spark, sf001, parsed_messages):
    counts, worst = Counter(), {}
    for m in parsed_messages:
        t = py_event_time(m["timestamp"])
        if t is None:
            band, late = "no_event_time", None
        else:
            bt = m["broker_time"]
            bt = bt.replace(tzinfo=timezone.utc) if bt.tzinfo is None else bt
            late = (bt - t).total_seconds()
            band = ("early" if late < 0 else "on_time" if late < 60 else "minutes" if late < 3600
                    else "hours" if late < 86400 else "days")
        counts[band] += 1
        if late is not None:
            worst[band] = max(worst.get(band, late), late)
    got = {r["band"]: (r["messages"], r["max_lateness_seconds"]) for r in broker.late_arrival_report(spark, sf001).collect()}
    assert {b: c for b, (c, _) in got.items()} == dict(counts)
    for band, (_, late) in got.items():
        assert (late is None) if band == "no_event_time" else abs(late - worst[band]) < 1e-6


def test_duplicate_report(spark, sf001, parsed_messages):
    groups = defaultdict(list)
    for m in parsed_messages:
        if m["transaction_id"] is not None:
            groups[m["transaction_id"]].append(m)
    expected = {
        tid: (len(ms), len({bytes(m["value"]) for m in ms}), len({m["partition"] for m in ms}))
        for tid, ms in groups.items() if len(ms) > 1
    }
    got = {r["transaction_id"]: (r["copies"], r["distinct_payloads"], r["partitions"])
           for r in broker.duplicate_transaction_report(spark, sf001).collect()}
    assert got == expected


def test_contract_validation(spark, sf001, parsed_messages):
    fields = ["transaction_id", "user_id", "amount", "currency", "merchant_id", "timestamp", "ip_address"]
    expected = {}
    for m in parsed_messages:
        v = [f for f in fields if m[f] is None]
        a = m["amount"]
        if a is not None and (math.isnan(a) or a <= 0):
            v.insert(sum(1 for f in v if fields.index(f) < 2), "amount")
        expected[(m["partition"], m["offset"])] = v
    got = {(r["partition"], r["offset"]): r["violations"] for r in quality.producer_contract_validation(spark, sf001).collect()}
    assert got == expected


def test_gate_on_parsed(spark, sf001, parsed_messages):
    allowed = {"USD", "EUR", "GBP", "NPR", "JPY"}
    amount = sum(1 for m in parsed_messages if m["amount"] is not None and not math.isnan(m["amount"]) and m["amount"] <= 0)
    currency = sum(1 for m in parsed_messages if m["currency"] is not None and m["currency"] not in allowed)
    ids = sum(1 for m in parsed_messages if m["transaction_id"] is None)
    got = {r["rule"]: r["violations"] for r in quality.quality_gate_on_parsed(spark, sf001).collect()}
    assert got == {"amount_positive": amount, "currency_allowed": currency, "transaction_id_not_null": ids}


def test_oversized_payloads(spark, sf001, parsed_messages):
    expected = {(m["partition"], m["offset"]) for m in parsed_messages if m["value"] is not None and len(bytes(m["value"])) > 1024}
    got = {(r["partition"], r["offset"]) for r in broker.oversized_payloads(spark, sf001).collect()}
    assert got == expected


def test_event_time_audit(spark, sf001, clean_rows):
    counts = Counter()
    for r in clean_rows:
        ts = r["timestamp"]
        t = py_event_time(ts)
        if ts is None:
            cls = "null"
        elif t is not None:
            cls = "utc_offset" if ts.endswith("+00:00") else "z" if ts.endswith("Z") else "other_offset"
        elif re.fullmatch(r"[0-9]+", ts):
            cls = "epoch_digits"
        else:
            cls = "unreadable"
        counts[cls] += 1
    got = {r["format_class"]: r["rows"] for r in profiles.event_time_parse_audit(spark, sf001).collect()}
    assert got == dict(counts)


def test_unknown_keys(spark, sf001):
    bronze = [r["json_payload"] for r in spark.read.parquet(os.path.join(sf001, "bronze_payloads.parquet")).collect()]
    known = {"transaction_id", "user_id", "amount", "currency", "merchant_id", "timestamp", "ip_address"}

    def reject(_):
        raise ValueError("not strict JSON")

    considered, keys = 0, Counter()
    for text in bronze:
        if text is None:
            continue
        try:
            obj = json.loads(text, parse_constant=reject)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        considered += 1
        for k in set(obj) - known:
            keys[k] += 1
    got = {r["key_name"]: r["rows"] for r in profiles.payload_unknown_keys(spark, sf001).collect()}
    assert got == dict(keys)
    assert considered > 0


def test_currency_profile(spark, sf001):
    parsed = cleanse.parse_bronze(spark.read.parquet(os.path.join(sf001, "bronze_payloads.parquet")))
    counts = Counter(r["currency"] for r in parsed.select("currency").collect())
    got = {r["currency"]: (r["rows"], r["normalized"]) for r in profiles.currency_code_profile(spark, sf001).collect()}
    assert {c: n for c, (n, _) in got.items()} == dict(counts)
    for c, (_, norm) in got.items():
        if c is not None:
            assert norm == re.sub(r"^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$", "", c).translate(str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def test_column_profile(spark, sf001, clean_rows):
    got = {r["column_name"]: r for r in profiles.silver_column_profile(spark, sf001).collect()}
    for col in ["transaction_id", "user_id", "amount", "currency", "merchant_id", "timestamp", "ip_address"]:
        values = [r[col] for r in clean_rows]
        present = [v for v in values if v is not None]
        row = got[col]
        assert row["nulls"] == len(values) - len(present)
        assert row["distinct_values"] == len({_key(v) for v in present})
        if col != "amount":
            assert row["blanks"] == sum(1 for v in present if v.strip(" \t\n\r\f\v") == "")
            assert row["max_length"] == (max(len(v) for v in present) if present else None)


def test_extended_gate(spark, sf001, clean_rows):
    got = {r["rule"]: r["violations"] for r in quality.extended_quality_gate(spark, sf001).collect()}
    ids = Counter(r["transaction_id"] for r in clean_rows if r["transaction_id"] is not None)
    assert got["transaction_id_blank"] == sum(1 for r in clean_rows if r["transaction_id"] is not None and r["transaction_id"].strip(" \t\n\r\f\v") == "")
    assert got["amount_not_finite"] == sum(1 for r in clean_rows if not math.isfinite(r["amount"]))
    assert got["user_id_null"] == sum(1 for r in clean_rows if r["user_id"] is None)
    assert got["merchant_id_null"] == sum(1 for r in clean_rows if r["merchant_id"] is None)
    assert got["timestamp_unreadable"] == sum(1 for r in clean_rows if py_event_time(r["timestamp"]) is None)
    assert got["transaction_id_repeated"] == sum(n for n in ids.values() if n > 1)


def test_approx_distinct_users_per_hour_within_bound(spark, sf001, clean_rows):
    users = defaultdict(set)
    for r in clean_rows:
        t = py_event_time(r["timestamp"])
        if t is not None and r["user_id"] is not None:
            users[t.replace(minute=0, second=0, microsecond=0, tzinfo=None)].add(r["user_id"])
    for r in gold.approx_distinct_users_per_hour(spark, sf001).collect():
        exact = len(users.get(r["hour_start"], ()))
        assert r["approx_users"] == exact if exact < 100 else abs(r["approx_users"] - exact) <= 0.02 * exact


def test_consumer_lag(spark, sf001, parsed_messages):
    landed = {r["json_payload"] for r in spark.read.parquet(os.path.join(sf001, "bronze_payloads.parquet")).collect()
              if r["json_payload"] is not None}
    per = defaultdict(list)
    for m in parsed_messages:
        text = None if m["value"] is None else bytes(m["value"]).decode("utf-8", errors="replace")
        hour = m["broker_time"].replace(minute=0, second=0, microsecond=0)
        per[m["partition"]].append((hour, m["offset"], text in landed if text is not None else False))
    got = {(r["partition"], r["hour_start"]): r for r in broker.consumer_lag_by_partition(spark, sf001).collect()}
    for partition, msgs in per.items():
        for hour in sorted({h for h, _, _ in msgs}):
            upto = [(o, ok) for h, o, ok in msgs if h <= hour]
            row = got[(partition, hour)]
            assert row["newest_offset"] == max(o for o, _ in upto)
            landed_offsets = [o for o, ok in upto if ok]
            assert row["landed_offset"] == (max(landed_offsets) if landed_offsets else None)
            assert row["messages_behind"] == sum(1 for _, ok in upto if not ok)


FIELDS6 = ["user_id", "amount", "currency", "merchant_id", "timestamp", "ip_address"]


def _passes(row):
    a = row["amount"]
    return a is not None and (math.isnan(a) or a > 0) and row["currency"] is not None


def test_conflicting_duplicates(spark, sf001):
    parsed = cleanse.parse_bronze(spark.read.parquet(os.path.join(sf001, "bronze_payloads.parquet"))).collect()
    groups = defaultdict(list)
    for r in parsed:
        if r["transaction_id"] is not None:
            groups[r["transaction_id"]].append(r)
    expected = {}
    for tid, rows in groups.items():
        variants = {tuple(_key(r[f]) for f in FIELDS6) for r in rows}
        if len(variants) > 1:
            fields = [f for i, f in enumerate(FIELDS6) if len({v[i] for v in variants}) > 1]
            outcomes = {_passes(r) for r in rows}
            expected[tid] = (len(rows), len(variants), fields, len(outcomes) > 1)
    got = {r["transaction_id"]: (r["copies"], r["variants"], r["fields"], r["outcome_depends_on_copy"])
           for r in profiles.conflicting_duplicates(spark, sf001).collect()}
    assert got == expected


def test_snapshot_diff(spark, sf001, parsed_messages):
    old = {r["transaction_id"]: r.asDict()
           for r in spark.read.parquet(os.path.join(sf001, "cleansed_transactions.parquet")).collect()}
    first = {}
    for m in sorted(parsed_messages, key=lambda m: (m["broker_time"], m["partition"], m["offset"])):
        first.setdefault(m["transaction_id"], m)
    new = {tid: m for tid, m in first.items() if _passes(m)}
    expected = {}
    for tid in set(old) | set(new):
        if tid not in old:
            expected[tid] = ("added", [])
        elif tid not in new:
            expected[tid] = ("removed", [])
        else:
            diff = [f for f in FIELDS6 if _key(old[tid][f]) != _key(new[tid][f])]
            if diff:
                expected[tid] = ("changed", diff)
    got = {r["transaction_id"]: (r["change"], r["fields"]) for r in silver.silver_snapshot_diff(spark, sf001).collect()}
    assert got == expected


def test_rejects_reasons(spark, sf001, parsed_messages):
    fields = ["transaction_id", *FIELDS6]
    first = {}
    for m in sorted(parsed_messages, key=lambda m: (m["broker_time"], m["partition"], m["offset"])):
        first.setdefault(m["transaction_id"], (m["partition"], m["offset"]))
    expected = {}
    for m in parsed_messages:
        pos = (m["partition"], m["offset"])
        if all(m[f] is None for f in fields):
            expected[pos] = "unparseable"
        elif first[m["transaction_id"]] != pos:
            expected[pos] = "duplicate"
        elif not (m["amount"] is not None and (math.isnan(m["amount"]) or m["amount"] > 0)):
            expected[pos] = "amount"
        elif m["currency"] is None:
            expected[pos] = "currency"
    got = {(r["partition"], r["offset"]): r["reason"] for r in silver.silver_rejects_quarantine(spark, sf001).collect()}
    assert got == expected
