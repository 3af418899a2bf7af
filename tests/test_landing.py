"""Landing waits, the repair of the landing folder and the ordered replay, against plain Python."""

import json
import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import landing
from ledgerline.plans import broker
from ledgerline.session import run_folder
from ledgerline.sources import in_event_order
from ledgerline.sources.versions import find_version


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.exists(folder):
        pytest.skip(f"no folder {request.param}")
    return folder


def _rows(spark, tables, name):
    return spark.read.parquet(os.path.join(tables, f"{name}.parquet")).collect()


def _offsets(text):
    try:
        read = json.loads(text or "null")
    except ValueError:
        return {}
    return {(t, int(p)): n for t, ps in read.items() for p, n in ps.items()} if isinstance(read, dict) else {}


def test_wait_times(spark, tables):
    reports = [(r["reported_at"], _offsets(r["start_offset"]), _offsets(r["end_offset"])) for r in _rows(spark, tables, "landing_progress")]
    stretches = defaultdict(list)
    for at, start, end in reports:
        for p in start.keys() & end.keys():
            stretches[p].append((start[p], end[p], at))
    waits = defaultdict(list)
    for m in _rows(spark, tables, "txn_messages"):
        p, sent = (m["topic"], m["partition"]), m["timestamp"]
        landed = [at for a, b, at in stretches[p] if a <= m["offset"] < b]
        hour = int(sent.timestamp() // 3600 * 3600)
        waits[(*p, hour)].append(round((min(landed) - sent).total_seconds(), 6) if landed else None)
    want = {}
    for k, found in waits.items():
        timed = sorted(w for w in found if w is not None)
        ranks = [timed[math.ceil(len(timed) * p / 100) - 1] if timed else None for p in (50, 95, 100)]
        want[k] = (len(found), len(timed), *ranks)
    got = broker.landing_wait_times(spark, tables).collect()
    assert {(r[0], r[1], int(r[2].timestamp())): tuple(r)[3:] for r in got} == want and len(got) == len(want)


def test_blocks_do_not_change_landing_times(spark, sf0001):
    messages, progress = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("txn_messages", "landing_progress"))
    whole, cut = (landing.landing_times(messages, progress, block) for block in (1 << 20, 7))
    assert whole.exceptAll(cut).count() == 0 and whole.count() == cut.count() == messages.count()


def test_repair(spark, tables):
    ends = defaultdict(int)
    for r in _rows(spark, tables, "landing_progress"):
        for p, n in _offsets(r["end_offset"]).items():
            ends[p] = max(ends[p], n)
    due = Counter()
    for m in _rows(spark, tables, "txn_messages"):
        if m["offset"] < ends[(m["topic"], m["partition"])]:
            try:
                due[None if m["value"] is None else bytes(m["value"]).decode()] += 1
            except UnicodeDecodeError:
                pass
    landed = Counter(r["json_payload"] for r in _rows(spark, tables, "bronze_payloads"))
    got = broker.landing_folder_repair(spark, tables)
    assert Counter(r["json_payload"] for r in got.collect()) == {**landed, **due}
    path = f"{run_folder(spark, 'test')}/payloads"
    messages, progress = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("txn_messages", "landing_progress"))
    broker.repair_landing(messages, got, progress, path)
    notes = find_version(spark, path).notes
    assert notes == {"added": "0", "removed": "0"}


def test_rows_repeated_very_often(spark):
    rows = spark.createDataFrame([("a", 25), (None, 10), ("b", 1), ("c", 0)], "json_payload string, n long")
    got = Counter(r["json_payload"] for r in landing.repeated(rows, "n", at_once=10).collect())
    assert got == {"a": 25, None: 10, "b": 1}


def _check_order(messages, times):
    users, partitions = defaultdict(list), defaultdict(list)
    for m in messages:
        partitions[m["partition"]].append(m["offset"])
        if m["key"] is None:
            assert m["user_position"] is None
        else:
            users[bytes(m["key"])].append(m)
    assert all(0 <= p < 12 and sorted(n) == list(range(len(n))) for p, n in partitions.items())
    latest = datetime.max.replace(tzinfo=timezone.utc).isoformat()
    for found in users.values():
        found.sort(key=lambda m: m["offset"])
        assert len({m["partition"] for m in found}) == 1
        assert [m["user_position"] for m in found] == list(range(1, len(found) + 1))
        order = [(times[m["transaction_id"]] or latest, m["transaction_id"] is not None, (m["transaction_id"] or "").encode()) for m in found]
        assert order == sorted(order)


def test_replay_keeps_each_users_order(spark, tables):
    from ledgerline.functions import event_time

    clean = spark.read.parquet(f"{tables}/cleansed_transactions.parquet")
    micros = F.date_format(event_time("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    times = {r[0]: r[1] for r in clean.select("transaction_id", micros).collect()}
    messages = broker.ordered_history_replay(spark, tables).collect()
    assert Counter(m["transaction_id"] for m in messages) == Counter(r["transaction_id"] for r in clean.collect())
    _check_order(messages, times)


def test_replay_of_a_busy_user_is_sorted_in_ranges(spark):
    # Made-up transactions: one user has nine tenths of them, many at equal times, and some rows are equal.
    made = spark.range(1000).selectExpr(
        "cast(id % 990 as string) transaction_id",
        "if(id % 10 = 0, 'b', 'a') user_id",
        "1.0D amount",
        "'USD' currency",
        "'m' merchant_id",
        "concat('2025-06-02T00:00:', lpad(cast(id % 990 % 60 as string), 2, '0'), 'Z') timestamp",
        "'i' ip_address",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        messages = in_event_order(made).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(messages) == 1000
    _check_order(messages, {str(k): f"2025-06-02T00:00:{k % 60:02d}" for k in range(990)})
