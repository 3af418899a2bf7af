"""Physical-plan properties: pruning, pushdown, partial aggregation, no Python in the hot path."""

import pytest

from ledgerline.operators import broker, cleanse, counters, metrics, profiles, quality
from ledgerline.plans import inputs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return {
        "clean": inputs.clean(spark, sf001),
        "bronze": inputs.bronze(spark, sf001),
        "messages": inputs.messages(spark, sf001),
        "counters": inputs.counters(spark, sf001),
    }


def test_gold_reads_only_needed_columns(tables):
    plan = _plan(metrics.user_risk_metrics(tables["clean"]))
    assert "ReadSchema: struct<transaction_id:string,user_id:string,amount:double,currency:string,merchant_id:string>" in plan
    assert "timestamp" not in plan.split("ReadSchema")[1].split(">")[0]


def test_top_k_has_no_global_sort(tables):
    plan = _plan(metrics.gold_top_spenders(metrics.user_risk_metrics(tables["clean"])))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_per_currency_top_limits_before_shuffle(tables):
    plan = _plan(metrics.top_spenders_per_currency(metrics.user_risk_metrics(tables["clean"])))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "currency#" in plan and "IN (USD,EUR,GBP,NPR,JPY)" in plan


def test_dedup_aggregates_partially_before_shuffle(tables):
    plan = _plan(cleanse.dedup_first_arrival(cleanse.parse_messages(tables["messages"])))
    assert "partial_min" in plan
    assert plan.count("Exchange") == 1


def test_silver_parses_one_column(tables):
    plan = _plan(cleanse.silver_cleanse(tables["bronze"]))
    assert "ReadSchema: struct<json_payload:string>" in plan


def test_offset_gaps_window_by_block(tables):
    plan = _plan(broker.offset_gap_report(tables["messages"]))
    assert "_block" in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda t: metrics.user_risk_metrics(t["clean"]),
        lambda t: metrics.gold_currency_rollup(t["clean"]),
        lambda t: metrics.exact_amount_percentiles(t["clean"]),
        lambda t: quality.gate_report(t["clean"]),
        lambda t: cleanse.silver_cleanse(t["bronze"]),
        lambda t: profiles.conflicting_duplicates(cleanse.parse_bronze(t["bronze"])),
        lambda t: counters.series_rates(t["counters"]),
        lambda t: broker.partition_message_counts(t["messages"]),
    ],
)
def test_no_python_evaluation(tables, build):
    plan = _plan(build(tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
