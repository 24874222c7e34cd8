"""Tests for the physical plan properties that let queries scale to large, skewed tables."""

import re

import pytest

from claimworks.operators import skew
from claimworks.operators.rows import broadcast_if_small
from claimworks.queries import expected_sql
from claimworks.queries.catalog import named_queries
from tests.helpers import assert_matches_sql, explain_plan

QUERIES = named_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(("reports", "checks", "billing", "analyses"))
]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_avoids_scalability_bottlenecks(spark, rough, name):
    """Plans avoid Python UDFs, cross joins and unpartitioned windows, and deduplicate map-side."""
    plan = explain_plan(QUERIES[name](spark, rough))
    assert not re.search("Python|Pandas|CartesianProduct|BroadcastNestedLoopJoin", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)
    assert plan.count("AS _copy#") <= plan.count("row_number(), 1, Partial")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "star_view",
        "measures",
        "reason_mix",
        "check_references",
        "check_specialty_codes",
        "check_eligibility",
        "top_denied_procedures",
        "underpaid_lines",
        "payment_lag_triangle",
        "remittance_deposits",
        "acknowledgment_turnaround",
        "post_remittances",
        "restate_monthly_cash",
        "stream_daily_cash",
        "stream_rejection_alerts",
    ],
)
def test_hot_keys_are_detected_and_salting_preserves_results(
    spark, rough, monkeypatch, name
):
    original_find_hot_keys = skew.find_hot_keys
    hot_keys_per_call = []

    def spy_find_hot_keys(*args):
        hot_keys_per_call.append(original_find_hot_keys(*args))
        return hot_keys_per_call[-1]

    monkeypatch.setattr(skew, "find_hot_keys", spy_find_hot_keys)
    assert_matches_sql(QUERIES[name](spark, rough), expected_sql(name), rough)
    assert any(hot_keys_per_call)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "star_view",
        "measures",
        "service_line_mix",
        "reconcile_amounts",
        "audit_lifecycle",
        "denial_recovery",
        "provider_productivity",
    ],
)
def test_large_child_tables_are_deduplicated_without_extra_shuffle(
    spark, sample, monkeypatch, name
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    result = QUERIES[name](spark, sample)
    primary_key_shuffle = r"hashpartitioning\((claim_line|acknowledgment|payment)_key"
    assert not re.search(primary_key_shuffle, explain_plan(result))
    assert_matches_sql(result, expected_sql(name), sample)


def test_reports_prune_columns_and_push_down_filters(spark, sample):
    assert "ReadSchema: struct<claim_status:string>" in explain_plan(
        QUERIES["denial_rate"](spark, sample)
    )
    plan = explain_plan(QUERIES["payment_speed"](spark, sample))
    assert "ReadSchema: struct<payment_key:bigint,days_to_payment:smallint>" in plan
    assert "PushedFilters: [IsNotNull(days_to_payment)]" in plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_broadcast_if_small_respects_max_rows(spark, rows, is_broadcast):
    joined = spark.range(100).join(
        broadcast_if_small(spark.range(rows), max_rows=10), "id"
    )
    assert ("Broadcast" in explain_plan(joined)) == is_broadcast
