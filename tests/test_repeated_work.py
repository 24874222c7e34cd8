"""Tests for redundant scans and shuffles in the larger jobs, with broadcast joins disabled."""

import pytest

from claimworks import schema
from claimworks.operators import reports, skew
from claimworks.operators.children import deduplicate_by_claim
from claimworks.operators.rows import resolve_table_definition
from claimworks.plans import layout, publishing
from claimworks.plans.warehouse import load_warehouse
from claimworks.queries import analyses, expected_sql
from claimworks.sources.tables import DeduplicatedTables, open_tables
from claimworks.streaming import payers
from tests.helpers import explain_plan, table

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def without_hot_keys(as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1_000)


@pytest.mark.usefixtures("without_hot_keys")
@pytest.mark.parametrize("child", schema.CLAIM_CHILDREN, ids=lambda child: child.name)
def test_child_table_is_bucketed_in_one_shuffle(spark, sample, child):
    df = open_tables(spark, sample)[child.name]
    assert explain_plan(layout.by_bucket(df, child, 4)).count("Exchange") == 1


def test_hot_claim_key_is_rebalanced_on_write_and_salted_on_read(spark, rough):
    lines = open_tables(spark, rough)["claim_lines"]
    assert "REBALANCE" in explain_plan(layout.by_bucket(lines, schema.CLAIM_LINES, 4))
    table_def = resolve_table_definition(DeduplicatedTables(), schema.CLAIM_LINES)
    assert skew.SALT_COLUMN in explain_plan(deduplicate_by_claim(lines, table_def))


def test_published_reports_share_one_summary(spark, sample, tmp_path):
    report_tables = publishing.prepare_report_tables(
        spark, open_tables(spark, sample), str(tmp_path)
    )
    standard_reports = reports.build_standard_reports(report_tables)
    reports_scanning_claims = [
        name
        for name, df in standard_reports.items()
        if "claims." in str(df.inputFiles())
    ]
    assert reports_scanning_claims == ["payment_speed_by_payer"]
    assert not any("Window" in explain_plan(df) for df in standard_reports.values())


def test_abandoned_rejections_filters_claim_lines_before_shuffle(spark, sample):
    plan_above_scan = explain_plan(analyses.abandoned_rejections(spark, sample)).split(
        "claim_lines."
    )[0]
    assert "LeftSemi" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]


def test_micro_batch_key_range_is_pushed_down_to_claims_scan(spark, sample):
    batch = table(spark, "payments", {"claim_key": 20}, {"claim_key": 30})
    plan = explain_plan(
        payers._prune_claims_for_batch(batch, open_tables(spark, sample)["claims"])
    )
    assert "GreaterThanOrEqual(claim_key,20)" in plan and "LeftSemi" in plan
    assert "hashpartitioning" not in plan
