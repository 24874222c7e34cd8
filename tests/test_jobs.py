"""Tests for batch job outputs, idempotency and recovery after an interruption."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from claimworks import schema
from claimworks.functions.dates import Calendar
from claimworks.operators import audits, posting, skew
from claimworks.operators.cash import book_payments
from claimworks.plans import cycle, intake, layout, maintenance
from claimworks.plans.monthly_cash import MonthlyCash, restate_monthly_cash
from claimworks.queries import expected_sql, jobs
from claimworks.session import temporary_settings
from claimworks.sources.tables import open_tables, read_tables
from tests.helpers import (
    assert_matches_sql,
    explain_plan,
    read_csv_with_python,
    table,
    values,
)


def parquet(spark, path):
    return spark.read.parquet(str(path))


def test_billing_accounts_for_all_encounters_and_rerun_overwrites_output(
    spark, rough, tmp_path
):
    jobs.bill_encounters(spark, rough, str(tmp_path))
    first_year = Calendar.spanning(date(2024, 1, 1), date(2024, 12, 31))
    claims = jobs.bill_encounters(spark, rough, str(tmp_path), first_year)

    quarantined = parquet(spark, tmp_path / "quarantine")
    encounters = open_tables(spark, rough)["encounters"].distinct()
    assert claims.count() + quarantined.count() == encounters.count()
    assert "outside_calendar" in {
        reason for (reason,) in values(quarantined.select(F.explode("reasons")))
    }
    assert len([path for path in tmp_path.iterdir() if any(path.glob("*.csv"))]) == 11
    payments = read_csv_with_python(tmp_path / "payments")
    assert max(row["payment_date"] for row in payments) <= "2024-12-31"
    assert any(row["tax_id"] for row in read_csv_with_python(tmp_path / "providers"))


def test_bucketed_facts_prune_partitions_and_join_without_shuffle(
    spark, sample, tmp_path
):
    tables = open_tables(spark, sample)
    for _ in range(2):
        layout.layout_facts(
            spark, tables, str(tmp_path), buckets=4, database="laid_out"
        )
    claims, *children = (
        spark.table(f"laid_out.{fact.name}") for fact in schema.FACT_TABLES
    )
    assert claims.count() == tables["claims"].count()
    assert "PartitionFilters: [isnotnull(service_month" in explain_plan(
        claims.filter("service_month = 202403")
    )
    assert "PartitionFilters: [isnotnull(ack_type" in explain_plan(
        children[1].filter("ack_type = '999'")
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for child in children:
            assert "Exchange" not in explain_plan(child.join(claims, "claim_key"))


@pytest.mark.usefixtures("as_if_large")
def test_reconciling_bucketed_facts_requires_no_shuffle(
    spark, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1_000)
    tables = open_tables(spark, sample)
    layout.layout_facts(spark, tables, str(tmp_path), buckets=2, database="checked")
    facts = layout.with_bucketed_facts(spark, tables, "checked")
    findings = audits.reconcile_amounts(
        facts["claims"], facts["claim_lines"], facts["payments"]
    )
    assert "Exchange" not in explain_plan(findings)
    assert_matches_sql(findings, expected_sql("reconcile_amounts"), sample)


def test_billing_cycle_restarts_if_input_changed_after_interruption(
    spark, rough, tmp_path, monkeypatch
):
    billing_calls = []

    def fake_bill(*_):
        billing_calls.append(True)
        return spark.sql("SELECT 'claims', 1L, 0L")

    def failing_load(*_):
        raise InterruptedError

    monkeypatch.setattr(cycle, "_bill", fake_bill)
    monkeypatch.setattr(cycle, "_load", failing_load)
    tables = dict(open_tables(spark, rough))
    changed_tables = tables | {
        "payers": tables["payers"].withColumn("payer_type", F.lit("Other"))
    }
    for input_tables, expected_calls in ((tables, 1), (tables, 1), (changed_tables, 2)):
        with pytest.raises(InterruptedError):
            cycle.run_billing_cycle(spark, input_tables, str(tmp_path))
        assert len(billing_calls) == expected_calls


def test_billing_cycle_handles_empty_tables(spark, empty):
    journal = jobs.run_billing_cycle(spark, empty)
    assert values(journal.filter("item = 'claims'"), "step", "row_count") == [
        ("bill", 0),
        ("load", 0),
    ]


def test_quality_job_counts_and_writes_findings_per_check(spark, rough, tmp_path):
    summary = jobs.run_quality_checks(spark, rough, str(tmp_path))
    totals = values(summary.groupBy("check_name").sum("finding_count"))
    assert len(totals) == 7
    for check, total in totals:
        findings = parquet(spark, tmp_path / check)
        assert findings.count() == total
        assert_matches_sql(findings, expected_sql(check), rough)


def test_intake_conforms_or_quarantines_every_record(spark, rough, tmp_path):
    records = open_tables(spark, rough)["extract_records"]
    conformed = intake.conform_records(
        records, schema.CLAIMS, datetime(2026, 1, 1), str(tmp_path)
    )
    quarantined = parquet(spark, tmp_path / "quarantine")
    unmatched = records.filter("extract_name = 'claims'").join(
        conformed, "record_key", "left_anti"
    )
    assert values(quarantined.drop("flaw")) == values(unmatched) != []

    intake.read_records(records, schema.PATIENTS, str(tmp_path))
    assert set(values(parquet(spark, tmp_path / "quarantine"), "flaw")) == {
        ("field_count",)
    }


def test_posting_accounts_for_all_cash_and_is_idempotent(spark, rough, tmp_path):
    claims, payments = read_tables(spark, rough, "claims", "payments")
    maintenance.post_remittances(claims, payments, str(tmp_path))
    posted = parquet(spark, tmp_path / "claims")
    suspense = parquet(spark, tmp_path / "suspense")

    def sum_column(df, column):
        return df.agg(F.sum(column)).first()[0]

    assert posted.count() == claims.count()
    posted_total = sum_column(
        posted.filter("remittance_count > 0"), "total_paid_amount"
    )
    assert posted_total + sum_column(suspense, "paid_amount") == sum_column(
        payments.distinct(), "paid_amount"
    )
    assert posting.post_remittances(posted, payments).filter("is_changed").isEmpty()


def test_refresh_claim_status_is_idempotent(spark, rough, tmp_path):
    claims, *responses = read_tables(
        spark, rough, "claims", "acknowledgments", "payments"
    )
    maintenance.refresh_claim_status(claims, *responses, str(tmp_path / "first"))
    refreshed = parquet(spark, tmp_path / "first" / "claims")
    assert refreshed.count() == claims.count()
    assert maintenance.refresh_claim_status(
        refreshed, *responses, str(tmp_path / "second")
    ).isEmpty()


def test_late_payment_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, sample, tmp_path
):
    booked = book_payments(*read_tables(spark, sample, "payments", "claims"))
    cash = MonthlyCash(spark, str(tmp_path))
    cash.close(booked)
    assert cash.read().filter("late_count > 0").isEmpty()

    files_before = set((tmp_path / "monthly_cash").rglob("*.parquet"))
    cash.merge_late(booked.filter("payment_month = '2025-03-01'"))
    changed_files = files_before ^ set((tmp_path / "monthly_cash").rglob("*.parquet"))
    assert {path.parent.name for path in changed_files} == {"payment_month=2025-03-01"}

    for _ in range(2):
        cash.merge_late(booked)
    assert_matches_sql(cash.read(), expected_sql("restate_monthly_cash"), sample)


def test_incremental_mid_month_runs_match_single_full_run(spark, sample, tmp_path):
    payments, claims = read_tables(spark, sample, "payments", "claims")
    for cutoff in ("2025-03-10", "2025-03-31 12:00:00"):
        payments_to_date = payments.filter(f"received_at < TIMESTAMP_NTZ '{cutoff}'")
        cash = restate_monthly_cash(payments_to_date, claims, str(tmp_path))
        assert not cash.filter(
            "payment_month = '2025-03-01' AND closed_paid > 0"
        ).isEmpty()
        closed_cash = parquet(spark, tmp_path / "closed_cash")
        assert values(closed_cash.agg(F.max("payment_month"))) == [("2025-02-01",)]
    # The final batch omits the early March payments that previous runs already processed.
    final_batch = payments.filter("received_at >= TIMESTAMP_NTZ '2025-03-20'")
    cash = restate_monthly_cash(final_batch, claims, str(tmp_path))
    assert_matches_sql(cash, expected_sql("restate_monthly_cash"), sample)


def test_closed_months_are_immutable_across_reruns_batches_and_interruptions(
    spark, tmp_path, monkeypatch
):
    def make_payment(key, payment_month, received_month):
        dates = {
            "payment_date": f"2025-0{payment_month}-10",
            "received_at": f"2025-0{received_month}-11",
        }
        return {"payment_key": key, "claim_key": 1, "paid_amount": key, **dates}

    def run_job(*payments):
        """Run the restatement; return closed and late cash per month and the changed partitions."""
        files_before = set(tmp_path.rglob("*.parquet"))
        inputs = table(spark, "payments", *payments), table(spark, "claims", {})
        restated = restate_monthly_cash(
            *inputs, str(tmp_path), as_of=datetime(2025, 5, 1)
        )
        cash = values(restated, "closed_paid", "late_paid")
        changed_partitions = {
            path.parent for path in files_before ^ set(tmp_path.rglob("*.parquet"))
        }
        return cash, {
            (folder.parent.name, int(folder.name[-5:-3]))
            for folder in changed_partitions
        }

    first_batch = [
        make_payment(1, 3, 3),
        make_payment(2, 3, 3),
        make_payment(4, 3, 4),
        make_payment(8, 4, 4),
    ]
    initial_cash = [("3.00", "4.00"), ("8.00", "0.00")]
    assert run_job(*first_batch)[0] == initial_cash
    assert run_job(*first_batch) == run_job(first_batch[0]) == (initial_cash, set())
    april_partitions = {("late_payments", 4), ("monthly_cash", 4)}
    assert run_job(*first_batch, make_payment(16, 4, 5)) == (
        [initial_cash[0], ("8.00", "16.00")],
        april_partitions,
    )

    with monkeypatch.context() as patch:
        patch.setattr(MonthlyCash, "_restate", lambda self: None)
        run_job(make_payment(32, 3, 3))
    assert run_job() == ([("3.00", "36.00"), ("8.00", "16.00")], {("monthly_cash", 3)})
