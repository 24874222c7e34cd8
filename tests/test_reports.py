"""Tests for report ordering, edge cases, and star view and measure parameters."""

import pytest
from pyspark.sql import functions as F

from claimworks.operators import reports
from claimworks.operators.measures import compute_measures
from claimworks.operators.star import star_view
from claimworks.sources.tables import open_tables
from tests.datasets import build_clean_star
from tests.helpers import assert_same_rows, table, values


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("claims_by_status", "claim_count"),
        ("claim_values_by_payer", "total_billed"),
        ("claim_values_by_provider", "total_billed"),
        ("denial_rate_by_payer", "denial_pct"),
        ("denial_rate_by_specialty", "denial_pct"),
        ("denials_by_carc", "denial_count"),
        ("payment_speed_by_payer", "avg_days_to_payment"),
    ],
)
def test_reports_sort_descending_with_nulls_last(spark, rough, name, column):
    actual = [
        row[column]
        for row in getattr(reports, name)(open_tables(spark, rough)).collect()
    ]
    sorted_non_null = sorted(
        (value for value in actual if value is not None), reverse=True
    )
    assert (
        len(sorted_non_null) > 1 and actual[: len(sorted_non_null)] == sorted_non_null
    )


def test_months_and_aging_buckets_are_sorted_chronologically(spark, sample):
    tables = open_tables(spark, sample)
    months = [row[:2] for row in reports.monthly_claim_volume(tables).collect()]
    assert months == sorted(months)
    buckets = [row.aging_bucket for row in reports.payment_aging(tables).collect()]
    assert buckets == [
        "0-30 days",
        "31-60 days",
        "61-90 days",
        "91-120 days",
        "120+ days",
    ]


def test_percentiles_are_interpolated(spark):
    payments = table(
        spark, "payments", *({"days_to_payment": d} for d in (10, 20, 30, 100, None))
    )
    speed = reports.payment_speed({"payments": payments.union(payments.limit(1))})
    assert_same_rows(values(speed), [(40, 10, 100, 25, 79)])


def test_payers_with_same_name_are_grouped_separately(spark):
    tables = {
        "payers": table(
            spark, "payers", {"payer_name": "Fund"}, {"payer_name": "Fund"}
        ),
        "claims": table(
            spark, "claims", {"payer_key": 1}, {"payer_key": 2}, {"payer_key": 2}
        ),
    }
    assert values(
        reports.claim_values_by_payer(tables), "payer_name", "claim_count"
    ) == [
        ("Fund", 1),
        ("Fund", 2),
    ]


def test_star_view_distinguishes_claim_payer_from_patient_primary_payer(spark):
    tables = build_clean_star(spark, patients={"primary_payer_key": 2})
    tables["payers"] = table(
        spark, "payers", {"payer_name": "Billed"}, {"payer_name": "Primary"}
    )
    attributes = {
        "billed": "payer_name",
        "primary": "claim.patient.primary_payer.payer_name",
        "weekday": "payment_date.day_name",
    }
    assert values(star_view(tables, "payments", attributes)) == [
        (1, "Billed", "Primary", "Wednesday")
    ]


@pytest.mark.parametrize(
    "attribute", ["colour", "payer.colour", "claim.claim_id", "service_date.colour"]
)
def test_star_view_rejects_unknown_attributes(spark, attribute):
    with pytest.raises(ValueError):
        star_view(build_clean_star(spark), "claims", [attribute])


def test_measures_read_only_required_tables(spark):
    claims = table(spark, "claims", {}, {}, {})
    ack_statuses = [
        (1, "Accepted"),
        (1, "Accepted"),
        (2, "Accepted"),
        (2, "Rejected"),
        (3, "Rejected"),
    ]
    acknowledgments = table(
        spark,
        "acknowledgments",
        *({"claim_key": k, "status": s} for k, s in ack_statuses)
    )
    tables = {"claims": claims, "acknowledgments": acknowledgments}
    assert values(compute_measures(tables, ["first_pass_rate", "denial_rate"])) == [
        (0.6, 0.0)
    ]
    with pytest.raises(ValueError, match="unknown measures"):
        compute_measures(tables, ["profit"])


def test_filtered_measures_match_corresponding_group(spark, sample):
    tables = open_tables(spark, sample)
    condition = F.col("specialty") == "Heart Care"
    filtered = compute_measures(
        tables, by=["service_year"], where=condition, filter_attributes=["specialty"]
    )
    sliced = (
        compute_measures(tables, by=["service_year", "specialty"])
        .filter(condition)
        .drop("specialty")
    )
    assert values(filtered) == values(sliced) != []


def test_ungrouped_measures_match_kpi_summary(spark, sample):
    tables = open_tables(spark, sample)
    shared_measures = ["total_billed", "total_paid", "collection_rate"]
    assert values(compute_measures(tables, shared_measures)) == values(
        reports.kpi_summary(tables), *shared_measures
    )
