"""Entry points for the standard reports, dashboard measures and data profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.operators import measures as dashboard
from claimworks.operators import profiles, reports, star
from claimworks.sources.tables import open_tables

DEFAULT_LINE_ATTRIBUTES = (
    "claim_key",
    "charge_amount",
    "claim_status",
    "payer_name",
    "specialty",
    "location_name",
    "patient_state",
    "procedure_code",
    "diagnosis_category",
    "service_date",
    "submission_date",
)


def claims_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the claim count and share of the total for each status."""
    return reports.claims_by_status(open_tables(spark, folder))


def monthly_claim_volume(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return claim volume by service month."""
    return reports.monthly_claim_volume(open_tables(spark, folder), calendar)


def claim_value_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return billed, allowed, paid and patient responsibility totals, with the collection rate."""
    return reports.claim_value_totals(open_tables(spark, folder))


def claim_values_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the claim count, billed and paid amounts, and collection rate by payer."""
    return reports.claim_values_by_payer(open_tables(spark, folder))


def claim_values_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Return the claim count, billed and paid amounts, and average billed amount by provider."""
    return reports.claim_values_by_provider(open_tables(spark, folder))


def denial_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of all claims that were denied."""
    return reports.denial_rate(open_tables(spark, folder))


def denial_rate_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payers with the highest denial rates and the uncollected revenue for each."""
    return reports.denial_rate_by_payer(open_tables(spark, folder))


def denial_rate_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of claims denied for each specialty."""
    return reports.denial_rate_by_specialty(open_tables(spark, folder))


def denials_by_carc(spark: SparkSession, folder: str) -> DataFrame:
    """Return denials by claim adjustment reason code (CARC) and category."""
    return reports.denials_by_carc(open_tables(spark, folder))


def payment_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, min, max, median and 90th percentile of days to payment."""
    return reports.payment_speed(open_tables(spark, folder))


def payment_speed_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payers that take longest to pay."""
    return reports.payment_speed_by_payer(open_tables(spark, folder))


def payment_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Return remittance counts and paid amounts by aging bucket."""
    return reports.payment_aging(open_tables(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single-row executive KPI summary."""
    return reports.kpi_summary(open_tables(spark, folder))


def lifecycle_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of claims passing each lifecycle stage, from submission to payment."""
    return profiles.lifecycle_funnel(open_tables(spark, folder))


def payer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each payer's denial rate and payment speed with its expected values."""
    return profiles.payer_scorecard(open_tables(spark, folder))


def reason_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of rejection and denial reasons by payer type."""
    return profiles.reason_mix(open_tables(spark, folder))


def patient_mix(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the distribution of patients by payer type, age band, gender and state."""
    return profiles.patient_mix(open_tables(spark, folder), calendar)


def service_line_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return billed services by specialty and procedure category."""
    return profiles.service_line_mix(open_tables(spark, folder))


def star_view(
    spark: SparkSession,
    folder: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    table: str = "claim_lines",
    attributes: Sequence[str] = DEFAULT_LINE_ATTRIBUTES,
) -> DataFrame:
    """Denormalize `table` (claim lines by default), resolving `attributes` via foreign keys."""
    return star.star_view(open_tables(spark, folder), table, attributes, calendar)


def measures(
    spark: SparkSession,
    folder: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    names: Sequence[str] = tuple(dashboard.MEASURES),
    by: Sequence[str] = ("payer_type", "patient_state"),
    where: str | None = None,
) -> DataFrame:
    """Compute dashboard measures for any slice, by default per payer type and patient state."""
    filter_attributes = [
        name for name in star.CLAIM_ATTRIBUTES if name in (where or "")
    ]
    return dashboard.compute_measures(
        open_tables(spark, folder), names, by, where, filter_attributes, calendar
    )
