"""Analyses of receivables, denials, payers, providers, patients and coding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.operators import (
    cash,
    coding,
    denials,
    follow_up,
    identity,
    patients,
    payers,
    providers,
    receivables,
    resubmissions,
    revenue,
    sampling,
    similarity,
)
from claimworks.operators.denial_patterns import find_denial_patterns
from claimworks.sources.storage import scratch_folder, store
from claimworks.sources.tables import read_tables


def open_claims_aging(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Summarize open claims by payer and aging bucket."""
    inputs = read_tables(spark, folder, "claims", "payments", "payers")
    return receivables.open_claims_aging(*inputs, calendar)


def daily_receivables(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute the daily accounts receivable balance per payer."""
    inputs = read_tables(spark, folder, "claims", "payments", "payers")
    return receivables.daily_receivables(*inputs, calendar)


def payment_lag_triangle(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate payments by service month and payment lag in months."""
    inputs = read_tables(spark, folder, "claims", "payments")
    return receivables.payment_lag_triangle(*inputs, calendar)


def payment_survival_curve(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute the fraction of each payer's claims still open, by days since submission."""
    inputs = read_tables(spark, folder, "claims", "payments", "payers")
    return receivables.payment_survival_curve(*inputs, calendar)


def remittance_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute remittance totals per check or transfer."""
    return cash.remittance_deposits(*read_tables(spark, folder, "payments", "claims"))


def denial_trend_by_payer(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute the monthly denial rate per payer."""
    inputs = read_tables(spark, folder, "claims", "payers")
    return denials.denial_trend_by_payer(*inputs, calendar)


def denial_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the recovery rate, recovered amount and time to recovery for denied claims."""
    return denials.denial_recovery(*read_tables(spark, folder, "payments"))


def top_denied_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payer's top ten procedures by denied charges."""
    inputs = read_tables(
        spark, folder, "claim_lines", "claims", "payers", "medical_codes"
    )
    return denials.top_denied_procedures(*inputs)


def adjusted_denial_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate payer and provider effects on denials, each adjusted for the other."""
    inputs = read_tables(spark, folder, "claims", "payers", "providers")
    return denials.adjusted_denial_factors(*inputs)


def underpaid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find claim lines whose allowed amount is far below the payer's typical amount."""
    return payers.underpaid_lines(*read_tables(spark, folder, "claim_lines", "claims"))


def acknowledgment_turnaround(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute each payer's claim acknowledgment turnaround in business days."""
    inputs = read_tables(spark, folder, "acknowledgments", "claims", "payers")
    return payers.acknowledgment_turnaround(*inputs, calendar)


def approx_payment_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of payment delay and amount."""
    inputs = read_tables(spark, folder, "payments", "claims", "payers")
    return payers.approx_payment_percentiles(*inputs)


def provider_productivity(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute monthly productivity per provider, ranked within each specialty."""
    inputs = read_tables(
        spark, folder, "claim_lines", "claims", "providers", "medical_codes"
    )
    return providers.provider_productivity(*inputs, calendar)


def provider_flow_rank(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Rank providers by PageRank in the patient flow graph."""
    inputs = read_tables(spark, folder, "claims", "providers")
    return providers.provider_page_rank(*inputs, calendar)


def care_episodes(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each patient's episodes of care and their cost."""
    inputs = read_tables(spark, folder, "claims")
    return patients.care_episodes(*inputs, calendar)


def patient_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve all patient records for the same person to a single key."""
    return identity.resolve_patient_identities(*read_tables(spark, folder, "patients"))


def similar_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Find patient records with the same birth date and a fuzzy name match."""
    return similarity.find_similar_patients(*read_tables(spark, folder, "patients"))


def procedure_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find procedures that are frequently billed together."""
    return coding.procedure_bundles(*read_tables(spark, folder, "claim_lines"))


def approx_frequent_code_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent procedure and diagnosis code pairs."""
    return coding.frequent_code_pairs(*read_tables(spark, folder, "claim_lines"))


def claim_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic weighted sample of paid claims, stratified by payer."""
    return sampling.sample_claims_for_audit(
        *read_tables(spark, folder, "claims", "payers")
    )


def approx_distinct_patients(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Estimate distinct patient counts by payer, month, both and overall from stored sketches."""
    sketches_df = patients.build_patient_sketches(
        *read_tables(spark, folder, "claims", "payers"), calendar
    )
    stored_df = store(
        sketches_df, output or scratch_folder(spark, "patients"), "patient_sketches"
    )
    return patients.estimate_distinct_patients(
        stored_df.cube("payer_key", "service_month")
    )


def payer_fee_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each payer's fee schedule from the observed allowed amounts per procedure."""
    return payers.payer_fee_schedule(
        *read_tables(spark, folder, "claim_lines", "claims")
    )


def revenue_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each payer's billed total into components, from write-offs to cash collected."""
    return revenue.revenue_waterfall(*read_tables(spark, folder, "claims", "payers"))


def clean_claim_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each payer's claims that needed no rework."""
    inputs = read_tables(
        spark, folder, "claims", "acknowledgments", "payments", "payers"
    )
    return revenue.clean_claim_rate(*inputs)


def submission_lag_by_location(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute claim submission lag per location and the effect of late submission on denials."""
    inputs = read_tables(spark, folder, "claims", "locations")
    return revenue.submission_lag_by_location(*inputs, calendar)


def abandoned_rejections(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find rejected visits with no successful resubmission, along with the charges at risk."""
    inputs = read_tables(spark, folder, "claims", "claim_lines")
    return follow_up.find_abandoned_rejections(*inputs, calendar)


def credit_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Find claims that the payer has overpaid."""
    return follow_up.find_credit_balances(
        *read_tables(spark, folder, "claims", "payments")
    )


def rejected_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Find submission batches mostly rejected for syntax errors, with the rejection reasons."""
    return follow_up.find_rejected_batches(
        *read_tables(spark, folder, "claims", "acknowledgments")
    )


def resubmission_chains(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Trace each rejected or denied claim through its resubmissions to the final outcome."""
    inputs = read_tables(spark, folder, "claim_replacements", "claims", "payments")
    return resubmissions.resubmission_chains(*inputs, calendar)


def revenue_change_drivers(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Split each payer's year-over-year change in allowed revenue into volume, mix and price."""
    inputs = read_tables(spark, folder, "claim_lines", "claims")
    return revenue.revenue_change_drivers(*inputs, calendar)


def denial_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Find combinations of claim attributes with a higher denial rate than their subsets."""
    return find_denial_patterns(*read_tables(spark, folder, "claims", "claim_lines"))
