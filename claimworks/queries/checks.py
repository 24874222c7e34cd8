"""Data quality checks and column profiling. Checks return their findings, or no rows on success."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.operators import audits, column_profiles, constraints, coverage
from claimworks.operators.rows import may_have_duplicates
from claimworks.schema import PATIENTS, PROVIDERS, WAREHOUSE_TABLES
from claimworks.sources.records import usable_versions
from claimworks.sources.tables import open_tables, read_tables


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys, claim ids and registry numbers."""
    return constraints.check_unique(open_tables(spark, folder))


def check_references(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find orphaned foreign keys."""
    return constraints.check_references(open_tables(spark, folder), calendar=calendar)


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that violate a declared column constraint."""
    return constraints.check_columns(open_tables(spark, folder))


def check_extract_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find malformed records and invalid values in the raw change extracts."""
    return constraints.check_extract_records(
        *read_tables(spark, folder, "extract_records")
    )


def reconcile_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find claim header amounts that do not reconcile with lines, remittances or each other."""
    tables = open_tables(spark, folder)
    inputs = (tables[name] for name in ("claims", "claim_lines", "payments"))
    return audits.reconcile_amounts(*inputs, has_copies=may_have_duplicates(tables))


def audit_lifecycle(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find claims with missing, unexpected or misdated acknowledgments or remittances."""
    tables = open_tables(spark, folder)
    inputs = (tables[name] for name in ("claims", "acknowledgments", "payments"))
    return audits.audit_lifecycle(*inputs, calendar, may_have_duplicates(tables))


def check_specialty_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find claim lines with codes that the provider's specialty is not allowed to bill."""
    inputs = read_tables(
        spark,
        folder,
        "claim_lines",
        "claims",
        "providers",
        "medical_codes",
        "billing_rules",
    )
    return audits.check_specialty_codes(*inputs)


def check_contract_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Find paid claims outside the contracted range for their payer type."""
    inputs = read_tables(spark, folder, "claims", "payers", "billing_rules")
    return audits.check_contract_ratios(*inputs)


def duplicate_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Find visits that were billed more than once."""
    return audits.duplicate_claims(*read_tables(spark, folder, "claims", "claim_lines"))


def check_eligibility(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find claims billed to a payer other than the one on record for the date of service."""
    claims, extract_records = read_tables(spark, folder, "claims", "extract_records")
    return coverage.check_eligibility(
        claims, usable_versions(extract_records, PATIENTS), calendar
    )


def profile_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source column: missing values, range, length, cardinality and top values."""
    # The source data has no provider tax id; billing takes it from the location.
    table_defs = [
        t.without("tax_id") if t is PROVIDERS else t for t in WAREHOUSE_TABLES
    ]
    return column_profiles.profile_columns(open_tables(spark, folder), table_defs)
