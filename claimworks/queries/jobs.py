"""Batch jobs. Each writes its tables to `output`, then reads back and returns its main result."""

from __future__ import annotations

import logging
import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.operators import conform
from claimworks.operators.pseudonyms import DEFAULT_GROUP_SIZE
from claimworks.plans import (
    billing,
    cycle,
    development_copy,
    export,
    intake,
    layout,
    maintenance,
    monthly_cash,
    publishing,
    quality,
    relational,
)
from claimworks.schema import CLAIMS, PATIENTS, TABLES
from claimworks.sources import extracts, jdbc
from claimworks.sources.storage import scratch_folder
from claimworks.sources.tables import open_tables, read_tables

log = logging.getLogger(__name__)

# Load timestamp for the period covered by the default calendar.
DEFAULT_LOAD_TIME = datetime(2026, 1, 15)

_PROCESS_SECRET = secrets.token_hex(32)


def read_extract(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse raw patient records into named string columns and quarantine malformed records."""
    raw_df = open_tables(spark, folder)["extract_records"]
    return intake.read_records(
        raw_df, PATIENTS, output or scratch_folder(spark, "intake")
    )


def conform_table(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Cast raw claim records to the warehouse schema and quarantine invalid records."""
    raw_df = open_tables(spark, folder)["extract_records"]
    return intake.conform_records(
        raw_df, CLAIMS, loaded_at, output or scratch_folder(spark, "intake")
    )


def write_extract(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Export all tables as CSV extracts, and return the patients read back from the export."""
    output = output or scratch_folder(spark, "extracts")
    row_counts = export.export_extracts(
        spark, open_tables(spark, folder), output, calendar
    )
    log.info("rows written to %s: %s", output, row_counts)
    raw_df = extracts.read_back(spark, output, PATIENTS.name, PATIENTS.columns)
    return conform.conform_table(raw_df, PATIENTS, DEFAULT_LOAD_TIME).drop(
        conform.UNREADABLE
    )


def write_jdbc(
    spark: SparkSession,
    folder: str,
    database: jdbc.Database | None = None,
    table: str = "payments",
    batch_size: int = jdbc.DEFAULT_BATCH_SIZE,
    connections: int = jdbc.DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Write a table over JDBC and read it back. Defaults to payments and an embedded database."""
    tables = open_tables(spark, folder)
    database = database or jdbc.embedded_database(spark)
    loaded_tables = export.export_to_database(
        tables, database, [TABLES[table]], batch_size, connections
    )
    return loaded_tables[table]


def publish_database(
    spark: SparkSession,
    folder: str,
    database: jdbc.Database | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
    batch_size: int = jdbc.DEFAULT_BATCH_SIZE,
    connections: int = jdbc.DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Create and load a relational star schema, and describe its non-derived columns."""
    database = database or jdbc.embedded_database(spark, "claimworks_star")
    tables = open_tables(spark, folder)
    relational.publish_database(
        spark, tables, database, calendar, batch_size, connections
    )
    is_derived = (
        "table_name = 'calendar' OR table_name = 'providers' AND column_name = 'tax_id'"
    )
    return relational.describe_database(spark, database).filter(f"NOT ({is_derived})")


def bill_encounters(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Generate claims from encounters, write them as CSV extracts, and return those claims."""
    output = output or scratch_folder(spark, "extracts")
    row_counts = billing.bill_encounters(
        spark, open_tables(spark, folder), output, calendar
    )
    log.info("rows written to %s: %s", output, row_counts)
    return billing.read_billed_claims(spark, output)


def layout_facts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Write partitioned, bucketed fact tables, and return control totals for the written data."""
    output = output or scratch_folder(spark, "layout")
    tables = open_tables(spark, folder)
    layout.layout_facts(
        spark, tables, output, layout.suggest_buckets(tables), calendar=calendar
    )
    return layout.compute_control_totals(spark, output)


def publish_reports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Write the thirteen standard reports as CSV, and return their manifest."""
    output = output or scratch_folder(spark, "reports")
    return publishing.publish_reports(
        spark, open_tables(spark, folder), output, calendar
    )


def refresh_dashboard(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Write the cube of six dashboard measures by month, payer category, specialty and location."""
    output = output or scratch_folder(spark, "dashboard")
    return publishing.refresh_dashboard(open_tables(spark, folder), output, calendar)


def run_billing_cycle(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Run billing, load the warehouse and publish the reports, resuming any interrupted run."""
    output = output or scratch_folder(spark, "cycle")
    return cycle.run_billing_cycle(spark, open_tables(spark, folder), output, calendar)


def upsert_claims(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert raw change records into the claims, and return each claim with its merge action."""
    inputs = read_tables(spark, folder, "claims", "extract_records")
    merged_df = maintenance.merge_claim_changes(
        *inputs, output or scratch_folder(spark, "merge")
    )
    return merged_df.select(
        "claim_key",
        "merge_action",
        "record_key",
        "claim_id",
        "payer_key",
        "claim_status",
        "total_billed_amount",
        "total_paid_amount",
    )


def post_remittances(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Post net remittances to the claim headers, and return the claims that changed."""
    inputs = read_tables(spark, folder, "claims", "payments")
    return maintenance.post_remittances(
        *inputs, output or scratch_folder(spark, "posting")
    )


def resolve_claim_status(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Derive each claim's status from payer responses, and return the headers that were stale."""
    inputs = read_tables(spark, folder, "claims", "acknowledgments", "payments")
    return maintenance.refresh_claim_status(
        *inputs, output or scratch_folder(spark, "status")
    )


def patient_coverage_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each patient's payer and member id history with effective date ranges."""
    raw_df = open_tables(spark, folder)["extract_records"]
    return maintenance.rebuild_coverage_history(
        raw_df, output or scratch_folder(spark, "coverage")
    )


def restate_monthly_cash(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    close_at: datetime | None = None,
) -> DataFrame:
    """Write cash per payer as of each month-end close, and restate it for late remittances."""
    inputs = read_tables(spark, folder, "payments", "claims")
    output = output or scratch_folder(spark, "cash")
    return monthly_cash.restate_monthly_cash(*inputs, output, close_at)


def pseudonymize_warehouse(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    secret: str | None = None,
    min_group_size: int = DEFAULT_GROUP_SIZE,
) -> DataFrame:
    """Copy the warehouse with pseudonymized patients, and return its claims with demographics.

    If `secret` is omitted, a random per-process secret is used and is not persisted.
    """
    pseudonymized_tables = development_copy.pseudonymize_warehouse(
        spark,
        open_tables(spark, folder),
        output or scratch_folder(spark, "pseudonymous"),
        _PROCESS_SECRET if secret is None else secret,
        min_group_size,
    )
    return development_copy.claims_with_demographics(pseudonymized_tables)


def run_quality_checks(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Run the seven warehouse data quality checks, write their findings, and return the counts."""
    output = output or scratch_folder(spark, "quality")
    return quality.run_quality_checks(
        spark, open_tables(spark, folder), output, calendar
    )
