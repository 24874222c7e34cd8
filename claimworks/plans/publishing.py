"""Publish the standard reports and the dashboard table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.operators.measures import build_dashboard_cube
from claimworks.operators.reports import (
    CLAIM_SUMMARY,
    PAYMENT_COLUMNS,
    claim_summary,
    build_standard_reports,
)
from claimworks.operators.rows import distinct_rows, union_all
from claimworks.schema import PAYMENTS
from claimworks.session import run_concurrently
from claimworks.sources.extracts import read_back, write_csv
from claimworks.sources.storage import store, temporary_folder
from claimworks.sources.tables import DeduplicatedTables, Tables


def publish_reports(
    spark: SparkSession,
    tables: Tables,
    output: str,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Write each standard report as CSV to `<output>/<report>`, preserving its sort order.

    All reports read the same files from `tables`, so they reflect a consistent warehouse snapshot.
    Returns a manifest with each report's name and the row count read back from its output.
    """

    def publish_report(name: str, report_df: DataFrame) -> DataFrame:
        write_csv(report_df, output, name)
        written_df = read_back(spark, output, name, report_df.columns)
        return written_df.selectExpr(f"'{name}' AS report_name", "1 AS row")

    with temporary_folder(spark, "report-input") as temp_dir:
        reports = build_standard_reports(
            prepare_report_tables(spark, tables, temp_dir, calendar), calendar
        )
        written_dfs = run_concurrently(
            spark, (partial(publish_report, *entry) for entry in reports.items())
        )
    report_names_df = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(reports))).alias("report_name")
    )
    return (
        union_all([report_names_df, *written_dfs])
        .groupBy("report_name")
        .agg(F.count("row").alias("row_count"))
    )


def prepare_report_tables(
    spark: SparkSession,
    tables: Tables,
    temp_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> Tables:
    """Materialize the claim summary and deduplicated payments once for reuse by all reports."""
    shared_inputs = {
        CLAIM_SUMMARY: claim_summary(tables, calendar),
        "payments": distinct_rows(tables, PAYMENTS).select(
            PAYMENTS.key, *PAYMENT_COLUMNS
        ),
    }
    write_tasks = (
        partial(store, df, temp_dir, name) for name, df in shared_inputs.items()
    )
    passthrough_tables = {
        name: tables[name] for name in ("claims", "payers", "providers")
    }
    return DeduplicatedTables(
        zip(shared_inputs, run_concurrently(spark, write_tasks)), **passthrough_tables
    )


def refresh_dashboard(
    tables: Tables, output: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Overwrite `<output>/dashboard` with the cube of measures for every dashboard slice."""
    return store(build_dashboard_cube(tables, calendar), output, "dashboard")
