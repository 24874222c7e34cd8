"""Structured Streaming jobs that read files from an input folder.

Each job processes the available files, stops, and returns its output table. A rerun with the same
`output` reads only new files. If `interval` is set, the job keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimworks.sources.storage import scratch_folder
from claimworks.sources.tables import open_tables
from claimworks.streaming import charges, claims, payers
from claimworks.streaming.sinks import await_all


def stream_claim_upserts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert claim changes and return the latest version of each changed claim."""
    tables = open_tables(spark, folder)
    output = output or scratch_folder(spark, "stream")
    await_all(
        claims.start_claim_upserts(tables.stream("extract_records"), output, interval)
    )
    current_claims_df = claims.current_claims(spark, output).read()
    return current_claims_df.select(
        "claim_key",
        "record_key",
        "exported_at",
        "claim_status",
        "total_paid_amount",
        "version_count",
    )


def stream_claim_tracker(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track payer responses and return the current state of each claim."""
    tables = open_tables(spark, folder)
    output = output or scratch_folder(spark, "stream")
    response_streams = tables.stream("acknowledgments"), tables.stream("payments")
    await_all(claims.start_claim_tracker(*response_streams, output, interval))
    return claims.claim_states(spark, output).read()


def stream_overdue_acknowledgments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return claims with a late or missing syntax acknowledgment."""
    tables = open_tables(spark, folder)
    output = output or scratch_folder(spark, "stream")
    inputs = tables.stream("claims"), tables.stream("acknowledgments")
    await_all(claims.start_acknowledgment_monitor(*inputs, output, interval))
    return claims.report_overdue_claims(spark, output)


def stream_daily_cash(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate paid amounts and denials by day and payer."""
    tables = open_tables(spark, folder)
    output = output or scratch_folder(spark, "stream")
    inputs = tables.stream("payments"), tables["claims"]
    await_all(payers.start_daily_cash(*inputs, output, interval))
    return payers.open_daily_cash_table(spark, output).read()


def stream_rejection_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count rejections by payer and seven-day window, flagging unusually high levels."""
    tables = open_tables(spark, folder)
    output = output or scratch_folder(spark, "stream")
    inputs = tables.stream("acknowledgments"), tables["claims"]
    await_all(payers.start_rejection_alerts(*inputs, output, interval))
    return payers.open_rejection_windows_table(spark, output).read()


def stream_encounter_charges(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Price service lines as encounters arrive and return monthly charges by provider."""
    tables = open_tables(spark, folder)
    output = output or scratch_folder(spark, "stream")
    inputs = tables.stream("encounters"), tables["medical_codes"]
    await_all(charges.start_encounter_charges(*inputs, output, interval))
    return charges.monthly_charges(charges.read_charge_lines(spark, output))
