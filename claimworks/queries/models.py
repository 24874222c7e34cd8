"""Model jobs. Each returns its predictions; models and metrics are stored in `output`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.models import (
    cash_forecast,
    denial_category,
    denial_risk,
    payment_delay,
    segments,
    unusual,
)
from claimworks.models.training import DEFAULT_CUTOFF
from claimworks.sources.storage import scratch_folder
from claimworks.sources.tables import read_tables


def predict_denials(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Predict the denial probability of each recent claim."""
    inputs = read_tables(spark, folder, "claims", "patients", "payers", "providers")
    output = output or scratch_folder(spark, "model")
    return denial_risk.predict_denials(*inputs, output, cutoff, calendar).predictions


def predict_days_to_payment(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Predict the delay in days of each recent payment."""
    inputs = read_tables(spark, folder, "payments", "claims", "payers", "providers")
    output = output or scratch_folder(spark, "model")
    return payment_delay.predict_days_to_payment(
        *inputs, output, cutoff, calendar
    ).predictions


def predict_denial_category(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Predict the category of each recent denial."""
    inputs = read_tables(
        spark, folder, "payments", "claims", "patients", "payers", "providers"
    )
    output = output or scratch_folder(spark, "model")
    return denial_category.predict_denial_category(
        *inputs, output, cutoff, calendar
    ).predictions


def forecast_weekly_cash(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: date = cash_forecast.DEFAULT_FIRST_WEEK,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Forecast weekly cash per payer for the next eight weeks."""
    inputs = read_tables(spark, folder, "payments", "claims", "payers")
    output = output or scratch_folder(spark, "model")
    return cash_forecast.forecast_weekly_cash(
        *inputs, output, cutoff, calendar
    ).predictions


def segment_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster providers into peer groups, and return each provider's distance from its cluster."""
    inputs = read_tables(
        spark, folder, "claim_lines", "claims", "providers", "medical_codes"
    )
    return segments.segment_providers(*inputs)


def unusual_claims(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute and explain each claim's anomaly score relative to its specialty."""
    inputs = read_tables(
        spark, folder, "claims", "claim_lines", "providers", "medical_codes"
    )
    return unusual.detect_unusual_claims(
        *inputs, output or scratch_folder(spark, "model")
    )
