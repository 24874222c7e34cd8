"""Coverage history and eligibility checks from record versions in the patient change extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar, month_index
from claimworks.operators.rows import get_latest_per_key
from claimworks.operators.skew import (
    process_hot_keys_separately,
    skew_join,
    with_row_number_and_lead,
    with_lag,
)
from claimworks.sources.records import VERSION_COLUMNS


def patient_coverage_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each patient's payer and member ID, without gaps or overlaps.

    `versions` comes from `records.usable_versions`. If versions share an export timestamp, the last
    to arrive is kept. The current period has a null `valid_to`.
    """
    return process_hot_keys_separately(versions, "patient_key", _build_coverage_periods)


def _build_coverage_periods(versions: DataFrame, is_hot: bool) -> DataFrame:
    if not is_hot:
        # Repartition once so that all three steps share a single shuffle.
        versions = versions.repartition("patient_key")
    coverage = F.struct(
        F.col("primary_payer_key").alias("payer_key"), "insurance_member_id"
    )
    snapshots = get_latest_per_key(
        versions.select(
            "patient_key",
            "record_key",
            *alias_columns(valid_from="exported_at", cover=coverage),
        ),
        ["patient_key", "valid_from"],
        ["record_key"],
    )
    changes = with_lag(
        snapshots, "patient_key", ["valid_from"], "cover", "before", is_hot
    ).filter("cover IS DISTINCT FROM before")
    periods = with_row_number_and_lead(
        changes, "patient_key", "valid_from", "period_number", "valid_to", is_hot
    )
    return periods.select(
        "patient_key",
        F.col("period_number").cast("int"),
        "cover.*",
        "valid_from",
        "valid_to",
    )


def check_eligibility(
    claims: DataFrame, versions: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find claims whose payer differs from the payer on record at the end of the service date.

    The finding is `no_coverage` if the record has no payer and `other_payer` otherwise. Claims that
    predate a patient's first record are skipped.
    """
    dated_claims = claims.select(
        "claim_key",
        "patient_key",
        "payer_key",
        calendar.day_of("service_date_key").alias("day"),
    ).withColumn("month", month_index("day"))
    monthly_coverage = _explode_coverage_by_month(versions, calendar)
    covered_payer = F.col("covered_payer_key")
    finding = F.when(covered_payer.isNull(), "no_coverage").when(
        ~covered_payer.eqNullSafe(F.col("payer_key")), "other_payer"
    )
    return (
        skew_join(
            dated_claims,
            monthly_coverage,
            ["patient_key", "month"],
            "claim_key",
            sample_from=claims,
        )
        .filter("day >= first_day AND day <= last_day")
        .select(
            "claim_key",
            finding.alias("finding"),
            "payer_key",
            covered_payer,
            "record_key",
        )
        .filter("finding IS NOT NULL")
    )


def _explode_coverage_by_month(versions: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each version's effective date range, exploded to one row per month it overlaps.

    Only the latest version per day is kept, so a patient has at most one row per calendar day, and
    the range join compares each claim with at most 31 rows.
    """
    first_day = F.greatest(F.col("exported_at").cast("date"), F.lit(calendar.first_day))
    daily_versions = get_latest_per_key(
        versions.select(
            "patient_key",
            *VERSION_COLUMNS,
            *alias_columns(first_day=first_day, covered_payer_key="primary_payer_key"),
        ).filter(calendar.covers("first_day")),
        ["patient_key", "first_day"],
        VERSION_COLUMNS,
    )
    next_first_day = F.lead("first_day").over(
        Window.partitionBy("patient_key").orderBy("first_day")
    )
    last_day = F.coalesce(F.date_sub(next_first_day, 1), F.lit(calendar.as_of))
    months = F.sequence(month_index("first_day"), month_index("last_day"))
    return daily_versions.withColumn("last_day", last_day).withColumn(
        "month", F.explode(months)
    )
