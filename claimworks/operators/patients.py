"""Patient analytics: episodes of care and approximate distinct patient counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.functions.money import sum_or_zero


def care_episodes(
    claims: DataFrame, calendar: Calendar = DEFAULT_CALENDAR, max_gap_days: int = 30
) -> DataFrame:
    """Sessionize each patient's claims into episodes, split at gaps longer than `max_gap_days`.

    Claims are pre-aggregated by patient, day and provider before the window sort, so even a
    high-volume walk-in account has at most one row per provider and day.
    """
    visits = (
        claims.withColumn("day", calendar.day_of("service_date_key"))
        .dropna(subset=["patient_key", "day"])
        .groupBy("patient_key", "day", "provider_key")
        .agg(
            F.count("*").alias("claims"),
            F.sum("total_billed_amount").alias("billed"),
            F.sum("total_paid_amount").alias("paid"),
        )
    )
    patient_window = Window.partitionBy("patient_key").orderBy("day")
    is_same_episode = (
        F.datediff("day", F.lag("day").over(patient_window)) <= max_gap_days
    )
    return (
        visits.withColumn("starts", F.when(is_same_episode, 0).otherwise(1))
        .withColumn("episode_number", F.sum("starts").over(patient_window).cast("int"))
        .groupBy("patient_key", "episode_number")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            F.sum("claims").alias("claim_count"),
            F.count_distinct("provider_key").alias("provider_count"),
            sum_or_zero("billed").alias("total_billed"),
            sum_or_zero("paid").alias("total_paid"),
        )
    )


def build_patient_sketches(
    claims: DataFrame,
    payers: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    precision: int = 14,
) -> DataFrame:
    """Build a HyperLogLog sketch of patients and an exact claim count per payer and month.

    Distinct counts are not additive, but sketches can be merged. At the default precision a
    sketch takes at most 16 KiB and has a standard error below 1%.
    """
    return (
        claims.withColumn("service_month", calendar.month_of("service_date_key"))
        .dropna(subset=["patient_key", "service_month"])
        .join(payers, "payer_key", "left_semi")
        .groupBy("payer_key", "service_month")
        .agg(
            F.count("*").alias("claim_count"),
            F.hll_sketch_agg("patient_key", precision).alias("patients"),
        )
    )


def estimate_distinct_patients(grouped_sketches: GroupedData) -> DataFrame:
    """Count claims and estimate distinct patients for any grouping of `build_patient_sketches`."""
    return grouped_sketches.agg(
        F.sum("claim_count").alias("claim_count"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patient_estimate"),
    )
