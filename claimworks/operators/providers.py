"""Provider productivity and patient transitions between providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.operators.children import deduplicate_by_claim
from claimworks.operators.graph import page_rank
from claimworks.operators.skew import process_hot_keys_separately, with_lag
from claimworks.schema import CLAIM_LINES
from claimworks.sources.storage import checkpoint


def provider_productivity(
    claim_lines: DataFrame,
    claims: DataFrame,
    providers: DataFrame,
    medical_codes: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return each provider's monthly relative value units (RVUs), ranked within the specialty.

    RVUs are aggregated by claim, then by patient, then by provider. This gives exact distinct
    counts and avoids skew from high-volume providers.
    """
    rvu_lookup = medical_codes.selectExpr("code_key AS procedure_code_key", "rvu")
    per_claim = (
        deduplicate_by_claim(claim_lines.filter("claim_key IS NOT NULL"), CLAIM_LINES)
        .join(rvu_lookup, "procedure_code_key", "left")
        .groupBy("claim_key")
        .agg(
            F.sum(F.coalesce("units", F.lit(1).cast("smallint")) * F.col("rvu")).alias(
                "rvu"
            )
        )
    )
    per_patient = (
        claims.withColumn("service_month", calendar.month_of("service_date_key"))
        .filter("service_month IS NOT NULL")
        .join(per_claim, "claim_key")
        .groupBy("provider_key", "service_month", "patient_key")
        .agg(F.count("*").alias("claims"), F.sum("rvu").alias("rvu"))
    )
    rank_window = Window.partitionBy("specialty", "service_month").orderBy(
        F.desc("total_rvu")
    )
    return (
        per_patient.join(providers.select("provider_key", "specialty"), "provider_key")
        .groupBy("provider_key", "service_month", "specialty")
        .agg(
            F.sum("claims").alias("claim_count"),
            F.count("patient_key").alias("patient_count"),
            F.coalesce(F.sum("rvu"), F.lit(0)).cast("decimal(24,3)").alias("total_rvu"),
        )
        .withColumn("specialty_rank", F.rank().over(rank_window))
    )


def build_provider_transitions(
    claims: DataFrame, providers: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build `(source, target, weight)` edges for patient transitions between providers.

    The weight counts how often a patient's consecutive claims go from `source` to a different
    provider, `target`.
    """
    visits = (
        claims.select(
            "claim_key",
            "patient_key",
            "provider_key",
            calendar.day_of("service_date_key").alias("day"),
        )
        .dropna()
        .join(providers, "provider_key", "left_semi")
    )

    def with_previous_provider(df: DataFrame, is_hot: bool) -> DataFrame:
        order_by = ["day", "claim_key"]
        return with_lag(df, "patient_key", order_by, "provider_key", "source", is_hot)

    return (
        process_hot_keys_separately(visits, "patient_key", with_previous_provider)
        .filter("source != provider_key")
        .groupBy("source", F.col("provider_key").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def provider_page_rank(
    claims: DataFrame,
    providers: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute provider centrality using PageRank over `build_provider_transitions`."""
    transitions = checkpoint(build_provider_transitions(claims, providers, calendar))
    scores = page_rank(
        providers.selectExpr("provider_key AS node"), transitions, iterations, damping
    )
    transition_counts = (
        transitions.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, gained, lost)"
        )
        .groupBy("node")
        .agg(*alias_columns(moves_in=F.sum("gained"), moves_out=F.sum("lost")))
    )
    return (
        scores.join(transition_counts, "node", "left")
        .fillna({"moves_in": 0, "moves_out": 0})
        .selectExpr("node AS provider_key", "moves_in", "moves_out", "score")
    )
