"""Denial analytics: trends, recovery, top denied procedures, and payer and provider effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar, month_index
from claimworks.functions.money import coalesce_zero, sum_or_zero
from claimworks.functions.ratios import ratio
from claimworks.functions.status import is_adjudicated, is_denied
from claimworks.operators.children import deduplicate_by_claim, join_to_claims
from claimworks.schema import CLAIM_LINES, PAYMENTS
from claimworks.sources.storage import checkpoint

_ITERATIONS_PER_CHECKPOINT = 5


def _filter_adjudicated_claims(claims: DataFrame, payers: DataFrame) -> DataFrame:
    return claims.filter(is_adjudicated()).join(payers, "payer_key", "left_semi")


def _adjudication_count_aggs() -> list[Column]:
    return alias_columns(
        adjudicated_claims=F.count("*"), denied_claims=F.count_if(is_denied())
    )


def denial_trend_by_payer(
    claims: DataFrame,
    payers: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    rolling_months: int = 3,
) -> DataFrame:
    """Compute monthly, rolling and prior-year denial rates for each payer.

    Windows span calendar months, not rows: a month without claims is not replaced by an earlier one.
    """
    payer_window = Window.partitionBy("payer_key").orderBy(month_index("service_month"))

    def compute_window_rate(start_offset: int, end_offset: int) -> Column:
        window = payer_window.rangeBetween(start_offset, end_offset)
        return ratio(
            F.sum("denied_claims").over(window),
            F.sum("adjudicated_claims").over(window),
        )

    return (
        _filter_adjudicated_claims(claims, payers)
        .groupBy(
            "payer_key", calendar.month_of("service_date_key").alias("service_month")
        )
        .agg(*_adjudication_count_aggs())
        .filter("service_month IS NOT NULL")
        .withColumns(
            {
                "denial_rate": ratio("denied_claims", "adjudicated_claims"),
                "rolling_denial_rate": compute_window_rate(1 - rolling_months, 0),
                "prior_year_denial_rate": compute_window_rate(-12, -12),
            }
        )
    )


def denial_recovery(payments: DataFrame) -> DataFrame:
    """Compute the recovery rate, amount and time for initially denied claims, by denial category.

    A claim is recovered if its subsequent remittances net above zero. Remittances are pre-aggregated
    by claim and day, so a task holds at most one row per day for each claim.
    """
    dated_payments = deduplicate_by_claim(
        payments.dropna(subset=["claim_key", "payment_date"]), PAYMENTS
    )
    paid = coalesce_zero("paid_amount")
    daily_totals = dated_payments.groupBy("claim_key", "payment_date").agg(
        F.min(
            F.struct(
                "payment_date", "payment_key", "denial_category", paid.alias("paid")
            )
        ).alias("first"),
        F.sum(paid).alias("paid"),
        F.max(F.when(paid > 0, F.col("payment_key"))).alias("last_credit_key"),
    )
    # The initial denial may have a paid amount, which does not count as a recovery.
    has_later_credit = F.col("last_credit_key") != F.col("first.payment_key")
    denied_claims = (
        daily_totals.withColumn(
            "first", F.min("first").over(Window.partitionBy("claim_key"))
        )
        .filter("first.denial_category IS NOT NULL")
        .groupBy("claim_key", "first")
        .agg(
            F.sum("paid").alias("paid"),
            F.min(F.when(has_later_credit, F.col("payment_date"))).alias(
                "recovered_on"
            ),
        )
    )
    paid_after_denial = F.col("paid") - F.col("first.paid")
    is_recovered = paid_after_denial > 0
    days_to_recovery = F.datediff("recovered_on", "first.payment_date")
    return denied_claims.groupBy("first.denial_category").agg(
        F.count("*").alias("denied_claims"),
        F.count_if(is_recovered).alias("recovered_claims"),
        sum_or_zero(F.when(is_recovered, paid_after_denial)).alias("recovered_amount"),
        ratio(F.count_if(is_recovered), F.count("*")).alias("recovery_rate"),
        F.avg(F.when(is_recovered, days_to_recovery)).alias("avg_days_to_recovery"),
    )


def top_denied_procedures(
    claim_lines: DataFrame,
    claims: DataFrame,
    payers: DataFrame,
    medical_codes: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return each payer's `top_n` procedures, ranked by total charges on denied claims."""
    claim_outcomes = _filter_adjudicated_claims(claims, payers).select(
        "claim_key", "payer_key", is_denied().alias("denied")
    )
    codes = medical_codes.select(
        *alias_columns(procedure_code_key="code_key", procedure_code="code")
    )
    rank_window = Window.partitionBy("payer_key").orderBy(
        F.desc("denied_charges"), "procedure_code_key"
    )
    return (
        join_to_claims(claim_lines, CLAIM_LINES, claim_outcomes)
        .groupBy("payer_key", "procedure_code_key")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("denied").alias("denied_lines"),
            sum_or_zero(F.when(F.col("denied"), F.col("charge_amount"))).alias(
                "denied_charges"
            ),
        )
        .filter("denied_lines > 0")
        .join(codes, "procedure_code_key")
        .select(
            "payer_key",
            F.row_number().over(rank_window).alias("charge_rank"),
            "procedure_code",
            "line_count",
            "denied_lines",
            "denied_charges",
        )
        .filter(F.col("charge_rank") <= top_n)
    )


def adjusted_denial_factors(
    claims: DataFrame, payers: DataFrame, providers: DataFrame, iterations: int = 15
) -> DataFrame:
    """Estimate each payer's and provider's multiplicative effect on the denial probability.

    The probability is modelled as the overall rate times a payer factor times a provider factor,
    which adjusts providers for their payer mix. Factors are refitted alternately as observed over
    expected denials, with add-one smoothing to stabilize small counts. The claims are scanned once;
    the fit runs on one row per payer-provider pair.
    """
    pair_counts = checkpoint(
        _filter_adjudicated_claims(claims, payers)
        .join(providers, "provider_key", "left_semi")
        .groupBy("payer_key", "provider_key")
        .agg(*_adjudication_count_aggs())
    )
    overall_rate = pair_counts.agg(
        ratio(F.sum("denied_claims"), F.sum("adjudicated_claims"))
    ).scalar()
    fitted = pair_counts.withColumns(
        {
            "expected": F.col("adjudicated_claims") * overall_rate,
            "provider_factor": F.lit(1.0),
        }
    )

    def refit_factor(party: str, fixed_party: str) -> Column:
        party_window = Window.partitionBy(f"{party}_key")
        expected = F.sum(F.col("expected") * F.col(f"{fixed_party}_factor")).over(
            party_window
        )
        return (1 + F.sum("denied_claims").over(party_window)) / (1 + expected)

    payer_factor = refit_factor("payer", "provider")
    provider_factor = refit_factor("provider", "payer")
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            fitted = checkpoint(fitted)
        fitted = fitted.withColumn("payer_factor", payer_factor)
        fitted = fitted.withColumn("provider_factor", provider_factor)

    return (
        fitted.selectExpr(
            "stack(2, 'payer', payer_key, payer_factor, 'provider', provider_key, provider_factor)"
            " AS (party_type, party_key, factor)",
            "adjudicated_claims",
            "denied_claims",
        )
        .groupBy("party_type", "party_key")
        .agg(
            F.sum("adjudicated_claims").alias("adjudicated_claims"),
            F.sum("denied_claims").alias("denied_claims"),
            F.max("factor").alias("denial_factor"),
        )
    )
