"""Revenue cycle metrics: revenue waterfall, clean claim rate, submission lag and change drivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks import terms
from claimworks.functions.columns import alias_columns
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.functions.money import coalesce_zero, sum_or_zero
from claimworks.functions.ratios import ratio
from claimworks.functions.status import is_adjudicated, is_denied, is_paid
from claimworks.operators.children import join_to_claims
from claimworks.schema import CLAIM_LINES


def revenue_waterfall(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Split each payer's billed total into six components that sum to it.

    Billed minus paid conflates contractual discounts with recoverable revenue. Here a paid claim
    is split into the `contractual` write-off down to the allowed amount, the `patient`
    responsibility, the `paid` amount and the `short_paid` remainder. Other claims count in full as
    `denied` or `undecided`. Null amounts are treated as 0.
    """
    billed = coalesce_zero("total_billed_amount")
    allowed = coalesce_zero("total_allowed_amount")
    paid = coalesce_zero("total_paid_amount")
    patient_resp = coalesce_zero("patient_responsibility")
    components = {
        "billed": billed,
        "undecided": F.when(is_adjudicated(), 0).otherwise(billed),
        "denied": F.when(is_denied(), billed),
        "contractual": F.when(is_paid(), billed - allowed),
        "short_paid": F.when(is_paid(), allowed - patient_resp - paid),
        "patient": F.when(is_paid(), patient_resp),
        "paid": F.when(is_paid(), paid),
    }
    return (
        claims.groupBy("payer_key")
        .agg(
            *(
                sum_or_zero(amount).alias(f"{name}_amount")
                for name, amount in components.items()
            )
        )
        .join(payers, "payer_key", "left_semi")
    )


def clean_claim_rate(
    claims: DataFrame,
    acknowledgments: DataFrame,
    payments: DataFrame,
    payers: DataFrame,
) -> DataFrame:
    """Return each payer's share of settled claims that needed no rework.

    A claim is settled once it is rejected or has a remittance. It is clean if it was never
    rejected and has exactly one remittance, which is not a denial. Unlike the first pass rate,
    which counts acknowledgment rows, this counts claims and tracks them to their final outcome.
    """
    rejections = (
        acknowledgments.filter(F.col("status") == terms.REJECTED)
        .groupBy("claim_key")
        .agg(F.lit(True).alias("rejected"))
    )
    remittances = payments.groupBy("claim_key").agg(
        (F.count("denial_category") > 0).alias("denied"),
        (F.min("payment_key") != F.max("payment_key")).alias("corrected"),
    )
    outcome = (
        F.when(F.col("rejected"), "rejected")
        .when(F.col("denied"), "denied")
        .when(F.col("corrected"), "corrected")
        .when(~F.col("corrected"), "clean")
    )
    outcome_counts = (
        F.count_if(F.col("fate") == name).alias(f"{name}_claims")
        for name in ("rejected", "denied", "corrected", "clean")
    )
    return (
        claims.join(rejections, "claim_key", "left")
        .join(remittances, "claim_key", "left")
        .withColumn("fate", outcome)
        .groupBy("payer_key")
        .agg(F.count("fate").alias("settled_claims"), *outcome_counts)
        .join(payers, "payer_key", "left_semi")
        .withColumn("clean_claim_rate", ratio("clean_claims", "settled_claims"))
    )


def submission_lag_by_location(
    claims: DataFrame,
    locations: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    target_days: int = 7,
) -> DataFrame:
    """Return each location's submission lag and denial rates for on-time and late claims.

    A claim is late if it was submitted more than `target_days` after the service date. Denial rates
    are computed over adjudicated claims. Claims with invalid or out-of-order dates are excluded.
    """
    lag = F.datediff(
        calendar.day_of("submission_date_key"), calendar.day_of("service_date_key")
    )
    is_late = F.col("lag") > target_days

    def denial_rate(condition: Column) -> Column:
        return ratio(
            F.count_if(condition & is_denied()),
            F.count_if(condition & is_adjudicated()),
        )

    per_location = (
        claims.withColumn("lag", lag)
        .filter("lag >= 0")
        .groupBy("location_key")
        .agg(
            F.count("*").alias("claim_count"),
            F.avg("lag").alias("avg_lag_days"),
            F.count_if(is_late).alias("late_claims"),
            sum_or_zero(F.when(is_late, F.col("total_billed_amount"))).alias(
                "late_billed"
            ),
            denial_rate(~is_late).alias("prompt_denial_rate"),
            denial_rate(is_late).alias("late_denial_rate"),
        )
    )
    return locations.select("location_key", "location_name").join(
        per_location, "location_key"
    )


def revenue_change_drivers(
    claim_lines: DataFrame, claims: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Decompose each payer's year-over-year change in allowed revenue into volume, mix and price.

    The as-of year is compared with the prior year. `volume_index` is the change in paid lines,
    `mix_index` is the shift between services at prior-year average amounts, and `price_index` is
    the change in amounts for the same services. A service is a (procedure, units) pair; new
    services are attributed to mix. The indexes are null unless both years have lines.
    """
    years_ago = calendar.as_of.year - F.year(calendar.day_of("service_date_key"))
    paid_claims = claims.filter(
        is_paid() & F.isnotnull("payer_key") & (years_ago <= 1)
    ).select("claim_key", "payer_key", (years_ago == 0).alias("is_current"))
    valid_lines = claim_lines.filter(
        "procedure_code_key IS NOT NULL AND units > 0 AND allowed_amount > 0"
    )
    is_current = F.col("is_current")
    allowed = F.col("allowed_amount")
    per_service = (
        join_to_claims(valid_lines, CLAIM_LINES, paid_claims)
        .groupBy("payer_key", "procedure_code_key", "units")
        .agg(
            *alias_columns(
                base_lines=F.count_if(~is_current), lines=F.count_if(is_current)
            ),
            F.sum(F.when(~is_current, allowed)).alias("base"),
            F.sum(F.when(is_current, allowed)).alias("now"),
        )
    )
    revenue_at_base_prices = F.sum(
        F.coalesce(ratio("base", "base_lines") * F.col("lines"), "now")
    )
    volume_index = ratio(F.sum("lines"), F.sum("base_lines"))
    indexes = {
        "volume_index": volume_index,
        "mix_index": ratio(revenue_at_base_prices, F.sum("base") * volume_index),
        "price_index": ratio(F.sum("now"), revenue_at_base_prices),
    }
    return per_service.groupBy("payer_key").agg(
        *alias_columns(
            base_allowed=sum_or_zero("base"), current_allowed=sum_or_zero("now")
        ),
        *(
            F.when(volume_index > 0, index).alias(name)
            for name, index in indexes.items()
        ),
    )
