"""Billing office worklists for amounts that the standard reports do not show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimworks import terms
from claimworks.functions.columns import any_of
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.functions.money import MONEY, floor_at_zero, coalesce_zero, total
from claimworks.functions.ratios import ratio
from claimworks.functions.status import is_rejected
from claimworks.operators.children import group_by_claim
from claimworks.operators.posting import net_remittances
from claimworks.operators.rows import broadcast_if_small
from claimworks.schema import CLAIM_LINES
from claimworks.sources.storage import checkpoint

_VISIT_KEYS = ("patient_key", "provider_key", "service_date_key")


def find_abandoned_rejections(
    claims: DataFrame, claim_lines: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the latest claim and at-risk charges for each visit whose claims were all rejected.

    A rejected claim has zero amounts and no pending remittance, so it appears in neither the
    revenue nor the aging reports. Unless it is resubmitted within the payer's timely filing limit,
    the visit is never paid. A visit is keyed by patient, provider and service date; a claim with
    a null in any of these is its own visit. The latest claim is selected by submission date, with
    ties broken by the highest key.
    """
    fallback_key = F.when(any_of(map(F.isnull, _VISIT_KEYS)), F.col("claim_key")).alias(
        "alone"
    )
    submission_order = F.struct(calendar.day_of("submission_date_key"), "claim_key")
    last_attempts = checkpoint(
        claims.groupBy(*_VISIT_KEYS, fallback_key)
        .agg(
            F.max(submission_order)["claim_key"].alias("claim_key"),
            F.count("*").alias("attempts"),
            F.bool_and(is_rejected()).alias("all_rejected"),
        )
        .filter("all_rejected")
        .select("claim_key", "attempts")
    )
    last_attempts = broadcast_if_small(last_attempts)
    lines = claim_lines.join(last_attempts, "claim_key", "left_semi")
    charges = group_by_claim(lines, CLAIM_LINES).agg(
        total("charge_amount").alias("charges")
    )
    age_days = F.datediff(F.lit(calendar.as_of), calendar.day_of("service_date_key"))
    return (
        claims.filter(is_rejected())
        .join(last_attempts, "claim_key")
        .join(charges, "claim_key", "left")
        .select(
            "claim_key",
            "payer_key",
            "claim_status",
            "attempts",
            age_days.alias("days_since_service"),
            coalesce_zero("charges").alias("charges_at_stake"),
        )
    )


def find_credit_balances(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Return claims that need a refund because the payer overpaid, net of reversals.

    The payer owes the allowed amount minus patient responsibility. Claims without an allowed
    amount cannot be evaluated. In report totals, overpayments mask underpayments on other claims.
    """
    owed_amount = floor_at_zero(
        F.col("total_allowed_amount") - coalesce_zero("patient_responsibility")
    )
    return (
        claims.select("claim_key", "payer_key", owed_amount.alias("owed_amount"))
        .join(net_remittances(payments).drop("net_patient"), "claim_key")
        .withColumn(
            "overpaid_amount", (F.col("net_paid") - F.col("owed_amount")).cast(MONEY)
        )
        .filter("overpaid_amount > 0")
    )


def find_rejected_batches(
    claims: DataFrame, acknowledgments: DataFrame, min_rejected: int = 3
) -> DataFrame:
    """Return submission batches where a 999 rejected most claims, and at least `min_rejected`.

    This suggests a single envelope error that can be fixed once, rather than claim-level errors.
    `main_reason` is the batch's most frequent rejection code, with ties broken by the lowest code.
    """
    rejections = (
        acknowledgments.filter(F.col("transaction_type") == terms.SYNTAX_ACK)
        .filter(F.col("status") == terms.REJECTED)
        .groupBy("claim_key")
        .agg(
            F.min("rejection_reason_code").alias("reason"),
            F.lit(True).alias("rejected"),
        )
    )
    counts_by_reason = (
        claims.filter("interchange_id IS NOT NULL")
        .join(rejections, "claim_key", "left")
        .groupBy("interchange_id", "reason")
        .agg(F.count("*").alias("claims"), F.count("rejected").alias("rejected"))
    )
    frequency_order = F.when(
        F.isnotnull("reason"), F.struct(-F.col("rejected"), "reason")
    )
    rejected_count = F.col("rejected_claims")
    return (
        counts_by_reason.groupBy("interchange_id")
        .agg(
            F.sum("claims").alias("claim_count"),
            F.sum("rejected").alias("rejected_claims"),
            F.min(frequency_order)["reason"].alias("main_reason"),
        )
        .filter(
            (rejected_count >= min_rejected)
            & (rejected_count * 2 > F.col("claim_count"))
        )
        .withColumn("rejection_rate", ratio(rejected_count, "claim_count"))
    )
