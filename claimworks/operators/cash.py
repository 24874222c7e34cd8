"""Cash accounting for bank deposit reconciliation and month-end close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks.functions.columns import any_of
from claimworks.functions.dates import month_start
from claimworks.functions.money import sum_or_zero
from claimworks.operators.children import join_to_claims
from claimworks.schema import PAYMENTS


def remittance_deposits(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate payments by check or EFT number for bank reconciliation.

    `unmatched_amount` is the total of payments with no matching claim. `is_mixed` flags a number
    that spans multiple dates, methods or payers, and so probably covers more than one deposit.
    """

    def has_multiple_values(column: str) -> Column:
        return ~F.min(column).eqNullSafe(F.max(column))

    paid = F.col("paid_amount")
    claim_payers = claims.select("claim_key", "payer_key", F.lit(True).alias("matched"))
    return (
        join_to_claims(
            payments.filter("check_eft_number IS NOT NULL"),
            PAYMENTS,
            claim_payers,
            "left",
        )
        .groupBy("check_eft_number")
        .agg(
            F.count("*").alias("payment_count"),
            F.min("payment_date").alias("deposit_date"),
            sum_or_zero(paid).alias("deposit_amount"),
            sum_or_zero(F.when(paid < 0, paid)).alias("reversed_amount"),
            sum_or_zero(F.when(F.isnull("matched"), paid)).alias("unmatched_amount"),
            any_of(
                map(
                    has_multiple_values, ("payment_date", "payment_method", "payer_key")
                )
            ).alias("is_mixed"),
        )
    )


def book_payments(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Return deduplicated, dated payments with their month, payer and late-arrival flag.

    A payment is late if it missed the month-end close, at midnight at the end of the month.
    """
    closes_at = F.add_months(month_start("payment_date"), 1).cast("timestamp_ntz")
    dated_payments = payments.filter("payment_date IS NOT NULL")
    return join_to_claims(
        dated_payments, PAYMENTS, claims.select("claim_key", "payer_key"), "left"
    ).select(
        "payment_key",
        "payer_key",
        "paid_amount",
        "received_at",
        month_start("payment_date").alias("payment_month"),
        (F.col("received_at") >= closes_at).alias("is_late"),
    )
