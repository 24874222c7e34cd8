"""Accounts receivable balances, aging and payment lag.

Claims are aggregated by payer and day before any running sum, so window partitions are bounded by
the number of calendar days, regardless of payer skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    aging_bucket,
    month_index,
)
from claimworks.functions.money import coalesce_zero, sum_or_zero
from claimworks.functions.ratios import ratio
from claimworks.functions.status import is_rejected
from claimworks.operators.children import join_to_claims
from claimworks.schema import PAYMENTS


def _get_receivable_claims(
    claims: DataFrame, payers: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return non-rejected claims with a known payer and a valid `submitted` date."""
    return (
        claims.filter(~is_rejected())
        .select(
            "claim_key",
            "payer_key",
            "total_billed_amount",
            calendar.day_of("submission_date_key").alias("submitted"),
        )
        .filter("submitted IS NOT NULL")
        .join(payers, "payer_key", "left_semi")
    )


def _get_first_payment_dates(payments: DataFrame, calendar: Calendar) -> DataFrame:
    return (
        payments.filter(F.col("payment_date") <= calendar.as_of)
        .groupBy("claim_key")
        .agg(F.min("payment_date").alias("first_paid"))
    )


def open_claims_aging(
    claims: DataFrame,
    payments: DataFrame,
    payers: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Summarize claims awaiting remittance on the as-of date by payer and age since submission."""
    return (
        _get_receivable_claims(claims, payers, calendar)
        .join(_get_first_payment_dates(payments, calendar), "claim_key", "left_anti")
        .withColumn("age", F.datediff(F.lit(calendar.as_of), "submitted"))
        .groupBy("payer_key", aging_bucket("age").alias("aging_bucket"))
        .agg(
            F.count("*").alias("claim_count"),
            sum_or_zero("total_billed_amount").alias("open_billed"),
            F.max("age").alias("oldest_days"),
        )
    )


def daily_receivables(
    claims: DataFrame,
    payments: DataFrame,
    payers: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    billing_days: int = 90,
) -> DataFrame:
    """Return each payer's open claim count and balance at the end of each day.

    A claim is added to the balance on submission and removed on its first remittance, so it
    produces two deltas rather than one row per open day. `days_in_receivables` is the balance
    divided by the average daily billed amount over the trailing `billing_days`.
    """
    billed = F.col("total_billed_amount")
    close_date = F.when(
        F.isnotnull("first_paid"), F.greatest("first_paid", "submitted")
    )
    open_delta = alias_columns(balance_date="submitted", claims=F.lit(1), amount=billed)
    close_delta = alias_columns(
        balance_date=close_date, claims=F.lit(-1), amount=-billed
    )
    daily_deltas = (
        _get_receivable_claims(claims, payers, calendar)
        .join(_get_first_payment_dates(payments, calendar), "claim_key", "left")
        .select(
            "payer_key",
            F.inline(F.array(F.struct(*open_delta), F.struct(*close_delta))),
        )
        .groupBy("payer_key", "balance_date")
        .agg(
            F.sum("claims").alias("claims"),
            F.sum("amount").alias("amount"),
            F.sum(F.when(F.col("claims") > 0, F.col("amount"))).alias("newly_billed"),
        )
    )
    date_spine = F.explode(F.sequence(F.lit(calendar.first_day), F.lit(calendar.as_of)))
    payer_window = Window.partitionBy("payer_key").orderBy("balance_date")
    cumulative_window = payer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    trailing_window = payer_window.rowsBetween(1 - billing_days, Window.currentRow)
    balance = coalesce_zero(F.sum("amount").over(cumulative_window))
    return (
        payers.select("payer_key", date_spine.alias("balance_date"))
        .join(daily_deltas, ["payer_key", "balance_date"], "left")
        .select(
            "payer_key",
            "balance_date",
            *alias_columns(
                open_claims=F.coalesce(
                    F.sum("claims").over(cumulative_window), F.lit(0)
                ),
                open_billed=balance,
                days_in_receivables=ratio(
                    balance * billing_days, F.sum("newly_billed").over(trailing_window)
                ),
            ),
        )
    )


def payment_lag_triangle(
    claims: DataFrame, payments: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return paid amounts by service month and payment lag in months, through the as-of month."""
    dated_claims = claims.select(
        "claim_key",
        "total_billed_amount",
        calendar.month_of("service_date_key").alias("service_month"),
    ).filter("service_month IS NOT NULL")

    def months_after_service(day):
        return month_index(day) - month_index("service_month")

    paid_by_lag = (
        join_to_claims(
            payments.filter(calendar.covers("payment_date")), PAYMENTS, dated_claims
        )
        .groupBy(
            "service_month", months_after_service("payment_date").alias("lag_months")
        )
        .agg(F.sum("paid_amount").alias("cash"))
    )
    lags = F.sequence(F.lit(0), months_after_service(F.lit(calendar.as_of)))
    triangle = (
        dated_claims.groupBy("service_month")
        .agg(F.sum("total_billed_amount").alias("billed"))
        .withColumn("lag_months", F.explode(lags))
    )
    cumulative_paid = coalesce_zero(
        F.sum("cash").over(Window.partitionBy("service_month").orderBy("lag_months"))
    )
    return triangle.join(paid_by_lag, ["service_month", "lag_months"], "left").select(
        "service_month",
        "lag_months",
        *alias_columns(
            paid_amount=coalesce_zero("cash"),
            cumulative_paid=cumulative_paid,
            collected_share=ratio(cumulative_paid, "billed"),
        ),
    )


def payment_survival_curve(
    claims: DataFrame,
    payments: DataFrame,
    payers: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Estimate each payer's share of claims still open by days since submission (Kaplan-Meier).

    Averaging over remittances understates a slow payer's delay, because its slowest claims have no
    remittance yet. Here open claims are included as right-censored at the as-of date.
    """
    # The set holds at most one entry per calendar day, however many payments a claim has.
    payment_dates = (
        payments.filter(calendar.covers("payment_date"))
        .groupBy("claim_key")
        .agg(F.collect_set("payment_date").alias("payment_days"))
    )
    first_remittance_date = F.array_min(
        F.filter("payment_days", lambda day: day >= F.col("submitted"))
    )
    duration = F.datediff(F.coalesce("answered_on", F.lit(calendar.as_of)), "submitted")
    durations = (
        _get_receivable_claims(claims, payers, calendar)
        .join(payment_dates, "claim_key", "left")
        .withColumn("answered_on", first_remittance_date)
        .groupBy("payer_key", duration.alias("duration_days"))
        .agg(F.count("*").alias("ended"), F.count("answered_on").alias("answered"))
    )
    payer_window = Window.partitionBy("payer_key")
    survival_factor = 1 - F.col("answered") / F.col("at_risk")
    return (
        durations.withColumn(
            "at_risk",
            F.sum("ended").over(payer_window.orderBy(F.desc("duration_days"))),
        )
        .filter("answered > 0")
        .select(
            "payer_key",
            "duration_days",
            "at_risk",
            "answered",
            F.product(survival_factor)
            .over(payer_window.orderBy("duration_days"))
            .alias("open_share"),
        )
    )
