"""Forecast weekly cash per payer from payment history and open claims.

For each payer and claim age in weeks, historical data gives the share of the open billed amount
that receives a remittance at that age, and the resulting cash. These rates are applied to currently
open claims and to new billing projected at the recent run rate. Claim status is not used: a
rejected claim stays open, which is reflected in the rates for older claims.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.functions.money import coalesce_zero
from claimworks.functions.ratios import ratio
from claimworks.models.training import ModelRun, report_metrics
from claimworks.operators.children import group_by_claim, join_to_claims
from claimworks.schema import PAYMENTS
from claimworks.sources.storage import store

DEFAULT_FIRST_WEEK = date(2025, 9, 29)

# Future billing is projected from the trailing average over this many weeks.
_RECENT_WEEKS = 8


def forecast_weekly_cash(
    payments: DataFrame,
    claims: DataFrame,
    payers: DataFrame,
    output_path: str,
    first_week: date = DEFAULT_FIRST_WEEK,
    calendar: Calendar = DEFAULT_CALENDAR,
    horizon_weeks: int = 8,
) -> ModelRun:
    """Forecast cash per payer for `horizon_weeks` weeks, using only data before `first_week`.

    The metrics are the total absolute errors of the forecast and of a naive baseline that repeats
    `last_week_paid`. They are only meaningful once the forecast period has passed.
    """
    week = _week_offset("payment_date", first_week)
    eval_payments = payments.filter(week.between(-1, horizon_weeks - 1))
    actuals = (
        join_to_claims(eval_payments, PAYMENTS, claims.select("claim_key", "payer_key"))
        .groupBy("payer_key", week.alias("week"))
        .agg(F.sum("paid_amount").alias("paid"))
        .groupBy("payer_key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "paid"))).alias(
                "paid_in"
            )
        )
    )
    totals_by_age = _aggregate_by_claim_age(
        payments, claims, payers, first_week, horizon_weeks, calendar
    )
    forecast = (
        _project_cash(totals_by_age, horizon_weeks)
        .join(actuals, "payer_key", "left")
        .select(
            "payer_key",
            *alias_columns(
                week_start=F.date_add(F.lit(first_week), F.col("week") * 7),
                last_week_paid=coalesce_zero(F.col("paid_in")[-1]),
                forecast_paid=F.round(F.greatest("expected", F.lit(0.0)), 2),
                actual_paid=coalesce_zero(F.col("paid_in")[F.col("week")]),
            ),
        )
    )
    predictions = store(forecast, output_path, "predictions")
    metrics = predictions.selectExpr(
        "count(*) AS judged_rows",
        "sum(abs(forecast_paid - actual_paid)) AS absolute_error",
        "double(sum(abs(last_week_paid - actual_paid))) AS baseline_error",
    )
    return ModelRun(
        predictions.drop("actual_paid"), report_metrics(metrics, output_path)
    )


def _week_offset(date_col: Column | str, first_week: date) -> Column:
    """Return the offset in weeks from the first forecast week (week 0)."""
    return F.floor(F.datediff(date_col, F.lit(first_week)) / 7).cast("int")


def _aggregate_by_claim_age(
    payments: DataFrame,
    claims: DataFrame,
    payers: DataFrame,
    first_week: date,
    horizon_weeks: int,
    calendar: Calendar,
) -> DataFrame:
    """Aggregate billed and paid amounts by payer and claim age in weeks.

    `answered` is the billed amount of claims first remitted at that age, `cash` is the amount paid
    on them, and `open` is the billed amount still awaiting a remittance. Every age has a row.
    Negative ages represent claims to be submitted during the forecast period.
    """
    remittances = group_by_claim(
        payments.filter(F.col("payment_date") < first_week), PAYMENTS
    ).agg(
        _week_offset(F.min("payment_date"), first_week).alias("answer_week"),
        F.sum("paid_amount").alias("cash"),
    )
    billed = F.col("total_billed_amount")
    is_open = F.isnull("answer_week")
    age = F.greatest(
        F.coalesce("answer_week", F.lit(-1)) - F.col("sent_week"), F.lit(0)
    )
    history = (
        claims.withColumn(
            "sent_week",
            _week_offset(calendar.day_of("submission_date_key"), first_week),
        )
        .filter((F.col("sent_week") < 0) & (billed > 0))
        .join(remittances, "claim_key", "left")
        .groupBy("payer_key", age.alias("age"))
        .agg(
            *alias_columns(
                answered=F.sum(F.when(~is_open, billed)),
                open=F.sum(F.when(is_open, billed)),
                cash=F.sum("cash"),
                recent=F.sum(F.when(F.col("sent_week") >= -_RECENT_WEEKS, billed)),
            )
        )
    )
    max_age = max((first_week - calendar.first_day).days // 7, 0)
    all_ages = F.explode(F.sequence(F.lit(-horizon_weeks), F.lit(max_age))).alias("age")
    return (
        payers.select("payer_key", all_ages)
        .join(history, ["payer_key", "age"], "left")
        .withColumns(
            {
                c: coalesce_zero(c).cast("double")
                for c in ("answered", "open", "cash", "recent")
            }
        )
    )


def _project_cash(totals_by_age: DataFrame, horizon_weeks: int) -> DataFrame:
    """Return the expected cash from open and future claims as `(payer_key, week, expected)`."""
    payer_window = Window.partitionBy("payer_key")
    age_window = payer_window.orderBy("age")
    exposure = F.sum(F.col("answered") + F.col("open")).over(
        payer_window.orderBy(F.desc("age"))
    )
    weekly_billing = F.sum("recent").over(payer_window) / _RECENT_WEEKS
    rates = totals_by_age.select(
        "payer_key",
        "age",
        *alias_columns(
            answer_rate=F.coalesce(ratio("answered", exposure), F.lit(0.0)),
            cash_rate=F.coalesce(ratio("cash", exposure), F.lit(0.0)),
            open=F.when(F.col("age") < 0, weekly_billing).otherwise(F.col("open")),
        ),
    )
    expected_cash, open_balance = [], F.col("open")
    for weeks_ahead in range(1, horizon_weeks + 1):
        expected_cash.append(
            open_balance * F.lead("cash_rate", weeks_ahead, 0.0).over(age_window)
        )
        open_balance *= 1 - F.lead("answer_rate", weeks_ahead, 0.0).over(age_window)
    return (
        rates.select("payer_key", F.array(*expected_cash).alias("by_week"))
        .select("payer_key", F.posexplode("by_week").alias("week", "cash"))
        .groupBy("payer_key", "week")
        .agg(F.sum("cash").alias("expected"))
    )
