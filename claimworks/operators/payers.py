"""Payer analytics: allowed amounts, acknowledgment turnaround and payment distributions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimworks import terms
from claimworks.functions.columns import translate
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.functions.status import is_paid
from claimworks.operators.children import join_to_claims
from claimworks.operators.rows import broadcast_if_small
from claimworks.schema import ACKNOWLEDGMENTS, CLAIM_LINES, PAYMENTS
from claimworks.sources.storage import checkpoint

_PEER_GROUP_KEYS = ("payer_key", "procedure_code_key", "units")


def _get_allowed_lines(claim_lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Return lines of paid claims with a payer, procedure, allowed amount and positive units."""
    priced_lines = claim_lines.filter(
        "procedure_code_key IS NOT NULL AND units > 0 AND allowed_amount IS NOT NULL"
    )
    paid_claims = claims.filter(is_paid()).select("claim_key", "payer_key").dropna()
    lines = join_to_claims(priced_lines, CLAIM_LINES, paid_claims)
    return lines.select(
        "claim_line_key", "claim_key", *_PEER_GROUP_KEYS, "allowed_amount"
    )


def _compute_fee_stats(lines: DataFrame) -> DataFrame:
    """Return each peer group's size and its minimum, exact lower median and maximum allowed amount.

    The median is computed from cumulative counts over distinct amounts, which avoids sorting all
    lines of a very common procedure in a single task.
    """
    running_window = Window.partitionBy(*_PEER_GROUP_KEYS).orderBy("allowed_amount")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        lines.groupBy(*_PEER_GROUP_KEYS, "allowed_amount")
        .agg(F.count("*").alias("lines"))
        .withColumn(
            "upper_half",
            F.sum("lines").over(running_window) * 2
            >= F.sum("lines").over(group_window),
        )
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(
            F.sum("lines").alias("peer_count"),
            F.min("allowed_amount").alias("lowest_allowed"),
            F.min(F.when(F.col("upper_half"), F.col("allowed_amount"))).alias(
                "typical_allowed"
            ),
            F.max("allowed_amount").alias("highest_allowed"),
        )
    )


def payer_fee_schedule(claim_lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Summarize observed allowed amounts by payer, procedure and units, for rate negotiations."""
    return _compute_fee_stats(_get_allowed_lines(claim_lines, claims))


def underpaid_lines(
    claim_lines: DataFrame,
    claims: DataFrame,
    threshold: Decimal = Decimal("0.70"),
    min_peers: int = 5,
) -> DataFrame:
    """Return lines allowed below `threshold` times the median for their payer, procedure and units."""
    lines = checkpoint(_get_allowed_lines(claim_lines, claims))
    median = F.col("typical_allowed")
    allowed = F.col("allowed_amount")
    underpaid_groups = _compute_fee_stats(lines).filter(
        (F.col("peer_count") >= min_peers)
        & (median > 0)
        & (F.col("lowest_allowed") < median * threshold)
    )
    return (
        lines.join(
            broadcast_if_small(checkpoint(underpaid_groups)), list(_PEER_GROUP_KEYS)
        )
        .filter(allowed < median * threshold)
        .select(
            "claim_line_key",
            "claim_key",
            "payer_key",
            "procedure_code_key",
            "allowed_amount",
            "typical_allowed",
            "peer_count",
            (median - allowed).cast("decimal(12,2)").alias("shortfall"),
        )
    )


def acknowledgment_turnaround(
    acknowledgments: DataFrame,
    claims: DataFrame,
    payers: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Summarize working days from submission to acknowledgment by payer and transaction type.

    `slow_count` counts acknowledgments that missed their usual deadline, measured in calendar days.
    """
    valid_acks = acknowledgments.filter(
        F.col("transaction_type").isin(*terms.ACK_TYPES)
        & calendar.covers("acknowledgment_date")
    )
    submissions = claims.join(payers, "payer_key", "left_semi").select(
        "claim_key",
        "payer_key",
        calendar.day_of("submission_date_key").alias("submitted"),
    )
    elapsed_days = F.datediff("acknowledgment_date", "submitted")
    deadline_days = translate("transaction_type", terms.ACK_DEADLINES)
    working_days = calendar.working_days_between("submitted", "acknowledgment_date")
    return (
        join_to_claims(valid_acks, ACKNOWLEDGMENTS, submissions)
        .filter(elapsed_days >= 0)
        .withColumn("working_days", working_days)
        .groupBy("payer_key", "transaction_type")
        .agg(
            F.count("*").alias("ack_count"),
            F.avg("working_days").alias("avg_working_days"),
            F.max("working_days").alias("max_working_days"),
            F.count_if(elapsed_days > deadline_days).alias("slow_count"),
        )
    )


def approx_payment_percentiles(
    payments: DataFrame, claims: DataFrame, payers: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 of days to payment and paid amount, per payer and overall.

    The overall rows have a null payer. Estimates come from fixed-size, mergeable quantile sketches
    and are within `rank_error` of the true rank.
    """
    claim_payers = claims.select("claim_key", "payer_key").join(
        payers, "payer_key", "left_semi"
    )
    measure_columns = ("days_to_payment", "paid_amount")
    summaries = [
        F.struct(
            F.count(name).alias("value_count"),
            F.percentile_approx(
                F.col(name).cast("double"), [0.5, 0.9, 0.99], round(1 / rank_error)
            ).alias("estimates"),
        ).alias(name)
        for name in measure_columns
    ]
    return (
        join_to_claims(payments, PAYMENTS, claim_payers)
        .rollup("payer_key")
        .agg(*summaries)
        .unpivot("payer_key", list(measure_columns), "measure_name", "summary")
        .filter("summary.value_count > 0")
        .selectExpr(
            "measure_name",
            "payer_key",
            "summary.value_count",
            "summary.estimates[0] AS p50",
            "summary.estimates[1] AS p90",
            "summary.estimates[2] AS p99",
        )
    )
