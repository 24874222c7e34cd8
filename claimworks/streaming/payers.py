"""Streaming queries that maintain totals per payer and day.

The stream itself only deduplicates. Each micro-batch of new rows is then aggregated and added to
the stored table, whose size depends on the number of payers and days, not on input volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimworks import terms
from claimworks.functions.columns import translate
from claimworks.functions.money import MONEY, sum_or_zero
from claimworks.operators.skew import skew_join
from claimworks.schema import ACKNOWLEDGMENTS, PAYMENTS
from claimworks.sources.storage import join_path
from claimworks.sources.versioned import VersionedTable
from claimworks.streaming.copies import deduplicate_stream
from claimworks.streaming.sinks import accumulate_totals

LATE_AFTER_DAYS = 7
WINDOW_DAYS = 7

# Expected rejection rate for each acknowledgment type, in percent.
BASELINE_REJECTION_PCT = {terms.SYNTAX_ACK: 2, terms.CONTENT_ACK: 5}
ALERT_MULTIPLIER = 2
MIN_REJECTIONS = 2

_MAX_BROADCAST_KEYS = 2_000_000


def _prune_claims_for_batch(batch: DataFrame, claims: DataFrame) -> DataFrame:
    """Return `claim_key` and `payer_key` for the claims that could match a micro-batch.

    Filtering on the batch's key range lets Parquet skip files and row groups when claims are
    stored in key order, as in a loaded warehouse. For a small batch, a broadcast semi-join also
    filters the scan, so that unmatched claims are never shuffled.
    """
    keys = batch.select("claim_key")
    row_count, min_key, max_key = keys.agg(
        F.count("*"), F.min("claim_key"), F.max("claim_key")
    ).first()
    pruned_claims = claims.filter(F.col("claim_key").between(min_key, max_key))
    if row_count <= _MAX_BROADCAST_KEYS:
        pruned_claims = pruned_claims.join(F.broadcast(keys), "claim_key", "left_semi")
    return pruned_claims.select("claim_key", "payer_key")


def open_daily_cash_table(spark: SparkSession, output: str) -> VersionedTable:
    """Open the table maintained by `start_daily_cash`."""
    ddl = (
        "payment_date date, payer_key bigint, payment_count bigint, denial_count bigint, "
        f"total_paid {MONEY}, late_count bigint"
    )
    return VersionedTable(
        spark, join_path(output, "daily_cash"), ddl, ["payment_date", "payer_key"]
    )


def start_daily_cash(
    payments: DataFrame, claims: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain payment counts, denial counts and paid totals by payment date and payer.

    A payment received over a week after its date counts as late but is still in every total.
    """
    arrival_lag_days = F.datediff(F.col("received_at").cast("date"), "payment_date")
    new_payments = payments.select(
        "payment_key",
        "claim_key",
        "payment_date",
        "paid_amount",
        F.isnotnull("denial_category").alias("is_denial"),
        (arrival_lag_days > LATE_AFTER_DAYS).alias("is_late"),
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        payer_lookup = _prune_claims_for_batch(batch, claims)
        return (
            skew_join(batch, payer_lookup, "claim_key", PAYMENTS.key, "left")
            .groupBy("payment_date", "payer_key")
            .agg(
                F.count("*").alias("payment_count"),
                F.count_if("is_denial").alias("denial_count"),
                sum_or_zero("paid_amount").alias("total_paid"),
                F.count_if("is_late").alias("late_count"),
            )
        )

    table = open_daily_cash_table(payments.sparkSession, output)
    return [
        accumulate_totals(
            deduplicate_stream(new_payments, PAYMENTS), table, aggregate_batch, interval
        )
    ]


def open_rejection_windows_table(spark: SparkSession, output: str) -> VersionedTable:
    """Open the table maintained by `start_rejection_alerts`."""
    ddl = (
        "span_start date, payer_key bigint, transaction_type string, ack_count bigint, "
        "rejected_count bigint, is_alert boolean"
    )
    keys = ["span_start", "payer_key", "transaction_type"]
    return VersionedTable(spark, join_path(output, "rejection_spans"), ddl, keys)


def start_rejection_alerts(
    acknowledgments: DataFrame,
    claims: DataFrame,
    output: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Count rejections per payer in seven-day windows, and flag rates over twice the baseline.

    Windows start at midnight and slide by one day. Rows are pre-aggregated by day, so only the
    daily counts are exploded into the seven windows that contain each day.
    """
    acks = acknowledgments.filter(
        F.col("transaction_type").isin(*terms.ACK_TYPES)
    ).select(
        "acknowledgment_key",
        "claim_key",
        "transaction_type",
        F.col("received_at").cast("date").alias("day"),
        (F.col("status") == terms.REJECTED).alias("is_rejection"),
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        window_starts = F.sequence(F.date_sub("day", WINDOW_DAYS - 1), "day")
        payer_lookup = _prune_claims_for_batch(batch, claims).dropna()
        return (
            skew_join(batch, payer_lookup, "claim_key", ACKNOWLEDGMENTS.key)
            .groupBy("day", "payer_key", "transaction_type")
            .agg(
                F.count("*").alias("ack_count"),
                F.count_if("is_rejection").alias("rejected_count"),
            )
            .withColumn("span_start", F.explode(window_starts))
            .drop("day")
        )

    def add_alert_flag(window_totals: DataFrame) -> DataFrame:
        threshold_pct = (
            translate("transaction_type", BASELINE_REJECTION_PCT) * ALERT_MULTIPLIER
        )
        rejected_count = F.col("rejected_count")
        exceeds_threshold = rejected_count * 100 > F.col("ack_count") * threshold_pct
        return window_totals.withColumn(
            "is_alert", exceeds_threshold & (rejected_count >= MIN_REJECTIONS)
        )

    table = open_rejection_windows_table(acknowledgments.sparkSession, output)
    deduplicated_acks = deduplicate_stream(acks, ACKNOWLEDGMENTS)
    return [
        accumulate_totals(
            deduplicated_acks, table, aggregate_batch, interval, finish=add_alert_flag
        )
    ]
