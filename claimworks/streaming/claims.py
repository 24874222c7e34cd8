"""Streaming queries that maintain one row of state per claim.

Every aggregate is a sum, count, min or max, so results do not depend on arrival order or
micro-batch boundaries. Each `start_` function returns its running queries; see `sinks` for
`interval`.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimworks import terms
from claimworks.functions.columns import alias_columns
from claimworks.functions.money import MONEY, sum_or_zero
from claimworks.operators.rows import broadcast_if_small, union_all
from claimworks.schema import CLAIMS, PAYMENTS
from claimworks.sources import records
from claimworks.sources.storage import QUARANTINE, join_path
from claimworks.sources.versioned import VersionedTable
from claimworks.streaming.copies import deduplicate_stream
from claimworks.streaming.sinks import append_rows, upsert_states

_DEADLINE_DDL = (
    "claim_key bigint, payer_key bigint, due_date date, first_ack_at timestamp_ntz"
)


def _open_claim_state_table(
    spark: SparkSession, output: str, name: str, ddl: str
) -> VersionedTable:
    return VersionedTable(spark, join_path(output, name), ddl, ["claim_key"])


def current_claims(spark: SparkSession, output: str) -> VersionedTable:
    """Open the table maintained by `start_claim_upserts`."""
    version_ddl = "exported_at timestamp_ntz, record_key bigint, version_count bigint"
    return _open_claim_state_table(
        spark,
        output,
        "current_claims",
        f"{CLAIMS.without('created_at').ddl}, {version_ddl}",
    )


def start_claim_upserts(
    extract_records: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert the latest version of each changed claim.

    An older version that arrives out of order only increments `version_count`. Invalid records
    are appended to `<output>/quarantine`.
    """
    versions = records.usable_versions(extract_records, CLAIMS)
    value_columns = [column for column in versions.columns if column != "claim_key"]
    latest_versions = (
        versions.groupBy("claim_key")
        .agg(
            F.max(F.struct(*value_columns)).alias("newest"),
            F.count("*").alias("version_count"),
        )
        .select("claim_key", "newest.*", "version_count")
    )
    invalid_records = records.unusable_records(extract_records, CLAIMS)
    return [
        upsert_states(
            latest_versions, current_claims(versions.sparkSession, output), interval
        ),
        append_rows(invalid_records, join_path(output, QUARANTINE), interval),
    ]


def claim_states(spark: SparkSession, output: str) -> VersionedTable:
    """Open the table maintained by `start_claim_tracker`."""
    ddl = (
        "claim_key bigint, ack999_status string, ack277_status string, remittance_count bigint, "
        f"net_paid {MONEY}, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz"
    )
    return _open_claim_state_table(spark, output, "claim_states", ddl)


def start_claim_tracker(
    acknowledgments: DataFrame,
    payments: DataFrame,
    output: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Track each claim's latest acknowledgment of each type and its net paid amount.

    Only payments need deduplication; a duplicate acknowledgment cannot change the state.
    """

    def latest_status(transaction_type: str) -> Column:
        ack = F.struct("received_at", "acknowledgment_key", "status")
        return F.max(F.when(F.col("transaction_type") == transaction_type, ack))[
            "status"
        ]

    acks = acknowledgments.select(
        "claim_key", "received_at", "acknowledgment_key", "transaction_type", "status"
    )
    remittances = payments.select(
        "claim_key", "received_at", "payment_key", "paid_amount"
    )
    states = (
        union_all([acks, deduplicate_stream(remittances, PAYMENTS)])
        .filter("claim_key IS NOT NULL")
        .groupBy("claim_key")
        .agg(
            *alias_columns(
                ack999_status=latest_status(terms.SYNTAX_ACK),
                ack277_status=latest_status(terms.CONTENT_ACK),
                remittance_count=F.count("payment_key"),
                net_paid=sum_or_zero("paid_amount"),
                first_seen_at=F.min("received_at"),
                last_seen_at=F.max("received_at"),
            )
        )
    )
    return [upsert_states(states, claim_states(states.sparkSession, output), interval)]


def awaited_acknowledgments(spark: SparkSession, output: str) -> VersionedTable:
    """Open the table maintained by `start_acknowledgment_monitor`."""
    return _open_claim_state_table(
        spark, output, "awaited_acknowledgments", _DEADLINE_DDL
    )


def overdue_claims(spark: SparkSession, output: str) -> VersionedTable:
    """Open the table written by `report_overdue_claims`."""
    return _open_claim_state_table(spark, output, "overdue_claims", _DEADLINE_DDL)


def start_acknowledgment_monitor(
    claims: DataFrame,
    acknowledgments: DataFrame,
    output: str,
    interval: str | None = None,
    clock: Callable[[], date] = date.today,
) -> list[StreamingQuery]:
    """Track when each claim's 999 is due and when the first one was received.

    The two streams are unioned and aggregated. A stream-stream outer join would need a watermark,
    and would report acknowledgments that arrive after it as missing.

    With an `interval`, the overdue claims table is maintained as well. An unchanged claim can only
    become overdue when the date changes, so the full state table is scanned only on the first
    micro-batch of each day or run.
    """
    spark, last_report_date = claims.sparkSession, None

    def refresh_overdue_claims(changed_claims: DataFrame) -> None:
        nonlocal last_report_date
        if not interval:
            return
        today = clock()
        if today == last_report_date:
            _update_overdue_claims(overdue_claims(spark, output), changed_claims, today)
        else:
            report_overdue_claims(spark, output, today)
        last_report_date = today

    due_date = F.date_add(
        F.col("created_at").cast("date"), terms.ACK_DEADLINES[terms.SYNTAX_ACK]
    )
    submitted_claims = claims.select(
        "claim_key", "payer_key", due_date.alias("due_date")
    )
    syntax_acks = acknowledgments.filter(F.col("transaction_type") == terms.SYNTAX_ACK)
    states = (
        union_all([submitted_claims, syntax_acks.select("claim_key", "received_at")])
        .filter("claim_key IS NOT NULL")
        .groupBy("claim_key")
        .agg(
            F.max("payer_key").alias("payer_key"),
            F.max("due_date").alias("due_date"),
            F.min("received_at").alias("first_ack_at"),
        )
    )
    return [
        upsert_states(
            states,
            awaited_acknowledgments(spark, output),
            interval,
            refresh_overdue_claims,
        )
    ]


def report_overdue_claims(
    spark: SparkSession, output: str, today: date | None = None
) -> DataFrame:
    """Replace `<output>/overdue_claims` with the claims whose 999 is late or missing.

    While the streams are running, pass `today` to exclude claims that are not yet due. Without it,
    the streams are assumed to have ended, and every unacknowledged claim is overdue.
    """
    overdue_table = overdue_claims(spark, output)
    overdue_table.replace(
        awaited_acknowledgments(spark, output).read().filter(_is_overdue(today))
    )
    return overdue_table.read()


def _update_overdue_claims(
    overdue_table: VersionedTable, changed_claims: DataFrame, today: date
) -> None:
    """Re-evaluate the changed claims. A claim is removed if an on-time 999 is ingested later."""
    changed_keys = broadcast_if_small(changed_claims.select("claim_key"))
    unchanged_claims = overdue_table.read().join(changed_keys, "claim_key", "left_anti")
    overdue_table.replace(
        unchanged_claims.unionByName(changed_claims.filter(_is_overdue(today)))
    )


def _is_overdue(today: date | None) -> Column:
    is_ack_missing = F.isnull("first_ack_at") & F.isnotnull("due_date")
    if today is not None:
        is_ack_missing &= F.col("due_date") < today
    return is_ack_missing | (F.col("first_ack_at").cast("date") > F.col("due_date"))
