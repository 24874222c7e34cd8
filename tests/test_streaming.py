"""Tests that streaming output is independent of arrival order, batching and restarts."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from claimworks.queries import expected_sql, streams
from claimworks.schema import PAYMENTS
from claimworks.sources.storage import store
from claimworks.sources.tables import open_tables
from claimworks.sources.versioned import VersionedTable
from claimworks.streaming import claims, payers
from claimworks.streaming.copies import deduplicate_stream
from claimworks.streaming.sinks import append_rows, await_all
from tests.datasets import FILES_PER_TABLE
from tests.helpers import assert_matches_sql, values

# Streaming source tables for each job.
STREAM_SOURCES = {
    "stream_claim_upserts": ["extract_records"],
    "stream_claim_tracker": ["acknowledgments", "payments"],
    "stream_overdue_acknowledgments": ["acknowledgments", "claims"],
    "stream_daily_cash": ["payments"],
    "stream_rejection_alerts": ["acknowledgments"],
    "stream_encounter_charges": ["encounters"],
}


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_handles_out_of_order_files_across_restarts(spark, rough, tmp_path, name):
    """Duplicates of a row are spread across files, so they arrive in different runs."""
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    streamed_tables = [f"{table}.parquet" for table in STREAM_SOURCES[name]]
    shutil.copytree(rough, input_dir, ignore=shutil.ignore_patterns(*streamed_tables))
    for part in reversed(range(FILES_PER_TABLE)):
        for table in streamed_tables:
            (input_dir / table).mkdir(exist_ok=True)
            shutil.copy(Path(rough) / table / f"part-{part}.parquet", input_dir / table)
        result = getattr(streams, name)(spark, str(input_dir), output_dir)
    assert_matches_sql(result, expected_sql(name), rough)


@pytest.mark.parametrize("name", ["stream_claim_tracker", "stream_daily_cash"])
@pytest.mark.parametrize("committed", [False, True])
def test_output_is_exactly_once_despite_failure_before_or_after_commit(
    spark, rough, tmp_path, monkeypatch, name, committed
):
    original_commit = VersionedTable._commit

    def failing_commit(*args):
        if committed:
            original_commit(*args)
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(VersionedTable, "_commit", failing_commit)
        getattr(streams, name)(spark, rough, str(tmp_path))
    assert_matches_sql(
        getattr(streams, name)(spark, rough, str(tmp_path)), expected_sql(name), rough
    )


def test_running_stream_processes_one_file_per_batch(spark, rough, tmp_path):
    tables = open_tables(spark, rough)
    payments = tables.stream("payments", files_per_batch=1)
    (query,) = payers.start_daily_cash(
        payments, tables["claims"], str(tmp_path), "1 second"
    )
    query.processAllAvailable()
    query.stop()

    daily_cash = payers.open_daily_cash_table(spark, str(tmp_path))
    assert daily_cash.next_version() == FILES_PER_TABLE
    assert_matches_sql(daily_cash.read(), expected_sql("stream_daily_cash"), rough)


def test_overdue_report_excludes_claims_not_yet_due(spark, rough, tmp_path):
    tables = open_tables(spark, rough)
    output_dir = str(tmp_path)
    inputs = tables.stream("claims"), tables.stream("acknowledgments")
    await_all(claims.start_acknowledgment_monitor(*inputs, output_dir))

    def get_unacknowledged_due_dates(today):
        overdue = claims.report_overdue_claims(spark, output_dir, today)
        return values(overdue.filter("first_ack_at IS NULL"), "due_date")

    due_in_2024 = [
        due for due in get_unacknowledged_due_dates(None) if due < ("2025-01-01",)
    ]
    assert get_unacknowledged_due_dates(date(2025, 1, 1)) == due_in_2024 != []


def test_acknowledgment_monitor_updates_report_after_each_batch(spark, rough, tmp_path):
    tables = open_tables(spark, rough)
    output_dir = str(tmp_path)
    inputs = tables.stream("claims"), tables.stream("acknowledgments")
    (query,) = claims.start_acknowledgment_monitor(*inputs, output_dir, "1 second")
    query.processAllAvailable()
    query.stop()

    reported = values(claims.overdue_claims(spark, output_dir).read())
    assert (
        reported
        == values(claims.report_overdue_claims(spark, output_dir, date.today()))
        != []
    )


def test_acknowledgment_monitor_scans_full_state_once_per_day(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    ddl = """claim_key bigint, payer_key bigint, created_at timestamp_ntz,
        transaction_type string, received_at timestamp_ntz"""
    events = spark.readStream.schema(ddl).json(str(input_dir))
    batch_dates = []
    full_report_dates = []
    original_report = claims.report_overdue_claims

    def spy_report(spark, output, today):
        full_report_dates.append(today)
        original_report(spark, output, today)

    def process_and_get_overdue_keys(day, *rows):
        batch_dates.append(date(2025, 1, day))
        staging_file = tmp_path / "draft"
        staging_file.write_text("\n".join(map(json.dumps, rows)))
        staging_file.rename(input_dir / f"{len(batch_dates)}.json")
        query.processAllAvailable()
        return [
            key
            for (key,) in values(
                claims.overdue_claims(spark, output_dir).read(), "claim_key"
            )
        ]

    def make_claim(key, day):
        return {"claim_key": key, "created_at": f"2025-01-{day:02d}T09:00:00"}

    def make_ack(key, day):
        received_at = f"2025-01-{day:02d}T09:00:00"
        return {"claim_key": key, "transaction_type": "999", "received_at": received_at}

    monkeypatch.setattr(claims, "report_overdue_claims", spy_report)
    (query,) = claims.start_acknowledgment_monitor(
        events, events, output_dir, "100 milliseconds", clock=lambda: batch_dates[-1]
    )
    try:
        assert process_and_get_overdue_keys(
            10, make_claim(1, 1), make_claim(2, 1), make_claim(3, 7)
        ) == [1, 2]
        assert process_and_get_overdue_keys(
            10, make_ack(1, 4), make_claim(4, 2), make_ack(4, 6), make_claim(5, 9)
        ) == [2, 4]
        assert process_and_get_overdue_keys(11, make_ack(5, 11)) == [2, 3, 4]
    finally:
        query.stop()
    assert full_report_dates == [date(2025, 1, 10), date(2025, 1, 11)]


def test_stream_is_partially_deduplicated_before_state_store(spark, tmp_path):
    events = spark.range(0, 9_000, numPartitions=3)
    store(events.selectExpr("IF(id % 3 = 0, 0, id) AS payment_key"), tmp_path, "inbox")
    stream = spark.readStream.schema("payment_key bigint").parquet(
        str(tmp_path / "inbox")
    )
    query = append_rows(
        deduplicate_stream(stream, PAYMENTS), str(tmp_path / "once"), None
    )
    await_all([query])
    assert spark.read.parquet(str(tmp_path / "once")).count() == 6_001
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 3
