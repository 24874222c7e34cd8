"""Start streaming queries that write to stored tables with exactly-once semantics.

Payers can respond months late and redeliver rows at any time, so these streams set no watermark
and never drop late data. Their state therefore grows with the number of keys, and is kept in
RocksDB on the executors' disks, backed by the checkpoint, rather than on the heap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimworks.session import default_settings, temporary_settings
from claimworks.sources.versioned import VersionedTable

# State store defaults, applied unless the session overrides them.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark disables AQE for stateful streams. Batch queries inside `foreachBatch` can still use it.
_ADAPTIVE = {"spark.sql.adaptive.enabled": "true"}


def append_rows(stream: DataFrame, path: str, interval: str | None) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log hides files of failed batches."""
    return _start_query(
        stream,
        stream.writeStream.format("parquet").option("path", path),
        path,
        interval,
    )


def upsert_states(
    states: DataFrame,
    table: VersionedTable,
    interval: str | None,
    after_batch: Callable[[DataFrame], object] = lambda changed_rows: None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into `table`, writing only the keys changed by each batch.

    `after_batch` receives those rows once they are committed. It is skipped if the query stops
    between the commit and the callback.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        after_batch(table.upsert(batch, batch_id))

    writer = states.writeStream.outputMode("update").foreachBatch(
        _make_idempotent_writer(table, upsert_batch)
    )
    return _start_query(states, writer, table.path, interval)


def accumulate_totals(
    stream: DataFrame,
    table: VersionedTable,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    interval: str | None,
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> StreamingQuery:
    """Add each batch's aggregates to the totals in `table`, which must be small enough to rewrite.

    `aggregate_batch` returns the table's keys and additive measures. It runs as a batch query, so
    AQE can split skewed joins to large tables. `finish` adds any derived columns.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with _ensure_batch_consumed(batch):
            batch_totals = aggregate_batch(batch)
            sum_exprs = [
                F.sum(c).cast(dtype).alias(c)
                for c, dtype in batch_totals.dtypes
                if c not in table.keys
            ]
            totals = (
                batch_totals.union(table.read().select(batch_totals.columns))
                .groupBy(table.keys)
                .agg(*sum_exprs)
            )
            table.replace(finish(totals), batch_id)

    return _start_query(
        stream,
        stream.writeStream.foreachBatch(_make_idempotent_writer(table, merge_batch)),
        table.path,
        interval,
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


@contextmanager
def _ensure_batch_consumed(batch: DataFrame) -> Iterator[None]:
    """Fully materialize a batch exactly once, which Spark requires to commit the stream's state.

    A join alone might not consume it: Spark skips one side as soon as it finds the other empty.
    """
    try:
        batch.persist().count()
        yield
    finally:
        batch.unpersist()


def _make_idempotent_writer(
    table: VersionedTable, commit: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """Wrap `commit` to skip batches committed before a restart. Batch IDs are table versions."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            # A replayed batch must still be fully consumed so Spark can commit the stream's state.
            batch.write.format("noop").mode("overwrite").save()
            return
        with temporary_settings(batch.sparkSession, _ADAPTIVE):
            commit(batch, batch_id)

    return write_batch


def _start_query(
    stream: DataFrame, writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval`, such as "5 minutes".

    Without an interval, the query processes all available data and stops. The checkpoint is stored
    next to the table, because the two must stay in sync.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with default_settings(stream.sparkSession, _STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", f"{path}.checkpoint")
            .trigger(**trigger)
            .start()
        )
