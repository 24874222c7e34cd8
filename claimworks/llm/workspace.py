"""Temporary storage for the intermediate tables of multi-step operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from claimworks.operators.rows import broadcast_if_small
from claimworks.operators.skew import skew_join
from claimworks.session import default_settings
from claimworks.sources.storage import store, temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are not needed once a step is materialized, so delete them to free executor disk.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Smaller batches for steps whose rows can reach a megabyte each.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """A function that writes a step under `spark.checkpoint.dir` and reads it back.

    A lost executor then costs only tasks of the running step. The tables are removed when the
    block ends, so whatever outlives the block must be checkpointed inside it.
    """
    step_ids = count(1)
    with temporary_folder(spark, label) as folder, default_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        yield lambda df: store(df, folder, f"step-{next(step_ids)}")


def join_group_summary(
    docs: DataFrame,
    summaries: DataFrame,
    on: str | Sequence[str],
    materialize: Materializer,
    how: str = "inner",
) -> DataFrame:
    """Join documents to narrow per-group summaries, using a broadcast if small or salting if not."""
    return skew_join(
        docs, broadcast_if_small(materialize(summaries)), on, "doc_id", how
    )
