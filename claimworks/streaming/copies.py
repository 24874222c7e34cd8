"""Deduplicate rows that a stream delivers more than once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimworks.schema import Table


def deduplicate_stream(stream: DataFrame, table: Table) -> DataFrame:
    """Deduplicate on the key of `table`, with no watermark. Select the needed columns beforehand.

    On a stream, `dropDuplicates` shuffles every duplicate to the task that holds its key's state.
    Each Arrow batch is therefore deduplicated before the shuffle, so that a source stuck resending
    one row cannot overload that task with a hot key.
    """
    key = table.key

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), keys))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
