"""Gap-free surrogate keys without a single-partition sort.

Rows are range-partitioned and numbered within each partition. The row numbers are materialized so
they stay stable across task retries. Each partition is then offset by the total size of the
preceding partitions, which requires only one count per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimworks.functions.columns import ColumnOrName
from claimworks.session import shuffle_partitions
from claimworks.sources.storage import checkpoint

CLAIM_ID_PREFIX = "CLM"

_RANGE_COLUMN = "_range"
# `monotonically_increasing_id` stores a row's index within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def assign_keys(
    df: DataFrame, order_by: Sequence[ColumnOrName], key_column: str
) -> DataFrame:
    """Add a sequential `key_column` starting at 1, ordered by `order_by`, which must be unique."""
    row_number = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1
    numbered = checkpoint(
        df.orderBy(*order_by).withColumns(
            {_RANGE_COLUMN: F.spark_partition_id(), key_column: row_number}
        )
    )
    return _apply_range_offsets(numbered, {key_column: F.lit(1)})


def reserve_keys(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    counts: Mapping[str, Column],
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Reserve a block of consecutive keys per row from each of several sequences.

    `counts` maps the output column for a block's first key to the block's non-null size.
    Child keys can then be assigned with a projection instead of a sort per child table.
    `materialize` stores the numbered rows; prefer Parquet for wide rows with many consumers.
    """
    running_window = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    first_keys = {
        name: F.sum(count).over(running_window) - count + 1
        for name, count in counts.items()
    }
    numbered = (
        df.repartitionByRange(*order_by)
        .withColumn(_RANGE_COLUMN, F.spark_partition_id())
        .repartitionById(shuffle_partitions(df.sparkSession), _RANGE_COLUMN)
        .withColumns(first_keys)
    )
    return _apply_range_offsets(materialize(numbered), counts)


def _apply_range_offsets(
    numbered: DataFrame, counts: Mapping[str, Column]
) -> DataFrame:
    sums = [F.sum(count).alias(name) for name, count in counts.items()]
    range_totals = {
        row[_RANGE_COLUMN]: row
        for row in numbered.groupBy(_RANGE_COLUMN).agg(*sums).collect()
    }
    global_keys = {}
    for name in counts:
        sizes = (
            range_totals[i][name] if i in range_totals else 0
            for i in range(max(range_totals, default=0))
        )
        offsets = ", ".join(f"{offset}L" for offset in accumulate(sizes, initial=0))
        global_keys[name] = F.expr(f"`{name}` + array({offsets})[{_RANGE_COLUMN}]")
    return numbered.withColumns(global_keys).drop(_RANGE_COLUMN)


def format_id(prefix: str, key: ColumnOrName, digits: int = 8) -> Column:
    """Format a prefixed, zero-padded ID such as `CLM00000042`. Longer keys are not truncated."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{digits}d", key))
