"""Skew-resistant joins and window operators.

A plain join or window sends all rows of a key to one task. These operators split a hot key into
slices by salt or range, process each slice separately, and merge at most one summary row per slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimworks.functions.columns import ColumnOrName, alias_columns
from claimworks.operators.rows import broadcast_if_small
from claimworks.session import estimated_bytes, shuffle_partitions, will_be_broadcast
from claimworks.sources.storage import checkpoint

SALT_COLUMN = "_salt"

# Use more slices than partitions to limit the impact of slices hashing to the same partition.
_SLICES_PER_PARTITION = 4

# A single task can easily process a table below this size or a key below this row count.
SMALL_TABLE_BYTES = 4 << 20
HOT_KEY_ROWS = 50_000
SAMPLE_SHARE = 0.005
_MIN_LIST_LENGTH = 10_000


@dataclass(frozen=True)
class HotKeys:
    """The values of a column that have too many rows for one task; falsy if there are none.

    Keys are stored as hashes, grouped by the number of slices they need. They only affect
    partitioning, never the result.
    """

    column: str
    column_type: str = ""
    by_slices: Mapping[int, Sequence[int]] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.by_slices)

    @property
    def placement(self) -> list[str]:
        """The shuffle partitioning columns for salted rows."""
        return [self.column, SALT_COLUMN] if self else [self.column]

    @property
    def slices(self) -> Column:
        """The number of slices (salt values) for the row's key."""
        hash_sql = f"xxhash64(try_cast(`{self.column}` AS {self.column_type}))"
        cases = (
            f"WHEN {hash_sql} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {num_slices}"
            for num_slices, hashes in self.by_slices.items()
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")

    def salt(self, rows: DataFrame, *by: ColumnOrName) -> DataFrame:
        """Salt the rows of hot keys with a hash of `by`. Null can also be a hot key."""
        if not self:
            return rows
        return rows.withColumn(
            SALT_COLUMN, F.pmod(F.xxhash64(*by), self.slices).cast("int")
        )

    def join(
        self,
        salted: DataFrame,
        parents: DataFrame,
        how: str,
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Join salted rows to their parents, replicating only hot-key parents, once per slice."""
        if self:
            parents = parents.withColumn(
                SALT_COLUMN, F.explode(F.sequence(F.lit(0), self.slices - 1))
            )
        return salted.join(parents, [*self.placement, *extra_keys], how).drop(
            SALT_COLUMN
        )


def find_hot_keys(rows: DataFrame, column: str) -> HotKeys:
    """Detect a column's hot keys. Triggers a job that scans the column and shuffles a sample.

    The limit on collected keys is at least the slice count, so any key dropped by that limit holds
    less than a quarter of the average task's rows.
    """
    min_count = HOT_KEY_ROWS * SAMPLE_SHARE
    max_slices = _slice_count(rows)
    sample = rows.select(column).sample(SAMPLE_SHARE, seed=0)
    hot_key_counts = (
        sample.groupBy(F.xxhash64(column)).count().filter(F.col("count") >= min_count)
    )
    by_slices: dict[int, list[int]] = {}
    for key_hash, count in hot_key_counts.orderBy(F.desc("count")).take(
        max(max_slices, _MIN_LIST_LENGTH)
    ):
        # Round up to a power of four to keep the number of IN lists small.
        num_slices = 4 ** (1 + math.ceil(math.log(count / min_count, 4)))
        by_slices.setdefault(min(num_slices, max_slices), []).append(key_hash)
    return HotKeys(column, dict(rows.dtypes)[column], by_slices)


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to skip hot key detection."""
    return estimated_bytes(rows) < SMALL_TABLE_BYTES


def skew_join(
    rows: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    row_key: str,
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-few inner, left or anti join, equivalent to `rows.join(parents, on, how)`.

    If the join requires a shuffle, hot values of the first join key are salted by `row_key`. Pass
    `sample_from` to sample a DataFrame with similar keys that is cheaper to read than `rows`.
    """
    key, *extra_keys = [on] if isinstance(on, str) else on
    sample_source = rows if sample_from is None else sample_from
    skip_salting = is_small(sample_source) or will_be_broadcast(parents)
    hot_keys = HotKeys(key) if skip_salting else find_hot_keys(sample_source, key)
    # Include the input partition ID in the salt so that even duplicate rows are distributed.
    return hot_keys.join(
        hot_keys.salt(rows, row_key, F.spark_partition_id()), parents, how, extra_keys
    )


def _slice_count(rows: DataFrame) -> int:
    return shuffle_partitions(rows.sparkSession) * _SLICES_PER_PARTITION


def _salt(rows: DataFrame, *by: ColumnOrName) -> Column:
    """Return a salt that is hashed rather than random, so task retries are deterministic."""
    return F.pmod(F.xxhash64(*by), F.lit(_slice_count(rows))).cast("int")


def with_group_min_key(
    rows: DataFrame, keys: Sequence[str], row_key: str, leader: str, size: str
) -> DataFrame:
    """Add the minimum `row_key` of each row's group as `leader`, and its row count as `size`.

    Groups are salted by `row_key`. Only salts that occur get a summary row, so small groups are
    not replicated. Rows with a null in `keys` belong to no group and are dropped.
    """
    salted = rows.withColumn(SALT_COLUMN, _salt(rows, row_key))
    window = Window.partitionBy(*keys)
    summaries = (
        salted.groupBy(*keys, SALT_COLUMN)
        .agg(F.min(row_key).alias(leader), F.count("*").alias(size))
        .withColumns(
            {leader: F.min(leader).over(window), size: F.sum(size).over(window)}
        )
    )
    return salted.join(summaries, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def process_hot_keys_separately(
    rows: DataFrame, key: str, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply `transform(rows, is_hot)` separately so only hot keys incur skew-handling overhead."""
    hot_keys = HotKeys(key) if is_small(rows) else find_hot_keys(rows, key)
    if not hot_keys:
        return transform(rows, False)
    is_hot = hot_keys.slices > 1
    return transform(rows.filter(~is_hot), False).unionByName(
        transform(rows.filter(is_hot), True)
    )


def with_lag(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: str,
    name: str,
    is_hot: bool = True,
) -> DataFrame:
    """Add `value` from the key's previous row as column `name`, like `lag`.

    `order_by` must have no ties, and `key` no nulls. Hot keys are range-partitioned into equal
    sizes, and only one boundary value per range is exchanged between tasks.
    """
    if not is_hot:
        return rows.withColumn(
            name, F.lag(value).over(Window.partitionBy(key).orderBy(*order_by))
        )
    partitioned, within_range, across_ranges = _partition_into_ranges(
        rows, key, order_by
    )
    last_value = F.max_by(value, F.struct(*order_by))
    boundaries = partitioned.groupBy(key, "_range").agg(
        F.lag(last_value).over(across_ranges).alias("_before")
    )
    is_first = F.row_number().over(within_range) == 1
    lag_value = F.when(is_first, F.col("_before")).otherwise(
        F.lag(value).over(within_range)
    )
    return _join_range_boundaries(partitioned, boundaries, key).select(
        *rows.columns, lag_value.alias(name)
    )


def with_row_number_and_lead(
    rows: DataFrame,
    key: str,
    order_by: str,
    number: str,
    lead_col: str,
    is_hot: bool = True,
) -> DataFrame:
    """Add the row number within each key as `number`, and the next `order_by` value as `lead_col`.

    Equivalent to `row_number` and `lead`, with the same range partitioning as `with_lag`.
    """
    if not is_hot:
        window = Window.partitionBy(key).orderBy(order_by)
        row_number = F.row_number().over(window).cast("long")
        return rows.withColumns(
            {number: row_number, lead_col: F.lead(order_by).over(window)}
        )
    partitioned, within_range, across_ranges = _partition_into_ranges(
        rows, key, [order_by]
    )
    boundaries = partitioned.groupBy(key, "_range").agg(
        *alias_columns(
            _before=F.sum(F.count("*")).over(across_ranges) - F.count("*"),
            _next=F.lead(F.min(order_by)).over(across_ranges),
        )
    )
    return _join_range_boundaries(partitioned, boundaries, key).select(
        *rows.columns,
        (F.col("_before") + F.row_number().over(within_range)).alias(number),
        F.coalesce(F.lead(order_by).over(within_range), "_next").alias(lead_col),
    )


def _partition_into_ranges(
    rows: DataFrame, key: str, order_by: Sequence[str]
) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """Return the rows with a stable `_range` ID, plus per-key windows within and across ranges."""
    partitioned = rows.repartitionByRange(key, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    within_range = Window.partitionBy(key, "_range").orderBy(*order_by)
    return (
        checkpoint(partitioned),
        within_range,
        Window.partitionBy(key).orderBy("_range"),
    )


def _join_range_boundaries(
    partitioned: DataFrame, boundaries: DataFrame, key: str
) -> DataFrame:
    return partitioned.join(broadcast_if_small(checkpoint(boundaries)), [key, "_range"])
