"""DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimworks.functions.columns import ColumnOrName, any_of, alias_columns
from claimworks.schema import Table
from claimworks.sources.tables import DeduplicatedTables, Tables, Warehouse

_MAX_BROADCAST_ROWS = 500_000


def deduplicate(df: DataFrame, table: Table, within: Sequence[str] = ()) -> DataFrame:
    """Remove redelivered duplicates, keeping one row per key of `table`.

    Spark also applies the first-row window limit before the shuffle, so each task shuffles a
    heavily duplicated row at most once. `dropDuplicates` would do the same, but it rebuilds strings
    and arrays value by value. Filter first where possible: Spark cannot push predicates below this
    window. Data already partitioned by the `within` columns is not shuffled again.
    """
    if not table.redelivered:
        return df
    row_number = F.row_number().over(
        Window.partitionBy(*within, table.key).orderBy(table.key)
    )
    return df.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def resolve_table_definition(tables: Tables, table: Table) -> Table:
    """Return `table`, clearing `redelivered` for fact tables already deduplicated in `tables`."""
    is_deduplicated = table.namespace == "fact" and not may_have_duplicates(tables)
    return replace(table, redelivered=False) if is_deduplicated else table


def may_have_duplicates(tables: Tables) -> bool:
    """Return whether the fact tables in `tables` may contain duplicate rows."""
    return not isinstance(tables, Warehouse | DeduplicatedTables)


def distinct_rows(tables: Tables, table: Table, condition: str = "true") -> DataFrame:
    """Return the deduplicated rows of `table` that match `condition`."""
    return deduplicate(
        tables[table.name].filter(condition), resolve_table_definition(tables, table)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`, with nulls sorting first.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    other_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    latest = F.max(F.struct(*order_by, *other_columns)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def finding_rule(is_violated: Column, **details: ColumnOrName) -> tuple[Column, Column]:
    """Build a rule for `evaluate_rules` from a violation condition and the columns to report."""
    return is_violated, F.struct(*alias_columns(**details))


def evaluate_rules(
    df: DataFrame,
    keep_columns: Sequence[ColumnOrName],
    rules: Sequence[tuple[Column, Column]],
) -> DataFrame:
    """Evaluate all rules in a single pass, returning one row per input row and violated rule."""
    findings = F.array(
        *(F.when(is_violated, details) for is_violated, details in rules)
    )
    return (
        df.filter(any_of(is_violated for is_violated, _ in rules))
        .withColumn("finding", F.explode(findings))
        .filter("finding IS NOT NULL")
        .select(*keep_columns, "finding.*")
    )


def broadcast_if_small(df: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows.

    Expects a narrow, checkpointed DataFrame and triggers a count. Spark cannot estimate the size of
    an aggregate, and learns it only after shuffling the other side of the join. Above the limit,
    a regular shuffle join is used.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
