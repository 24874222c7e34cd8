"""Warehouse load: a repeatable full refresh of the star schema from CSV extracts.

All tables are first validated into a staging directory, parents before children. They are then
written alongside the live tables and swapped in atomically, so neither invalid input nor an
interrupted load affects readers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimworks import schema
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.operators.rows import resolve_table_definition, union_all
from claimworks.plans.layout import buckets_for, by_bucket
from claimworks.plans.staging import StagedTable, stage_extracts
from claimworks.session import bounded_task_settings, run_concurrently
from claimworks.sources import storage
from claimworks.sources.tables import LOAD_SUMMARY, Warehouse, list_published_loads


class LoadRejectedError(RuntimeError):
    """Raised when a load is written but not published. Its summary and quarantine are retained."""


@dataclass(frozen=True)
class LoadLimits:
    """Per-table row loss thresholds for publishing a load. The defaults allow any loss.

    `max_refused` is a fraction of the table's distinct rows, and `max_shrinkage` a fraction of its
    row count in the previous load. They catch errors a parser cannot: a file truncated at a record
    boundary, or two stray quotes that merge many records into one field. Both limits are inclusive.
    """

    max_refused: float = 1.0
    max_shrinkage: float = 1.0

    def __post_init__(self) -> None:
        if not (0 <= self.max_refused <= 1 and 0 <= self.max_shrinkage <= 1):
            raise ValueError("the limits of a load are shares from 0 to 1")

    def breaches(self, load: Warehouse) -> list[str]:
        """Return the row count mismatches and threshold violations in the load's summary."""
        previous_load = load.previous() if self.max_shrinkage < 1 else None
        previous_summary = (
            [] if previous_load is None else previous_load.summary().collect()
        )
        previous_counts = {row.table_name: row.row_count for row in previous_summary}
        violations = []
        for name, read, duplicates, rejected, loaded in sorted(
            load.summary().collect()
        ):
            if read != duplicates + rejected + loaded:
                violations.append(f"rows of {name} were lost or doubled")
            if rejected and rejected / (rejected + loaded) > self.max_refused:
                violations.append(
                    f"{rejected} of {rejected + loaded} rows of {name} were refused"
                )
            if (
                previous_counts.get(name)
                and (previous_counts[name] - loaded) / previous_counts[name]
                > self.max_shrinkage
            ):
                violations.append(
                    f"{name} shrank from {previous_counts[name]} to {loaded} rows"
                )
        return violations


def load_warehouse(
    spark: SparkSession,
    extracts: str,
    target: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    loaded_at: datetime | None = None,
    catalog_prefix: str = "",
    float_noise: bool = True,
    limits: LoadLimits = LoadLimits(),
) -> DataFrame:
    """Fully refresh the warehouse in `target` from the extracts and return row counts per table.

    A missing extract or a file with malformed quoting fails the load. Identical rows are
    deduplicated. A row is quarantined if it has the wrong number of fields or an unparseable value,
    violates a declared rule, references a row that was not loaded, shares its key with a different
    row, or duplicates the claim id of a row with a lower claim key. See `Warehouse` for the storage
    layout. Tables are also registered in the catalog's `dim` and `fact` databases, prefixed with
    `catalog_prefix`.

    If the extracts include a calendar, its holiday flags are preserved. With `float_noise`, an
    amount with floating-point error, such as 12.3499999, is rounded to 12.35; otherwise its row
    is rejected.

    Every input row must be accounted for as a duplicate, quarantined or loaded. If the counts do
    not reconcile or a table exceeds `limits`, `LoadRejectedError` is raised and the previous load
    stays current.
    """
    loaded_at = loaded_at or datetime.now(UTC)
    input_bytes = (
        storage.size_in_bytes(spark, extracts) if storage.exists(spark, extracts) else 0
    )
    with storage.temporary_folder(
        spark, "warehouse-load"
    ) as staging_dir, bounded_task_settings(spark, input_bytes):
        staged = stage_extracts(
            spark, extracts, staging_dir, calendar, loaded_at, float_noise
        )
        num_buckets = buckets_for(
            spark, storage.join_path(staging_dir, schema.CLAIM_LINES.name)
        )
        load = Warehouse.begin_load(spark, target, num_buckets)
        rejected_df = union_all(map(_build_quarantine_entries, staged))
        quarantine_df, *_ = run_concurrently(
            spark,
            [
                partial(storage.store, rejected_df, load.folder, storage.QUARANTINE),
                *(partial(_write, staged_table, load) for staged_table in staged),
            ],
        )
        summary_df = storage.store(
            _build_load_summary(staged, quarantine_df, load), load.folder, LOAD_SUMMARY
        )
    if violations := limits.breaches(load):
        raise LoadRejectedError(
            f"{load.folder} is not published: {'; '.join(violations)}"
        )
    load.publish()
    load.register(catalog_prefix)
    return summary_df


def load_history(spark: SparkSession, target: str) -> DataFrame:
    """Return the summaries of published loads, newest first. `is_current` marks the live load."""
    current_folder = Warehouse(spark, target).folder
    summaries = (
        load.summary().select(
            F.lit(name).alias("load"),
            F.lit(load.folder == current_folder).alias("is_current"),
            "*",
        )
        for name, load in list_published_loads(spark, target).items()
    )
    return union_all(summaries).orderBy(F.desc("load"), "table_name")


def _build_quarantine_entries(staged: StagedTable) -> DataFrame:
    table = staged.table
    struct_expr = f"struct({', '.join(field.name for field in table.extract_fields)})"
    return staged.refused.selectExpr(
        f"'{table.name}' AS table_name",
        f"bigint({table.key}) AS row_key",
        "split(reasons, ',') AS reasons",
        f"coalesce(raw, to_json({struct_expr})) AS row_json",
    )


def _write(staged: StagedTable, load: Warehouse) -> None:
    table = staged.table
    accepted_df = staged.accepted.selectExpr(*table.columns)
    if table in schema.FACT_TABLES:
        accepted_df = by_bucket(
            accepted_df, resolve_table_definition(load, table), load.buckets
        )
    load.write(table, accepted_df)


def _build_load_summary(
    staged: Sequence[StagedTable], quarantine_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Count input rows, duplicates, distinct quarantined rows and loaded rows per table.

    The last two are counted from the written output to detect lost or duplicated rows.
    """
    count_columns = ("rows_read", "repeated_rows", "quarantined_rows", "row_count")
    table_name_col = F.explode(
        F.lit([staged_table.table.name for staged_table in staged])
    ).alias("table_name")
    count_dfs = [
        warehouse.spark.range(0, 1, 1, 1).select(table_name_col),
        quarantine_df.selectExpr("table_name", "1 AS quarantined_rows"),
    ]
    for staged_table in staged:
        table_name_expr = f"'{staged_table.table.name}' AS table_name"
        count_dfs += [
            staged_table.rows.selectExpr(
                table_name_expr, "copies AS rows_read", "copies - 1 AS repeated_rows"
            ),
            warehouse[staged_table.table.name].selectExpr(
                table_name_expr, "1 AS row_count"
            ),
        ]
    totals = (
        F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in count_columns
    )
    return union_all(count_dfs).groupBy("table_name").agg(*totals)
