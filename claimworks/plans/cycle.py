"""Orchestrate the end-to-end billing cycle: bill, load, publish."""

from __future__ import annotations

import hashlib
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.operators.rows import union_all
from claimworks.plans.billing import bill_encounters
from claimworks.plans.publishing import publish_reports
from claimworks.plans.warehouse import load_warehouse
from claimworks.sources.storage import QUARANTINE, join_path, empty_dataframe
from claimworks.sources.tables import Tables, Warehouse
from claimworks.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_JOURNAL_DDL = (
    "period string, step_number int, step string, item string, row_count bigint, "
    "refused_rows bigint, input_digest string"
)
_INPUT_TABLES = (
    "encounters patients providers payers locations medical_codes billing_rules".split()
)


def run_billing_cycle(
    spark: SparkSession,
    tables: Tables,
    output: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    catalog_prefix: str = "",
) -> DataFrame:
    """Write `extracts`, `warehouse` and `reports` under `output`, and return the cycle's journal.

    The journal records output and rejected row counts per step and item once a step completes. The
    item `claims_missing_lines` counts claims that were loaded with some lines quarantined, whose
    amounts therefore no longer reconcile.

    If the previous cycle had the same calendar and input but did not complete, this run resumes at
    the first incomplete step. Otherwise it starts a new cycle.
    """
    extracts, star, reports = (
        join_path(output, n) for n in ("extracts", "warehouse", "reports")
    )
    steps = {
        "bill": partial(_bill, spark, tables, extracts, calendar),
        "load": partial(_load, spark, extracts, star, calendar, catalog_prefix),
        "publish": partial(_publish, spark, star, reports, calendar),
    }
    journal = VersionedTable(
        spark, join_path(output, "journal"), _JOURNAL_DDL, ["step", "item"]
    )
    period = f"{calendar.first_day}/{calendar.as_of}"
    digest = _compute_input_digest(tables, calendar)
    is_same_cycle = (F.col("period") == period) & (F.col("input_digest") == digest)
    logged_steps = journal.read().filter(is_same_cycle).select("step").distinct()
    completed_steps = {step for (step,) in logged_steps.collect()}
    if len(completed_steps) in (0, len(steps)):
        journal.replace(empty_dataframe(spark, _JOURNAL_DDL))
        completed_steps = set()

    for number, (name, run_step) in enumerate(steps.items(), start=1):
        if name not in completed_steps:
            log.info("cycle %s: step %d of %d, %s", period, number, len(steps), name)
            metadata = {
                "period": period,
                "step_number": number,
                "step": name,
                "input_digest": digest,
            }
            entries = run_step().toDF("item", "row_count", "refused_rows")
            journal.upsert(
                entries.withColumns(
                    {key: F.lit(value) for key, value in metadata.items()}
                )
            )
    return journal.read().orderBy("step_number", "item")


def _compute_input_digest(tables: Tables, calendar: Calendar) -> str:
    """Hash all input rows and holidays, independent of row order and file layout."""
    row_hashes = union_all(
        tables[name].select(
            F.xxhash64(F.lit(name), F.to_json(F.struct("*"))).alias("row")
        )
        for name in _INPUT_TABLES
    )
    (hash_sum,) = row_hashes.agg(F.sum(F.col("row").cast("decimal(38,0)"))).first()
    return hashlib.sha256(f"{hash_sum} {calendar.holidays}".encode()).hexdigest()[:16]


def _bill(
    spark: SparkSession, tables: Tables, extracts: str, calendar: Calendar
) -> DataFrame:
    """Run billing and return journal entries, counting unbillable encounters as rejected claims."""
    row_counts = bill_encounters(spark, tables, extracts, calendar)
    stack_args = ", ".join(f"'{name}', {count}L" for name, count in row_counts.items())
    return (
        spark.read.parquet(join_path(extracts, QUARANTINE))
        .agg(F.count("*").alias("unbilled"))
        .selectExpr(
            f"stack({len(row_counts)}, {stack_args}) AS (item, row_count)", "unbilled"
        )
        .selectExpr("item", "row_count", "IF(item = 'claims', unbilled, 0)")
    )


def _load(
    spark: SparkSession,
    extracts: str,
    star: str,
    calendar: Calendar,
    catalog_prefix: str,
) -> DataFrame:
    summary = load_warehouse(
        spark, extracts, star, calendar, catalog_prefix=catalog_prefix
    )
    warehouse = Warehouse(spark, star)
    affected_claim_keys = (
        warehouse.quarantine()
        .filter("table_name = 'claim_lines'")
        .selectExpr(
            "try_cast(get_json_object(row_json, '$.claim_key') AS BIGINT) AS claim_key"
        )
        .distinct()
    )
    incomplete_claims = warehouse["claims"].join(
        affected_claim_keys, "claim_key", "left_semi"
    )
    return summary.select("table_name", "row_count", "quarantined_rows").union(
        incomplete_claims.selectExpr("'claims_missing_lines'", "count(*)", "0L")
    )


def _publish(
    spark: SparkSession, star: str, reports: str, calendar: Calendar
) -> DataFrame:
    manifest = publish_reports(spark, Warehouse(spark, star), reports, calendar)
    return manifest.selectExpr("report_name", "row_count", "0L")
