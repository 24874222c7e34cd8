"""Optimize the fact table layout for filters and joins that a database would serve with indexes.

All four tables are bucketed identically by `claim_key`, so they join without a shuffle. Claims are
partitioned by `service_month` and sorted by payer, provider and status, which lets Parquet skip
row groups. Acknowledgments are partitioned by `ack_type`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimworks import schema, terms
from claimworks.functions.columns import alias_columns
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.functions.money import total
from claimworks.operators import skew
from claimworks.operators.rows import resolve_table_definition, deduplicate, union_all
from claimworks.schema import Table
from claimworks.session import run_concurrently
from claimworks.sources import storage
from claimworks.sources.tables import (
    CLAIM_FILTERS,
    DeduplicatedTables,
    TableFolder,
    Tables,
)

DEFAULT_DATABASE = "fact_layout"

# One task sorts a whole bucket, which takes about ten times its on-disk size in memory.
_SMALLEST_BUCKET = 2 << 20
_LARGEST_BUCKET = 32 << 20
_MAX_BUCKETS = 65_536

# The amount expression summed for each table's control total.
_CONTROL_AMOUNTS = {
    "claims": "total_billed_amount",
    "claim_lines": "charge_amount",
    "acknowledgments": "CAST(NULL AS DECIMAL)",
    "payments": "paid_amount",
}


def suggest_buckets(tables: TableFolder) -> int:
    return buckets_for(tables.spark, tables.path(schema.CLAIM_LINES.name))


def buckets_for(spark: SparkSession, lines_path: str) -> int:
    """Return a power-of-two bucket count, targeting one per core and 2-32 MiB of lines each."""
    size_bytes = storage.size_in_bytes(spark, lines_path)
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes / _SMALLEST_BUCKET
    )
    min_buckets = math.ceil(max(parallelism, size_bytes / _LARGEST_BUCKET, 2))
    return min(1 << (min_buckets - 1).bit_length(), _MAX_BUCKETS)


def layout_facts(
    spark: SparkSession,
    tables: Tables,
    output: str,
    buckets: int,
    database: str = DEFAULT_DATABASE,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Write the four deduplicated fact tables to `output` and register them in `database`."""
    storage.create_database(spark, database, output)

    def write_bucketed(
        rows: DataFrame,
        table: Table,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        bucketed = by_bucket(rows, resolve_table_definition(tables, table), buckets)
        bucketed.write.bucketBy(buckets, "claim_key").sortBy(
            *sort_by, "claim_key"
        ).saveAsTable(
            f"{database}.{table.name}",
            format="parquet",
            mode="overwrite",
            partitionBy=list(partition_by),
            path=storage.qualify_path(spark, storage.join_path(output, table.name)),
        )

    claims = tables["claims"].withColumn(
        "service_month", calendar.month_key_of("service_date_key")
    )
    # Unrecognized types share one partition and keep their raw value in `transaction_type`.
    transaction_type = F.col("transaction_type")
    acknowledgments = tables["acknowledgments"].withColumn(
        "ack_type",
        F.when(transaction_type.isin(*terms.ACK_TYPES), transaction_type).otherwise(
            "other"
        ),
    )
    run_concurrently(
        spark,
        [
            partial(
                write_bucketed, claims, schema.CLAIMS, ["service_month"], CLAIM_FILTERS
            ),
            partial(write_bucketed, tables["claim_lines"], schema.CLAIM_LINES),
            partial(
                write_bucketed, acknowledgments, schema.ACKNOWLEDGMENTS, ["ack_type"]
            ),
            partial(write_bucketed, tables["payments"], schema.PAYMENTS),
        ],
    )


def by_bucket(rows: DataFrame, table: Table, buckets: int) -> DataFrame:
    """Deduplicate and repartition to one task per bucket. Shuffles and buckets use the same hash.

    Duplicates share a `claim_key`, so the same shuffle also co-locates them. Only when there is a
    hot key are rows deduplicated first, which lets Spark split the skewed bucket.
    """
    may_be_skewed = table.key != "claim_key" and not skew.is_small(rows)
    if may_be_skewed and skew.find_hot_keys(rows, "claim_key"):
        return deduplicate(rows, table).hint("rebalance", buckets, "claim_key")
    return deduplicate(
        rows.repartition(buckets, "claim_key"), table, within=["claim_key"]
    )


def with_bucketed_facts(
    spark: SparkSession, tables: Tables, database: str = DEFAULT_DATABASE
) -> Tables:
    """Return `tables` with the fact tables registered by `layout_facts`, for any report or check.

    Bucketing metadata is stored only in the catalog, so reading by path would still shuffle.
    """
    facts = {
        fact.name: spark.table(f"{database}.{fact.name}") for fact in schema.FACT_TABLES
    }
    return DeduplicatedTables({**tables, **facts})


def compute_control_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return row counts and total amounts per stored fact table and claim service month.

    The files are read by path because a bucketed scan assigns a whole bucket to one task, and this
    check must complete even if a single claim has heavily skewed its bucket.
    """

    def read_table(table: Table) -> DataFrame:
        reader = spark.read.schema(f"{table.ddl}, service_month int")
        return reader.parquet(storage.join_path(output, table.name))

    def aggregate_totals(table: Table, group_key: str) -> DataFrame:
        amount = F.sum(F.expr(_CONTROL_AMOUNTS[table.name]))
        aggregations = alias_columns(
            table_name=F.lit(table.name), rows=F.count("*"), amount=amount
        )
        return read_table(table).groupBy(group_key).agg(*aggregations)

    claim_months = read_table(schema.CLAIMS).select("claim_key", "service_month")
    child_totals = union_all(
        aggregate_totals(table, "claim_key") for table in schema.CLAIM_CHILDREN
    )
    return (
        union_all(
            [
                aggregate_totals(schema.CLAIMS, "service_month"),
                child_totals.join(claim_months, "claim_key", "left"),
            ]
        )
        .groupBy("table_name", "service_month")
        .agg(F.sum("rows").alias("row_count"), total("amount").alias("amount"))
    )
