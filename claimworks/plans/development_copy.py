"""Copy the star schema with patient identities masked, for dashboard development.

Service dates, codes and amounts are unchanged. The copy is therefore pseudonymized, not
anonymized, and must not be made public.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimworks import schema
from claimworks.operators.pseudonyms import (
    DEFAULT_GROUP_SIZE,
    generalize_patients,
    pseudonymize_rows,
)
from claimworks.operators.rows import distinct_rows
from claimworks.operators.skew import skew_join
from claimworks.schema import Table
from claimworks.session import run_concurrently
from claimworks.sources.storage import qualify_path, store
from claimworks.sources.tables import TableFolder, Tables


def pseudonymize_warehouse(
    spark: SparkSession,
    tables: Tables,
    output: str,
    secret: str,
    min_group_size: int = DEFAULT_GROUP_SIZE,
) -> Tables:
    """Pseudonymize the nine tables, overwrite `<output>/<name>.parquet`, and return them as stored.

    Rows are deduplicated. A patient key maps to the same token in every table, even if it has no
    matching patient, and in every copy made with the same `secret`.
    """
    output = qualify_path(spark, output)
    if isinstance(tables, TableFolder) and qualify_path(spark, tables.folder) == output:
        raise ValueError("the copy would replace the tables that it is made from")

    def pseudonymize_table(table: Table) -> DataFrame:
        rows = distinct_rows(tables, table)
        if table is not schema.PATIENTS:
            return pseudonymize_rows(rows, secret)
        # Reorder by token, because the original row order would leak patient keys.
        generalized = pseudonymize_rows(
            generalize_patients(rows, min_group_size), secret
        )
        return generalized.repartition("patient_token").sortWithinPartitions(
            "patient_token"
        )

    dev_tables = {
        table.name: pseudonymize_table(table) for table in schema.WAREHOUSE_TABLES
    }
    writes = (
        partial(store, rows, output, f"{name}.parquet")
        for name, rows in dev_tables.items()
    )
    return dict(zip(dev_tables, run_concurrently(spark, writes)))


def claims_with_demographics(dev_tables: Tables) -> DataFrame:
    """Join pseudonymized claims to patient demographics, with nulls for unmatched patients."""
    return skew_join(
        dev_tables["claims"],
        dev_tables["patients"],
        "patient_token",
        "claim_key",
        "left",
    ).select(
        "claim_key",
        "patient_token",
        "detail_level",
        "birth_year",
        "gender",
        "area",
        "total_billed_amount",
    )
