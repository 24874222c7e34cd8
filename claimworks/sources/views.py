"""Atomically repoint a set of catalog views from one database's tables to another's.

A catalog updates one object at a time. During the cutover, each view therefore reads the active
database name from a single-row switch view, and updating the switch repoints them all at once. The
optimizer treats the switch as a constant, so queries scan only the active tables and still benefit
from their partitioning and bucketing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from claimworks.functions.parsing import literal_sql


def switch_views(
    spark: SparkSession, switch: str, views: Mapping[str, str], database: str
) -> None:
    """Point each view at its table in `database`. `views` maps view names to table names.

    If interrupted, the views all point to either the previous database or the new one, and the
    next call resumes the cutover. They are empty until the first switch completes. The tables in
    both databases must have the same columns. An external table with a conflicting name is dropped
    and its files are retained. A managed table raises an error, since dropping it deletes its data.
    """
    _drop_external_tables(spark, [switch, *views])
    if not spark.catalog.tableExists(switch):
        _define(spark, switch, "SELECT '' AS shown")
    previous_db = spark.table(switch).first()["shown"]
    active_db_sql = f"(SELECT shown FROM {switch})"

    for view, table in views.items():
        source_dbs = [database]
        if previous_db not in ("", database) and spark.catalog.tableExists(
            f"`{previous_db}`.{table}"
        ):
            source_dbs.append(previous_db)
        branches = (
            f"SELECT * FROM `{name}`.{table} WHERE {active_db_sql} = {literal_sql(name)}"
            for name in source_dbs
        )
        _define(spark, view, " UNION ALL ".join(branches))
    _define(spark, switch, f"SELECT {literal_sql(database)} AS shown")
    # Remove all references to the previous database so that it can be dropped.
    for view, table in views.items():
        _define(spark, view, f"SELECT * FROM `{database}`.{table}")


def _drop_external_tables(spark: SparkSession, names: list[str]) -> None:
    existing_names = filter(spark.catalog.tableExists, names)
    table_types = {
        name: spark.catalog.getTable(name).tableType for name in existing_names
    }
    if managed := [
        name
        for name, table_type in table_types.items()
        if table_type not in ("VIEW", "EXTERNAL")
    ]:
        raise ValueError(
            f"managed tables already have these names: {', '.join(managed)}"
        )
    for name, table_type in table_types.items():
        if table_type == "EXTERNAL":
            spark.sql(f"DROP TABLE {name}")


def _define(spark: SparkSession, view: str, query: str) -> None:
    """Create or alter a view. ALTER is atomic, whereas CREATE OR REPLACE drops the view first."""
    command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{command} VIEW {view} AS {query}")
