"""Column profiling, for validating tables against the data model before a load.

Profiling takes two scans, each shuffling only a few rows per task and column. The first computes
null counts, ranges and lengths, along with distinct-count and frequent-items sketches. The second
computes exact counts for the frequent values only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimworks import schema
from claimworks.operators.rows import union_all
from claimworks.schema import Field, Table
from claimworks.sources.storage import checkpoint
from claimworks.sources.tables import Tables

# A value is dominant if it occurs in at least 1% of rows. A frequent-items sketch of this size has
# an error below 0.1% of rows, so a dominant value always ranks within the top `_CANDIDATES`.
_DOMINANT_ONE_IN = 100
_TRACKED_VALUES = 3_000
_CANDIDATES = 128

# HyperLogLog precision, giving a standard error of 1.6%.
_DISTINCT_SKETCH_BITS = 12

_COLUMN_KEYS = ["table_name", "column_name"]


def profile_columns(
    tables: Tables, table_defs: Sequence[Table] = schema.WAREHOUSE_TABLES
) -> DataFrame:
    """Return one profile row per column, excluding load and arrival timestamp columns.

    All rows are counted, including duplicates. Nulls are ignored except in `null_count`, and the
    empty string counts as a value. Strings are ordered by code point, and numbers and dates by
    value; all are output as strings. `top_value` is the most frequent value (the lowest on a tie),
    and is null unless it occurs in at least 1% of rows. Only `distinct_estimate` is approximate.
    Columns of empty tables are included.
    """
    summaries = checkpoint(
        union_all(_summarize_columns(tables[table.name], table) for table in table_defs)
    )
    # Safe to broadcast: at most `_CANDIDATES` rows per declared column.
    candidates = F.broadcast(summaries.select(F.explode("candidates").alias("cell")))
    cells = union_all(_unpivot_cells(tables[table.name], table) for table in table_defs)
    top_values = (
        cells.join(candidates, "cell", "left_semi")
        .groupBy(*_COLUMN_KEYS, "magnitude", "text")
        .count()
        .groupBy(*_COLUMN_KEYS)
        .agg(
            F.min_by("text", F.struct(-F.col("count"), "magnitude", "text")).alias(
                "top_value"
            ),
            F.max("count").alias("top_count"),
        )
    )
    is_dominant = F.col("top_count") * _DOMINANT_ONE_IN >= F.col("row_count")
    return summaries.join(top_values, _COLUMN_KEYS, "left").select(
        *_COLUMN_KEYS,
        "row_count",
        "null_count",
        "min_value",
        "max_value",
        "max_length",
        *(
            F.when(is_dominant, F.col(name)).alias(name)
            for name in ("top_value", "top_count")
        ),
        "distinct_estimate",
    )


def _cell_hash_sql(table: Table, field: Field) -> str:
    """Return SQL that hashes the column name and value, keeping sketches small for long strings."""
    return f"IF({field.name} IS NULL, NULL, xxhash64('{table.name}.{field.name}', {field.name}))"


def _summarize_columns(df: DataFrame, table: Table) -> DataFrame:
    def build_summary_sql(field: Field) -> str:
        name = field.name
        hash_sql = _cell_hash_sql(table, field)
        max_length_sql = (
            f"max(length({name}))" if field.type == "string" else "int(NULL)"
        )
        distinct_sql = (
            f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {_DISTINCT_SKETCH_BITS}))"
        )
        return f"""struct(
            '{table.name}' AS table_name, '{name}' AS column_name,
            count(*) AS row_count, count(*) - count({name}) AS null_count,
            string(min({name})) AS min_value, string(max({name})) AS max_value,
            {max_length_sql} AS max_length, {distinct_sql} AS distinct_estimate,
            approx_top_k({hash_sql}, {_CANDIDATES}, {_TRACKED_VALUES}).item AS candidates)"""

    columns = F.array(
        *(F.expr(build_summary_sql(field)) for field in table.extract_fields)
    )
    return df.agg(columns.alias("columns")).select(F.inline("columns"))


def _unpivot_cells(df: DataFrame, table: Table) -> DataFrame:
    """Unpivot every value to `text`, with `magnitude` as the sort key for numbers and dates."""

    def build_cell_sql(field: Field) -> str:
        name = field.name
        sort_key_sql = {"string": "NULL", "date": f"unix_date({name})"}.get(
            field.type, name
        )
        return f"""struct(
            '{name}' AS column_name, {_cell_hash_sql(table, field)} AS cell, string({name}) AS text,
            CAST({sort_key_sql} AS DECIMAL(28,8)) AS magnitude)"""

    columns = F.array(
        *(F.expr(build_cell_sql(field)) for field in table.extract_fields)
    )
    return df.select(F.lit(table.name).alias("table_name"), F.inline(columns))
