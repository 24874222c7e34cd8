"""Helpers for building small test DataFrames and comparing results against DuckDB."""

from __future__ import annotations

import csv
import io
import math
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimworks import schema

INPUT_TABLES = [name for name in schema.TABLES if name != schema.CALENDAR.name]


def make_df(spark: SparkSession, ddl: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Dates, timestamps and decimals may be strings."""
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def make_arrow_table(ddl: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_type = pa.struct(list(arrow_schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    typed_records = [_coerce_value(record, row_type) for record in records]
    return pa.Table.from_pylist(typed_records, arrow_schema)


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Build a table with its declared schema. Omitted columns are null; omitted keys start at 1."""
    table_spec = schema.TABLES[name]
    keyed_rows = [
        {table_spec.key: row_num, **row} for row_num, row in enumerate(rows, start=1)
    ]
    return make_df(spark, table_spec.ddl, keyed_rows)


def _coerce_value(value, dtype: pa.DataType):
    if value is None:
        return None
    if pa.types.is_struct(dtype):
        return {
            name: _coerce_value(item, dtype.field(name).type)
            for name, item in value.items()
        }
    if pa.types.is_list(dtype):
        return [_coerce_value(item, dtype.value_type) for item in value]
    if pa.types.is_decimal(dtype):
        return Decimal(value)
    if isinstance(value, str) and pa.types.is_date(dtype):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(dtype):
        return datetime.fromisoformat(value)
    return value


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting decimals, dates and timestamps to strings."""

    def normalize(value):
        return str(value) if isinstance(value, Decimal | date) else value

    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(map(normalize, row)) for row in selected_df.collect()), key=_row_sort_key
    )


def _row_sort_key(row: tuple) -> list:
    def null_safe_key(value):
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return [null_safe_key(value) for value in row]


def read_csv_with_python(csv_dir: Path) -> list[dict]:
    """Read a directory of CSV files with Python's `csv` module, in filename order."""
    rows = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def reference_csv_records(text: str) -> list[tuple]:
    """Parse CSV text sequentially and return the expected records, without the filename."""
    text += "\n" if text and not text.endswith("\n") else ""
    rows = []
    start = 0
    line = 1
    n_fields = 1
    state = "start"
    for pos, char in enumerate(text):
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
        elif char == "\n":
            rows.append(
                (
                    len(rows) + 1,
                    line,
                    n_fields,
                    text[start:pos].removesuffix("\r"),
                    False,
                )
            )
            line += text.count("\n", start, pos + 1)
            start, n_fields, state = pos + 1, 1, "start"
        elif char == ",":
            n_fields, state = n_fields + 1, "start"
        elif char == '"' and state != "bare":
            state = "quoted"
        elif char != '"' and state != "closed":
            state = "bare"
        elif not text.startswith("\r\n", pos):
            break
    return rows if start == len(text) else [(len(rows) + 1, line, None, None, True)]


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a tolerance for floats."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert all(map(_values_match, got, wanted)), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def assert_matches_sql(result: DataFrame, query: str, data_dir: str | Path) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert result.columns == expected.columns
        assert_same_rows([tuple(row) for row in result.collect()], expected.fetchall())
