"""Ingest CSV files and raw change records, and quarantine invalid input."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimworks.functions.parsing import parse_csv_fields
from claimworks.operators.conform import UNREADABLE, conform_table
from claimworks.schema import Table
from claimworks.sources import records
from claimworks.sources.csv_files import split_csv_records
from claimworks.sources.storage import QUARANTINE, store, temporary_folder


def split_csv_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Split a folder's CSV files into numbered records, rejecting files with malformed quoting.

    A valid file produces one row per record, including headers and empty records. A malformed file
    produces one row flagged `is_broken`, with the number and starting line of its first malformed
    record and no text. The result overwrites `<output>/records`.
    """
    position_cols = ("file", "record_number", "first_line")
    with temporary_folder(spark, "csv-files") as temp_dir:
        split_result = split_csv_records(spark, folder, temp_dir)
        valid_records = split_result.records.select(
            *position_cols,
            F.size(parse_csv_fields("text")).alias("field_count"),
            F.col("text").alias("record_text"),
            F.lit(False).alias("is_broken"),
        )
        malformed_files = split_result.broken.selectExpr(
            *position_cols, "NULL", "NULL", "true"
        )
        return store(valid_records.union(malformed_files), output, "records")


def read_records(extract_records: DataFrame, table: Table, output: str) -> DataFrame:
    """Return the well-formed records of `table` as named string columns with their raw values.

    Records with the wrong number of fields go to `<output>/quarantine` with their raw text.
    """
    is_malformed = F.col("flaw") == records.FIELD_COUNT
    store(
        records.unusable_records(extract_records, table).filter(is_malformed),
        output,
        QUARANTINE,
    )
    return (
        records.split_records(extract_records, table)
        .filter(F.isnull("flaw") | (F.col("flaw") == records.UNREADABLE_KEY))
        .selectExpr("record_key", *(field.name for field in table.extract_fields))
    )


def conform_records(
    extract_records: DataFrame, table: Table, loaded_at: datetime, output: str
) -> DataFrame:
    """Cast the valid records of `table` to warehouse types and count their unparseable values.

    All other records go to `<output>/quarantine` with their raw text.
    """
    store(records.unusable_records(extract_records, table), output, QUARANTINE)
    valid_records = records.split_records(extract_records, table).filter("flaw IS NULL")
    return (
        conform_table(valid_records, table, loaded_at, keep=["record_key"])
        .withColumn("unreadable_count", F.size(UNREADABLE))
        .drop(UNREADABLE)
    )
