"""Split CSV files of any size into records and reject files with malformed quoting.

Outside quotes, commas delimit fields, and LF, CRLF or EOF terminates a record. A field must either
contain no double quotes or be fully quoted, with embedded quotes escaped by doubling. Anything else
makes the record malformed. Backslashes are not escape characters.

Spark can split a large file at any line feed, so a task cannot know whether its input split (the
`part` column) starts inside quotes. A line starts inside quotes if and only if an odd number of
quotes precede it. Each split therefore counts its own quotes, lines and records, and cumulative
sums over one row per split give the file-level offsets and quote state. Only lines that belong to
multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.functions.parsing import is_csv_record
from claimworks.sources.storage import store


class CsvQuotingError(ValueError):
    """Raised when malformed quoting makes a CSV file's record boundaries ambiguous."""


@dataclass(frozen=True)
class CsvSplitResult:
    """All `records` from valid files, and the first malformed record per invalid file (`broken`).

    Both have `file`, `record_number` and `first_line` columns, with 1-based numbering per file.
    `records` also has the raw `text` without its line terminator, and includes headers and empty
    records.
    """

    records: DataFrame
    broken: DataFrame

    def sound_records(self) -> DataFrame:
        """Return the records, or raise `CsvQuotingError` if any file is malformed."""
        if malformed := self.broken.orderBy("file").first():
            raise CsvQuotingError(
                f"broken quoting in {malformed['file']}: record {malformed['record_number']}, "
                f"which starts on line {malformed['first_line']}"
            )
        return self.records


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as `(file, part, position, text)`. `part` and `position` order a file's lines."""
    return spark.read.text(path, lineSep="\n").select(
        *alias_columns(
            file="_metadata.file_path",
            part="_metadata.file_block_start",
            position=F.monotonically_increasing_id(),
            text="value",
        )
    )


def strip_carriage_return(text: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def split_csv_records(
    spark: SparkSession, path: str, scratch_path: str
) -> CsvSplitResult:
    """Split the CSV file, or folder of files, at `path` into records.

    Files are read once, with one task per input split, and the result is independent of split
    boundaries. The returned DataFrames depend on intermediate tables written to `scratch_path`.
    """
    counts_df = store(
        _with_part_running_counts(read_lines(spark, path)), scratch_path, "lines"
    )
    offsets_df = store(_compute_part_offsets(counts_df), scratch_path, "parts")
    lines_df = _apply_part_offsets(counts_df, offsets_df)
    errors_df = store(_find_first_malformed_records(lines_df), scratch_path, "faults")
    malformed_df = (
        lines_df.filter("NOT starts_inside")
        .join(errors_df, ["file", "record_number"])
        .select("file", "record_number", F.col("line").alias("first_line"))
    )
    valid_offsets_df = offsets_df.join(errors_df, "file", "left_anti")
    return CsvSplitResult(
        _assemble_records(_apply_part_offsets(counts_df, valid_offsets_df)),
        malformed_df,
    )


def _with_part_running_counts(lines_df: DataFrame) -> DataFrame:
    """Add running counts per split in the scan task, assuming each split starts outside quotes.

    A window function would shuffle and sort lines that are already in order. Only numeric columns
    are passed to the Python UDF.
    """
    quote_count = F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))
    return (
        lines_df.withColumn("quotes", quote_count)
        .withColumn(
            "counts", _running_counts(F.xxhash64("file", "part"), F.col("quotes"))
        )
        .select("file", "part", "text", "quotes", "counts.*")
    )


def _running_counts(part_id: Column, quote_count: Column) -> Column:
    """Return a struct of running counts for each line within its split.

    `line` is the line number, `after_odd` is whether an odd number of quotes precede the line, and
    `even_starts` is the running count of lines preceded by an even number of quotes.
    """

    @F.arrow_udf("line long, after_odd boolean, even_starts long")
    def accumulate_counts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        # A split may span multiple Arrow batches, and a batch may contain multiple splits.
        current_part = lines_before = quotes_before = even_starts_before = None
        for batch in batches:
            part_ids, quote_counts = (column.to_numpy() for column in batch)
            boundaries, segments = np.flatnonzero(part_ids[1:] != part_ids[:-1]) + 1, []
            for start, stop in pairwise([0, *boundaries, len(part_ids)]):
                if part_ids[start] != current_part:
                    current_part = part_ids[start]
                    lines_before = 0
                    quotes_before = 0
                    even_starts_before = 0
                quote_totals = quotes_before + np.cumsum(quote_counts[start:stop])
                after_odd = (quote_totals - quote_counts[start:stop]) % 2 == 1
                line_numbers = lines_before + np.arange(1, stop - start + 1)
                even_starts = even_starts_before + np.cumsum(~after_odd)
                lines_before = line_numbers[-1]
                quotes_before = quote_totals[-1]
                even_starts_before = even_starts[-1]
                segments.append((line_numbers, after_odd, even_starts))
            columns = [np.concatenate(column) for column in zip(*segments)]
            yield pa.StructArray.from_arrays(
                columns, ["line", "after_odd", "even_starts"]
            )

    return accumulate_counts.asNondeterministic()(part_id, quote_count)


def _compute_part_offsets(counts_df: DataFrame) -> DataFrame:
    """Compute each split's line and record offsets and whether it starts inside quotes.

    If a split starts inside quotes, its quote parity is inverted: records start on the lines
    preceded by an odd number of quotes within the split.
    """
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(count_expr: str) -> Column:
        return F.coalesce(F.sum(F.expr(count_expr)).over(preceding_window), F.lit(0))

    return (
        counts_df.groupBy("file", "part")
        .agg(
            *alias_columns(
                lines=F.count("*"), quotes=F.sum("quotes"), evens=F.max("even_starts")
            )
        )
        .withColumn("opens_inside", sum_preceding("quotes") % 2 == 1)
        .select(
            "file",
            "part",
            "opens_inside",
            *alias_columns(
                lines_before=sum_preceding("lines"),
                records_before=sum_preceding("IF(opens_inside, lines - evens, evens)"),
                last_line=F.sum("lines").over(file_window),
            ),
        )
    )


def _apply_part_offsets(counts_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Assign file-level line and record numbers, and flag lines that start or end inside quotes."""
    return counts_df.join(offsets_df, ["file", "part"]).selectExpr(
        "file",
        "text",
        "lines_before + line AS line",
        "lines_before + line = last_line AS is_last",
        "records_before + IF(opens_inside, line - even_starts, even_starts) AS record_number",
        "after_odd != opens_inside AS starts_inside",
        "(after_odd != opens_inside) != (quotes % 2 = 1) AS ends_inside",
    )


def _find_first_malformed_records(lines_df: DataFrame) -> DataFrame:
    """Return `(file, record_number)` for the first malformed record in each file.

    Counts are reliable only up to that record. Each line is validated independently after balancing
    its quotes, so an unmatched quote never causes the rest of a file to be collected as one record.
    """
    balanced_text = F.expr(
        """concat(IF(starts_inside, '"', ''), text, IF(ends_inside, '"', ''))"""
    )
    is_malformed = ~is_csv_record(strip_carriage_return(balanced_text)) | F.expr(
        "is_last AND ends_inside"
    )
    return (
        lines_df.filter(is_malformed)
        .groupBy("file")
        .agg(F.min("record_number").alias("record_number"))
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into records. Most records are one line; only multiline ones are shuffled."""
    is_multiline = F.expr("starts_inside OR ends_inside")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "text")))["text"]
    multiline_df = (
        lines_df.filter(is_multiline)
        .groupBy("file", "record_number")
        .agg(*alias_columns(line=F.min("line"), text=F.array_join(sorted_lines, "\n")))
    )
    return (
        lines_df.filter(~is_multiline)
        .select(multiline_df.columns)
        .union(multiline_df)
        .withColumnRenamed("line", "first_line")
        .withColumn("text", strip_carriage_return(F.col("text")))
    )
