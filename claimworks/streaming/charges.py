"""Price service lines from a stream of encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimworks.functions.dates import month_start
from claimworks.functions.money import MONEY, total
from claimworks.operators.pricing import price_lines, service_lines
from claimworks.schema import ENCOUNTERS
from claimworks.sources.storage import join_path
from claimworks.streaming.copies import deduplicate_stream
from claimworks.streaming.sinks import append_rows

_CHARGE_LINES = "charge_lines"
_COLUMNS = {
    "encounter_key": "bigint",
    "line_number": "int",
    "provider_key": "bigint",
    "service_date": "date",
    "procedure_code": "string",
    "units": "smallint",
    "is_default_price": "boolean",
    "charge_amount": MONEY,
}


def start_encounter_charges(
    encounters: DataFrame,
    medical_codes: DataFrame,
    output: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append priced service lines for new encounters to `<output>/charge_lines` exactly once."""
    encounter_services = encounters.select(
        "encounter_key", "provider_key", "service_date", "services"
    )
    lines = price_lines(
        service_lines(deduplicate_stream(encounter_services, ENCOUNTERS)), medical_codes
    )
    return [
        append_rows(lines.select(*_COLUMNS), join_path(output, _CHARGE_LINES), interval)
    ]


def read_charge_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the charge lines that `start_encounter_charges` has written so far."""
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())
    return spark.read.schema(ddl).parquet(join_path(output, _CHARGE_LINES))


def monthly_charges(lines: DataFrame) -> DataFrame:
    """Aggregate encounter counts, line counts and charges by provider and month.

    Each encounter has exactly one line numbered 1, so counting those lines counts encounters.
    """
    return lines.groupBy(
        "provider_key", month_start("service_date").alias("service_month")
    ).agg(
        F.count_if(F.col("line_number") == 1).alias("encounter_count"),
        F.count("*").alias("line_count"),
        total("charge_amount").alias("total_charges"),
    )
