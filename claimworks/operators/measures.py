"""The six dashboard measures, grouped by any claim attributes.

Every measure is a sum or a ratio of two sums. These additive inputs are pre-aggregated per claim,
each from its own fact table, so multiple acknowledgments or payments cause no join fan-out and
fine-grained totals roll up exactly to coarser ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks import terms
from claimworks.functions.columns import ColumnOrName
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.functions.money import total
from claimworks.functions.ratios import ratio
from claimworks.functions.status import is_denied
from claimworks.operators.children import group_by_claim
from claimworks.operators.rows import resolve_table_definition
from claimworks.operators.star import star_view
from claimworks.schema import ACKNOWLEDGMENTS, CLAIMS, PAYMENTS
from claimworks.sources.tables import Tables

# Input columns per measure: one to sum, or a numerator and a denominator. The first pass rate
# counts acknowledgment rows, not claims; see `profiles.lifecycle_funnel` for the per-claim view.
MEASURES = {
    "total_billed": ("total_billed_amount",),
    "total_paid": ("total_paid_amount",),
    "collection_rate": ("total_paid_amount", "total_billed_amount"),
    "denial_rate": ("denied_claims", "all_claims"),
    "avg_days_to_payment": ("payment_days", "timed_payments"),
    "first_pass_rate": ("accepted_acks", "all_acks"),
}

DASHBOARD_ATTRIBUTES = ("service_month", "payer_category", "specialty", "location_key")


def compute_measures(
    tables: Tables,
    measure_names: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = (),
    where: ColumnOrName | None = None,
    filter_attributes: Sequence[str] = (),
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compute the requested measures, grouped by the `star_view` attributes in `by`.

    `where` filters the claims. It can reference claim columns and the attributes in `by` or
    `filter_attributes`. Only the required tables are read.
    """
    if unknown := [name for name in measure_names if name not in MEASURES]:
        raise ValueError(f"unknown measures {unknown}; choose from {list(MEASURES)}")
    claims = star_view(
        tables, "claims", [*CLAIMS.columns, *by, *filter_attributes], calendar
    )
    if where is not None:
        claims = claims.filter(where)
    group_columns = [attribute.replace(".", "_") for attribute in by]
    return (
        _with_measure_inputs(claims, tables, measure_names)
        .groupBy(*group_columns)
        .agg(*map(_measure_column, measure_names))
    )


def build_dashboard_cube(
    tables: Tables, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build a cube of all measures over month, payer category, specialty and location.

    `rolled_up` is the grouping ID bitmask (8, 4, 2 and 1 respectively), which distinguishes
    rolled-up attributes from real nulls. Claims are pre-aggregated to the finest grain to avoid
    replicating them across all sixteen grouping sets.
    """
    claims = star_view(
        tables, "claims", [*CLAIMS.columns, "payer_category", "specialty"], calendar
    ).withColumn("service_month", calendar.month_key_of("service_date_key"))
    input_columns = dict.fromkeys(
        column for inputs in MEASURES.values() for column in inputs
    )
    pre_aggregated = (
        _with_measure_inputs(claims, tables, list(MEASURES))
        .groupBy(*DASHBOARD_ATTRIBUTES)
        .agg(*(F.sum(column).alias(column) for column in input_columns))
    )
    return (
        pre_aggregated.cube(*DASHBOARD_ATTRIBUTES)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *map(_measure_column, MEASURES),
        )
        .select("rolled_up", *DASHBOARD_ATTRIBUTES, *MEASURES)
    )


def payment_days_per_claim(tables: Tables) -> DataFrame:
    """Return the count, sum, minimum and maximum of non-null `days_to_payment` per claim."""
    payments_with_days = tables["payments"].filter("days_to_payment IS NOT NULL")
    return group_by_claim(
        payments_with_days, resolve_table_definition(tables, PAYMENTS)
    ).agg(
        F.count("*").alias("timed_payments"),
        F.sum("days_to_payment").alias("payment_days"),
        F.min("days_to_payment").alias("min_days"),
        F.max("days_to_payment").alias("max_days"),
    )


def _with_measure_inputs(
    claims: DataFrame, tables: Tables, measure_names: Sequence[str]
) -> DataFrame:
    inputs = claims.withColumns(
        {"all_claims": F.lit(1), "denied_claims": F.when(is_denied(), 1).otherwise(0)}
    )
    if "avg_days_to_payment" in measure_names:
        inputs = inputs.join(payment_days_per_claim(tables), "claim_key", "left")
    if "first_pass_rate" in measure_names:
        ack_counts = group_by_claim(
            tables["acknowledgments"], resolve_table_definition(tables, ACKNOWLEDGMENTS)
        ).agg(
            F.count_if(F.col("status") == terms.ACCEPTED).alias("accepted_acks"),
            F.count("*").alias("all_acks"),
        )
        inputs = inputs.join(ack_counts, "claim_key", "left")
    return inputs


def _measure_column(name: str) -> Column:
    inputs = MEASURES[name]
    value = (
        total(inputs[0])
        if len(inputs) == 1
        else ratio(F.sum(inputs[0]), F.sum(inputs[1]))
    )
    return value.alias(name)
