"""Denormalize a table by joining attributes through its foreign keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimworks import schema
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.operators.children import join_to_claims
from claimworks.operators.days import calendar_attribute
from claimworks.operators.rows import resolve_table_definition, distinct_rows
from claimworks.operators.skew import skew_join
from claimworks.schema import Table
from claimworks.sources.tables import Tables

Attributes = Sequence[str] | Mapping[str, str]

# Aliases for claim attributes. Where two join paths reach a table, aliases use the claim's own
# foreign key. For the other, use `patient.primary_payer.payer_name` or `provider.location.city`.
CLAIM_ATTRIBUTES = {
    "payer_name": "payer.payer_name",
    "payer_type": "payer.payer_type",
    "payer_category": "payer.payer_category",
    "specialty": "provider.specialty",
    "provider_type": "provider.provider_type",
    "location_name": "location.location_name",
    "patient_state": "patient.state",
    "patient_gender": "patient.gender",
    "service_date": "service_date.full_date",
    "service_year": "service_date.year",
    "service_quarter": "service_date.quarter",
    "submission_date": "submission_date.full_date",
}

LINE_ATTRIBUTES = {
    "procedure_code": "procedure_code.code",
    "procedure_category": "procedure_code.category",
    "diagnosis_code": "diagnosis_code.code",
    "diagnosis_category": "diagnosis_code.category",
    "service_date": "service_date.full_date",
}


def star_view(
    tables: Tables,
    fact_name: str,
    attributes: Attributes,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return one row per fact table row, with its key and the requested attributes.

    An attribute is a column of the fact or of its claim, one of the aliases above, or a path such
    as `claim.payer.payer_name`, in which each step `x` follows the foreign key `x_key`. Pass a
    mapping to choose the output names. Only the tables on these paths are joined. A null or
    unmatched foreign key produces nulls and never drops the row.
    """
    table = schema.TABLES[fact_name]
    if not isinstance(attributes, Mapping):
        attributes = {
            attribute.replace(".", "_"): attribute for attribute in attributes
        }
    paths = {table.key: [table.key]}
    paths.update(
        {
            name: _resolve_attribute_path(table, attribute)
            for name, attribute in attributes.items()
        }
    )
    return _join_attribute_paths(tables, table, paths, calendar)


def _resolve_attribute_path(table: Table, attribute: str) -> list[str]:
    if "." in attribute or attribute in table.columns:
        return attribute.split(".")
    if table is schema.CLAIM_LINES and attribute in LINE_ATTRIBUTES:
        return LINE_ATTRIBUTES[attribute].split(".")
    if table is schema.CLAIMS and attribute in CLAIM_ATTRIBUTES:
        return CLAIM_ATTRIBUTES[attribute].split(".")
    if any(field.references == schema.CLAIMS.name for field in table.fields):
        return ["claim", *_resolve_attribute_path(schema.CLAIMS, attribute)]
    raise ValueError(f"{table.name} has no attribute {attribute}")


def _join_attribute_paths(
    tables: Tables, table: Table, paths: Mapping[str, list[str]], calendar: Calendar
) -> DataFrame:
    """Return the rows of `table` with one column per path, denormalizing parents before joining."""
    columns = {}
    paths_by_foreign_key = defaultdict(dict)
    for name, (step, *subpath) in paths.items():
        if not subpath:
            columns[name] = F.col(table.field(step).name)
            continue
        foreign_key = table.field(f"{step}_key")
        if foreign_key.references is None:
            raise ValueError(f"{table.name}.{foreign_key.name} is not a foreign key")
        if foreign_key.references == schema.CALENDAR.name:
            columns[name] = calendar_attribute(
                ".".join(subpath), calendar.day_of(foreign_key.name), calendar
            )
        else:
            paths_by_foreign_key[foreign_key][f"_{name}"] = subpath
            columns[name] = F.col(f"_{name}")

    parents = {}
    for foreign_key, parent_paths in paths_by_foreign_key.items():
        parent = schema.TABLES[foreign_key.references]
        required_paths = {foreign_key.name: [parent.key], **parent_paths}
        parents[foreign_key.name] = _join_attribute_paths(
            tables, parent, required_paths, calendar
        )
    rows = _join_parents(tables, table, parents)
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def _join_parents(
    tables: Tables, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Deduplicate `table` and left join `parents`, a mapping of foreign key to DataFrame."""
    raw_rows = tables[table.name]
    if "claim_key" in parents:
        rows = join_to_claims(
            raw_rows,
            resolve_table_definition(tables, table),
            parents["claim_key"],
            "left",
        )
    else:
        rows = distinct_rows(tables, table)
    for join_key, parent in parents.items():
        if join_key != "claim_key":
            rows = skew_join(
                rows, parent, join_key, table.key, "left", sample_from=raw_rows
            )
    return rows
