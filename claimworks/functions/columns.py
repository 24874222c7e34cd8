"""Helpers for functions that accept a Column or a column name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions)


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for unpacking into `select`, `agg` or `struct`."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def translate(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up `value` in a small literal map, returning null if the key is missing."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), as_column(value))
