"""Rates for reports: unrounded doubles that are null where the divisor is null or zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimworks.functions.columns import ColumnOrName, as_column


def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """`part / whole`. Dividing doubles avoids the six places that wide decimals are cut to."""
    return F.try_divide(as_column(part).cast("double"), as_column(whole).cast("double"))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return ratio(as_column(part) * 100, whole)
