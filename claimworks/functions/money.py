"""Exact decimal arithmetic for monetary amounts, with half-even rounding and null propagation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimworks.functions.columns import ColumnOrName, as_column

MONEY = "decimal(22,2)"


def round_to_cents(amount: Column) -> Column:
    """Round an exact amount to cents, using half-even rounding to avoid cumulative bias."""
    return F.bround(amount, 2).cast(MONEY)


def coalesce_zero(amount: ColumnOrName) -> Column:
    return F.coalesce(as_column(amount), F.lit(0)).cast(MONEY)


def floor_at_zero(amount: ColumnOrName) -> Column:
    """Clamp negative amounts to 0. Unlike `greatest`, this preserves nulls."""
    amount = as_column(amount)
    return F.when(amount < 0, 0).otherwise(amount).cast(MONEY)


def total(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY)


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def decimal_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round half to even to six decimal places, without double-rounding errors.

    Spark's decimal division already rounds the quotient. These casts give it a scale of 22, so
    that this intermediate rounding cannot create a tie for amounts below 10^14.
    """
    quotient = numerator.cast("decimal(19,5)") / denominator.cast("decimal(16,2)")
    return F.bround(quotient, 6).cast("decimal(18,6)")
