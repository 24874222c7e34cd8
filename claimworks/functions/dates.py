"""Date expressions, `yyyymmdd` date keys, and the calendar used to resolve them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimworks.functions.columns import ColumnOrName, as_column

_THURSDAY, _SATURDAY = 3, 5

# Aging buckets as (inclusive upper bound in days, label).
AGING_BUCKETS = (
    (30, "0-30 days"),
    (60, "31-60 days"),
    (90, "61-90 days"),
    (120, "91-120 days"),
)
OLDEST_BUCKET = "120+ days"


def office_holidays(first_year: int, last_year: int) -> tuple[date, ...]:
    """Return New Year's Day, Independence Day, Thanksgiving and Christmas Day for each year."""
    holidays = []
    for year in range(first_year, last_year + 1):
        earliest_date = date(year, 11, 22)
        thanksgiving = earliest_date + timedelta(
            (_THURSDAY - earliest_date.weekday()) % 7
        )
        holidays += [
            date(year, 1, 1),
            date(year, 7, 4),
            thanksgiving,
            date(year, 12, 25),
        ]
    return tuple(holidays)


@dataclass(frozen=True)
class Calendar:
    """The warehouse date range, from `first_day` to `as_of` inclusive.

    A date key is valid only within this range. The methods take column names and resolve keys
    arithmetically, which avoids a join to the date dimension.
    """

    first_day: date
    as_of: date
    holidays: tuple[date, ...] = ()

    def __post_init__(self) -> None:
        if self.as_of < self.first_day:
            raise ValueError(
                f"the as-of day {self.as_of} precedes the first day {self.first_day}"
            )

    @classmethod
    def spanning(cls, first_day: date, as_of: date) -> Calendar:
        """Create a calendar with the default office holidays."""
        return cls(first_day, as_of, office_holidays(first_day.year, as_of.year))

    @property
    def day_count(self) -> int:
        return (self.as_of - self.first_day).days + 1

    def covers(self, date_col: ColumnOrName) -> Column:
        """Check whether a date is within the calendar range. Returns null for null input."""
        return as_column(date_col).between(F.lit(self.first_day), F.lit(self.as_of))

    def day_of(self, key: str) -> Column:
        """Convert a date key to a date, or null if the key is null, invalid or out of range."""
        timestamp_sql = f"try_make_timestamp_ntz({key} div 10000, {key} div 100 % 100, {key} % 100, 0, 0, 0)"
        return F.expr(
            f"CASE WHEN {key} >= {self.first_day:%Y%m%d} AND {key} <= {self.as_of:%Y%m%d} "
            f"THEN CAST({timestamp_sql} AS DATE) END"
        )

    def month_of(self, key: str) -> Column:
        """Return the first day of a date key's month, or null if `day_of` is null."""
        return month_start(self.day_of(key))

    def month_key_of(self, key: str) -> Column:
        """Convert a date key to a `yyyymm` integer, or null if `day_of` is null."""
        return F.when(
            self.day_of(key).isNotNull(), F.expr(f"CAST({key} div 100 AS INT)")
        )

    def working_days_between(self, start: str, end: str) -> Column:
        """Count the working days from `start` (exclusive) to `end` (inclusive)."""
        return self._working_days_through(end) - self._working_days_through(start)

    def _working_days_through(self, date_col: str) -> Column:
        monday = self.first_day - timedelta(self.first_day.weekday())
        elapsed = f"datediff({date_col}, DATE '{monday}')"
        holiday_sql = "".join(
            f" - CAST({date_col} >= DATE '{holiday}' AS INT)"
            for holiday in sorted(set(self.holidays))
            if holiday.weekday() < _SATURDAY
        )
        return F.expr(
            f"CAST({elapsed} div 7 * 5 + least({elapsed} % 7 + 1, 5){holiday_sql} AS INT)"
        )


DEFAULT_CALENDAR = Calendar.spanning(date(2024, 1, 1), date(2025, 12, 31))


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to a `yyyymmdd` integer."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def month_start(date_col: ColumnOrName) -> Column:
    return F.trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential month number, for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def add_days_capped(date_col: ColumnOrName, days: ColumnOrName, cap: date) -> Column:
    """Add `days` to a date, capping the result at `cap`. Unlike `least`, this preserves nulls."""
    shifted = F.date_add(date_col, days)
    return F.when(shifted > F.lit(cap), F.lit(cap)).otherwise(shifted)


def aging_bucket(days: ColumnOrName) -> Column:
    """Return the aging bucket label for a day count. Negative counts go in the first bucket."""
    days = as_column(days)
    bucket = F.when(days > AGING_BUCKETS[-1][0], OLDEST_BUCKET)
    for max_days, label in AGING_BUCKETS:
        bucket = bucket.when(days <= max_days, label)
    return bucket
