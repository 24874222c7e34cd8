"""Compare column functions with Python's standard date, decimal and CSV handling."""

import csv
import io
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from claimworks.functions import dates, money, parsing
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from tests.helpers import make_df, values


def test_day_of_returns_null_for_invalid_or_out_of_range_date_keys(spark):
    invalid = [
        None,
        0,
        -20240101,
        20231231,
        20250229,
        20241301,
        20240100,
        20240431,
        20260101,
    ]
    keys = make_df(
        spark, "key int", [(key,) for key in [*invalid, 20240101, 20240229, 20251231]]
    )
    days = keys.select(DEFAULT_CALENDAR.day_of("key").alias("day")).dropna()
    assert values(days) == [("2024-01-01",), ("2024-02-29",), ("2025-12-31",)]


def test_calendar_rejects_end_before_start():
    with pytest.raises(ValueError, match="precedes"):
        Calendar(date(2025, 1, 2), date(2025, 1, 1))


def test_working_days_match_brute_force_count(spark):
    rng = random.Random(1)
    starts = [date(2024, 1, 1) + timedelta(rng.randrange(690)) for _ in range(300)]
    date_ranges = [(start, start + timedelta(rng.randrange(40))) for start in starts]
    actual = make_df(spark, "a date, b date", date_ranges).select(
        "a", "b", DEFAULT_CALENDAR.working_days_between("a", "b")
    )
    for start, end, count in actual.collect():
        days = (start + timedelta(n + 1) for n in range((end - start).days))
        assert count == sum(
            d.weekday() < 5 and d not in DEFAULT_CALENDAR.holidays for d in days
        )


def test_aging_bucket_upper_bounds_are_inclusive(spark):
    days = make_df(
        spark, "d int", [(d,) for d in (-1, 30, 31, 60, 61, 90, 91, 120, 121, None)]
    )
    assert dict(values(days.groupBy(dates.aging_bucket("d")).count())) == {
        "0-30 days": 2,
        "31-60 days": 2,
        "61-90 days": 2,
        "91-120 days": 2,
        "120+ days": 1,
        None: 1,
    }


def test_decimal_ratio_rounds_exact_quotient(spark):
    rng = random.Random(2)
    cents = [(1, 2_000_000), (3, 2_000_000), (-5, 2_000_000), (999_999_999_999, 1)]
    # Add quotients that miss a rounding tie by the smallest margin 12-digit amounts allow.
    while len(cents) < 200:
        denominator = rng.randrange(10**10, 10**11) * 10 + 7
        cents += [
            (sign * pow(2_000_000, -1, denominator) % denominator, denominator)
            for sign in (1, -1)
        ]
    amounts = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in cents
    ]
    df = make_df(spark, "a decimal(12,2), b decimal(12,2)", amounts)
    for numerator, denominator, ratio in df.select(
        "*", money.decimal_ratio(F.col("a"), F.col("b"))
    ).collect():
        assert ratio == round(Fraction(numerator) / Fraction(denominator), 6)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parse_csv_fields_round_trips_csv_writer_output(spark, quoting):
    rng = random.Random(4)

    def random_text(length):
        return "".join(rng.choices('ab ,"\\\n\r#é😀', k=length))

    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    records = [
        [random_text(rng.randrange(5)) for _ in range(rng.randint(1, 6))]
        for _ in range(500)
    ]
    records.append([random_text(200_000), "end"])
    df = make_df(
        spark, "n int, record string", list(enumerate(map(to_csv_record, records)))
    )
    assert values(df.select("n", parsing.parse_csv_fields("record"))) == list(
        enumerate(records)
    )


# The malformed values are made up for the test.
@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "int",
            ["007", "-5", "2147483647"],
            ["2147483648", " 1", "1\n", "+1", "1.0", "1e3", "٣"],
        ),
        (
            "decimal(12,2)",
            ["-0.5", "9999999999.99"],
            ["1.005", ".5", "5.", "$88.00", "1,204.50"],
        ),
        (
            "date",
            ["2024-02-29"],
            ["1987-02-30", "2024-1-5", "2024-01-05 ", "2024", "0000-01-01"],
        ),
        ("boolean", ["0", "1"], ["2", "yes"]),
    ],
)
def test_strict_cast_accepts_only_well_formed_values(spark, kind, readable, unreadable):
    texts = make_df(spark, "t string", [(text,) for text in readable + unreadable])
    valid_df = texts.filter(f"{parsing.strict_cast_sql('t', kind)} IS NOT NULL")
    assert [text for (text,) in values(valid_df)] == sorted(readable)
