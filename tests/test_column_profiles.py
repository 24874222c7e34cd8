"""Compare column profiles with a Python reference implementation."""

from collections import Counter

from claimworks import schema
from claimworks.operators.column_profiles import profile_columns
from claimworks.queries import checks
from tests.helpers import connect_duckdb, table, values


def compute_expected_profile(column_values: list) -> tuple:
    counts = Counter(value for value in column_values if value is not None)
    if not counts:
        return len(column_values), len(column_values), *[None] * 5, 0
    top_value = min(counts, key=lambda value: (-counts[value], value))
    return (
        len(column_values),
        column_values.count(None),
        str(min(counts)),
        str(max(counts)),
        max(map(len, counts)) if isinstance(top_value, str) else None,
        *(
            (str(top_value), counts[top_value])
            if 100 * counts[top_value] >= len(column_values)
            else (None, None)
        ),
        len(counts),
    )


def test_column_profiles_match_python_reference(spark, folder):
    connection = connect_duckdb(folder)
    expected = {
        (table_spec.name, column): compute_expected_profile(column_values)
        for table_spec in schema.WAREHOUSE_TABLES
        for column, column_values in connection.table(table_spec.name)
        .to_arrow_table()
        .to_pydict()
        .items()
        if column not in ("created_at", "received_at")
    }
    actual = {
        row[:2]: row[2:] for row in checks.profile_warehouse(spark, folder).collect()
    }
    assert actual.keys() == expected.keys()
    for column, (*exact_stats, distinct_count) in expected.items():
        assert list(actual[column][:-1]) == exact_stats, column
        assert abs(actual[column][-1] - distinct_count) <= distinct_count / 20, column


def test_top_value_requires_one_percent_frequency_and_breaks_ties_by_lowest_value(
    spark,
):
    # The number of distinct values exceeds the sketch's capacity.
    rows = [
        {
            "payer_id": "common" if i % 100 == 0 else str(i),
            "payer_name": "nearly" if i % 100 == 0 and i else str(i),
            "payer_type": ["😀", "\uffff"][i % 2],
            "avg_days_to_payment": [10, 9][i % 2],
            "denial_rate": 0,
        }
        for i in range(50_000)
    ]
    payers = table(spark, "payers", *rows).repartition(3)
    profile = profile_columns({"payers": payers}, [schema.PAYERS])
    assert values(profile, "column_name", "max_value", "top_value", "top_count") == [
        ("avg_days_to_payment", "10", "9", 25_000),
        ("denial_rate", "0.0000", "0.0000", 50_000),
        ("payer_category", None, None, None),
        ("payer_id", "common", "common", 500),
        ("payer_key", "50000", None, None),
        ("payer_name", "nearly", None, None),
        ("payer_type", "😀", "\uffff", 25_000),
    ]
