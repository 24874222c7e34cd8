"""Tests for rejecting loads that exceed row-loss limits and rolling back published loads."""

from shutil import copytree

import pytest
from claimworks.plans.warehouse import LoadLimits, load_history, load_warehouse
from claimworks.sources.storage import store
from claimworks.sources.tables import LOAD_SUMMARY, Warehouse
from tests.helpers import make_df, values

SUMMARY_SCHEMA = (
    "table_name string, read long, repeated long, refused long, row_count long"
)


def make_load_with_counts(spark, folder, *counts):
    load = Warehouse.begin_load(spark, str(folder), buckets=1)
    store(make_df(spark, SUMMARY_SCHEMA, list(counts)), load.folder, LOAD_SUMMARY)
    return load


def test_limits_apply_per_table_and_are_inclusive(spark, tmp_path):
    first_load = make_load_with_counts(
        spark, tmp_path, ("claims", 10, 0, 0, 10), ("payers", 0, 0, 0, 0)
    )
    assert LoadLimits(0, 0).breaches(first_load) == []
    first_load.publish()
    # An unpublished load must not be used as the baseline.
    make_load_with_counts(spark, tmp_path, ("claims", 1, 0, 0, 1))
    second_load = make_load_with_counts(
        spark, tmp_path, ("claims", 20, 12, 1, 7), ("payers", 2, 0, 0, 2)
    )
    assert LoadLimits(max_refused=0.125, max_shrinkage=0.3).breaches(second_load) == []
    assert LoadLimits(max_refused=0.12, max_shrinkage=0.29).breaches(second_load) == [
        "1 of 8 rows of claims were refused",
        "claims shrank from 10 to 7 rows",
    ]


def test_limits_must_be_between_zero_and_one():
    with pytest.raises(ValueError, match="from 0 to 1"):
        LoadLimits(max_refused=5)


def test_cannot_withdraw_unpublished_or_only_published_load(spark, tmp_path):
    load = Warehouse.begin_load(spark, str(tmp_path), buckets=1)
    with pytest.raises(FileNotFoundError):
        load.withdraw()
    load.publish()
    with pytest.raises(ValueError, match="only published load"):
        load.withdraw()
    assert Warehouse(spark, str(tmp_path)).folder == load.folder
