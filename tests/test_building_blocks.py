"""Test that skew-resistant operators match the equivalent plain join or window function."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimworks.operators import keys, skew
from claimworks.session import run_concurrently, temporary_settings
from tests.helpers import make_df, explain_plan, values


@pytest.fixture
def events(spark):
    """Return a skewed DataFrame with a third of its rows on key 0 and some null values."""
    return spark.range(0, 3_000, numPartitions=5).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, pmod(hash(id), 200)) AS key",
        "nullif(pmod(hash(id, 1), 5), 0) AS value",
    )


@pytest.fixture(params=["true", "false"])
def any_partitioning(spark, request):
    """Toggle AQE partition coalescing to cover both single and multiple range partitions."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": request.param}
    ):
        yield


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join(spark, events, how):
    df = events.withColumn("key", F.when(F.col("value").isNotNull(), F.col("key")))
    lookup_df = spark.range(150).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS name"
    )
    actual = skew.skew_join(df, lookup_df, "key", "id", how)
    assert "_salt" in explain_plan(actual)
    assert values(actual) == values(df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_spreads_hot_key_across_partitions(spark, events):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = skew.skew_join(events, spark.range(200).toDF("key"), "key", "id")
        partition_sizes = values(
            joined.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < (events.count() / 4,)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("key", ["int({})", "string({})", "named_struct('part', {})"])
def test_salts_hundreds_of_hot_keys(spark, key):
    df = spark.range(12_000).selectExpr("id", f"{key.format('id % 300')} AS key")
    lookup_df = spark.range(290).selectExpr(
        f"{key.format('id').replace('int(', 'bigint(')} AS key"
    )
    salted = skew.find_hot_keys(df, "key").salt(df, "id")
    salt_counts = salted.groupBy("key").agg(
        F.count_distinct(skew.SALT_COLUMN).alias("slices")
    )
    assert salt_counts.filter("slices > 4").count() == 300
    assert values(skew.skew_join(df, lookup_df, "key", "id")) == values(
        df.join(lookup_df, "key")
    )


def test_group_min_key_and_size_match_window(events):
    window = Window.partitionBy("key")
    expected = events.select("id", F.min("id").over(window), F.count("*").over(window))
    actual = skew.with_group_min_key(events, ["key"], "id", leader="first", size="size")
    assert values(actual, "id", "first", "size") == values(expected)


@pytest.mark.usefixtures("any_partitioning")
def test_lag_matches_window_across_range_partitions(events):
    expected = events.withColumn(
        "before", F.lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    actual = skew.with_lag(events, "key", ["id"], "value", "before")
    assert values(actual) == values(expected)


@pytest.mark.usefixtures("any_partitioning")
def test_row_number_and_lead_match_window_across_range_partitions(events):
    window = Window.partitionBy("key").orderBy("id")
    expected = events.select(
        "id", F.row_number().over(window), F.lead("id").over(window)
    )
    actual = skew.with_row_number_and_lead(events, "key", "id", "number", "next")
    assert values(actual, "id", "number", "next") == values(expected)


@pytest.mark.usefixtures("any_partitioning")
def test_assigned_keys_are_consecutive_and_ordered(events):
    order = [F.desc_nulls_last("value"), "key", "id"]
    expected = events.withColumn("k", F.row_number().over(Window.orderBy(*order)))
    assert values(keys.assign_keys(events.repartition(7), order, "k")) == values(
        expected
    )


@pytest.mark.usefixtures("any_partitioning")
def test_reserved_key_blocks_are_contiguous(events):
    size = F.coalesce("value", F.lit(0))
    expected = events.select(
        "id", F.col("id") + 1, F.sum(size).over(Window.orderBy("id")) - size + 1
    )
    reserved = keys.reserve_keys(
        events.repartition(7), ["id"], {"own": F.lit(1), "block": size}
    )
    assert values(reserved, "id", "own", "block") == values(expected)


def test_format_id_pads_without_truncating(spark):
    ids = make_df(spark, "k bigint", [(42,), (12_345_678_901,)]).select(
        keys.format_id("CLM", "k")
    )
    assert values(ids) == [("CLM00000042",), ("CLM12345678901",)]


def test_run_concurrently_raises_after_other_actions_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(5).count())]
        )
    assert finished == [5]
