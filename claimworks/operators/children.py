"""Deduplicate child tables (lines, acknowledgments, payments) and join or group them by claim.

Deduplication normally shuffles by primary key, and the join shuffles again by `claim_key`. Since
duplicates share a claim, the second shuffle can serve both: once a partition is sorted by claim and
primary key, a duplicate is a row with the same key as the previous row. This halves the shuffle
volume of the largest tables, and fact tables bucketed by claim need no shuffle at all.

The single shuffle is used only when sampling shows it is safe. If a row has a very large number of
duplicates, deduplication gets its own shuffle so that they are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from claimworks.operators import skew
from claimworks.operators.rows import deduplicate
from claimworks.schema import Table
from claimworks.session import will_be_broadcast


def join_to_claims(
    child_df: DataFrame, table: Table, claims: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate the child rows and join them to `claims` on `claim_key`."""
    if skew.is_small(child_df) or will_be_broadcast(claims):
        return deduplicate(child_df, table).join(claims, "claim_key", how)
    hot_keys = skew.find_hot_keys(child_df, "claim_key")
    return hot_keys.join(_salt_and_deduplicate(child_df, table, hot_keys), claims, how)


def deduplicate_by_claim(child_df: DataFrame, table: Table) -> DataFrame:
    """Return deduplicated child rows, partitioned for a grouping that includes `claim_key`."""
    if skew.is_small(child_df):
        return deduplicate(child_df, table)
    hot_keys = skew.find_hot_keys(child_df, "claim_key")
    salted = _salt_and_deduplicate(child_df, table, hot_keys)
    if hot_keys and not table.redelivered:
        # Stored fact tables are bucketed by claim, so one task would read all rows of a hot key.
        salted = salted.repartition(*hot_keys.placement)
    return salted.drop(skew.SALT_COLUMN)


def group_by_claim(child_df: DataFrame, table: Table) -> GroupedData:
    """Deduplicate the child rows and group them by `claim_key`, excluding null claim keys."""
    return deduplicate_by_claim(
        child_df.filter("claim_key IS NOT NULL"), table
    ).groupBy("claim_key")


def _salt_and_deduplicate(
    child_df: DataFrame, table: Table, hot_keys: skew.HotKeys
) -> DataFrame:
    if not table.redelivered or _has_skew_risk(child_df, table, hot_keys):
        return hot_keys.salt(deduplicate(child_df, table), table.key)
    dedup_window = Window.partitionBy(*hot_keys.placement).orderBy(table.key)
    return (
        hot_keys.salt(child_df, table.key)
        .withColumn("_key_before", F.lag(table.key).over(dedup_window))
        .filter(f"_key_before IS DISTINCT FROM {table.key}")
        .drop("_key_before")
    )


def _has_skew_risk(child_df: DataFrame, table: Table, hot_keys: skew.HotKeys) -> bool:
    """Check for heavily duplicated rows, which salting by primary key leaves in one partition.

    Such a row also makes its `claim_key` hot, so the check is skipped if there are no hot claims.
    """
    return bool(hot_keys and skew.find_hot_keys(child_df, table.key))
