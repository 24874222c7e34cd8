"""Test child-to-claim joins for deduplication, balanced partitions and one shuffle where safe."""

import pytest
from pyspark.sql import functions as F

from claimworks.operators.children import group_by_claim, join_to_claims
from claimworks.schema import PAYMENTS
from claimworks.session import temporary_settings
from tests.helpers import explain_plan, values

pytestmark = pytest.mark.usefixtures("as_if_large")

# Each scenario holds the SQL expressions for payment_key and claim_key, and the expected
# number of shuffles on the payments side.
SCENARIOS = {
    "even": ("id div 2", "payment_key div 3", 1),
    "one hot claim": ("id div 2", "IF(payment_key % 3 = 0, 7, payment_key div 3)", 1),
    "many without a claim": (
        "id div 2",
        "IF(payment_key % 3 = 0, NULL, payment_key div 3)",
        1,
    ),
    "one row sent again and again": (
        "IF(id % 3 = 0, 0, id div 2)",
        "payment_key div 3",
        2,
    ),
    "hundreds of hot claims": ("id div 2", "payment_key % 300", 1),
}


@pytest.fixture(params=SCENARIOS)
def situation(request, spark):
    payment_key_sql, claim_key_sql, expected_shuffles = SCENARIOS[request.param]
    payments = spark.range(0, 3_000, numPartitions=5).selectExpr(
        f"{payment_key_sql} AS payment_key"
    )
    amount_sql = "nullif(payment_key % 5, 0) AS paid_amount"
    return (
        payments.selectExpr("*", f"{claim_key_sql} AS claim_key", amount_sql),
        expected_shuffles,
    )


@pytest.fixture
def claims(spark):
    """Return most, but not all, of the claims referenced by the payments."""
    return spark.range(0, 450, numPartitions=3).selectExpr(
        "id AS claim_key", "-id AS payer_key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_to_claims_deduplicates_with_expected_shuffles(situation, claims, how):
    payments, expected_shuffles = situation
    joined = join_to_claims(payments, PAYMENTS, claims, how)
    assert explain_plan(joined).count("Exchange") == expected_shuffles + 1
    assert values(joined) == values(payments.distinct().join(claims, "claim_key", how))


def test_group_by_claim_deduplicates_before_aggregating(situation):
    payments, _ = situation
    aggregates = F.count("*"), F.sum("paid_amount")
    expected = (
        payments.distinct()
        .dropna(subset="claim_key")
        .groupBy("claim_key")
        .agg(*aggregates)
    )
    assert values(group_by_claim(payments, PAYMENTS).agg(*aggregates)) == values(
        expected
    )


def test_join_to_claims_avoids_partition_skew(spark, situation, claims):
    payments, _ = situation
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = join_to_claims(payments, PAYMENTS, claims, "left")
        partition_sizes = [
            n for _, n in values(joined.groupBy(F.spark_partition_id()).count())
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
