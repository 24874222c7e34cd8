"""Frequent pattern mining on procedure and diagnosis codes."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimworks.operators.rows import broadcast_if_small, union_all
from claimworks.session import shuffle_partitions
from claimworks.sources.storage import checkpoint


def procedure_bundles(
    claim_lines: DataFrame,
    max_size: int = 5,
    min_claims: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find frequent itemsets of two to `max_size` procedures billed on the same claim.

    `lift` is the ratio of an itemset's observed support to its expected support under independence.
    Claims with identical procedure sets are combined into one weighted basket.
    """
    baskets = checkpoint(
        claim_lines.dropna(subset=["claim_key", "procedure_code_key"])
        .groupBy("claim_key")
        .agg(F.sort_array(F.collect_set("procedure_code_key")).alias("later"))
        .groupBy("later")
        .agg(F.count("*").alias("claims"))
        # Baskets are small but expensive to process, so keep AQE from coalescing their partitions.
        .repartition(shuffle_partitions(claim_lines.sparkSession), "later")
    )
    total_claims = baskets.agg(F.sum("claims")).first()[0] or 1
    min_count = max(min_claims, math.ceil(min_support * total_claims))
    singletons, *larger_itemsets = _find_frequent_itemsets(baskets, min_count, max_size)

    item_support = singletons.select(
        F.get("members", 0).alias("member"),
        (F.col("claim_count") / total_claims).alias("share"),
    )
    return (
        union_all(larger_itemsets)
        .withColumn("member", F.explode("members"))
        .join(item_support, "member")
        .groupBy("members", "claim_count")
        .agg(F.product("share").alias("by_chance"))
        .select(
            F.array_join(F.col("members").cast("array<string>"), ",").alias(
                "procedure_keys"
            ),
            F.size("members").alias("set_size"),
            "claim_count",
            (F.col("claim_count") / total_claims / F.col("by_chance")).alias("lift"),
        )
    )


def _find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> list[DataFrame]:
    """Return `(members, claim_count)` of itemsets meeting `min_count`, for each size from 1.

    Itemsets are extended one procedure at a time in ascending order, and only frequent itemsets are
    extended (Apriori). Spark's FP-growth has no limit on itemset size, so a few identical claims
    with dozens of procedures would make it enumerate every subset.
    """
    prefixes = baskets.withColumn("members", F.array().cast("array<bigint>"))
    levels = []
    for _ in range(max_size):
        candidates = prefixes.selectExpr(
            "*", "posexplode(later) AS (position, added)"
        ).selectExpr(
            "concat(members, array(added)) AS members", "later", "position", "claims"
        )
        frequent = checkpoint(
            candidates.groupBy("members")
            .agg(F.sum("claims").alias("claim_count"))
            .filter(F.col("claim_count") >= min_count)
        )
        levels.append(frequent)
        prefixes = candidates.join(
            broadcast_if_small(frequent), "members", "left_semi"
        ).selectExpr(
            "members", "slice(later, position + 2, size(later)) AS later", "claims"
        )
    return levels


def frequent_code_pairs(
    claim_lines: DataFrame, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find procedure-diagnosis pairs on at least `min_support` of the lines, duplicates included.

    The code list bounds the number of pairs, so map-side aggregation takes one pass and shuffles as
    little as a sketch would, while keeping `line_estimate` exact.
    """
    pair_cols = ["procedure_code_key", "diagnosis_code_key"]
    counts = (
        claim_lines.dropna(subset=pair_cols)
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("line_estimate"))
    )
    return counts.withColumn(
        "total_lines", counts.agg(F.sum("line_estimate")).scalar()
    ).filter(
        F.col("line_estimate") * min_support.denominator
        >= F.col("total_lines") * min_support.numerator
    )
