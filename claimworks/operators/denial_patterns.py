"""Mine combinations of claim features associated with unusually high denial rates.

A claim's features are its payer, provider and location, every procedure and diagnosis on its lines,
and `no_auth` if it lacks a prior authorization. A pattern is a set of features. Adding a feature
never increases the claim or denial count, so patterns are extended one feature at a time and pruned
when either count falls below its threshold (Apriori).
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks import terms
from claimworks.functions.columns import alias_columns
from claimworks.operators.rows import union_all
from claimworks.operators.skew import skew_join
from claimworks.session import shuffle_partitions
from claimworks.sources.storage import checkpoint, store, temporary_folder


def find_denial_patterns(
    claims: DataFrame,
    claim_lines: DataFrame,
    max_features: int = 3,
    min_support: Fraction = Fraction(1, 1000),
    min_denied: int = 5,
    min_lift: Fraction = Fraction(5, 4),
) -> DataFrame:
    """Find patterns whose `denial_rate` is at least `min_lift` times that of every proper subset.

    Only adjudicated claims are included. A pattern must cover at least `min_support` of them and
    have at least `min_denied` denials. `base_rate` is the highest rate among its proper subsets,
    including the empty set, which covers all claims. Rates are compared as exact fractions. Null
    keys produce no feature.
    """
    status = F.col("claim_status")
    adjudicated = claims.filter(status.isin(*terms.ADJUDICATED_STATUSES))
    adjudicated = adjudicated.withColumn("is_denied", status == terms.DENIED)
    claim_count, denied_count = adjudicated.agg(*_denial_count_aggs()).first()
    is_frequent = (F.col("claim_count") >= math.ceil(min_support * claim_count)) & (
        F.col("denied_claims") >= min_denied
    )
    with temporary_folder(claims.sparkSession, "patterns") as temp_dir:
        levels = _mine_frequent_patterns(
            _extract_claim_features(adjudicated, claim_lines),
            is_frequent,
            max_features,
            temp_dir,
        )
        overall_counts = alias_columns(
            part_claims=F.lit(claim_count), part_denied=F.lit(denied_count)
        )
        return checkpoint(_filter_by_lift(levels, overall_counts, min_lift))


def _denial_count_aggs() -> list[Column]:
    return alias_columns(
        claim_count=F.count("*"), denied_claims=F.count_if("is_denied")
    )


def _extract_claim_features(claims: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Return distinct `(claim_key, is_denied, trait)` rows. Codes are deduplicated map-side."""

    def encode_features(**key_cols: str) -> list[Column]:
        return [
            F.concat(F.lit(f"{prefix}="), key_col)
            for prefix, key_col in key_cols.items()
        ]

    no_auth = F.when(F.coalesce("prior_auth_number", F.lit("")) == "", "no_auth")
    party_features = encode_features(
        payer="payer_key", provider="provider_key", location="location_key"
    )
    header_features = F.array(*party_features, no_auth)
    code_features = F.array(
        *encode_features(procedure="procedure_code_key", diagnosis="diagnosis_code_key")
    )
    line_features = claim_lines.select(
        "claim_key", F.explode(code_features).alias("trait")
    ).distinct()
    return (
        claims.select(
            "claim_key", "is_denied", F.explode(header_features).alias("trait")
        )
        .unionByName(
            line_features.join(claims.select("claim_key", "is_denied"), "claim_key")
        )
        .filter("trait IS NOT NULL")
    )


def _mine_frequent_patterns(
    features: DataFrame, is_frequent: Column, max_features: int, temp_dir: str
) -> list[DataFrame]:
    """Return `(members, claim_count, denied_claims)` of frequent patterns, for each size from 1."""
    levels = []

    def store_level_and_prune(candidates: DataFrame) -> DataFrame:
        frequent = (
            candidates.groupBy("members").agg(*_denial_count_aggs()).filter(is_frequent)
        )
        levels.append(store(frequent, temp_dir, f"size-{len(levels) + 1}"))
        return skew_join(
            candidates, levels[-1].select("members"), "members", "claim_key"
        )

    # Prune infrequent features first, so basket size is bounded regardless of a claim's line count.
    singletons = store_level_and_prune(
        store(features, temp_dir, "traits").withColumn("members", F.array("trait"))
    )
    baskets = checkpoint(
        # Baskets are small but expensive to process, so keep AQE from coalescing their partitions.
        singletons.repartition(shuffle_partitions(features.sparkSession), "claim_key")
        .groupBy("claim_key", "is_denied")
        .agg(F.sort_array(F.collect_list("trait")).alias("traits"))
    )
    prefixes = _extend_patterns(
        baskets.selectExpr("*", "slice(traits, 1, 0) AS members", "0 AS used")
    )
    while len(levels) < max_features:
        prefixes = store_level_and_prune(_extend_patterns(prefixes))
    return levels


def _extend_patterns(patterns: DataFrame) -> DataFrame:
    """Generate candidates by appending each claim feature that sorts after the pattern's last."""
    explode_sql = (
        "posexplode(slice(traits, used + 1, size(traits))) AS (skipped, added)"
    )
    return patterns.selectExpr("*", explode_sql).selectExpr(
        "claim_key",
        "is_denied",
        "traits",
        "concat(members, array(added)) AS members",
        "used + skipped + 1 AS used",
    )


def _filter_by_lift(
    levels: list[DataFrame], overall_counts: list[Column], min_lift: Fraction
) -> DataFrame:
    """Keep patterns with a lift of at least `min_lift` over every proper subset.

    Every subset of a frequent pattern is also frequent, so its counts are already available.
    """
    patterns = union_all(levels)
    subset_counts = patterns.toDF("part", "part_claims", "part_denied")
    comparisons = [patterns.select("*", *overall_counts)]
    for size, level in enumerate(levels[1:], start=2):
        subsets = (
            F.array(*(F.col("members")[index] for index in indices))
            for subset_size in range(1, size)
            for indices in combinations(range(size), subset_size)
        )
        comparisons.append(
            level.withColumn("part", F.explode(F.array(*subsets))).join(
                subset_counts, "part"
            )
        )

    def multiply_exact(left_col: str, right_col: str, factor: int) -> Column:
        return (
            F.col(left_col).cast("decimal(16,0)")
            * F.col(right_col).cast("decimal(16,0)")
            * factor
        )

    subset_rate = F.col("part_denied") / F.col("part_claims")
    meets_min_lift = multiply_exact(
        "denied_claims", "part_claims", min_lift.denominator
    ) >= multiply_exact("part_denied", "claim_count", min_lift.numerator)
    return (
        union_all(comparisons)
        .groupBy("members", "claim_count", "denied_claims")
        .agg(
            *alias_columns(
                beats_all=F.bool_and(meets_min_lift), base_rate=F.max(subset_rate)
            )
        )
        .filter("beats_all")
        .selectExpr(
            "array_join(members, ',') AS pattern",
            "size(members) AS trait_count",
            "claim_count",
            "denied_claims",
            "denied_claims / claim_count AS denial_rate",
            "base_rate",
        )
    )
