"""Cluster providers into peer groups by the mix of services they bill."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.operators.children import join_to_claims
from claimworks.schema import CLAIM_LINES
from claimworks.sources.storage import checkpoint

_PROVIDERS_PER_TASK = 100_000
_MAX_ITERATIONS = 300


def build_service_profiles(
    claim_lines: DataFrame,
    claims: DataFrame,
    providers: DataFrame,
    medical_codes: DataFrame,
) -> DataFrame:
    """Return each provider's service mix as `(provider_key, line_count, profile)`.

    `profile` holds the share of claim lines in each category, ordered by category name.
    """
    categories = medical_codes.selectExpr(
        "code_key AS procedure_code_key", "category"
    ).dropna()
    line_counts = (
        join_to_claims(
            claim_lines, CLAIM_LINES, claims.select("claim_key", "provider_key")
        )
        .join(providers, "provider_key", "left_semi")
        .join(categories, "procedure_code_key")
        .groupBy("provider_key", "category")
        .count()
    )
    counts_by_category = F.map_from_entries(
        F.collect_list(F.struct("category", "count"))
    )
    category_names = categories.agg(F.sort_array(F.collect_set("category"))).scalar()
    return (
        line_counts.groupBy("provider_key")
        .agg(*alias_columns(line_count=F.sum("count"), lines=counts_by_category))
        .withColumn("names", category_names)
        .selectExpr(
            "provider_key",
            "line_count",
            "transform(names, name -> coalesce(lines[name], 0) / line_count) AS profile",
        )
    )


def segment_providers(
    claim_lines: DataFrame,
    claims: DataFrame,
    providers: DataFrame,
    medical_codes: DataFrame,
    num_segments: int = 6,
    seed: int = 42,
) -> DataFrame:
    """Assign each provider a k-means segment and compute its distance from the centroid.

    Each segment is identified by its lowest provider key. A large distance indicates an unusual
    service mix relative to the provider's peers.
    """
    profiles = checkpoint(
        build_service_profiles(claim_lines, claims, providers, medical_codes)
    )
    category_shares = _cluster(profiles, num_segments, seed).selectExpr(
        "provider_key",
        "line_count",
        "segment",
        "posexplode(profile) AS (category, share)",
    )
    centroids = category_shares.groupBy("segment", "category").agg(
        *alias_columns(mean=F.avg("share"), segment_key=F.min("provider_key"))
    )
    return (
        category_shares.join(centroids, ["segment", "category"])
        .groupBy("provider_key", "line_count", "segment_key")
        .agg(F.sqrt(F.sum((F.col("share") - F.col("mean")) ** 2)).alias("distance"))
    )


def _cluster(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    provider_count = profiles.count()
    if provider_count <= 1:
        return profiles.withColumn("segment", F.lit(0))
    # Seeded initialization depends on row order, so partition and sort deterministically.
    features = (
        profiles.repartition(provider_count // _PROVIDERS_PER_TASK + 1, "provider_key")
        .sortWithinPartitions("provider_key")
        .withColumn("features", array_to_vector(F.col("profile")))
    )
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        tol=0.0,
        maxIter=_MAX_ITERATIONS,
        predictionCol="segment",
    )
    return k_means.fit(features).transform(features)
