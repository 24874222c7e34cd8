"""Exact candidate filter for many similar texts below the match threshold, such as form letters.

Two similar sets differ in at most d shingles. If the shingles are split into more than d / 2
partitions, there is a partition in which the two sets are equal or one has a single extra shingle
(Deng, Li, Wen and Feng, 2015). Each set therefore emits a full signature and all leave-one-out
signatures for each partition, and only sets that share a signature need to be compared.

No choice of partitioning causes false negatives. Shingles at the same position in a template are
mutually exclusive, so they go to the same partition, and positions are assigned to roughly balance
variance across partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.llm.sketches import SimilarityConfig
from claimworks.llm.workspace import Materializer, join_group_summary
from claimworks.operators.skew import skew_join


def build_signature_index(
    members: DataFrame,
    doc_shingles: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return `(signature, family, doc_id)`, where any two similar family members share a signature.

    `members` has `family`, `doc_id` and `n_shingles` columns. `doc_shingles` has each document's
    `shingles` in text order.
    """
    banded = materialize(_assign_size_bands(members, similarity, materialize))
    postings = banded.join(
        doc_shingles.select("doc_id", "shingles"), "doc_id"
    ).selectExpr(*banded.columns, "posexplode(shingles) AS (place, value)")
    member_keys = ["band", "family", "doc_id"]
    partitioned = skew_join(
        postings,
        materialize(_partition_shingles(postings, materialize)),
        ["value", "band"],
        "doc_id",
    )
    # Zero is the XOR identity, so a zero sentinel yields the full signature, even for empty partitions.
    sentinels = banded.selectExpr(
        *member_keys, "explode(sequence(0, parts - 1)) AS part", "0L AS value"
    )
    signatures = materialize(
        sentinels.union(partitioned.select(sentinels.columns))
        .groupBy(*member_keys, "part")
        .agg(*alias_columns(whole=F.bit_xor("value"), values=F.collect_list("value")))
        .withColumn("left_out", F.explode("values"))
        .selectExpr(
            "xxhash64(band, part, whole ^ left_out) AS signature",
            "family",
            "doc_id",
            "left_out = 0 AS is_whole",
        )
    )
    match_flags = signatures.groupBy("signature").agg(
        F.expr("bool_or(is_whole) AND count(*) > 1 AS meet")
    )
    shared_signatures = materialize(match_flags.filter("meet").select("signature"))
    return skew_join(signatures, shared_signatures, "signature", "doc_id").drop(
        "is_whole"
    )


def _assign_size_bands(
    members: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Assign members to size bands, adding the `band` and its counts of `members` and `parts`.

    Bands are wide enough that similar sets fall in the same or adjacent bands. Pairs are compared
    in the smaller set's band, so a long text does not inflate the partition count of short ones.
    """
    numerator, denominator = similarity.ratio
    band_index = F.floor(F.log("n_shingles") / math.log(1.01 * denominator / numerator))
    banded = members.withColumn("below", F.explode(F.lit([0, 1]))).withColumn(
        "band", F.xxhash64("family", band_index - F.col("below"))
    )
    half_distance = (
        f"max(n_shingles) * {denominator - numerator} div {denominator + numerator}"
    )
    band_stats = banded.groupBy("band").agg(
        *alias_columns(
            members=F.count("*"), parts=F.expr(half_distance) + 1, lowest=F.min("below")
        )
    )
    with_stats = join_group_summary(
        banded, band_stats.filter("lowest = 0"), "band", materialize
    )
    return with_stats.select("band", "family", "doc_id", "members", "parts")


def _partition_shingles(postings: DataFrame, materialize: Materializer) -> DataFrame:
    """Return `(band, value, part)` for shingles missing from at least one member of the band."""
    doc_freq = F.count("*") / F.col("members")
    shingles = materialize(
        postings.groupBy("band", "value", "members", "parts")
        .agg(
            *alias_columns(
                place=F.percentile_approx("place", 0.5, 20),
                variance=doc_freq * (1 - doc_freq),
            )
        )
        .filter("variance > 0")
    )
    # The window is bounded: a band has at most as many positions as its longest text has words.
    window = Window.partitionBy("band")
    positions = shingles.groupBy("band", "parts", "place").agg(
        F.sum("variance").alias("variance")
    )
    weighted_mean_variance = F.sum(F.pow("variance", 2)).over(window) / F.sum(
        "variance"
    ).over(window)
    bin_width = F.least(
        weighted_mean_variance, F.sum("variance").over(window) / F.col("parts")
    )
    cum_variance = (
        F.sum("variance").over(window.orderBy("place")) - F.col("variance") / 2
    )
    assignments = positions.select(
        "band",
        "place",
        (F.floor(cum_variance / bin_width) % F.col("parts")).alias("part"),
    )
    return skew_join(
        shingles, materialize(assignments), ["place", "band"], "value"
    ).select("band", "value", "part")
