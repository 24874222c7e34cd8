"""Reproducible random samples for audits."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimworks.functions.ratios import ratio
from claimworks.functions.status import is_paid
from claimworks.operators.rows import broadcast_if_small
from claimworks.sources.storage import checkpoint

# Sampling hashes are grouped into 2^12 bands by their leading bits.
_BAND_SHIFT = 64 - 12


def sample_claims_for_audit(
    claims: DataFrame,
    payers: DataFrame,
    seed: int = 42,
    fraction: Decimal = Decimal("0.01"),
    min_rows: int = 30,
) -> DataFrame:
    """Return a random sample of paid claims, stratified by payer and status, with sample weights.

    Each stratum contributes exactly `fraction` of its claims, rounded up, and at least `min_rows`
    if available. The claims with the lowest hash of seed and key are selected, so the sample is
    independent of input partitioning. Per-band counts identify the hash bands within the quota.
    Only those bands are ranked, each separately, which avoids sorting an entire stratum.
    """
    stratum_cols = ["payer_key", "claim_status"]
    hashed_claims = (
        claims.filter(is_paid())
        .join(payers, "payer_key", "left_semi")
        .select(
            "claim_key",
            *stratum_cols,
            F.xxhash64(F.lit(seed), "claim_key").alias("ticket"),
        )
        .withColumn("band", F.shiftright("ticket", _BAND_SHIFT))
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    size = F.col("stratum_size")
    selected_bands = checkpoint(
        hashed_claims.groupBy(*stratum_cols, "band")
        .count()
        .withColumns(
            {
                "stratum_size": F.sum("count").over(stratum_window),
                "ahead": F.sum("count").over(stratum_window.orderBy("band"))
                - F.col("count"),
            }
        )
        .withColumn(
            "quota", F.least(size, F.greatest(F.ceil(size * fraction), F.lit(min_rows)))
        )
        .filter("ahead < quota")
    )
    band_window = Window.partitionBy(*stratum_cols, "band").orderBy(
        "ticket", "claim_key"
    )
    return (
        hashed_claims.join(broadcast_if_small(selected_bands), [*stratum_cols, "band"])
        .withColumn("place", F.col("ahead") + F.row_number().over(band_window))
        .filter("place <= quota")
        .select(
            "claim_key",
            *stratum_cols,
            size,
            ratio(size, "quota").alias("sample_weight"),
        )
    )
