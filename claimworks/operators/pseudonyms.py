"""Patient pseudonymization and demographic generalization for k-anonymity."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks.functions.columns import ColumnOrName, as_column, alias_columns
from claimworks.operators.skew import skew_join

DEFAULT_GROUP_SIZE = 5

# Free text and identifiers that could link a claim back to its source systems.
IDENTIFIER_COLUMNS = (
    "claim_id",
    "prior_auth_number",
    "referral_number",
    "rejection_reason_description",
)

_HMAC_BLOCK_BYTES = 64
_HMAC_INNER, _HMAC_OUTER = 0x36, 0x5C


def patient_token(key: ColumnOrName, secret: str) -> Column:
    """Return the hex HMAC-SHA256 (RFC 2104) of the key's decimal string, or null for a null key.

    The key space is small enough to brute-force, so the secret is the only protection. The secret
    can be recovered from the query plan, so treat the job's Spark event log as confidential too.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    hmac_key = secret.encode()
    if len(hmac_key) > _HMAC_BLOCK_BYTES:
        hmac_key = hashlib.sha256(hmac_key).digest()

    def hash_with_key(pad: int, message: Column) -> Column:
        padded_key = bytes(
            byte ^ pad for byte in hmac_key.ljust(_HMAC_BLOCK_BYTES, b"\0")
        )
        return F.sha2(F.concat(F.lit(padded_key), message), 256)

    payload = as_column(key).cast("string").cast("binary")
    return hash_with_key(_HMAC_OUTER, F.unhex(hash_with_key(_HMAC_INNER, payload)))


def pseudonymize_rows(df: DataFrame, secret: str) -> DataFrame:
    """Replace `patient_key`, if present, with `patient_token` and drop `IDENTIFIER_COLUMNS`."""
    if "patient_key" in df.columns:
        df = df.withColumn("patient_key", patient_token("patient_key", secret))
    return df.withColumnRenamed("patient_key", "patient_token").drop(
        *IDENTIFIER_COLUMNS
    )


def generalize_patients(
    patients: DataFrame, min_group_size: int = DEFAULT_GROUP_SIZE
) -> DataFrame:
    """Return each patient's keys with generalized demographics (birth year, gender and area).

    `detail_level` 0 uses the birth year and three-character zip code prefix. Patients in groups
    smaller than `min_group_size` are regrouped among themselves by decade and state at level 1.
    The rest fall to level 2, where all three fields are suppressed to null. Nulls are treated as
    regular values when grouping.
    """
    if min_group_size < 1:
        raise ValueError("a group needs at least one patient")
    year = F.year("date_of_birth")

    def build_demographics(birth_year: Column, area: ColumnOrName) -> Column:
        return F.struct(
            *alias_columns(birth_year=birth_year, gender="gender", area=area)
        )

    demographics = patients.select(
        "patient_key",
        "primary_payer_key",
        build_demographics(year, F.left("zip_code", F.lit(3))).alias("fine"),
        build_demographics(year - F.pmod(year, F.lit(10)), "state").alias("coarse"),
    )

    # Check group sizes on aggregated counts so no task holds all the patients of a large group.
    def find_large_groups(counts: DataFrame, group_col: str, level: int) -> DataFrame:
        sizes = counts.groupBy(group_col).agg(F.sum("count").alias("size"))
        return sizes.filter(F.col("size") >= min_group_size).selectExpr(
            group_col, f"{level} AS {group_col}_level"
        )

    group_counts = demographics.groupBy("fine", "coarse").count()
    fine_groups = find_large_groups(group_counts, "fine", 0)
    coarse_groups = find_large_groups(
        group_counts.join(fine_groups, "fine", "left_anti"), "coarse", 1
    )
    with_fine_level = skew_join(
        demographics, fine_groups, "fine", "patient_key", "left"
    )
    return (
        skew_join(
            with_fine_level,
            coarse_groups,
            "coarse",
            "patient_key",
            "left",
            sample_from=demographics,
        )
        .selectExpr("*", "coalesce(fine_level, coarse_level, 2) AS detail_level")
        .selectExpr(
            "*", "CASE detail_level WHEN 0 THEN fine WHEN 1 THEN coarse END AS shown"
        )
        .select("patient_key", "primary_payer_key", "detail_level", "shown.*")
    )
