"""Entity resolution for duplicate patient records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.functions.parsing import normalize_text
from claimworks.operators.graph import connected_components
from claimworks.operators.skew import with_group_min_key


def resolve_patient_identities(patients: DataFrame) -> DataFrame:
    """Return each patient with the minimum key and count of all records for the same person.

    Records match on birth date and first name, plus either member ID or last name and five-digit
    ZIP code. Matching is transitive, so someone who changed their name and later their insurer
    still resolves to one person. Each record is linked only to the lowest-keyed record with the
    same match key, which yields the same connected components as linking all pairs.
    """
    match_keys = (
        patients.select(
            "patient_key",
            "date_of_birth",
            *alias_columns(
                first_name=normalize_text("first_name"),
                last_name=normalize_text("last_name"),
                member_id=normalize_text("insurance_member_id"),
                area=F.left(normalize_text("zip_code"), F.lit(5)),
            ),
        )
        # A normalized ZIP code is never empty, so member ID and last name keys cannot collide.
        .selectExpr(
            "*", "stack(2, member_id, '', last_name, area) AS (trait, trait_area)"
        )
    )
    match_columns = ["date_of_birth", "first_name", "trait", "trait_area"]
    edges = (
        with_group_min_key(
            match_keys, match_columns, "patient_key", leader="target", size="sharing"
        )
        .filter("sharing > 1 AND patient_key != target")
        .selectExpr("patient_key AS source", "target")
    )
    clusters = with_group_min_key(
        connected_components(edges), ["component"], "node", leader="first", size="size"
    ).withColumnRenamed("node", "patient_key")
    return patients.join(clusters, "patient_key", "left").select(
        "patient_key",
        F.coalesce("first", "patient_key").alias("person_key"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
