"""Claim features available at submission time, encoded as token lists for linear models.

Every predictive model starts from `build_submission_features`. To prevent target leakage from
later payer decisions, it excludes claim status and all amounts except the billed amount.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.functions.dates import Calendar
from claimworks.operators.skew import skew_join

# Billed amounts and delays get one token per threshold exceeded. This lets a linear model learn a
# step effect, such as a payer's filing limit, while adjacent ranges share coefficients.
BILLED_THRESHOLDS = (250, 500, 1_000, 1_500, 2_000, 3_000, 5_000)
DELAY_THRESHOLDS = (7, 14, 30, 45, 60, 90, 120)


def build_submission_features(
    claims: DataFrame,
    payers: DataFrame,
    providers: DataFrame,
    calendar: Calendar,
    patients: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one row of submission-time features per claim.

    If `patients` is given, `own_insurer` flags claims submitted to the patient's primary payer.
    `keep` lists additional columns of `claims` to pass through, such as a label.
    """
    submission_date = calendar.day_of("submission_date_key")
    features = claims.select(
        "claim_key",
        "patient_key",
        "payer_key",
        "provider_key",
        *keep,
        *alias_columns(
            submitted=submission_date,
            delay=F.datediff(submission_date, calendar.day_of("service_date_key")),
            billed="total_billed_amount",
            authorized=F.isnotnull("prior_auth_number"),
        ),
    )
    if patients is not None:
        primary_payers = patients.select("patient_key", "primary_payer_key")
        features = skew_join(
            features,
            primary_payers,
            "patient_key",
            "claim_key",
            "left",
            sample_from=claims,
        )
        features = features.withColumn(
            "own_insurer", F.col("payer_key") == F.col("primary_payer_key")
        )
    return features.join(
        payers.select("payer_key", "payer_type"), "payer_key", "left"
    ).join(providers.select("provider_key", "specialty"), "provider_key", "left")


def tokens(categorical_cols: Sequence[str], conditions: Sequence[str]) -> Column:
    """Build an array of `name=value` per categorical column and the text of each true SQL condition."""
    exprs = [
        f"'{name}=' || coalesce(CAST({name} AS STRING), '?')"
        for name in categorical_cols
    ]
    exprs += [f"IF({condition}, '{condition}', '')" for condition in conditions]
    return F.array_remove(F.expr(f"array({', '.join(exprs)})"), "")


def threshold_conditions(column: str, thresholds: Sequence[int]) -> list[str]:
    return [f"{column} > {threshold}" for threshold in thresholds]


def denial_tokens(*extra_categorical_cols: str) -> Column:
    """Build tokens for common denial reasons: wrong payer, late filing, large unauthorized bills."""
    return tokens(
        [
            "payer_key",
            "payer_type",
            "specialty",
            "own_insurer",
            "authorized",
            *extra_categorical_cols,
        ],
        [
            *threshold_conditions("delay", DELAY_THRESHOLDS),
            *(
                f"{condition} AND NOT authorized"
                for condition in threshold_conditions("billed", BILLED_THRESHOLDS)
            ),
        ],
    )
