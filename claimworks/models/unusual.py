"""Per-specialty anomaly scoring of claims for compliance checks.

Each claim line has five categorical features. The model stores the frequency of each feature value
per specialty, and a value's `surprise` measures, in bits, how much rarer it is than a typical one.
As a frequency table, the model is fitted in one pass, and every score can be traced to a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.operators.children import join_to_claims
from claimworks.schema import CLAIM_LINES
from claimworks.sources.storage import store, temporary_folder

# SQL expression for each feature. Units are binned by powers of 2, and the charge-to-list-price
# ratio by powers of sqrt(2). All unlisted codes map to one value to bound the model size.
LINE_FEATURES = {
    "procedure": "coalesce(procedure_code, 'unlisted')",
    "diagnosis": "coalesce(diagnosis_category, 'unlisted')",
    "units": "IF(units > 0, 'up to ' || int(pow(2, ceil(log2(units)))), 'none')",
    "modifiers": "coalesce(modifier1, '-') || '/' || coalesce(modifier2, '-')",
    "charge": """
        CASE WHEN coalesce(charge_amount, 0) <= 0 THEN 'none'
             ELSE bigint(100 * pow(2, rint(2 * log2(coalesce(markup, 1))) / 2)) || '% of list'
        END""",
}


def build_line_features(
    claims: DataFrame,
    claim_lines: DataFrame,
    providers: DataFrame,
    medical_codes: DataFrame,
) -> DataFrame:
    """Return the five features and `specialty` (empty if unknown) for each line of a known claim."""
    procedures = medical_codes.select(
        "base_charge",
        *alias_columns(procedure_code_key="code_key", procedure_code="code"),
    )
    diagnoses = medical_codes.select(
        *alias_columns(diagnosis_code_key="code_key", diagnosis_category="category")
    )
    list_price = F.col("base_charge").cast("double") * F.greatest("units", F.lit(1))
    return (
        join_to_claims(
            claim_lines, CLAIM_LINES, claims.select("claim_key", "provider_key")
        )
        .join(providers.select("provider_key", "specialty"), "provider_key", "left")
        .join(procedures, "procedure_code_key", "left")
        .join(diagnoses, "diagnosis_code_key", "left")
        .withColumn(
            "markup", F.when(list_price > 0, F.col("charge_amount") / list_price)
        )
        .selectExpr(
            "claim_key",
            "coalesce(specialty, '') AS specialty",
            *(f"{expr} AS {feature}" for feature, expr in LINE_FEATURES.items()),
        )
    )


def _unpivot_features(line_features: DataFrame) -> DataFrame:
    return line_features.unpivot(
        ["claim_key", "specialty"], list(LINE_FEATURES), "aspect", "value"
    )


def fit_billing_baseline(line_features: DataFrame) -> DataFrame:
    """Fit per-specialty feature frequencies on the output of `build_line_features`.

    Returns `(specialty, aspect, value, line_count, share, surprise)`. `surprise` is the value's
    self-information in bits minus the feature's entropy, floored at 0. Subtracting the entropy keeps
    a specialty with diverse billing from looking anomalous as a whole.
    """
    feature_window = Window.partitionBy("specialty", "aspect")
    information_bits = -F.log2("share")
    entropy = F.sum(F.col("share") * information_bits).over(feature_window)
    return (
        _unpivot_features(line_features)
        .groupBy("specialty", "aspect", "value")
        .agg(F.count("*").alias("line_count"))
        .withColumn(
            "share", F.col("line_count") / F.sum("line_count").over(feature_window)
        )
        .withColumn(
            "surprise", F.round(F.greatest(information_bits - entropy, F.lit(0.0)), 6)
        )
    )


def score_claims(
    claims: DataFrame,
    providers: DataFrame,
    line_features: DataFrame,
    baseline: DataFrame,
) -> DataFrame:
    """Score each claim using the maximum `surprise` per feature across its lines.

    `score` is the sum of the five feature scores, and `main_reason` names the highest-scoring
    feature. A claim with no anomalies or no lines has a score of 0 and a null reason.
    """
    score_cols = {feature: f"{feature}_surprise" for feature in LINE_FEATURES}
    for feature, name in score_cols.items():
        feature_baseline = baseline.filter(F.col("aspect") == feature).selectExpr(
            "specialty", f"value AS {feature}", f"surprise AS {name}"
        )
        line_features = line_features.join(
            feature_baseline, ["specialty", feature], "left"
        )
    claim_scores = line_features.groupBy("claim_key").agg(
        *(F.max(name).alias(name) for name in score_cols.values())
    )

    score = F.round(sum(map(F.col, score_cols.values())), 6)
    top_feature = F.greatest(
        *(
            F.struct(*alias_columns(bits=name, aspect=F.lit(feature)))
            for feature, name in score_cols.items()
        )
    )
    return (
        claims.join(
            providers.select("provider_key", "specialty"), "provider_key", "left"
        )
        .join(claim_scores, "claim_key", "left")
        .fillna(0.0, list(score_cols.values()))
        .select(
            "claim_key",
            "provider_key",
            "specialty",
            *alias_columns(
                score=score, main_reason=F.when(score > 0, top_feature["aspect"])
            ),
            *score_cols.values(),
        )
    )


def detect_unusual_claims(
    claims: DataFrame,
    claim_lines: DataFrame,
    providers: DataFrame,
    medical_codes: DataFrame,
    output_path: str,
) -> DataFrame:
    """Write the model to `<output_path>/usual_billing` and claim scores to `<output_path>/scores`."""
    with temporary_folder(claims.sparkSession, "unusual-claims") as temp_dir:
        line_features = build_line_features(
            claims, claim_lines, providers, medical_codes
        )
        stored_features = store(line_features, temp_dir, "lines")
        baseline = store(
            fit_billing_baseline(stored_features), output_path, "usual_billing"
        )
        return store(
            score_claims(claims, providers, stored_features, baseline),
            output_path,
            "scores",
        )
