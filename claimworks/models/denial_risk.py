"""Predict which new claims are likely to be denied, so they can be corrected before submission."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.functions.ratios import ratio
from claimworks.functions.status import is_adjudicated, is_denied
from claimworks.models.features import denial_tokens, build_submission_features
from claimworks.models.training import (
    DEFAULT_CUTOFF,
    ModelRun,
    fit_and_save,
    report_metrics,
)
from claimworks.sources.storage import store

_L2_PENALTY = 5.0


def predict_denials(
    claims: DataFrame,
    patients: DataFrame,
    payers: DataFrame,
    providers: DataFrame,
    output_path: str,
    cutoff: date = DEFAULT_CUTOFF,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> ModelRun:
    """Train on adjudicated claims submitted before `cutoff` and score all claims submitted since.

    The model is a logistic regression. The metrics report ROC AUC over the scored claims that
    have been adjudicated.
    """
    label = F.when(is_adjudicated(), is_denied().cast("double"))
    features = build_submission_features(
        claims.withColumn("label", label),
        payers,
        providers,
        calendar,
        patients,
        keep=["label"],
    )
    examples = (
        features.filter(F.col("submitted") < cutoff)
        .filter("label IS NOT NULL")
        .groupBy(denial_tokens("provider_key").alias("tokens"), "label")
        .agg(F.count("*").alias("weight"))
    )
    # One pseudo-observation per class keeps the fit finite on small or single-class training sets.
    prior = claims.sparkSession.range(0, 2, 1, 1).selectExpr(
        "array('prior')", "double(id)", "1"
    )
    estimator = LogisticRegression(family="binomial", maxIter=40)
    model = fit_and_save(examples.union(prior), estimator, _L2_PENALTY, output_path)

    scored = score_denial_risk(model, features.filter(F.col("submitted") >= cutoff))
    predictions = store(
        scored.select("claim_key", "denial_probability", "label"),
        output_path,
        "predictions",
    )
    metrics = area_under_roc(
        predictions.filter("label IS NOT NULL"), "denial_probability", "label"
    )
    return ModelRun(predictions.drop("label"), report_metrics(metrics, output_path))


def score_denial_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add `denial_probability` to the output of `build_submission_features`."""
    scored = model.transform(
        features.withColumn("tokens", denial_tokens("provider_key"))
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return scored.select(*features.columns, probability.alias("denial_probability"))


def area_under_roc(
    scored: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return a single row with the ROC AUC and the number of rows evaluated.

    AUC is the probability that a positive row scores above a negative one, with ties counting half.
    Probabilities are rounded to four decimal places, so the curve has at most 10,001 points.
    """
    points = F.sort_array(F.collect_list(F.struct("score", "positives", "negatives")))
    curve = (
        scored.groupBy(F.round(probability_col, 4).alias("score"))
        .agg(
            *alias_columns(
                positives=F.sum(label_col), negatives=F.sum(1 - F.col(label_col))
            )
        )
        .agg(
            *alias_columns(
                points=points,
                positives=F.sum("positives"),
                negatives=F.sum("negatives"),
            )
        )
    )

    def accumulate_pairs(acc: Column, point: Column) -> Column:
        concordant_pairs = point["positives"] * (acc["below"] + point["negatives"] / 2)
        cumulative_negatives = acc["below"] + point["negatives"]
        return F.struct(
            *alias_columns(
                below=cumulative_negatives, wins=acc["wins"] + concordant_pairs
            )
        )

    initial = F.struct(*alias_columns(below=F.lit(0.0), wins=F.lit(0.0)))
    u_statistic = F.aggregate("points", initial, accumulate_pairs)["wins"]
    positives = F.col("positives")
    negatives = F.col("negatives")
    return curve.select(
        (positives + negatives).cast("bigint").alias("judged_rows"),
        ratio(u_statistic, positives * negatives).alias("area_under_roc"),
    )
