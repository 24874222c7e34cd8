"""Predict a denial's category from claim features alone, to route it to the right team."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.models.features import denial_tokens, build_submission_features
from claimworks.models.training import (
    DEFAULT_CUTOFF,
    ModelRun,
    fit_and_save,
    report_metrics,
)
from claimworks.operators.children import join_to_claims
from claimworks.operators.keys import assign_keys
from claimworks.schema import PAYMENTS
from claimworks.sources.storage import checkpoint, store

_L2_PENALTY = 3.0


def predict_denial_category(
    payments: DataFrame,
    claims: DataFrame,
    patients: DataFrame,
    payers: DataFrame,
    providers: DataFrame,
    output_path: str,
    cutoff: date = DEFAULT_CUTOFF,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> ModelRun:
    """Train on denials dated before `cutoff` and predict the category of those on or after it.

    The model is a multinomial logistic regression, saved with its `categories` label mapping. The
    metrics compare its accuracy with a majority-class baseline. Predictions are null if there are
    no denials to train on.
    """
    features = build_submission_features(claims, payers, providers, calendar, patients)
    remittances = payments.select(
        "payment_key", "claim_key", "payment_date", "denial_category"
    )
    denials = checkpoint(
        join_to_claims(remittances.filter("denial_category != ''"), PAYMENTS, features)
    )
    train_df = denials.filter(F.col("payment_date") < cutoff)
    test_df = denials.filter(F.col("payment_date") >= cutoff)

    ranked_categories = assign_keys(
        train_df.groupBy("denial_category").count(),
        [F.desc("count"), "denial_category"],
        "place",
    )
    label_mapping = ranked_categories.selectExpr(
        "denial_category", "double(place - 1) AS label"
    )
    categories = store(label_mapping, output_path, "categories")
    if categories.isEmpty():
        scored = test_df.selectExpr(
            "*", "string(NULL) AS predicted_category", "double(NULL) AS confidence"
        )
    else:
        examples = (
            train_df.join(categories, "denial_category")
            .groupBy(denial_tokens().alias("tokens"), "label")
            .agg(F.count("*").alias("weight"))
        )
        estimator = LogisticRegression(family="multinomial", maxIter=40)
        model = fit_and_save(examples, estimator, _L2_PENALTY, output_path)
        scored = score_denial_category(model, categories, test_df)

    output_cols = ["payment_key", "claim_key", "predicted_category", "confidence"]
    predictions = store(
        scored.select(*output_cols, "denial_category"), output_path, "predictions"
    )
    majority_category = categories.agg(F.min_by("denial_category", "label")).scalar()
    matches = predictions.select(
        *alias_columns(
            model=F.col("denial_category") == F.col("predicted_category"),
            baseline=F.col("denial_category") == majority_category,
        )
    )
    metrics = matches.selectExpr(
        "count(*) AS judged_rows",
        "avg(int(model)) AS accuracy",
        "avg(int(baseline)) AS baseline_accuracy",
    )
    return ModelRun(
        predictions.select(*output_cols), report_metrics(metrics, output_path)
    )


def score_denial_category(
    model: PipelineModel, categories: DataFrame, features: DataFrame
) -> DataFrame:
    """Add `predicted_category` and its probability, `confidence`, to the submission features."""
    category_names = categories.select(
        *alias_columns(prediction="label", predicted_category="denial_category")
    )
    confidence = F.round(F.array_max(vector_to_array(F.col("probability"))), 6)
    return (
        model.transform(features.withColumn("tokens", denial_tokens()))
        .join(category_names, "prediction", "left")
        .select(*features.columns, "predicted_category", confidence.alias("confidence"))
    )
