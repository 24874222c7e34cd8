"""Predict a claim's days to payment, for cash planning and follow-up."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.models.features import (
    BILLED_THRESHOLDS,
    threshold_conditions,
    build_submission_features,
    tokens,
)
from claimworks.models.training import (
    DEFAULT_CUTOFF,
    ModelRun,
    fit_and_save,
    report_metrics,
)
from claimworks.operators.children import join_to_claims
from claimworks.schema import PAYMENTS
from claimworks.sources.storage import checkpoint, store

_L2_PENALTY = 1.0
_STANDARD_TERMS_DAYS = 30


def _delay_tokens() -> Column:
    return tokens(
        ["payer_key", "payer_type", "specialty"],
        threshold_conditions("billed", BILLED_THRESHOLDS),
    )


def predict_days_to_payment(
    payments: DataFrame,
    claims: DataFrame,
    payers: DataFrame,
    providers: DataFrame,
    output_path: str,
    cutoff: date = DEFAULT_CUTOFF,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> ModelRun:
    """Train on payments dated before `cutoff` and predict the delay of those on or after it.

    The model is a linear regression on log-transformed days, so effects are multiplicative and
    predictions are close to the median and robust to a few very slow payments. The metrics compare
    its mean absolute error with a baseline that always predicts the training median.
    """
    features = build_submission_features(claims, payers, providers, calendar)
    actual_days = F.col("days_to_payment")
    is_train = F.col("payment_date") < cutoff
    train_df = join_to_claims(
        payments.filter(is_train & (actual_days >= 0)), PAYMENTS, features
    )
    test_df = join_to_claims(payments.filter(~is_train), PAYMENTS, features)

    delay_counts = checkpoint(
        train_df.groupBy(_delay_tokens().alias("tokens"), "days_to_payment").count()
    )
    examples = delay_counts.groupBy("tokens").agg(
        (F.sum(F.log1p("days_to_payment") * F.col("count")) / F.sum("count")).alias(
            "label"
        ),
        F.sum("count").alias("weight"),
    )
    # One pseudo-observation at standard payment terms allows predictions without training data.
    prior = claims.sparkSession.range(0, 1, 1, 1).selectExpr(
        "array('prior')", f"log1p({_STANDARD_TERMS_DAYS})", "1"
    )
    model = fit_and_save(
        examples.union(prior), LinearRegression(), _L2_PENALTY, output_path
    )

    scored = score_payment_delay(model, test_df)
    output_cols = ["payment_key", "claim_key", "predicted_days"]
    predictions = store(
        scored.select(*output_cols, "days_to_payment"), output_path, "predictions"
    )
    median = delay_counts.agg(F.percentile(actual_days, 0.5, F.col("count"))).scalar()
    errors = predictions.filter(actual_days >= 0).select(
        *alias_columns(
            model=F.abs(F.col("predicted_days") - actual_days),
            baseline=F.abs(median - actual_days),
        )
    )
    metrics = errors.selectExpr(
        "count(*) AS judged_rows",
        "avg(model) AS mean_absolute_error",
        "avg(baseline) AS baseline_error",
    )
    return ModelRun(
        predictions.select(*output_cols), report_metrics(metrics, output_path)
    )


def score_payment_delay(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add `predicted_days` to the output of `build_submission_features`."""
    scored = model.transform(features.withColumn("tokens", _delay_tokens()))
    days = F.round(F.greatest(F.expm1("prediction"), F.lit(0.0)), 3)
    return scored.select(*features.columns, days.alias("predicted_days"))
