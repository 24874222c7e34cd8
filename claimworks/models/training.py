"""Helpers to fit, save and report metrics for linear models over token features."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimworks.sources.storage import checkpoint, join_path, store

log = logging.getLogger(__name__)

# Models are trained on data before this date and evaluated on data from this date onward.
DEFAULT_CUTOFF = date(2025, 7, 1)


@dataclass(frozen=True)
class ModelRun:
    """The outputs written by a model job: `predictions` and a single row of `metrics`."""

    predictions: DataFrame
    metrics: DataFrame


def fit_and_save(
    examples: DataFrame, estimator: Estimator, l2_penalty: float, output_path: str
) -> PipelineModel:
    """Fit `(tokens, label, weight)` rows, save to `<output_path>/model` and return the saved model.

    Callers aggregate identical examples into weighted rows, so the optimizer iterates over distinct
    token combinations rather than claims. `l2_penalty` is divided by the total weight to act as a
    fixed-strength prior: it shrinks the coefficient of a provider with ten claims but barely
    affects one with ten thousand.
    """
    examples = checkpoint(examples.sortWithinPartitions("tokens", "label"))
    total_weight = examples.agg(F.sum("weight")).first()[0]
    estimator = estimator.copy().setParams(
        weightCol="weight", regParam=l2_penalty / total_weight, standardization=False
    )
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="features", binary=True)
    # The default vocabulary size would keep only the 262,144 most frequent tokens.
    vectorizer.setVocabSize((1 << 31) - 1)
    model_path = join_path(output_path, "model")
    Pipeline(stages=[vectorizer, estimator]).fit(examples).write().overwrite().save(
        model_path
    )
    return PipelineModel.load(model_path)


def report_metrics(metrics: DataFrame, output_path: str) -> DataFrame:
    """Write and log the single-row `metrics` DataFrame."""
    saved_metrics = store(metrics, output_path, "metrics")
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", output_path, saved_metrics.first().asDict())
    return saved_metrics
