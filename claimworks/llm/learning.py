"""Shared classifier utilities: bounded sampling of labelled texts and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimworks.llm.text import select_texts
from claimworks.llm.workspace import workspace

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
) -> tuple[pa.Array, np.ndarray]:
    """Collect up to `max_documents` full texts, totalling at most `max_bytes`, and their labels.

    Sampling is hash-based, so it does not depend on partitioning. Null ids and labels are ignored.
    Texts are deduplicated, keeping the highest label. Different texts that share an id all get its
    label, and each counts towards both limits.
    """
    sampled_labels_df = (
        labels.select("doc_id", F.col(label_col).cast("long").alias("label"))
        .filter("label >= 0")
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_documents)
    )
    with workspace(docs.sparkSession, "sample") as materialize:
        sample_df = materialize(
            select_texts(docs)
            .join(F.broadcast(sampled_labels_df), "doc_id")
            .groupBy("text")
            .agg(F.max("label").alias("label"))
            .withColumns({"draw": F.xxhash64("text"), "bytes": F.octet_length("text")})
        ).filter(F.col("bytes") <= max_bytes)
        sizes = (
            sample_df.select("draw", "bytes")
            .orderBy("draw")
            .limit(max_documents + 1)
            .toArrow()
        )
        n_within_budget = np.count_nonzero(
            np.cumsum(sizes["bytes"].to_numpy()) <= max_bytes
        )
        if excluded_hashes := sizes["draw"][
            min(n_within_budget, max_documents) :
        ].to_pylist():
            sample_df = sample_df.filter(F.col("draw") < excluded_hashes[0])
        table = sample_df.toArrow().sort_by("draw")
    return table["text"].combine_chunks(), table["label"].to_numpy()


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective, params: np.ndarray, iterations: int = 100
) -> np.ndarray:
    """Run L-BFGS starting from `params`. `objective` must return the loss and its gradient."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(iterations):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (step @ gradient):
                break
            step /= 2
        if not loss - new_loss > 1e-6 * max(loss, 1):
            break
        grad_delta = new_gradient - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to `gradient`, using recent steps and gradient deltas."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_delta @ result / (step @ grad_delta)) * step
    return result
