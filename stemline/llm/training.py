"""Shared classifier training utilities: bounded sampling of labelled rows and an optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.llm.columns import valid_utf8_text
from stemline.runtime.scratch import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents (doc_id, text) with their ``label`` from ``labels``.

    Sampling uses a hash of the id, so it does not depend on partitioning. Labels other than 0 or 1,
    null ids and ids with conflicting labels are ignored. The result is deduplicated by id.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").try_cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", valid_utf8_text().alias("text"))
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    return materialize(examples.agg(F.min("text").alias("text")))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed cross-entropy and its gradient with respect to the logits."""
    return (
        float(np.sum(np.logaddexp(0, logits) - targets * logits)),
        sigmoid(logits) - targets,
    )


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Smooth binary labels using Laplace's rule of succession to avoid overconfident fits."""
    n_positives = labels.sum()
    return np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )


def minimise(
    objective: Objective, initial_point: np.ndarray, max_steps: int = 100
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` returns its value and gradient."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    for _ in range(max_steps):
        step = -_newton_step(gradient, history)
        # Cap the step size: on a nearly flat loss, it can overshoot to huge weights that decay slowly.
        step /= max(np.abs(step).max(), 1.0)
        for _ in range(30):
            new_value, new_gradient = objective(point + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        gradient_delta = new_gradient - gradient
        if (curvature := gradient_delta @ step) > 1e-12:
            history.append((step, gradient_delta, curvature))
        converged = value - new_value <= 1e-6 * abs(value)
        point = point + step
        value = new_value
        gradient = new_gradient
        if converged:
            break
    return point


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= curvature / (gradient_delta @ gradient_delta)
    for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - gradient_delta @ direction / curvature) * step
    return direction
