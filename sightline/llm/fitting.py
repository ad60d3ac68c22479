"""Helpers for sampling labelled documents and fitting small regressions on aggregate statistics."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.columns import text_or_empty


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``(text, label)`` for at most ``max_examples`` labelled ids, sampled by id hash.

    Null ids and null labels are skipped. If an id has conflicting labels, the highest is used.
    """
    sampled_labels = (
        labels.select("doc_id", label_col)
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(F.broadcast(sampled_labels), "doc_id").drop("doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return its coefficients.

    The penalty is centred on ``prior`` and has strength ``pull``. ``labels`` may be probabilities,
    and ``sample_weights`` is the number of observations each row represents.
    """

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        log_loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + pull / 2 * np.sum((candidate - prior) ** 2)

    coefficients = prior.astype(float)
    for _ in range(100):
        probabilities = sigmoid(features @ coefficients)
        gradient = features.T @ (sample_weights * (probabilities - labels)) + pull * (
            coefficients - prior
        )
        hessian = (
            features.T * sample_weights * probabilities * (1 - probabilities)
        ) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(prior)), gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients.round(6)
