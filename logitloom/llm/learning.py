"""Shared utilities for the text classifiers: sampling labelled rows and a small optimizer for numpy parameters."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_document_labels(
    documents: DataFrame, labels: DataFrame, label: str, key: str
) -> DataFrame:
    """Return ``key, label`` for each labelled document in ``documents``, averaging multiple labels per document.

    Labels above 0 are treated as 1. Null labels and null keys are ignored.
    """
    binary_labels_df = labels.select(
        F.col(key).alias("key"),
        (F.col(label).cast("double") > 0).cast("double").alias("label"),
    )
    doc_keys_df = documents.select(F.col(key).alias("key")).distinct()
    return (
        binary_labels_df.dropna()
        .groupBy("key")
        .agg(F.avg("label").alias("label"))
        .join(doc_keys_df, "key", "left_semi")
    )


def sample_texts(
    documents: DataFrame, labels: DataFrame, limit: int, seed: int, key: str, text: str
) -> DataFrame:
    """Return ``draw, label, text`` for up to ``limit`` labelled documents, sampled by a seeded hash of the key.

    Duplicate keys are resolved by keeping the lexicographically smallest text.
    """
    sampled_df = (
        labels.withColumn("draw", F.xxhash64(F.lit(seed), "key"))
        .orderBy("draw", "key")
        .limit(limit)
    )
    texts_df = documents.select(
        F.col(key).alias("key"), F.col(text).alias("text")
    ).join(F.broadcast(sampled_df), "key")
    return (
        texts_df.groupBy("key", "draw", "label")
        .agg(F.min("text").alias("text"))
        .drop("key")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize_with_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    *,
    steps: int,
    rate: float,
    non_negative: Sequence[np.ndarray] = (),
) -> None:
    """Optimize the parameters in place with Adam (Kingma and Ba 2015), with linear learning rate decay to zero."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for param, m, v, gradient in zip(
            parameters, first_moments, second_moments, compute_gradients(), strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
        for param in non_negative:
            np.maximum(param, 0, out=param)
