"""Document quality scoring with mean-pooled word vectors and a two-layer MLP.

Word vectors are learned from the full corpus by random indexing and averaged per document. An MLP with one hidden
layer is trained on a bounded sample of labelled documents and calibrated with temperature scaling (Guo et al.
2017), with the temperature fitted on out-of-fold logits. Scoring takes a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logitloom.llm.frames import (
    limit_arrow_batch_size,
    require,
    share,
    repartition_small_input,
)
from logitloom.llm.learning import (
    minimize_with_adam,
    get_document_labels,
    sample_texts,
    sigmoid,
)
from logitloom.llm.word_vectors import EMBEDDING_SIZE, fit_context_vectors, embed_texts

_HIDDEN_UNITS = 32
_STEPS = 600
_BATCH_ROWS = 256
_CALIBRATION_FOLDS = 3
_TEMPERATURES = np.geomspace(0.25, 4, 81)

# Pseudo-count that smooths each mean towards the prior word vector, so very short texts do not get extreme values.
_TYPICAL_WORDS = 4


@dataclass(frozen=True)
class MLP:
    """Multilayer perceptron with one ReLU hidden layer and a linear output."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.hidden(inputs) @ self.output_weights + self.output_bias


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters needed for scoring; about 4 MB regardless of corpus size."""

    contexts: np.ndarray
    typical_word: np.ndarray
    network: MLP
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        pooled = _mean_pool(embed_texts(texts, self.contexts), self.typical_word)
        return sigmoid(self.network.logits(pooled) / self.temperature)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    seed: int = 0,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit word vectors on all documents and train the MLP on at most ``max_examples`` labelled documents.

    Null labels, null keys and labels with no matching document are ignored; multiple labels for a document are
    averaged. With no training examples (e.g. empty input), the model scores every text 0.5.
    """
    require(max_examples > 0, "max_examples must be above 0")
    limit_arrow_batch_size(documents.sparkSession)
    context_vectors = fit_context_vectors(
        repartition_small_input(documents.select(F.col(text).alias("text")))
    )
    sample = sample_texts(
        documents,
        get_document_labels(documents, labels, label, key),
        max_examples,
        seed,
        key,
        text,
    )
    embeddings, targets = _summarize_examples(sample, context_vectors)
    non_empty = embeddings[embeddings[:, -1] > 0]
    prior_vector = (
        np.median(non_empty[:, :-1] / non_empty[:, -1:], axis=0)
        if len(non_empty)
        else np.zeros(EMBEDDING_SIZE - 1)
    )
    inputs = _mean_pool(embeddings, prior_vector)
    temperature = fit_temperature(_out_of_fold_logits(inputs, targets, seed), targets)
    return QualityModel(
        context_vectors, prior_vector, train_mlp(inputs, targets, seed), temperature
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    text: str = "text",
    output: str = "score",
) -> DataFrame:
    """Add an ``output`` column with the probability that each document is high quality, based only on its text.

    Null, empty and blank texts get the score of the prior word vector. Texts are never truncated. There is one output
    row per input row, so duplicates are preserved and empty input produces empty output. Other columns pass through
    unchanged, including nulls; an existing ``output`` column is replaced.
    """
    limit_arrow_batch_size(documents.sparkSession)
    broadcast_model = share(documents.sparkSession, model)

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        # Round so that identical texts get identical scores despite floating-point differences between batches.
        return pa.array(broadcast_model.value.probabilities(texts).round(9))

    return repartition_small_input(documents).withColumn(
        output, predict_quality(F.col(text))
    )


def train_mlp(inputs: np.ndarray, targets: np.ndarray, seed: int) -> MLP:
    """Train an MLP with cross-entropy loss and weight decay, using stronger decay for smaller training sets."""
    rng = np.random.default_rng(seed)
    initial_weights = rng.normal(0, 0.3, (inputs.shape[1], _HIDDEN_UNITS))
    parameters = (
        initial_weights,
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    )
    network = MLP(*parameters)
    if not len(targets):
        return network
    weight_decay = 2e-4 + 0.3 / len(targets)

    def compute_gradients() -> tuple[np.ndarray, ...]:
        indices = rng.integers(len(targets), size=_BATCH_ROWS)
        batch = inputs[indices]
        hidden = network.hidden(batch)
        errors = (
            sigmoid(hidden @ network.output_weights + network.output_bias)
            - targets[indices]
        ) / _BATCH_ROWS
        hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
        return (
            batch.T @ hidden_errors + weight_decay * network.hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + weight_decay * network.output_weights,
            errors.sum(keepdims=True),
        )

    minimize_with_adam(parameters, compute_gradients, steps=_STEPS, rate=0.03)
    return network


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search the temperature that minimizes cross-entropy; return 1 if the logits are empty or all zero."""
    if not logits.any():
        return 1.0
    losses = [
        np.mean(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _out_of_fold_logits(
    inputs: np.ndarray, targets: np.ndarray, seed: int
) -> np.ndarray:
    logits = np.zeros(len(targets))
    for fold in range(_CALIBRATION_FOLDS):
        held_out = np.arange(len(targets)) % _CALIBRATION_FOLDS == fold
        logits[held_out] = train_mlp(
            inputs[~held_out], targets[~held_out], seed
        ).logits(inputs[held_out])
    return logits


def _mean_pool(embeddings: np.ndarray, prior_vector: np.ndarray) -> np.ndarray:
    """Return each document's smoothed mean word vector, centred on ``prior_vector``."""
    sums = embeddings[:, :-1]
    word_counts = embeddings[:, -1:]
    return (sums - word_counts * prior_vector) / (word_counts + _TYPICAL_WORDS)


def _summarize_examples(
    sample: DataFrame, context_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sample's embeddings and labels in a deterministic order. The texts stay on the executors."""
    broadcast_vectors = share(sample.sparkSession, context_vectors)

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embeddings = pa.array(
                list(embed_texts(batch["text"], broadcast_vectors.value)),
                pa.list_(pa.float64()),
            )
            yield pa.record_batch(
                {"draw": batch["draw"], "label": batch["label"], "summary": embeddings}
            )

    table = sample.mapInArrow(
        embed_batches, "draw long, label double, summary array<double>"
    ).toArrow()
    table = table.sort_by("draw")
    return (
        table["summary"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, EMBEDDING_SIZE),
        table["label"].to_numpy(),
    )
