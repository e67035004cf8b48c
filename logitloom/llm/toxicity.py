"""Score documents for toxicity when only the positive (toxic) labels are reliable.

Moderators confirm toxic documents, but the rest are unverified. Non-negative positive-unlabelled (PU) learning
(Kiryo et al. 2017) needs no negative examples. With ``prior`` as the toxic fraction of the corpus, it minimizes::

    prior * loss(confirmed as toxic) + max(0, loss(corpus as clean) - prior * loss(confirmed as clean))

The features are the marker strengths from :mod:`~logitloom.llm.markers`. Every document is reduced to a *pattern*, its
quantized feature vector, and identical patterns are counted in Spark, so every training step is full-batch. Several
linear classifiers are trained on bootstrap samples of the positives and averaged. Scoring is one scan with no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logitloom.llm.batches import from_byte_buffers, lengths_to_offsets, to_byte_buffers
from logitloom.llm.frames import (
    limit_arrow_batch_size,
    require,
    repartition_small_input,
)
from logitloom.llm.learning import (
    minimize_with_adam,
    get_document_labels,
    sample_texts,
    sigmoid,
)
from logitloom.llm.markers import MarkerTerms, find_marker_terms
from logitloom.plans.sizing import materialize

_CLASSIFIERS = 3
_STEPS = 300

# Every marker is known to be significant, so weights start at this value and are regularized towards it instead of 0.
_USUAL_WEIGHT = 1.0
_INITIAL_BIAS = -3.0

# A pattern has one entry per marker in its text, with the strength quantized to this step size.
_STRENGTH_STEP = 1 / 16
_ENTRY = np.dtype([("marker", "<u4"), ("steps", "u1")])


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model on marker strengths. Weights are non-negative, so other words cannot offset a toxic term."""

    markers: MarkerTerms
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, marker_ids, strengths = self.markers.strengths(texts)
        return sigmoid(
            np.bincount(rows, strengths * self.weights[marker_ids], len(texts))
            + self.bias
        )


@dataclass(frozen=True)
class PatternMatrix:
    """A sparse (COO) matrix of distinct patterns, with the fraction of documents that each row represents."""

    rows: np.ndarray
    markers: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def clean_risks(self, models: np.ndarray) -> np.ndarray:
        """Compute the loss of labelling these patterns clean, for each model (a row of weights and a bias).

        Each result row holds the gradient followed by the loss.
        """
        risks = []
        for model in models:
            weights, bias = model[:-1], model[-1]
            weighted_sums = np.bincount(
                self.rows, self.steps * weights[self.markers], len(self.shares)
            )
            scores = sigmoid(weighted_sums * _STRENGTH_STEP + bias)
            logit_grads = self.shares * scores * (1 - scores)
            weight_grads = (
                np.bincount(
                    self.markers, self.steps * logit_grads[self.rows], len(weights)
                )
                * _STRENGTH_STEP
            )
            risks.append(
                np.append(
                    weight_grads, [logit_grads.sum(), (self.shares * scores).sum()]
                )
            )
        return np.array(risks)


@dataclass(frozen=True)
class DistributedPatterns:
    """A table of ``pattern`` and ``count`` that is too large to collect. ``documents`` is the total document count."""

    table: DataFrame
    documents: int

    def clean_risks(self, models: np.ndarray) -> np.ndarray:
        """Compute the same result as :meth:`PatternMatrix.clean_risks`, aggregated in one scan of the table."""
        num_documents = self.documents

        def sum_partition_risks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.ravel(
                sum(
                    (
                        _to_pattern_matrix(batch, num_documents).clean_risks(models)
                        for batch in batches
                    ),
                    0.0,
                )
            )
            indices = np.flatnonzero(sums)
            yield pa.record_batch({"place": indices, "value": sums[indices]})

        totals_df = (
            self.table.mapInArrow(sum_partition_risks, "place long, value double")
            .groupBy("place")
            .sum("value")
        )
        indices, values = (column.to_numpy() for column in totals_df.toArrow())
        return np.bincount(indices, values, models.size + len(models)).reshape(
            len(models), -1
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    prior: float | None = None,
    max_examples: int = 20_000,
    seed: int = 0,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a model with the documents that ``labels`` marks as toxic as positives, and all documents as unlabelled data.

    A label of 0 is never a negative example. It is only used to estimate ``prior``, as the toxic fraction of the
    labelled documents; pass the prior explicitly if those are not a random sample. ``max_examples`` caps the number of
    positives used, and every significant term in them becomes a feature. The corpus is never sampled: its patterns are
    collected to the driver if their measured size is small, and otherwise scanned in Spark at every step.

    Null labels, null keys and labels with no matching document are ignored. A document with several labels is positive
    if at least half are toxic, and positive texts are deduplicated. If there are no positives or no markers, as with
    empty inputs, the model scores every text 0.
    """
    require(prior is None or 0 < prior < 1, "prior must be between 0 and 1")
    require(max_examples > 0, "max_examples must be above 0")
    limit_arrow_batch_size(documents.sparkSession)
    labelled = materialize(get_document_labels(documents, labels, label, key))
    positive_labels_df = labelled.frame.filter(F.col("label") >= 0.5)
    positives = materialize(
        sample_texts(documents, positive_labels_df, max_examples, seed, key, text)
        .select("text")
        .distinct()
    )
    corpus_df = repartition_small_input(documents.select(F.col(text).alias("text")))
    markers = (
        find_marker_terms(positives, corpus_df) if positives.rows else MarkerTerms()
    )
    if not markers.terms:
        return ToxicityModel(markers, np.zeros(0), -math.inf)

    prior = prior or positive_labels_df.count() / (labelled.rows + 1)
    positive_patterns = _collect_patterns(
        _count_patterns(positives.frame, markers), positives.rows
    )
    pattern_counts = materialize(_count_patterns(corpus_df, markers))
    num_documents = pattern_counts.frame.agg(F.sum("count")).first()[0]
    unlabelled = (
        _collect_patterns(pattern_counts.frame, num_documents)
        if pattern_counts.fits_broadcast
        else DistributedPatterns(pattern_counts.frame, num_documents)
    )
    bootstrap_counts = np.random.default_rng(seed).multinomial(
        positives.rows, positive_patterns.shares, _CLASSIFIERS
    )
    bootstrap_samples = [
        replace(positive_patterns, shares=counts / positives.rows)
        for counts in bootstrap_counts
    ]
    weights, bias = minimize_pu_risk(
        bootstrap_samples, unlabelled, len(markers.terms), prior, prior / positives.rows
    )
    return ToxicityModel(markers, weights, bias)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    output: str = "score",
) -> DataFrame:
    """Add an ``output`` column with a score from 0 to 1, where 0.5 or more means toxic. It depends only on the text.

    Case and ASCII punctuation are ignored. A null or empty text has no markers and gets the lowest score. Texts are
    never truncated. Each input row produces one output row, so duplicates are preserved and empty input gives empty
    output. Other columns pass through, including nulls; an existing ``output`` column is overwritten.
    """
    limit_arrow_batch_size(documents.sparkSession)

    @F.arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return repartition_small_input(documents).withColumn(
        output, score_batch(F.col(text))
    )


def minimize_pu_risk(
    positives: Sequence[PatternMatrix],
    unlabelled: PatternMatrix | DistributedPatterns,
    num_markers: int,
    prior: float,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit one linear classifier per set of positives on the non-negative PU risk, and return the mean weights and bias.

    The sigmoid loss is bounded, so training is robust to a slightly overestimated prior. The classifiers share each
    pass over the unlabelled patterns.
    """
    models = np.tile(
        np.append(np.full(num_markers, _USUAL_WEIGHT), _INITIAL_BIAS),
        (len(positives), 1),
    )
    weights, biases = models[:, :-1], models[:, -1]

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        positive_risks = np.vstack(
            [
                sample.clean_risks(model[None])
                for sample, model in zip(positives, models, strict=True)
            ]
        )
        unlabelled_risks = unlabelled.clean_risks(models)
        # A true risk is never negative, so the clean-class term contributes no gradient when its estimate is below 0.
        use_clean_term = unlabelled_risks[:, -1:] >= prior * positive_risks[:, -1:]
        grads = (
            use_clean_term * (unlabelled_risks - prior * positive_risks)
            - prior * positive_risks
        )[:, :-1]
        return grads[:, :-1] + l2_penalty * (weights - _USUAL_WEIGHT), grads[:, -1]

    minimize_with_adam(
        (weights, biases),
        compute_gradients,
        steps=_STEPS,
        rate=0.05,
        non_negative=[weights],
    )
    return weights.mean(axis=0), float(biases.mean())


def _count_patterns(texts: DataFrame, markers: MarkerTerms) -> DataFrame:
    """Return each distinct ``pattern`` in the texts with its ``count``."""

    @F.arrow_udf("binary")
    def encode_patterns(batch: pa.Array) -> pa.Array:
        rows, marker_ids, strengths = markers.strengths(batch)
        entries = np.empty(len(rows), _ENTRY)
        entries["marker"], entries["steps"] = marker_ids, np.rint(
            strengths / _STRENGTH_STEP
        ).clip(max=255)
        is_nonzero = entries["steps"] > 0
        lengths = np.bincount(rows[is_nonzero], minlength=len(batch)) * _ENTRY.itemsize
        return from_byte_buffers(
            entries[is_nonzero].view(np.uint8),
            lengths_to_offsets(lengths),
            pa.large_binary(),
        ).cast(pa.binary())

    return (
        texts.select(encode_patterns("text").alias("pattern"))
        .groupBy("pattern")
        .count()
    )


def _collect_patterns(pattern_counts: DataFrame, documents: int) -> PatternMatrix:
    return _to_pattern_matrix(
        pattern_counts.toArrow().sort_by("pattern").combine_chunks().to_batches()[0],
        documents,
    )


def _to_pattern_matrix(pattern_counts: pa.RecordBatch, documents: int) -> PatternMatrix:
    data, offsets = to_byte_buffers(pattern_counts["pattern"].cast(pa.large_binary()))
    entries = data.view(_ENTRY)
    rows = np.repeat(
        np.arange(len(pattern_counts)), np.diff(offsets) // _ENTRY.itemsize
    )
    return PatternMatrix(
        rows,
        entries["marker"].astype(np.intp),
        entries["steps"],
        pattern_counts["count"].to_numpy() / documents,
    )
