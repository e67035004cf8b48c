"""Pure Python, row-by-row reference implementations for verifying Spark results."""

import math
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import DataFrame

from logitloom import Ftrl
from logitloom.optimizers import Optimizer

Model = dict[str, tuple[float, float, float]]
Example = tuple[float, list[str]]

ZERO_STATE = (0.0, 0.0, 0.0)


def encode_fields(field_string: str) -> list[str]:
    return [
        f"{position}#{value}"
        for position, value in enumerate(field_string.split(","), 1)
        if value
    ] + ["bias"]


def parse_feature_names(name_string: str) -> list[str]:
    return [name for name in name_string.split(",") if name]


def is_usable(row: dict) -> bool:
    return (
        row["features"] is not None
        and row["label"] is not None
        and math.isfinite(row["label"])
    )


def predict(model: Model, features: list[str]) -> float:
    margin = sum(model.get(feature, ZERO_STATE)[0] for feature in features)
    return 0.0 if margin < -709 else 1 / (1 + math.exp(-margin))


def log_loss(label: float, probability: float) -> float:
    return -math.log(max(probability if label > 0 else 1 - probability, 1e-20))


def mean_loss(model: Model, examples: list[Example]) -> float:
    return fmean(
        log_loss(label, predict(model, features)) for label, features in examples
    )


def mean_proposals(
    model: Model, examples: list[Example], optimizer: Optimizer
) -> Model:
    updates = defaultdict(list)
    for label, features in examples:
        grad = (predict(model, features) - label) * (
            optimizer.positive_weight if label > 0 else 1
        )
        for feature in features:
            updates[feature].append(
                _compute_update(optimizer, grad, *model.get(feature, ZERO_STATE))
            )
    return {
        feature: tuple(map(fmean, zip(*states, strict=True)))
        for feature, states in updates.items()
    }


def train(examples: list[Example], optimizer: Optimizer) -> Model:
    model = {}
    for _ in range(optimizer.rounds):
        model = _truncate(mean_proposals(model, examples, optimizer), optimizer)
    return model


def partial_fit(model: Model, examples: list[Example], optimizer: Optimizer) -> Model:
    """Run one training pass, leaving features absent from ``examples`` unchanged."""
    means = mean_proposals(model, examples, optimizer)
    return {
        feature: state for feature, state in model.items() if feature not in means
    } | _truncate(means, optimizer)


def auc(labels: list[float], scores: list[float]) -> float:
    positives = [
        score for label, score in zip(labels, scores, strict=True) if label > 0
    ]
    negatives = [
        score for label, score in zip(labels, scores, strict=True) if label <= 0
    ]
    return fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def collect_model(df: DataFrame) -> Model:
    """A frame of ``feature`` and three state columns as a dictionary."""
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def assert_model_equal(df: DataFrame, expected: Model) -> None:
    assert collect_model(df) == {
        feature: pytest.approx(state, abs=1e-9) for feature, state in expected.items()
    }


def _truncate(model: Model, optimizer: Optimizer) -> Model:
    return {
        feature: state
        for feature, state in model.items()
        if abs(state[0]) > optimizer.truncation + 1e-12
    }


def _compute_update(
    opt: Optimizer, grad: float, w: float, acc1: float, acc2: float
) -> tuple[float, float, float]:
    if isinstance(opt, Ftrl):
        n = acc1 + grad**2
        z = acc2 + grad - w * (n**0.5 - acc1**0.5) / opt.alpha
        return (
            -math.copysign(max(abs(z) - opt.l1, 0), z)
            / (opt.l2 + (opt.beta + n**0.5) / opt.alpha),
            n,
            z,
        )
    regularized_grad = grad + opt.l1 * ((w > 0) - (w < 0)) + opt.l2 * w
    eg2 = opt.rho * acc1 + (1 - opt.rho) * regularized_grad**2
    step = -regularized_grad * ((acc2 + opt.epsilon) / (eg2 + opt.epsilon)) ** 0.5
    return w + step, eg2, opt.rho * acc2 + (1 - opt.rho) * step**2
