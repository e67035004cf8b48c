"""Tests for shuffle volume and per-task data size during training."""

import pytest
from pyspark.sql import functions as F

from logitloom import Ftrl, training_round
from logitloom.operators import selection
from logitloom.operators.example_set import CachedExamples
from logitloom.plans.blocks import BLOCK_COL, MAX_BLOCK_BYTES_CONF
from tests.support import plain
from tests.support.frames import examples, frame, state
from tests.support.session import NO_BROADCAST, settings, stages_run


def test_rows_with_same_first_field_are_mostly_colocated(spark):
    features = F.concat_ws(",", F.col("id") % 1000, "id")
    df = spark.range(0, 12_000, 1, 4).select(
        F.lit(1.0).alias("label"), features.alias("features")
    )
    with CachedExamples(df, partitions=6) as cached:
        assert (
            cached.per_occurrence(None, {})
            .filter("slot = 1")
            .select(BLOCK_COL, "feature")
            .distinct()
            .count()
            < 1100
        )


def test_tuning_joins_each_model_once_and_evaluates_unweighted_loss(spark, monkeypatch):
    train, holdout = [(1.0, "a,x"), (0.0, "b,x"), (1.0, "a")], [
        (1.0, "a"),
        (1.0, "a"),
        (0.0, "a,new"),
        (0.0, "b"),
    ]
    flagged_rows = [(*row, False) for row in train] + [(*row, True) for row in holdout]
    candidates = [Ftrl(alpha=1.0, positive_weight=3, rounds=3), Ftrl(rounds=2)]
    joins = []
    trials = []
    real_join = CachedExamples._join
    real_best_trial = selection.best_trial
    monkeypatch.setattr(
        CachedExamples,
        "_join",
        lambda self, model: joins.append(model) or real_join(self, model),
    )
    monkeypatch.setattr(
        selection,
        "best_trial",
        lambda results: trials.extend(results) or real_best_trial(trials),
    )
    df = frame(spark, flagged_rows, "label double, features string, aside boolean")
    tuned = selection.tune(df, candidates, F.col("aside"))

    train, holdout = (
        [(label, plain.encode_fields(text)) for label, text in rows]
        for rows in (train, holdout)
    )
    assert [(trial.iteration, trial.candidate) for trial in trials] == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 0),
    ]
    expected = [
        plain.mean_loss(plain.train(train, trial.optimizer), holdout)
        for trial in trials
    ]
    assert [trial.holdout_loss for trial in trials] == pytest.approx(expected, abs=1e-9)
    plain.assert_model_equal(
        tuned.model, plain.train(train + holdout, real_best_trial(trials).optimizer)
    )
    # Expect two joins for the search passes, one per candidate's final model, and one per refit pass after the first.
    assert len(joins) == 2 + 2 + tuned.optimizer.rounds - 1


def test_single_pass_with_large_model_does_not_shuffle_duplicates(spark):
    rows, model = [(1.0, "a,x"), (0.0, "b,x"), (0.0, "b,x")] * 1000, {
        "1#a": (0.5, 2.0, -3.0)
    }
    encoded = [(label, plain.encode_fields(text)) for label, text in rows]
    with settings(spark, NO_BROADCAST), stages_run(spark) as stages:
        updates = plain.collect_model(
            training_round(examples(spark, rows), state(spark, model), Ftrl())
        )
    counts = {"1#a": 1000, "1#b": 2000, "2#x": 3000, "bias": 3000}
    means = plain.mean_proposals(model, encoded, Ftrl())
    assert updates == {
        feature: pytest.approx((n, n, *means[feature]), abs=1e-9)
        for feature, n in counts.items()
    }
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100


def test_block_size_limit_applies_to_exploded_rows(spark):
    max_bytes = 1_000_000
    features = F.concat("id", F.lit(",1" * 29))
    df = spark.range(0, 20_000, 1, 2).select(
        F.lit(1.0).alias("label"), features.alias("features")
    )
    with settings(spark, {MAX_BLOCK_BYTES_CONF: str(max_bytes)}), CachedExamples(
        df
    ) as cached:
        block_sizes = [
            size
            for _, size in cached.per_occurrence(None, {})
            .groupBy(BLOCK_COL)
            .count()
            .collect()
        ]
    assert sum(block_sizes) == 31 * 20_000
    assert 32 * sum(block_sizes) / len(block_sizes) < 1.2 * max_bytes
