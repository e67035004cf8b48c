"""Model selection: hyperparameter sweeps, learning curves, early stopping, cross-validation and backtests.

Holdout losses are plain log losses, without class weights or regularization, so they are comparable
across settings and optimizers.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import batched, chain, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logitloom.operators.evaluation import compute_mean_losses
from logitloom.operators.example_set import CachedExamples, ExampleSet, LazyExamples
from logitloom.operators.examples import usable
from logitloom.operators.training import Fit, iterate_training, train
from logitloom.operators.updates import (
    MAX_MODELS_PER_PASS,
    ModelSpec,
    IterationMetrics,
    StepResult,
    run_training_step,
)
from logitloom.optimizers import Optimizer
from logitloom.plans.checkpoints import new_checkpoint_path
from logitloom.settings import INT_ABOVE_ONE
from logitloom.sources.tables import stage_by_day

# Log loss of the empty model, which predicts a probability of 0.5 for every example.
EMPTY_MODEL_LOSS = math.log(2)


@dataclass(frozen=True)
class Trial:
    """A candidate's model and holdout loss after a given iteration."""

    candidate: int
    lane: ModelSpec
    step: StepResult
    holdout_loss: float | None

    @property
    def iteration(self) -> int:
        return self.step.iteration

    @property
    def features_kept(self) -> int:
        return self.step.progress[self.lane].features_kept

    @property
    def model(self) -> DataFrame:
        return self.lane.model_in(self.step.state.frame)

    @property
    def optimizer(self) -> Optimizer:
        """The optimizer configured to reproduce this model."""
        return replace(self.lane.optimizer, rounds=self.iteration)


class FoldResult(NamedTuple):
    """Evaluation results for one fold, using the model trained on the other folds."""

    fold: int
    test_rows: int
    features_kept: int
    test_loss: float | None


def best_trial(trials: Iterable[Trial]) -> Trial | None:
    """Return the first trial with the lowest holdout loss, or None if no trial has a loss."""
    evaluated = (trial for trial in trials if trial.holdout_loss is not None)
    return min(evaluated, key=lambda trial: trial.holdout_loss, default=None)


def sweep_candidates(
    examples: DataFrame,
    holdout: DataFrame,
    candidates: Sequence[Optimizer],
    every_iteration: bool = False,
) -> list[Trial]:
    """Train the candidates in shared passes and evaluate each on the holdout set.

    Candidates are evaluated after their final iteration, or after each one if ``every_iteration`` is set.
    A trial's ``candidate`` is its index in ``candidates``.
    """
    with CachedExamples(examples) as train_set, CachedExamples(holdout) as holdout_set:
        return list(
            _run_holdout_trials(train_set, holdout_set, candidates, every_iteration)
        )


def train_with_early_stopping(
    examples: DataFrame, holdout: DataFrame, optimizer: Optimizer, min_gain: float
) -> list[Trial]:
    """Train for up to ``optimizer.rounds`` iterations, stopping when holdout loss drops by less than ``min_gain``."""
    trials, previous_loss = [], EMPTY_MODEL_LOSS
    with CachedExamples(examples) as train_set, CachedExamples(holdout) as holdout_set:
        for trial in _run_holdout_trials(
            train_set, holdout_set, [optimizer], every_iteration=True
        ):
            trials.append(trial)
            if (
                trial.holdout_loss is None
                or previous_loss - trial.holdout_loss < min_gain
            ):
                break
            previous_loss = trial.holdout_loss
    return trials


def tune(
    examples: DataFrame, candidates: Sequence[Optimizer], validates: Column
) -> Fit:
    """Select the best candidate and iteration count on a validation split, then refit on all rows.

    ``validates`` marks the validation rows, which are excluded from training during the search. The search and
    the refit share the same cached examples. Falls back to the first candidate if there are no validation rows.
    """
    with CachedExamples(
        examples.withColumn("validates", validates), carry=["validates"]
    ) as cached:
        best = best_trial(
            _run_validation_split_trials(cached, candidates, F.col("validates"))
        )
        return train(cached, candidates[0] if best is None else best.optimizer)


def cross_validate(
    examples: DataFrame, optimizer: Optimizer, key: Column, folds: int
) -> list[FoldResult]:
    """Run k-fold cross-validation. Rows are assigned by ``key`` modulo ``folds``, so duplicates share a fold.

    The per-fold models are trained in shared passes, each excluding its own fold, so the examples are neither
    copied nor scanned once per fold.
    """
    INT_ABOVE_ONE.check("folds", folds)
    fold = F.col("fold")
    with_folds = examples.withColumn("fold", F.pmod(key, F.lit(folds)).cast("int"))
    results = []
    with CachedExamples(with_folds, carry=["fold"]) as cached:
        for fold_ids in batched(range(folds), MAX_MODELS_PER_PASS):
            fold_by_spec = {
                ModelSpec(
                    optimizer, f"fold{fold_id}", learns_from=fold != fold_id
                ): fold_id
                for fold_id in fold_ids
            }
            *_, last_step = iterate_training(cached, list(fold_by_spec))
            test_filters = {
                spec.weight_column: fold == fold_id
                for spec, fold_id in fold_by_spec.items()
            }
            losses = compute_mean_losses(cached, last_step.state, test_filters)
            for spec, fold_id in fold_by_spec.items():
                loss = losses[spec.weight_column]
                results.append(
                    FoldResult(
                        fold_id,
                        loss.examples,
                        last_step.progress[spec].features_kept,
                        loss.mean,
                    )
                )
    return results


def backtest(
    examples: DataFrame, optimizer: Optimizer, day: Column
) -> dict[date, IterationMetrics]:
    """Simulate daily retraining: score each day with the model trained on earlier days, then train on it for one pass.

    Rows with a null day are skipped. The rest are staged by day once, so each pass reads only that day's data.
    """
    dated = (
        usable(examples)
        .select("label", "features", day.alias("day"))
        .filter(F.col("day").isNotNull())
    )
    examples_by_day = stage_by_day(
        dated, new_checkpoint_path(examples.sparkSession, "days")
    )
    spec = ModelSpec(optimizer)
    state = None
    results = {}
    for iteration, (current_day, day_df) in enumerate(examples_by_day.items(), start=1):
        step = run_training_step(
            LazyExamples(day_df),
            state,
            [spec],
            iteration,
            track_loss=True,
            keep_unseen=True,
        )
        state, results[current_day] = step.state, step.progress[spec]
    return results


def _run_holdout_trials(
    train_set: ExampleSet,
    holdout_set: ExampleSet,
    candidates: Sequence[Optimizer],
    every_iteration: bool,
) -> Iterator[Trial]:
    for batch in batched(enumerate(candidates), MAX_MODELS_PER_PASS):
        index_by_spec = {
            ModelSpec(optimizer, f"candidate{index}"): index
            for index, optimizer in batch
        }
        for step in iterate_training(train_set, list(index_by_spec)):
            eval_specs = [
                spec
                for spec in step.progress
                if every_iteration or spec.optimizer.rounds == step.iteration
            ]
            losses = (
                compute_mean_losses(
                    holdout_set,
                    step.state,
                    {spec.weight_column: F.lit(True) for spec in eval_specs},
                )
                if eval_specs
                else {}
            )
            for spec in eval_specs:
                yield Trial(
                    index_by_spec[spec], spec, step, losses[spec.weight_column].mean
                )


def _run_validation_split_trials(
    examples: ExampleSet, candidates: Sequence[Optimizer], is_validation: Column
) -> Iterator[Trial]:
    """Yield a trial per candidate and iteration, evaluated on the held-out rows matching ``is_validation``.

    The next training pass already scores those rows, so only a candidate's final model needs a separate evaluation.
    """
    for batch in batched(enumerate(candidates), MAX_MODELS_PER_PASS):
        index_by_spec = {
            ModelSpec(
                optimizer, f"candidate{index}", ~is_validation, is_validation
            ): index
            for index, optimizer in batch
        }
        for step, next_step in pairwise(
            chain(iterate_training(examples, list(index_by_spec)), [None])
        ):
            eval_filters = {
                spec.weight_column: is_validation
                for spec in step.progress
                if spec.optimizer.rounds == step.iteration
            }
            final_losses = (
                compute_mean_losses(examples, step.state, eval_filters)
                if eval_filters
                else {}
            )
            for spec in step.progress:
                loss = final_losses.get(spec.weight_column)
                yield Trial(
                    index_by_spec[spec],
                    spec,
                    step,
                    loss.mean if loss else next_step.progress[spec].judged_loss,
                )
