"""Training loops. The model stays a distributed table and is materialized after every iteration."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logitloom.operators import task_rounds
from logitloom.operators.admission import Admission
from logitloom.operators.example_set import CachedExamples, ExampleSet, LazyExamples
from logitloom.operators.examples import ExampleStats, occurrences, usable
from logitloom.operators.updates import (
    ModelSpec,
    IterationMetrics,
    StepResult,
    run_training_step,
    average_updates,
)
from logitloom.optimizers import Optimizer
from logitloom.plans.checkpoints import checkpoint
from logitloom.plans.sizing import (
    SaveFn,
    Sized,
    materialize,
    measure_size,
    create_report_df,
)
from logitloom.sources.layers import LayeredTable, newest_by
from logitloom.sources.versions import VersionedTable

log = logging.getLogger(__name__)

HISTORY_SCHEMA = "iteration int, mean_loss double, features_kept bigint"


class SettingsMismatchError(ValueError):
    """Raised when a run is resumed with settings that differ from the original ones."""


@dataclass(frozen=True)
class Fit:
    """A trained model with its optimizer, training metrics and input statistics."""

    optimizer: Optimizer
    state: Sized
    progress: list[IterationMetrics]
    census: ExampleStats

    @property
    def model(self) -> DataFrame:
        """One row per surviving ``feature``, with the optimizer's three state columns."""
        return self.state.frame

    @property
    def history(self) -> DataFrame:
        """One row per ``iteration``, with the ``mean_loss`` before it, if tracked, and ``features_kept`` after it."""
        rows = [
            (metrics.iteration, metrics.mean_loss, metrics.features_kept)
            for metrics in self.progress
        ]
        return create_report_df(self.model.sparkSession, rows, HISTORY_SCHEMA)

    def describe(self) -> dict[str, Any]:
        """Return the run's settings and row counts, for storing as model metadata."""
        return {
            **self.optimizer.describe(),
            "usable_rows": self.census.usable,
            "skipped_rows": self.census.skipped,
        }


def iterate_training(
    examples: ExampleSet,
    specs: Sequence[ModelSpec],
    state: Sized | None = None,
    *,
    track_loss: bool = False,
) -> Iterator[StepResult]:
    """Train the models together, lazily yielding one result per iteration. Each stops after its own ``rounds``."""
    for iteration in range(1, max(spec.optimizer.rounds for spec in specs) + 1):
        active_specs = [spec for spec in specs if spec.optimizer.rounds >= iteration]
        step = run_training_step(
            examples, state, active_specs, iteration, track_loss=track_loss
        )
        yield step
        state = step.state


def train(
    examples: CachedExamples,
    optimizer: Optimizer,
    *,
    initial: DataFrame | Sized | None = None,
    track_loss: bool = False,
) -> Fit:
    """Like :func:`fit`, for examples that are already partitioned and cached."""
    log.info(
        "training on %d rows; %d rows skipped",
        examples.census.usable,
        examples.census.skipped,
    )
    spec = ModelSpec(optimizer)
    state = (
        None
        if initial is None
        else measure_size(initial.select(*examples.keys, *optimizer.state_columns))
    )
    history = []
    for step in iterate_training(examples, [spec], state, track_loss=track_loss):
        state, metrics = step.state, step.progress[spec]
        history.append(metrics)
        if track_loss:
            log.info(
                "iteration %d: mean loss %s, %d features kept",
                step.iteration,
                metrics.mean_loss,
                state.rows,
            )
    return Fit(optimizer, state, history, examples.census)


def fit(
    examples: DataFrame,
    optimizer: Optimizer,
    *,
    initial: DataFrame | Sized | None = None,
    named: bool = False,
    admission: Admission | None = None,
    group_by: Sequence[str] = (),
    partitions: int | None = None,
    track_loss: bool = False,
) -> Fit:
    """Train a logistic regression model for the optimizer's number of rounds.

    Args:
        examples: rows with ``label`` and ``features``. Every duplicate contributes to training. Rows with
            null features or without a finite label are skipped and counted.
        optimizer: the update rule and its settings.
        initial: a model to warm-start from. Features that appear in no example are dropped.
        named: treat the values of ``features`` as complete feature names and add no intercept.
        admission: the policy for probabilistically admitting features that are not yet in the model.
        group_by: grouping columns. One model is trained per non-null key, all in the same passes.
        partitions: the number of partitions for the examples. By default it is derived from their size.
        track_loss: compute and log the mean loss of every iteration. Requires no extra pass.
    """
    with CachedExamples(
        examples,
        named=named,
        admission=admission,
        group_by=group_by,
        partitions=partitions,
    ) as cached:
        return train(cached, optimizer, initial=initial, track_loss=track_loss)


def compute_refit_changes(
    examples: DataFrame, model: DataFrame, optimizer: Optimizer
) -> DataFrame:
    """Warm-start training from a stored model and return the change set for ``merge_changes``.

    The result has one row per feature in the usable examples, with a null state if the feature was pruned.
    """
    with CachedExamples(examples) as cached:
        refit_model = train(cached, optimizer, initial=model).model
        return checkpoint(cached.vocabulary().join(refit_model, "feature", "left"))


def fit_resumable(
    examples: DataFrame,
    optimizer: Optimizer,
    table: VersionedTable,
    stop_after: int | None = None,
) -> DataFrame:
    """Train and save each completed iteration to ``table``, resuming from its latest version.

    An iteration interrupted mid-write is never published as a version, so it is rerun.
    Returns the model after the final iteration, or after ``stop_after`` iterations in total.
    """
    settings = optimizer.describe()
    latest = table.latest()
    if latest is not None and latest.notes["settings"] != settings:
        raise SettingsMismatchError(
            f"{table.root} was trained with {latest.notes['settings']}, not {settings}"
        )
    last_completed = 0 if latest is None else latest.notes["iteration"]
    target_iteration = (
        optimizer.rounds if stop_after is None else min(stop_after, optimizer.rounds)
    )
    if last_completed < target_iteration:
        log.info(
            "running iterations %d to %d of %d",
            last_completed + 1,
            target_iteration,
            optimizer.rounds,
        )
        specs = [ModelSpec(optimizer)]
        state = None if latest is None else measure_size(latest.read())
        with CachedExamples(examples) as cached:
            for iteration in range(last_completed + 1, target_iteration + 1):
                save = _make_publisher(
                    table, {"iteration": iteration, "settings": settings}
                )
                state = run_training_step(
                    cached, state, specs, iteration, save=save
                ).state
    return table.read()


class OnlineModel:
    """A stored model that is trained incrementally. The initial model is used only if the directory is new.

    An update reads and writes only the features in its examples. A pruned feature is written as a tombstone
    with a null state.
    """

    def __init__(self, path: str, initial: DataFrame, optimizer: Optimizer):
        self._table = LayeredTable(
            initial.sparkSession, path, newest_by("feature"), live=F.isnotnull("w")
        )
        self._optimizer = optimizer
        if self._table.notes() is None:
            self._table.add(initial.select("feature", *optimizer.state_columns), {})

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata about the examples used in the latest update."""
        return self._table.notes()

    def read(self, features_df: DataFrame | None = None) -> DataFrame:
        """Read the current model, optionally restricted to the features in ``features_df``."""
        return self._table.read(features_df)

    def learn(self, examples: DataFrame, metadata: dict[str, Any]) -> None:
        """Run one pass over new examples and publish the changes. Publishes nothing if no example is usable."""
        state = self._state_for(examples)
        if state is not None:
            spec = ModelSpec(self._optimizer)
            updates_df = average_updates(
                LazyExamples(examples), materialize(state), [spec]
            )
            self._table.add(updates_df.select("feature", *spec.truncated), metadata)

    def learn_in_turns(self, examples: DataFrame, metadata: dict[str, Any]) -> None:
        """Like :meth:`learn` with one mini-batch per ``turn``, in ascending order, published as a single update.

        Each pass depends on the previous one, so all passes run in a single task, and the examples must fit in
        its memory. The task receives only the model rows for their features.
        """
        state = self._state_for(examples)
        settings = self._optimizer.describe()
        if state is not None:
            inputs = usable(examples).select("turn", "label", "features"), state
            grouped_examples, grouped_state = (
                df.withColumn("run", F.lit("")).groupBy("run") for df in inputs
            )
            changes_df = grouped_examples.cogroup(grouped_state).applyInArrow(
                lambda batches, model: task_rounds.learn_in_turns(
                    settings, batches, model.drop_columns("run")
                ),
                state.schema,
            )
            self._table.add(changes_df, metadata)

    def _state_for(self, examples: DataFrame) -> DataFrame | None:
        """Return the model rows for the features in the usable examples, or None if no example is usable."""
        keys = materialize(occurrences(usable(examples)).select("feature").distinct())
        return (
            self.read(F.broadcast(keys.frame) if keys.fits_broadcast else keys.frame)
            if keys.rows
            else None
        )


def _make_publisher(table: VersionedTable, metadata: dict[str, Any]) -> SaveFn:
    return lambda df: table.publish(df, metadata).read()
