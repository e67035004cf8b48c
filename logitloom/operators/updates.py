"""One training iteration, expressed as a single query.

Join the feature occurrences with the model, sum the weights per example, compute a proposed state for each
occurrence, and average the proposed states per feature. The update is nonlinear in the gradient, so averaging
must come last. It is also the only shuffle, and partial aggregation reduces a hot feature to one row per
task.

Several models can be trained together, each defined by a :class:`ModelSpec` with its own state columns. They
share the scan, the join and the shuffle, and only the arithmetic is repeated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logitloom.functions import logistic
from logitloom.operators.admission import Admission
from logitloom.operators.example_set import ExampleSet, LazyExamples
from logitloom.operators.model_join import OccurrenceAccessor
from logitloom.operators.models import merge_changes
from logitloom.optimizers import Optimizer
from logitloom.plans.checkpoints import checkpoint
from logitloom.plans.sizing import SaveFn, Sized, materialize, measure_size

# Keeps Spark's generated code for one pass well below the JVM's size limit for compilation.
MAX_MODELS_PER_PASS = 6


@dataclass(frozen=True, eq=False)
class ModelSpec:
    """The configuration and column expressions for one model in a shared training pass.

    Attributes:
        optimizer: the update rule and its settings.
        name: the prefix for the model's columns. Not needed when training a single model.
        learns_from: a predicate selecting the training examples. Defaults to all examples.
        judged_on: a predicate selecting the evaluation examples. Each pass also computes their unweighted,
            unpenalized loss before the update.
    """

    optimizer: Optimizer
    name: str = ""
    learns_from: Column | None = None
    judged_on: Column | None = None

    def column(self, base_name: str) -> str:
        """Return the column name with this model's prefix, if it has one."""
        return f"{self.name}_{base_name}" if self.name else base_name

    @property
    def state_columns(self) -> list[str]:
        return [self.column(name) for name in self.optimizer.state_columns]

    @property
    def weight_column(self) -> str:
        return self.column("w")

    def model_in(self, state: DataFrame) -> DataFrame:
        """Extract this model from a shared state table."""
        model_df = state.filter(F.col(self.weight_column).isNotNull()).select(
            "feature", *self.state_columns
        )
        return model_df.toDF("feature", *self.optimizer.state_columns)

    def weight(self, occurrence: OccurrenceAccessor) -> Column:
        """Return an occurrence's contribution to the margin of its example."""
        return logistic.coalesce_zero(occurrence(self.weight_column))

    @cached_property
    def gradient(self) -> Column:
        """The per-occurrence gradient, computed from this model's margin. Null outside its training examples."""
        gradient = logistic.gradient(
            F.col("label"), self._probability, self.optimizer.positive_weight
        )
        return self._where_learning(gradient)

    @cached_property
    def mean_proposals(self) -> list[Column]:
        """Per-feature aggregates: the number of ``admitted`` occurrences and the means of their proposed states."""
        copies = F.col("copies")
        gradient = F.col(self.column("gradient"))
        state = tuple(
            logistic.coalesce_zero(F.col(name)) for name in self.state_columns
        )
        admitted_count = F.sum(F.when(gradient.isNotNull(), copies))
        means = [
            F.sum(value * copies) / admitted_count
            for value in self.optimizer.propose(gradient, state)
        ]
        return [
            F.coalesce(admitted_count, F.lit(0)).alias(self.column("admitted")),
            *(
                mean.alias(name)
                for mean, name in zip(means, self.state_columns, strict=True)
            ),
        ]

    @cached_property
    def loss_shares(self) -> list[Column]:
        """Per-feature partial sums of the total ``loss`` and the number of ``examples``."""
        copies = F.col("copies")
        weight = self.weight(F.col)
        log_loss = logistic.log_loss(
            F.col("label"), self._probability, self.optimizer.positive_weight
        )
        loss = _once_per_example(log_loss) + self.optimizer.penalty(weight)
        return [
            F.sum(self._where_learning(loss * copies)).alias(self.column("loss")),
            F.sum(self._where_learning(_once_per_example(copies))).alias(
                self.column("examples")
            ),
        ]

    @cached_property
    def judged_shares(self) -> list[Column]:
        """Like :attr:`loss_shares`, for the unweighted, unpenalized loss on the evaluation examples."""
        copies = F.when((F.col("slot") == 0) & self.judged_on, F.col("copies"))
        return [
            F.sum(copies * logistic.log_loss(F.col("label"), self._probability)).alias(
                self.column("judged_loss")
            ),
            F.sum(copies).alias(self.column("judged")),
        ]

    @cached_property
    def truncated(self) -> list[Column]:
        """The state columns, all set to null for features pruned by truncation."""
        is_retained = self.optimizer.keeps(F.col(self.weight_column))
        return [
            F.when(is_retained, F.col(name)).alias(name) for name in self.state_columns
        ]

    @cached_property
    def _probability(self) -> Column:
        return logistic.probability(F.col(self.column("margin")))

    def _where_learning(self, value: Column) -> Column:
        return value if self.learns_from is None else F.when(self.learns_from, value)


@dataclass(frozen=True)
class IterationMetrics:
    """Metrics for one model in one training iteration.

    ``mean_loss`` is measured *before* the update and includes the optimizer's class weight and penalties.
    It and ``examples`` are None unless loss is tracked. ``mean_loss`` is also None if there are no examples.
    ``judged_loss`` is the same model's unweighted, unpenalized mean loss on its evaluation examples, if any.
    """

    iteration: int
    features_kept: int
    examples: int | None = None
    mean_loss: float | None = None
    judged_loss: float | None = None


@dataclass(frozen=True)
class StepResult:
    """The result of one training iteration: the materialized state and per-model metrics."""

    iteration: int
    state: Sized
    progress: dict[ModelSpec, IterationMetrics]


def average_updates(
    examples: ExampleSet,
    state: Sized | None,
    specs: Sequence[ModelSpec],
    iteration: int = 1,
    track_loss: bool = False,
) -> DataFrame:
    """Aggregate by feature: the ``occurrences``, and each model's mean proposed state and optional loss sums."""
    margins = {spec.column("margin"): spec.weight for spec in specs}
    joined_df = examples.per_occurrence(state, margins)
    if state is None:
        # With an empty model every margin is 0, so the first pass skips the join and the sum.
        null_state = {
            name: F.lit(None).cast("double")
            for spec in specs
            for name in spec.state_columns
        }
        joined_df = joined_df.withColumns(
            null_state | dict.fromkeys(margins, F.lit(0.0))
        )

    gradients = {
        spec.column("gradient"): _admitted_gradient(spec, examples.admission, iteration)
        for spec in specs
    }
    grouped = joined_df.withColumns(gradients).groupBy(*examples.keys)
    mean_aggs = [agg for spec in specs for agg in spec.mean_proposals]
    loss_aggs = (
        [agg for spec in specs for agg in spec.loss_shares] if track_loss else []
    )
    eval_aggs = [
        agg
        for spec in specs
        if spec.judged_on is not None
        for agg in spec.judged_shares
    ]
    return grouped.agg(
        F.sum("copies").alias("occurrences"), *mean_aggs, *loss_aggs, *eval_aggs
    )


def training_round(
    examples: DataFrame | ExampleSet,
    model: DataFrame,
    optimizer: Optimizer,
    *,
    named: bool = False,
    admission: Admission | None = None,
    track_loss: bool = False,
) -> DataFrame:
    """Build the lazy query for one training pass from a stored model, without truncation.

    Returns one row per ``feature`` in the usable examples: its ``occurrences``, how many were ``admitted``, and
    the means of their proposed states (null if none was admitted). With ``track_loss``, each row also has partial
    sums of the pass's ``loss`` and ``examples``, which :func:`loss_aggregates` totals. Named examples then produce
    an extra row for these sums, with a null feature.

    Passes over the same rows can share an :class:`ExampleSet`, whose own naming and admission settings apply.
    """
    state = measure_size(model.select("feature", *optimizer.state_columns))
    if isinstance(examples, DataFrame):
        examples = LazyExamples(examples, named=named, admission=admission)
    updates_df = average_updates(
        examples, state, [ModelSpec(optimizer)], track_loss=track_loss
    )
    return updates_df if track_loss else updates_df.filter(F.col("feature").isNotNull())


def loss_aggregates() -> tuple[Column, Column]:
    """Return the ``row_count`` and ``mean_loss`` aggregates for a :func:`training_round` that tracks loss.

    Pass them to ``observe`` to compute them in the same pass that stores the next state.
    """
    row_count = F.coalesce(F.sum("examples"), F.lit(0))
    return row_count.alias("row_count"), F.try_divide(F.sum("loss"), row_count).alias(
        "mean_loss"
    )


def run_training_step(
    examples: ExampleSet,
    state: Sized | None,
    specs: Sequence[ModelSpec],
    iteration: int = 1,
    *,
    track_loss: bool = False,
    keep_unseen: bool = False,
    save: SaveFn = checkpoint,
) -> StepResult:
    """Run one training iteration, apply truncation and materialize the result in a single action.

    A pruned feature also loses its accumulators and restarts from zero if it reappears. Features in
    ``state`` that appear in no example are dropped, unless ``keep_unseen`` is set.
    """
    updates_df = average_updates(examples, state, specs, iteration, track_loss)
    loss_obs, count_obs = Observation(), Observation()
    loss_cols = [
        spec.column(name)
        for spec in specs
        if track_loss
        for name in ("loss", "examples")
    ]
    loss_cols += [
        spec.column(name)
        for spec in specs
        if spec.judged_on is not None
        for name in ("judged_loss", "judged")
    ]
    if loss_cols:
        updates_df = updates_df.observe(
            loss_obs, *(F.sum(name).alias(name) for name in loss_cols)
        )

    changes_df = updates_df.filter(F.col("feature").isNotNull()).select(
        *examples.keys, *(column for spec in specs for column in spec.truncated)
    )
    weight_cols = [spec.weight_column for spec in specs]
    if keep_unseen and state is not None:
        model_df = merge_changes(state.frame, changes_df, examples.keys)
    else:
        model_df = changes_df.filter(F.coalesce(*weight_cols).isNotNull())
    new_state = materialize(
        model_df.observe(
            count_obs, *(F.count(name).alias(name) for name in weight_cols)
        ),
        save,
    )

    totals = count_obs.get | (loss_obs.get if loss_cols else {})
    return StepResult(
        iteration,
        new_state,
        {spec: _build_iteration_metrics(spec, iteration, totals) for spec in specs},
    )


def _once_per_example(value: Column) -> Column:
    return F.when(F.col("slot") == 0, value).otherwise(0)


def _admitted_gradient(
    spec: ModelSpec, admission: Admission | None, iteration: int
) -> Column:
    """Return the gradient, or null for a rejected occurrence.

    The margin needs no correction, because a rejected feature has no weight.
    """
    if admission is None:
        return spec.gradient
    return F.when(
        admission.admits(
            F.col(spec.weight_column).isNotNull(), F.col("example"), iteration
        ),
        spec.gradient,
    )


def _build_iteration_metrics(
    spec: ModelSpec, iteration: int, totals: dict
) -> IterationMetrics:
    feature_count = totals[spec.weight_column]
    eval_count = totals.get(spec.column("judged"))
    eval_loss = totals[spec.column("judged_loss")] / eval_count if eval_count else None
    if spec.column("loss") not in totals:
        return IterationMetrics(iteration, feature_count, judged_loss=eval_loss)
    example_count = totals[spec.column("examples")] or 0
    mean_loss = totals[spec.column("loss")] / example_count if example_count else None
    return IterationMetrics(
        iteration, feature_count, example_count, mean_loss, eval_loss
    )
