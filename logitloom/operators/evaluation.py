"""Compute the mean log loss of multiple models or model variants in a single pass over the examples."""

from collections.abc import Hashable, Mapping, Sequence
from functools import partial, reduce
from itertools import batched
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logitloom.functions import logistic
from logitloom.operators.example_set import ExampleSet, LazyExamples
from logitloom.operators.examples import usable
from logitloom.operators.model_join import OccurrenceAccessor, per_example
from logitloom.operators.models import pivot_weights
from logitloom.operators.scoring import one_if_known, weight
from logitloom.plans.sizing import Sized, materialize

# Keeps a query's rows narrow enough for Spark's whole-stage code generation.
_MODELS_PER_PASS = 16


class ModelEvaluation(NamedTuple):
    """A model's feature count and mean loss. The loss is None if there were no usable examples."""

    feature_count: int
    mean_loss: float | None


class LossSummary(NamedTuple):
    """The number of examples a model was evaluated on, and its mean loss (None if there were no examples)."""

    examples: int
    mean: float | None


def compute_mean_losses(
    examples: ExampleSet, state: Sized, filters: Mapping[str, Column]
) -> dict[str, LossSummary]:
    """Compute the unweighted, unregularized mean loss for the given weight columns of ``state``.

    ``filters`` maps each weight column to a predicate on the passthrough columns that selects its examples.
    """
    margins = {name: partial(weight, column=name) for name in filters}
    scored_df = examples.per_example(
        state.select(*examples.keys, *filters), margins, reduce(or_, filters.values())
    )

    def summarize_loss(name: str) -> Column:
        copies = F.when(filters[name], F.col("copies"))
        return F.struct(
            F.coalesce(F.sum(copies), F.lit(0)),
            F.sum(copies * _log_loss_from_margin(name)) / F.sum(copies),
        )

    summaries = scored_df.agg(
        *(summarize_loss(name).alias(name) for name in filters)
    ).first()
    return {name: LossSummary(*summaries[name]) for name in filters}


def compare_models(
    examples: DataFrame, models_df: DataFrame, model_ids: Sequence[Hashable]
) -> list[ModelEvaluation]:
    """Evaluate the selected models from a ``model_id, feature, w`` table on the usable examples."""
    results = []
    for batch in batched(model_ids, _MODELS_PER_PASS):
        weight_cols = {f"w{index}": model_id for index, model_id in enumerate(batch)}
        weights = materialize(pivot_weights(models_df, weight_cols))
        feature_counts = weights.frame.agg(
            *(F.count(name).alias(name) for name in weight_cols)
        ).first()
        losses = compute_mean_losses(
            LazyExamples(examples), weights, dict.fromkeys(weight_cols, F.lit(True))
        )
        results += [
            ModelEvaluation(feature_counts[name], losses[name].mean)
            for name in weight_cols
        ]
    return results


def ablate_fields(examples: DataFrame, model: DataFrame, num_fields: int) -> DataFrame:
    """For each ``field_no`` up to ``num_fields``, compute the loss with that field removed from every example.

    ``rows_affected`` counts the examples whose feature in that field has a weight, and ``loss_increase``
    is ``mean_loss`` minus the baseline loss with all fields.
    """
    fields = range(1, num_fields + 1)

    def get_ablated_weight(field: int, occurrence: OccurrenceAccessor) -> Column:
        return F.when(occurrence("slot") != field, weight(occurrence)).otherwise(0)

    def get_known_indicator(field: int, occurrence: OccurrenceAccessor) -> Column:
        return F.when(occurrence("slot") == field, one_if_known(occurrence)).otherwise(
            0
        )

    sum_exprs = {"margin": weight}
    for field in fields:
        sum_exprs |= {
            f"without_{field}": partial(get_ablated_weight, field),
            f"known_{field}": partial(get_known_indicator, field),
        }
    scored_df = per_example(
        usable(examples).select("label", "features"),
        model.select("feature", "w"),
        sum_exprs,
    )

    def build_field_metrics(field: int) -> Column:
        mean_loss = F.avg(_log_loss_from_margin(f"without_{field}"))
        return F.struct(
            F.lit(field).alias("field_no"),
            F.count_if(F.col(f"known_{field}") > 0).alias("rows_affected"),
            mean_loss.alias("mean_loss"),
            (mean_loss - F.avg(_log_loss_from_margin("margin"))).alias("loss_increase"),
        )

    return _aggregate_to_rows(
        scored_df, [build_field_metrics(field) for field in fields]
    )


def sweep_truncation(
    examples: DataFrame, model: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute ``features_kept`` and ``mean_loss`` for the model truncated at each ``threshold``."""

    def get_truncated_weight(
        threshold: float, occurrence: OccurrenceAccessor
    ) -> Column:
        return F.when(
            logistic.is_above_threshold(occurrence("w"), threshold), occurrence("w")
        ).otherwise(0)

    margins, count_exprs, loss_exprs = {}, [], []
    for index, threshold in enumerate(thresholds):
        is_retained = logistic.is_above_threshold(F.col("w"), threshold)
        threshold_col = F.lit(float(threshold)).alias("threshold")
        margins[f"margin_{index}"] = partial(get_truncated_weight, threshold)
        count_exprs.append(
            F.struct(threshold_col, F.count_if(is_retained).alias("features_kept"))
        )
        loss_exprs.append(
            F.struct(
                threshold_col,
                F.avg(_log_loss_from_margin(f"margin_{index}")).alias("mean_loss"),
            )
        )
    scored_df = per_example(
        usable(examples).select("label", "features"),
        model.select("feature", "w"),
        margins,
    )
    return _aggregate_to_rows(model, count_exprs).join(
        _aggregate_to_rows(scored_df, loss_exprs), "threshold"
    )


def _log_loss_from_margin(margin_col: str) -> Column:
    return logistic.log_loss(F.col("label"), logistic.probability(F.col(margin_col)))


def _aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates in one pass, and return each as a row."""
    return df.agg(F.array(*agg_structs).alias("records")).select(F.inline("records"))
