"""Score examples with a model, a table with one row per ``feature`` and its weight ``w``.

Each input row is scored independently, so duplicates are preserved and no row key is needed. Rows with null
features are dropped. All columns except ``features`` are passed through, so select only the ones you need first.
The column names ``slot``, ``feature`` and ``w`` are reserved. :func:`score_wide_rows` accepts any columns.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logitloom.functions import logistic
from logitloom.operators.examples import occurrences
from logitloom.operators.model_join import (
    OccurrenceAccessor,
    SlottedExamples,
    join_model,
    get_passthrough_columns,
    per_example,
    per_occurrence,
    with_example_sums,
)
from logitloom.plans.blocks import ROW_KEY
from logitloom.plans.lookup import lookup_join
from logitloom.plans.ranking import top_per_group
from logitloom.plans.sizing import Sized, measure_size

# Margins equal to this many decimals are treated as ties, so floating-point summation order does not affect ranking.
SCORE_DECIMALS = 6


def prepare_weights(model: DataFrame | Sized) -> Sized:
    """Select the columns needed for scoring and measure their size. Reuse the result to avoid measuring again."""
    return measure_size(model.select("feature", "w"))


def weight(occurrence: OccurrenceAccessor, column: str = "w") -> Column:
    """Return the occurrence's contribution to the example's margin, or 0 for an unknown feature."""
    return logistic.coalesce_zero(occurrence(column))


def one_if_known(occurrence: OccurrenceAccessor) -> Column:
    """Return 1 if the feature has a weight and 0 otherwise, for counting an example's known features."""
    return occurrence("w").isNotNull().cast("int")


def attach_state(
    examples: DataFrame, model: DataFrame, named: bool = False
) -> DataFrame:
    """Return one row per feature occurrence, with a ``known`` flag and its model state (zeros if unknown)."""
    state_cols = [name for name in model.columns if name != "feature"]
    flagged_model = model.withColumn("known", F.lit(True))
    input_df = examples.select("features", *get_passthrough_columns(examples))
    joined = lookup_join(
        input_df, flagged_model, ["feature"], partial(occurrences, named=named)
    )
    return joined.filter(F.col("feature").isNotNull()).withColumns(
        {
            "known": F.col("known").isNotNull(),
            **{name: logistic.coalesce_zero(F.col(name)) for name in state_cols},
        }
    )


def score(
    examples: DataFrame, model: DataFrame | Sized, named: bool = False
) -> DataFrame:
    """Return one row per example, replacing ``features`` with ``margin`` and ``probability``."""
    margins = per_example(examples, prepare_weights(model), {"margin": weight}, named)
    return margins.withColumn("probability", logistic.probability(F.col("margin")))


def predict(examples: DataFrame, model: DataFrame | Sized) -> DataFrame:
    """Return one row per example, replacing ``features`` with ``probability`` and a ``known_features`` count."""
    sums = per_example(
        examples,
        prepare_weights(model),
        {"margin": weight, "known_features": one_if_known},
    )
    probability = logistic.probability(F.col("margin")).alias("probability")
    return sums.select(
        *get_passthrough_columns(examples),
        probability,
        F.col("known_features").cast("int")
    )


def score_wide_rows(
    df: DataFrame, features: Column, model: DataFrame | Sized
) -> DataFrame:
    """Score rows with an arbitrary schema, returning each as a ``row`` struct alongside its ``margin``."""
    sum_exprs = {"margin": weight}
    is_first_slot = F.col("slot") == 0

    def in_place(slotted: SlottedExamples) -> DataFrame:
        return slotted.rows.select("row", *slotted.totals(sum_exprs))

    def in_blocks(joined: DataFrame) -> DataFrame:
        # Keep the row struct only on each example's first occurrence to avoid processing it once per feature.
        scored = with_example_sums(
            joined.withColumn("row", F.when(is_first_slot, F.col("row"))), sum_exprs
        )
        return scored.filter(is_first_slot).select("row", "margin")

    examples = df.select(features.alias("features"), F.struct("*").alias("row"))
    return join_model(examples, prepare_weights(model), in_place, in_blocks)


def compute_penalized_losses(
    examples: DataFrame,
    model: DataFrame,
    l1: float,
    l2: float,
    positive_weight: float = 1.0,
) -> DataFrame:
    """Compute each example's ``log_loss``, its features' ``l1_penalty`` and ``l2_penalty``, and the total ``loss``."""
    sum_exprs = {
        "margin": weight,
        "l1_penalty": lambda occurrence: logistic.l1_penalty(weight(occurrence), l1),
        "l2_penalty": lambda occurrence: logistic.l2_penalty(weight(occurrence), l2),
    }
    log_loss = logistic.log_loss(
        F.col("label"), logistic.probability(F.col("margin")), positive_weight
    )
    losses = per_example(examples, prepare_weights(model), sum_exprs).withColumn(
        "log_loss", log_loss
    )
    return losses.withColumn(
        "loss", F.col("log_loss") + F.col("l1_penalty") + F.col("l2_penalty")
    ).drop("margin")


def compute_penalized_gradients(
    examples: DataFrame,
    model: DataFrame,
    l1: float,
    l2: float,
    positive_weight: float = 1.0,
) -> DataFrame:
    """Return one row per example and ``feature``, with the weight ``gradient`` of :func:`compute_penalized_losses`."""
    scored = per_occurrence(examples, prepare_weights(model), {"margin": weight})
    residual = logistic.gradient(
        F.col("label"), logistic.probability(F.col("margin")), positive_weight
    )
    gradient = logistic.penalized_gradient(residual, weight(F.col), l1, l2)
    return scored.withColumn("gradient", gradient).drop("slot", "w", "margin")


def top_contributing_features(
    examples: DataFrame, model: DataFrame, top_n: int
) -> DataFrame:
    """Return each example's ``top_n`` features by absolute contribution to the margin, excluding the intercept.

    Each row has the feature's rank (``place``), ``w`` and ``share`` of the example's total absolute weight.
    Ties are broken in favor of the earlier field.
    """
    passthrough_cols = get_passthrough_columns(examples)

    def in_place(slotted: SlottedExamples) -> DataFrame:
        return slotted.rows.select(
            *passthrough_cols, slotted.occurrences().alias("own")
        )

    def in_blocks(joined: DataFrame) -> DataFrame:
        occurrence_list = F.collect_list(F.struct("slot", "feature", "w")).alias("own")
        return (
            joined.groupBy(*ROW_KEY, *passthrough_cols)
            .agg(occurrence_list)
            .drop(*ROW_KEY)
        )

    contributors = F.filter(
        "own", lambda entry: (entry["slot"] > 0) & (entry["w"] != 0)
    )
    sortable = F.transform(
        contributors,
        lambda entry: F.struct((-F.abs(entry["w"])).alias("key"), entry.alias("entry")),
    )
    ranked = join_model(
        examples, prepare_weights(model), in_place, in_blocks
    ).withColumn("own", F.sort_array(sortable))
    with_total = ranked.withColumn(
        "total", F.aggregate("own.key", F.lit(0.0), lambda acc, key: acc - key)
    )
    top_features = with_total.select(
        *passthrough_cols,
        "total",
        F.posexplode(F.slice("own.entry", 1, top_n)).alias("index", "entry")
    )
    rank = F.col("index") + 1
    share = F.abs("entry.w") / F.col("total")
    return top_features.select(
        *passthrough_cols,
        "entry.feature",
        "entry.w",
        rank.alias("place"),
        share.alias("share")
    )


def rank_top_items(
    scored: DataFrame, group_col: str, item_col: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` items per group by maximum ``margin``, with their rank (``place``) and ``probability``."""
    max_margins = scored.groupBy(group_col, item_col).agg(
        F.max("margin").alias("margin")
    )
    top_items = top_per_group(
        max_margins,
        [group_col],
        [F.round("margin", SCORE_DECIMALS).desc(), F.col(item_col)],
        top_n,
    )
    return top_items.select(
        group_col,
        "place",
        item_col,
        logistic.probability(F.col("margin")).alias("probability"),
    )
