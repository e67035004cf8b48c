"""Feature cross search: the value combinations (*crosses*) of each field pair are trained on top of a frozen model.

An example has at most one cross per pair, and each pair is evaluated independently. A cross therefore depends only on
its own rows, and no example has to be stored or shuffled once per pair:

- All rows sharing a *rare* value fit in one task. Each row is shuffled once per rare value, and that value's crosses
  are trained for all rounds and evaluated within the task. A cross of two rare values is assigned to the first.
- Crosses of two *frequent* values can occur in any number of rows, but have low cardinality. They are trained in passes
  that join their state to the rows, covering all pairs at once with one slot per pair.
"""

from collections import Counter
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logitloom.functions import encoding, logistic
from logitloom.operators import task_rounds
from logitloom.operators.examples import occurrences, usable
from logitloom.operators.scoring import score, weight
from logitloom.operators.updates import ModelSpec
from logitloom.optimizers import Optimizer
from logitloom.plans.blocks import get_max_block_bytes, choose_block_count
from logitloom.plans.checkpoints import new_checkpoint_path
from logitloom.plans.lookup import ExpandFn, lookup_join
from logitloom.plans.sizing import Sized, materialize, estimate_row_bytes
from logitloom.sources.tables import write_table

# A task holds its rare-value bucket both as Spark rows and as arrays, so a bucket is only a fraction of a block.
_BUCKETS_PER_BLOCK = 4

# A value is frequent if its rows exceed this fraction of a block. Handling these separately avoids skewed buckets.
_FREQUENT_VALUE_FRACTION = 1 / 64

# Partial metrics for a field pair: (first field, second field, crosses kept, change in total holdout loss).
_CrossMetrics = tuple[int, int, int, float]


class CrossResult(NamedTuple):
    """The number of a field pair's crosses kept after training, and the holdout loss with and without them."""

    field_a: int
    field_b: int
    crosses_kept: int
    holdout_loss: float | None
    base_loss: float | None


def search_crosses(
    examples: DataFrame,
    holdout: DataFrame,
    model: DataFrame,
    optimizer: Optimizer,
    num_fields: int,
) -> list[CrossResult]:
    """Evaluate every pair of the first ``num_fields`` fields. Losses are None if there are no usable holdout rows."""
    pairs = list(combinations(range(1, num_fields + 1), 2))
    if not pairs:
        return []
    fields = [f"field_{position}" for position in range(1, num_fields + 1)]
    scored_df = write_table(
        _score_distinct_rows(examples, holdout, model, fields),
        new_checkpoint_path(examples.sparkSession, "scored"),
    )
    frequent_values, rare_bytes = _find_frequent_values(scored_df, fields)

    cross_counts, loss_deltas = Counter(), Counter()
    for a, b, count, loss_delta in _evaluate_rare_crosses(
        scored_df, frequent_values, rare_bytes, optimizer
    ) + _evaluate_frequent_crosses(scored_df, frequent_values, optimizer):
        cross_counts[a, b] += count
        loss_deltas[a, b] += loss_delta
    holdout_count, base_loss_sum = (
        scored_df.filter("held_out")
        .agg(F.sum("copies"), F.sum(F.col("copies") * _log_loss(F.col("base"))))
        .first()
    )

    def get_mean_losses(pair: tuple[int, int]) -> tuple[float | None, float | None]:
        return (
            (
                (base_loss_sum + loss_deltas[pair]) / holdout_count,
                base_loss_sum / holdout_count,
            )
            if holdout_count
            else (None, None)
        )

    return [
        CrossResult(*pair, cross_counts[pair], *get_mean_losses(pair)) for pair in pairs
    ]


def _score_distinct_rows(
    examples: DataFrame, holdout: DataFrame, model: DataFrame, fields: list[str]
) -> DataFrame:
    """Return the distinct usable rows of both inputs, with ``copies``, ``base`` margin and fields (null if missing)."""
    train_df, holdout_df = (
        usable(df).select("features", "label", F.lit(is_holdout).alias("held_out"))
        for df, is_holdout in ((examples, False), (holdout, True))
    )
    counted_df = (
        train_df.union(holdout_df)
        .groupBy(*train_df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    # Scoring may copy this string to every occurrence, so keep only the fields being crossed.
    fields_text = F.substring_index("features", encoding.FIELD_SEPARATOR, len(fields))
    scored_df = score(counted_df.withColumn("text", fields_text), model).withColumn(
        "fields", encoding.split_fields(F.col("text"))
    )
    field_cols = (
        F.nullif(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(fields)
    )
    return scored_df.select(
        *field_cols, "label", "held_out", "copies", F.col("margin").alias("base")
    )


def _find_frequent_values(
    df: DataFrame, fields: list[str]
) -> tuple[dict[str, list[str]], int]:
    """Return each field's frequent values, and the total row size in bytes, counting each row once per rare value."""
    values_df = (
        df.select(estimate_row_bytes(df).alias("size"), *fields)
        .unpivot("size", fields, "field", "value")
        .dropna()
    )
    sizes_df = values_df.groupBy("field", "value").agg(F.sum("size").alias("size"))
    value_if_frequent = F.when(
        F.col("size") > _FREQUENT_VALUE_FRACTION * get_max_block_bytes(df.sparkSession),
        F.col("value"),
    )
    totals = sizes_df.groupBy("field", value_if_frequent).sum("size").collect()
    frequent_values = {
        name: [
            value for field, value, _ in totals if field == name and value is not None
        ]
        for name in fields
    }
    return frequent_values, sum(size for _, value, size in totals if value is None)


def _evaluate_rare_crosses(
    df: DataFrame,
    frequent_values: dict[str, list[str]],
    size_bytes: int,
    optimizer: Optimizer,
) -> list[_CrossMetrics]:
    """Train and evaluate the crosses that contain a rare value. ``anchor`` is the field position of that value."""
    fields = list(frequent_values)
    settings = optimizer.describe()
    num_buckets = choose_block_count(df.sparkSession, size_bytes * _BUCKETS_PER_BLOCK)
    rare_values = F.array(
        *(
            F.when(~F.col(name).isin(values), F.col(name))
            for name, values in frequent_values.items()
        )
    )
    exploded_df = df.select(
        "*", F.posexplode(rare_values).alias("index", "value")
    ).filter(F.col("value").isNotNull())
    cross_cols = (
        F.when((F.col("index") <= index) | F.col(name).isin(values), F.col(name)).alias(
            name
        )
        for index, (name, values) in enumerate(frequent_values.items())
    )
    bucket = (
        F.pmod(F.xxhash64("index", "value"), F.lit(num_buckets))
        .cast("int")
        .alias("bucket")
    )
    anchor = (F.col("index") + 1).alias("anchor")
    bucketed_df = exploded_df.select(
        bucket, anchor, *cross_cols, "label", "held_out", "copies", "base"
    )
    groups = bucketed_df.repartitionById(num_buckets, "bucket").groupBy(
        "bucket", "anchor"
    )
    metrics_df = groups.applyInArrow(
        lambda group: task_rounds.try_crosses(settings, group, fields),
        "a long, b long, kept long, change double",
    )
    return metrics_df.groupBy("a", "b").sum("kept", "change").collect()


def _evaluate_frequent_crosses(
    df: DataFrame, frequent_values: dict[str, list[str]], optimizer: Optimizer
) -> list[_CrossMetrics]:
    """Train and evaluate the crosses of two frequent values."""
    frequent_cols = {
        position: F.when(F.col(name).isin(values), F.col(name))
        for position, (name, values) in enumerate(frequent_values.items(), start=1)
        if values
    }
    pairs = list(combinations(frequent_cols, 2))
    if not pairs:
        return []
    feature_names = [
        encoding.feature_name(
            F.lit(slot),
            F.concat(
                frequent_cols[a], F.lit(encoding.FIELD_SEPARATOR), frequent_cols[b]
            ),
        )
        for slot, (a, b) in enumerate(pairs)
    ]

    def explode_crosses(input_df: DataFrame) -> DataFrame:
        crossed_df = input_df.withColumn("crosses", F.array(*feature_names)).drop(
            *frequent_values
        )
        return crossed_df.select(
            "*", F.posexplode("crosses").alias("slot", "feature")
        ).dropna(subset="feature")

    cross_model = _train(df.filter(~F.col("held_out")), explode_crosses, optimizer)
    cross_counts = dict(
        cross_model.frame.groupBy(
            encoding.extract_field_prefix(F.col("feature")).cast("int")
        )
        .count()
        .collect()
    )
    joined_df = lookup_join(
        df.filter("held_out"),
        cross_model.select("feature", "w"),
        ["feature"],
        explode_crosses,
    )
    loss_delta = F.col("copies") * (
        _log_loss(F.col("base") + weight(F.col)) - _log_loss(F.col("base"))
    )
    loss_deltas = dict(joined_df.groupBy("slot").agg(F.sum(loss_delta)).collect())
    return [
        (*pair, cross_counts.get(slot, 0), loss_deltas.get(slot, 0.0))
        for slot, pair in enumerate(pairs)
    ]


def _train(df: DataFrame, expand_fn: ExpandFn, optimizer: Optimizer) -> Sized:
    spec, state = ModelSpec(optimizer), None
    null_state = dict.fromkeys(spec.state_columns, F.lit(None).cast("double"))
    for _ in range(optimizer.rounds):
        joined_df = (
            lookup_join(df, state, ["feature"], expand_fn)
            if state
            else expand_fn(df).withColumns(null_state)
        )
        scored_df = joined_df.withColumn(
            "margin", F.col("base") + weight(F.col)
        ).withColumn("gradient", spec.gradient)
        updates_df = scored_df.groupBy("feature").agg(*spec.mean_proposals)
        state = materialize(
            updates_df.filter(optimizer.keeps(F.col("w"))).select(
                "feature", *spec.state_columns
            )
        )
    return state


def _log_loss(margin: Column) -> Column:
    return logistic.log_loss(F.col("label"), logistic.probability(margin))
