"""Operations on models: tables with one row per ``feature``, its weight ``w`` and two accumulators."""

from collections.abc import Hashable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logitloom.functions import encoding, logistic
from logitloom.plans.ranking import top_per_group
from logitloom.settings import FRACTION, NON_NEGATIVE


def truncate(
    model: DataFrame, threshold: float, tolerance: float = logistic.TRUNCATION_TOLERANCE
) -> DataFrame:
    """Keep features whose absolute weight exceeds the threshold. The intercept is treated like any other feature."""
    NON_NEGATIVE.check("threshold", threshold)
    return model.filter(logistic.is_above_threshold(F.col("w"), threshold, tolerance))


def find_truncation_threshold(model: DataFrame, share: float) -> float:
    """Return the truncation threshold that retains the given fraction of features, within 0.01% rank error."""
    FRACTION.check("share", share)
    threshold = model.agg(
        F.percentile_approx(F.abs("w"), 1.0 - share, accuracy=10_000)
    ).first()[0]
    return threshold or 0.0


def average_states(
    states: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Average the parameters for each key over the models that contain it, and report the ``model_count``."""
    return states.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("model_count"),
        *(F.avg(name).alias(name) for name in value_cols),
    )


def merge_changes(
    model: DataFrame, changes: DataFrame, keys: Sequence[str] = ("feature",)
) -> DataFrame:
    """Upsert changes into a model by key. A row whose values are all null deletes its key.

    Keys absent from ``changes`` are left unchanged. The merge is idempotent.
    """
    value_cols = [name for name in changes.columns if name not in keys]
    old, new = (
        df.select(*keys, F.struct(*value_cols).alias(side))
        for df, side in ((model, "old"), (changes, "new"))
    )
    merged = old.join(new, list(keys), "full").select(
        *keys, F.coalesce("new", "old").alias("current")
    )
    return merged.select(*keys, "current.*").dropna(how="all", subset=value_cols)


def compute_weight_deltas(old_model: DataFrame, new_model: DataFrame) -> DataFrame:
    """Return the absolute weight change (``step``) per ``feature`` in ``new_model``. New features start from 0."""
    joined = new_model.join(
        old_model.select("feature", F.col("w").alias("old_w")), "feature", "left"
    )
    return joined.select(
        "feature",
        F.abs(F.col("w") - logistic.coalesce_zero(F.col("old_w"))).alias("step"),
    )


def stack_weights(models: Mapping[str, DataFrame]) -> DataFrame:
    """Union the models into one ``model_id, feature, w`` table, using their names as ids."""
    tagged = (
        model.select(F.lit(name).alias("model_id"), "feature", "w")
        for name, model in models.items()
    )
    return reduce(DataFrame.union, tagged)


def pivot_weights(
    stacked: DataFrame, ids_by_column: Mapping[str, Hashable]
) -> DataFrame:
    """Pivot to one row per feature and one weight column per selected model, null if the model lacks the feature.

    ``stacked`` has columns ``model_id, feature, w`` and may contain duplicates. ``ids_by_column`` maps output
    column names to model ids.
    """
    model_id = F.col("model_id")
    weights = (
        F.max(F.when(model_id == target_id, F.col("w"))).alias(name)
        for name, target_id in ids_by_column.items()
    )
    return (
        stacked.filter(model_id.isin(*ids_by_column.values()))
        .groupBy("feature")
        .agg(*weights)
    )


def compare_versions(
    stacked: DataFrame, old_id: Hashable, new_id: Hashable
) -> DataFrame:
    """Diff two stacked models by feature: ``old_w``, ``new_w`` and ``change`` (added, dropped, flipped or kept)."""
    old_w, new_w = F.col("old_w"), F.col("new_w")
    change_type = (
        F.when(old_w.isNull(), "added")
        .when(new_w.isNull(), "dropped")
        .when(F.signum(old_w) * F.signum(new_w) < 0, "flipped")
        .otherwise("kept")
    )
    return pivot_weights(stacked, {"old_w": old_id, "new_w": new_id}).withColumn(
        "change", change_type
    )


def top_weights(model: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` features by absolute weight for each ``field`` and ``direction`` (up or down)."""
    w = F.col("w")
    nonzero_weights = model.filter(w != 0).withColumns(
        {
            "field": encoding.extract_field_prefix(F.col("feature")),
            "direction": F.when(w > 0, "up").otherwise("down"),
        }
    )
    top_features = top_per_group(
        nonzero_weights,
        ["field", "direction"],
        [F.abs(w).desc(), F.col("feature")],
        top_n,
    )
    return top_features.select("field", "direction", "place", "feature", "w")
