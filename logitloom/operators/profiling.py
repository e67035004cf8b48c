"""Profile a table of examples to help choose fields and settings before training.

Each profile starts by counting per feature. Spark partially aggregates those counts before the shuffle,
so hot features do not cause skew, and later steps process each feature once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logitloom.functions import encoding
from logitloom.functions.logistic import is_positive
from logitloom.operators.examples import occurrences
from logitloom.settings import INT_ABOVE_ONE

# A HyperLogLog sketch with 2**14 registers takes 8 KiB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def vocabulary(examples: DataFrame, time_column: str) -> DataFrame:
    """Return ``row_count``, ``positives``, ``first_seen`` and ``last_seen`` for each ``feature``."""
    return (
        occurrences(examples)
        .groupBy("feature")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(is_positive(F.col("label"))).alias("positives"),
            F.min(time_column).alias("first_seen"),
            F.max(time_column).alias("last_seen"),
        )
    )


def profile_fields(examples: DataFrame) -> DataFrame:
    """Compute completeness and value distribution statistics per ``field_no``, up to the maximum field count."""
    fields = examples.select(
        F.posexplode(encoding.split_fields(F.col("features"))).alias("index", "value")
    )
    value_counts = fields.groupBy(
        (F.col("index") + 1).alias("field_no"), "value"
    ).count()
    non_empty_count = F.when(F.col("value") != "", F.col("count")).otherwise(0)
    profile = value_counts.groupBy("field_no").agg(
        F.sum("count").alias("reached"),
        F.sum(non_empty_count).alias("filled"),
        F.count_if(non_empty_count > 0).alias("distinct_values"),
        F.count_if(non_empty_count == 1).alias("single_values"),
        F.max(non_empty_count).alias("top_count"),
    )
    # Every row has field 1, so the max is the row count. The global window covers one row per field, not per example.
    missing_count = F.max("reached").over(Window.partitionBy()) - F.col("filled")
    return profile.select(
        "field_no",
        "filled",
        missing_count.alias("missing"),
        "distinct_values",
        "single_values",
        "top_count",
    )


def find_frequent_features(examples: DataFrame, one_in_n: int) -> DataFrame:
    """Return the features present in at least ``1 / one_in_n`` of the examples, with their exact ``row_count``."""
    counts = (
        occurrences(examples)
        .groupBy("feature")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return counts.filter(
        F.col("row_count") * one_in_n >= examples.agg(F.count("features")).scalar()
    )


def estimate_vocabulary_growth(examples: DataFrame, period: Column) -> DataFrame:
    """Return each ``period`` with its ``row_count`` and approximate per-period and cumulative distinct feature counts.

    Each period is reduced to a HyperLogLog sketch, so only sketches are shuffled and merged.
    """
    sketches = (
        occurrences(examples.select(period.alias("period"), "features"))
        .groupBy("period")
        .agg(
            F.count_if(F.col("slot") == 0).alias("row_count"),
            F.hll_sketch_agg("feature", _SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_window = Window.orderBy("period").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "period",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("period_features"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "total_features"
        ),
    )


def coverage(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Count occurrences and distinct features per ``field_no``, and how many of each are missing from the model."""
    by_feature = occurrences(examples).filter(F.col("slot") > 0).groupBy("feature")
    feature_counts = by_feature.agg(
        F.max("slot").alias("field_no"), F.count(F.lit(1)).alias("rows")
    )
    is_unknown = F.col("w").isNull()
    return (
        feature_counts.join(model.select("feature", "w"), "feature", "left")
        .groupBy("field_no")
        .agg(
            F.sum("rows").alias("occurrences"),
            F.sum(F.when(is_unknown, F.col("rows")).otherwise(0)).alias(
                "unknown_occurrences"
            ),
            F.count(F.lit(1)).alias("feature_count"),
            F.count_if(is_unknown).alias("unknown_features"),
        )
    )


def compute_quantile_edges(df: DataFrame, value: Column, buckets: int) -> list[float]:
    """Return the edges that split the non-null values into equal-frequency buckets, within 0.01% rank error."""
    INT_ABOVE_ONE.check("buckets", buckets)
    quantiles = [index / buckets for index in range(1, buckets)]
    return (
        df.agg(F.percentile_approx(value, quantiles, accuracy=10_000)).first()[0] or []
    )
