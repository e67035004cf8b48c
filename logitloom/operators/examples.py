"""Validate examples and explode them into feature occurrences.

An example has a ``label`` and ``features``, which is either a delimited string or an array of fields.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logitloom.functions import encoding
from logitloom.functions.logistic import is_positive
from logitloom.functions.numbers import is_finite
from logitloom.plans.blocks import SERIAL_COL, with_serial_number, round_robin
from logitloom.plans.sizing import estimate_row_bytes
from logitloom.settings import POSITIVE_INT

# Validation errors that make a row unusable for training.
FATAL_VALIDATION_ERRORS = ("null_features", "null_label", "non_finite_label")

# Per-occurrence overhead, excluding the value: the slot, plus the example's key, label and copies.
_OCCURRENCE_BYTES = 32


def is_trainable() -> Column:
    """Return whether a row has non-null features and a finite label."""
    return F.col("features").isNotNull() & is_finite(F.col("label"))


def usable(examples: DataFrame) -> DataFrame:
    """Return the rows that are valid for training and evaluation."""
    return examples.filter(is_trainable())


def filter_scorable(examples: DataFrame) -> DataFrame:
    """Return the rows with non-null features, regardless of label."""
    return examples.filter(F.col("features").isNotNull())


def verdict(num_fields: int) -> Column:
    """Return a row's first validation error, or ``ok``. The ``features`` string should have ``num_fields`` fields."""
    label = F.col("label")
    features = F.col("features")
    return (
        F.when(features.isNull(), "null_features")
        .when(label.isNull(), "null_label")
        .when(~is_finite(label), "non_finite_label")
        .when((label != 0) & (label != 1), "odd_label")
        .when(F.size(encoding.split_fields(features)) != num_fields, "wrong_width")
        .when(features == encoding.FIELD_SEPARATOR * (num_fields - 1), "all_missing")
        .otherwise("ok")
    )


@dataclass(frozen=True)
class ExampleStats:
    """Statistics for a table of examples. ``positives`` and ``size_bytes`` (exploded size) cover usable rows only."""

    usable: int
    skipped: int
    positives: int
    size_bytes: int

    @property
    def class_ratio(self) -> float:
        """Negative-to-positive ratio, i.e. the positive weight that balances the classes, or 1 if a class is empty."""
        negatives = self.usable - self.positives
        return negatives / self.positives if negatives and self.positives else 1.0


def compute_example_stats(counted_df: DataFrame) -> ExampleStats:
    """Compute row counts, weighted by ``copies``, and estimate the exploded size in bytes."""

    def sum_if(value: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    copies = F.col("copies")
    features = F.col("features")
    is_array = isinstance(counted_df.schema["features"].dataType, ArrayType)
    num_slots = (
        F.size(features if is_array else encoding.split_fields(features)).cast("long")
        + 1
    )
    stats_df = counted_df.agg(
        sum_if(copies, is_trainable()).alias("usable"),
        sum_if(copies, ~is_trainable()).alias("skipped"),
        sum_if(copies, is_trainable() & is_positive(F.col("label"))).alias("positives"),
        sum_if(
            estimate_row_bytes(counted_df) + num_slots * _OCCURRENCE_BYTES,
            is_trainable(),
        ).alias("size_bytes"),
    )
    return ExampleStats(**stats_df.first().asDict())


def occurrences(examples: DataFrame, named: bool = False) -> DataFrame:
    """Explode each example into one row per feature, replacing ``features`` with ``slot`` and ``feature``.

    The slot is the field's position. Every example also gets a slot 0 for the intercept, so it is retained
    even if all its fields are missing.

    If ``named`` is true, the values are complete feature names and no intercept is added: slot 0 then has a
    null feature.
    """
    passthrough_cols = [name for name in examples.columns if name != "features"]
    if isinstance(examples.schema["features"].dataType, ArrayType):
        slot_values = F.concat(
            F.array(F.lit("")), F.col("features").cast("array<string>")
        )
    else:
        slot_values = encoding.split_fields(
            F.concat(F.lit(encoding.FIELD_SEPARATOR), "features")
        )
    slot, value = F.col("slot"), F.col("feature")
    if named:
        feature = F.when(slot > 0, value)
    else:
        feature = F.when(slot > 0, encoding.feature_name(slot, value)).otherwise(
            encoding.BIAS_FEATURE
        )
    exploded_df = examples.select(
        *passthrough_cols, F.posexplode(slot_values).alias("slot", "feature")
    )
    return exploded_df.filter((slot == 0) | (value != "")).withColumn(
        "feature", feature
    )


def assign_shards(examples: DataFrame, num_shards: int) -> DataFrame:
    """Add a ``shard`` from 0 to ``num_shards - 1``, assigned round-robin so duplicate rows do not cause skew."""
    POSITIVE_INT.check("shards", num_shards)
    return (
        with_serial_number(examples)
        .withColumn("shard", round_robin(num_shards))
        .drop(SERIAL_COL)
    )
