"""Prefix sums over a globally ordered table, without moving the table into a single partition.

Rows are range-partitioned by sort key. Window functions run within each range, and only the per-range totals
are summed in a single task. The range boundaries affect load balance, but never the result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logitloom.functions.arrays import count_at_most
from logitloom.functions.numbers import ceil_div
from logitloom.plans.checkpoints import checkpoint

_KEYS_PER_RANGE = 32
_MAX_RANGES = 2**17


class RangeBounds(NamedTuple):
    """A sorted literal array of range start keys, and whether any single key is too frequent for one range."""

    starts: Column
    has_hot_key: bool


def compute_range_bounds(
    df: DataFrame, key: Column, weight: Column, num_ranges: int
) -> RangeBounds:
    """Sample fewer than ``num_ranges`` boundary keys that split the DataFrame into ranges of roughly equal weight.

    Unlike those of ``repartitionByRange``, these boundaries are fixed, so every scan assigns a row to the same range.
    """
    num_ranges = min(num_ranges, _MAX_RANGES)
    priority_df = df.select(key.alias("key"), (F.rand(0) / weight).alias("lot"))
    sample_df = (
        priority_df.orderBy("lot")
        .limit(num_ranges * _KEYS_PER_RANGE)
        .groupBy("key")
        .count()
    )
    stride = ceil_div(F.size("keys"), num_ranges)
    bounds = F.filter("keys", lambda _, index: (index > 0) & (index % stride == 0))
    summary_df = sample_df.agg(
        F.sort_array(F.collect_list("key")).alias("keys"), F.max("count").alias("most")
    )
    bounds_json, max_count = summary_df.select(F.to_json(bounds), "most").first()
    return RangeBounds(
        F.from_json(F.lit(bounds_json), ArrayType(priority_df.schema["key"].dataType)),
        (max_count or 0) > _KEYS_PER_RANGE,
    )


def with_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
    num_ranges: int,
) -> DataFrame:
    """Add ``output_col``, the sum of the positive ``amount`` over all preceding rows. The rows are shuffled once.

    Rows that tie on ``order_by`` must be interchangeable. If there are too many for one range, the DataFrame is
    checkpointed with a unique row ID as a tiebreaker, so that they can be split across ranges.
    """
    key = F.struct(*order_by)
    bounds, has_hot_key = compute_range_bounds(df, key, amount, num_ranges)
    if has_hot_key:
        indexed_df = checkpoint(df.withColumn("_copy", F.monotonically_increasing_id()))
        return with_prefix_sum(
            indexed_df, [*order_by, "_copy"], amount, output_col, num_ranges
        ).drop("_copy")
    bucketed_df = df.withColumn(
        "_range", F.coalesce(count_at_most(bounds, key), F.lit(0))
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        bucketed_df.groupBy("_range")
        .agg(F.sum(amount).alias("_total"))
        .select(
            "_range",
            F.coalesce(F.sum("_total").over(preceding_ranges), F.lit(0)).alias("_base"),
        )
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.repartitionById(min(num_ranges, _MAX_RANGES), "_range")
        .withColumn(
            output_col, F.coalesce(F.sum(amount).over(preceding_rows), F.lit(0))
        )
        .join(F.broadcast(offsets_df), "_range")
        .withColumn(output_col, F.col(output_col) + F.col("_base"))
        .drop("_range", "_base")
    )
