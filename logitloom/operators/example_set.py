"""Labeled examples, prepared for joining with a model during training and evaluation."""

import uuid
from collections.abc import Sequence
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logitloom.operators.admission import Admission
from logitloom.operators.examples import occurrences, compute_example_stats, usable
from logitloom.operators.model_join import (
    SumExpressions,
    group_by_example,
    get_passthrough_columns,
    per_example,
    per_occurrence,
    with_example_sums,
)
from logitloom.plans.blocks import (
    ROW_KEY,
    SERIAL_COL,
    Blocks,
    choose_block_count,
    partition_into_blocks,
    with_serial_number,
)
from logitloom.plans.lookup import distinct_block_keys, lookup_in_blocks
from logitloom.plans.sizing import Sized, estimate_bytes, measure_size
from logitloom.settings import POSITIVE_INT


class ExampleSet(Protocol):
    """The usable rows of a table of examples.

    Attributes:
        keys: the model's join keys: any grouping columns, followed by ``feature``.
        admission: optional policy for sampling occurrences of unknown features during training.
    """

    keys: Sequence[str]
    admission: Admission | None

    def per_occurrence(
        self, model: Sized | None, sum_exprs: SumExpressions
    ) -> DataFrame:
        """Return all feature occurrences, each with its duplicate count in ``copies``.

        If a model is given, rows include its columns and the per-example sums. If admission is enabled, they
        include an ``example`` id.
        """

    def per_example(
        self, model: Sized, sum_exprs: SumExpressions, condition: Column
    ) -> DataFrame:
        """Return the examples matching ``condition``, with ``label``, ``copies``, passthrough columns and sums."""


class LazyExamples:
    """An :class:`ExampleSet` for a single pass. Nothing is precomputed or cached."""

    def __init__(
        self,
        examples: DataFrame,
        *,
        named: bool = False,
        admission: Admission | None = None,
    ):
        self.keys = ("feature",)
        self.admission = admission
        self._rows = usable(examples).select("features", "label")
        self._named = named

    def per_occurrence(
        self, model: Sized | None, sum_exprs: SumExpressions
    ) -> DataFrame:
        if model is not None and not model.fits_broadcast and self.admission is None:
            # A shuffle is needed anyway. Deduplicating and range partitioning first greatly reduces model lookups.
            num_partitions = choose_block_count(
                self._rows.sparkSession, estimate_bytes(self._rows)
            )
            return per_occurrence(
                _range_partition_by_fields(
                    _count_duplicates(self._rows), num_partitions
                ),
                model,
                sum_exprs,
                self._named,
            )
        df = (
            self._rows
            if self.admission is None
            else with_serial_number(self._rows).withColumnRenamed(SERIAL_COL, "example")
        )
        occurrences_df = (
            occurrences(df, self._named)
            if model is None
            else per_occurrence(df, model, sum_exprs, self._named)
        )
        return occurrences_df.withColumn("copies", F.lit(1))

    def per_example(
        self, model: Sized, sum_exprs: SumExpressions, condition: Column
    ) -> DataFrame:
        return per_example(
            self._rows.filter(condition), model, sum_exprs, self._named
        ).withColumn("copies", F.lit(1))


class CachedExamples:
    """An :class:`ExampleSet` for multiple passes. Use it as a context manager to release the cache on exit.

    Identical rows are deduplicated and counted, unless admission requires sampling each one independently. Rows
    are partitioned into blocks, and their occurrences are cached sorted by example. Later passes only broadcast
    or shuffle the model; examples are never shuffled or sorted again. A lost block is recomputed from the source,
    which must not change while the cache is in use.

    Args:
        examples: rows with ``label`` and ``features``. Unusable rows are skipped and counted in ``census``.
        named: whether the values of ``features`` are complete feature names.
        admission: optional policy for sampling occurrences of unknown features.
        group_by: grouping columns. Each non-null group gets a separate model.
        carry: additional columns to pass through to the occurrences.
        partitions: the number of blocks. Derived from the input size by default.
    """

    def __init__(
        self,
        examples: DataFrame,
        *,
        named: bool = False,
        admission: Admission | None = None,
        group_by: Sequence[str] = (),
        carry: Sequence[str] = (),
        partitions: int | None = None,
    ):
        if partitions is not None:
            POSITIVE_INT.check("partitions", partitions)
        df = examples.select(*group_by, "features", "label", *carry)
        for column in group_by:
            df = df.filter(F.col(column).isNotNull())
        self.keys = (*group_by, "feature")
        self.admission = admission
        self._carried = carry
        self._requests: Sized | None = None

        # Cache only until the blocks are materialized, so a source with expensive joins is computed once.
        counted_df = _cache_eagerly(
            _count_duplicates(df)
            if admission is None
            else df.withColumn("copies", F.lit(1))
        )
        try:
            self.census = compute_example_stats(counted_df)
            num_blocks = partitions or choose_block_count(
                df.sparkSession, self.census.size_bytes
            )
            blocks = partition_into_blocks(
                (
                    _range_partition_by_fields(usable(counted_df), num_blocks)
                    if admission is None
                    else usable(counted_df)
                ),
                num_blocks,
            )
            exploded_df = occurrences(blocks.rows, named).sortWithinPartitions(*ROW_KEY)
            self._blocks = Blocks(_cache_eagerly(exploded_df), blocks.count)
        finally:
            counted_df.unpersist()

    def per_occurrence(
        self, model: Sized | None, sum_exprs: SumExpressions
    ) -> DataFrame:
        occurrences_df = (
            self._blocks.rows
            if model is None
            else with_example_sums(self._join(model), sum_exprs)
        )
        return (
            occurrences_df
            if self.admission is None
            else occurrences_df.withColumnRenamed(SERIAL_COL, "example")
        )

    def per_example(
        self, model: Sized, sum_exprs: SumExpressions, condition: Column
    ) -> DataFrame:
        return group_by_example(
            self._join(model).filter(condition),
            ["label", "copies", *self._carried],
            sum_exprs,
        )

    def _join(self, model: Sized) -> DataFrame:
        if self._requests is None and not model.fits_broadcast:
            # Partition and sort the keys for a sort-merge join, so each pass shuffles and sorts only the model side.
            lookup_keys_df = distinct_block_keys(self._blocks, self.keys).repartition(
                self._blocks.count, *self.keys
            )
            self._requests = measure_size(
                _cache_eagerly(lookup_keys_df.sortWithinPartitions(*self.keys))
            )
        return lookup_in_blocks(self._blocks, model, self.keys, self._requests)

    def vocabulary(self) -> DataFrame:
        """Return the distinct ``keys`` present in the examples."""
        return (
            self._blocks.rows.filter(F.col("feature").isNotNull())
            .select(*self.keys)
            .distinct()
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._requests is not None:
            self._requests.frame.unpersist()
        self._blocks.rows.unpersist()


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def _range_partition_by_fields(
    distinct_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Range-partition distinct rows by their fields to co-locate rows with the same leading values.

    Every pass shuffles a feature's state once per block that contains it. With this partitioning, most features
    of the leading field appear in only one block.
    """
    return (
        distinct_df.repartitionByRange(
            num_partitions, "features", *get_passthrough_columns(distinct_df)
        )
        if num_partitions > 1
        else distinct_df
    )


def _cache_eagerly(df: DataFrame) -> DataFrame:
    """Persist a DataFrame in its own cache entry and materialize it, so Spark can use its partitioning and ordering.

    Identical plans share a cache entry, so one of two concurrent runs could unpersist it while the other still
    needs it. A unique, always-true filter makes the plans distinct at no cost.
    """
    cached_df = df.filter(F.lit(uuid.uuid4().hex).isNotNull()).persist()
    try:
        cached_df.count()
    except BaseException:
        cached_df.unpersist()
        raise
    return cached_df
