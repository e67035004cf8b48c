"""Join examples with a model and sum terms over each example's features.

If the model can be broadcast, examples within the typical field count are processed in place as single rows: each
slot is joined to the model separately, and sums are computed across columns. This needs no sort or shuffle.

Wider examples, or all examples if the model is too large to broadcast, are partitioned into blocks, exploded into
feature occurrences and aggregated within each block. Both strategies produce the same rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from logitloom.functions import encoding
from logitloom.operators.examples import occurrences, filter_scorable
from logitloom.plans.barrier import with_columns_no_pushdown
from logitloom.plans.blocks import ROW_KEY
from logitloom.plans.lookup import partition_and_lookup
from logitloom.plans.sizing import Sized, measure_size

TYPICAL_FIELD_COUNT_CONF = "spark.logitloom.usualFields"
DEFAULT_TYPICAL_FIELD_COUNT = 10

# Above this many sums, the method that Spark generates for the joins would be too large for the JVM to compile.
# Using a higher-order function keeps the sums out of that method.
_MAX_INLINED_SUMS = 3

# Looks up a feature occurrence's column by name: ``slot``, ``feature`` or a model column (null for unknown features).
OccurrenceAccessor = Callable[[str], Column]

# Maps output names to terms summed over an example's occurrences. Terms must be non-null, and 0 for a null feature.
SumExpressions = Mapping[str, Callable[[OccurrenceAccessor], Column]]


@dataclass(frozen=True)
class SlottedExamples:
    """Examples in wide format: one row each, with a feature column and the model's ``values`` columns per slot."""

    rows: DataFrame
    slots: int
    values: Sequence[str]

    def totals(self, sum_exprs: SumExpressions) -> list[Column]:
        """Return one aliased column per expression, summed across all slots."""
        accessors = [cache(partial(_slot_column, slot)) for slot in range(self.slots)]

        def sum_terms(first: Column, *rest: Column) -> Column:
            if len(sum_exprs) <= _MAX_INLINED_SUMS:
                return reduce(add, rest, first)
            return F.aggregate(F.array(*rest), first, lambda acc, term: acc + term)

        return [
            sum_terms(*map(term, accessors)).alias(name)
            for name, term in sum_exprs.items()
        ]

    def occurrences(self) -> Column:
        """Return an array with one struct per slot. ``feature`` is null for missing fields."""

        def build_struct_sql(slot: int) -> str:
            fields = (
                f"{_slot_name(slot, name)} AS {name}"
                for name in ("feature", *self.values)
            )
            return f"struct({slot} AS slot, {', '.join(fields)})"

        return F.expr(f"array({', '.join(map(build_struct_sql, range(self.slots)))})")


def per_example(
    examples: DataFrame,
    model: DataFrame | Sized,
    sum_exprs: SumExpressions,
    named: bool = False,
) -> DataFrame:
    """Return one row per example, replacing ``features`` with the requested sums."""
    passthrough_cols = get_passthrough_columns(examples)
    return join_model(
        examples,
        model,
        in_place=lambda slotted: slotted.rows.select(
            *passthrough_cols, *slotted.totals(sum_exprs)
        ),
        in_blocks=lambda joined: group_by_example(joined, passthrough_cols, sum_exprs),
        named=named,
    )


def per_occurrence(
    examples: DataFrame,
    model: DataFrame | Sized,
    sum_exprs: SumExpressions,
    named: bool = False,
) -> DataFrame:
    """Return one row per ``slot`` and ``feature`` of each example, with the model columns and per-example sums."""

    def in_place(slotted: SlottedExamples) -> DataFrame:
        with_sums = slotted.rows.select("*", *slotted.totals(sum_exprs))
        exploded = with_sums.select(
            *get_passthrough_columns(examples),
            *sum_exprs,
            F.inline(slotted.occurrences()),
        )
        return exploded.filter(F.col("feature").isNotNull() | (F.col("slot") == 0))

    return join_model(
        examples,
        model,
        in_place,
        lambda joined: with_example_sums(joined, sum_exprs).drop(*ROW_KEY),
        named,
    )


def join_model(
    examples: DataFrame,
    model: DataFrame | Sized,
    in_place: Callable[[SlottedExamples], DataFrame],
    in_blocks: Callable[[DataFrame], DataFrame],
    named: bool = False,
) -> DataFrame:
    """Join each scorable example to the model, then apply either ``in_place`` or ``in_blocks``.

    Both callbacks must return the same columns. ``in_blocks`` receives feature occurrences with the model
    columns, and can group them by ``ROW_KEY`` without a shuffle.
    """
    model = measure_size(model)
    scorable = filter_scorable(examples).select(
        "features", *get_passthrough_columns(examples)
    )

    def join_in_blocks(df: DataFrame) -> DataFrame:
        return in_blocks(
            partition_and_lookup(
                df, model, ["feature"], partial(occurrences, named=named)
            )
        )

    if not model.fits_broadcast:
        return join_in_blocks(scorable)
    max_fields = int(
        examples.sparkSession.conf.get(
            TYPICAL_FIELD_COUNT_CONF, str(DEFAULT_TYPICAL_FIELD_COUNT)
        )
    )
    features = F.col("features")
    if isinstance(scorable.schema["features"].dataType, ArrayType):
        fields = features.cast("array<string>")
        fits_slots = F.size(features) <= max_fields
    else:
        fields = encoding.split_fields(features)
        fits_slots = (
            F.substring_index(features, encoding.FIELD_SEPARATOR, max_fields)
            == features
        )
    slotted = _join_slots(
        scorable.filter(fits_slots).withColumn("features", fields),
        model.frame,
        max_fields,
        named,
    )
    return in_place(slotted).unionByName(join_in_blocks(scorable.filter(~fits_slots)))


def get_passthrough_columns(examples: DataFrame) -> list[str]:
    """Return the names of all columns except ``features``."""
    return [name for name in examples.columns if name != "features"]


def with_example_sums(joined: DataFrame, sum_exprs: SumExpressions) -> DataFrame:
    """Add the per-example sums to every feature occurrence in a block."""
    example_window = Window.partitionBy(*ROW_KEY)
    return joined.select(
        "*",
        *(
            F.sum(term(F.col)).over(example_window).alias(name)
            for name, term in sum_exprs.items()
        ),
    )


def group_by_example(
    joined: DataFrame, passthrough_cols: Sequence[str], sum_exprs: SumExpressions
) -> DataFrame:
    """Aggregate the occurrences in a block to one row per example, with the passthrough columns and the sums."""
    # Use string columns as grouping keys: aggregating them would force sort aggregation instead of hash aggregation.
    string_cols = [
        name
        for name in passthrough_cols
        if isinstance(joined.schema[name].dataType, StringType)
    ]
    first_values = [
        F.first(name).alias(name)
        for name in passthrough_cols
        if name not in string_cols
    ]
    totals = [F.sum(term(F.col)).alias(name) for name, term in sum_exprs.items()]
    return (
        joined.groupBy(*ROW_KEY, *string_cols)
        .agg(*first_values, *totals)
        .select(*passthrough_cols, *sum_exprs)
    )


def _join_slots(
    examples: DataFrame, model: DataFrame, max_fields: int, named: bool
) -> SlottedExamples:
    """Left-join the model once per slot, with slot 0 reserved for the intercept.

    The joins differ only in column names, so Spark reuses a single broadcast of the model.
    """
    feature_exprs = ["CAST(NULL AS STRING)" if named else f"'{encoding.BIAS_FEATURE}'"]
    for position in range(1, max_fields + 1):
        value = f"get(features, {position - 1})"
        prefix = "" if named else f"{position}{encoding.POSITION_SEPARATOR}"
        feature_exprs.append(f"if({value} = '', NULL, concat('{prefix}', {value}))")
    # A generator prevents constant folding of the intercept key, which would turn its join into a nested loop join.
    joined = with_columns_no_pushdown(
        examples,
        {
            _slot_name(slot, "feature"): F.expr(sql)
            for slot, sql in enumerate(feature_exprs)
        },
    )
    broadcast_model = F.broadcast(model)
    model_cols = model.columns
    for slot in range(max_fields + 1):
        slot_model = broadcast_model.toDF(
            *(_slot_name(slot, name) for name in model_cols)
        )
        joined = joined.join(slot_model, _slot_name(slot, "feature"), "left")
    return SlottedExamples(
        joined, max_fields + 1, [name for name in model_cols if name != "feature"]
    )


def _slot_name(slot: int, name: str) -> str:
    return f"_{slot}_{name}"


def _slot_column(slot: int, name: str) -> Column:
    return F.lit(slot) if name == "slot" else F.col(_slot_name(slot, name))
