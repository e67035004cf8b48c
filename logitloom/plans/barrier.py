"""An optimization barrier that stops Catalyst from duplicating expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate all the columns once per row, at this point in the plan.

    Predicate pushdown inlines the expression behind every column that a filter references, which could
    parse the same text many times. Predicate pushdown and column pruning do not cross a generator's output,
    so the columns are emitted by a single-row generator.
    """
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns),
        F.inline(F.array(struct_col))
    )
