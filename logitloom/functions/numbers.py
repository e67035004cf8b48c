"""Numeric validation, parsing and bucketing expressions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number format in example and model text files, e.g. -3, 0.25, 3.1E-4.
NUMBER_PATTERN = "-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?"


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Uses comparisons to allow Parquet predicate pushdown."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return F.when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.when(~F.isnan(value), value)


def parse_number(text: Column) -> Column:
    """Parse the entire string as a double, or return null if invalid. Values like ``1e999`` overflow to infinity.

    Stricter than a cast, which would also accept ``' 1'``, ``'1d'`` and ``'NaN'``.
    """
    return F.when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), text.try_cast("double"))


def bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Return the bucket index (the number of edges at or below the value), or null for null or NaN input."""
    bucket_index = sum(((value >= edge).cast("int") for edge in edges), F.lit(0))
    return F.when(value.isNotNull() & ~F.isnan(value), bucket_index)


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards zero."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact ceiling division of a non-negative integer."""
    return int_div(dividend + divisor - 1, divisor)
