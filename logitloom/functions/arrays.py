"""Array column helpers that use only Spark built-in functions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per reference."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def nested_literal(value: list | dict, schema: str) -> Column:
    """Build a nested literal from a single JSON string, which Catalyst constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def binary_search_steps(length: Column) -> Column:
    """Return the powers of two up to ``length``, in descending order."""
    return F.filter(
        nested_literal([2**bit for bit in range(30, -1, -1)], "array<int>"),
        lambda step: step <= length,
    )


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than or equal to ``value`` in an ascending array, using binary search."""

    def binary_search(target: Column) -> Column:
        def advance(offset: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_array, offset + step - 1) <= target, offset + step
            ).otherwise(offset)

        return F.aggregate(binary_search_steps(F.size(sorted_array)), F.lit(0), advance)

    return bind_once(value, binary_search)
