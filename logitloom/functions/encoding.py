"""One-hot encoding of categorical fields as named features.

A *field string* holds comma-separated categorical values, without quoting or trimming; an empty value
is treated as missing. A *feature* is ``position#value``, with 1-based positions, or the intercept ``bias``.
For example, ``a,,B`` encodes to ``1#a``, ``3#B`` and ``bias``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format constants for field strings and feature names.
FIELD_SEPARATOR = ","
POSITION_SEPARATOR = "#"
BIAS_FEATURE = "bias"


def field_array(*values: Column) -> Column:
    """Combine typed columns into an array of string fields. Unlike in a field string, values may contain commas."""
    return F.array(*(value.cast("string") for value in values))


def encode_flag(condition: Column) -> Column:
    """Encode a boolean condition as 1 or 0, preserving nulls."""
    return condition.cast("int")


def join_fields(fields: Column) -> Column:
    """Join an array of fields into a field string, replacing embedded commas with spaces to preserve positions."""
    sanitized = F.transform(
        fields, lambda value: F.replace(value, F.lit(FIELD_SEPARATOR), F.lit(" "))
    )
    return F.array_join(sanitized, FIELD_SEPARATOR, null_replacement="")


def split_fields(field_string: Column) -> Column:
    """Split a field string into an array, preserving empty fields."""
    return F.split(field_string, FIELD_SEPARATOR)


def first_field(field_string: Column) -> Column:
    """Return the first field, which may be empty."""
    return F.substring_index(field_string, FIELD_SEPARATOR, 1)


def feature_name(position: Column, value: Column) -> Column:
    """Build the ``position#value`` feature name."""
    return F.concat(position.cast("string"), F.lit(POSITION_SEPARATOR), value)


def extract_field_prefix(feature: Column) -> Column:
    """Return the prefix before the first ``#``, or the whole feature name if there is no ``#``."""
    return F.substring_index(feature, POSITION_SEPARATOR, 1)


def encode_fields(fields: Column) -> Column:
    """Map each field to its feature name, or to null if the field is missing."""
    return F.transform(
        fields, lambda value, index: F.when(value != "", feature_name(index + 1, value))
    )


def drop_missing(features: Column) -> Column:
    """Drop null and empty features, preserving order."""
    return F.filter(features, lambda feature: feature != "")


def add_bias(features: Column) -> Column:
    """Append the intercept feature unless it is already present."""
    return F.when(F.array_contains(features, BIAS_FEATURE), features).otherwise(
        F.array_append(features, BIAS_FEATURE)
    )


def encode(fields: Column) -> Column:
    """Encode the non-missing fields as features, in order, and append the intercept."""
    return F.array_append(drop_missing(encode_fields(fields)), BIAS_FEATURE)
