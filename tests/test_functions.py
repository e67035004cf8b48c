"""Tests for feature encoding, numeric, timestamp and logistic regression column expressions."""

import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logitloom.functions import encoding, logistic, numbers, times
from logitloom.operators.examples import occurrences
from tests.support import plain
from tests.support.frames import frame, collect_sorted
from tests.support.session import settings

FIELD_STRINGS = st.text(
    st.sampled_from(",,, #\t") | st.characters(codec="utf-8"), max_size=12
)


def evaluate(spark, column_fn, values, data_type):
    df = frame(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def encode(column):
    return encoding.encode(encoding.split_fields(column))


def test_encoding_preserves_field_positions_and_values(spark):
    cases = {
        "y,q,s": ["1#y", "2#q", "3#s", "bias"],
        "y,q,": ["1#y", "2#q", "bias"],
        ",q,s": ["2#q", "3#s", "bias"],
        ",q,": ["2#q", "bias"],
        ",,": ["bias"],
        "": ["bias"],
        " ,a": ["1# ", "2#a", "bias"],
        "bias,a#b": ["1#bias", "2#a#b", "bias"],
        "first#x": ["1#first#x", "bias"],
    }
    assert evaluate(spark, encode, cases, "string") == list(cases.values())


@hypothesis_settings(max_examples=15, deadline=None, database=None)
@given(st.lists(FIELD_STRINGS, min_size=1, max_size=40))
def test_array_and_exploded_encodings_match_reference(spark, strings):
    expected = [plain.encode_fields(text) for text in strings]
    assert evaluate(spark, encode, strings, "string") == expected
    exploded_df = occurrences(
        frame(spark, list(enumerate(strings)), "id int, features string")
    ).select("id", "feature")
    assert sorted(collect_sorted(exploded_df)) == sorted(
        (i, name) for i, names in enumerate(expected) for name in names
    )


def test_field_array_preserves_commas_and_join_fields_replaces_them(spark):
    input_df = frame(
        spark,
        [("a,b", None, 7, "")],
        "text string, missing string, number int, empty string",
    )
    fields_df = input_df.select(
        encoding.field_array(*map(F.col, input_df.columns)).alias("features")
    )
    assert collect_sorted(occurrences(fields_df)) == [
        (0, "bias"),
        (1, "1#a,b"),
        (3, "3#7"),
    ]
    assert (
        fields_df.select(encoding.join_fields(F.col("features"))).first()[0]
        == "a b,,7,"
    )


def test_named_features_omit_intercept_and_allow_duplicates(spark):
    named_df = frame(spark, [("x,,x",)], "features string")
    assert collect_sorted(occurrences(named_df, named=True)) == [
        (0, None),
        (1, "x"),
        (3, "x"),
    ]


def test_parse_number_accepts_only_strict_numeric_format(spark):
    valid = {"0": 0.0, "-1.5": -1.5, "3.1E-4": 3.1e-4, "1e+2": 100.0, "1e999": math.inf}
    invalid = [
        "",
        " 1",
        "1 ",
        "1\n",
        "+1",
        ".5",
        "1.",
        "1d",
        "0x10",
        "NaN",
        "Infinity",
        "1,0",
        None,
    ]
    assert evaluate(spark, numbers.parse_number, [*valid, *invalid], "string") == [
        *valid.values()
    ] + [None] * len(invalid)


def test_is_finite_never_returns_null(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.is_finite, values, "double") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_bucket_lower_bound_is_inclusive(spark):
    values = [-math.inf, 4.99, 5.0, 10.0, math.inf, math.nan, None]
    assert evaluate(
        spark, lambda x: numbers.bucketize(x, [5, 10]), values, "double"
    ) == [0, 0, 1, 2, 2, None, None]


def test_days_and_hours_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 3, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        days = evaluate(spark, times.utc_day, timestamps, "timestamp")
        hours = evaluate(
            spark,
            lambda x: F.unix_seconds(times.truncate_to_utc_hour(x)),
            timestamps,
            "timestamp",
        )
    assert days == [date(2025, 3, 3), date(1969, 12, 31)]
    assert hours == [datetime(2025, 3, 3, 23, tzinfo=UTC).timestamp(), -3600]


def test_log_loss_is_finite_for_extreme_margins(spark):
    def compute_losses(label):
        return evaluate(
            spark,
            lambda m: logistic.log_loss(F.lit(label), logistic.probability(m), 3),
            margins,
            "double",
        )

    margins = [-800.0, 0.0, 36.0, 37.0]
    clipped_loss = -math.log(1e-20)
    assert compute_losses(0.0) == pytest.approx(
        [0.0, math.log(2), 36.04365338911715, clipped_loss]
    )
    assert compute_losses(0.5) == pytest.approx(
        [3 * clipped_loss, 3 * math.log(2), 0.0, 0.0]
    )


def test_truncation_is_strict_and_drops_nan(spark):
    values = [0.2, -0.2, 0.2 + 1e-13, 0.21, -0.21, math.nan]
    assert evaluate(
        spark, lambda w: logistic.is_above_threshold(w, 0.2), values, "double"
    ) == [False] * 3 + [True, True, False]
    assert evaluate(
        spark, lambda w: logistic.is_above_threshold(w, 0.2, 0), values[:3], "double"
    ) == [False, False, True]
