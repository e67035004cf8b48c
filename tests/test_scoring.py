"""Tests for the scoring operators, using inputs small enough to verify by hand."""

import math

import pytest

from logitloom import score
from logitloom.operators import scoring
from logitloom.operators.model_join import TYPICAL_FIELD_COUNT_CONF
from tests.support.frames import examples, frame, collect_sorted, state, weights
from tests.support.session import settings


def sigmoid(margin):
    return 1 / (1 + math.exp(-margin))


def test_scores_rows_independently_and_preserves_passthrough_columns(
    spark, either_join
):
    rows = [
        (1, "home", "a,b"),
        (1, "home", "a,b"),
        (1, None, "A,b"),
        (None, "", ",,"),
        (2, "home", None),
    ]
    df = frame(spark, rows, "id int, placement string, features string")
    scored_df = score(df, weights(spark, {"1#a": 1.0, "2#b": 0.5, "bias": -0.25}))
    assert scored_df.columns == ["id", "placement", "margin", "probability"]
    assert collect_sorted(scored_df) == [
        (key, placement, margin, pytest.approx(sigmoid(margin)))
        for key, placement, margin in [
            (1, "home", 1.25),
            (1, "home", 1.25),
            (1, None, 0.25),
            (None, "", -0.25),
        ]
    ]


def test_named_features_contribute_once_per_occurrence(spark, either_join):
    df = frame(spark, [(1, "x,,x"), (2, ""), (3, "bias")], "id int, features string")
    scored_df = score(df, weights(spark, {"x": 1.0, "bias": 5.0, "": 9.0}), named=True)
    assert collect_sorted(scored_df.drop("probability")) == [
        (1, 2.0),
        (2, 0.0),
        (3, 5.0),
    ]


def test_numeric_array_is_treated_as_categorical(spark, either_join):
    df = frame(spark, [([7, None, 7],)], "features array<int>")
    assert (
        score(df, weights(spark, {"1#7": 1.0, "2#7": 10.0, "3#7": 100.0}))
        .first()
        .margin
        == 101.0
    )


def test_attach_state_distinguishes_zero_weight_from_missing_feature(
    spark, either_join
):
    joined_df = scoring.attach_state(
        frame(spark, [("a",)], "features string"),
        state(spark, {"1#a": (0.0, 2.0, 3.0)}),
    )
    assert collect_sorted(joined_df.select("feature", "known", "w", "n", "z")) == [
        ("1#a", True, 0.0, 2.0, 3.0),
        ("bias", False, 0.0, 0.0, 0.0),
    ]


def test_class_weight_scales_loss_and_gradient_but_not_penalties(spark):
    positive_df, model = examples(spark, [(1.0, "a")]), weights(spark, {"1#a": -2.0})
    params = {"l1": 0.1, "l2": 0.5, "positive_weight": 3.0}
    loss = -3 * math.log(sigmoid(-2))
    residual = 3 * (sigmoid(-2) - 1)

    losses = (
        scoring.compute_penalized_losses(positive_df, model, **params)
        .drop("label")
        .first()
        .asDict()
    )
    assert losses == pytest.approx(
        {"log_loss": loss, "l1_penalty": 0.2, "l2_penalty": 1.0, "loss": loss + 1.2}
    )
    gradients = scoring.compute_penalized_gradients(
        positive_df, model, **params
    ).select("feature", "gradient")
    assert dict(gradients.collect()) == pytest.approx(
        {"1#a": residual - 0.1 - 1.0, "bias": residual}
    )


def test_top_contributions_break_ties_by_position_and_normalize_over_all_fields(
    spark, either_join
):
    model = weights(
        spark, {"1#z": -1.0, "2#a": 1.0, "3#a": 2.0, "4#a": 0.0, "bias": 50.0}
    )
    df = frame(spark, [("z,a,a,a",), ("unknown",)], "features string")
    contributions_df = scoring.top_contributing_features(df, model, 2).select(
        "place", "feature", "share"
    )
    assert collect_sorted(contributions_df) == [(1, "3#a", 0.5), (2, "1#z", 0.25)]


def test_top_items_break_rounded_score_ties_by_name(spark):
    views = [
        (1, "b", 1.0 + 1e-9),
        (1, "b", -5.0),
        (1, "a", 1.0),
        (1, "c", 0.0),
        (2, "c", 0.0),
    ]
    top_df = scoring.rank_top_items(
        frame(spark, views, "visitor int, sku string, margin double"),
        "visitor",
        "sku",
        2,
    )
    assert collect_sorted(top_df.drop("probability")) == [
        (1, 1, "a"),
        (1, 2, "b"),
        (2, 1, "c"),
    ]


@pytest.mark.parametrize("usual_fields", ["1", "10"])
def test_scores_all_fields_of_wide_rows(spark, usual_fields):
    rows = [
        (width, ",".join("x" * width)) for width in (1, 2, 9, 10, 10, 11, 11, 300)
    ] + [(0, "," * 10), (0, "")]
    model = weights(spark, {f"{position}#x": 1.0 for position in range(1, 301)})
    with settings(spark, {TYPICAL_FIELD_COUNT_CONF: usual_fields}):
        scored_df = score(frame(spark, rows, "width int, features string"), model)
        assert sorted(row[:2] for row in scored_df.collect()) == sorted(
            (width, width) for width, _ in rows
        )
