"""Tests for training: worked examples, edge cases, invariants and resuming from a saved state."""

import math
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logitloom import Adadelta, Ftrl, fit, training_round
from logitloom.operators.training import compute_refit_changes
from logitloom.operators.updates import loss_aggregates
from logitloom.operators.warehouse import build_return_examples
from logitloom.sources.tables import read_table
from tests.support import plain
from tests.support.frames import examples, frame, collect_sorted, state

# A worked example: six rows with an item, a group, a brand and three flags.
SHOP_EXAMPLES = [
    (1.0, "gds1,group1,brand1,1,1,1"),
    (0.0, "gds2,group3,brand3,0,0,0"),
    (1.0, "gds3,group1,brand2,,1,1"),
    (0.0, ",group2,brand1,1,1,0"),
    (1.0, "gds4,group2,brand4,,,1"),
    (0.0, ",group1,brand3,1,0,"),
]

# Expected models after five passes, computed from the update formulas in high-precision arithmetic.
EXPECTED_SHOP_FTRL = {
    "1#gds1": (0.1248030055, 1.0994999262, -2.6814804598),
    "1#gds2": (-0.1153525666, 0.8997905831, 2.3630814410),
    "1#gds3": (0.1213089092, 1.0202988184, -2.5597373756),
    "1#gds4": (0.1230287987, 1.0584799382, -2.6190672611),
    "2#group1": (0.0398934098, 1.0796999924, -0.8524530212),
    "2#group2": (-0.0033689239, 0.8695956502, 0.0710720183),
    "2#group3": (-0.1153525666, 0.8997905831, 2.3630814410),
    "3#brand1": (-0.0021981464, 0.8901056442, 0.0466382062),
    "3#brand2": (0.1213089092, 1.0202988184, -2.5597373756),
    "3#brand3": (-0.1205261440, 1.0095459078, 2.5369654239),
    "3#brand4": (0.1230287987, 1.0584799382, -2.6190672611),
    "4#0": (-0.1153525666, 0.8997905831, 2.3630814410),
    "4#1": (-0.0432005164, 1.1331708403, 0.9358714893),
    "5#0": (-0.1205261440, 1.0095459078, 2.5369654239),
    "5#1": (0.0387938935, 1.1001700356, -0.8317431884),
    "6#0": (-0.1217730624, 1.0402509726, 2.5817730812),
    "6#1": (0.1230495567, 1.0594262276, -2.6200891066),
    "bias": (-0.0000367164, 0.8130136434, 0.0011618372),
}
EXPECTED_SHOP_ADADELTA = {
    "1#gds1": (1.1562919741, 0.0262182442, 0.0257970789),
    "1#gds2": (-0.5419407950, 0.0165016209, 0.0161017306),
    "1#gds3": (0.8866535336, 0.0200437435, 0.0196433852),
    "1#gds4": (0.8866535336, 0.0200437435, 0.0196433852),
    "2#group3": (-0.5419407950, 0.0165016209, 0.0161017306),
    "3#brand2": (0.8866535336, 0.0200437435, 0.0196433852),
    "3#brand3": (-0.8975178716, 0.0227435714, 0.0223284528),
    "3#brand4": (0.8866535336, 0.0200437435, 0.0196433852),
    "4#0": (-0.5419407950, 0.0165016209, 0.0161017306),
    "5#0": (-0.8975178716, 0.0227435714, 0.0223284528),
    "6#0": (-1.1163533214, 0.0319925032, 0.0314803538),
    "6#1": (0.9765221800, 0.0221130896, 0.0217054141),
}


def encoded(rows):
    return [(label, plain.encode_fields(text)) for label, text in rows]


def test_ftrl_matches_worked_example(spark, either_join):
    trained = fit(examples(spark, SHOP_EXAMPLES), Ftrl(), partitions=3, track_loss=True)
    plain.assert_model_equal(trained.model, EXPECTED_SHOP_FTRL)
    losses = [0.6931471806, 0.6476724031, 0.6115167809, 0.5812149957, 0.5550908087]
    assert [entry.mean_loss for entry in trained.progress] == pytest.approx(
        losses, abs=1e-9
    )
    assert [entry.features_kept for entry in trained.progress] == [15, 18, 18, 18, 18]


@pytest.mark.parametrize(
    ("optimizer", "second_loss"),
    [
        (Ftrl(), 0.6476724031),
        (Adadelta(l1=0.01, l2=0.01, truncation=0.2), 0.2790326971),
    ],
)
def test_single_pass_reports_loss_when_tracking_is_enabled(
    spark, either_join, optimizer, second_loss
):
    model = state(
        spark,
        plain.train(encoded(SHOP_EXAMPLES), replace(optimizer, rounds=1)),
        optimizer.state_columns,
    )
    updates_df = training_round(
        examples(spark, SHOP_EXAMPLES), model, optimizer, track_loss=True
    )
    assert updates_df.agg(*loss_aggregates()).first() == (
        6,
        pytest.approx(second_loss, abs=1e-9),
    )


def test_single_pass_loss_includes_named_examples_without_features(spark, either_join):
    df = examples(spark, [(1.0, ""), (0.0, "x")])
    updates_df = training_round(
        df, state(spark, {}), Ftrl(), named=True, track_loss=True
    )
    assert updates_df.agg(*loss_aggregates()).first() == (2, pytest.approx(math.log(2)))


def test_adadelta_matches_worked_example(spark, either_join):
    trained = fit(
        examples(spark, SHOP_EXAMPLES),
        Adadelta(l1=0.01, l2=0.01, truncation=0.2),
        partitions=3,
        track_loss=True,
    )
    plain.assert_model_equal(trained.model, EXPECTED_SHOP_ADADELTA)
    losses = [0.6931471806, 0.2790326971, 0.2145122139, 0.1828090519, 0.1635872899]
    assert [entry.mean_loss for entry in trained.progress] == pytest.approx(
        losses, abs=1e-9
    )
    assert [entry.features_kept for entry in trained.progress] == [12] * 5


@pytest.mark.parametrize(
    ("labels", "optimizer", "expected"),
    [
        pytest.param([1], Ftrl(rounds=1), (0.03125, 0.25, -0.5), id="first FTRL step"),
        pytest.param(
            [1],
            Adadelta(rounds=1),
            (0.4938647983, 0.025, 0.0243902439),
            id="first Adadelta step",
        ),
        pytest.param(
            [1, 0],
            Ftrl(rounds=1, positive_weight=3),
            (0.0132211538, 1.25, -0.5),
            id="mean of proposals",
        ),
        pytest.param([1, 0], Ftrl(), None, id="proposals cancel"),
        pytest.param([1], Ftrl(truncation=0.03125), None, id="strict threshold"),
        pytest.param(
            [1],
            Ftrl(l1=0.5),
            None,
            id="erased accumulators never leave the L1 dead zone",
        ),
        pytest.param(
            [-1],
            Ftrl(rounds=1),
            (-0.0576923077, 2.25, 1.5),
            id="negative label enters as it is",
        ),
        pytest.param([0.5], Ftrl(rounds=1), None, id="fractional label"),
        pytest.param(
            [1],
            Adadelta(rounds=1, rho=1),
            (0.5, 0, 0),
            id="no decay is a plain gradient step",
        ),
        pytest.param([1e200], Ftrl(rounds=1), None, id="overflow to NaN is erased"),
    ],
)
def test_single_field_edge_cases(spark, labels, optimizer, expected):
    model = fit(
        examples(spark, [(float(label), "a") for label in labels]), optimizer
    ).model
    plain.assert_model_equal(
        model, {} if expected is None else {"1#a": expected, "bias": expected}
    )


def test_weighted_loss_is_averaged_over_valid_rows_and_skipped_rows_are_counted(spark):
    rows = [
        (1.0, "a"),
        (0.0, "a"),
        (None, "a"),
        (math.nan, "a"),
        (math.inf, "a"),
        (1.0, None),
    ]
    trained = fit(
        examples(spark, rows), Ftrl(rounds=1, positive_weight=3), track_loss=True
    )
    assert trained.progress[0].mean_loss == pytest.approx(2 * math.log(2))
    assert (
        trained.census.usable,
        trained.census.skipped,
        trained.census.positives,
    ) == (2, 4, 1)


@pytest.mark.parametrize("odd_label", [math.nan, math.inf, -math.inf, None])
def test_invalid_label_does_not_drop_valid_rows_in_same_partition(spark, odd_label):
    rows = [(odd_label, "0"), (1.0, "a"), (-1.0, "b"), (odd_label, "z")]
    trained = fit(examples(spark, rows).coalesce(1), Ftrl(rounds=1))
    plain.assert_model_equal(
        trained.model, plain.train(encoded(rows[1:3]), Ftrl(rounds=1))
    )


def test_fit_loss_includes_named_examples_without_features(spark):
    trained = fit(
        examples(spark, [(1.0, "x,x"), (0.0, "")]),
        Ftrl(rounds=2),
        named=True,
        track_loss=True,
    )
    expected = (plain.log_loss(1, 1 / (1 + math.exp(-2 * 0.03125))) + math.log(2)) / 2
    assert trained.progress[1].mean_loss == pytest.approx(expected)
    assert list(plain.collect_model(trained.model)) == ["x"]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from([0.0, 0.0, 1.0, -1.0, 2.0]), st.text("ab ,,", max_size=6)
        ),
        max_size=30,
    ),
    kind=st.sampled_from([Ftrl, Adadelta]),
    l1=st.sampled_from([0.0, 0.1]),
    positive_weight=st.sampled_from([1.0, 2.5]),
    truncation=st.sampled_from([0.0, 0.02]),
)
def test_training_matches_reference_implementation(
    spark, rows, kind, l1, positive_weight, truncation
):
    optimizer = kind(
        l1=l1, l2=0.3, positive_weight=positive_weight, truncation=truncation, rounds=3
    )
    plain.assert_model_equal(
        fit(examples(spark, rows), optimizer, partitions=2).model,
        plain.train(encoded(rows), optimizer),
    )


def test_model_is_invariant_to_row_order_partitioning_and_dataset_duplication(
    spark, either_join
):
    rows = [
        (float(index % 2), f"v{index % 7},w{index // 2 % 300}") for index in range(1400)
    ]
    optimizer = Adadelta(rounds=3)
    expected = plain.train(encoded(rows), optimizer)
    plain.assert_model_equal(
        fit(examples(spark, rows), optimizer, partitions=4).model, expected
    )
    plain.assert_model_equal(
        fit(examples(spark, rows[::-1] * 2), optimizer, partitions=7).model, expected
    )


def test_flipping_labels_negates_weights(spark):
    flipped_model = fit(
        examples(spark, [(1 - label, text) for label, text in SHOP_EXAMPLES]), Ftrl()
    ).model
    plain.assert_model_equal(
        flipped_model,
        {feature: (-w, n, -z) for feature, (w, n, z) in EXPECTED_SHOP_FTRL.items()},
    )


def test_training_recovers_synthetic_signal(spark):
    signal, noise, draw = (
        F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(size))
        for salt, size in enumerate((2, 3, 100))
    )
    df = spark.range(6000).select(
        (draw < 25 + 50 * signal).cast("double").alias("label"),
        F.concat_ws(",", signal, noise).alias("features"),
    )
    trained = fit(df, Ftrl(alpha=1.0), track_loss=True)
    weights = {
        feature: values[0]
        for feature, values in plain.collect_model(trained.model).items()
    }
    assert weights["1#1"] > 0.3 and weights["1#0"] < -0.3
    assert all(abs(weights[f"2#{value}"]) < 0.05 for value in range(3))
    losses = [entry.mean_loss for entry in trained.progress]
    assert losses == sorted(losses, reverse=True)


@pytest.mark.parametrize(
    ("optimizer", "size", "bias", "losses"),
    [
        (
            Ftrl(),
            2038,
            -0.0365418397,
            [0.693147, 0.681353, 0.672749, 0.666286, 0.661210],
        ),
        (
            Adadelta(l1=0.01, l2=0.01, truncation=0.2),
            699,
            0,
            [0.693147, 0.673447, 0.663026, 0.657098, 0.653658],
        ),
        (
            Adadelta(),
            2038,
            -0.4344049574,
            [0.693147, 0.748595, 0.842317, 1.090391, 1.261008],
        ),
    ],
    ids=["ftrl", "sparse adadelta", "adadelta overshoots"],
)
def test_item_return_model_matches_baseline(
    spark, small_dir, optimizer, size, bias, losses
):
    df = build_return_examples(
        read_table(spark, small_dir, "lineitem"), read_table(spark, small_dir, "part")
    )
    trained = fit(df, optimizer, track_loss=True)
    model = plain.collect_model(trained.model)
    assert (len(model), model.get("bias", plain.ZERO_STATE)[0]) == (
        size,
        pytest.approx(bias, abs=1e-9),
    )
    assert [entry.mean_loss for entry in trained.progress] == pytest.approx(
        losses, abs=1e-6
    )


def test_grouped_models_are_trained_independently(spark, either_join):
    rows = [("shop", *row) for row in SHOP_EXAMPLES] + [
        ("other", 1.0, "gds2"),
        (None, 1.0, "gds1"),
    ]
    df = frame(spark, rows, "site string, label double, features string")
    models = fit(df, Ftrl(), group_by=["site"], partitions=2).model
    assert collect_sorted(models.select("site").distinct()) == [("other",), ("shop",)]
    plain.assert_model_equal(
        models.filter("site = 'shop'").drop("site"), EXPECTED_SHOP_FTRL
    )


def test_single_pass_keeps_zero_weights_and_omits_unseen_features(spark, either_join):
    model = {"1#a": (0.5, 2.0, -3.0), "1#retired": (1.0, 1.0, 1.0)}
    rows = [(1.0, "a,b"), (0.0, "a"), (0.0, "a")]
    optimizer = Ftrl(l1=2.0)
    updates_df = training_round(examples(spark, rows), state(spark, model), optimizer)
    plain.assert_model_equal(
        updates_df.drop("occurrences", "admitted"),
        plain.mean_proposals(model, encoded(rows), optimizer),
    )
    assert collect_sorted(
        updates_df.filter("w = 0").select("feature", "occurrences")
    ) == [("2#b", 1), ("bias", 3)]


def test_refit_changes_mark_pruned_features_with_null_state(spark):
    model = state(spark, {"1#a": (0.001, 0.0, 0.0), "1#untouched": (0.001, 0.0, 0.0)})
    changes_df = compute_refit_changes(
        examples(spark, [(1.0, "a")]), model, Ftrl(truncation=0.5, rounds=1)
    )
    assert collect_sorted(changes_df) == [
        ("1#a", None, None, None),
        ("bias", None, None, None),
    ]
