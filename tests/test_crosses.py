"""Tests for feature cross search: correctness on every execution path, and shuffle volume."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from logitloom import Ftrl
from logitloom.operators.crosses import search_crosses
from logitloom.plans.blocks import MAX_BLOCK_BYTES_CONF
from tests.support import plain
from tests.support.frames import examples, state
from tests.support.session import settings, stages_run

MODEL = {
    "bias": (-0.5, 1.0, 2.0),
    "1#hot": (1.0, 2.0, 0.5),
    "4#beyond": (0.25, 1.0, 1.0),
}


def log(count, step):
    """Generate rows with frequent and rare values in each of three fields, plus missing values and duplicates."""
    rows = [
        (
            float(n % 3 == 0),
            f"{'hot' if n % 2 else n % 23},{n % 17 if n % 5 == 0 else n % 4 or ''},{min(n % 29, 9)}",
        )
        for n in range(0, count * step, step)
    ]
    return (
        rows
        + rows[:7]
        + [(-1.0, "hot,1,9,beyond"), (0.5, "hot"), (1.0, ""), (1.0, f"only{step},1,9")]
    )


def reference_cross_result(train_rows, holdout_rows, pair, optimizer):
    def encode_with_cross(rows):
        for label, text in rows:
            values = [(text.split(",") + [""] * 3)[position - 1] for position in pair]
            yield label, plain.encode_fields(text) + [f"cross {values}"] * all(values)

    cross_state = {}
    for _ in range(optimizer.rounds):
        updated_model = plain.partial_fit(
            MODEL | cross_state, list(encode_with_cross(train_rows)), optimizer
        )
        cross_state = {
            feature: values
            for feature, values in updated_model.items()
            if feature.startswith("cross")
        }
    losses = (
        plain.mean_loss(model, list(encode_with_cross(holdout_rows)))
        for model in (MODEL | cross_state, MODEL)
    )
    return *pair, len(cross_state), *losses


def test_crosses_of_rare_and_frequent_values_match_reference(spark, either_join):
    train_rows = log(150, 1)
    holdout_rows = log(40, 7)
    optimizer = Ftrl(l1=0.45, positive_weight=2, rounds=2)
    input_dfs = examples(
        spark, [*train_rows, (None, "hot,1,9"), (1.0, None)]
    ), examples(spark, holdout_rows)
    with settings(spark, {MAX_BLOCK_BYTES_CONF: "100000"}):
        results = search_crosses(*input_dfs, state(spark, MODEL), optimizer, 3)
    expected = [
        reference_cross_result(train_rows, holdout_rows, pair, optimizer)
        for pair in combinations((1, 2, 3), 2)
    ]
    assert list(map(tuple, results)) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_rows_are_not_reshuffled_per_pair_or_round(spark):
    features_col = F.concat_ws(",", "id", *(F.lit("same") for _ in range(7)))
    df = spark.range(0, 2000, 1, 2).select(
        F.lit(1.0).alias("label"), features_col.alias("features")
    )
    with settings(spark, {MAX_BLOCK_BYTES_CONF: "1000000"}), stages_run(
        spark
    ) as stages:
        results = search_crosses(
            df, df.filter("false"), state(spark, MODEL), Ftrl(rounds=2), 8
        )
    assert [result[2:] for result in results] == [(2000, None, None)] * 7 + [
        (1, None, None)
    ] * 21
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 4 * 2000
