"""Check jobs with approximate or implementation-defined results against bounds computed by brute force."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from logitloom.functions.numbers import NUMBER_PATTERN
from logitloom.jobs import (
    evaluation,
    models,
    preparation,
    profiling,
    scoring,
    selection,
)
from logitloom.optimizers import OPTIMIZERS
from logitloom.sources.bucket_edges import read_edges
from logitloom.sources.tables import read_table
from tests.support import plain
from tests.support.tables import read_rows


def read_scorable_rows(data_dir, table="examples"):
    return [row for row in read_rows(data_dir, table) if row["features"] is not None]


def test_shards_contain_all_valid_rows_and_are_balanced(spark, any_dir, tmp_path):
    sharded = preparation.example_rebalance(spark, any_dir, str(tmp_path)).collect()
    valid_rows = filter(plain.is_usable, read_rows(any_dir, "examples"))
    expected = Counter(
        (row["row_id"], row["label"], row["features"]) for row in valid_rows
    )
    assert Counter(row[:3] for row in sharded) == expected
    shard_sizes = Counter(row.shard for row in sharded)
    assert all(
        abs(shard_sizes[shard] - len(sharded) / 200) <= 1 for shard in range(200)
    )
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        f"shard={shard}" for shard in shard_sizes
    }


def test_price_buckets_are_equal_frequency_and_match_saved_edges(
    spark, any_dir, tmp_path
):
    bucketed = preparation.price_quantile_buckets(
        spark, any_dir, str(tmp_path)
    ).collect()
    input_rows = [
        (row["impression_id"], row["price"])
        for row in read_rows(any_dir, "impressions")
    ]
    expected = [
        (key, price if price is not None and math.isfinite(price) else None)
        for key, price in input_rows
    ]
    assert Counter(row[:2] for row in bucketed) == Counter(expected)

    prices = sorted(price for _, price in expected if price is not None)
    edges = read_edges(spark, f"{tmp_path}/edges")
    for _, price, bucket in bucketed:
        if price is None:
            assert bucket is None
        else:
            min_rank = bisect_left(prices, price) / len(prices)
            max_rank = bisect_right(prices, price) / len(prices)
            assert (
                math.floor(16 * (min_rank - 0.002))
                <= bucket
                <= min(math.floor(16 * (max_rank + 0.002)), 15)
            )
            assert bucket == bisect_right(edges, price)


def test_vocabulary_estimates_are_within_tolerance(spark, any_dir):
    rows_by_day = defaultdict(list)
    for row in read_scorable_rows(any_dir):
        rows_by_day[row["arrived_at"].date()].append(
            plain.encode_fields(row["features"])
        )
    expected, cumulative_features = [], set()
    for day, rows in sorted(rows_by_day.items()):
        features = set().union(*rows)
        cumulative_features |= features
        expected.append(
            (
                day,
                len(rows),
                *(
                    pytest.approx(len(vocab), rel=0.05, abs=3)
                    for vocab in (features, cumulative_features)
                ),
            )
        )
    assert (
        sorted(map(tuple, profiling.approx_vocabulary_growth(spark, any_dir).collect()))
        == expected
    )


def test_score_quantiles_are_within_rank_error_bound(spark, any_dir):
    model = plain.collect_model(read_table(spark, any_dir, "ftrl_state"))
    scores = defaultdict(list)
    for row in read_scorable_rows(any_dir):
        if row["placement"] is not None:
            scores[row["placement"]].append(
                plain.predict(model, plain.encode_fields(row["features"]))
            )
    cutoffs = evaluation.approx_score_quantiles(spark, any_dir).collect()
    assert sorted(row[:2] for row in cutoffs) == list(
        product(sorted(scores), (1, 10, 25, 50, 75, 90, 99))
    )
    for placement, percentile, count, cutoff in cutoffs:
        ranks = [
            rank
            for rank, score in enumerate(sorted(scores[placement]), 1)
            if math.isclose(score, cutoff)
        ]
        assert count == len(scores[placement])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.001 * count + 1
        )


def test_truncate_to_budget_retains_about_a_quarter_of_features(
    spark, any_dir, tmp_path
):
    stored_rows = [tuple(row.values()) for row in read_rows(any_dir, "ftrl_state")]
    retained_rows = models.approx_truncate_to_budget(
        spark, any_dir, str(tmp_path)
    ).collect()
    (threshold,) = {row.threshold for row in retained_rows} or {0.0}
    assert sorted(row[:4] for row in retained_rows) == sorted(
        row for row in stored_rows if abs(row[1]) > threshold
    )
    assert (
        spark.read.parquet(f"{tmp_path}/model").count()
        == len(retained_rows)
        <= 0.252 * len(stored_rows) + 1
    )
    assert (
        sum(abs(row[1]) >= threshold for row in stored_rows)
        >= 0.248 * len(stored_rows) - 1
    )


def test_exported_models_round_trip_exactly(spark, any_dir):
    exported_rows = models.model_export(spark, any_dir).collect()
    stored_rows = [
        (name, *row.values())
        for name in OPTIMIZERS
        for row in read_rows(any_dir, f"{name}_state")
    ]
    assert sorted(
        (row.optimizer, row.feature, *row[3:]) for row in exported_rows
    ) == sorted(stored_rows)
    for row in exported_rows:
        assert re.fullmatch(",".join([NUMBER_PATTERN] * 3), row.state)
        assert tuple(map(float, row.state.split(","))) == row[3:]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_tuned_model_predicts_same_probability_for_identical_features(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    features = {
        row["row_id"]: row["features"]
        for row in read_scorable_rows(data_dir, "holdout_examples")
    }
    predictions = selection.tuned_model_predictions(spark, data_dir).collect()
    assert sorted(row.row_id for row in predictions) == sorted(features)
    assert all(0 <= row.probability <= 1 for row in predictions)
    assert len(
        {(features[row_id], probability) for row_id, probability in predictions}
    ) == len(set(features.values()))


def test_calibrated_probabilities_match_pool_adjacent_violators_reference(
    spark, any_dir
):
    weights = {row["feature"]: row["w"] for row in read_rows(any_dir, "ftrl_state")}

    def compute_margin(row):
        return round(
            sum(
                weights.get(feature, 0)
                for feature in plain.encode_fields(row["features"])
            ),
            6,
        )

    labels_by_margin, pools = defaultdict(list), []
    for row in filter(plain.is_usable, read_rows(any_dir, "examples")):
        labels_by_margin[compute_margin(row)].append(row["label"] > 0)
    for _, labels in sorted(labels_by_margin.items()):
        pools.append(np.array([sum(labels), len(labels), 1]))
        while (
            len(pools) > 1 and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]
        ):
            pools.append(pools.pop() + pools.pop())
    curve = np.array(sorted(labels_by_margin)), [
        n_clicks / n_rows
        for n_clicks, n_rows, n_margins in pools
        for _ in range(n_margins)
    ]
    expected = {
        row["row_id"]: (
            pytest.approx(np.interp(compute_margin(row), *curve), abs=1e-9)
            if pools
            else None
        )
        for row in read_scorable_rows(any_dir, "holdout_examples")
    }
    predictions = (
        scoring.calibrated_predictions(spark, any_dir).drop("raw_probability").collect()
    )
    assert len(predictions) == len(expected) and dict(predictions) == expected
