"""Tests for binary-quantized nearest neighbour search against exact distances."""

import math

import numpy as np
import pytest

from logitloom.llm import jobs, jobs_sql
from logitloom.llm.neighbours import Quantizer, build_index, search
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support.frames import frame

SCHEMA = "vec_id long, embedding array<float>"


def test_job_has_high_recall_and_returns_exact_distances(spark, small_dir):
    approx = jobs.nearest_neighbours(spark, small_dir).toArrow()
    exact = run_sql(jobs_sql.EXACT_NEAREST_NEIGHBOURS, small_dir)
    assert (approx.column_names, approx.schema.types, len(approx)) == (
        exact.column_names,
        exact.schema.types,
        len(exact),
    )
    actual, expected = (
        {(row["query_id"], row["vec_id"]): row["score"] for row in t.to_pylist()}
        for t in (approx, exact)
    )
    assert len(actual.keys() & expected.keys()) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-12)
        for pair in actual.keys() & expected.keys()
    )


def test_recall_is_high_for_uncentred_clusters_across_many_blocks(spark):
    rng = np.random.default_rng(7)
    vectors = (
        50
        + rng.normal(size=(20, 24))[rng.integers(20, size=3000)]
        + rng.normal(0, 0.3, (3000, 24))
    )
    vectors = vectors.astype(np.float32)
    vectors_df = frame(spark, list(enumerate(vectors.tolist())), SCHEMA)
    rows = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 10 = 0"),
        block_bytes=300_000,
    ).collect()
    exact = {
        (query_id, neighbour_id)
        for query_id in range(0, 3000, 10)
        for neighbour_id in np.argsort(
            np.linalg.norm(vectors - vectors[query_id], axis=1)
        )[1:11]
    }
    assert len(rows) == len(exact)
    assert len({(row.query_id, row.neighbour_id) for row in rows} & exact) > 0.99 * len(
        exact
    )


def test_distance_estimates_are_unbiased_bounded_and_prune_most_candidates():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(20_000, 64))
    query = rng.normal(size=(1, 64))
    quantizer = Quantizer(np.zeros(64), np.linalg.qr(rng.normal(size=(256, 64)))[0].T)
    ((estimates, errors),) = quantizer.estimates(query, *quantizer.encode(vectors))
    exact = ((vectors - query) ** 2).sum(axis=1)
    assert (
        abs(np.mean((estimates - exact) / errors)) < 0.05
        and np.mean(np.abs(estimates - exact) <= 3 * errors) > 0.99
    )
    assert np.mean(estimates - 3 * errors <= np.sort(exact)[9]) < 0.05


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, start=100),
        (None, [1.0, 1.0]),
        *((n, [1.0, 1.0]) for n in range(60, 0, -1)),
    ]
    vectors_df = with_conflicting_columns(
        frame(spark, [*rows, (0, [4.0, 5.0]), (0, [4.0, 5.0])], SCHEMA), "vector"
    ).coalesce(2)
    index = build_index(vectors_df)
    actual = search(
        index, vectors_df.filter("vec_id IN (0, 2) OR vec_id >= 100"), 3
    ).collect()
    assert sorted(actual) == [
        (0, 1, 1, 5),
        (0, 2, 2, 5),
        (0, 3, 3, 5),
        (2, 1, 1, 0),
        (2, 2, 3, 0),
        (2, 3, 4, 0),
    ]
    assert search(index, vectors_df.filter("vec_id = 2"), 500).count() == 61


@pytest.mark.parametrize("count", [0, 1, 2])
def test_search_handles_empty_input_and_all_vectors_at_centroid(spark, count):
    vectors_df = frame(spark, [(n, [2.0]) for n in range(count)], SCHEMA)
    assert sorted(search(build_index(vectors_df), vectors_df).collect()) == (
        [(0, 1, 1, 0), (1, 1, 0, 0)] if count == 2 else []
    )
