"""Tests for probabilistic admission of unseen features."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logitloom import Admission, Ftrl, InvalidSettings, fit, training_round
from logitloom.jobs import preparation, training
from logitloom.jobs.common import SPARSE_ADADELTA
from logitloom.operators.admission import admit_features
from logitloom.sources.tables import read_table
from tests.support import plain
from tests.support.frames import examples, collect_sorted, state, weights
from tests.support.tables import read_rows

PREFIXES = ("first#", "two#")


def assert_about_half(admitted, total):
    assert abs(admitted - total / 2) <= 3 * math.sqrt(total)


def named_examples(data_dir):
    rows = filter(plain.is_usable, read_rows(data_dir, "named_examples"))
    return [(row["label"], plain.parse_feature_names(row["features"])) for row in rows]


def test_rates_must_be_probabilities():
    with pytest.raises(InvalidSettings, match="'1#'"):
        Admission({"1#": 1.5})


def test_admits_known_features_and_uses_longest_prefix_match(spark, either_join):
    examples_df = examples(spark, [(0.0, "a#known,a#new,a#vip1,A#new")])
    result_df = admit_features(
        examples_df,
        weights(spark, {"a#known": 0.0}),
        Admission({"a#vip": 1, "a#": 0}),
        named=True,
    )
    assert collect_sorted(result_df.select("slot", "candidate", "admitted")) == [
        (1, False, True),
        (2, True, False),
        (3, True, True),
        (4, False, True),
    ]


def test_sampling_is_independent_across_duplicates_and_deterministic_per_seed(spark):
    duplicates_df = spark.range(4000).select(
        F.lit(1.0).alias("label"), F.lit("x,y").alias("features")
    )

    def count_admitted(seed):
        proposals_df = training_round(
            duplicates_df,
            state(spark, {}),
            Ftrl(),
            admission=Admission({"1#": 0.5, "2#": 0.5}, seed),
        )
        return dict(proposals_df.select("feature", "admitted").collect())

    counts = count_admitted(seed=1)
    assert counts == count_admitted(seed=1) != count_admitted(seed=2)
    assert counts["bias"] == 4000 and counts["1#x"] != counts["2#y"]
    assert_about_half(counts["1#x"], 4000)


def test_rate_one_is_noop_and_rate_zero_excludes_field(spark):
    rows = [(1.0, "a,b"), (0.0, "c,b"), (1.0, "a,d")]
    optimizer = Ftrl(rounds=2)
    fit_result = fit(
        examples(spark, rows), optimizer, admission=Admission({"1#": 0, "2#": 1})
    )
    masked_rows = [(label, plain.encode_fields(text[1:])) for label, text in rows]
    plain.assert_model_equal(fit_result.model, plain.train(masked_rows, optimizer))


def test_feature_admission_job(spark, any_dir):
    known_features = {row["feature"] for row in read_rows(any_dir, "ftrl_state")}
    expected = Counter(
        (
            row["row_id"],
            slot,
            name,
            name.startswith(PREFIXES) and name not in known_features,
        )
        for row in read_rows(any_dir, "named_examples")
        for slot, name in enumerate((row["features"] or "").split(","), 1)
        if name
    )
    decisions = preparation.feature_admission(spark, any_dir).collect()
    assert Counter(row[:4] for row in decisions) == expected
    assert all(row.admitted for row in decisions if not row.candidate)
    for prefix in ("", *PREFIXES):
        draws = [
            row.admitted
            for row in decisions
            if row.candidate and row.feature.startswith(prefix)
        ]
        assert_about_half(sum(draws), len(draws))


def test_single_pass_matches_reference_except_for_admission_candidates(spark, any_dir):
    rows = named_examples(any_dir)
    stored_model = plain.collect_model(read_table(spark, any_dir, "adadelta_state"))
    expected = plain.mean_proposals(stored_model, rows, SPARSE_ADADELTA)
    proposals = training.adadelta_round_admission(spark, any_dir).collect()
    assert {row.feature: row.occurrences for row in proposals} == Counter(
        name for _, names in rows for name in names
    )

    candidates = [
        row
        for row in proposals
        if row.feature.startswith(PREFIXES) and row.feature not in stored_model
    ]
    assert_about_half(
        sum(row.admitted for row in candidates),
        sum(row.occurrences for row in candidates),
    )
    for row in proposals:
        if row.admitted == row.occurrences:
            assert row[3:] == pytest.approx(expected[row.feature])
        else:
            assert row in candidates and (row[3:] == (None, None, None)) == (
                row.admitted == 0
            )


def test_five_passes_admit_about_31_in_32_singletons(spark, any_dir):
    rows = named_examples(any_dir)
    model = plain.collect_model(training.ftrl_fit_admission(spark, any_dir))
    counts = Counter(name for _, names in rows for name in names)
    singletons = {
        name
        for name, count in counts.items()
        if count == 1 and name.startswith(PREFIXES)
    }
    assert set(model) <= set(counts)
    assert (
        abs(len(singletons & set(model)) - len(singletons) * 31 / 32)
        <= math.sqrt(len(singletons)) + 3
    )
    if rows:
        assert singletons - set(model)
        assert plain.mean_loss(model, rows) == pytest.approx(
            plain.mean_loss(plain.train(rows, Ftrl()), rows), rel=0.01
        )
