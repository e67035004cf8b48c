"""Check evaluation metrics against brute-force and hand-computed values."""

import math
import random
from statistics import fmean

import pytest

from logitloom.operators import metrics
from tests.support import plain
from tests.support.frames import frame


def test_ranking_metrics_match_pairwise_reference(spark):
    rng = random.Random(5)
    margins = [
        0.0,
        -0.0,
        1.0,
        1.0 + 1e-9,
        1e-6,
        -1e-6,
        1e300,
        -1e300,
        *(rng.gauss(0, 0.2) for _ in range(150)),
    ]
    labels = [1.0, 0.5, 0.0, 0.0, -1.0]
    rows = [
        (rng.choice("aab"), rng.choice(labels), rng.choice(margins)) for _ in range(900)
    ]
    rows += [("no clicks", 0.0, 1.0), ("only clicks", 1.0, 1.0)]
    scored_df = frame(spark, rows, "owner string, label double, margin double")
    auc_by_owner = {
        row.owner: row.auc
        for row in metrics.auc_by_group(scored_df, ["owner"]).collect()
    }
    metrics_by_owner = {
        row.owner: row
        for row in metrics.compute_ranking_metrics(scored_df, ["owner"]).collect()
    }

    for owner in "ab":
        group_rows = [
            (label, round(margin, 6)) for name, label, margin in rows if name == owner
        ]
        precisions = [
            fmean(y > 0 for y, s in group_rows if s >= score)
            for label, score in group_rows
            if label > 0
        ]
        expected = pytest.approx(plain.auc(*zip(*group_rows, strict=True)), abs=1e-12)
        assert (
            auc_by_owner[owner] == expected and metrics_by_owner[owner].auc == expected
        )
        assert metrics_by_owner[owner].average_precision == pytest.approx(
            fmean(precisions), abs=1e-12
        )
    assert metrics_by_owner["no clicks"][1:] == (0, 1, None, None)
    assert metrics_by_owner["only clicks"][1:] == (1, 0, None, 1.0)
    assert auc_by_owner["no clicks"] is auc_by_owner["only clicks"] is None


def test_confusion_matrix_cutoff_is_exact_and_inclusive(spark):
    cutoffs = [percent / 100 for percent in range(101)]
    rows = [(1.0, cutoff) for cutoff in cutoffs] + [
        (0.0, math.nextafter(cutoff, 0)) for cutoff in cutoffs
    ]
    confusion_rows = metrics.confusion_by_cutoff(
        frame(spark, rows, "label double, probability double")
    ).collect()
    assert sorted(row[:5] for row in confusion_rows) == [
        (k, 101 - k, 100 - k, k, k + 1) for k in range(1, 100)
    ]


def test_probability_one_is_in_last_bin_and_lift_is_null_without_positives(spark):
    scored_df = frame(
        spark, [(0.0, 1.0), (0.0, 0.96), (0.0, 0.0)], "label double, probability double"
    )
    bins = sorted(metrics.compute_calibration_bins(scored_df, 20).collect())
    assert [(row.bin, row.row_count, row.lift) for row in bins] == [
        (0, 1, None),
        (19, 2, None),
    ]
