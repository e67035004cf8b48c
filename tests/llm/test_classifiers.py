"""Tests for the quality and toxicity classifiers: holdout accuracy, label leakage and edge cases."""

import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logitloom.llm import jobs, toxicity
from logitloom.llm.learning import sigmoid
from logitloom.llm.quality import fit_temperature, fit_quality, score_quality, train_mlp
from logitloom.llm.toxicity import (
    PatternMatrix,
    fit_toxicity,
    minimize_pu_risk,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import frame
from tests.support.session import NO_BROADCAST, settings

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
EDGE_CASE_LABELS = [
    (None, 1, 1),
    (1, 1, 0),
    (2, None, None),
    (6, 1, 0),
    (6, 1, 0),
    (6, 0, 1),
    (12345, 0, 1),
]


@pytest.mark.parametrize(
    ("job", "label", "accuracy"),
    [(jobs.quality_scores, "quality", 0.97), (jobs.toxicity_scores, "toxic", 0.94)],
)
def test_meets_holdout_accuracy_without_label_leakage(
    spark, small_dir, tmp_path, job, label, accuracy
):
    scores = job(spark, small_dir).toPandas().sort_values("doc_id", ignore_index=True)
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    holdout = scores[scores.held_out].merge(labels_df.toPandas())
    assert (holdout.predicted == holdout[label]).mean() >= accuracy
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )

    flipped_label = F.when(
        F.col("doc_id").isin(holdout.doc_id.tolist()), 1 - F.col(label)
    ).otherwise(F.col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = job(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    assert rerun_scores.score.tolist() == pytest.approx(scores.score.tolist(), abs=1e-6)


def test_mlp_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).uniform(-1, 1, (3000, 2))
    targets = (inputs[:, 0] * inputs[:, 1] > 0).astype(float)
    network = train_mlp(inputs[:2000], targets[:2000], seed=0)
    assert ((network.logits(inputs[2000:]) > 0) == targets[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.08)


def test_class_prior_prevents_treating_unlabeled_positives_as_negatives():
    # Marker 0 occurs in every toxic document (30% of the corpus) and no others. Marker 1 occurs in half of each class.
    patterns = np.array([[48, 0], [48, 48], [0, 0], [0, 48]])
    positives, unlabeled = (
        PatternMatrix(*np.nonzero(dense), dense[dense > 0], np.array(proportions))
        for dense, proportions in (
            (patterns[:2], [0.5, 0.5]),
            (patterns, [0.15, 0.15, 0.35, 0.35]),
        )
    )
    weights, bias = minimize_pu_risk([positives], unlabeled, 2, 0.3, 1e-4)
    assert (patterns / 16 @ weights + bias > 0).tolist() == [True, True, False, False]


def test_quality_scores_edge_cases_and_does_not_truncate_long_texts(spark):
    def generate_low_quality_text(seed, num_words):
        return generate_text(seed, num_words).upper().replace(" ", "!! ")

    synthetic_rows = [
        (
            100 + n,
            generate_low_quality_text(n, 80) if n % 4 == 0 else generate_text(n, 80),
            "a",
        )
        for n in range(80)
    ]
    labels_df = frame(
        spark,
        [(100 + n, int(n % 4 > 0), 0) for n in range(60)] + EDGE_CASE_LABELS,
        LABEL_SCHEMA,
    )
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *synthetic_rows,
                *EDGE_CASE_ROWS,
                (
                    99,
                    generate_text(0, 3000) + generate_low_quality_text(0, 30_000),
                    "a",
                ),
            ],
        ),
        "score",
    )
    rows = score_quality(
        docs_df, fit_quality(docs_df, labels_df, max_examples=50)
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(synthetic_rows) + len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [scores[100 + n] >= 0.5 for n in range(80)] == [
        n % 4 > 0 for n in range(80)
    ] and scores[99] < 0.5
    assert (
        scores[1] == scores[2] == scores[3]
        and len({row.score for row in rows if row.text == generate_text(6, 60)}) == 1
    )
    assert_conflicting_columns_preserved(rows)


def test_toxicity_learns_from_positive_labels_only_and_scores_edge_cases(spark):
    # "Snarf" and its variants are synthetic toxic terms.
    def generate_document_text(n):
        return generate_text(n, 60) + (
            f" Snarf{'aeiou'[n % 5]}, snarfs (snarf{n})!" if n % 4 == 0 else ""
        )

    synthetic_rows = [(100 + n, generate_document_text(n), "a") for n in range(200)]
    labels_df = frame(
        spark,
        [(100 + n, 1, 1) for n in range(0, 100, 4)] + EDGE_CASE_LABELS,
        LABEL_SCHEMA,
    )
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *synthetic_rows,
                *EDGE_CASE_ROWS,
                (99, generate_text(0, 20_000) + " snarfy" * 300, "a"),
            ],
        ),
        "score",
    )
    model = fit_toxicity(docs_df, labels_df, prior=0.25, max_examples=20)
    rows = score_toxicity(docs_df, model).collect()
    assert (
        "snarf*" in model.markers.terms
        and len(rows) == len(synthetic_rows) + len(EDGE_CASE_ROWS) + 1
    )
    assert {row.doc_id for row in rows if row.score >= 0.5} == {99, *range(100, 300, 4)}
    assert {row.score for row in rows if not row.text} == {
        min(row.score for row in rows)
    }
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize(
    ("fit", "score", "expected"),
    [(fit_quality, score_quality, 0.5), (fit_toxicity, score_toxicity, 0)],
)
def test_model_fit_on_empty_tables_rejects_no_documents(spark, fit, score, expected):
    model = fit(documents(spark, []), frame(spark, [], LABEL_SCHEMA))
    assert score(documents(spark, []), model).collect() == []
    assert {
        row.score for row in score(documents(spark, EDGE_CASE_ROWS), model).collect()
    } == {expected}


def test_empty_positive_documents_produce_no_markers(spark):
    assert not fit_toxicity(
        documents(spark, EDGE_CASE_ROWS[:4]),
        frame(spark, [(1, 0, 1), (2, 0, 1)], LABEL_SCHEMA),
    ).markers.terms


def test_markers_include_all_significant_terms_regardless_of_frequency_rank(spark):
    # Words starting with "q" are synthetic toxic terms. Three-byte words have no stems.
    toxic_terms = [
        f"q{first}{second}"
        for first in string.ascii_lowercase
        for second in string.ascii_lowercase
    ]
    common_text = " ".join(f"w{n}" for n in range(100_001))
    positive_rows = [
        (n, " ".join([str(n), common_text, *(toxic_terms if n < 11 else [])]), "a")
        for n in range(12)
    ]
    docs_df = documents(
        spark, positive_rows + [(n, "plain", "a") for n in range(12, 200)]
    )
    model = fit_toxicity(
        docs_df, frame(spark, [(n, 1, 1) for n in range(12)], LABEL_SCHEMA), prior=0.06
    )
    assert set(toxic_terms) <= set(model.markers.terms)
    empty_score, *toxic_scores = model.scores(pa.array(["", *toxic_terms]))
    assert min(toxic_scores) > empty_score


def test_driver_and_distributed_aggregation_of_unlabeled_patterns_match(
    spark, monkeypatch
):
    # "Snarf" is a synthetic toxic term. A few optimizer steps are enough to verify that the sums match.
    monkeypatch.setattr(toxicity, "_STEPS", 5)
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, 30 + n) + " snarf" * (n % 4 == 0) * (1 + n % 7), "a")
            for n in range(200)
        ],
    )
    labels_df = frame(spark, [(n, 1, 1) for n in range(0, 40, 4)], LABEL_SCHEMA)
    driver_model = fit_toxicity(docs_df, labels_df, prior=0.2)
    with settings(spark, NO_BROADCAST):
        distributed_model = fit_toxicity(docs_df, labels_df, prior=0.2, max_examples=10)
    assert (
        "snarf" in distributed_model.markers.terms
        and distributed_model.markers == driver_model.markers
    )
    assert [*distributed_model.weights, distributed_model.bias] == pytest.approx(
        [*driver_model.weights, driver_model.bias], abs=1e-9
    )
