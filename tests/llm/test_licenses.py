"""Tests for license scanning against reference SQL and hand-written notices."""

import random

import pytest

from logitloom.llm import jobs, jobs_sql
from logitloom.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from logitloom.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    make_numbered_documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_table
from tests.support.session import assert_no_python_or_cross_join


@pytest.fixture
def phrases_dir(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "cc",
        "CC by",
        "BY",
        "general public",
        "License",
        "all",
        "rights reserved",
        "é",
        "ｃｃ",
        "LİCENSE",
    ]
    texts = [
        "".join(
            fragment + rng.choice(" -_\n\xa0")
            for fragment in rng.choices(fragments, k=n)
        )
        for n in range(80)
    ]
    texts += [
        None,
        "cc",
        "by cc",
        "cc by " * 3000,
        generate_text(1, 30_000) + " All Rights Reserved",
    ]
    make_numbered_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("folder", ["small_dir", "phrases_dir"])
def test_detects_base_phrases_at_any_position(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scanned_df = jobs.license_scan(spark, data_dir)
    result = scanned_df.toArrow()
    assert_same_table(
        result.drop_columns(["labels", "score"]),
        run_sql(jobs_sql.BASE_LICENSE_PHRASES, data_dir),
    )
    for row in result.to_pylist():
        assert {*row["base_labels"].split(","), ""} <= {*row["labels"].split(","), ""}
        assert 0.6 <= row["score"] <= 1 if row["labels"] else row["score"] == 0
    assert_no_python_or_cross_join(scanned_df)


def test_every_template_matches_its_own_text(spark):
    rows = scan_licenses(
        make_numbered_documents(
            spark, [f"one two {template.text} three" for template in NOTICE_TEMPLATES]
        )
    ).collect()
    assert all(
        (2, NOTICE_TEMPLATES[row.doc_id].label, 1.0) in row.notices for row in rows
    )


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    # A synthetic license.
    template = LicenseTemplate(
        "tea",
        "anyone may brew this recipe provided that one cup is shared",
        ("one cup",),
    )
    texts = [
        "anyone may freely brew this recipe provided that one cup is shared",
        "brew this recipe provided that one cup is shared",
        "anyone may brew this recipe provided that cup one is shared",
        "shared is one cup that provided recipe this brew may anyone",
        "one cup",
    ]
    rows = sorted(
        scan_licenses(make_numbered_documents(spark, texts), [template]).collect()
    )
    assert [len(row.notices) for row in rows] == [1, 1, 0, 0, 0]
    assert rows[0].notices[0].score == 1 > rows[1].notices[0].score > 0.6


def test_scans_every_edge_case_row(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "notices")
    rows = scan_licenses(docs_df).collect()
    assert sorted(row.n_words for row in rows) == [
        0,
        0,
        0,
        0,
        1,
        1,
        6,
        30,
        30,
        60,
        60,
        60,
        40_000,
    ]
    assert all(row.notices == [] for row in rows)
    assert_conflicting_columns_preserved(rows)
    assert scan_licenses(docs_df.limit(0)).collect() == []
