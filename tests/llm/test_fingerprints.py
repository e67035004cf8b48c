"""Tests for paragraph fingerprints against exact set operations."""

import random

import pytest
from pyspark.sql import functions as F

from logitloom.llm.fingerprints import (
    compare_versions,
    fingerprint,
    diff_fingerprints,
    paragraph_digests,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support.frames import frame
from tests.support.session import assert_no_python_or_cross_join, count_operators


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_decoding_recovers_exact_paragraph_diff_and_increases_width_only_when_needed(
    spark,
):
    rng = random.Random(1)
    pairs = [
        [rng.sample(range(2 * size + 1), size) for _ in "ab"]
        for size in [*range(40), 300, 3000]
    ]
    pairs.append([range(5000), range(1, 5001)])
    versions_df = frame(
        spark, [tuple(map(lines, pair)) for pair in pairs], "text string, new string"
    ).coalesce(1)
    diff_df = compare_versions(versions_df, ["new"])
    digest_exprs = (paragraph_digests(F.col(name)) for name in ("text", "new"))
    rows = diff_df.select("new_change", *digest_exprs).collect()
    for (old, new), (diff, old_digests, new_digests) in zip(pairs, rows, strict=True):
        assert diff.removed == sorted(set(old_digests) - set(new_digests))
        assert diff.added == sorted(set(new_digests) - set(old_digests))
        assert diff.likeness == pytest.approx(
            len({*old} & {*new}) / len({*old, *new}) if old else 1
        )
    assert rows[-2].new_change.width > 1000 and rows[-1].new_change.width == 8
    assert_no_python_or_cross_join(diff_df)
    assert count_operators(diff_df, "Exchange") == 0


def test_compares_stored_fingerprints_without_source_text(spark):
    versions = [
        (lines(range(99)), lines(new)) for new in (range(1, 99), range(50, 150))
    ] + [(None, "")]
    versions_df = frame(spark, versions, "old string, new string")
    fingerprints_df = versions_df.select(
        *(fingerprint(F.col(name)).alias(name) for name in versions_df.columns)
    )
    diff_df = fingerprints_df.select(
        *(diff_fingerprints(F.col("old"), new) for new in (F.col("new"), F.lit("9:")))
    )
    (small_diff, width_mismatch_diff), (over_capacity_diff, _), (empty_diff, _) = (
        diff_df.collect()
    )
    assert (len(small_diff.removed), small_diff.added, small_diff.likeness) == (
        1,
        [],
        pytest.approx(98 / 99),
    )
    assert (
        over_capacity_diff is None
        and width_mismatch_diff is None
        and empty_diff.likeness == 1
    )


def test_fingerprints_cover_edge_cases_and_match_for_identical_texts(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "Fingerprint"
    ).withColumn("new", F.lit(None).cast("string"))
    diff_df = compare_versions(docs_df, ["new"])
    rows = diff_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and "Fingerprint" not in diff_df.columns
    assert len({(row.text, row.fingerprint) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert {row.fingerprint for row in rows if not row.text} == {"8:"}
    assert all(row.new_change.likeness == (0 if row.text else 1) for row in rows)
    assert_conflicting_columns_preserved(rows)
    assert compare_versions(docs_df.limit(0), ["new"]).collect() == []
