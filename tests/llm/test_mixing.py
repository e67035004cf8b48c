"""Tests for source mixing against a reference earliest-deadline-first scheduler."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from logitloom.llm import jobs, mixing
from logitloom.llm.mixing import mix_by_quota, mix_sources, compute_source_quotas
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support.session import assert_no_python_or_cross_join


def make_documents_by_source(spark, sizes, text="x" * 400):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(doc_id, text, name) for doc_id, name in enumerate(sources)]
    )


def earliest_deadline_first(weights, block_counts):
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    served, schedule = Counter(), []
    while True:
        released = [
            name
            for name in shares
            if math.floor(served[name] / shares[name]) <= len(schedule)
        ]
        name = min(
            released,
            key=lambda name: (math.ceil((served[name] + 1) / shares[name]), name),
        )
        if served[name] == block_counts[name]:
            return schedule
        schedule.append((len(schedule), name, served[name]))
        served[name] += 1


def assert_fair_schedule(rows):
    rows_by_slot = {row.slot: row for row in rows if row.slot is not None}
    shares = {row.source: row.share for row in rows}
    served = Counter()
    assert rows_by_slot and sorted(rows_by_slot) == list(range(len(rows_by_slot)))
    for slot, row in sorted(rows_by_slot.items()):
        served[row.source] += 1
        assert row.release <= slot < row.deadline
        assert all(
            abs(served[name] - share * (slot + 1)) < 1 for name, share in shares.items()
        )


def test_slots_match_earliest_deadline_first_schedule(spark):
    # With these weights, sorting by deadline alone would let the highest-weight source run two blocks ahead.
    weights = {"a": 13, "b": 1, "c": 1, "d": 1, "e": 1, "f": 2}
    sizes = {"a": 1201, "b": 100, "c": 700, "d": 90, "e": 95, "f": 400}
    docs_df = make_documents_by_source(spark, sizes | {"unweighted": 5})
    mixed_df = mix_sources(docs_df, weights | {"absent": 7}, block_size=3)
    rows = sorted(mixed_df.collect())
    blocks = Counter(
        (row.slot, row.source, row.block) for row in rows if row.slot is not None
    )
    assert sorted(blocks) == earliest_deadline_first(
        weights, {name: math.ceil(n / 3) for name, n in sizes.items()}
    )
    assert set(blocks.values()) == {3} and len(rows) == sum(sizes.values()) + 5
    assert_fair_schedule(rows)
    assert_no_python_or_cross_join(mixed_df)
    assert (
        sorted(mix_sources(docs_df.repartition(5), weights, block_size=3).collect())
        == rows
    )


def kept(rows):
    return Counter(row.source for row in rows if row.slot is not None)


def test_quotas_cap_large_sources_at_mean_and_preserve_small_sources(
    spark, either_join
):
    small_sources = {f"tiny{n}": 1 for n in range(30)}
    docs_df = make_documents_by_source(
        spark, {"hot": 280, "b": 60, "c": 20, None: 10} | small_sources
    )
    mixed_df = mix_by_quota(docs_df, compute_source_quotas(docs_df))
    rows = mixed_df.collect()
    assert (
        kept(rows) == {"hot": 12, "b": 12, "c": 12, None: 10} | small_sources
        and len(rows) == 400
    )
    assert_fair_schedule(rows)
    assert_no_python_or_cross_join(mixed_df)


def test_sources_with_share_below_one_thousandth_keep_their_quota(spark, tmp_path):
    docs_df = make_documents_by_source(
        spark, {"a": 3000, "b": 2000, "rare": 2, "": 3, None: 1}, text="x"
    )
    docs_df.union(
        make_documents_by_source(spark, {"books": 12}, text="x" * 5000)
    ).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.source_mix(spark, str(tmp_path)).collect()
    assert kept(rows) == {"a": 3000, "b": 2000, "rare": 2, "": 3, None: 1, "books": 2}
    assert_fair_schedule(rows)


@pytest.mark.parametrize(
    "counts", [(1, 2, 3, 5, 11, 97, 401), (1, 4, 6, 7, 9, 50, 51, 53, 59, 64, 120, 333)]
)
def test_segmented_schedule_matches_global_earliest_deadline_order(
    spark, monkeypatch, counts
):
    monkeypatch.setattr(mixing, "_STRETCH_SLOTS", 1)
    sizes = {f"s{count:03}": count for count in counts}
    docs_df = make_documents_by_source(spark, sizes)
    rows = mix_by_quota(
        docs_df, compute_source_quotas(docs_df, ceiling=100), block_size=1
    ).collect()
    assert sorted(
        (row.slot, row.source, row.block) for row in rows
    ) == earliest_deadline_first(sizes, sizes)


def test_long_tail_sources_count_towards_mean_and_are_not_downsampled(spark):
    long_tail = {f"small{n}": 1 for n in range(2000)}
    quotas_df = compute_source_quotas(
        make_documents_by_source(spark, {"hot": 4003} | long_tail, text="x")
    )
    assert {row.name: row.allowed for row in quotas_df.collect()} == {
        "hot": 3
    } | long_tail


def test_job_schedule_is_fair_at_every_prefix(spark, small_dir):
    rows = jobs.source_mix(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert_fair_schedule(rows)


def test_mix_sources_preserves_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "slot")
    rows = mix_sources(docs_df, {"a": 3, "b": 2, None: 1}, block_size=1).collect()
    assert Counter(row[:3] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert_fair_schedule(rows)
    assert_conflicting_columns_preserved(rows)
    assert mix_sources(docs_df.limit(0), {}).collect() == []


def test_mix_by_quota_preserves_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "slot", "name")
    rows = mix_by_quota(docs_df, compute_source_quotas(docs_df), block_size=1).collect()
    assert Counter(row[:3] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert_fair_schedule(rows)
    assert_conflicting_columns_preserved(rows)
    assert (
        mix_by_quota(
            docs_df.limit(0), compute_source_quotas(docs_df.limit(0))
        ).collect()
        == []
    )


@pytest.mark.parametrize("weights", [{"a": 0.5}, {"a": -1}, {"a": 10**6}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights must"):
        mix_sources(documents(spark, []), weights)
