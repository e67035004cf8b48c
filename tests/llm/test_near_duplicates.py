"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from logitloom.llm import jobs, jobs_sql, prefix_join
from logitloom.llm.components import connected_components
from logitloom.llm.near_duplicates import NearDuplicates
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
from tests.support.frames import frame, collect_sorted
from tests.support.session import NO_BROADCAST, settings


def shingles(text, width):
    words = re.findall("[^ \t-\r]+", text.encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def smallest_reachable(nodes, edges):
    component_ids = {node: node for node in nodes}
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def make_borderline_texts():
    """Generate near-threshold variants, a chain of overlapping texts, texts sharing a passage, and very short texts."""
    rng = random.Random(5)
    base_words = generate_text(1, 60).split()
    chain_words = generate_text(2, 120).split()
    passage = generate_text(3, 40)
    texts = [
        " ".join(
            f"edit{rng.randrange(300)}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )
        for edit_positions in (
            rng.sample(range(60), rng.randint(1, 4)) for _ in range(220)
        )
    ]
    texts += [" ".join(chain_words[start : start + 50]) for start in range(0, 60, 3)]
    texts += [
        f"{passage} {generate_text(100 + num_words, num_words)}"
        for num_words in range(40)
    ]
    texts += [" ".join(rng.choices("abAB", k=rng.randint(1, 12))) for _ in range(80)]
    return rng.sample(sorted(set(texts)), len(set(texts)))


@pytest.mark.parametrize(
    ("width", "threshold", "session"), [(4, "0.85", {}), (3, "0.7", NO_BROADCAST)]
)
def test_links_and_classes_match_brute_force_with_small_blocks(
    spark, monkeypatch, width, threshold, session
):
    monkeypatch.setattr(prefix_join, "_BLOCK_TOKENS", 12 * prefix_join._LEAST_TOKENS)
    monkeypatch.setattr(prefix_join, "_FIRST_BREADTH", 3)
    texts = make_borderline_texts()
    sets = [shingles(text, width) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    min_similarity = Fraction(threshold)
    edges = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= min_similarity * len(sets[a] | sets[b])
    ]
    component_ids = smallest_reachable(range(len(texts)), edges)
    with settings(spark, session):
        dedup = NearDuplicates(
            make_numbered_documents(spark, texts),
            width=width,
            threshold=float(threshold),
            block_bytes=40_000,
        )
        assert sorted(row[:2] for row in dedup.links().collect()) == edges
        degrees = Counter(node for edge in edges for node in edge)
        assert sorted(dedup.link_counts().collect()) == [
            (n, degrees[n]) for n in range(len(texts))
        ]
        assert sorted(dedup.classes().collect()) == [
            (n, len(sets[n]), component_ids[n]) for n in range(len(texts))
        ]


def test_job_matches_reference_sql(spark, small_dir):
    classes = jobs.near_duplicate_classes(spark, small_dir).toArrow()
    assert_same_table(classes, run_sql(jobs_sql.NEAR_DUPLICATE_CLASSES, small_dir))


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    # Sharing four of five shingles exactly meets the threshold; three of four is below it.
    extra = [
        (10, "a b c d e f g h", None),
        (11, "a b c d e f g h i", None),
        (12, "a b c d e f g", None),
    ]
    extra += [
        (13, "WORD\n", None),
        (None, "word", None),
        (14, generate_text(5, 40_000) + " more", None),
    ]
    dedup = NearDuplicates(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS + extra), "keeps", "place"
        )
    )
    expected = [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
        (6, 6),
        (7, 6),
        (7, 7),
        (None, None),
        (None, None),
    ]
    expected += [
        (-9, -9),
        (2**62, 2**62),
        (10, 10),
        (11, 10),
        (12, 12),
        (13, 4),
        (None, 4),
        (14, 5),
    ]
    assert Counter(collect_sorted(dedup.classes().drop("n_shingles"))) == Counter(
        expected
    )
    rows = dedup.representatives().collect()
    assert Counter(row[:3] for row in rows) == Counter(
        [*EDGE_CASE_ROWS[:6], *EDGE_CASE_ROWS[8:], extra[0], extra[2]]
    )
    assert_conflicting_columns_preserved(rows)


def test_link_counts_include_exact_duplicates_and_are_zero_for_blank_texts(spark):
    texts = (
        ["a b c d e f g h"] * 3
        + ["A b c d e f g h"]
        + ["a b c d e f g h i"] * 2
        + [None, None, " ", " "]
    )
    rows = [*EDGE_CASE_ROWS, *((100 + i, text, None) for i, text in enumerate(texts))]
    sets = [shingles(text or "", 5) for _, text, _ in rows]
    counts = [
        (
            sum(5 * len(left & right) >= 4 * len(left | right) for right in sets) - 1
            if left
            else 0
        )
        for left in sets
    ]
    actual_df = NearDuplicates(
        with_conflicting_columns(documents(spark, rows), "links", "n_links")
    ).link_counts()
    assert Counter(collect_sorted(actual_df)) == Counter(
        (row[0], count) for row, count in zip(rows, counts, strict=True)
    )


def test_empty_input_returns_empty_results(spark):
    dedup = NearDuplicates(documents(spark, []))
    assert (
        dedup.classes().collect()
        == dedup.representatives().collect()
        == dedup.link_counts().collect()
        == []
    )


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = random.Random(6).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    component_ids = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(frame(spark, edges, "a long, b long")).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_connected_components_converges_on_path_requiring_many_iterations(spark):
    path = random.Random(7).sample(range(5000), 5000)
    actual = connected_components(
        frame(spark, list(pairwise(path)), "a long, b long")
    ).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 5000)]
