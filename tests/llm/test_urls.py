"""Tests for URL rules against reference SQL, and trust propagation against a linear solver. All URLs are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logitloom.llm import jobs, jobs_sql
from logitloom.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_host_graph,
    compute_trust_scores,
    classify_pages,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    run_sql,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_table
from tests.support.frames import frame, collect_sorted

SCHEMA = "page_id long, url string, html string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/a?b#c",
    "http://example.org/ES/",
    "http://notexample.org/en/1",
    "http://example.org/en/12#x?y",
    "http://example.org:80/es/",
    "http://com/fr/\nx",
    "http://É.example.com/de/http://example.org/",
    "http://example.com/" + "x" * 100_000,
]


@pytest.fixture
def odd_urls_dir(spark, tmp_path):
    frame(
        spark, [(n, url, None) for n, url in enumerate(EDGE_CASE_URLS)], SCHEMA
    ).write.parquet(f"{tmp_path}/pages.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("folder", ["small_dir", "odd_urls_dir"])
def test_longest_matching_rule_takes_precedence(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    verdicts_df = jobs.url_verdicts(spark, data_dir).drop("trust", "distrust")
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert_same_table(
        rule_verdicts_df.toArrow(), run_sql(jobs_sql.URL_RULE_VERDICTS, data_dir)
    )


def test_host_graph_includes_only_anchors_to_other_hosts(spark):
    html = """<A class="x" HREF='HTTPS://B.test/p'> <a href=//c.test> <a href="/own"> <a href="http://a.test/">
        <link href="http://d.test"> <a data-href="http://e.test"> http://f.test <a href="https://b.test?again">"""
    pages_df = frame(
        spark, [(1, "http://a.test/", "<p>" * 100_000 + html), (2, None, html)], SCHEMA
    )
    assert collect_sorted(build_host_graph(pages_df)) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
    ]


def test_trust_scores_solve_pagerank_equations(spark, either_join):
    rng = random.Random(4)
    num_hosts = 20
    damping = 0.4
    edges = {
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(45)
    }
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges, strict=True))] = 1
    seeds = [("1", 1.0, 0.0), ("2", 0.5, 0.5), ("0", 0.0, 1.0)]
    scores = compute_trust_scores(
        frame(
            spark, [(str(a), str(b)) for a, b in edges], "host string, target string"
        ).coalesce(1),
        frame(spark, seeds, "host string, trust double, distrust double").coalesce(1),
        damping=damping,
        tolerance=0.005,
    ).collect()
    for score_index, links in ((1, adjacency), (2, adjacency.T)):
        seed_scores = np.zeros(num_hosts)
        actual = np.zeros(num_hosts)
        seed_scores[[int(seed[0]) for seed in seeds]] = [
            seed[score_index] for seed in seeds
        ]
        actual[[int(row.host) for row in scores]] = [row[score_index] for row in scores]
        transition_matrix = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T,
            (1 - damping) * seed_scores,
        )
        assert np.abs(actual - expected).sum() < 0.005


def test_distrust_blocks_upstream_hosts_unless_outweighed_by_trust(spark):
    links = {
        "good": ["vouched"],
        "spam": ["victim"],
        "fan": ["spam"],
        "vouched": ["spam"],
    }
    links |= {"far": ["fan"], "victim": []}
    rows = [
        (
            0,
            f"http://{host}.test/",
            "".join(f'<a href="//{dst}.test">' for dst in links[host]),
        )
        for host in links
    ]
    pages_df = frame(spark, rows, SCHEMA)
    verdicts_df = classify_pages(
        pages_df,
        [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "spam.test")],
        build_host_graph(pages_df),
    )
    assert {row.host for row in verdicts_df.collect() if row.verdict == BLOCK} == {
        "spam.test",
        "fan.test",
        "far.test",
    }


def test_unrelated_seed_hosts_do_not_affect_verdicts(spark):
    def collect_verdicts(rows):
        pages_df = frame(spark, rows, SCHEMA)
        verdicts_df = classify_pages(
            pages_df,
            [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "spam.test")],
            build_host_graph(pages_df),
        )
        return {
            row.host: (row.verdict, row.distrust)
            for row in verdicts_df.filter("page_id = 0").collect()
        }

    links = {"far": "fan", "fan": "spam", "spam": "spam"}
    chain = [
        (0, f"http://{host}.test/", f'<a href="//{dst}.test">')
        for host, dst in links.items()
    ]
    unrelated = [
        (1, f"http://h{n}.{kind}.test/", "")
        for kind in ("good", "spam")
        for n in range(1000)
    ]
    actual = collect_verdicts(chain + unrelated)
    assert actual == collect_verdicts(chain) and actual["far.test"] == (
        BLOCK,
        pytest.approx(0.15 * 0.85**2),
    )


def test_classifies_all_edge_case_rows(spark):
    pages_df = with_conflicting_columns(
        frame(spark, [(None, None, None), *[(1, "http://a.com/de/", "")] * 2], SCHEMA),
        "host",
        "fit",
    )
    rows = classify_pages(
        pages_df, jobs.URL_RULES, build_host_graph(pages_df)
    ).collect()
    assert sorted((row.host, row.verdict) for row in rows) == [
        ("", ALLOW),
        ("a.com", BLOCK),
        ("a.com", BLOCK),
    ]
    assert_conflicting_columns_preserved(rows)
    assert (
        classify_pages(
            pages_df.limit(0), [], build_host_graph(pages_df.limit(0))
        ).collect()
        == []
    )
