"""Tests for the corpus pipeline, comparing each stage's output with its input."""

from collections import Counter

import pytest

import corpus_pipeline
from logitloom.sources.tables import write_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import frame

LABEL_SCHEMA = "doc_id long, quality int, toxic int"

JUNK = range(100, 130)
TOXIC = range(200, 240)
CLEAN = range(300, 500)
NEAR_COPIES = range(600, 620)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows. "Snarf" is a made-up toxic term."""
    rows = [(n, generate_text(n, 150).upper().replace(" ", "!! "), "a") for n in JUNK]
    rows += [(n, generate_text(n, 150) + " snarfs" * 5, "b") for n in TOXIC]
    rows += [
        (n, generate_text(n, 150), "hot" if n % 10 > 1 else "ab"[n % 2]) for n in CLEAN
    ]
    rows += [(n, generate_text(n - 300, 150) + " edited", "b") for n in NEAR_COPIES]
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n, _, _ in rows[::2]]
    data_dir = str(tmp_path_factory.mktemp("pipeline"))
    frame(spark, labels, LABEL_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    edge_cases = [
        (doc_id, text, "hot" if len(text or "") > 10_000 else source)
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + edge_cases), "score", "slot", "block"
    )
    results = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = write_table(stage(spark, docs_df, data_dir), f"{data_dir}/{name}")
        results[name] = docs_df.collect()
    return results


def dropped(before, after):
    return Counter(row.doc_id for row in before) - Counter(row.doc_id for row in after)


def test_filters_drop_only_low_quality_and_toxic_documents(stages):
    assert (
        set(JUNK) <= set(dropped(stages["input"], stages["quality"])) <= {*JUNK, 4, -9}
    )
    assert set(dropped(stages["quality"], stages["toxicity"])) == set(TOXIC)


def test_deduplication_keeps_one_document_per_group(stages):
    assert dropped(stages["toxicity"], stages["near_duplicates"]) == Counter(
        [6, 7, *NEAR_COPIES]
    )


def test_mixing_downsamples_dominant_source(stages):
    before, after = (
        Counter(row.source for row in stages[name])
        for name in ("near_duplicates", "mixing")
    )
    assert after["hot"] < 0.4 * before["hot"] and after["a"] > 0.8 * before["a"]


def test_all_retained_documents_are_packed(stages):
    first_pieces = [piece for piece in stages["packing"] if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        row.doc_id for row in stages["mixing"]
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_rows_pass_through_unchanged(stages, name):
    assert stages[name][0].__fields__ == stages["input"][0].__fields__
    assert Counter(stages[name]) <= Counter(stages["input"])
    assert_conflicting_columns_preserved(stages[name])


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
