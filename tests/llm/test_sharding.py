"""Tests for the two-pass shuffle: Fisher-Yates correctness, shard balance and output completeness."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logitloom.llm import jobs
from logitloom.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support.frames import frame, collect_sorted
from tests.support.session import assert_no_python_or_cross_join


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in range(num_shards) for n in range(sizes[s])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


def test_fisher_yates_positions_match_sequential_swaps(spark):
    rng = random.Random(3)
    cases = [
        [rng.randint(0, step) for step in range(size)] for size in [*range(1, 40), 2000]
    ]
    cases += [[0] * 64, list(range(64)), [0, *range(64)]]
    df = frame(spark, [(draws,) for draws in cases], "draws array<long>")
    for draws, positions in df.select("draws", fisher_yates(F.col("draws"))).collect():
        items = list(range(len(draws)))
        for step, draw in enumerate(draws):
            items[step], items[draw] = items[draw], items[step]
        assert [items[position] for position in positions] == list(range(len(draws)))


def test_shuffle_is_random_reproducible_and_spreads_duplicates_across_shards(spark):
    df = spark.range(6001).withColumn(
        "text", F.greatest("id", F.lit(1999)).cast("string")
    )
    shuffled_df = shuffle_into_shards(df, 4, bucket_bytes=150_000)
    rows = sorted(shuffled_df.collect())
    assert_balanced_and_contiguous(rows, 4)
    assert_no_python_or_cross_join(shuffled_df)
    assert all(
        430 < count < 570
        for count in Counter(row.shard for row in rows[:2000]).values()
    )
    assert (
        abs(np.corrcoef([row.id for row in rows], [row.slot for row in rows])[0, 1])
        < 0.05
    )
    assert (
        sorted(
            shuffle_into_shards(df.repartition(3), 4, bucket_bytes=150_000).collect()
        )
        == rows
    )
    assert (
        sorted(shuffle_into_shards(df, 4, seed=1, bucket_bytes=150_000).collect())
        != rows
    )


def test_identical_rows_do_not_cause_bucket_skew(spark):
    df = spark.range(0, 6000, 1, 3).select(F.greatest("id", F.lit(1999)))
    rows = shuffle_into_shards(df, 4, bucket_bytes=150_000).collect()
    assert_balanced_and_contiguous(rows, 4)
    assert all(
        430 < count < 570
        for count in Counter(row.shard for row in rows if row[0] == 1999).values()
    )


def test_job_returns_manifest_of_written_shards(spark, tiny_dir, tmp_path):
    rows = jobs.shuffled_shards(spark, tiny_dir, f"{tmp_path}/shards").collect()
    assert_balanced_and_contiguous(rows, 40)
    input_rows = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], len(text := row["text"].encode()) + 16, zlib.crc32(text))
        for row in input_rows
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    files = sorted(tmp_path.glob("shards/shard=7/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(len(rows) // 40))


def test_writes_all_edge_case_rows(spark, tmp_path):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "slot"
    ).withColumn("tags", F.create_map(F.lit(1), F.lit(2)))
    rows = write_shards(docs_df, f"{tmp_path}/odd", 20).collect()
    assert Counter(row[:3] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert_balanced_and_contiguous(rows, 20)
    assert_conflicting_columns_preserved(rows)
    assert collect_sorted(write_shards(docs_df.limit(0), f"{tmp_path}/empty", 20)) == []
