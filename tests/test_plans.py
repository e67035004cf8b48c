"""Scalability tests: balanced blocks, size-checked broadcasts, shuffle counts and deterministic recomputation."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from logitloom import Admission, Ftrl, fit, score
from logitloom.jobs import models, scoring
from logitloom.operators.example_set import CachedExamples
from logitloom.operators.examples import occurrences
from logitloom.operators.model_join import DEFAULT_TYPICAL_FIELD_COUNT
from logitloom.operators.updates import ModelSpec, run_training_step
from logitloom.plans import blocks, sizing
from logitloom.plans.checkpoints import checkpoint, get_checkpoint_dir
from logitloom.plans.lookup import distinct_block_keys, lookup_join
from logitloom.plans.ordering import with_prefix_sum
from tests.support import plain
from tests.support.frames import frame, collect_sorted, weights
from tests.support.session import (
    NO_BROADCAST,
    assert_no_python_or_cross_join,
    count_operators,
    plan_lines,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return 60,000 examples, a third of which are duplicates of a single row."""
    is_hot_key = F.col("id") % 3 == 0
    features = F.when(is_hot_key, "hot,1").otherwise(
        F.concat_ws(",", F.col("id") % 5000, F.col("id") % 7)
    )
    label = (F.col("id") % 6 == 1).cast("double")
    return spark.range(0, 60_000, 1, 4).select(
        features.alias("features"), label.alias("label")
    )


def run_training_passes(examples, num_passes):
    """Run the training passes and return the DataFrames they checkpointed, with lineage intact."""
    saved_dfs, state = [], None

    def record_and_checkpoint(df):
        saved_dfs.append(df)
        return checkpoint(df)

    with CachedExamples(examples, partitions=6) as cached:
        for _ in range(num_passes):
            state = run_training_step(
                cached, state, [ModelSpec(Ftrl())], save=record_and_checkpoint
            ).state
    return saved_dfs


def test_blocks_are_balanced_despite_duplicate_rows(skewed):
    partitioned_df = blocks.partition_into_blocks(skewed, 6).rows
    block_sizes = (
        partitioned_df.groupBy(blocks.BLOCK_COL, F.spark_partition_id())
        .count()
        .collect()
    )
    assert sorted(row[:2] for row in block_sizes) == [
        (block, block) for block in range(6)
    ]
    assert all(row["count"] == pytest.approx(10_000, rel=0.1) for row in block_sizes)


def test_hot_key_is_looked_up_once_per_block(skewed):
    keys_df = distinct_block_keys(
        blocks.partition_into_blocks(skewed, 6).transform(occurrences), ["feature"]
    )
    assert keys_df.groupBy("feature").count().agg(F.max("count")).first()[0] == 6


def test_serial_numbers_are_unique_and_independent_of_input_order(spark):
    rows = [("a", None), (None, "a"), ("a", "b"), ("a", "b"), ("b", "a"), (None, None)]
    df, reversed_df = (
        frame(spark, data, "x string, y string").coalesce(1)
        for data in (rows, rows[::-1])
    )
    assert collect_sorted(blocks.with_serial_number(df)) == collect_sorted(
        blocks.with_serial_number(reversed_df)
    )
    assert blocks.with_serial_number(df).select(
        blocks.SERIAL_COL
    ).distinct().count() == len(rows)


def test_block_count_scales_with_data_size(spark):
    cores = spark.sparkContext.defaultParallelism
    assert blocks.choose_block_count(spark, 0) == 1
    assert blocks.choose_block_count(spark, blocks.DEFAULT_MAX_BLOCK_BYTES) == cores
    assert (
        blocks.choose_block_count(spark, 100_000 * blocks.DEFAULT_MAX_BLOCK_BYTES)
        == 100_000
    )


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    keys_df = frame(spark, [("k",), ("missing",), (None,)], "key string")
    small_df, large_df = (
        frame(spark, [("k", text)], "key string, text string")
        for text in ("x", "x" * 2000)
    )
    with settings(spark, {sizing.BROADCAST_LIMIT_CONF: "1000"}):
        for lookup_df, expected_broadcasts in ((small_df, 1), (large_df, 0)):
            joined_df = lookup_join(keys_df, lookup_df, ["key"]).select(
                "key", F.substring("text", 1, 1)
            )
            assert collect_sorted(joined_df) == [
                ("k", "x"),
                ("missing", None),
                (None, None),
            ]
            assert (
                count_operators(joined_df, "BroadcastExchange") == expected_broadcasts
            )


def test_small_model_pass_has_one_shuffle_and_no_sort(skewed):
    _, second_pass, third_pass = run_training_passes(skewed, 3)
    assert [
        count_operators(second_pass, name)
        for name in ("Exchange", "BroadcastHashJoin", "Sort")
    ] == [1, 1, 0]
    assert_no_python_or_cross_join(second_pass)
    assert len(plan_lines(third_pass)) == len(plan_lines(second_pass))


def test_large_model_pass_shuffles_model_but_not_examples(spark, skewed):
    with settings(spark, NO_BROADCAST):
        _, second_pass = run_training_passes(skewed, 2)
    lines = plan_lines(second_pass)
    operators = [line.split(" ")[0] for line in lines]
    window_to_cache_ops = operators[
        operators.index("Window") : operators.index("InMemoryTableScan")
    ]
    assert "ShuffledHashJoin" in window_to_cache_ops
    assert not {"Exchange", "Sort"} & set(window_to_cache_ops)
    assert operators.count("Exchange") == 3 and "BroadcastExchange" not in operators


def test_training_uses_sort_merge_join_when_blocks_have_too_many_keys(spark, skewed):
    _, expected = run_training_passes(skewed, 2)
    with settings(spark, {**NO_BROADCAST, blocks.MAX_BLOCK_BYTES_CONF: "250"}):
        _, actual = run_training_passes(skewed, 2)
    assert [
        count_operators(actual, name)
        for name in ("Exchange", "ShuffledHashJoin", "SortMergeJoin")
    ] == [3, 0, 2]
    plain.assert_model_equal(actual, plain.collect_model(expected))


def test_typical_rows_are_scored_with_one_broadcast_and_no_shuffle(spark, small_dir):
    scored_df = scoring.weighted_log_loss(spark, small_dir)
    scored_df.collect()
    operators = [line.split(" ")[0] for line in plan_lines(scored_df)]
    assert not {"Exchange", "Sort", "HashAggregate"} & set(
        operators[: operators.index("FileScan")]
    )
    assert operators.count("ReusedExchange") >= DEFAULT_TYPICAL_FIELD_COUNT


def test_large_model_scoring_shuffles_examples_once(spark, skewed):
    with settings(spark, NO_BROADCAST):
        scored_df = score(skewed, weights(spark, {"bias": 1.0, "1#hot": 1.0})).filter(
            "label = 0"
        )
        assert sum(row.margin == 2.0 for row in scored_df.collect()) == 20_000
    assert [
        count_operators(scored_df, name)
        for name in ("Range", "Exchange", "ShuffledHashJoin")
    ] == [1, 4, 1]


def test_scoring_uses_sort_merge_join_when_model_may_not_fit_hash_table(spark):
    fields = F.transform(
        F.sequence(F.lit(1), F.lit(40)), lambda position: F.col("id") * 40 + position
    )
    unique_df = spark.range(0, 500, 1, 2).select(fields.alias("features"))
    model = checkpoint(
        occurrences(unique_df).select("feature", F.lit(1.0).alias("w")).distinct()
    )
    with settings(spark, {**NO_BROADCAST, blocks.MAX_BLOCK_BYTES_CONF: "100000"}):
        scored_df = score(unique_df, model)
        assert [row.margin for row in scored_df.collect()] == [41.0] * 500
    assert [
        count_operators(scored_df, name)
        for name in ("ShuffledHashJoin", "SortMergeJoin")
    ] == [0, 2]


def test_task_count_scales_with_file_size_without_scanning(
    spark, tmp_path, either_join
):
    task_counts = []
    for n_rows in (10_000, 40_000):
        spark.range(n_rows).select(
            F.hex(F.xxhash64("id")).alias("features")
        ).write.parquet(f"{tmp_path}/{n_rows}")
        unreadable_df = spark.read.parquet(f"{tmp_path}/{n_rows}").filter(
            F.isnull(F.raise_error("features"))
        )
        with settings(spark, {blocks.MAX_BLOCK_BYTES_CONF: "10000"}):
            plan = " ".join(
                plan_lines(score(unreadable_df, weights(spark, {"bias": 1.0})))
            )
        task_counts.append(
            int(re.search(r"shufflepartitionidpassthrough\(.*?, (\d+)\)", plan)[1])
        )
    assert task_counts[1] == pytest.approx(4 * task_counts[0], rel=0.1)


def test_results_do_not_depend_on_adaptive_execution_or_shuffle_reuse(spark, skewed):
    expected = plain.collect_model(fit(skewed, Ftrl(rounds=2)).model)
    with settings(
        spark,
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.exchange.reuse": "false",
        },
    ):
        plain.assert_model_equal(fit(skewed, Ftrl(rounds=2)).model, expected)
        assert (
            score(skewed, weights(spark, {"1#hot": 1.0}))
            .agg(F.sum("margin"))
            .first()[0]
            == 20_000
        )


@pytest.mark.parametrize("admission", [None, Admission({"1#": 0.1})])
def test_model_is_unchanged_after_losing_cache_and_shuffle_files(
    spark, skewed, either_join, admission
):
    # Sort by a random UUID so the row order changes on every recomputation.
    random_order_df = skewed.sortWithinPartitions(
        F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID"))
    )
    specs = [ModelSpec(Ftrl())]
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with CachedExamples(random_order_df, admission=admission, partitions=6) as cached:
        (cached_rdd,) = spark.sparkContext._jsc.getPersistentRDDs().values()
        first_state = run_training_step(cached, None, specs).state
        expected = plain.collect_model(
            run_training_step(cached, first_state, specs, 2).state.frame
        )

        spark_env.blockManager().master().removeRdd(cached_rdd.id(), True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        plain.assert_model_equal(
            run_training_step(cached, first_state, specs, 2).state.frame, expected
        )


def test_training_computes_its_input_once(spark, either_join):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counting_udf(row_id):
        call_count.add(1)
        return str(row_id % 3)

    fit(
        spark.range(50).select(
            F.lit(1.0).alias("label"), counting_udf("id").alias("features")
        ),
        Ftrl(rounds=2),
    )
    assert call_count.value == 50


def test_training_leaves_nothing_cached(spark, skewed, either_join):
    fit(skewed, Ftrl(rounds=2))
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_overlapping_runs_do_not_unpersist_each_others_cache(skewed):
    with CachedExamples(skewed) as outer_cache:
        fit(skewed, Ftrl(rounds=1))
        assert count_operators(outer_cache.vocabulary(), "InMemoryTableScan") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        lines = plan_lines(scoring.weighted_log_loss(spark, tiny_dir))
    scan = next(line for line in lines if "examples.parquet" in line)
    assert "ReadSchema: struct<row_id:bigint,label:double,features:string>" in scan
    assert "IsNotNull(features)" in scan and "LessThan(label,Infinity)" in scan


def test_small_model_lookup_does_not_shuffle(spark, tiny_dir):
    assert count_operators(scoring.state_lookup(spark, tiny_dir), "Exchange") == 0


@pytest.mark.parametrize(
    "job", [scoring.top_products_per_visitor, models.top_weights_per_field]
)
def test_top_k_applies_partial_limit_before_shuffle(spark, tiny_dir, job):
    assert any(
        line.startswith("WindowGroupLimit") and "Partial" in line
        for line in plan_lines(job(spark, tiny_dir))
    )


def test_prefix_sum_is_exact_and_splits_hot_key_across_partitions(skewed):
    prefix_sum_df = with_prefix_sum(
        skewed, ["features", "label"], F.lit(2), "before", 10
    )
    rows = sorted(
        prefix_sum_df.select(
            "before", "features", "label", F.spark_partition_id()
        ).collect()
    )
    assert [row.before for row in rows] == list(range(0, 120_000, 2))
    assert [row[1:3] for row in rows] == sorted(row[1:3] for row in rows)
    assert max(Counter(row[3] for row in rows).values()) < 12_000


def test_iterating_large_dataframe_yields_all_rows_in_order(spark):
    assert [row.id for row in sizing.walk(spark.range(120_000, 0, -1), "id")] == list(
        range(1, 120_001)
    )


def test_size_estimates_stay_bounded_across_repeated_model_merges(spark):
    specs, state = [ModelSpec(Ftrl())], None
    examples = frame(
        spark, [(1.0, "a,b"), (0.0, "a,c")], "label double, features string"
    )
    with CachedExamples(examples) as cached:
        for _ in range(12):
            state = run_training_step(cached, state, specs, keep_unseen=True).state
            assert (
                state.frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
                < 10**100
            )
    plain.assert_model_equal(
        state.frame, plain.collect_model(fit(examples, Ftrl(rounds=12)).model)
    )


def test_checkpoint_dir_is_read_from_session_config(spark, tmp_path):
    get_checkpoint_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": f"{tmp_path}/"}):
            assert get_checkpoint_dir(spark) == str(tmp_path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_stub = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark_stub)
