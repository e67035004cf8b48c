"""Source interleaving that maintains the target proportions in every prefix of the mix.

Each source is shuffled with a seed and split into blocks with equal document counts. The mix is a sequence of
slots, one block each. Under Pfair scheduling (Baruah et al. 1996), block k of a source with share w is released at
slot ``floor(k / w)`` and due before slot ``ceil((k + 1) / w)``. Each slot is assigned the released block with the
earliest deadline, so after t slots every source deviates from ``w * t`` by less than one block.

With integer weights the schedule is periodic, and the cycle length is their sum. One cycle is computed, and each
block's slot is derived from it arithmetically. A quota-based mix is a single cycle, so shares are not rounded.
A cycle is computed in independent segments, and documents are numbered in range partitions, so both a long mix and
a skewed source are distributed across many tasks. Only built-in Spark functions are used.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logitloom.functions.arrays import nested_literal, bind_once
from logitloom.functions.numbers import int_div, ceil_div
from logitloom.llm.columns import null_to_empty
from logitloom.llm.frames import (
    content_hash,
    require,
    estimate_num_tasks,
    unnest_columns,
    nest_columns,
)
from logitloom.plans.barrier import with_columns_no_pushdown
from logitloom.plans.checkpoints import checkpoint
from logitloom.plans.lookup import lookup_join
from logitloom.plans.ordering import with_prefix_sum
from logitloom.plans.sizing import (
    materialize,
    measure_size,
    create_report_df,
    estimate_row_bytes,
)

# Maximum sum of the weights. It bounds the number of weighted sources and the size of the broadcast schedule.
LONGEST_CYCLE = 10_000

# Integer weight per source. The None key groups all unlisted sources and documents with a null source.
SourceWeights = Mapping[str | None, int]

_TASK_BYTES = 32 * 2**20

# These control how a cycle's work is partitioned and never affect its order. A step evaluates one lane for one slot.
_STRETCH_SLOTS = 256
_TASK_STEPS = 2**22


def mix_sources(
    documents: DataFrame,
    weights: SourceWeights,
    *,
    block_size: int = 4,
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``share`` (its source's target), ``block``, ``release``, ``deadline`` and ``slot``.

    Order by ``slot`` to read the mix. It ends when the first source is exhausted, so nothing is repeated; a
    source's last block may be partial. The remaining documents are a uniform sample of their source and get a null
    ``slot``. Deadline ties are broken by ascending source name.

    A source with no weight has share 0 and no slots. Weights of sources with no documents are ignored. Duplicate
    rows count separately, nulls and texts of any length get no special handling, and empty input gives empty output.
    Other columns pass through; a column with the same name as an output column is overwritten.
    """
    require(block_size > 0, "block_size must be above 0")
    require(
        all(isinstance(parts, int) and parts >= 0 for parts in weights.values()),
        "weights must be whole numbers",
    )
    require(
        sum(weights.values()) <= LONGEST_CYCLE,
        f"weights must add up to at most {LONGEST_CYCLE}",
    )
    spark = documents.sparkSession
    source_names = sorted(
        name for name, parts in weights.items() if name is not None and parts
    )
    lane = F.coalesce(
        F.array_position(
            nested_literal(source_names, "array<string>"), F.col(source).cast("string")
        ),
        F.lit(0),
    )
    nested_df = nest_columns(
        documents,
        lane=lane.cast("int"),
        draw=content_hash(documents, seed),
        size=estimate_row_bytes(documents),
    )

    lane_stats = sorted(
        nested_df.groupBy("lane").agg(F.count("*"), F.sum("size")).collect()
    )
    parts = [0] * (len(source_names) + 1)
    lane_rows = []
    row_offset = 0
    for lane_id, row_count, _ in lane_stats:
        parts[lane_id] = weights.get(source_names[lane_id - 1] if lane_id else None, 0)
        lane_rows.append(
            (
                lane_id,
                parts[lane_id] or None,
                row_offset,
                math.ceil(row_count / block_size),
            )
        )
        row_offset += row_count
    cycle_length = sum(parts)
    lanes_df = create_report_df(
        spark, lane_rows, "lane int, parts long, first long, blocks long"
    )
    cycle_schedule_df = checkpoint(_build_cycle_schedule(spark, parts))
    end_slot = (
        _with_slot(
            lanes_df.withColumnRenamed("blocks", "block"),
            cycle_schedule_df,
            cycle_length,
        )
        .agg(F.min("slot"))
        .first()[0]
    )

    num_partitions = estimate_num_tasks(
        spark, sum(size for _, _, size in lane_stats), _TASK_BYTES
    )
    numbered_df = with_prefix_sum(
        nested_df.drop("size"), ["lane", "draw"], F.lit(1), "number", num_partitions
    )
    block = int_div(F.col("number") - F.col("first"), block_size)
    scheduled_df = _with_slot(
        numbered_df.join(F.broadcast(lanes_df), "lane").withColumn("block", block),
        cycle_schedule_df,
        cycle_length,
    )
    output_columns = {
        "share": F.coalesce(F.try_divide("parts", F.lit(cycle_length)), F.lit(0.0)),
        "block": F.col("block"),
        "release": _release_slot(F.col("block"), F.col("parts"), cycle_length),
        "deadline": _deadline_slot(F.col("block"), F.col("parts"), cycle_length),
        "slot": F.when(F.col("slot") < F.lit(end_slot), F.col("slot")),
    }
    return unnest_columns(scheduled_df.withColumns(output_columns), *output_columns)


def compute_source_quotas(
    documents: DataFrame,
    *,
    ceiling: float = 1.0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return each source's ``name``, row count (``rows``) and quota (``allowed``), without collecting the sources.

    Text size per source is capped at ``ceiling`` times the mean across sources. Above the cap, the quota is the cap
    divided by the source's mean document length, rounded to the nearest integer and at least 1. All other sources are
    kept in full, regardless of size or number. Null sources are grouped as one, and null text is treated as empty.
    """
    require(ceiling > 0, "ceiling must be above 0")
    by_source = documents.groupBy(F.col(source).cast("string").alias("name"))
    sizes_df = checkpoint(
        by_source.agg(
            F.count("*").alias("rows"),
            F.sum(F.octet_length(null_to_empty(text))).alias("size"),
        )
    )
    max_bytes = ceiling * (sizes_df.agg(F.sum("size") / F.count("*")).first()[0] or 0.0)
    capped_rows = F.greatest(
        F.round(F.col("rows") * max_bytes / F.col("size")).cast("long"), F.lit(1)
    )
    return sizes_df.select(
        "name",
        "rows",
        F.when(F.col("size") > max_bytes, capped_rows)
        .otherwise(F.col("rows"))
        .alias("allowed"),
    )


def mix_by_quota(
    documents: DataFrame,
    quotas: DataFrame,
    *,
    block_size: int = 4,
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Like :func:`mix_sources`, but assign a ``slot`` to exactly each source's quota of documents.

    ``quotas`` must come from :func:`compute_source_quotas` on the same documents. A source's ``share`` is its fraction
    of all allowed blocks. Documents over quota are a uniform sample and have null ``release``, ``deadline`` and ``slot``.

    Sources with the same block count share a lane, round-robin by name, which keeps each within its own deadlines.
    Deadline ties go to the lane with the smaller sources. One row per lane is collected, and n blocks produce fewer
    than ``sqrt(2 * n)`` lanes, regardless of the number of sources.
    """
    require(block_size > 0, "block_size must be above 0")
    spark = documents.sparkSession
    blocks = ceil_div(F.col("allowed"), block_size)
    sources = materialize(quotas.withColumns({"name": _key("name"), "blocks": blocks}))
    parts, lane_rows, source_offset = [], [], 0
    for lane_id, (block_count, source_count) in enumerate(
        sorted(sources.frame.groupBy("blocks").count().collect())
    ):
        parts.append(block_count * source_count)
        lane_rows.append((block_count, lane_id, source_count, source_offset))
        source_offset += source_count
    cycle_length = sum(parts)
    lanes_df = create_report_df(
        spark, lane_rows, "blocks long, lane int, members long, first_member long"
    )
    num_partitions = math.ceil((sources.size_bytes + 1) / _TASK_BYTES)
    source_offsets_df = checkpoint(
        with_prefix_sum(
            sources.frame, ["blocks", "name"], F.lit(1), "member", num_partitions
        )
    )
    source_offsets_df = with_prefix_sum(
        source_offsets_df, ["name"], F.col("rows"), "first", num_partitions
    ).join(F.broadcast(lanes_df), "blocks")

    nested_df = nest_columns(
        documents, name=_key(source), draw=content_hash(documents, seed)
    )
    num_partitions = estimate_num_tasks(
        spark, measure_size(documents).size_bytes, _TASK_BYTES
    )
    numbered_df = with_prefix_sum(
        nested_df, ["name", "draw"], F.lit(1), "number", num_partitions
    )
    index_in_source = F.col("number") - F.col("first")
    block = F.col("block")
    turn = F.when(
        index_in_source < F.col("allowed"),
        block * F.col("members") + F.col("member") - F.col("first_member"),
    )
    blocks_df = lookup_join(
        numbered_df, materialize(source_offsets_df), ["name"]
    ).withColumn("block", int_div(index_in_source, block_size))
    scheduled_df = lookup_join(
        blocks_df.withColumn("turn", turn),
        materialize(_build_cycle_schedule(spark, parts)),
        ["lane", "turn"],
    )
    output_columns = {
        "share": F.try_divide("blocks", F.lit(cycle_length)),
        "block": block,
        "release": F.when(
            F.isnotnull("turn"), _release_slot(block, F.col("blocks"), cycle_length)
        ),
        "deadline": F.when(
            F.isnotnull("turn"), _deadline_slot(block, F.col("blocks"), cycle_length)
        ),
        "slot": F.col("offset"),
    }
    return unnest_columns(scheduled_df.withColumns(output_columns), *output_columns)


def _key(source: str) -> Column:
    """Encode the source name as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _mul_div(
    value: Column,
    times: Column | int,
    divisor: Column | int,
    cycle_length: int,
    *,
    up: bool = False,
) -> Column:
    """Return the exact floor (or ceiling if ``up``) of ``value * times / divisor``.

    Very long cycles use decimal arithmetic because the product can overflow 64 bits.
    """
    product = value.cast("long" if cycle_length < 2**31 else "decimal(19,0)") * times
    return F.call_function(
        "div", product + divisor - 1 if up else product, F.lit(divisor).cast("long")
    )


def _release_slot(block: Column, parts: Column, cycle_length: int) -> Column:
    return _mul_div(block, cycle_length, parts, cycle_length)


def _deadline_slot(block: Column, parts: Column, cycle_length: int) -> Column:
    return _mul_div(block + 1, cycle_length, parts, cycle_length, up=True)


def _build_cycle_schedule(spark: SparkSession, parts: list[int]) -> DataFrame:
    """Return the slot ``offset`` assigned to each ``lane`` and ``turn`` within one cycle."""
    cycle_length = sum(parts)
    if not cycle_length:
        return create_report_df(spark, [], "lane int, turn long, offset long")
    lane_weights = nested_literal([weight or None for weight in parts], "array<bigint>")

    def assign_slot(state: Column, slot: Column) -> Column:
        def get_ready_block(turn: Column, lane: Column) -> Column:
            is_released = _release_slot(turn, lane_weights[lane], cycle_length) <= slot
            deadline = _deadline_slot(turn, lane_weights[lane], cycle_length)
            return F.when(
                is_released,
                F.struct(deadline.alias("due"), lane.alias("lane"), turn.alias("turn")),
            )

        def schedule_block(selected: Column) -> Column:
            served_counts = F.transform(
                state["served"],
                lambda count, lane: count + (lane == selected["lane"]).cast("long"),
            )
            return F.struct(
                served_counts.alias("served"),
                F.concat(state["order"], F.array(selected)).alias("order"),
            )

        return bind_once(
            F.array_min(F.transform(state["served"], get_ready_block)), schedule_block
        )

    initial_state = F.struct(
        "served",
        nested_literal([], "array<struct<due:bigint,lane:int,turn:bigint>>").alias(
            "order"
        ),
    )
    block_order = F.aggregate(
        F.sequence("start", F.col("end") - 1), initial_state, assign_slot
    )["order"]
    slots_df = _split_cycle_into_segments(spark, parts).select(
        "start", F.posexplode(block_order).alias("step", "block")
    )
    return slots_df.select(
        "block.lane", "block.turn", (F.col("start") + F.col("step")).alias("offset")
    )


def _split_cycle_into_segments(spark: SparkSession, parts: list[int]) -> DataFrame:
    """Return each cycle segment's ``start``, ``end`` and per-lane count of turns ``served`` before it.

    At a segment's start, all due blocks have been served and each lane has at most one more released. The *backlog*,
    the number of released blocks still pending, can be derived at any slot from the shares alone. Of the blocks
    released up to a given slot, the number still pending is bounded by the minimum backlog since then, and the pending
    ones are those with the latest deadlines. Each segment can therefore be scheduled independently of earlier ones.
    """
    cycle_length = sum(parts)
    segment_length = max(_STRETCH_SLOTS, len(parts))
    lane_weights = nested_literal(parts, "array<bigint>")
    start = F.col("start")
    num_partitions = math.ceil(cycle_length * len(parts) / _TASK_STEPS)
    num_partitions = min(
        max(num_partitions, spark.sparkContext.defaultParallelism),
        math.ceil(cycle_length / segment_length),
    )

    def compute_backlog(slot: Column) -> Column:
        return F.aggregate(
            lane_weights,
            -slot,
            lambda acc, weight: acc
            + _mul_div(slot, weight, cycle_length, cycle_length, up=True),
        )

    starts_df = spark.range(0, cycle_length, segment_length, num_partitions).toDF(
        "start"
    )
    lookback_slots = F.sequence(
        start, F.greatest(start - segment_length + 1, F.lit(0)), F.lit(-1)
    )
    lanes_df = with_columns_no_pushdown(
        starts_df, {"backlogs": F.transform(lookback_slots, compute_backlog)}
    )
    lanes_df = lanes_df.select("*", F.posexplode(lane_weights).alias("lane", "parts"))
    lanes_df = lanes_df.withColumn(
        "turn", _mul_div(start, F.col("parts"), cycle_length, cycle_length)
    )
    release = F.when(
        F.col("parts") > 0, _release_slot(F.col("turn"), F.col("parts"), cycle_length)
    ).otherwise(start)
    min_backlog = F.array_min(
        F.slice(
            "backlogs", 1, F.least(start - release, F.lit(segment_length)).cast("int")
        )
    )
    lanes_df = lanes_df.select(
        "start", "lane", "parts", "turn", min_backlog.alias("lowest")
    )
    max_pending = F.coalesce(
        F.min("lowest").over(Window.partitionBy("lane", "turn").orderBy("start")),
        F.lit(0),
    )
    deadline = F.when(
        F.col("parts") > 0, _deadline_slot(F.col("turn"), F.col("parts"), cycle_length)
    )
    lanes_df = lanes_df.select(
        "start",
        "lane",
        "turn",
        max_pending.cast("int").alias("room"),
        deadline.alias("due"),
    )

    def keep_latest_deadlines(acc: Column, block: Column) -> Column:
        return F.slice(
            F.sort_array(F.array_append(acc, block["rank"]), asc=False),
            1,
            block["room"],
        )

    def count_served(weight: Column, lane: Column) -> Column:
        return _mul_div(
            start, weight, cycle_length, cycle_length, up=True
        ) - F.array_contains("waiting", lane).cast("long")

    blocks = F.sort_array(
        F.collect_list(F.struct("room", F.struct("due", "lane").alias("rank")))
    )
    states_df = (
        lanes_df.repartition(num_partitions, "start")
        .groupBy("start")
        .agg(blocks.alias("blocks"))
    )
    pending_lanes = F.aggregate(
        "blocks",
        nested_literal([], "array<struct<due:bigint,lane:int>>"),
        keep_latest_deadlines,
    )["lane"]
    states_df = with_columns_no_pushdown(
        states_df,
        {
            "waiting": pending_lanes,
            "end": F.least(start + segment_length, F.lit(cycle_length)),
        },
    )
    return states_df.select(
        "start", "end", F.transform(lane_weights, count_served).alias("served")
    )


def _with_slot(
    blocks: DataFrame, cycle_schedule_df: DataFrame, cycle_length: int
) -> DataFrame:
    turns_df = blocks.withColumn("turn", F.col("block") % F.col("parts"))
    slot = int_div(F.col("block"), F.col("parts")) * cycle_length + F.col("offset")
    return turns_df.join(
        F.broadcast(cycle_schedule_df), ["lane", "turn"], "left"
    ).withColumn("slot", slot)
