"""Shuffling a table of any size into training shards, in two passes.

The first pass scatters the records into memory-sized buckets by a seeded hash. The second puts each bucket
through a Fisher-Yates shuffle and writes it. The buckets end to end are a uniform random order of the whole table
(Sanders 1998), which is cut into shards whose row counts are at most one apart.

The records cross the network once, and only built-in functions are used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logitloom.functions.arrays import count_at_most, binary_search_steps, bind_once
from logitloom.functions.numbers import int_div, ceil_div
from logitloom.llm.frames import content_hash, require, unnest_columns, nest_columns
from logitloom.plans.checkpoints import checkpoint
from logitloom.plans.sizing import estimate_row_bytes
from logitloom.sources.tables import write_table

DEFAULT_BUCKET_BYTES = 64 * 2**20

# The memory that working out a bucket's order takes for each of its records.
_SHUFFLE_BYTES_PER_ROW = 200

# Records are counted by this many leading bits of their hash, so one scan serves any number of buckets.
_CELL_BITS = 26


def write_shards(
    records: DataFrame,
    path: str,
    shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = DEFAULT_BUCKET_BYTES
) -> DataFrame:
    """Write :func:`shuffle_into_shards` as a new Parquet table with a folder per shard, and return it as read back.

    A shard's files hold consecutive slots in ascending order.
    """
    shuffled = shuffle_into_shards(
        records, shards, seed=seed, bucket_bytes=bucket_bytes
    )
    return write_table(shuffled.sortWithinPartitions("shard", "slot"), path, ["shard"])


def shuffle_into_shards(
    records: DataFrame,
    shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = DEFAULT_BUCKET_BYTES
) -> DataFrame:
    """Add each record's ``shard`` and its ``slot`` there, gapless from 0.

    The hash covers all columns, so equal texts or a hot source scatter like other rows, and the result does not depend
    on how the input is partitioned. Rows that are equal in every column share a bucket, where each gets a slot of its
    own. Only if they would overfill it is the table stored once more, with each row's position mixed into its hash.

    Nulls and texts of any length are values like any other. With fewer rows than shards some shards stay empty, and
    an empty table gives no rows. Input columns named ``shard`` or ``slot`` are replaced.
    """
    require(shards > 0 and bucket_bytes > 0, "shards and bucket_bytes must be above 0")
    drawn = nest_columns(
        records,
        draw=content_hash(records, seed),
        size=estimate_row_bytes(records) + _SHUFFLE_BYTES_PER_ROW,
    )
    cells = _compute_cell_stats(drawn)
    if not cells.filter((F.col("rows") > 1) & (F.col("size") > bucket_bytes)).isEmpty():
        drawn = checkpoint(
            drawn.withColumn(
                "draw", F.xxhash64("draw", F.monotonically_increasing_id())
            )
        )
        cells = _compute_cell_stats(drawn)
    total, size = (
        value or 1 for value in cells.agg(F.sum("rows"), F.sum("size")).first()
    )
    buckets = max(min(shards, total), math.ceil(size / bucket_bytes))
    bucket = (
        F.shiftright(F.col("cell") * buckets, _CELL_BITS).cast("int").alias("bucket")
    )

    arrival = F.row_number().over(Window.partitionBy("bucket").orderBy("draw")) - 1
    addressed = drawn.select("row", "draw", _hash_cell()).select("row", "draw", bucket)
    scattered = addressed.repartitionById(buckets, "bucket").withColumn("item", arrival)
    positions = _compute_shuffled_positions(
        cells.groupBy(bucket).agg(F.sum("rows").alias("rows")), buckets, seed
    )
    # A task's hash table has one small entry per record of one bucket, so it is smaller than the bucket.
    placed = scattered.join(positions.hint("shuffle_hash"), ["bucket", "item"])

    sharded = placed.withColumn(
        "shard", int_div(F.col("position") * shards, total).cast("int")
    )
    slot = F.col("position") - ceil_div(F.col("shard").cast("long") * total, shards)
    return unnest_columns(sharded.withColumn("slot", slot), "shard", "slot")


def fisher_yates(draws: Column) -> Column:
    """Where each item ends up if step i swaps the items at i and at ``draws[i]``, which is at most i.

    Swapping in an immutable array would take quadratic time, so the items are traced instead. Step i puts item i
    at ``draws[i]``. It stays until a later step t draws that place and moves it to t, where the same may happen
    again. The next such step is found by binary search, and the chains are followed by pointer doubling.
    """

    def trace(drawn: Column, swaps: Column) -> Column:
        count = F.size(drawn).cast("long")

        def next_move(place: Column, after: Column) -> Column:
            following = (
                F.get(swaps, count_at_most(swaps, place * count + after))
                - place * count
            )
            return bind_once(
                following, lambda step: F.when(step < count, step.cast("int"))
            )

        hops = F.transform(
            drawn, lambda _, place: F.coalesce(next_move(place, place), place)
        )
        return F.aggregate(
            binary_search_steps(count),
            hops,
            lambda ends, _: F.transform(ends, lambda place: ends[place]),
            lambda ends: F.transform(
                drawn,
                lambda place, item: F.coalesce(
                    F.get(ends, next_move(place, item)), place
                ),
            ),
        )

    def swaps_by_place(drawn: Column) -> Column:
        return F.sort_array(
            F.transform(
                drawn, lambda place, step: place * F.size(drawn).cast("long") + step
            )
        )

    return bind_once(
        draws,
        lambda drawn: bind_once(
            swaps_by_place(drawn), lambda swaps: trace(drawn, swaps)
        ),
    )


def _hash_cell() -> Column:
    return F.shiftrightunsigned("draw", 64 - _CELL_BITS).alias("cell")


def _compute_cell_stats(drawn: DataFrame) -> DataFrame:
    return checkpoint(
        drawn.groupBy(_hash_cell()).agg(
            F.count("*").alias("rows"), F.sum("size").alias("size")
        )
    )


def _compute_shuffled_positions(sizes: DataFrame, buckets: int, seed: int) -> DataFrame:
    """For each ``bucket`` and ``item`` in it, the ``position`` in the whole order; one task per bucket."""
    before = F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows")
    draws = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1),
        lambda step: F.pmod(F.xxhash64(F.lit(seed), "bucket", step), step + 1),
    )
    return (
        sizes.withColumn("before", before)
        .repartitionById(buckets, "bucket")
        .select(
            "bucket", "before", F.posexplode(fisher_yates(draws)).alias("item", "place")
        )
        .select("bucket", "item", (F.col("before") + F.col("place")).alias("position"))
    )
