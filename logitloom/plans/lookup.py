"""Left joins from a large DataFrame with skewed keys to a lookup table with one row per key.

Models and catalogs grow with the data, so they cannot always be broadcast. A plain shuffle join suffers
from skew: the intercept appears in every example, so all its rows would go to a single task.

Above the broadcast limit, the lookup rows are shuffled to the blocks that need them. Each block's
distinct join keys are joined with the table, and the matches are repartitioned by block for a final
partition-local join. Even the hottest key costs only one row per block, and the input rows stay in
their blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logitloom.plans.barrier import with_columns_no_pushdown
from logitloom.plans.blocks import (
    BLOCK_COL,
    ROW_KEY,
    Blocks,
    get_max_block_bytes,
    choose_block_count,
    partition_into_blocks,
)
from logitloom.plans.sizing import Sized, estimate_bytes, measure_size

# Maximum size of the rows in a block's hash table, as a multiple of the block limit. Excludes hash table overhead.
_HASH_TABLE_LIMIT_FACTOR = 2

# Approximate size growth when rows are expanded. A block's rows are sorted after expansion.
_TYPICAL_EXPANSION_FACTOR = 4

# Expands each row into the rows that carry the join keys, preserving the partitioning.
ExpandFn = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def lookup_join(
    rows: DataFrame,
    table: DataFrame | Sized,
    keys: Sequence[str],
    expand: ExpandFn = _identity,
) -> DataFrame:
    """Left join ``expand(rows)`` with the lookup table. No shuffle is needed if the table can be broadcast."""
    table = measure_size(table)
    if table.fits_broadcast:
        return _broadcast_join(expand(rows), table, keys)
    return partition_and_lookup(rows, table, keys, expand).drop(*ROW_KEY)


def partition_and_lookup(
    rows: DataFrame, table: DataFrame | Sized, keys: Sequence[str], expand: ExpandFn
) -> DataFrame:
    """Like :func:`lookup_join`, but the result can be grouped by ``ROW_KEY`` without a shuffle.

    Rows are repartitioned before expansion to keep the shuffle small.
    """
    table = measure_size(table)
    expansion_factor = (
        1 if expand is _identity or table.fits_broadcast else _TYPICAL_EXPANSION_FACTOR
    )
    blocks = partition_into_blocks(
        rows,
        choose_block_count(rows.sparkSession, expansion_factor * estimate_bytes(rows)),
    )
    if not table.fits_broadcast:
        blocks = blocks.transform(_ensure_exchange_reuse)
    return lookup_in_blocks(blocks.transform(expand), table, keys)


def distinct_block_keys(blocks: Blocks, keys: Sequence[str]) -> DataFrame:
    """Return the distinct join keys in each block."""
    return blocks.rows.select(BLOCK_COL, *keys).distinct()


def lookup_in_blocks(
    blocks: Blocks, table: Sized, keys: Sequence[str], block_keys: Sized | None = None
) -> DataFrame:
    """Left join the blocks with the lookup table, preserving their partitioning.

    A hash table cannot spill, so a shuffle hash join is used only if the measured size of the table, or of
    :func:`distinct_block_keys`, shows that a block's matches fit in memory. Otherwise a sort-merge join is used.
    """
    if table.fits_broadcast:
        return _broadcast_join(blocks.rows, table, keys)
    keys_df = (
        distinct_block_keys(blocks, keys) if block_keys is None else block_keys.frame
    )
    matches_df = keys_df.join(table.frame.hint("merge"), list(keys)).repartitionById(
        blocks.count, BLOCK_COL
    )
    use_hash_join = _estimate_block_lookup_bytes(
        blocks, block_keys, table
    ) <= _HASH_TABLE_LIMIT_FACTOR * get_max_block_bytes(blocks.rows.sparkSession)
    return blocks.rows.join(
        matches_df.hint("shuffle_hash" if use_hash_join else "merge"),
        [BLOCK_COL, *keys],
        "left",
    )


def _estimate_block_lookup_bytes(
    blocks: Blocks, block_keys: Sized | None, table: Sized
) -> float:
    """Estimate the size of one block's matches, assuming one average lookup row per key, capped at the table size."""
    if block_keys is None:
        return table.size_bytes
    total_match_bytes = (
        block_keys.size_bytes + block_keys.rows * table.size_bytes / max(table.rows, 1)
    )
    return min(table.size_bytes, total_match_bytes / blocks.count)


def _broadcast_join(rows: DataFrame, table: Sized, keys: Sequence[str]) -> DataFrame:
    return rows.join(F.broadcast(table.frame), list(keys), "left")


def _ensure_exchange_reuse(rows: DataFrame) -> DataFrame:
    """Make the distinct-key query and the final join reuse the same shuffle exchange.

    Spark reuses an exchange only if both consumers read the same columns and rows from it.
    """
    return with_columns_no_pushdown(
        rows, {name: F.col(name) for name in rows.columns if name != BLOCK_COL}
    )
