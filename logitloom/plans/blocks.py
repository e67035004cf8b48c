"""Round-robin partitioning into evenly sized blocks, one block per partition.

Rows are assigned by position rather than by value, so hot keys and duplicate rows cannot cause skew.
Spark knows that the data is partitioned by block, so grouping or joining within blocks needs no shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    DataType,
    MapType,
    StructType,
    VariantType,
)

SERIAL_COL = "_serial"
BLOCK_COL = "_block"

# Identifies one partitioned input row and all rows exploded from it.
ROW_KEY = (SERIAL_COL, BLOCK_COL)

MAX_BLOCK_BYTES_CONF = "spark.logitloom.blockBytes"
DEFAULT_MAX_BLOCK_BYTES = 128 * 2**20
_MIN_BLOCK_BYTES = 128 * 2**10

# Assign consecutive rows in runs, so a task writes a few large shuffle chunks instead of a tiny one per partition.
_RUN_LENGTH = 256

# The number of low bits in a serial number that hold the row's position. The high bits hold the partition ID.
_POSITION_BITS = 33


@dataclass(frozen=True)
class Blocks:
    """A DataFrame split into ``count`` partitions, with the :data:`ROW_KEY` columns."""

    rows: DataFrame
    count: int

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Blocks":
        """Apply a transformation, which must preserve the partitioning."""
        return Blocks(func(self.rows), self.count)


def get_max_block_bytes(spark: SparkSession) -> int:
    """Return the configured maximum block size in bytes."""
    return int(spark.conf.get(MAX_BLOCK_BYTES_CONF, str(DEFAULT_MAX_BLOCK_BYTES)))


def choose_block_count(spark: SparkSession, size_bytes: int) -> int:
    """Choose one block per core, more if blocks would exceed the size limit, fewer if too small to justify a task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / _MIN_BLOCK_BYTES)
    )
    return max(1, parallelism, math.ceil(size_bytes / get_max_block_bytes(spark)))


def with_serial_number(df: DataFrame) -> DataFrame:
    """Add a unique serial number to every row, including duplicates.

    Each partition is first sorted by all columns, so a task retried after executor loss assigns
    the same numbers regardless of input order.
    """
    sort_cols = [
        F.col(c.name) if _is_sortable(c.dataType) else F.col(c.name).cast("string")
        for c in df.schema
    ]
    return df.sortWithinPartitions(*sort_cols).withColumn(
        SERIAL_COL, F.monotonically_increasing_id()
    )


def round_robin(num_buckets: int, run_length: int = 1) -> Column:
    """Return a round-robin bucket ID for rows from :func:`with_serial_number`, with a per-partition start offset."""
    offset = F.hash(F.shiftright(SERIAL_COL, _POSITION_BITS))
    bucket_id = F.pmod(
        offset + F.expr(f"{SERIAL_COL} div {run_length}"), F.lit(num_buckets)
    ).cast("int")
    # The ID is never null. Marking it non-nullable stops joins from adding a null check to only one shuffle reader.
    return F.coalesce(bucket_id, F.lit(0))


def partition_into_blocks(df: DataFrame, num_blocks: int) -> Blocks:
    """Repartition the rows into ``num_blocks`` blocks with one shuffle.

    Put the column that determines downstream join keys first. Rows with the same value in it then share runs,
    which roughly halves the compressed shuffle size and leaves fewer distinct keys per block.
    """
    assigned_df = with_serial_number(df).withColumn(
        BLOCK_COL, round_robin(num_blocks, _RUN_LENGTH)
    )
    return Blocks(assigned_df.repartitionById(num_blocks, BLOCK_COL), num_blocks)


def _is_sortable(data_type: DataType) -> bool:
    match data_type:
        case ArrayType():
            return _is_sortable(data_type.elementType)
        case StructType():
            return all(_is_sortable(field.dataType) for field in data_type)
        case _:
            return not isinstance(
                data_type, MapType | VariantType | CalendarIntervalType
            )
