"""DataFrame size measurement, so that broadcast and hash joins are requested only for data known to be small."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from logitloom.plans.checkpoints import checkpoint

BROADCAST_LIMIT_CONF = "spark.logitloom.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20

_TYPICAL_COMPRESSION_RATIO = 4
_ROW_OVERHEAD_BYTES = 32
_COLUMN_BYTES = 8
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)

# Writes a DataFrame to durable storage and returns a DataFrame over the stored rows.
SaveFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Sized:
    """A DataFrame with its measured row count and size in bytes."""

    frame: DataFrame
    rows: int
    size_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is within the broadcast limit. False if the session disables broadcast joins."""
        conf = self.frame.sparkSession.conf
        if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
            return False
        return self.size_bytes <= int(
            conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT))
        )

    def select(self, *columns: str) -> "Sized":
        """Select a subset of the columns. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.select(*columns))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates each row's size in a hash table, in bytes."""
    size = F.lit(_ROW_OVERHEAD_BYTES + _COLUMN_BYTES * len(df.columns)).cast("long")
    for column in df.schema:
        if not isinstance(column.dataType, _FIXED_WIDTH_TYPES):
            size += F.coalesce(F.octet_length(_cast_to_string(column)), F.lit(0))
    return size


def measure_size(table: DataFrame | Sized) -> Sized:
    """Measure a stored table's row count and size in one scan, unless it is already measured."""
    if isinstance(table, Sized):
        return table
    return Sized(table, **table.agg(*_size_metrics(table)).first().asDict())


def get_input_file_bytes(df: DataFrame) -> int | None:
    """Return the on-disk size of a DataFrame's input files, or None if any source is not file-based.

    The size comes from Spark's file listing, so no data is scanned.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    inputs = [leaves.apply(index) for index in range(leaves.size())]
    if not all(
        leaf.nodeName() == "LogicalRelation" and _is_file_source(leaf.relation())
        for leaf in inputs
    ):
        return None
    return sum(leaf.relation().sizeInBytes() for leaf in inputs)


def estimate_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size in bytes, without a scan if all its sources are files.

    The estimate is suitable for choosing a partition count, but is not an upper bound.
    """
    file_bytes = get_input_file_bytes(df)
    return (
        measure_size(df).size_bytes
        if file_bytes is None
        else file_bytes * _TYPICAL_COMPRESSION_RATIO
    )


def materialize(df: DataFrame, save: SaveFn = checkpoint) -> Sized:
    """Save a DataFrame and measure its size in the same pass."""
    size_obs = Observation()
    saved_df = save(df.observe(size_obs, *_size_metrics(df)))
    return Sized(saved_df, **size_obs.get)


def walk(df: DataFrame, *order_by: str) -> Iterator[Row]:
    """Iterate over sorted rows on the driver, fetching one partition at a time.

    Intended for control data, such as the days or models that a job processes.
    """
    return df.orderBy(*order_by).toLocalIterator()


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def _is_file_source(relation) -> bool:
    return relation.getClass().getSimpleName() == "HadoopFsRelation"


def _cast_to_string(column: StructField) -> Column:
    value = F.col(f"`{column.name}`")
    if (
        isinstance(column.dataType, ArrayType)
        and column.dataType.elementType == StringType()
    ):
        return F.concat_ws("", value)
    return value.cast("string")


def _size_metrics(df: DataFrame) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(estimate_row_bytes(df)), F.lit(0)).alias("size_bytes"),
    ]
