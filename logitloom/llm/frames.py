"""DataFrame helpers for passing input columns through an operator and sizing partitions."""

import math
import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logitloom.plans.sizing import get_input_file_bytes

ROW_COLUMN = "row"

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2 * 2**20

_MIN_TASK_BYTES = 256 * 2**10
_SMALL_FILE_BYTES_PER_CORE = 4 * 2**20


def nest_columns(frame: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in the struct ``row`` to avoid name collisions, and add the temporary columns."""
    return frame.select(
        F.struct("*").alias(ROW_COLUMN),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unnest_columns(frame: DataFrame, *added_columns: str) -> DataFrame:
    """Select the nested columns followed by ``added_columns``, which replace any with the same name."""
    added_names = {name.lower() for name in added_columns}
    passthrough_columns = [
        name
        for name in frame.schema[ROW_COLUMN].dataType.names
        if name.lower() not in added_names
    ]
    return frame.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in passthrough_columns),
        *added_columns,
    )


def content_hash(frame: DataFrame, seed: int) -> Column:
    """Return a seeded 64-bit hash of all columns in a row."""
    hash_inputs = []
    for field in frame.schema:
        value = F.col(f"`{field.name}`")
        is_hashable = not any(
            type_name in field.dataType.simpleString()
            for type_name in ("map<", "variant")
        )
        hash_inputs += [value.isNull(), value if is_hashable else value.cast("string")]
    return F.xxhash64(F.lit(seed), *hash_inputs)


def estimate_num_tasks(
    spark: SparkSession, size_bytes: int, max_task_bytes: int
) -> int:
    """Return a task count that keeps each task within ``max_task_bytes`` and uses every core if data size allows."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / _MIN_TASK_BYTES)
    )
    return max(1, useful_parallelism, math.ceil(size_bytes / max_task_bytes))


def repartition_small_input(frame: DataFrame) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work. Larger inputs are returned unchanged."""
    spark = frame.sparkSession
    size_bytes = get_input_file_bytes(frame)
    if (
        size_bytes is None
        or size_bytes
        > _SMALL_FILE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    ):
        return frame
    return frame.repartition(
        estimate_num_tasks(spark, size_bytes, _SMALL_FILE_BYTES_PER_CORE)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. With documents, each task would hold several copies of up to 64 MB off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _MAX_BATCH_BYTES)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its class definition, which may not be installed on executors."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def require(condition: bool, message: str) -> None:
    """Raise ``ValueError`` if ``condition`` is false, to fail fast on invalid arguments."""
    if not condition:
        raise ValueError(message)
