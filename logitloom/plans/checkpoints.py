"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Matches a size estimate of 10^100 bytes or more in Spark's plan statistics.
_INFLATED_ESTIMATE_PATTERN = re.compile(r"sizeInBytes=[\d.]+E\+\d{3}")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="logitloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage so that a loop can run for any number of iterations."""
    get_checkpoint_dir(frame.sparkSession)
    return _reset_inflated_estimate(frame.checkpoint())


def _reset_inflated_estimate(df: DataFrame) -> DataFrame:
    """Reset a checkpointed DataFrame's size estimate to unknown if it is implausibly large.

    A checkpoint inherits its plan's estimate, and a join's estimate is the product of those of its inputs. When each
    iteration joins a table with one derived from it, the number of digits doubles every time, and after about twenty
    iterations query planning stalls on the multiplication.
    """
    spark, jdf = df.sparkSession, df._jdf
    if not _INFLATED_ESTIMATE_PATTERN.match(
        jdf.queryExecution().analyzed().stats().simpleString()
    ):
        return df
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )
