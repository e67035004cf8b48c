"""Persist bucket edges so that scoring bucketizes values exactly as training did."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from logitloom.plans.sizing import create_report_df, walk
from logitloom.sources.tables import write_table

_SCHEMA = "bucket int, lowest_value double"


def write_edges(spark: SparkSession, edges: Sequence[float], path: str) -> None:
    """Write the lower bound of every bucket except the first to a new table."""
    write_table(create_report_df(spark, list(enumerate(edges, start=1)), _SCHEMA), path)


def read_edges(spark: SparkSession, path: str) -> list[float]:
    """Return the stored edges in ascending order, for use with ``bucketize``."""
    return [
        row.lowest_value
        for row in walk(spark.read.schema(_SCHEMA).parquet(path), "bucket")
    ]
