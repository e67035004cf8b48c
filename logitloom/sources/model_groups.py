"""Store one model per group in a single table, partitioned so that each model can be loaded independently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logitloom.sources.tables import write_table

_PARTITION_COL = "model_key"


def write_group_models(models_df: DataFrame, group_col: str, path: str) -> DataFrame:
    """Write one partition per group and return a DataFrame over the written table."""
    keyed_df = models_df.withColumn(_PARTITION_COL, _key(F.col(group_col))).hint(
        "rebalance", _PARTITION_COL
    )
    return write_table(keyed_df, path, [_PARTITION_COL]).drop(_PARTITION_COL)


def read_group_model(
    spark: SparkSession, path: str, group_col: str, group_value: object
) -> DataFrame:
    """Read one group's model, using partition pruning to skip the other groups."""
    return (
        spark.read.parquet(path)
        .filter(F.col(_PARTITION_COL) == _key(F.lit(group_value)))
        .drop(_PARTITION_COL, group_col)
    )


def _key(group_value: Column) -> Column:
    """Hash a group value into a partition key, since raw values may be empty, very long or differ only in case."""
    return F.concat(F.lit("sha256-"), F.sha2(group_value.cast("string"), 256))
