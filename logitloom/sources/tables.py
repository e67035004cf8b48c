"""Schemas, readers and writers for the Parquet tables used by the jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logitloom.sources.files import Folder

EXAMPLE_SCHEMA = (
    "row_id bigint, label double, features string, visitor_id bigint, placement string, "
    "event_time timestamp, arrived_at timestamp"
)

SCHEMAS = {
    "examples": EXAMPLE_SCHEMA,
    "holdout_examples": EXAMPLE_SCHEMA,
    "named_examples": "row_id bigint, label double, features string",
    "example_lines": "line_id bigint, source_file string, line string",
    "impressions": (
        "impression_id bigint, shown_at timestamp, visitor_id bigint, product_id bigint, on_sale boolean, "
        "free_shipping boolean, is_member boolean, price double, search_term string, clicked boolean"
    ),
    "products": "product_id bigint, sku string, product_group string, brand string",
    "ftrl_state": "feature string, w double, n double, z double",
    "adadelta_state": "feature string, w double, eg2 double, edx2 double",
    "model_exports": "model_id bigint, optimizer string, feature string, state string",
    "train_settings": (
        "setting_id bigint, optimizer string, alpha double, beta double, rho double, epsilon double, "
        "l1 double, l2 double, positive_weight double, truncation double, rounds int"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table within a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its schema from ``SCHEMAS``, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, table_name))


def read_table_at_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, which may be empty or partitioned, with its columns in schema order."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*(f"`{name}`" for name in schema.names))
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and return a DataFrame over the written files. Fail if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return read_table_at_path(df.sparkSession, path, df.schema)


def stage_by_day(df: DataFrame, path: str) -> dict[date, DataFrame]:
    """Write ``df`` partitioned by its non-null ``day`` column and return one DataFrame per day, in date order."""
    staged_df = write_table(df, path, ["day"])
    partition_dirs = (
        name
        for name in Folder(df.sparkSession, path).names()
        if name.startswith("day=")
    )
    days = (date.fromisoformat(name.removeprefix("day=")) for name in partition_dirs)
    return {day: staged_df.filter(F.col("day") == day.isoformat()) for day in days}


def append_if_absent(df: DataFrame, path: str, key_cols: Sequence[str]) -> DataFrame:
    """Append the rows whose key is not already in the table, and return the full table.

    The append is idempotent, and a retry after a failure writes only the missing rows. The scan of existing
    rows is limited to the input's min/max range of the first key column, so most old files are skipped.
    """
    spark = df.sparkSession
    new_df = df
    if Folder(spark, path).exists():
        min_key, max_key = df.agg(F.min(key_cols[0]), F.max(key_cols[0])).first()
        existing_df = read_table_at_path(spark, path, df.schema).filter(
            F.col(key_cols[0]).between(min_key, max_key)
        )
        new_df = df.join(existing_df, list(key_cols), "left_anti")
    new_df.select(*df.columns).write.mode("append").parquet(path)
    return read_table_at_path(spark, path, df.schema)
