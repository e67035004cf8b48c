"""Helpers to create and collect small test DataFrames."""

from pyspark.sql import DataFrame, SparkSession

from logitloom.plans.sizing import create_report_df


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return create_report_df(spark, rows, schema)


def examples(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return frame(spark, rows, "label double, features string")


def weights(spark: SparkSession, values: dict[str, float]) -> DataFrame:
    return frame(spark, list(values.items()), "feature string, w double")


def state(
    spark: SparkSession,
    model: dict[str, tuple],
    columns: tuple[str, ...] = ("w", "n", "z"),
) -> DataFrame:
    schema = ", ".join(["feature string", *(f"{name} double" for name in columns)])
    return frame(
        spark, [(feature, *values) for feature, values in model.items()], schema
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)
