"""Jobs that profile the features in an example log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logitloom.functions.times import utc_day
from logitloom.operators import profiling
from logitloom.operators.examples import filter_scorable, usable
from logitloom.sources.tables import read_table


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each training feature with its row count, click count, and first and last event times."""
    return profiling.vocabulary(
        usable(read_table(spark, data_dir, "examples")), "event_time"
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and rare values per field to help select fields for feature admission."""
    return profiling.profile_fields(
        filter_scorable(read_table(spark, data_dir, "examples"))
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct features per arrival day and the cumulative size of an untruncated model."""
    examples = filter_scorable(read_table(spark, data_dir, "examples"))
    growth = profiling.estimate_vocabulary_growth(
        examples, utc_day(F.col("arrived_at"))
    )
    return growth.withColumnsRenamed(
        {"period": "arrival_day", "period_features": "day_features"}
    )


def approx_frequent_features(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find features present in at least ``1 / one_in`` of the examples. Despite the name, counts are exact."""
    frequent = profiling.find_frequent_features(
        filter_scorable(read_table(spark, data_dir, "examples")), one_in
    )
    return frequent.withColumnRenamed("row_count", "estimated_rows")


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the Adadelta model's per-field coverage of holdout features. Unknown features get zero weight."""
    holdout = filter_scorable(read_table(spark, data_dir, "holdout_examples"))
    return profiling.coverage(holdout, read_table(spark, data_dir, "adadelta_state"))
