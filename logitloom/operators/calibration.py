"""Probability calibration with isotonic regression, which preserves the order of a model's scores."""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logitloom.functions.logistic import is_positive
from logitloom.operators.scoring import SCORE_DECIMALS
from logitloom.plans.sizing import materialize


def fit_calibration_curve(scored_df: DataFrame) -> IsotonicRegressionModel | None:
    """Fit a non-decreasing least-squares curve from rounded ``margin`` to positive rate. Return None for empty input.

    Rows are first aggregated to one weighted point per score. Spark then pools the points within range partitions,
    so only the pooled results are merged on a single node. All rows are used, with no sampling or binning.
    """
    positive_rate = F.avg(is_positive(F.col("label")).cast("double"))
    points = materialize(
        scored_df.groupBy(_rounded_score()).agg(
            positive_rate.alias("rate"), F.count("*").cast("double").alias("rows")
        )
    )
    regression = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="rows",
        predictionCol="calibrated",
    )
    return regression.fit(points.frame) if points.rows else None


def calibrate(scored_df: DataFrame, curve: IsotonicRegressionModel | None) -> DataFrame:
    """Add the ``calibrated`` probability: linear between fitted scores, constant beyond them, null without a curve."""
    if curve is None:
        return scored_df.withColumn("calibrated", F.lit(None).cast("double"))
    return curve.transform(scored_df.select("*", _rounded_score())).drop("score")


def _rounded_score() -> Column:
    return F.round("margin", SCORE_DECIMALS).alias("score")
