"""Jobs that evaluate stored models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logitloom.functions.times import utc_day
from logitloom.operators import archive, evaluation, metrics
from logitloom.operators.examples import filter_scorable, usable
from logitloom.operators.model_join import per_example
from logitloom.operators.models import pivot_weights, stack_weights
from logitloom.operators.scoring import score, weight
from logitloom.operators.warehouse import CLICK_FIELDS
from logitloom.optimizers import OPTIMIZERS
from logitloom.plans.sizing import materialize, create_report_df
from logitloom.sources.model_text import parse_state, filter_valid_rows
from logitloom.sources.tables import read_table


def daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FTRL model's loss, accuracy and predicted vs. actual clicks per event day and placement."""
    scored = _score_examples(
        spark,
        data_dir,
        "ftrl_state",
        utc_day(F.col("event_time")).alias("event_day"),
        "placement",
    )
    daily_metrics = metrics.add_outcome_means(
        metrics.aggregate_outcomes(scored, ["event_day", "placement"])
    )
    return daily_metrics.select(
        "event_day",
        "placement",
        "row_count",
        "positives",
        "correct",
        "mean_probability",
        "mean_loss",
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision of each stored model."""
    model_names = list(OPTIMIZERS)
    stacked_weights = stack_weights(
        {name: read_table(spark, data_dir, f"{name}_state") for name in model_names}
    )
    weights = materialize(
        pivot_weights(stacked_weights, {name: name for name in model_names})
    )
    examples = usable(read_table(spark, data_dir, "examples")).select(
        "label", "features"
    )
    margins = per_example(
        examples, weights, {name: partial(weight, column=name) for name in model_names}
    )
    ranking_metrics = metrics.compute_ranking_metrics(
        margins.unpivot("label", model_names, "model", "margin"), ["model"]
    )
    models = create_report_df(spark, [(name,) for name in model_names], "model string")
    return models.join(ranking_metrics, "model", "left").fillna(
        0, ["positives", "negatives"]
    )


def visitor_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FTRL model's AUC per visitor, as is common in recommender evaluation."""
    examples = usable(read_table(spark, data_dir, "examples")).filter(
        F.col("visitor_id").isNotNull()
    )
    scored = score(
        examples.select("visitor_id", "label", "features"),
        read_table(spark, data_dir, "ftrl_state"),
    )
    return metrics.auc_by_group(scored, ["visitor_id"]).filter(F.col("auc").isNotNull())


def calibration_table(
    spark: SparkSession, data_dir: str, *, bins: int = 20
) -> DataFrame:
    """Check the Adadelta model's calibration by comparing predicted and observed click rates."""
    return metrics.compute_calibration_bins(
        _score_examples(spark, data_dir, "adadelta_state"), bins
    )


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FTRL model's confusion matrix, precision and recall at thresholds in 1% steps."""
    return metrics.confusion_by_cutoff(_score_examples(spark, data_dir, "ftrl_state"))


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of the FTRL model's predicted probabilities per placement."""
    examples = filter_scorable(read_table(spark, data_dir, "examples")).filter(
        F.col("placement").isNotNull()
    )
    scored = score(
        examples.select("placement", "features"),
        read_table(spark, data_dir, "ftrl_state"),
    )
    return metrics.probability_cutoffs(scored, ["placement"], percentiles)


def field_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each field's importance to the FTRL model by the loss when that field is treated as missing."""
    examples = read_table(spark, data_dir, "examples")
    model = read_table(spark, data_dir, "ftrl_state")
    return evaluation.ablate_fields(examples, model, len(CLICK_FIELDS))


def truncation_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[float] = (0, 0.05, 0.1, 0.2, 0.4, 0.8),
) -> DataFrame:
    """Report the Adadelta model's size and loss at each truncation threshold, without retraining."""
    examples = read_table(spark, data_dir, "examples")
    model = read_table(spark, data_dir, "adadelta_state")
    return evaluation.sweep_truncation(examples, model, thresholds)


def export_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all archived models by holdout loss, breaking ties in favor of the newer model."""
    exports = read_table(spark, data_dir, "model_exports")
    archived_models = archive.list_archived_models(exports)
    holdout = read_table(spark, data_dir, "holdout_examples")
    model_ids = [entry.model_id for entry in archived_models]
    results = evaluation.compare_models(
        holdout, filter_valid_rows(parse_state(exports)), model_ids
    )
    ranked = sorted(
        zip(archived_models, results, strict=True),
        key=lambda pair: (pair[1].mean_loss or 0.0, -pair[0].model_id),
    )
    return create_report_df(
        spark,
        [
            (*entry, *result, rank)
            for rank, (entry, result) in enumerate(ranked, start=1)
        ],
        "model_id bigint, optimizer string, feature_count bigint, mean_loss double, place int",
    )


def _score_examples(
    spark: SparkSession, data_dir: str, model_table: str, *columns: str | Column
) -> DataFrame:
    examples = usable(read_table(spark, data_dir, "examples")).select(
        *columns, "label", "features"
    )
    return score(examples, read_table(spark, data_dir, model_table))
