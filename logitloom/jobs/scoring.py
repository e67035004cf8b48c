"""Jobs that score examples with a stored model."""

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logitloom.functions import encoding, logistic
from logitloom.jobs.common import CLICK_WEIGHT, SPARSE_ADADELTA, resolve_output_dir
from logitloom.operators import archive, scoring
from logitloom.operators.calibration import calibrate, fit_calibration_curve
from logitloom.operators.examples import filter_scorable, usable
from logitloom.operators.model_join import per_example
from logitloom.plans.blocks import choose_block_count
from logitloom.plans.checkpoints import new_checkpoint_path
from logitloom.plans.sizing import estimate_bytes, materialize
from logitloom.sources.example_text import extract_field_string, write_lines
from logitloom.sources.layers import LayeredTable, newest_by
from logitloom.sources.model_text import (
    deduplicate_weights,
    format_pair_lines,
    read_model_text,
)
from logitloom.sources.tables import read_table, write_table


def state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the FTRL state to each feature occurrence, defaulting to zero for unknown features."""
    examples = filter_scorable(read_table(spark, data_dir, "examples")).select(
        "row_id", "features"
    )
    joined = scoring.attach_state(examples, read_table(spark, data_dir, "ftrl_state"))
    return joined.select("row_id", "feature", "known", "w", "n", "z")


def score_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each example's margin under the Adadelta model, with its total and known feature counts."""
    examples = filter_scorable(read_table(spark, data_dir, "examples")).select(
        "row_id", "features"
    )
    sum_terms = {
        "margin": scoring.weight,
        "feature_count": lambda occurrence: occurrence("feature")
        .isNotNull()
        .cast("int"),
        "known_features": scoring.one_if_known,
    }
    scored = per_example(
        examples,
        scoring.prepare_weights(read_table(spark, data_dir, "adadelta_state")),
        sum_terms,
    )
    return scored.withColumns(
        {name: F.col(name).cast("int") for name in ("feature_count", "known_features")}
    )


def score_probability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Batch-score examples with the FTRL model, returning each margin and click probability.

    Writes the result to ``scores``.
    """
    examples = filter_scorable(read_table(spark, data_dir, "examples")).select(
        "row_id", "features"
    )
    scores = scoring.score(examples, read_table(spark, data_dir, "ftrl_state"))
    return write_table(scores, f"{resolve_output_dir(spark, output_dir)}/scores")


def weighted_log_loss(
    spark: SparkSession, data_dir: str, *, positive_weight: float = CLICK_WEIGHT
) -> DataFrame:
    """Compute each example's log loss under the FTRL model, weighting clicks by ``positive_weight``."""
    loss = logistic.log_loss(F.col("label"), F.col("probability"), positive_weight)
    return _score_with_ftrl(spark, data_dir).select(
        "row_id", "label", loss.alias("loss")
    )


def weighted_gradient(
    spark: SparkSession, data_dir: str, *, positive_weight: float = CLICK_WEIGHT
) -> DataFrame:
    """Compute each example's class-weighted FTRL residual, which is the gradient for all of its features."""
    gradient = logistic.gradient(F.col("label"), F.col("probability"), positive_weight)
    return _score_with_ftrl(spark, data_dir).select(
        "row_id", "probability", gradient.alias("gradient")
    )


def elastic_net_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    l1: float = SPARSE_ADADELTA.l1,
    l2: float = SPARSE_ADADELTA.l2,
) -> DataFrame:
    """Compute the Adadelta objective per example: log loss plus L1 and L2 penalties on its features' weights."""
    losses = scoring.compute_penalized_losses(
        _read_labeled_examples(spark, data_dir),
        read_table(spark, data_dir, "adadelta_state"),
        l1,
        l2,
    )
    return losses.select("row_id", "log_loss", "l1_penalty", "l2_penalty", "loss")


def regularized_gradient(
    spark: SparkSession,
    data_dir: str,
    *,
    l1: float = SPARSE_ADADELTA.l1,
    l2: float = SPARSE_ADADELTA.l2,
) -> DataFrame:
    """Compute the Adadelta gradient for each feature occurrence, including the L1 and L2 terms."""
    model = read_table(spark, data_dir, "adadelta_state")
    return scoring.compute_penalized_gradients(
        _read_labeled_examples(spark, data_dir), model, l1, l2
    ).select("row_id", "feature", "gradient")


def score_from_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score holdout examples with the latest archived model, loaded directly from its text export.

    Upserts by row ID into the layered table ``scores``, so reruns add no duplicates, and returns that table.
    """
    exports = read_table(spark, data_dir, "model_exports")
    model_id = archive.get_latest_model_id(exports)
    model, malformed_count = archive.load_model(exports, model_id)
    holdout = filter_scorable(read_table(spark, data_dir, "holdout_examples")).select(
        "row_id", "features"
    )
    scored = scoring.score(holdout, model).dropDuplicates(["row_id"])
    scores = scored.select(
        "row_id", F.lit(model_id).cast("bigint").alias("model_id"), "probability"
    )

    table = LayeredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/scores", newest_by("row_id")
    )
    table.add(scores, {"model_id": model_id, "unreadable_model_rows": malformed_count})
    return table.read()


def score_from_model_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score raw log lines with a model exported as a plain directory of ``(feature,state)`` text files.

    First writes the latest archived model in that format; ``python -m logitloom score --text`` reads existing files.
    Writes results to ``scores``. Malformed model lines and log lines without a tab go to ``quarantine``.
    """
    exports = read_table(spark, data_dir, "model_exports")
    model_dir = new_checkpoint_path(spark, "pairs")
    model_lines = format_pair_lines(
        archive.filter_by_model_id(exports, archive.get_latest_model_id(exports))
    )
    write_lines(
        model_lines.repartition(
            max(2, choose_block_count(spark, estimate_bytes(exports)))
        ),
        model_dir,
    )

    output_root = resolve_output_dir(spark, output_dir)
    model = read_model_text(spark, model_dir)
    lines = read_table(spark, data_dir, "example_lines").withColumn(
        "features", extract_field_string(F.col("line"))
    )
    write_table(
        model.filter(F.isnotnull("problem")).select("line", "problem"),
        f"{output_root}/quarantine/model",
    )
    write_table(
        lines.filter(F.isnull("features")).drop("features"),
        f"{output_root}/quarantine/examples",
    )
    scores = scoring.predict(
        lines.select("line_id", "features"), materialize(deduplicate_weights(model))
    )
    return write_table(scores, f"{output_root}/scores")


def calibrated_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate FTRL probabilities for holdout examples against the click rates observed in the example log.

    Saves the fitted curve to ``curve`` and reloads it for prediction. No curve is fitted without usable examples.
    """
    weights = scoring.prepare_weights(read_table(spark, data_dir, "ftrl_state"))
    curve = fit_calibration_curve(
        scoring.score(_read_labeled_examples(spark, data_dir).drop("row_id"), weights)
    )
    if curve is not None:
        path = f"{resolve_output_dir(spark, output_dir)}/curve"
        curve.save(path)
        curve = IsotonicRegressionModel.load(path)
    holdout = read_table(spark, data_dir, "holdout_examples").select(
        "row_id", "features"
    )
    calibrated = calibrate(
        scoring.score(holdout, weights).dropDuplicates(["row_id"]), curve
    )
    return calibrated.select("row_id", "probability", "calibrated").toDF(
        "row_id", "raw_probability", "probability"
    )


def top_products_per_visitor(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the top ``count`` products shown to each visitor, ranked by maximum FTRL score."""
    views = filter_scorable(read_table(spark, data_dir, "examples")).select(
        "visitor_id", encoding.first_field(F.col("features")).alias("sku"), "features"
    )
    valid_views = views.filter(F.col("visitor_id").isNotNull() & (F.col("sku") != ""))
    scored = scoring.score(valid_views, read_table(spark, data_dir, "ftrl_state"))
    return scoring.rank_top_items(scored, "visitor_id", "sku", count)


def score_explanations(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the ``count`` features that contribute most to each holdout example's FTRL score."""
    holdout = (
        filter_scorable(read_table(spark, data_dir, "holdout_examples"))
        .select("row_id", "features")
        .distinct()
    )
    contributions = scoring.top_contributing_features(
        holdout, read_table(spark, data_dir, "ftrl_state"), count
    )
    return contributions.select("row_id", "place", "feature", "w", "share")


def _read_labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable(read_table(spark, data_dir, "examples")).select(
        "row_id", "label", "features"
    )


def _score_with_ftrl(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score(
        _read_labeled_examples(spark, data_dir),
        read_table(spark, data_dir, "ftrl_state"),
    )
