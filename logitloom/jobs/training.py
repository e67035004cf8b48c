"""Model training jobs."""

import math
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logitloom.functions.numbers import nan_to_null
from logitloom.jobs.common import (
    CLICK_WEIGHT,
    DEFAULT_FTRL,
    RARE_FEATURE_ADMISSION,
    SPARSE_ADADELTA,
    resolve_output_dir,
)
from logitloom.ml import FtrlClassifier
from logitloom.operators import archive
from logitloom.operators.example_set import CachedExamples
from logitloom.operators.examples import filter_scorable
from logitloom.operators.models import merge_changes, compute_weight_deltas
from logitloom.operators.scoring import predict
from logitloom.operators.training import (
    HISTORY_SCHEMA,
    Fit,
    fit,
    fit_resumable,
    iterate_training,
    compute_refit_changes,
    train,
)
from logitloom.operators.updates import ModelSpec, loss_aggregates, training_round
from logitloom.operators.warehouse import (
    PRICE_BAND_EDGES,
    build_click_examples,
    build_return_examples,
)
from logitloom.optimizers import Adadelta, Ftrl, Optimizer
from logitloom.plans.checkpoints import new_checkpoint_path
from logitloom.plans.sizing import create_report_df
from logitloom.sources.example_text import load_text_examples, write_lines
from logitloom.sources.model_groups import write_group_models
from logitloom.sources.model_text import (
    read_model_text,
    filter_valid_rows,
    write_model_text,
)
from logitloom.sources.tables import read_table, write_table
from logitloom.sources.versions import VersionedTable

WEIGHTED_FTRL = Ftrl(l1=0.2, positive_weight=CLICK_WEIGHT)
WEIGHTED_ADADELTA = replace(SPARSE_ADADELTA, positive_weight=CLICK_WEIGHT)
SPARSE_FTRL = Ftrl(l1=0.2, truncation=0.01)
REFRESH_FTRL = Ftrl(truncation=0.01)
LONG_FTRL = Ftrl(rounds=8)
SHORT_ADADELTA = replace(SPARSE_ADADELTA, rounds=3)


def ftrl_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    optimizer: Ftrl = DEFAULT_FTRL,
    report_loss: bool = False,
) -> DataFrame:
    """Train a click model on the example log with FTRL-Proximal.

    Writes the model as text to ``model``. Logs the skipped row count and, optionally, the mean loss per pass.
    """
    return _export_model(
        fit(read_table(spark, data_dir, "examples"), optimizer, track_loss=report_loss),
        output_dir,
    )


def adadelta_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    optimizer: Adadelta = SPARSE_ADADELTA,
    report_loss: bool = False,
) -> DataFrame:
    """Train a regularized, truncated click model on the example log with Adadelta.

    Writes the model as text to ``model``. Logs the skipped row count and, optionally, the regularized loss per pass.
    """
    return _export_model(
        fit(read_table(spark, data_dir, "examples"), optimizer, track_loss=report_loss),
        output_dir,
    )


def ftrl_loss_history(
    spark: SparkSession, data_dir: str, *, optimizer: Ftrl = DEFAULT_FTRL
) -> DataFrame:
    """Return the mean loss before each FTRL pass and the model size after it."""
    return fit(
        read_table(spark, data_dir, "examples"), optimizer, track_loss=True
    ).history


def adadelta_loss_history(
    spark: SparkSession, data_dir: str, *, optimizer: Adadelta = SPARSE_ADADELTA
) -> DataFrame:
    """Return the mean regularized loss before each Adadelta pass and the model size after it."""
    return fit(
        read_table(spark, data_dir, "examples"), optimizer, track_loss=True
    ).history


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss history of both optimizers on returned items, training them in shared passes."""
    model_specs = [
        ModelSpec(optimizer, optimizer.name)
        for optimizer in (DEFAULT_FTRL, SPARSE_ADADELTA)
    ]
    with CachedExamples(_read_return_examples(spark, data_dir)) as examples:
        rows = [
            (spec.name, step.iteration, progress.mean_loss, progress.features_kept)
            for step in iterate_training(examples, model_specs, track_loss=True)
            for spec, progress in step.progress.items()
        ]
    return create_report_df(spark, rows, f"optimizer string, {HISTORY_SCHEMA}")


def ftrl_round(
    spark: SparkSession, data_dir: str, *, optimizer: Ftrl = WEIGHTED_FTRL
) -> DataFrame:
    """Run one class-weighted FTRL pass from the stored state and return the next state before truncation."""
    return _run_single_pass(spark, data_dir, optimizer)


def adadelta_round(
    spark: SparkSession, data_dir: str, *, optimizer: Adadelta = WEIGHTED_ADADELTA
) -> DataFrame:
    """Run one class-weighted Adadelta pass from the stored state and return the next state before truncation."""
    return _run_single_pass(spark, data_dir, optimizer)


def round_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run one class-weighted pass of each optimizer from its stored state and report the loss and mean step size.

    Writes each next state, before truncation, to ``ftrl`` and ``adadelta``. The loss is computed in the same pass.
    """
    output_root = resolve_output_dir(spark, output_dir)
    rows = []
    with CachedExamples(read_table(spark, data_dir, "examples")) as examples:
        for optimizer in (WEIGHTED_FTRL, WEIGHTED_ADADELTA):
            state_df, metrics = (
                read_table(spark, data_dir, f"{optimizer.name}_state"),
                Observation(),
            )
            next_state_df = training_round(
                examples, state_df, optimizer, track_loss=True
            )
            observed_df = next_state_df.observe(metrics, *loss_aggregates()).select(
                "feature", *optimizer.state_columns
            )
            deltas_df = compute_weight_deltas(
                state_df, write_table(observed_df, f"{output_root}/{optimizer.name}")
            )
            rows.append(
                (
                    optimizer.name,
                    *metrics.get.values(),
                    *deltas_df.agg(F.count("*"), F.avg("step")).first(),
                )
            )
    schema = "optimizer string, row_count bigint, mean_loss double, feature_count bigint, mean_step double"
    return create_report_df(spark, rows, schema)


def adadelta_round_admission(
    spark: SparkSession, data_dir: str, *, optimizer: Adadelta = SPARSE_ADADELTA
) -> DataFrame:
    """Run one Adadelta pass on caller-named features, with probabilistic admission of unseen visitors and campaigns."""
    examples = read_table(spark, data_dir, "named_examples")
    model = read_table(spark, data_dir, "adadelta_state")
    return training_round(
        examples, model, optimizer, named=True, admission=RARE_FEATURE_ADMISSION
    )


def ftrl_fit_admission(
    spark: SparkSession, data_dir: str, *, optimizer: Ftrl = DEFAULT_FTRL
) -> DataFrame:
    """Train on caller-named features, with probabilistic admission of visitor and campaign features."""
    examples = read_table(spark, data_dir, "named_examples")
    return fit(examples, optimizer, named=True, admission=RARE_FEATURE_ADMISSION).model


def ftrl_fit_class_balanced(
    spark: SparkSession, data_dir: str, *, optimizer: Ftrl = SPARSE_FTRL
) -> DataFrame:
    """Train a sparse model on imbalanced click data, weighting positives to balance the classes."""
    with CachedExamples(read_table(spark, data_dir, "examples")) as examples:
        positive_weight = examples.census.class_ratio
        fit_result = train(
            examples, replace(optimizer, positive_weight=positive_weight)
        )
    return fit_result.model.withColumn("positive_weight", F.lit(positive_weight))


def ftrl_fit_per_placement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    optimizer: Ftrl = DEFAULT_FTRL,
) -> DataFrame:
    """Train one model per placement in shared passes, so that large placements do not cause straggler tasks.

    Writes the models to ``models``. Use ``read_group_model`` to load a single one.
    """
    fit_result = fit(
        read_table(spark, data_dir, "examples"), optimizer, group_by=["placement"]
    )
    return write_group_models(
        fit_result.model, "placement", f"{resolve_output_dir(spark, output_dir)}/models"
    )


def ftrl_warm_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    optimizer: Ftrl = REFRESH_FTRL,
) -> DataFrame:
    """Warm-start the stored FTRL model on new examples, preserving features that do not occur in them.

    Merges the changes into a working copy, the versioned table ``model``. A rerun merges the same changes.
    """
    state_df = read_table(spark, data_dir, "ftrl_state")
    model_table = VersionedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/model"
    )
    if model_table.latest() is None:
        model_table.publish(state_df.withColumn("origin", F.lit("untouched")))

    changes_df = compute_refit_changes(
        read_table(spark, data_dir, "examples"), state_df, optimizer
    )
    tagged_df = changes_df.join(
        state_df.select("feature", F.lit("updated").alias("origin")), "feature", "left"
    )
    origin = F.when(F.col("w").isNotNull(), F.coalesce("origin", F.lit("inserted")))
    merged_df = merge_changes(
        model_table.read(), tagged_df.withColumn("origin", origin)
    )
    return model_table.publish(merged_df, optimizer.describe()).read()


def ftrl_fit_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    optimizer: Ftrl = LONG_FTRL,
    stop_after: int = 3,
) -> DataFrame:
    """Stop training partway, then resume from the saved state alone. The result matches an uninterrupted run.

    Checkpoints every pass, with its iteration number and the settings, to the versioned table ``run``.
    """
    run_dir = f"{resolve_output_dir(spark, output_dir)}/run"
    fit_resumable(
        read_table(spark, data_dir, "examples"),
        optimizer,
        VersionedTable(spark, run_dir),
        stop_after,
    )
    return fit_resumable(
        read_table(spark, data_dir, "examples"),
        optimizer,
        VersionedTable(spark, run_dir),
    )


def ftrl_fit_text_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    optimizer: Ftrl = DEFAULT_FTRL,
) -> DataFrame:
    """Train on raw text files, export the model as text and return the reloaded model.

    The stored lines are first staged as files. ``python -m logitloom train --text`` reads files directly.
    """
    staging_dir = new_checkpoint_path(spark, "lines")
    output_root = resolve_output_dir(spark, output_dir)
    write_lines(read_table(spark, data_dir, "example_lines"), staging_dir)
    _export_model(
        fit(
            load_text_examples(spark, staging_dir, f"{output_root}/quarantine"),
            optimizer,
        ),
        output_root,
    )
    return filter_valid_rows(
        read_model_text(spark, f"{output_root}/model", optimizer.state_columns)
    )


def adadelta_resume_from_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    optimizer: Adadelta = SHORT_ADADELTA,
) -> DataFrame:
    """Resume training from the latest archived Adadelta model, restoring its accumulators from the text export.

    Writes the new model as text to ``model`` and logs the number of malformed archived rows.
    """
    exports_df = read_table(spark, data_dir, "model_exports").filter(
        F.col("optimizer") == optimizer.name
    )
    initial_model, _ = archive.load_model(
        exports_df, archive.get_latest_model_id(exports_df), optimizer.state_columns
    )
    return _export_model(
        fit(read_table(spark, data_dir, "examples"), optimizer, initial=initial_model),
        output_dir,
    )


def adadelta_fit_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    optimizer: Adadelta = SPARSE_ADADELTA,
) -> DataFrame:
    """Train on the example log and predict clicks on a holdout set from the following days.

    Writes the model to ``model`` and scores with the reloaded copy, as serving would.
    """
    fit_result = fit(read_table(spark, data_dir, "examples"), optimizer)
    reloaded_model = write_table(
        fit_result.model, f"{resolve_output_dir(spark, output_dir)}/model"
    )
    holdout_df = filter_scorable(
        read_table(spark, data_dir, "holdout_examples")
    ).select("row_id", "features")
    return predict(holdout_df, reloaded_model).dropDuplicates(["row_id"])


def adadelta_fit_impressions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    optimizer: Adadelta = SPARSE_ADADELTA,
) -> DataFrame:
    """Train directly on impressions and the product catalog, and write the model as a typed table to ``model``.

    Fields are never serialized to a delimited string, so commas in values are preserved.
    """
    examples = build_click_examples(
        read_table(spark, data_dir, "impressions"),
        read_table(spark, data_dir, "products"),
    )
    return write_table(
        fit(examples, optimizer).model, f"{resolve_output_dir(spark, output_dir)}/model"
    )


def estimator_fit_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score unlabeled impressions with a ``pyspark.ml`` pipeline trained on the labeled ones.

    Saves the fitted pipeline (price bucketizer and classifier) to ``model`` and predicts with the reloaded copy.
    """
    impressions_df = read_table(spark, data_dir, "impressions").withColumn(
        "price", nan_to_null(F.col("price"))
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *PRICE_BAND_EDGES, math.inf],
        inputCol="price",
        outputCol="price_band",
    )
    feature_columns = [
        "product_id",
        "on_sale",
        "free_shipping",
        "is_member",
        "price_band",
        "search_term",
    ]
    pipeline = Pipeline(
        stages=[
            bucketizer,
            FtrlClassifier(inputCols=feature_columns, labelCol="clicked", alpha=1.0),
        ]
    )

    path = f"{resolve_output_dir(spark, output_dir)}/model"
    is_labeled = F.col("clicked").isNotNull()
    pipeline.fit(impressions_df.filter(is_labeled)).save(path)
    return (
        PipelineModel.load(path)
        .transform(impressions_df.filter(~is_labeled))
        .select("impression_id", "probability")
    )


def returned_items_fit(
    spark: SparkSession, data_dir: str, *, optimizer: Optimizer = DEFAULT_FTRL
) -> DataFrame:
    """Train a model that predicts item returns from product and order-line attributes."""
    return fit(_read_return_examples(spark, data_dir), optimizer).model


def _read_return_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_return_examples(
        read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "part")
    )


def _run_single_pass(
    spark: SparkSession, data_dir: str, optimizer: Optimizer
) -> DataFrame:
    examples = read_table(spark, data_dir, "examples")
    model = read_table(spark, data_dir, f"{optimizer.name}_state")
    next_state_df = training_round(examples, model, optimizer)
    return next_state_df.select(
        "feature", F.col("occurrences").alias("row_count"), *optimizer.state_columns
    )


def _export_model(fit_result: Fit, output_dir: str | None) -> DataFrame:
    output_root = resolve_output_dir(fit_result.model.sparkSession, output_dir)
    write_model_text(fit_result.model, output_root, fit_result.describe())
    return fit_result.model
