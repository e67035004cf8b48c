"""Jobs that export, import, prune, combine and inspect models."""

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logitloom.jobs.common import SPARSE_ADADELTA, resolve_output_dir
from logitloom.operators import archive, models
from logitloom.optimizers import OPTIMIZERS, Ftrl
from logitloom.plans.sizing import create_report_df
from logitloom.sources.model_text import (
    STATE_COLUMNS,
    parse_state,
    read_model_text,
    filter_valid_rows,
    write_model_text,
)
from logitloom.sources.tables import read_table, write_table
from logitloom.sources.versions import VersionedTable


def model_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both stored models as text, then read back and return the exported rows.

    Writes one directory per optimizer: ``ftrl`` and ``adadelta``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    exports = []
    for name in OPTIMIZERS:
        model_path = write_model_text(
            read_table(spark, data_dir, f"{name}_state"),
            output_path,
            {"optimizer": name},
            name,
        )
        exported_model = read_model_text(spark, model_path)
        exports.append(
            exported_model.select(
                F.lit(name).alias("optimizer"), "feature", "state", *STATE_COLUMNS
            )
        )
    return reduce(DataFrame.union, exports)


def model_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse archived model text into typed state, recording an error reason for each malformed row.

    Writes valid rows to ``state``, partitioned by model, and malformed rows to ``quarantine``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    exports = read_table(spark, data_dir, "model_exports")
    valid_rows = write_table(
        archive.get_valid_states(exports), f"{output_path}/state", ["model_id"]
    )
    malformed_rows = write_table(
        archive.get_malformed_rows(exports), f"{output_path}/quarantine"
    )
    all_rows = valid_rows.unionByName(malformed_rows, allowMissingColumns=True)
    return all_rows.select(
        "model_id", "feature", "optimizer", *STATE_COLUMNS, "problem"
    )


def model_truncate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = SPARSE_ADADELTA.truncation,
) -> DataFrame:
    """Prune the Adadelta model to the features whose absolute weight is above a threshold.

    Writes the pruned model to ``model``.
    """
    pruned = models.truncate(read_table(spark, data_dir, "adadelta_state"), threshold)
    return write_table(pruned, f"{resolve_output_dir(spark, output_dir)}/model")


def approx_truncate_to_budget(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: float = 0.25,
) -> DataFrame:
    """Find and apply the threshold that prunes the FTRL model to approximately the given fraction of its features.

    Writes the pruned model to ``model``.
    """
    model = read_table(spark, data_dir, "ftrl_state")
    threshold = models.find_truncation_threshold(model, share)
    pruned = write_table(
        models.truncate(model, threshold, tolerance=0.0),
        f"{resolve_output_dir(spark, output_dir)}/model",
    )
    return pruned.withColumn("threshold", F.lit(threshold))


def state_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each optimizer's archived models, averaging each feature's state over the models that contain it."""
    states = archive.get_valid_states(read_table(spark, data_dir, "model_exports"))
    return models.average_states(states, ["optimizer", "feature"], STATE_COLUMNS)


def model_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the archived models into serving tables in order, without letting malformed rows corrupt them.

    Maintains one versioned table per optimizer, ``store-<optimizer>``. A rerun applies only newer models.
    """
    output_path = resolve_output_dir(spark, output_dir)
    exports = read_table(spark, data_dir, "model_exports")
    archived_models = archive.list_archived_models(exports)
    result = create_report_df(spark, [], f"optimizer string, {archive.STORE_SCHEMA}")
    for name in sorted({entry.optimizer for entry in archived_models}):
        store = VersionedTable(spark, f"{output_path}/store-{quote(name, safe='')}")
        model_ids = [
            entry.model_id for entry in archived_models if entry.optimizer == name
        ]
        snapshot = archive.publish_exports(exports, model_ids, store)
        result = result.unionByName(snapshot.withColumn("optimizer", F.lit(name)))
    return result


def model_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two latest FTRL exports to find features that were added, were dropped or changed sign."""
    exports = read_table(spark, data_dir, "model_exports").filter(
        F.col("optimizer") == Ftrl.name
    )
    new_id = archive.get_latest_model_id(exports)
    old_id = archive.get_latest_model_id(
        exports.filter(F.col("model_id") < F.lit(new_id))
    )
    return models.compare_versions(
        filter_valid_rows(parse_state(exports)), old_id, new_id
    )


def top_weights_per_field(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """List each field's values with the largest positive and negative weights in the FTRL model."""
    return models.top_weights(read_table(spark, data_dir, "ftrl_state"), count)
