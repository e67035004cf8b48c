"""The model archive: exported models stored as rows of ``model_id, optimizer, feature, state``.

Higher model ids are newer. The archive may contain duplicate rows and malformed state strings.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from logitloom.plans.sizing import Sized, materialize, create_report_df, walk
from logitloom.sources.model_text import STATE_COLUMNS, parse_state, filter_valid_rows
from logitloom.sources.versions import VersionedTable

log = logging.getLogger(__name__)

STORE_SCHEMA = "feature string, w double, updated_by bigint, inserted_by bigint"


def list_archived_models(exports: DataFrame) -> list[Row]:
    """Return the ``model_id`` and ``optimizer`` of every archived model, oldest first."""
    return list(
        walk(
            exports.select("model_id", "optimizer").distinct(), "model_id", "optimizer"
        )
    )


def get_latest_model_id(exports: DataFrame) -> int | None:
    """Return the highest model id, or None if the archive is empty."""
    return exports.agg(F.max("model_id")).first()[0]


def filter_by_model_id(exports: DataFrame, model_id: int | None) -> DataFrame:
    """Return the rows of one model, or an empty DataFrame if ``model_id`` is None."""
    return exports.filter(F.col("model_id") == F.lit(model_id))


def get_valid_states(exports: DataFrame) -> DataFrame:
    """Return the deduplicated valid rows, with the state string parsed into three numeric columns."""
    return filter_valid_rows(parse_state(exports)).dropDuplicates(
        ["model_id", "optimizer", "feature"]
    )


def get_malformed_rows(exports: DataFrame) -> DataFrame:
    """Return the distinct malformed rows, with the raw state string and the parse error in ``problem``."""
    return (
        parse_state(exports)
        .filter(F.col("problem").isNotNull())
        .drop(*STATE_COLUMNS)
        .distinct()
    )


def load_model(
    exports: DataFrame, model_id: int | None, columns: Sequence[str] = STATE_COLUMNS
) -> tuple[Sized, int]:
    """Load an archived model, returning its typed state and the number of malformed rows skipped."""
    observation = Observation()
    parsed_df = parse_state(
        filter_by_model_id(exports, model_id).select("feature", "state").distinct(),
        columns,
    )
    model = materialize(
        filter_valid_rows(
            parsed_df.observe(observation, F.count("problem").alias("rows"))
        )
    )
    malformed_count = observation.get["rows"]
    log.info(
        "model %s: %d features loaded, %d rows unreadable",
        model_id,
        model.rows,
        malformed_count,
    )
    return model, malformed_count


def upsert_export(store_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Upsert a parsed model into the serving table and return the result.

    A valid row inserts or updates its feature. A malformed row leaves the existing entry unchanged, so one
    bad record does not remove a feature from serving. Features absent from the model are deleted.
    """
    joined_df = parsed_df.select("feature", "model_id", F.col("w").alias("new_w")).join(
        store_df, "feature", "left"
    )
    merged_df = joined_df.select(
        "feature",
        F.coalesce("new_w", "w").alias("w"),
        F.when(F.col("new_w").isNotNull(), F.col("model_id"))
        .otherwise(F.col("updated_by"))
        .alias("updated_by"),
        F.coalesce("inserted_by", "model_id").alias("inserted_by"),
    )
    return merged_df.filter(F.col("w").isNotNull())


def publish_exports(
    exports: DataFrame, model_ids: Sequence[int], store: VersionedTable
) -> DataFrame:
    """Upsert the given models that are newer than the store, oldest first, and return the store's contents.

    Each model is published as one version tagged with its id, so a restart resumes after the last model applied.
    """
    latest_version = store.latest()
    store_df = (
        create_report_df(store.spark, [], STORE_SCHEMA)
        if latest_version is None
        else latest_version.read()
    )
    for model_id in sorted(model_ids):
        if latest_version is None or model_id > latest_version.notes["model_id"]:
            updated_df = upsert_export(
                store_df, parse_state(filter_by_model_id(exports, model_id).distinct())
            )
            store_df = store.publish(updated_df, {"model_id": model_id}).read()
    return store_df
