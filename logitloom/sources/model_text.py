"""The model interchange format: a feature and its three comma-separated state values, weight first.

Text files contain one line per feature, ``feature<TAB>w,acc1,acc2``. Numbers are written with enough
precision to round-trip as doubles. The reader also accepts ``(feature,w,acc1,acc2)``, the format in which
Spark prints key-value pairs.
"""

import json
import time
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logitloom.functions.numbers import is_finite, parse_number
from logitloom.plans.barrier import with_columns_no_pushdown
from logitloom.sources.files import Folder

# Generic state column names, used when the optimizer is unknown.
STATE_COLUMNS = ("w", "acc1", "acc2")

# Marks a model directory as written by this library. Spark's text reader ignores files with a leading underscore.
_METADATA_FILE = "_model.json"

# Percent-encodings for characters that would not round-trip in a text line. The escape character must come first.
_ESCAPES = (
    ("%", "%25"),
    ("\t", "%09"),
    ("\n", "%0A"),
    ("\r", "%0D"),
    ("\N{BYTE ORDER MARK}", "%EF%BB%BF"),
)


def export_state(model: DataFrame) -> DataFrame:
    """Turn a model, ``feature`` and three state columns, into ``feature, state`` text pairs."""
    state_values = [
        F.col(name).cast("string") for name in model.columns if name != "feature"
    ]
    if len(state_values) != len(STATE_COLUMNS):
        raise ValueError(
            f"a model has a feature and three state columns, not {model.columns}"
        )
    return model.select("feature", F.concat_ws(",", *state_values).alias("state"))


def parse_state(
    exported_df: DataFrame, state_cols: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Parse ``state`` into the three numeric columns named by ``state_cols`` and add a ``problem`` column.

    For invalid rows, ``problem`` is ``missing``, ``wrong_count`` or ``bad_number`` and all three values are null.
    """
    state = F.col("state")
    state_exprs = {
        name: parse_number(F.get("values", index))
        for index, name in enumerate(state_cols)
    }
    parsed_df = with_columns_no_pushdown(
        exported_df.withColumn("values", F.split(state, ",")), state_exprs
    )
    w_is_finite, acc1_is_finite, acc2_is_finite = (
        is_finite(F.col(name)) for name in state_cols
    )
    error_code = (
        F.when(state.isNull() | (state == ""), "missing")
        .when(F.size("values") != len(state_cols), "wrong_count")
        .when(~(w_is_finite & acc1_is_finite & acc2_is_finite), "bad_number")
    )
    validated_df = parsed_df.withColumn("problem", error_code).drop("values")
    return validated_df.withColumns(
        {name: F.when(F.col("problem").isNull(), F.col(name)) for name in state_cols}
    )


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, dropping the raw text and ``problem`` columns."""
    return parsed_df.filter(F.col("problem").isNull()).drop("line", "state", "problem")


def write_model_text(
    model: DataFrame,
    output_dir: str,
    metadata: dict[str, Any] | None = None,
    name: str = "model",
) -> str:
    """Write a model as plain text files in the subdirectory ``name`` and return its path.

    Files are written to a staging directory that is renamed on completion, so readers never see a mix of two models.
    The previous model is archived under ``_replaced``. Fail if the subdirectory exists but was not created by this
    function.
    """
    spark = model.sparkSession
    staging_name = f"_draft-{uuid.uuid4().hex}"
    output_folder = Folder(spark, output_dir)
    model_folder = Folder(spark, f"{output_dir}/{name}")
    if model_folder.exists() and not model_folder.has(_METADATA_FILE):
        raise FileExistsError(
            f"{output_dir}/{name} exists and is not a model folder of this library"
        )
    line = F.concat_ws("\t", _escape(F.col("feature")), "state")
    export_state(model).select(line).write.text(f"{output_dir}/{staging_name}")
    Folder(spark, f"{output_dir}/{staging_name}").add_text(
        _METADATA_FILE, json.dumps(metadata or {}, indent=2)
    )
    if model_folder.exists():
        output_folder.move(
            name, Folder(spark, f"{output_dir}/_replaced"), f"{name}-{time.time_ns()}"
        )
    output_folder.move(staging_name, output_folder, name)
    return f"{output_dir}/{name}"


def read_model_metadata(spark: SparkSession, model_dir: str) -> dict[str, Any]:
    """Return the metadata saved with a model."""
    return json.loads(Folder(spark, model_dir).read_text(_METADATA_FILE))


def read_model_text(
    spark: SparkSession, model_dir: str, state_cols: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Read any model text directory into ``line``, ``feature``, ``state`` and the columns of :func:`parse_state`."""
    line = F.col("value")
    is_pair = line.startswith("(") & line.endswith(")")
    parts = F.when(
        is_pair, F.split(F.substring(line, 2, F.length(line) - 2), ",", 2)
    ).otherwise(F.split(line, "\t", 2))
    feature = F.when(is_pair, parts[0]).otherwise(_unescape(parts[0]))
    lines_df = spark.read.text(model_dir).select(
        line.alias("line"), feature.alias("feature"), F.get(parts, 1).alias("state")
    )
    return parse_state(lines_df, state_cols)


def deduplicate_weights(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate the valid rows by feature, keeping the maximum weight, and return ``feature, w``."""
    return filter_valid_rows(parsed_df).groupBy("feature").agg(F.max("w").alias("w"))


def format_pair_lines(exported_df: DataFrame) -> DataFrame:
    """Format each ``feature, state`` row as a pair-format ``line``, dropping rows the format cannot represent."""
    line = F.concat(
        F.lit("("), "feature", F.lit(","), F.coalesce("state", F.lit("")), F.lit(")")
    )
    return exported_df.filter(
        ~F.col("feature").contains(",") & ~line.rlike("[\n\r]")
    ).select(line.alias("line"))


def _escape(text: Column) -> Column:
    for character, escape_sequence in _ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(escape_sequence))
    return text


def _unescape(text: Column) -> Column:
    for character, escape_sequence in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escape_sequence), F.lit(character))
    return text
