"""Tests for versioned tables and the model and example text formats. All malformed input is synthetic."""

import random
import struct
from math import isfinite

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from logitloom.sources.example_text import read_lines, write_lines
from logitloom.sources.files import Folder
from logitloom.sources.model_groups import read_group_model, write_group_models
from logitloom.sources.model_text import (
    export_state,
    parse_state,
    read_model_text,
    filter_valid_rows,
    write_model_text,
)
from logitloom.sources.tables import append_if_absent, write_table
from tests.support import plain
from tests.support.frames import frame, collect_sorted, state
from tests.support.tables import LINE_BREAKING_VALUES, EDGE_CASE_VALUES


def test_add_text_rejects_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.add_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_write_table_rejects_existing_table(spark, tmp_path):
    write_table(spark.range(1), f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(2), f"{tmp_path}/table")


def test_appending_adds_only_new_keys(spark, tmp_path):
    append_if_absent(spark.range(3), f"{tmp_path}/table", ["id"])
    append_if_absent(spark.range(0), f"{tmp_path}/table", ["id"])
    assert collect_sorted(
        append_if_absent(spark.range(2, 4), f"{tmp_path}/table", ["id"])
    ) == [(0,), (1,), (2,), (3,)]


def test_export_state_serializes_three_values_with_weight_first(spark):
    assert collect_sorted(
        export_state(state(spark, {"bias": (-0.25, 3.1e-4, 2.0)}))
    ) == [("bias", "-0.25,3.1E-4,2.0")]


def test_export_state_rejects_extra_columns(spark):
    with pytest.raises(ValueError, match="three state columns"):
        export_state(state(spark, {}).withColumn("placement", F.lit("home")))


def test_model_text_round_trips_arbitrary_features_and_finite_doubles(spark, tmp_path):
    rng = random.Random(3)
    doubles = [
        value
        for (value,) in struct.iter_unpack("d", rng.randbytes(8 * 3000))
        if isfinite(value)
    ]
    names = [
        "\N{BYTE ORDER MARK}first",
        "",
        "%",
        "%2509",
        "\r\n",
        "\0",
        "\N{LINE SEPARATOR}",
        "a,b",
    ]
    model = {
        name: (5e-324, 1.7976931348623157e308, 2e-3)
        for name in names + EDGE_CASE_VALUES + LINE_BREAKING_VALUES
    }
    model |= {f"n{index}": (value, -value, 0.0) for index, value in enumerate(doubles)}
    model_dir = write_model_text(state(spark, model), str(tmp_path))
    assert (
        plain.collect_model(filter_valid_rows(read_model_text(spark, model_dir)))
        == model
    )


def test_write_model_text_archives_old_model_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.txt").write_text("keep me")
    for weight in (1.0, 2.0):
        model_dir = write_model_text(
            state(spark, {"bias": (weight, 0.0, 0.0)}), str(tmp_path)
        )
    assert collect_sorted(spark.read.text(model_dir)) == [("bias\t2.0,0.0,0.0",)]
    with pytest.raises(FileExistsError, match="not a model folder"):
        write_model_text(state(spark, {}), str(tmp_path), name="mine")
    assert [file.read_text() for file in (tmp_path / "mine").iterdir()] == ["keep me"]
    assert (
        "".join(file.read_text() for file in tmp_path.glob("_replaced/*/part-*"))
        == "bias\t1.0,0.0,0.0\n"
    )


def test_parse_state_reports_first_validation_error(spark):
    errors = {
        None: "missing",
        "": "missing",
        "x,y": "wrong_count",
        "1,2,3,": "wrong_count",
    }
    errors |= dict.fromkeys(
        [",,", "1, 2,3", "1,2,3\n", "NaN,2,3", "1,1e999,3"], "bad_number"
    )
    parsed_df = parse_state(frame(spark, [(text,) for text in errors], "state string"))
    assert set(map(tuple, parsed_df.collect())) == {
        (text, None, None, None, error) for text, error in errors.items()
    }


def test_lines_round_trip_regardless_of_file_boundaries(spark, tmp_path):
    lines = [f"\N{BYTE ORDER MARK}{number}\ta" for number in range(40)] + [
        "",
        "",
        " ",
        *EDGE_CASE_VALUES,
    ]
    write_lines(
        frame(spark, [(line,) for line in lines], "line string").repartition(5),
        f"{tmp_path}/text",
    )
    assert sorted(
        row.line for row in read_lines(spark, f"{tmp_path}/text").collect()
    ) == sorted(lines)


def test_group_models_load_independently_for_any_group_name(spark, tmp_path):
    group_names = ["home", "Home", "", "a/b=c", "007", "y" * 300]
    rows = [(name, "bias", float(index)) for index, name in enumerate(group_names)]
    models = frame(spark, rows, "site string, feature string, w double")
    assert collect_sorted(
        write_group_models(models, "site", f"{tmp_path}/models")
    ) == collect_sorted(models)
    assert len(list(tmp_path.glob("models/*=*"))) == len(group_names)
    for index, name in enumerate(group_names):
        assert collect_sorted(
            read_group_model(spark, f"{tmp_path}/models", "site", name)
        ) == [("bias", index)]
