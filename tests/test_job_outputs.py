"""Tests for job side effects (output files and logs) and rerun behavior."""

import logging

import pytest

from logitloom import Adadelta, Ftrl, InvalidSettings
from logitloom.jobs import models, preparation, scoring, training
from logitloom.jobs.catalog import JOBS
from logitloom.sources.model_groups import read_group_model
from logitloom.sources.model_text import (
    read_model_metadata,
    read_model_text,
    filter_valid_rows,
)
from logitloom.sources.tables import read_table
from tests.support import plain
from tests.support.frames import collect_sorted
from tests.support.tables import MALFORMED_STATES, read_rows, write_tables

SINGLE_PASS_FTRL = Ftrl(rounds=1)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def reports(caplog):
    caplog.set_level(logging.INFO, "logitloom")
    return caplog


def holdout_loss(data_dir, model_df):
    rows = filter(plain.is_usable, read_rows(data_dir, "holdout_examples"))
    return plain.mean_loss(
        plain.collect_model(model_df),
        [(row["label"], plain.encode_fields(row["features"])) for row in rows],
    )


def count_malformed_rows(data_dir, model_id):
    rows = read_rows(data_dir, "model_exports")
    return len(
        {
            row["feature"]
            for row in rows
            if row["model_id"] == model_id and row["state"] in MALFORMED_STATES
        }
    )


@pytest.mark.parametrize(
    ("job", "setting", "value"),
    [
        ("approx_truncate_to_budget", "share", 2),
        ("calibration_table", "bins", 0),
        ("example_rebalance", "shards", 0),
        ("ftrl_cross_validation", "folds", 1),
        ("model_truncate", "threshold", -0.1),
        ("price_quantile_buckets", "buckets", 1),
    ],
)
def test_rejects_invalid_setting(spark, tiny_dir, job, setting, value):
    with pytest.raises(InvalidSettings, match=f"^{setting} must be"):
        JOBS[job](spark, tiny_dir, **{setting: value})


def test_file_ingestion_is_idempotent(spark, tmp_path, out):
    # The malformed lines are synthetic test data.
    monday = [(1, "mon.txt", "1\ta"), (2, "mon.txt", "cut off")]
    tuesday = [(3, "tue.txt", "1\ta"), (4, "tue.txt", "yes\tb")]
    preparation.example_lines_ingest(
        spark, write_tables(tmp_path / "first", {"example_lines": monday}), out
    )
    combined_dir = write_tables(tmp_path / "both", {"example_lines": monday + tuesday})
    result_df = preparation.example_lines_ingest(spark, combined_dir, out)
    assert sorted(row.line_id for row in result_df.collect()) == [1, 2, 3, 4]
    quarantined = collect_sorted(spark.read.parquet(f"{out}/quarantine"))
    assert quarantined == [
        ("mon.txt", 2, "cut off", "no_tab"),
        ("tue.txt", 4, "yes\tb", "bad_label"),
    ]


def test_validation_quarantines_exactly_the_invalid_rows(spark, awkward_dir, out):
    preparation.example_validation(spark, awkward_dir, out)
    quarantined = spark.read.parquet(f"{out}/quarantine").collect()
    invalid_ids = [
        row["row_id"]
        for row in read_rows(awkward_dir, "examples")
        if not plain.is_usable(row)
    ]
    assert sorted(row.row_id for row in quarantined) == sorted(invalid_ids)
    assert {row.verdict for row in quarantined} == {
        "null_features",
        "null_label",
        "non_finite_label",
    }


def test_import_partitions_by_model_and_quarantines_malformed_rows(
    spark, awkward_dir, tmp_path
):
    models.model_import(spark, awkward_dir, str(tmp_path))
    assert {path.name for path in tmp_path.glob("state/*=*")} == {
        f"model_id={key}" for key in (1, 2, 5, 8, 9)
    }
    quarantined = (
        spark.read.parquet(f"{tmp_path}/quarantine").filter("model_id = 9").collect()
    )
    assert len(quarantined) == count_malformed_rows(awkward_dir, 9)
    assert all(row.state in MALFORMED_STATES and row.problem for row in quarantined)


@pytest.mark.parametrize(
    ("job", "optimizer"),
    [(training.ftrl_fit, Ftrl(rounds=2)), (training.adadelta_fit, Adadelta(rounds=2))],
)
def test_fit_writes_model_and_logs_progress(
    spark, awkward_dir, out, reports, job, optimizer
):
    model_df = job(spark, awkward_dir, out, optimizer=optimizer, report_loss=True)
    assert collect_sorted(
        filter_valid_rows(read_model_text(spark, f"{out}/model"))
    ) == collect_sorted(model_df)
    skipped_count = sum(
        not plain.is_usable(row) for row in read_rows(awkward_dir, "examples")
    )
    assert read_model_metadata(spark, f"{out}/model")["skipped_rows"] == skipped_count
    assert (
        f"{skipped_count} rows skipped" in reports.text
        and reports.text.count("mean loss") == 2
    )


def test_loads_model_for_single_placement(spark, awkward_dir, out):
    models_df = training.ftrl_fit_per_placement(
        spark, awkward_dir, out, optimizer=SINGLE_PASS_FTRL
    )
    home_df = read_group_model(spark, f"{out}/models", "placement", "home")
    assert (
        collect_sorted(home_df)
        == collect_sorted(models_df.filter("placement = 'home'").drop("placement"))
        != []
    )


def test_resume_from_export_logs_malformed_row_count(spark, awkward_dir, out, reports):
    model_df = training.adadelta_resume_from_export(
        spark, awkward_dir, out, optimizer=Adadelta(rounds=1)
    )
    assert collect_sorted(
        filter_valid_rows(read_model_text(spark, f"{out}/model"))
    ) == collect_sorted(model_df)
    assert f"{count_malformed_rows(awkward_dir, 8)} rows unreadable" in reports.text


def test_score_from_model_files_quarantines_malformed_lines(spark, tmp_path, out):
    # The malformed lines are synthetic test data.
    exports = [
        ("1#a\t(%09)", "1,0,0"),
        ("1#a\t(%09)", "1,0,0"),
        ("1#b", "1,0,0)"),
        ("1#c,d", "1,0,0"),
        ("bias", None),
    ]
    tables = {
        "model_exports": [
            (1, "ftrl", "1#b", "9,0,0"),
            *((2, "ftrl", *pair) for pair in exports),
        ],
        "example_lines": [
            (1, "f", "yes\ta\t(%09)"),
            (2, "f", "\tb"),
            (3, "f", "no tab"),
        ],
    }
    scores_df = scoring.score_from_model_files(
        spark, write_tables(tmp_path / "data", tables), out
    )
    assert collect_sorted(scores_df) == [
        (1, pytest.approx(0.7310585786), 1),
        (2, 0.5, 0),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{out}/quarantine/model").select("line")
    ) == [("(1#b,1,0,0))",), ("(bias,)",)]
    assert collect_sorted(spark.read.parquet(f"{out}/quarantine/examples")) == [
        (3, "f", "no tab")
    ]
