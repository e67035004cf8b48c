"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from logitloom import Ftrl
from logitloom.cli import main
from logitloom.jobs.catalog import JOBS, summary
from logitloom.sources.model_text import read_model_text, filter_valid_rows
from tests.support import plain
from tests.support.frames import collect_sorted
from tests.support.tables import read_rows


def test_train_then_score(spark, awkward_dir, tmp_path, caplog):
    input_path = f"{awkward_dir}/examples.parquet"
    optimizer_args = "--alpha 0.5 --beta 2 --l1 0.1 --l2 0 --positive-weight 3 --truncation 0.01 --rounds 2".split()
    main(
        [
            "train",
            "ftrl",
            "--input",
            input_path,
            "--output",
            str(tmp_path),
            "--report-loss",
            *optimizer_args,
        ]
    )

    rows = read_rows(awkward_dir, "examples")
    train_rows = [
        (row["label"], plain.encode_fields(row["features"]))
        for row in rows
        if plain.is_usable(row)
    ]
    expected = plain.train(
        train_rows,
        Ftrl(
            alpha=0.5,
            beta=2,
            l1=0.1,
            l2=0,
            positive_weight=3,
            truncation=0.01,
            rounds=2,
        ),
    )
    plain.assert_model_equal(
        filter_valid_rows(read_model_text(spark, f"{tmp_path}/model")), expected
    )
    assert f"{len(rows) - len(train_rows)} rows skipped" in caplog.text
    assert caplog.text.count("mean loss") == 2

    main(
        [
            "score",
            "--model",
            f"{tmp_path}/model",
            "--input",
            input_path,
            "--output",
            f"{tmp_path}/scores",
        ]
    )
    scores = dict(
        spark.read.parquet(f"{tmp_path}/scores")
        .select("row_id", "probability")
        .collect()
    )
    scorable = {
        row["row_id"]: plain.encode_fields(row["features"])
        for row in rows
        if row["features"] is not None
    }
    assert scores == pytest.approx(
        {
            row_id: plain.predict(expected, features)
            for row_id, features in scorable.items()
        }
    )


@pytest.mark.parametrize(
    "mistake",
    ["ftrl --alpha 0", "ftrl --l2 nan", "adadelta --rho 2", "adadelta --partitions 0"],
)
def test_rejects_invalid_settings_before_reading_input(mistake, capsys):
    with pytest.raises(SystemExit):
        main(["train", *mistake.split(), "--input", "nowhere", "--output", "nowhere"])
    assert "must be" in capsys.readouterr().err


def test_run_writes_job_output_and_result(spark, tiny_dir, tmp_path):
    main(
        [
            "run",
            "model_truncate",
            "--data",
            tiny_dir,
            "--output",
            f"{tmp_path}/out",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/model").count()
        == spark.read.parquet(f"{tmp_path}/result").count()
        > 0
    )


def test_run_overrides_job_and_optimizer_settings(spark, tiny_dir, tmp_path):
    overrides = "--set folds=2 --set rounds=1 --set l1=9".split()
    main(
        [
            "run",
            "ftrl_cross_validation",
            "--data",
            tiny_dir,
            "--result",
            f"{tmp_path}/result",
            *overrides,
        ]
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/result").select("fold", "features_kept")
    ) == [(0, 0), (1, 0)]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ("rho=1", "no setting rho"),
        ("alpha=0", "alpha must be"),
        ("alpha", "is not a name"),
    ],
)
def test_run_rejects_unknown_and_invalid_settings(change, complaint, capsys):
    with pytest.raises(SystemExit):
        main(["run", "ftrl_fit", "--data", "nowhere", "--set", change])
    assert complaint in capsys.readouterr().err


def test_lists_every_job_with_its_summary(capsys):
    main(["jobs"])
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(summaries) == list(JOBS) and all(
        text.endswith(".") for text in summaries.values()
    )


def test_documented_job_list_is_up_to_date():
    docs_text = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "jobs.md")
        .read_text()
        .replace("`", "")
    )
    assert [
        name
        for name in JOBS
        if f"| {name} | {summary(name).replace('`', '')} |" not in docs_text
    ] == []


def test_scores_log_files_using_text_model_without_metadata(spark, tmp_path):
    for subdir, text in (
        ("model", "(1#a,0.5,2.0,-3.1E-4)\n(1#a,0.5,2.0,-3.1E-4)\nbias\t1,0,0\n"),
        ("log", "?\ta\n"),
    ):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "part-0").write_text(text)
    main(
        [
            "score",
            "--text",
            "--model",
            f"{tmp_path}/model",
            "--input",
            f"{tmp_path}/log",
            "--output",
            f"{tmp_path}/s",
        ]
    )
    assert [
        (row.line, row.margin) for row in spark.read.parquet(f"{tmp_path}/s").collect()
    ] == [("?\ta", 1.5)]
