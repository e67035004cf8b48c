"""Tests for the corpus jobs CLI."""

from logitloom.llm.cli import main


def test_cli_runs_job_and_writes_result(spark, tiny_dir, tmp_path):
    main(["url_verdicts", "--data", tiny_dir, "--result", f"{tmp_path}/verdicts"])
    assert (
        spark.read.parquet(f"{tmp_path}/verdicts").count()
        == spark.read.parquet(f"{tiny_dir}/pages.parquet").count()
    )
