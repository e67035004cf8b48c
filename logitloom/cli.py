"""Command-line interface with the ``train``, ``score``, ``run`` and ``jobs`` subcommands."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logitloom.jobs import catalog
from logitloom.operators.scoring import score
from logitloom.operators.training import fit
from logitloom.optimizers import OPTIMIZERS
from logitloom.plans.sizing import materialize
from logitloom.settings import POSITIVE_INT, InvalidSettings
from logitloom.sources.example_text import (
    extract_field_string,
    load_text_examples,
    read_lines,
)
from logitloom.sources.model_text import (
    deduplicate_weights,
    read_model_text,
    write_model_text,
)
from logitloom.sources.tables import EXAMPLE_SCHEMA, write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Invalid settings are rejected before Spark starts."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("logitloom").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except InvalidSettings as exc:
        parser.error(str(exc))


def _run_train_command(arguments: argparse.Namespace) -> None:
    optimizer = arguments.kind.from_settings(vars(arguments))
    if arguments.partitions is not None:
        POSITIVE_INT.check("partitions", arguments.partitions)
    spark = _get_spark_session()
    if arguments.text:
        examples = load_text_examples(
            spark, arguments.input, f"{arguments.output}/quarantine"
        )
    else:
        examples = spark.read.schema(EXAMPLE_SCHEMA).parquet(arguments.input)
    fit_result = fit(
        examples,
        optimizer,
        partitions=arguments.partitions,
        track_loss=arguments.report_loss,
    )
    write_model_text(fit_result.model, arguments.output, fit_result.describe())


def _run_score_command(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    if arguments.text:
        examples = read_lines(spark, arguments.input).withColumn(
            "features", extract_field_string(F.col("line"))
        )
    else:
        examples = (
            spark.read.schema(EXAMPLE_SCHEMA)
            .parquet(arguments.input)
            .select("row_id", "features")
        )
    weights = materialize(deduplicate_weights(read_model_text(spark, arguments.model)))
    write_table(score(examples, weights), arguments.output)


def _run_job_command(arguments: argparse.Namespace) -> None:
    job = catalog.configure_job(arguments.job, arguments.output, dict(arguments.set))
    result = job(_get_spark_session(), arguments.data)
    if arguments.result is None:
        result.show(truncate=60)
    else:
        write_table(result, arguments.result)


def _list_jobs(arguments: argparse.Namespace) -> None:
    width = max(map(len, catalog.JOBS))
    for name in catalog.JOBS:
        print(f"{name:{width}}  {catalog.summary(name)}")


def _parse_setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a name, '=' and a JSON value"
        ) from None


def _get_spark_session() -> SparkSession:
    """Get or create the session. ``spark-submit`` or cluster defaults set the master, memory and checkpoint directory."""
    return SparkSession.builder.appName("logitloom").getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "logitloom", description="Sparse logistic regression on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    train_subparsers = subparsers.add_parser(
        "train", help="train a model"
    ).add_subparsers(required=True, metavar="optimizer")
    for name, optimizer_cls in OPTIMIZERS.items():
        train_parser = train_subparsers.add_parser(
            name, help=optimizer_cls.__doc__.splitlines()[0]
        )
        train_parser.set_defaults(command=_run_train_command, kind=optimizer_cls)
        train_parser.add_argument(
            "--input", required=True, help="Parquet examples with label and features"
        )
        train_parser.add_argument(
            "--text",
            action="store_true",
            help="the input is a folder of 'label<TAB>fields' lines",
        )
        train_parser.add_argument(
            "--output",
            required=True,
            help="folder that gets the model text, under model/",
        )
        train_parser.add_argument(
            "--report-loss", action="store_true", help="log the mean loss of every pass"
        )
        train_parser.add_argument(
            "--partitions", type=int, help="blocks of examples (default: by their size)"
        )
        for setting in fields(optimizer_cls):
            help_text = f"{setting.metadata['meaning']} (default: {setting.default})"
            train_parser.add_argument(
                f"--{setting.name.replace('_', '-')}", type=setting.type, help=help_text
            )

    score_parser = subparsers.add_parser(
        "score", help="score examples with a trained model"
    )
    score_parser.set_defaults(command=_run_score_command)
    score_parser.add_argument(
        "--model",
        required=True,
        help="folder of 'feature<TAB>state' or '(feature,state)' lines",
    )
    score_parser.add_argument(
        "--input", required=True, help="Parquet examples with row_id and features"
    )
    score_parser.add_argument(
        "--text",
        action="store_true",
        help="the input is a folder of 'label<TAB>fields' lines",
    )
    score_parser.add_argument(
        "--output", required=True, help="new Parquet table for the scores"
    )

    run_parser = subparsers.add_parser("run", help="run a job on a data folder")
    run_parser.set_defaults(command=_run_job_command)
    run_parser.add_argument(
        "job",
        choices=catalog.JOBS,
        metavar="job",
        help="a name that the jobs command lists",
    )
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--output",
        help="folder for what the job itself writes (default: a new shared folder)",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting",
    )
    run_parser.add_argument(
        "--result",
        help="new Parquet table for the job's result (default: show its first rows)",
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
