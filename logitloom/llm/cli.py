"""Command-line interface for running a corpus job on a data directory and writing its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from logitloom.llm import jobs

_JOBS = (
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.license_scan,
    jobs.url_verdicts,
    jobs.near_duplicate_classes,
    jobs.nearest_neighbours,
    jobs.source_mix,
    jobs.shuffled_shards,
    jobs.sequence_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. The master, memory and checkpoint directory come from ``spark-submit`` or the cluster defaults."""
    parser = argparse.ArgumentParser(
        "logitloom.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--result", required=True, help="new Parquet table for the job's result"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("logitloom").getOrCreate()
    args.job(spark, args.data).write.parquet(args.result)
