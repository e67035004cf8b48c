"""Jobs that build, validate and encode training examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logitloom.functions import encoding
from logitloom.functions.numbers import bucketize, finite_or_null
from logitloom.functions.times import utc_day
from logitloom.jobs.common import RARE_FEATURE_ADMISSION, resolve_output_dir
from logitloom.operators.admission import admit_features
from logitloom.operators.examples import (
    FATAL_VALIDATION_ERRORS,
    assign_shards,
    filter_scorable,
    usable,
    verdict,
)
from logitloom.operators.profiling import compute_quantile_edges
from logitloom.operators.warehouse import CLICK_FIELDS, build_click_examples
from logitloom.sources.bucket_edges import write_edges
from logitloom.sources.example_text import parse_lines
from logitloom.sources.tables import append_if_absent, read_table, write_table


def labeled_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training set from impressions and the product catalog, with a label and field string per view.

    Writes the result to ``examples``.
    """
    click_examples = build_click_examples(
        read_table(spark, data_dir, "impressions"),
        read_table(spark, data_dir, "products"),
    )
    examples = click_examples.withColumn(
        "features", encoding.join_fields(F.col("features"))
    )
    return write_table(examples, f"{resolve_output_dir(spark, output_dir)}/examples")


def example_lines_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw training lines into a typed table, recording a reason for each rejected line.

    Appends valid lines to ``examples`` and invalid lines to ``quarantine``. Previously ingested lines are
    skipped, so reloading a file is idempotent. Returns all lines ingested so far.
    """
    output_root = resolve_output_dir(spark, output_dir)
    lines = parse_lines(read_table(spark, data_dir, "example_lines"))
    key_cols = ["source_file", "line_id"]
    is_valid = F.col("problem").isNull()
    accepted = append_if_absent(
        lines.filter(is_valid).select(*key_cols, "label", "features"),
        f"{output_root}/examples",
        key_cols,
    )
    rejected = append_if_absent(
        lines.filter(~is_valid).select(*key_cols, "line", "problem"),
        f"{output_root}/quarantine",
        key_cols,
    )
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "line_id", "label", "features", "problem"
    )


def example_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate examples and count rows and duplicates by arrival day and validation result.

    Writes rows with fatal validation errors to ``quarantine``, with the reason in the ``verdict`` column.
    """
    validated = read_table(spark, data_dir, "examples").withColumn(
        "verdict", verdict(len(CLICK_FIELDS))
    )
    write_table(
        validated.filter(F.col("verdict").isin(*FATAL_VALIDATION_ERRORS)),
        f"{resolve_output_dir(spark, output_dir)}/quarantine",
    )
    row_count = F.count(F.lit(1))
    return validated.groupBy(
        utc_day(F.col("arrived_at")).alias("arrival_day"), "verdict"
    ).agg(
        row_count.alias("row_count"),
        (row_count - F.count_distinct("row_id")).alias("repeat_count"),
    )


def feature_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each usable example's field string as named one-hot features, with the bias feature last."""
    encoded = encoding.encode(encoding.split_fields(F.col("features")))
    return usable(read_table(spark, data_dir, "examples")).select(
        "row_id", "label", encoded.alias("encoded")
    )


def feature_drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop missing fields and return each example's remaining features and number of dropped slots."""
    slots = encoding.encode_fields(encoding.split_fields(F.col("features")))
    encoded = filter_scorable(read_table(spark, data_dir, "examples")).select(
        "row_id", slots.alias("slots")
    )
    cleaned = encoded.withColumn("present", encoding.drop_missing(F.col("slots")))
    return cleaned.select(
        "row_id", "present", (F.size("slots") - F.size("present")).alias("dropped")
    )


def feature_add_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the bias feature to each row of caller-named features that lacks it, including empty rows."""
    feature_names = encoding.drop_missing(encoding.split_fields(F.col("features")))
    examples = filter_scorable(read_table(spark, data_dir, "named_examples")).select(
        "row_id", feature_names.alias("given")
    )
    return examples.select(
        "row_id",
        encoding.add_bias(F.col("given")).alias("names"),
        (~F.array_contains("given", encoding.BIAS_FEATURE)).alias("bias_added"),
    )


def example_rebalance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = 200,
) -> DataFrame:
    """Rebalance usable examples into evenly sized shards, regardless of key skew.

    Writes one partition directory per shard under ``shards``. Large shards are written by multiple tasks.
    """
    examples = usable(read_table(spark, data_dir, "examples")).select(
        "row_id", "label", "features"
    )
    sharded = assign_shards(examples, shards).hint("rebalance", "shard")
    return write_table(
        sharded, f"{resolve_output_dir(spark, output_dir)}/shards", ["shard"]
    )


def feature_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag admitted feature occurrences. Visitors and campaigns not in the model are admitted with probability 0.5."""
    examples = filter_scorable(read_table(spark, data_dir, "named_examples")).select(
        "row_id", "features"
    )
    decisions = admit_features(
        examples,
        read_table(spark, data_dir, "ftrl_state"),
        RARE_FEATURE_ADMISSION,
        named=True,
    )
    return decisions.select("row_id", "slot", "feature", "candidate", "admitted")


def price_quantile_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = 16,
) -> DataFrame:
    """Discretize prices into quantile buckets, since the trainers only accept categorical fields.

    Writes the bucket edges to ``edges`` so scoring can load them with ``read_edges`` and apply the same buckets.
    """
    price = F.col("price")
    prices = read_table(spark, data_dir, "impressions").select(
        "impression_id", finite_or_null(price).alias("price")
    )
    edges = compute_quantile_edges(prices, price, buckets)
    write_edges(spark, edges, f"{resolve_output_dir(spark, output_dir)}/edges")
    return prices.withColumn("bucket", bucketize(price, edges))
