"""Read and write training examples as text, one ``label<TAB>field string`` per line."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logitloom.functions.numbers import is_finite, parse_number
from logitloom.plans.barrier import with_columns_no_pushdown
from logitloom.sources.versions import VersionedTable

log = logging.getLogger(__name__)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def extract_field_string(line: Column) -> Column:
    """Return the text after the first tab, or null if the line has no tab."""
    return F.get(F.split(line, "\t", 2), 1)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``label``, ``features`` and ``problem`` columns.

    For malformed lines, ``problem`` is ``no_tab`` or ``bad_label`` and the other two columns are null.
    Whitespace is not trimmed, and tabs after the first are part of the field string.
    """
    raw_label = F.substring_index("line", "\t", 1)
    parsed_df = with_columns_no_pushdown(
        lines_df,
        {
            "label": parse_number(raw_label),
            "features": extract_field_string(F.col("line")),
        },
    )
    error_code = F.when(F.col("features").isNull(), "no_tab").when(
        ~is_finite(F.col("label")), "bad_label"
    )
    validated_df = parsed_df.withColumn("problem", error_code)
    return validated_df.withColumns(
        {
            name: F.when(F.col("problem").isNull(), F.col(name))
            for name in ("label", "features")
        }
    )


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read a directory of text files into ``source_file`` and ``line`` columns."""
    text_df = spark.read.text(input_dir, recursiveFileLookup=True)
    return text_df.select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )


def load_text_examples(
    spark: SparkSession, input_dir: str, quarantine_path: str
) -> DataFrame:
    """Load examples from text files. Quarantine malformed lines and their error codes in a versioned table."""
    parsed_df = parse_lines(read_lines(spark, input_dir))
    is_malformed = F.col("problem").isNotNull()
    rejected_df = parsed_df.filter(is_malformed).select(
        "source_file", "line", "problem"
    )
    quarantine_version = VersionedTable(spark, quarantine_path).publish(rejected_df)
    log.info(
        "%d malformed lines set aside in %s",
        quarantine_version.read().count(),
        quarantine_path,
    )
    return parsed_df.filter(~is_malformed).select("label", "features")


def write_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Write the ``line`` column to a new directory of text files so that it round-trips unchanged.

    The reader strips one byte order mark (BOM) from the start of each file, so an extra BOM is prepended
    when a file's first line already starts with one.
    """
    line = F.col("line")
    is_first_line = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    bom_prefix = F.when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    lines_df.select(F.concat(bom_prefix, line)).write.option(
        "maxRecordsPerFile", 0
    ).text(output_dir)
