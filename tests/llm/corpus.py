"""Synthetic documents and helpers shared by the corpus tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import frame

SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "draw",
    "size",
    "words",
    "digests",
    "bucket",
    "lane",
    "text_hash",
    "id",
    "_range",
    "_block",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic nonsense text with twelve words per line."""
    rng = random.Random(seed)
    syllables = ["ba", "ko", "ri", "mu", "te", "lö", "san", "vie", "dor", "ny"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


# Covers nulls in every column, blank and very long texts, and duplicate texts, rows and IDs.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\r\x0b\x0c", None),
    (4, "Word", "b"),
    (5, generate_text(5, 40_000), "b"),
    (6, generate_text(6, 60), "a"),
    (6, generate_text(6, 60), "a"),
    (7, generate_text(6, 60), "b"),
    (7, generate_text(7, 30), "b"),
    (None, generate_text(8, 30), "a"),
    (None, None, None),
    (-9, "İstanbul ẞ \N{KELVIN SIGN} 漢字 😀 \0 x\N{NO-BREAK SPACE}y", "a"),
    (2**62, "z" * 50_000, "b"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return frame(spark, rows, SCHEMA).coalesce(2)


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)])


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols)),
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file or directory in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()
