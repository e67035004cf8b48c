"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory, which contains the
``labels`` used to train the two classifiers. All stages but the last preserve their input columns,
regardless of column names. See each operator for how it handles nulls, empty and long texts, duplicate rows
and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logitloom.llm.frames import unnest_columns, nest_columns
from logitloom.llm.jobs import DECISION_THRESHOLD, default_tokenizer
from logitloom.llm.mixing import mix_by_quota, compute_source_quotas
from logitloom.llm.near_duplicates import NearDuplicates
from logitloom.llm.packing import pack_documents
from logitloom.llm.quality import fit_quality, score_quality
from logitloom.llm.toxicity import fit_toxicity, score_toxicity
from logitloom.plans.checkpoints import new_checkpoint_path
from logitloom.sources.tables import read_table, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return unnest_columns(
        score_quality(nest_columns(docs, text=F.col("text")), model).filter(
            F.col("score") >= DECISION_THRESHOLD
        )
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier flags."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return unnest_columns(
        score_toxicity(nest_columns(docs, text=F.col("text")), model).filter(
            F.col("score") < DECISION_THRESHOLD
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return NearDuplicates(docs, width=5, threshold=0.8).representatives()


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents by quota, capping each source at the mean text volume per source."""
    mixed_df = mix_by_quota(
        nest_columns(docs, source=F.col("source")), compute_source_quotas(docs)
    )
    return unnest_columns(mixed_df.filter(F.col("slot").isNotNull()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into segments of 1024-token sequences, keeping similar documents adjacent."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to the shared directory."""
    checkpoint_dir = new_checkpoint_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{checkpoint_dir}/{name}")
    return docs
