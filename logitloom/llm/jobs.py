"""Jobs that run the corpus operators on the tables in a data directory, using production settings.

Input tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id,
embedding) and ``pages`` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logitloom.llm.columns import null_to_empty
from logitloom.llm.license_templates import BASE_PHRASES
from logitloom.llm.licenses import scan_licenses
from logitloom.llm.mixing import mix_by_quota, compute_source_quotas
from logitloom.llm.near_duplicates import NearDuplicates
from logitloom.llm.neighbours import build_index, search
from logitloom.llm.packing import pack_documents
from logitloom.llm.quality import fit_quality, score_quality
from logitloom.llm.sharding import write_shards
from logitloom.llm.toxicity import fit_toxicity, score_toxicity
from logitloom.llm.urls import ALLOW, BLOCK, UrlRule, build_host_graph, classify_pages
from logitloom.plans.checkpoints import new_checkpoint_path
from logitloom.sources.tables import read_table

# Minimum probability for a positive prediction.
DECISION_THRESHOLD = 0.5

# Per-record overhead in a shard, in addition to the text.
RECORD_HEADER_BYTES = 16

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = fit_quality(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _select_predictions(score_quality(documents, model), is_held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _select_predictions(score_toxicity(documents, model), is_held_out)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's licence matches: base phrase positions, all labels, and the highest score."""
    notices = F.col("notices")
    base_notices = F.col("base")
    base_labels = [template.label for template in BASE_PHRASES]
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned_df.withColumn(
        "base", F.filter(notices, lambda notice: notice["label"].isin(base_labels))
    ).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        _concat_labels(base_notices).alias("base_labels"),
        _concat_labels(notices).alias("labels"),
        F.coalesce(F.array_max(notices["score"]), F.lit(0.0)).alias("score"),
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = 40
) -> DataFrame:
    """Shuffle the documents into shards with equal row counts and return a manifest of the written records.

    Shards are balanced by row count, so changing the number of shards moves most rows and ``grown_shard`` is null.
    """
    written_df = write_shards(
        read_table(spark, data_dir, "documents"),
        output_dir or new_checkpoint_path(spark, "shards"),
        shards,
    )
    text_bytes = null_to_empty("text").cast("binary")
    return written_df.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, *, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return NearDuplicates(
        read_table(spark, data_dir, "documents"), width=width, threshold=threshold
    ).classes()


def nearest_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the ``k`` nearest other embeddings for each embedding whose id is divisible by ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours_df = search(
        build_index(embeddings),
        embeddings.filter(F.col("vec_id") % query_every == 0),
        k,
    )
    return neighbours_df.withColumnsRenamed(
        {"neighbour_id": "vec_id", "distance": "score"}
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack the documents into 1024-token sequences and return each chunk with a checksum of its token ids."""
    chunks_df = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave the sources, capping each at the mean text size per source. Documents over quota get no slot."""
    documents = read_table(spark, data_dir, "documents")
    return mix_by_quota(
        documents.select("doc_id", "source"), compute_source_quotas(documents)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to its host's propagated trust and distrust scores."""
    pages = read_table(spark, data_dir, "pages")
    classified_df = classify_pages(
        pages.select("page_id", "url"), URL_RULES, build_host_graph(pages)
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by hashing the id, so folds are stable as the corpus grows. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _select_predictions(scored_df: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _concat_labels(notices: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")
