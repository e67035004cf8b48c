"""Pack documents into training sequences so that similar documents share a sequence.

Each document is represented by its relative token frequencies, reduced to four dimensions by a hashed random
projection. Documents are range-sorted by their Hilbert curve index in that space, and their token ids are
concatenated in that order and split into sequences. Every sequence except the last is full.

Texts are tokenized once. The token ids are written to shared storage and shuffled once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logitloom.functions.numbers import int_div
from logitloom.llm.batches import (
    from_byte_buffers,
    lengths_to_offsets,
    to_byte_buffers,
    splitmix64,
    iter_text_slices,
)
from logitloom.llm.frames import (
    limit_arrow_batch_size,
    require,
    share,
    repartition_small_input,
    estimate_num_tasks,
)
from logitloom.llm.hilbert import hilbert_keys
from logitloom.llm.tokens import TokenEncoder, load_encoder
from logitloom.plans.checkpoints import new_checkpoint_path
from logitloom.plans.ordering import with_prefix_sum
from logitloom.plans.sizing import materialize
from logitloom.sources.tables import write_table

_CURVE_DIMENSIONS = 4
_BITS_PER_DIMENSION = 15
_ID_BYTES = 4
_TASK_BYTES = 16 * 2**20


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    sequence_length: int = 1024,
    end_id: int = 0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the tokens into segments at sequence boundaries.

    Each segment has the document id, ``start`` (token offset in the document), ``length``, ``ids`` (little-endian
    uint32), ``doc_tokens``, ``sequence_id`` and ``offset`` (both zero-based, without gaps) and ``curve_key``.

    A null or empty text produces only ``end_id``. A long text spans as many sequences as needed. Documents with the
    same curve key are ordered by a hash of id and text, so the result is independent of partitioning and large
    groups of duplicates are split across tasks. Duplicate rows and rows with a null id are all packed. Empty input
    produces no segments, and other columns are ignored regardless of their names.
    """
    spark = documents.sparkSession
    encoder = load_encoder(tokenizer_path)
    require(sequence_length > 0, "sequence_length must be above 0")
    require(0 <= end_id < encoder.id_limit, "end_id must be an id of the tokenizer")
    limit_arrow_batch_size(spark)
    texts = repartition_small_input(
        documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    )
    tokenized = materialize(
        _tokenize_documents(texts, encoder, end_id, seed),
        lambda df: write_table(df, new_checkpoint_path(spark, "tokens")),
    )
    num_partitions = estimate_num_tasks(spark, tokenized.size_bytes, _TASK_BYTES)
    with_offsets = with_prefix_sum(
        tokenized.frame,
        ["curve_key", "draw"],
        F.col("doc_tokens"),
        "begin",
        num_partitions,
    )

    doc_start = F.col("begin")
    doc_end = F.col("begin") + F.col("doc_tokens")
    sequence_ids = F.sequence(
        int_div(doc_start, sequence_length), int_div(doc_end - 1, sequence_length)
    )
    sequence_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - segment_start
    bytes_per_token = encoder.dtype.itemsize
    ids = F.substring(
        "ids",
        (start * bytes_per_token + 1).cast("int"),
        (length * bytes_per_token).cast("int"),
    )
    segments = with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        F.col("id").alias(key),
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        "curve_key",
    )
    return segments.withColumn("ids", _widen_token_ids(F.col("ids"), encoder.dtype))


def assemble_sequences(
    segments: DataFrame, *, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into ``sequence_id, tokens, ids, offsets``, where ``offsets`` marks each segment's start.

    ``ids`` is padded to ``sequence_length``, unless the number of ``tokens`` is a power of two.
    """
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        sequence_length * _ID_BYTES,
        F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    ids = F.when(F.bit_count("tokens") == 1, concatenated).otherwise(padded)
    return sequences.select(
        "sequence_id",
        "tokens",
        ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def compute_curve_keys(
    ids: np.ndarray, offsets: np.ndarray, id_limit: int, seed: int
) -> np.ndarray:
    """Compute each document's Hilbert index by hashing its token ids to points and taking their mean."""
    hashes = splitmix64(
        splitmix64(np.arange(1, id_limit + 1, dtype=np.uint64))
        + np.uint64(seed % 2**64)
    )
    points = hashes.astype("<u8").view("<u2").reshape(id_limit, _CURVE_DIMENSIONS) >> (
        16 - _BITS_PER_DIMENSION
    )
    indices = ids.astype(np.intp)
    sums = [
        np.add.reduceat(axis.take(indices), offsets[:-1], dtype=np.int64)
        for axis in np.ascontiguousarray(points.T)
    ]
    return hilbert_keys(
        np.column_stack(sums) // np.diff(offsets)[:, None], _BITS_PER_DIMENSION
    )


def _tokenize_documents(
    texts: DataFrame, encoder: TokenEncoder, end_id: int, seed: int
) -> DataFrame:
    # Workers reuse broadcast values across tasks, which preserves the encoder's chunk cache.
    broadcast_encoder = share(texts.sparkSession, encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for text_slice in iter_text_slices(batch["text"]):
                ids, counts = broadcast_encoder.value.encode(text_slice)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                offsets = lengths_to_offsets(counts + 1)
                rows = batch.slice(row_offset, len(text_slice))
                row_offset += len(text_slice)
                yield pa.record_batch(
                    {
                        "id": rows["id"],
                        "draw": rows["draw"],
                        "curve_key": compute_curve_keys(
                            ids, offsets, broadcast_encoder.value.id_limit, seed
                        ),
                        "doc_tokens": np.diff(offsets),
                        "ids": from_byte_buffers(
                            ids, offsets * ids.itemsize, pa.large_binary()
                        ).cast(pa.binary()),
                    }
                )

    result_schema = StructType.fromDDL(
        "draw long, curve_key long, doc_tokens long, ids binary"
    )
    hashed = texts.withColumn("draw", F.xxhash64("id", "text"))
    return hashed.mapInArrow(tokenize, StructType([texts.schema["id"], *result_schema]))


def _widen_token_ids(ids: Column, storage_dtype: np.dtype) -> Column:
    """Widen token ids to 32 bits. They are stored and shuffled in the smallest type that fits the vocabulary."""

    @F.arrow_udf("binary")
    def widen(values: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(values.cast(pa.large_binary()))
        widened = data.view(storage_dtype).astype("<u4")
        return from_byte_buffers(
            widened, offsets // storage_dtype.itemsize * _ID_BYTES, pa.large_binary()
        ).cast(pa.binary())

    return ids if storage_dtype.itemsize == _ID_BYTES else widen(ids)
