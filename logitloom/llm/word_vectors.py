"""Build word vectors by random indexing (Kanerva et al. 2000; Sahlgren 2005) and sum them into document embeddings.

Every word has a fixed *index vector*: a few +1 and -1 entries at positions set by its hash. A word's *context vector*
is the L2-normalized sum of the index vectors of its neighbours throughout the corpus. Its *shape vector* is the sum
of the index vectors of its word-shape features: its character classes, and whether it repeats the previous word.
Shapes provide a signal for words that are too rare to have a useful context.

Words are delimited by ASCII whitespace. They are hashed into the rows of a fixed-size table, so the table takes the
same few megabytes for any corpus.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logitloom.llm.batches import (
    WordBatch,
    lengths_to_offsets,
    splitmix64,
    split_words,
    iter_text_slices,
)

_TABLE_ROWS = 2**15
_DIMENSIONS = 32
_INDEX_SIGNS = (1, -1, 1, -1)

# A document embedding holds the summed context vectors, the summed shape vectors, and the word count.
EMBEDDING_SIZE = 2 * _DIMENSIONS + 1

# The bytes in each character class. Every punctuation mark is its own class.
_CHAR_CLASS_BYTES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    *(char.encode() for char in string.punctuation),
)


def fit_context_vectors(texts: DataFrame) -> np.ndarray:
    """Fit context vectors on every word in ``text`` and return them as matrix columns. Tasks emit only partial sums."""
    partial_sums_df = texts.select("text").mapInArrow(
        _sum_context_vectors, "row long, sums array<int>"
    )
    totals = (
        partial_sums_df.groupBy("row")
        .agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(_DIMENSIONS))))
        .toArrow()
    )
    table = np.zeros((_TABLE_ROWS, _DIMENSIONS))
    table[totals[0].to_numpy()] = (
        totals[1].combine_chunks().flatten().to_numpy().reshape(-1, _DIMENSIONS)
    )
    return (
        table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    ).T.astype(np.float32, order="C")


def embed_texts(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    """Return one embedding row of length ``EMBEDDING_SIZE`` per text."""
    embeddings = [
        _embed_slice(text_slice, context_vectors)
        for text_slice in iter_text_slices(texts)
    ]
    return np.vstack([np.empty((0, EMBEDDING_SIZE)), *embeddings])


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros((_DIMENSIONS, _TABLE_ROWS), np.int32)
    for batch in batches:
        for words in map(split_words, iter_text_slices(batch["text"])):
            hashes = words.spans.hashes()
            rows = _hash_to_table_rows(hashes)
            same_text = (words.owners[1:] == words.owners[:-1]).astype(np.int32)
            for sign, dimensions in zip(
                _INDEX_SIGNS, _hash_to_dimensions(hashes), strict=True
            ):
                np.add.at(
                    table.reshape(-1),
                    dimensions[1:] * _TABLE_ROWS + rows[:-1],
                    sign * same_text,
                )
                np.add.at(
                    table.reshape(-1),
                    dimensions[:-1] * _TABLE_ROWS + rows[1:],
                    sign * same_text,
                )
    rows = np.flatnonzero(table.any(axis=0))
    sums = pa.FixedSizeListArray.from_arrays(
        table.T[rows].reshape(-1), _DIMENSIONS
    ).cast(pa.list_(pa.int32()))
    yield pa.record_batch({"row": rows, "sums": sums})


def _embed_slice(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    words = split_words(texts)
    hashes = words.spans.hashes()
    nonempty_indices = np.flatnonzero(words.counts)
    rows = _hash_to_table_rows(hashes)
    starts = lengths_to_offsets(words.counts)[nonempty_indices]
    context_sums = np.zeros((len(texts), _DIMENSIONS))
    context_sums[nonempty_indices] = np.column_stack(
        [np.add.reduceat(values.take(rows), starts) for values in context_vectors]
    )
    shape_counts = _count_word_shapes(words, hashes)
    shape_vectors = _build_index_vectors(
        splitmix64(np.arange(1, shape_counts.shape[1] + 1, dtype=np.uint64))
    )
    return np.column_stack([context_sums, shape_counts @ shape_vectors, words.counts])


def _count_word_shapes(words: WordBatch, hashes: np.ndarray) -> np.ndarray:
    """Count words per text that contain each ``_CHAR_CLASS_BYTES`` class, lack a-z, or repeat the previous word."""
    char_classes = (*_CHAR_CLASS_BYTES, string.ascii_lowercase.encode())
    byte_to_mask = np.zeros(256, np.int64)
    for bit, class_bytes in enumerate(char_classes):
        byte_to_mask[list(class_bytes)] = 1 << bit
    masks = np.bitwise_or.reduceat(
        byte_to_mask.take(words.spans.data), words.spans.starts
    ) ^ (1 << len(_CHAR_CLASS_BYTES))
    masks[1:][
        (hashes[1:] == hashes[:-1]) & (words.owners[1:] == words.owners[:-1])
    ] |= 1 << len(char_classes)
    text_indices, masks = words.owners[masks != 0], masks[masks != 0]
    return np.column_stack(
        [
            np.bincount(text_indices, masks >> bit & 1, len(words.counts))
            for bit in range(len(char_classes) + 1)
        ]
    )


def _hash_to_table_rows(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) >> 32 & (_TABLE_ROWS - 1)


def _hash_to_dimensions(hashes: np.ndarray) -> list[np.ndarray]:
    """Return the index vector positions for each of ``_INDEX_SIGNS``. Each uses a disjoint segment, so none cancel."""
    segment_size = _DIMENSIONS // len(_INDEX_SIGNS)
    return [
        i * segment_size + (hashes.view(np.int64) >> 8 * i & (segment_size - 1))
        for i in range(len(_INDEX_SIGNS))
    ]


def _build_index_vectors(hashes: np.ndarray) -> np.ndarray:
    vectors = np.zeros((len(hashes), _DIMENSIONS))
    for sign, dimensions in zip(_INDEX_SIGNS, _hash_to_dimensions(hashes), strict=True):
        vectors[np.arange(len(hashes)), dimensions] = sign / np.sqrt(len(_INDEX_SIGNS))
    return vectors
