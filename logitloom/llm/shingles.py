"""The shingle sets of a corpus, each in one global order: rarest shingles first.

A corpus has about as many shingles as words, too many to shuffle as rows. So distinct texts are dealt into blocks,
and each block sends its shingles, as packed 32-bit tags, to the counters that own them. A counter answers with one
byte per tag: the logarithm of the number of texts that hold it. Colliding tags only make a shingle look more
common than it is, alike in every text, so the order stays consistent.

A shingle that no other text holds can be in no intersection. It is counted in its set's size and then forgotten.
"""

import string
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logitloom.llm.batches import (
    from_byte_buffers,
    lengths_to_offsets,
    to_byte_buffers,
    splitmix64,
    sorted_distinct,
    split_words,
    iter_text_slices,
)
from logitloom.llm.columns import null_to_empty
from logitloom.llm.frames import limit_arrow_batch_size, estimate_num_tasks

_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


def text_hash(text: Column | str) -> Column:
    """What identifies a text and its exact copies. Null is the empty text."""
    return F.unhex(F.md5(null_to_empty(text)))


def build_ordered_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """For each distinct ``text``: its ``text_hash``, a ``node`` number, its set's ``size`` and its ``shared`` shingles.

    ``shared`` lists, rarest first, the 64-bit hashes of the shingles that another text may hold too. It is left
    empty if they are too few for a similarity of ``threshold`` with anything.
    """
    limit_arrow_batch_size(texts.sparkSession)
    size = texts.agg(F.sum(F.octet_length(null_to_empty("text")) + 64)).first()[0] or 0
    count = estimate_num_tasks(texts.sparkSession, size, block_bytes)

    def ask(block: pa.Table) -> pa.Table:
        return _build_frequency_requests(block, width, count)

    def order(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _order_block_shingles(block, answers, width, threshold)

    # Both readers of the blocks take the same columns, so they share one shuffle of the texts.
    blocks = (
        texts.select(text_hash("text").alias("text_hash"), "text")
        .mapInArrow(_deduplicate_within_partition, "text_hash binary, text string")
        .withColumn("block", F.pmod(F.xxhash64("text_hash"), F.lit(count)).cast("int"))
        .repartitionById(count, "block")
        .dropDuplicates(["block", "text_hash"])
    )
    answers = (
        blocks.groupBy("block")
        .applyInArrow(ask, "asker int, counter int, tags binary, counts binary")
        .repartitionById(count, "counter")
        .groupBy("counter")
        .applyInArrow(
            _compute_frequency_levels, "asker int, counter int, levels binary"
        )
        .repartitionById(count, "asker")
    )
    paired = blocks.groupBy("block").cogroup(answers.groupBy("asker"))
    return paired.applyInArrow(
        order, "text_hash binary, node long, size long, shared array<long>"
    )


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order. Fewer than ``width`` words make one shingle."""
    sets = []
    for part in iter_text_slices(texts):
        words = split_words(part, _LOWERCASE_TABLE)
        # Zeros after each text keep shingles from running into the next, and fill up a text that is too short.
        starts = lengths_to_offsets(words.counts + width - 1)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[np.arange(len(words.owners)) + words.owners * (width - 1)] = (
            words.spans.hashes()
        )
        hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(width):
            hashes = splitmix64(hashes + padded[offset : offset + len(hashes)])
        shingles = np.maximum(words.counts - width + 1, words.counts > 0)
        sets += [
            sorted_distinct(hashes[start : start + n])
            for start, n in zip(starts[:-1], shingles, strict=True)
        ]
    return sets


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Let a task pass on each text once, so that a large group of copies does not flood its block."""
    seen = set()
    for batch in batches:
        fresh = np.zeros(len(batch), bool)
        for row, digest in enumerate(batch["text_hash"].to_pylist()):
            fresh[row] = digest not in seen
            seen.add(digest)
        yield batch.filter(fresh)


def _build_frequency_requests(block: pa.Table, width: int, counters: int) -> pa.Table:
    """The high half of a hash picks its counter, and the low half is its tag."""
    hashes, counts = np.unique(
        np.concatenate(shingle_sets(block["text"], width)), return_counts=True
    )
    owners, lengths = np.unique(
        (hashes >> np.uint64(32)) * np.uint64(counters) >> np.uint64(32),
        return_counts=True,
    )
    offsets = 4 * lengths_to_offsets(lengths)
    return pa.table(
        {
            "asker": np.full(len(owners), block["block"][0].as_py(), np.int32),
            "counter": owners.astype(np.int32),
            "tags": _pack_binary(hashes.astype("<u4"), offsets),
            "counts": _pack_binary(counts.astype("<u4"), offsets),
        }
    )


def _compute_frequency_levels(questions: pa.Table) -> pa.Table:
    """Level 0 for a tag of one text, and one more for each doubling."""
    tags, offsets = _unpack_binary(questions["tags"])
    counts, _ = _unpack_binary(questions["counts"])
    # Sorting tags with their places packed beside them is several times faster than an indirect sort.
    ordered = np.sort(
        tags.view("<i4").astype(np.int64) << 32 | np.arange(len(tags) // 4)
    )
    places = ordered & 0xFFFFFFFF
    runs = np.cumsum(np.diff(ordered >> 32, prepend=ordered[0] >> 32) > 0)
    levels = np.empty(len(places), np.uint8)
    levels[places] = np.ceil(
        np.log2(np.bincount(runs, counts.view("<u4")[places]))
    ).astype(np.uint8)[runs]
    return questions.select(["asker", "counter"]).append_column(
        "levels", _pack_binary(levels, offsets // 4)
    )


def _order_block_shingles(
    block: pa.Table, answers: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    block = block.sort_by("text_hash")
    sets = shingle_sets(block["text"], width)
    sizes = np.array([len(hashes) for hashes in sets], np.int64)
    _, which = np.unique(np.concatenate(sets), return_inverse=True)
    all_levels = _unpack_binary(answers.sort_by("counter")["levels"])[0][which]
    shared = []
    for hashes, (start, end) in zip(
        sets, pairwise(lengths_to_offsets(sizes)), strict=True
    ):
        levels = all_levels[start:end]
        count = int(np.count_nonzero(levels))
        joinable = count * threshold.denominator >= len(hashes) * threshold.numerator
        kept = (
            hashes[np.argsort(levels, kind="stable")[len(hashes) - count :]]
            if joinable
            else hashes[:0]
        )
        shared.append(kept.view(np.int64))
    return pa.table(
        {
            "text_hash": block["text_hash"],
            "node": (block["block"][0].as_py() << 32) + np.arange(len(sets)),
            "size": sizes,
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )


def _pack_binary(values: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    return from_byte_buffers(values, byte_offsets, pa.large_binary()).cast(pa.binary())


def _unpack_binary(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return to_byte_buffers(column.cast(pa.large_binary()).combine_chunks())
