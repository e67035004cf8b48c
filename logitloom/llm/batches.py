"""Vectorized numpy text processing on executors. Words are spans of UTF-8 bytes, never Python objects."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use about 30x the memory of the input text, so each batch is processed in small slices.
_SLICE_BYTES = 2**19
SLICE_ROW_BITS = 16

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in ``data``, given by start offset and length."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> "Spans":
        return Spans(self.data, self.starts[indices], self.lengths[indices])

    def eight_bytes(self, offset: np.ndarray | int = 0) -> np.ndarray:
        """Read eight bytes at ``offset`` in each span as a little-endian uint64, zero-padded past the span's end."""
        padded = np.concatenate([self.data, np.zeros(16, np.uint8)])
        strided_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        return strided_view[self.starts + offset] & _LOW_BYTE_MASKS.take(
            self.lengths - offset, mode="clip"
        )

    def hashes(self) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each span's full contents."""
        hashes = splitmix64(self.eight_bytes()) + self.lengths.astype(np.uint64)
        long_indices = np.flatnonzero(self.lengths > 8)
        block_counts = (self.lengths[long_indices] - 1) >> 3
        offsets = 8 * (indices_within_runs(block_counts) + 1)
        tail_hashes = splitmix64(
            splitmix64(
                self.take(np.repeat(long_indices, block_counts)).eight_bytes(offsets)
            )
            + offsets.astype(np.uint64)
        )
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(block_counts)[:-1]
        )
        return hashes

    def strings(self) -> pa.Array:
        content = self.data[
            np.repeat(self.starts, self.lengths) + indices_within_runs(self.lengths)
        ]
        return from_byte_buffers(
            content, lengths_to_offsets(self.lengths), pa.large_string()
        )


@dataclass(frozen=True)
class WordBatch:
    """Word spans for a slice of texts, with each word's row index (``owners``) and each row's word count."""

    spans: Spans
    owners: np.ndarray
    counts: np.ndarray


def iter_text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Yield the texts in order, in small slices. Nulls become empty strings, and no text is split across slices."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        offsets = lengths_to_offsets(pc.binary_length(chunk).fill_null(0).to_numpy())
        start = 0
        while start < len(chunk):
            rows_within_limit = (
                int(
                    np.searchsorted(
                        offsets, offsets[start] + _SLICE_BYTES, side="right"
                    )
                )
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), 2**SLICE_ROW_BITS)
            yield chunk.slice(start, num_rows).fill_null("").cast(pa.large_string())
            start += num_rows


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of an Arrow large string or large binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. Zero-copy inverse of :func:`to_byte_buffers`."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def split_words(texts: pa.Array, translation: bytes | None = None) -> WordBatch:
    """Split a slice of texts on ASCII whitespace, after applying the optional byte ``translation`` table."""
    data, offsets = to_byte_buffers(texts)
    if translation:
        data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    counts = np.diff(np.searchsorted(starts, offsets))
    return WordBatch(
        Spans(data, starts, ends + 1 - starts),
        np.repeat(np.arange(len(texts)), counts),
        counts,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def indices_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, for consecutive runs of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` for integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
