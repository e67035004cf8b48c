"""Compute the same token ids as a ``tokenizers`` file, many times faster for byte-level BPE vocabularies.

Such a tokenizer never merges across a boundary where whitespace follows a visible character, or where a comma or
full stop follows a letter. Texts are split at those boundaries, and the ids of short *chunks* are cached in a
fixed-size hash table that is probed for a whole slice of texts at once. Cache misses are encoded by ``tiktoken`` with
the file's own vocabulary, falling back to the original tokenizer where the two could disagree.
"""

import json
from collections.abc import Sequence
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from logitloom.llm.batches import Spans, lengths_to_offsets, to_byte_buffers, splitmix64

# The byte-level BPE pre-tokenization pattern.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Delimits chunks that are encoded in one call. A chunk that contains it falls back to the original tokenizer.
_SEPARATOR = "\0"

_TABLE_BITS = 20
_KEY_BYTES = 15
_IDS_PER_ENTRY = 7

# The concatenated token ids, and the token count of each span.
EncodedSpans = tuple[np.ndarray, np.ndarray]


def load_encoder(path: str) -> "TokenEncoder":
    """Load the fastest encoder for a tokenizer file. It can be broadcast, so executors need no copy of the file."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        ChunkEncoder
        if _is_plain_byte_bpe(json.loads(tokenizer.to_str()))
        else TokenEncoder
    )(tokenizer)


class TokenEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._definition = tokenizer.to_str()
        self.id_limit = max(tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.id_limit <= 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> EncodedSpans:
        """Encode a slice of texts without adding special tokens."""
        data, offsets = to_byte_buffers(texts)
        return self._by_tokenizer(Spans(data, offsets[:-1], np.diff(offsets)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _by_tokenizer(self, spans: Spans) -> EncodedSpans:
        encodings = [
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in spans.strings().to_pylist()
        ]
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
        )
        return ids, np.fromiter(map(len, encodings), np.int64)


class ChunkEncoder(TokenEncoder):
    """Encoder that splits texts into chunks and caches their token ids."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        added_tokens = tokenizer.get_added_tokens_decoder()
        byte_decoder = _byte_alphabet()
        vocabulary = tokenizer.get_vocab(with_added_tokens=False).items()
        self._ranks = {
            text.translate(byte_decoder).encode("latin-1"): token_id
            for text, token_id in vocabulary
            if token_id not in added_tokens
        }
        # Bytes that may start an added token, or a character whose class depends on the library's Unicode version.
        self._is_delicate = np.arange(256) >= 0xE0
        self._is_delicate[
            [
                ord(_SEPARATOR),
                *(token.content.encode()[0] for token in added_tokens.values()),
            ]
        ] = True

    def encode(self, texts: pa.Array) -> EncodedSpans:
        data, offsets = to_byte_buffers(texts)
        boundaries = _find_chunk_boundaries(data, offsets)
        chunks = Spans(data, boundaries[:-1], np.diff(boundaries))
        # A cache key is a chunk's bytes and length. An entry is its token ids and their count.
        key_low = chunks.eight_bytes()
        key_high = chunks.eight_bytes(8) << np.uint64(8) | np.minimum(
            chunks.lengths, 255
        ).astype(np.uint64)
        slots = (
            splitmix64(splitmix64(key_low) + key_high) >> np.uint64(64 - _TABLE_BITS)
        ).astype(np.intp)
        keys, entries = self._table
        cached_keys = keys.take(slots, axis=0)
        is_miss = (cached_keys[:, 0] != key_low) | (cached_keys[:, 1] != key_high)
        hits = entries.take(slots[~is_miss], axis=0)
        cached_result = (
            hits[np.arange(_IDS_PER_ENTRY + 1, dtype=self.dtype) < hits[:, -1:]],
            hits[:, -1],
        )

        miss_indices = np.flatnonzero(is_miss)
        ids, counts = self._merge(chunks.take(miss_indices))
        cacheable = np.flatnonzero(
            (chunks.lengths[miss_indices] <= _KEY_BYTES) & (counts <= _IDS_PER_ENTRY)
        )
        cacheable = cacheable[
            np.unique(slots[miss_indices[cacheable]], return_index=True)[1]
        ]
        insert_indices = miss_indices[cacheable]
        padded = ids.take(
            lengths_to_offsets(counts)[cacheable, None] + np.arange(_IDS_PER_ENTRY),
            mode="clip",
        )
        keys[slots[insert_indices]] = np.column_stack(
            [key_low[insert_indices], key_high[insert_indices]]
        )
        entries[slots[insert_indices]] = np.column_stack([padded, counts[cacheable]])

        ids, counts = _interleave(is_miss, (ids, counts), cached_result)
        return ids, np.diff(
            lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
        )

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros((2**_TABLE_BITS, 2), np.uint64), np.zeros(
            (2**_TABLE_BITS, _IDS_PER_ENTRY + 1), self.dtype
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        special_tokens = {_SEPARATOR: self.id_limit}
        return tiktoken.Encoding(
            "chunks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=special_tokens,
        )

    def _merge(self, chunks: Spans) -> EncodedSpans:
        content, offsets = to_byte_buffers(chunks.strings())
        needs_fallback = np.logical_or.reduceat(
            self._is_delicate[content], offsets[:-1]
        )
        fast_path_bytes = content[np.repeat(~needs_fallback, chunks.lengths)]
        joined = np.insert(
            fast_path_bytes, np.cumsum(chunks.lengths[~needs_fallback]), ord(_SEPARATOR)
        )
        ids = self._merger.encode_to_numpy(
            joined.tobytes().decode(), allowed_special="all"
        )
        is_separator = ids == self.id_limit
        fast_path_result = (
            ids[~is_separator].astype(self.dtype),
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
        )
        return _interleave(
            needs_fallback,
            self._by_tokenizer(chunks.take(needs_fallback)),
            fast_path_result,
        )


def _interleave(
    span_from_first: np.ndarray, first: EncodedSpans, second: EncodedSpans
) -> EncodedSpans:
    """Merge the results for two complementary sets of spans back into the original span order."""
    counts = np.empty(len(span_from_first), np.int64)
    counts[span_from_first], counts[~span_from_first] = first[1], second[1]
    token_from_first = np.repeat(span_from_first, counts)
    ids = np.empty(len(token_from_first), first[0].dtype)
    ids[token_from_first], ids[~token_from_first] = first[0], second[0]
    return ids, counts


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    # No character from U+00C0 to U+07FF is whitespace.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_visible_char[:-1] & is_whitespace[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _byte_alphabet() -> dict[int, int]:
    """Map code points back to bytes. Byte-level BPE numbers bytes with no visible Latin-1 character from U+0100."""
    invisible_bytes = (
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    )
    return dict(enumerate(invisible_bytes, start=0x100))


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and not any(
            _can_cross_chunk_boundary(token) for token in config["added_tokens"]
        )
        and _is_strictly_increasing(
            [model["vocab"][left + right] for left, right in model["merges"]]
        )
    )


def _can_cross_chunk_boundary(token: dict) -> bool:
    return (
        token["rstrip"]
        or token["single_word"]
        or not set(token["content"]).isdisjoint(" \n,.")
    )


def _is_strictly_increasing(ids: Sequence[int]) -> bool:
    return all(previous < current for previous, current in pairwise(ids))
