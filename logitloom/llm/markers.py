"""Extraction and scoring of marker terms: words and stems that distinguish a set of documents from the corpus.

Text is lowercased and split on ASCII whitespace and punctuation. A word's *terms* are the word itself and its
stems, formed by removing a suffix of up to four bytes and written ``stem*``. Stems aggregate counts across the
inflected forms of a word.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logitloom.llm.batches import (
    SLICE_ROW_BITS,
    Spans,
    WordBatch,
    indices_within_runs,
    to_byte_buffers,
    sorted_distinct,
    split_words,
    iter_text_slices,
)
from logitloom.plans.checkpoints import checkpoint
from logitloom.plans.sizing import Sized, materialize

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_STEM_MARKER = "*"
_MAX_SUFFIX_LENGTH = 4
_MIN_STEM_LENGTH = 3

# Minimum odds ratio of a marker occurring in an example versus in any corpus text.
_MIN_ODDS_RATIO = 3.0

# Smoothing constant added to each text's word count, to limit the weight of a single word in a very short text.
_BASE_WORDS = 50

# Each occurrence is packed into one integer: the term hash in the high bits and the text index in these low bits.
_TEXT_INDEX_MASK = np.uint64(2**SLICE_ROW_BITS - 1)

# Sentinel key for the total text and word counts. It cannot collide with a term key, whose low bits are 0.
_TOTALS_KEY = 1


@dataclass(frozen=True)
class MarkerTerms:
    """Marker terms and their corpus frequencies, in occurrences per word."""

    terms: Sequence[str] = ()
    rates: Sequence[float] = ()

    def strengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positive strengths in sparse COO format: text indices, marker indices and strengths.

        Strength is the observed minus the expected count, normalized by the square root of the text length to avoid
        favouring long texts. A strength of 1 is one excess occurrence in 50 words, or three in 850.
        """
        keys = _hash_term_strings(self.terms)
        rates = np.array(self.rates)
        chunks = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0, np.float32))]
        row_offset = 0
        for words in map(_tokenize, iter_text_slices(texts)):
            occurrences = np.sort(_encode_occurrences(words))
            starts = np.searchsorted(occurrences, keys)
            hit_counts = (
                np.searchsorted(occurrences, keys | _TEXT_INDEX_MASK, side="right")
                - starts
            )
            text_indices = (
                occurrences[
                    np.repeat(starts, hit_counts) + indices_within_runs(hit_counts)
                ]
                & _TEXT_INDEX_MASK
            ).astype(np.intp)
            flat_indices, term_freqs = np.unique(
                text_indices * len(keys) + np.repeat(np.arange(len(keys)), hit_counts),
                return_counts=True,
            )
            rows, markers = np.divmod(flat_indices, len(keys))
            excess = term_freqs - words.counts[rows] * rates[markers]
            strengths = (
                excess * np.sqrt(2 * _BASE_WORDS / (words.counts[rows] + _BASE_WORDS))
            ).astype(np.float32)
            is_positive = strengths > 0
            chunks.append(
                (
                    rows[is_positive] + row_offset,
                    markers[is_positive],
                    strengths[is_positive],
                )
            )
            row_offset += len(words.counts)
        return tuple(map(np.concatenate, zip(*chunks, strict=True)))


def find_marker_terms(examples: Sized, corpus: DataFrame) -> MarkerTerms:
    """Return all terms strongly overrepresented in the examples relative to the corpus, most significant first.

    Both inputs need a ``text`` column, and the corpus must include the examples. Every term found in at least two
    examples is a candidate and is tested in Spark. The G statistic threshold grows with the number of candidates to
    limit false positives.
    """
    grouped_examples = examples.frame.mapInArrow(
        _count_all_terms, "key long, term string, texts long"
    ).groupBy("key")
    candidates = materialize(
        grouped_examples.agg(
            F.min("term").alias("term"), F.sum("texts").alias("held")
        ).filter("held > 1")
    )
    if not candidates.rows:
        return MarkerTerms()
    grouped_corpus = corpus.mapInArrow(
        _count_all_keys, "key long, texts long, times long"
    ).groupBy("key")
    counts_df = grouped_corpus.agg(
        F.sum("texts").alias("texts"), F.sum("times").alias("times")
    )
    is_candidate = F.isnotnull("term")
    is_total = F.col("key") == _TOTALS_KEY
    joined_df = checkpoint(
        counts_df.join(candidates.frame, "key", "left").filter(is_candidate | is_total)
    )
    total_texts, total_words = (
        joined_df.filter(is_total).select("texts", "times").first()
    )

    p_example = F.col("held") / (examples.rows + 1)
    p_corpus = F.col("texts") / (total_texts + 1)
    g_statistic = (
        2
        * examples.rows
        * (
            p_example * F.log(p_example / p_corpus)
            + (1 - p_example) * F.log((1 - p_example) / (1 - p_corpus))
        )
    )
    odds_ratio = p_example * (1 - p_corpus) / (p_corpus * (1 - p_example))
    markers_df = joined_df.filter(
        is_candidate
        & (odds_ratio >= _MIN_ODDS_RATIO)
        & (g_statistic > math.log(candidates.rows + 1))
    )
    marker_table = markers_df.select(
        "term", (F.col("times") / total_words).alias("rate"), g_statistic.alias("g")
    ).toArrow()
    marker_table = marker_table.sort_by([("g", "descending"), ("term", "ascending")])
    return MarkerTerms(
        tuple(marker_table["term"].to_pylist()), tuple(marker_table["rate"].to_pylist())
    )


def _tokenize(texts: pa.Array) -> WordBatch:
    return split_words(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACE)


def _iter_terms(words: WordBatch) -> Iterator[tuple[Spans, np.ndarray, bool]]:
    """Yield ``(terms, text_indices, is_stem)`` for whole words, then for each suffix length."""
    word_spans = words.spans
    yield word_spans, words.owners, False
    for suffix_length in range(1, _MAX_SUFFIX_LENGTH + 1):
        eligible_indices = np.flatnonzero(
            word_spans.lengths >= _MIN_STEM_LENGTH + suffix_length
        )
        stems = Spans(
            word_spans.data,
            word_spans.starts[eligible_indices],
            word_spans.lengths[eligible_indices] - suffix_length,
        )
        is_char_boundary = word_spans.data[stems.starts + stems.lengths] >> 6 != 0b10
        yield stems.take(is_char_boundary), words.owners[
            eligible_indices[is_char_boundary]
        ], True


def _hash_term_spans(terms: Spans, is_stem: bool | np.ndarray) -> np.ndarray:
    hashes = terms.hashes()
    return np.where(is_stem, ~hashes, hashes) & ~_TEXT_INDEX_MASK


def _hash_term_strings(terms: Sequence[str]) -> np.ndarray:
    data, offsets = to_byte_buffers(
        pa.array([term.removesuffix(_STEM_MARKER) for term in terms], pa.large_string())
    )
    return _hash_term_spans(
        Spans(data, offsets[:-1], np.diff(offsets)),
        np.array([term.endswith(_STEM_MARKER) for term in terms]),
    )


def _encode_occurrences(words: WordBatch) -> np.ndarray:
    return np.concatenate(
        [
            _hash_term_spans(terms, is_stem) | text_indices.astype(np.uint64)
            for terms, text_indices, is_stem in _iter_terms(words)
        ]
    )


def _count_all_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in map(_tokenize, iter_text_slices(batch["text"])):
            per_text_keys = (
                sorted_distinct(_encode_occurrences(words)) & ~_TEXT_INDEX_MASK
            )
            term_strings, keys = [], []
            for terms, _, is_stem in _iter_terms(words):
                suffix = _STEM_MARKER if is_stem else ""
                term_strings.append(
                    pc.binary_join_element_wise(
                        terms.strings().cast(pa.string()), suffix, ""
                    )
                )
                keys.append(_hash_term_spans(terms, is_stem))
            unique_keys, first_indices = np.unique(
                np.concatenate(keys), return_index=True
            )
            doc_freqs = np.unique(per_text_keys, return_counts=True)[1]
            unique_terms = pa.concat_arrays(term_strings).take(first_indices)
            yield pa.record_batch(
                {
                    "key": unique_keys.view(np.int64),
                    "term": unique_terms,
                    "texts": doc_freqs,
                }
            )


def _count_all_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency and occurrence count for each slice of texts."""
    for batch in batches:
        for words in map(_tokenize, iter_text_slices(batch["text"])):
            occurrences = _encode_occurrences(words)
            keys, term_freqs = np.unique(
                occurrences & ~_TEXT_INDEX_MASK, return_counts=True
            )
            doc_freqs = np.unique(
                sorted_distinct(occurrences) & ~_TEXT_INDEX_MASK, return_counts=True
            )[1]
            yield pa.record_batch(
                {
                    "key": np.append(keys.view(np.int64), _TOTALS_KEY),
                    "texts": np.append(doc_freqs, len(words.counts)),
                    "times": np.append(term_freqs, len(words.owners)),
                }
            )
