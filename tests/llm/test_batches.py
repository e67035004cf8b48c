"""Tests for the executor-side NumPy helpers against plain Python reference implementations."""

import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logitloom.llm.batches import split_words, iter_text_slices
from logitloom.llm.hilbert import hilbert_keys
from logitloom.llm.markers import MarkerTerms
from logitloom.llm.shingles import shingle_sets
from logitloom.llm.tokens import ChunkEncoder, load_encoder
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text

TEXT_FRAGMENTS = [
    *"aB1.,'s<|é×漢😀 \n\t\r\x0b\x1c\x85\xa0\0",
    "  ",
    "'ll",
    " the",
    "abcdefghijklmno",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    (text_slice,) = iter_text_slices(pa.array(texts, pa.string()))
    words = split_words(text_slice)
    expected = [re.findall("[^ \t-\r]+", text or "") for text in texts]
    strings = words.spans.strings().to_pylist()
    hashes = words.spans.hashes().tolist()
    assert strings == list(
        itertools.chain(*expected)
    ) and words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(strings))
        == len(set(hashes))
        == len(set(zip(strings, hashes, strict=True)))
    )


def test_slices_preserve_text_boundaries_and_order():
    texts = [
        None,
        "x" * 2_000_000,
        *(generate_text(seed, 9000) for seed in range(30)),
        "",
    ]
    slices = list(
        iter_text_slices(
            pa.chunked_array(
                [pa.array(["skipped", *texts[:5]])[1:], pa.array(texts[5:])]
            )
        )
    )
    assert len(slices) > 4 and [
        text for text_slice in slices for text in text_slice.to_pylist()
    ] == [text or "" for text in texts]


def test_shingles_ignore_ascii_case_and_spacing_but_not_order():
    texts = ["a b c a b c a", "A  b\nC a B", "b a", "a b", "É", "é", " ", None]
    shingles = [set(hashes) for hashes in shingle_sets(pa.array(texts), 3)]
    assert list(map(len, shingles)) == [3, 3, 1, 1, 1, 1, 0, 0]
    assert (
        shingles[0] == shingles[1]
        and shingles[2] != shingles[3]
        and shingles[4] != shingles[5]
    )


def test_stems_match_only_short_suffixes_and_baseline_rate_is_subtracted():
    text = "Grump, GRUMPS (grumpé) grumpiness" + " x" * 46
    markers = MarkerTerms(("grump", "grump*", "x", "other"), (0, 0, 0.5, 0.1))
    row_indices, marker_indices, strengths = markers.strengths(pa.array([text, None]))
    assert (row_indices.tolist(), marker_indices.tolist(), strengths.tolist()) == (
        [0, 0, 0],
        [0, 1, 2],
        [1, 2, 21],
    )


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    encoder = load_encoder(path)
    assert isinstance(encoder, ChunkEncoder) == request.param.startswith("byte")
    return encoder, Tokenizer.from_file(path)


@given(texts=TEXTS)
@example(texts=[text for _, text, _ in EDGE_CASE_ROWS])
@example(texts=["".join(f"a{c}1{c}.{c} {c}{c} " for c in map(chr, range(1, 0x800)))])
@settings(deadline=None, max_examples=300)
def test_token_ids_match_tokenizer_on_cache_hit_and_miss(encoders, texts):
    encoder, tokenizer = encoders
    for text_slice in iter_text_slices(pa.array(texts, pa.string())):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in text_slice.to_pylist()
        ]
        for _ in range(2):
            token_ids, counts = encoder.encode(text_slice)
            assert [
                doc_tokens.tolist()
                for doc_tokens in np.split(token_ids, np.cumsum(counts)[:-1])
            ] == expected
