"""Tests that sequence packing preserves all token IDs, leaves no gaps and groups similar documents."""

import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from logitloom.llm import jobs
from logitloom.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support.frames import frame, collect_sorted


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def check_contiguous_pieces(pieces, sequence_length):
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return pieces


def test_job_packs_every_token_exactly_once(spark, tiny_dir, ids_of):
    expected = {
        row.doc_id: ids_of(row.text)
        for row in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()
    }
    packed_counts = Counter()
    for piece in check_contiguous_pieces(
        jobs.sequence_packing(spark, tiny_dir).collect(), 1024
    ):
        token_ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length].tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }


def test_packs_edge_case_rows_regardless_of_partitioning(spark, ids_of):
    rows = EDGE_CASE_ROWS + [(n, "a common text " * 40, "a") for n in range(100, 1100)]
    docs_df = with_conflicting_columns(documents(spark, rows), "ids", "start")
    pieces = pack_documents(
        docs_df, jobs.default_tokenizer(), sequence_length=100
    ).collect()
    reassembled = []
    for piece in check_contiguous_pieces(pieces, 100):
        reassembled.append(
            (piece.doc_id, (reassembled.pop()[1] if piece.start else b"") + piece.ids)
        )
    assert Counter(reassembled) == Counter(
        (doc_id, ids_of(text).tobytes()) for doc_id, text, _ in rows
    )
    repacked_df = pack_documents(
        docs_df.repartition(3), jobs.default_tokenizer(), sequence_length=100
    )
    assert Counter(repacked_df.collect()) == Counter(pieces)
    assert pack_documents(docs_df.limit(0), jobs.default_tokenizer()).collect() == []


def test_packing_groups_documents_by_topic(spark):
    rng = random.Random(9)
    topics = [
        "rain wind cloud storm snow",
        "bread salt flour oven yeast",
        "goal team match coach score",
    ]
    texts = [" ".join(rng.choices(topics[n % 3].split(), k=300)) for n in range(150)]
    pieces = check_contiguous_pieces(
        pack_documents(
            make_numbered_documents(spark, texts), jobs.default_tokenizer()
        ).collect(),
        1024,
    )
    assert sum(a.doc_id % 3 != b.doc_id % 3 for a, b in pairwise(pieces)) < 15


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def to_bytes(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (0, 2, 1, to_bytes(7)),
        (0, 0, 2, to_bytes(5, 6)),
        (1, 0, 2, to_bytes(8, 0)),
    ]
    pieces_df = frame(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = collect_sorted(
        assemble_sequences(pieces_df, sequence_length=5, pad_id=9)
    )
    assert sequences == [
        (0, 3, to_bytes(5, 6, 7, 9, 9), [0, 2]),
        (1, 2, to_bytes(8, 0), [0]),
    ]
