"""Tests for sum-of-squares packing: token preservation, capacity limits and utilization."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapehouse.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    compute_shard_count,
)
from tapehouse.llm.queries import WORD_TOKENIZER, packed_sequences, tokenizer_path
from tapehouse.llm.tokenizing import DocumentEncoder
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows

ENCODER = DocumentEncoder.from_file(tokenizer_path(WORD_TOKENIZER), 1)


def expected_pieces(rows, tokenize, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*tokenize(text), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def get_sequence_lengths(pieces) -> Counter:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return lengths


@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(fill_levels, sequence, length):
        histogram = Counter(
            {**fill_levels, sequence: fill_levels.get(sequence, 0) + length}.values()
        )
        return sum(count**2 for level, count in histogram.items() if level < 12)

    packer, fill_levels = SumOfSquaresPacker(12), {}
    for length in lengths:
        candidates = [
            i for i, level in fill_levels.items() if level + length <= 12
        ] or [len(fill_levels)]
        min_cost = min(
            sum_of_squares(fill_levels, candidate, length) for candidate in candidates
        )
        sequence, offset = packer.place(length)
        assert sequence in candidates and offset == fill_levels.get(sequence, 0)
        assert sum_of_squares(fill_levels, sequence, length) == min_cost
        fill_levels[sequence] = offset + length


@pytest.mark.parametrize("length", [0, 13])
def test_rejects_empty_or_oversized_piece(length):
    with pytest.raises(ValueError, match="cannot place"):
        SumOfSquaresPacker(12).place(length)


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(spark, library_ids):
    rows = [*make_edge_case_rows(), (60, "a " * 63), (61, "a " * 64), (62, "a " * 127)]
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), ENCODER, 64), 3, 64
    )
    pieces = packed_df.collect()
    assert_same_rows(
        [piece[:5] for piece in pieces], expected_pieces(rows, library_ids, 64)
    )
    assert max(get_sequence_lengths(pieces).values()) == 64

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sum(map(len, sequences.values())) == sum(len(piece.ids) for piece in pieces)
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    rows = [(n, "a " * (n % 5)) for n in range(100)]
    first, second = (
        collect_sorted_rows(
            pack_pieces(
                split_into_pieces(documents(spark, rows, num_partitions), ENCODER, 16),
                2,
                16,
            )
        )
        for num_partitions in (1, 5)
    )
    assert first == second


def test_few_long_documents_use_multiple_shards(spark):
    docs_df = spark.range(200).selectExpr(
        "id AS doc_id", "repeat('a ', 500000 + int(id)) AS text"
    )
    assert compute_shard_count(docs_df) == 3


def test_repacks_underfilled_sequences_across_shards(spark):
    rows = [(n, "") for n in range(160)]
    pieces = pack_pieces(
        split_into_pieces(documents(spark, rows), ENCODER, 16), 7, 16
    ).collect()
    assert sorted(piece.doc_id for piece in pieces) == list(range(160))
    assert list(get_sequence_lengths(pieces).values()) == [16] * 10


def test_empty_input_returns_no_sequences(spark):
    docs_df = documents(spark, [])
    assert (
        pack_pieces(
            split_into_pieces(docs_df, ENCODER), compute_shard_count(docs_df)
        ).collect()
        == []
    )


def test_packed_sequences_has_near_full_utilization(
    spark, sample_corpus, sample_texts, library_ids
):
    pieces = packed_sequences(spark, sample_corpus).collect()
    expected = expected_pieces(sample_texts.items(), library_ids, 4096)
    assert_same_rows(
        [row[:5] for row in pieces], [(*e[:4], zlib.crc32(e[4])) for e in expected]
    )
    lengths = get_sequence_lengths(pieces)
    assert max(lengths.values()) <= 4096
    assert len(lengths) <= lengths.total() / 4096 + 2
