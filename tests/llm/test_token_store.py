"""Round-trip tests for Elias-Fano encoding and the token store built on it."""

import math
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapehouse.llm.elias_fano import EliasFano
from tapehouse.llm.queries import WORD_TOKENIZER, token_store_round_trip, tokenizer_path
from tapehouse.llm.token_store import Segment, read_token_store, write_token_store
from tapehouse.llm.tokenizing import DocumentEncoder
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows


def make_encoder(end_id=2):
    return DocumentEncoder.from_file(tokenizer_path(WORD_TOKENIZER), end_id)


def expected_documents(rows, library_ids, end_id=2):
    offset = 0
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        ids = np.array([*library_ids(text), end_id], "<u4")
        yield doc_id, offset, len(ids), ids.tobytes()
        offset += len(ids)


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), min_size=1).map(sorted))
def test_elias_fano_round_trip_preserves_values(values):
    assert list(EliasFano.from_bytes(EliasFano.encode(values).to_bytes())) == values


def test_elias_fano_size_is_near_theoretical_minimum():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2000, 10_000))
    encoded = EliasFano.encode(values)
    assert list(encoded) == values.tolist()
    assert 8 * len(encoded.to_bytes()) / len(values) < 2.2 + math.log2(
        values[-1] / len(values)
    )


@pytest.mark.parametrize("values", [[], [2, 1]])
def test_elias_fano_rejects_empty_or_unsorted_input(values):
    with pytest.raises(ValueError):
        EliasFano.encode(values)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_across_segments(
    spark, tmp_path, library_ids, end_id
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    write_token_store(
        documents(session, make_edge_case_rows()),
        make_encoder(end_id),
        str(tmp_path),
        5,
    )
    assert len(list(tmp_path.glob("segments/part-*"))) > 8

    expected = list(expected_documents(make_edge_case_rows(), library_ids, end_id))
    assert_same_rows(read_token_store(spark, str(tmp_path)).collect(), expected)
    rows_in_range = read_token_store(spark, str(tmp_path), (3, 50)).collect()
    assert_same_rows(rows_in_range, [row for row in expected if 3 <= row[0] <= 50])


def test_segment_supports_memory_mapping_and_rejects_truncated_file(
    spark, tmp_path, library_ids
):
    rows = [(-(2**63), "first text"), (2**63 - 1, "second")]
    write_token_store(documents(spark, rows), make_encoder(), str(tmp_path))
    (segment_path,) = tmp_path.glob("segments/part-*")
    segment = Segment.from_bytes(np.memmap(segment_path, mode="r"))
    assert [segment.doc_id(0), segment.doc_id(1)] == [-(2**63), 2**63 - 1]
    assert segment.ids[segment.boundaries[1] :].tolist() == [*library_ids("second"), 2]
    with pytest.raises(ValueError, match="whole"):
        Segment.from_bytes(segment_path.read_bytes()[:-3])


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(documents(spark, []), make_encoder(), str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_round_trip_query_returns_offsets_lengths_and_checksums(
    spark, sample_corpus, sample_texts, library_ids
):
    expected = expected_documents(sample_texts.items(), library_ids)
    result = token_store_round_trip(spark, sample_corpus).collect()
    assert_same_rows(result, [(*row[:3], zlib.crc32(row[3])) for row in expected])
