"""Cached chunk encoding produces the same token IDs as SentencePiece does on the full text."""

from functools import partial
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tapehouse.llm import sentence_pieces
from tapehouse.llm.chunk_table import ChunkCache
from tapehouse.llm.queries import PIECE_MODEL, sentencepiece_round_trip, tokenizer_path
from tapehouse.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

MODEL_PATH = tokenizer_path(PIECE_MODEL)
MODEL = Path(MODEL_PATH).read_bytes()
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.mark.parametrize("max_table_bytes", [0, 2_000, 10**7])
def test_edge_case_rows_match_reference_for_any_cache_size(spark, max_table_bytes):
    rows = make_edge_case_rows() + [(100 + n, generate_text(n, 200)) for n in range(20)]
    encoded_df = encode_pieces(documents(spark, rows), MODEL_PATH, max_table_bytes)
    result_df = encoded_df.withColumn("decoded", decode_pieces("ids", MODEL_PATH))
    expected = [
        (doc_id, REFERENCE_PROCESSOR.encode(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.collect(),
        [(*row, REFERENCE_PROCESSOR.decode(row[1]) or "") for row in expected],
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" ▁\n\rab.é") | st.text(), min_size=1, max_size=5))
def test_chunked_encoding_matches_full_text_encoding(texts):
    cache = ChunkCache(partial(sentence_pieces._segment, MODEL), 10**6)
    chunks = sentence_pieces._normalize_and_split(MODEL, pa.array(texts))
    for _ in ("segmented", "looked up"):
        assert cache.encode(chunks).to_pylist() == [
            REFERENCE_PROCESSOR.encode(text) for text in texts
        ]


def test_empty_input_returns_no_rows(spark):
    assert encode_pieces(documents(spark, []), MODEL_PATH).collect() == []


def test_round_trip_query_hashes_ids_and_decoded_text(
    spark, sample_corpus, sample_texts
):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = REFERENCE_PROCESSOR.encode(text)
        parts = ",".join(map(str, ids)), REFERENCE_PROCESSOR.decode(ids)
        expected.append(
            (doc_id, len(ids), *(sha256(part.encode()).hexdigest() for part in parts))
        )
    assert_same_rows(sentencepiece_round_trip(spark, sample_corpus).collect(), expected)
