"""SentencePiece encoding and decoding, with a lookup table of distinct chunks for encoding.

SentencePiece marks whitespace with ``▁``. A chunk is a run of markers plus the following word.
If no piece contains a marker after a non-marker character, pieces cannot cross chunk boundaries, so
a text's token ids are the concatenated ids of its chunks. Each distinct chunk therefore only needs
to be tokenized once.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tapehouse.llm.arrays import (
    unpack_list_array,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from tapehouse.llm.chunk_table import ID_LIST_TYPE, ChunkCache
from tapehouse.llm.tasks import select_id_and_text
from tapehouse.llm.words import Words
from tapehouse.sources.scratch import materialize

WHITESPACE_MARKER = "▁"
MAX_TABLE_BYTES = 32 * 1024**2

_TABLE_SCHEMA = pa.schema({"chunk": pa.string(), "ids": ID_LIST_TYPE})


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    max_table_bytes: int = MAX_TABLE_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Encode each text with SentencePiece and return ``(doc_id, ids)``, without BOS or EOS ids.

    Chunks that occur in multiple batches are ranked by frequency. The most frequent, up to
    ``max_table_bytes``, are tokenized once, broadcast and joined back by position to avoid shuffling
    the texts. Each batch tokenizes its remaining distinct chunks locally, so the limit only affects
    performance. ``decode`` adds a ``decoded`` column without the second Python worker that
    ``decode_pieces`` would need.

    Returns one row per input row, including duplicates and null ids. Null or empty text produces no
    token ids. Raises ``ValueError`` if the model has pieces that can cross a whitespace marker.
    """
    model = Path(model_path).read_bytes()
    _validate_piece_boundaries(_load_processor(model))
    texts = select_id_and_text(docs)
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        _build_chunk_lookup(texts, model, max_table_bytes)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache(
            partial(_segment, model), max_table_bytes, broadcast_lookup.value
        )
        for batch in rebatch_by_text_size(batches):
            ids = cache.encode(_normalize_and_split(model, batch["text"]))
            decoded = {"decoded": _decode_id_lists(model, ids)} if decode else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema_fields = [
        "doc_id bigint",
        "ids array<int>",
        *(["decoded string"] if decode else []),
    ]
    return texts.mapInArrow(encode_batches, ", ".join(schema_fields))


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode an array of SentencePiece ids to text. Null decodes to an empty string."""
    model = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_id_lists(model, id_lists)

    return decode(ids)


def _decode_id_lists(model: bytes, id_lists: pa.ListArray) -> pa.Array:
    offsets, values = unpack_list_array(id_lists)
    processor = _load_processor(model)
    rows = (values[start:stop].tolist() for start, stop in pairwise(offsets))
    return pa.array([processor.decode(row) if row else "" for row in rows], pa.string())


@lru_cache(maxsize=1)
def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _validate_piece_boundaries(processor: SentencePieceProcessor) -> None:
    for piece in map(processor.id_to_piece, range(processor.vocab_size())):
        if WHITESPACE_MARKER in piece.lstrip(WHITESPACE_MARKER):
            raise ValueError(f"the piece {piece!r} crosses a white space marker")


def _build_chunk_lookup(
    texts: DataFrame, model: bytes, max_bytes: int
) -> pa.RecordBatch:
    """Build a token id lookup for the chunks found in the most batches, capped at ``max_bytes``."""

    def extract_distinct_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield pa.record_batch(
                {"chunk": _normalize_and_split(model, batch["text"]).vocabulary}
            )

    def tokenize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array(_segment(model, batch["chunk"].to_pylist()), ID_LIST_TYPE)
            yield batch.append_column("ids", ids)

    chunk_counts = (
        texts.mapInArrow(extract_distinct_chunks, "chunk string")
        .groupBy("chunk")
        .count()
    )
    shared_chunks = materialize(chunk_counts.filter("count > 1"))
    frequent_chunks = shared_chunks.filter(
        F.col("count") > _find_frequency_cutoff(shared_chunks, max_bytes)
    )
    lookup = (
        frequent_chunks.select("chunk")
        .mapInArrow(tokenize_chunks, "chunk string, ids array<int>")
        .toArrow()
    )
    columns = [column.combine_chunks() for column in lookup.cast(_TABLE_SCHEMA).columns]
    return pa.record_batch(columns, schema=_TABLE_SCHEMA)


def _find_frequency_cutoff(chunk_counts: DataFrame, max_bytes: int) -> int:
    """Use a small histogram to find the count above which all chunks fit in ``max_bytes``."""
    # Worst-case entry size: two offsets, the text, and one four-byte id per byte of text.
    max_entry_bytes = 8 + 5 * F.octet_length("chunk").cast("bigint")
    histogram = chunk_counts.groupBy(F.floor(4 * F.log2("count"))).agg(
        F.max("count"), F.sum(max_entry_bytes)
    )
    total_bytes = 0
    for _, max_count, bin_bytes in sorted(histogram.collect(), reverse=True):
        total_bytes += bin_bytes
        if total_bytes > max_bytes:
            return max_count
    return 0


def _normalize_and_split(model: bytes, texts: pa.Array) -> Words:
    """Apply the model's normalisation and split texts before each run of whitespace markers."""
    processor = _load_processor(model)
    marker = WHITESPACE_MARKER.encode()
    normalized = [processor.normalize(text).encode() for text in texts.to_pylist()]
    text_offsets = lengths_to_offsets([len(text) for text in normalized])
    data = np.frombuffer(b"".join(normalized), np.uint8)

    marker_offsets = np.flatnonzero(data == marker[0])
    marker_offsets = marker_offsets[
        (data[marker_offsets + 1] == marker[1])
        & (data[marker_offsets + 2] == marker[2])
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets] = True
    is_boundary[marker_offsets + len(marker)] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)

    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    encoded = chunks.cast(pa.string()).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        chunk_offsets.searchsorted(text_offsets),
    )


def _segment(model: bytes, chunks: list[str]) -> list[list[int]]:
    processor = _load_processor(model)
    # Most models prepend a marker (the dummy prefix), which replaces the chunk's first marker.
    dummy_prefix = (
        WHITESPACE_MARKER
        if processor.normalize("a").startswith(WHITESPACE_MARKER)
        else ""
    )
    marker_only_ids = [processor.piece_to_id(WHITESPACE_MARKER)]
    return [
        processor.encode(chunk.removeprefix(dummy_prefix)) or marker_only_ids
        for chunk in chunks
    ]
