"""Binary storage for token ids, with Elias-Fano encoded document boundaries.

A store is a directory. ``segments/`` contains files that a trainer can memory-map, laid out as::

    header | concatenated token ids | document boundaries | doc_ids | newline

``manifest/`` is a Parquet table with each file's doc_id range and global token offset. It is
written last, so its presence means the store is complete.

Segments are written with Spark's text writer, which passes bytes through unchanged. This adds the
trailing newline and a ``.txt`` suffix, but it supports any file system that Spark can write to and
guarantees that only one attempt of each task commits its files.
"""

import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from tapehouse.llm.elias_fano import EliasFano
from tapehouse.llm.tasks import select_id_and_text
from tapehouse.llm.tokenizing import ID_TYPE, DocumentEncoder
from tapehouse.operators.ordered import OrderedGroups
from tapehouse.sources.scratch import materialize

TOKENS_PER_SEGMENT = 4 * 1024**2

_MAGIC = b"TOKENSEF"
# Header fields: magic number, segment sort key (``place``), first doc_id, token count, bytes per
# token id, byte lengths of the encoded boundaries and doc_ids, and padding for 8-byte alignment.
_HEADER = struct.Struct("<8sqqqIII4x")

_DOCUMENT_SCHEMA = (
    "place bigint, doc_id bigint, start bigint, n_tokens bigint, ids binary"
)


@dataclass(frozen=True)
class Segment:
    """A segment file. The tokens of document ``i`` are ``ids[boundaries[i]:boundaries[i + 1]]``."""

    place: int
    first_doc_id: int
    ids: np.ndarray
    boundaries: EliasFano
    doc_id_steps: EliasFano

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> Self:
        """Deserialize a segment from file contents or a memory map without copying."""
        data = memoryview(data)
        magic, segment_id, first_doc_id, num_tokens, bytes_per_id, *section_sizes = (
            _HEADER.unpack_from(data)
        )
        ids_offset, boundaries_offset, doc_ids_offset, end = np.cumsum(
            [_HEADER.size, num_tokens * bytes_per_id, *section_sizes]
        )
        if magic != _MAGIC or len(data) < end:
            raise ValueError("not a whole token segment")
        return cls(
            segment_id,
            first_doc_id,
            np.frombuffer(data[ids_offset:boundaries_offset], f"<u{bytes_per_id}"),
            EliasFano.from_bytes(data[boundaries_offset:doc_ids_offset]),
            EliasFano.from_bytes(data[doc_ids_offset:end]),
        )

    def to_bytes(self) -> bytes:
        """Serialize the segment to its file format."""
        sections = self.boundaries.to_bytes(), self.doc_id_steps.to_bytes()
        sizes = len(self.ids), self.ids.itemsize, *map(len, sections)
        header = _HEADER.pack(_MAGIC, self.place, self.first_doc_id, *sizes)
        return b"".join([header, self.ids, *sections])

    def __len__(self) -> int:
        return len(self.doc_id_steps)

    def doc_id(self, index: int) -> int:
        """Return the id of the document at ``index`` in this segment."""
        return self.first_doc_id + self.doc_id_steps[index]

    def between(self, min_doc_id: int, max_doc_id: int) -> range:
        """Return the indices of documents with ``min_doc_id <= doc_id <= max_doc_id``."""
        return range(
            bisect_left(self.doc_id_steps, min_doc_id - self.first_doc_id),
            bisect_right(self.doc_id_steps, max_doc_id - self.first_doc_id),
        )


def write_token_store(
    docs: DataFrame,
    encoder: DocumentEncoder,
    path: str,
    tokens_per_segment: int = TOKENS_PER_SEGMENT,
) -> None:
    """Tokenize documents and write them to a new store in ascending ``doc_id`` order.

    Token ids use 16 bits if the vocabulary fits, otherwise 32. Documents are never split across
    segments. Null or empty text is stored as just the EOS id. Rows that share a ``doc_id`` are all
    stored, ordered by text. Rows with a null ``doc_id`` cannot be ordered and are dropped.
    """
    storage_dtype = np.dtype("<u2") if encoder.highest_id < 2**16 else ID_TYPE

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _iter_encoded_chunks(
            rebatch_by_text_size(batches), encoder, tokens_per_segment
        )
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, (doc_ids, lengths, ids) in enumerate(chunks, first_segment_id):
            boundaries = EliasFano.encode(lengths_to_offsets(lengths))
            relative_doc_ids = EliasFano.encode((doc_ids - doc_ids[0]).view(np.uint64))
            segment = Segment(
                segment_id,
                int(doc_ids[0]),
                ids.astype(storage_dtype),
                boundaries,
                relative_doc_ids,
            )
            yield pa.record_batch({"content": [segment.to_bytes()]})

    sorted_docs = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    segments = sorted_docs.mapInArrow(build_segments, "content binary")
    writer = segments.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(f"{path}/segments", compression="none")
    _build_manifest(docs.sparkSession, path).write.parquet(f"{path}/manifest")


def read_token_store(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for all documents or an inclusive ``doc_id_range``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit
    integers. When a range is given, the files before and after it are pruned.
    """
    manifest = spark.read.parquet(f"{path}/manifest")
    min_doc_id, max_doc_id = doc_id_range or (-(2**63), 2**63 - 1)
    files = _read_segment_files(spark, path)
    if doc_id_range:
        overlaps = (F.col("first_doc_id") <= max_doc_id) & (
            F.col("last_doc_id") >= min_doc_id
        )
        # Files are numbered in document order, so this file name range includes few extra files.
        first_file, last_file = (
            manifest.filter(overlaps).agg(F.min("file"), F.max("file")).first()
        )
        files = files.filter(F.col("file").between(first_file, last_file))

    def extract_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, segment in _parse_segments(batches):
            if doc_indices := segment.between(min_doc_id, max_doc_id):
                offsets = np.array(
                    [segment.boundaries[i] for i in [*doc_indices, doc_indices.stop]]
                )
                yield pa.record_batch(
                    {
                        "place": np.full(len(doc_indices), segment.place),
                        "doc_id": [segment.doc_id(i) for i in doc_indices],
                        "start": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(offsets, segment.ids.astype(ID_TYPE)),
                    }
                )

    global_offset = F.col("tokens_before") + F.col("start")
    return (
        files.mapInArrow(extract_documents, _DOCUMENT_SCHEMA)
        .join(manifest.select("place", "tokens_before"), "place")
        .select("doc_id", global_offset.alias("start"), "n_tokens", "ids")
    )


def _iter_encoded_chunks(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, target_tokens: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(doc_ids, lengths, ids)`` chunks, flushing at ``target_tokens`` or the end of input."""
    buffer = []
    for batch in batches:
        offsets, ids = encoder.encode(batch["text"])
        buffer.append((batch["doc_id"].to_numpy(), np.diff(offsets), ids))
        if sum(len(ids) for *_, ids in buffer) >= target_tokens:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _read_segment_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{path}/segments")
    return files.select(F.col("_metadata.file_name").alias("file"), "content")


def _parse_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Segment]]:
    for batch in batches:
        for file_name, content in zip(batch["file"].to_pylist(), batch["content"]):
            yield file_name, Segment.from_bytes(content.as_buffer())


def _build_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Build the manifest from the committed segment files."""

    def extract_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, segment in _parse_segments(batches):
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "place": [segment.place],
                    "first_doc_id": [segment.first_doc_id],
                    "last_doc_id": [segment.doc_id(len(segment) - 1)],
                    "n_tokens": [len(segment.ids)],
                }
            )

    schema = "file string, place bigint, first_doc_id bigint, last_doc_id bigint, n_tokens bigint"
    metadata = materialize(
        _read_segment_files(spark, path).mapInArrow(extract_metadata, schema)
    )
    ordered_files = OrderedGroups.of(
        metadata.withColumn("store", F.lit(path)), ["store"], ["place"]
    )
    tokens_before = F.col("tokens_through") - F.col("n_tokens")
    running_totals = ordered_files.running_sum(tokens_through="n_tokens").rows()
    return running_totals.select(
        *metadata.columns, tokens_before.alias("tokens_before")
    )
