"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let ``n[g]`` be the number of open sequences with a gap of exactly ``g`` free tokens. Each piece is
placed to minimise the sum of all ``n[g] ** 2``. This keeps many gap sizes available, so later
pieces tend to find an exact fit. A new sequence is started only when no open one has room: in a
finite corpus, a sequence opened just to balance the counts tends to stay partially filled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    rebatch_by_text_size,
)
from tapehouse.llm.tasks import select_id_and_text, text_or_empty
from tapehouse.llm.tokenizing import DocumentEncoder
from tapehouse.sources.scratch import materialize, materialize_with_cleanup

SEQUENCE_LENGTH = 4096
# Large enough to fill nearly every gap; each shard leaves about one sequence partially filled.
DOCUMENTS_PER_SHARD = 16_384
TEXT_BYTES_PER_SHARD = 64 * 1024**2

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SEQUENCES_PER_SHARD = 2**32
_LEFTOVERS_PER_SHARD = 256


def split_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents, splitting only those longer than ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian unsigned
    32-bit integers. A null or empty text yields one piece containing only the end token. Every row
    is treated as a document, including duplicate rows and rows with a null id.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            offsets, ids = encoder.encode(batch["text"])
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            row_indices = offsets_to_row_indices(piece_offsets)
            piece_indices = np.arange(len(row_indices)) - piece_offsets[row_indices]
            boundaries = np.append(
                offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(boundaries),
                    "ids": to_binary_array(boundaries, ids),
                }
            )

    return select_id_and_text(docs).mapInArrow(split_batches, _PIECE_SCHEMA)


def compute_shard_count(
    docs: DataFrame,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
    bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> int:
    """Return the number of shards for packing ``docs``, based on row count and total text size."""
    sizes = docs.select(F.octet_length(text_or_empty()).alias("bytes"))
    count, text_bytes = sizes.agg(F.count("*"), F.zeroifnull(F.sum("bytes"))).first()
    return max(
        1,
        math.ceil(count / documents_per_shard),
        math.ceil(text_bytes / bytes_per_shard),
    )


def pack_pieces(
    pieces: DataFrame, num_shards: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on ``(doc_id, piece, length, ...)`` rows.

    Pieces are hash-partitioned into shards. Each shard streams through one packer, longest piece
    first, so a task holds only the gaps of its open sequences and retries are deterministic. Ties
    are broken by ``doc_id`` and ``piece``. Lengths must be between 1 and ``capacity``, inclusive.

    The least-filled sequences, one per shard, are then repacked together if that reduces the
    sequence count.
    """
    if num_shards == 1:
        return _pack_shards(pieces, num_shards, capacity)
    packed = materialize_with_cleanup(
        pieces.sparkSession, lambda: _pack_shards(pieces, num_shards, capacity)
    )
    token_counts = packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens"))
    underfilled_ids = materialize(
        token_counts.filter(F.col("tokens") < capacity)
        .groupBy(F.expr(f"sequence_id div {_SEQUENCES_PER_SHARD}"))
        .agg(F.min(F.struct("tokens", "sequence_id")).alias("emptiest"))
        .select("emptiest.sequence_id")
    )
    pieces_to_repack = packed.join(underfilled_ids, "sequence_id", "left_semi")
    repacked = materialize(
        pack_pieces(
            pieces_to_repack, math.ceil(num_shards / _LEFTOVERS_PER_SHARD), capacity
        )
    )
    if repacked.select("sequence_id").distinct().count() >= underfilled_ids.count():
        return packed
    new_sequence_id = F.col("sequence_id") + num_shards * _SEQUENCES_PER_SHARD
    return (
        packed.join(underfilled_ids, "sequence_id", "left_anti")
        .unionByName(repacked.withColumn("sequence_id", new_sequence_id))
        .select(*packed.columns)
    )


def _pack_shards(pieces: DataFrame, num_shards: int, capacity: int) -> DataFrame:
    # Until a piece is placed, sequence_id holds the first sequence id of its shard.
    shard_base_id = (
        F.pmod(F.xxhash64("doc_id", "piece", "length"), num_shards)
        * _SEQUENCES_PER_SHARD
    )
    sharded = pieces.withColumns(
        {"sequence_id": shard_base_id, "offset": F.lit(0).cast("bigint")}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_base_id, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for base_id, length in zip(
                batch["sequence_id"].to_pylist(), batch["length"].to_pylist()
            ):
                if base_id != current_base_id:
                    current_base_id = base_id
                    packer = SumOfSquaresPacker(capacity)
                sequence_index, offset = packer.place(length)
                sequence_ids.append(base_id + sequence_index)
                offsets.append(offset)
            placements = {"sequence_id": sequence_ids, "offset": offsets}
            columns = [placements.get(name, batch[name]) for name in batch.schema.names]
            yield pa.record_batch(columns, schema=batch.schema)

    return (
        sharded.repartition("sequence_id")
        .sortWithinPartitions("sequence_id", F.desc("length"), "doc_id", "piece")
        .mapInArrow(pack_partition, sharded.schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces in order into ``(sequence_id, doc_ids, offsets, ids)``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            concatenated_ids.alias("ids"),
        )
    )


class SumOfSquaresPacker:
    """Online sum-of-squares bin packer. Ties are broken by choosing the smallest gap."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._open_by_gap: list[list[int]] = [[] for _ in range(capacity)]
        self._started = 0
        # Change in the sum of squares when a sequence is removed from, or added to, a gap bucket.
        # Full sequences (gap 0) are not counted. A new sequence (gap == capacity) is a last resort.
        self._leaving = np.append(np.full(capacity, np.inf), np.finfo(np.float32).max)
        self._arriving = np.append(0, np.ones(capacity))

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence index and its offset within that sequence."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"cannot place {length} tokens in a sequence of {self._capacity}"
            )
        gap = length + int((self._leaving[length:] + self._arriving[:-length]).argmin())
        if gap == self._capacity:
            sequence_index = self._started
            self._started += 1
        else:
            sequence_index = self._open_by_gap[gap].pop()
            self._recount(gap)
        if gap > length:
            self._open_by_gap[gap - length].append(sequence_index)
            self._recount(gap - length)
        return sequence_index, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._open_by_gap[gap])
        self._leaving[gap] = 1 - 2 * count if count else np.inf
        self._arriving[gap] = 1 + 2 * count
