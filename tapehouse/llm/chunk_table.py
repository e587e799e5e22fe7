"""Encode texts using a lookup table that maps distinct text chunks to token ids."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapehouse.llm.arrays import to_list_array
from tapehouse.llm.words import Words

ID_LIST_TYPE = pa.list_(pa.int32())

Segmenter = Callable[[list[str]], Sequence[Sequence[int]]]


class ChunkCache:
    """A cache of token ids by chunk. Misses are segmented and cached up to a size limit."""

    def __init__(
        self,
        segmenter: Segmenter,
        max_bytes: int,
        precomputed: pa.RecordBatch | None = None,
    ):
        self._segment = segmenter
        self._max_bytes = max_bytes
        self._chunks = (
            pa.array([], pa.string()) if precomputed is None else precomputed["chunk"]
        )
        self._ids = (
            pa.array([], ID_LIST_TYPE)
            if precomputed is None
            else precomputed["ids"].cast(ID_LIST_TYPE)
        )

    def encode(self, chunks: Words) -> pa.ListArray:
        """Return each text's token ids by concatenating the ids of its chunks in order."""
        token_ids = self._ids_of(chunks.vocabulary.cast(pa.string())).take(chunks.codes)
        return to_list_array(
            token_ids.offsets.to_numpy()[chunks.offsets], token_ids.values
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        # Build the hash table from the batch, since it is smaller than the cache.
        matches = pc.index_in(self._chunks, value_set=distinct_chunks)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_chunks)), hit_indices)
        new_chunks = distinct_chunks.take(miss_indices)
        new_ids = pa.array(self._segment(new_chunks.to_pylist()), ID_LIST_TYPE)
        ids = pa.concat_arrays([self._ids.filter(matches.is_valid()), new_ids])
        self._remember(new_chunks, new_ids)
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, chunks: pa.Array, ids: pa.ListArray) -> None:
        if (
            sum(array.nbytes for array in (self._chunks, self._ids, chunks, ids))
            <= self._max_bytes
        ):
            self._chunks = pa.concat_arrays([self._chunks, chunks])
            self._ids = pa.concat_arrays([self._ids, ids])
