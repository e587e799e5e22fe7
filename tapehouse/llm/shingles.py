"""Convert documents to sets of hashed word shingles."""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
    deduplicate_consecutive,
)
from tapehouse.llm.tasks import select_id_and_text, text_or_empty
from tapehouse.llm.words import Words, rolling_hashes

_SHINGLE_SET_SCHEMA = "doc_id bigint, size bigint, fingerprint binary, tokens array<bigint>, digest binary"


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, sample_percent: int = 100
) -> DataFrame:
    """Hash shingles to 64-bit tokens and return ``(doc_id, size, fingerprint, tokens, digest)``.

    ASCII letters are lowercased first. A text shorter than ``shingle_words`` produces one shingle,
    and a text with no words produces none. ``size`` and the 128-bit ``fingerprint`` describe the
    full set, while ``tokens`` is sampled from the lowest ``sample_percent`` of the hash range, so
    sampling is consistent across documents. ``digest`` matches ``text_digest``.
    """
    max_sampled_hash = np.uint64(min(sample_percent, 100) * (2**64 - 1) // 100)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            offsets, tokens = _sorted_shingle_hashes(
                pc.ascii_lower(batch["text"]), shingle_words
            )
            sampled_indices = np.flatnonzero(tokens <= max_sampled_hash)
            fingerprints = [
                xxhash.xxh3_128_digest(tokens[start:stop])
                for start, stop in pairwise(offsets)
            ]
            sampled_tokens = to_list_array(
                sampled_indices.searchsorted(offsets),
                tokens[sampled_indices].view(np.int64),
            )
            set_cols = {
                "size": np.diff(offsets),
                "fingerprint": fingerprints,
                "tokens": sampled_tokens,
            }
            text_digests = [
                hashlib.sha256(text.as_buffer()).digest()[:16] for text in batch["text"]
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **set_cols, "digest": text_digests}
            )

    return select_id_and_text(docs).mapInArrow(shingle_batches, _SHINGLE_SET_SCHEMA)


def text_digest() -> Column:
    """Return a 128-bit hash of the text, used to distinguish texts that share a ``doc_id``."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32)).alias("digest")


def _sorted_shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    widths = np.clip(words.counts, 1, shingle_words)
    shingle_counts = words.counts - widths + 1
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    tokens = rolling_hashes(words.hashes(), starts, np.repeat(widths, shingle_counts))
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets):
        tokens[start:stop].sort()
    return deduplicate_consecutive(offsets, tokens)
