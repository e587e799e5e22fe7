"""Substring deduplication: remove passages found in an earlier document (Lee et al., ACL 2022).

Each sliding window of words gets two independent Rabin-Karp hashes. One selects the shuffle bucket,
and the other, a 64-bit hash, identifies the window within that bucket. Bucket size is fixed, so the
collision probability per window stays around 1e-13 regardless of corpus size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.llm.arrays import (
    to_list_array,
    concat_ranges,
    run_offsets,
    rebatch_by_text_size,
)
from tapehouse.llm.tasks import select_id_and_text
from tapehouse.llm.words import Words, splitmix64_finalize, rolling_hashes
from tapehouse.sources.scratch import materialize, short_lived_shuffles

WINDOW_WORDS = 13
# This much prose produces about two million windows, which a single task can sort in memory.
TEXT_BYTES_PER_BUCKET = 12 * 1024**2

# Packing a batch's windows into array columns per bucket halves the shuffle size.
_BUCKETED_WINDOWS_SCHEMA = (
    "bucket bigint, repeated boolean, "
    "hashes array<bigint>, doc_ids array<bigint>, starts array<int>"
)


class _Windows(NamedTuple):
    hashes: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of_parcels(cls, batch: pa.RecordBatch) -> Self:
        return cls(*(batch[name].flatten().to_numpy() for name in cls._fields))

    def take(self, mask: np.ndarray) -> Self:
        return _Windows(*(column[mask] for column in self))

    def repeats(self) -> np.ndarray:
        """Return a mask of the windows whose hash also occurs with a smaller ``doc_id``."""
        order = np.argsort(self.hashes)
        group_offsets = run_offsets(self.hashes[order])
        doc_ids = self.doc_ids[order]
        min_doc_ids = np.minimum.reduceat(doc_ids, group_offsets[:-1])
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = doc_ids > np.repeat(min_doc_ids, np.diff(group_offsets))
        return is_duplicate

    def parcels(self, buckets: np.ndarray, is_duplicate: np.ndarray) -> pa.RecordBatch:
        keys = 2 * buckets + is_duplicate
        order = np.argsort(
            keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
        )
        group_offsets = run_offsets(keys[order])
        first_indices = order[group_offsets[:-1]]
        list_cols = {
            name: to_list_array(group_offsets, column[order])
            for name, column in self._asdict().items()
        }
        return pa.record_batch(
            {
                "bucket": buckets[first_indices],
                "repeated": is_duplicate[first_indices],
                **list_cols,
            }
        )

    def places(self) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": self.doc_ids, "start": self.starts})


def find_duplicate_spans(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Return the maximal spans of duplicate words as ``(doc_id, start, stop)``.

    Word positions are zero-based and ``stop`` is exclusive. A word is a duplicate if it is covered
    by a window that also occurs in a document with a smaller ``doc_id``. Repeats within a document,
    or between rows that share an id, are ignored. Texts that are null or shorter than a window have
    no spans, and rows with a null id are skipped.
    """
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, math.ceil(text_bytes / text_bytes_per_bucket))

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield _hash_and_bucket_windows(batch, window_words, num_buckets)

    # A window's bucket depends on its batch, so sort to keep batches deterministic on task retry.
    duplicate_windows = (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(hash_windows, _BUCKETED_WINDOWS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_find_duplicates_in_bucket, "doc_id bigint, start int")
    )
    return _merge_windows_into_spans(duplicate_windows, window_words)


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from each text and return ``(document, text, n_words, n_removed)``.

    The row's other columns are nested in the ``document`` struct to avoid name collisions.
    Retained words keep their trailing whitespace. Texts without spans, including nulls, are
    unchanged. Spans are joined on ``doc_id``, so rows that share an id have the same spans removed.
    """
    sorted_spans = F.sort_array(F.collect_list(F.array("start", "stop")))
    with short_lived_shuffles(docs.sparkSession):
        span_bounds = materialize(
            spans.groupBy("doc_id").agg(F.flatten(sorted_spans).alias("cuts"))
        )
    passthrough_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    nested_docs = docs.select(
        "doc_id",
        F.col("text").cast("string"),
        F.struct(*passthrough_cols).alias("document"),
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_texts, "text string, n_words bigint, n_removed bigint"
    )
    return (
        nested_docs.join(span_bounds.hint("shuffle_hash"), "doc_id", "left")
        .select("document", remove_spans_udf("text", "cuts").alias("left"))
        .select("document", "left.*")
    )


def _hash_and_bucket_windows(
    batch: pa.RecordBatch, window_words: int, num_buckets: int
) -> pa.RecordBatch:
    """Hash a batch's windows and assign them to shuffle buckets.

    Duplicates of an earlier document in the same batch need no further comparison and are bucketed
    by ``doc_id``. This limits skew: even a very common passage reaches its bucket once per batch.
    """
    words = Words.of(batch["text"])
    window_counts = np.maximum(words.counts - window_words + 1, 0)
    positions = concat_ranges(words.offsets[:-1], window_counts)
    windows = _Windows(
        rolling_hashes(words.hashes(seed=0), positions, window_words).view(np.int64),
        np.repeat(batch["doc_id"].to_numpy(), window_counts),
        (positions - np.repeat(words.offsets[:-1], window_counts)).astype(np.int32),
    )
    is_duplicate = windows.repeats()
    content_hashes = rolling_hashes(words.hashes(seed=1), positions, window_words)
    bucket_hashes = np.where(
        is_duplicate,
        splitmix64_finalize(windows.doc_ids.view(np.uint64)),
        content_hashes,
    )
    return windows.parcels((bucket_hashes % num_buckets).astype(np.int64), is_duplicate)


def _find_duplicates_in_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream a bucket's duplicates, retaining only the lowest ``doc_id``'s windows for each hash."""
    buffer, compacted_count = [], 0

    def flush_duplicates() -> pa.RecordBatch:
        windows = _Windows(*map(np.concatenate, zip(*buffer)))
        buffer.clear()
        is_duplicate = windows.repeats()
        buffer.append(windows.take(~is_duplicate))
        return windows.take(is_duplicate).places()

    for batch in batches:
        is_known_duplicate = batch["repeated"].to_numpy(zero_copy_only=False)
        yield _Windows.of_parcels(batch.filter(is_known_duplicate)).places()
        if sum(len(windows.hashes) for windows in buffer) > 2 * compacted_count:
            yield flush_duplicates()
            compacted_count = len(buffer[0].hashes)
        buffer.append(_Windows.of_parcels(batch.filter(~is_known_duplicate)))
    yield flush_duplicates()


def _merge_windows_into_spans(
    duplicate_windows: DataFrame, window_words: int
) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    starts_new_span = F.col("start") > F.lag("start").over(window_spec) + window_words
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        duplicate_windows.withColumn("after_gap", starts_new_span)
        .withColumn("span", F.count_if("after_gap").over(cumulative_spec))
        .groupBy("doc_id", "span")
        .agg(
            F.min("start").alias("start"), (F.max("start") + window_words).alias("stop")
        )
        .drop("span")
    )


def _remove_spans_from_texts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    fields = {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
    rows = (
        _remove_spans_from_text(text.as_py(), bounds.as_py())
        for text, bounds in zip(texts, cuts)
    )
    return pa.array(rows, pa.struct(fields), size=len(texts))


def _remove_spans_from_text(
    text: str | None, cuts: list[int] | None
) -> tuple[str | None, int, int]:
    """Remove spans and return the remaining text, original word count and removed word count.

    ``cuts`` holds the spans as alternating start and stop word positions.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts = np.flatnonzero(in_word & ~np.concatenate([[False], in_word])[:-1])
    if not text or not cuts:
        return text, len(word_starts), 0
    cuts = np.minimum(cuts, len(word_starts))
    parts = np.split(data, np.append(word_starts, len(data))[cuts])
    retained_bytes = np.concatenate(parts[::2]).tobytes()
    if cuts[-1] == len(word_starts):
        retained_bytes = retained_bytes.rstrip()
    return (
        retained_bytes.decode(),
        len(word_starts),
        int((cuts[1::2] - cuts[::2]).sum()),
    )
