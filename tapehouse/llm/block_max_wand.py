"""Block-max WAND search over one shard of an inverted index (Ding and Suel, SIGIR 2011).

WAND scores a document only if the upper bounds of the posting lists that may contain it reach the
threshold, the current k-th best score. This implementation vectorizes the checks over documents:

1. Skip the shard if the sum of a query's posting list upper bounds is below the threshold.
2. Read the short (leading) lists in full. Bound the long (trailing) lists, which contain most
   postings, by their per-block maximum scores, without reading their postings.
3. Select as pivots the documents whose leading score plus trailing block maxima reach the threshold.
4. Fully score the pivots with the highest upper bounds by looking them up in the trailing lists.
   This raises the threshold, which is then used to prune the remaining pivots.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapehouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from tapehouse.llm.words import Words, hash_strings

MAX_SHARD_DOCUMENTS = 2**16
SCORE_DECIMALS = 6

# Block maxima overestimate each term's score, so long queries need very small blocks to prune.
_BLOCK_DOCUMENTS = 2
# Minimum fraction of a shard's documents in a trailing list, subject to the table limits below.
_TRAILING_SHARE = 1 / 16
_MAX_TRAILING_LISTS = 2048
_MAX_TABLE_CELLS = 2**24
# Number of queries whose block upper bounds are computed in one matrix multiplication.
_QUERIES_PER_PRODUCT = 256
# Compensates for float32 rounding error when summing over all trailing lists.
_BOUND_SLACK = 1 + 2 * _MAX_TRAILING_LISTS * float(np.finfo(np.float32).eps)
# Avoids pruning documents that could tie with the threshold after scores are rounded.
_MARGIN = 2 * 10.0**-SCORE_DECIMALS


class Postings(NamedTuple):
    """A shard's inverted index. ``documents`` concatenates posting lists in sorted term order."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    list_sizes: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, texts: pa.Array) -> Self:
        """Build an index from texts. Terms are lowercased words with ASCII punctuation trimmed."""
        words = Words.of(texts)
        normalized_words = pc.ascii_trim(
            pc.utf8_lower(words.vocabulary), string.punctuation
        )
        terms, word_to_term = np.unique(
            hash_strings(normalized_words).view(np.int64), return_inverse=True
        )
        is_term = (pc.binary_length(normalized_words).to_numpy() > 0)[words.codes]
        row_indices = offsets_to_row_indices(words.offsets)[is_term]
        pairs = np.sort(
            word_to_term[words.codes[is_term]] * MAX_SHARD_DOCUMENTS + row_indices
        )
        pair_offsets = run_offsets(pairs)
        term_indices, doc_indices = np.divmod(
            pairs[pair_offsets[:-1]], MAX_SHARD_DOCUMENTS
        )
        list_offsets = run_offsets(term_indices)
        return cls(
            doc_ids,
            np.bincount(row_indices, minlength=len(doc_ids)),
            terms[term_indices[list_offsets[:-1]]],
            np.diff(list_offsets),
            doc_indices.astype(np.uint16),
            np.diff(pair_offsets).astype(np.int32),
        )

    @classmethod
    def merged(cls, parts: Sequence[Self]) -> Self:
        """Merge partial indexes into one, preserving document order."""
        combined = cls(*map(np.concatenate, zip(*parts)))
        bases = lengths_to_offsets([len(part.doc_ids) for part in parts])[:-1].astype(
            np.uint16
        )
        doc_indices = combined.documents + np.repeat(
            bases, [len(part.documents) for part in parts]
        )
        term_order = np.argsort(combined.terms, kind="stable")
        posting_order = concat_ranges(
            lengths_to_offsets(combined.list_sizes)[term_order],
            combined.list_sizes[term_order],
        )
        term_starts = run_offsets(combined.terms[term_order])[:-1]
        return combined._replace(
            terms=combined.terms[term_order][term_starts],
            list_sizes=np.add.reduceat(combined.list_sizes[term_order], term_starts),
            documents=doc_indices[posting_order],
            frequencies=combined.frequencies[posting_order],
        )


class Queries(NamedTuple):
    """A query batch. Query ``i``'s distinct terms and weights span ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def renumbered(self, term_ids: np.ndarray) -> Self:
        """Return the queries with terms replaced by ``term_ids``, dropping those mapped to -1."""
        valid = np.flatnonzero(term_ids >= 0)
        return Queries(
            valid.searchsorted(self.offsets), term_ids[valid], self.weights[valid]
        )

    def one(self, query_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and weights of the query at ``query_index``."""
        span = slice(self.offsets[query_index], self.offsets[query_index + 1])
        return self.terms[span], self.weights[span]


class ShardSearcher:
    """Searches a shard using BM25 impacts and bounds based on the corpus's mean document length."""

    def __init__(self, postings: Postings, avg_doc_length: float, k1: float, b: float):
        self._postings = postings
        self._highest_impact = k1 + 1
        length_norm = k1 * (1 - b + b * postings.lengths / avg_doc_length)
        # Avoid 0/0 so that an absent term scores 0 even when the length norm is zero.
        self._damping = length_norm.clip(min=np.finfo(float).tiny)
        impacts = self._damping[postings.documents]
        impacts += postings.frequencies
        np.divide(postings.frequencies, impacts, out=impacts)
        impacts *= self._highest_impact

        offsets = lengths_to_offsets(postings.list_sizes)
        self._bounds = np.maximum.reduceat(impacts, offsets[:-1])
        self._document_lists = to_binary_array(offsets, postings.documents)
        self._impact_lists = to_binary_array(offsets, impacts)
        self._index_trailing_lists(offsets, impacts)
        self.postings_read = 0

    def top_hits(
        self, queries: Queries, k: int, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's top ``k`` ids and scores that reach its threshold; break ties by id."""
        list_ids = (
            pc.index_in(queries.terms, pa.array(self._postings.terms))
            .fill_null(-1)
            .to_numpy()
        )
        trailing_rows = np.where(list_ids >= 0, self._rows[list_ids], -1)
        leading = queries.renumbered(np.where(trailing_rows >= 0, -1, list_ids))
        trailing = queries.renumbered(trailing_rows)
        list_bounds = queries.weights * self._bounds[list_ids] * (list_ids >= 0)
        max_scores = np.bincount(
            offsets_to_row_indices(queries.offsets), list_bounds, len(thresholds)
        )

        for i, block_bounds in enumerate(self._block_bounds(trailing)):
            min_score = max(thresholds[i] - _MARGIN, 0)
            if max_scores[i] > min_score:
                scores = self._read(*leading.one(i))
                upper_bounds = (
                    scores + block_bounds.repeat(_BLOCK_DOCUMENTS)[: len(scores)]
                )
                yield self._best_pivots(
                    scores, upper_bounds, *trailing.one(i), k, min_score
                )
            else:
                yield self._postings.doc_ids[:0], np.zeros(0)

    def _best_pivots(
        self,
        scores: np.ndarray,
        upper_bounds: np.ndarray,
        trailing_rows: np.ndarray,
        weights: np.ndarray,
        k: int,
        min_score: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fully score documents whose upper bound exceeds ``min_score`` and return the top ``k``."""
        pivots = (upper_bounds > min_score).nonzero()[0]
        if len(pivots) > 4 * k:
            top_pivots = pivots[upper_bounds[pivots].argpartition(-2 * k)[-2 * k :]]
            exact_scores = scores[top_pivots] + self._skip_to(
                top_pivots, trailing_rows, weights
            )
            min_score = max(min_score, np.partition(exact_scores, -k)[-k] - _MARGIN)
            pivots = pivots[upper_bounds[pivots] > min_score]
        scores = scores[pivots] + self._skip_to(pivots, trailing_rows, weights)
        above_threshold = scores > min_score
        doc_ids = self._postings.doc_ids[pivots[above_threshold]]
        scores = scores[above_threshold].round(SCORE_DECIMALS)
        top_k = np.lexsort((doc_ids, -scores))[:k]
        return doc_ids[top_k], scores[top_k]

    def _index_trailing_lists(self, offsets: np.ndarray, impacts: np.ndarray) -> None:
        """Build block-max and dense term frequency tables for the longest posting lists."""
        postings = self._postings
        num_docs = len(postings.doc_ids)
        long_lists = np.flatnonzero(postings.list_sizes >= _TRAILING_SHARE * num_docs)
        max_lists = min(_MAX_TRAILING_LISTS, _MAX_TABLE_CELLS // num_docs)
        long_lists = long_lists[
            np.argsort(-postings.list_sizes[long_lists])[:max_lists]
        ]
        self._rows = np.full(len(postings.terms), -1, np.int32)
        self._rows[long_lists] = np.arange(len(long_lists))

        self._block_maxima = np.zeros(
            (len(long_lists), -(-num_docs // _BLOCK_DOCUMENTS)), np.float32
        )
        frequencies = np.zeros(
            (len(long_lists), num_docs), np.min_scalar_type(postings.frequencies.max())
        )
        for row, span in enumerate(
            map(slice, offsets[long_lists], offsets[long_lists + 1])
        ):
            doc_indices = postings.documents[span].astype(np.intp)
            upper_bounds = (impacts[span] * _BOUND_SLACK).astype(np.float32)
            np.maximum.at(
                self._block_maxima[row], doc_indices // _BLOCK_DOCUMENTS, upper_bounds
            )
            frequencies[row, doc_indices] = postings.frequencies[span]
        self._frequencies = np.ascontiguousarray(frequencies.T)

    def _block_bounds(self, trailing: Queries) -> Iterator[np.ndarray]:
        """Yield each query's per-block upper bounds on the score from its trailing lists."""
        for start in range(0, len(trailing.offsets) - 1, _QUERIES_PER_PRODUCT):
            offsets = trailing.offsets[start : start + _QUERIES_PER_PRODUCT + 1]
            span = slice(offsets[0], offsets[-1])
            weights = np.zeros((len(offsets) - 1, len(self._block_maxima)), np.float32)
            weights[offsets_to_row_indices(offsets), trailing.terms[span]] = (
                trailing.weights[span]
            )
            yield from weights @ self._block_maxima

    def _read(self, list_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scan the given posting lists and return their contribution to each document's score."""
        scores, indices = weights.repeat(self._postings.list_sizes[list_ids]), pa.array(
            list_ids
        )

        def gather(values: pa.BinaryArray, dtype: type) -> np.ndarray:
            return np.frombuffer(values.take(indices).buffers()[2], dtype, len(scores))

        scores *= gather(self._impact_lists, np.float64)
        self.postings_read += len(scores)
        return np.bincount(
            gather(self._document_lists, np.uint16), scores, len(self._damping)
        )

    def _skip_to(
        self, doc_indices: np.ndarray, trailing_rows: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the trailing lists' score contribution for the given documents only."""
        flat_indices = (doc_indices * self._frequencies.shape[1])[
            :, None
        ] + trailing_rows
        impacts = self._frequencies.take(flat_indices).astype(float)
        impacts /= impacts + self._damping[doc_indices][:, None]
        self.postings_read += impacts.size
        return self._highest_impact * (impacts @ weights)
