"""Logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

Features also include word-shape n-grams, which generalise to unseen vocabulary. For example,
``Hello,`` has the shape ``Aa,``. A word that repeats the previous word gets a special shape.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    rebatch_by_text_size,
    iter_text_slices,
    deduplicate_consecutive,
)
from tapehouse.llm.tasks import text_or_empty
from tapehouse.llm.words import Words, splitmix64_finalize, hash_strings
from tapehouse.sources.scratch import create_summary_df

HASH_BITS = 18
# The hashed features, followed by the bias term.
DIMENSION = 2**HASH_BITS + 1

# Each learner holds about this many example vectors in memory, or fewer if the texts are long.
EXAMPLES_PER_LEARNER = 2_500
_TEXT_BYTES_PER_LEARNER = 16 * 1024**2

# Maps each byte to its word-shape character class. Non-ASCII bytes count as lowercase letters.
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint8)
_SHAPE_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_OF_BYTE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE_OF_BYTE[128:] = ord("a")


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with per-feature learning rates.

    The state holds two values per feature: ``z``, the adjusted sum of gradients, and ``n``, the sum
    of squared gradients. A weight stays at exactly zero until ``|z|`` exceeds the L1 penalty.
    """

    alpha: float = 0.8
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        z, n = state
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ):
        """Update ``state`` in place with one sparse example."""
        z, n = active_state = state[:, features]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        updated_n = n + gradient**2
        sigma = (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha
        state[:, features] = z + gradient - sigma * weights, updated_n


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features. The model is 2 MB regardless of corpus size."""

    weights: np.ndarray

    def score(self, column: str = "text") -> Column:
        """Return the probability of label 1 per full text. Null or empty texts use only the bias."""

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for row_slice in iter_text_slices(texts):
                offsets, features, values = hash_ngrams(texts[row_slice])
                margins[row_slice] = np.add.reduceat(
                    self.weights[features] * values, offsets[:-1]
                )
            return pa.array(_sigmoid(margins))

        return probability(text_or_empty(column))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the non-zero weights as a Parquet table."""
        rows = [(index, self.weights[index]) for index in np.flatnonzero(self.weights)]
        create_summary_df(
            spark, rows, {"feature": "bigint", "weight": "double"}
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        table = spark.read.parquet(path).toArrow()
        weights = np.zeros(DIMENSION)
        weights[table["feature"].to_numpy()] = table["weight"].to_numpy()
        return cls(weights)


def train_quality_model(
    examples: DataFrame, ftrl: Ftrl = Ftrl(), epochs: int = 2, passes: int = 3
) -> QualityModel:
    """Train on ``(draw, text, label)`` using iterative parameter mixing (McDonald et al., 2010).

    In each epoch, every learner task starts from the global state and makes ``passes`` passes over
    its shard of the examples. The resulting deltas are then averaged. With no examples, every text
    scores 0.5.
    """
    text_bytes = F.sum(F.octet_length("text"))
    learners_needed = F.greatest(
        F.count("*") / EXAMPLES_PER_LEARNER, text_bytes / _TEXT_BYTES_PER_LEARNER
    )
    num_learners = max(1, math.ceil(examples.agg(learners_needed).first()[0]))
    shards = examples.withColumn(
        "learner", F.pmod("draw", F.lit(num_learners))
    ).groupBy("learner")
    state = np.zeros((2, DIMENSION))

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = state.copy()
        shard = sorted(_iter_sparse_examples(batches), key=lambda row: row[0])
        for _, features, values, label in shard * passes:
            ftrl.learn(local_state, features, values, label)
        updated_features = np.flatnonzero((local_state != state).any(axis=0))
        delta_z, delta_n = (local_state - state)[:, updated_features]
        yield pa.record_batch({"feature": updated_features, "z": delta_z, "n": delta_n})

    for _ in range(epochs):
        deltas = shards.applyInArrow(train_shard, "feature bigint, z double, n double")
        features, *sums = deltas.groupBy("feature").sum("z", "n").toArrow().columns
        state[:, features.to_numpy()] += (
            np.array([total.to_numpy() for total in sums]) / num_learners
        )
    return QualityModel(ftrl.weights(state))


def hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' sparse vectors in CSR format: row offsets, feature indices and values.

    Each value is the square root of the feature's relative frequency among the text's n-grams,
    which normalises for text length.
    """
    words = Words.of(texts)
    word_rows = offsets_to_row_indices(words.offsets)
    is_same_row = word_rows[1:] == word_rows[:-1]
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    shape_hashes = hash_strings(_compute_word_shapes(words.vocabulary), seed=1)[
        words.codes
    ]
    shape_hashes[1:][is_same_row & (word_hashes[1:] == word_hashes[:-1])] = 0

    key_type = np.min_scalar_type(len(texts) * DIMENSION)
    keys = [(np.arange(len(texts)) * DIMENSION + DIMENSION - 1).astype(key_type)]
    for unigrams in (word_hashes, shape_hashes):
        bigrams = splitmix64_finalize(unigrams[:-1]) + unigrams[1:] + np.uint64(1)
        for row_indices, hashes in (
            (word_rows, unigrams),
            (word_rows[1:][is_same_row], bigrams[is_same_row]),
        ):
            features = hashes.astype(key_type) % 2**HASH_BITS
            keys.append((row_indices * DIMENSION).astype(key_type) + features)
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    row_indices, features = np.divmod(keys[runs[:-1]], DIMENSION)
    values = np.sqrt(np.diff(runs) / np.maximum(4 * words.counts - 2, 1)[row_indices])
    offsets = row_indices.searchsorted(np.arange(len(texts) + 1, dtype=key_type))
    values[offsets[1:] - 1] = 1
    return offsets, features, values


def _compute_word_shapes(words: pa.Array) -> pa.Array:
    """Map each word's bytes to character classes and collapse consecutive duplicates."""
    offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
    classes = _SHAPE_OF_BYTE[
        np.frombuffer(words.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    ]
    return to_binary_array(*deduplicate_consecutive(offsets, classes))


def _iter_sparse_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in rebatch_by_text_size(batches):
        offsets, *flat_arrays = hash_ngrams(batch["text"])
        features, values = (np.split(array, offsets[1:-1]) for array in flat_arrays)
        yield from zip(
            batch["draw"].to_pylist(), features, values, batch["label"].to_pylist()
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
