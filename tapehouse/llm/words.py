"""Batch word tokenization and Rabin-Karp hashing of word n-grams."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapehouse.llm.arrays import lengths_to_offsets, offsets_to_row_indices

# Words are delimited by ASCII whitespace only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# The odd base of the polynomial hash (modulo 2**64) and its modular inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes an empty string."""
    pattern = rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]"
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), pattern, " "))


@dataclass(frozen=True)
class Words:
    """Tokenized texts, dictionary-encoded as a sequence of ``codes`` into a ``vocabulary``.

    Text ``i`` spans the words from ``offsets[i]`` up to ``offsets[i + 1]``. Per-word values are
    computed once on the vocabulary and then gathered by code.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts on ASCII whitespace. A null text has no words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        # Leading and trailing whitespace produce empty tokens.
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_strings(self.vocabulary, seed)[self.codes]


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Hash each string to a uint64 by mixing its 8-byte blocks and summing them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    padded = bytes(data or b"") + bytes(8)
    block_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    block_offsets = lengths_to_offsets(np.maximum(1, (np.diff(offsets) + 7) // 8))
    row_indices = offsets_to_row_indices(block_offsets)
    starts = offsets[row_indices] + 8 * (
        np.arange(len(row_indices)) - block_offsets[row_indices]
    )
    remaining_bytes = (offsets[row_indices + 1] - starts).astype(np.uint64)
    # Shift out the next string's bytes. Keying on the remaining bytes encodes the block's position.
    blocks = block_view[starts] << 64 - 8 * np.minimum(remaining_bytes, 8)
    keys = splitmix64_finalize(remaining_bytes + np.uint64(seed + 1 << 32))
    return np.add.reduceat(splitmix64_finalize(blocks ^ keys), block_offsets[:-1])


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each window of ``hashes`` in constant time per window.

    A window's polynomial is the difference of two prefix sums, shifted back to power zero.
    """
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=prefix_sums[1:])
    inverse_powers = _powers(_HASH_BASE_INVERSE, len(hashes))[starts]
    return splitmix64_finalize(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
