"""Dense feature extraction for the toxicity model, over batches of full texts."""

import re
import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapehouse.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from tapehouse.llm.words import Words, hash_strings

# Common English insults and profanity. Other terms, in any language, are learned from labels.
INSULTS = (
    "asshole bastard bitch clown crap cretin disgusting dumb fool fuck fucking idiot idiots "
    "imbecile jerk loser losers moron morons pathetic scum shit stupid trash ugly worthless"
).split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself youre du dich dir dein deine euch tu toi vous votre tú usted ustedes"
).split()

# Prefixes of these lengths are used as terms alongside the full word, to match inflected forms.
STEM_LENGTHS = (5, 7)

# Trees break ties between splits by feature order, so the least length-dependent come first.
FEATURES = (
    *(
        f"{kind}_{measure}"
        for kind in ("word", *(f"stem{length}" for length in STEM_LENGTHS), "insult")
        for measure in ("strongest", "total", "density")
    ),
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "log_words",
)

_PROXIMITY_WORDS = 4
# Maps leetspeak characters back to letters.
_LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")
_REPEATED_LETTER_PATTERN = "|".join(3 * letter for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = (
    rf"\pL[0-9@$!*._]+\pL|^[013457]\pL|\pL[013457]$|{_REPEATED_LETTER_PATTERN}"
)


@dataclass(frozen=True)
class Lexicon:
    """Hashes of terms that indicate toxicity, with weights from 0 to 1."""

    terms: np.ndarray
    weights: np.ndarray

    def weights_of(self, terms: np.ndarray) -> np.ndarray:
        """Look up the weight of each term, defaulting to 0 for unknown terms."""
        indices = pc.index_in(terms, value_set=pa.array(self.terms)).fill_null(
            len(self.terms)
        )
        return np.append(self.weights, 0)[indices.to_numpy()]


@dataclass(frozen=True)
class NormalizedWords:
    """Tokenized texts with a lowercased, punctuation-stripped and deobfuscated vocabulary."""

    words: Words
    spellings: pa.Array
    is_disguised: np.ndarray
    punctuation: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize and normalize texts so that ``Id1ot,``, ``i.d.i.o.t`` and ``idiooot`` match."""
        words = Words.of(texts)
        trimmed = pc.ascii_trim(words.vocabulary, string.punctuation)
        lowered = pc.replace_substring(pc.utf8_lower(trimmed), "'", "")
        is_obfuscated = pc.match_substring_regex(lowered, _OBFUSCATION_PATTERN)
        deobfuscated = [
            _deobfuscate(word) for word in lowered.filter(is_obfuscated).to_pylist()
        ]
        spellings = pc.replace_with_mask(
            lowered, is_obfuscated, pa.array(deobfuscated, lowered.type)
        )
        punctuation = pc.subtract(
            pc.binary_length(words.vocabulary), pc.binary_length(trimmed)
        )
        return cls(words, spellings, np.asarray(is_obfuscated), punctuation.to_numpy())

    def terms(self) -> list[np.ndarray]:
        """Return the vocabulary's term hashes: one array for full words and one per stem length."""
        stems = (
            pc.utf8_slice_codeunits(self.spellings, 0, length)
            for length in STEM_LENGTHS
        )
        seeded_terms = enumerate([self.spellings, *stems])
        return [
            hash_strings(terms, seed).view(np.int64) for seed, terms in seeded_terms
        ]

    def is_in(self, word_list: list[str]) -> np.ndarray:
        """Return a boolean mask of the vocabulary words that are in ``word_list``."""
        return np.asarray(pc.is_in(self.spellings, value_set=pa.array(word_list)))


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Texts with no words get all zeros."""
    normalized = NormalizedWords.of(texts)
    words = normalized.words
    row_indices = offsets_to_row_indices(words.offsets)
    lengths = np.maximum(words.counts, 1)

    def compute_rate(vocab_values: np.ndarray) -> np.ndarray:
        return (
            np.diff(lengths_to_offsets(vocab_values[words.codes])[words.offsets])
            / lengths
        )

    weights = np.array(
        [*map(lexicon.weights_of, normalized.terms()), normalized.is_in(INSULTS)]
    )
    hits = np.flatnonzero(weights.any(axis=0)[words.codes])
    hit_rows = row_indices[hits]
    hit_weights = weights[:, words.codes[hits]]
    columns = []
    for weight in hit_weights:
        # Cube the weights so incidental matches in a long text don't add up to a strong signal.
        total = np.bincount(hit_rows, weight**3, len(texts))
        max_weight = np.zeros(len(texts))
        np.maximum.at(max_weight, hit_rows, weight)
        columns += [max_weight, total, total / lengths]

    is_second_person = normalized.is_in(SECOND_PERSON)
    pronoun_cumsum = lengths_to_offsets(is_second_person[words.codes])
    window_starts = np.maximum(hits - _PROXIMITY_WORDS, words.offsets[hit_rows])
    window_ends = np.minimum(hits + _PROXIMITY_WORDS + 1, words.offsets[hit_rows + 1])
    proximity = (
        pronoun_cumsum[window_ends] > pronoun_cumsum[window_starts]
    ) * hit_weights.max(axis=0)
    columns += [
        compute_rate(is_second_person),
        np.bincount(hit_rows, proximity, len(texts)),
        compute_rate(np.asarray(pc.utf8_is_upper(words.vocabulary))),
        compute_rate(normalized.punctuation),
        compute_rate(normalized.is_disguised),
        np.log(lengths),
    ]
    return np.column_stack(columns)


def _deobfuscate(word: str) -> str:
    letters = "".join(filter(str.isalpha, word.translate(_LEETSPEAK_MAP)))
    return re.sub(r"(.)\1{2,}", r"\1", letters)
