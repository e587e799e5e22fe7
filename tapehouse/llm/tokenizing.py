"""Token ids from a ``tokenizers`` file, computed inside tasks."""

from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tapehouse.llm.arrays import unpack_list_array
from tapehouse.llm.chunk_table import ID_LIST_TYPE, ChunkCache
from tapehouse.llm.words import Words

# How the ``ids`` columns of type binary hold their ids: little-endian, unsigned, 32 bits.
ID_TYPE = np.dtype("<u4")

_WORD_CACHE_BYTES = 32 * 1024**2

# Words between every kind of ASCII white space, to see whether a tokenizer gives it any meaning.
_WHITESPACE_PROBE = " One  two,\tthree\n\n4 5\r\n'six\x0b7\x0c. "


@dataclass(frozen=True)
class DocumentEncoder:
    """A tokenizer's definition and the id that ends each document. It travels with the tasks."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Self:
        """Read the tokenizer here, so that executors need no copy of the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    @property
    def highest_id(self) -> int:
        """The largest id that a document can hold."""
        return max(self.end_id, *_load_tokenizer(self.definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The offsets and the concatenated ids of whole texts, each closed by the end id.

        A tokenizer that drops white space sees each word alone, so a word is encoded once and then
        looked up. Any other is given the whole texts.
        """
        if _ignores_whitespace(self.definition):
            id_lists = _get_word_cache(self.definition).encode(Words.of(texts))
        else:
            id_lists = pa.array(
                _encode(self.definition, texts.to_pylist()), ID_LIST_TYPE
            )
        offsets, ids = unpack_list_array(id_lists)
        closed = np.insert(ids.astype(ID_TYPE), offsets[1:], self.end_id)
        return offsets + np.arange(len(offsets)), closed


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _get_word_cache(definition: str) -> ChunkCache:
    """One table for each Python worker, which outlives its tasks."""
    return ChunkCache(partial(_encode, definition), _WORD_CACHE_BYTES)


def _encode(definition: str, texts: list[str]) -> list[list[int]]:
    encode = _load_tokenizer(definition).encode
    return [encode(text, add_special_tokens=False).ids for text in texts]


def _ignores_whitespace(definition: str) -> bool:
    whole, *words = _encode(definition, [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()])
    return whole == [token for word in words for token in word]
