"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from evenhand.llm.arrays import lengths_to_offsets
from evenhand.llm.batches import to_list_array

_SPACE = pa.scalar(b" ", pa.large_binary())
_EMPTY = pa.scalar(b"", pa.large_binary())


def build_word_rule(separator_pattern: bytes, lower_case: bool) -> bytes:
    """Build a byte translation table: ASCII separators to spaces and, optionally, A-Z to a-z."""
    table = re.sub(separator_pattern, b" ", bytes(range(256)))
    return table.lower() if lower_case else table


WHITESPACE_RULE = build_word_rule(rb"[\x20\x09-\x0D]", lower_case=False)
LOWERCASE_WHITESPACE_RULE = build_word_rule(rb"[\x20\x09-\x0D]", lower_case=True)
LOWERCASE_ALPHANUMERIC_RULE = build_word_rule(
    rb"[^0-9A-Za-z\x80-\xFF]", lower_case=True
)


def concat_with_spaces(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a space after each, returning the bytes and the text offsets.

    Nulls are treated as empty strings.
    """
    filled = texts.cast(pa.large_binary()).fill_null(_EMPTY)
    _, offsets, content = pc.binary_join_element_wise(filled, _EMPTY, _SPACE).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return content[: offsets[-1]].to_pybytes(), offsets


def split_buffer(content, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices of a buffer between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, rule: bytes) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Tokenize texts, returning a flat array of words in order and each text's offset into it."""
    content, text_offsets = concat_with_spaces(texts)
    translated = np.frombuffer(content.translate(rule), np.uint8)
    word_mask = translated != ord(" ")
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return split_buffer(
        translated[word_mask], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, text_offsets)


def pack_terms(terms: pa.Array) -> bytes:
    """Compress a list of words."""
    return zstandard.compress(concat_with_spaces(terms)[0], 1)


def unpack_terms(packed: bytes) -> pa.LargeBinaryArray:
    """Decompress a list of words compressed by :func:`pack_terms`."""
    return split_words(pa.array([zstandard.decompress(packed)]), WHITESPACE_RULE)[0]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: word ``i`` is ``terms[codes[i]]``; ``offsets`` delimit texts."""

    terms: pa.LargeBinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rule: bytes) -> "Words":
        words, offsets = split_words(texts, rule)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def term_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each term that is stable across tasks."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.terms.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.terms))

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Join the words at ``positions`` with single spaces into texts delimited by ``offsets``."""
        return pc.binary_join(
            to_list_array(offsets, self.terms.take(self.codes[positions])), _SPACE
        )
