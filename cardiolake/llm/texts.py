"""Flat-array representations of a text batch and its words, which avoid allocating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardiolake.llm import arrays

_IS_VISIBLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_WORDLIKE = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored in one contiguous UTF-8 buffer."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow array that contains no nulls."""
        return cls(*arrays.from_binary(column))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def column(self) -> pa.Array:
        """Return the texts as an Arrow array."""
        return arrays.as_binary(self.data, self.bounds).view(pa.large_string())

    def lower(self) -> "Texts":
        """Return the texts with Unicode-aware lowercasing applied."""
        return Texts.of(pc.utf8_lower(self.column()))

    def spaced_words(self) -> "Words":
        """Tokenize on ASCII whitespace, preserving case and punctuation."""
        return Words.find(self, _IS_VISIBLE)

    def bare_words(self) -> "Words":
        """Tokenize into runs of ASCII alphanumeric or non-ASCII characters, lowercasing only A to Z."""
        return Words.find(Texts(self.data.lower(), self.bounds), _IS_WORDLIKE)


@dataclass(frozen=True)
class Words:
    """A tokenized batch. Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` groups the words by text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def find(cls, texts: Texts, word_byte_table: bytes) -> "Words":
        """Tokenize each text into maximal runs of the bytes flagged in a 256-entry lookup table."""
        is_word_byte = np.frombuffer(texts.data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(texts.data, starts, ends, np.searchsorted(starts, texts.bounds))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.owners(self.bounds)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return arrays.places(self.bounds)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return arrays.hash_slices(self.data, self.starts, self.ends - self.starts)

    @cached_property
    def column(self) -> pa.Array:
        """The words as an Arrow array."""
        offsets = np.append(
            np.column_stack((self.starts, self.ends)).ravel(), len(self.data)
        )
        words_and_gaps = arrays.as_binary(self.data, offsets)
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2)).view(
            pa.large_string()
        )

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncating shingles at the end of their text."""
        padded = np.concatenate((self.hashes, np.zeros(width, np.uint64)))
        combined = self.hashes
        for offset in range(1, width):
            combined = combined * arrays.GOLDEN_RATIO_64 + padded[
                offset : offset + len(self)
            ] * (self.remaining > offset)
        return arrays.mix64(combined)

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the phrases of ``lengths`` words starting at ``start_indices``, each joined with single spaces."""
        bounds = arrays.sizes_to_bounds(lengths)
        words = self.column.take(
            np.repeat(start_indices, lengths) + arrays.places(bounds)
        )
        return pc.binary_join(
            arrays.as_lists(words, bounds), pa.scalar(" ", pa.large_string())
        )
