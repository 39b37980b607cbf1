"""A size-bounded, single-hash Bloom filter that drops most non-matching shingles before a shuffle."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_SHINGLE = 1024
MAX_BITS = 2**28


@dataclass(frozen=True)
class ShingleFilter:
    """Shingle membership filter with no false negatives. Capped at 32 MB, so larger sets give more false positives."""

    bits: np.ndarray

    @classmethod
    def of(cls, shingles_df: DataFrame) -> "ShingleFilter":
        """Build a filter from the hashes in the ``shingle`` column. The input is scanned twice."""
        n_bits = min(
            2 ** (BITS_PER_SHINGLE * (shingles_df.count() + 1)).bit_length(), MAX_BITS
        )
        bit_mask = F.expr("shiftleft(1L, cast(shingle & 63 as int))")
        word_index = F.shiftright(F.col("shingle").bitwiseAND(n_bits - 1), 6).alias(
            "word"
        )
        nonzero_words = (
            shingles_df.groupBy(word_index)
            .agg(F.bit_or(bit_mask).alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(n_bits // 64, "<i8")
        bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(bitmap.view(np.uint8))

    def passes(self, shingles: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the set."""
        bit_indices = shingles & (8 * len(self.bits) - 1)
        return (
            self.bits.take(bit_indices >> 3) >> (bit_indices & 7).astype(np.uint8) & 1
        ).view(bool)
