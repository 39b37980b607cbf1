"""Character class lookup table for Unicode code points."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardiolake.llm.arrays import as_binary

# Letter classes come first, so any class ``<= CAPITAL`` is a letter. TRAILING marks UTF-8 continuation bytes.
SMALL, CAPITAL, NUMBER, SPACE, OTHER, TRAILING = range(6)

_NUM_CODE_POINTS = 0x110000
# ASCII information separators, which Arrow treats as whitespace but Unicode does not.
_SEPARATORS = slice(0x1C, 0x20)


@cache
def code_point_classes() -> np.ndarray:
    """Build a table that classifies every code point as a letter (L), number (N), whitespace (White_Space) or other.

    Uses Arrow's Unicode tables, which pick up new Unicode versions sooner than Python's.
    """
    all_utf8 = (
        np.arange(_NUM_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
        .encode()
    )
    starts = np.flatnonzero(np.frombuffer(all_utf8 + b" ", np.uint8) & 0xC0 != 0x80)
    characters = as_binary(all_utf8, starts).cast(pa.large_string())
    is_letter, is_upper, is_number, is_space = (
        predicate(characters).to_numpy(zero_copy_only=False)
        for predicate in (
            pc.utf8_is_alpha,
            pc.utf8_is_upper,
            pc.utf8_is_numeric,
            pc.utf8_is_space,
        )
    )
    classes = np.select(
        [is_letter & is_upper, is_letter, is_number, is_space],
        np.uint8([CAPITAL, SMALL, NUMBER, SPACE]),
        OTHER,
    )
    classes[_SEPARATORS] = OTHER
    return classes


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def classify_bytes(data: bytes) -> np.ndarray:
    """Map each byte of valid UTF-8 to its code point's class, or to ``TRAILING`` if it is a continuation byte."""
    table = code_point_classes()
    classes = np.frombuffer(
        bytearray(data.translate(table[:128].tobytes() + bytes([TRAILING]) * 128)),
        np.uint8,
    )
    non_ascii = data.translate(None, bytes(range(128))).decode()
    classes[np.frombuffer(data, np.uint8) >= 0xC0] = table[code_points(non_ascii)]
    return classes
