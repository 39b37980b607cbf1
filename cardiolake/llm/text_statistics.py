"""Exact surface-level text counts and the derived ratios used for quality scoring.

Words are delimited by ASCII whitespace, and lines by line feeds. No count depends on a word list.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardiolake.llm import arrays, characters
from cardiolake.llm.documents import readable_text
from cardiolake.llm.tasks import map_text_batches
from cardiolake.llm.texts import Texts, Words

SYMBOLS = b"#*$%&|<>"
SENTENCE_MARKS = b".!?"
SHORT_WORD_CHARS = 3
LONG_WORD_CHARS = 30

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of SYMBOLS",
    "n_letters": "letters",
    "n_capitals": "capital letters",
    "n_digits": "numerals",
    "n_doubled_marks": "ASCII punctuation marks and control characters that repeat the character before them",
    "n_plain_words": "words of letters with at most one other character",
    "n_short_words": "plain words of at most SHORT_WORD_CHARS letters, which are mostly function words",
    "n_long_words": "words of more than LONG_WORD_CHARS code points",
    "n_letterless_words": "words without a letter",
    "n_sentence_ends": "words that end in one of SENTENCE_MARKS",
    "n_stutters": "words equal to the word before them",
    "n_top_word": "occurrences of the commonest word",
    "n_repeat_words": "words in three-word windows that occur twice or more, the first occurrence included",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
}

# Ratio name -> (numerator, denominator).
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "doubled_marks_per_word": ("n_doubled_marks", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
    "plain_word_share": ("n_plain_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "long_word_share": ("n_long_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "sentence_end_share": ("n_sentence_ends", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))


def text_counts() -> Column:
    """Return a struct of ``COUNTS`` for the ``text`` column. All counts are 0 for a null or empty text."""
    return map_text_batches(
        _compute_counts, readable_text(), ", ".join(f"{name} long" for name in COUNTS)
    )


def ratio(counts: Column, name: str) -> Column:
    """Compute one of the ``RATIOS`` from a struct of counts, returning null if the denominator is 0."""
    numerator, denominator = RATIOS[name]
    return F.try_divide(counts[numerator], counts[denominator])


def _compute_counts(texts: Texts) -> pa.Array:
    words = texts.spaced_words()
    byte_classes = characters.classify_bytes(texts.data)
    counts = {
        "n_words": np.diff(words.bounds),
        **_character_counts(texts, byte_classes),
        **_word_shape_counts(words, byte_classes),
        **_word_repeat_counts(words),
        **_line_counts(texts),
    }
    return arrays.as_structs(**{name: counts[name] for name in COUNTS})


def _sum_by_group(bounds: np.ndarray, **columns: np.ndarray) -> dict[str, np.ndarray]:
    return {
        name: arrays.reduce_groups(np.add, values, bounds)
        for name, values in columns.items()
    }


def _character_counts(texts: Texts, byte_classes: np.ndarray) -> dict[str, np.ndarray]:
    data = np.frombuffer(texts.data, np.uint8)
    is_repeated_mark = np.zeros(len(data) + 1, bool)
    is_repeated_mark[1:-1] = (data[1:] == data[:-1]) & (
        byte_classes[1:] == characters.OTHER
    )
    is_repeated_mark[texts.bounds] = False
    return _sum_by_group(
        texts.bounds,
        n_symbols=np.frombuffer(texts.data.translate(_IS_SYMBOL), bool),
        n_capitals=byte_classes == characters.CAPITAL,
        n_digits=byte_classes == characters.NUMBER,
        n_doubled_marks=is_repeated_mark[:-1],
    )


def _word_shape_counts(words: Words, byte_classes: np.ndarray) -> dict[str, np.ndarray]:
    def count_per_word(mask: np.ndarray) -> np.ndarray:
        prefix_sums = arrays.sizes_to_bounds(mask)
        return prefix_sums[words.ends] - prefix_sums[words.starts]

    n_chars = count_per_word(byte_classes != characters.TRAILING)
    n_letters = count_per_word(byte_classes <= characters.CAPITAL)
    is_plain = (n_letters > 0) & (n_chars - n_letters <= 1)
    return _sum_by_group(
        words.bounds,
        word_chars=n_chars,
        n_letters=n_letters,
        n_plain_words=is_plain,
        n_short_words=is_plain & (n_letters <= SHORT_WORD_CHARS),
        n_long_words=n_chars > LONG_WORD_CHARS,
        n_letterless_words=n_letters == 0,
        n_sentence_ends=np.isin(
            np.frombuffer(words.data, np.uint8)[words.ends - 1], list(SENTENCE_MARKS)
        ),
    )


def _word_repeat_counts(words: Words) -> dict[str, np.ndarray]:
    # Word and trigram ids are never shared between texts, so equal ids mean a repeat within one text.
    word_ids = arrays.factorize(
        words.owners * len(words) + arrays.factorize(words.column)
    )
    starts = np.flatnonzero(words.remaining >= 3)
    ngram_ids = word_ids[starts]
    for offset in (1, 2):
        ngram_ids = arrays.factorize(ngram_ids * len(words) + word_ids[starts + offset])
    is_repeated = np.zeros(len(words), bool)
    is_repeated[starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(3)] = (
        True
    )
    return {
        **_sum_by_group(
            words.bounds,
            n_repeat_words=is_repeated,
            n_stutters=np.diff(word_ids, prepend=-1) == 0,
        ),
        "n_top_word": arrays.reduce_groups(
            np.maximum, np.bincount(word_ids)[word_ids], words.bounds
        ),
    }


def _line_counts(texts: Texts) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts.column(), "\n")
    lines = lines_by_text.flatten()
    has_word = pc.and_not(pc.not_equal(lines, ""), pc.ascii_is_space(lines))
    text_indices = lines_by_text.value_parent_indices().filter(has_word).to_numpy()
    _, unique_indices = np.unique(
        text_indices * len(text_indices) + arrays.factorize(lines.filter(has_word)),
        return_index=True,
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(text_indices[unique_indices], minlength=len(texts)),
    }
