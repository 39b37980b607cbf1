r"""Pre-tokenize texts into pieces for BPE merging, without using a regular expression.

The pieces are the matches of the standard byte-level BPE pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The pattern needs at most two code points of lookahead, so each code point is mapped to a symbol that encodes its
lookahead, and a small finite automaton over those symbols finds the piece boundaries. Each symbol defines a state
transition function. Function composition is associative, so a prefix scan computes the state at every position with
O(log n) array operations per batch.
"""

from functools import cache
from itertools import product

import numpy as np

from cardiolake.llm import characters
from cardiolake.llm.texts import Texts

# Contraction suffixes, without the apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Input symbols, which double as their target states. BLANK is whitespace followed by whitespace or the end of the text.
# The last whitespace before a non-whitespace character is LEAD if it is U+0020, which attaches to the next piece, and
# CLOSED otherwise. OWES_ONE and OWES_TWO are apostrophes followed by a one- or two-letter contraction suffix.
_STATES = LETTER, NUMBER, OTHER, BLANK, LEAD, CLOSED, OWES_ONE, OWES_TWO = range(8)

_SYMBOL_OF_CLASS = {
    characters.SMALL: LETTER,
    characters.CAPITAL: LETTER,
    characters.NUMBER: NUMBER,
    characters.SPACE: BLANK,
    characters.OTHER: OTHER,
}


def find_piece_bounds(texts: Texts) -> np.ndarray:
    """Return the starting byte offset of each piece in the batch, followed by the end offset of the last piece."""
    classes = characters.classify_bytes(texts.data)
    offsets = np.flatnonzero(classes != characters.TRAILING)
    is_text_start = np.zeros(len(offsets) + 1, bool)
    is_text_start[np.searchsorted(offsets, texts.bounds)] = True
    symbols = _to_symbols(
        classes[offsets], np.frombuffer(texts.data, np.uint8)[offsets], is_text_start
    )

    transitions, composition_table, boundary_table = _build_automaton()
    transition_ids = symbols + is_text_start[:-1] * np.uint8(len(_STATES))
    prev_states = np.roll(
        transitions[:, CLOSED].take(_prefix_scan(transition_ids, composition_table)), 1
    )
    prev_states[is_text_start[:-1]] = CLOSED
    return np.append(
        offsets[boundary_table.take(prev_states * np.uint8(len(_STATES)) + symbols)],
        len(texts.data),
    )


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the symbol starts a new piece."""
    if state in (OWES_ONE, OWES_TWO) and symbol == LETTER:
        return (OWES_ONE if state == OWES_TWO else CLOSED), False
    if symbol in (OWES_ONE, OWES_TWO) and state in (OTHER, LEAD):
        return OTHER, False
    if symbol in (LETTER, NUMBER, OTHER):
        return symbol, state not in (symbol, LEAD)
    return symbol, not state == symbol == BLANK


def _to_symbols(
    classes: np.ndarray, first_bytes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Map each code point to its symbol. ``is_text_start`` has an extra True entry marking the end of the batch."""
    symbols = np.uint8(
        [_SYMBOL_OF_CLASS[char_class] for char_class in sorted(_SYMBOL_OF_CLASS)]
    ).take(classes)
    is_blank = symbols == BLANK
    last_blanks = np.flatnonzero(is_blank[:-1] & ~is_blank[1:] & ~is_text_start[1:-1])
    symbols[last_blanks] = np.where(first_bytes[last_blanks] == ord(" "), LEAD, CLOSED)

    apostrophes = np.flatnonzero(first_bytes == ord("'"))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[first_bytes[matches + offset] == letter]
        symbols[matches] = OWES_ONE if len(suffix) == 1 else OWES_TWO
    return symbols


@cache
def _build_automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the transition functions of all symbol sequences, their composition table, and the piece boundary table.

    The single-symbol functions come first, followed by their start-of-text variants, which ignore the current state.
    """
    transitions = [
        tuple(_transition(state, symbol)[0] for state in _STATES) for symbol in _STATES
    ]
    transitions += [(transition[CLOSED],) * len(_STATES) for transition in transitions]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    while new_transitions := {
        compose(*pair) for pair in product(transitions, repeat=2)
    }.difference(transitions):
        transitions += sorted(new_transitions)
    composition_table = [
        [transitions.index(compose(first, second)) for second in transitions]
        for first in transitions
    ]
    boundary_table = [
        [_transition(state, symbol)[1] for symbol in _STATES] for state in _STATES
    ]
    return np.uint8(transitions), np.uint8(composition_table), np.array(boundary_table)


def _prefix_scan(
    transition_ids: np.ndarray, composition_table: np.ndarray
) -> np.ndarray:
    """Compute the inclusive prefix scan of the transitions under composition, in O(n) work."""
    if len(transition_ids) < 2:
        return transition_ids

    def compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return composition_table.take(
            first.astype(np.uint16) * len(composition_table) + second
        )

    prefixes = transition_ids.copy()
    prefixes[1::2] = _prefix_scan(
        compose(transition_ids[:-1:2], transition_ids[1::2]), composition_table
    )
    prefixes[2::2] = compose(prefixes[1:-1:2], transition_ids[2::2])
    return prefixes
