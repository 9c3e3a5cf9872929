r"""Vectorized pre-tokenization for byte-level BPE.

Pretokens, the spans within which BPE merges are applied, are the matches of the standard split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

With the lookahead encoded in each character's class, the pattern becomes a finite automaton and each character a
state transition function. Function composition is associative, so the state before every character can be
computed with a parallel prefix scan.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import tiktoken

from tallyhouse.llm.tasks import Texts

# Character classes. LAST_SPACE and LAST_BLANK are a space and any other whitespace directly before non-whitespace.
# SHORT_QUOTE and LONG_QUOTE are apostrophes that start a one- or two-letter contraction. END terminates each text.
OTHER, LETTER, NUMBER, BLANK, LAST_SPACE, LAST_BLANK, SHORT_QUOTE, LONG_QUOTE, END = (
    _CLASSES
) = range(9)

# Automaton states: between pretokens, inside a run, after a leading space, or with 1-2 contraction letters remaining.
(
    BETWEEN,
    IN_OTHERS,
    IN_LETTERS,
    IN_NUMBERS,
    IN_BLANKS,
    AFTER_SPACE,
    ONE_SHORT,
    TWO_SHORT,
) = _STATES = range(8)

_RUN_STATE_BY_CLASS = {
    OTHER: IN_OTHERS,
    SHORT_QUOTE: IN_OTHERS,
    LONG_QUOTE: IN_OTHERS,
    LETTER: IN_LETTERS,
    NUMBER: IN_NUMBERS,
}
_START_STATE_BY_CLASS = {
    **_RUN_STATE_BY_CLASS,
    BLANK: IN_BLANKS,
    LAST_SPACE: AFTER_SPACE,
    SHORT_QUOTE: ONE_SHORT,
    LONG_QUOTE: TWO_SHORT,
}

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_END_CODE_POINT = sys.maxunicode + 1


def _step(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a character of this class, and whether the character starts a pretoken."""
    if char_class == LETTER and state in (ONE_SHORT, TWO_SHORT):
        return (BETWEEN if state == ONE_SHORT else ONE_SHORT), False
    if char_class in _RUN_STATE_BY_CLASS and state in (
        AFTER_SPACE,
        _RUN_STATE_BY_CLASS[char_class],
    ):
        return _RUN_STATE_BY_CLASS[char_class], False
    if char_class == BLANK and state == IN_BLANKS:
        return IN_BLANKS, False
    return _START_STATE_BY_CLASS.get(char_class, BETWEEN), True


@cache
def _build_transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Enumerate the transition functions of all class sequences and build lookup tables for them.

    A character class has the same id as its own transition function. The three tables give the id of `first`
    followed by `second`, whether a function is constant (independent of its input state), and whether a character
    of class `second` starts a pretoken after a prefix with function `first`. Pairs are indexed by `_pack_byte_pairs`.
    """
    transitions = [
        tuple(_step(state, char_class)[0] for state in _STATES)
        for char_class in _CLASSES
    ]
    for first in transitions:
        for second in transitions[: len(_CLASSES)]:
            if (composed := tuple(second[state] for state in first)) not in transitions:
                transitions.append(composed)

    composition_table = np.zeros((256, 256), np.uint8)
    is_start = np.zeros((256, 256), bool)
    for first_id, first in enumerate(transitions):
        composition_table[first_id, : len(transitions)] = [
            transitions.index(tuple(second[s] for s in first)) for second in transitions
        ]
        is_start[first_id, : len(_CLASSES)] = [
            _step(first[BETWEEN], char_class)[1] for char_class in _CLASSES
        ]
    return (
        composition_table.ravel(),
        np.array([len(set(transition)) == 1 for transition in transitions]),
        is_start.ravel(),
    )


def _pack_byte_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint16) << 8 | second


@cache
def code_point_classes() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Unicode versions differ between libraries, so the table is derived from tiktoken, whose token ids we must match.
    """
    all_chars = (
        np.r_[0:0xD800, 0xE000:_END_CODE_POINT]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_table = np.full(_END_CODE_POINT + 1, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        encoding = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        class_table[_decode_code_points(bytes(encoding.encode_ordinary(all_chars)))] = (
            char_class
        )
    class_table[_END_CODE_POINT] = END
    return class_table


def _decode_code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")


def find_pretoken_offsets(texts: Texts, class_table: np.ndarray) -> np.ndarray:
    """Return the start byte offset of each pretoken in valid UTF-8 texts. Each one ends where the next starts."""
    char_offsets = np.flatnonzero(texts.data & 0xC0 != 0x80)
    code_points = np.insert(
        _decode_code_points(texts.data.tobytes()),
        np.searchsorted(char_offsets, texts.bounds),
        _END_CODE_POINT,
    )
    char_classes = _apply_lookahead(class_table.take(code_points), code_points)

    # Each pass doubles the number of characters composed into each entry of `prefixes`. The scan has converged
    # once every function is constant, which usually takes two passes.
    composition_table, is_constant, is_start = _build_transition_tables()
    prefixes, stride = char_classes.copy(), 1
    while not is_constant.take(prefixes).all():
        prefixes[stride:] = composition_table.take(
            _pack_byte_pairs(prefixes[:-stride], prefixes[stride:])
        )
        stride *= 2
    return char_offsets[
        is_start.take(_pack_byte_pairs(prefixes[:-1], char_classes[1:]))[
            char_classes[1:] != END
        ]
    ]


def _apply_lookahead(char_classes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == BLANK)
        & (char_classes[1:] != BLANK)
        & (char_classes[1:] != END)
    )
    char_classes[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "), LAST_SPACE, LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        char_classes[matches] = SHORT_QUOTE if len(contraction) == 1 else LONG_QUOTE
    return char_classes
