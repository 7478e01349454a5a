r"""Pre-tokenisation for byte-level BPE, using vectorised array scans instead of a regular expression.

Texts are split into pieces (pre-tokens) equivalent to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A small finite-state automaton consumes one class per character. Each class defines a state transition function, and
function composition is associative, so a parallel prefix scan computes the state at every character at once.
"""

from collections.abc import Sequence

import numpy as np

from epizone.llm.tokens import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    character_class_table,
    to_codepoints,
)

# Extra classes that encode the pattern's lookahead, on top of the four base classes: the last whitespace character
# before non-whitespace (a plain space or any other), and an apostrophe starting a one- or two-letter contraction.
LEADING_BLANK, LONE_SPACE, SHORT_QUOTE, LONG_QUOTE = range(4, 8)
# Extra states. States 0 to 3 mean the automaton is inside a run of the corresponding base class.
BETWEEN, AFTER_BLANK, ONE_LETTER_DUE, TWO_LETTERS_DUE = range(4, 8)
CLASSES = STATES = range(8)

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether a new piece starts at this character."""
    if symbol == LETTER and state in (ONE_LETTER_DUE, TWO_LETTERS_DUE):
        return (BETWEEN if state == ONE_LETTER_DUE else ONE_LETTER_DUE), False
    if symbol in (OTHER, LETTER, NUMBER, SPACE):
        return symbol, state not in (symbol, AFTER_BLANK)
    if symbol in (LEADING_BLANK, LONE_SPACE):
        return (AFTER_BLANK if symbol == LEADING_BLANK else BETWEEN), True
    if state in (OTHER, AFTER_BLANK):
        return OTHER, False
    return (ONE_LETTER_DUE if symbol == SHORT_QUOTE else TWO_LETTERS_DUE), True


class Pretokeniser:
    """Table-driven automaton. Transition functions have integer IDs, so composing two is a single lookup."""

    def __init__(self) -> None:
        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        class_functions = [
            tuple(_transition(state, symbol)[0] for state in STATES)
            for symbol in CLASSES
        ]
        reset_function = (BETWEEN,) * len(STATES)
        closure = {reset_function, *class_functions}
        while (
            new_functions := {
                compose(first, second) for first in closure for second in closure
            }
            - closure
        ):
            closure |= new_functions
        # Constant functions come first, so the ID of each equals its output state.
        functions = [(state,) * len(STATES) for state in STATES] + sorted(
            f for f in closure if len(set(f)) > 1
        )
        function_to_id = {function: index for index, function in enumerate(functions)}
        self.kinds = character_class_table()
        self.function_of = np.array(
            [function_to_id[function] for function in class_functions], np.uint8
        )
        self.composed = np.array(
            [[function_to_id[compose(a, b)] for b in functions] for a in functions],
            np.uint8,
        )
        self.starts_piece = np.array(
            [[_transition(state, symbol)[1] for symbol in CLASSES] for state in STATES]
        )

    def piece_starts(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's start character in the concatenated texts, and per-text offsets into that array."""
        codepoints, offsets = to_codepoints(texts)
        classes = self._classes(codepoints, offsets)
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        prev_states = np.roll(self._states(classes, text_starts), 1)
        prev_states[text_starts] = BETWEEN
        starts = np.flatnonzero(_cells(self.starts_piece, prev_states, classes))
        return starts, np.searchsorted(starts, offsets)

    def _classes(self, codepoints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        classes = self.kinds[codepoints]
        is_space = classes == SPACE
        is_run_end = is_space & ~np.roll(is_space, -1)
        is_run_end[offsets[offsets > 0] - 1] = False
        run_ends = np.flatnonzero(is_run_end)
        classes[run_ends] = np.where(
            codepoints[run_ends] == ord(" "), LEADING_BLANK, LONE_SPACE
        )
        quotes = np.flatnonzero(codepoints == ord("'"))
        text_ends = offsets[np.searchsorted(offsets, quotes, side="right")]
        for suffix in CONTRACTIONS:
            matches = quotes[quotes + len(suffix) < text_ends]
            for distance, letter in enumerate(suffix, 1):
                matches = matches[codepoints[matches + distance] == ord(letter)]
            classes[matches] = SHORT_QUOTE if len(suffix) == 1 else LONG_QUOTE
        return classes

    def _states(self, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the state after each character. The prefix scan stops once every composed function is constant."""
        function_ids = self.function_of[classes]
        function_ids[text_starts] = self.composed[BETWEEN, function_ids[text_starts]]
        stride = 1
        while function_ids.max(initial=0) >= len(STATES):
            function_ids[stride:] = _cells(
                self.composed, function_ids[:-stride], function_ids[stride:]
            )
            stride *= 2
        return function_ids


def _cells(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.ravel()[rows * np.uint16(table.shape[1]) + columns]
