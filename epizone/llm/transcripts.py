"""Parse plain-text chat transcripts into role-tagged turns and render them in a canonical format.

A line that looks like ``User: ...`` does not always start a turn: it may be quoted or inside a code block. A turn does
not always state its role either: speakers may use personal names, or the marker may be missing. Each line is therefore
assigned a hidden state (a role, and whether the line starts or continues a turn), and Viterbi decoding finds the most
likely state sequence for the whole transcript.
"""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epizone.llm.arrays import lengths_to_offsets, to_numpy
from epizone.llm.chains import viterbi
from epizone.llm.tasks import (
    broadcast_model,
    tree_aggregate_arrays,
    apply_text_udf,
    text_or_empty,
    expand_struct,
)

# Keywords that identify each role in a transcript.
ROLE_WORDS = {
    "user": (
        "user",
        "human",
        "customer",
        "client",
        "me",
        "you",
        "q",
        "question",
        "prompt",
        "prompter",
        "instruction",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "chatbot",
        "model",
        "agent",
        "a",
        "answer",
        "response",
    ),
    "system": ("system", "sys", "developer", "context"),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_WORDS)
ROLE_INDEX_BY_WORD = {
    word: role for role, words in enumerate(ROLE_WORDS.values()) for word in words
}
# State r starts a turn of role r, and state N_ROLES + r continues it.
N_ROLES = len(ROLES)
N_STATES = 2 * N_ROLES

_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w.'-]{0,19}(?: [\w.'-]{1,20})?)"
# Matches a speaker marker after an optional timestamp. The matched groups identify the marker style.
SPEAKER_MARKER_PATTERN = re.compile(
    r"\s*(\[?\d\d?:\d\d(?::\d\d)?\]?\s+)?"
    rf"(?:#{{1,6}} ?{_SPEAKER_NAME_PATTERN}(?::|\s*$)|\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)|\[{_SPEAKER_NAME_PATTERN}\]:?|<\|?{_SPEAKER_NAME_PATTERN}\|?>|{_SPEAKER_NAME_PATTERN} ?:(?!\S)) ?"
)

# Speaker categories, numbered after the roles: the first, second or any other personal name, or no marker.
FIRST_NAME, SECOND_NAME, OTHER_NAME, NO_MARKER = range(N_ROLES, N_ROLES + 4)
# Categories for the previous line, and for the shape of the text after the current line's marker.
AT_START, AFTER_BLANK, AFTER_COLON, AFTER_TEXT = range(4)
EMPTY, QUESTION, SHORT, MEDIUM, LONG = range(5)
# Offsets built from each feature's cardinality: speaker crossed with whether its marker has the dominant style,
# whether the line is in a code block, previous line crossed with whether this line has a marker, and line shape.
FEATURE_OFFSETS = lengths_to_offsets([2 * (NO_MARKER + 1), 2, 8, 5])

PRIOR_SHARE = 0.02
PRIOR_LINES = 20

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SCHEMA = (
    "turns array<struct<role: string, text: string>>, rendered string, "
    "assistant_spans array<struct<start: int, end: int>>"
)


class ParsedLines(NamedTuple):
    """A transcript's lines, plus the line number, marker length and features of each non-blank line."""

    texts: list[str]
    numbers: list[int]
    marker_lengths: list[int]
    features: np.ndarray


def _classify_line_shape(body: str) -> int:
    return (
        EMPTY
        if not body
        else (
            QUESTION
            if body.endswith("?")
            else SHORT + (len(body) > 40) + (len(body) > 200)
        )
    )


def _classify_previous_line(lines: Sequence[str], line_no: int) -> int:
    prev_line = lines[line_no - 1].strip()
    return (
        AFTER_BLANK
        if not prev_line
        else AFTER_COLON if prev_line.endswith(":") else AFTER_TEXT
    )


def parse_lines(transcript: str) -> ParsedLines:
    """Split a transcript into lines and extract speaker marker, context and shape features."""
    lines = transcript.replace("\r\n", "\n").split("\n")
    line_nos = [line_no for line_no, line in enumerate(lines) if line.strip()]
    fences = [line_no for line_no in line_nos if lines[line_no].count("```") % 2]
    code_lines = {
        line_no
        for first, last in zip(fences[::2], fences[1::2])
        for line_no in range(first + 1, last + 1)
    }
    markers = {
        line_no: match
        for line_no in line_nos
        if (match := SPEAKER_MARKER_PATTERN.match(lines[line_no]))
    }
    names = {
        line_no: match[match.lastindex].lower() for line_no, match in markers.items()
    }
    styles = {
        line_no: (
            match.lastindex,
            bool(match[1]),
            names[line_no] in ROLE_INDEX_BY_WORD,
            line_no in code_lines,
        )
        for line_no, match in markers.items()
    }

    # A role keyword or a repeated name is stronger evidence of the transcript's style than a one-off "Note:".
    name_counts = Counter(names.values())
    style_votes = Counter()
    for line_no in sorted(markers.keys() - code_lines):
        is_reliable = (
            names[line_no] in ROLE_INDEX_BY_WORD or name_counts[names[line_no]] > 1
        )
        style_votes[styles[line_no]] += (1 if is_reliable else 0.1) + 2 * (
            line_no == line_nos[0]
        ) * is_reliable
    dominant_style = max(style_votes, key=style_votes.get, default=None)
    speaker_names = list(
        dict.fromkeys(
            names[line_no] for line_no in markers if styles[line_no] == dominant_style
        )
    )
    speaker_ids = (
        dict(zip(speaker_names, (FIRST_NAME, SECOND_NAME))) | ROLE_INDEX_BY_WORD
    )

    marker_lengths = [
        markers[line_no].end() if line_no in markers else 0 for line_no in line_nos
    ]
    features = [
        (
            (
                2 * speaker_ids.get(names[line_no], OTHER_NAME)
                + (styles[line_no] == dominant_style)
                if length
                else 2 * NO_MARKER
            ),
            line_no in code_lines,
            2
            * (
                AT_START
                if line_no == line_nos[0]
                else _classify_previous_line(lines, line_no)
            )
            + bool(length),
            _classify_line_shape(lines[line_no][length:].strip()),
        )
        for line_no, length in zip(line_nos, marker_lengths)
    ]
    return ParsedLines(
        lines,
        line_nos,
        marker_lengths,
        np.array(features, int).reshape(-1, 4) + FEATURE_OFFSETS[:-1],
    )


def _build_prior() -> tuple[np.ndarray, np.ndarray]:
    """Return the unnormalised prior weights for transitions and emissions."""
    # Rows: from a user, assistant, system or tool turn, or from the initial state. Columns: the next turn's role.
    next_role = (
        np.array(
            [
                [5, 90, 3, 2],
                [85, 5, 2, 8],
                [85, 10, 4, 1],
                [10, 85, 1, 4],
                [70, 5, 24, 1],
            ]
        )
        / 100
    )
    role_transitions = np.hstack([next_role[:N_ROLES], 2 * np.eye(N_ROLES)])
    transitions = np.vstack(
        [
            role_transitions,
            role_transitions,
            np.append(next_role[-1], np.zeros(N_ROLES)),
        ]
    )

    start_speaker = np.full((N_ROLES, NO_MARKER + 1, 2), 0.01)
    start_speaker[range(N_ROLES), range(N_ROLES)] = 1, 75
    start_speaker[:2, FIRST_NAME : OTHER_NAME + 1, 1] = [20, 0.5, 2], [0.5, 20, 1]
    start_speaker[:, NO_MARKER, 0] = 2
    continuation_speaker = np.tile([1.5, 0.01], (N_ROLES, NO_MARKER + 1, 1))
    continuation_speaker[:, NO_MARKER, 0] = 90
    # Columns: outside and inside a code block; each previous-line category, without and with a marker; line shapes.
    start_context = [1e4, 1] + [1, 20, 1, 40, 0.1, 1, 1, 40] + [1] * 5
    continuation_context = [9, 1] + [1, 1, 30, 10, 10, 10, 60, 20] + [1] * 5
    context = np.repeat([start_context, continuation_context], N_ROLES, axis=0)
    return transitions, np.hstack(
        [
            np.vstack([start_speaker, continuation_speaker]).reshape(N_STATES, -1),
            context,
        ]
    )


def _smoothed_log_probs(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Convert each row of counts to log probabilities, smoothed with the prior.

    The prior dominates when counts are low and retains a small weight as they grow.
    """
    row_totals = counts.sum(axis=1, keepdims=True)
    smoothed = counts + (PRIOR_LINES + PRIOR_SHARE * row_totals) * prior / prior.sum(
        axis=1, keepdims=True
    )
    with np.errstate(divide="ignore"):
        return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))


def render(turns: Sequence[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Return the turns as ChatML, and the character spans to train on: each assistant text with its end token.

    Special tokens inside a text are escaped to prevent turn injection.
    """
    parts, spans, offset = [], [], 0
    for role, text in turns:
        header = f"{TURN_START}{role}\n"
        body = text.replace("<|im_", "< |im_") + TURN_END
        if role == "assistant":
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts.append(f"{header}{body}\n")
        offset += len(parts[-1])
    return "".join(parts), spans


class TranscriptModel:
    """Hidden Markov model over transcript lines. Without counts it uses only the prior, which covers common formats."""

    # One row per state plus one for the initial state; one column per next state, then one per feature value.
    COUNTS_SHAPE = (N_STATES + 1, N_STATES + int(FEATURE_OFFSETS[-1]))

    def __init__(self, counts: np.ndarray | None = None) -> None:
        transition_counts, emission_counts = np.hsplit(
            np.zeros(self.COUNTS_SHAPE) if counts is None else counts.copy(), [N_STATES]
        )
        emission_counts = emission_counts[:N_STATES]
        # Pool the code block, previous-line and continuation counts across roles. Otherwise a role missing from
        # the training data would be assigned every unusual line.
        context_cols = slice(FEATURE_OFFSETS[1], FEATURE_OFFSETS[3])
        emission_counts[:N_ROLES, context_cols] = emission_counts[
            :N_ROLES, context_cols
        ].sum(axis=0)
        emission_counts[N_ROLES:] = emission_counts[N_ROLES:].sum(axis=0)
        transition_prior, emission_prior = _build_prior()
        self.transitions = _smoothed_log_probs(transition_counts, transition_prior)
        feature_slices = (slice(*bounds) for bounds in pairwise(FEATURE_OFFSETS))
        self.emissions = np.hstack(
            [
                _smoothed_log_probs(emission_counts[:, cols], emission_prior[:, cols])
                for cols in feature_slices
            ]
        ).T

    def parse(self, transcripts: pa.Array) -> dict:
        """Parse a batch of transcripts into the fields of ``SCHEMA``."""
        parsed = [parse_lines(transcript) for transcript in to_numpy(transcripts)]
        offsets = lengths_to_offsets([len(lines.numbers) for lines in parsed])
        scores = sum(
            self.emissions[values]
            for values in np.concatenate([lines.features for lines in parsed]).T
        )
        states = viterbi(scores, offsets, self.transitions[-1], self.transitions[:-1])
        turns = [
            _extract_turns(lines, states[start:end])
            for lines, (start, end) in zip(parsed, pairwise(offsets))
        ]
        rendered, spans = zip(*map(render, turns))
        return {"turns": turns, "rendered": rendered, "assistant_spans": spans}


def _extract_turns(lines: ParsedLines, states: np.ndarray) -> list[tuple[str, str]]:
    start_indices = np.flatnonzero(states < N_ROLES).tolist()
    line_ranges = pairwise(
        [*(lines.numbers[index] for index in start_indices), len(lines.texts)]
    )
    return [
        (
            ROLES[states[index]],
            "\n".join(lines.texts[start:end])[lines.marker_lengths[index] :].strip(),
        )
        for index, (start, end) in zip(start_indices, line_ranges)
    ]


def _add_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    for transcript, turn_starts in zip(
        to_numpy(batch["transcript"]), batch["turn_starts"].to_pylist()
    ):
        role_by_line = {
            turn["line"]: turn["role"]
            for turn in turn_starts or ()
            if turn and turn["line"] is not None
        }
        start_lines = sorted(role_by_line)
        roles = np.array(
            [
                -1,
                *(
                    ROLE_INDEX_BY_WORD.get(str(role_by_line[line]).lower(), -1)
                    for line in start_lines
                ),
            ]
        )
        lines = parse_lines(transcript)
        turn_indices = np.searchsorted(start_lines, lines.numbers, side="right")
        is_labelled = roles[turn_indices] >= 0
        states = roles[turn_indices] + N_ROLES * (
            np.diff(turn_indices, prepend=-1) == 0
        )
        np.add.at(
            counts,
            (states[is_labelled, None], N_STATES + lines.features[is_labelled]),
            1,
        )
        has_transition = is_labelled & np.append(True, is_labelled)[:-1]
        np.add.at(
            counts,
            (np.append(N_STATES, states)[:-1][has_transition], states[has_transition]),
            1,
        )


def fit(
    labelled_df: DataFrame,
    text_col: str = "transcript",
    starts_col: str = "turn_starts",
) -> TranscriptModel:
    """Fit a model by counting transitions and emissions over all labelled transcripts.

    ``starts_col`` is an array with one struct per turn: its zero-based start ``line`` and its ``role``. Turns with a
    null or unknown role, and rows with a null array, are ignored.
    """
    train_df = labelled_df.select(
        text_or_empty(text_col).alias("transcript"),
        col(starts_col).alias("turn_starts"),
    )
    return TranscriptModel(
        tree_aggregate_arrays(
            train_df, TranscriptModel.COUNTS_SHAPE, np.float64, _add_counts
        )
    )


def format_chats(
    df: DataFrame, model: TranscriptModel | None = None, text_col: str = "transcript"
) -> DataFrame:
    """Parse each transcript in full, without a shuffle, and add or overwrite three columns.

    - ``turns``: each turn's ``role`` and ``text``. Only the marker and surrounding whitespace are stripped.
    - ``rendered`` and ``assistant_spans``: see ``render``.

    A null or blank transcript has no turns. Ties between equally likely parses are broken by the order of ``ROLES``.
    All rows are preserved, including duplicates.
    """
    bc_model = broadcast_model(df.sparkSession, model or TranscriptModel())
    return expand_struct(
        df,
        apply_text_udf(
            df.sparkSession, text_col, SCHEMA, lambda texts: bc_model.value.parse(texts)
        ),
    )
