"""Vectorised word tokenization of text batches, with no Python loops over words or characters."""

import sys
import unicodedata
from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epizone.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_binary,
    to_numpy,
)

OTHER, LETTER, NUMBER, SPACE = range(4)
# The characters with Unicode's White_Space property.
WHITESPACE_CODEPOINTS = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


class Tokens(NamedTuple):
    """Dictionary-encoded tokens of a batch. The tokens of text ``i`` are ``types[ids[offsets[i]:offsets[i + 1]]]``.

    Most tokens repeat, so expensive work is done once per type (distinct token) and mapped back through ``ids``.
    """

    types: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def dictionary_encode_tokens(strings: pa.Array, offsets: np.ndarray) -> Tokens:
    """Dictionary-encode the strings, assigning an integer ID to each distinct value."""
    encoded = strings.dictionary_encode()
    return Tokens(
        encoded.dictionary.cast(pa.large_binary()),
        encoded.indices.to_numpy().astype(np.int64),
        offsets,
    )


def to_codepoints(
    texts: Sequence[str], terminator: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated codepoints of the texts, with ``terminator`` after each, and the text offsets."""
    codepoints = np.frombuffer(
        terminator.join([*texts, ""]).encode("utf-32-le"), np.uint32
    )
    return codepoints, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + len(terminator)
    )


def codepoints_to_text(codepoints: np.ndarray) -> str:
    """Decode an array of codepoints to a string."""
    return codepoints.tobytes().decode("utf-32-le")


def utf8_char_offsets(utf8: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character, followed by the total byte length."""
    return np.flatnonzero(np.append(utf8 & 0xC0 != 0x80, True))


def _all_characters() -> str:
    """Return a string of all characters, indexed by codepoint. Surrogates never occur in valid text and become NUL."""
    codepoints = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    codepoints[0xD800:0xE000] = 0
    return codepoints_to_text(codepoints)


def character_class_table() -> np.ndarray:
    """Build a lookup table from codepoint to character class: ``LETTER``, ``NUMBER``, ``SPACE`` or ``OTHER``."""
    utf8 = np.frombuffer(_all_characters().encode(), np.uint8)
    characters = to_binary(utf8, utf8_char_offsets(utf8)).view(pa.large_string())
    char_classes = np.full(len(characters), OTHER, np.uint8)
    char_classes[to_numpy(pc.utf8_is_alpha(characters))] = LETTER
    char_classes[to_numpy(pc.utf8_is_numeric(characters))] = NUMBER
    char_classes[list(WHITESPACE_CODEPOINTS)] = SPACE
    return char_classes


def case_folding_table(word_classes: Collection[int]) -> np.ndarray:
    """Build a lookup table that lowercases codepoints in ``word_classes`` and combining marks, and maps others to 0."""
    characters = _all_characters()
    lowercase, _ = to_codepoints([pc.utf8_lower(characters).as_py()])
    is_combining_mark = np.fromiter(
        map({"Mn", "Mc"}.__contains__, map(unicodedata.category, characters)), bool
    )
    return lowercase * (
        np.isin(character_class_table(), list(word_classes)) | is_combining_mark
    )


def tokenize_on_whitespace(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace and lowercase ASCII letters. Token types are UTF-8 encoded."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces an empty token.
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    if not is_non_empty.all():
        words = words.filter(is_non_empty)
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_non_empty), offsets)
    return dictionary_encode_tokens(words, offsets)


def tokenize_case_folded(
    texts: pa.Array, folding_table: np.ndarray
) -> tuple[Tokens, np.ndarray]:
    """Case-fold texts and split them on characters that ``folding_table`` maps to 0.

    Returns the tokens, whose types are UTF-32 encoded, and each token's start position within its text.
    """
    codepoints, text_offsets = to_codepoints(to_numpy(texts), "\n")
    folded = folding_table[codepoints]
    is_word_char = folded != 0
    starts, ends = np.flatnonzero(np.diff(is_word_char, prepend=False)).reshape(-1, 2).T
    offsets = np.searchsorted(starts, text_offsets)
    words = dictionary_encode_tokens(
        to_binary(folded[is_word_char], lengths_to_offsets(ends - starts)), offsets
    )
    return words, starts - np.repeat(text_offsets[:-1], np.diff(offsets))


def extract_subword_features(
    types: pa.Array, ngram_sizes: Collection[int], affix_sizes: Collection[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every character n-gram, prefix and suffix of the UTF-32 words.

    Words are padded with a boundary marker on each side, so n-grams at a boundary differ from those in the middle.
    """
    codepoints, offsets = from_binary(types, np.uint32)
    padded = np.ones(len(codepoints) + 2 * len(types), np.uint64)
    padded[np.arange(len(codepoints)) + 2 * offsets_to_segment_ids(offsets) + 1] = (
        codepoints
    )
    offsets = offsets + 2 * np.arange(len(offsets))
    char_to_word = offsets_to_segment_ids(offsets)
    lengths = np.diff(offsets)
    word_indices, hashes = [], []
    rolling_hashes = np.zeros(len(padded) + 1, np.uint64)
    for size in range(1, max([*ngram_sizes, *(size + 1 for size in affix_sizes)]) + 1):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + padded[size - 1 :]
        if size in ngram_sizes:
            starts = np.flatnonzero(
                char_to_word[: len(rolling_hashes)] == char_to_word[size - 1 :]
            )
        elif size - 1 in affix_sizes:
            starts = np.concatenate(
                [offsets[:-1][lengths > size], offsets[1:][lengths > size] - size]
            )
        else:
            continue
        word_indices.append(char_to_word[starts])
        hashes.append(rolling_hashes[starts])
    return np.concatenate(word_indices), np.concatenate(hashes)
