"""Token counting for unigram tokenizers, without materialising the tokens."""

from collections.abc import Sequence
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from epizone.llm.arrays import segment_sums, to_binary, to_numpy
from epizone.llm.memo import BoundedCache
from epizone.llm.tasks import broadcast_model, apply_text_udf, expand_struct
from epizone.llm.tokens import to_codepoints, dictionary_encode_tokens

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts tokens using a SentencePiece model's normaliser, treating its pieces and scores as a unigram vocabulary.

    The count is the length of the highest-scoring segmentation, following the tokenizer's own rules:

    - Ties between paths to the same position go to the path whose last piece starts earliest.
    - A character with no single-character piece may be treated as unknown. It counts as one token per byte if the
      model has byte fallback. Otherwise, consecutive unknown characters count as a single token.
    - Control and byte pieces never match text.
    """

    def __init__(self, model: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in normal_ids
        }
        self.has_bytes = any(map(processor.is_byte, piece_ids))
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.alphabet = {piece for piece in scores if len(piece) == 1}
        # If no piece crosses a word boundary, every segmentation splits there, so words can be counted independently.
        self.splits = WORD_BOUNDARY_MARKER in scores and not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in scores
        )
        self.pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.pieces.add_word(piece, (len(piece), score, False))
        self.pieces.make_automaton()
        self.memo = BoundedCache()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        codepoints, offsets = to_codepoints(
            [self.processor.normalize(text) for text in to_numpy(texts)]
        )
        is_marker = codepoints == ord(WORD_BOUNDARY_MARKER)
        is_boundary = np.append(is_marker & ~np.roll(is_marker, 1) & self.splits, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = dictionary_encode_tokens(
            to_binary(codepoints, boundaries), np.searchsorted(boundaries, offsets)
        )
        counts = np.array(
            self.memo.get_all(to_numpy(words.types), self._count_words), np.int64
        )
        return segment_sums(counts[words.ids], words.offsets)

    def _count_words(self, words: Sequence[bytes]) -> list[int]:
        return [self._count_word(str(word, "utf-32-le")) for word in words]

    def _count_word(self, word: str) -> int:
        """Count a word's tokens using Viterbi without backpointers.

        Matches are ordered by end position, longest first, so ties go to the longest piece.
        """
        matches = self.pieces.iter(word)
        if not self.alphabet.issuperset(word):
            unknown_matches = [
                (i, (1, self.unknown_score, True))
                for i, char in enumerate(word)
                if char not in self.alphabet
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        # Index i holds the best path ending at character i. Index -1 is a sentinel for the empty path.
        best_scores = [-np.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown = -2
        for end, (length, score, is_unknown) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], counts[end] = score, counts[end - length] + 1
                if is_unknown:
                    counts[end] += (
                        len(word[end].encode()) - 1
                        if self.has_bytes
                        else -(last_unknown == end - 1)
                    )
                    last_unknown = end
        return counts[-2]


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add an ``n_tokens`` column with each full text's token count, using ``UnigramCounter`` on a SentencePiece model.

    BOS and EOS tokens are not counted, and null or empty texts have a count of 0. No shuffle is required. All rows
    are preserved, including duplicates, and an existing ``n_tokens`` column is overwritten.
    """
    spark = docs.sparkSession
    counter_bc = broadcast_model(spark, UnigramCounter(Path(model_path).read_bytes()))
    count_struct = apply_text_udf(
        spark,
        text_col,
        "n_tokens long",
        lambda texts: {"n_tokens": counter_bc.value.count(texts)},
    )
    return expand_struct(docs, count_struct)
