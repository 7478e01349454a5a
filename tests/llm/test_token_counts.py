"""Tests comparing the count-only Viterbi with the SentencePiece and Hugging Face unigram tokenizers."""

import itertools
import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from epizone.llm import corpus
from epizone.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def serialize_unigram_model(scores, byte_fallback):
    """Serialize a SentencePiece unigram model with the given piece scores as a protocol buffer."""

    def encode_field(tag, payload):
        return bytes([tag, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        *((piece, score, NORMAL) for piece, score in scores.items()),
    ]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    encoded_pieces = (
        encode_field(0x0A, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    trainer_spec = bytes([0x18, 1, 0x98, 0x02, byte_fallback])
    normalizer_spec = encode_field(0x0A, b"identity")
    return (
        b"".join(encode_field(0x0A, piece) for piece in encoded_pieces)
        + encode_field(0x12, trainer_spec)
        + encode_field(0x1A, normalizer_spec)
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("across_words", [False, True])
def test_counts_match_sentencepiece_on_ties_and_unknown_characters(
    byte_fallback, across_words
):
    rng = random.Random(5)
    multi_char_pieces = [
        "".join(chars)
        for length in (2, 3, 4)
        for chars in itertools.product("abé", repeat=length)
    ]
    pieces = [
        "▁",
        "a",
        "b",
        "▁a",
        "▁ab",
        *rng.sample(multi_char_pieces, 50),
        *(["a▁b", "b▁"] if across_words else []),
    ]
    # Scores proportional to piece length make most segmentations tie.
    model = serialize_unigram_model(
        {piece: -len(piece) - (rng.random() < 0.2) for piece in pieces}, byte_fallback
    )
    alphabet = [*"aabbé 東", "<s>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(3000)]
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert UnigramCounter(model).count(pa.array(texts)).tolist() == list(
        map(len, expected)
    )


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    model = serialize_unigram_model(
        {"▁": -1, "a": -1, "b": -1, "c": -1, "d": -1, "▁abc": -4, "cd": -2}, False
    )
    assert UnigramCounter(model).count(pa.array(["abcd"])).tolist() == [4]


def test_document_token_counts_match_full_viterbi(documents, sample_documents):
    path = corpus.get_tokenizer_path(corpus.SENTENCEPIECE_MODEL_FILE)
    processor = SentencePieceProcessor(model_file=path)
    vocabulary = [
        (processor.id_to_piece(i), processor.get_score(i))
        for i in range(processor.get_piece_size())
    ]
    unigram = Unigram(vocabulary, processor.unk_id(), byte_fallback=True)
    texts = EDGE_CASE_TEXTS + collect_sorted_by_id(sample_documents, "text")[:300]
    expected = [
        len(unigram.tokenize(processor.normalize(text or ""))) for text in texts
    ]
    assert (
        collect_sorted_by_id(count_tokens(documents(texts), path), "n_tokens")
        == expected
    )


def test_preserves_rows_and_overwrites_conflicting_column(cluttered):
    counts_df = count_tokens(
        cluttered, corpus.get_tokenizer_path(corpus.SENTENCEPIECE_MODEL_FILE)
    )
    assert counts_df.columns == cluttered.columns
    assert (
        counts_df.filter("n_tokens >= 0 AND score = 'mine'").count()
        == cluttered.count()
    )
