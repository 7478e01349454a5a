"""Test the pre-tokeniser against its reference regex, and token ids against tiktoken."""

import itertools
import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from epizone.llm import byte_bpe, corpus
from epizone.llm.pretokeniser import Pretokeniser
from epizone.llm.tokens import LETTER, NUMBER, SPACE, character_class_table
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, get_physical_plan

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def make_tiktoken_encoding(ranks, pattern=PRETOKENIZER_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(codec, texts):
    return codec.outputs(pa.array(texts, pa.string()))["token_ids"].to_pylist()


@pytest.fixture(scope="module")
def ranks_path():
    return corpus.get_tokenizer_path(corpus.BPE_RANKS_FILE)


@pytest.fixture(scope="module")
def codec(ranks_path):
    return byte_bpe.ByteBpe(byte_bpe.read_ranks(ranks_path))


@pytest.fixture(scope="module")
def expected(codec):
    return make_tiktoken_encoding(codec.ranks).encode_ordinary


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("'srel1. \n", repeat=length)
    ]
    starts, offsets = Pretokeniser().piece_starts(texts)
    joined = "".join(texts)
    pieces = [
        joined[start:end]
        for start, end in itertools.pairwise([*starts.tolist(), len(joined)])
    ]
    assert [pieces[a:b] for a, b in itertools.pairwise(offsets)] == list(
        map(regex.compile(PRETOKENIZER_PATTERN).findall, texts)
    )


@pytest.mark.parametrize(
    "kind, pattern", [(LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")]
)
def test_character_classes_match_tiktoken(kind, pattern):
    all_chars = "".join(
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if not 0xD800 <= codepoint < 0xE000
    )
    encoding = make_tiktoken_encoding(
        {bytes([byte]): byte for byte in range(256)}, pattern
    )
    matched = encoding.decode(encoding.encode_ordinary(all_chars))
    assert (character_class_table() == kind).nonzero()[0].tolist() == list(
        map(ord, matched)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.text("aeht' \n", max_size=150)
        | st.text("an", min_size=40, max_size=90),
        max_size=5,
    )
)
def test_token_ids_match_tiktoken(codec, expected, texts):
    assert encode_texts(codec, texts) == list(map(expected, texts))


def test_merges_follow_rank_order_when_token_outranks_its_parts():
    rng = random.Random(4)
    multibyte_tokens = [
        bytes(chars)
        for length in (2, 3, 4, 5)
        for chars in itertools.product(b"ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 40)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("ab", k=length)) for length in [*range(1, 120)] * 3]
    assert encode_texts(byte_bpe.ByteBpe(ranks), texts) == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_edge_case_texts_round_trip_with_correct_offsets(
    documents, ranks_path, codec, expected
):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>"]
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(documents(texts), ranks_path), ranks_path
    )
    tokens = codec.tokens.to_pylist()
    actual = collect_sorted_by_id(
        decoded_df, "n_tokens", "token_ids", "token_offsets", "decoded"
    )
    for text, (n_tokens, ids, starts, decoded) in zip(texts, actual, strict=True):
        assert (n_tokens, ids, decoded) == (
            len(ids),
            expected(text or ""),
            (text or "").encode(),
        )
        assert [
            decoded[a:b] for a, b in itertools.pairwise([*starts, len(decoded)])
        ] == [tokens[i] for i in ids]


def test_invalid_bytes_are_read_as_replacement_characters(spark, ranks_path):
    invalid_df = spark.sql("SELECT CAST(x'61ff62' AS string) AS text")
    assert (
        byte_bpe.encode(invalid_df, ranks_path, outputs=["decoded"]).first().decoded
        == "a�b".encode()
    )


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(table, ranks_path):
    assert (
        byte_bpe.decode(table("token_ids array<int>", [[None]]), ranks_path)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException):
        byte_bpe.decode(
            table("token_ids array<int>", [[[10**6]]]), ranks_path
        ).collect()


def test_filter_on_output_does_not_reevaluate_udf(cluttered, ranks_path):
    encoded_df = byte_bpe.encode(cluttered, ranks_path).filter("n_tokens >= 0")
    assert get_physical_plan(encoded_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(encoded_df)
    assert encoded_df.columns == [*cluttered.columns, "token_ids", "token_offsets"]
    assert encoded_df.count() == cluttered.count()
