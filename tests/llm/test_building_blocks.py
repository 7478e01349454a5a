"""Tests for tokenization, Markov chain inference, tree aggregation, sampling and connected components."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epizone.llm import memo, tasks
from epizone.llm.arrays import lengths_to_offsets
from epizone.llm.chains import forward_backward, viterbi
from epizone.llm.links import connected_components
from epizone.llm.sampling import sample_texts
from epizone.llm.tokens import (
    LETTER,
    tokenize_case_folded,
    case_folding_table,
    tokenize_on_whitespace,
)
from tests.llm.texts import find_connected_components


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAÉé \t\n\x0b\x1c\xa0\x00", max_size=12), max_size=6))
def test_whitespace_tokenizer_splits_on_ascii_whitespace(texts):
    vocab, ids, offsets = tokenize_on_whitespace(pa.array(["skipped text", *texts])[1:])
    actual = [
        vocab.take(ids[start:end]).to_pylist()
        for start, end in itertools.pairwise(offsets)
    ]
    assert actual == [
        re.findall(rb"[^ \t-\r]+", text.encode().lower()) for text in texts
    ]


def test_case_folding_tokenizer_preserves_combining_marks_and_offsets():
    words, starts = tokenize_case_folded(
        pa.array(["ÉTÉ, été!", "", "7 🙂x"]), case_folding_table([LETTER])
    )
    assert [
        word.decode("utf-32-le") for word in words.types.take(words.ids).to_pylist()
    ] == ["été", "été", "x"]
    assert (starts.tolist(), words.offsets.tolist()) == ([0, 5, 3], [0, 2, 2, 3])


def test_forward_backward_and_viterbi_match_brute_force():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets([3, 0, 1, 5, 3, 0])
    emissions = rng.uniform(0.05, 1, (offsets[-1], 3))
    transitions = rng.uniform(0.05, 1, (3, 3))
    posteriors = np.zeros_like(emissions)
    expected_counts = np.zeros_like(transitions)
    best_states = []
    for start, end in itertools.pairwise(np.unique(offsets)):
        positions = np.arange(start, end)
        paths = np.array(list(itertools.product(range(3), repeat=end - start)))
        weights = emissions[positions, paths].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        np.add.at(posteriors, (positions, paths), (weights / weights.sum())[:, None])
        np.add.at(
            expected_counts,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
        best_states += paths[weights.argmax()].tolist()
    transition_counts = np.zeros_like(expected_counts)
    np.testing.assert_allclose(
        forward_backward(emissions, offsets, transitions, transition_counts), posteriors
    )
    np.testing.assert_allclose(transition_counts, expected_counts)
    assert (
        viterbi(np.log(emissions), offsets, np.zeros(3), np.log(transitions)).tolist()
        == best_states
    )


def test_tree_aggregate_sums_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(tasks, "FAN_IN", 2)
    monkeypatch.setattr(tasks, "SEGMENT_LENGTH", 4)

    def add_batch(acc, batch):
        np.add.at(acc.ravel(), batch["id"].to_numpy() % 10, 1)

    assert (
        tasks.tree_aggregate_arrays(
            spark.range(1000, numPartitions=5), (2, 5), np.int64, add_batch
        ).tolist()
        == [[100] * 5] * 2
    )


def test_chunking_never_splits_a_text():
    texts = ["a" * 4, "", "b" * 25, "c" * 9, "d"]
    assert [
        chunk.to_pylist() for chunk in tasks.iter_text_chunks(pa.array(texts), 10)
    ] == [texts[:3], texts[3:4], texts[4:]]


def test_cache_stays_bounded_and_returns_correct_values(monkeypatch):
    monkeypatch.setattr(memo, "MAX_ENTRIES", 10)
    cache = memo.BoundedCache()
    for start in range(0, 150, 5):
        keys = [b"k" * length for length in range(start, start + 8)]
        assert cache.get_all(keys, lambda misses: [len(key) for key in misses]) == list(
            range(start, start + 8)
        )
        assert len(cache.known) <= 10


def test_sample_is_bounded_balanced_and_independent_of_partitioning(table):
    rows = [(f"text {i}", "common") for i in range(3000)] + [("copy", "rare")] * 2000
    rows += [
        ("other", "rare"),
        (None, "rare"),
        ("", "rare"),
        ("unlabelled", None),
        ("x" * 9000, "rare"),
    ]
    labelled_df = table("text string, label string", rows)
    texts, labels = sample_texts(labelled_df, 100, 10_000)
    assert labels.to_pylist() == ["common"] * 50 + ["rare"] * 2
    assert sample_texts(labelled_df.repartition(3), 100, 10_000)[0] == texts
    assert (
        400
        < sum(map(len, sample_texts(labelled_df, 1000, 1000)[0].to_pylist()))
        <= 1000
    )


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_on_path_star_and_random_graphs(table):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    edges = [
        *itertools.pairwise(path),
        *((499, leaf) for leaf in range(200, 499)),
        (7, 7),
        (path[0], path[1]),
    ]
    edges += [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(250)]
    actual = connected_components(table("one long, other long", edges)).collect()
    expected = [
        (node, min_id)
        for node, (_, min_id) in enumerate(find_connected_components(900, edges))
        if node != min_id
    ]
    assert sorted(map(tuple, actual)) == expected
