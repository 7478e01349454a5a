"""Tests that the maximum-entropy language model is normalised and learns from its features."""

import random

import numpy as np
import pytest

from epizone.llm import maxent_lm
from tests.llm.texts import collect_sorted_by_id

COLOURS = "red green blue gold".split()
FILLERS = "and or but with".split()


@pytest.fixture(scope="module")
def training(documents):
    """Return texts where a colour recurs after a filler word, a pattern only skip-gram features can generalise."""
    rng = random.Random(7)
    phrases = [
        f"{colour} {filler} {colour}ish ." for colour in COLOURS for filler in FILLERS
    ]
    phrases = [
        phrase for phrase in phrases if not phrase.startswith(("red or", "blue or"))
    ]
    return documents(
        [" ".join(rng.choices(phrases, k=8)) + f" rare{i % 200}" for i in range(600)]
    )


@pytest.fixture(scope="module")
def model(training):
    return maxent_lm.fit(training, n_classes=6, hash_bits=12)


def test_next_word_probabilities_sum_to_one(model):
    slots = model.slots
    word_counts = model.counts.toArrow()
    known_word_slots, _ = slots.vocabulary.look_up(
        word_counts["word"].combine_chunks().cast("large_binary")
    )
    outcomes = np.append(known_word_slots, slots.vocabulary.shared_slots)
    counts = np.append(
        word_counts["count"], np.zeros(len(slots.vocabulary.shared_slots))
    )
    sequences = np.column_stack(
        [np.tile(known_word_slots[:2], (len(outcomes), 1)), outcomes]
    )
    token_probs = np.ones(sequences.size)
    for batch, _, outcome, outcome_probs in slots._choices(
        sequences.ravel(), 3 * np.arange(len(outcomes) + 1)
    ):
        token_probs[batch] *= outcome_probs[np.arange(len(outcome)), outcome]
    assert token_probs[2::3] @ (
        (counts + maxent_lm.SMOOTHING) / slots.masses[outcomes]
    ) == pytest.approx(1, abs=1e-5)


def test_word_order_and_skip_gram_context_affect_score(documents, model):
    texts = ["red or redish . rare7", "blue or redish . rare7", ". redish or red rare7"]
    scores_df = maxent_lm.score(documents(texts), model)
    (correct_score, base_score), (wrong_colour_score, _), (shuffled_score, _) = (
        collect_sorted_by_id(scores_df, "score", "base_score")
    )
    assert (
        correct_score > base_score + 1
        and correct_score > wrong_colour_score + 0.5
        and wrong_colour_score > shuffled_score + 2
    )


def test_scores_are_independent_of_partitioning_and_count_lookup_strategy(
    training, model, monkeypatch
):
    repartitioned_model = maxent_lm.fit(
        training.repartition(5), n_classes=6, hash_bits=12
    )
    np.testing.assert_allclose(
        repartitioned_model.slots.weights, model.slots.weights, atol=1e-3
    )
    monkeypatch.setattr(maxent_lm, "HEAD_WORDS", 3)
    joined_scores_df = maxent_lm.score(
        training, maxent_lm.fit(training, n_classes=2, hash_bits=4, n_steps=1)
    )
    columns = ("n_tokens", "n_known", "base_score")
    np.testing.assert_allclose(
        collect_sorted_by_id(joined_scores_df, *columns),
        collect_sorted_by_id(maxent_lm.score(training, model), *columns),
    )


def test_each_edge_case_row_gets_a_finite_score(cluttered, model):
    rows = maxent_lm.score(cluttered, model).collect()
    expected = [
        len((row.text or "").encode().split()) + 1
        for row in cluttered.select("text").collect()
    ]
    assert sorted(row.n_tokens for row in rows) == sorted(expected)
    assert all(
        -np.inf < row.score < 0 and 1 <= row.n_known <= row.n_tokens for row in rows
    )
