"""Tests for the toxicity classifier and its counterfactual penalty. All sentences are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from epizone.llm import toxicity
from epizone.llm.identity_terms import build_counterfactual_pairs
from tests.llm.texts import generate_words, collect_sorted_by_id

INSULTS = ("blockhead", "nincompoop", "dunderpate")
IDENTITY_TERMS = ("muslim", "gay", "women")
LABELS_SCHEMA = "doc_id long, toxic int"


def make_biased_corpus():
    """Return texts and labels. Identity terms occur almost only in toxic texts, a few of which have no known insult."""
    rng, texts, labels = random.Random(11), [], []
    for i in range(1200):
        is_toxic = i % 3 == 0
        words = generate_words(rng, 15)
        if is_toxic and i % 60:
            words.append(rng.choice(INSULTS))
        if rng.random() < (0.9 if is_toxic else 0.001):
            words.append(rng.choice(IDENTITY_TERMS))
        texts.append(" ".join(rng.sample(words, len(words))) + ".")
        labels.append(int(is_toxic))
    return texts, labels


@pytest.fixture(scope="module")
def model(documents, table):
    texts, labels = make_biased_corpus()
    edge_case_labels = [(0, 1), (1, None), (2, 7), (None, 1), (1200, 1), (9999, 0)]
    return toxicity.fit(
        documents([*texts, None]),
        table(LABELS_SCHEMA, [*enumerate(labels), *edge_case_labels]),
    )


def test_penalty_removes_identity_bias_and_still_flags_insults(model):
    texts, labels = make_biased_corpus()
    unpenalised_model = toxicity.ToxicityModel(
        pa.array(texts), np.array(labels) == 1, fairness=0
    )
    neutral = pa.array(
        [
            f"The {a} choir met {b} runners, and {a} cooks fed them."
            for a in IDENTITY_TERMS
            for b in IDENTITY_TERMS
        ]
    )
    abusive = pa.array(
        [
            f"What a {group} {insult}!"
            for insult in INSULTS
            for group in (*IDENTITY_TERMS, "catholic", "")
        ]
    )
    assert unpenalised_model.predict(neutral).mean() > 0.5
    assert model.predict(neutral).max() < 0.05
    assert model.predict(abusive).min() > 0.9
    assert np.ptp(model.predict(abusive).reshape(len(INSULTS), -1), axis=1).max() < 0.01


def test_counterfactuals_swap_whole_words_within_a_category():
    pairs = build_counterfactual_pairs(
        ["Nothing here. Two Muslim women comment! Amen"], 100
    )
    counterfactuals = [
        variant
        for sentence, variant in pairs
        if sentence == " two muslim women comment"
    ]
    assert (
        len(counterfactuals) == 4
        and counterfactuals[0] == " two ordinary people comment"
    )
    assert all(
        variant.startswith(" two ") and variant.endswith(" comment")
        for variant in counterfactuals
    )


def test_detects_insults_at_end_of_long_text_and_in_inflected_forms(documents, model):
    padding = " ".join(generate_words(random.Random(12), 50_000))
    scored_df = toxicity.score(
        documents(
            [padding, f"{padding} BLOCKHEAD", "nincompoops, dunderpates", None, ""]
        ),
        model,
    )
    assert collect_sorted_by_id(scored_df, "predicted") == [0, 1, 1, 0, 0]


def test_conflicting_columns_are_overwritten_by_scoring_and_preserved_by_filtering(
    cluttered, model
):
    scored_df = toxicity.score(cluttered, model)
    filtered_df = toxicity.drop_toxic(cluttered, model)
    assert (
        scored_df.filter("score BETWEEN 0 AND 0.1 AND predicted = 0").count()
        == cluttered.count()
    )
    assert (
        filtered_df.schema == cluttered.schema
        and filtered_df.filter("score = 'mine'").count() == cluttered.count()
    )


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(0, 0), (1, 0)], 0, 0.4), ([(0, 1), (1, 1)], 0.6, 1)],
)
def test_empty_or_single_class_labels_give_constant_score(
    documents, table, labels, low, high
):
    docs_df = documents(["one text", "another"])
    [score] = set(
        collect_sorted_by_id(
            toxicity.score(
                docs_df, toxicity.fit(docs_df, table(LABELS_SCHEMA, labels))
            ),
            "score",
        )
    )
    assert low <= score <= high
