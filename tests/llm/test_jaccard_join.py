"""Test the shingle-based Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from epizone.llm import jaccard_join
from epizone.llm.jaccard_join import (
    choose_prefix,
    drop_near_duplicates,
    cluster_similar_documents,
)
from epizone.llm.shingles import HASH_BITS
from tests.comparing import to_sorted_rows
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    collect_sorted_by_id,
    find_connected_components,
)


def brute_force_jaccard_clusters(texts, width, threshold):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    pairs = itertools.combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    return [
        (len(shingles), *labels)
        for shingles, labels in zip(sets, find_connected_components(len(sets), edges))
    ]


def make_near_duplicate_texts(rng):
    """Generate progressively edited texts of varying length, plus many near-duplicates that share one passage."""
    passage, texts = generate_words(rng, 60), []
    for length in (1, 4, 5, 6, 9, 14, 30, 80, 200, 700):
        words = generate_words(rng, length)
        for _ in range(12):
            texts.append(words)
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            inserted = generate_words(rng, rng.randint(0, 1 + length // 12))
            words = words[:pos] + inserted + words[pos + rng.randint(0, 1) :]
    texts += [passage + generate_words(rng, rng.randint(0, 25)) for _ in range(150)]
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "width, threshold, sketch_bits", [(5, "0.8", 18), (2, "0.55", 4)]
)
def test_matches_brute_force_with_group_splitting_and_salting(
    documents, monkeypatch, width, threshold, sketch_bits
):
    monkeypatch.setattr(jaccard_join, "HOT_LEVEL", 3)
    texts = make_near_duplicate_texts(random.Random(width)) + EDGE_CASE_TEXTS * 2
    options = {
        "width": width,
        "threshold": float(threshold),
        "sketch_bits": sketch_bits,
        "block_load": 60_000,
    }
    clusters_df = cluster_similar_documents(documents(texts), **options)
    assert collect_sorted_by_id(
        clusters_df, "n_shingles", "n_links", "component_id"
    ) == brute_force_jaccard_clusters(texts, width, Fraction(threshold))


def test_handles_threshold_boundary_casing_and_edge_case_ids(table):
    rows = [
        (10, "a b c d e f g h i"),
        (-3, "A\tB c d e f g h"),
        (11, "a b c d e f g"),
        (20, "Été"),
        (21, "été"),
        (22, " Été\n"),
        (22, " Été\n"),
        (30, None),
        (31, ""),
        (None, "Été"),
    ]
    assert to_sorted_rows(
        cluster_similar_documents(table(DOCUMENTS_SCHEMA, rows), sketch_bits=8)
    ) == [
        (None, 1, None, 0),
        (-3, 4, -3, 1),
        (10, 5, -3, 1),
        (11, 3, 11, 0),
        (20, 1, 20, 1),
        (21, 1, 21, 0),
        (22, 1, 20, 1),
        (30, 0, 30, 0),
        (31, 0, 31, 0),
    ]


def test_prefix_extends_over_rare_shingles_but_not_frequent_ones():
    def get_required_matches(n_rare):
        shingles = np.arange(1000) + (np.arange(1000) >= n_rare) * (12 << HASH_BITS)
        prefix, n_matches = choose_prefix(shingles, Fraction(4, 5))
        assert len(prefix) == 200 + n_matches
        return n_matches

    assert get_required_matches(201) == 1
    assert get_required_matches(210) == 10
    assert 30 < get_required_matches(1000) < get_required_matches(0) == 88


def test_keeps_one_row_per_cluster_and_preserves_columns(table):
    rows = [
        (5, "same", 0),
        (2, "same", 1),
        (2, "same", 1),
        (7, None, 2),
        (8, None, 3),
        (None, "same", 4),
    ]
    docs_df = table(f"{DOCUMENTS_SCHEMA}, component_id int", rows).select(
        "component_id", "doc_id", "text"
    )
    deduped_df = drop_near_duplicates(docs_df, sketch_bits=8)
    assert to_sorted_rows(deduped_df) == [
        (1, 2, "same"),
        (2, 7, None),
        (3, 8, None),
        (4, None, "same"),
    ]
