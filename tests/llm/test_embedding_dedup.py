"""Test the grid-order similarity join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from epizone.llm import embedding_dedup
from epizone.llm.embedding_dedup import cluster_similar_vectors
from tests.comparing import to_sorted_rows
from tests.llm.texts import collect_sorted_by_id, find_connected_components

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_near_planar_vectors(n_vectors):
    """Generate 12-dimensional vectors whose variance lies mostly in one plane."""
    rng = np.random.default_rng(3)
    angles = rng.uniform(0, 2 * math.pi, n_vectors)
    near_planar = np.column_stack(
        [np.cos(angles), np.sin(angles), rng.normal(0, 0.06, (n_vectors, 10))]
    )
    return (
        near_planar
        @ np.linalg.qr(rng.normal(size=(12, 12))).Q
        * rng.uniform(0.1, 9, (n_vectors, 1))
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("block_rows", [50, 1024])
def test_matches_brute_force(table, block_rows):
    vectors = make_near_planar_vectors(1800)
    vectors[::9] = vectors[0]
    labels = np.maximum(np.arange(len(vectors)) % 20, 16)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.985) & np.equal.outer(labels, labels), 1
        )
    ).tolist()
    df = table(
        EMBEDDINGS_SCHEMA, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    clusters_df = cluster_similar_vectors(
        df, label_col="label", min_cosine=0.985, block_rows=block_rows
    )
    assert collect_sorted_by_id(
        clusters_df, "n_links", "component_id"
    ) == find_connected_components(len(vectors), edges)


def test_prunes_distant_block_and_slice_pairs(table):
    rows = [
        (i, vector, "")
        for i, vector in enumerate(make_near_planar_vectors(2000).tolist())
    ]
    vectors_df = table("id long, vector array<double>, realm string", rows)
    axes = embedding_dedup._compute_principal_axes(vectors_df, 12, 2)
    sorted_df = embedding_dedup._sort_by_grid_cell(vectors_df, axes, 0.1, 50)
    assert (
        40
        <= embedding_dedup._find_candidate_block_pairs(sorted_df, 40, 2, 0.1).count()
        < 820 / 4
    )
    points = np.linspace(0, 8, 2048)[:, None]
    full_slice = slice(0, 2048)
    assert (
        len(
            list(
                embedding_dedup._find_candidate_slice_pairs(
                    points, full_slice, full_slice, 0.1
                )
            )
        )
        == 8 + 7
    )


def test_invalid_and_dissimilar_vectors_are_singletons(table):
    valid_rows = [
        (1, [1.0, 0.0], 7),
        (2, [1e300, 1e299], 7),
        (3, [5e-320, 0.0], 7),
        (3, [5e-320, 0.0], 7),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    dissimilar = [([1.0, 0.0], 8), ([1.0, 0.0, 0.0], 7), ([-1.0, 0.0], 7)]
    singletons = (
        [(vector, 7) for vector in invalid_vectors]
        + [([1.0, 0.0], None)] * 2
        + dissimilar
    )
    df = table(
        EMBEDDINGS_SCHEMA,
        [
            *valid_rows,
            *((10 + i, *row) for i, row in enumerate(singletons)),
            (None, [1.0, 0.0], 7),
        ],
    )
    clusters_df = cluster_similar_vectors(
        df.withColumns({"kept": df.label, "id": df.label}), label_col="label"
    )
    expected = [
        (None, 0, None, None),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
    ]
    assert to_sorted_rows(clusters_df) == expected + [
        (10 + i, 0, 10 + i, True) for i in range(len(singletons))
    ]
