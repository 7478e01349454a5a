"""Batched Viterbi and forward-backward algorithms for linear-chain sequence labelling.

Sequences are packed in time-major order, longest first. The sequences active at a time step then form a contiguous
slice, so each step of either algorithm takes only a few vectorized operations for the whole batch.
"""

import numpy as np

from epizone.llm.arrays import lengths_to_offsets, concat_ranges


def _pack_time_major(
    offsets: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the item indices in time-major order, and the (previous, current) slices for each transition."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    order = starts[concat_ranges(0, batch_sizes)] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    bounds = lengths_to_offsets(batch_sizes).tolist()
    return order, [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(bounds, bounds[1:], bounds[2:])
    ]


def _unpack_time_major(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return values.take(inverse_order, axis=0)


def viterbi(
    emissions: np.ndarray,
    offsets: np.ndarray,
    start_scores: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return the labels on each sequence's highest-scoring path. Scores are in log space; the lower label wins ties."""
    order, steps = _pack_time_major(offsets)
    best_scores = emissions.take(order, axis=0)
    best_scores[: np.count_nonzero(np.diff(offsets))] += start_scores
    backpointers = np.zeros(best_scores.shape, np.int16)
    for prev, curr in steps:
        path_scores = best_scores[prev, :, None] + transitions
        backpointers[curr] = path_scores.argmax(axis=1)
        best_scores[curr] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for prev, curr in reversed(steps):
        labels[prev] = backpointers[np.arange(curr.start, curr.stop), labels[curr]]
    return _unpack_time_major(labels, order)


def forward_backward(
    emissions: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    transition_counts: np.ndarray | None = None,
) -> np.ndarray:
    """Return the posterior probability of each label at each position. Scores are positive potentials, not logs.

    If ``transition_counts`` is given, the expected transition counts are added to it in place.
    """
    order, steps = _pack_time_major(offsets)
    # Multiplying by an all-ones matrix puts each row's sum in all its cells, far faster than summing a short axis.
    ones = np.ones_like(transitions)
    packed_emissions = emissions.take(order, axis=0)
    forward = np.ones_like(packed_emissions)
    backward = packed_emissions.copy()
    for prev, curr in steps:
        message = (forward[prev] * packed_emissions[prev]) @ transitions
        np.divide(message, message @ ones, out=forward[curr])
    for prev, curr in reversed(steps):
        message = backward[curr] @ transitions.T
        backward[prev] *= message / (message @ ones)
    backward /= (forward * backward) @ ones
    if transition_counts is not None:
        for prev, curr in steps:
            alpha = forward[prev] * packed_emissions[prev]
            transition_counts += transitions * (
                (alpha / (alpha @ transitions @ ones)).T @ backward[curr]
            )
    return _unpack_time_major(forward * backward, order)
