"""Near-duplicate detection for embeddings using an epsilon grid order join (Boehm et al., 2001).

Unit vectors with cosine similarity of at least c are within epsilon = sqrt(2 - 2c) of each other, and so are their
projections onto the top principal axes. Vectors are sorted by their cell in an epsilon-wide grid over those axes. A
contiguous range of sorted rows then has a small bounding box, and two ranges whose boxes are more than epsilon apart
cannot contain a similar pair.

The join recursively splits pairs of ranges and prunes the distant ones. Spark prunes down to block level using only
the bounding boxes. Each remaining block pair (a tile) goes to one task, which continues down to small slices.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from epizone.llm.arrays import (
    from_lists,
    offsets_to_segment_ids,
    concat_ranges,
    to_lists,
    to_numpy,
)
from epizone.llm.links import (
    LINK_SUMMARY_SCHEMA,
    group_exact_duplicates,
    assign_components,
    summarize_links,
)
from epizone.llm.tasks import (
    apply_per_tile,
    deduplicate_by_id,
    checkpoint_to_storage,
    broadcast_model,
    tree_aggregate_arrays,
)
from epizone.operators.ranking import with_global_rank

# PCA uses at most this many leading dimensions. The join stays exact under any orthogonal projection.
MAX_PCA_INPUT_DIM = 1024
# Each vector is shuffled once per block it is compared with, so blocks are as large as comfortably fits in a task.
BLOCK_ROWS = 8192
BLOCK_COMPONENTS = 1 << 21
BLOCK_FAN_OUT = 16
LEAF_ROWS = 256
# Added to epsilon so that rounding errors in the projection cannot cause a similar pair to be pruned.
FLOAT_TOLERANCE = 1e-6

TILE_KEY = ["low_block", "high_block"]


def _rescale_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened values, offsets and L2 norms of the rescaled vectors.

    Each vector is scaled by a power of two, which prevents overflow when squaring without adding rounding error.
    """
    values, offsets = from_lists(vectors)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    values = np.ldexp(
        values.astype(np.float64), -np.repeat(exponents, np.diff(offsets))
    )
    return values, offsets, np.sqrt(np.add.reduceat(values**2, offsets[:-1]))


def _to_unit_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``n_dims`` dimensions."""
    values, offsets, norms = _rescale_vectors(vectors)
    rows = offsets_to_segment_ids(offsets)
    columns = concat_ranges(0, np.diff(offsets))
    matrix = np.zeros((len(norms), n_dims))
    in_bounds = columns < n_dims
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix / norms[:, None]


def _compute_principal_axes(
    vectors_df: DataFrame, n_dims: int, n_axes: int
) -> np.ndarray:
    """Return the top ``n_axes`` principal axes of the normalized vectors as orthonormal columns."""

    def add_moments(moments: np.ndarray, batch: pa.RecordBatch) -> None:
        rows = np.column_stack(
            [_to_unit_matrix(batch["vector"], n_dims), np.ones(len(batch))]
        )
        moments += rows.T @ rows

    moments = tree_aggregate_arrays(
        vectors_df.select("vector"), (n_dims + 1, n_dims + 1), np.float64, add_moments
    )
    sums = moments[-1, :-1]
    count = max(moments[-1, -1], 1)
    return np.linalg.eigh(
        moments[:-1, :-1] - np.outer(sums, sums) / count
    ).eigenvectors[:, ::-1][:, :n_axes]


def _sort_by_grid_cell(
    vectors_df: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Add each vector's projection (``point``), global rank in grid order (``rank_no``) and ``block`` number."""
    broadcast_axes = broadcast_model(vectors_df.sparkSession, axes)

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        points = (
            _to_unit_matrix(batch, len(broadcast_axes.value)) @ broadcast_axes.value
        )
        return to_lists(points.ravel(), np.arange(len(points) + 1) * points.shape[1])

    cell = transform("point", lambda coordinate: floor(coordinate / epsilon))
    projected_df = vectors_df.withColumn("point", project("vector")).withColumn(
        "cell", cell
    )
    ranked_df = with_global_rank(
        projected_df, [col("realm"), col("cell"), col("id")]
    ).drop("cell")
    return ranked_df.withColumn("block", floor((col("rank_no") - 1) / block_rows))


def _find_candidate_block_pairs(
    ranked_df: DataFrame, n_blocks: int, n_axes: int, epsilon: float
) -> DataFrame:
    """Return the block pairs that survive top-down pruning by bounding box distance."""
    box_dims = [col("realm"), *(col("point")[axis] for axis in range(n_axes))]
    min_cols, max_cols = (
        [f"{side}{index}" for index in range(len(box_dims))] for side in ("low", "high")
    )
    box_aggs = [F.min(dim).alias(name) for dim, name in zip(box_dims, min_cols)]
    box_aggs += [F.max(dim).alias(name) for dim, name in zip(box_dims, max_cols)]
    block_boxes_df = checkpoint_to_storage(ranked_df.groupBy("block").agg(*box_aggs))

    left, right = col("first"), col("second")
    axis_bounds = zip(min_cols[1:], max_cols[1:])
    gaps = [
        greatest(left[low] - right[high], right[low] - left[high], lit(0))
        for low, high in axis_bounds
    ]
    is_candidate = (right[min_cols[0]] <= left[max_cols[0]]) & (
        sum(gap * gap for gap in gaps) <= epsilon**2
    )
    merged_box = struct(
        *(F.min(name).alias(name) for name in min_cols),
        *(F.max(name).alias(name) for name in max_cols),
    )

    spans = [1]
    while spans[-1] * BLOCK_FAN_OUT < n_blocks:
        spans.append(spans[-1] * BLOCK_FAN_OUT)
    pairs_df = ranked_df.sparkSession.range(1).select(
        *(col("id").alias(side) for side in TILE_KEY)
    )
    for span in reversed(spans):
        for side in TILE_KEY:
            first_child = col(side) * BLOCK_FAN_OUT
            pairs_df = pairs_df.withColumn(
                side, explode(sequence(first_child, first_child + BLOCK_FAN_OUT - 1))
            )
        boxes_df = block_boxes_df.groupBy(floor(col("block") / span)).agg(merged_box)
        pairs_df = pairs_df.filter(col("low_block") <= col("high_block"))
        for side, box_col in zip(TILE_KEY, ("first", "second")):
            pairs_df = pairs_df.join(boxes_df.toDF(side, box_col), side)
        pairs_df = pairs_df.filter(is_candidate).select(*TILE_KEY)
    return pairs_df


def _find_candidate_slice_pairs(
    points: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield the leaf slice pairs that survive bounding box pruning. The input ranges must be equal or disjoint."""
    left_points = points[left]
    right_points = points[right]
    if not (len(left_points) and len(right_points)):
        return
    gaps = np.maximum(
        left_points.min(axis=0) - right_points.max(axis=0),
        right_points.min(axis=0) - left_points.max(axis=0),
    ).clip(0)
    if gaps @ gaps > epsilon**2:
        return
    if max(len(left_points), len(right_points)) <= LEAF_ROWS:
        yield left, right
        return
    for left_child in _split_interval(left):
        for right_child in _split_interval(right):
            if left_child.start <= right_child.start:
                yield from _find_candidate_slice_pairs(
                    points, left_child, right_child, epsilon
                )


def _split_interval(interval: slice) -> list[slice]:
    middle = (interval.start + interval.stop) // 2
    is_leaf = interval.stop - interval.start <= LEAF_ROWS
    return (
        [interval]
        if is_leaf
        else [slice(interval.start, middle), slice(middle, interval.stop)]
    )


def _join_tile(tile: pa.Table, min_cosine: float, epsilon: float) -> pa.Table:
    sorted_tile = tile.sort_by("rank_no")
    return summarize_links(
        sorted_tile, _find_similar_pairs(sorted_tile, min_cosine, epsilon)
    )


def _find_similar_pairs(
    tile: pa.Table, min_cosine: float, epsilon: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of similar pairs within one block or between two, in one batch per leaf slice pair."""
    values, offsets, norms = _rescale_vectors(tile["vector"])
    points = from_lists(tile["point"])[0].reshape(len(tile), -1)
    blocking_keys = to_numpy(tile["realm"])
    n_low_rows = np.count_nonzero(
        tile["block"].to_numpy() < tile["high_block"][0].as_py()
    )

    def get_matrix(row_slice: slice) -> np.ndarray:
        return values[offsets[row_slice.start] : offsets[row_slice.stop]].reshape(
            row_slice.stop - row_slice.start, -1
        )

    for start, end in pairwise(
        [0, *np.flatnonzero(blocking_keys[1:] != blocking_keys[:-1]) + 1, len(tile)]
    ):
        left_range = slice(start, min(end, n_low_rows or end))
        right_range = slice(max(start, n_low_rows), end)
        for left, right in _find_candidate_slice_pairs(
            points, left_range, right_range, epsilon
        ):
            is_similar = (
                get_matrix(left)
                @ get_matrix(right).T
                / np.outer(norms[left], norms[right])
                >= min_cosine
            )
            rows, columns = np.nonzero(
                np.triu(is_similar, 1) if left == right else is_similar
            )
            yield rows + left.start, columns + right.start


def cluster_similar_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    min_cosine: float = 0.93,
    n_axes: int = 8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster vectors into connected components by cosine similarity.

    Return one row per integer id, with ``n_links``, ``component_id`` (the minimum id in the component) and ``kept``.

    Two vectors are linked if they have the same dimension and label and their double-precision cosine similarity is at
    least ``min_cosine``. Identical vectors are always linked, and there are no false negatives. Without ``label_col``,
    all vectors are compared. Pruning improves as the top principal axes explain more variance; in the worst case the
    cost is quadratic in the number of vectors per label.

    Null, empty and zero vectors are never linked, nor are those with a null or non-finite element, a null label or a
    null id. Rows are deduplicated by id, keeping the one with the smallest hash.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    epsilon = math.sqrt(2 - 2 * min_cosine) + FLOAT_TOLERANCE
    vector = col(vector_col)
    label = col(label_col).cast("string") if label_col else lit("")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists(vector, lambda x: x != 0) & col(id_col).isNotNull()
    # Only vectors with the same blocking key ("realm") are compared. It is the leading sort key, so it acts as a grid
    # dimension with no adjacent cells.
    blocking_key = when(is_valid, concat(size(vector), lit(":"), label))
    vectors_df = df.select(
        col(id_col).cast("long").alias("id"),
        blocking_key.alias("realm"),
        vector.alias("vector"),
    )
    hashes = [xxhash64(lit(seed), "realm", "vector") for seed in (1, 2)]
    vectors_df = vectors_df.withColumn(
        "fingerprint", when(col("realm").isNotNull(), array(*hashes))
    )
    vectors_df = checkpoint_to_storage(
        deduplicate_by_id(vectors_df, "id", col("fingerprint").asc_nulls_last())
    )
    distinct_df = checkpoint_to_storage(
        group_exact_duplicates(vectors_df).join(vectors_df.drop("fingerprint"), "id")
    )

    n_vectors, max_dim = distinct_df.agg(
        F.count("*"), coalesce(F.max(size("vector")), lit(1))
    ).first()
    block_rows = max(min(block_rows, BLOCK_COMPONENTS // max_dim), 1)
    axes = _compute_principal_axes(distinct_df, min(max_dim, MAX_PCA_INPUT_DIM), n_axes)
    ranked_df = _sort_by_grid_cell(
        distinct_df.drop("fingerprint"), axes, epsilon, block_rows
    )
    pairs_df = _find_candidate_block_pairs(
        ranked_df, math.ceil(n_vectors / block_rows), axes.shape[1], epsilon
    )
    tiles_df = ranked_df.join(
        pairs_df.withColumn("block", explode(array_distinct(array(*TILE_KEY)))), "block"
    )
    link_summary_df = apply_per_tile(
        tiles_df,
        TILE_KEY,
        partial(_join_tile, min_cosine=min_cosine, epsilon=epsilon),
        LINK_SUMMARY_SCHEMA,
    )

    components_df = assign_components(
        vectors_df.select("id", "fingerprint"),
        distinct_df.drop("realm", "vector"),
        link_summary_df,
    )
    is_representative = col("id") == col("component_id")
    return components_df.select(
        col("id").alias(id_col),
        "n_links",
        "component_id",
        is_representative.alias("kept"),
    )
