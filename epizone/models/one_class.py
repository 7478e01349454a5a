"""Distributed training of a one-class SVM (Schölkopf et al., 2001).

The decision function is restricted to weighted sums of kernels at a fixed number of landmark rows (Williams and
Seeger, 2001). In their feature space, the optimal weight vector is the minimum-norm mean of at least a fraction
``nu`` of the rows, which is found with the Frank-Wolfe algorithm (Jaggi, 2013). Each iteration is one Spark pass
that scores every row and averages the lowest-scoring fraction (the tail). Only that average, one value per
landmark, is collected to the driver.

The tail is selected within hash-partitioned blocks of a few thousand rows. Each block is therefore a random
sample whose cutoff is close to the global one, so an iteration needs neither a global sort nor a second pass.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    percentile_approx,
    pmod,
    struct,
    xxhash64,
)

from epizone.errors import NotConvergedError
from epizone.models.kernel import KernelModel
from epizone.session import get_shuffle_partitions

log = logging.getLogger(__name__)

# Sufficient for the default kernel. Narrower kernels benefit from more landmarks.
N_LANDMARKS = 256
BLOCK_ROWS = 4096
# A fit has converged once its duality gap shows that the objective is within this fraction of the optimum
# for the given landmarks.
TOLERANCE = 0.002
# Raise NotConvergedError if the duality gap has not improved for this many passes.
PATIENCE = 50

# Bounds on a row's landmark sampling weight, relative to a row at the average distance from the mean.
_MIN_SAMPLING_WEIGHT = 0.05
_MAX_SAMPLING_WEIGHT = 20.0
_MIN_EIGENVALUE = 1e-8
_CORRECTIVE_STEPS = 2000
_QUANTILE_ACCURACY = 10_000
_N_CUTOFF_CANDIDATES = 100
_MIN_GAP = 1e-9


class BoundaryParams(NamedTuple):
    """Hyperparameters: the kernel's ``gamma``, and the fraction ``nu`` of training rows outside the boundary."""

    gamma: float = 0.005
    nu: float = 0.05


def sample_landmarks(
    train_df: DataFrame, keys: Sequence[str], features: Sequence[str], n_landmarks: int
) -> list[Row]:
    """Deterministically sample standardised rows with distinct feature values.

    Support vectors lie at the edge of the data, so a row's sampling weight grows with its distance from the mean.
    The weight is capped so that a few extreme outliers cannot dominate the sample. Uses the weighted sampling
    method of Efraimidis and Spirakis (2006).
    """
    distance = sum(col(name) ** 2 for name in features) / len(features)
    uniform = (pmod(xxhash64(*keys), lit(2**52)) + 1) / 2**52
    sort_key = -F.log(uniform) / least(
        distance + _MIN_SAMPLING_WEIGHT, lit(_MAX_SAMPLING_WEIGHT)
    )
    distinct_df = (
        train_df.groupBy(*features)
        .agg(F.min(struct(*keys)).alias("key"))
        .select("key.*", *features)
    )
    return distinct_df.orderBy(sort_key, *keys).take(n_landmarks)


def fit_boundaries(
    train_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    landmarks: Sequence[Row],
    boundaries: Sequence[BoundaryParams],
) -> list[KernelModel]:
    """Fit one model per boundary on all standardised rows of ``train_df``. The fits share each pass over the data."""
    if not all(gamma > 0 and 0 < nu <= 1 for gamma, nu in boundaries):
        raise ValueError("gamma must be above 0, and nu above 0 and at most 1")
    points = np.array([[row[name] for name in features] for row in landmarks])
    n_rows = train_df.count()
    n_blocks = math.ceil(n_rows / BLOCK_ROWS)
    n_partitions = min(n_blocks, get_shuffle_partitions(train_df.sparkSession))
    block = pmod(xxhash64(lit("block"), *keys), lit(n_blocks)).alias("block")
    partitioned_df = train_df.select(block, *features).repartition(
        n_partitions, "block"
    )
    blocks_df = (
        partitioned_df.groupBy("block")
        .applyInArrow(_pack_block, "rows binary")
        .persist()
    )
    try:
        solvers = [_SolverState(points, boundary) for boundary in boundaries]
        while active_solvers := [
            solver for solver in solvers if not solver.gap <= TOLERANCE
        ]:
            for solver, tail_sum in zip(
                active_solvers, _compute_tail_sums(blocks_df, points, active_solvers)
            ):
                solver.step(tail_sum / (solver.boundary.nu * n_rows))
        for solver in solvers:
            log.info(
                "%s ended with a duality gap of %.2f%%",
                solver.boundary,
                100 * solver.gap,
            )
        return _fit_thresholds(partitioned_df, features, points, solvers)
    finally:
        blocks_df.unpersist()


def _pack_block(block: pa.Table) -> pa.Table:
    """Serialise a block to one binary value, sorting its rows so that results do not depend on input order."""
    rows = np.column_stack(
        [column.to_numpy() for column in block.drop_columns("block").columns]
    ).astype(np.float64)
    return pa.table({"rows": [rows[np.lexsort(rows.T)].tobytes()]})


def _squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with a matrix product.

    This is fast, but its rounding error is acceptable only for training, not for scoring.
    """
    squared_norms = np.square(rows).sum(axis=1)[:, None] + np.square(points).sum(axis=1)
    return np.maximum(squared_norms - 2 * rows @ points.T, 0)


class _SolverState:
    """Frank-Wolfe state for one fit: the tail means seen so far and their minimum-norm convex combination."""

    def __init__(self, points: np.ndarray, boundary: BoundaryParams) -> None:
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.exp(-boundary.gamma * _squared_distances(points, points))
        )
        keep_mask = eigenvalues > _MIN_EIGENVALUE
        self.boundary = boundary
        self.gap = self._least_gap = math.inf
        self._idle_passes = 0
        self.coefficients = np.full(len(points), 1 / len(points))
        self._whitening = eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask])
        self._tails = np.empty((0, keep_mask.sum()))
        self._shares = np.empty(0)

    def step(self, mean_kernels: np.ndarray) -> None:
        """Run one iteration, given the mean kernel values of the rows the current coefficients score lowest."""
        tail = mean_kernels @ self._whitening
        if len(self._tails):
            weights = self._shares @ self._tails
            self.gap = (
                2
                * weights
                @ (weights - tail)
                / max(weights @ weights, np.finfo(float).tiny)
            )
            if self.gap <= TOLERANCE:
                return
            self._idle_passes = (
                0 if self.gap < self._least_gap else self._idle_passes + 1
            )
            self._least_gap = min(self._least_gap, self.gap)
            if self._idle_passes >= PATIENCE:
                raise NotConvergedError(
                    f"{self.boundary} is stuck at a duality gap of {self._least_gap:.2%}"
                )
        self._shares = np.append(self._shares, 1 - self._shares.sum())
        self._tails = np.vstack([self._tails, tail])
        self._shorten()
        self.coefficients = self._whitening @ (self._shares @ self._tails)

    def _shorten(self) -> None:
        """Minimise the norm of the convex combination with pairwise corrective steps.

        Each step moves weight from the active tail mean with the largest gradient to the tail mean with the smallest.
        """
        gram = self._tails @ self._tails.T
        weights = self._shares
        for _ in range(_CORRECTIVE_STEPS):
            gradient = gram @ weights
            source = np.argmax(np.where(weights > 0, gradient, -np.inf))
            target = np.argmin(gradient)
            gain = gradient[source] - gradient[target]
            if gain <= TOLERANCE / 100 * (weights @ gradient):
                break
            curvature = (
                gram[source, source] - 2 * gram[source, target] + gram[target, target]
            )
            step_size = (
                gain / curvature
                if curvature * weights[source] > gain
                else weights[source]
            )
            weights[source] -= step_size
            weights[target] += step_size


def _compute_tail_sums(
    blocks_df: DataFrame, points: np.ndarray, solvers: Sequence[_SolverState]
) -> np.ndarray:
    """Sum the kernel values over the lowest-scoring fraction of rows, for each solver and landmark.

    Per-block sums are aggregated as decimals so that the result does not depend on summation order.
    """
    solver_params = [(*solver.boundary, solver.coefficients) for solver in solvers]

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (packed for batch in batches for packed in batch["rows"]):
            distances = _squared_distances(
                np.frombuffer(block.as_py()).reshape(-1, points.shape[1]), points
            )
            sums = []
            for gamma, nu, coefficients in solver_params:
                kernels = np.exp(-gamma * distances)
                ranks = np.argsort(np.argsort(kernels @ coefficients))
                sums.append(np.clip(nu * len(ranks) - ranks, 0, 1) @ kernels)
            totals = np.concatenate(sums)
            yield pa.record_batch({"slot": np.arange(len(totals)), "total": totals})

    block_sums_df = blocks_df.mapInArrow(sum_blocks, "slot bigint, total double")
    totals = sorted(
        block_sums_df.groupBy("slot")
        .agg(F.sum(col("total").cast("decimal(30,14)")))
        .collect()
    )
    return np.array([float(total) for _, total in totals]).reshape(
        len(solvers), len(points)
    )


def _fit_thresholds(
    df: DataFrame,
    features: Sequence[str],
    points: np.ndarray,
    solvers: Sequence[_SolverState],
) -> list[KernelModel]:
    """Build each model with the threshold ``rho`` that puts a fraction ``nu`` of training rows outside the boundary."""

    def build_model(solver: _SolverState, rho: float) -> KernelModel:
        return KernelModel(points, solver.coefficients, rho, solver.boundary.gamma)

    def quantile_levels(solver: _SolverState) -> np.ndarray:
        return np.linspace(0, min(2 * solver.boundary.nu, 1), _N_CUTOFF_CANDIDATES + 1)

    def select_threshold(solver: _SolverState, scores: np.ndarray) -> float:
        # Rows on the boundary have tied scores. Use the nearest gap so that rounding error cannot flip their flags.
        gaps = np.flatnonzero(np.diff(scores) > _MIN_GAP)
        if not len(gaps):
            return float(scores[0])
        nearest = gaps[
            np.argmin(np.abs(quantile_levels(solver)[gaps] - solver.boundary.nu))
        ]
        return float(scores[nearest : nearest + 2].mean())

    quantiles = (
        percentile_approx(
            build_model(solver, 0.0).score(features),
            quantile_levels(solver).tolist(),
            _QUANTILE_ACCURACY,
        )
        for solver in solvers
    )
    solver_quantiles = zip(solvers, df.agg(*quantiles).first())
    return [
        build_model(solver, select_threshold(solver, np.array(scores)))
        for solver, scores in solver_quantiles
    ]
