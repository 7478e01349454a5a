"""Road travel-time matrices and the networks built from them.

The matrices have no column labels: the j-th cell of a row is the travel time to the zone of the j-th row. This
holds only for a valid matrix (``is_sound``), meaning square with a zero diagonal. Matrices are processed in
row and column blocks, so that no task has to hold a large matrix in full.
"""

from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    inline,
    lit,
    map_from_entries,
    row_number,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from epizone.errors import MissingInputError
from epizone.functions import cells
from epizone.functions.numbers import finite_or_null
from epizone.operators.aliases import resolve_aliases
from epizone.operators.joins import skew_aware_join
from epizone.sources.folders import materialise

BLOCK_SIZE = 256

_BLOCK_KEY = ["matrix_id", "block"]


def index_matrix_rows(matrices: DataFrame) -> DataFrame:
    """Replace each row's cells with its ``position`` and the flags ``has_right_length`` and ``has_zero_diagonal``.

    Only the cell count and the indices of the zeros are shuffled, not the cells themselves.
    """
    zero_indices = array_compact(
        transform("travel_minutes", lambda minutes, index: when(minutes == 0, index))
    )
    row_stats = matrices.withColumns(
        {"n_cells": array_size("travel_minutes"), "zeros": zero_indices}
    ).drop("travel_minutes")
    blocks = row_stats.withColumn("block", floor(col("row_index") / BLOCK_SIZE))
    matrix_window = Window.partitionBy("matrix_id")
    offsets = (
        blocks.groupBy(*_BLOCK_KEY)
        .count()
        .select(
            *_BLOCK_KEY,
            (F.sum("count").over(matrix_window.orderBy("block")) - col("count")).alias(
                "rows_before"
            ),
            F.sum("count").over(matrix_window).alias("n_rows"),
        )
    )
    index_in_block = (
        row_number().over(Window.partitionBy(*_BLOCK_KEY).orderBy("row_index")) - 1
    )
    # A sort-merge join leaves the rows partitioned as the window requires.
    return (
        blocks.join(offsets.hint("merge"), _BLOCK_KEY)
        .withColumn("position", (col("rows_before") + index_in_block).cast("int"))
        .select(
            *matrices.drop("travel_minutes").columns,
            "position",
            col("n_cells").eqNullSafe(col("n_rows")).alias("has_right_length"),
            array_contains("zeros", col("position"))
            .eqNullSafe(True)
            .alias("has_zero_diagonal"),
        )
    )


def validate_matrices(indexed_rows: DataFrame) -> DataFrame:
    """Count each matrix's rows with the wrong length or no 0 on the diagonal, and flag valid matrices as ``is_sound``."""
    return (
        indexed_rows.groupBy("matrix_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(~col("has_right_length")).alias("n_wrong_length"),
            count_if(~col("has_zero_diagonal")).alias("n_bad_diagonal"),
        )
        .withColumn(
            "is_sound", (col("n_wrong_length") == 0) & (col("n_bad_diagonal") == 0)
        )
    )


class RoadNetwork(Protocol):
    """Direct road travel times between zones. ``zones`` holds each distinct ``zone`` that has an edge."""

    zones: DataFrame

    def edges(self, towards: DataFrame | None = None) -> DataFrame:
        """Return the ``origin``, ``destination`` and ``minutes`` of every edge. Pairs may be duplicated.

        If ``towards``, a table with a few rows per ``zone``, is given, the edges are inner-joined to it on
        their destination.
        """


class MatrixNetwork:
    """A road network built from the valid matrices, with zone aliases resolved to their current names.

    Attributes:
        unsound: The validation results of the matrices that were excluded as invalid.
        zones: Each distinct ``zone`` that has an edge.
    """

    def __init__(self, matrices: DataFrame, aliases: DataFrame) -> None:
        zone_rows = matrices.withColumn("zone", cells.as_zone(col("nom"))).drop("nom")
        rows = materialise(
            resolve_aliases(
                index_matrix_rows(zone_rows),
                "zone",
                aliases,
                ["matrix_id", "row_index"],
                zone_rows,
            )
        )
        self.unsound = materialise(validate_matrices(rows).filter(~col("is_sound")))
        self._matrices = matrices
        self._labels = rows.filter(col("zone").isNotNull()).select(
            "matrix_id", "row_index", "position", "zone"
        )
        self.zones = (
            self._labels.join(self.unsound, "matrix_id", "left_anti")
            .select("zone")
            .distinct()
        )

    def edges(self, towards: DataFrame | None = None) -> DataFrame:
        """Return the edges, once for each matrix that contains them.

        The cells are shuffled once, in square tiles. Each tile is joined to its row and column labels before
        it is exploded. ``towards`` is joined to the column labels beforehand.
        """
        labels = self._labels.drop("row_index")
        if towards is not None:
            labels = skew_aware_join(
                labels, towards, "zone", ["matrix_id", "position"], "inner"
            )
        row_block = floor(col("row_index") / BLOCK_SIZE).alias("row_block")
        destinations = labels.groupBy(
            "matrix_id", (col("position") / BLOCK_SIZE).cast("int").alias("block")
        ).agg(collect_list(struct(*labels.drop("matrix_id").columns)).alias("labels"))
        origins = self._labels.groupBy("matrix_id", row_block).agg(
            map_from_entries(collect_list(struct("row_index", "zone"))).alias("origins")
        )
        tile_labels = destinations.join(self.unsound, "matrix_id", "left_anti").join(
            origins, "matrix_id"
        )
        last_block = ((size("travel_minutes") - 1) / BLOCK_SIZE).cast("int")
        tile_rows = self._matrices.withColumn(
            "block", explode(sequence(lit(0), last_block))
        ).select(
            *_BLOCK_KEY,
            row_block,
            "row_index",
            F.slice("travel_minutes", col("block") * BLOCK_SIZE + 1, BLOCK_SIZE).alias(
                "cells"
            ),
        )
        return (
            tile_rows.join(tile_labels.hint("merge"), [*_BLOCK_KEY, "row_block"])
            .withColumn("origin", try_element_at("origins", "row_index"))
            .dropna(subset=["origin"])
            .select("origin", "cells", inline("labels"))
            .withColumn(
                "minutes", finite_or_null(get("cells", col("position") % BLOCK_SIZE))
            )
            .dropna(subset=["minutes"])
            .drop("cells", "position")
            .withColumnRenamed("zone", "destination")
        )


class RouteNetwork:
    """A road network built from a possibly sparse route list. Names are only stripped of enclosing characters and trimmed."""

    def __init__(self, routes: DataFrame) -> None:
        endpoints = (
            cells.trim_to_null(cells.strip_enclosing_chars(col(name))).alias(name)
            for name in ("origin", "destination")
        )
        self._edges = routes.select(
            *endpoints, col("travel_minutes").alias("minutes")
        ).dropna()
        self.zones = self._edges.select(
            explode(array("origin", "destination")).alias("zone")
        ).distinct()

    def edges(self, towards: DataFrame | None = None) -> DataFrame:
        """Return the edges, which may include duplicates. The join is salted as nearly every zone links to the epicentre."""
        if towards is None:
            return self._edges
        destinations = towards.withColumnRenamed("zone", "destination")
        return skew_aware_join(
            materialise(get_fastest_edges(self._edges)),
            destinations,
            "destination",
            ["origin"],
            "inner",
        )


class MaterializedNetwork:
    """A wrapper that materialises the zones of a network that will be queried repeatedly."""

    def __init__(self, network: RoadNetwork) -> None:
        self.zones = materialise(network.zones)
        self.edges = network.edges


def get_fastest_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges by origin and destination, keeping the minimum travel time."""
    return edges.groupBy("origin", "destination").agg(F.min("minutes").alias("minutes"))


def compute_minutes_to_epicentre(routes: DataFrame, epicentre: str) -> DataFrame:
    """Return each zone's minimum direct travel time to the epicentre. Raise ``MissingInputError`` if no route ends there."""
    destination = col("destination")
    # The substring predicate is implied by the equality check, but it can be pushed down to the Parquet scan.
    inbound = routes.filter(
        destination.contains(epicentre)
        & (cells.strip_enclosing_chars(destination) == epicentre)
    )
    if inbound.isEmpty():
        raise MissingInputError(
            f"The epicentre {epicentre} is the destination of no route"
        )
    return (
        inbound.groupBy(cells.strip_enclosing_chars(col("origin")).alias("zone"))
        .agg(F.min("travel_minutes").alias("travel_time_to_epicenter"))
        .filter(col("zone") != "")
    )
