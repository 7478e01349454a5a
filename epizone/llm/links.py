"""Link counts and connected components from the matching pairs (links) of a tiled similarity join.

Pairs are never shuffled. Instead, each tile emits one row per linked item, with its link count and the root of its
component within that tile. This is enough to compute exact link counts and preserve connectivity.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    greatest,
    least,
    when,
    zeroifnull,
)

from epizone.llm.tasks import checkpoint_to_storage
from epizone.operators.joins import skew_aware_join

LINK_SUMMARY_SCHEMA = "id long, root long, n_links long"


def group_exact_duplicates(items: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per non-null ``fingerprint`` with its minimum ``id``, number of ``copies`` and ``extra_aggs``."""
    fingerprinted_df = items.filter(col("fingerprint").isNotNull())
    return fingerprinted_df.groupBy("fingerprint").agg(
        F.min("id").alias("id"), count("*").alias("copies"), *extra_aggs
    )


def summarize_links(
    tile: pa.Table, links: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Aggregate batches of links, given as row index pairs, for a tile with ``id`` and ``copies`` columns."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(ids))
    root = np.arange(len(ids))
    for src, dst in links:
        n_links += np.bincount(src, copies[dst], len(ids)) + np.bincount(
            dst, copies[src], len(ids)
        )
        while (unmerged := root[src] != root[dst]).any():
            src = root[src[unmerged]]
            dst = root[dst[unmerged]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root[root] != root).any():
                root = root[root]
    has_links = n_links > 0
    return pa.table(
        {
            "id": ids[has_links],
            "root": ids[root[has_links]],
            "n_links": n_links[has_links].astype(np.int64),
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` for every non-root node of a two-column edge table.

    The root of a component is its minimum node, which also serves as the ``component_id``. In each iteration, every
    node takes its minimum neighbour as parent, tree edges are shortcut to the grandparent, and other edges move to
    the parents of their endpoints (Liu and Tarjan, 2019). The iteration count is logarithmic in the longest path.
    Neighbours are aggregated with ``min`` and never collected, and the edges of high-degree nodes are salted.
    """

    def order_endpoints(src: str | Column, dst: str | Column) -> list[Column]:
        return [greatest(src, dst).alias("high"), least(src, dst).alias("low")]

    edges = edges.select(*order_endpoints(*edges.columns)).filter(
        col("high") != col("low")
    )
    while True:
        parents_df = edges.groupBy("high").agg(F.min("low"))
        joined_df = skew_aware_join(
            edges, parents_df.toDF("high", "parent"), "high", ["low"]
        )
        joined_df = skew_aware_join(
            joined_df, parents_df.toDF("low", "beyond"), "low", ["high"], count_in=edges
        )
        is_tree_edge = col("low") == col("parent")
        updated_edges = joined_df.select(
            *order_endpoints(
                when(is_tree_edge, col("high")).otherwise(col("parent")),
                coalesce("beyond", "low"),
            ),
            (~is_tree_edge | col("beyond").isNotNull()).alias("has_moved"),
        )
        updated_edges = updated_edges.filter(col("high") != col("low")).groupBy(
            "high", "low"
        )
        edges = checkpoint_to_storage(
            updated_edges.agg(bool_and("has_moved").alias("is_new"))
        )
        if edges.filter("is_new").isEmpty():
            return edges.select(
                col("high").alias("id"), col("low").alias("component_id")
            )
        edges = edges.drop("is_new")


def assign_components(
    items: DataFrame, duplicate_groups: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``items``, using the link summaries of their exact-duplicate groups.

    Exact duplicates count as linked to each other. Items with a null fingerprint have no links.
    """
    link_summaries = checkpoint_to_storage(link_summaries)
    link_counts_df = link_summaries.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    labelled_df = duplicate_groups.join(link_counts_df, "id", "left").join(
        connected_components(link_summaries.select("id", "root")), "id", "left"
    )
    labelled_df = labelled_df.select(
        "fingerprint",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )
    null_defaults = {
        "n_links": zeroifnull("n_links"),
        "component_id": coalesce("component_id", "id"),
    }
    return skew_aware_join(items, labelled_df, "fingerprint", ["id"]).withColumns(
        null_defaults
    )
