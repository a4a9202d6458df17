"""Connected components of a large graph, using hooking and pointer jumping (cf. Shiloach and Vishkin, 1982).

Each node hooks onto its smallest neighbour, the resulting trees are flattened into stars, and only edges between
different stars are kept. Two such passes at least halve a component's star count, and each jump halves a tree's depth.

Each step is an aggregation with a map-side combine, or a broadcast or salted join, so even a hub with a third of
all edges causes no skew. Every step is materialized to the shared scratch directory, so losing an executor
requires recomputing at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from headworks.operators.joins import skew_aware_join
from headworks.session import materialize


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and direct each edge from the larger id (``node``) to the smaller id (``parent``)."""
    src, dst = (edges[name] for name in edges.columns)
    return edges.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )


def _advance_to_parent(edges: DataFrame, key: str, forest: DataFrame) -> DataFrame:
    """Replace each edge's ``key`` endpoint with its parent in a materialized forest. ``moved`` flags updated rows."""
    parents = forest.select(col("node").alias(key), col("parent").alias("above"))
    joined = skew_aware_join(
        edges, parents, key, "parent" if key == "node" else "node", "left"
    )
    return joined.withColumns(
        {key: coalesce("above", key), "moved": col("above").isNotNull()}
    ).drop("above")


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node of a materialized forest directly at its root."""
    while (
        not (updated := _advance_to_parent(forest, "parent", forest))
        .where("moved")
        .isEmpty()
    ):
        forest = materialize(updated.select("node", "parent"))
    return forest


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest id in its component, returned as ``parent``.

    The smallest ids themselves are omitted. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    edges = materialize(_orient_edges(input_edges))
    stars = edges.limit(0)
    while not edges.isEmpty():
        hooks = edges.groupBy("node").agg(F.min("parent").alias("parent"))
        stars = _compress_paths(materialize(stars.union(hooks)))
        root_edges = _advance_to_parent(
            _advance_to_parent(edges, "node", stars), "parent", stars
        ).select("node", "parent")
        edges = materialize(_orient_edges(root_edges).distinct())
    return stars
