"""Compute connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the number of iterations is roughly logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from tillhouse.functions.columns import row_count
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialise


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, component)`` per non-isolated node; a component's ID is its smallest node."""
    edges = _canonicalize_edges(
        pairs.select(greatest(src_col, dst_col), least(src_col, dst_col))
    )
    while not _is_star_forest(edges):
        edges = _canonicalize_edges(_small_star(_large_star(edges)))
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    """Deduplicate ``(high, low)`` edges, drop self-loops and truncate lineage."""
    return materialise(pairs.toDF("high", "low").filter("high > low").distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("high", "low")
        .union(edges.select("low", "high"))
        .toDF("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(row_count().alias("degree"), F.min("neighbour").alias("smallest"))
        .filter("smallest < node AND degree > 1")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .toDF("low", "smallest")
    )
    joined_df = lookup(edges, min_neighbours, ["low"])
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    return (
        lookup(edges, min_neighbours, ["high"], "inner")
        .select("low", "smallest")
        .union(min_neighbours)
    )
