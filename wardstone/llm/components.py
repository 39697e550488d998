"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from wardstone.llm.frames import materialize
from wardstone.operators.joins import lookup


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node (``root``), given edges ``high > low``.

    Roots have no output row of their own. Iterates until every component is a star, which in
    practice takes a number of iterations logarithmic in the component size. Each iteration is
    materialized, and a node's edges are only aggregated or joined, never collected.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbor)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) AS n"), F.min("neighbor"))
    )
    return node_stats.filter("n > 1 AND `min(neighbor)` < node").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = lookup(edges, min_neighbors, {"high": "low"})
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = lookup(edges, min_neighbors, ["high"], "inner")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
