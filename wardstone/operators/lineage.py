"""Build the catalogue's lineage graph and propagate control tags through it.

Traversals run to a fixed point, with no depth limit. Each iteration's results are staged in the
shared folder, so query plans stay small and losing an executor costs at most one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from wardstone.functions.text import (
    normalize_identifier,
    is_true,
    join_with_commas,
    sorted_distinct,
)
from wardstone.operators.joins import lookup
from wardstone.operators.rulebook import TABLE
from wardstone.sources.store import stage

# Hops to propagate tags before staging. Lower values add writes; higher values grow the plan.
HOPS_PER_STEP = 5


def extract_declared_edges(tables: DataFrame) -> DataFrame:
    """Return one row per lineage entry: ``upstream``, ``downstream`` and the declaring list.

    Unqualified names resolve to the schema of the declaring table.
    """
    lineage_lists = tables.selectExpr(
        TABLE,
        "concat(database_name, '.', schema_name, '.') AS home",
        "stack(2, 'sources', lineage_sources, 'dependents', lineage_dependents) AS (list, entries)",
    )
    return (
        lineage_lists.withColumn("entry", explode("entries"))
        .withColumn("entry", normalize_identifier("entry"))
        .filter("entry != ''")
        .withColumn("other", expr("if(contains(entry, '.'), entry, home || entry)"))
        .selectExpr(
            f"if(list = 'sources', other, {TABLE}) AS upstream",
            f"if(list = 'sources', {TABLE}, other) AS downstream",
            "list",
        )
    )


def build_edges(tables: DataFrame) -> DataFrame:
    """Return distinct edges with their declaring side, governance flags and transformations."""
    declared_by = """CASE WHEN every(list = 'sources') THEN 'sources'
                          WHEN any(list = 'sources') THEN 'both'
                          ELSE 'dependents' END AS declared_by"""
    edges = (
        extract_declared_edges(tables)
        .groupBy("upstream", "downstream")
        .agg(expr(declared_by))
    )
    upstream_tables = tables.selectExpr(
        f"{TABLE} AS upstream", "true AS upstream_governed"
    )
    downstream_tables = tables.selectExpr(
        f"{TABLE} AS downstream",
        "true AS downstream_governed",
        "lineage_transformations",
    )
    return lookup(
        lookup(edges, upstream_tables, ["upstream"]), downstream_tables, ["downstream"]
    ).select(
        "upstream",
        "downstream",
        "declared_by",
        is_true("upstream_governed").alias("upstream_governed"),
        is_true("downstream_governed").alias("downstream_governed"),
        join_with_commas(sorted_distinct("lineage_transformations")).alias(
            "transformations"
        ),
    )


def compute_transitive_closure(tables: DataFrame) -> DataFrame:
    """Return every reachable pair of distinct nodes, with the shortest path length in ``hops``.

    Uses path doubling: once all shortest paths of up to n hops are known, a longer one of up to 2n
    hops is a path of exactly n hops followed by another known path. A graph of depth d therefore
    takes about log2(d) joins.
    """
    paths = new_paths = stage(
        _edges_without_self_loops(tables).withColumn("hops", lit(1))
    )
    max_hops = 1
    while not (frontier := new_paths.filter(f"hops = {max_hops}")).isEmpty():
        prefixes = frontier.selectExpr("upstream", "downstream AS via")
        suffixes = paths.selectExpr(
            "upstream AS via", "downstream", f"hops + {max_hops} AS hops"
        )
        extended_paths = (
            lookup(prefixes, suffixes, ["via"], "inner")
            .filter("upstream != downstream")
            .drop("via")
        )
        new_paths = stage(
            paths.unionByName(extended_paths)
            .groupBy("upstream", "downstream")
            .agg(F.min("hops").alias("hops"))
            .filter(f"hops > {max_hops}")
        )
        paths = paths.unionByName(new_paths)
        max_hops *= 2
    return paths


def find_tag_gaps(tables: DataFrame) -> DataFrame:
    """Return governed tables missing an upstream control tag, with the tag's nearest origin.

    Tags are propagated downstream breadth-first. This keeps one row per node and tag, whereas the
    full transitive closure could need one per pair of nodes.
    """
    transitions = stage(_build_transitions(_edges_without_self_loops(tables)))
    visited = frontier = tables.select(
        TABLE,
        explode(sorted_distinct("compliance_frameworks")).alias("control_tag"),
        expr("0 AS hops"),
        expr(f"{TABLE} AS origin_table"),
    )
    for depth in count(HOPS_PER_STEP, HOPS_PER_STEP):
        for _ in range(HOPS_PER_STEP):
            frontier = _propagate_tags(frontier, transitions)
        newly_visited = stage(
            frontier.join(visited, [TABLE, "control_tag"], "left_anti")
        )
        visited = visited.unionByName(newly_visited)
        frontier = newly_visited.filter(f"hops = {depth}")
        if frontier.isEmpty():
            break
    gaps = lookup(
        visited.filter("hops > 0"), tables.select(TABLE), [TABLE], "left_semi"
    )
    return gaps.select(TABLE, "control_tag", "origin_table", "hops")


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Return each edge with distance 1, plus a zero-distance self-loop on each downstream node.

    The self-loops let each hop be an inner join, in which Spark can split the skewed edges of a
    table with high fan-out.
    """
    edge_and_self_loop = "stack(2, upstream, 1, downstream, 0) AS (upstream, distance)"
    return edges.selectExpr("downstream", edge_and_self_loop).distinct()


def _propagate_tags(frontier: DataFrame, transitions: DataFrame) -> DataFrame:
    """Propagate tags by one hop, keeping the nearest origin for each node and tag."""
    return (
        lookup(transitions, frontier, {TABLE: "upstream"}, "inner")
        .groupBy(col("downstream").alias(TABLE), "control_tag")
        .agg(expr("min((hops + distance AS hops, origin_table)) AS nearest"))
        .selectExpr(TABLE, "control_tag", "nearest.*")
    )


def _edges_without_self_loops(tables: DataFrame) -> DataFrame:
    return (
        extract_declared_edges(tables)
        .filter("upstream != downstream")
        .drop("list")
        .distinct()
    )
