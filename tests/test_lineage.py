"""Tests for lineage graph traversal against a reference breadth-first search."""

import random

import pytest

from tests.example import table
from tests.support import make_df
from wardstone.operators import lineage


def random_graph():
    rng = random.Random(3)
    return [(rng.randrange(60), rng.randrange(60)) for _ in range(90)]


GRAPHS = {
    "long chain": [(i, i + 1) for i in range(16)],
    "ring with a shortcut": [*((i, (i + 1) % 11) for i in range(11)), (0, 6), (3, 3)],
    "random": random_graph(),
}


def name(node):
    return f"D.S.T{node}"


def tags_for_node(node):
    return ["rare"] * (node == 0) + ["common"] * (node % 4 == 1)


def is_governed(node):
    return node % 5 != 2


def make_catalog(spark, edges):
    nodes = {node for edge in edges for node in edge if is_governed(node)}
    rows = [
        table(
            name(node),
            compliance_frameworks=tags_for_node(node),
            lineage_sources=[f" t{src}" for src, dst in edges if dst == node],
            lineage_dependents=[name(dst) for src, dst in edges if src == node],
        )
        for node in nodes
    ]
    return make_df(spark, rows, "governed_tables")


def reference_distances(edges):
    declared_edges = [edge for edge in edges if any(map(is_governed, edge))]
    for start in {src for src, _ in declared_edges}:
        visited, frontier, hops = {start}, {start}, 0
        while (
            frontier := {dst for src, dst in declared_edges if src in frontier}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            yield from ((start, end, hops) for end in frontier)


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_transitive_closure_matches_bfs_distances(spark, links):
    expected = sorted(
        (name(src), name(dst), hops) for src, dst, hops in reference_distances(links)
    )
    assert (
        sorted(lineage.compute_transitive_closure(make_catalog(spark, links)).collect())
        == expected
    )


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_tag_gaps_report_nearest_tagged_upstream_table(spark, links):
    nearest_origins = {}
    for src, dst, hops in sorted(
        reference_distances(links), key=lambda path: (path[2], name(path[0]))
    ):
        for tag in (
            set(tags_for_node(src)) - set(tags_for_node(dst))
            if is_governed(src) and is_governed(dst)
            else ()
        ):
            nearest_origins.setdefault((name(dst), tag), (name(src), hops))
    expected = sorted(key + origin for key, origin in nearest_origins.items())
    assert (
        sorted(lineage.find_tag_gaps(make_catalog(spark, links)).collect()) == expected
    )
