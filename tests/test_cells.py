"""Tests for finding triangles in dense graphs without replicating adjacency lists per target."""

from unittest.mock import Mock

import pytest

from tests import brute_force, graphs
from tests.helpers import assert_rows, create_edge_df, sorted_rows
from tritally.arguments import MAX_LONG, MIN_LONG
from tritally.operators import cells, triangles
from tritally.operators.graph import Graph


@pytest.mark.usefixtures("shuffled_joins")
def test_long_adjacency_lists_are_not_replicated_per_target(spark, monkeypatch):
    monkeypatch.setattr(triangles, "_step_to_targets", Mock(side_effect=AssertionError))
    edges = graphs.random_edges(140, 6000, seed=1) + graphs.clique(
        [MIN_LONG, *range(9), MAX_LONG]
    )
    graph = Graph.from_edges(create_edge_df(spark, edges))
    expected = brute_force.triangles(edges)
    assert_rows(triangles.list_triangles(graph), expected)
    assert_rows(triangles.count_triangles(graph), [(len(expected),)])


def test_cells_without_edges_or_targets_yield_no_triangles(spark):
    edges = graphs.TRIANGLE + graphs.EXTREME_CLIQUE + graphs.DIRTY_EDGES
    adjacency_df = triangles._build_target_lists(
        Graph.from_edges(create_edge_df(spark, edges)), label=None
    )
    actual = [
        tuple(sorted(vertices))
        for vertices in sorted_rows(cells.find_closed_wedges(adjacency_df))
    ]
    assert sorted(actual) == sorted(brute_force.triangles(edges))
