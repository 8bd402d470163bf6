"""Tests that peeling shuffles only the removed rows when removal cascades are short."""

from unittest.mock import Mock

import pytest

from tests import brute_force, graphs
from tests.helpers import (
    assert_rows,
    create_edge_df,
    get_executed_plan,
    session_settings,
)
from tritally import settings
from tritally.operators import peeling
from tritally.operators.graph import Graph, rank_edge_endpoints
from tritally.operators.triangles import list_triangles

CLIQUE_EDGES = [
    edge
    for start in range(1000, 2200, 6)
    for edge in graphs.clique(range(start, start + 6))
]


@pytest.fixture
def no_regions(monkeypatch):
    failing_mock = Mock(
        side_effect=AssertionError("all cliques were dealt out to regions")
    )
    monkeypatch.setattr(peeling._Peeler, "_peel_regions", failing_mock)


@pytest.mark.usefixtures("no_regions")
def test_k_truss_with_short_cascades_does_not_repartition_triangles(spark):
    edges = CLIQUE_EDGES + graphs.random_edges(50, 300, seed=1) + graphs.EXTREME_CLIQUE
    truss_df = peeling.k_truss(Graph.from_edges(create_edge_df(spark, edges)), 4)
    assert_rows(truss_df, brute_force.truss(edges, 4))


def test_edge_ranking_avoids_shuffle_when_degrees_exceed_broadcast_limit(spark):
    edges = graphs.wheel(300) + graphs.book(50) + graphs.random_edges(700, 900, seed=2)
    with session_settings(spark, {settings.MAX_BROADCAST_VALUES: 100}):
        graph = Graph.from_edges(create_edge_df(spark, edges))
        assert "hashpartitioning" not in get_executed_plan(rank_edge_endpoints(graph))
        assert_rows(list_triangles(graph), brute_force.triangles(edges))


@pytest.mark.usefixtures("no_regions")
def test_k_core_with_short_cascades_does_not_repartition_edges(spark):
    edges_by_name = {
        "a": CLIQUE_EDGES + graphs.random_edges(100, 330, seed=3),
        "b": graphs.band(0, 12, reach=3),
    }
    a_df, b_df = (
        create_edge_df(spark, x).selectExpr(f"'{name}' AS name", "*")
        for name, x in edges_by_name.items()
    )
    expected = [
        (name, *row)
        for name, edges in edges_by_name.items()
        for row in brute_force.core(edges, 4)
    ]
    assert_rows(
        peeling.k_core(Graph.from_edges(a_df.union(b_df), ["name"]), 4), expected
    )
