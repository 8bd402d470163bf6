"""Tests for k-core, k-truss, connected components and communities against brute-force results."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force, graphs
from tests.helpers import assert_rows, create_edge_df, sorted_rows, run_sql
from tritally.operators import components, peeling
from tritally.operators.graph import Graph

# Cliques that survive peeling, plus band graphs that take several iterations to peel.
PEELING_EDGES = (
    graphs.clique(range(-30, 1))
    + graphs.band(-1, 9, reach=2)
    + graphs.band(100, 9, reach=3)
    + graphs.book(12)
    + graphs.EXTREME_CLIQUE
    + graphs.DIRTY_EDGES
)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        ("graph_k_core", lambda edges: brute_force.core(edges, 4)),
        ("graph_k_truss", lambda edges: brute_force.truss(edges, 4)),
        ("component_triangle_counts", brute_force.components),
        ("triangle_communities", brute_force.communities),
    ],
    ids=["core", "truss", "components", "communities"],
)
def test_query_matches_brute_force(data_dir, result, expected):
    edges = sorted_rows(run_sql(data_dir, "SELECT u, v FROM graph_edges"))
    assert_rows(result, expected(edges))


@pytest.mark.parametrize("k", [1, 2, 3, 5, 40])
def test_peeling_matches_brute_force_for_other_k(spark, k):
    graph = Graph.from_edges(create_edge_df(spark, PEELING_EDGES))
    assert_rows(peeling.k_core(graph, k), brute_force.core(PEELING_EDGES, k))
    assert_rows(peeling.k_truss(graph, k), brute_force.truss(PEELING_EDGES, k))


@pytest.mark.usefixtures("shuffled_joins")
def test_decomposition_without_broadcast_joins(spark):
    graph = Graph.from_edges(create_edge_df(spark, PEELING_EDGES))
    assert_rows(peeling.k_core(graph, 4), brute_force.core(PEELING_EDGES, 4))
    assert_rows(peeling.k_truss(graph, 5), brute_force.truss(PEELING_EDGES, 5))
    assert_rows(
        components.summarize_components(graph), brute_force.components(PEELING_EDGES)
    )
    assert_rows(
        components.summarize_communities(graph), brute_force.communities(PEELING_EDGES)
    )


@pytest.mark.parametrize(
    ("peel", "expected", "steps"),
    [
        (peeling.k_core, brute_force.core, (1, 2, 3)),
        (peeling.k_truss, brute_force.truss, (1, 5, 6)),
    ],
    ids=["band", "tube"],
)
def test_long_cascade_with_random_ids_is_parallelized_and_converges_quickly(
    spark, monkeypatch, peel, expected, steps
):
    def peel_regions_spy(peeler, assigned_df, n_tasks):
        assert n_tasks == 8
        max_region_sizes.append(
            assigned_df.groupBy("region").count().groupBy().max("count").first()[0]
        )
        return original_peel_regions(peeler, assigned_df, n_tasks)

    max_region_sizes = []
    original_peel_regions = peeling._Peeler._peel_regions
    monkeypatch.setattr(peeling._Peeler, "_peel_regions", peel_regions_spy)
    # Connect each vertex to those at the given offsets, so the chain peels gradually from its ends.
    vertex_ids = [-1, 0, *random.Random(1).sample(range(1, 10**9), 4998)]
    chain = [edge for step in steps for edge in zip(vertex_ids, vertex_ids[step:])]
    clique = graphs.clique(range(-7, 1))
    assert_rows(
        peel(Graph.from_edges(create_edge_df(spark, clique + chain)), 4),
        expected(clique, 4),
    )
    assert 5 < len(max_region_sizes) <= 25 and max(max_region_sizes) <= len(chain) / 3


@settings(deadline=None)
@given(st.randoms(use_true_random=True), st.integers(2, 5), st.floats(0.3, 1))
def test_local_peeling_keeps_core_edges_and_marks_only_local_core_safe(
    rng, k, local_fraction
):
    edges = rng.sample(list(combinations(range(14), 2)), 32)
    degrees = Counter(x for edge in edges for x in edge)
    local_edges = edges[: int(local_fraction * len(edges))]
    rows = [
        {"u": u, "v": v, "support_0": degrees[u], "support_1": degrees[v]}
        for u, v in local_edges
    ]
    remaining = peeling._Peeler([["u"], ["v"]], k, by=())._survivors(
        pa.Table.from_pylist(rows)
    )
    u_ids, v_ids, u_supports, v_supports = remaining.to_pydict().values()
    safe_vertices = {
        x
        for x, support in zip(u_ids + v_ids, u_supports + v_supports)
        if support == peeling._SAFE
    }
    core, local_core = (
        {vertex for vertex, _ in brute_force.core(x, k)} for x in (edges, local_edges)
    )
    assert safe_vertices == local_core <= core
    assert set(zip(u_ids, v_ids)) >= {
        edge for edge in local_edges if core.issuperset(edge)
    }


@pytest.mark.parametrize(
    ("peel", "expected", "steps"),
    [
        (peeling.k_core, brute_force.core, (1, 2, 3)),
        (peeling.k_truss, brute_force.truss, (1, 5, 6)),
    ],
    ids=["band", "tube"],
)
def test_dense_subgraphs_are_excluded_from_later_cascade_shuffles(
    spark, monkeypatch, peel, expected, steps
):
    def peel_regions_spy(peeler, assigned_df, n_tasks):
        shuffled_row_counts.append(assigned_df.count())
        return original_peel_regions(peeler, assigned_df, n_tasks)

    shuffled_row_counts = []
    original_peel_regions = peeling._Peeler._peel_regions
    monkeypatch.setattr(peeling._Peeler, "_peel_regions", peel_regions_spy)
    vertex_ids = random.Random(2).sample(range(10**9), 3400)
    edges = [
        edge
        for step in steps
        for edge in zip(vertex_ids[2998:], vertex_ids[2998 + step :])
    ]
    edges += [
        edge
        for start in range(0, 3000, 6)
        for edge in graphs.clique(vertex_ids[start : start + 6])
    ]
    assert_rows(
        peel(Graph.from_edges(create_edge_df(spark, edges)), 4), expected(edges, 4)
    )
    assert shuffled_row_counts[-1] < shuffled_row_counts[0] / 10


def test_cascade_propagates_through_initially_high_degree_vertices(spark):
    edges = graphs.book(300) + graphs.clique(range(297, 303))
    graph = Graph.from_edges(create_edge_df(spark, edges))
    assert_rows(peeling.k_core(graph, 5), brute_force.core(edges, 5))


def test_long_chain_is_labeled_in_few_iterations(spark, monkeypatch):
    choose_leaders_spy = Mock(wraps=components._choose_leaders)
    monkeypatch.setattr(components, "_choose_leaders", choose_leaders_spy)
    chains = graphs.band(0, 5000, reach=1) + graphs.band(9000, 50, reach=1)
    labels_df = components.component_labels(create_edge_df(spark, chains))
    assert_rows(labels_df.groupBy("label").count().select("count"), [(50,), (5000,)])
    assert choose_leaders_spy.call_count <= 12


def test_converged_pointers_are_followed_only_once(spark, monkeypatch):
    follow_spy = Mock(wraps=components._follow)
    monkeypatch.setattr(components, "_follow", follow_spy)
    labels_df = components.component_labels(
        create_edge_df(spark, [(n, -n) for n in range(1, 50)])
    )
    assert_rows(labels_df.groupBy("label").count().select("count"), [(2,)] * 49)
    assert follow_spy.call_count == 1


def test_triangles_sharing_only_a_vertex_are_separate_communities(spark):
    graph = Graph.from_edges(
        create_edge_df(spark, graphs.TRIANGLE + graphs.clique([1, 4, 5, 6]))
    )
    assert_rows(
        components.summarize_communities(graph), [(1, 2, 1, 3, 3), (1, 4, 4, 6, 4)]
    )


def test_adjacent_triangles_are_merged_locally_before_shuffle(spark, monkeypatch):
    component_labels_spy = Mock(wraps=components.component_labels)
    monkeypatch.setattr(components, "component_labels", component_labels_spy)
    edges = graphs.clique(range(30)) + graphs.clique(range(29, 50))
    communities_df = components.summarize_communities(
        Graph.from_edges(create_edge_df(spark, edges))
    )
    assert_rows(communities_df, [(0, 1, 4060, 435, 30), (29, 30, 1330, 210, 21)])
    assert component_labels_spy.call_args.args[0].count() < len(edges)
