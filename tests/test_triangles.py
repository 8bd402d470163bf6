"""Tests for exact triangle counting and enumeration."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from tests import brute_force, graphs
from tests.helpers import assert_rows, create_edge_df, frame, sorted_rows
from tritally.functions.hashing import AffineHash, affine_colorings
from tritally.operators import coloring, triangles
from tritally.operators.estimators import VertexColors
from tritally.operators.four_cycles import count_four_cycles
from tritally.operators.graph import Graph


def build_graph(spark, edges):
    return Graph.from_edges(create_edge_df(spark, edges))


@pytest.mark.parametrize(
    ("edges", "expected"),
    [
        ([], 0),
        (graphs.SQUARE, 0),
        (graphs.TRIANGLE + graphs.DIRTY_EDGES, 1),
        (graphs.EXTREME_CLIQUE, 4),
        (graphs.clique(range(20)), 1140),
        (graphs.wheel(5000), 5000),
        (graphs.book(5000), 5000),
    ],
    ids=["empty", "square", "dirty", "extreme ids", "clique", "wheel", "book"],
)
def test_counts_triangles_in_known_graphs(spark, edges, expected):
    assert_rows(triangles.count_triangles(build_graph(spark, edges)), [(expected,)])


@pytest.mark.usefixtures("shuffled_joins")
def test_salting_hubs_does_not_drop_or_duplicate_triangles(spark):
    edges = graphs.wheel(60) + graphs.book(40) + graphs.random_edges(60, 200, seed=1)
    assert_rows(
        triangles.list_triangles(build_graph(spark, edges)),
        brute_force.triangles(edges),
    )


def test_adjacency_lists_stay_small_with_hub_vertex(spark):
    adjacency = triangles._build_target_lists(
        build_graph(spark, graphs.wheel(5000)), label=None
    )
    assert_rows(adjacency.rows.agg(F.max(F.size("targets"))), [(3,)])


def test_triangles_include_their_edge_labels(spark):
    edges = brute_force.simple_edges(graphs.random_edges(20, 120, seed=2))
    labels = {edge: n for n, edge in enumerate(edges)}
    df = frame(
        spark,
        [(*edge, n) for edge, n in labels.items()],
        "u bigint, v bigint, n bigint",
    )
    triangles_df = triangles.list_triangles(Graph.from_simple_edges(df), label="n")
    expected = [
        (
            *triangle,
            sorted(labels[edge] for edge in itertools.combinations(triangle, 2)),
        )
        for triangle in brute_force.triangles(edges)
    ]
    assert_rows(triangles_df.withColumn("labels", F.sort_array("labels")), expected)


def test_groups_with_shared_vertex_ids_are_counted_independently(spark):
    groups = {"a": graphs.TRIANGLE, "b": [(1, 2), (2, 3)], "c": [(1, 3)], "d": [(1, 1)]}
    rows = [(name, *edge) for name, edges in groups.items() for edge in edges]
    graph = Graph.from_edges(frame(spark, rows, "name string, u int, v int"), ["name"])
    assert_rows(
        triangles.count_edges_and_triangles(graph),
        [("a", 3, 1), ("b", 2, 0), ("c", 1, 0)],
    )
    with pytest.raises(ValueError, match="single graph"):
        coloring.count_by_color_triple(graph, AffineHash(1, 0, 2))


def test_counts_by_color_triple_in_small_clique(spark):
    graph = build_graph(spark, graphs.clique(range(1, 6)))
    expected = [(0, 0, 0, 0), (0, 0, 1, 3), (0, 1, 1, 6), (1, 1, 1, 1)]
    assert_rows(coloring.count_by_color_triple(graph, AffineHash(1, 0, 2)), expected)


def test_replication_colocates_triangle_edges_by_color_triple(spark):
    edges = graphs.random_edges(30, 200, seed=3)
    replicas = sorted_rows(
        coloring.replicate_to_color_triples(
            create_edge_df(spark, edges), AffineHash(1, 0, 3)
        )
    )
    actual = [
        vertices
        for triple, rows in itertools.groupby(replicas, lambda row: row[:3])
        for vertices in brute_force.triangles(row[3:] for row in rows)
        if tuple(sorted(x % 8191 % 3 for x in vertices)) == triple
    ]
    assert sorted(actual) == sorted(brute_force.triangles(edges))


def test_monochromatic_filter_preserves_duplicates_and_self_loops(spark):
    edges_df = create_edge_df(
        spark, [(1, 3), (1, 3), (3, 1), (2, 2), (1, 2), (None, 2)]
    )
    monochromatic_df = coloring.filter_monochromatic_by_hash(
        edges_df, AffineHash(1, 0, 2)
    )
    assert_rows(monochromatic_df, [(1, 1, 3), (1, 1, 3), (1, 3, 1), (0, 2, 2)])


def test_more_colors_reduce_stored_edge_count(spark):
    edges_df = create_edge_df(spark, graphs.random_edges(10_000, 20_000, seed=5))
    edge_counts = [
        Graph.from_edges(
            edges_df.where(VertexColors(affine_colorings(n_colors, 5)).keeps())
        ).n_edges
        for n_colors in (1, 4, 16)
    ]
    assert edge_counts == pytest.approx([20_000, 15_250, 5_500], rel=0.05)


@pytest.mark.parametrize(
    ("edges", "expected"),
    [
        (graphs.TRIANGLE, 0),
        (graphs.SQUARE + graphs.DIRTY_EDGES, 1),
        (graphs.EXTREME_CLIQUE, 3),
        (graphs.book(50_000), math.comb(50_000, 2)),
    ],
    ids=["triangle", "square", "clique", "two hubs"],
)
def test_counts_four_cycles_in_known_graphs(spark, edges, expected):
    assert_rows(count_four_cycles(build_graph(spark, edges)), [(expected,)])


@pytest.mark.parametrize(
    ("edges", "size", "expected"),
    [
        ([], 4, 0),
        (graphs.EXTREME_CLIQUE + graphs.DIRTY_EDGES, 4, 1),
        (graphs.book(50_000), 4, 0),
        (graphs.book(500) + graphs.band(0, 500, reach=1), 4, 499),
        *((graphs.clique(range(20)), size, math.comb(20, size)) for size in (3, 4, 6)),
    ],
    ids=[
        "empty",
        "extreme ids",
        "two hubs",
        "two hubs on a path",
        "three",
        "four",
        "six",
    ],
)
def test_counts_cliques_in_known_graphs(spark, edges, size, expected):
    assert_rows(triangles.count_cliques(build_graph(spark, edges), size), [(expected,)])
