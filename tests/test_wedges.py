"""Tests that low wedges are counted exactly, with small intermediate results.

A low wedge is a two-edge path whose highest-ranked vertex, by degree and then ID, is an endpoint.
"""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests import graphs
from tests.helpers import (
    SHUFFLE_JOIN_CONF,
    assert_rows,
    create_edge_df,
    get_executed_plan,
    frame,
    session_settings,
)
from tritally.operators.four_cycles import count_four_cycles
from tritally.operators.graph import Graph
from tritally.operators.joins import CountedHotKeys
from tritally.operators.wedges import Wedges


def expected_low_paths(edges):
    neighbors = defaultdict(set)
    for u, v in edges:
        if None not in (u, v) and u != v:
            neighbors[u].add(v)
            neighbors[v].add(u)
    rank = {vertex: (len(adjacent), vertex) for vertex, adjacent in neighbors.items()}
    path_counts = Counter(
        (highest, opposite)
        for middle, endpoints in neighbors.items()
        for opposite, highest in combinations(sorted(endpoints, key=rank.get), 2)
        if rank[highest] > rank[middle]
    )
    return [(*endpoints, n_paths) for endpoints, n_paths in path_counts.items()]


@pytest.mark.parametrize(
    "joins", [{}, SHUFFLE_JOIN_CONF], ids=["broadcast", "shuffled"]
)
def test_weighted_wedges_sum_to_exact_counts(spark, joins):
    # These hub list lengths fall just below, at and just above the chunk boundaries.
    n_hubs = [1, 2, 64, 65, 66, 129, 130] + [131] * 140
    edges = [
        (1000 + hub, x) for x, n in enumerate(n_hubs, start=20) for hub in range(n)
    ]
    edges += (
        graphs.random_edges(38, 150, seed=3)
        + graphs.EXTREME_CLIQUE
        + graphs.DIRTY_EDGES
    )
    with session_settings(spark, joins):
        wedges_df = Wedges(Graph.from_edges(create_edge_df(spark, edges))).low()
        assert_rows(
            wedges_df.groupBy("highest", "opposite").sum("n_paths"),
            expected_low_paths(edges),
        )


def test_hubs_with_identical_neighbors_produce_one_row_per_pair(spark):
    n_hubs, n_neighbors = 200, 500
    ids_df = spark.range(n_hubs * n_neighbors)
    graph = Graph.from_edges(
        ids_df.selectExpr(f"-1 - id % {n_hubs} u", f"id DIV {n_hubs} v")
    )
    assert Wedges(graph).low().count() == math.comb(n_hubs, 2)
    assert_rows(
        count_four_cycles(graph), [(math.comb(n_hubs, 2) * math.comb(n_neighbors, 2),)]
    )


@pytest.mark.parametrize(
    "joins", [{}, SHUFFLE_JOIN_CONF], ids=["broadcast", "shuffled"]
)
def test_low_degree_endpoints_aggregate_wedges_from_full_adjacency_lists(spark, joins):
    # Include vertices on both sides of the high-degree threshold.
    edges = (
        graphs.random_edges(90, 1800, seed=4)
        + graphs.wheel(200)
        + graphs.EXTREME_CLIQUE
    )
    edges += [(0, 999), *graphs.DIRTY_EDGES]
    expected = expected_low_paths(edges)
    with session_settings(spark, joins):
        graph = Graph.from_edges(create_edge_df(spark, edges))
        cycles_df = count_four_cycles(graph)
        assert re.search(
            r"hashpartitioning\(opposite#\w+, \d+\)", get_executed_plan(cycles_df)
        )
        assert_rows(
            cycles_df, [(sum(math.comb(n_paths, 2) for *_, n_paths in expected),)]
        )
        assert_rows(Wedges(graph).low_totals(), expected)


def test_high_degree_endpoints_do_not_rescan_all_adjacency_lists(spark):
    edges = (
        graphs.book(300)
        + graphs.clique(range(1000, 1040))
        + graphs.SQUARE
        + graphs.DIRTY_EDGES
    )
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        totals_df = Wedges(
            Graph.from_edges(create_edge_df(spark, edges * 2))
        ).low_totals()
        plan = get_executed_plan(totals_df)
        assert len(re.findall(r"FileScan parquet \[[^\]]*tops#", plan)) == 3
        assert re.search(r"hashpartitioning\(middle#\w+, _salt#", plan)
        assert_rows(totals_df, expected_low_paths(edges))


@pytest.mark.parametrize(
    ("edges", "n_cycles"),
    [([], 0), (graphs.SQUARE + graphs.DIRTY_EDGES, 1)],
    ids=["empty", "odd rows"],
)
def test_counts_four_cycles_without_high_degree_vertices(spark, edges, n_cycles):
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        assert_rows(
            count_four_cycles(Graph.from_edges(create_edge_df(spark, edges))),
            [(n_cycles,)],
        )


def test_dense_core_generates_wedges_in_multiple_tasks(spark):
    graph = Graph.from_edges(create_edge_df(spark, graphs.clique(range(200))))
    assert len(Wedges(graph)._large_tops().rows.inputFiles()) > 1
    assert_rows(count_four_cycles(graph), [(3 * math.comb(200, 4),)])


def test_hot_keys_are_salted_by_total_count(spark):
    df = frame(
        spark,
        [(1, 150), (1, 100), (2, 100), (None, 101)],
        "middle bigint, count bigint",
    )
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        assert_rows(CountedHotKeys(df, n_facts=3200).table, [(1, 3), (None, 2)])
        assert CountedHotKeys(df, n_facts=32_000).table is None
