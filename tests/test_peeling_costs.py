"""Tests that peeling's shuffle and write volume scales with the removed part, not the whole graph."""

from unittest.mock import Mock

import pytest

from tests import brute_force, graphs
from tests.helpers import (
    assert_rows,
    create_edge_df,
    frame,
    sorted_rows,
    session_settings,
)
from tritally import settings
from tritally.arguments import MAX_LONG, MIN_LONG
from tritally.operators import joins, peeling
from tritally.operators.graph import Graph
from tritally.storage import scratch

DENSE_EDGES = [
    edge
    for start in range(0, 1200, 12)
    for edge in graphs.clique(range(start, start + 12))
]
# Short band graphs attached to the cliques; peeling removes them from the outer end inward.
FRINGE_EDGES = [
    (ids[x], ids[y])
    for ids in (
        [start, start + 1, -start - 1, -start - 2, -start - 3]
        for start in range(0, 1200, 12)
    )
    for x, y in graphs.band(0, 5, reach=2)
]


def test_k_core_peels_fringe_without_rewriting_all_edges(spark, monkeypatch):
    def spy_write_table(*args, **stats):
        written_tables.append(original_write_table(*args, **stats))
        return written_tables[-1]

    graph = Graph.from_edges(create_edge_df(spark, DENSE_EDGES + FRINGE_EDGES))
    written_tables = []
    original_write_table = scratch.write_table
    monkeypatch.setattr(scratch, "write_table", spy_write_table)
    assert_rows(
        peeling.k_core(graph, 4), brute_force.core(DENSE_EDGES + FRINGE_EDGES, 4)
    )
    assert sum(table.n_rows for table in written_tables) < len(DENSE_EDGES)


@pytest.mark.parametrize(
    ("peel", "expected"),
    [(peeling.k_core, brute_force.core), (peeling.k_truss, brute_force.truss)],
    ids=["core", "truss"],
)
def test_fringe_above_broadcast_limit_does_not_shuffle_whole_graph(
    spark, monkeypatch, peel, expected
):
    def spy_salted_join(facts_df, *args, **kwargs):
        shuffled_counts.append(facts_df.count())
        return original_salted_join(facts_df, *args, **kwargs)

    shuffled_counts = []
    original_salted_join = joins.salted_join
    graph = Graph.from_edges(create_edge_df(spark, DENSE_EDGES + FRINGE_EDGES))
    monkeypatch.setattr(
        peeling, "list_triangles", Mock(return_value=peeling.list_triangles(graph))
    )
    monkeypatch.setattr(joins, "salted_join", spy_salted_join)
    with session_settings(spark, {settings.MAX_BROADCAST_VALUES: 190}):
        assert_rows(peel(graph, 4), expected(DENSE_EDGES + FRINGE_EDGES, 4))
    assert 0 < max(shuffled_counts) < len(DENSE_EDGES) / 3


def test_edges_are_compacted_once_half_are_removed(spark, monkeypatch):
    def spy_sweep(peeler, cliques, removed, slot):
        remaining_df = original_sweep(peeler, cliques, removed, slot)
        sweeps.append((len(removed), sorted_rows(remaining_df)))
        return remaining_df

    def build_triangle_with_tails(length):
        tails = (
            [(1, start), *graphs.band(start, length, reach=1)]
            for start in range(10, 210, 10)
        )
        return graphs.TRIANGLE + [edge for tail in tails for edge in tail]

    sweeps = []
    original_sweep = peeling._Peeler._sweep
    monkeypatch.setattr(peeling._Peeler, "_sweep", spy_sweep)
    core_df = peeling.k_core(
        Graph.from_edges(create_edge_df(spark, build_triangle_with_tails(4))), 2
    )
    assert_rows(core_df, brute_force.core(build_triangle_with_tails(4), 2))
    assert sweeps == [(3, sorted(build_triangle_with_tails(1)))]


@pytest.mark.parametrize(
    ("limit", "is_filtered"), [(0, False), (10, False), (200, True)]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, limit, is_filtered
):
    keys = [MIN_LONG, MAX_LONG, *range(-150, 150)]
    rows = [(x, 3 * x + 1000) for x in range(-3000, 3000)]
    rows += 2 * [
        (None, MIN_LONG),
        (9000, MAX_LONG),
        (7, None),
        (9000, None),
        (None, None),
    ]
    facts_df = frame(spark, rows, "a int, b bigint")
    lookup_df = frame(spark, [(key,) for key in [*keys, 0, None]], "key bigint")
    with session_settings(spark, {settings.MAX_BROADCAST_VALUES: limit}):
        candidates_df, rejected_df = joins.split_by_bloom_filter(
            facts_df, lookup_df, ["key"], [["a"], ["b"]], table_rows=304
        )
    assert_rows(candidates_df.union(rejected_df), rows)
    assert set(keys).isdisjoint(
        value for row in sorted_rows(rejected_df) for value in row
    )
    assert (
        candidates_df.count() < len(rows) / 5 if is_filtered else rejected_df.isEmpty()
    )
