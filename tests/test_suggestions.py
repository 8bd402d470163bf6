"""Tests that link suggestions and set overlap search are exact, with small intermediate results."""

import random
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force, graphs
from tests.helpers import assert_rows, create_edge_df, sorted_rows
from tritally.functions.numeric import total
from tritally.operators import neighborhoods, overlaps, suggestions
from tritally.operators.graph import Graph
from tritally.operators.suggestions import suggest_closing_edges
from tritally.operators.wedges import Wedges
from tritally.storage.scratch import materialize


def materialize_sets(spark, sets, top_k):
    table = pa.table({"set_id": range(len(sets)), "items": sets, "n_wanted": top_k})
    return materialize(spark.createDataFrame(table), n_items=total(F.size("items")))


def assert_top_overlaps(result_df, sets, top_k, tested):
    membership = np.zeros((len(sets), 1 + max(map(max, sets))), np.float32)
    for row, items in enumerate(sets):
        membership[row, items] = 1
    matches = defaultdict(dict)
    for set_id, _, other_id, overlap in sorted_rows(
        result_df.where(F.col("set_id") < tested)
    ):
        assert other_id not in matches[set_id]
        matches[set_id][other_id] = overlap
    for set_id in range(tested):
        n_shared = membership @ membership[set_id]
        top_ids = np.argsort(-n_shared, kind="stable")[: top_k[set_id]]
        assert matches[set_id].keys() >= set(top_ids[n_shared[top_ids] > 0])
        assert all(
            0 < overlap == n_shared[other] for other, overlap in matches[set_id].items()
        )


@pytest.fixture
def tiny_tiles(monkeypatch):
    """Force small groups onto the large-group code path, with frequent splits and many blocks."""
    for name, value in (("_BLOCK_SETS", 7), ("_SEAT_COST", 3), ("_COUNT_COST", 1)):
        monkeypatch.setattr(overlaps, name, value)


@pytest.mark.usefixtures("tiny_tiles")
def test_finds_top_overlaps_for_every_set(spark):
    rng = random.Random(1)
    sets = [sorted(rng.sample(range(30, 38), rng.randint(1, 4))) for _ in range(300)]
    sets += [sorted(rng.sample(range(38), rng.randint(1, 30))) for _ in range(25)]
    rng.shuffle(sets)
    top_k = rng.choices([1, 2, 7, 8, 30, 1000], k=len(sets))
    result_df = overlaps.best_overlaps(materialize_sets(spark, sets, top_k))
    assert_top_overlaps(result_df, sets, top_k, tested=len(sets))


def test_avoids_all_pairs_comparison_for_sets_sharing_frequent_items(
    spark, monkeypatch
):
    compare_spy = Mock(wraps=overlaps._compare)
    monkeypatch.setattr(overlaps, "_compare", compare_spy)
    rng = random.Random(2)
    sets = [[*sorted(rng.sample(range(300), 2)), 300, 301] for _ in range(30_000)]
    top_k = [10] * len(sets)
    result_df = overlaps.best_overlaps(materialize_sets(spark, sets, top_k))
    assert_top_overlaps(result_df, sets, top_k, tested=100)
    [tiles_df] = compare_spy.call_args.args
    assert (
        tiles_df.selectExpr("sum(n_askers * (stop - start))").first()[0]
        < len(sets) ** 2 / 50
    )


def test_suggestions_with_overlapping_hubs(spark):
    rng = random.Random(6)
    hub_edges = [
        (hub, x)
        for hub in (-99, 0, 1, 7, 500)
        for x in rng.sample(range(-150, 150), 110)
    ]
    edges = (
        hub_edges
        + graphs.random_edges(300, 300, seed=6)
        + graphs.clique(range(-150, -140))
    )
    result_df = suggest_closing_edges(
        Graph.from_edges(create_edge_df(spark, edges)), k=3
    )
    assert_rows(result_df, brute_force.expected_suggestions(edges, 3))


@pytest.mark.usefixtures("tiny_tiles", "shuffled_joins")
def test_suggestions_with_split_groups_and_shuffle_joins(spark):
    edges = (
        graphs.book(40) + graphs.wheel(60) + graphs.EXTREME_CLIQUE + graphs.DIRTY_EDGES
    )
    edges += [(x, y) for x in range(100, 104) for y in range(30, 80)]
    edges += graphs.random_edges(160, 150, seed=7)
    result_df = suggest_closing_edges(
        Graph.from_edges(create_edge_df(spark, edges)), k=5
    )
    assert_rows(result_df, brute_force.expected_suggestions(edges, 5))


@pytest.mark.parametrize(("n_stars", "n_leaves"), [(1, 100_000), (100, 200)])
def test_does_not_enumerate_leaf_pairs_in_star_graphs(
    spark, monkeypatch, n_stars, n_leaves
):
    def materialize_and_record(df, **stats):
        tables.append(materialize(df, **stats))
        return tables[-1]

    tables, n_edges = [], n_stars * n_leaves
    monkeypatch.setattr(suggestions, "materialize", materialize_and_record)
    graph = Graph.from_edges(
        spark.range(n_edges).selectExpr(f"-1 - id DIV {n_leaves} u", "id v")
    )
    counts_df = (
        suggest_closing_edges(graph, k=1).groupBy(F.col("candidate") % n_leaves).count()
    )
    assert_rows(counts_df, [(0, n_edges - n_stars), (1, n_stars)])
    assert Wedges(graph).low().isEmpty()
    assert max(table.n_rows for table in tables) <= 3 * n_edges


def test_non_hub_neighbors_do_not_split_equivalence_classes(spark, monkeypatch):
    search_spy = Mock(wraps=overlaps.best_overlaps)
    monkeypatch.setattr(suggestions, "best_overlaps", search_spy)
    edges = graphs.book(200) + graphs.band(0, 200, reach=3)
    result_df = suggest_closing_edges(
        Graph.from_edges(create_edge_df(spark, edges)), k=5
    )
    assert_rows(result_df, brute_force.expected_suggestions(edges, 5))
    assert search_spy.call_args.args[0].n_rows == 2


@pytest.mark.parametrize("max_plain_degree", [0, 6, 1000])
def test_suggestions_are_exact_for_any_hub_threshold(
    spark, monkeypatch, max_plain_degree
):
    monkeypatch.setattr(suggestions, "_MAX_PLAIN_DEGREE", max_plain_degree)
    monkeypatch.setattr(neighborhoods, "_IDS_PER_SENDER", 1000)
    monkeypatch.setattr(neighborhoods, "_IDS_PER_BUCKET", 4000)
    edges = (
        graphs.book(40) + graphs.wheel(30) + graphs.EXTREME_CLIQUE + graphs.DIRTY_EDGES
    )
    edges += graphs.random_edges(200, 500, seed=8)
    result_df = suggest_closing_edges(
        Graph.from_edges(create_edge_df(spark, edges)), k=4
    )
    assert_rows(result_df, brute_force.expected_suggestions(edges, 4))
