"""Tests for triangle counting in co-occurrence graphs built from baskets of any size."""

import math
import random
import statistics
from unittest.mock import Mock

import numpy as np
import pytest

from tests.helpers import SHUFFLE_JOIN_CONF, assert_rows, frame, session_settings
from tritally import settings
from tritally.arguments import MAX_LONG, MIN_LONG
from tritally.functions.hashing import affine_colorings
from tritally.operators import cooccurrence, joins


def count_basket_triangles(spark, baskets, colorings, **options):
    rows = [
        (basket_id, part) for basket_id, parts in enumerate(baskets) for part in parts
    ]
    df = frame(spark, rows, "basket_id bigint, part bigint")
    return cooccurrence.count_cooccurrence_triangles(
        df, *df.columns, colorings, **options
    )


def adjacency_matrix_counts(baskets, colorings):
    part_to_index = {
        part: i
        for i, part in enumerate({x for basket in baskets for x in basket} - {None})
    }
    adjacency = np.zeros((len(part_to_index), len(part_to_index)))
    for basket in baskets:
        indices = [part_to_index[part] for part in basket if part is not None]
        adjacency[np.ix_(indices, indices)] = 1
    np.fill_diagonal(adjacency, 0)

    def count_triangles(matrix):
        return int((matrix @ matrix * matrix).sum()) // 6

    def estimate_triangles(coloring):
        colors = np.array(
            [
                (coloring.a * x + coloring.b) % 8191 % coloring.size
                for x in part_to_index
            ]
        )
        return coloring.size**2 * count_triangles(
            adjacency * (colors[:, None] == colors)
        )

    return (
        int(adjacency.sum()) // 2,
        count_triangles(adjacency),
        statistics.median(map(estimate_triangles, colorings)),
    )


@pytest.mark.parametrize(
    ("implicit_from", "block_rows", "changes"),
    [(None, 512, {}), (1000, 3, {}), (1, 3, {}), (17, 512, SHUFFLE_JOIN_CONF)],
    ids=["chosen", "none implicit", "all implicit", "some implicit, no broadcasts"],
)
def test_counts_are_exact_for_any_implicit_clique_threshold(
    spark, monkeypatch, implicit_from, block_rows, changes
):
    monkeypatch.setattr(joins, "_PAIR_BLOCK_ROWS", block_rows)
    rng = random.Random(4)
    part_ids = [*range(-40, 40), MIN_LONG, MAX_LONG]
    samples = (
        rng.sample(part_ids, size)
        for size in [30, 22, 22, 15, 15, 9, *[4, 3, 2, 1] * 25]
    )
    baskets = [[*parts, parts[0], None] for parts in samples]
    colorings = affine_colorings(2, 4)
    with session_settings(spark, changes):
        counts_df = count_basket_triangles(
            spark, baskets, colorings, implicit_from=implicit_from
        )
        assert_rows(counts_df, [adjacency_matrix_counts(baskets, colorings)])


@pytest.mark.parametrize("sizes", [[100_000, 50_000], [3000] * 10], ids=["two", "ten"])
def test_large_baskets_are_counted_without_materializing_edges(spark, sizes):
    large_baskets = [range(i * 10**6, i * 10**6 + size) for i, size in enumerate(sizes)]
    # Add a singleton basket for each part so that no two parts have the same basket membership.
    baskets = large_baskets + [[part] for parts in large_baskets for part in parts]
    n_edges, n_triples = (sum(math.comb(size, k) for size in sizes) for k in (2, 3))
    counts_df = count_basket_triangles(spark, baskets, affine_colorings(1, 1))
    assert_rows(counts_df, [(n_edges, n_triples, n_triples)])


def test_medium_baskets_do_not_split_equivalence_classes_of_large_baskets(
    spark, monkeypatch
):
    implicit_cliques_spy = Mock(wraps=cooccurrence.ImplicitCliques)
    monkeypatch.setattr(cooccurrence, "ImplicitCliques", implicit_cliques_spy)
    rng = random.Random(5)
    colorings = affine_colorings(4, 5)
    baskets = [
        rng.sample(range(2500), size) for size in [1100] * 5 + [40] * 80 + [3] * 900
    ]
    assert_rows(
        count_basket_triangles(spark, baskets, colorings),
        [adjacency_matrix_counts(baskets, colorings)],
    )
    assert implicit_cliques_spy.call_args.args[0].count() == 5 * 1100


def test_many_large_overlapping_baskets(spark):
    rng = random.Random(1)
    baskets = [rng.sample(range(600), 130) for _ in range(60)]
    counts_df = count_basket_triangles(spark, baskets, affine_colorings(1, 1))
    assert_rows(counts_df, [(169_730, 30_378_955, 30_378_955)])


@pytest.mark.parametrize(
    ("sizes", "implicit_from"),
    [([12] * 100, None), ([40] * 8 + [3] * 20, 1000), ([200] + [12] * 100, 100)],
    ids=["small", "medium", "one implicit"],
)
def test_edges_per_task_are_bounded(spark, monkeypatch, sizes, implicit_from):
    list_triangles_spy = Mock(wraps=cooccurrence.list_triangles)
    monkeypatch.setattr(cooccurrence, "list_triangles", list_triangles_spy)
    monkeypatch.setattr(cooccurrence, "_PAIRS_PER_TASK", 400)
    rng = random.Random(2)
    colorings = affine_colorings(2, 3)
    original_conf = spark.conf.getAll
    samples = (rng.sample(range(900), size) for size in sizes)
    baskets = [[*parts, parts[0], None] for parts in samples]
    counts_df = count_basket_triangles(
        spark, baskets, colorings, implicit_from=implicit_from
    )
    assert_rows(counts_df, [adjacency_matrix_counts(baskets, colorings)])
    assert counts_df.sparkSession is spark
    assert spark.conf.getAll == original_conf

    graph = list_triangles_spy.call_args.args[0]
    n_tasks = graph.edges.select("u", "v").distinct().rdd.getNumPartitions()
    assert n_tasks >= graph.n_edges / 400 > settings.get_shuffle_partitions(spark)


@pytest.mark.parametrize(
    "lines",
    [[], [(None, 1), (None, 2), (1, None), (2, 5), (2, 5)]],
    ids=["empty", "odd rows"],
)
def test_counts_are_zero_when_no_parts_cooccur(spark, lines):
    df = frame(spark, lines, "basket_id bigint, part bigint")
    colorings = affine_colorings(2, 3)
    counts_df = cooccurrence.count_cooccurrence_triangles(df, *df.columns, colorings)
    assert_rows(counts_df, [(0, 0, 0.0)])
