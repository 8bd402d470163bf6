"""Tests that randomized graph queries stay within their theoretical error bounds.

Given ``T`` triangles and ``P`` pairs of triangles that share an edge, a single estimate with ``C``
colors has variance ``(C*C - 1) * T + 2 * (C - 1) * P``. With ``C`` buckets, the second term drops.
"""

import statistics
from collections import Counter
from math import sqrt

import pytest

from tests import brute_force, graphs
from tests.helpers import assert_rows, create_edge_df, frame, sorted_rows, run_sql
from tritally.functions.hashing import (
    AffineHash,
    affine_colorings,
    independent_colorings,
)
from tritally.operators.buckets import balanced_buckets
from tritally.operators.clustering import estimate_average_clustering
from tritally.operators.estimator_accuracy import compare_methods
from tritally.operators.estimators import EdgeBuckets, VertexColors, estimate_triangles
from tritally.operators.graph import Graph
from tritally.plans import edge_files_sql, triangles_sql


class GroundTruth:
    def __init__(self, rows):
        self.n_rows = sum(None not in row for row in rows)
        self.vertices = {vertex for row in rows if None not in row for vertex in row}
        self.edges = brute_force.simple_edges(rows)
        self.triangles = len(brute_force.triangles(self.edges))
        self.pairs = brute_force.shared_edge_pairs(self.edges)

    def check(self, estimate, scale, deviations, pair_weight=0):
        variance = (scale - 1) * self.triangles + pair_weight * self.pairs
        assert estimate % scale == 0
        assert abs(estimate - self.triangles) <= deviations * sqrt(variance) + scale
        assert self.triangles or not estimate

    def check_color_median(self, estimate):
        self.check(estimate, scale=16, deviations=3, pair_weight=6)

    def check_buckets(self, estimate, buckets=4):
        self.check(estimate, scale=buckets**2, deviations=5)


@pytest.fixture
def truth(data_dir):
    return GroundTruth(sorted_rows(run_sql(data_dir, "SELECT u, v FROM graph_edges")))


@pytest.fixture
def file_truths(data_dir):
    edges = sorted_rows(run_sql(data_dir, edge_files_sql.EDGE_LIST_SCAN))
    names = sorted_rows(run_sql(data_dir, "SELECT DISTINCT dataset FROM edge_lines"))
    return {
        name: GroundTruth([row[1:] for row in edges if row[0] == name])
        for (name,) in names
    }


def all_estimators(colors, runs, seed):
    return {
        "affine_colors": VertexColors(affine_colorings(colors, runs)),
        "independent_colors": VertexColors(independent_colorings(colors, runs, seed)),
        "balanced_buckets": EdgeBuckets(colors, True, seed),
        "random_buckets": EdgeBuckets(colors, False, seed),
    }


@pytest.mark.parametrize("query", ["vertex_color_independent"])
def test_independent_colors_are_uniform_over_vertices_and_edges(result, truth):
    rows = sorted_rows(result)
    assert [vertex for vertex, _ in rows] == sorted(truth.vertices)
    colors = dict(rows)
    n = len(rows)
    m = len(truth.edges)
    color_counts = Counter(colors.values())
    assert all(abs(color_counts[color] - n / 4) <= 3 * sqrt(n) for color in range(4))
    assert abs(sum(colors[u] == colors[v] for u, v in truth.edges) - m / 4) <= 3 * sqrt(
        m
    )


@pytest.mark.parametrize("query", ["edge_buckets_balanced", "edge_buckets_random"])
def test_buckets_partition_edges_evenly(query, result, truth):
    rows = sorted_rows(result)
    assert sorted(row[1:] for row in rows) == sorted(truth.edges)
    buckets = [[row[1:] for row in rows if row[0] == bucket] for bucket in range(4)]
    sizes = [len(bucket) for bucket in buckets]
    assert sum(sizes) == len(rows)
    assert max(sizes) - min(sizes) <= (
        1 if "balanced" in query else 3 * sqrt(len(rows))
    )
    truth.check_buckets(
        16 * sum(len(brute_force.triangles(bucket)) for bucket in buckets)
    )


@pytest.mark.parametrize(
    "query", ["triangle_estimate_balanced_buckets", "triangle_estimate_random_buckets"]
)
def test_bucket_estimates(result, truth):
    [(estimate,)] = sorted_rows(result)
    truth.check_buckets(estimate)


@pytest.mark.parametrize("query", ["triangle_estimate_edge_sample"])
def test_edge_sample_estimate(result, truth):
    [(m, n_sampled, estimate)] = sorted_rows(result)
    assert m == len(truth.edges)
    assert abs(n_sampled - m / 4) <= 3 * sqrt(m)
    truth.check(estimate, scale=64, deviations=5, pair_weight=6)


@pytest.mark.parametrize("query", ["triangle_report"])
def test_report_covers_all_methods(data_dir, result, truth):
    rows = sorted_rows(result)
    assert len(rows) == 5
    for method, *parameters, _ in rows:
        assert parameters == [truth.n_rows, 4, 5 if "colors" in method else 1]
    triangle_counts = {method: count for method, *_, count in rows}
    assert triangle_counts["exact"] == truth.triangles
    [(affine_median,)] = sorted_rows(
        run_sql(data_dir, triangles_sql.TRIANGLE_ESTIMATE_MEDIAN)
    )
    assert triangle_counts["affine_colors"] == affine_median
    truth.check_color_median(triangle_counts["independent_colors"])
    truth.check_buckets(triangle_counts["balanced_buckets"])
    truth.check_buckets(triangle_counts["random_buckets"])


@pytest.mark.parametrize(
    "query", ["triangle_job_colors_and_balanced", "triangle_job_colors_and_random"]
)
def test_jobs_with_colors_and_buckets(result, file_truths):
    rows = sorted_rows(result)
    assert [row[:4] for row in rows] == [
        (name, t.n_rows, 4, 5) for name, t in file_truths.items()
    ]
    for name, *_, color_estimate, bucket_estimate in rows:
        file_truths[name].check_color_median(color_estimate)
        file_truths[name].check_buckets(bucket_estimate)


@pytest.mark.parametrize("query", ["triangle_job_balanced"])
def test_job_with_buckets_only(result, file_truths):
    rows = sorted_rows(result)
    assert [row[:3] for row in rows] == [
        (name, t.n_rows, 8) for name, t in file_truths.items()
    ]
    for name, *_, estimate in rows:
        file_truths[name].check_buckets(estimate, buckets=8)


@pytest.mark.parametrize("query", ["average_clustering_approximate"])
def test_average_clustering(result, truth):
    coefficients = brute_force.clustering_coefficients(truth.edges)
    [(n, average)] = sorted_rows(result)
    assert n == len(coefficients)
    assert average == (
        pytest.approx(statistics.mean(coefficients), abs=0.01) if n else None
    )


@pytest.mark.parametrize(
    ("edges", "expected", "error"),
    [
        (graphs.SQUARE + [(0, x) for x in range(10, 2000)], 0, 0),
        (graphs.clique(range(300)), 1, 0),
        # The clustering coefficient is 2/3 for a wheel's rim vertices and 0 for path vertices.
        (graphs.wheel(3000) + graphs.band(5000, 3000, reach=1), 1 / 3, 0.1),
    ],
    ids=["hub without triangles", "thinned neighbors", "sampled vertices"],
)
def test_average_clustering_on_known_graphs(spark, edges, expected, error):
    estimate_df = estimate_average_clustering(
        Graph.from_edges(create_edge_df(spark, edges)), error=0.1
    )
    assert estimate_df.first().avg_clustering == pytest.approx(expected, abs=error)


def test_every_estimator_is_exact_with_one_color(spark):
    edges = graphs.random_edges(40, 300, seed=5)
    graph = Graph.from_edges(create_edge_df(spark, edges))
    estimates_df = estimate_triangles(graph, **all_estimators(colors=1, runs=2, seed=0))
    assert_rows(estimates_df, [(len(brute_force.triangles(edges)),) * 4])


def test_report_matches_estimators_regardless_of_row_order(spark):
    edges = graphs.random_edges(60, 900, seed=6)
    graph = Graph.from_edges(create_edge_df(spark, edges))
    estimates = (
        estimate_triangles(graph, **all_estimators(3, 4, seed=9)).first().asDict()
    )
    reordered_df = create_edge_df(
        spark, [edge[::-1] for edge in reversed(edges)] * 2
    ).repartition(7)
    report_df = compare_methods(reordered_df, 3, 4, seed=9).where("method <> 'exact'")
    assert_rows(report_df.select("method", "triangles"), estimates.items())


def test_runs_without_triangles_count_as_zero_in_median(spark):
    graph = Graph.from_edges(create_edge_df(spark, graphs.TRIANGLE))
    distinct_colors = AffineHash(1, 0, 3)
    same_color = AffineHash(3, 0, 3)
    medians_df = estimate_triangles(
        graph,
        none=VertexColors([distinct_colors]),
        half=VertexColors([distinct_colors, same_color]),
        minority=VertexColors([distinct_colors, distinct_colors, same_color]),
    )
    assert_rows(medians_df, [(0, 4.5, 0)])


def test_buckets_are_balanced_within_every_group(spark):
    rows = [(size, 0, x) for size in (1, 6, 500) for x in range(1, size + 1)]
    graph = Graph.from_edges(
        frame(spark, rows, "size bigint, u bigint, v bigint"), ["size"]
    )
    sizes_df = (
        balanced_buckets(graph, 3).groupBy("size", "bucket").count().drop("bucket")
    )
    assert_rows(
        sizes_df, [(1, 1), (6, 2), (6, 2), (6, 2), (500, 166), (500, 167), (500, 167)]
    )
