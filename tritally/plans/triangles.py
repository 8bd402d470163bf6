"""Exact and approximate triangle count queries, over ``graph_edges`` unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from tritally.functions.hashing import affine_colorings
from tritally.operators import (
    clustering,
    coloring,
    estimator_accuracy,
    estimators,
    triangles,
)
from tritally.operators.cooccurrence import count_cooccurrence_triangles
from tritally.operators.estimators import EdgeBuckets, VertexColors, estimate_triangles
from tritally.operators.four_cycles import estimate_four_cycles
from tritally.operators.graph import Graph
from tritally.operators.suggestions import suggest_closing_edges
from tritally.plans.defaults import (
    COLOR_COUNTS,
    COLORING,
    COLORINGS,
    COLORS,
    RUNS,
    TOP_K,
)
from tritally.sources.edge_text import validate_edge_lines, get_valid_edges
from tritally.sources.tables import read_graph, read_table
from tritally.storage.scratch import new_scratch_path
from tritally.storage.store import save_table


def _build_monochromatic_graph(spark: SparkSession, data_dir: str) -> Graph:
    edges = read_table(spark, data_dir, "graph_edges")
    return Graph.from_edges(edges.where(VertexColors(COLORINGS).keeps()))


def triangle_count_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact triangle count, even on graphs with high-degree vertices."""
    return triangles.count_triangles(read_graph(spark, data_dir))


def triangle_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per triangle to a table for downstream processing."""
    triangles_df = triangles.list_triangles(read_graph(spark, data_dir))
    return save_table(triangles_df, new_scratch_path(spark, "output"), "triangles")


def triangle_count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges and triangles within each batch of ``edge_arrivals``."""
    graph_by_batch = Graph.from_edges(
        read_table(spark, data_dir, "edge_arrivals"), ["batch_id"]
    )
    return triangles.count_edges_and_triangles(graph_by_batch)


def triangle_count_by_color_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact triangle counts grouped by vertex color triple."""
    return coloring.count_by_color_triple(read_graph(spark, data_dir), COLORING)


def triangle_count_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles after loading ``edge_arrivals``, grouped by their number of new edges."""
    return triangles.count_by_new_edges(
        read_table(spark, data_dir, "graph_edges"),
        read_table(spark, data_dir, "edge_arrivals"),
    )


def parts_ordered_together_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and estimate triangles in the graph of parts that share an order in ``lineitem``."""
    line_items = read_table(spark, data_dir, "lineitem")
    return count_cooccurrence_triangles(
        line_items, "l_orderkey", "l_partkey", COLORINGS
    )


def triangle_estimate_affine_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monochromatic edge count and triangle estimate for each default coloring."""
    return estimators.estimate_by_run(
        _build_monochromatic_graph(spark, data_dir), COLORINGS
    )


def triangle_estimate_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median estimate over the default colorings, without computing an exact count."""
    graph = _build_monochromatic_graph(spark, data_dir)
    return estimate_triangles(graph, median_estimate=VertexColors(COLORINGS))


def triangle_estimate_independent_colors(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate triangles using the hash parameters in ``vertex_draws``, with per-color counts."""
    vertex_colors = coloring.color_vertices_from_hash_params(
        read_table(spark, data_dir, "vertex_draws"), COLORS
    )
    edges = read_table(spark, data_dir, "graph_edges")
    return estimators.estimate_from_color_table(edges, vertex_colors, COLORS)


def triangle_estimate_balanced_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count by randomly partitioning edges into equal-sized buckets."""
    estimator = EdgeBuckets(COLORS, balanced=True)
    return estimate_triangles(read_graph(spark, data_dir), estimate=estimator)


def triangle_estimate_random_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count by assigning each edge independently to a random bucket."""
    estimator = EdgeBuckets(COLORS, balanced=False)
    return estimate_triangles(read_graph(spark, data_dir), estimate=estimator)


def triangle_estimate_edge_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count from a 25% random sample of the edges."""
    return estimators.estimate_from_edge_sample(read_graph(spark, data_dir), one_in=4)


def triangle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exact count with both color estimates and both bucket estimates."""
    edges = read_table(spark, data_dir, "graph_edges")
    return estimator_accuracy.compare_methods(edges, COLORS, RUNS)


def triangle_accuracy_by_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range and relative error of the estimates from four runs, per color count."""
    trials = [affine_colorings(n_colors, runs=4) for n_colors in (1, *COLOR_COUNTS)]
    return estimator_accuracy.compute_accuracy_by_colors(
        read_graph(spark, data_dir), trials
    )


def triangle_estimate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard errors of the color and bucket estimators on this graph."""
    return estimator_accuracy.compute_standard_errors(
        read_graph(spark, data_dir), COLOR_COUNTS
    )


def four_cycle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-cycle estimate for each default coloring, along with the exact count."""
    return estimate_four_cycles(read_graph(spark, data_dir), COLORINGS)


def top_triangle_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k vertices by triangle count, with a color estimate for each."""
    return estimator_accuracy.get_top_vertices(
        read_graph(spark, data_dir), TOP_K, COLORINGS
    )


def edge_triangle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles containing each edge, to distinguish embedded edges from bridges."""
    return clustering.compute_edge_support(read_graph(spark, data_dir))


def triangle_closing_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest, for every vertex, the five missing edges that would close the most triangles."""
    return suggest_closing_edges(read_graph(spark, data_dir), k=5)


def vertex_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's degree, triangle count and local clustering coefficient."""
    return clustering.compute_local_clustering(read_graph(spark, data_dir))


def average_clustering_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean clustering coefficient to within 0.01 by sampling wedges."""
    return clustering.estimate_average_clustering(
        read_graph(spark, data_dir), error=0.01
    )


def dataset_clustering_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, max degree, triangle count and transitivity per dataset in ``edge_lines``."""
    edges = get_valid_edges(
        validate_edge_lines(read_table(spark, data_dir, "edge_lines"))
    )
    return clustering.summarize_clustering(Graph.from_edges(edges, ["dataset"]))
