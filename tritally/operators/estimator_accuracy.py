"""Measure the accuracy of the triangle estimators against the exact count.

These reports need every triangle anyway, so they list the triangles once and check which estimators
would have sampled each. This gives the same results as running the estimators, at a fraction of the
cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.hashing import (
    DEFAULT_SEED,
    Coloring,
    RandomHash,
    affine_colorings,
    independent_colorings,
)
from tritally.functions.numeric import (
    array_median,
    pair_count,
    integer_divide,
    relative_error,
    total,
)
from tritally.operators.buckets import balanced_buckets
from tritally.operators.coloring import is_monochromatic
from tritally.operators.graph import Graph, count_edges
from tritally.operators.ordering import get_top_k_rows
from tritally.operators.triangles import (
    SIDES,
    explode_triangle_vertices,
    explode_triangle_edges,
    list_triangles,
)


def _triangle_weights(colorings: Sequence[Coloring]) -> list[Column]:
    """Return a triangle's contribution to the estimate under each coloring."""
    return [
        is_monochromatic(coloring, "u", "v", "w").cast("long") * coloring.size**2
        for coloring in colorings
    ]


def _color_estimates(colorings: Sequence[Coloring]) -> Column:
    """Aggregate triangle rows into an array with one estimate per coloring."""
    return F.array(*(total(weight) for weight in _triangle_weights(colorings)))


def _bucket_estimate(edge_buckets: Sequence[Column], n_buckets: int) -> Column:
    first, second, third = edge_buckets
    return F.count_if((first == second) & (first == third)) * n_buckets**2


def compare_methods(
    edges: DataFrame, colors: int, runs: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return an edge list's exact triangle count and all four estimates, one row per ``method``.

    ``colors`` is also the number of buckets. The color methods report the median of ``runs`` runs.
    """
    affine = affine_colorings(colors, runs)
    independent = independent_colorings(colors, runs, seed)
    balanced_bucket_ids = [F.col("labels")[index] for index in range(3)]
    random_bucket_ids = [RandomHash(colors, seed)(*edge) for edge in SIDES]
    methods = {
        "exact": (1, F.count("*")),
        "affine_colors": (runs, array_median(_color_estimates(affine))),
        "independent_colors": (runs, array_median(_color_estimates(independent))),
        "balanced_buckets": (1, _bucket_estimate(balanced_bucket_ids, colors)),
        "random_buckets": (1, _bucket_estimate(random_bucket_ids, colors)),
    }

    graph = Graph.from_simple_edges(
        balanced_buckets(Graph.from_edges(edges), colors, seed)
    )
    results = list_triangles(graph, label="bucket").agg(
        *(
            agg_expr.cast("double").alias(method)
            for method, (_, agg_expr) in methods.items()
        )
    )
    rows = (
        F.struct(
            F.lit(method).alias("method"),
            F.col("n_edges"),
            F.lit(colors).alias("colors"),
            F.lit(n_runs).alias("runs"),
            F.col(method).alias("triangles"),
        )
        for method, (n_runs, _) in methods.items()
    )
    with_edge_count = results.withColumn("n_edges", count_edges(edges).scalar())
    return with_edge_count.select(F.inline(F.array(*rows)))


def compute_accuracy_by_colors(
    graph: Graph, trials: Sequence[Sequence[Coloring]]
) -> DataFrame:
    """Return the range, median and relative error of each trial's estimates.

    A trial is a sequence of colorings, one per run, with the same number of ``colors``.
    """
    trial_results = (
        F.struct(
            F.lit(trial[0].size).alias("colors"),
            _color_estimates(trial).alias("estimates"),
        )
        for trial in trials
    )
    median = array_median("estimates")
    return (
        list_triangles(graph)
        .groupBy(*graph.by)
        .agg(F.count("*").alias("triangles"), F.array(*trial_results).alias("outcomes"))
        .select(*graph.by, "triangles", F.inline("outcomes"))
        .select(
            *graph.by,
            "colors",
            F.array_min("estimates").alias("min_estimate"),
            median.alias("median_estimate"),
            F.array_max("estimates").alias("max_estimate"),
            "triangles",
            relative_error("triangles", median).alias("relative_error"),
        )
    )


def compute_standard_errors(graph: Graph, color_counts: Sequence[int]) -> DataFrame:
    """Return the standard deviation of a single color and bucket estimate, per ``colors`` value.

    Bucketing samples any two triangles independently. Coloring tends to sample triangles that share
    an edge together, which adds a covariance term for each of the ``shared_edge_pairs``.
    """
    moments = (
        list_triangles(graph)
        .select(*graph.by, explode_triangle_edges())
        .groupBy(*graph.by, "u", "v")
        .count()
        .groupBy(*graph.by)
        .agg(
            integer_divide(total("count"), 3).alias("triangles"),
            total(pair_count("count")).alias("shared_edge_pairs"),
        )
    )
    colors = F.col("colors").cast("double")
    variance_term = (colors * colors - 1) * F.col("triangles")
    covariance_term = 2 * (colors - 1) * F.col("shared_edge_pairs")
    return moments.withColumn("colors", F.explode(F.lit(list(color_counts)))).select(
        *graph.by,
        "colors",
        "triangles",
        "shared_edge_pairs",
        F.sqrt(variance_term + covariance_term).alias("color_std"),
        F.sqrt(variance_term).alias("bucket_std"),
    )


def get_top_vertices(graph: Graph, k: int, colorings: Sequence[Coloring]) -> DataFrame:
    """Return the top ``k`` vertices by ``triangles``, with a color-based ``median_estimate``."""
    weights = {
        f"run_{run}": weight for run, weight in enumerate(_triangle_weights(colorings))
    }
    vertex_counts = (
        list_triangles(graph)
        .withColumns(weights)
        .select(*graph.by, explode_triangle_vertices(), *weights)
        .groupBy(*graph.by, "vertex")
        .agg(
            F.count("*").alias("triangles"),
            *(F.sum(run_col).alias(run_col) for run_col in weights),
        )
    )
    top_vertices = get_top_k_rows(
        vertex_counts, k, measure="triangles", tie_breaker="vertex", by=graph.by
    )
    return top_vertices.withColumn(
        "median_estimate", array_median(F.array(*weights))
    ).drop(*weights)
