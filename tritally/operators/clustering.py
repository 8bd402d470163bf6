"""Triangle-based clustering metrics: per edge, per vertex and per graph."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.functions.hashing import DEFAULT_SEED, RandomHash
from tritally.functions.numeric import pair_count, integer_divide, total
from tritally.operators.graph import (
    Graph,
    explode_directions,
    has_multiple_neighbors,
    join_by_edge,
)
from tritally.operators.joins import skew_safe_join, left_join_fill_zeros
from tritally.operators.triangles import (
    count_triangles,
    explode_triangle_vertices,
    explode_triangle_edges,
    list_triangles,
)
from tritally.storage.scratch import materialize

# Above this degree, wedges are sampled from a random subset of about this many neighbors.
_NEIGHBOR_POOL_SIZE = 256


def compute_edge_support(graph: Graph) -> DataFrame:
    """Return every edge with its ``support``, the number of triangles that contain it."""
    keys = [*graph.by, "u", "v"]
    triangle_edges = list_triangles(graph).select(
        *graph.by, explode_triangle_edges(), F.lit(1).alias("support")
    )
    all_edges = graph.edges.select(*keys, F.lit(0).alias("support"))
    return (
        triangle_edges.unionByName(all_edges)
        .groupBy(*keys)
        .agg(F.sum("support").alias("support"))
    )


def compute_local_clustering(graph: Graph) -> DataFrame:
    """Return the ``degree``, ``triangles`` and local ``clustering`` coefficient of every vertex.

    The coefficient is the fraction of neighbor pairs that are adjacent. It is null at degree 1.
    """
    keys = [*graph.by, "vertex"]
    triangle_vertices = list_triangles(graph).select(
        *graph.by, explode_triangle_vertices()
    )
    counts = triangle_vertices.groupBy(*keys).agg(F.count("*").alias("triangles"))
    return left_join_fill_zeros(graph.degrees.rows, counts, keys).withColumn(
        "clustering", F.try_divide("triangles", pair_count("degree"))
    )


def summarize_clustering(graph: Graph) -> DataFrame:
    """Return each graph's size, maximum degree, triangle count and ``transitivity``.

    A wedge is a pair of edges that share a vertex. Transitivity is the fraction of closed wedges.
    """
    return (
        graph.degrees.rows.unionByName(count_triangles(graph), allowMissingColumns=True)
        .groupBy(*graph.by)
        .agg(
            F.count("vertex").alias("n_vertices"),
            integer_divide(total("degree"), 2).alias("n_edges"),
            F.max("degree").alias("max_degree"),
            total(pair_count("degree")).alias("wedges"),
            total("triangles").alias("triangles"),
        )
        .withColumn("transitivity", F.try_divide(3.0 * F.col("triangles"), "wedges"))
    )


def _sample_wedges(graph: Graph, n_centers: int, n_wedges: int, seed: int) -> DataFrame:
    """Sample about ``n_wedges`` or more wedges at uniformly chosen center vertices.

    Each wedge is returned as its closing edge ``u < v``. If there are more centers than wedges, the
    centers are sampled. Otherwise, every center contributes the same number of wedges.
    """
    is_sampled = RandomHash(n_centers, seed)("vertex") < n_wedges
    centers = materialize(
        graph.degrees.rows.where(has_multiple_neighbors() & is_sampled)
    )
    wedges_per_center = math.ceil(n_wedges / n_centers)

    neighbors = graph.edges.select(explode_directions())
    # A uniform pair from a uniform subset is still uniform, so there is no need to collect all
    # neighbors of a high-degree vertex.
    in_pool = (
        F.pmod(F.xxhash64(F.lit(seed), "vertex", "neighbor"), "degree")
        < _NEIGHBOR_POOL_SIZE
    )
    neighbor_pools = (
        skew_safe_join(neighbors, centers.rows, ["vertex"], table_rows=centers.n_rows)
        .where(in_pool)
        .groupBy("vertex")
        .agg(F.sort_array(F.collect_list("neighbor")).alias("pool"))
    )

    pool_size = F.size("pool")
    first_index = F.pmod(
        F.xxhash64(F.lit(seed), F.lit("first"), "vertex", "draw"), pool_size
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), F.lit("step"), "vertex", "draw"), pool_size - 1)
        + 1
    )
    endpoints = [
        F.get("pool", index.cast("int"))
        for index in (first_index, (first_index + offset) % pool_size)
    ]
    samples = neighbor_pools.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(wedges_per_center)))
    )
    return samples.select(
        F.least(*endpoints).alias("u"), F.greatest(*endpoints).alias("v")
    )


def estimate_average_clustering(
    graph: Graph,
    error: float = 0.01,
    failure_odds: float = 1e-9,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the mean clustering coefficient of the ``n_vertices`` with two or more neighbors.

    The mean equals the probability that a random wedge at a random vertex is closed. Hoeffding's
    bound gives the sample size that keeps the estimate within ``error``, independent of the size
    of the graph. See Schank and Wagner, "Approximating clustering coefficient and
    transitivity", 2005.
    """
    graph.require_single()
    if not (0 < error < 1 and 0 < failure_odds < 1):
        raise ValueError("error and failure_odds must lie strictly between 0 and 1")
    n_wedges = math.ceil(math.log(2 / failure_odds) / (2 * error**2))
    n_centers = graph.degrees.stats["n_inner"]
    wedges = _sample_wedges(graph, max(n_centers, 1), n_wedges, seed)
    wedge_counts = materialize(wedges.groupBy("u", "v").count(), n_drawn=total("count"))
    closed_wedges = join_by_edge(graph.edges, wedge_counts.rows, wedge_counts.n_rows)
    return closed_wedges.agg(
        F.lit(n_centers).cast("long").alias("n_vertices"),
        F.try_divide(total("count"), F.lit(wedge_counts.stats["n_drawn"])).alias(
            "avg_clustering"
        ),
    )
