"""Estimate triangle counts from sampled subgraphs.

An estimator samples subgraphs that retain a given triangle with a known probability. Their
triangles are counted exactly and scaled up. All runs of all requested estimators are counted in a
single query plan, as the groups of one :class:`Graph`, and no subgraph has to fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.arguments import require_positive
from tritally.functions.hashing import DEFAULT_SEED, Coloring
from tritally.functions.numeric import array_median, total
from tritally.operators.buckets import balanced_buckets, random_buckets
from tritally.operators.coloring import filter_monochromatic_by_table, is_monochromatic
from tritally.operators.graph import Graph
from tritally.operators.joins import union_by_name, left_join_fill_zeros
from tritally.operators.triangles import count_edges_and_triangles, count_triangles


class Estimator(Protocol):
    def subgraphs(self, graph: Graph) -> DataFrame:
        """Return the sampled edges, each with its ``subgraph`` id. The result is scanned once."""

    def combine(self, triangles: Column) -> Column:
        """Aggregate the per-subgraph counts into an estimate. Zero counts may be missing."""


@dataclass(frozen=True)
class VertexColors:
    """Estimator that scales the median monochromatic triangle count by ``colors ** 2``.

    The median is taken over one run per coloring.
    """

    colorings: Sequence[Coloring]

    def __post_init__(self) -> None:
        if len({coloring.size for coloring in self.colorings}) != 1:
            raise ValueError(
                "expected one or more colorings with the same number of colors"
            )

    @property
    def scale(self) -> int:
        return self.colorings[0].size ** 2

    def keeps(self) -> Column:
        """Return a predicate for edges sampled by any run. The rest can be dropped at scan time."""
        return F.greatest(
            F.lit(False),
            *(is_monochromatic(coloring, "u", "v") for coloring in self.colorings)
        )

    def subgraphs(self, graph: Graph) -> DataFrame:
        # The color classes of a run are vertex-disjoint, so they can be counted as one subgraph.
        sampled_flags = F.array(
            *(is_monochromatic(coloring, "u", "v") for coloring in self.colorings)
        )
        edges_by_run = graph.edges.select(
            "*", F.posexplode(sampled_flags).alias("subgraph", "is_kept")
        )
        return edges_by_run.where("is_kept").drop("is_kept")

    def combine(self, triangles: Column) -> Column:
        counts = F.collect_list(triangles)
        zero_padding = F.array_repeat(
            F.lit(0).cast("long"), len(self.colorings) - F.size(counts)
        )
        return array_median(F.concat(counts, zero_padding)) * self.scale


@dataclass(frozen=True)
class EdgeBuckets:
    """Estimator that counts triangles with all edges in one bucket and scales by ``buckets ** 2``.

    Buckets are equal in size if ``balanced``; otherwise each edge is assigned one independently at
    random.
    """

    buckets: int
    balanced: bool
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_positive(buckets=self.buckets)

    def subgraphs(self, graph: Graph) -> DataFrame:
        if self.balanced:
            bucketed_edges = balanced_buckets(graph, self.buckets, self.seed)
        else:
            bucketed_edges = random_buckets(graph.edges, self.buckets, self.seed)
        return bucketed_edges.withColumnRenamed("bucket", "subgraph")

    def combine(self, triangles: Column) -> Column:
        return total(triangles) * self.buckets**2


def estimate_triangles(graph: Graph, **estimators: Estimator) -> DataFrame:
    """Return triangle estimates, with one column per named estimator.

    A single graph always yields one row. In a grouped graph, groups estimated at 0 may be missing.
    """
    require_positive(estimators=len(estimators))
    # Interleave the subgraph ids so that all estimators share one compact join key.
    samples = (
        estimator.subgraphs(graph).withColumn(
            "subgraph", (F.col("subgraph") * len(estimators) + index).cast("int")
        )
        for index, estimator in enumerate(estimators.values())
    )
    counts = count_triangles(
        Graph(union_by_name(*samples), [*graph.by, "subgraph"], whole=graph)
    )
    estimator_index = F.col("subgraph") % len(estimators)
    return counts.groupBy(*graph.by).agg(
        *(
            estimator.combine(
                F.when(estimator_index == index, F.col("triangles"))
            ).alias(name)
            for index, (name, estimator) in enumerate(estimators.items())
        )
    )


def estimate_by_run(graph: Graph, colorings: Sequence[Coloring]) -> DataFrame:
    """Return ``run, n_kept_edges, estimate`` for each coloring, even if its sample is empty."""
    graph.require_single()
    estimator = VertexColors(colorings)
    sampled_edges = estimator.subgraphs(graph).withColumnRenamed("subgraph", "run")
    counts = count_edges_and_triangles(Graph(sampled_edges, ["run"], whole=graph))
    all_runs = sampled_edges.sparkSession.range(len(colorings)).select(
        F.col("id").cast("int").alias("run")
    )
    return left_join_fill_zeros(all_runs, counts, ["run"]).select(
        "run",
        F.col("n_edges").alias("n_kept_edges"),
        (F.col("triangles") * estimator.scale).alias("estimate"),
    )


def estimate_from_color_table(
    edges: DataFrame, vertex_colors: DataFrame, colors: int
) -> DataFrame:
    """Count edges and triangles per ``color`` of a stored coloring, with the total ``estimate``."""
    require_positive(colors=colors)
    graph = Graph.from_edges(
        filter_monochromatic_by_table(edges, vertex_colors), ["color"]
    )
    all_colors = edges.sparkSession.range(colors).toDF("color")
    counts_by_color = left_join_fill_zeros(
        all_colors, count_edges_and_triangles(graph), ["color"]
    )
    summary = counts_by_color.agg(
        F.collect_list(F.struct(*counts_by_color.columns)).alias("shares"),
        (total("triangles") * colors**2).alias("estimate"),
    )
    return summary.select(F.inline("shares"), "estimate")


def estimate_from_edge_sample(
    graph: Graph, one_in: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each edge with probability ``1 / one_in`` and scale up the sample's triangle count.

    See Tsourakakis, Kang, Miller and Faloutsos, "DOULION: counting triangles in massive graphs with
    a coin", 2009.
    """
    graph.require_single()
    sampled_edges = (
        random_buckets(graph.edges, one_in, seed)
        .where(F.col("bucket") == 0)
        .drop("bucket")
    )
    return count_edges_and_triangles(Graph.from_simple_edges(sampled_edges)).select(
        F.lit(graph.n_edges).cast("long").alias("n_edges"),
        F.col("n_edges").alias("n_kept_edges"),
        (F.col("triangles") * one_in**3).alias("estimate"),
    )
