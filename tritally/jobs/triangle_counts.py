"""End-to-end jobs that read edge text files and write a report with one row per dataset.

Each job writes the ``report`` and ``quarantine`` tables and returns the report. Its ``n_edges``
column counts valid lines, including duplicates and self-loops. All datasets are processed in a
single query plan, and no dataset has to fit in a single task.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.hashing import (
    DEFAULT_SEED,
    affine_colorings,
    independent_colorings,
)
from tritally.operators.estimators import EdgeBuckets, VertexColors, estimate_triangles
from tritally.operators.four_cycles import count_four_cycles
from tritally.operators.graph import Graph, count_edges
from tritally.operators.joins import left_join_fill_zeros
from tritally.operators.triangles import count_cliques, count_triangles
from tritally.sources.edge_text import (
    EdgeInput,
    get_invalid_lines,
    get_valid_edges,
    read_validated_lines,
)
from tritally.storage.scratch import scratch_scope
from tritally.storage.store import Store
from tritally.threads import run_concurrently


@scratch_scope()
def _write_report(
    spark: SparkSession,
    source: EdgeInput,
    output_dir: str,
    compute_metrics: Callable[[Graph], DataFrame],
    edge_filter: Column | None = None,
    **parameters: int,
) -> DataFrame:
    validated_lines = read_validated_lines(spark, source)
    edges = get_valid_edges(
        validated_lines if edge_filter is None else validated_lines.where(edge_filter)
    )

    def build_report() -> DataFrame:
        graph = Graph.from_edges(edges, ["dataset"])
        edge_counts = count_edges(validated_lines, graph.by).withColumns(
            {name: F.lit(value) for name, value in parameters.items()}
        )
        return left_join_fill_zeros(edge_counts, compute_metrics(graph), graph.by)

    store = Store(spark, output_dir)
    with store.commit() as commit:
        run_concurrently(
            spark,
            lambda: commit.replace("report", build_report()),
            lambda: commit.replace("quarantine", get_invalid_lines(validated_lines)),
        )
    return store.read("report")


def report_triangles(
    spark: SparkSession,
    source: EdgeInput,
    output_dir: str,
    *,
    colors: int,
    runs: int,
    exact: int,
    seed: int | None = None,
) -> DataFrame:
    """Report the exact ``triangles`` count if ``exact`` is 1, or a ``median_estimate`` if it is 0.

    The estimate is the median over ``runs`` affine colorings, which use the standard coefficients
    unless a ``seed`` is given. The exact count does not depend on ``colors`` or ``runs``.
    """
    estimator = VertexColors(affine_colorings(colors, runs, seed))
    if exact not in (0, 1):
        raise ValueError(f"exact must be 0 or 1, not {exact!r}")
    if exact:
        return _write_report(spark, source, output_dir, count_triangles)
    compute_metrics = partial(estimate_triangles, median_estimate=estimator)
    edge_filter = estimator.keeps()
    return _write_report(
        spark,
        source,
        output_dir,
        compute_metrics,
        edge_filter,
        colors=colors,
        runs=runs,
    )


def report_four_cycles(
    spark: SparkSession, source: EdgeInput, output_dir: str
) -> DataFrame:
    """Report the exact number of ``four_cycles``, including those with chords."""
    return _write_report(spark, source, output_dir, count_four_cycles)


def report_four_cliques(
    spark: SparkSession, source: EdgeInput, output_dir: str
) -> DataFrame:
    """Report the exact number of ``four_cliques``, including those within larger cliques."""

    def count_four_cliques(graph: Graph) -> DataFrame:
        return count_cliques(graph, 4).withColumnRenamed("cliques", "four_cliques")

    return _write_report(spark, source, output_dir, count_four_cliques)


def report_colors_and_buckets(
    spark: SparkSession,
    source: EdgeInput,
    output_dir: str,
    *,
    colors: int,
    runs: int,
    balanced: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report the median ``color_estimate`` over independent colorings and a ``bucket_estimate``.

    The number of buckets equals ``colors``. Buckets are equal-sized if ``balanced`` is true.
    """
    compute_metrics = partial(
        estimate_triangles,
        color_estimate=VertexColors(independent_colorings(colors, runs, seed)),
        bucket_estimate=EdgeBuckets(colors, balanced, seed),
    )
    return _write_report(
        spark, source, output_dir, compute_metrics, colors=colors, runs=runs
    )


def report_buckets(
    spark: SparkSession,
    source: EdgeInput,
    output_dir: str,
    *,
    buckets: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report a fast triangle count ``estimate`` from equal-sized random edge buckets."""
    compute_metrics = partial(
        estimate_triangles, estimate=EdgeBuckets(buckets, balanced=True, seed=seed)
    )
    return _write_report(spark, source, output_dir, compute_metrics, buckets=buckets)
