"""End-to-end jobs on ``edge_lines``, the raw edge file lines. Each dataset is a separate graph."""

from pyspark.sql import DataFrame, SparkSession

from tritally.jobs.edge_compaction import compact_edges, with_original_ids
from tritally.jobs.edge_loading import load_edges, load_edges_strictly, load_partitioned
from tritally.jobs.triangle_counts import (
    report_buckets,
    report_colors_and_buckets,
    report_four_cliques,
    report_four_cycles,
    report_triangles,
)
from tritally.plans.defaults import COLORS, RUNS
from tritally.sources.tables import read_table
from tritally.storage.scratch import new_scratch_path


def _read_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_lines")


def _output_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "output")


def edge_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines into a typed edge table and quarantine invalid ones."""
    return load_edges(
        spark, _read_edge_lines(spark, data_dir), _output_path(spark)
    ).read("edges")


def edge_files_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the files with no invalid lines and return the validation results per file."""
    return load_edges_strictly(
        spark, _read_edge_lines(spark, data_dir), _output_path(spark)
    ).read("verdicts")


def edge_table_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edges to 32 partitions by source vertex and count edges per vertex within each."""
    return load_partitioned(
        spark, _read_edge_lines(spark, data_dir), _output_path(spark)
    )


def edge_files_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each file as a zero-indexed simple graph and return edges with new and original ids."""
    return with_original_ids(
        compact_edges(spark, _read_edge_lines(spark, data_dir), _output_path(spark))
    )


def triangle_job_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's edge count and exact triangle count."""
    lines = _read_edge_lines(spark, data_dir)
    return report_triangles(
        spark, lines, _output_path(spark), colors=COLORS, runs=RUNS, exact=1
    )


def triangle_job_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's median triangle estimate over the default affine colorings."""
    lines = _read_edge_lines(spark, data_dir)
    return report_triangles(
        spark, lines, _output_path(spark), colors=COLORS, runs=RUNS, exact=0
    )


def triangle_job_colors_and_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's triangle estimates from independent colors and equal-sized buckets."""
    lines = _read_edge_lines(spark, data_dir)
    output_path = _output_path(spark)
    return report_colors_and_buckets(
        spark, lines, output_path, colors=COLORS, runs=RUNS, balanced=True
    )


def triangle_job_colors_and_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's triangle estimates from independent colors and independent random buckets."""
    lines = _read_edge_lines(spark, data_dir)
    output_path = _output_path(spark)
    return report_colors_and_buckets(
        spark, lines, output_path, colors=COLORS, runs=RUNS, balanced=False
    )


def triangle_job_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a single fast triangle estimate per file from eight equal-sized buckets."""
    return report_buckets(
        spark, _read_edge_lines(spark, data_dir), _output_path(spark), buckets=8
    )


def four_cycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's four-cycle count, a cohesion measure that also suits bipartite graphs."""
    return report_four_cycles(
        spark, _read_edge_lines(spark, data_dir), _output_path(spark)
    )


def four_clique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's four-cliques, which tell close groups from triangles around hubs."""
    return report_four_cliques(
        spark, _read_edge_lines(spark, data_dir), _output_path(spark)
    )
