"""Load edge text files into a typed table that downstream jobs can read as ``LoadedEdges``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.arguments import require_positive
from tritally.operators.joins import skew_safe_join
from tritally.sources.edge_text import (
    EdgeInput,
    get_invalid_lines,
    get_valid_edges,
    read_validated_lines,
    verdicts,
)
from tritally.storage.layouts import Buckets
from tritally.storage.scratch import scratch_scope
from tritally.storage.store import Commit, Store
from tritally.threads import run_concurrently

DEFAULT_PARTITIONS = 32


def _buckets(partitions: int | None) -> Buckets | None:
    if partitions is None:
        return None
    require_positive(partitions=partitions)
    return Buckets(partitions, ("dataset", "u"))


def _write_edges(commit: Commit, edges: DataFrame, bucket_spec: Buckets | None) -> None:
    if bucket_spec is None:
        commit.replace("edges", edges)
    else:
        commit.lay_out(
            "edges", edges.withColumn("partition_id", bucket_spec.number()), bucket_spec
        )


@scratch_scope()
def load_edges(
    spark: SparkSession,
    source: EdgeInput,
    output_dir: str,
    partitions: int | None = None,
) -> Store:
    """Write valid lines to the ``edges`` table and invalid lines to ``quarantine``.

    If ``partitions`` is set, edges are bucketed by ``dataset, u``, with the bucket number stored as
    ``partition_id``. Readers can then group or join on ``dataset, u`` without a shuffle.
    """
    bucket_spec = _buckets(partitions)
    validated_lines = read_validated_lines(spark, source)
    store = Store(spark, output_dir)
    with store.commit() as commit:
        run_concurrently(
            spark,
            lambda: _write_edges(commit, get_valid_edges(validated_lines), bucket_spec),
            lambda: commit.replace("quarantine", get_invalid_lines(validated_lines)),
        )
        commit.retire("verdicts")
    return store


@scratch_scope()
def load_edges_strictly(
    spark: SparkSession,
    source: EdgeInput,
    output_dir: str,
    partitions: int | None = None,
) -> Store:
    """Like :func:`load_edges`, but exclude any dataset with an invalid line from ``edges``.

    The ``verdicts`` table records why each rejected dataset failed validation.
    """
    bucket_spec = _buckets(partitions)
    validated_lines = read_validated_lines(spark, source)
    store = Store(spark, output_dir)
    with store.commit() as commit:
        validation_results = commit.replace("verdicts", verdicts(validated_lines))
        accepted_datasets = validation_results.rows.where("accepted").select("dataset")
        edges = skew_safe_join(
            get_valid_edges(validated_lines),
            accepted_datasets,
            ["dataset"],
            "left_semi",
            table_rows=validation_results.n_rows,
        )
        _write_edges(commit, edges, bucket_spec)
        commit.replace("quarantine", get_invalid_lines(validated_lines))
    return store


def load_partitioned(
    spark: SparkSession,
    source: EdgeInput,
    output_dir: str,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Load edges bucketed by their first vertex and return a summary of the stored table.

    The summary has the ``partition_id``, ``n_edges`` and distinct ``n_targets`` for each
    ``dataset, u``. Aggregation happens within partitions, so the edges are not shuffled again.
    """
    edges = load_edges(spark, source, output_dir, partitions).read("edges")
    return edges.groupBy("dataset", "u", "partition_id").agg(
        F.count("*").alias("n_edges"), F.count_distinct("v").alias("n_targets")
    )
