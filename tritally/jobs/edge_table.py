"""A persistent table of deduplicated undirected edges, maintained by incremental upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.operators.graph import canonicalize_edges
from tritally.operators.joins import skew_safe_join
from tritally.storage.scratch import materialize, scratch_scope
from tritally.storage.store import Store


def _merge(edges: DataFrame) -> DataFrame:
    """Aggregate to one row per edge. A null batch id marks an initial edge and ranks earliest."""
    has_no_initial_row = F.count("first_batch_id") == F.count("*")
    return edges.groupBy("u", "v").agg(
        F.sum("times_seen").alias("times_seen"),
        F.when(has_no_initial_row, F.min("first_batch_id")).alias("first_batch_id"),
    )


def _to_upsert_rows(edges: DataFrame) -> DataFrame:
    return canonicalize_edges(edges, ["batch_id"]).select(
        "u",
        "v",
        F.lit(1).cast("long").alias("times_seen"),
        F.col("batch_id").cast("long").alias("first_batch_id"),
    )


class EdgeTable:
    """A table with one row per edge ``u < v``, tracking ``times_seen`` and ``first_batch_id``.

    Each load is a single commit that also records its batch ids, so loads are idempotent and safe
    to retry after a failure. Batches can arrive in any order or grouping, as long as no batch is
    split across loads.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = Store(spark, path, {"job": "EdgeTable"})

    def load_initial(self, edges: DataFrame) -> None:
        """Load the initial edges, which precede all batches. Subsequent calls are no-ops."""
        if self._store.values.get("has_initial_edges"):
            return
        with self._store.commit() as commit:
            commit.upsert(
                "edges",
                _to_upsert_rows(edges.withColumn("batch_id", F.lit(None))),
                _merge,
            )
            commit.values["has_initial_edges"] = True

    @scratch_scope()
    def merge(self, incoming_edges: DataFrame) -> None:
        """Upsert the incoming edges, skipping batches that have already been merged."""
        merged_batches = self._store.read("batches", "batch_id bigint")
        new_batches = materialize(
            incoming_edges.select("batch_id")
            .distinct()
            .join(merged_batches, "batch_id", "anti")
        )
        if not new_batches.n_rows:
            return
        pending_edges = skew_safe_join(
            incoming_edges,
            new_batches.rows,
            ["batch_id"],
            table_rows=new_batches.n_rows,
        )
        with self._store.commit() as commit:
            commit.upsert("edges", _to_upsert_rows(pending_edges), _merge)
            commit.append("batches", new_batches.rows)

    def read(self) -> DataFrame:
        schema = "u bigint, v bigint, times_seen bigint, first_batch_id bigint"
        return _merge(self._store.read("edges", schema))
