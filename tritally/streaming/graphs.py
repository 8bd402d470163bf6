"""Following a graph's triangles while its edges arrive. Batches must come whole and in order."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.arguments import require_positive
from tritally.functions.hashing import DEFAULT_SEED, Coloring, RandomHash
from tritally.functions.numeric import total
from tritally.operators.coloring import filter_monochromatic_by_hash
from tritally.operators.graph import Graph, canonicalize_edges, to_simple_edges
from tritally.operators.joins import union_by_name
from tritally.operators.ordering import RowOrder
from tritally.operators.triangles import count_triangles, list_triangles
from tritally.sources.streams import StreamSource
from tritally.storage.scratch import materialize, scratch_scope
from tritally.storage.store import Commit
from tritally.streaming.edge_sample import compute_sample_intervals
from tritally.streaming.growing_graph import IncrementalGraph, read_stored_edges
from tritally.streaming.job import (
    StreamJob,
    append_to_log,
    batch_bound_aggregates,
    require_batch_order,
)
from tritally.streaming.neighbor_index import NeighborIndex
from tritally.threads import run_concurrently


class TriangleLog(StreamJob):
    """Maintain the exact triangle count incrementally, with one log row per batch.

    With a ``coloring``, only monochromatic edges are stored and counted, and the log's
    ``estimate`` scales their triangle count up to the full graph.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, coloring: Coloring | None = None
    ) -> None:
        super().__init__(
            spark, state_dir, coloring=asdict(coloring) if coloring else None
        )
        self._coloring = coloring
        self._spark = spark
        self._graph: IncrementalGraph | None = None

    def start_from(self, edges: DataFrame) -> Self:
        """Bootstrap the graph from an edge list. No-op if the store already has tables."""
        if not self.store.tables:
            null_batch_id = F.lit(None).cast("long")
            initial_edges = to_simple_edges(self._kept(edges)).withColumn(
                "batch_id", null_batch_id
            )
            with scratch_scope(), self.indexed(), self.store.commit() as commit:
                stored_edges = commit.append("edges", initial_edges)
                graph = Graph(stored_edges.rows)
                # Both concurrent steps need the degrees, so materialize them first.
                _ = graph.degrees
                count_row, _ = run_concurrently(
                    self._spark,
                    lambda: count_triangles(graph).first(),
                    lambda: self._graph.index_first(graph, commit),
                )
                commit.add("n_edges", stored_edges.n_rows)
                commit.add("triangles", count_row["triangles"])
        return self

    def run(self, source: StreamSource, keep_commits: int | None = None) -> Self:
        with self.indexed():
            return super().run(source, keep_commits)

    @contextmanager
    def indexed(self) -> Iterator[None]:
        """Keep the neighbor index open within the block to avoid reloading it on every call."""
        if self._graph:
            yield
            return
        with NeighborIndex.running(self._spark, self.store) as index:
            self._graph = IncrementalGraph(self.store, index)
            try:
                yield
            finally:
                self._graph = None

    def update(self, rows: DataFrame, commit: Commit) -> None:
        new_edges, new_triangles = self._graph.grow(self._kept(rows), commit)
        increments = (
            union_by_name(
                rows.select("batch_id"),
                new_edges.select("batch_id", "u"),
                new_triangles,
            )
            .groupBy("batch_id")
            .agg(
                F.count("u").alias("new_edges"),
                total("new_triangles").alias("new_triangles"),
            )
        )
        append_to_log(
            commit, increments, n_edges="new_edges", triangles="new_triangles"
        )

    def edges(self) -> DataFrame:
        return read_stored_edges(self.store)

    def log(self) -> DataFrame:
        """Return ``new_edges``, ``new_triangles`` and their running totals for each batch."""
        columns = ("batch_id", "new_edges", "new_triangles", "n_edges", "triangles")
        log = self.store.read("log", ", ".join(f"{name} bigint" for name in columns))
        scale = self._coloring.size**2 if self._coloring else 1
        return log.withColumn("estimate", F.col("triangles") * scale)

    def _kept(self, edges: DataFrame) -> DataFrame:
        return (
            filter_monochromatic_by_hash(edges, self._coloring)
            if self._coloring
            else edges
        )


def _explode_interval_deltas(name: str, start: Column, end: Column) -> Column:
    """Return a generator of two rows: ``name`` is +1 at batch ``start`` and -1 at batch ``end``."""
    clamped_end = F.when(end < start, start).otherwise(end)
    deltas = ((start, 1), (clamped_end, -1))
    events = (
        F.struct(batch.alias("batch_id"), F.lit(delta).alias(name))
        for batch, delta in deltas
    )
    return F.inline(F.array(*events))


class SampledTriangleLog(StreamJob):
    """Estimate the running triangle count after each batch, storing at most ``capacity`` edges.

    Uses bottom-k sampling: the sample holds the distinct edges with the lowest hashes so far.
    Unlike reservoir sampling, this is not biased by duplicate edges. Each edge is sampled with
    probability ``sampling_rate``, so the sample's triangle count divided by the cube of that rate
    is an unbiased estimate, and is exact while all edges fit. The output does not depend on how
    batches are grouped into micro-batches.
    """

    _PRIORITIES = 2**62

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        capacity: int,
        seed: int = DEFAULT_SEED,
    ) -> None:
        require_positive(capacity=capacity)
        super().__init__(spark, state_dir, capacity=capacity, seed=seed)
        self._capacity = capacity
        self._priority = RandomHash(self._PRIORITIES, seed)

    def update(self, rows: DataFrame, commit: Commit) -> None:
        limit = commit.values.get("priority_limit", self._PRIORITIES)
        is_evicted = F.col("until").isNotNull()
        min_evicted_priority = F.min(F.when(is_evicted, F.col("priority")))
        intervals = materialize(
            self._stays(rows, limit), limit=F.least(min_evicted_priority, F.lit(limit))
        )
        commit.values["priority_limit"] = intervals.stats["limit"]
        commit.replace(
            "sample", intervals.rows.where(~is_evicted).select("u", "v", "batch_id")
        )

        # A triangle is in the sample from its last edge's arrival until any edge is evicted.
        sampled_edges = intervals.rows.where(
            ~is_evicted | (F.col("batch_id") < F.col("until"))
        )
        graph = Graph(
            sampled_edges.select("u", "v", F.struct("batch_id", "until").alias("stay"))
        )
        lifetime = F.array_max("labels.batch_id"), F.array_min("labels.until")
        deltas = union_by_name(
            rows.select("batch_id", F.lit(1).alias("n_rows")),
            sampled_edges.select(
                _explode_interval_deltas("edges", F.col("batch_id"), F.col("until"))
            ),
            list_triangles(graph, label="stay").select(
                _explode_interval_deltas("triangles", *lifetime)
            ),
            intervals.rows.selectExpr(
                "until AS batch_id", f"{limit} - priority AS drop"
            ),
        )
        sums = (total(name).alias(name) for name in ("n_rows", "edges", "triangles"))
        by_batch = deltas.dropna(subset="batch_id").groupBy("batch_id")
        batches = materialize(by_batch.agg(*sums, F.max("drop").alias("drop")))

        batch_order = RowOrder.of_batches(batches.n_rows)
        cumulative_df = batch_order.sum_before(
            batches.rows, had_edges="edges", had_triangles="triangles"
        )
        rate = (limit - F.greatest("drop", "had_drop", F.lit(0))) / self._PRIORITIES
        log = (
            batch_order.max_before(cumulative_df, had_drop="drop")
            .where(F.col("n_rows") > 0)
            .select(
                "batch_id",
                (F.col("had_edges") + F.col("edges")).alias("n_sampled_edges"),
                rate.alias("sampling_rate"),
                ((F.col("had_triangles") + F.col("triangles")) / rate**3).alias(
                    "estimate"
                ),
            )
        )
        require_batch_order(
            commit, commit.append("log", log, **batch_bound_aggregates()).stats
        )

    def _stays(self, rows: DataFrame, limit: int) -> DataFrame:
        """Return candidate edges with their arrival (``batch_id``) and eviction (``until``)."""
        priority = self._priority("u", "v")
        candidates = union_by_name(
            self.sample(),
            canonicalize_edges(rows, ["batch_id"]).where(priority < limit),
        )
        columns = {"priority": priority, "batch_id": F.col("batch_id").cast("long")}
        return compute_sample_intervals(candidates.withColumns(columns), self._capacity)

    def sample(self) -> DataFrame:
        return self.store.read("sample", "u bigint, v bigint, batch_id bigint")

    def log(self) -> DataFrame:
        schema = "batch_id bigint, n_sampled_edges bigint, sampling_rate double, estimate double"
        return self.store.read("log", schema)
