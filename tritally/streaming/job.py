"""Base class and helpers for resumable streaming jobs with exactly-once micro-batch processing."""

import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally import settings
from tritally.functions.numeric import total
from tritally.operators.joins import union_by_name
from tritally.operators.ordering import RowOrder
from tritally.sources.streams import StreamSource
from tritally.storage.folders import Location
from tritally.storage.scratch import materialize, scratch_scope
from tritally.storage.store import Commit, Store

# Sufficient for any state small enough to be written out in full after each micro-batch.
_MAX_STATE_PARTITIONS = 16
# Keep unbounded state on disk in RocksDB, and upload only its changelog when checkpointing.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class CheckpointMismatchError(ValueError):
    """Raised when a job's tables are inconsistent with its Spark checkpoint."""


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, tables and parameters under ``state_dir``.

    Each micro-batch is written as one commit that also records the micro-batch ID, so a micro-batch
    replayed after a failure is detected and skipped. Creating a job on an existing ``state_dir``
    resumes it. Resuming fails if the ``parameters`` differ, or if the checkpoint is missing, is
    older than the tables or belongs to another query.
    """

    # Determines what ``update`` receives: new rows ("append"), the full result of a small streaming
    # aggregation ("complete"), or the changed rows of an unbounded aggregation ("update").
    output_mode = "append"

    def __init__(self, spark: SparkSession, state_dir: str, **parameters: Any) -> None:
        self.store = Store(spark, state_dir, {"job": type(self).__name__, **parameters})
        self._checkpoint = Location(spark, f"{self.store.path}/_checkpoint")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose output is passed to :meth:`update`."""
        return stream

    @abstractmethod
    def update(self, rows: DataFrame, commit: Commit) -> None:
        """Apply one micro-batch to the stored tables."""

    def demand(self) -> float:
        """Estimate how many more rows the job needs. Zero means the job is finished."""
        return math.inf

    def run(self, source: StreamSource, keep_commits: int | None = None) -> Self:
        """Consume new data from ``source`` until it is exhausted or the job is finished.

        For ``keep_commits``, see :meth:`Store.retain`.
        """
        if not self.demand():
            return self
        self._require_own_checkpoint()
        if keep_commits is not None:
            self.store.retain(keep_commits)
        trigger = (
            {"processingTime": source.interval}
            if source.interval
            else {"availableNow": True}
        )
        query = (
            self._with_state_settings(self.prepare(source.rows))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint.path)
            .trigger(**trigger)
            .foreachBatch(
                lambda rows, micro_batch_id: self._apply(
                    rows, micro_batch_id, source.name
                )
            )
            .start()
        )
        try:
            source.feed(query, self.demand)
        finally:
            # A query cannot stop itself from within a micro-batch, so stop it from this thread.
            query.stop()
        return self

    def _query_id(self) -> str:
        return (self._checkpoint / "metadata").read_json()["id"]

    def _require_own_checkpoint(self) -> None:
        """Validate that the checkpoint matches the stored tables.

        Micro-batch IDs identify the same input only within one checkpoint, and only in sequence.
        """
        last_id = self.store.values.get("micro_batch", -1)
        if (self._checkpoint / f"commits/{last_id + 1}").exists():
            raise CheckpointMismatchError(
                f"{self._checkpoint.path} has read more than the tables hold"
            )
        if last_id < 0:
            return
        has_last_offsets = (self._checkpoint / f"offsets/{last_id}").exists()
        if not has_last_offsets or self._query_id() != self.store.values.get(
            "query_id"
        ):
            raise CheckpointMismatchError(
                f"{self._checkpoint.path} is not what wrote these tables"
            )

    def _with_state_settings(self, stream: DataFrame) -> DataFrame:
        """Return the stream in a session tuned for its state, leaving the caller's unchanged."""
        if self.output_mode == "append":
            return stream
        spark = stream.sparkSession
        overrides = LARGE_STATE_CONF
        if self.output_mode == "complete":
            # Each partition writes a state file per micro-batch, regardless of its size.
            n_partitions = min(
                settings.get_shuffle_partitions(spark), _MAX_STATE_PARTITIONS
            )
            overrides = {settings.SHUFFLE_PARTITIONS: n_partitions}
        view = f"stream_{uuid.uuid4().hex}"
        stream.createGlobalTempView(view)
        try:
            database = spark.conf.get("spark.sql.globalTempDatabase")
            return settings.clone_session(spark, overrides).readStream.table(
                f"{database}.{view}"
            )
        finally:
            spark.catalog.dropGlobalTempView(view)

    def _apply(self, rows: DataFrame, micro_batch_id: int, source_name: str) -> None:
        last_id = self.store.values.get("micro_batch", -1)
        if micro_batch_id <= last_id or not self.demand():
            if self.output_mode != "append":
                # Force evaluation: the state store only advances when the micro-batch is computed.
                rows.write.format("noop").mode("append").save()
            return
        if micro_batch_id > last_id + 1:
            raise CheckpointMismatchError(
                f"the tables lack the micro-batches before {micro_batch_id}"
            )
        with scratch_scope(), self.store.commit() as commit:
            commit.values.update(
                micro_batch=micro_batch_id,
                query_id=self._query_id(),
                source=source_name,
            )
            if self.output_mode != "complete":
                rows = _with_arrival_ids(rows, commit)
            self.update(rows, commit)


def _with_arrival_ids(rows: DataFrame, commit: Commit) -> DataFrame:
    """Add ``batch_id`` and a globally unique ``line_id`` if the source does not provide them."""
    if "batch_id" not in rows.columns:
        rows = rows.select(
            F.lit(commit.values["micro_batch"]).cast("long").alias("batch_id"), "*"
        )
    if "line" not in rows.columns or "line_id" in rows.columns:
        return rows
    partition_id = F.spark_partition_id().cast("long")
    row_index = F.monotonically_increasing_id() % 2**33
    bounds = rows.select(partition_id + 1, row_index + 1).groupBy().max().fillna(0)
    n_partitions, max_partition_rows = bounds.first()
    line_id = (
        commit.values.get("used_line_ids", 0)
        + partition_id * max_partition_rows
        + row_index
    )
    commit.add("used_line_ids", n_partitions * max_partition_rows)
    return rows.select(line_id.alias("line_id"), "*")


def with_running_counts(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the stream with one row per key that holds its running count, ``n_so_far``.

    Intended for the "update" output mode. The counts live in Spark's state store, so a micro-batch
    reads and writes only its own keys, after partial aggregation within each task.
    """
    return union_by_name(
        stream, stream.groupBy(*keys).agg(F.count("*").alias("n_so_far"))
    )


def select_existing_columns(stream: DataFrame, *names: str) -> DataFrame:
    """Select the named columns that exist in the stream, so the rest are pruned from the scan."""
    return stream.select(*(name for name in names if name in stream.columns))


def batch_bound_aggregates() -> dict[str, Column]:
    """Return the min and max ``batch_id`` aggregates that :func:`require_batch_order` needs."""
    return {"first_batch_id": F.min("batch_id"), "last_batch_id": F.max("batch_id")}


def require_batch_order(commit: Commit, stats: Mapping[str, Any]) -> None:
    """Fail the commit unless all its batch IDs are greater than those already committed.

    A job that reports per ``batch_id`` can process any number of batches in one micro-batch, but
    each batch must arrive complete and in order.
    """
    first_id = stats["first_batch_id"]
    previous_id = commit.values.get("last_batch_id")
    if first_id is None:
        return
    if previous_id is not None and first_id <= previous_id:
        raise ValueError(
            f"batches must come whole and in order, but {first_id} follows {previous_id}"
        )
    commit.values["last_batch_id"] = stats["last_batch_id"]


def append_to_log(commit: Commit, increments: DataFrame, **totals: str) -> None:
    """Append one row per batch to the ``log`` table, with running totals over the whole stream.

    ``increments`` has one row per ``batch_id``. ``totals`` maps the name of each running total to
    the column it sums. The totals are persisted across commits under those names.
    """
    sums = {name: total(increment_col) for name, increment_col in totals.items()}
    batches = materialize(increments, **sums, **batch_bound_aggregates())
    require_batch_order(commit, batches.stats)

    log = RowOrder.of_batches(batches.n_rows).sum_before(batches.rows, **totals)
    for name, increment_col in totals.items():
        # Pass the total as a string so that it stays exact beyond 64 bits.
        previous_total = F.lit(str(commit.values.get(name, 0))).cast(
            increments.schema[increment_col].dataType
        )
        log = log.withColumn(name, previous_total + F.col(name) + F.col(increment_col))
        commit.add(name, batches.stats[name])
    commit.append("log", log)
