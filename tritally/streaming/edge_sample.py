"""Compute the lowest-priority edge sample after each batch without shuffling all edges.

An edge can affect the sample only if few lower-priority edges arrive in the same batch or earlier.
An edge that fails this test on a subset of the edges also fails it on the full set. Each task
therefore keeps only its local candidates, about ``capacity * (1 + ln(batches))`` for similarly
sized batches, and these are merged by tree reduction.
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.storage.scratch import materialize
from tritally.workers import ship_package

_KEYS = ["priority", "u", "v"]
_COLUMNS = [*_KEYS, "batch_id"]
# Maximum number of tasks whose candidates are merged by a single task.
_FAN_IN = 32
# Each task prunes its buffer after this many rows have been added.
_BUFFER_ROWS = 500_000


def _prune_edges(edges: pa.Table, capacity: int) -> pa.Table:
    """Deduplicate, sort by priority and drop most edges never among the ``capacity + 1`` lowest.

    One edge beyond the capacity is needed because its priority is the sampling rate.
    """
    deduped = edges.group_by(_KEYS, use_threads=False).aggregate([("batch_id", "min")])
    deduped = deduped.rename_columns(_COLUMNS).sort_by(
        [(key, "ascending") for key in _KEYS]
    )
    batch_ids = deduped["batch_id"].to_numpy()
    is_candidate = np.ones(len(batch_ids), dtype=bool)
    start = capacity + 1
    while start < len(batch_ids):
        stop = start + start // 4 + 1
        cutoff_batch_id = np.partition(batch_ids[:start], capacity)[capacity]
        is_candidate[start:stop] = batch_ids[start:stop] < cutoff_batch_id
        start = stop
    return deduped.filter(is_candidate)


def _collect_candidate_edges(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> pa.Table:
    buffer = [pa.table({name: pa.array([], pa.int64()) for name in _COLUMNS})]
    n_added = 0
    for batch in batches:
        buffer.append(pa.table(batch.columns, names=_COLUMNS))
        if (n_added := n_added + len(batch)) >= _BUFFER_ROWS:
            buffer = [_prune_edges(pa.concat_tables(buffer), capacity)]
            n_added = 0
    return _prune_edges(pa.concat_tables(buffer), capacity)


def _with_eviction_batch(edges: pa.Table, capacity: int) -> pa.Table:
    max_heap, eviction_batch_ids = [], []
    for batch_id in edges["batch_id"].to_numpy().tolist():
        is_full = len(max_heap) == capacity
        eviction_batch_ids.append(max(batch_id, -max_heap[0]) if is_full else None)
        (heapq.heappushpop if is_full else heapq.heappush)(max_heap, -batch_id)
    return edges.append_column("until", pa.array(eviction_batch_ids, pa.int64()))


def compute_sample_intervals(edges: DataFrame, capacity: int) -> DataFrame:
    """Return the edges that can affect the sample, given ``priority, u, v, batch_id`` rows.

    Each edge appears once, with its first ``batch_id`` and its eviction batch ``until``. That is
    the first batch, at or after its arrival, by which ``capacity`` lower-priority edges have
    arrived, or null if the edge is still in the sample.
    """
    ship_package(edges.sparkSession)
    schema = ", ".join(f"{name} bigint" for name in _COLUMNS)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _collect_candidate_edges(batches, capacity).to_batches()

    def finalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _with_eviction_batch(
            _collect_candidate_edges(batches, capacity), capacity
        ).to_batches()

    pruned_df = edges.select(_COLUMNS).mapInArrow(prune, schema)
    stored = materialize(
        pruned_df.withColumn("task", F.spark_partition_id()), last=F.max("task")
    )
    candidates_df = stored.rows.drop("task")
    n_partitions = (stored.stats["last"] or 0) + 1
    while (n_partitions := math.ceil(n_partitions / _FAN_IN)) > 1:
        candidates_df = candidates_df.repartition(n_partitions, "priority").mapInArrow(
            prune, schema
        )
    return candidates_df.repartition(1).mapInArrow(finalize, f"{schema}, until bigint")
