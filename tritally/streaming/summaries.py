"""Fixed-size summaries of an item stream."""

import math
from collections.abc import Iterator
from dataclasses import asdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.arguments import ALL_ITEMS, ItemRange, require_positive
from tritally.functions.numeric import total
from tritally.operators.frequencies import (
    COUNT_SCHEMA,
    filter_items_in_range,
    merge_counts,
    drop_null_items,
)
from tritally.operators.sketches import CELL_SCHEMA, Sketch, SketchSpec
from tritally.storage.scratch import materialize
from tritally.storage.store import Commit
from tritally.streaming.job import StreamJob


class RunningSketch(StreamJob):
    """Maintain a Count Sketch or Count-Min sketch of the items in range as a streaming aggregate.

    The state has at most ``depth * width`` rows. It is written to the store after every
    micro-batch, together with its hash parameters.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        spec: SketchSpec,
        item_range: ItemRange = ALL_ITEMS,
    ) -> None:
        super().__init__(
            spark, state_dir, sketch=spec.to_json(), item_range=asdict(item_range)
        )
        self._spec = spec
        self._range = item_range

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            self._spec.with_cells(filter_items_in_range(stream, self._range), "item")
            .groupBy("row_id", "bucket")
            .agg(F.sum("sign").alias("counter"))
        )

    def update(self, df: DataFrame, commit: Commit) -> None:
        commit.replace("sketch", df)

    def sketch(self) -> Sketch:
        return Sketch(self._spec, self.store.read("sketch", CELL_SCHEMA))


def summarize_tasks(items_df: DataFrame, capacity: int) -> DataFrame:
    """Compute a Misra-Gries summary of each partition.

    Each task emits at most ``capacity`` counters (``item, freq``) and one statistics row with a
    null item. That row holds the number of items read (``n_items``) and the maximum undercount of
    any counter (``shortfall``). No shuffle is needed, and a task keeps only its counters and one
    Arrow batch in memory.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        items = freqs = np.empty(0, np.int64)
        n_items = max_undercount = 0
        for batch in batches:
            n_items += len(batch)
            merged, counts = np.unique(
                np.concatenate([items, batch["item"]]), return_counts=True
            )
            counts[np.searchsorted(merged, items)] += freqs - 1
            cutoff = (
                int(np.sort(counts)[-capacity - 1]) if len(counts) > capacity else 0
            )
            items = merged[counts > cutoff]
            freqs = counts[counts > cutoff] - cutoff
            max_undercount += cutoff
        zeros = [0] * len(items)
        yield pa.record_batch(
            {
                "item": pa.array([None, *items], pa.int64()),
                "freq": [0, *freqs],
                "n_items": [n_items, *zeros],
                "shortfall": [max_undercount, *zeros],
            }
        )

    df = drop_null_items(items_df).select(F.col("item").cast("long"))
    return df.mapInArrow(
        summarize_partition, f"{COUNT_SCHEMA}, n_items bigint, shortfall bigint"
    )


class FrequentItems(StreamJob):
    """Find the frequent items with at most ``capacity`` counters.

    Whenever there are too many counters, all are lowered by the first one that does not fit, and
    those at zero go. Each task does so with its own items, and the job does so again with the sum
    of the tasks' counters and its stored ones. No counter falls short of the truth by more than
    ``n_total / (capacity + 1)``, and since nothing is hashed, no items can collide. See Agarwal and
    others, "Mergeable summaries", 2012, on the summary of Misra and Gries.
    """

    def __init__(self, spark: SparkSession, state_dir: str, capacity: int) -> None:
        require_positive(capacity=capacity)
        super().__init__(spark, state_dir, capacity=capacity)
        self._capacity = capacity

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_null_items(stream).select("item")

    def update(self, df: DataFrame, commit: Commit) -> None:
        summaries = materialize(
            summarize_tasks(df, self._capacity),
            n_items=total("n_items"),
            shortfall=total("shortfall"),
        )
        task_counters_df = drop_null_items(summaries.rows).select("item", "freq")
        merged_df = merge_counts(self.counters().unionByName(task_counters_df))
        top_counts_df = merged_df.orderBy(F.desc("freq")).limit(self._capacity + 1)
        top_k = materialize(top_counts_df, smallest=F.min("freq"))
        cutoff = top_k.stats["smallest"] if top_k.n_rows > self._capacity else 0
        pruned_df = top_k.rows.withColumn("freq", F.col("freq") - cutoff).where(
            F.col("freq") > 0
        )
        commit.replace("counters", pruned_df)
        commit.add("max_shortfall", summaries.stats["shortfall"] + cutoff)
        commit.add("n_total", summaries.stats["n_items"])

    def counters(self) -> DataFrame:
        return self.store.read("counters", COUNT_SCHEMA)

    def above(self, share: float) -> DataFrame:
        """Return ``item, estimate, n_total`` for items whose share may be at least ``share``.

        There are no false negatives, and false positives are within the error bound of ``share``.
        """
        if not 1 / (self._capacity + 1) < share <= 1:
            raise ValueError(
                f"{self._capacity} counters cannot resolve a share of {share}"
            )
        n_total = self.store.values.get("n_total", 0)
        max_undercount = self.store.values.get("max_shortfall", 0)
        min_freq = math.ceil(Fraction(str(share)) * n_total)
        return (
            self.counters()
            .where(F.col("freq") + max_undercount >= min_freq)
            .select(
                "item",
                F.col("freq").alias("estimate"),
                F.lit(n_total).cast("long").alias("n_total"),
            )
        )
