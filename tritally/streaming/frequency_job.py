"""Streaming jobs that consume text lines up to a threshold, including the frequency sketch job."""

import math
from abc import abstractmethod
from dataclasses import asdict
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.arguments import ItemRange, require_positive
from tritally.functions.hashing import DEFAULT_PRIME
from tritally.functions.numeric import total
from tritally.operators.frequencies import (
    COUNT_SCHEMA,
    merge_counts,
    drop_null_items,
    top_items,
)
from tritally.operators.ordering import RowOrder
from tritally.operators.sketch_accuracy import accuracy, estimate_f2_from_cells
from tritally.operators.sketches import CELL_SCHEMA, Sketch, SketchSpec, merge_sketches
from tritally.sources.item_text import parse_tokens
from tritally.sources.streams import StreamSource
from tritally.storage.scratch import ScratchTable, materialize, scratch_scope
from tritally.storage.store import Commit, Store
from tritally.streaming.job import (
    StreamJob,
    batch_bound_aggregates,
    require_batch_order,
)
from tritally.threads import run_concurrently

DEFAULT_THRESHOLD = 10_000_000
# Largest K for which the ``top_items`` table is written.
MAX_LISTED_ITEMS = 20
_ESTIMATED_ITEMS_PER_PACKED_LINE = 32


def _merge_batch_sizes(sizes: DataFrame) -> DataFrame:
    return sizes.groupBy("batch_id").agg(
        *(total(x).alias(x) for x in ("n_items", "n_kept"))
    )


class ThresholdJob(StreamJob):
    """A job that accepts whole batches until the total item count reaches ``threshold``.

    Out-of-range items also count towards the threshold, and the last batch may exceed it. The job
    then stays finished, even after a restart. Invalid tokens from accepted batches are written to
    the ``quarantine`` table and batch sizes to ``batch_sizes``, in the same commit as the counts.
    Without a threshold, batches may arrive in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        item_range: ItemRange,
        threshold: int | None = DEFAULT_THRESHOLD,
        packed: bool = False,
        **parameters: Any,
    ) -> None:
        if threshold is not None:
            require_positive(threshold=threshold)
        parameters |= {
            "item_range": asdict(item_range),
            "threshold": threshold,
            "packed": packed,
        }
        super().__init__(spark, state_dir, **parameters)
        self._range = item_range
        self._threshold = threshold
        self._packed = packed

    @abstractmethod
    def absorb(self, counts: DataFrame, commit: Commit) -> None:
        """Process the ``batch_id, item, freq`` counts of the accepted in-range items."""

    @property
    def n_total(self) -> int:
        """The number of items accepted so far."""
        return self.store.values.get("n_total", 0)

    def demand(self) -> float:
        """Estimate the lines needed to reach the threshold.

        Uses the lines-per-item ratio observed so far, plus a small margin for invalid lines.
        """
        if self._threshold is None:
            return math.inf
        prior_items = _ESTIMATED_ITEMS_PER_PACKED_LINE if self._packed else 1
        lines_per_item = (self.store.values.get("n_lines", 0) + 1) / (
            self.n_total + prior_items
        )
        return math.ceil(1.05 * lines_per_item * max(self._threshold - self.n_total, 0))

    def log(self) -> DataFrame:
        """Return ``n_items`` and running item totals for each accepted batch that has items."""
        raw_df = self.store.read(
            "batch_sizes", "batch_id bigint, n_items bigint, n_kept bigint"
        )
        sizes = materialize(_merge_batch_sizes(raw_df))
        cumulative_df = RowOrder.of_batches(sizes.n_rows).sum_before(
            sizes.rows, items_before="n_items", kept_before="n_kept"
        )
        n_total = F.col("items_before") + F.col("n_items")
        return cumulative_df.select(
            F.lit(self.store.values.get("source")).cast("string").alias("source"),
            "batch_id",
            "n_items",
            n_total.alias("n_total"),
            (F.col("kept_before") + F.col("n_kept")).alias("n_in_range"),
            (n_total >= (self._threshold or math.inf)).alias("threshold_reached"),
        )

    def update(self, rows: DataFrame, commit: Commit) -> None:
        counts = self._count(parse_tokens(rows, self._packed))
        if self._threshold is not None:
            require_batch_order(commit, counts.stats)
        is_accepted, n_accepted = self._admit(counts)
        commit.add("n_total", n_accepted)
        commit.add("n_lines", counts.stats["n_lines"])

        accepted_df = counts.rows.where(is_accepted)
        invalid_df = accepted_df.where("is_bad").withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "freq"))
        )
        invalid_tokens = invalid_df.drop("item", "is_bad", "freq", "n_lines", "copy")
        valid_df = accepted_df.where(~F.col("is_bad")).select(
            "batch_id", "item", "freq"
        )
        n_in_range = F.when(F.col("item").isNotNull(), F.col("freq"))
        sizes = valid_df.withColumns({"n_items": F.col("freq"), "n_kept": n_in_range})
        run_concurrently(
            rows.sparkSession,
            lambda: self.absorb(drop_null_items(valid_df), commit),
            lambda: commit.upsert("batch_sizes", sizes, _merge_batch_sizes),
            lambda: commit.append("quarantine", invalid_tokens),
        )

    def _count(self, tokens: DataFrame) -> ScratchTable:
        """Aggregate and materialize a micro-batch's tokens so its lines are parsed only once.

        In-range items are counted per batch, and out-of-range items are grouped under a null
        ``item``. Invalid tokens keep their text and position, so each forms its own group.
        """
        is_invalid = F.col("item").isNull()
        group_keys = {
            name: F.when(is_invalid, F.col(name)) for name in tokens.columns
        } | {
            "batch_id": F.col("batch_id"),
            "item": F.when(self._range.contains(), F.col("item")),
            "is_bad": is_invalid,
        }
        n_lines = (
            F.count_if(F.col("token_index") == 0) if self._packed else F.count("*")
        )
        grouped = tokens.groupBy(*(key.alias(name) for name, key in group_keys.items()))
        return materialize(
            grouped.agg(F.count("*").alias("freq"), n_lines.alias("n_lines")),
            n_items=total(F.when(~F.col("is_bad"), F.col("freq"))),
            n_lines=total("n_lines"),
            **batch_bound_aggregates(),
        )

    def _admit(self, counts: ScratchTable) -> tuple[Column, int]:
        """Return a predicate for the accepted batches in ``counts``, and their item count."""
        n_items = counts.stats["n_items"]
        if self._threshold is None or self.n_total + n_items < self._threshold:
            return F.lit(True), n_items
        sizes = materialize(
            merge_counts(counts.rows.where(~F.col("is_bad"))["batch_id", "freq"])
        )
        cumulative_df = RowOrder.of_batches(sizes.n_rows).sum_before(
            sizes.rows, ahead="freq"
        )
        accepted_df = cumulative_df.where(
            F.col("ahead") < self._threshold - self.n_total
        )
        last_batch_id, n_accepted = accepted_df.agg(
            F.max("batch_id"), F.sum("freq")
        ).first()
        return F.col("batch_id") <= last_batch_id, n_accepted


class BatchHistograms(ThresholdJob):
    """Store the histogram of each accepted batch."""

    def absorb(self, counts: DataFrame, commit: Commit) -> None:
        commit.append("histograms", counts)

    def histograms(self) -> DataFrame:
        return self.store.read("histograms", f"batch_id bigint, {COUNT_SCHEMA}")


class FrequencyJob(ThresholdJob):
    """Keep a stream's item count, exact histogram and sketch in sync, and report the accuracy."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        spec: SketchSpec,
        item_range: ItemRange,
        threshold: int | None = DEFAULT_THRESHOLD,
        packed: bool = False,
    ) -> None:
        super().__init__(
            spark, state_dir, item_range, threshold, packed, sketch=spec.to_json()
        )
        self._spec = spec

    def absorb(self, counts: DataFrame, commit: Commit) -> None:
        new_counts = commit.upsert("histogram", counts.drop("batch_id"), merge_counts)
        merged_sketch = merge_sketches(
            Sketch.build(new_counts.rows, self._spec), self.sketch()
        )
        commit.replace("sketch", merged_sketch.cells)

    def histogram(self) -> DataFrame:
        return merge_counts(self.store.read("histogram", COUNT_SCHEMA))

    def sketch(self) -> Sketch:
        return Sketch(self._spec, self.store.read("sketch", CELL_SCHEMA))

    @scratch_scope()
    def write_report(self, k: int, source: str | None = None) -> Store:
        """Write the single-row ``report`` table and, for a small ``k``, the ``top_items`` table.

        ``source`` is recorded in the report and defaults to the source of the last micro-batch.
        """
        require_positive(k=k)
        freqs = materialize(self.histogram(), n_in_range=total("freq"))
        sketch = self.sketch()
        metadata = {
            "depth": self._spec.depth,
            "width": self._spec.width,
            "range_left": self._range.left,
            "range_right": self._range.right,
            "k": k,
            "threshold": self._threshold,
            "n_total": self.n_total,
            "n_in_range": freqs.stats["n_in_range"],
            "n_distinct": freqs.n_rows,
        }
        f2_column = "f2_row_median" if self._spec.is_signed else "f2_cell_sum"
        report = accuracy(freqs.rows, sketch, k).select(
            F.lit(source or self.store.values.get("source"))
            .cast("string")
            .alias("source"),
            *(
                F.lit(value).cast("long").alias(name)
                for name, value in metadata.items()
            ),
            "*",
            estimate_f2_from_cells(sketch).select(f2_column).scalar().alias(f2_column),
        )

        def write_top_items() -> None:
            if k <= MAX_LISTED_ITEMS:
                commit.replace(
                    "top_items", sketch.with_estimate(top_items(freqs.rows, k))
                )
            else:
                commit.retire("top_items")

        with self.store.commit() as commit:
            run_concurrently(
                report.sparkSession,
                lambda: commit.replace("report", report),
                write_top_items,
            )
        return self.store


def run_count_sketch_job(
    source: StreamSource,
    state_dir: str,
    *,
    depth: int,
    width: int,
    left: int,
    right: int,
    k: int,
    threshold: int | None = DEFAULT_THRESHOLD,
    seed: int | None = None,
    prime: int = DEFAULT_PRIME,
    keep_commits: int | None = None,
) -> Store:
    """Build a Count Sketch from lines of one integer each, then write the report."""
    require_positive(k=k)
    spec = SketchSpec.count_sketch(depth, width, seed, prime)
    item_range = ItemRange(left, right)
    job = FrequencyJob(source.rows.sparkSession, state_dir, spec, item_range, threshold)
    return job.run(source, keep_commits).write_report(k, source.name)


def run_count_min_job(
    source: StreamSource,
    state_dir: str,
    *,
    depth: int,
    width: int,
    left: int,
    right: int,
    k: int,
    threshold: int | None = None,
    seed: int | None = None,
    prime: int = DEFAULT_PRIME,
    keep_commits: int | None = None,
) -> Store:
    """Build a Count-Min sketch from lines of space-separated integers, then write the report."""
    require_positive(k=k)
    spec = SketchSpec.count_min(depth, width, seed, prime)
    item_range = ItemRange(left, right)
    spark = source.rows.sparkSession
    job = FrequencyJob(spark, state_dir, spec, item_range, threshold, packed=True)
    return job.run(source, keep_commits).write_report(k, source.name)
