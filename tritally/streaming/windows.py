"""Item counts over event-time windows on ``sent_at``, aligned to the Unix epoch.

Neither job uses Spark's watermark, which silently drops late rows and advances only between
micro-batches. Using it would make results depend on micro-batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.arguments import require_positive
from tritally.functions.numeric import total
from tritally.operators.frequencies import COUNT_SCHEMA, to_unit_counts, merge_counts
from tritally.operators.joins import skew_safe_join, union_by_name
from tritally.operators.ordering import RowOrder
from tritally.storage.scratch import materialize
from tritally.storage.store import Commit
from tritally.streaming.job import (
    StreamJob,
    batch_bound_aggregates,
    require_batch_order,
)

_WINDOW_COUNT_SCHEMA = f"window_start timestamp, {COUNT_SCHEMA}"
_MICROS_PER_SECOND = 1_000_000


def _assign_windows(stream: DataFrame, window_seconds: int) -> DataFrame:
    """Drop rows with a null ``item`` or ``sent_at`` and add the tumbling ``window_start``."""
    window_start = F.window("sent_at", f"{window_seconds} seconds")["start"]
    return stream.dropna(subset=["item", "sent_at"]).withColumn(
        "window_start", window_start
    )


class WindowedHistogram(StreamJob):
    """Maintain exact per-window histograms, counting rows regardless of how late they arrive.

    Counts are stored once per pane of ``pane_seconds``, grouped by the integer columns in ``by``.
    Longer sliding windows are aggregated from the panes, so their overlap needs no extra state.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        pane_seconds: int,
        by: Sequence[str] = (),
    ) -> None:
        require_positive(pane_seconds=pane_seconds)
        super().__init__(spark, state_dir, pane_seconds=pane_seconds, by=by)
        self._pane_seconds = pane_seconds
        self._by = list(by)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _assign_windows(stream, self._pane_seconds).select(
            *self._by, "window_start", "item"
        )

    def update(self, df: DataFrame, commit: Commit) -> None:
        counts_df = to_unit_counts(df.select(*self._by, "window_start", "item"))
        commit.upsert("panes", counts_df, merge_counts)

    def histograms(self, panes: int = 1) -> DataFrame:
        """Return ``window_start, item, freq`` for windows of ``panes`` panes, sliding by one."""
        require_positive(panes=panes)
        group_schema = "".join(f"{name} bigint, " for name in self._by)
        panes_df = self.store.read("panes", group_schema + _WINDOW_COUNT_SCHEMA)
        duration = f"{panes * self._pane_seconds} seconds"
        slide = f"{self._pane_seconds} seconds"
        window_start = F.window("window_start", duration, slide)["start"]
        return merge_counts(panes_df.withColumn("window_start", window_start))


def _aggregate_window_totals(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("window_start").agg(
        F.sum("freq").alias("n_on_time"), F.count("*").alias("n_distinct")
    )


class GracePeriodWindows(StreamJob):
    """Close each window after a grace period and route late rows to a separate table.

    A window closes after the first batch with an event time at least ``grace_seconds`` past the
    window's end. Its totals are then appended to ``closed_windows`` and its histogram is evicted,
    so state is kept only for open windows. Late rows are appended to ``late_rows``. Batches must
    arrive complete and in order.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        window_seconds: int,
        grace_seconds: int,
    ) -> None:
        require_positive(window_seconds=window_seconds)
        if grace_seconds < 0:
            raise ValueError(
                f"grace_seconds must not be negative, but is {grace_seconds}"
            )
        super().__init__(
            spark, state_dir, window_seconds=window_seconds, grace_seconds=grace_seconds
        )
        self._window_seconds = window_seconds
        self._open_micros = (window_seconds + grace_seconds) * _MICROS_PER_SECOND

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _assign_windows(stream, self._window_seconds)

    def update(self, df: DataFrame, commit: Commit) -> None:
        # "clock" is the maximum event time seen so far, in microseconds.
        prev_clock = F.lit(commit.values.get("clock")).cast("long")
        max_event_time = F.greatest(F.max(F.unix_micros("sent_at")), prev_clock).alias(
            "latest"
        )
        batches = materialize(
            df.groupBy("batch_id").agg(max_event_time),
            clock=F.max("latest"),
            **batch_bound_aggregates(),
        )
        if not batches.n_rows:
            return
        require_batch_order(commit, batches.stats)
        commit.values["clock"] = batches.stats["clock"]

        clocks_df = RowOrder.of_batches(batches.n_rows).max_before(
            batches.rows, clock="latest"
        )
        clocks_df = clocks_df.select(
            "batch_id", F.greatest("clock", prev_clock).alias("clock")
        )
        joined_df = skew_safe_join(
            df, clocks_df, ["batch_id"], table_rows=batches.n_rows
        )
        is_late = self._is_closed_at(F.col("clock"))
        commit.append("late_rows", joined_df.where(is_late).select(*df.columns))

        on_time_df = to_unit_counts(
            joined_df.where(~is_late).select("window_start", "item")
        )
        counts_df = materialize(
            merge_counts(on_time_df.unionByName(self._open_counts()))
        ).rows
        is_closed = self._is_closed_at(F.lit(batches.stats["clock"]))
        commit.append(
            "closed_windows", _aggregate_window_totals(counts_df.where(is_closed))
        )
        commit.replace("open_counts", counts_df.where(~is_closed))

    def late_rows(self) -> DataFrame:
        return self.store.read("late_rows", "window_start timestamp")

    def windows(self) -> DataFrame:
        """Return ``n_on_time``, ``n_late`` and on-time ``n_distinct`` per open or closed window."""
        return (
            union_by_name(
                _aggregate_window_totals(self._open_counts()),
                self.store.read("closed_windows", "window_start timestamp"),
                self.late_rows().select("window_start", F.lit(1).alias("n_late")),
            )
            .groupBy("window_start")
            .agg(
                *(
                    total(name).alias(name)
                    for name in ("n_on_time", "n_late", "n_distinct")
                )
            )
        )

    def _open_counts(self) -> DataFrame:
        return self.store.read("open_counts", _WINDOW_COUNT_SCHEMA)

    def _is_closed_at(self, clock: Column) -> Column:
        closing_time = F.unix_micros("window_start") + self._open_micros
        return F.coalesce(clock >= closing_time, F.lit(False))
