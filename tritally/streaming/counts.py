"""Exact cumulative counts over an item stream, independent of arrival order."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.arguments import ALL_ITEMS, ItemRange
from tritally.functions.numeric import total
from tritally.operators.frequencies import (
    COUNT_SCHEMA,
    to_unit_counts,
    filter_items_in_range,
    merge_counts,
    drop_null_items,
)
from tritally.storage.store import Commit
from tritally.streaming.job import StreamJob, with_running_counts


class RunningCounts(StreamJob):
    """Publish the stream's ``n_total`` and ``n_in_range`` after every micro-batch."""

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, state_dir: str, item_range: ItemRange
    ) -> None:
        super().__init__(spark, state_dir, item_range=asdict(item_range))
        self._range = item_range

    def prepare(self, stream: DataFrame) -> DataFrame:
        n_in_range = F.count_if(self._range.contains())
        return stream.agg(
            F.count("item").alias("n_total"), n_in_range.alias("n_in_range")
        )

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        commit.replace("counts", batch_df)

    def counts(self) -> DataFrame:
        """Return the counts as a single row, with zeros before the first commit."""
        stored_df = self.store.read("counts", "n_total bigint, n_in_range bigint")
        return stored_df.agg(*(total(name).alias(name) for name in stored_df.columns))


class RunningHistogram(StreamJob):
    """Upsert every micro-batch into the exact histogram of the items in range."""

    def __init__(
        self, spark: SparkSession, state_dir: str, item_range: ItemRange = ALL_ITEMS
    ) -> None:
        super().__init__(spark, state_dir, item_range=asdict(item_range))
        self._range = item_range

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_items_in_range(stream, self._range).select("item")

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        commit.upsert(
            "histogram", to_unit_counts(batch_df.select("item")), merge_counts
        )

    def histogram(self) -> DataFrame:
        return merge_counts(self.store.read("histogram", COUNT_SCHEMA))


def _merge_message_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("item").agg(
        total("freq").alias("freq"), total("n_rows").alias("n_rows")
    )


class DeduplicatedHistogram(StreamJob):
    """Count each message once, regardless of how often or how late it is redelivered.

    Messages are deduplicated on ``message_id`` and ``item``. Keys never expire, but they are kept
    in Spark's state store, so each micro-batch looks up only its own keys.
    """

    output_mode = "update"
    _MESSAGE = ("message_id", "item")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_running_counts(
            drop_null_items(stream).select(*self._MESSAGE), self._MESSAGE
        )

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        n_rows = F.count_if(F.col("n_so_far").isNull())
        is_new = F.max("n_so_far") == n_rows
        counts_df = batch_df.groupBy(*self._MESSAGE).agg(
            is_new.cast("long").alias("freq"), n_rows.alias("n_rows")
        )
        commit.upsert("histogram", counts_df, _merge_message_counts)

    def histogram(self) -> DataFrame:
        """Return per-item counts of distinct messages (``freq``) and duplicates (``n_redelivered``)."""
        df = self.store.read("histogram", f"{COUNT_SCHEMA}, n_rows bigint")
        n_duplicates = F.col("n_rows") - F.col("freq")
        return _merge_message_counts(df).select(
            "item", "freq", n_duplicates.alias("n_redelivered")
        )
