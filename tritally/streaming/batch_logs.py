"""Logs with one row for every batch of an item stream. Batches must come whole and in order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tritally.functions.numeric import wide_product
from tritally.operators.frequencies import drop_null_items
from tritally.storage.store import Commit
from tritally.streaming.job import (
    StreamJob,
    append_to_log,
    select_existing_columns,
    with_running_counts,
)


class BatchSizeLog(StreamJob):
    """Log ``n_items`` and the running total ``n_so_far`` for each non-empty batch."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_existing_columns(drop_null_items(stream), "batch_id")

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        sizes_df = batch_df.groupBy("batch_id").agg(F.count("*").alias("n_items"))
        append_to_log(commit, sizes_df, n_so_far="n_items")

    def log(self) -> DataFrame:
        return self.store.read(
            "log", "batch_id bigint, n_items bigint, n_so_far bigint"
        )


class SecondMomentLog(StreamJob):
    """Log the cumulative ``n_items``, ``n_distinct`` and exact ``f2`` after each batch.

    Updates are incremental and touch only the items in the micro-batch: increasing a frequency
    ``f`` by ``d`` adds ``d * (2f + d)`` to the second moment.
    """

    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        items_df = select_existing_columns(drop_null_items(stream), "batch_id", "item")
        return with_running_counts(items_df, ["item"])

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        counts_df = batch_df.groupBy("item", "batch_id").agg(
            F.count_if(F.col("n_so_far").isNull()).alias("freq"),
            F.max("n_so_far").alias("n_so_far"),
        )
        # There is one row per item and batch. An item's count before a batch is its latest count
        # minus its occurrences from that batch onward.
        item_window = Window.partitionBy("item")
        suffix_sum = F.sum("freq").over(item_window.orderBy(F.desc("batch_id")))
        deltas_df = (
            counts_df.withColumn(
                "before", F.max("n_so_far").over(item_window) - suffix_sum
            )
            .where(F.col("freq") > 0)
            .groupBy("batch_id")
            .agg(
                F.sum("freq").alias("added_items"),
                F.count_if(F.col("before") == 0).alias("added_distinct"),
                F.sum(wide_product("freq", 2 * F.col("before") + F.col("freq"))).alias(
                    "added_f2"
                ),
            )
        )
        append_to_log(
            commit,
            deltas_df,
            n_items="added_items",
            n_distinct="added_distinct",
            f2="added_f2",
        )

    def log(self) -> DataFrame:
        schema = "batch_id bigint, n_items bigint, n_distinct bigint, f2 decimal(38,0)"
        return self.store.read("log", schema).select(
            "batch_id", "n_items", "n_distinct", "f2"
        )
