"""Running aggregates and top-K queries that avoid sorting an entire group in a single task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tritally import settings
from tritally.arguments import require_positive
from tritally.storage.scratch import materialize

# Running totals over batches use 2 ** 16 ids per shard: 18 hours of one-second batches.
_BATCH_SHARD_BITS = 16


@dataclass(frozen=True)
class RowOrder:
    """Row ordering within each ``by`` group: first by ``shard``, then by ``keys``.

    Each shard is aggregated independently, and only one partial aggregate per shard is merged
    across shards. This requires two scans of the input. Without a ``shard``, each group is a single
    window partition, so omit it only for groups that are known to be small.
    """

    keys: Sequence[Column | str]
    shard: Column | None = None
    by: Sequence[str] = ()

    @classmethod
    def of_batches(cls, n_batches: int) -> "RowOrder":
        """Return the ordering for a table with one row for each of ``n_batches`` batch ids."""
        if n_batches <= 2**_BATCH_SHARD_BITS:
            return cls(["batch_id"])
        return cls(["batch_id"], F.shiftright("batch_id", _BATCH_SHARD_BITS))

    def sum_before(self, rows: DataFrame, **values: Column | str) -> DataFrame:
        """Add a column for each of ``values`` with its sum over the preceding rows, or 0."""

        def null_safe_add(left: Column, right: Column) -> Column:
            return F.coalesce(left + right, left, right)

        return self._fold_earlier(rows, values, F.sum, null_safe_add).fillna(
            0, list(values)
        )

    def max_before(self, rows: DataFrame, **values: Column | str) -> DataFrame:
        """Add a column for each of ``values`` with its maximum over the preceding rows, or null."""
        return self._fold_earlier(rows, values, F.max, F.greatest)

    def _fold_earlier(
        self,
        rows: DataFrame,
        values: Mapping[str, Column | str],
        agg_fn: Callable[[Column | str], Column],
        merge_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        def agg_preceding(
            value: Column | str, partition_cols: Sequence[str], order_cols: Sequence
        ) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
            return agg_fn(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

        if self.shard is None:
            return rows.withColumns(
                {
                    name: agg_preceding(value, self.by, self.keys)
                    for name, value in values.items()
                }
            )

        shard_keys = ["_shard", *self.by]
        sharded_df = rows.withColumn("_shard", self.shard)
        shard_offsets_df = (
            sharded_df.groupBy(*shard_keys)
            .agg(*(agg_fn(value).alias(name) for name, value in values.items()))
            .select(
                *shard_keys,
                *(agg_preceding(x, self.by, ["_shard"]).alias(f"_{x}") for x in values),
            )
        )
        running_cols = (
            merge_fn(
                F.col(f"_{name}"), agg_preceding(value, shard_keys, self.keys)
            ).alias(name)
            for name, value in values.items()
        )
        return sharded_df.join(
            shard_offsets_df.hint("shuffle_hash"), shard_keys
        ).select(*rows.columns, *running_cols)


def add_row_positions(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group. Groups may be of any size.

    The shards are range partitions. Spark samples their boundaries, so the partition ids are
    materialized with the rows to keep them stable.
    """
    partitioned_df = rows.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    row_order = RowOrder(order, F.col("_range"), by)
    return row_order.sum_before(
        materialize(partitioned_df).rows, position=F.lit(1)
    ).drop("_range")


def is_in_later_half(rows: DataFrame) -> Column:
    """Return a predicate that excludes the lower half (rounded down) of the distinct batch ids.

    The boundary is computed eagerly so that scans can skip the files of the lower half.
    """
    batch_ids = materialize(rows.select("batch_id").distinct())
    ranked_df = RowOrder.of_batches(batch_ids.n_rows).sum_before(
        batch_ids.rows, position=F.lit(1)
    )
    boundary = F.min(
        F.when(F.col("position") == batch_ids.n_rows // 2, F.col("batch_id"))
    )
    return F.col("batch_id") >= F.lit(ranked_df.agg(boundary).first()[0]).cast("long")


def get_top_k_rows(
    rows: DataFrame, k: int, *, measure: str, tie_breaker: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group by ``measure``, with a one-based rank in ``place``.

    Ties are broken by ascending ``tie_breaker``, which must be unique within a group.
    """
    require_positive(k=k)
    order_cols = [F.desc(measure), F.asc(tie_breaker)]

    def keep_top_k(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return candidates_df.select(rank.alias("place"), *rows.columns).where(
            F.col("place") <= k
        )

    if not by:
        return keep_top_k(rows.orderBy(*order_cols).limit(k))
    salt = F.pmod(
        F.xxhash64(tie_breaker),
        F.lit(settings.get_shuffle_partitions(rows.sparkSession)),
    )
    return keep_top_k(keep_top_k(rows, *by, salt), *by)
