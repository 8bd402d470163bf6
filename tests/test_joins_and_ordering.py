"""Tests for skew-safe joins, sharded running totals and top-K queries."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    get_executed_plan,
    frame,
    sorted_rows,
    session_settings,
)
from tritally import settings
from tritally.operators.joins import (
    SampledHotKeys,
    self_join_within_groups,
    skew_safe_join,
)
from tritally.operators.ordering import (
    RowOrder,
    is_in_later_half,
    add_row_positions,
    get_top_k_rows,
)


@pytest.mark.usefixtures("shuffled_joins")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    keys = [1] * 40 + [2] * 30 + [None] * 30 + [3, 4, 5]
    facts_df = frame(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "key bigint, fact bigint"
    )
    lookup_df = frame(
        spark, [(1, 10), (1, 11), (3, 30), (9, 90), (None, 0)], "key bigint, x bigint"
    )
    joined_df = skew_safe_join(facts_df, lookup_df, ["key"], how, table_rows=5)
    assert "_salt" in get_executed_plan(joined_df)
    assert_rows(joined_df, sorted_rows(facts_df.join(lookup_df, "key", how)))


@pytest.mark.usefixtures("shuffled_joins")
@pytest.mark.parametrize("hot_key", [0, None])
def test_identical_hot_key_rows_are_spread_across_partitions(spark, hot_key):
    key = (
        F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id")).alias("key")
    )
    facts_df = spark.range(40_000, numPartitions=64).select(key)
    lookup_df = spark.range(40_000).select(
        F.col("id").alias("key"), F.lit(1).alias("x")
    )
    joined_df = skew_safe_join(facts_df, lookup_df, ["key"], "left", table_rows=40_000)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            size
            for _, size in sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 40_000 / 3


def test_lookup_table_is_broadcast_only_within_limit(spark):
    facts_df = spark.range(100)
    lookup_df = spark.range(10).withColumn("x", F.col("id") * 2)
    with session_settings(spark, {settings.MAX_BROADCAST_VALUES: 20}):
        joined_dfs = (
            skew_safe_join(facts_df, lookup_df, ["id"], table_rows=size)
            for size in (10, 11, 99)
        )
        plans = [get_executed_plan(joined_df) for joined_df in joined_dfs]
    assert "BroadcastHashJoin" in plans[0]
    assert "ShuffledHashJoin" in plans[1]
    assert "SortMergeJoin" in plans[2]


def test_duplicate_join_keys_use_spillable_sort_merge_join(spark):
    facts_df = spark.range(100)
    lookup_df = spark.range(30).select((F.col("id") % 2).alias("id"))
    with session_settings(spark, {settings.MAX_BROADCAST_VALUES: 20}):
        joined_df = skew_safe_join(
            facts_df, lookup_df, ["id"], table_rows=30, unique_keys=False
        )
        assert "SortMergeJoin" in get_executed_plan(joined_df)


def test_large_group_self_join_emits_each_pair_once_across_partitions(spark):
    df = spark.range(3003).withColumn("g", F.col("id") < 3000)
    pairs_df = self_join_within_groups(df, ["g"], "id").selectExpr(
        "abs(id - other_id) AS gap"
    )
    partition_stats = sorted_rows(
        pairs_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("gap"))
    )
    _, sizes, gaps = zip(*partition_stats)
    assert (sum(sizes), sum(gaps)) == (math.comb(3000, 2) + 3, math.comb(3001, 3) + 4)
    assert max(sizes) < sum(sizes) / 3


def test_large_group_is_numbered_across_range_partitions(spark):
    df = spark.range(1000).withColumn("g", F.col("id") < 990)
    expected = [(n, n < 990, (989 if n < 990 else 999) - n) for n in range(1000)]
    assert_rows(add_row_positions(df, ["g"], [F.desc("id")]), expected)


def test_only_keys_above_partition_share_threshold_are_hot(spark):
    uniform_df = spark.range(300_000).select((F.col("id") % 1000).alias("key"))
    assert SampledHotKeys(uniform_df).table is None
    skewed_df = uniform_df.union(spark.range(150_000).select(F.lit(-1)))
    assert [key for key, _ in sorted_rows(SampledHotKeys(skewed_df).table)] == [-1]


def test_hot_key_scan_is_skipped_when_upper_bound_is_below_threshold(spark):
    min_rows = settings.get_min_hot_key_rows(spark)
    fail_on_scan_df = spark.range(9).select(
        F.raise_error("scanned").cast("long").alias("key")
    )
    assert SampledHotKeys(fail_on_scan_df, largest=min_rows - 1).table is None
    single_key_df = spark.range(10 * min_rows).select(F.lit(7).alias("key"))
    assert [
        key
        for key, _ in sorted_rows(
            SampledHotKeys(single_key_df, largest=10 * min_rows).table
        )
    ] == [7]


@pytest.mark.parametrize("sharded", [True, False])
def test_running_sum_and_max_span_shards_and_reset_per_group(spark, sharded):
    values = {group: [(n * 37 + group) % 11 for n in range(30)] for group in (1, 2)}
    rows = [
        (group, n - 15, x) for group, xs in values.items() for n, x in enumerate(xs)
    ]
    df = frame(spark, rows, "g bigint, n bigint, x bigint").repartition(5)
    order = RowOrder(["n"], F.shiftright("n", 2) if sharded else None, by=["g"])
    result_df = order.max_before(order.sum_before(df, total="x"), largest="x")
    expected = [
        (group, n - 15, x, sum(xs[:n]), max(xs[:n], default=None))
        for group, xs in values.items()
        for n, x in enumerate(xs)
    ]
    assert_rows(result_df, expected)


@pytest.mark.parametrize("k", [1, 4, 2000])
def test_top_k_breaks_ties_by_smaller_key(spark, k):
    rows = [
        (group, key, key % 3) for group, key in itertools.product([1, 2], range(-9, 10))
    ]
    df = frame(spark, rows, "g bigint, key bigint, size bigint")
    ranking = sorted(range(-9, 10), key=lambda key: (-(key % 3), key))[:k]
    expected = [
        (rank, group, key, key % 3)
        for group in (1, 2)
        for rank, key in enumerate(ranking, 1)
    ]
    assert_rows(
        get_top_k_rows(df, k, measure="size", tie_breaker="key", by=["g"]), expected
    )


@pytest.mark.parametrize(
    ("batch_ids", "later"),
    [([], []), ([5], [5]), ([1, 1, 1, 2], [2]), ([-(2**40), 3, 2**60], [3, 2**60])],
)
def test_batch_split_rounds_earlier_half_down(spark, batch_ids, later):
    df = frame(spark, [(batch_id,) for batch_id in batch_ids], "batch_id bigint")
    assert_rows(df.where(is_in_later_half(df)), [(batch_id,) for batch_id in later])


def test_batch_split_handles_more_batches_than_fit_in_one_window(spark):
    df = spark.range(-100_000, 100_001).toDF("batch_id")
    assert RowOrder.of_batches(df.count()).shard is not None
    assert_rows(df.where(is_in_later_half(df)).agg(F.min("batch_id")), [(0,)])
