"""Joins that keep partitions balanced when the join keys are skewed."""

import math
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tritally import settings
from tritally.functions.numeric import total
from tritally.storage.scratch import materialize

# A hot key is split into salt buckets of at most a quarter of an average partition.
_PIECES_PER_PARTITION = 4
# Expected number of times the smallest hot key appears in the sample.
_SAMPLE_HITS = 200
# Approximate number of rows per block when self-joining a group.
_PAIR_BLOCK_ROWS = 512
# Keys per 64-bit word of a Bloom filter, giving a false positive rate of about 0.2% to 16%.
_MIN_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 2, 16


class SampledHotKeys:
    """The rows of ``keys`` that are too frequent for one task, detected lazily by sampling.

    A hot key has more than ``1 / (4 * partitions)`` of the sampled rows. So there are fewer than
    ``4 * partitions`` hot keys regardless of input size, and they can always be broadcast.
    Detection is skipped if ``largest``, an upper bound on the rows per key, rules them out.
    """

    def __init__(self, keys: DataFrame | None, largest: float = math.inf) -> None:
        self._keys = keys
        self._largest = largest

    @cached_property
    def table(self) -> DataFrame | None:
        """Each hot key with its number of salts in ``_pieces``, or None if no key is hot."""
        if self._keys is None:
            return None
        spark = self._keys.sparkSession
        min_rows = settings.get_min_hot_key_rows(spark)
        if self._largest < min_rows:
            return None
        fraction = min(1.0, _SAMPLE_HITS / min_rows)
        sample = (
            self._keys.sample(fraction, seed=0).groupBy(*self._keys.columns).count()
        )
        # Materialize the sample, because both sides of a join must see exactly the same one.
        counts = materialize(sample, sampled=total("count"), largest=F.max("count"))
        max_salts = _PIECES_PER_PARTITION * settings.get_shuffle_partitions(spark)
        rows_per_salt = max(counts.stats["sampled"] / max_salts, min_rows * fraction)
        if not counts.n_rows or counts.stats["largest"] <= rows_per_salt:
            return None
        n_salts = F.ceil(F.col("count") / rows_per_salt).cast("int").alias("_pieces")
        return counts.rows.where(F.col("count") > rows_per_salt).select(
            *self._keys.columns, n_salts
        )


class CountedHotKeys(SampledHotKeys):
    """The hot keys of a fact table with ``n_facts`` rows, derived from counts without scanning it.

    Each row of ``key_counts`` represents ``count`` fact rows. Keys that cannot be hot may be
    omitted.
    """

    def __init__(self, key_counts: DataFrame, n_facts: int) -> None:
        super().__init__(key_counts)
        self._n_facts = n_facts

    @cached_property
    def table(self) -> DataFrame | None:
        spark = self._keys.sparkSession
        key_cols = self._keys.drop("count").columns
        max_salts = _PIECES_PER_PARTITION * settings.get_shuffle_partitions(spark)
        rows_per_salt = max(
            self._n_facts / max_salts, settings.get_min_hot_key_rows(spark)
        )
        n_salts = F.ceil(F.sum("count") / rows_per_salt).cast("int").alias("_pieces")
        hot_keys = materialize(
            self._keys.groupBy(*key_cols).agg(n_salts).where(F.col("_pieces") > 1)
        )
        return hot_keys.rows if hot_keys.n_rows else None


# For fact tables whose join keys are known to be unique.
NO_HOT_KEYS = SampledHotKeys(None)


def _with_salt_counts(
    rows: DataFrame, hot: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add each row's salt count as ``_pieces``. Null keys never match, but can still be hot."""
    salt_counts = hot.toDF(*(f"_hot_{key}" for key in join_keys), "_pieces")
    join_condition = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in join_keys]
    return rows.join(F.broadcast(salt_counts), join_condition, "left").fillna(
        1, "_pieces"
    )


def skew_safe_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    table_rows: int,
    hot_keys: SampledHotKeys | None = None,
    unique_keys: bool = True,
) -> DataFrame:
    """Join ``facts``, whose join keys may be skewed, to ``table``.

    ``table_rows`` is an exact count or guaranteed upper bound on the size of ``table``. A small
    table is broadcast; otherwise :func:`salted_join` is used. The join strategy is always hinted,
    since Spark underestimates the size of exploded facts and might try to broadcast them.

    A shuffle hash join avoids sorting the facts, but cannot spill. So it is used only for a table
    with ``unique_keys``, which partitions evenly, and only if each partition is small.
    """
    spark = facts.sparkSession
    n_values = table_rows * len(table.columns)
    broadcast_limit = settings.get_max_broadcast_values(spark)
    if n_values <= broadcast_limit:
        return facts.join(F.broadcast(table), list(on), how)
    can_hash_join = (
        unique_keys
        and n_values <= broadcast_limit * settings.get_shuffle_partitions(spark)
    )
    strategy = "shuffle_hash" if can_hash_join else "merge"
    return salted_join(facts, table, on, how, hot_keys=hot_keys, strategy=strategy)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot_keys: SampledHotKeys | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Shuffle join both sides, salting each hot key to spread its facts across several tasks.

    The table's rows for that key are replicated for each salt. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``. Detecting hot keys requires a scan of ``facts``, unless
    ``hot_keys`` provides a cheaper source or one that is shared between joins.
    """
    on = list(on)
    salt_counts = (hot_keys or SampledHotKeys(facts.select(*on))).table
    if salt_counts is None:
        return facts.join(table.hint(strategy), on, how)

    # Hashing the partition id spreads even identical rows. Unlike a row counter, it does not depend
    # on row order, so a retried task assigns the same salts as the failed attempt.
    scalar_cols = [
        field.name for field in facts.schema if isinstance(field.dataType, AtomicType)
    ]
    salt = F.pmod(F.hash(*scalar_cols, F.spark_partition_id()), "_pieces")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    salted_facts = _with_salt_counts(facts, salt_counts, on).select(
        *facts.columns, salt.alias("_salt")
    )
    salted_table = _with_salt_counts(table, salt_counts, on).select(
        *table.columns, all_salts.alias("_salt")
    )
    return salted_facts.join(salted_table.hint(strategy), [*on, "_salt"], how).drop(
        "_salt"
    )


def _bloom_filter_bits(
    key: Sequence[Column | str], n_words: int
) -> tuple[Column, Column]:
    """Return the Bloom filter word index for ``key`` and a mask of its three bits in that word."""
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bits = (F.call_function("shiftleft", one, position) for position in positions)
    return F.pmod(key_hash, n_words), reduce(Column.bitwiseOR, bits)


def split_by_bloom_filter(
    facts: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    foreign_keys: Sequence[Sequence[str]],
    *,
    table_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into rows that may match ``table`` and rows that definitely do not.

    A fact matches if any of its ``foreign_keys`` equals the ``key`` of a table row. When the table
    is too large to broadcast but its Bloom filter is not, only the matches and false positives need
    to be shuffled. Otherwise, all facts are returned in the first DataFrame.
    """
    broadcast_limit = settings.get_max_broadcast_values(facts.sparkSession)
    n_words = min(math.ceil(table_rows / _MIN_KEYS_PER_WORD), broadcast_limit // 2)
    if (
        table_rows * len(table.columns) <= broadcast_limit
        or table_rows > n_words * _MAX_KEYS_PER_WORD
    ):
        return facts, facts.limit(0)

    word, mask = _bloom_filter_bits(key, n_words)
    bloom_filter = F.broadcast(
        table.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    flagged = facts.withColumn("_may_match", F.lit(False))
    for foreign_key in foreign_keys:
        # Cast to the table's key types, since equal values of different types can hash differently.
        col_pairs = zip(foreign_key, key, strict=True)
        cast_cols = [
            F.col(fact_col).cast(table.schema[key_col].dataType)
            for fact_col, key_col in col_pairs
        ]
        word, mask = _bloom_filter_bits(cast_cols, n_words)
        may_match = F.col("_may_match") | F.col("_bits").bitwiseAND(mask).eqNullSafe(
            mask
        )
        joined = flagged.withColumn("_word", word).join(bloom_filter, "_word", "left")
        flagged = joined.select(*facts.columns, may_match.alias("_may_match"))
    candidates = flagged.where("_may_match")
    unmatched = flagged.where(~F.col("_may_match"))
    return candidates.select(facts.columns), unmatched.select(facts.columns)


def self_join_within_groups(
    rows: DataFrame, by: Sequence[str], key: str, largest: float = math.inf
) -> DataFrame:
    """Return each unordered pair of rows in a group once, with the second's columns as ``other_*``.

    ``key`` must be unique within a group. Large groups are split into blocks, and each pair of
    blocks gets its own join key to spread the work across tasks. Detecting large groups requires a
    scan, unless ``largest``, an upper bound on the group size, rules them out.
    """
    left, right, join_keys = rows, rows, list(by)
    dedup_condition = F.col(key) < F.col(f"other_{key}")
    n_blocks = F.ceil(F.count("*") / _PAIR_BLOCK_ROWS).cast("int").alias("_blocks")
    large_groups = rows.groupBy(*by).agg(n_blocks).where(F.col("_blocks") > 1)
    if (
        largest > _PAIR_BLOCK_ROWS
        and (block_counts := materialize(large_groups)).n_rows
    ):
        with_blocks = skew_safe_join(
            rows, block_counts.rows, by, "left", table_rows=block_counts.n_rows
        )
        last_block = F.coalesce("_blocks", F.lit(1)) - 1
        block = F.pmod(F.hash(key), last_block + 1)
        left = with_blocks.withColumns(
            {"_lower": block, "_upper": F.explode(F.sequence(block, last_block))}
        )
        right = with_blocks.withColumns(
            {"_lower": F.explode(F.sequence(F.lit(0), block)), "_upper": block}
        )
        join_keys += ["_lower", "_upper"]
        dedup_condition |= F.col("_lower") != F.col("_upper")

    # Repartition explicitly: Spark would coalesce by input size, which understates the join output.
    n_partitions = settings.get_shuffle_partitions(rows.sparkSession)
    renames = {name: f"other_{name}" for name in rows.columns if name not in by}
    left, right = (
        df.select(*join_keys, *renames).repartition(n_partitions, *join_keys)
        for df in (left, right)
    )
    pairs = left.join(right.withColumnsRenamed(renames).hint("merge"), join_keys).where(
        dedup_condition
    )
    return pairs.select(*by, *renames, *renames.values())


def left_join_fill_zeros(
    keys: DataFrame, counts: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join ``keys`` to ``counts`` (at most one row per key), filling missing counts with 0."""
    measures = [name for name in counts.columns if name not in on]
    return keys.join(counts, list(on), "left").fillna(0, measures)


def union_by_name(*parts: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls.

    Grouping the result can replace an outer join, with partial aggregation before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
