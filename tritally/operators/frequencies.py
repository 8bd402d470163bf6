"""Exact frequency statistics of an integer column.

*Items* are rows with an ``item`` column; nulls are ignored. *Counts* are ``item, freq`` rows in
which an item may occur more than once. *Frequencies* are counts with one row per item. Every
shuffle here follows a partial aggregation, so a hot item shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tritally import settings
from tritally.arguments import ItemRange, require_positive
from tritally.functions.hashing import DEFAULT_PRIME, residue
from tritally.functions.numeric import normalize_second_moment, sum_of_squares, total
from tritally.operators.joins import skew_safe_join
from tritally.operators.ordering import get_top_k_rows
from tritally.storage.scratch import materialize

COUNT_SCHEMA = "item bigint, freq bigint"


def drop_null_items(items: DataFrame) -> DataFrame:
    return items.where(F.col("item").isNotNull())


def filter_items_in_range(items: DataFrame, item_range: ItemRange) -> DataFrame:
    return items.where(item_range.contains())


def to_unit_counts(items: DataFrame) -> DataFrame:
    """Set ``freq`` to 1 for each item, for operators that do not need an exact histogram."""
    return drop_null_items(items).withColumn("freq", F.lit(1).cast("long"))


def count_frequencies(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact histogram as ``item, freq`` rows."""
    return drop_null_items(items).groupBy(*by, "item").agg(F.count("*").alias("freq"))


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum ``freq``, grouping by all other columns."""
    keys = [name for name in counts.columns if name != "freq"]
    return counts.groupBy(*keys).agg(F.sum("freq").alias("freq"))


def count_frequencies_with_overflow(
    items: DataFrame, item_range: ItemRange, by: Sequence[str] = ()
) -> DataFrame:
    """Return the histogram of in-range items, counting all others under a null ``item``.

    This overflow bucket lets one pass give both the histogram and the unfiltered stream length.
    """
    item_or_null = F.when(item_range.contains(), F.col("item")).alias("item")
    return (
        drop_null_items(items)
        .groupBy(*by, item_or_null)
        .agg(F.count("*").alias("freq"))
    )


def lengths(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_total, n_in_range, n_distinct`` for a histogram with an overflow bucket.

    ``histogram`` is the output of :func:`count_frequencies_with_overflow`.
    """
    return histogram.groupBy(*by).agg(
        total("freq").alias("n_total"),
        total(F.when(F.col("item").isNotNull(), F.col("freq"))).alias("n_in_range"),
        F.count("item").alias("n_distinct"),
    )


def count_distinct_items(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact number of distinct items as ``n_distinct``."""
    return items.groupBy(*by).agg(F.count_distinct("item").alias("n_distinct"))


def estimate_distinct_items(
    items: DataFrame, by: Sequence[str] = (), log_registers: int = 15
) -> DataFrame:
    """Return the exact ``n_items`` and a HyperLogLog ``distinct_estimate``, without a histogram.

    The standard error is ``1.04 / sqrt(2 ** log_registers)``, by default 0.6%.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("item", log_registers))
    return (
        drop_null_items(items)
        .groupBy(*by)
        .agg(F.count("*").alias("n_items"), estimate.alias("distinct_estimate"))
    )


def compute_second_moment(freqs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_items``, ``n_distinct``, the exact ``f2`` and ``f2 / n_items ** 2``."""
    return (
        freqs.groupBy(*by)
        .agg(
            total("freq").alias("n_items"),
            F.count("*").alias("n_distinct"),
            sum_of_squares("freq").alias("f2"),
        )
        .withColumn("f2_normalized", normalize_second_moment("f2", "n_items"))
    )


def n_more_frequent(by: Sequence[str]) -> Column:
    """Return a window expression that counts the items with a higher frequency.

    Expects one row per ``freq`` with its ``n_items``. The window is small: a stream of ``n`` items
    has fewer than ``sqrt(2 * n)`` distinct frequencies, regardless of ties.
    """
    freq_desc_window = Window.partitionBy(*by).orderBy(F.desc("freq"))
    return F.sum("n_items").over(freq_desc_window) - F.col("n_items")


def compute_frequency_spectrum(freqs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """For each ``freq``, count the items at it (``n_items``) and above it (``n_higher``).

    This is enough to answer any rank query without sorting the items.
    """
    items_per_freq = freqs.groupBy(*by, "freq").agg(F.count("*").alias("n_items"))
    return items_per_freq.withColumn("n_higher", n_more_frequent(by))


def kth_frequency(k: Column | int) -> Column:
    """Aggregate a spectrum to its ``k``-th largest frequency.

    Falls back to the smallest frequency if there are fewer than ``k`` items.
    """
    return F.min(F.when(F.col("n_higher") < k, F.col("freq")))


def get_kth_largest_frequencies(freqs: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Return ``k, kth_freq`` for each of ``ks``. Tied items are ranked separately."""
    for k in ks:
        require_positive(k=k)
    results = (
        F.struct(F.lit(k).alias("k"), kth_frequency(k).alias("kth_freq")) for k in ks
    )
    return (
        compute_frequency_spectrum(freqs)
        .agg(F.array(*results).alias("answers"))
        .select(F.inline("answers"))
    )


def find_heavy_hitters(freqs: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most frequent items and all that tie with the last. ``freqs`` is scanned twice."""
    require_positive(k=k)
    thresholds = (
        compute_frequency_spectrum(freqs, by)
        .groupBy(*by)
        .agg(kth_frequency(k).alias("kth_freq"))
    )
    if not by:
        return freqs.where(F.col("freq") >= thresholds.scalar())
    threshold_table = materialize(thresholds)
    joined = skew_safe_join(
        freqs, threshold_table.rows, by, table_rows=threshold_table.n_rows
    )
    return joined.where(F.col("freq") >= F.col("kth_freq")).select(*freqs.columns)


def top_items(freqs: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most frequent items with their ``place``. Ties go to the smaller item."""
    return get_top_k_rows(freqs, k, measure="freq", tie_breaker="item", by=by)


def find_residue_collisions(freqs: DataFrame, prime: int = DEFAULT_PRIME) -> DataFrame:
    """Return the residues shared by several items, which collide in every hash modulo ``prime``."""
    # Bitwise NOT reverses the order of all 64-bit integers; negation overflows on the minimum.
    sort_key = F.struct("freq", F.bitwise_not("item"))
    return (
        freqs.groupBy(residue("item", prime).alias("residue"))
        .agg(
            F.count("*").alias("n_distinct"),
            F.sum("freq").alias("total_freq"),
            F.max_by("item", sort_key).alias("top_item"),
            F.max("freq").alias("top_freq"),
        )
        .where(F.col("n_distinct") > 1)
    )


def fit_power_law(freqs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit ``ln(freq) = intercept - exponent * ln(rank)`` by least squares over all items.

    Groups with fewer than two items are omitted. Ranks are generated from the spectrum, with long
    runs of tied items split into chunks to spread the work across tasks.
    """
    rank_ranges = compute_frequency_spectrum(freqs, by).select(
        *by,
        "freq",
        (F.col("n_higher") + 1).alias("first"),
        (F.col("n_higher") + F.col("n_items")).alias("last"),
        F.ceil(F.sqrt("n_items")).alias("length"),
    )
    chunk_end = F.least(F.col("start") + F.col("length") - 1, F.col("last"))
    ranks = (
        rank_ranges.withColumn(
            "start", F.explode(F.sequence("first", "last", "length"))
        )
        .repartition(settings.get_shuffle_partitions(freqs.sparkSession), *by, "start")
        .select(*by, "freq", F.explode(F.sequence("start", chunk_end)).alias("rank"))
    )
    regression_cols = F.ln("freq"), F.ln("rank")
    is_uniform = F.min("freq") == F.max("freq")
    return (
        ranks.groupBy(*by)
        .agg(
            F.count("*").alias("n_distinct"),
            F.when(is_uniform, 0.0)
            .otherwise(-F.regr_slope(*regression_cols))
            .alias("exponent"),
            F.regr_intercept(*regression_cols).alias("intercept"),
        )
        .where(F.col("n_distinct") > 1)
    )
