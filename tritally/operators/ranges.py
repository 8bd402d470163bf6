"""Bulk evaluation of range queries over item streams.

A request is a row ``request_id, port, range_left, range_right, top_k``, where ``port`` identifies
the item stream to query.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.numeric import normalize_second_moment, wide_product
from tritally.operators.frequencies import (
    count_frequencies,
    kth_frequency,
    n_more_frequent,
    drop_null_items,
)
from tritally.operators.joins import skew_safe_join
from tritally.storage.scratch import materialize

_RANGE_KEY = ["port", "range_left", "range_right"]

# A block contains the items that differ only in their lowest ``shift`` bits. Each block consists of
# 16 blocks of the next smaller size.
_BLOCK_KEY = ["port", "shift", "block"]
_DIGIT_BITS = 4
_SHIFTS = list(range(0, 64, _DIGIT_BITS))

# A KLL sketch of this size has a rank error of about 0.1% of the stream length. Sampling it at this
# many quantiles adds another 0.1% to the error of a range count.
_SUMMARY_SIZE = 4000
_N_QUANTILES = 1000


def _has_valid_range() -> Column:
    return F.col("port").isNotNull() & (F.col("range_left") <= F.col("range_right"))


def _is_in_range(item: Column) -> Column:
    return item.between(F.col("range_left"), F.col("range_right"))


def _shift_bits(direction: str, value: Column, shift: Column) -> Column:
    """Shift a 64-bit value by a column. PySpark's shift functions accept only a constant bit count."""
    return F.call_function(f"shift{direction}", value.cast("long"), shift)


def _split_into_blocks(ranges_df: DataFrame) -> DataFrame:
    """Decompose each range into maximal aligned blocks, at most a few hundred per range."""

    def is_contained(block: Column, shift: Column) -> Column:
        first_item = _shift_bits("left", block, shift)
        last_item = F.bitwise_not(_shift_bits("left", F.bitwise_not(block), shift))
        return _is_in_range(first_item) & _is_in_range(last_item)

    block = F.col("block")
    shift = F.col("shift")
    digit_mask = 2**_DIGIT_BITS - 1
    low, high = (
        _shift_bits("right", F.col(bound), shift)
        for bound in ("range_left", "range_right")
    )
    # Only blocks near an endpoint can be maximal. Any other has a parent block inside the range.
    boundary_blocks = F.array_union(
        F.sequence(low, F.least(low.bitwiseOR(digit_mask), high)),
        F.sequence(F.greatest(high.bitwiseAND(~digit_mask), low), high),
    )
    parent_block = F.shiftright(block, _DIGIT_BITS)
    is_parent_contained = (shift < _SHIFTS[-1]) & is_contained(
        parent_block, shift + _DIGIT_BITS
    )
    return (
        ranges_df.withColumn("shift", F.explode(F.lit(_SHIFTS)))
        .withColumn("block", F.explode(boundary_blocks))
        .where(is_contained(block, shift) & ~is_parent_contained)
    )


def _compute_range_spectra(freqs_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Compute the frequency spectrum ``freq, n_items, n_higher`` of the items in each range.

    Items are never joined directly with ranges. Each item is aggregated into the blocks that some
    range requires, at most one per block size, and each range then sums its blocks. The work per
    item is therefore independent of the number of ranges.
    """
    range_blocks = materialize(_split_into_blocks(ranges_df))
    item_blocks_df = freqs_df.withColumn("shift", F.explode(F.lit(_SHIFTS))).withColumn(
        "block", _shift_bits("right", F.col("item"), F.col("shift"))
    )
    required_blocks_df = range_blocks.rows.select(_BLOCK_KEY).distinct()
    matched_df = skew_safe_join(
        item_blocks_df, required_blocks_df, _BLOCK_KEY, table_rows=range_blocks.n_rows
    )
    block_spectra = materialize(matched_df.groupBy(*_BLOCK_KEY, "freq").count())
    range_spectra_df = skew_safe_join(
        range_blocks.rows,
        block_spectra.rows,
        _BLOCK_KEY,
        table_rows=block_spectra.n_rows,
        unique_keys=False,
    )
    return (
        range_spectra_df.groupBy(*_RANGE_KEY, "freq")
        .agg(F.sum("count").alias("n_items"))
        .withColumn("n_higher", n_more_frequent(_RANGE_KEY))
    )


def build_range_reports(items_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Build one exact frequency report per request, using a single scan of the items.

    Invalid requests are flagged and get null metrics. Each distinct range is computed only once.
    """
    is_valid = F.coalesce(_has_valid_range() & (F.col("top_k") >= 1), F.lit(False))
    valid_df = requests_df.where(is_valid)
    freqs_df = materialize(count_frequencies(items_df, ["port"])).rows
    metrics_df = (
        _compute_range_spectra(freqs_df, valid_df.select(_RANGE_KEY).distinct())
        .join(valid_df, _RANGE_KEY)
        .groupBy("request_id")
        .agg(
            F.sum(F.col("freq") * F.col("n_items")).alias("n_in_range"),
            F.sum("n_items").alias("n_distinct"),
            kth_frequency(F.col("top_k")).alias("kth_freq"),
            F.sum(wide_product("freq", "freq") * F.col("n_items")).alias("f2"),
        )
    )
    port_totals_df = freqs_df.groupBy("port").agg(F.sum("freq").alias("n_total"))
    count_cols = (
        F.when(is_valid, F.coalesce(name, F.lit(0))).alias(name)
        for name in ("n_total", "n_in_range", "n_distinct")
    )
    return (
        requests_df.join(port_totals_df, "port", "left")
        .join(metrics_df, "request_id", "left")
        .select(
            "request_id",
            is_valid.alias("is_valid"),
            *count_cols,
            "kth_freq",
            normalize_second_moment("f2", "n_in_range").alias("f2_normalized"),
        )
    )


def summarize_ports(items_df: DataFrame) -> DataFrame:
    """Return each port's exact ``n_total`` and a mergeable quantile sketch (``summary``, about 100 kB).

    Unlike ``percentile_approx``, the sketch stores items as 64-bit integers, so it distinguishes
    adjacent values even above ``2 ** 53``. See Karnin, Lang and Liberty, "Optimal quantile
    approximation in streams", 2016.
    """
    sketch = F.kll_sketch_agg_bigint("item", _SUMMARY_SIZE)
    return (
        drop_null_items(items_df)
        .groupBy("port")
        .agg(F.count("*").alias("n_total"), sketch.alias("summary"))
    )


def estimate_range_counts(summaries_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Estimate the item count of each valid range, with error well under 1% of the port's total.

    The estimate uses the fraction of evenly spaced quantiles that fall inside the range. A heavy
    hitter spans many quantiles, so it is fully counted even when it lies on a range boundary.
    """
    ranks_sql = ", ".join(
        f"{(index + 0.5) / _N_QUANTILES}D" for index in range(_N_QUANTILES)
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "summary", F.expr(f"array({ranks_sql})")
    )
    quantiles_df = summaries_df.select("port", "n_total", quantiles.alias("quantiles"))
    joined_df = skew_safe_join(
        requests_df.where(_has_valid_range()),
        quantiles_df,
        ["port"],
        "left",
        table_rows=summaries_df.count() * _N_QUANTILES,
    )
    fraction_in_range = F.size(F.filter("quantiles", _is_in_range)) / _N_QUANTILES
    estimate = F.round(fraction_in_range * F.col("n_total")).cast("long")
    return joined_df.select(
        "request_id", "n_total", estimate.alias("in_range_estimate")
    ).fillna(0)
