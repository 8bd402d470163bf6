"""Frequency statistics of the items in ``item_feed``, over all ports unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from tritally.jobs.summaries import save_port_summaries
from tritally.operators import frequencies, ranges
from tritally.plans.defaults import ITEM_RANGE, TOP_K
from tritally.sources.tables import read_table
from tritally.storage.scratch import materialize, new_scratch_path


def _read_item_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_feed")


def item_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rows whose item is in range."""
    in_range = frequencies.filter_items_in_range(
        _read_item_feed(spark, data_dir), ITEM_RANGE
    )
    return in_range.select("message_id", "item")


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, in-range and distinct in-range items."""
    freqs = frequencies.count_frequencies_with_overflow(
        _read_item_feed(spark, data_dir), ITEM_RANGE
    )
    return frequencies.lengths(freqs)


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact frequency of each item."""
    return frequencies.count_frequencies(_read_item_feed(spark, data_dir))


def distinct_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct item count, without a range filter."""
    return frequencies.count_distinct_items(_read_item_feed(spark, data_dir))


def distinct_items_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct item count per port without building a histogram."""
    return frequencies.estimate_distinct_items(
        _read_item_feed(spark, data_dir), ["port"]
    )


def f2_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the second frequency moment, raw and normalized, as a measure of skew."""
    moments = frequencies.compute_second_moment(item_frequencies(spark, data_dir))
    return moments.select("f2", "f2_normalized")


def kth_largest_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top-K frequency threshold for several values of K."""
    k_values = (1, 13, 20, 1000, 100_000)
    return frequencies.get_kth_largest_frequencies(
        item_frequencies(spark, data_dir), k_values
    )


def heavy_hitters_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent items, together with all that tie with the last of them."""
    return frequencies.find_heavy_hitters(
        materialize(item_frequencies(spark, data_dir)).rows, TOP_K
    )


def hash_alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that are congruent modulo the default prime and collide in any sketch using it."""
    return frequencies.find_residue_collisions(item_frequencies(spark, data_dir))


def item_rank_frequency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each port's frequencies. A steeper slope means better sketch accuracy."""
    freqs = frequencies.count_frequencies(_read_item_feed(spark, data_dir), ["port"])
    return frequencies.fit_power_law(freqs, ["port"])


def range_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for each row of ``range_requests`` and flag invalid requests."""
    requests = read_table(spark, data_dir, "range_requests")
    return ranges.build_range_reports(_read_item_feed(spark, data_dir), requests)


def range_counts_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the item count for each range in ``range_requests`` from stored per-port summaries."""
    summaries = save_port_summaries(
        _read_item_feed(spark, data_dir), new_scratch_path(spark, "summaries")
    )
    return ranges.estimate_range_counts(
        summaries, read_table(spark, data_dir, "range_requests")
    )
