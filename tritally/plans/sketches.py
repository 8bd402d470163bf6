"""Build, query and evaluate sketches of the items in ``item_feed``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.jobs import summaries
from tritally.operators import sketch_accuracy, sketch_uses
from tritally.operators.frequencies import to_unit_counts, count_frequencies, top_items
from tritally.operators.ordering import is_in_later_half
from tritally.operators.sketches import Sketch, SketchSpec
from tritally.plans.defaults import COUNT_MIN, COUNT_SKETCH, ITEM_RANGE, TOP_K, WIDTH
from tritally.sources.tables import read_table
from tritally.storage.scratch import materialize, new_scratch_path


def _read_item_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_feed")


def _build_sketch(
    spark: SparkSession, data_dir: str, spec: SketchSpec, *by: str
) -> Sketch:
    return Sketch.build(to_unit_counts(_read_item_feed(spark, data_dir)), spec, by)


def _materialize_frequencies(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return materialize(count_frequencies(_read_item_feed(spark, data_dir), by)).rows


def count_sketch_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the signed Count Sketch."""
    return _build_sketch(spark, data_dir, COUNT_SKETCH).cells


def count_min_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unsigned Count-Min sketch."""
    return _build_sketch(spark, data_dir, COUNT_MIN).cells


def count_sketch_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequency of each item in ``item_probes`` with a Count Sketch of depth 4."""
    sketch = _build_sketch(
        spark, data_dir, SketchSpec.count_sketch(depth=4, width=WIDTH)
    )
    return sketch.with_estimate(read_table(spark, data_dir, "item_probes"))


def count_min_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequency of each item in ``item_probes`` with the Count-Min sketch."""
    probes = read_table(spark, data_dir, "item_probes")
    return _build_sketch(spark, data_dir, COUNT_MIN).with_estimate(probes)


def f2_from_point_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the normalized second moment from Count Sketch estimates of the observed items."""
    freqs = _materialize_frequencies(spark, data_dir)
    report = sketch_accuracy.accuracy(freqs, Sketch.build(freqs, COUNT_SKETCH), TOP_K)
    return report.select("f2_estimate")


def f2_from_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the squared counters of the Count-Min sketch, without building a histogram."""
    moments = sketch_accuracy.estimate_f2_from_cells(
        _build_sketch(spark, data_dir, COUNT_MIN)
    )
    return moments.select("f2_cell_sum")


def f2_estimators_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exact second moment with three sketch-based estimates."""
    freqs = _materialize_frequencies(spark, data_dir)
    return sketch_accuracy.compare_second_moments(freqs, COUNT_SKETCH, COUNT_MIN)


def top_k_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent items with their true frequency and both sketches' estimates."""
    freqs = _materialize_frequencies(spark, data_dir)
    top_k = top_items(freqs, TOP_K)
    top_k = Sketch.build(freqs, COUNT_SKETCH).with_estimate(
        top_k, "count_sketch_estimate"
    )
    return Sketch.build(freqs, COUNT_MIN).with_estimate(top_k, "count_min_estimate")


def top_k_relative_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure both sketches' top-K relative error over a grid of depths and widths."""
    return sketch_accuracy.compute_error_grid(
        _materialize_frequencies(spark, data_dir),
        {"count_sketch_error": COUNT_SKETCH, "count_min_error": COUNT_MIN},
        depths=(1, 2, 5),
        widths=(32, 512, 4096),
        k=TOP_K,
    )


def sketch_prime_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a larger hash modulus reduces both sketches' top-K error."""
    return sketch_accuracy.compute_errors_by_prime(
        _materialize_frequencies(spark, data_dir),
        {"count_sketch_error": COUNT_SKETCH, "count_min_error": COUNT_MIN},
        primes=(2**13 - 1, 2**17 - 1, 2**31 - 1),
        widths=(512, 4096, 32768),
        k=TOP_K,
    )


def port_sketch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report item counts and Count Sketch accuracy for every port in a single query."""
    feed = _read_item_feed(spark, data_dir)
    return sketch_accuracy.build_stream_reports(
        feed, COUNT_SKETCH, ITEM_RANGE, TOP_K, ["port"]
    )


def sketch_width_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each port's smallest sketch width, doubling from 16, with a top-K error within 5%."""
    return sketch_accuracy.find_min_sufficient_width(
        _materialize_frequencies(spark, data_dir, "port"),
        COUNT_SKETCH,
        widths=[2**power for power in range(4, 14)],
        k=TOP_K,
        max_error=0.05,
        by=["port"],
    )


def sketch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one Count Sketch per port, then merge the saved sketches into one with scope ``all``."""
    path = new_scratch_path(spark, "sketches")
    summaries.save_sketch(_build_sketch(spark, data_dir, COUNT_SKETCH, "port"), path)
    port_cells = summaries.load_sketch(spark, path).cells
    merged_cells = summaries.merge_stored_sketches(spark, path).cells
    return port_cells.select(
        F.col("port").cast("string").alias("scope"), *merged_cells.columns
    ).unionByName(merged_cells.withColumn("scope", F.lit("all")))


def sketch_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the estimated and exact size of the join on item for each pair of ports."""
    freqs = _materialize_frequencies(spark, data_dir, "port")
    return sketch_uses.estimate_join_sizes(freqs, COUNT_SKETCH, "port")


def sketch_heavy_changers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items whose frequency changed most between the first and second half of the batches."""
    feed = _read_item_feed(spark, data_dir)
    return sketch_uses.find_heavy_changers(
        feed, is_in_later_half(feed), COUNT_SKETCH, TOP_K
    )


def learned_count_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn 100 heavy hitters from earlier batches and exclude them from the sketch of later ones."""
    feed = _read_item_feed(spark, data_dir)
    is_later = is_in_later_half(feed)
    path = new_scratch_path(spark, "learned")
    heavy_hitters = summaries.learn_heavy_items(feed.where(~is_later), 100, path)
    later_freqs = materialize(count_frequencies(feed.where(is_later)))
    return sketch_uses.estimate_with_exact_counters(
        later_freqs.rows, heavy_hitters, COUNT_MIN
    )
