"""Streaming jobs that run to completion over a recorded table and return their stored output.

Jobs whose result depends on batch order replay the table in that order. The others stream the
table's files in place.
"""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.operators.frequencies import compute_second_moment, top_items
from tritally.plans.defaults import (
    COLORING,
    COUNT_MIN,
    COUNT_SKETCH,
    DEPTH,
    ITEM_RANGE,
    TOP_K,
    WIDTH,
)
from tritally.sources.item_text import parse_items
from tritally.sources.tables import read_table, replay_table, stream_table
from tritally.storage.scratch import new_scratch_path
from tritally.storage.store import Store
from tritally.streaming.batch_logs import BatchSizeLog, SecondMomentLog
from tritally.streaming.counts import (
    DeduplicatedHistogram,
    RunningCounts,
    RunningHistogram,
)
from tritally.streaming.frequency_job import (
    BatchHistograms,
    FrequencyJob,
    run_count_min_job,
    run_count_sketch_job,
)
from tritally.streaming.graphs import SampledTriangleLog, TriangleLog
from tritally.streaming.ingest import ItemIngest
from tritally.streaming.summaries import FrequentItems, RunningSketch
from tritally.streaming.windows import GracePeriodWindows, WindowedHistogram

_JOB_ARGUMENTS = {
    "depth": DEPTH,
    "width": WIDTH,
    "left": ITEM_RANGE.left,
    "right": ITEM_RANGE.right,
    "k": TOP_K,
}
_REPORT_HEAD = ("n_total", "n_in_range", "n_distinct", "avg_relative_error")


def _state_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "state")


def _run_default_count_sketch_job(spark: SparkSession, data_dir: str) -> Store:
    source = replay_table(spark, data_dir, "item_lines")
    return run_count_sketch_job(source, _state_path(spark), **_JOB_ARGUMENTS)


def _run_default_count_min_job(spark: SparkSession, data_dir: str) -> Store:
    source = stream_table(spark, data_dir, "packed_lines")
    return run_count_min_job(source, _state_path(spark), **_JOB_ARGUMENTS)


def stream_item_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``item_lines`` into a typed table and quarantine lines that fail to parse."""
    source = stream_table(spark, data_dir, "item_lines")
    return ItemIngest(spark, _state_path(spark)).run(source).items()


def stream_tokenize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize ``packed_lines`` into one row per item and quarantine invalid tokens."""
    source = stream_table(spark, data_dir, "packed_lines")
    return (
        ItemIngest(spark, _state_path(spark), packed=True)
        .run(source)
        .items()
        .drop("batch_id")
    )


def stream_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the size of each batch of ``item_lines`` and the cumulative item count."""
    source = replay_table(spark, data_dir, "item_lines").transform(parse_items)
    return BatchSizeLog(spark, _state_path(spark)).run(source).log()


def stream_until_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each batch's histogram until 60% of the items in ``item_lines`` have arrived."""
    n_items = parse_items(read_table(spark, data_dir, "item_lines")).count()
    threshold = max(1, math.ceil(Fraction(60, 100) * n_items))
    job = BatchHistograms(spark, _state_path(spark), ITEM_RANGE, threshold)
    return job.run(replay_table(spark, data_dir, "item_lines")).histograms()


def stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full Count Sketch job on ``item_lines`` and return its report."""
    report = _run_default_count_sketch_job(spark, data_dir).read("report")
    return report.select(*_REPORT_HEAD, "f2_normalized", "f2_estimate")


def stream_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full Count Sketch job on ``item_lines`` and return its top-k items."""
    return _run_default_count_sketch_job(spark, data_dir).read("top_items")


def stream_job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full Count Sketch job on ``item_lines`` and return its log of processed batches."""
    store = _run_default_count_sketch_job(spark, data_dir)
    return FrequencyJob(spark, store.path, COUNT_SKETCH, ITEM_RANGE).log()


def stream_count_min_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full Count-Min job on ``packed_lines`` and return its report."""
    return (
        _run_default_count_min_job(spark, data_dir)
        .read("report")
        .select(*_REPORT_HEAD, "f2", "f2_cell_sum")
    )


def stream_count_min_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full Count-Min job on ``packed_lines`` and return its top-k items."""
    return _run_default_count_min_job(spark, data_dir).read("top_items")


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the Count Sketch job partway through ``item_lines`` and resume it in a new instance."""
    source = replay_table(spark, data_dir, "item_lines", slices=2)
    create_job = partial(
        FrequencyJob,
        spark,
        _state_path(spark),
        COUNT_SKETCH,
        ITEM_RANGE,
        threshold=None,
    )
    create_job().run(source.pausing_after(slices=1))
    resumed_job = create_job().run(source)
    return resumed_job.sketch().with_estimate(resumed_job.histogram())


def stream_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of all items and in-range items in ``item_feed``."""
    source = stream_table(spark, data_dir, "item_feed")
    return RunningCounts(spark, _state_path(spark), ITEM_RANGE).run(source).counts()


def stream_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an exact histogram of the in-range items in ``item_feed``."""
    source = stream_table(spark, data_dir, "item_feed")
    return (
        RunningHistogram(spark, _state_path(spark), ITEM_RANGE).run(source).histogram()
    )


def stream_frequencies_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ``item_feed`` messages and return each item's frequency and redelivery count."""
    source = stream_table(spark, data_dir, "item_feed")
    return DeduplicatedHistogram(spark, _state_path(spark)).run(source).histogram()


def stream_count_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a Count Sketch of the in-range items in ``item_feed``."""
    job = RunningSketch(spark, _state_path(spark), COUNT_SKETCH, ITEM_RANGE)
    return job.run(stream_table(spark, data_dir, "item_feed")).sketch().cells


def stream_count_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a Count-Min sketch of the in-range items in ``packed_lines``."""
    lines = stream_table(spark, data_dir, "packed_lines")
    job = RunningSketch(spark, _state_path(spark), COUNT_MIN, ITEM_RANGE)
    return job.run(lines.transform(partial(parse_items, packed=True))).sketch().cells


def stream_heavy_hitters_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (at least 0.5% of ``item_feed``) to within 0.05% using 2,000 counters."""
    source = stream_table(spark, data_dir, "item_feed")
    return (
        FrequentItems(spark, _state_path(spark), capacity=2000).run(source).above(0.005)
    )


def stream_f2_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the cumulative item count, distinct count and F2 of ``item_feed`` after each batch."""
    source = replay_table(spark, data_dir, "item_feed", "batch_id", "item")
    return SecondMomentLog(spark, _state_path(spark)).run(source).log()


def stream_window_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent items of ``item_feed`` in each ten seconds of sending time."""
    job = WindowedHistogram(spark, _state_path(spark), pane_seconds=10)
    histograms = job.run(stream_table(spark, data_dir, "item_feed")).histograms()
    top_k_df = top_items(histograms, TOP_K, ["window_start"])
    return top_k_df.select("window_start", "place", "item", "freq")


def stream_sliding_f2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each port's skew (normalized F2) over 30-second windows sliding every 10 seconds."""
    job = WindowedHistogram(spark, _state_path(spark), pane_seconds=10, by=["port"])
    histograms = job.run(stream_table(spark, data_dir, "item_feed")).histograms(panes=3)
    return compute_second_moment(histograms, ["port", "window_start"]).drop("f2")


def stream_late_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late items in ``item_feed`` per 10-second window, with a 10-second grace period."""
    job = GracePeriodWindows(
        spark, _state_path(spark), window_seconds=10, grace_seconds=10
    )
    return job.run(replay_table(spark, data_dir, "item_feed")).windows()


def _run_triangle_job(
    job: TriangleLog, spark: SparkSession, data_dir: str
) -> DataFrame:
    with job.indexed():
        job.start_from(read_table(spark, data_dir, "graph_edges"))
        return job.run(replay_table(spark, data_dir, "edge_arrivals")).log()


def stream_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the exact triangle count of ``graph_edges`` from ``edge_arrivals``."""
    log = _run_triangle_job(TriangleLog(spark, _state_path(spark)), spark, data_dir)
    return log.select("batch_id", "new_edges", "new_triangles", "triangles")


def stream_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count as ``edge_arrivals`` loads, storing only monochromatic edges."""
    log = _run_triangle_job(
        TriangleLog(spark, _state_path(spark), COLORING), spark, data_dir
    )
    return log.select("batch_id", F.col("n_edges").alias("n_kept_edges"), "estimate")


def stream_triangle_fixed_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate triangles in ``edge_arrivals`` after each batch, sampling at most 20,000 edges."""
    job = SampledTriangleLog(spark, _state_path(spark), capacity=20_000)
    return job.run(replay_table(spark, data_dir, "edge_arrivals")).log()
