"""Tests that every streaming job recovers from three injected failures with the correct result.

The first failure occurs while the input is being staged. The second occurs after a micro-batch's
tables are written but before they are committed. The third occurs after the commit but before Spark
records it in the checkpoint, so Spark replays the micro-batch.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.helpers import assert_rows, frame, create_item_df, sorted_rows, run_sql
from tritally.operators.frequencies import to_unit_counts, compute_second_moment
from tritally.operators.sketches import Sketch
from tritally.plans import streams_sql as sql
from tritally.plans.defaults import COUNT_MIN, COUNT_SKETCH, ITEM_RANGE, TOP_K
from tritally.sources.item_text import parse_items
from tritally.sources.replay import Replay
from tritally.sources.tables import read_table
from tritally.storage.folders import Location
from tritally.streaming import (
    batch_logs,
    counts,
    frequency_job,
    graphs,
    ingest,
    summaries,
    windows,
)
from tritally.streaming.job import StreamJob


@dataclass
class RecoveryCase:
    table: str
    open_job: Callable[..., StreamJob]
    result: Callable[[StreamJob], DataFrame]
    expected: str
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df


CASES = {
    "ingest": RecoveryCase(
        "item_lines", ingest.ItemIngest, lambda job: job.items(), sql.STREAM_ITEM_SOURCE
    ),
    "batch sizes": RecoveryCase(
        "item_lines",
        batch_logs.BatchSizeLog,
        lambda job: job.log(),
        sql.STREAM_BATCH_SIZES,
        prepare=parse_items,
    ),
    "second moments": RecoveryCase(
        "item_feed",
        batch_logs.SecondMomentLog,
        lambda job: job.log(),
        sql.STREAM_F2_BY_BATCH,
    ),
    "running counts": RecoveryCase(
        "item_feed",
        partial(counts.RunningCounts, item_range=ITEM_RANGE),
        lambda job: job.counts(),
        sql.STREAM_RUNNING_COUNTS,
    ),
    "histogram": RecoveryCase(
        "item_feed",
        partial(counts.RunningHistogram, item_range=ITEM_RANGE),
        lambda job: job.histogram(),
        sql.STREAM_FREQUENCIES,
    ),
    "deduplication": RecoveryCase(
        "item_feed",
        counts.DeduplicatedHistogram,
        lambda job: job.histogram(),
        sql.STREAM_FREQUENCIES_DEDUPLICATED,
    ),
    "sketch": RecoveryCase(
        "item_feed",
        partial(summaries.RunningSketch, spec=COUNT_SKETCH, item_range=ITEM_RANGE),
        lambda job: job.sketch().cells,
        sql.STREAM_COUNT_SKETCH,
    ),
    "unsigned sketch": RecoveryCase(
        "packed_lines",
        partial(summaries.RunningSketch, spec=COUNT_MIN, item_range=ITEM_RANGE),
        lambda job: job.sketch().cells,
        sql.STREAM_COUNT_MIN,
        prepare=partial(parse_items, packed=True),
    ),
    "whole packed job": RecoveryCase(
        "packed_lines",
        partial(
            frequency_job.FrequencyJob,
            spec=COUNT_MIN,
            item_range=ITEM_RANGE,
            packed=True,
        ),
        lambda job: job.write_report(TOP_K).read("top_items"),
        sql.STREAM_COUNT_MIN_TOP_ITEMS,
    ),
    "job log": RecoveryCase(
        "item_lines",
        partial(frequency_job.BatchHistograms, item_range=ITEM_RANGE),
        lambda job: job.log().drop("source"),
        f"SELECT * EXCLUDE source FROM ({sql.STREAM_JOB_LOG})",
    ),
    "frequent items": RecoveryCase(
        "item_feed",
        partial(summaries.FrequentItems, capacity=20),
        lambda job: job.above(0.25).select("item", "n_total"),
        "SELECT mode(item), count(item) FROM item_feed",
    ),
    "whole job": RecoveryCase(
        "item_lines",
        partial(frequency_job.FrequencyJob, spec=COUNT_SKETCH, item_range=ITEM_RANGE),
        lambda job: job.sketch().with_estimate(job.histogram()),
        sql.STREAM_RESUME_AFTER_STOP,
    ),
    "sliding windows": RecoveryCase(
        "item_feed",
        partial(windows.WindowedHistogram, pane_seconds=10, by=["port"]),
        lambda job: compute_second_moment(
            job.histograms(3), ["port", "window_start"]
        ).drop("f2"),
        sql.STREAM_SLIDING_F2,
    ),
    "closing windows": RecoveryCase(
        "item_feed",
        partial(windows.GracePeriodWindows, window_seconds=10, grace_seconds=10),
        lambda job: job.windows(),
        sql.STREAM_LATE_ITEMS,
    ),
    "triangles": RecoveryCase(
        "edge_arrivals",
        graphs.TriangleLog,
        lambda job: job.log().select(
            "batch_id", "new_edges", "new_triangles", "triangles"
        ),
        sql.STREAM_TRIANGLE_COUNT,
    ),
    "edge sample": RecoveryCase(
        "edge_arrivals",
        partial(graphs.SampledTriangleLog, capacity=1000),
        lambda job: job.sample(),
        "SELECT least(u, v), greatest(u, v), min(batch_id) FROM edge_arrivals "
        "WHERE u <> v GROUP BY ALL",
    ),
}


def make_failing_write(file_name, fail_after_write):
    """Return a ``Location.write_json`` replacement that raises on paths with ``file_name``."""
    original_write_json = Location.write_json

    def failing_write(location, content):
        is_target = file_name in location.path
        if fail_after_write or not is_target:
            original_write_json(location, content)
        if is_target:
            raise OSError("injected failure")

    return failing_write


@pytest.mark.parametrize("case", CASES.values(), ids=CASES)
def test_job_recovers_from_failures(spark, awkward_data, tmp_path, monkeypatch, case):
    recording_df = read_table(spark, awkward_data, case.table)
    source = Replay.of(recording_df, slices=3).transform(case.prepare)

    def open_job():
        job = case.open_job(spark, tmp_path)
        if isinstance(job, graphs.TriangleLog):
            job.start_from(read_table(spark, awkward_data, "graph_edges"))
        return job

    open_job().run(source.pausing_after(slices=1))
    for failure in (("copied-from", False), ("_manifest", False), ("_manifest", True)):
        with monkeypatch.context() as patch:
            patch.setattr(Location, "write_json", make_failing_write(*failure))
            with pytest.raises(
                (OSError, StreamingQueryException), match="injected failure"
            ):
                open_job().run(source)
    recovered_job = open_job().run(source)

    assert recovered_job.store.values["micro_batch"] == 2
    assert_rows(
        case.result(recovered_job), sorted_rows(run_sql(awkward_data, case.expected))
    )


def test_committed_state_is_correct_after_each_micro_batch(spark, tmp_path):
    batches = [[1, 5, 5], [7, 5, 0], [9, 9, 7]]
    rows = [
        (batch_id, item) for batch_id, batch in enumerate(batches) for item in batch
    ]
    counts_job = counts.RunningCounts(spark, tmp_path / "lengths", ITEM_RANGE)
    histogram_job = counts.RunningHistogram(spark, tmp_path / "histogram", ITEM_RANGE)
    sketch_job = summaries.RunningSketch(
        spark, tmp_path / "sketch", COUNT_SKETCH, ITEM_RANGE
    )
    recording_df = frame(spark, rows, "batch_id bigint, item bigint")
    sources = {
        job: Replay.of(recording_df, slices=3)
        for job in (counts_job, histogram_job, sketch_job)
    }
    seen = []
    for batch in batches:
        for job, source in sources.items():
            job.run(source.pausing_after(slices=1))
        seen += batch
        in_range = [item for item in seen if item >= ITEM_RANGE.left]
        assert_rows(counts_job.counts(), [(len(seen), len(in_range))])
        assert_rows(histogram_job.histogram(), Counter(in_range).items())
        expected_sketch = Sketch.build(
            to_unit_counts(create_item_df(spark, in_range)), COUNT_SKETCH
        )
        assert_rows(sketch_job.sketch().cells, sorted_rows(expected_sketch.cells))
