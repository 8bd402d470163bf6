"""Tests for streaming thresholds, sources, persisted state and bounded-memory summaries.

The malformed input lines are synthetic.
"""

import random
import shutil
import threading
import time
from collections import Counter
from datetime import UTC, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, graphs
from tests.helpers import (
    assert_rows,
    create_edge_df,
    frame,
    sorted_rows,
    run_sql,
    session_settings,
)
from tritally.arguments import ItemRange
from tritally.functions.hashing import AffineHash, RandomHash
from tritally.jobs.summaries import load_sketch
from tritally.operators.sketches import SketchSpec
from tritally.settings import SHUFFLE_PARTITIONS, get_shuffle_partitions
from tritally.sources.item_text import LINE_SCHEMA, parse_items
from tritally.sources.replay import Replay
from tritally.sources.streams import StreamSource
from tritally.sources.tables import SCHEMAS
from tritally.storage.store import SettingsMismatchError
from tritally.streaming.batch_logs import BatchSizeLog, SecondMomentLog
from tritally.streaming.counts import DeduplicatedHistogram
from tritally.streaming.frequency_job import (
    BatchHistograms,
    FrequencyJob,
    run_count_min_job,
    run_count_sketch_job,
)
from tritally.streaming.graphs import SampledTriangleLog, TriangleLog
from tritally.streaming.ingest import ItemIngest
from tritally.streaming.job import CheckpointMismatchError
from tritally.streaming.summaries import FrequentItems, RunningSketch, summarize_tasks
from tritally.streaming.windows import GracePeriodWindows

BATCHES = [["1", "2", "1", "3", "oops"], ["9", "1", "2", "4"], ["3", "1", "0", "5", ""]]
RANGE = ItemRange(1, 5)
SPEC = SketchSpec.count_sketch(3, 64)
ARGUMENTS = {"depth": 3, "width": 64, "left": 1, "right": 5, "k": 2}


def replay(spark, slices, path=None):
    batched = [
        (batch_id, line) for batch_id, batch in enumerate(BATCHES) for line in batch
    ]
    lines = [(line_id, *row) for line_id, row in enumerate(batched)]
    return Replay.of(frame(spark, lines, LINE_SCHEMA), path, slices)


def write_file_atomically(directory, name, lines):
    """Write a text file atomically, as Spark's file source requires."""
    directory.mkdir(exist_ok=True)
    temp_file = directory / f".{name}"
    temp_file.write_text("".join(f"{line}\n" for line in lines))
    temp_file.rename(directory / name)


@pytest.mark.parametrize("slices", [1, 3])
@pytest.mark.parametrize(
    ("threshold", "n_batches"), [(1, 1), (6, 2), (8, 2), (9, 3), (99, 3)]
)
def test_ingests_whole_batches_until_threshold(
    spark, tmp_path, slices, threshold, n_batches
):
    job = BatchHistograms(spark, tmp_path, RANGE, threshold).run(replay(spark, slices))
    ingested = [
        (b, line) for b, batch in enumerate(BATCHES[:n_batches]) for line in batch
    ]
    counts = Counter((b, int(line)) for b, line in ingested if line in set("12345"))
    assert_rows(job.histograms(), [(*key, freq) for key, freq in counts.items()])
    quarantine_df = job.store.read("quarantine").select("batch_id", "token")
    assert_rows(
        quarantine_df, [(b, line) for b, line in ingested if not line.isdigit()]
    )
    assert job.n_total == 4 * n_batches
    log = [
        ("recording", b, 4, 4 * b + 4, 3 * b + 4, 4 * b + 4 >= threshold)
        for b in range(3)
    ]
    assert_rows(job.log(), log[:n_batches])


def test_finished_job_reads_no_more_input_after_restart(spark, tmp_path):
    for _ in range(2):
        source = replay(spark, slices=3, path=tmp_path / "replay")
        job = BatchHistograms(spark, tmp_path / "state", RANGE, threshold=6).run(source)
    assert job.n_total == 8
    assert (source.folder / "inbox").folders() == ["slice=0", "slice=1"]


def test_replay_copies_slices_lazily(spark, tmp_path):
    recording_df = spark.range(100).toDF("batch_id")
    deliveries = (
        Replay.of(recording_df, tmp_path, slices=50)
        .pausing_after(slices=4)
        .deliveries()
    )
    assert len(list(deliveries)) == 4
    assert len(list(tmp_path.glob("*/slice=*"))) == 7
    assert_rows(
        spark.read.parquet(f"{tmp_path}/inbox"), [(n, n // 2) for n in range(8)]
    )


def test_outlier_batch_id_does_not_skew_slices(spark, tmp_path):
    recording_df = frame(spark, [(n,) for n in (*range(119), 10**6)], "batch_id bigint")
    assert len(list(Replay.of(recording_df, tmp_path, slices=3).deliveries())) == 3
    sizes_df = spark.read.parquet(f"{tmp_path}/inbox").groupBy("slice").count()
    assert_rows(sizes_df, [(0, 40), (1, 40), (2, 40)])


@pytest.mark.parametrize("good_share", [1, 0.1])
def test_threshold_job_limits_replay_read_ahead(spark, tmp_path, good_share):
    batch_ids = [*range(119), 10**6]
    lines = [
        (n, batch_ids[n % 120], "1" if n < 12_000 * good_share else "")
        for n in range(12_000)
    ]
    source = Replay.of(frame(spark, lines, LINE_SCHEMA), tmp_path / "replay")
    job = BatchHistograms(spark, tmp_path / "state", RANGE, threshold=250).run(source)
    assert job.n_total == (300 if good_share == 1 else 250)
    assert (
        spark.read.parquet(f"{tmp_path}/replay/*/slice=*").count()
        < 1.5 * 300 / good_share
    )


def test_consumes_live_source_until_threshold(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    write_file_atomically(input_dir, "0.txt", BATCHES[0])
    job = FrequencyJob(spark, tmp_path / "state", SPEC, RANGE, threshold=6)

    def send_second_batch():
        while job.n_total == 0:
            time.sleep(0.05)
        write_file_atomically(input_dir, "1.txt", BATCHES[1])

    threading.Thread(target=send_second_batch, daemon=True).start()
    job.run(StreamSource.open(spark, "text", input_dir, interval="1 second"))
    assert not spark.streams.active
    assert_rows(job.histogram(), [(1, 3), (2, 2), (3, 1), (4, 1)])


def test_socket_source_is_live_stream_of_lines(spark):
    source = StreamSource.open(spark, "socket", "example.invalid:8888")
    assert source.rows.isStreaming
    assert (source.rows.columns, source.interval) == (["line"], "1 second")


@pytest.mark.parametrize(
    ("source_format", "location", "error"),
    [
        ("socket", "8888", ValueError),
        ("parquet", "{}", ValueError),
        ("text", "{}/absent", FileNotFoundError),
    ],
)
def test_rejects_invalid_source(spark, tmp_path, source_format, location, error):
    with pytest.raises(error):
        StreamSource.open(spark, source_format, location.format(tmp_path))


def test_resumed_ingest_reads_only_new_files_without_losing_tokens(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    for name, line in (("first.txt", "1  x +2"), ("second.txt", "3\t4 5")):
        write_file_atomically(input_dir, name, [line])
        job = ItemIngest(spark, tmp_path / "state", packed=True)
        job.run(StreamSource.open(spark, "text", input_dir))
    assert_rows(job.items(), [(0, 0, 0, 1), (0, 0, 3, 2), (1, 1, 1, 5)])
    assert_rows(job.quarantine(), [(0, 0, 1, ""), (0, 0, 2, "x"), (1, 1, 0, "3\t4")])


def test_rejects_mismatched_tables_and_checkpoint(spark, tmp_path):
    write_file_atomically(tmp_path / "inbox", "first.txt", ["1", "2"])
    source = StreamSource.open(spark, "text", tmp_path / "inbox")
    for name in ("own", "other"):
        ItemIngest(spark, tmp_path / name).run(source)
    dirs_by_scenario = {
        "missing": ["own/commit=0"],
        "foreign": ["own/commit=0", "other/_checkpoint"],
        "ahead": ["own/_checkpoint"],
    }
    for name, directories in dirs_by_scenario.items():
        for directory in directories:
            shutil.copytree(
                tmp_path / directory, tmp_path / name / directory.split("/")[1]
            )
        with pytest.raises(CheckpointMismatchError):
            ItemIngest(spark, tmp_path / name).run(source)


def test_report_includes_job_parameters(spark, tmp_path):
    source = replay(spark, slices=1)
    store = run_count_sketch_job(source, tmp_path, **ARGUMENTS)
    report = store.read("report").first().asDict()
    parameters = {"depth": 3, "width": 64, "range_left": 1, "range_right": 5, "k": 2}
    metrics = {
        "threshold": 10_000_000,
        "n_total": 12,
        "n_in_range": 10,
        "n_distinct": 5,
        "f2": 26,
    }
    assert report.items() >= (parameters | metrics | {"source": "recording"}).items()
    assert_rows(store.read("top_items"), [(1, 1, 4, 4), (2, 2, 2, 2)])
    assert load_sketch(spark, tmp_path).spec == SPEC
    assert (
        "top_items"
        not in run_count_sketch_job(source, tmp_path, **ARGUMENTS | {"k": 21}).tables
    )


@pytest.mark.parametrize("job", [run_count_sketch_job, run_count_min_job])
@pytest.mark.parametrize("change", [{"depth": 0}, {"width": 0}, {"k": 0}, {"left": 6}])
def test_rejects_invalid_arguments_before_stream_starts(spark, tmp_path, job, change):
    with pytest.raises(ValueError):
        job(
            StreamSource.open(spark, "text", tmp_path),
            tmp_path / "state",
            **ARGUMENTS | change,
        )
    assert not (tmp_path / "state").exists()


def test_rejects_restart_with_different_parameters(spark, tmp_path):
    FrequencyJob(spark, tmp_path, SPEC, RANGE).run(
        replay(spark, slices=3).pausing_after(slices=1)
    )
    assert FrequencyJob(spark, tmp_path, SPEC, RANGE).n_total == 4
    for spec, item_range in (
        (SketchSpec.count_sketch(3, 64, seed=1), RANGE),
        (SketchSpec.count_sketch(3, 65), RANGE),
        (SPEC, ItemRange(1, 6)),
    ):
        with pytest.raises(SettingsMismatchError):
            FrequencyJob(spark, tmp_path, spec, item_range)


def test_split_or_out_of_order_batch_fails_job(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    schema = "batch_id bigint, item bigint"
    write_file_atomically(input_dir, "first.csv", ["4,1", "5,1"])
    job = BatchSizeLog(spark, tmp_path / "state")
    job.run(StreamSource.open(spark, "csv", input_dir, schema))
    write_file_atomically(input_dir, "second.csv", ["5,1", "6,1"])
    with pytest.raises(StreamingQueryException, match="whole and in order"):
        job.run(StreamSource.open(spark, "csv", input_dir, schema))
    assert_rows(job.log(), [(4, 1, 1), (5, 1, 2)])


def test_sketch_limits_state_partitions_without_changing_session_conf(spark, tmp_path):
    source = replay(spark, slices=1).transform(parse_items)
    conf_guard = patch.object(
        spark.conf, "set", side_effect=AssertionError("session changed")
    )
    with session_settings(spark, {SHUFFLE_PARTITIONS: 5000}), conf_guard:
        RunningSketch(spark, tmp_path, SPEC).run(source)
        assert get_shuffle_partitions(spark) == 5000
    assert len(list(tmp_path.glob("_checkpoint/state/0/[0-9]*"))) == 16
    assert load_sketch(spark, tmp_path).spec == SPEC


def test_evicts_closed_windows_from_state_and_retains_late_rows(spark, tmp_path):
    def to_utc(seconds):
        return datetime.fromtimestamp(seconds, UTC)

    # Batch 1 is just too early to close the first window. Batch 2 closes it for later batches.
    event_times = [(0, 5), (1, 19.999), (2, 6), (2, 20), (3, 7), (3, 11)]
    rows = [
        (n, 1, batch_id, to_utc(ts), n) for n, (batch_id, ts) in enumerate(event_times)
    ]
    source = Replay.of(frame(spark, rows, SCHEMAS["item_feed"]), slices=2)
    job = GracePeriodWindows(spark, tmp_path, window_seconds=10, grace_seconds=10).run(
        source
    )
    assert_rows(job.late_rows().select("message_id", "batch_id"), [(4, 3)])
    assert_rows(job.store.read("closed_windows").select("n_on_time"), [(2,)])
    assert_rows(job.store.read("open_counts").select("item"), [(1,), (3,), (5,)])


def test_frequent_items_meet_error_bounds_with_few_counters(spark, tmp_path):
    rng = random.Random(8)
    # Item 1 occurs in every batch but never dominates one. Item 8192 collides with it modulo 8191.
    batches = [
        [1] * 30 + [8192] * 5 + [100 + b] * 150 + rng.choices(range(200, 900), k=300)
        for b in range(5)
    ]
    rows = [(b, item) for b, batch in enumerate(batches) for item in batch]
    source = Replay.of(frame(spark, rows, "batch_id bigint, item bigint"), slices=5)
    job = FrequentItems(spark, tmp_path, capacity=39).run(source)
    assert job.counters().count() <= 39
    reported = sorted_rows(job.above(0.06))
    exact_counts = Counter(item for _, item in rows)
    assert [item for item, *_ in reported] == [1, 100, 101, 102, 103, 104]
    for item, estimate, n_total in reported:
        assert n_total == len(rows)
        assert 0 <= exact_counts[item] - estimate <= n_total / 40
    with pytest.raises(ValueError, match="cannot resolve"):
        job.above(0.02)


def test_task_summary_size_is_bounded_by_capacity(spark):
    items_df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 10 = 0, -1, id) AS item"
    )
    summaries = sorted_rows(summarize_tasks(items_df, capacity=50))
    assert len(summaries) <= 3 * 51
    _, _, n_items, error_bounds = zip(*summaries)
    estimate = sum(freq for item, freq, *_ in summaries if item == -1)
    assert sum(n_items) == 90_000
    assert 0 <= 9000 - estimate <= sum(error_bounds) <= 90_000 / 51


@pytest.mark.parametrize("job_type", [DeduplicatedHistogram, SecondMomentLog])
def test_small_micro_batch_updates_only_affected_state_rows(spark, tmp_path, job_type):
    rows = [*((0, n, n) for n in range(5000)), (1, 0, 0), (1, 5000, 5000)]
    recording_df = frame(spark, rows, "batch_id bigint, message_id bigint, item bigint")
    source = Replay.of(recording_df, slices=9)
    progress, original_feed = [], Replay.feed

    def feed_and_record_progress(replay, query, demand):
        original_feed(replay, query, demand)
        progress.extend(
            update for update in query.recentProgress if update.numInputRows
        )

    job = job_type(spark, tmp_path)
    read_guard = patch.object(
        job.store, "read", side_effect=AssertionError("history was read")
    )
    with patch.object(Replay, "feed", feed_and_record_progress), read_guard:
        job.run(source)
    assert [update.stateOperators[0].numRowsUpdated for update in progress] == [5000, 2]


@pytest.mark.parametrize("query", ["stream_heavy_hitters_approximate"])
def test_approximate_heavy_hitters(data_dir, result):
    exact_sql = (
        "SELECT item, count(*) FROM item_feed WHERE item IS NOT NULL GROUP BY item"
    )
    exact_counts = dict(sorted_rows(run_sql(data_dir, exact_sql)))
    stream_length = sum(exact_counts.values())
    reported = sorted_rows(result)
    heavy_hitters = {
        item for item, freq in exact_counts.items() if freq >= 0.005 * stream_length
    }
    assert {item for item, *_ in reported} >= heavy_hitters
    for item, estimate, n_total in reported:
        assert n_total == stream_length
        assert exact_counts[item] >= 0.004 * stream_length
        assert abs(estimate - exact_counts[item]) <= 0.001 * stream_length


def test_colored_triangle_log_stores_only_monochromatic_edges(spark, tmp_path):
    arrivals = [(0, 5, 3), (0, 2, 3), (1, 1, 5), (1, 3, 5)]
    job = TriangleLog(spark, tmp_path, AffineHash(1, 0, 2))
    job.start_from(create_edge_df(spark, graphs.TRIANGLE))
    job.run(Replay.of(frame(spark, arrivals, SCHEMAS["edge_arrivals"]), slices=2))
    assert_rows(job.edges(), [(1, 3), (3, 5), (1, 5)])
    assert_rows(
        job.log().select("batch_id", "n_edges", "estimate"), [(0, 2, 0), (1, 3, 4)]
    )


@pytest.mark.parametrize("query", ["stream_triangle_fixed_memory"])
def test_fixed_size_sample_is_exact_when_all_edges_fit(data_dir, result):
    arrivals = sorted_rows(
        run_sql(data_dir, "SELECT batch_id, u, v FROM edge_arrivals")
    )
    expected = []
    for batch_id in {row[0] for row in arrivals}:
        edges = brute_force.simple_edges(
            row[1:] for row in arrivals if row[0] <= batch_id
        )
        expected.append((batch_id, len(edges), 1.0, len(brute_force.triangles(edges))))
    assert_rows(result, expected)


def test_fixed_size_sample_stays_bounded_and_accurate_with_duplicates(spark, tmp_path):
    edges = graphs.random_edges(160, 24_000, seed=9)
    rows = [(n // 6000, *edge) for n, edge in enumerate(edges)]
    arrivals_df = frame(spark, rows, SCHEMAS["edge_arrivals"])
    job = SampledTriangleLog(spark, tmp_path, capacity=3000).run(
        Replay.of(arrivals_df, slices=2)
    )
    assert job.sample().count() == 3000
    exact_counts = [len(brute_force.triangles(edges[: 6000 * n])) for n in range(1, 5)]
    assert [row[-1] for row in sorted_rows(job.log())] == pytest.approx(
        exact_counts, rel=0.15
    )


@pytest.mark.parametrize("slices", [1, 3, 6])
def test_batch_estimate_uses_stream_prefix_regardless_of_slicing(
    spark, tmp_path, slices
):
    batch_ids = [0] * 150 + [1] * 50 + [n // 200 for n in range(400, 1200)]
    rows = [
        (b, *edge) for b, edge in zip(batch_ids, graphs.random_edges(60, 1000, seed=10))
    ]
    arrivals_df = frame(spark, rows, SCHEMAS["edge_arrivals"])
    edges_df = create_edge_df(spark, brute_force.simple_edges(row[1:] for row in rows))
    by_priority = sorted_rows(edges_df.select(RandomHash(2**62)("u", "v"), "u", "v"))
    expected = []
    for batch_id in set(batch_ids):
        seen = brute_force.simple_edges(row[1:] for row in rows if row[0] <= batch_id)
        ranked = [row for row in by_priority if row[1:] in seen]
        rate = ranked[200][0] / 2**62 if len(ranked) > 200 else 1.0
        sampled_triangles = brute_force.triangles(row[1:] for row in ranked[:200])
        expected.append(
            (batch_id, len(ranked[:200]), rate, len(sampled_triangles) / rate**3)
        )
    job = SampledTriangleLog(spark, tmp_path, capacity=200).run(
        Replay.of(arrivals_df, slices=slices)
    )
    assert_rows(job.log(), expected)
