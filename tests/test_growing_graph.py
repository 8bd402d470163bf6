"""Tests for the incremental graph's neighbor index and the tree merge of edge samples."""

import random
import shutil
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests import brute_force, graphs
from tests.helpers import (
    SHUFFLE_JOIN_CONF,
    assert_rows,
    create_edge_df,
    frame,
    sorted_rows,
    session_settings,
)
from tritally.sources.replay import Replay
from tritally.sources.tables import SCHEMAS
from tritally.storage.scratch import materialize
from tritally.streaming import edge_sample, growing_graph, neighbor_index
from tritally.streaming.graphs import TriangleLog
from tritally.streaming.neighbor_index import NeighborIndex


def test_index_handles_page_overflow_and_is_rebuilt_when_missing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbor_index, "PAGE_NEIGHBORS", 2)
    edges = (
        graphs.book(150) + graphs.random_edges(60, 500, seed=1) + graphs.EXTREME_CLIQUE
    )
    random.Random(1).shuffle(edges)
    initial_edges = edges[:30]
    arrivals = [(n // 130, *edge) for n, edge in enumerate(edges[30:])]
    source = Replay.of(frame(spark, arrivals, SCHEMAS["edge_arrivals"]), slices=3)
    job = TriangleLog(spark, tmp_path / "job").start_from(
        create_edge_df(spark, initial_edges)
    )
    job.run(source.pausing_after(slices=2))
    shutil.copytree(
        tmp_path / "job", tmp_path / "copy", ignore=shutil.ignore_patterns("_index")
    )
    log_df = TriangleLog(spark, tmp_path / "copy").run(source).log()

    expected = []
    for batch_id in {row[0] for row in arrivals}:
        seen_edges = brute_force.simple_edges(
            initial_edges + [row[1:] for row in arrivals if row[0] <= batch_id]
        )
        expected.append(
            (batch_id, len(seen_edges), len(brute_force.triangles(seen_edges)))
        )
    assert_rows(log_df.select("batch_id", "n_edges", "triangles"), expected)


def test_incremental_reads_do_not_scale_with_graph_size(spark, tmp_path, monkeypatch):
    def spy_fetch(index, *args):
        fetch_results.append(original_fetch(index, *args))
        return fetch_results[-1]

    def guarded_read(table, *schema):
        assert table != "edges"
        return original_read(table, *schema)

    # Each new vertex connects to the hub and to one rim vertex, spread evenly around the wheel.
    arrivals = [(0, -n, endpoint) for n in range(1, 21) for endpoint in (0, 2500 * n)]
    job = TriangleLog(spark, tmp_path).start_from(
        create_edge_df(spark, graphs.wheel(50_000))
    )
    fetch_results = []
    original_fetch = NeighborIndex.fetch
    original_read = job.store.read
    monkeypatch.setattr(NeighborIndex, "fetch", spy_fetch)
    monkeypatch.setattr(job.store, "read", guarded_read)
    job.run(Replay.of(frame(spark, arrivals, SCHEMAS["edge_arrivals"])))
    assert_rows(job.log().select("new_triangles", "triangles"), [(20, 50_020)])
    assert sum(result.n_rows for result in fetch_results) <= 3 * len(arrivals)
    assert (
        0
        < sum(result.stats["n_neighbors"] for result in fetch_results)
        < 100 * len(arrivals)
    )


def test_initial_graph_is_indexed_in_whole_pages_and_not_reloaded(
    spark, tmp_path, monkeypatch
):
    def spy_fetch(index, keys, commit, *entries):
        entry_counts.extend(df.count() for df in entries)
        return original_fetch(index, keys, commit, *entries)

    entry_counts = []
    original_fetch = NeighborIndex.fetch
    running_spy = Mock(wraps=NeighborIndex.running)
    monkeypatch.setattr(NeighborIndex, "fetch", spy_fetch)
    monkeypatch.setattr(NeighborIndex, "running", running_spy)
    job = TriangleLog(spark, tmp_path)
    with job.indexed():
        job.start_from(create_edge_df(spark, graphs.clique(range(20))))
        job.run(
            Replay.of(frame(spark, [(0, 20, 0), (0, 20, 1)], SCHEMAS["edge_arrivals"]))
        )
    assert_rows(job.log().select("new_triangles", "triangles"), [(1, 1141)])
    assert (sum(entry_counts), running_spy.call_count) == (20, 1)


def test_load_does_not_materialize_a_row_per_endpoint_neighbor(
    spark, tmp_path, monkeypatch
):
    def spy_materialize(df, **stats):
        tables.append(materialize(df, **stats))
        return tables[-1]

    tables = []
    arrivals = [(0, x, x + 1) for x in range(0, 20, 2)]
    initial_edges = [(x, y) for x in range(20) for y in range(100, 200)]
    monkeypatch.setattr(growing_graph, "materialize", spy_materialize)
    job = TriangleLog(spark, tmp_path)
    with job.indexed():
        job.start_from(create_edge_df(spark, initial_edges))
        job.run(Replay.of(frame(spark, arrivals, SCHEMAS["edge_arrivals"])))
    assert_rows(job.log().select("new_edges", "triangles"), [(10, 1000)])
    assert max(table.n_rows for table in tables) <= 2 * len(arrivals)


@pytest.mark.parametrize(
    "joins", [{}, SHUFFLE_JOIN_CONF], ids=["broadcast", "shuffled"]
)
def test_handles_dirty_rows_and_many_wedges_on_one_edge(
    spark, tmp_path, monkeypatch, joins
):
    monkeypatch.setattr(neighbor_index, "PAGE_NEIGHBORS", 2)
    batches = [
        graphs.DIRTY_EDGES,
        graphs.book(40) * 2,
        [(-1, 500)],
        [(500, -2), (-1, 500), (None, 7)],
    ]
    arrivals = [
        (batch_id, *edge) for batch_id, edges in enumerate(batches) for edge in edges
    ]
    job = TriangleLog(spark, tmp_path)
    with session_settings(spark, joins), job.indexed():
        job.start_from(
            create_edge_df(spark, graphs.TRIANGLE + graphs.DIRTY_EDGES + graphs.book(5))
        )
        job.run(Replay.of(frame(spark, arrivals, SCHEMAS["edge_arrivals"])))
    log_df = job.log().select("batch_id", "new_edges", "new_triangles", "triangles")
    assert_rows(log_df, [(0, 0, 0, 12), (1, 70, 35, 47), (2, 1, 0, 47), (3, 1, 1, 48)])


def test_single_edge_to_hub_needs_no_overflow_pages(spark, tmp_path):
    job = TriangleLog(spark, tmp_path)
    with job.indexed():
        job.start_from(create_edge_df(spark, graphs.wheel(300)))
        job.run(Replay.of(frame(spark, [(0, 0, -1)], SCHEMAS["edge_arrivals"])))
    assert_rows(
        job.log().select("new_edges", "new_triangles", "triangles"), [(1, 0, 300)]
    )


def test_index_with_different_layout_is_rebuilt(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(neighbor_index, "_FOLDER_PREFIX", "_index/")
        TriangleLog(spark, tmp_path).start_from(create_edge_df(spark, graphs.SQUARE))
    job = TriangleLog(spark, tmp_path)
    job.run(Replay.of(frame(spark, [(0, 1, 3)], SCHEMAS["edge_arrivals"])))
    assert_rows(job.log().select("n_edges", "triangles"), [(5, 2)])
    assert job.store.values["index"]["folder"].startswith(neighbor_index._FOLDER_PREFIX)


@pytest.mark.parametrize("n_batches", [1, 50])
def test_task_output_is_bounded_by_sample_capacity(spark, monkeypatch, n_batches):
    def spy_materialize(df, **stats):
        tables.append(materialize(df, **stats))
        return tables[-1]

    tables, capacity, n_tasks = [], 40, 5
    monkeypatch.setattr(edge_sample, "materialize", spy_materialize)
    monkeypatch.setattr(edge_sample, "_FAN_IN", 2)
    # Every edge appears twice, in different tasks and usually in different batches.
    edges_df = spark.range(100_000, numPartitions=n_tasks).selectExpr(
        "id % 50000 AS u", "u + 1 AS v", f"pmod(xxhash64(id), {n_batches}) AS batch_id"
    )
    candidates_df = edges_df.select(
        F.xxhash64("u", "v").alias("priority"), *edges_df.columns
    )
    intervals = sorted_rows(
        edge_sample.compute_sample_intervals(candidates_df, capacity)
    )
    by_priority = sorted_rows(candidates_df)
    assert tables[0].n_rows <= n_tasks * (capacity + 1) * (1 if n_batches == 1 else 6)
    for batch_id in range(n_batches):
        ranked_edges = list(
            dict.fromkeys(row[:3] for row in by_priority if row[3] <= batch_id)
        )
        arrived = [row for row in intervals if row[3] <= batch_id]
        assert [
            row[:3] for row in arrived if row[4] is None or row[4] > batch_id
        ] == ranked_edges[:capacity]
        assert arrived[capacity][:3] == ranked_edges[capacity]
