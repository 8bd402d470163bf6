"""Tests for edge text file jobs and the persisted edge table. Malformed lines are synthetic."""

import gzip

import pytest

from tests.helpers import assert_rows, create_edge_df, frame, session_settings
from tritally.jobs import edge_loading, triangle_counts
from tritally.jobs.edge_table import EdgeTable
from tritally.sources.edge_text import (
    EdgeFiles,
    get_invalid_lines,
    read_validated_lines,
)
from tritally.sources.tables import SCHEMAS
from tritally.storage.folders import Location

VALID_FILE_NAME = "équipe 1+1 100%.txt"


@pytest.fixture
def edge_files(tmp_path):
    input_dir = tmp_path / "edges"
    input_dir.mkdir()
    (input_dir / VALID_FILE_NAME).write_bytes(b"1,2\r\n 2, +3\n003,1\n3,3")
    (input_dir / "bad.txt").write_text("src,dst\n1,2\n\n1,2,3\n2,1\n")
    return str(input_dir)


def test_rerun_overwrites_edges_and_quarantine(spark, edge_files, tmp_path):
    for _ in range(2):
        store = edge_loading.load_edges(spark, edge_files, tmp_path / "out")
    valid_rows = [
        (VALID_FILE_NAME, 1, 2),
        (VALID_FILE_NAME, 2, 3),
        (VALID_FILE_NAME, 3, 1),
        (VALID_FILE_NAME, 3, 3),
    ]
    assert_rows(
        store.read("edges"), [*valid_rows, ("bad.txt", 1, 2), ("bad.txt", 2, 1)]
    )
    invalid_rows = [
        (1, "src,dst", "bad_number"),
        (3, "", "blank"),
        (4, "1,2,3", "wrong_fields"),
    ]
    invalid_file_uri = f"file:{edge_files}/bad.txt"
    assert_rows(
        store.read("quarantine"),
        [("bad.txt", *row, invalid_file_uri) for row in invalid_rows],
    )


def test_strict_load_skips_all_edges_from_rejected_file(spark, edge_files, tmp_path):
    store = edge_loading.load_edges_strictly(spark, edge_files, tmp_path / "out")
    assert_rows(store.read("edges").groupBy("dataset").count(), [(VALID_FILE_NAME, 4)])
    expected = [
        ("bad.txt", 5, 2, 1, 1, 1, 1, False),
        (VALID_FILE_NAME, 4, 4, 0, 0, 0, None, True),
    ]
    assert_rows(store.read("verdicts"), expected)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    text = "".join(f"{n},0\n" if n % 3 else f"{n}\n" for n in range(1, 3001))
    (tmp_path / "a.txt").write_text(text)
    (tmp_path / "b.txt").write_text(text)
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress(text.encode()))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 3000,
        "spark.sql.files.openCostInBytes": 0,
    }
    with session_settings(spark, small_split_conf):
        invalid_df = get_invalid_lines(
            read_validated_lines(spark, f"{tmp_path}/*.txt*")
        ).drop("problem", "file")
    file_names = ("a.txt", "b.txt", "c.txt.gz")
    assert_rows(
        invalid_df,
        [(name, n, str(n)) for name in file_names for n in range(3, 3001, 3)],
    )


def test_same_file_name_in_different_directories_yields_separate_datasets(
    spark, tmp_path
):
    for subdir, text in (("a", "1,2\n2,3\n"), ("b c", "1,3\n")):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "edges.txt").write_text(text)
    report_df = triangle_counts.report_triangles(
        spark,
        f"file://{tmp_path}/*/edges.txt",
        tmp_path / "out",
        colors=1,
        runs=1,
        exact=1,
    )
    assert_rows(report_df, [("a/edges.txt", 2, 0), ("b c/edges.txt", 1, 0)])


def test_exact_job_reads_single_or_multiple_files(spark, edge_files, tmp_path):
    def run_report(source):
        output_dir = tmp_path / "out"
        return triangle_counts.report_triangles(
            spark, source, output_dir, colors=3, runs=2, exact=1
        )

    assert_rows(run_report(edge_files), [(VALID_FILE_NAME, 4, 1), ("bad.txt", 2, 0)])
    assert_rows(run_report(f"{edge_files}/bad.txt"), [("bad.txt", 2, 0)])
    assert_rows(run_report(EdgeFiles(edge_files, dataset="whole")), [("whole", 6, 1)])


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (triangle_counts.report_triangles, {"colors": 0, "runs": 1, "exact": 1}),
        (triangle_counts.report_triangles, {"colors": 1, "runs": 0, "exact": 0}),
        (triangle_counts.report_triangles, {"colors": 1, "runs": 1, "exact": 2}),
        (triangle_counts.report_colors_and_buckets, {"colors": -1, "runs": 1}),
        (triangle_counts.report_colors_and_buckets, {"colors": 1, "runs": 0}),
        (triangle_counts.report_buckets, {"buckets": 0}),
    ],
)
def test_invalid_arguments_are_rejected_before_writing_output(
    spark, edge_files, tmp_path, job, arguments
):
    with pytest.raises(ValueError):
        job(spark, edge_files, tmp_path / "out", **arguments)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("source", ["", None, "{}/absent.txt", "{}/*.csv"])
def test_missing_input_raises_file_not_found(spark, tmp_path, source):
    with pytest.raises(FileNotFoundError):
        edge_loading.load_edges(
            spark, source and source.format(tmp_path), tmp_path / "out"
        )


INITIAL_EDGES = [(1, 2), (2, 1), (5, 5), (None, 1)]
EDGE_BATCHES = {
    0: [(2, 1), (3, 1)],
    1: [(1, 3), (4, 3)],
    2: [(3, 4), (3, 4), (7, None), (8, 9)],
}
MERGED_ROWS = [(1, 2, 3, None), (1, 3, 2, 0), (3, 4, 3, 1), (8, 9, 1, 2)]


def create_arrivals_df(spark, *batch_ids):
    rows = [
        (batch_id, *edge) for batch_id in batch_ids for edge in EDGE_BATCHES[batch_id]
    ]
    return frame(spark, rows, SCHEMAS["edge_arrivals"])


@pytest.mark.parametrize(
    "loads",
    [[(2,), (1,), (0,)], [(0, 2), (0, 2), (1, 2)]],
    ids=["reversed", "repeated"],
)
def test_merge_is_idempotent_and_independent_of_batch_order_and_grouping(
    spark, tmp_path, loads
):
    for batch_ids in loads:
        table = EdgeTable(spark, tmp_path)
        table.merge(create_arrivals_df(spark, *batch_ids))
        table.load_initial(create_edge_df(spark, INITIAL_EDGES))
    assert_rows(table.read(), MERGED_ROWS)


def test_interrupted_merge_can_be_retried(spark, tmp_path, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    EdgeTable(spark, tmp_path).load_initial(create_edge_df(spark, INITIAL_EDGES))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "write_json", raise_storage_error)
        EdgeTable(spark, tmp_path).merge(create_arrivals_df(spark, 0, 1, 2))
    table = EdgeTable(spark, tmp_path)
    assert_rows(table.read(), [(1, 2, 2, None)])
    table.merge(create_arrivals_df(spark, 0, 1, 2))
    assert_rows(table.read(), MERGED_ROWS)
