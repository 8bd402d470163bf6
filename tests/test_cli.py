"""End-to-end CLI tests, from argument parsing to printed output."""

import re

import pytest

from tests.helpers import assert_rows
from tritally.cli import main
from tritally.plans.catalog import get_all_queries
from tritally.storage.store import Store

SKETCH_OPTIONS = [
    "--depth",
    "3",
    "--width",
    "64",
    "--left",
    "-5",
    "--right",
    "9",
    "--k",
    "2",
]


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout with spaces removed."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def edge_file(tmp_path):
    path = tmp_path / "k4.txt"
    path.write_text("1,2\n1,3\n1,4\n2,3\n2,4\n3,4\n")
    return path


@pytest.mark.parametrize(
    ("command", "options", "printed"),
    [
        ("triangles", [], "|k4.txt|6|4|"),
        ("triangles", ["--exact", 0, "--colors", 1, "--runs", 2], "|k4.txt|6|1|2|4.0|"),
        (
            "compare",
            ["--colors", 1, "--runs", 1, "--random-buckets"],
            "|k4.txt|6|1|1|4.0|4|",
        ),
        ("buckets", ["--buckets", 1, "--dataset", "all"], "|all|6|1|4|"),
        ("four-cycles", [], "|k4.txt|6|3|"),
        ("load-edges", ["--strict"], "edges:6rows"),
        ("load-edges", ["--strict", "--partitions"], "edges:6rows"),
        ("compact-edges", [], "vertices:4rows"),
        ("four-cliques", [], "|k4.txt|6|1|"),
    ],
)
def test_edge_commands(run, edge_file, tmp_path, command, options, printed):
    assert printed in run(command, edge_file, tmp_path / "out", *options)
    assert "quarantine:0rows" in run("read", tmp_path / "out")


def test_count_min_on_text_file(run, tmp_path):
    (tmp_path / "a,b.txt").write_text("1 2 1\n-3 1 77 2\n")
    stdout = run("count-min", tmp_path / "a,b.txt", tmp_path / "out", *SKETCH_OPTIONS)
    assert "n_total|7" in stdout
    assert "|1|1|3|3|" in run("read", tmp_path / "out", "top_items")


def test_count_sketch_replay_is_idempotent(run, awkward_data, tmp_path):
    io_args = [
        f"{awkward_data}/item_lines.parquet",
        tmp_path,
        "--format",
        "parquet",
        "--replay",
    ]
    command = ["count-sketch", *io_args, *SKETCH_OPTIONS, "--threshold", 200]
    first_output = run(*command)
    second_output = run(*command)
    assert first_output == second_output
    assert 200 <= int(re.search(r"n_total\|(\d+)", first_output)[1]) < 400


def test_query_command_runs_named_query_and_stores_result(
    run, spark, empty_data, tmp_path
):
    run("query", "edge_count", empty_data, "--output", tmp_path)
    assert_rows(Store(spark, tmp_path).read("edge_count"), [(0,)])


def test_list_command_prints_all_queries_with_descriptions(run):
    assert re.findall(r"^(\w+):\w", run("list"), re.MULTILINE) == list(
        get_all_queries()
    )


def test_invalid_argument_exits_with_error_message(run, edge_file, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("triangles", edge_file, tmp_path / "out", "--colors", 0)
    assert "colors must be an integer of at least 1" in capsys.readouterr().err
