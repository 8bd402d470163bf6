"""Tests for partitioned edge tables and compacted edge files. Malformed lines are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import graphs
from tests.helpers import assert_rows, get_executed_plan, frame, sorted_rows, run_sql
from tritally.jobs.edge_compaction import compact_edges, with_original_ids
from tritally.jobs.edge_loading import load_partitioned
from tritally.jobs.triangle_counts import report_triangles
from tritally.plans.edge_files_sql import EDGES_BY_FIRST_VERTEX
from tritally.sources.edge_text import LoadedEdges
from tritally.sources.tables import SCHEMAS
from tritally.storage.store import Store


@pytest.mark.parametrize("query", ["edge_table_partitioned"])
def test_source_vertices_are_counted_and_evenly_partitioned(data_dir, result):
    assert_rows(
        result.drop("partition_id"),
        sorted_rows(run_sql(data_dir, EDGES_BY_FIRST_VERTEX)),
    )
    n_vertices = Counter(result["dataset"].to_pylist())
    partition_sizes = Counter(sorted_rows(result.select(["dataset", "partition_id"])))
    for (dataset, partition), size in partition_sizes.items():
        assert 0 <= partition < 32 and size <= n_vertices[dataset] / 16 + 16


def test_partitioned_table_is_reused_without_source_file_or_shuffle(spark, tmp_path):
    source_path = tmp_path / "wheel.txt"
    output_dir = tmp_path / "it's 100% out"
    source_path.write_text(
        "".join(f"{u},{v}\n" for u, v in [*graphs.wheel(30), (0, 1), (5, 5), ("x", 1)])
    )
    load_partitioned(spark, str(source_path), output_dir, partitions=3)
    summary_df = load_partitioned(spark, str(source_path), output_dir, partitions=5)
    source_path.write_text("")
    assert "Exchange" not in get_executed_plan(summary_df)
    assert_rows(
        summary_df.where("u IN (0, 5)")["n_edges", "n_targets"], [(31, 30), (2, 2)]
    )

    edges_df = Store(spark, output_dir).read("edges")
    assert "Exchange" not in get_executed_plan(edges_df.groupBy("dataset", "u").count())
    file_bucket_id = F.regexp_extract(F.input_file_name(), r"_(\d+)\.c000", 1).cast(
        "int"
    )
    assert_rows(
        edges_df.select("partition_id", file_bucket_id).distinct(),
        zip(range(5), range(5)),
    )
    assert spark.catalog.listTables() == []
    for exact, expected in ((1, (30,)), (0, (1, 1, 30.0))):
        options = {"colors": 1, "runs": 1, "exact": exact}
        report_df = report_triangles(
            spark, LoadedEdges(output_dir), tmp_path / "report", **options
        )
        assert_rows(report_df, [("wheel.txt", 62, *expected)])
    assert_rows(
        Store(spark, tmp_path / "report").read("quarantine").select("line"), [("x,1",)]
    )


def test_invalid_partition_count_is_rejected_before_reading_input(spark, tmp_path):
    with pytest.raises(ValueError, match="partitions"):
        load_partitioned(spark, "no such files", tmp_path, partitions=0)


def test_compaction_is_idempotent_and_preserves_dataset_names_and_triangles(
    spark, tmp_path
):
    names = [
        "",
        "007",
        "a",
        "A",
        "équipe 1+1 100%~*/x=y.txt",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    lines = [f"{v}, {u}" for u, v in graphs.EXTREME_CLIQUE * 2] + ["7,7", "bad"]
    rows = [(name, line) for name in names for line in lines] + [("only a loop", "1,1")]
    source_df = frame(
        spark, [(i, *row) for i, row in enumerate(rows)], SCHEMAS["edge_lines"]
    )
    store = compact_edges(spark, source_df, tmp_path / "out")
    edge_mapping = list(
        zip(graphs.clique(range(4)), graphs.EXTREME_CLIQUE, strict=True)
    )
    expected = [(name, *new, *old) for name in names for new, old in edge_mapping]
    assert_rows(with_original_ids(store), expected)
    assert store.read("quarantine").count() == len(names)

    [edges_dir] = store.folders("edges")
    written_text = "".join(
        part.read_text() for part in Path(edges_dir).glob("name=007.parts/part-*")
    )
    assert sorted(written_text.splitlines()) == [
        "0,1",
        "0,2",
        "0,3",
        "1,2",
        "1,3",
        "2,3",
    ]
    report_df = report_triangles(
        spark, edges_dir, tmp_path / "report", colors=1, runs=1, exact=1
    )
    assert_rows(report_df, [(name, 6, 4) for name in names])
    recompacted_store = compact_edges(spark, edges_dir, tmp_path / "out")
    assert_rows(recompacted_store.read("edges"), [row[:3] for row in expected])
