"""Tests for physical plan properties that matter on large inputs."""

import re

import pytest

from tests.helpers import get_executed_plan
from tritally.plans import graphs, items, sketches


def test_range_filter_and_projection_are_pushed_down_to_scan(spark, sample_data):
    plan = get_executed_plan(items.item_range_filter(spark, sample_data))
    assert "GreaterThanOrEqual(item,2), LessThanOrEqual(item,2000000000)" in plan
    assert "ReadSchema: struct<message_id:bigint,item:bigint>" in plan


def test_replicating_edges_to_color_triples_does_not_shuffle(spark, sample_data):
    assert "Exchange" not in get_executed_plan(
        graphs.edge_color_triples(spark, sample_data)
    )


@pytest.mark.parametrize(
    "query", [sketches.count_sketch_estimate, sketches.count_min_estimate]
)
def test_sketches_shuffle_residues_but_not_items_or_probes(spark, sample_data, query):
    plan = get_executed_plan(query(spark, sample_data))
    residue_col = re.search(r"\[pmod\(item#\w+, 8191\) AS (\w+)#", plan)[1]
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == [
        "row_id",
        residue_col,
    ]


@pytest.mark.parametrize(
    "query", [graphs.graph_profile, items.item_counts, items.kth_largest_frequency]
)
def test_multi_metric_summaries_scan_table_once(spark, sample_data, query):
    assert get_executed_plan(query(spark, sample_data)).count("FileScan") == 1
