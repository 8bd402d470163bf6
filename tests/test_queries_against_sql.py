"""Tests that each query with a reference SQL version returns the same schema and rows as the SQL."""

import importlib

import pytest

from tests.helpers import (
    SHUFFLE_JOIN_CONF,
    assert_rows,
    sorted_rows,
    run_queries,
    run_sql,
    session_settings,
)
from tritally.plans.catalog import get_all_queries

SQL = {
    name: sql
    for name, query in get_all_queries().items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
# One query for each join pattern used in the library.
JOIN_QUERIES = [
    "count_sketch_estimate",
    "edge_files_compact",
    "edge_table_merge",
    "four_clique_job",
    "learned_count_min",
    "monochromatic_edges",
    "parts_ordered_together_triangles",
    "range_request_report",
    "sketch_width_search",
    "stream_f2_by_batch",
    "stream_late_items",
    "stream_triangle_count",
    "triangle_job_approximate",
    "triangle_job_exact",
    "triangle_listing",
]


def get_column_types(table):
    return [
        (field.name, str(field.type).replace(", tz=UTC", "")) for field in table.schema
    ]


def assert_tables_equal(actual, expected):
    assert get_column_types(actual) == get_column_types(expected)
    assert_rows(actual, sorted_rows(expected))


@pytest.mark.parametrize("query", SQL)
def test_query_matches_reference_sql(query, data_dir, result):
    assert_tables_equal(result, run_sql(data_dir, SQL[query]))


@pytest.fixture(scope="module")
def outcomes_without_broadcasts(spark, awkward_data):
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        return run_queries(spark, awkward_data, JOIN_QUERIES)


@pytest.mark.parametrize("query", JOIN_QUERIES)
def test_query_matches_reference_sql_without_broadcasts(
    query, awkward_data, outcomes_without_broadcasts
):
    actual = outcomes_without_broadcasts[query].result()
    assert_tables_equal(actual, run_sql(awkward_data, SQL[query]))
