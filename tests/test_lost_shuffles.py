"""Tests that results are unchanged when lost shuffle output forces completed tasks to rerun."""

import time

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    SHUFFLE_JOIN_CONF,
    assert_rows,
    losing_shuffle_output,
    sorted_rows,
    run_queries,
    session_settings,
)
from tritally.storage.scratch import materialize

# Together these cover salting, row numbering, random sampling, iteration and streaming commits.
QUERIES = (
    "triangle_count_exact",
    "triangle_job_balanced",
    "graph_k_core",
    "stream_report",
)


@pytest.fixture(scope="module")
def calm_and_disturbed(spark, sample_data):
    baseline = run_queries(spark, sample_data, QUERIES)
    with session_settings(spark, SHUFFLE_JOIN_CONF), losing_shuffle_output(spark):
        return baseline, run_queries(spark, sample_data, QUERIES)


def test_retried_tasks_are_counted_once_in_table_stats(spark):
    n_attempts = spark.sparkContext.accumulator(0)

    def simulate_straggler(batches):
        n_attempts.add(1)
        for batch in batches:
            time.sleep(3 if batch["id"][0].as_py() == 0 else 0)
            yield batch

    df = (
        spark.range(0, 100, 1, 4)
        .mapInArrow(simulate_straggler, "id long")
        .repartition(4, "id")
    )
    with losing_shuffle_output(spark):
        table = materialize(df, total=F.sum("id"))
    assert n_attempts.value > 4
    assert (table.n_rows, table.stats, table.rows.count()) == (
        100,
        {"total": 4950},
        100,
    )


@pytest.mark.parametrize("name", QUERIES)
def test_salted_joins_and_shuffle_loss_do_not_change_results(calm_and_disturbed, name):
    expected, actual = (runs[name].result() for runs in calm_and_disturbed)
    assert_rows(actual, sorted_rows(expected))
