"""Tests for running independent Spark actions concurrently."""

import time
from pathlib import Path
from threading import Barrier

import pytest

from tests.helpers import create_item_df
from tritally.storage.scratch import materialize, scratch_scope
from tritally.threads import run_concurrently


def test_actions_run_concurrently_and_return_results_in_order(spark):
    both_started = Barrier(2, timeout=30)

    def action(value):
        both_started.wait()
        return value

    assert run_concurrently(spark, lambda: action("a"), lambda: action("b")) == [
        "a",
        "b",
    ]


def test_error_propagates_after_other_actions_finish(spark):
    completed = []

    def slow_action():
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed


def test_actions_inherit_job_group(spark):
    sc = spark.sparkContext
    job_group_key = "spark.jobGroup.id"
    sc.setLocalProperty(job_group_key, "nightly")
    try:
        assert run_concurrently(spark, lambda: sc.getLocalProperty(job_group_key)) == [
            "nightly"
        ]
    finally:
        sc.setLocalProperty(job_group_key, None)


def test_actions_inherit_scratch_scope(spark):
    with scratch_scope():
        [table] = run_concurrently(
            spark, lambda: materialize(create_item_df(spark, [1]))
        )
        data_file = Path(table.rows.inputFiles()[0].removeprefix("file://"))
        assert data_file.exists()
    assert not data_file.exists()
