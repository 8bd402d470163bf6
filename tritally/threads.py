"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run each action in its own thread and return the results in order.

    A short action leaves the executors idle during planning and commit, so overlapping actions
    improves utilization. Actions inherit the caller's job group and scratch scope, so they are
    cancelled and cleaned up with the caller. Exceptions are raised only after all actions have
    finished, so no writes are left in flight.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
