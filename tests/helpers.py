"""Test helpers for building inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tritally import settings
from tritally.plans.catalog import get_all_queries
from tritally.sources.tables import SCHEMAS, table_path

# Force small inputs onto the large-input code path: disable broadcast joins and salt hot keys.
SHUFFLE_JOIN_CONF = {
    settings.MAX_BROADCAST_VALUES: 0,
    settings.MIN_HOT_KEY_ROWS: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def session_settings(spark: SparkSession, overrides: Mapping[str, object]):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def losing_shuffle_output(spark: SparkSession):
    """Simulate repeated loss of the worker that holds all shuffle output.

    As with executor loss, running tasks hit fetch failures and completed tasks are recomputed.
    The interval between losses increases so that every job eventually completes.
    """
    context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    host = context.env().blockManager().blockManagerId().host()

    def inject_worker_losses() -> int:
        n_losses = 0
        while not stop_event.wait(0.5 + 0.2 * n_losses):
            context.dagScheduler().workerRemoved("worker", host, "lost for a test")
            n_losses += 1
        return n_losses

    with ThreadPoolExecutor(max_workers=1) as pool:
        losses_future = pool.submit(inject_worker_losses)
        try:
            yield
        finally:
            stop_event.set()
    assert losses_future.result(), "the work ended before anything was lost"


_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """A table of tuples under a schema written like ``"u bigint, v bigint"``."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def create_edge_df(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    return frame(spark, edges, "u bigint, v bigint")


def create_item_df(spark: SparkSession, items: Iterable[int | None]) -> DataFrame:
    return frame(spark, [(item,) for item in items], "item bigint")


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last and timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    columns = (map(strip_timezone, column.to_pylist()) for column in table.columns)
    return _sort_rows(zip(*columns, strict=True))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order: doubles to nine significant digits, the rest exactly."""
    actual_rows = sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for value, expected_value in zip(row, expected_row, strict=True):
            if isinstance(value, float) and expected_value is not None:
                is_equal = math.isclose(
                    value, expected_value, rel_tol=1e-9, abs_tol=1e-12
                )
            else:
                is_equal = value == expected_value
            assert is_equal, f"{row} instead of {expected_row}"


def run_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Run catalog queries to completion, returning futures that hold an Arrow table or an error.

    Queries on small tables spend most of their time waiting, so they run concurrently.
    """

    def run_query(name: str) -> pa.Table:
        return get_all_queries()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(names)}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
