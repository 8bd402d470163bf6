"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are reused or that end an iteration step are materialized to storage. This truncates
their lineage, tolerates executor loss and provides exact row counts for choosing join strategies.
Each application creates its own directory, which is deleted when the application exits.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tritally.settings import CHECKPOINT_DIR
from tritally.storage.folders import Location
from tritally.storage.tables import WrittenTable, write_table


@dataclass(frozen=True)
class ScratchTable(WrittenTable):
    """A temporary table created by :func:`materialize`."""

    _location: Location

    def discard(self) -> None:
        """Delete the table's files early. No plan that scans ``rows`` may run afterwards."""
        self._location.file_system.delete(self._location.hadoop_path, True)


_scope: ContextVar[list[ScratchTable] | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors can reach")


@functools.cache
def _unique_app_dir_name(application_id: str) -> str:
    return f"tritally-{application_id}-{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is deleted when the application exits."""
    app_dir_name = _unique_app_dir_name(spark.sparkContext.applicationId)
    app_dir = Location(spark, f"{_get_shared_dir(spark).rstrip('/')}/{app_dir_name}")
    if not app_dir.exists():
        app_dir.make_folder()
        app_dir.file_system.deleteOnExit(app_dir.hadoop_path)
    return f"{app_dir.path}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **stats: Column) -> ScratchTable:
    """Eagerly write ``rows`` to a scratch table and compute the aggregates in ``stats``."""
    path = new_scratch_path(rows.sparkSession, "table")
    return _register_in_scope(write_table(rows, path, **stats), path)


def _register_in_scope(written: WrittenTable, path: str) -> ScratchTable:
    """Register a table written to a scratch ``path`` for cleanup by the current scope, if any."""
    location = Location(written.rows.sparkSession, path)
    table = ScratchTable(written.rows, written.n_rows, written.stats, location)
    if (scoped_tables := _scope.get()) is not None:
        scoped_tables.append(table)
    return table


class ScratchSlot:
    """Holds the latest table of an iterative computation and deletes the ones it replaces."""

    def __init__(self) -> None:
        self._table: ScratchTable | None = None

    def fill(self, rows: DataFrame, **stats: Column) -> ScratchTable:
        """Materialize ``rows``, which may read the previous table, then delete that table."""
        return self._hold(materialize(rows, **stats))

    def fill_by(self, step: Callable[[], DataFrame]) -> ScratchTable:
        """Like :meth:`fill` for the result of ``step``, also deleting its intermediate tables."""
        with scratch_scope():
            df = step()
            path = new_scratch_path(df.sparkSession, "table")
            written = write_table(df, path)
        return self._hold(_register_in_scope(written, path))

    def _hold(self, table: ScratchTable) -> ScratchTable:
        previous, self._table = self._table, table
        if previous:
            previous.discard()
        return table


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that the current thread created inside the block.

    Long-running applications should wrap each unit of work in a scope, and write or collect its
    results before the block exits.
    """
    scoped_tables: list[ScratchTable] = []
    token = _scope.set(scoped_tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in scoped_tables:
            table.discard()
