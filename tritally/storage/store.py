"""A job's output directory: Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, but a job must keep its tables consistent and tolerate being
stopped at any time. Each change is therefore written to a new ``commit=<n>/<table>`` directory, and
a small manifest is written last. The latest manifest lists the directories that make up each table.
A commit without a manifest is incomplete and is never read. Nothing is overwritten, and nothing is
deleted unless :meth:`Store.retain` is called.

A store supports one writer process at a time and any number of concurrent readers.
"""

import copy
import json
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tritally.arguments import require_positive
from tritally.storage import layouts
from tritally.storage.folders import Location
from tritally.storage.tables import WrittenTable, write_table

# Reduces any subset of a keyed table's rows to one row per key.
MergeFn = Callable[[DataFrame], DataFrame]

# Compact parts after this many loads to limit the file count of long-running streams.
LOADS_PER_FOLD = 16
# Appended parts with at least this many rows are excluded from compaction.
_LARGE_PART_ROWS = 10_000_000
_COMMIT_PREFIX = "commit="
_MANIFEST = "_manifest.json"


class SettingsMismatchError(ValueError):
    """Raised when the requested settings differ from those the store was written with."""


class _Part(NamedTuple):
    folder: str
    n_rows: int | None
    is_folded: bool


class Store:
    """The tables and scalar values under ``path``, as of the latest commit when it was opened.

    ``settings`` are the parameters the stored state depends on. They are saved with every commit,
    and opening the store with different settings raises an error. Readers omit them.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Mapping[str, Any] | None = None
    ) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self.path = self._root.path.rstrip("/")
        self._numbers = self._root.numbered_children(_COMMIT_PREFIX)
        self._recent: deque[set[str]] | None = None
        self._own_entries: set[str] = set()
        expected = json.loads(json.dumps(settings))
        self._manifest = self._newest_manifest() or {
            "settings": expected,
            "values": {},
            "tables": {},
        }
        if settings is not None and self.settings != expected:
            raise SettingsMismatchError(
                f"{self.path} was written with {self.settings}, not {expected}"
            )

    @property
    def settings(self) -> dict[str, Any] | None:
        return self._manifest["settings"]

    @property
    def values(self) -> Mapping[str, Any]:
        """Scalars committed together with the tables, such as running totals."""
        return self._manifest["values"]

    @property
    def tables(self) -> list[str]:
        return sorted(self._manifest["tables"])

    def read(self, table: str, empty_schema: str | None = None) -> DataFrame:
        """Read ``table``. If it is missing and ``empty_schema`` is set, return an empty DataFrame."""
        if table in self.tables:
            return self._scan(table, self._parts(table))
        if empty_schema is None:
            raise FileNotFoundError(f"{self.path} has no table {table!r}")
        # limit(0) tells the optimizer that the relation is empty, so it can prune this branch.
        return self._spark.createDataFrame([], empty_schema).limit(0)

    def folders(self, table: str) -> list[str]:
        """Return the table's data directories for external readers. A replaced table has one."""
        return [f"{self.path}/{part.folder}" for part in self._parts(table)]

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Stage changes and publish them atomically if the ``with`` block exits without error."""
        commit_id = self._numbers[-1] + 1 if self._numbers else 0
        folder = f"{_COMMIT_PREFIX}{commit_id}"
        if (self._root / folder).exists():
            raise FileExistsError(
                f"another process has written to {self.path} since it was opened"
            )
        self._numbers.append(commit_id)
        manifest = copy.deepcopy(self._manifest)
        commit = Commit(self, folder, manifest)
        yield commit
        (self._root / f"{folder}/{_MANIFEST}").write_json(manifest)
        self._manifest = manifest
        if self._recent is not None:
            self._expire(f"{folder}/{_MANIFEST}", commit.written)

    def retain(self, n_commits: int) -> None:
        """Expire this instance's future writes once its last ``n_commits`` commits do not use them.

        This bounds the storage of a long-running job. Readers must finish within ``n_commits``
        commits. Pre-existing files, including those from earlier runs, are never deleted.
        """
        require_positive(n_commits=n_commits)
        self._recent = deque(self._recent or (), maxlen=n_commits)

    def _expire(self, manifest_path: str, written_dirs: Sequence[str]) -> None:
        self._own_entries.update([manifest_path, *written_dirs])
        active_dirs = {
            part.folder for table in self.tables for part in self._parts(table)
        }
        self._recent.append({manifest_path, *active_dirs})
        for entry in self._own_entries.difference(*self._recent):
            self._own_entries.remove(entry)
            file_system = self._root.file_system
            path = (self._root / entry).hadoop_path
            file_system.delete(path, True)
            if not file_system.listStatus(path.getParent()):
                file_system.delete(path.getParent(), False)

    def superseded_paths(self) -> list[str]:
        """Return unreferenced table directories. Call only while no job is writing to the store."""
        active_dirs = {
            part.folder for table in self.tables for part in self._parts(table)
        }
        commits = (f"{_COMMIT_PREFIX}{commit_id}" for commit_id in self._numbers)
        all_dirs = (
            f"{name}/{child}"
            for name in commits
            for child in (self._root / name).folders()
        )
        return [
            f"{self.path}/{folder}" for folder in all_dirs if folder not in active_dirs
        ]

    def _parts(self, table: str) -> list[_Part]:
        return [
            _Part(*part)
            for part in self._manifest["tables"].get(table, {}).get("parts", [])
        ]

    def _scan(self, table: str, parts: Sequence[_Part]) -> DataFrame:
        schema = StructType.fromJson(self._manifest["tables"][table]["schema"])
        paths = (f"{self.path}/{part.folder}" for part in parts)
        if layout := self._manifest["tables"][table].get("layout"):
            return layouts.deserialize_layout(**layout).read(
                self._spark, *paths, schema
            )
        return self._spark.read.schema(schema).parquet(*paths)

    def _newest_manifest(self) -> dict[str, Any] | None:
        for commit_id in reversed(self._numbers):
            manifest_file = self._root / f"{_COMMIT_PREFIX}{commit_id}/{_MANIFEST}"
            if manifest_file.exists():
                return manifest_file.read_json()
        return None


class Commit:
    """Staged changes to a store, not yet visible to readers. Each table may be changed once.

    Each write returns only the rows it wrote, with the ``stats`` aggregates computed over them.
    Different tables may be written from different threads.
    """

    def __init__(self, store: Store, folder: str, manifest: dict[str, Any]) -> None:
        self._store = store
        self._folder = folder
        self._tables: dict[str, Any] = manifest["tables"]
        self.values: dict[str, Any] = manifest["values"]
        self.written: list[str] = []

    def replace(self, table: str, rows: DataFrame, **stats: Column) -> WrittenTable:
        """Replace the table's contents with ``rows``."""
        return self._write(table, [], rows, **stats)

    def lay_out(self, table: str, rows: DataFrame, layout: layouts.Layout) -> None:
        """Like :meth:`replace`, but using a ``layout``, which rules out later appends or upserts."""
        folder = f"{self._folder}/{table}"
        layout.write(rows, f"{self._store.path}/{folder}")
        self.written.append(folder)
        self._tables[table] = {
            "schema": rows.schema.toNullable().jsonValue(),
            "parts": [_Part(folder, None, is_folded=False)],
            "layout": layouts.serialize_layout(layout),
        }

    def append(self, table: str, rows: DataFrame, **stats: Column) -> WrittenTable:
        """Append ``rows`` to the table."""
        return self._write(table, self._folded_parts(table, None), rows, **stats)

    def upsert(self, table: str, rows: DataFrame, merge: MergeFn) -> WrittenTable:
        """Upsert ``rows`` into a keyed table, inserting new keys and updating existing ones.

        This is merge-on-read: each load writes only its own keys, so readers must apply ``merge``.
        """
        return self._write(table, self._folded_parts(table, merge), merge(rows))

    def retire(self, table: str) -> None:
        """Remove the table from the manifest so that readers no longer see it."""
        self._tables.pop(table, None)

    def add(self, name: str, amount: int) -> None:
        """Increment a running total in ``values``."""
        self.values[name] = self.values.get(name, 0) + int(amount)

    def _write(
        self,
        table: str,
        retained_parts: Sequence[_Part],
        rows: DataFrame,
        **stats: Column,
    ) -> WrittenTable:
        folder = f"{self._folder}/{table}"
        written = write_table(rows, f"{self._store.path}/{folder}", **stats)
        self.written.append(folder)
        parts = [*retained_parts, _Part(folder, written.n_rows, is_folded=False)]
        self._tables[table] = {
            "schema": written.rows.schema.jsonValue(),
            "parts": parts,
        }
        return written

    def _folded_parts(self, table: str, merge: MergeFn | None) -> list[_Part]:
        """Return the table's parts, first compacting recent ones if enough have accumulated.

        A previously compacted part is included only if it is no larger than the other selected
        parts combined, so small loads never trigger a rewrite of a large table.
        """
        parts = self._store._parts(table)
        candidates = [part for part in parts if merge or part.n_rows < _LARGE_PART_ROWS]
        to_compact = [part for part in candidates if not part.is_folded]
        if len(to_compact) < LOADS_PER_FOLD:
            return parts
        for candidate in sorted(candidates, key=lambda part: part.n_rows):
            if candidate.is_folded and candidate.n_rows <= sum(
                part.n_rows for part in to_compact
            ):
                to_compact.append(candidate)

        df = self._store._scan(table, to_compact)
        folder = f"{self._folder}/{table}.folded"
        compacted = write_table(
            merge(df) if merge else df, f"{self._store.path}/{folder}"
        )
        self.written.append(folder)
        retained_parts = [part for part in parts if part not in to_compact]
        return [*retained_parts, _Part(folder, compacted.n_rows, is_folded=True)]


def save_table(
    rows: DataFrame, path: str, table: str, settings: Mapping[str, Any] | None = None
) -> DataFrame:
    """Replace one table in the store at ``path`` and return a DataFrame that reads it."""
    with Store(rows.sparkSession, path, settings).commit() as commit:
        return commit.replace(table, rows).rows
