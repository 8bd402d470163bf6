"""An adjacency index backed by Spark's state store, with reads and writes by key.

The index is a streaming aggregation that runs alongside the job that uses it. Input rows either add
neighbors or request a lookup, and the response contains only the requested keys.

Adjacency lists are split into *pages*, so that hubs do not cause large values or hot keys. A vertex
starts with one page. Whenever it outgrows its pages, it gets a new *generation* with eight times as
many, across which subsequent neighbors are hash-partitioned. Existing neighbors are never moved,
and a given neighbor maps to exactly one page per generation. If a vertex has multiple pages, the
first also stores its degree.

Each entry batches all new neighbors of a page, because the aggregation sorts its input several
times. Writes are idempotent, since a page is a set and a degree is aggregated with ``max``.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import copy_context

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally import settings
from tritally.functions.numeric import integer_divide, total
from tritally.operators.joins import skew_safe_join, union_by_name
from tritally.operators.parcels import coalesce_batches, offsets
from tritally.storage.folders import Location
from tritally.storage.scratch import ScratchTable, materialize, new_scratch_path
from tritally.storage.store import Commit, Store
from tritally.streaming.job import LARGE_STATE_CONF
from tritally.workers import ship_package

PAGE_NEIGHBORS = 256
ENTRY_SCHEMA = "vertex bigint, page bigint, neighbors array<bigint>, degree bigint"
_GROWTH = 8
# An index with a different prefix has an incompatible state schema and is rebuilt.
_FOLDER_PREFIX = "_index/lists-"


def is_paged(degree_col: str = "degree") -> Column:
    """Return a predicate that is true when ``degree_col`` exceeds the first page's capacity."""
    return F.col(degree_col) > PAGE_NEIGHBORS


def _generation() -> Column:
    n_digits = F.length(
        F.conv(integer_divide(F.col("degree") - 1, PAGE_NEIGHBORS), 10, _GROWTH)
    )
    return F.when(is_paged(), n_digits).otherwise(0)


def _n_pages(generation: Column | str | int) -> Column:
    """Return the number of pages in a generation, which is also the ID of its first page."""
    return F.pow(_GROWTH, generation).cast("long")


def _neighbor_page(generation: Column | str) -> Column:
    n_pages = _n_pages(generation)
    return (n_pages + F.pmod(F.xxhash64("neighbor"), n_pages)).alias("page")


def _explode_overflow_generations(rows: DataFrame) -> DataFrame:
    generations = F.explode(F.sequence(F.lit(1), _generation()))
    return rows.where(is_paged()).withColumn("generation", generations)


def first_page() -> Column:
    return _n_pages(0).alias("page")


def get_overflow_page_keys(vertices: DataFrame) -> DataFrame:
    """Return the keys of all pages except the first for the given ``vertex, degree`` rows."""
    pages = F.sequence(_n_pages("generation"), 2 * _n_pages("generation") - 1)
    generations = _explode_overflow_generations(
        vertices.select("vertex", "degree").distinct()
    )
    return generations.select("vertex", F.explode(pages).alias("page"))


def get_candidate_page_keys(arcs: DataFrame) -> DataFrame:
    """Return the keys of overflow pages that may contain the ``vertex, degree, neighbor`` rows."""
    return (
        _explode_overflow_generations(arcs)
        .select("vertex", _neighbor_page("generation"))
        .distinct()
    )


def _group_by_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group ``vertex, page, neighbor, degree`` rows into entries. Degree 0 marks a neighbor row."""
    for rows in coalesce_batches(batches):
        order = np.lexsort((rows["page"].to_numpy(), rows["vertex"].to_numpy()))
        vertices, pages, neighbors, degrees = (
            column.to_numpy()[order] for column in rows.columns
        )
        is_start = np.append(
            True, (vertices[1:] != vertices[:-1]) | (pages[1:] != pages[:-1])
        )
        starts = np.flatnonzero(is_start)
        is_neighbor = degrees == 0
        list_offsets = offsets(is_neighbor)[np.append(starts, len(order))].astype(
            np.int32
        )
        neighbor_lists = pa.ListArray.from_arrays(list_offsets, neighbors[is_neighbor])
        columns = [
            vertices[starts],
            pages[starts],
            neighbor_lists,
            np.maximum.reduceat(degrees, starts),
        ]
        yield pa.record_batch(columns, names=["vertex", "page", "neighbors", "degree"])


def build_entries(arcs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Build index entries for new ``vertex, neighbor`` rows. ``degrees`` must include them."""
    ship_package(arcs.sparkSession)
    paged = materialize(degrees.where(is_paged()))
    arcs_with_degree = skew_safe_join(
        arcs, paged.rows, ["vertex"], "left", table_rows=paged.n_rows
    )
    neighbors = arcs_with_degree.select(
        "vertex", _neighbor_page(_generation()), "neighbor"
    )
    return (
        union_by_name(neighbors, paged.rows.select("vertex", first_page(), "degree"))
        .fillna(0)
        .repartition("vertex", "page")
        .sortWithinPartitions("vertex")
        .mapInArrow(_group_by_page, ENTRY_SCHEMA)
    )


class NeighborIndex:
    """A store's running index query. Commits record its checkpoint location and progress."""

    def __init__(self, spark: SparkSession, store: Store) -> None:
        self._spark, self._store = spark, store
        self._inbox = Location(spark, new_scratch_path(spark, "lookups"))
        self._inbox.make_folder()
        metadata = store.values.get("index")
        root = Location(spark, store.path)
        is_compatible = metadata and metadata["folder"].startswith(_FOLDER_PREFIX)
        can_resume = (
            is_compatible
            and (root / f"{metadata['folder']}/commits/{metadata['step']}").exists()
        )
        self._folder = (
            metadata["folder"] if can_resume else f"{_FOLDER_PREFIX}{uuid.uuid4().hex}"
        )
        self._asker, self._scope = -1, copy_context()
        self._answers: list[tuple[int, ScratchTable]] = []

        reader = settings.clone_session(spark, LARGE_STATE_CONF).readStream
        # Input files of a step left unfinished by an earlier run may be missing. They are resent.
        reader = reader.options(recursiveFileLookup=True, ignoreMissingFiles=True)
        self._query = (
            reader.schema(f"{ENTRY_SCHEMA}, asker bigint")
            .parquet(self._inbox.path)
            .groupBy("vertex", "page")
            .agg(
                F.collect_set("neighbors").alias("neighbors"),
                *(F.max(name).alias(name) for name in ("degree", "asker")),
            )
            .writeStream.outputMode("update")
            .option("checkpointLocation", (root / self._folder).path)
            .trigger(processingTime="50 milliseconds")
            .foreachBatch(self._answer)
            .start()
        )

    @classmethod
    @contextmanager
    def running(cls, spark: SparkSession, store: Store) -> Iterator["NeighborIndex"]:
        """Resume the recorded index, or start a new one if it is missing or stale."""
        index = cls(spark, store)
        try:
            index._query.processAllAvailable()
            yield index
        finally:
            index._query.stop()

    @property
    def is_new(self) -> bool:
        """True until a commit records this index. A new index needs a full backfill."""
        return self._store.values.get("index", {}).get("folder") != self._folder

    def fetch(
        self, keys: DataFrame, commit: Commit, *new_entries: DataFrame
    ) -> ScratchTable:
        """Upsert any ``new_entries`` and return ``neighbors, degree`` for ``vertex, page`` keys.

        The result may also include pages requested earlier in the same micro-batch, if they receive
        new entries. The ``n_neighbors`` statistic counts all neighbors in the result.
        """
        self._asker, self._scope = commit.values.get("micro_batch", -1), copy_context()
        self._answers.clear()
        lookups = keys.select(
            "vertex", "page", F.lit(self._asker).cast("long").alias("asker")
        )
        staging_dir = Location(self._spark, new_scratch_path(self._spark, "lookup"))
        union_by_name(lookups, *new_entries).write.parquet(staging_dir.path)
        staging_dir.move_to(request_dir := self._inbox / uuid.uuid4().hex)
        # A poll that started before the move can end the wait early, and the response arrives
        # before its step commits. So wait for the response, then wait once more for the commit.
        while not self._answers and self._query.isActive:
            self._query.processAllAvailable()
        self._query.processAllAvailable()
        request_dir.file_system.delete(request_dir.hadoop_path, True)

        [(step, pages)] = self._answers
        commit.values["index"] = {"folder": self._folder, "step": step}
        return pages

    def _answer(self, updated_pages: DataFrame, step: int) -> None:
        requested = updated_pages.where(F.col("asker") == self._asker).drop("asker")
        requested = requested.withColumn(
            "neighbors", F.array_distinct(F.flatten("neighbors"))
        )
        requested = requested.withColumn(
            "degree", F.greatest("degree", F.size("neighbors"))
        )
        pages = self._scope.run(
            materialize, requested, n_neighbors=total(F.size("neighbors"))
        )
        self._answers.append((step, pages))
