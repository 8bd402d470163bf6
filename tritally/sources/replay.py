"""Replay a recorded stream as complete batches in ascending ``batch_id`` order.

Spark's file source is unaware of row order within a table, so the recording is split into slices
of consecutive batches with similar row counts. Each slice is a directory with any number of files.
Slices are moved one at a time into an inbox directory watched by a running query, so each becomes
one micro-batch. Like Spark checkpoints, this requires a file system with atomic renames.

Slices are staged lazily, in passes of 1, 2, 4, ... slices, and each pass is capped by the job's
remaining demand for rows. A job that stops early therefore copies little more than it reads, and a
job that reads everything scans the recording only a logarithmic number of times, even if its files
are unsorted.
"""

import itertools
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tritally.arguments import require_positive
from tritally.functions.numeric import total
from tritally.operators.joins import skew_safe_join
from tritally.operators.ordering import RowOrder
from tritally.sources.streams import DemandFn, StreamSource
from tritally.storage.folders import Location
from tritally.storage.scratch import ScratchTable, materialize, new_scratch_path

_ROWS_PER_SLICE = 4_000_000_000
_SLICE_PREFIX = "slice="


@dataclass(frozen=True, kw_only=True)
class Replay(StreamSource):
    """A resumable replay of a recorded stream. Undelivered slices carry over to the next run."""

    recording: DataFrame
    folder: Location
    batch_sizes: ScratchTable
    n_slices: int
    max_deliveries: int | None = None

    @classmethod
    def of(
        cls,
        recording: DataFrame,
        path: str | None = None,
        slices: int | None = None,
        name: str = "recording",
    ) -> "Replay":
        """Start a replay in the directory ``path``, or resume the existing one.

        ``path`` defaults to a scratch directory, and ``slices`` to a count that gives about four
        billion rows per slice. Batches are never split, so there may be fewer slices than requested.
        """
        if slices is not None:
            require_positive(slices=slices)
        spark = recording.sparkSession
        replay_dir = Location(spark, path or new_scratch_path(spark, "replay"))
        inbox = replay_dir / "inbox"
        inbox.make_folder()
        sizes = materialize(
            recording.groupBy("batch_id").count().dropna(), n_rows=total("count")
        )
        reader = spark.readStream.schema(recording.schema).option(
            "recursiveFileLookup", True
        )
        return cls(
            reader.parquet(inbox.path),
            interval="50 milliseconds",
            name=name,
            recording=recording,
            folder=replay_dir,
            batch_sizes=sizes,
            n_slices=slices or math.ceil(sizes.stats["n_rows"] / _ROWS_PER_SLICE),
        )

    def pausing_after(self, slices: int) -> "Replay":
        """Return a copy of this replay that ends each run after ``slices`` more slices."""
        return replace(self, max_deliveries=slices)

    def feed(self, query: StreamingQuery, demand: DemandFn) -> None:
        for _ in self.deliveries(demand):
            query.processAllAvailable()
            if not demand():
                return

    def deliveries(self, demand: DemandFn = lambda: math.inf) -> Iterator[None]:
        """Yield whenever the inbox has input. The caller must process it all before advancing."""
        inbox = self.folder / "inbox"
        if inbox.folders():
            # A previous run may have stopped before fully processing the last delivered slice.
            yield
        for staging_dir, name in itertools.islice(
            self._undelivered(demand), self.max_deliveries
        ):
            (staging_dir / name).move_to(inbox / name)
            yield

    def _undelivered(self, demand: DemandFn) -> Iterator[tuple[Location, str]]:
        progress = {"n_rows": 0, "n_slices": 0}
        while progress["n_rows"] < self.batch_sizes.stats["n_rows"]:
            marker = self.folder / f"copied-from-{progress['n_rows']}.json"
            if not marker.exists():
                marker.write_json(
                    self._copy(progress["n_rows"], progress["n_slices"], demand())
                )
            progress = marker.read_json()
            staging_dir = self.folder / progress["folder"]
            for slice_id in staging_dir.numbered_children(_SLICE_PREFIX):
                yield staging_dir, f"{_SLICE_PREFIX}{slice_id}"

    def _copy(
        self, rows_copied: int, slices_copied: int, rows_requested: float
    ) -> dict:
        """Stage the next slices and return their directory and cumulative row and slice counts."""
        sizes = self.batch_sizes
        relative_midpoint = (F.col("before") + F.col("count") / 2) / sizes.stats[
            "n_rows"
        ]
        pending_df = (
            RowOrder.of_batches(sizes.n_rows)
            .sum_before(sizes.rows, before="count")
            .where(
                F.col("before").between(rows_copied, rows_copied + rows_requested - 1)
            )
            .withColumn("share", F.floor(relative_midpoint * self.n_slices))
        )
        slice_offset = F.col("share") - pending_df.agg(F.min("share")).scalar()
        selected_df = pending_df.withColumn("slice", slices_copied + slice_offset)
        selected_df = selected_df.where(F.col("slice") <= 2 * slices_copied)
        first_batch, last_batch, n_batches, n_rows, last_slice = selected_df.agg(
            F.min("batch_id"),
            F.max("batch_id"),
            F.count("*"),
            F.sum("count"),
            F.max("slice"),
        ).first()

        df = self.recording.where(F.col("batch_id").between(first_batch, last_batch))
        # Use a unique directory per attempt so output from an interrupted one cannot block a retry.
        dir_name = f"copies-{uuid.uuid4().hex}"
        if last_slice == slices_copied:
            df.write.parquet(
                (self.folder / f"{dir_name}/{_SLICE_PREFIX}{last_slice}").path
            )
        else:
            slice_lookup_df = selected_df.select("batch_id", "slice")
            sliced_df = skew_safe_join(
                df, slice_lookup_df, ["batch_id"], table_rows=n_batches
            )
            sliced_df.write.partitionBy("slice").parquet((self.folder / dir_name).path)
        return {
            "folder": dir_name,
            "n_rows": rows_copied + n_rows,
            "n_slices": last_slice + 1,
        }
