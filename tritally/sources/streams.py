"""File and socket sources for Structured Streaming."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tritally.storage.folders import Location

# Process a backlog in micro-batches of about this size to limit the work lost on failure.
_BYTES_PER_MICRO_BATCH = 64 * 2**30
_POLL_SECONDS = 0.2

# Estimates how many more rows a job needs: infinity if it reads all input, 0 once it is done.
DemandFn = Callable[[], float]


@dataclass(frozen=True)
class StreamSource:
    """A streaming DataFrame and its trigger interval.

    With an ``interval`` such as ``"1 second"``, a job polls the source until the job itself
    finishes. Without one, a job processes the available data and stops. ``name`` identifies the
    source in reports.
    """

    rows: DataFrame
    interval: str | None = None
    name: str = "stream"

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source_format: str,
        location: str,
        schema: str | None = None,
        interval: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> "StreamSource":
        """Open a ``socket`` source at ``host:port``, or a file source of any format at a path.

        Sockets and ``text`` files produce a ``line`` column; other formats require a ``schema``.
        Sockets are read once per second by default. Unlike files, they are not replayable, so they
        do not support recovery after a failure.
        """
        reader = spark.readStream.format(source_format).options(**(options or {}))
        if source_format == "socket":
            host, _, port = location.rpartition(":")
            if not host or not port.isdecimal():
                raise ValueError(f"expected host:port, not {location!r}")
            lines = reader.options(host=host, port=port).load()
            return cls(
                lines.withColumnRenamed("value", "line"),
                interval or "1 second",
                location,
            )

        if source_format != "text" and schema is None:
            raise ValueError(f"a stream of {source_format} files needs a schema")
        if not location or not Location(spark, location).has_matches():
            raise FileNotFoundError(f"no stream at {location!r}")
        if not any(key.lower().endswith("pertrigger") for key in options or {}):
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_MICRO_BATCH)
        path = str(location)
        if Location(spark, path).is_file():
            # The file source accepts only directories and globs, so match a single file by glob.
            parent_dir, separator, file_name = path.rpartition("/")
            escaped_name = re.sub(r"[][{},*?\\]", r"\\\g<0>", file_name)
            path = f"{parent_dir}{separator}{{{escaped_name}}}"
        read_schema = "line string" if source_format == "text" else schema
        return cls(reader.schema(read_schema).load(path), interval, str(location))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a copy of this source with ``func`` applied to its DataFrame."""
        return replace(self, rows=func(self.rows))

    def feed(self, query: StreamingQuery, demand: DemandFn) -> None:
        """Block until the query reading this source terminates or ``demand`` returns 0."""
        while not query.awaitTermination(_POLL_SECONDS) and demand():
            continue
