"""Helpers for applying vectorized Python functions to a text column in bounded-size slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tritally.workers import ship_package

# A slice ends at whichever limit is reached first. An oversized text gets its own slice.
_SLICE_BYTES = 2 << 20
_SLICE_ROWS = 1024


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def slices(sizes: np.ndarray) -> Iterator[slice]:
    """Yield consecutive row slices within the byte and row limits, given row sizes in bytes."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        byte_stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + _SLICE_BYTES, "right")
        )
        stop = min(max(byte_stop, start + 1), start + _SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array) -> Iterator[slice]:
    return slices(pc.binary_length(texts).to_numpy())


def map_texts(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Return a column that applies ``func`` to :func:`sanitized_text`, one slice at a time.

    Only the text is sent to Python. Other columns stay in the JVM, whatever their names and types.
    """
    ship_package(spark)

    @F.arrow_udf(return_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts):
                yield func(texts[rows])

    return map_texts_udf(sanitized_text())
