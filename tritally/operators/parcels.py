"""Serialization of integer arrays into a single compressed value for shuffling between tasks.

A shuffled row takes several times as many bytes as the id it holds, so lists of ids bound for the
same task are packed into one binary payload (a *parcel*).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_MAX_CHUNK_BYTES = 16 << 20


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize the arrays, grouping bytes of equal significance to improve compression."""
    header = [len(arrays), *map(len, arrays)]
    values = np.concatenate([header, *arrays], dtype="<i8")
    byte_planes = values.view(np.uint8).reshape(-1, 8).T.ravel()
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialize the output of :func:`pack` into arrays of 64-bit integers."""
    byte_planes = pa.decompress(
        payload[8:], int.from_bytes(payload[:8], "little"), "zstd"
    )
    values = (
        np.stack(np.frombuffer(byte_planes, np.uint8).reshape(8, -1), axis=1)
        .view("<i8")
        .ravel()
    )
    lengths, data = np.split(values[1:], [values[0]])
    return np.split(data, np.cumsum(lengths)[:-1])


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive lists of the given sizes, plus the final end offset."""
    return np.append(0, np.cumsum(sizes))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    range_offsets = offsets(sizes)
    return np.repeat(starts - range_offsets[:-1], sizes) + np.arange(range_offsets[-1])


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of bounded size, preserving row order."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _MAX_CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
