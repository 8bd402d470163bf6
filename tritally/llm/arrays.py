"""NumPy views of Arrow columns. Variable-length rows are stored as a flat array plus offsets."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Values per chunk, to bound memory in steps that allocate many bytes per word or character.
_CHUNK_VALUES = 1 << 17


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all ``keys``."""
    is_run_start = np.ones(len(keys[0]) + 1, dtype=bool)
    is_run_start[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions inside any ``range(start, stop)``."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, stops, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    The first offset is always 0.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes of a string or binary array."""
        binaries = strings.cast(pa.large_binary())
        _, offset_buffer, data = binaries.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(binaries) + 1, 8 * binaries.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Convert an Arrow array of numeric lists. Null lists become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            pc.list_flatten(lists).to_numpy(zero_copy_only=False),
            lengths_to_offsets(lengths),
        )

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "Ragged":
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def of_chunks(cls, chunks: Iterable["Ragged"]) -> "Ragged":
        """Reassemble rows from per-chunk results, which must exclude the :meth:`chunks` overlap."""
        values, offsets = zip(
            *((chunk.values, chunk.offsets) for chunk in chunks), strict=True
        )
        return cls(np.concatenate(values), sum(offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @cached_property
    def starts(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.offsets[:-1][self.lengths > 0]

    def chunks(
        self, overlap: int = 0, size: int | None = None
    ) -> Iterator[tuple["Ragged", int]]:
        """Split the flat values into one or more chunks of up to ``size``, each keeping all rows.

        Each chunk is prefixed with up to ``overlap`` preceding values and is yielded together with
        the length of that prefix.
        """
        size = size or _CHUNK_VALUES
        for start in range(0, max(len(self.values), 1), size):
            overlap_start = max(start - overlap, 0)
            stop = start + size
            offsets = self.offsets.clip(overlap_start, stop) - overlap_start
            yield Ragged(
                self.values[overlap_start:stop], offsets
            ), start - overlap_start

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by ``mask``, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value with all values of the ``table`` row that it indexes."""
        lengths = table.lengths[self.values]
        values = table.values[concat_ranges(table.offsets[self.values], lengths)]
        return Ragged(values, lengths_to_offsets(lengths)[self.offsets])

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which is aligned with ``values``, within each row."""
        return np.bincount(self.row_numbers, weights, len(self))

    def sorted_sets(self) -> "Ragged":
        """Return the distinct values of each row in ascending order."""
        ordered = Ragged(self.values.copy(), self.offsets)
        return ordered.where(ordered.sort_rows())

    def sort_rows(self) -> np.ndarray:
        """Sort each row in place and return a mask of each value's first occurrence in its row."""
        for row in self:
            row.sort()
        is_first = np.ones(len(self.values) + 1, dtype=bool)
        is_first[1:-1] = self.values[1:] != self.values[:-1]
        is_first[self.offsets] = True
        return is_first[:-1]

    def to_matrix(self) -> np.ndarray:
        """Reshape to a 2-D array. Requires at least one row, and all rows of equal length."""
        return self.values.reshape(len(self), -1)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binaries(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split on ASCII whitespace and return dictionary-encoded words and their vocabulary."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    words = Ragged(
        encoded.indices.to_numpy(),
        lengths_to_offsets(pc.list_value_length(parts).to_numpy()),
    )
    empty_id = pc.index(encoded.dictionary, "").as_py()
    return (
        words if empty_id < 0 else words.where(words.values != empty_id)
    ), encoded.dictionary


def join_words(words: Ragged, vocabulary: pa.Array) -> pa.Array:
    """Reverse :func:`split_words`, joining the words of each row with single spaces."""
    offsets = pa.array(words.offsets, pa.int32())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, vocabulary.take(words.values)), " "
    )


def ngram_hashes(words: Ragged, width: int) -> Ragged:
    """Hash every n-gram of ``width`` word hashes. A shorter, non-empty row produces one hash."""
    padded_starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    n_padded = len(words.values) + (width - 1) * len(words)
    padded = np.zeros(n_padded + width, np.uint64)
    padded[concat_ranges(padded_starts, words.lengths)] = words.values
    hashes = np.zeros(n_padded, np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift + n_padded]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return Ragged(
        hashes[concat_ranges(padded_starts, counts)], lengths_to_offsets(counts)
    )


def ngram_sets(
    words: Ragged, word_hashes: np.ndarray, width: int, bits: int = 64
) -> Ragged:
    """Return the top ``bits`` of each row's :func:`ngram_hashes`, deduplicated and sorted.

    ``words`` holds indices into ``word_hashes`` and is hashed one chunk at a time.
    """
    offsets = lengths_to_offsets(
        np.maximum(words.lengths - width + 1, words.lengths > 0)
    )
    hashes = np.empty(offsets[-1], np.uint64)
    n_written = 0
    for chunk, n_overlap in words.chunks(width - 1):
        chunk_hashes = ngram_hashes(
            Ragged(word_hashes[chunk.values], chunk.offsets), width
        )
        # Skip fragments of longer rows that are too short to form an n-gram. A row shorter than
        # `width` is counted only in the chunk where it ends.
        row_mask = (chunk.lengths >= np.minimum(words.lengths, width)) & (
            chunk.offsets[1:] > n_overlap
        )
        new_hashes = chunk_hashes.values[np.repeat(row_mask, chunk_hashes.lengths)]
        hashes[n_written : n_written + len(new_hashes)] = new_hashes >> 64 - bits
        n_written += len(new_hashes)
    is_first = Ragged(hashes, offsets).sort_rows()
    lengths = np.fromiter(map(np.count_nonzero, Ragged(is_first, offsets)), np.int64)
    return Ragged(hashes[is_first], lengths_to_offsets(lengths))


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Row ``i`` stores ``values`` at the indices ``columns[i]``."""

    columns: Ragged
    values: np.ndarray
    width: int

    # Spark DDL schema of a single row.
    TYPE = "columns array<int>, values array<float>"
    # Make NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "SparseRows":
        rows, columns = np.nonzero(matrix)
        offsets = np.searchsorted(rows, np.arange(len(matrix) + 1))
        return cls(Ragged(columns, offsets), matrix[rows, columns], matrix.shape[1])

    @classmethod
    def of_structs(cls, rows: pa.ChunkedArray, width: int) -> "SparseRows":
        columns, values = map(Ragged.of_lists, rows.flatten())
        return cls(columns, values.values, width)

    def to_structs(self) -> pa.Array:
        fields = self.columns.values.astype(np.int32), self.values.astype(np.float32)
        lists = [Ragged(field, self.columns.offsets).to_lists() for field in fields]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        return self.columns[row], Ragged(self.values, self.columns.offsets)[row]

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.columns), self.width

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return self.columns.row_sums(self.values * vector[self.columns.values])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        products = self.values * vector[self.columns.row_numbers]
        return np.bincount(self.columns.values, products, self.width)
