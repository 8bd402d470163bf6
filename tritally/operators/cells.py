"""Triangle enumeration for graphs with long adjacency lists.

Sending an adjacency list to each of its targets shuffles data quadratic in its length. Instead,
vertices are hashed to a few colors, and each pair of colors defines a *cell*. A cell's task indexes
the edges between its colors, then streams over the targets of those colors in every adjacency list.
Any two targets in a list that are connected by an edge close a triangle. Each target is therefore
shuffled once per color, regardless of the length of its list.

See Park, Myaeng and Kang, "PTE: enumerating trillion triangles on distributed systems", 2016.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tritally import settings
from tritally.operators.parcels import (
    coalesce_batches,
    offsets,
    pack,
    concat_ranges,
    unpack,
)
from tritally.storage.scratch import ScratchTable
from tritally.workers import ship_package

_EDGES_PER_CELL = 4_000_000
_MIN_COLORS = 8
_PAIRS_PER_CHUNK = 250_000
_CELL_PAYLOAD_SCHEMA = pa.schema(
    {
        "cell": pa.int32(),
        "is_list": pa.bool_(),
        "left": pa.binary(),
        "right": pa.binary(),
    }
)
_TRIANGLE_COLUMNS = ["lowest", "left", "right"]


def _choose_n_colors(adjacency: ScratchTable) -> int:
    return max(
        math.ceil(math.sqrt(2 * adjacency.stats["n_entries"] / _EDGES_PER_CELL)),
        _MIN_COLORS,
    )


def is_cheaper_than_join(adjacency: ScratchTable) -> bool:
    """Return whether cell partitioning would shuffle fewer ids than joining the adjacency lists.

    ``adjacency`` has the columns ``source, targets``. Its statistics hold the total ``n_entries``
    and ``n_pairs`` within all lists.
    """
    n_entries = adjacency.stats["n_entries"]
    n_colors = _choose_n_colors(adjacency)
    if 2 * n_entries <= settings.get_max_broadcast_values(adjacency.rows.sparkSession):
        return False
    n_shuffled = (n_colors + 3) * n_entries + math.comb(
        n_colors + 1, 2
    ) * adjacency.n_rows
    return n_shuffled < adjacency.stats["n_pairs"]


def find_closed_wedges(adjacency: ScratchTable) -> DataFrame:
    """Find every pair of targets ``left, right`` of a source ``lowest`` that share an edge."""
    ship_package(adjacency.rows.sparkSession)
    n_colors = _choose_n_colors(adjacency)

    def emit_cell_payloads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches):
            for row in _partition_into_cells(table, n_colors):
                yield pa.record_batch(
                    [[value] for value in row], schema=_CELL_PAYLOAD_SCHEMA
                )

    return (
        adjacency.rows.mapInArrow(
            emit_cell_payloads, "cell int, is_list boolean, left binary, right binary"
        )
        .repartitionById(math.comb(n_colors + 1, 2), "cell")
        .sortWithinPartitions("cell", "is_list")
        .mapInArrow(
            _find_cell_triangles,
            ", ".join(f"{name} long" for name in _TRIANGLE_COLUMNS),
        )
    )


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return (pd.util.hash_array(ids) >> 1).view(np.int64)


def _partition_into_cells(
    adjacency: pa.Table, n_colors: int
) -> Iterator[tuple[int, bool, bytes, bytes]]:
    """Yield two rows per cell: its edges, and the adjacency lists filtered to its colors."""
    sources = adjacency["source"].to_numpy()
    target_lists = adjacency["targets"].combine_chunks()
    targets = target_lists.flatten().to_numpy()
    parents = target_lists.value_parent_indices().to_numpy()
    colors = _hash_ids(targets) % n_colors
    source_colors = (_hash_ids(sources) % n_colors)[parents]
    left_payloads = []
    right_payloads = []
    edges_by_colors = {}
    for color in range(n_colors):
        indices = np.flatnonzero(colors == color)
        src_rows = parents[indices]
        dst_ids = targets[indices]
        src_colors = source_colors[indices]
        sizes = np.bincount(src_rows, minlength=len(sources))
        left_payloads.append(pack(sources, sizes, dst_ids))
        right_payloads.append(pack(sizes, dst_ids))
        for src_color in range(n_colors):
            mask = src_colors == src_color
            edges_by_colors[src_color, color] = np.array(
                [sources[src_rows[mask]], dst_ids[mask]]
            )
    for cell, (low, high) in enumerate(
        combinations_with_replacement(range(n_colors), 2)
    ):
        edges = edges_by_colors[low, high]
        if low != high:
            edges = np.hstack([edges, edges_by_colors[high, low][::-1]])
        yield cell, False, *map(pack, edges)
        yield cell, True, left_payloads[low], right_payloads[high]


class _CellEdgeIndex:
    """An index of one cell's edges. A hash bitmap rejects most pairs before the exact lookup."""

    def __init__(self, lefts: np.ndarray, rights: np.ndarray) -> None:
        self._lefts = pd.Index(lefts).unique()
        self._rights = pd.Index(rights).unique()
        self._edges = pd.Index(self._keys(lefts, rights))
        self._is_taken = np.zeros(16 << len(lefts).bit_length(), bool)
        self._is_taken[self._slots(lefts) ^ self._slots(~rights)] = True

    def _slots(self, ids: np.ndarray) -> np.ndarray:
        return (_hash_ids(ids) >> 24) & (len(self._is_taken) - 1)

    def _keys(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Encode each pair as an integer key. Unknown endpoints map to -1, so they match no edge."""
        width = len(self._rights) + 1
        return self._lefts.get_indexer(lefts) * width + self._rights.get_indexer(rights)

    def triangles(
        self, left_payload: bytes, right_payload: bytes
    ) -> Iterator[pa.RecordBatch]:
        (sources, n_lefts, lefts), (n_rights, rights) = unpack(left_payload), unpack(
            right_payload
        )
        parents = np.repeat(np.arange(len(sources)), n_lefts)
        starts = offsets(n_rights)[parents]
        sizes = n_rights[parents]
        left_slots = self._slots(lefts)
        right_slots = self._slots(~rights)
        pair_offsets = offsets(sizes)
        chunk_starts = np.searchsorted(
            pair_offsets, np.arange(0, pair_offsets[-1], _PAIRS_PER_CHUNK)
        )
        for first, stop in pairwise([*chunk_starts, len(lefts)]):
            left = np.repeat(np.arange(first, stop), sizes[first:stop])
            right = concat_ranges(starts[first:stop], sizes[first:stop])
            candidates = np.flatnonzero(
                self._is_taken[left_slots[left] ^ right_slots[right]]
            )
            left, right = left[candidates], right[candidates]
            is_edge = (
                self._edges.get_indexer(self._keys(lefts[left], rights[right])) >= 0
            )
            left, right = left[is_edge], right[is_edge]
            yield pa.record_batch(
                [sources[parents[left]], lefts[left], rights[right]], _TRIANGLE_COLUMNS
            )


def _find_cell_triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each cell's triangles. Rows must be sorted by cell, with edges before adjacency lists."""
    edges = []
    for batch in batches:
        for is_list, left, right in zip(*batch.columns[1:], strict=True):
            if not is_list.as_py():
                edges.append(np.array(unpack(left.as_py()) + unpack(right.as_py())))
                continue
            if edges:
                edge_index = _CellEdgeIndex(*np.hstack(edges))
                edges = []
            yield from edge_index.triangles(left.as_py(), right.as_py())
