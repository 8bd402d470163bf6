"""Inverted multi-index: a grid in which each cell pairs one codeword from each half of a vector.

Two codebooks of ``k`` codewords define ``k * k`` cells but need only ``2 * k`` distance
computations. The squared distance to a cell is the sum of the squared distances to its two
codewords, so cells can be visited nearest first without scanning all of them.

See Babenko and Lempitsky, "The inverted multi-index", 2012.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

_LLOYD_STEPS = 8
# Number of distances held in memory at once.
_BLOCK_VALUES = 2_000_000


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite vectors, even if their squares would overflow. Zero vectors stay zero."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.25)


def row_blocks(n_rows: int, values_per_row: int) -> Iterator[slice]:
    """Yield row slices small enough to hold ``values_per_row`` values per row in memory."""
    block_size = max(1, _BLOCK_VALUES // max(values_per_row, 1))
    return (slice(start, start + block_size) for start in range(0, n_rows, block_size))


def _relative_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_LLOYD_STEPS):
        blocks = row_blocks(len(points), n_clusters)
        nearest = np.concatenate(
            [
                _relative_squared_distances(points[x], codebook).argmin(axis=1)
                for x in blocks
            ]
        )
        sums = np.zeros_like(codebook)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=n_clusters)[:, None]
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """One codebook per vector half. Cell ``row * size + column`` pairs a codeword from each."""

    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> "MultiIndex":
        """Train ``min(size, len(sample))`` codewords per half on a sample of unit vectors."""
        rng = np.random.default_rng(0)
        halves = np.array_split(sample, 2, axis=1)
        return cls(*(_k_means(half, min(size, len(sample)), rng) for half in halves))

    @property
    def size(self) -> int:
        return len(self.rows)

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the next nearest cell of every vector at each step (multi-sequence algorithm).

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row.
        The frontier holds the first unvisited cell of each row, and the nearest is visited next.
        """
        first, second = np.split(vectors, [self.rows.shape[1]], axis=1)
        distances = _relative_squared_distances(
            first, self.rows
        ), _relative_squared_distances(second, self.columns)
        row_codes, column_codes = (
            np.argsort(x, axis=1, kind="stable") for x in distances
        )
        row_dists, column_dists = (np.sort(x, axis=1) for x in distances)
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)

        idx = np.arange(len(vectors))
        n_visited = np.zeros(row_dists.shape, np.int64)
        frontier = row_dists + column_dists[:, :1]
        for step in range(self.size**2):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = n_visited[idx, row]
            yield row_codes[idx, row] * self.size + column_codes[idx, column]
            n_visited[idx, row] += 1
            frontier[idx, row] = row_dists[idx, row] + column_dists[idx, column + 1]

    def nearest_cells(self, vectors: np.ndarray, n_cells: int) -> np.ndarray:
        """Return the ``n_cells`` nearest cells of each unit vector, nearest first."""
        blocks = (vectors[block] for block in row_blocks(len(vectors), 8 * self.size))
        return np.vstack(
            [np.column_stack([*islice(self.traverse(x), n_cells)]) for x in blocks]
        )

    def steps_to(self, vectors: np.ndarray, target_cells: np.ndarray) -> np.ndarray:
        """Return the number of traversal steps each unit vector takes to reach its target cell."""
        steps = np.zeros(len(vectors), np.int64)
        for block in row_blocks(len(vectors), 8 * self.size):
            for step, current_cells in enumerate(
                self.traverse(vectors[block]), start=1
            ):
                steps[block][current_cells == target_cells[block]] = step
                if steps[block].all():
                    break
        return steps
