"""Small test graphs with known structure."""

import itertools
import random

from tritally.arguments import MAX_LONG, MIN_LONG

TRIANGLE = [(1, 2), (2, 3), (1, 3)]
DIRTY_EDGES = [(2, 1), (1, 2), (3, 3), (None, 1), (2, None), (None, None)]
SQUARE = [(1, 2), (2, 3), (3, 4), (4, 1)]


def clique(vertices) -> list[tuple[int, int]]:
    return list(itertools.combinations(vertices, 2))


EXTREME_CLIQUE = clique([MIN_LONG, -5, 8192, MAX_LONG])


def wheel(n_spokes: int) -> list[tuple[int, int]]:
    """Build a wheel graph: a hub connected to every vertex of a cycle, one triangle per spoke."""
    rim = range(1, n_spokes + 1)
    return [(0, x) for x in rim] + [(x, x % n_spokes + 1) for x in rim]


def book(n_pages: int) -> list[tuple[int, int]]:
    """Build a book graph: ``n_pages`` triangles that share the edge between two hubs."""
    return [(-1, -2)] + [(hub, page) for hub in (-1, -2) for page in range(n_pages)]


def band(start: int, length: int, reach: int) -> list[tuple[int, int]]:
    """Build a path with each vertex connected to the next ``reach``. Peeling starts at its ends."""
    stop = start + length
    return [
        (x, y)
        for x in range(start, stop)
        for y in range(x + 1, min(x + reach + 1, stop))
    ]


def random_edges(n_vertices: int, n_rows: int, seed: int) -> list[tuple[int, int]]:
    """Generate random edges with ids centered on zero. May include self-loops and duplicates."""
    rng = random.Random(seed)
    ids = range(-n_vertices // 2, n_vertices // 2)
    return [(rng.choice(ids), rng.choice(ids)) for _ in range(n_rows)]
