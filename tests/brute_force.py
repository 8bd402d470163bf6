"""Brute-force reference implementations used to verify the graph algorithms."""

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable


def simple_edges(edges: Iterable[tuple]) -> set[tuple[int, int]]:
    return {(min(u, v), max(u, v)) for u, v in edges if None not in (u, v) and u != v}


def neighbors(edges: Iterable[tuple]) -> dict[Hashable, set]:
    adjacency = defaultdict(set)
    for u, v in simple_edges(edges):
        adjacency[u].add(v)
        adjacency[v].add(u)
    return adjacency


def triangles(edges: Iterable[tuple]) -> set[tuple[int, int, int]]:
    edges = simple_edges(edges)
    adjacency = neighbors(edges)
    return {
        tuple(sorted((u, v, w))) for u, v in edges for w in adjacency[u] & adjacency[v]
    }


def support(edges: Iterable[tuple]) -> Counter:
    return Counter(
        edge
        for triangle in triangles(edges)
        for edge in itertools.combinations(triangle, 2)
    )


def shared_edge_pairs(edges: Iterable[tuple]) -> int:
    return sum(math.comb(count, 2) for count in support(edges).values())


def clustering_coefficients(edges: Iterable[tuple]) -> list[float]:
    edges = simple_edges(edges)
    triangle_counts = Counter(itertools.chain.from_iterable(triangles(edges)))
    degrees = {vertex: len(adjacent) for vertex, adjacent in neighbors(edges).items()}
    return [
        triangle_counts[x] / math.comb(degree, 2)
        for x, degree in degrees.items()
        if degree > 1
    ]


def expected_suggestions(
    edges: Iterable[tuple], k: int
) -> list[tuple[int, int, int, int]]:
    adjacency, suggestions = neighbors(edges), []
    for vertex, adjacent in adjacency.items():
        ranked = sorted(
            (-len(adjacent & adjacency[x]), x)
            for x in adjacency.keys() - adjacent - {vertex}
        )
        suggestions += [
            (vertex, rank, x, -n) for rank, (n, x) in enumerate(ranked[:k], 1) if n
        ]
    return suggestions


def core(edges: Iterable[tuple], k: int) -> list[tuple[int, int]]:
    edges = simple_edges(edges)
    while True:
        degrees = Counter(itertools.chain.from_iterable(edges))
        remaining_edges = {
            edge for edge in edges if min(degrees[vertex] for vertex in edge) >= k
        }
        if remaining_edges == edges:
            return list(degrees.items())
        edges = remaining_edges


def truss(edges: Iterable[tuple], k: int) -> list[tuple[int, int, int]]:
    edges = simple_edges(edges)
    while True:
        edge_support = support(edges)
        remaining_edges = {edge for edge in edges if edge_support[edge] >= k - 2}
        if remaining_edges == edges:
            return [(*edge, edge_support[edge]) for edge in edges]
        edges = remaining_edges


def connected_components(links: Iterable[tuple]) -> list[set]:
    adjacency = neighbors(links)
    unvisited, all_components = set(adjacency), []
    while unvisited:
        members, frontier = set(), {unvisited.pop()}
        while frontier:
            members |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - members
        unvisited -= members
        all_components.append(members)
    return all_components


def components(edges: Iterable[tuple]) -> list[tuple]:
    edges = simple_edges(edges)
    all_triangles = triangles(edges)
    return [
        (
            min(members),
            len(members),
            sum(edge[0] in members for edge in edges),
            sum(triangle[0] in members for triangle in all_triangles),
        )
        for members in connected_components(edges)
    ]


def communities(edges: Iterable[tuple]) -> list[tuple]:
    all_triangles = triangles(edges)
    links = [
        ((u, v), other_edge)
        for u, v, w in all_triangles
        for other_edge in ((u, w), (v, w))
    ]
    return [
        (
            *min(members),
            sum(triangle[:2] in members for triangle in all_triangles),
            len(members),
            len(set(itertools.chain.from_iterable(members))),
        )
        for members in connected_components(links)
    ]
