"""Partition a graph into subgraphs by coloring its vertices.

See Pagh and Tsourakakis, "Colorful triangle counting and a MapReduce implementation", 2012.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.arguments import require_positive
from tritally.functions.hashing import DEFAULT_PRIME, Coloring, affine_hash, residue
from tritally.functions.numeric import total
from tritally.operators.graph import (
    Graph,
    has_both_endpoints,
    join_on_endpoints,
    vertices,
)
from tritally.operators.joins import left_join_fill_zeros
from tritally.operators.triangles import list_triangles

_TRIPLE_COLUMNS = ("c0", "c1", "c2")


def color_vertices(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return ``vertex, color`` for every vertex of an edge list."""
    return vertices(edges).withColumn("color", coloring("vertex"))


def color_vertices_from_hash_params(
    hash_params: DataFrame, colors: int, prime: int = DEFAULT_PRIME
) -> DataFrame:
    """Return ``vertex, color`` from a table of hash parameters ``a, b`` for each ``vertex``."""
    require_positive(colors=colors)
    color = affine_hash(
        "vertex", residue("a", prime), residue("b", prime), colors, prime
    )
    return hash_params.select("vertex", color.alias("color"))


def is_monochromatic(coloring: Coloring, first_col: str, *other_cols: str) -> Column:
    """Return a predicate that is true where the vertices in all given columns share a color."""
    color = coloring(first_col)
    same_color = F.lit(True)
    for other_col in other_cols:
        same_color &= coloring(other_col) == color
    return same_color


def filter_monochromatic_by_hash(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Keep the edges whose endpoints share a ``color``. This requires no shuffle."""
    return edges.where(
        has_both_endpoints() & is_monochromatic(coloring, "u", "v")
    ).select(coloring("u").alias("color"), *edges.columns)


def filter_monochromatic_by_table(
    edges: DataFrame, vertex_colors: DataFrame
) -> DataFrame:
    """Keep the edges whose endpoints share a ``color`` in a table with one row per ``vertex``."""
    colored_edges = join_on_endpoints(
        edges, vertex_colors, "color", vertex_colors.count()
    )
    return colored_edges.where(F.col("u_color") == F.col("v_color")).select(
        F.col("u_color").alias("color"), *edges.columns
    )


def _endpoint_colors(coloring: Coloring) -> list[Column]:
    color_pair = coloring("u"), coloring("v")
    return [F.least(*color_pair).alias("low"), F.greatest(*color_pair).alias("high")]


def _sorted_triple() -> list[Column]:
    """Sort the colors ``low <= high`` and ``third`` into the columns ``c0 <= c1 <= c2``."""
    sorted_colors = (
        F.least("low", "third"),
        F.greatest("low", F.least("high", "third")),
        F.greatest("high", "third"),
    )
    return [
        color.alias(name)
        for color, name in zip(sorted_colors, _TRIPLE_COLUMNS, strict=True)
    ]


def _explode_color_triples(
    color_pairs: DataFrame, colors: Column, *keep_cols: str
) -> DataFrame:
    third_color = F.explode(F.sequence(F.lit(0).cast("long"), colors - 1))
    return color_pairs.withColumn("third", third_color).select(
        *_sorted_triple(), *keep_cols
    )


def replicate_to_color_triples(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Replicate each edge to every sorted triple of its endpoint colors and a third color.

    Edges with a null endpoint are dropped. Each triple receives all edges of all triangles with
    those colors, so the triples can be counted independently.
    """
    color_pairs = edges.where(has_both_endpoints()).select(
        *edges.columns, *_endpoint_colors(coloring)
    )
    return _explode_color_triples(color_pairs, F.lit(coloring.size), *edges.columns)


def _count_edges_per_triple(
    edges: DataFrame, colorings: Sequence[Coloring]
) -> DataFrame:
    """Return ``n_edges`` per number of ``colors`` and triple, replicating counts, not edges."""
    color_pairs = (
        F.struct(F.lit(coloring.size).alias("colors"), *_endpoint_colors(coloring))
        for coloring in colorings
    )
    edge_counts = (
        edges.select(F.inline(F.array(*color_pairs)))
        .groupBy("colors", "low", "high")
        .count()
    )
    return (
        _explode_color_triples(edge_counts, F.col("colors"), "colors", "count")
        .groupBy("colors", *_TRIPLE_COLUMNS)
        .agg(F.sum("count").alias("n_edges"))
    )


def summarize_color_triple_loads(
    edges: DataFrame, colorings: Sequence[Coloring]
) -> DataFrame:
    """Summarize the number and size of each coloring's triples for a simple edge list.

    Each coloring must have a different number of colors.
    """
    color_counts = [coloring.size for coloring in colorings]
    if len(set(color_counts)) != len(color_counts):
        raise ValueError(f"the numbers of colors must all differ: {color_counts}")
    color_counts_df = edges.sparkSession.range(1).select(
        F.explode(F.lit(color_counts)).alias("colors")
    )
    return (
        _count_edges_per_triple(edges, colorings)
        .unionByName(color_counts_df, allowMissingColumns=True)
        .groupBy("colors")
        .agg(
            F.count("n_edges").alias("n_triples"),
            F.max("n_edges").alias("max_edges"),
            F.min("n_edges").alias("min_edges"),
            total("n_edges").alias("n_copies"),
        )
    )


def count_by_color_triple(graph: Graph, coloring: Coloring) -> DataFrame:
    """Count ``triangles`` per color triple that has an edge. The counts sum to the exact total."""
    graph.require_single()
    counts = (
        list_triangles(graph)
        .select(*_endpoint_colors(coloring), coloring("w").alias("third"))
        .groupBy(*_sorted_triple())
        .agg(F.count("*").alias("triangles"))
    )
    return left_join_fill_zeros(
        _count_edges_per_triple(graph.edges, [coloring]).select(*_TRIPLE_COLUMNS),
        counts,
        _TRIPLE_COLUMNS,
    )
