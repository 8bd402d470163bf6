"""Count triangles in a co-occurrence graph, where vertices that share a basket are adjacent.

Each basket forms a clique, so a single basket of a million vertices has 5e11 edges. All baskets at
or above a size threshold therefore stay implicit (:mod:`tritally.operators.implicit_cliques`), and
only the rest are expanded into edges. The threshold is chosen from the data to minimize the number
of pairs. The counts are exact for any threshold.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tritally import settings
from tritally.functions.hashing import Coloring
from tritally.functions.numeric import array_median, pair_count, total
from tritally.operators.coloring import is_monochromatic
from tritally.operators.graph import Graph
from tritally.operators.implicit_cliques import ImplicitCliques
from tritally.operators.joins import (
    self_join_within_groups,
    skew_safe_join,
    union_by_name,
)
from tritally.operators.triangles import list_triangles
from tritally.storage.scratch import ScratchTable, materialize
from tritally.threads import run_concurrently

# Baskets with fewer line items are collected into a single row and exploded into pairs.
_LARGE_BASKET = 32
# Approximate cost of a pair of vertex classes, relative to a pair of vertices.
_CLASS_PAIR_COST = 8
# Number of pairs a task can deduplicate, or sort into lists, without spilling.
_PAIRS_PER_TASK = 1_000_000


def _explode_vertex_pairs(line_items: DataFrame) -> DataFrame:
    baskets = line_items.groupBy("clique").agg(
        F.collect_set("vertex").alias("vertices")
    )
    exploded = baskets.select(
        "vertices", F.posexplode("vertices").alias("position", "u")
    )
    return exploded.select(
        "u", F.explode(F.slice("vertices", 1, F.col("position"))).alias("v")
    )


def _choose_implicit_threshold(members: ScratchTable, n_lines: int) -> float:
    """Return the cheapest power-of-two size threshold for implicit baskets, or infinity for none.

    The cost of a basket is its number of vertex pairs if explicit, and of class pairs if implicit.
    Each additional implicit basket splits classes, so they are counted for every candidate
    threshold in one pass. Classifying the vertices costs about one class pair per line item.
    """
    size = F.col("size")
    thresholds = [1 << bits - 1 for bits in members.stats["size_bits"]]
    classes = members.rows.groupBy("vertex").agg(
        *(
            F.bit_xor(F.when(size >= threshold, F.xxhash64("clique"))).alias(
                f"at_{threshold}"
            )
            for threshold in thresholds
        )
    )
    baskets = (
        skew_safe_join(members.rows, classes, ["vertex"], table_rows=members.n_rows)
        .groupBy("clique", "size")
        .agg(
            *(
                F.approx_count_distinct(name, 0.2).alias(name)
                for name in classes.columns[1:]
            )
        )
    )
    implicit_costs = (
        F.when(size >= threshold, _CLASS_PAIR_COST * F.col(f"at_{threshold}") ** 2)
        for threshold in thresholds
    )
    total_costs = (
        F.sum(cost.otherwise(size**2)) + _CLASS_PAIR_COST * n_lines
        for cost in implicit_costs
    )
    return min(
        zip(
            baskets.agg(*total_costs, F.sum(size**2)).first(),
            [*thresholds, math.inf],
            strict=True,
        )
    )[1]


def _create_session_for_pairs(spark: SparkSession, n_pairs: int) -> SparkSession:
    """Return a session with enough shuffle partitions for ``n_pairs`` pairs.

    The caller's session is sized for the line items, which are far fewer. Unlike ``repartition``,
    the config allows map-side deduplication, so a frequent pair does not become a hot key.
    """
    if n_pairs <= _PAIRS_PER_TASK:
        return spark
    n_partitions = max(
        math.ceil(n_pairs / _PAIRS_PER_TASK), settings.get_shuffle_partitions(spark)
    )
    # AQE would coalesce partitions by byte size, which underestimates the pairs they expand into.
    overrides = {
        settings.SHUFFLE_PARTITIONS: n_partitions,
        settings.COALESCE_PARTITIONS: "false",
    }
    return settings.clone_session(spark, overrides)


def _split(
    line_items: DataFrame, threshold: float | None
) -> tuple[Graph, DataFrame | None]:
    """Return the graph of the baskets below ``threshold`` and the members of the rest, if any.

    The graph is bound to a session configured for its size.
    """
    spark = line_items.sparkSession
    size = F.col("size")
    small_basket_stats = Observation()
    is_large = size >= min(threshold or math.inf, _LARGE_BASKET)
    basket_sizes = line_items.groupBy("clique").agg(F.count("*").alias("size"))
    basket_sizes = basket_sizes.observe(
        small_basket_stats, total(F.when(~is_large, pair_count(size))).alias("n_pairs")
    )
    large_baskets = materialize(basket_sizes.where(is_large))
    if not large_baskets.n_rows:
        session = _create_session_for_pairs(spark, small_basket_stats.get["n_pairs"])
        return (
            Graph.from_edges(
                _explode_vertex_pairs(settings.bind_to_session(session, line_items))
            ),
            None,
        )

    items_with_size = skew_safe_join(
        line_items,
        large_baskets.rows,
        ["clique"],
        "left",
        table_rows=large_baskets.n_rows,
    )
    members = materialize(
        items_with_size.dropna().distinct(),
        size_bits=F.collect_set(F.length(F.bin(size))),
    )
    threshold = threshold or _choose_implicit_threshold(members, line_items.count())
    medium_members = members.rows.where(size < threshold).drop("size")
    [n_medium_pairs] = (
        medium_members.groupBy("clique").count().agg(total(pair_count("count"))).first()
    )
    session = _create_session_for_pairs(
        spark, small_basket_stats.get["n_pairs"] + n_medium_pairs
    )
    items_with_size, medium_members = (
        settings.bind_to_session(session, df)
        for df in (items_with_size, medium_members)
    )
    joined = self_join_within_groups(medium_members, ["clique"], "vertex", threshold)
    medium_pairs = joined.select("vertex", "other_vertex").toDF("u", "v")
    graph = Graph.from_edges(
        union_by_name(
            _explode_vertex_pairs(items_with_size.where(size.isNull())), medium_pairs
        )
    )
    return graph, (
        None if threshold == math.inf else members.rows.where(size >= threshold)
    )


def _count_explicit_triangles(graph: Graph, colorings: Sequence[Coloring]) -> DataFrame:
    """Count all ``triangles`` in layer 0, and the monochromatic ones in one layer per coloring."""
    monochromatic_counts = (
        F.count_if(is_monochromatic(coloring, *"uvw")) for coloring in colorings
    )
    counts = list_triangles(graph).agg(
        F.array(F.count("*"), *monochromatic_counts).alias("by_layer")
    )
    layers = counts.select(F.posexplode("by_layer").alias("layer", "triangles"))
    return layers.withColumn("n_edges", F.when(F.col("layer") == 0, graph.n_edges))


def count_cooccurrence_triangles(
    line_items: DataFrame,
    basket_col: str,
    vertex_col: str,
    colorings: Sequence[Coloring],
    implicit_from: int | None = None,
) -> DataFrame:
    """Return one row with ``n_edges``, exact ``triangles`` and the color-based ``median_estimate``.

    ``line_items`` maps vertices (``vertex_col``) to baskets (``basket_col``) and is scanned several
    times. Duplicates and nulls are ignored. ``implicit_from`` overrides the automatically chosen
    threshold: baskets with at least that many line items stay implicit.
    """
    normalized = line_items.select(
        F.col(basket_col).alias("clique"),
        F.col(vertex_col).cast("long").alias("vertex"),
    )
    graph, members = _split(normalized.dropna(), implicit_from)
    if members is None:
        counts = [_count_explicit_triangles(graph, colorings)]
    else:
        cliques = ImplicitCliques(members, graph)
        counts = run_concurrently(
            line_items.sparkSession,
            lambda: _count_explicit_triangles(cliques.explicit, colorings),
            lambda: cliques.counts(colorings),
        )

    def sum_layer(layer: int, measure: str) -> Column:
        return total(F.when(F.col("layer") == layer, F.col(measure)))

    estimates = (
        sum_layer(layer, "triangles") * coloring.size**2
        for layer, coloring in enumerate(colorings, start=1)
    )
    result = union_by_name(*counts).agg(
        sum_layer(0, "n_edges").alias("n_edges"),
        sum_layer(0, "triangles").alias("triangles"),
        array_median(F.array(*estimates)).alias("median_estimate"),
    )
    # Materialize the result in the graph's session before binding it to the caller's session.
    return settings.bind_to_session(line_items.sparkSession, materialize(result).rows)
