"""Count and estimate four-cycles, which measure cohesion even in triangle-free graphs.

Each cycle is counted at its highest-ranked vertex and the opposite vertex. If ``n`` wedges through
lower-ranked vertices connect the two (see :mod:`tritally.operators.wedges`), they form
``n * (n - 1) / 2`` cycles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.hashing import Coloring
from tritally.functions.numeric import array_median, pair_count, relative_error, total
from tritally.operators.estimators import VertexColors
from tritally.operators.graph import Graph
from tritally.operators.joins import union_by_name
from tritally.operators.wedges import Wedges


def count_four_cycles(graph: Graph) -> DataFrame:
    """Return the number of ``four_cycles``, with or without chords.

    A single graph always yields one row. In a grouped graph, groups with no cycles may be missing.
    """
    return (
        Wedges(graph, inner_only=True)
        .low_totals()
        .groupBy(*graph.by)
        .agg(total(pair_count("n_paths")).alias("four_cycles"))
    )


def estimate_four_cycles(graph: Graph, colorings: Sequence[Coloring]) -> DataFrame:
    """Return an ``estimate`` per ``run``: ``colors ** 3`` times the monochromatic cycle count.

    Every row also includes the ``median_estimate``, the exact ``four_cycles`` and the
    ``relative_error`` between the two, which is null if there are no cycles.
    """
    graph.require_single()
    monochromatic_graph = Graph(
        VertexColors(colorings).subgraphs(graph), ["subgraph"], whole=graph
    )

    def sum_cycles(run: int | None) -> Column:
        return total(F.when(F.col("subgraph").eqNullSafe(run), F.col("four_cycles")))

    estimates = F.array(
        *(sum_cycles(run) * coloring.size**3 for run, coloring in enumerate(colorings))
    )
    median = array_median("estimates")
    return (
        union_by_name(count_four_cycles(monochromatic_graph), count_four_cycles(graph))
        .agg(estimates.alias("estimates"), sum_cycles(None).alias("four_cycles"))
        .select(
            F.posexplode("estimates").alias("run", "estimate"),
            median.alias("median_estimate"),
            "four_cycles",
            relative_error("four_cycles", median).alias("relative_error"),
        )
    )
