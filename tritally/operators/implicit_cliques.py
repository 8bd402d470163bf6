"""Edge and triangle counts for a graph in which some cliques are given only by their members.

A vertex's ``home`` clique is the largest clique that contains it. Vertices that belong to exactly
the same cliques form an equivalence ``class``. Triangles fall into three cases by home clique:

- Those within one home clique are computed from its size.
- Those with two vertices in one home clique are computed from the third's neighbor count there.
- The rest are weighted triangles in a graph of classes, where one *superedge* represents many
  edges. There are no superedges within a home clique, so this graph grows only with clique overlap.

Everything is counted once per ``layer``. Layer 0 is the full graph with a single color. Layer ``r``
is the graph under coloring ``r``, without the edges between different colors.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.hashing import Coloring
from tritally.functions.numeric import pair_count, integer_divide, total, wide_product
from tritally.operators.graph import (
    Graph,
    explode_directions,
    explode_endpoints,
    join_on_endpoints,
    to_simple_edges,
)
from tritally.operators.joins import (
    self_join_within_groups,
    skew_safe_join,
    union_by_name,
)
from tritally.operators.triangles import list_triangles
from tritally.storage.scratch import ScratchTable, materialize
from tritally.threads import run_concurrently

_LAYER_COLOR_KEY = ["layer", "color"]
# Superedge kinds: all vertex pairs of two classes that share a clique (_FULL), the explicit edges
# between two classes that do not (_PARTIAL), or those between a class and one vertex (_FAN).
# The values are chosen so that their sum identifies the kinds of a triangle's sides.
_FULL, _PARTIAL, _FAN = 0, 1, 4


def _places(members: DataFrame, edges: DataFrame) -> ScratchTable:
    """Assign each ``vertex`` its ``home``, a negative ``class`` id and a non-negative ``node`` id.

    A vertex's set of cliques is identified by a 128-bit fingerprint, so it is never collected into
    a list.
    """
    fingerprint_cols = ["high", "low"]
    clique_vertices = members.groupBy("vertex").agg(
        *(
            F.bit_xor(F.xxhash64(F.lit(name), "clique")).alias(name)
            for name in fingerprint_cols
        ),
        F.max(F.struct("size", "clique"))["clique"].alias("home"),
    )
    all_vertices = clique_vertices.join(
        edges.select(explode_endpoints()).distinct(), "vertex", "full"
    )
    # Materialize the generated ids so that they are stable across later scans.
    vertices = materialize(
        all_vertices.withColumn("node", F.monotonically_increasing_id())
    ).rows
    class_id = (-1 - F.min("node")).alias("class")
    classes = materialize(vertices.dropna().groupBy(*fingerprint_cols).agg(class_id))
    classified = skew_safe_join(
        vertices, classes.rows, fingerprint_cols, "left", table_rows=classes.n_rows
    )
    return materialize(classified.drop(*fingerprint_cols))


def _links(members: DataFrame, assignments: ScratchTable) -> ScratchTable:
    """Return the class pairs ``u < v`` that share a clique but have different home cliques."""
    joined = skew_safe_join(
        members, assignments.rows, ["vertex"], table_rows=assignments.n_rows
    )
    clique_classes = materialize(joined.select("clique", "class", "home").distinct())
    pairs = self_join_within_groups(
        clique_classes.rows, ["clique"], "class", largest=clique_classes.n_rows
    )
    cross_home_pairs = pairs.where(F.col("home") != F.col("other_home"))
    return materialize(
        to_simple_edges(cross_home_pairs.select("class", "other_class").toDF("u", "v"))
    )


class ImplicitCliques:
    """The union of a graph with cliques given as distinct ``clique, size, vertex`` rows.

    ``explicit`` is the graph of the edges that are not implied by any clique.
    """

    def __init__(self, members: DataFrame, graph: Graph) -> None:
        self._places = assignments = _places(members, graph.edges)
        self._links = class_links = _links(members, assignments)
        vertex_attrs = assignments.rows.select(
            "vertex", F.struct("node", "class", "home").alias("place")
        )
        class_cols = "u_place.class", "v_place.class"
        cross_home_edges = (
            join_on_endpoints(
                graph.edges,
                vertex_attrs,
                "place",
                2 * assignments.n_rows,
                hubs=graph.hubs,
            )
            .where(
                F.coalesce(F.col("u_place.home") != F.col("v_place.home"), F.lit(True))
            )
            .withColumns({"low": F.least(*class_cols), "high": F.greatest(*class_cols)})
        )
        implied = class_links.rows.toDF("low", "high")
        self.explicit = Graph.from_simple_edges(
            skew_safe_join(
                cross_home_edges,
                implied,
                implied.columns,
                "left_anti",
                table_rows=class_links.n_rows,
            )
        )

    def counts(self, colorings: Sequence[Coloring]) -> DataFrame:
        """Count the implied edges (``n_edges``) and the ``triangles`` using any, per ``layer``."""
        class_sizes = materialize(
            self._places.rows.dropna()
            .select(
                "class",
                "home",
                F.posexplode(_layer_colors("vertex", colorings)).alias(
                    *_LAYER_COLOR_KEY
                ),
            )
            .groupBy(*_LAYER_COLOR_KEY, "class", "home")
            .agg(F.count("*").alias("size"))
        )
        superedges = materialize(self._bundles(class_sizes, colorings)).rows

        def sum_by_layer(partial_counts: DataFrame) -> DataFrame:
            sums = (
                F.sum(name).alias(name)
                for name in partial_counts.columns
                if name != "layer"
            )
            return materialize(partial_counts.groupBy("layer").agg(*sums)).rows

        subtotals = run_concurrently(
            superedges.sparkSession,
            lambda: sum_by_layer(
                union_by_name(
                    _count_within_clique(class_sizes.rows),
                    _count_across_two_cliques(superedges),
                )
            ),
            lambda: sum_by_layer(_count_across_three_cliques(superedges)),
        )
        return (
            union_by_name(*subtotals)
            .groupBy("layer")
            .sum("n_edges", "triangles")
            .toDF(*subtotals[0].columns)
        )

    def _bundles(
        self, class_sizes: ScratchTable, colorings: Sequence[Coloring]
    ) -> DataFrame:
        """Build the superedges ``u < v`` for each layer and color.

        Each has a ``kind``, an explicit edge ``count``, and its endpoints' sizes and home cliques.
        """
        layer_colors = F.posexplode(_layer_colors("u", colorings)).alias(
            *_LAYER_COLOR_KEY
        )
        is_monochromatic = F.get(_layer_colors("v", colorings), "layer") == F.col(
            "color"
        )
        edges = self.explicit.edges.select("*", layer_colors).where(is_monochromatic)
        fan_edges = (
            edges.select(
                *_LAYER_COLOR_KEY,
                F.col("u_place").alias("u"),
                F.col("v_place").alias("v"),
            )
            .select(*_LAYER_COLOR_KEY, explode_directions())
            .selectExpr(
                *_LAYER_COLOR_KEY,
                "neighbor.class u",
                "neighbor.home u_home",
                "vertex.node v",
            )
            .dropna()
            .groupBy(*_LAYER_COLOR_KEY, "u", "u_home", "v")
            .count()
            .withColumns({"kind": F.lit(_FAN), "v_size": F.lit(1)})
        )
        partial_edges = (
            edges.where(F.col("low") < F.col("high"))
            .groupBy(
                *_LAYER_COLOR_KEY, F.col("low").alias("u"), F.col("high").alias("v")
            )
            .count()
            .withColumn("kind", F.lit(_PARTIAL))
        )
        class_colors = class_sizes.rows.select(
            *_LAYER_COLOR_KEY, F.col("class").alias("u")
        )
        n_rows = class_sizes.n_rows
        class_links = self._links.rows.withColumn("kind", F.lit(_FULL))
        full_edges = skew_safe_join(
            class_links, class_colors, ["u"], table_rows=n_rows, unique_keys=False
        )
        class_edges = union_by_name(full_edges, partial_edges)
        class_attrs = class_sizes.rows.selectExpr(
            *_LAYER_COLOR_KEY, "class vertex", "struct(size, home) class"
        )
        enriched = join_on_endpoints(
            class_edges, class_attrs, "class", 2 * n_rows, _LAYER_COLOR_KEY
        )
        fields = (
            f"{endpoint}_class.{name} {endpoint}_{name}"
            for endpoint in "uv"
            for name in ("size", "home")
        )
        return union_by_name(
            enriched.selectExpr(*class_edges.columns, *fields), fan_edges
        )


def _layer_colors(vertex_col: str, colorings: Sequence[Coloring]) -> Column:
    """Return an array of the vertex's color in each layer."""
    return F.array(
        F.lit(0).cast("long"), *(coloring(vertex_col) for coloring in colorings)
    )


def _count_within_clique(class_sizes: DataFrame) -> DataFrame:
    size = F.sum("size")
    n_triangles = integer_divide(wide_product(pair_count(size), size - 2), 3)
    by_home = class_sizes.groupBy(*_LAYER_COLOR_KEY, "home")
    counts = by_home.agg(
        pair_count(size).alias("n_edges"), n_triangles.alias("triangles")
    )
    return counts.select("layer", "n_edges", "triangles")


def _count_across_two_cliques(superedges: DataFrame) -> DataFrame:
    """Count implied edges between home cliques, and triangles with exactly two vertices in one.

    A vertex with ``a`` implied and ``b`` explicit neighbors in another home clique forms a triangle
    with any two of them. The superedges of its class provide ``a`` and the sum of all ``b``, and
    its ``_FAN`` superedges provide its own ``b``.
    """
    kind, count = F.col("kind"), F.col("count")
    directions = (
        F.struct(
            F.col(src).alias("node"),
            F.col(f"{src}_size").alias("size"),
            F.col(f"{dst}_home").alias("home"),
            F.when(kind == _FULL, F.col(f"{dst}_size"))
            .when(kind == _FAN, count)
            .alias("each"),
            F.when(kind == _PARTIAL, count).alias("together"),
        )
        for src, dst in ("uv", "vu")
    )
    n_triangles = F.col("size") * pair_count(total("each")) + total("each") * total(
        "together"
    )
    triangle_counts = (
        superedges.select(*_LAYER_COLOR_KEY, F.inline(F.array(*directions)))
        .dropna(subset="home")
        .groupBy(*_LAYER_COLOR_KEY, "node", "size", "home")
        .agg(n_triangles.alias("triangles"))
    )
    edge_counts = superedges.where(kind == _FULL).selectExpr(
        "layer", "u_size * v_size AS n_edges"
    )
    return union_by_name(edge_counts, triangle_counts.select("layer", "triangles"))


def _count_across_three_cliques(superedges: DataFrame) -> DataFrame:
    """Count triangles spanning three home cliques. They are summed map-side, not shuffled."""
    count = F.coalesce("count", F.lit(1))
    size_sum = F.col("u_size") + F.col("v_size")
    edge_label = F.struct("kind", count.alias("count"), size_sum.alias("ends")).alias(
        "side"
    )
    triangles = list_triangles(
        Graph(
            superedges.select(*_LAYER_COLOR_KEY, "u", "v", edge_label), _LAYER_COLOR_KEY
        ),
        label="side",
    )

    sides = [F.col("labels")[index] for index in range(3)]
    kind_sum = sum(x["kind"] for x in sides)
    count_product = math.prod(x["count"] for x in sides)
    opposite_sizes = [
        integer_divide(sum(x["ends"] for x in sides), 2) - side["ends"]
        for side in sides
    ]
    third_size = sum(
        side["kind"] * size for side, size in zip(sides, opposite_sizes, strict=True)
    )
    weight = (
        F.when(kind_sum == 3 * _FULL, math.prod(opposite_sizes))
        .when(kind_sum == 2 * _FULL + _PARTIAL, count_product * third_size)
        .when(kind_sum == _FULL + 2 * _FAN, count_product)
    )
    return triangles.select("layer", weight.alias("triangles"))
