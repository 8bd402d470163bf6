"""Exact triangle counting and listing, and counting of larger cliques.

Vertices are ranked by degree and then by id, and each edge is oriented from its lower-ranked to its
higher-ranked endpoint. Each triangle is found exactly once, at the edge between its two
lowest-ranked vertices: the third vertex is a target (out-neighbor) of both. A vertex with ``d``
targets has ``d`` neighbors of degree at least ``d``, so with ``m`` edges no target list is longer
than ``sqrt(2 * m)``, regardless of hub size. Lists are intersected as arrays, so open wedges
(two-edge paths) are never expanded into rows.

In a large graph, vertices of ordinary degree are ranked by id alone; see
:func:`tritally.operators.graph.rank_edge_endpoints`. For a single unlabeled graph, long lists are
not replicated to each target; see :mod:`tritally.operators.cells`.

See Suri and Vassilvitskii, "Counting triangles and the curse of the last reducer", 2011.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally import settings
from tritally.functions.numeric import pair_count, total
from tritally.operators import cells
from tritally.operators.graph import Graph, canonicalize_edges, rank_edge_endpoints
from tritally.operators.joins import skew_safe_join, left_join_fill_zeros
from tritally.storage.scratch import ScratchTable, materialize

# The three edges of a triangle row with u < v < w.
SIDES = (("u", "v"), ("u", "w"), ("v", "w"))
_MIN_EDGES_PER_TASK = 20_000
# A task that sorts more edges than this into adjacency lists is likely to spill to disk.
_MAX_EDGES_PER_TASK = 3_000_000


def explode_triangle_vertices() -> Column:
    """Return a generator expression that expands each triangle into three ``vertex`` rows."""
    return F.explode(F.array("u", "v", "w")).alias("vertex")


def explode_triangle_edges() -> Column:
    """Return a generator expression that expands each triangle into three ``u, v`` edge rows."""
    edges = (
        F.struct(F.col(low).alias("u"), F.col(high).alias("v")) for low, high in SIDES
    )
    return F.inline(F.array(*edges))


def _choose_n_partitions(graph: Graph) -> int:
    """Choose the number of partitions for the adjacency lists.

    Spark would choose it by data size in bytes, which underestimates the work.
    """
    n_edges = graph.degrees.stats["inner_ends"] // 2
    n_by_edge_count = max(n_edges // _MIN_EDGES_PER_TASK, 2)
    n_capped = min(
        n_by_edge_count, settings.get_shuffle_partitions(graph.edges.sparkSession)
    )
    return max(n_capped, n_edges // _MAX_EDGES_PER_TASK)


def _build_target_lists(graph: Graph, label: str | None) -> ScratchTable:
    """Materialize one row per ``source`` with ``targets`` in ascending rank and any edge labels."""
    edges = rank_edge_endpoints(graph)
    u_is_lower = F.col("u_degree") <= F.col("v_degree")
    target = F.struct(
        F.greatest("u_degree", "v_degree").alias("degree"),
        F.when(u_is_lower, F.col("v")).otherwise(F.col("u")).alias("vertex"),
        *([F.col(label).alias("label")] if label else []),
    )
    # Aggregating into lists sorts the rows, which is fastest with the most selective key first.
    group_cols = ["source", *graph.by]
    target_lists = (
        edges.select(
            *graph.by,
            F.when(u_is_lower, F.col("u")).otherwise(F.col("v")).alias("source"),
            target.alias("target"),
        )
        .repartition(_choose_n_partitions(graph.whole), *group_cols)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list("target")).alias("ranked"))
        .select(
            *group_cols,
            F.col("ranked.vertex").alias("targets"),
            *([F.col("ranked.label").alias("labels")] if label else []),
        )
    )
    out_degree = F.size("targets").cast("long")
    return materialize(
        target_lists, n_entries=total(out_degree), n_pairs=total(pair_count(out_degree))
    )


def _step_to_targets(
    rows: DataFrame, target_lists: ScratchTable, graph: Graph, label: str | None = None
) -> DataFrame:
    """Explode ``targets`` so each becomes a new ``source``, then join in its own target list.

    In the result, ``candidates`` holds the previous targets that rank above the new source, and
    ``targets`` holds the new source's targets. A hub is the ``source`` of many rows, hence the
    skew-safe join.
    """
    position = F.col("position")

    def slice_after_position(array_col: str) -> Column:
        return F.slice(array_col, position + 2, F.size(array_col))

    columns = [
        F.col("middle").alias("source"),
        slice_after_position("targets").alias("candidates"),
    ]
    if label:
        columns += [
            F.get("labels", position).alias("label"),
            slice_after_position("labels").alias("own_labels"),
        ]
    edges = (
        rows.select("*", F.posexplode("targets").alias("position", "middle"))
        .where(position < F.size("targets") - 1)
        .select(*graph.by, F.col("source").alias("lowest"), *columns)
    )
    join_keys = [*graph.by, "source"]
    return skew_safe_join(
        edges, target_lists.rows, join_keys, table_rows=target_lists.stats["n_entries"]
    )


def _closing_vertices() -> Column:
    return F.array_intersect("targets", "candidates")


def count_triangles(graph: Graph) -> DataFrame:
    """Count ``triangles`` exactly, without materializing a row for each one.

    A single graph always returns one row. For grouped graphs, groups with no triangles may be
    omitted; see :func:`count_edges_and_triangles`.
    """
    target_lists = _build_target_lists(graph, label=None)
    if not graph.by and cells.is_cheaper_than_join(target_lists):
        return cells.find_closed_wedges(target_lists).agg(
            F.count("*").alias("triangles")
        )
    edges = _step_to_targets(target_lists.rows, target_lists, graph)
    n_triangles = F.size(_closing_vertices())
    return edges.groupBy(*graph.by).agg(total(n_triangles).alias("triangles"))


def count_cliques(graph: Graph, size: int) -> DataFrame:
    """Count ``cliques`` of ``size`` vertices exactly, with rows as in :func:`count_triangles`.

    Each clique is extended from its lowest-ranked vertex upward, tracking the targets common to all
    its vertices. The last vertex is counted rather than enumerated. Triangles that share two hubs
    are never joined pairwise.
    """
    if size < 3:
        raise ValueError(f"size must be at least 3, not {size!r}")
    target_lists = _build_target_lists(graph, label=None)
    cliques = target_lists.rows
    for _ in range(size - 2):
        extended = _step_to_targets(cliques, target_lists, graph)
        cliques = extended.select(
            *graph.by, "source", _closing_vertices().alias("targets")
        )
    return cliques.groupBy(*graph.by).agg(total(F.size("targets")).alias("cliques"))


def count_edges_and_triangles(graph: Graph) -> DataFrame:
    """Return ``n_edges`` and ``triangles`` for a single graph, or for each group with an edge."""
    triangle_counts = count_triangles(graph)
    if not graph.by:
        return triangle_counts.select(
            F.lit(graph.n_edges).cast("long").alias("n_edges"), "triangles"
        )
    edge_counts = graph.edges.groupBy(*graph.by).agg(F.count("*").alias("n_edges"))
    return left_join_fill_zeros(edge_counts, triangle_counts, graph.by)


def list_triangles(
    graph: Graph, label: str | None = None, with_lowest: bool = False
) -> DataFrame:
    """Return one row per triangle, with vertices ordered ``u < v < w``.

    If ``label`` names an additional edge column, its values for the triangle's three edges are
    added as the ``labels`` array, in no particular order. ``with_lowest`` adds the lowest-ranked
    vertex as ``lowest``, a key that co-locates nearby triangles without skewing on hubs.
    """
    target_lists = _build_target_lists(graph, label)
    if not graph.by and not label and cells.is_cheaper_than_join(target_lists):
        triangles = cells.find_closed_wedges(target_lists)
        vertex_cols = ("lowest", "left", "right")
    else:
        edges = _step_to_targets(target_lists.rows, target_lists, graph, label)
        triangles = edges.withColumn("highest", F.explode(_closing_vertices()))
        vertex_cols = ("lowest", "source", "highest")
    middle = F.greatest(
        F.least(*vertex_cols[:2]), F.least(F.greatest(*vertex_cols[:2]), vertex_cols[2])
    )
    columns = [
        F.least(*vertex_cols).alias("u"),
        middle.alias("v"),
        F.greatest(*vertex_cols).alias("w"),
    ]
    if label:
        closing_labels = (
            F.element_at(
                labels_col, F.array_position(targets_col, F.col("highest")).cast("int")
            )
            for targets_col, labels_col in (
                ("candidates", "own_labels"),
                ("targets", "labels"),
            )
        )
        columns.append(F.array("label", *closing_labels).alias("labels"))
    return triangles.select(*graph.by, *columns, *(["lowest"] if with_lowest else []))


def count_by_new_edges(old_edges: DataFrame, added_edges: DataFrame) -> DataFrame:
    """Count triangles in the union of both edge lists by how many of their edges are new.

    An edge is new if it is absent from ``old_edges``. The result always has four rows:
    ``n_new_edges = 0`` is the count before the load, and the others count the triangles it added.
    """
    all_edges = canonicalize_edges(old_edges).withColumn("is_new", F.lit(0))
    all_edges = all_edges.unionByName(
        canonicalize_edges(added_edges).withColumn("is_new", F.lit(1))
    )
    graph = Graph.from_simple_edges(
        all_edges.groupBy("u", "v").agg(F.min("is_new").alias("is_new"))
    )
    labels = F.col("labels")
    counts = (
        list_triangles(graph, label="is_new")
        .groupBy((labels[0] + labels[1] + labels[2]).alias("n_new_edges"))
        .agg(F.count("*").alias("triangles"))
    )
    all_groups = old_edges.sparkSession.range(4).select(
        F.col("id").cast("int").alias("n_new_edges")
    )
    return left_join_fill_zeros(all_groups, counts, ["n_new_edges"])
