"""Link prediction: suggest the missing edges that would close the most triangles for each vertex.

Any two neighbors of a vertex are candidates for each other, which is too many pairs to materialize.
High-degree vertices are *hubs* and all others are *plain*. A vertex *follows* the adjacent hubs
that rank above it. Each common neighbor of two vertices is counted in one of three ways:

- A plain vertex has few neighbors, so they are paired directly; see
  :mod:`tritally.operators.neighborhoods`.
- Paths between two hubs, and paths through a hub that ranks below one endpoint, are enumerated as
  rows; see :mod:`tritally.operators.wedges`.
- The remaining common neighbors are hubs that both vertices follow. Vertices that follow the same
  hubs form an equivalence *class*. Each class finds the classes it overlaps most
  (:mod:`tritally.operators.overlaps`), and a vertex needs only the top of that ranking.

The result is exact regardless of the degree threshold between hubs and plain vertices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.arguments import require_positive
from tritally.functions.numeric import total
from tritally.operators.graph import Graph, explode_directions, join_on_endpoints
from tritally.operators.joins import skew_safe_join, union_by_name
from tritally.operators.neighborhoods import find_top_non_neighbors
from tritally.operators.ordering import add_row_positions, get_top_k_rows
from tritally.operators.overlaps import best_overlaps
from tritally.operators.wedges import Wedges
from tritally.storage.scratch import ScratchTable, materialize
from tritally.threads import run_concurrently

# Up to this degree, pairing a vertex's neighbors is cheaper than the classes it would add as a hub.
_MAX_PLAIN_DEGREE = 32


def _take_top_ranked(
    requests: DataFrame, ranking: DataFrame, n_ranking_rows: int
) -> DataFrame:
    """Join each request to the top ``n_wanted`` rows of ``ranking`` for its ``class``.

    Ranks are bucketed into ranges of size 1, 2, 4 and so on, so even a hub needs few join keys.
    """

    def rank_bucket(rank: Column) -> Column:
        return F.length(F.bin(rank))

    buckets = F.sequence(F.lit(1), rank_bucket(F.col("n_wanted")))
    bucketed_requests = requests.withColumn("stretch", F.explode(buckets))
    bucketed_ranking = ranking.withColumn("stretch", rank_bucket(F.col("position") + 1))
    join_keys = ["class", "stretch"]
    joined = skew_safe_join(
        bucketed_requests,
        bucketed_ranking,
        join_keys,
        table_rows=n_ranking_rows,
        unique_keys=False,
    )
    return joined.where(F.col("position") < F.col("n_wanted")).drop(
        *join_keys, "position", "n_wanted"
    )


def _generate_class_candidates(overlaps: DataFrame, members: ScratchTable) -> DataFrame:
    """Return, per ``class``, the members of overlapping classes that may be in its top ``n_kept``.

    An overlapping class with at least ``n_kept`` members can fill the ranking by itself, so its
    member at that rank serves as a cutoff for pruning all candidates.
    """

    def sort_key(vertex_col: str) -> Column:
        return F.struct(
            (-F.col("overlap")).alias("lack"), F.col(vertex_col).alias("id")
        )

    def is_within_cutoff(vertex_col: str) -> Column:
        return F.col("bar").isNull() | (sort_key(vertex_col) <= F.col("bar"))

    requests = overlaps.selectExpr("*", "other_id AS class", "n_wanted AS n_kept")
    ranked_members = members.rows.drop("degree")
    cutoff_positions = requests.withColumn("position", F.col("n_wanted") - 1)
    cutoff_members = skew_safe_join(
        cutoff_positions,
        ranked_members,
        ["class", "position"],
        table_rows=members.n_rows,
    )
    cutoffs = materialize(
        cutoff_members.groupBy("set_id").agg(F.min(sort_key("vertex")).alias("bar"))
    )
    with_cutoffs = skew_safe_join(
        requests, cutoffs.rows, ["set_id"], "left", table_rows=2 * cutoffs.n_rows
    )
    # A class id is its smallest vertex id, so the top n vertices all belong to the top n classes.
    candidates = _take_top_ranked(
        with_cutoffs.where(is_within_cutoff("class")), ranked_members, members.n_rows
    )
    top_candidates = candidates.where(is_within_cutoff("vertex"))
    return top_candidates.selectExpr(
        "set_id AS class", "vertex AS candidate", "overlap", "n_kept"
    )


def _find_top_candidates_via_hubs(followers: DataFrame, k: int) -> DataFrame:
    """Return ``vertex, degree, candidate`` rows with ``overlap``, the number of hubs both follow.

    For each vertex, the result includes the ``k`` non-neighbors with the largest overlap.
    """
    # This many ranked rows are enough even if the vertex itself and all its neighbors rank first.
    n_wanted = (F.col("degree") + k + 1).alias("n_wanted")
    classes = materialize(
        followers.groupBy(F.col("hubs").alias("items")).agg(
            F.min("vertex").alias("set_id"), F.max(n_wanted).alias("n_wanted")
        ),
        n_items=total(F.size("items")),
    )
    class_ids = classes.rows.select("items", "set_id").toDF("hubs", "class")
    with_class = skew_safe_join(
        followers, class_ids, ["hubs"], table_rows=classes.stats["n_items"]
    )
    members, overlaps = run_concurrently(
        followers.sparkSession,
        lambda: materialize(
            add_row_positions(with_class.drop("hubs"), ["class"], ["vertex"])
        ),
        lambda: materialize(best_overlaps(classes)),
    )

    candidates = materialize(_generate_class_candidates(overlaps.rows, members)).rows
    ranked = add_row_positions(candidates, ["class"], [F.desc("overlap"), "candidate"])
    ranking = materialize(ranked.where("position < n_kept").drop("n_kept"))
    requests = members.rows.select("vertex", "degree", "class", n_wanted)
    return _take_top_ranked(requests, ranking.rows, ranking.n_rows)


def _count_paths_to_hubs(wedges: Wedges, followers: DataFrame) -> ScratchTable:
    """Compute ``n_paths`` and the hub ``overlap`` for each endpoint pair in ``wedges.low()``.

    ``v`` is the higher-ranked endpoint, and ``is_plain`` refers to the lower-ranked endpoint ``u``.
    """
    paths = wedges.low().toDF("v", "u", "n_paths")
    pairs = materialize(paths.groupBy("u", "v").agg(total("n_paths").alias("n_paths")))
    vertex_attrs = followers.select("vertex", F.struct("degree", "hubs").alias("own"))
    n_values = wedges.higher.stats["n_entries"]
    enriched = join_on_endpoints(pairs.rows, vertex_attrs, "own", n_values, how="left")
    overlap = F.coalesce(
        F.array_size(F.array_intersect("u_own.hubs", "v_own.hubs")), F.lit(0)
    )
    is_plain = F.coalesce(F.col("u_own.degree") <= _MAX_PLAIN_DEGREE, F.lit(False))
    return materialize(
        enriched.select(
            "u", "v", "n_paths", overlap.alias("overlap"), is_plain.alias("is_plain")
        )
    )


def _rank_hub_candidates(
    candidates: DataFrame, neighbors: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` candidates per vertex, excluding the vertex itself and its neighbors.

    Duplicate candidates may undercount ``common``, so they are deduplicated by taking the maximum.
    """
    non_neighbors = (
        union_by_name(
            candidates, neighbors.selectExpr("vertex", "neighbor AS candidate")
        )
        .where(F.col("vertex") != F.col("candidate"))
        .groupBy("vertex", "candidate")
        .agg(
            F.max("common").alias("common"),
            F.every(F.isnotnull("common")).alias("is_stranger"),
        )
        .where("is_stranger")
        .drop("is_stranger")
    )
    return get_top_k_rows(
        non_neighbors, k, measure="common", tie_breaker="candidate", by=["vertex"]
    )


def suggest_closing_edges(graph: Graph, k: int) -> DataFrame:
    """Return the ``k`` non-neighbors with the most ``common_neighbors`` for each ``vertex``.

    ``place`` is the 1-based rank, with ties broken by the smaller ``candidate``.
    """
    graph.require_single()
    require_positive(k=k)
    degree = F.col("degree")
    degrees = graph.degrees.rows
    is_plain = degree <= _MAX_PLAIN_DEGREE
    n_hubs, n_plain_entries, n_neighbor_pairs = degrees.agg(
        F.count_if(~is_plain),
        *(total(F.when(is_plain, x)) for x in (degree, degree * degree)),
    ).first()
    hubs = degrees.where(~is_plain).withColumn("is_hub", F.lit(True))
    edges = join_on_endpoints(
        graph.edges, hubs, "is_hub", n_hubs, how="left", hubs=graph.hubs
    )
    u, v = (
        F.struct(F.col(x).alias("id"), F.isnotnull(f"{x}_is_hub").alias("hub"))
        for x in "uv"
    )
    adjacency = (
        edges.select(u.alias("u"), v.alias("v"))
        .select(explode_directions())
        .select("vertex.id", "neighbor.id", "vertex.hub", "neighbor.hub")
        .toDF("vertex", "neighbor", "of_hub", "is_hub")
    )

    wedges = Wedges(
        Graph(edges.where("u_is_hub OR v_is_hub").select("u", "v"), whole=graph)
    )
    followers = wedges.higher.rows.selectExpr(
        "middle AS vertex", "degree", "tops.id AS hubs"
    )
    paths, overlap_candidates, (n_hub_ids,) = run_concurrently(
        followers.sparkSession,
        lambda: _count_paths_to_hubs(wedges, followers),
        lambda: _find_top_candidates_via_hubs(followers, k).withColumn(
            "n_paths", F.lit(0)
        ),
        followers.agg(total(degree * F.size("hubs"))).first,
    )

    plain_adjacency = skew_safe_join(
        adjacency.where("NOT of_hub").drop("of_hub"),
        followers.selectExpr("vertex AS neighbor", "hubs"),
        ["neighbor"],
        "left",
        table_rows=wedges.higher.stats["n_entries"],
        hot_keys=graph.hubs,
    )
    plain_to_hub = paths.rows.where("is_plain").withColumnsRenamed(
        {"u": "vertex", "v": "candidate"}
    )
    known_candidates = union_by_name(plain_to_hub, overlap_candidates.where(is_plain))
    n_ids = n_plain_entries + n_hub_ids
    replication_factor = 1 + n_neighbor_pairs / max(n_plain_entries, 1)
    non_neighbors = materialize(
        find_top_non_neighbors(
            plain_adjacency, known_candidates, k, n_ids, replication_factor
        )
    ).rows

    common = (F.col("n_paths") + F.col("overlap")).alias("common")
    hub_to_hub = paths.rows.where("NOT is_plain").select(explode_directions(), common)
    hub_candidates = union_by_name(
        non_neighbors.where("place = 0").drop("place"),
        hub_to_hub.withColumnRenamed("neighbor", "candidate"),
        overlap_candidates.where(~is_plain).select("vertex", "candidate", common),
    )
    suggestions = union_by_name(
        non_neighbors.where("place > 0"),
        _rank_hub_candidates(hub_candidates, adjacency.where("of_hub"), k),
    )
    place = F.col("place").cast("int")
    return suggestions.select(
        "vertex", place, "candidate", F.col("common").alias("common_neighbors")
    )
