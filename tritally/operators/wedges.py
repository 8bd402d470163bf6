"""Enumerate wedges (two-edge paths) without generating all neighbor pairs of a hub.

Vertices are ranked by degree and then by id. A wedge is *low* if one of its endpoints outranks its
middle vertex. Each edge starts at most as many low wedges as the degree of its lower-ranked
endpoint, so ``m`` edges yield at most ``2m * sqrt(2m)`` of them, and a star yields none. All other
wedges are left implicit: their middle vertex is a higher-ranked neighbor of both endpoints, and no
vertex has more than ``sqrt(2m)`` such neighbors.

Vertices with identical higher-ranked neighbors produce wedges with the same endpoints. These wedges
are generated once and weighted, so a set of hubs is paired once however many vertices share it.

See Chiba and Nishizeki, "Arboricity and subgraph listing algorithms", 1985.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally import settings
from tritally.functions.numeric import total
from tritally.operators.graph import (
    SMALL_DEGREE,
    Graph,
    join_on_endpoints,
    rank_edge_endpoints,
)
from tritally.operators.joins import (
    CountedHotKeys,
    SampledHotKeys,
    skew_safe_join,
    union_by_name,
)
from tritally.storage.scratch import ScratchTable, materialize

# Long adjacency lists are split across tasks. Each pairs this many entries with all later ones.
_ENDPOINTS_PER_ROW = 64
# Number of wedges a task can aggregate without spilling.
_PATHS_PER_TASK = 2_000_000


class Wedges:
    """The wedges of a graph. With ``inner_only``, those that cannot lie in a cycle may be omitted.

    ``higher`` stores each ``middle`` vertex with its ``degree`` and ``tops``, an array of the
    ``degree, id`` of its higher-ranked neighbors in ascending rank order. Its ``n_entries``
    statistic is the total length of these arrays. With ``inner_only``, the degrees come from
    :func:`tritally.operators.graph.rank_edge_endpoints`.
    """

    def __init__(self, graph: Graph, inner_only: bool = False) -> None:
        full_graph = graph.whole
        if inner_only:
            edges = rank_edge_endpoints(graph)
        else:
            degrees = full_graph.degrees.rows
            n_rows = full_graph.degrees.n_rows
            edges = join_on_endpoints(
                graph.edges,
                degrees,
                "degree",
                n_rows,
                full_graph.by,
                hubs=full_graph.hubs,
            )
        u, v = (
            F.struct(F.col(f"{x}_degree").alias("degree"), F.col(x).alias("id"))
            for x in "uv"
        )
        low = F.least(u, v)
        high = F.greatest(u, v)
        size = F.size("tops").cast("long")
        neighbor = F.struct(
            F.col("top_degree").alias("degree"), F.col("top").alias("id")
        )
        self._by = graph.by
        self._n_tasks = settings.get_shuffle_partitions(edges.sparkSession)
        self.higher = materialize(
            edges.select(
                *graph.by, low["id"], low["degree"], high["id"], high["degree"]
            ).toDF(*graph.by, "middle", "degree", "top", "top_degree")
            # Shuffle first: a task has too few edges per vertex to benefit from partial aggregation.
            .repartition("middle", *graph.by)
            .groupBy("middle", *graph.by, "degree")
            .agg(F.sort_array(F.collect_list(neighbor)).alias("tops")),
            n_entries=total(size),
            n_short_paths=total(size * F.least(size, F.lit(SMALL_DEGREE))),
        )
        self._lists = self.higher.rows.withColumns(
            {"ids": F.col("tops.id"), "count": F.lit(1)}
        )

    def low(self) -> DataFrame:
        """Return the low wedges, keyed by their ``highest`` vertex and ``opposite`` endpoint.

        Each row represents ``n_paths`` wedges, and an endpoint pair may appear in several rows.
        """
        return self._paths(self._lists, self.higher.stats["n_entries"])

    def low_totals(self) -> DataFrame:
        """Return the low wedges as in :meth:`low`, aggregated to one row per endpoint pair.

        For a low-degree ``opposite`` endpoint, the ``highest`` vertices are shuffled as arrays, then
        exploded and counted within the partition. Only the remaining wedges are shuffled as pairs.
        """
        is_low_degree = F.col("degree") <= SMALL_DEGREE
        group_keys = [*self._by, "highest", "opposite"]
        neighbors = self.higher.rows.select(
            *self._by, "tops", F.posexplode("tops").alias("at", "top")
        )
        later_ids = F.slice("tops.id", F.col("at") + 2, F.size("tops")).alias("ids")
        neighbor_pairs = neighbors.where(F.col("at") < F.size("tops") - 1).select(
            *self._by, F.col("top.id").alias("opposite"), "top.degree", later_ids
        )
        n_tasks = max(
            self._n_tasks, self.higher.stats["n_short_paths"] // _PATHS_PER_TASK
        )
        high_degree = self._large_tops()
        n_entries = self.higher.stats["n_entries"]
        key_counts = high_degree.rows.select(
            *self._by, F.explode("ids").alias("middle"), "count"
        )
        hot_keys = CountedHotKeys(key_counts, n_entries)
        ascending_paths = self._rising(
            self._lists.where(is_low_degree), self._lists, n_entries, hot_keys
        )
        low_degree_counts = (
            union_by_name(
                ascending_paths, neighbor_pairs.where(is_low_degree).drop("degree")
            )
            .repartition(n_tasks, *self._by, "opposite")
            .withColumn("highest", F.explode("ids"))
            .groupBy(*group_keys)
            .agg(F.count("*").alias("n_paths"))
        )
        high_degree_groups = self._paths(
            high_degree.rows, high_degree.stats["n_entries"]
        ).groupBy(*group_keys)
        return union_by_name(
            low_degree_counts, high_degree_groups.agg(F.sum("n_paths").alias("n_paths"))
        )

    def _large_tops(self) -> ScratchTable:
        """Filter the adjacency lists to high-degree ``ids`` and deduplicate them with a ``count``.

        ``middle`` is null unless it has high degree, so low-degree vertices adjacent to the same
        hubs collapse into one row. The ``n_entries`` statistic counts the ids of non-null middles.
        """
        middle = F.when(F.col("degree") > SMALL_DEGREE, F.col("middle"))
        ids = F.filter("tops", lambda neighbor: neighbor["degree"] > SMALL_DEGREE)["id"]
        size = F.size("ids")
        adjacency = self.higher.rows.select(
            *self._by, middle.alias("middle"), ids.alias("ids")
        )
        non_null_size = F.when(F.col("middle").isNotNull(), size).otherwise(0)
        stats = {"n_entries": total(non_null_size), "longest": F.max(non_null_size)}
        deduped = materialize(
            adjacency.where(size > 0).groupBy(*adjacency.columns).count(), **stats
        )
        if (
            not deduped.n_rows
            or deduped.stats["n_entries"] * deduped.stats["longest"] <= _PATHS_PER_TASK
        ):
            return deduped
        # Spark sizes file partitions by bytes, which underestimates the downstream wedge count.
        return materialize(deduped.rows.repartition(self._n_tasks), **stats)

    def _paths(self, adjacency: DataFrame, n_entries: int) -> DataFrame:
        """Expand ``middle, ids, count`` rows into low wedges. A null middle is never an endpoint."""
        non_null = adjacency.where(F.col("middle").isNotNull())
        path_columns = {"highest": F.explode("ids"), "n_paths": F.lit(1)}
        ascending_paths = self._rising(non_null, non_null, n_entries).withColumns(
            path_columns
        )
        paths = union_by_name(ascending_paths, self._between_tops(adjacency))
        return paths.select(*self._by, "highest", "opposite", "n_paths")

    def _rising(
        self,
        start_lists: DataFrame,
        middle_lists: DataFrame,
        n_entries: int,
        hot_keys: SampledHotKeys | None = None,
    ) -> DataFrame:
        """Return wedges whose middle outranks ``opposite``, with the other endpoints in ``ids``.

        ``start_lists`` holds the adjacency lists of the ``opposite`` endpoints, and
        ``middle_lists`` holds those of the middle vertices.
        """
        join_keys = [*self._by, "middle"]
        opposite = F.col("middle").alias("opposite")
        exploded = start_lists.select(
            *self._by, opposite, F.explode("ids").alias("top")
        )
        edges = exploded.withColumnRenamed("top", "middle")
        neighbors = middle_lists.select(*join_keys, "ids")
        options = {"table_rows": 2 * n_entries, "hot_keys": hot_keys}
        return skew_safe_join(edges, neighbors, join_keys, **options).drop("middle")

    def _between_tops(self, adjacency: DataFrame) -> DataFrame:
        """Return wedges whose endpoints both outrank the middle, once per distinct adjacency list."""
        size = F.size("ids")
        chunk_starts = F.sequence(F.lit(1), size - 1, F.lit(_ENDPOINTS_PER_ROW))
        chunk_ids = F.slice("ids", "first", _ENDPOINTS_PER_ROW)
        return (
            adjacency.where(size > 1)
            .groupBy(*self._by, "ids")
            .agg(F.sum("count").alias("n_paths"))
            .withColumn("first", F.explode(chunk_starts))
            # Spark would coalesce partitions by bytes, which underestimates the exploded pair count.
            .repartition(self._n_tasks, *self._by, "ids", "first")
            .select("*", F.posexplode(chunk_ids).alias("step", "opposite"))
            .withColumn("next", F.col("first") + F.col("step") + 1)
            .withColumn("highest", F.explode(F.slice("ids", "next", size)))
        )
