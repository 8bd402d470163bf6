"""A persisted graph that supports incremental edge inserts and counts the triangles they create.

The ``edges`` table holds the graph, but incremental loads do not scan it. Any triangle on a new
edge includes a neighbor of its lower-degree endpoint, the *pivot*. A load therefore looks up by key
the first page of each endpoint, the overflow pages of the pivots, and the pages of the far
endpoints that could contain a closing edge; see :mod:`tritally.streaming.neighbor_index`. Read
volume scales with the new edges and their pivots' degrees rather than the graph size, so an edge to
a hub costs no more than any other.

Index updates are deferred: a load's edges are indexed by the next load, after they are committed.
The index thus never contains an edge missing from the tables, and failed loads are safe to retry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.functions.numeric import integer_divide, total
from tritally.operators.graph import (
    Graph,
    explode_directions,
    explode_endpoints,
    join_on_endpoints,
    canonicalize_edges,
)
from tritally.operators.joins import (
    NO_HOT_KEYS,
    SampledHotKeys,
    skew_safe_join,
    union_by_name,
)
from tritally.storage.scratch import ScratchTable, materialize
from tritally.storage.store import Commit, Store
from tritally.streaming import neighbor_index
from tritally.streaming.neighbor_index import NeighborIndex, first_page, is_paged
from tritally.threads import run_concurrently

_ARC = ["vertex", "neighbor"]


def read_stored_edges(store: Store) -> DataFrame:
    return store.read("edges", "u bigint, v bigint").select("u", "v")


def _explode_pages_to_arcs(*pages: DataFrame) -> DataFrame:
    return union_by_name(*pages).select(
        "vertex", F.explode("neighbors").alias("neighbor")
    )


def _build_initial_index_entries(graph: Graph) -> DataFrame:
    return neighbor_index.build_entries(
        graph.edges.select(explode_directions()), graph.degrees.rows
    )


def _orient_from_pivots(
    edges: DataFrame, first_pages: DataFrame, n_endpoints: int
) -> DataFrame:
    """Orient each edge as an arc from its pivot, with the stored ``degree`` and ``far_degree``.

    ``rank`` is an upper bound on the pivot's degree after the load.
    """
    stored_degree = total("degree")
    sizes = (
        union_by_name(
            edges.select(explode_endpoints()), first_pages.select("vertex", "degree")
        )
        .groupBy("vertex")
        .agg(
            F.struct(
                (stored_degree + F.count("*")).alias("rank"),
                stored_degree.alias("degree"),
            ).alias("size")
        )
    )
    u, v = (
        F.struct(f"{endpoint}_size.*", F.col(endpoint).alias("id")) for endpoint in "uv"
    )
    return (
        join_on_endpoints(edges, sizes, "size", 2 * n_endpoints)
        .select("batch_id", F.least(u, v).alias("near"), F.greatest(u, v).alias("far"))
        .select(
            "near.id", "far.id", "batch_id", "near.degree", "far.degree", "near.rank"
        )
        .toDF(*_ARC, "batch_id", "degree", "far_degree", "rank")
    )


class IncrementalGraph:
    """A simple graph backed by a store, as of the latest commit."""

    def __init__(self, store: Store, index: NeighborIndex) -> None:
        self._store = store
        self._index = index

    def index_first(self, graph: Graph, commit: Commit) -> None:
        """Index the first commit's edges eagerly, as no earlier commit references the index."""
        entries = _build_initial_index_entries(graph)
        self._index.fetch(entries.limit(0), commit, entries)

    def grow(self, edges: DataFrame, commit: Commit) -> tuple[DataFrame, DataFrame]:
        """Deduplicate the ``batch_id, u, v`` rows and insert the edges that are not yet stored.

        Returns the inserted edges with their earliest ``batch_id``, and the ``new_triangles`` count
        for each batch that creates at least one triangle.
        """
        by_edge = canonicalize_edges(edges, ["batch_id"]).groupBy("u", "v")
        deduped_edges = materialize(
            by_edge.agg(F.min("batch_id").alias("batch_id"))
        ).rows
        endpoint_keys = deduped_edges.select(explode_endpoints(), first_page())
        response = self._index.fetch(endpoint_keys, commit, self._unindexed())
        first_pages = response.rows.where(F.col("page") == first_page())

        arcs = _orient_from_pivots(deduped_edges, first_pages, response.n_rows)
        pivots = materialize(arcs, n_paged=F.count_if(is_paged()))
        stored_arcs, n_stored = (
            _explode_pages_to_arcs(first_pages),
            response.stats["n_neighbors"],
        )
        if pivots.stats["n_paged"]:
            overflow = self._index.fetch(
                neighbor_index.get_overflow_page_keys(pivots.rows), commit
            )
            stored_arcs, n_stored = (
                _explode_pages_to_arcs(first_pages, overflow.rows),
                n_stored + overflow.stats["n_neighbors"],
            )
        join_options = {"table_rows": n_stored, "hot_keys": NO_HOT_KEYS}
        new_arcs = materialize(
            skew_safe_join(pivots.rows, stored_arcs, _ARC, "left_anti", **join_options),
            max_wedges=total("rank"),
            n_far_paged=F.count_if(is_paged("far_degree")),
        )

        new_edges, new_triangles = run_concurrently(
            edges.sparkSession,
            lambda: self._insert(new_arcs.rows, commit),
            lambda: self._completions(new_arcs, stored_arcs, first_pages, commit),
        )
        return new_edges, new_triangles

    def _unindexed(self) -> DataFrame:
        if self._index.is_new:
            return _build_initial_index_entries(Graph(read_stored_edges(self._store)))
        return self._store.read("unindexed", neighbor_index.ENTRY_SCHEMA)

    def _insert(self, new_arcs: DataFrame, commit: Commit) -> DataFrame:
        edges = new_arcs.select(
            F.least(*_ARC).alias("u"), F.greatest(*_ARC).alias("v"), "batch_id"
        )
        inserted = commit.append("edges", edges).rows
        endpoints = new_arcs.selectExpr(
            "stack(2, vertex, degree, neighbor, far_degree) AS (vertex, stored)"
        )
        degrees = endpoints.groupBy("vertex").agg(
            (F.max("stored") + F.count("*")).alias("degree")
        )
        commit.replace(
            "unindexed",
            neighbor_index.build_entries(
                inserted.select(explode_directions()), degrees
            ),
        )
        return inserted

    def _completions(
        self,
        new_arcs: ScratchTable,
        stored_arcs: DataFrame,
        first_pages: DataFrame,
        commit: Commit,
    ) -> DataFrame:
        edges = new_arcs.rows.select(*_ARC, "batch_id").toDF("u", "v", "since")
        symmetric_new_arcs = edges.select(explode_directions(), "since")
        exists_as_of_batch = F.col("since").isNull() | (
            F.col("since") <= F.col("batch_id")
        )
        in_same_batch = F.col("since").eqNullSafe(F.col("batch_id")).cast("int")

        arcs = union_by_name(symmetric_new_arcs, stored_arcs)
        hot_keys = SampledHotKeys(arcs.select("vertex"))

        def build_wedges(new_edges: DataFrame, n_edges: int) -> DataFrame:
            """Return the closing arc of each wedge formed by a new edge at its pivot."""
            pivots = new_edges.selectExpr(
                "vertex", "neighbor AS far_end", "batch_id", "far_degree"
            )
            join_options = {
                "table_rows": n_edges,
                "hot_keys": hot_keys,
                "unique_keys": False,
            }
            return (
                skew_safe_join(arcs, pivots, ["vertex"], **join_options)
                .where(exists_as_of_batch & (F.col("neighbor") != F.col("far_end")))
                .select(
                    "far_end", "neighbor", "far_degree", "batch_id", 1 + in_same_batch
                )
                .toDF(*_ARC, "degree", "batch_id", "together")
            )

        # Wedges far outnumber edges, so they are not materialized. Only those whose far endpoint
        # has multiple pages are computed up front, to determine which pages to fetch.
        pages = [first_pages]
        if n_far_paged := new_arcs.stats["n_far_paged"]:
            paged_wedges = build_wedges(
                new_arcs.rows.where(is_paged("far_degree")), n_far_paged
            )
            pages.append(
                self._index.fetch(
                    neighbor_index.get_candidate_page_keys(paged_wedges), commit
                ).rows
            )
        wedge_counts = (
            build_wedges(new_arcs.rows, new_arcs.n_rows)
            .groupBy(*_ARC, "batch_id", "together")
            .count()
        )

        # A triangle is matched once per edge in its latest batch. To avoid double counting, weight
        # each match by 6/6, 3/6 or 2/6 when there are one, two or three such edges.
        weight_in_sixths = F.col("count") * integer_divide(
            F.lit(6), F.col("together") + in_same_batch
        )
        max_wedges = new_arcs.stats["max_wedges"]
        join_options = {
            "table_rows": max_wedges,
            "hot_keys": NO_HOT_KEYS,
            "unique_keys": False,
        }
        return (
            skew_safe_join(
                union_by_name(symmetric_new_arcs, _explode_pages_to_arcs(*pages)),
                wedge_counts,
                _ARC,
                **join_options,
            )
            .where(exists_as_of_batch)
            .groupBy("batch_id")
            .agg(integer_divide(F.sum(weight_in_sixths), 6).alias("new_triangles"))
        )
