"""Edge lists and the simple undirected graphs they describe.

An edge list is any DataFrame with integer columns ``u`` and ``v``. It may contain nulls, self-loops
and duplicate or reversed rows.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tritally import settings
from tritally.functions.numeric import total
from tritally.operators.joins import NO_HOT_KEYS, SampledHotKeys, skew_safe_join
from tritally.storage.scratch import ScratchTable, materialize

# Up to this degree, an adjacency list is short regardless of the vertex ordering.
SMALL_DEGREE = 32


def has_both_endpoints() -> Column:
    return F.col("u").isNotNull() & F.col("v").isNotNull()


def has_multiple_neighbors() -> Column:
    """Check that a vertex has at least two neighbors, as required to be part of a triangle."""
    return F.col("degree") >= 2


def explode_endpoints() -> Column:
    """Explode each edge into two rows, one per endpoint, in column ``vertex``."""
    return F.explode(F.array("u", "v")).alias("vertex")


def explode_directions() -> Column:
    """Explode each edge into two ``vertex, neighbor`` rows, one per direction."""
    directions = (
        F.struct(F.col(vertex).alias("vertex"), F.col(neighbor).alias("neighbor"))
        for vertex, neighbor in (("u", "v"), ("v", "u"))
    )
    return F.inline(F.array(*directions))


def canonicalize_edges(edges: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Orient edges so that ``u < v``, dropping self-loops and nulls but keeping duplicates."""
    return edges.where(F.col("u") != F.col("v")).select(
        *extra_cols,
        F.least("u", "v").cast("long").alias("u"),
        F.greatest("u", "v").cast("long").alias("v"),
    )


def to_simple_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated undirected edges with ``u < v``, without self-loops or null endpoints."""
    return canonicalize_edges(edges, by).distinct()


def compute_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``vertex, degree`` for the given simple edges."""
    return (
        edges.select(*by, explode_endpoints())
        .groupBy(*by, "vertex")
        .agg(F.count("*").alias("degree"))
    )


class Graph:
    """A simple undirected graph, or one graph per group of the ``by`` columns.

    ``edges`` must contain every edge once with ``u < v`` and be cheap to rescan;
    :meth:`from_edges` ensures both. Operators that share a ``Graph`` reuse that preprocessing.

    A subgraph may pass its parent graph as ``whole``. Triangle counting then ranks vertices by the
    parent's degrees instead of recomputing degrees for each subgraph.
    """

    def __init__(
        self, edges: DataFrame, by: Sequence[str] = (), whole: "Graph | None" = None
    ) -> None:
        self.edges = edges
        self.by = tuple(by)
        self.whole = whole or self

    @classmethod
    def from_edges(cls, edges: DataFrame, by: Sequence[str] = ()) -> "Graph":
        """Clean an edge list and materialize the result as a scratch table."""
        return cls.from_simple_edges(to_simple_edges(edges, by), by)

    @classmethod
    def from_simple_edges(cls, edges: DataFrame, by: Sequence[str] = ()) -> "Graph":
        """Materialize edges that are already clean. Extra columns are kept as edge labels."""
        table = materialize(edges)
        graph = cls(table.rows, by)
        graph.n_edges = table.n_rows
        return graph

    @cached_property
    def n_edges(self) -> int:
        """The number of edges across all groups."""
        return self.edges.count()

    @cached_property
    def degrees(self) -> ScratchTable:
        """The materialized ``vertex, degree`` table.

        Its stats hold the count (``n_inner``) and degree sum (``inner_ends``) of non-leaf vertices.
        """
        return materialize(
            compute_degrees(self.edges, self.by),
            n_inner=F.count_if(has_multiple_neighbors()),
            inner_ends=total(F.when(has_multiple_neighbors(), F.col("degree"))),
        )

    @cached_property
    def large_degrees(self) -> ScratchTable:
        """The ``degrees`` above both ``SMALL_DEGREE`` and twice the mean non-leaf degree."""
        mean_degree = self.degrees.stats["inner_ends"] // max(
            self.degrees.stats["n_inner"], 1
        )
        return materialize(
            self.degrees.rows.where(
                F.col("degree") > max(SMALL_DEGREE, 2 * mean_degree)
            )
        )

    @cached_property
    def hubs(self) -> SampledHotKeys:
        """The vertices with too many edges for one task, reused as hot keys by all vertex joins."""
        return SampledHotKeys(self.edges.select(*self.by, explode_endpoints()))

    def require_single(self) -> None:
        """Raise ``ValueError`` if the graph is grouped, for operators that need a single graph."""
        if self.by:
            raise ValueError(
                f"expected a single graph, not one per {', '.join(self.by)}"
            )


def join_on_endpoints(
    edges: DataFrame,
    vertex_table: DataFrame,
    value_col: str,
    table_rows: int,
    by: Sequence[str] = (),
    how: str = "inner",
    hubs: SampledHotKeys | None = None,
) -> DataFrame:
    """Add ``u_<value_col>`` and ``v_<value_col>`` from a table with one row per ``vertex``.

    The edges of a hub are spread across several tasks; see :func:`skew_safe_join`. Detecting the
    ``hubs`` requires a scan of ``edges``, unless they are provided.
    """
    hubs = hubs or SampledHotKeys(edges.select(*by, explode_endpoints()))
    joined = edges
    for endpoint in ("u", "v"):
        join_keys = [*by, endpoint]
        lookup = vertex_table.select(*by, "vertex", value_col).toDF(
            *join_keys, f"{endpoint}_{value_col}"
        )
        joined = skew_safe_join(
            joined, lookup, join_keys, how, table_rows=table_rows, hot_keys=hubs
        )
    return joined


def rank_edge_endpoints(graph: Graph) -> DataFrame:
    """Add ``u_degree, v_degree`` for ranking endpoints. Edges in no cycle may be dropped.

    Any vertex ordering finds each cycle once, and only large degrees matter for keeping the lists
    of higher-ranked neighbors short. So if the full degree table is too large to broadcast, the
    other degrees default to 0. This avoids shuffling the edges by each endpoint.
    """
    parent = graph.whole
    degrees = parent.degrees.rows.where(has_multiple_neighbors())
    n_rows = parent.degrees.stats["n_inner"]
    if n_rows * len(degrees.columns) <= settings.get_max_broadcast_values(
        degrees.sparkSession
    ):
        return join_on_endpoints(
            graph.edges, degrees, "degree", n_rows, parent.by, hubs=parent.hubs
        )
    degrees = parent.large_degrees.rows
    n_rows = parent.large_degrees.n_rows
    edges = join_on_endpoints(
        graph.edges, degrees, "degree", n_rows, parent.by, "left", parent.hubs
    )
    return edges.fillna(0, ["u_degree", "v_degree"])


def join_by_edge(
    edges: DataFrame,
    table: DataFrame,
    table_rows: int,
    how: str = "inner",
    unique_keys: bool = True,
) -> DataFrame:
    """Join simple edges to a table on ``u, v``. The edges are distinct, so no join key is hot."""
    options = {
        "table_rows": table_rows,
        "hot_keys": NO_HOT_KEYS,
        "unique_keys": unique_keys,
    }
    return skew_safe_join(edges, table, ["u", "v"], how, **options)


def vertices(edges: DataFrame) -> DataFrame:
    """Return each distinct ``vertex`` of the rows with both endpoints, including self-loops."""
    return edges.where(has_both_endpoints()).select(explode_endpoints()).distinct()


def build_adjacency(edges: DataFrame) -> DataFrame:
    """Return the symmetric adjacency as ``vertex, neighbor`` rows. A self-loop yields one row."""
    pairs = edges.where(has_both_endpoints()).select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
    )
    # Deduplicate before adding the reverse direction to halve the shuffle.
    endpoints = pairs.distinct().withColumn(
        "vertex", F.explode(F.array_distinct(F.array("u", "v")))
    )
    neighbor = F.when(F.col("vertex") == F.col("u"), F.col("v")).otherwise(F.col("u"))
    return endpoints.select("vertex", neighbor.alias("neighbor"))


def count_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows with both endpoints as ``n_edges``, including duplicates and self-loops."""
    return edges.groupBy(*by).agg(F.count_if(has_both_endpoints()).alias("n_edges"))


def get_max_vertex_id(edges: DataFrame) -> DataFrame:
    """Return ``max_vertex_id`` over the rows with both endpoints, or null if there are none."""
    return edges.where(has_both_endpoints()).agg(
        F.max(F.greatest("u", "v")).alias("max_vertex_id")
    )


def profile(edges: DataFrame) -> DataFrame:
    """Return one row of size and data quality metrics for an edge list."""
    is_complete = has_both_endpoints()
    pairs = edges.groupBy(
        F.when(is_complete, F.least("u", "v")).alias("u"),
        F.when(is_complete, F.greatest("u", "v")).alias("v"),
    ).agg(F.count("*").alias("n_rows"))

    # Attribute each pair to its first endpoint, so one more aggregation also counts the vertices.
    # Incomplete rows are attributed to the null vertex.
    is_first_endpoint = F.col("end") == 0
    n_rows = F.col("n_rows")
    metrics = {
        "n_incomplete": F.when(is_first_endpoint & ~is_complete, n_rows),
        "n_edges": F.when(is_first_endpoint & is_complete, n_rows),
        "n_loops": F.when(is_first_endpoint & (F.col("u") == F.col("v")), n_rows),
        "n_distinct_edges": F.when(is_first_endpoint & (F.col("u") != F.col("v")), 1),
    }
    return (
        pairs.select("*", F.posexplode(F.array("u", "v")).alias("end", "vertex"))
        .groupBy("vertex")
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
        .agg(
            *(total(name).alias(name) for name in metrics),
            F.count("vertex").alias("n_vertices"),
            F.max("vertex").alias("max_vertex_id"),
        )
    )


def compute_degree_histogram(degrees: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """For each ``degree``, count the vertices with exactly and with at least that degree.

    The window is small: ``m`` edges allow fewer than ``2 * sqrt(m)`` distinct degrees.
    """
    degree_desc_window = Window.partitionBy(*by).orderBy(F.desc("degree"))
    return (
        degrees.groupBy(*by, "degree")
        .agg(F.count("*").alias("n_vertices"))
        .withColumn("n_at_least", F.sum("n_vertices").over(degree_desc_window))
    )
