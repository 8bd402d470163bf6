"""Connected components of vertices, and communities of triangles connected by shared edges."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally import settings
from tritally.functions.numeric import integer_divide, total
from tritally.operators.clustering import compute_local_clustering
from tritally.operators.graph import (
    Graph,
    explode_endpoints,
    join_on_endpoints,
    to_simple_edges,
)
from tritally.operators.joins import skew_safe_join
from tritally.operators.parcels import coalesce_batches
from tritally.operators.triangles import list_triangles
from tritally.storage.scratch import ScratchSlot, ScratchTable, materialize
from tritally.workers import ship_package

# Two rounds of pointer doubling cover four hops, enough for nearly every vertex to reach its root.
_POINTER_DOUBLINGS = 2
_EDGES_PER_TASK = 1_000_000
_PATCH_EDGE = ["u", "v", "support", "patch"]


def _choose_leaders(edges: DataFrame) -> ScratchTable:
    """Assign each ``vertex`` the ``label`` of a leader vertex reachable by a short path.

    Each vertex points to the lowest-hashing vertex among itself and its neighbors. Pointer doubling
    then shortens the paths, stopping early on convergence. Ordering by hash keeps paths short even
    for a chain of increasing ids.
    """
    min_hash_endpoint = F.when(
        F.xxhash64("u") <= F.xxhash64("v"), F.col("u")
    ).otherwise(F.col("v"))
    candidates = edges.withColumn("label", min_hash_endpoint).select(
        explode_endpoints(), "label"
    )
    min_hash_label = F.min_by("label", F.xxhash64("label")).alias("label")
    slot = ScratchSlot()
    checksum = F.bit_xor(F.xxhash64("vertex", "label"))
    leaders = slot.fill(
        candidates.groupBy("vertex").agg(min_hash_label), checksum=checksum
    )
    for _ in range(_POINTER_DOUBLINGS):
        previous_checksum = leaders.stats["checksum"]
        leaders = slot.fill(
            _follow(leaders.rows, leaders.rows, leaders.n_rows), checksum=checksum
        )
        if leaders.stats["checksum"] == previous_checksum:
            break
    return leaders


def _follow(labels: DataFrame, parents: DataFrame, n_parents: int) -> DataFrame:
    """Replace each label with its own label in ``parents``, keeping it if there is no match."""
    next_labels = parents.toDF("label", "next")
    joined = skew_safe_join(
        labels, next_labels, ["label"], "left", table_rows=n_parents
    )
    return joined.select("vertex", F.coalesce("next", "label").alias("label"))


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with a ``label`` that identifies its connected component.

    Each iteration contracts every vertex into a nearby leader. The graph shrinks geometrically, so
    even a long chain needs few iterations, and the total cost is a small multiple of the first.
    ``edges`` must have no null endpoints and is scanned several times.

    See Shiloach and Vishkin, "An O(log n) parallel connectivity algorithm", 1982.
    """
    levels: list[ScratchTable] = []
    slot = ScratchSlot()
    while True:
        leaders = _choose_leaders(edges)
        levels.append(leaders)
        labeled_edges = join_on_endpoints(edges, leaders.rows, "label", leaders.n_rows)
        contracted = slot.fill(
            to_simple_edges(labeled_edges.select("u_label", "v_label").toDF("u", "v"))
        )
        if not contracted.n_rows:
            break
        edges = contracted.rows

    # Propagate labels from the last level back to the first to keep most of the joins small.
    labels = levels[-1].rows
    n_labels = levels[-1].n_rows
    for level in reversed(levels[:-1]):
        labels = _follow(level.rows, labels, n_labels)
        n_labels = level.n_rows
    return labels


def summarize_components(graph: Graph) -> DataFrame:
    """Return the size and triangle count of each ``component``, keyed by its smallest vertex."""
    graph.require_single()
    return (
        compute_local_clustering(graph)
        .join(component_labels(graph.edges), "vertex")
        .groupBy("label")
        .agg(
            F.min("vertex").alias("component"),
            F.count("*").alias("n_vertices"),
            integer_divide(total("degree"), 2).alias("n_edges"),
            integer_divide(total("triangles"), 3).alias("triangles"),
        )
        .drop("label")
    )


def _find_component_roots(
    firsts: np.ndarray, seconds: np.ndarray, size: int
) -> np.ndarray:
    """Run union-find on the pairs and map each index below ``size`` to its component's minimum."""
    roots = np.arange(size)
    while len(firsts):
        np.minimum.at(roots, np.maximum(firsts, seconds), np.minimum(firsts, seconds))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[firsts] != roots[seconds]
        firsts = roots[firsts[is_unmerged]]
        seconds = roots[seconds[is_unmerged]]
    return roots


def _find_local_communities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of each coalesced triangle batch with their local ``support`` and ``patch``.

    A patch is a community within a single batch, identified by the ``id`` of one of its triangles.
    """
    for triangles in coalesce_batches(batches):
        vertex_codes, vertex_ids = pd.factorize(
            np.concatenate([triangles[name].to_numpy() for name in "uvw"])
        )
        u, v, w = vertex_codes.reshape(3, -1)
        edge_codes, edge_keys = pd.factorize(
            np.hstack([u, u, v]) * len(vertex_ids) + np.hstack([v, w, w])
        )
        roots = _find_component_roots(
            np.tile(edge_codes[: len(u)], 2), edge_codes[len(u) :], len(edge_keys)
        )
        patch_ids = np.zeros(len(edge_keys), np.int64)
        np.maximum.at(
            patch_ids, roots[edge_codes[: len(u)]], triangles["id"].to_numpy()
        )
        endpoints = (
            vertex_ids[codes] for codes in np.divmod(edge_keys, len(vertex_ids))
        )
        yield pa.record_batch(
            [*endpoints, np.bincount(edge_codes), patch_ids[roots]], names=_PATCH_EDGE
        )


def find_edge_communities(graph: Graph) -> DataFrame:
    """Return each edge that belongs to a triangle, with its ``support`` and ``community`` id.

    A community is a set of triangles connected by shared edges. Tasks first merge nearby triangles
    into local communities (patches), so shuffles are only needed to connect those. An edge belongs
    to at most one patch per batch, and all its patches are linked to the lowest id, its ``anchor``.
    """
    graph.require_single()
    spark = graph.edges.sparkSession
    ship_package(spark)
    n_partitions = max(
        settings.get_shuffle_partitions(spark), graph.n_edges // _EDGES_PER_TASK
    )
    anchor = F.array_min("patches")
    edges = materialize(
        list_triangles(graph, with_lowest=True)
        .repartition(n_partitions, "lowest")
        # A total order keeps ids and patches deterministic across task retries.
        .sortWithinPartitions("lowest", "u", "v", "w")
        .select("u", "v", "w", F.monotonically_increasing_id().alias("id"))
        .mapInArrow(
            _find_local_communities, ", ".join(f"{name} long" for name in _PATCH_EDGE)
        )
        .repartition(n_partitions, "u", "v")
        .groupBy("u", "v")
        .agg(
            F.sum("support").alias("support"), F.collect_list("patch").alias("patches")
        )
        .withColumns({"anchor": anchor, "patches": F.array_remove("patches", anchor)})
    )
    patch_links = edges.rows.select("anchor", F.explode("patches")).toDF("u", "v")
    labels = materialize(
        component_labels(materialize(to_simple_edges(patch_links)).rows)
    )
    anchored_edges = edges.rows.drop("patches")
    anchor_labels = labels.rows.withColumnRenamed("vertex", "anchor")
    return skew_safe_join(
        anchored_edges, anchor_labels, ["anchor"], "left", table_rows=labels.n_rows
    ).select("u", "v", "support", F.coalesce("label", "anchor").alias("community"))


def summarize_communities(graph: Graph) -> DataFrame:
    """Return each triangle community's size, keyed by its smallest edge ``first_u, first_v``."""
    # Count each edge at its smaller endpoint so the same aggregation also counts distinct vertices.
    is_smaller_endpoint = F.col("vertex") == F.col("u")
    return (
        find_edge_communities(graph)
        .select("*", explode_endpoints())
        .groupBy("community", "vertex")
        .agg(
            F.min(F.when(is_smaller_endpoint, F.col("v"))).alias("first_v"),
            F.sum(F.when(is_smaller_endpoint, F.col("support"))).alias("support"),
            F.count_if(is_smaller_endpoint).alias("n_edges"),
        )
        .groupBy("community")
        .agg(
            F.min("vertex").alias("first_u"),
            F.min_by("first_v", "vertex").alias("first_v"),
            integer_divide(total("support"), 3).alias("triangles"),
            total("n_edges").alias("n_edges"),
            F.count("*").alias("n_vertices"),
        )
        .drop("community")
    )
