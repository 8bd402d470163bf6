"""Near-duplicate embedding detection using an inverted multi-index and cosine verification.

Identical vectors are deduplicated before indexing. Each distinct vector is assigned to its nearest
grid cell, its *home* cell (see :mod:`tritally.llm.multi_index`), and probes as many nearby cells as
the target recall requires. Within a pair, only the vector in the lower-numbered cell searches for
the other, so each pair is considered at most once.

Grid rows are partitioned into *ranges* of cells, and a vector is shuffled once to each range that
it probes. That is at most once per probed cell, regardless of grid size. Each task processes a
*tile*: the points indexed in a range and a bounded subset of its probes. An oversized range is
split into single cells, and indexed points are split further only within a skewed cell. A tile
returns link counts and a spanning forest, never the pairs themselves.

Vectors of different dimensions are never linked. An index is built for the most common dimension
and for any other with enough vectors to fill a tile. Vectors of a rarer dimension share a single
cell and are compared by brute force.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally import settings
from tritally.arguments import require_positive
from tritally.functions.numeric import total
from tritally.llm.arrays import Ragged, run_offsets
from tritally.llm.lookups import label_components, lookup_join
from tritally.llm.multi_index import MultiIndex, row_blocks, normalize_rows
from tritally.llm.sampling import uniform
from tritally.operators.graph import to_simple_edges
from tritally.operators.joins import NO_HOT_KEYS, union_by_name
from tritally.storage.scratch import ScratchTable, materialize
from tritally.workers import ship_package

_NUM_BORDERLINE_PAIRS = 2000
_RANGE_KEY = ["dimension", "range"]
_PROBES_PER_INDEXED_POINT = 4


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the near-duplicate search.

    Vectors are linked when their cosine similarity is at least ``threshold``, and the search aims
    to find a ``target_recall`` fraction of those links.

    The codebooks are fitted on at most ``sample_size`` distinct vectors and sized for about
    ``cell_size`` vectors per cell. The probe count is tuned by a brute-force search of
    ``recall_queries`` sampled vectors against all vectors, and an equally sized held-out set
    measures recall. A tile holds about ``tile_size`` indexed points and up to four times as many
    probes.
    """

    threshold: float = 0.95
    target_recall: float = 0.98
    sample_size: int = 20_000
    cell_size: int = 64
    recall_queries: int = 512
    tile_size: int = 4096

    def __post_init__(self) -> None:
        size_fields = ("sample_size", "cell_size", "recall_queries", "tile_size")
        require_positive(**{name: getattr(self, name) for name in size_fields})
        if not (0 < self.threshold <= 1 and 0 < self.target_recall <= 1):
            raise ValueError(
                "threshold and target_recall must be above 0 and at most 1"
            )


@dataclass(frozen=True)
class ProbePlan:
    """An index, the number of cells each vector probes, and the resulting recall.

    ``measured_recall`` is measured on the tuning queries and ``held_out_recall`` on the held-out
    queries. Each is None if none of its queries has a neighbor.
    """

    index: MultiIndex
    n_cells: int
    measured_recall: float | None
    held_out_recall: float | None


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_rows(Ragged.of_lists(vectors).to_matrix())


def _borderline_probe_depths(
    index: MultiIndex, sample: np.ndarray, threshold: float
) -> np.ndarray:
    """Return probe depths for random neighbors exactly at the threshold, the hardest to find."""
    vectors = np.resize(sample, (_NUM_BORDERLINE_PAIRS, sample.shape[1]))
    noise = np.random.default_rng(0).standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    neighbors = threshold * vectors + math.sqrt(1 - threshold**2) * orthogonal
    return index.steps_to(vectors, index.nearest_cells(neighbors, 1)[:, 0])


def _true_neighbor_probe_depths(
    points: DataFrame, index: MultiIndex, queries: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find true neighbors by brute force and return query indices, probe depths and weights.

    The weights of each query with neighbors sum to 1, so one large cluster cannot dominate.
    Depths are rounded up to four significant bits, which leaves a few dozen rows per query.
    """
    query_ids = queries["point"].to_numpy()
    query_vectors = _to_unit_matrix(queries["vector"])

    def compute_probe_depths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[x] for batch in batches for x in row_blocks(len(batch), len(queries))
        ):
            vectors = _to_unit_matrix(rows["vector"])
            is_not_self = query_ids[:, None] != rows["point"].to_numpy()
            query_idx, neighbor_idx = np.nonzero(
                (query_vectors @ vectors.T >= threshold) & is_not_self
            )
            if len(query_idx):
                cells = index.nearest_cells(vectors, 1)[neighbor_idx, 0]
                keys, counts = np.unique(
                    query_idx * index.size**2 + cells, return_counts=True
                )
                query_idx, cells = np.divmod(keys, index.size**2)
                mantissa, exponent = np.frexp(
                    index.steps_to(query_vectors[query_idx], cells)
                )
                depths = np.ldexp(np.ceil(16 * mantissa) / 16, exponent).astype(
                    np.int64
                )
                yield pa.record_batch(
                    {"query": query_idx, "steps": depths, "count": counts}
                )

    depth_counts = (
        points.select("point", "vector")
        .mapInArrow(compute_probe_depths, "query long, steps long, count long")
        .groupBy("query", "steps")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by([("query", "ascending"), ("steps", "ascending")])
    )
    query_idx, depths, counts = (column.to_numpy() for column in depth_counts.columns)
    return query_idx, depths, counts / np.bincount(query_idx, counts)[query_idx]


def _calibrate_probes(
    points: DataFrame, n_points: int, config: SearchConfig
) -> ProbePlan:
    """Fit the index and tune the probe count to cover both borderline and true neighbors."""
    sample_key = uniform("digest")
    sample = (
        points.where(sample_key * n_points < 2 * config.sample_size + 30)
        .orderBy(sample_key)
        .limit(config.sample_size)
        .select("point", "vector")
        .toArrow()
    )
    vectors = _to_unit_matrix(sample["vector"])
    index = MultiIndex.fit(vectors, math.isqrt(n_points // config.cell_size) + 1)
    queries = sample.take(np.arange(min(len(sample), 2 * config.recall_queries)))
    query_idx, depths, weights = _true_neighbor_probe_depths(
        points, index, queries, config.threshold
    )
    is_tuning = query_idx < config.recall_queries

    def get_required_probes(
        depths: np.ndarray, weights: np.ndarray | None = None
    ) -> int:
        return int(
            np.quantile(
                depths, config.target_recall, method="inverted_cdf", weights=weights
            )
        )

    n_cells = get_required_probes(
        _borderline_probe_depths(index, vectors, config.threshold)
    )
    if is_tuning.any():
        n_cells = max(
            n_cells, get_required_probes(depths[is_tuning], weights[is_tuning])
        )

    def compute_recall(mask: np.ndarray) -> float | None:
        return (
            float(np.average(depths <= n_cells, weights=weights * mask))
            if mask.any()
            else None
        )

    return ProbePlan(
        index, n_cells, compute_recall(is_tuning), compute_recall(~is_tuning)
    )


def _route_vectors(
    vectors: pa.Array, plan: ProbePlan | None, cells_per_range: int
) -> list[pa.Array]:
    """Return the ``home`` and ``stops`` columns for vectors of a single dimension.

    ``stops`` lists the cells to probe, grouped into ``range, cells`` structs.
    """
    nearest = np.zeros((len(vectors), 1), np.int64)
    cells_per_row = 1
    if plan:
        nearest = plan.index.nearest_cells(_to_unit_matrix(vectors), plan.n_cells)
        cells_per_row = plan.index.size
    sorted_cells = np.sort(nearest, axis=1)
    cells = Ragged.of_matrix(sorted_cells).where(
        (sorted_cells >= nearest[:, :1]).ravel()
    )
    ranges = cells.values - cells.values % cells_per_row % cells_per_range
    runs = run_offsets(cells.row_numbers, ranges)
    fields = pa.array(ranges[runs[:-1]]), Ragged(cells.values, runs).to_lists()
    probes = pa.StructArray.from_arrays(fields, ["range", "cells"])
    offsets = pa.array(np.searchsorted(runs, cells.offsets), pa.int32())
    return [pa.array(nearest[:, 0]), pa.ListArray.from_arrays(offsets, probes)]


def _build_probes(
    points: DataFrame, plans: dict[int, ProbePlan], config: SearchConfig
) -> DataFrame:
    """Return one row per vector and probed ``range``, with the ``cells`` to probe there.

    Rows are exploded after materialization, so each vector is stored only once.
    """
    broadcast_plans = points.sparkSession.sparkContext.broadcast(plans)
    cells_per_range = max(config.tile_size // config.cell_size, 1)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["dimension"].to_numpy()
            for dimension in np.unique(dimensions).tolist():
                group, plan = batch.filter(
                    dimensions == dimension
                ), broadcast_plans.value.get(dimension)
                n_values = dimension * (plan.n_cells if plan else 1)
                for rows in (
                    group[block] for block in row_blocks(len(group), n_values)
                ):
                    home_cells, probes = _route_vectors(
                        rows["vector"], plan, cells_per_range
                    )
                    yield rows.append_column("home", home_cells).append_column(
                        "stops", probes
                    )

    input_df = points.select(
        "point", "n_rows", "vector", F.size("vector").alias("dimension")
    )
    routing_schema = "home long, stops array<struct<range: long, cells: array<long>>>"
    routed = materialize(
        input_df.mapInArrow(
            route_batches, f"{input_df.schema.toDDL()}, {routing_schema}"
        )
    )
    return routed.rows.select(*input_df.columns, "home", F.inline("stops"))


def _assign_tiles(probes: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each probe row to the tiles of its range that need it.

    ``is_resident`` flags rows on the index side of a ``tile``, and ``is_visitor`` the probe side.
    """
    is_home_range = F.col("cells")[0] == F.col("home")
    n_full_tiles = F.floor(F.count_if(is_home_range) / tile_size)
    n_index_buckets = F.greatest(n_full_tiles, F.lit(1)).alias("n_resident")
    n_probe_buckets = F.ceil(
        F.count("*") / (_PROBES_PER_INDEXED_POINT * tile_size)
    ).alias("n_visitor")

    oversized = materialize(
        probes.groupBy(*_RANGE_KEY).agg(n_index_buckets).where(F.col("n_resident") > 1)
    )
    is_unsplit = F.col("n_resident").isNull()
    cell_groups = F.when(is_unsplit, F.array("cells")).otherwise(
        F.transform("cells", lambda x: F.array(x))
    )
    probes = (
        lookup_join(probes, oversized, _RANGE_KEY, "left")
        .withColumn("cells", F.explode(cell_groups))
        .withColumn(
            "range", F.when(is_unsplit, F.col("range")).otherwise(F.col("cells")[0])
        )
        .select(probes.columns)
    )
    bucket_counts = probes.groupBy(*_RANGE_KEY).agg(n_index_buckets, n_probe_buckets)
    skewed = materialize(
        bucket_counts.where(F.col("n_resident") * F.col("n_visitor") > 1)
    )
    with_counts = lookup_join(probes, skewed, _RANGE_KEY, "left").fillna(
        1, ["n_resident", "n_visitor"]
    )
    index_bucket, probe_bucket = (
        F.pmod(F.hash("point"), n) for n in ("n_resident", "n_visitor")
    )

    def build_tile_ids(
        count_col: str, to_tile_id: Callable[[Column], Column]
    ) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count_col) - 1), to_tile_id)

    probe_tiles = build_tile_ids(
        "n_resident", lambda bucket: bucket * F.col("n_visitor") + probe_bucket
    )
    index_tiles = build_tile_ids(
        "n_visitor", lambda bucket: index_bucket * F.col("n_visitor") + bucket
    )
    all_tiles = F.when(
        is_home_range, F.array_union(probe_tiles, index_tiles)
    ).otherwise(probe_tiles)
    tile_index_bucket = F.floor(F.col("tile") / F.col("n_visitor"))
    return with_counts.withColumn("tile", F.explode(all_tiles)).select(
        *probes.columns,
        "tile",
        (is_home_range & (tile_index_bucket == index_bucket)).alias("is_resident"),
        (F.col("tile") % F.col("n_visitor") == probe_bucket).alias("is_visitor"),
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union all given pairs in the union-find array ``roots``, in place, with path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked point in a tile with its linked row count and local component root."""
    tile = tile.sort_by([("home", "ascending"), ("point", "ascending")])
    vectors = _to_unit_matrix(tile["vector"])
    points, n_rows, home_cells = (
        tile[name].to_numpy() for name in ("point", "n_rows", "home")
    )
    indexed_rows = np.flatnonzero(tile["is_resident"])
    probes = Ragged.of_lists(tile["cells"])
    probes = probes.where(tile["is_visitor"].to_numpy()[probes.row_numbers])
    cell_order = np.argsort(probes.values, kind="stable")
    probed_cells = probes.values[cell_order]
    probe_rows = probes.row_numbers[cell_order]

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for candidates in Ragged(indexed_rows, run_offsets(home_cells[indexed_rows])):
        start, stop = np.searchsorted(
            probed_cells, [home_cells[candidates[0]], home_cells[candidates[0]] + 1]
        )
        for block in row_blocks(stop - start, len(candidates)):
            queries = probe_rows[start:stop][block]
            is_linked = (vectors[queries] @ vectors[candidates].T >= threshold) & (
                queries[:, None] < candidates
            )
            n_links[queries] += is_linked @ n_rows[candidates]
            n_links[candidates] += n_rows[queries] @ is_linked
            query_idx, candidate_idx = np.nonzero(is_linked)
            _union_pairs(roots, queries[query_idx], candidates[candidate_idx])
    result = pa.table({"point": points, "n_links": n_links, "reached": points[roots]})
    return result.filter(n_links > 0)


class EmbeddingIndex:
    """An index over the distinct vectors of a DataFrame with ``vec_id`` and ``embedding`` columns.

    ``probings`` maps each indexed dimension to its probe plan. ``probing`` is the plan for the most
    common dimension, or None if no two distinct vectors could be linked. Other columns, such as
    labels, are ignored.
    """

    def __init__(
        self, embeddings: DataFrame, config: SearchConfig = SearchConfig()
    ) -> None:
        spark = embeddings.sparkSession
        ship_package(spark)
        self._search = config
        is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
        is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
        digest = F.struct(
            *(F.xxhash64(F.lit(x), "embedding").alias(x) for x in ("high", "low"))
        )
        self._rows = embeddings.select(
            F.col("vec_id").cast("long"),
            "embedding",
            F.when(is_valid, digest).alias("digest"),
        )
        # Materialize the generated point ids so that they stay stable across later scans.
        self._points = materialize(
            self._rows.where(F.col("digest").isNotNull())
            .groupBy("digest", F.col("embedding").alias("vector"))
            .agg(F.count("*").alias("n_rows"), F.min("vec_id").alias("first_id"))
            .withColumn("point", F.monotonically_increasing_id())
        )
        points = self._points.rows
        dimension = F.size("vector").alias("dimension")
        dim_counts = (
            points.groupBy(dimension)
            .count()
            .orderBy(F.desc("count"), "dimension")
            .collect()
        )
        self.probings = {
            dim: _calibrate_probes(points.where(dimension == dim), n_points, config)
            for rank, (dim, n_points) in enumerate(dim_counts)
            if n_points > (config.tile_size if rank else 1)
        }
        self.probing = next(iter(self.probings.values()), None)

    @property
    def held_out_recall(self) -> float | None:
        """The lowest held-out recall of any index, or None if no held-out query has a neighbor."""
        recalls = (plan.held_out_recall for plan in self.probings.values())
        return min((recall for recall in recalls if recall is not None), default=None)

    def near_duplicates(self) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

        ``component_id`` is the smallest id in the row's connected component. Cosine similarity is
        computed in double precision, and pairs below the threshold are never linked. Vectors that
        are null, empty or zero, or that contain a null or non-finite element, have no links.
        Vectors of different dimensions are never linked. Duplicate rows are linked to each other.
        Null ids are ignored when choosing ``component_id``, and a row with a null id is kept only
        if all ids in its component are null.
        """
        return lookup_join(
            self._rows.drop("embedding"), self._groups(), ["digest"], "left"
        ).select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("first_id", "vec_id").alias("component_id"),
            F.coalesce("first_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    def _tile_results(self) -> DataFrame:
        schema = "point long, n_links long, reached long"
        if self.probing is None:
            return self._points.rows.selectExpr(
                "point", "0L AS n_links", "point AS reached"
            )
        threshold = self._search.threshold

        def find_links(tile: pa.Table) -> pa.Table:
            return _link_tile(tile, threshold)

        probes = _build_probes(self._points.rows, self.probings, self._search)
        tiles = _assign_tiles(probes, self._search.tile_size)
        # Repartition explicitly: AQE coalesces by byte size, which understates the work in a tile.
        n_partitions = settings.get_shuffle_partitions(tiles.sparkSession)
        repartitioned = tiles.repartition(n_partitions, *_RANGE_KEY, "tile")
        return repartitioned.groupBy(*_RANGE_KEY, "tile").applyInArrow(
            find_links, schema
        )

    def _groups(self) -> ScratchTable:
        """Return ``digest``, ``n_links`` and the component's ``first_id`` per linked vector."""
        results = materialize(self._tile_results()).rows
        forest = materialize(
            to_simple_edges(results.select("point", "reached").toDF("u", "v"))
        )
        labels = label_components(forest).rows.withColumnRenamed("vertex", "point")
        linked = materialize(
            union_by_name(results, labels)
            .groupBy("point")
            .agg(total("n_links").alias("n_links"), F.max("label").alias("label"))
        )
        members = (
            lookup_join(
                self._points.rows, linked, ["point"], "left", hot_keys=NO_HOT_KEYS
            )
            .withColumn("label", F.coalesce("label", "point"))
            .withColumn(
                "n_links", F.coalesce("n_links", F.lit(0)) + F.col("n_rows") - 1
            )
            .where(F.col("n_links") > 0)
        )
        component_ids = materialize(
            members.groupBy("label").agg(F.min("first_id").alias("first_id"))
        )
        with_component_ids = lookup_join(
            members.select("digest", "n_links", "label"), component_ids, ["label"]
        )
        return materialize(with_component_ids.drop("label"), n_bytes=16 * F.count("*"))
