"""Top-k set similarity self-join: for each set, find the sets that share the most items with it.

All sets list their items in one global order, rarest first. A *prefix group* consists of the sets
that contain every item of its key, ``path``. Two sets are compared in a group whose path is a
prefix of their intersection.

A large group does not need an all-pairs comparison. Pairs that share only the path all tie, so only
the sets with the smallest ids can reach the top k that way. The other pairs co-occur again when the
group is *split* into one subgroup per additional item. Groups are split recursively while that is
cheaper than comparing them. A set of ``r`` items therefore costs at most ``2 ** r`` rows, however
many sets share those items, and never more than comparing it with all of those sets.

Membership in a large enough group gives a set a lower bound (``floor``) on the overlap of its k-th
best match. The set skips groups in which it could not reach that bound even if all its remaining
items matched. Comparisons are matrix products on tiles of bounded size, and only the top pairs of
each tile are emitted as rows.

See Xiao, Wang, Lin and Shang, "Top-k set similarity joins", 2009.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tritally import settings
from tritally.functions.numeric import integer_divide, total
from tritally.operators.joins import NO_HOT_KEYS, skew_safe_join, union_by_name
from tritally.operators.ordering import add_row_positions
from tritally.storage.scratch import ScratchTable, materialize
from tritally.workers import ship_package

# A tile compares two blocks of _BLOCK_SETS sets, on _TILE_ITEMS items at a time.
_BLOCK_SETS = 256
_TILE_ITEMS = 4096
# Cost of adding a set to one more group, and of only counting it there, in pairwise comparisons.
_SEAT_COST = 256
_COUNT_COST = 8
# Weight of a prefix item. In a dot product, a shared prefix item adds its square and a shared
# suffix item adds 1.
_EARLY = 2**13
_TILES_PER_BATCH = 64
# If a set requests more matches than this, its pairs are salted and pruned across several tasks.
_PARTNERS_PER_TASK = 4096
_PAIR = ["set_id", "n_wanted", "other_id", "overlap"]


def best_overlaps(sets: ScratchTable) -> DataFrame:
    """Return unique pairs ``set_id, n_wanted, other_id`` with their exact ``overlap``.

    ``sets`` has columns ``set_id, items, n_wanted`` and the total item count in its ``n_items``
    statistic. The result contains at least the top ``n_wanted`` matches of every set, including the
    set itself, ranked by descending overlap and then ascending id. Disjoint sets never match.
    """
    salt = F.pmod(
        F.xxhash64("other_id"), F.ceil(F.col("n_wanted") / _PARTNERS_PER_TASK)
    )
    rank_window = Window.partitionBy("set_id", salt).orderBy(
        F.desc("overlap"), "other_id"
    )
    ranked_df = _compare(_build_tiles(_blocks(sets))).withColumn(
        "place", F.row_number().over(rank_window)
    )
    self_pairs_df = sets.rows.withColumns(
        {"other_id": F.col("set_id"), "overlap": F.size("items")}
    )
    return union_by_name(
        ranked_df.where(F.col("place") <= F.col("n_wanted")), self_pairs_df
    ).select(_PAIR)


def _join_sets(members_df: DataFrame, sets: DataFrame, n_items: int) -> DataFrame:
    return skew_safe_join(
        members_df, sets, ["set_id"], table_rows=n_items, hot_keys=NO_HOT_KEYS
    )


def _suffix_items() -> Column:
    return F.slice("items", F.col("n_early") + 1, F.col("n_late"))


def _split(members_df: DataFrame) -> DataFrame:
    """Extend each path by each suffix item, giving one membership row per set and subgroup.

    ``n_early`` is the length of the set's prefix, up to and including the last item of the path.
    ``n_late`` is the length of the remaining suffix.
    """
    return members_df.select(
        "*", F.posexplode(_suffix_items()).alias("step", "item")
    ).select(
        "set_id",
        F.concat("path", F.array("item")).alias("path"),
        (F.col("n_early") + F.col("step") + 1).alias("n_early"),
        (F.col("n_late") - F.col("step") - 1).alias("n_late"),
    )


def _find_paths_to_split(members_df: DataFrame) -> DataFrame:
    """Return the paths of groups that are cheaper to split than to compare pairwise.

    Each subgroup is costed at the cheaper of comparing it directly and splitting it fully.
    """
    n_paths = F.pow(2, F.least(F.col("n_late") - F.col("step") - 1, F.lit(100)))
    n_sets = F.count("item")
    cost = F.least(n_sets * (n_sets + _SEAT_COST), F.sum(n_paths) * _SEAT_COST)
    return (
        members_df.select(
            "*", F.posexplode_outer(_suffix_items()).alias("step", "item")
        )
        .groupBy("path", "size", "item")
        .agg(cost.alias("cost"))
        .groupBy("path", "size")
        .agg((F.sum("cost") < F.pow("size", 2)).alias("is_split"))
        .select("path", "is_split")
        .where("is_split")
    )


def _assign_prefix_groups(sets: ScratchTable) -> Iterator[DataFrame]:
    """Yield the membership rows for each path length, with the group's ``size`` and ``is_split``."""
    items_df = sets.rows.select("set_id", "items")
    n_items = sets.stats["n_items"]
    root_cols = {
        "path": F.array().cast("array<long>"),
        "n_early": F.lit(0),
        "n_late": F.size("items"),
    }
    parents_df = items_df.withColumns(root_cols)
    size = F.count("*")
    is_split_candidate = (size > _SEAT_COST) & (
        F.pow(size, 2) > _COUNT_COST * F.sum("n_late")
    )
    for depth in count(1):
        members_df = _split(parents_df)
        groups_df = members_df.groupBy("path").agg(
            size.alias("size"), is_split_candidate.alias("may_gain")
        )
        shared_groups = materialize(
            groups_df.where(F.col("size") > 1), n_large=F.count_if("may_gain")
        )
        members_df = skew_safe_join(
            members_df,
            shared_groups.rows,
            ["path"],
            table_rows=depth * shared_groups.n_rows,
        )
        flagged_df = members_df.withColumn("is_split", F.lit(False))
        if n_large := shared_groups.stats["n_large"]:
            split_paths_df = _find_paths_to_split(
                _join_sets(members_df.where("may_gain"), items_df, n_items)
            )
            flagged_df = skew_safe_join(
                members_df, split_paths_df, ["path"], "left", table_rows=depth * n_large
            )
        level = materialize(
            flagged_df.fillna(False, "is_split"), n_split=F.count_if("is_split")
        )
        yield level.rows
        if not level.stats["n_split"]:
            return
        parents_df = _join_sets(level.rows.where("is_split"), items_df, n_items)


def _blocks(sets: ScratchTable) -> ScratchTable:
    """Partition each group's ``sets`` into blocks ordered by id.

    Each block must be compared with the first ``reach`` sets of its group.
    """
    members_df = union_by_name(*_assign_prefix_groups(sets))
    n_items = sets.stats["n_items"]
    depth = F.size("path")
    is_multi_block = F.col("size") > _BLOCK_SETS
    lower_bounds_df = (
        _join_sets(members_df, sets.rows.select("set_id", "n_wanted"), sets.n_rows)
        .groupBy("set_id")
        .agg(
            F.max(depth * (F.col("size") >= F.col("n_wanted")).cast("int")).alias(
                "floor"
            )
        )
    )
    enriched_sets_df = sets.rows.select("set_id", "items", "n_wanted").join(
        lower_bounds_df, "set_id"
    )
    indexed_df = union_by_name(
        members_df.where(~is_multi_block),
        add_row_positions(members_df.where(is_multi_block), ["path"], ["set_id"]),
    )
    block = integer_divide(F.coalesce("position", F.lit(0)), _BLOCK_SETS).alias("block")
    n_candidates = F.least("size", F.when(F.col("is_split"), F.col("n_wanted")))
    member_struct = F.struct("set_id", "n_wanted", "floor", "n_early", "items")
    return materialize(
        _join_sets(indexed_df, enriched_sets_df, n_items).select("*", block)
        # Spark would otherwise coalesce partitions by byte size, which understates the work per tile.
        .repartition(
            settings.get_shuffle_partitions(members_df.sparkSession), "path", "block"
        )
        .groupBy("path", "block", "size", "is_split")
        .agg(
            F.sort_array(F.collect_list(member_struct)).alias("sets"),
            F.max(
                F.when(depth + F.col("n_late") >= F.col("floor"), n_candidates)
            ).alias("reach"),
            F.sum(F.size("items") + 2).alias("n_values"),
        ),
        n_cut_values=total(F.when(is_multi_block, F.col("n_values"))),
    )


def _build_tiles(blocks: ScratchTable) -> DataFrame:
    """Build one row per tile: the first ``n_askers`` sets are queries, ``start:stop`` candidates."""
    is_multi_block = F.col("size") > _BLOCK_SETS
    block_offset = F.col("block") * _BLOCK_SETS
    candidate_block_ids = F.sequence(
        F.lit(0).cast("long"), integer_divide(F.col("reach") - 1, _BLOCK_SETS)
    )
    queries_df = (
        blocks.rows.where(is_multi_block)
        .withColumnRenamed("block", "own_block")
        .withColumn(
            "block", F.explode(F.array_remove(candidate_block_ids, F.col("own_block")))
        )
        .repartition(
            settings.get_shuffle_partitions(blocks.rows.sparkSession),
            "path",
            "own_block",
        )
    )
    candidates_df = blocks.rows.where(is_multi_block).select(
        "path", "block", F.col("sets").alias("offered")
    )
    block_pairs_df = skew_safe_join(
        queries_df,
        candidates_df,
        ["path", "block"],
        table_rows=blocks.stats["n_cut_values"],
    )
    start = F.when(F.col("offered").isNull(), 0).otherwise(F.size("sets"))
    return union_by_name(
        blocks.rows.where(block_offset < F.col("reach")), block_pairs_df
    ).select(
        F.coalesce(F.concat("sets", "offered"), "sets").alias("sets"),
        F.size("sets").alias("n_askers"),
        start.alias("start"),
        (start + F.least(F.col("reach") - block_offset, F.lit(_BLOCK_SETS))).alias(
            "stop"
        ),
        F.size("path").alias("depth"),
        "is_split",
        (block_offset * F.col("is_split").cast("int")).alias("n_ahead"),
    )


def _compute_weighted_overlaps(
    set_indices: np.ndarray,
    items: np.ndarray,
    weights: np.ndarray,
    n_queries: int,
    candidates: slice,
) -> np.ndarray:
    """Return the dot product of the item weights for each pair of query set and candidate set."""
    _, columns, item_counts = np.unique(items, return_inverse=True, return_counts=True)
    is_shared = item_counts > 1
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[columns]
    n_columns = np.count_nonzero(is_shared)
    products = np.zeros((n_queries, candidates.stop - candidates.start))
    for chunk_start in range(0, n_columns, _TILE_ITEMS):
        in_chunk = (columns >= chunk_start) & (columns < chunk_start + _TILE_ITEMS)
        matrix = np.zeros(
            (set_indices[-1] + 1, min(n_columns - chunk_start, _TILE_ITEMS))
        )
        matrix[set_indices[in_chunk], columns[in_chunk] - chunk_start] = weights[
            in_chunk
        ]
        products += matrix[:n_queries] @ matrix[candidates].T
    return products.astype(np.int64)


def _find_top_pairs_per_tile(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield a matrix for each tile, with one column per top pair."""
    *scalar_fields, item_lists = tiles["sets"].flatten().flatten()
    ids, n_wanted, lower_bounds, prefix_lengths = (
        column.to_numpy() for column in scalar_fields
    )
    items = item_lists.flatten().to_numpy()
    lengths = item_lists.value_lengths().to_numpy()
    set_indices = np.repeat(np.arange(len(ids)), lengths)
    item_offsets = np.append(0, np.cumsum(lengths))
    weights = np.where(
        np.arange(len(items)) - item_offsets[set_indices] < prefix_lengths[set_indices],
        _EARLY,
        1,
    )

    tile_offsets = np.append(0, np.cumsum(tiles["sets"].value_lengths())).tolist()
    tile_specs = zip(
        tile_offsets,
        tile_offsets[1:],
        *(column.to_pylist() for column in tiles.columns[1:]),
    )
    for (
        tile_start,
        tile_end,
        n_queries,
        start,
        stop,
        depth,
        is_split,
        n_preceding,
    ) in tile_specs:
        tile_items = slice(item_offsets[tile_start], item_offsets[tile_end])
        queries = slice(tile_start, tile_start + n_queries)
        coo_entries = (
            set_indices[tile_items] - tile_start,
            items[tile_items],
            weights[tile_items],
        )
        prefix_overlaps, suffix_overlaps = np.divmod(
            _compute_weighted_overlaps(*coo_entries, n_queries, slice(start, stop)),
            _EARLY**2,
        )
        candidate_ids = ids[tile_start + start : tile_start + stop]
        n_candidates = stop - start
        overlaps = (prefix_overlaps + suffix_overlaps) * (
            ids[queries, None] != candidate_ids
        )

        # Avoid duplicates: a pair that shares more items than this group covers is emitted by another group.
        is_top = (prefix_overlaps == depth) & (
            overlaps >= np.maximum(lower_bounds[queries, None], 1)
        )
        if is_split:
            is_top &= suffix_overlaps == 0
        if (n_remaining := n_wanted[queries] - n_preceding).min() < n_candidates:
            scores = overlaps * n_candidates - np.arange(n_candidates)
            cutoff_scores = np.sort(scores)[
                np.arange(n_queries), -n_remaining.clip(1, n_candidates)
            ]
            is_top &= (scores >= cutoff_scores[:, None]) & (n_remaining[:, None] > 0)
        query_idx, candidate_idx = np.nonzero(is_top)
        batch_idx = tile_start + query_idx
        yield np.array(
            (
                ids[batch_idx],
                n_wanted[batch_idx],
                candidate_ids[candidate_idx],
                overlaps[query_idx, candidate_idx],
            )
        )


def _find_top_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tile_results = (
        pairs for tiles in batches for pairs in _find_top_pairs_per_tile(tiles)
    )
    while chunk := list(islice(tile_results, _TILES_PER_BATCH)):
        yield pa.record_batch(list(np.hstack(chunk)), names=_PAIR)


def _compare(tiles_df: DataFrame) -> DataFrame:
    ship_package(tiles_df.sparkSession)
    return tiles_df.mapInArrow(
        _find_top_pairs, ", ".join(f"{name} long" for name in _PAIR)
    )
