"""Dense subgraph extraction (k-core and k-truss) by iterative peeling.

Both use the same algorithm, expressed in terms of cliques (edges or triangles) and their members
(vertices or edges, respectively). A member's support is the number of cliques that contain it. A
*weak* member, one below the minimum support, is removed along with its cliques, which may cascade
to other members.

Most cascades converge quickly, so the first phase removes weak members one step at a time and
shuffles only the support decrements. If a step removes too many members to broadcast, a Bloom
filter selects the cliques to join them with. Support counts are checkpointed periodically, along
with the triangles. Edges are not rewritten until half of them have been removed.

A cascade can be as long as the graph is large, so the number of steps is capped. In the second
phase, each task receives some regions of the cliques with the global support of their members, and
peels as far as its local cliques allow. Another round is needed only when a cascade crosses a
partition boundary. After each round, regions merge across their lowest-support members
(:mod:`tritally.operators.regions`). A long cascade therefore soon needs only one or two rounds per
partition it passes through, regardless of how the vertices are numbered.

These rounds process only the cliques of *at-risk* members, whose support is within a margin of the
minimum. If other members become weak too, the margin is increased. The at-risk set also shrinks
between rounds: each task peels its cliques a second time using only local support, and any member
that survives is marked *safe*. Cliques with no at-risk member are excluded from later rounds, so a
long cascade shuffles only the unresolved part of the graph, not the dense subgraphs around it.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally import settings
from tritally.arguments import MAX_LONG, require_positive
from tritally.functions.numeric import total
from tritally.operators import regions
from tritally.operators.clustering import compute_edge_support
from tritally.operators.graph import Graph
from tritally.operators.joins import (
    NO_HOT_KEYS,
    SampledHotKeys,
    split_by_bloom_filter,
    skew_safe_join,
    union_by_name,
)
from tritally.operators.triangles import SIDES, list_triangles
from tritally.storage.scratch import ScratchSlot, ScratchTable, materialize
from tritally.threads import run_concurrently
from tritally.workers import ship_package

CLIQUES_PER_TASK = 500_000
_MIN_TASKS = 8
# The first phase allows enough steps for a cascade to converge if it halves once per this many steps.
_STEPS_PER_HALVING = 3
# Checkpoint supports once lookups since the last checkpoint exceed 1 / _REWRITE_AT_ONE_IN of all members.
_REWRITE_AT_ONE_IN = 8
# A member is at risk if its support is below the minimum plus this margin. Also the margin's growth factor.
_MARGIN = 16
# Sentinel support value for a member that no cascade can remove.
_SAFE = MAX_LONG


def _compute_survivor_mask(
    clique_members: np.ndarray, support: np.ndarray, min_support: int
) -> np.ndarray:
    """Return a mask of the cliques (rows of member indices) left after peeling all weak members."""
    cliques_by_member = np.argsort(clique_members, axis=None) // clique_members.shape[1]
    clique_counts = np.bincount(clique_members.ravel(), minlength=len(support))
    offsets = np.concatenate(([0], np.cumsum(clique_counts)))
    is_active = np.ones(len(clique_members), dtype=bool)
    removal_stack = np.flatnonzero(support < min_support).tolist()
    support = support.tolist()
    while removal_stack:
        member = removal_stack.pop()
        for clique in cliques_by_member[offsets[member] : offsets[member + 1]].tolist():
            if is_active[clique]:
                is_active[clique] = False
                for other in clique_members[clique].tolist():
                    support[other] -= 1
                    if support[other] == min_support - 1:
                        removal_stack.append(other)
    return is_active


class _Peeler:
    """Iteratively removes members below ``min_support``.

    ``roles`` lists the key columns of each member in a clique row.
    """

    def __init__(
        self, roles: Sequence[Sequence[str]], min_support: int, by: Sequence[str]
    ) -> None:
        self._roles = [[*by, *role] for role in roles]
        self._min_support = min_support
        # Role-independent key names make the rename identical for every role, so Spark recognizes
        # the lookup tables of the joins as the same table and broadcasts it once.
        self._keys = [f"member_{index}" for index in range(len(self._roles[0]))]
        self._supports = [f"support_{index}" for index in range(len(roles))]
        self._columns = list(
            dict.fromkeys(name for role in self._roles for name in role)
        )

    def peel(self, cliques_df: DataFrame) -> DataFrame:
        """Return the members left after peeling, with their ``support`` in the remaining subgraph."""
        is_weak = F.col("support") < self._min_support
        has_support = F.col("support") > 0
        support_slot, clique_slot, decrement_slot, removal_slot = (
            ScratchSlot() for _ in range(4)
        )
        support_table = self._count(cliques_df, support_slot)
        # ``removed_df`` holds all members removed since the last support checkpoint. Members removed
        # earlier stay in ``tombstones`` until their cliques are purged from storage.
        current_df = support_table.rows
        removed_df = support_table.rows.where(is_weak)
        tombstones = []
        n_new = n_removed = n_lookups = support_table.stats["n_weak"]
        n_steps_left = _STEPS_PER_HALVING * n_new.bit_length()
        n_stored_memberships = support_table.stats["n_seats"]
        while n_new and n_steps_left:
            n_steps_left -= 1
            flagged_df = self._mark(cliques_df, removed_df, n_removed)
            if n_steps_left and n_lookups * _REWRITE_AT_ONE_IN <= support_table.n_rows:
                current_df = self._without(
                    support_table, flagged_df.where("is_broken"), decrement_slot
                )
                weak_table = removal_slot.fill(
                    current_df.where(is_weak), n_new=F.count_if(has_support)
                )
                removed_df = weak_table.rows
                n_removed = weak_table.n_rows
                n_new = weak_table.stats["n_new"]
                n_lookups += n_removed
                continue

            # Drop broken triangles now, or removing a second edge would decrement the third edge's
            # support twice. An edge has no third member, so keeping a broken one only adds scan time.
            if len(self._roles) > 2:
                flagged_df = clique_slot.fill(flagged_df).rows
                cliques_df = self._unbroken(flagged_df)
            else:
                tombstones.append(materialize(removed_df))
            current_df = self._without(
                support_table, flagged_df.where("is_broken"), decrement_slot
            )
            support_table = self._store(current_df.where(has_support), support_slot)
            current_df = support_table.rows
            removed_df = support_table.rows.where(is_weak)
            n_new = n_removed = n_lookups = support_table.stats["n_weak"]
            has_halved = 2 * support_table.stats["n_seats"] <= n_stored_memberships
            if tombstones and n_new and (has_halved or not n_steps_left):
                cliques_df = self._sweep(cliques_df, tombstones, clique_slot)
                tombstones = []
                n_stored_memberships = support_table.stats["n_seats"]
        return (
            self._follow_long_cascades(cliques_df)
            if n_new
            else current_df.where(has_support)
        )

    def _mark(
        self, cliques_df: DataFrame, removed_df: DataFrame, n_removed: int
    ) -> DataFrame:
        """Add ``is_broken``, which is true for cliques that have a member in ``removed_df``."""
        candidates_df, unaffected_df = split_by_bloom_filter(
            cliques_df, removed_df, self._keys, self._roles, table_rows=n_removed
        )
        is_broken = F.coalesce(*self._supports).isNotNull().alias("is_broken")
        return union_by_name(
            self._with_supports(candidates_df, removed_df, n_removed).select(
                *self._columns, is_broken
            ),
            unaffected_df.select(*self._columns, F.lit(False).alias("is_broken")),
        )

    def _unbroken(self, flagged_df: DataFrame) -> DataFrame:
        return flagged_df.where(~F.col("is_broken")).select(self._columns)

    def _sweep(
        self, cliques_df: DataFrame, removed: Sequence[ScratchTable], slot: ScratchSlot
    ) -> DataFrame:
        """Materialize the cliques with no member in the ``removed`` tables, then discard the tables."""
        removed_df = union_by_name(*(x.rows for x in removed))
        n_removed = sum(x.n_rows for x in removed)
        compacted_table = slot.fill(
            self._unbroken(self._mark(cliques_df, removed_df, n_removed))
        )
        for table in removed:
            table.discard()
        return compacted_table.rows

    def _without(
        self, support_table: ScratchTable, broken_df: DataFrame, slot: ScratchSlot
    ) -> DataFrame:
        """Return every member with its ``support`` decremented for the cliques in ``broken_df``.

        A removed member's support goes negative if some of its cliques were already subtracted.
        """
        decrements = slot.fill(self._members(broken_df).groupBy(*self._keys).count())
        keys, n_affected = self._keys, decrements.n_rows
        candidates_df, unaffected_df = split_by_bloom_filter(
            support_table.rows, decrements.rows, keys, [keys], table_rows=n_affected
        )
        join_options = {"table_rows": n_affected, "hot_keys": NO_HOT_KEYS}
        joined_df = skew_safe_join(
            candidates_df, decrements.rows, keys, "left", **join_options
        )
        new_support = F.col("support") - F.coalesce("count", F.lit(0))
        return union_by_name(
            joined_df.select(*keys, new_support.alias("support")), unaffected_df
        )

    def _follow_long_cascades(self, cliques_df: DataFrame) -> DataFrame:
        """Compute the same result as :meth:`peel`, propagating removals through whole regions per round."""
        ship_package(cliques_df.sparkSession)
        has_at_risk_member = F.coalesce(*self._supports).isNotNull()
        support_slot = ScratchSlot()
        annotated_slot = ScratchSlot()
        survivor_slot = ScratchSlot()
        margin = _MARGIN
        while (support_table := self._count(cliques_df, support_slot)).stats["n_weak"]:
            at_risk_df = support_table.rows.where(
                F.col("support") < self._min_support + margin
            )
            annotated_df = self._with_supports(
                cliques_df, at_risk_df, support_table.n_rows
            )
            annotated_table = annotated_slot.fill(
                annotated_df, n_exposed=F.count_if(has_at_risk_member)
            )
            survivors_df = self._settle(
                annotated_table.rows.where(has_at_risk_member),
                annotated_table.stats["n_exposed"],
                survivor_slot,
            )
            cliques_df = (
                annotated_table.rows.where(~has_at_risk_member)
                .select(self._columns)
                .union(survivors_df)
            )
            margin *= _MARGIN
        return support_table.rows

    def _settle(
        self, exposed_df: DataFrame, n_exposed: int, survivor_slot: ScratchSlot
    ) -> DataFrame:
        """Peel the cliques with at-risk members until none of those is weak, and return the rest."""
        min_tasks = min(
            _MIN_TASKS, settings.get_shuffle_partitions(exposed_df.sparkSession)
        )

        def get_task_count(n_cliques: int) -> int:
            return max(math.ceil(n_cliques / CLIQUES_PER_TASK), min_tasks)

        links = (
            F.struct(
                F.col(support_col).alias("strength"), F.xxhash64(*role).alias("joint")
            )
            for role, support_col in zip(self._roles, self._supports, strict=True)
        )
        partitioner = regions.RegionPartitioner(
            F.array(*links), n_exposed / get_task_count(n_exposed)
        )
        is_unresolved = F.least(*self._supports, F.lit(_SAFE)) < _SAFE
        support_slot = ScratchSlot()
        active_df = partitioner.start(exposed_df)
        n_active = n_exposed
        resolved_dfs = []
        while True:
            peeled_df = self._peel_regions(active_df, get_task_count(n_active))
            survivors = survivor_slot.fill(peeled_df, n_open=F.count_if(is_unresolved))
            at_risk_table = self._count_at_risk(survivors.rows, support_slot)
            if not at_risk_table.stats["n_weak"]:
                return union_by_name(
                    *resolved_dfs, survivors.rows.select(self._columns)
                )

            # Split off resolved cliques only when they make up at least a quarter of the rows,
            # which keeps the number of DataFrames to union logarithmic.
            if 4 * survivors.stats["n_open"] <= 3 * survivors.n_rows:
                merged_df, resolved_table = run_concurrently(
                    exposed_df.sparkSession,
                    partial(partitioner.grow, survivors.rows.where(is_unresolved)),
                    partial(
                        materialize,
                        survivors.rows.where(~is_unresolved).select(self._columns),
                    ),
                )
                resolved_dfs.append(resolved_table.rows)
                n_active = survivors.stats["n_open"]
            else:
                merged_df = partitioner.grow(survivors.rows)
                n_active = survivors.n_rows
            active_df = self._with_supports(
                merged_df, at_risk_table.rows, at_risk_table.n_rows
            )

    def _members(self, cliques_df: DataFrame, with_support: bool = False) -> DataFrame:
        member_structs = (
            F.struct(
                *(
                    F.col(old).alias(new)
                    for old, new in zip(role, self._keys, strict=True)
                ),
                *([F.col(support_col).alias("known")] if with_support else []),
            )
            for role, support_col in zip(self._roles, self._supports, strict=True)
        )
        return cliques_df.select(F.inline(F.array(*member_structs)))

    def _count(self, cliques_df: DataFrame, slot: ScratchSlot) -> ScratchTable:
        """Compute and materialize the ``support`` of every member."""
        grouped_members = self._members(cliques_df).groupBy(*self._keys)
        return self._store(grouped_members.agg(F.count("*").alias("support")), slot)

    def _count_at_risk(self, cliques_df: DataFrame, slot: ScratchSlot) -> ScratchTable:
        """Compute the ``support`` of at-risk members, excluding those that any task marked safe."""
        support_df = (
            self._members(cliques_df, with_support=True)
            .where(F.col("known").isNotNull())
            .groupBy(*self._keys)
            .agg(F.count("*").alias("support"), F.max("known").alias("known"))
        )
        return self._store(support_df.where(F.col("known") < _SAFE).drop("known"), slot)

    def _store(self, support_df: DataFrame, slot: ScratchSlot) -> ScratchTable:
        n_weak = F.count_if(F.col("support") < self._min_support)
        return slot.fill(support_df, n_weak=n_weak, n_seats=total("support"))

    def _with_supports(
        self, cliques_df: DataFrame, at_risk_df: DataFrame, n_at_risk: int
    ) -> DataFrame:
        """Join each member's support onto its cliques, with null for members that are not at risk."""
        hot_keys = SampledHotKeys(self._members(cliques_df))
        annotated_df = cliques_df.drop(*self._supports)
        for role, support_col in zip(self._roles, self._supports, strict=True):
            lookup_df = at_risk_df.toDF(*role, support_col)
            annotated_df = skew_safe_join(
                annotated_df,
                lookup_df,
                role,
                "left",
                table_rows=n_at_risk,
                hot_keys=hot_keys,
            )
        return annotated_df

    def _peel_regions(self, cliques_df: DataFrame, n_tasks: int) -> DataFrame:
        """Repartition by region and run one round of partition-local peeling.

        A clique starts in the region of its lowest-support member, which also spreads the cliques
        of a high-degree member across partitions.
        """

        def peel_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batch_list := list(batches):
                yield from self._survivors(
                    pa.Table.from_batches(batch_list)
                ).to_batches()

        return cliques_df.repartition(n_tasks, "region").mapInArrow(
            peel_partition, cliques_df.schema
        )

    def _survivors(self, cliques: pa.Table) -> pa.Table:
        """Peel one partition and return its remaining cliques, with safe members marked."""
        memberships = pa.concat_tables(
            (cliques.select(role).rename_columns(self._keys) for role in self._roles),
            promote_options="default",
        )
        member_ids = (
            memberships.to_pandas().groupby(self._keys, sort=False).ngroup().to_numpy()
        )
        clique_members = member_ids.reshape(len(self._roles), -1).T
        support = np.empty(member_ids.max(initial=0) + 1, np.int64)
        support[member_ids] = np.concatenate(
            [cliques[x].fill_null(_SAFE) for x in self._supports]
        )
        is_active = _compute_survivor_mask(clique_members, support, self._min_support)

        def count_local_support(local_cliques: np.ndarray) -> np.ndarray:
            clique_counts = np.bincount(local_cliques.ravel(), minlength=len(support))
            return np.where(support == _SAFE, _SAFE, clique_counts)

        active_cliques = clique_members[is_active]
        safe_cliques = active_cliques[
            _compute_survivor_mask(
                active_cliques, count_local_support(active_cliques), self._min_support
            )
        ]
        support[count_local_support(safe_cliques) >= self._min_support] = _SAFE
        for name, members in zip(self._supports, clique_members.T, strict=True):
            updated_support = pa.array(
                support[members], mask=cliques[name].is_null().to_numpy()
            )
            cliques = cliques.set_column(
                cliques.column_names.index(name), name, updated_support
            )
        return cliques.filter(is_active)


def k_core(graph: Graph, k: int) -> DataFrame:
    """Return the largest vertex set in which each has at least ``k`` neighbors (``core_degree``)."""
    require_positive(k=k)
    peeler = _Peeler(roles=[["u"], ["v"]], min_support=k, by=graph.by)
    return peeler.peel(graph.edges).toDF(*graph.by, "vertex", "core_degree")


def k_truss(graph: Graph, k: int) -> DataFrame:
    """Return the largest edge set in which each is in at least ``k - 2`` triangles (``support``)."""
    require_positive(k=k)
    if k <= 2:
        return compute_edge_support(graph)
    peeler = _Peeler(roles=SIDES, min_support=k - 2, by=graph.by)
    return peeler.peel(materialize(list_triangles(graph)).rows).toDF(
        *graph.by, "u", "v", "support"
    )
