"""Graph partitioning into connected regions of bounded size, independent of how ids are assigned.

Two regions are adjacent if their rows share a *link* key (the ``joint`` column). In each iteration,
every growing region selects the boundary link with the lowest weight (``strength``) and merges
across it, as in Boruvka's algorithm. This roughly triples the region size, so regions grow from
single rows to a full partition in a logarithmic number of iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.operators.graph import explode_directions
from tritally.operators.joins import NO_HOT_KEYS, SampledHotKeys, skew_safe_join
from tritally.storage.scratch import ScratchSlot, ScratchTable

REGION_COLUMNS = ("region", "is_growing")
_POINTER_DOUBLINGS = 2


class RegionPartitioner:
    """Grows regions to between half and about twice ``capacity`` rows.

    ``links`` is an array column of ``strength, joint`` structs, where ``joint`` is a hashed key.
    Entries with a null strength are ignored, and every row needs at least one non-null strength.
    """

    def __init__(self, links: Column, capacity: float) -> None:
        self._joints = F.filter(links, lambda link: link["strength"].isNotNull())
        self._capacity = capacity
        self._choices = ScratchSlot()
        self._merges = ScratchSlot()
        self._n_steps = 0
        self._are_final = False

    def start(self, df: DataFrame) -> DataFrame:
        """Add the ``REGION_COLUMNS``, assigning rows with the same lowest-weight link to one region."""
        min_link_key = F.array_min(self._joints)["joint"]
        return df.withColumns({"region": min_link_key, "is_growing": F.lit(True)})

    def grow(self, df: DataFrame) -> DataFrame:
        """Run one merge iteration on a materialized ``df``. The result is valid until the next call."""
        if not self._are_final:
            self._n_steps += 1
            merge_targets = self._choices.fill(self._choose(df.where("is_growing")))
            self._are_final = not merge_targets.n_rows
        if self._are_final:
            return df
        region_mapping = self._merges.fill(self._merge(merge_targets))
        join_options = {"table_rows": region_mapping.n_rows, "hot_keys": NO_HOT_KEYS}
        joined_df = skew_safe_join(
            df, region_mapping.rows, ["region"], "left", **join_options
        )
        relabeled_df = joined_df.withColumns(
            {name: F.coalesce(f"new_{name}", name) for name in REGION_COLUMNS}
        )
        return relabeled_df.select(df.columns)

    def _choose(self, df: DataFrame) -> DataFrame:
        """Return each ``region`` with its size, lowest-weight boundary link and that link's ``neighbor``."""
        min_links_df = (
            df.select("region", F.inline(self._joints))
            .groupBy(
                "strength", F.xxhash64("joint", F.lit(self._n_steps)).alias("joint")
            )
            .agg(F.min("region").alias("u"), F.max("region").alias("v"))
            .where(F.col("u") != F.col("v"))
            .select("strength", "joint", explode_directions())
            .groupBy(F.col("vertex").alias("region"))
            .agg(F.min(F.struct("strength", "joint", "neighbor")).alias("weakest"))
        )
        with_counts_df = min_links_df.join(
            df.groupBy("region").count().hint("shuffle_hash"), "region"
        )
        return with_counts_df.select(
            "region", "count", "weakest.joint", "weakest.neighbor"
        )

    def _merge(self, merge_targets: ScratchTable) -> DataFrame:
        """Map each region to a new id derived from the link it reaches by pointer jumping.

        Merged regions that would be too large are split into buckets.
        """
        hot_keys = SampledHotKeys(
            merge_targets.rows.select("neighbor"), largest=merge_targets.n_rows
        )
        pointers_df = merge_targets.rows
        n_rows = merge_targets.n_rows
        for _ in range(_POINTER_DOUBLINGS):
            first_hop_df = pointers_df.select(
                "region", "count", F.col("neighbor").alias("next")
            )
            second_hop_df = pointers_df.select(
                F.col("region").alias("next"), "joint", "neighbor"
            )
            pointers_df = skew_safe_join(
                first_hop_df,
                second_hop_df,
                ["next"],
                table_rows=n_rows,
                hot_keys=hot_keys,
            )
        fill_ratios_df = pointers_df.groupBy("joint").agg(
            (F.sum("count") / self._capacity).alias("fill")
        )
        bucket = F.pmod("region", F.greatest(F.floor("fill"), F.lit(1)))
        return skew_safe_join(
            pointers_df, fill_ratios_df, ["joint"], table_rows=n_rows
        ).select(
            "region",
            F.xxhash64("joint", bucket).alias("new_region"),
            (F.col("fill") < 0.5).alias("new_is_growing"),
        )
