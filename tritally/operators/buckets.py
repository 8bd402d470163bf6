"""Partitioning of a graph into subgraphs by assigning each edge to a random bucket."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.arguments import require_positive
from tritally.functions.hashing import DEFAULT_SEED, RandomHash
from tritally.operators.graph import Graph
from tritally.operators.ordering import RowOrder


def random_buckets(
    edges: DataFrame, buckets: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each edge of a simple graph an independent, uniformly random ``bucket``."""
    require_positive(buckets=buckets)
    return edges.select(
        RandomHash(buckets, seed)("u", "v").alias("bucket"), *edges.columns
    )


def balanced_buckets(graph: Graph, buckets: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign each graph's edges round-robin in random order, so bucket sizes differ by at most one.

    Two hashes define the order. The first splits the ``m`` edges into ``sqrt(m)`` shards that are
    numbered separately, which avoids a global sort.
    """
    require_positive(buckets=buckets)
    shard = RandomHash(math.isqrt(graph.n_edges) + 1, seed, run=1)("u", "v")
    random_order = RowOrder(
        [F.xxhash64(F.lit(seed), "u", "v"), "u", "v"], shard, graph.by
    )
    numbered = random_order.sum_before(graph.edges, position=F.lit(1))
    return numbered.select(
        (F.col("position") % buckets).alias("bucket"), *graph.edges.columns
    )
