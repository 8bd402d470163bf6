"""Sketch applications beyond point queries: join sizes, heavy changers and hub degrees."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.numeric import (
    WIDE_INTEGER_TYPE,
    array_median,
    total,
    wide_product,
)
from tritally.operators.frequencies import drop_null_items, top_items
from tritally.operators.joins import (
    self_join_within_groups,
    skew_safe_join,
    union_by_name,
)
from tritally.operators.ordering import get_top_k_rows
from tritally.operators.sketches import Sketch, SketchSpec
from tritally.storage.scratch import materialize


def _compute_inner_products(
    vectors: DataFrame,
    stream_col: str,
    index_col: str,
    value_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the inner ``product`` of each pair of streams whose sparse vectors share an index."""
    stream_cols = stream_col, f"other_{stream_col}"
    pair_keys = F.least(*stream_cols).alias(f"{stream_col}_a"), F.greatest(
        *stream_cols
    ).alias(f"{stream_col}_b")
    return (
        self_join_within_groups(
            vectors.select(*by, index_col, stream_col, value_col),
            [*by, index_col],
            stream_col,
        )
        .groupBy(*pair_keys, *by)
        .agg(F.sum(wide_product(value_col, f"other_{value_col}")).alias("product"))
    )


def estimate_join_sizes(
    freqs: DataFrame, spec: SketchSpec, stream_col: str
) -> DataFrame:
    """Compute the exact ``join_size`` on item and its sketch ``estimate`` for each pair of streams.

    The join size is the inner product of two histograms, so the join itself is never executed. An
    item present in every stream generates as many rows as the result has; these are produced in
    blocks across many tasks. ``freqs`` should be materialized.
    """
    cells = materialize(Sketch.build(freqs, spec, [stream_col]).cells).rows
    row_products = _compute_inner_products(
        cells, stream_col, "bucket", "counter", ["row_id"]
    )
    exact_products = _compute_inner_products(freqs, stream_col, "item", "freq")
    # Zero vectors ensure that pairs of streams with no common items still get a row.
    zero_vectors = (
        cells.select(stream_col)
        .distinct()
        .withColumns({"item": F.lit(0), "freq": F.lit(0)})
    )
    all_pairs = _compute_inner_products(zero_vectors, stream_col, "item", "freq")

    def sum_products(row_id: int | None) -> Column:
        return total(F.when(F.col("row_id").eqNullSafe(row_id), F.col("product")))

    estimate = array_median(F.array(*map(sum_products, range(spec.depth)))).cast(
        WIDE_INTEGER_TYPE
    )
    pairs = union_by_name(exact_products, all_pairs, row_products).groupBy(
        f"{stream_col}_a", f"{stream_col}_b"
    )
    return pairs.agg(sum_products(None).alias("join_size"), estimate.alias("estimate"))


def find_heavy_changers(
    items: DataFrame, is_later: Column, spec: SketchSpec, k: int
) -> DataFrame:
    """Find the ``k`` items whose frequency changed most between two periods.

    Each item also gets a sketch estimate of its change. Sketches are linear, so the difference of
    the two periods' sketches equals the sketch of the frequency differences.
    """
    if not spec.is_signed:
        raise ValueError("changes can be negative, so they need a signed sketch")
    counts = materialize(
        drop_null_items(items)
        .groupBy("item")
        .agg(
            F.count_if(~is_later).alias("earlier_freq"),
            F.count_if(is_later).alias("later_freq"),
        )
    ).rows
    change = F.col("later_freq") - F.col("earlier_freq")
    change_sketch = Sketch.build(counts.withColumn("freq", change), spec)
    top_changers = get_top_k_rows(
        counts.withColumn("size", F.abs(change)), k, measure="size", tie_breaker="item"
    )
    return change_sketch.with_estimate(
        top_changers.select(*counts.columns), "change_estimate"
    )


def estimate_with_exact_counters(
    freqs: DataFrame, learned_items: DataFrame, spec: SketchSpec
) -> DataFrame:
    """Estimate item frequencies, counting ``learned_items`` exactly and sketching only the rest.

    ``plain_estimate`` is the baseline from a sketch of all items. ``freqs`` should be materialized.
    See Hsu, Indyk, Katabi and Vakilian, "Learning-based frequency estimation algorithms", 2019.
    """
    flags = learned_items.select("item", F.lit(True).alias("is_learned"))
    flagged = skew_safe_join(
        freqs, flags, ["item"], "left", table_rows=learned_items.count()
    )
    flagged = flagged.fillna(False, "is_learned")
    baseline = Sketch.build(freqs, spec).with_estimate(flagged, "plain_estimate")
    estimates = Sketch.build(flagged.where(~F.col("is_learned")), spec).with_estimate(
        baseline
    )
    return estimates.withColumn(
        "estimate",
        F.when(F.col("is_learned"), F.col("freq")).otherwise(F.col("estimate")),
    )


def estimate_hub_degrees(degrees: DataFrame, spec: SketchSpec, k: int) -> DataFrame:
    """Return the top ``k`` vertices by ``degree``, with an ``estimate`` from an endpoint sketch."""
    freqs = degrees.select(F.col("vertex").alias("item"), F.col("degree").alias("freq"))
    hubs = Sketch.build(freqs, spec).with_estimate(top_items(freqs, k))
    return hubs.withColumnsRenamed({"item": "vertex", "freq": "degree"})
