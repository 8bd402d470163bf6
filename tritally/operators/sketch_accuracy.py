"""Measure sketch accuracy against exact frequencies and determine the required sketch size.

These operators scan ``freqs`` more than once, so it should be materialized.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.arguments import ItemRange, require_positive
from tritally.functions.hashing import residue
from tritally.functions.numeric import (
    WIDE_INTEGER_TYPE,
    array_median,
    normalize_second_moment,
    relative_error,
    sum_of_squares,
    total,
    wide_product,
)
from tritally.operators.frequencies import (
    count_frequencies_with_overflow,
    find_heavy_hitters,
    lengths,
    n_more_frequent,
    drop_null_items,
)
from tritally.operators.joins import union_by_name
from tritally.operators.sketches import Sketch, SketchSpec, explode_widths
from tritally.storage.scratch import materialize


def accuracy(freqs: DataFrame, sketch: Sketch, k: int) -> DataFrame:
    """Compare a sketch with the frequencies it was built from, returning one row per sketch.

    ``avg_relative_error`` is the mean over the ``k`` most frequent items, including ties. ``f2`` is
    the exact second moment and ``f2_point`` is the sum of squared estimates of the observed items.
    ``f2_normalized`` and ``f2_estimate`` are those two values divided by the squared stream length.
    """
    require_positive(k=k)
    by = sketch.by
    # Items with the same residue and frequency get the same estimate, so estimate each group once.
    item_groups = freqs.groupBy(
        *by, residue("item", sketch.spec.prime).alias("item"), "freq"
    ).count()
    stats_by_freq = (
        sketch.with_estimate(item_groups)
        # An estimate may end in .5. Doubling it gives an integer that can be squared exactly.
        .withColumn("doubled", (F.col("estimate") * 2).cast("long"))
        .groupBy(*by, "freq")
        .agg(
            F.sum("count").alias("n_items"),
            F.sum(F.col("count") * relative_error("freq", "estimate")).alias("error"),
            F.sum(wide_product("doubled", "doubled") * F.col("count")).alias(
                "doubled_squares"
            ),
        )
        .withColumn("is_top", n_more_frequent(by) < k)
    )
    top_error, top_count = (
        F.sum(F.when(F.col("is_top"), F.col(c))) for c in ("error", "n_items")
    )
    stream_length = F.sum(F.col("freq") * F.col("n_items"))
    f2 = total(wide_product("freq", "freq") * F.col("n_items"))
    f2_point = total("doubled_squares") / 4
    return stats_by_freq.groupBy(*by).agg(
        (top_error / top_count).alias("avg_relative_error"),
        f2.alias("f2"),
        f2_point.cast(WIDE_INTEGER_TYPE).alias("f2_point"),
        normalize_second_moment(f2, stream_length).alias("f2_normalized"),
        normalize_second_moment(f2_point, stream_length).alias("f2_estimate"),
    )


def estimate_f2_from_cells(sketch: Sketch) -> DataFrame:
    """Compute two second-moment statistics from the sketch cells alone, without the item list.

    ``f2_row_median`` is the median over sketch rows of the sum of squared counters, the classic
    estimate from a signed sketch (Alon, Matias and Szegedy, 1996). ``f2_cell_sum`` sums over all
    rows; for an unsigned sketch it is at least the depth times the true moment.
    """
    row_median = F.coalesce(array_median(F.collect_list("squares")), F.lit(0))
    return (
        sketch.cells.groupBy(*sketch.by, "row_id")
        .agg(sum_of_squares("counter").alias("squares"))
        .groupBy(*sketch.by)
        .agg(
            row_median.cast(WIDE_INTEGER_TYPE).alias("f2_row_median"),
            total("squares").alias("f2_cell_sum"),
        )
    )


def compare_second_moments(
    freqs: DataFrame, signed_spec: SketchSpec, unsigned_spec: SketchSpec
) -> DataFrame:
    """The exact ``f2`` beside two figures from a signed sketch and one from an unsigned sketch."""
    count_sketch = Sketch.build(freqs, signed_spec)
    count_min = Sketch.build(freqs, unsigned_spec)
    return accuracy(freqs, count_sketch, k=1).select(
        "f2",
        "f2_point",
        estimate_f2_from_cells(count_sketch)
        .select("f2_row_median")
        .scalar()
        .alias("f2_row_median"),
        estimate_f2_from_cells(count_min)
        .select("f2_cell_sum")
        .scalar()
        .alias("f2_cell_sum"),
    )


def build_stream_reports(
    items: DataFrame, spec: SketchSpec, item_range: ItemRange, k: int, by: Sequence[str]
) -> DataFrame:
    """Report each stream's lengths and the accuracy of a per-stream sketch of in-range items."""
    all_freqs = materialize(count_frequencies_with_overflow(items, item_range, by)).rows
    freqs = drop_null_items(all_freqs)
    errors = accuracy(freqs, Sketch.build(freqs, spec, by), k).drop("f2", "f2_point")
    return lengths(all_freqs, by).join(errors, list(by), "left")


def compute_error_grid(
    freqs: DataFrame,
    specs: Mapping[str, SketchSpec],
    depths: Sequence[int],
    widths: Sequence[int],
    k: int,
) -> DataFrame:
    """Compute the mean relative error of the top ``k`` items per ``depth`` and ``width``.

    Ties are included, and the result has one error column per named spec. Smaller depths reuse the
    first rows of the spec, so each width is sketched only once.
    """
    for depth in depths:
        require_positive(depth=depth)
        if any(depth > spec.depth for spec in specs.values()):
            raise ValueError(f"depth {depth} exceeds that of a spec")
    depth_col = F.explode(F.lit(sorted(set(depths))))
    heavy_hitters = materialize(find_heavy_hitters(freqs, k))

    def compute_errors(name: str, spec: SketchSpec) -> DataFrame:
        sketch = Sketch.build_at_widths(freqs, spec, widths)
        readings = sketch.with_readings(
            explode_widths(heavy_hitters.rows, widths)
        ).withColumn("depth", depth_col)
        estimate = spec.combine(F.slice("readings", 1, F.col("depth")))
        return readings.select(
            "depth", "width", relative_error("freq", estimate).alias(name)
        )

    grid = explode_widths(
        freqs.sparkSession.range(1).select(depth_col.alias("depth")), widths
    )
    errors = union_by_name(
        grid, *(compute_errors(name, spec) for name, spec in specs.items())
    )
    return errors.groupBy("depth", "width").agg(
        F.lit(heavy_hitters.n_rows).cast("long").alias("n_items"),
        *(F.avg(name).alias(name) for name in specs),
    )


def compute_errors_by_prime(
    freqs: DataFrame,
    specs: Mapping[str, SketchSpec],
    primes: Sequence[int],
    widths: Sequence[int],
    k: int,
) -> DataFrame:
    """Compute the same errors as :func:`compute_error_grid`, but per ``prime`` and ``width``.

    Items that are congruent modulo a prime collide at every width, so only a larger prime can
    separate them. See :meth:`SketchSpec.under_prime`.
    """
    heavy_hitters = materialize(find_heavy_hitters(freqs, k))

    def compute_errors(name: str, spec: SketchSpec) -> DataFrame:
        sketch = Sketch.build_at_widths(freqs, spec, widths)
        return sketch.with_estimate(explode_widths(heavy_hitters.rows, widths)).select(
            F.lit(spec.prime).cast("long").alias("prime"),
            "width",
            relative_error("freq", "estimate").alias(name),
        )

    prime_col = F.explode(F.lit(list(primes)).cast("array<bigint>")).alias("prime")
    grid = explode_widths(freqs.sparkSession.range(1).select(prime_col), widths)
    error_dfs = (
        compute_errors(name, spec.under_prime(p))
        for name, spec in specs.items()
        for p in primes
    )
    n_items = F.lit(heavy_hitters.n_rows).cast("long").alias("n_items")
    mean_errors = (F.avg(name).alias(name) for name in specs)
    return (
        union_by_name(grid, *error_dfs)
        .groupBy("prime", "width")
        .agg(n_items, *mean_errors)
    )


def find_min_sufficient_width(
    freqs: DataFrame,
    spec: SketchSpec,
    widths: Sequence[int],
    k: int,
    max_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Find the smallest of ``widths`` whose mean relative error is at most ``max_error``.

    The error is measured on the top ``k`` items, including ties. If no width qualifies, the largest
    is returned with ``reached`` set to false. All widths are evaluated in one plan, because the
    error is not necessarily monotonic in the width and extra widths require no additional scans.
    """
    sketch = Sketch.build_at_widths(freqs, spec, widths, by)
    heavy_hitters = explode_widths(
        materialize(find_heavy_hitters(freqs, k, by)).rows, widths
    )
    return (
        sketch.with_estimate(heavy_hitters)
        .groupBy(*sketch.by)
        .agg(F.avg(relative_error("freq", "estimate")).alias("avg_relative_error"))
        # Round so that floating-point summation order cannot flip a result right at the threshold.
        .withColumn("reached", F.round("avg_relative_error", 9) <= max_error)
        .where(F.col("reached") | (F.col("width") == max(widths)))
        .groupBy(*by)
        .agg(F.min(F.struct("width", "reached", "avg_relative_error")).alias("best"))
        .select(*by, "best.*")
    )
