"""Count Sketch and Count-Min sketch, represented as tables of ``row_id, bucket, counter`` cells.

A sketch's hash functions depend only on an item's residue modulo the prime. Counts are therefore
pre-aggregated by residue, so each task shuffles at most ``prime`` rows no matter how many distinct
items it reads. Estimates are likewise computed once per residue and joined back to the items.

See Charikar, Chen and Farach-Colton, "Finding frequent items in data streams", 2002, and Cormode
and Muthukrishnan, "An improved data stream summary: the count-min sketch and its applications",
2005.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally import settings
from tritally.arguments import require_positive
from tritally.functions.hashing import (
    DEFAULT_PRIME,
    STANDARD_SIGN_PAIRS,
    Coefficients,
    affine_hash,
    generate_coefficient_pairs,
    require_coefficients,
    residue,
)
from tritally.functions.numeric import array_median
from tritally.operators.joins import skew_safe_join
from tritally.storage.scratch import materialize

CELL_SCHEMA = "row_id int, bucket bigint, counter bigint"
_CELL_KEY = ["row_id", "bucket"]
# Up to this prime, estimating every residue is cheaper than finding the distinct residues in use.
_MAX_ENUMERATED_PRIME = 2**17


@dataclass(frozen=True)
class SketchSpec:
    """Hash function parameters for a sketch. Only sketches with equal specs can be merged.

    Each sketch row has one pair of bucket hash coefficients. A Count Sketch also has one pair of
    sign hash coefficients per row, while a Count-Min sketch has none.
    """

    width: int
    bucket_pairs: tuple[Coefficients, ...]
    sign_pairs: tuple[Coefficients, ...] = ()
    prime: int = DEFAULT_PRIME

    def __post_init__(self) -> None:
        require_positive(depth=self.depth, width=self.width)
        require_coefficients([*self.bucket_pairs, *self.sign_pairs], self.prime)
        if self.is_signed and len(self.sign_pairs) != self.depth:
            raise ValueError("a signed sketch needs one sign pair per bucket pair")

    @classmethod
    def count_sketch(
        cls, depth: int, width: int, seed: int | None = None, prime: int = DEFAULT_PRIME
    ) -> "SketchSpec":
        """Create a signed Count Sketch spec. Its estimates are medians with two-sided error."""
        require_positive(depth=depth)
        sign_pairs = generate_coefficient_pairs(depth, seed, prime, STANDARD_SIGN_PAIRS)
        return cls(
            width, generate_coefficient_pairs(depth, seed, prime), sign_pairs, prime
        )

    @classmethod
    def count_min(
        cls, depth: int, width: int, seed: int | None = None, prime: int = DEFAULT_PRIME
    ) -> "SketchSpec":
        """An unsigned sketch hashed by multipliers alone. Its estimates are never too low."""
        require_positive(depth=depth)
        bucket_pairs = tuple(
            (a, 0) for a, _ in generate_coefficient_pairs(depth, seed, prime)
        )
        return cls(width, bucket_pairs, prime=prime)

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> "SketchSpec":
        pairs = {
            key: tuple(map(tuple, data[key])) for key in ("bucket_pairs", "sign_pairs")
        }
        return cls(width=data["width"], prime=data["prime"], **pairs)

    def under_prime(self, prime: int) -> "SketchSpec":
        """Return this spec with a new modulus and coefficients spread over its full range.

        Each coefficient is raised to the power of the current prime, modulo the new one. By
        Fermat's little theorem, this is a no-op when the prime is unchanged.
        """

        def remap_pairs(pairs: Sequence[Coefficients]) -> tuple[Coefficients, ...]:
            return tuple(
                (pow(a, self.prime, prime), pow(b, self.prime, prime)) for a, b in pairs
            )

        return SketchSpec(
            self.width,
            remap_pairs(self.bucket_pairs),
            remap_pairs(self.sign_pairs),
            prime,
        )

    def to_json(self) -> dict[str, Any]:
        return asdict(self)

    @property
    def depth(self) -> int:
        return len(self.bucket_pairs)

    @property
    def is_signed(self) -> bool:
        return bool(self.sign_pairs)

    def with_cells(
        self, df: DataFrame, item_col: str, width: Column | None = None
    ) -> DataFrame:
        """Repeat each row once per sketch row, adding ``row_id, bucket, sign`` for its item."""

        def hash_item(pairs: Sequence[Coefficients], n_buckets: Column | int) -> Column:
            a, b = (
                F.get(F.lit(list(values)), "row_id")
                for values in zip(*pairs, strict=True)
            )
            return affine_hash(item_col, a, b, n_buckets, self.prime)

        bucket = hash_item(self.bucket_pairs, self.width if width is None else width)
        sign = 1 - 2 * hash_item(self.sign_pairs, 2) if self.is_signed else F.lit(1)
        exploded = df.withColumn("row_id", F.explode(F.lit(list(range(self.depth)))))
        return exploded.withColumns({"bucket": bucket, "sign": sign})

    def combine(self, readings: Column | str) -> Column:
        """Reduce an item's per-row estimates to their median if signed, else their minimum."""
        return array_median(readings) if self.is_signed else F.array_min(readings)


@dataclass(frozen=True)
class Sketch:
    """A single sketch, or one per group of the ``by`` columns. Cells never updated have no row.

    If ``width_column`` names one of the ``by`` columns, its value overrides the spec's width.
    """

    spec: SketchSpec
    cells: DataFrame
    by: tuple[str, ...] = ()
    width_column: str | None = None

    @classmethod
    def build(
        cls, counts: DataFrame, spec: SketchSpec, by: Sequence[str] = ()
    ) -> "Sketch":
        """Build a sketch from ``item, freq`` rows. Items may repeat; ``freq`` may be negative."""
        cells = _aggregate_into_cells(_sum_by_residue(counts, spec, by), spec, by)
        return cls(spec, cells, tuple(by))

    @classmethod
    def build_at_widths(
        cls,
        counts: DataFrame,
        spec: SketchSpec,
        widths: Sequence[int],
        by: Sequence[str] = (),
    ) -> "Sketch":
        """Build sketches at several widths in one pass, adding ``width`` as a grouping column."""
        for width in widths:
            require_positive(width=width)
        # The sums are few but fan out by len(widths) * depth, so repartition over all tasks first.
        n_partitions = settings.get_shuffle_partitions(counts.sparkSession)
        residue_sums = _sum_by_residue(counts, spec, by).repartition(
            n_partitions, *by, "residue"
        )
        group_cols = (*by, "width")
        cells = _aggregate_into_cells(
            explode_widths(residue_sums, widths), spec, group_cols, F.col("width")
        )
        return cls(spec, cells, group_cols, "width")

    def with_readings(self, items: DataFrame) -> DataFrame:
        """Add a ``readings`` array holding the item's sign times its counter in each sketch row."""
        return self._look_up(items, F.col("readings"), "readings", self.spec.depth)

    def with_estimate(
        self, items: DataFrame, output_col: str = "estimate"
    ) -> DataFrame:
        """Add the estimated frequency of ``item``, which is null only for a null item.

        For a single sketch with the default prime, ``items`` is not shuffled.
        """
        return self._look_up(items, self.spec.combine("readings"), output_col, 1)

    def pooled(self) -> "Sketch":
        """Merge the per-group sketches into a single sketch of all items."""
        if self.width_column:
            raise ValueError("sketches of different widths cannot be merged")
        return Sketch(self.spec, merge_cells(self.cells.drop(*self.by)))

    def _look_up(
        self, items: DataFrame, value: Column, output_col: str, n_values: int
    ) -> DataFrame:
        join_keys = [*self.by, "_residue"]
        keyed_items = items.withColumn("_residue", residue("item", self.spec.prime))
        if not self.by and self.spec.prime <= _MAX_ENUMERATED_PRIME:
            all_residues = items.sparkSession.range(self.spec.prime, numPartitions=1)
            lookup = self._readings(all_residues.toDF("_residue")).select(
                *join_keys, value.alias(output_col)
            )
            n_rows = self.spec.prime
        else:
            distinct_keys = keyed_items.select(*join_keys).dropna().distinct()
            materialized = materialize(
                self._readings(distinct_keys).select(
                    *join_keys, value.alias(output_col)
                )
            )
            lookup = materialized.rows
            n_rows = materialized.n_rows
        joined = skew_safe_join(
            keyed_items, lookup, join_keys, "left", table_rows=n_rows * n_values
        )
        return joined.select(*items.columns, output_col)

    def _readings(self, residues: DataFrame) -> DataFrame:
        width = F.col(self.width_column) if self.width_column else None
        reading = F.col("sign") * F.coalesce("counter", F.lit(0))
        row_readings = (
            F.max(F.when(F.col("row_id") == i, reading)) for i in range(self.spec.depth)
        )
        return (
            self.spec.with_cells(residues, "_residue", width)
            .join(self.cells, [*self.by, *_CELL_KEY], "left")
            .groupBy(*self.by, "_residue")
            .agg(F.array(*row_readings).alias("readings"))
        )


def _sum_by_residue(
    counts: DataFrame, spec: SketchSpec, by: Sequence[str]
) -> DataFrame:
    return (
        counts.where(F.col("item").isNotNull())
        .groupBy(*by, residue("item", spec.prime).alias("residue"))
        .agg(F.sum("freq").alias("freq"))
    )


def _aggregate_into_cells(
    residue_sums: DataFrame,
    spec: SketchSpec,
    by: Sequence[str],
    width: Column | None = None,
) -> DataFrame:
    return (
        spec.with_cells(residue_sums, "residue", width)
        .groupBy(*by, *_CELL_KEY)
        .agg(F.sum(F.col("sign") * F.col("freq")).alias("counter"))
    )


def explode_widths(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Repeat each row once per distinct ``width``, to query :meth:`Sketch.build_at_widths`."""
    return df.withColumn("width", F.explode(F.lit(sorted(set(widths)))))


def merge_cells(cells: DataFrame) -> DataFrame:
    """Sum ``counter``, grouping by all other columns."""
    group_cols = [name for name in cells.columns if name != "counter"]
    return cells.groupBy(*group_cols).agg(F.sum("counter").alias("counter"))


def merge_sketches(first: Sketch, *others: Sketch) -> Sketch:
    """Sum sketches cell by cell, producing the sketch of their combined inputs."""
    for other in others:
        if (other.spec, other.by) != (first.spec, first.by):
            raise ValueError(
                f"cannot merge a sketch of {other.spec} by {other.by} "
                f"into one of {first.spec} by {first.by}"
            )
    cells = reduce(
        DataFrame.unionByName, (other.cells for other in others), first.cells
    )
    return replace(first, cells=merge_cells(cells))
