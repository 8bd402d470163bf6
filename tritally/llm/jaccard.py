"""Exact Jaccard similarity self-join on word shingles, clustered into connected components.

Identical sets are deduplicated before the join. Candidate pairs share a token-combination signature
(see :mod:`tritally.llm.signatures`) and are verified against their full sets.

Near duplicates share signatures, so comparing all pairs in a cluster would be quadratic. An edge
between sets that are already connected does not change the components, so the join has two phases:

1. Each set is compared with the *pivot* of each of its signatures, the most central set with that
   signature. This connects clusters of near duplicates in linear time.
2. Candidate pairs still in different components are compared, unless their distances to a
   component's representative prove they are below the threshold. This pruning loses no edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.arguments import require_positive
from tritally.llm.arrays import Ragged
from tritally.llm.lookups import label_components, lookup_join
from tritally.llm.shingles import ROW_KEY, ShingledCorpus, row_key
from tritally.llm.signatures import PrefixScheme
from tritally.llm.tasks import slices
from tritally.operators.graph import explode_endpoints
from tritally.operators.joins import (
    NO_HOT_KEYS,
    SampledHotKeys,
    salted_join,
    union_by_name,
)
from tritally.storage.scratch import ScratchTable, materialize

_COMPONENT_PARTS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    The other fields only affect performance: ``class_magnitudes`` is passed to :class:`PrefixScheme`,
    and each task counts ``bucket_shingles`` shingles at a time, using about 60 bytes per shingle.
    """

    width: int = 5
    threshold: float = 0.8
    class_magnitudes: tuple[int, ...] = (5, 12)
    bucket_shingles: int = 1_500_000

    def __post_init__(self) -> None:
        require_positive(width=self.width, bucket_shingles=self.bucket_shingles)
        if not 0 < self.ratio <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def surplus(self, common: Column, total_size: Column) -> Column:
        """Return a margin, linear in both arguments, that is >= 0 iff two sets meet the threshold."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return common.cast("long") * (numerator + denominator) - total_size * numerator


def _index(sets: ScratchTable, config: SimilarityConfig) -> ScratchTable:
    """Build an inverted index with one ``signature, set_id, size, reach`` entry per set signature."""
    scheme = PrefixScheme(config.ratio, config.class_magnitudes)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(8 * batch["size"].to_numpy()):
                rows = batch[row_slice]
                tokens = Ragged.of_lists(rows["tokens"])
                sizes = rows["size"].tolist()
                signatures, reaches = zip(
                    *map(scheme.signatures, tokens, sizes), strict=True
                )
                row_indices = np.repeat(
                    np.arange(len(rows)), list(map(len, signatures))
                )
                yield pa.record_batch(
                    {
                        "signature": np.concatenate(signatures),
                        "set_id": rows["set_id"].take(row_indices),
                        "size": rows["size"].take(row_indices),
                        "reach": np.concatenate(reaches),
                    }
                )

    schema = "signature long, set_id long, size long, reach long"
    return materialize(sets.rows.mapInArrow(generate_entries, schema))


def _can_be_smaller_set() -> Column:
    """Check whether an entry can be the smaller set of a pair. Every pair needs one such entry."""
    return F.col("reach") >= F.col("size")


def _passes_size_filter(size: str, reach: str) -> Column:
    """Check that each entry's size is within the other's reach, given the other's column names."""
    return (F.col(size) <= F.col("reach")) & (F.col("size") <= F.col(reach))


def _pivot_pairs(entries: DataFrame, hot: SampledHotKeys) -> DataFrame:
    """Pair each set ``u`` with its signatures' pivots ``v``, the entries maximizing ``reach - size``."""
    # Break ties consistently across signatures, so that a cluster has few distinct pivots.
    centrality = F.shiftleft(F.col("reach") - F.col("size"), 32) + F.hash("set_id")
    pivot_cols = {"v": "set_id", "pivot_size": "size", "pivot_reach": "reach"}
    pivots = materialize(
        entries.where(_can_be_smaller_set())
        .groupBy("signature")
        .agg(
            *(
                F.max_by(source_col, centrality).alias(name)
                for name, source_col in pivot_cols.items()
            )
        )
    )
    return (
        lookup_join(entries, pivots, ["signature"], hot_keys=hot)
        .where(
            (F.col("set_id") != F.col("v"))
            & _passes_size_filter("pivot_size", "pivot_reach")
        )
        .select(F.col("set_id").alias("u"), "v")
    )


def _find_unresolved_entries(
    entries: DataFrame, labels: ScratchTable, hot: SampledHotKeys
) -> ScratchTable:
    """Return the entries, with their ``label``, whose signature spans multiple components."""
    label_cols = [F.col("vertex").alias("set_id"), "label"]
    labeled = lookup_join(
        entries, labels, ["set_id"], "left", columns=label_cols, hot_keys=NO_HOT_KEYS
    )
    labeled = labeled.withColumn("label", F.coalesce("label", "set_id"))
    is_unresolved = F.bool_or(_can_be_smaller_set()) & (
        F.min("label") != F.max("label")
    )
    signature_flags = labeled.groupBy("signature").agg(is_unresolved.alias("is_open"))
    unresolved_signatures = materialize(
        signature_flags.where("is_open").select("signature")
    )
    return materialize(
        lookup_join(
            labeled, unresolved_signatures, ["signature"], "left_semi", hot_keys=hot
        )
    )


def _with_overlaps(pairs: ScratchTable, sets: DataFrame) -> DataFrame:
    """Add both sets' sizes and tokens, and their intersection size ``common``, to pairs ``u, v``."""
    joined = pairs.rows
    hot = SampledHotKeys(pairs.rows.select(explode_endpoints()), largest=pairs.n_rows)
    for side in ("u", "v"):
        side_sets = sets.toDF(side, f"{side}_size", f"{side}_tokens")
        joined = salted_join(joined, side_sets, [side], hot_keys=hot)
    return joined.withColumn(
        "common", F.size(F.array_intersect("u_tokens", "v_tokens"))
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> ScratchTable:
    """Return the distinct candidate pairs ``u, v`` whose full sets meet the similarity threshold."""
    pairs = materialize(candidates.distinct())
    if not pairs.n_rows:
        return pairs
    is_similar = config.surplus(F.col("common"), F.col("u_size") + F.col("v_size")) >= 0
    return materialize(_with_overlaps(pairs, sets).where(is_similar).select("u", "v"))


def _with_leader_overlap(
    entries: DataFrame, sets: DataFrame, **measure: Column
) -> DataFrame:
    """Add a ``measure`` of overlap between each entry's set and the representative in ``label``."""
    pairs = materialize(entries.select("set_id", "label").toDF("u", "v").distinct())
    overlaps = _with_overlaps(pairs, sets).withColumns(measure)
    metrics = materialize(overlaps.selectExpr("u AS set_id", "v AS label", *measure))
    return lookup_join(entries, metrics, ["set_id", "label"], hot_keys=NO_HOT_KEYS)


def _cross_component_candidates(
    entries: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs ``u, v`` with different labels, pruning those that cannot match.

    The overlap of a probe set with a component member is at most its overlap with the component's
    representative, plus the number of member tokens missing from the representative. Each term
    takes one comparison and contributes to an upper bound on the pair's surplus. This avoids a
    cross join between two large clusters that are similar but below the threshold.

    Each entry is first joined to per-bucket bounds of the other components with its signature, and
    then to a bucket's members only if one of them could match. Adaptive query execution handles
    skew from hot signatures in that join.
    """
    n_extra_tokens = F.size("u_tokens") - F.col("common")
    members = _with_leader_overlap(
        entries.where(_can_be_smaller_set()), sets, strays=n_extra_tokens
    ).select(
        "signature",
        "label",
        F.floor(F.log1p("strays") * 2).alias("remoteness"),
        F.pmod(F.hash("set_id"), F.lit(_COMPONENT_PARTS)).alias("salt"),
        F.col("set_id").alias("v"),
        F.col("size").alias("v_size"),
        F.col("reach").alias("v_reach"),
        config.surplus(F.col("strays"), F.col("size")).alias("v_surplus"),
    )
    bucket_keys = ["signature", "label", "remoteness", "salt"]
    bound_aggs = {"v_size": F.min, "v_reach": F.max, "v_surplus": F.max}
    bucket_bounds = members.groupBy(*bucket_keys).agg(
        *(agg(name).alias(name) for name, agg in bound_aggs.items())
    )

    is_size_compatible = _passes_size_filter("v_size", "v_reach") & (
        F.col("v_size") <= F.col("size")
    )
    probes = materialize(
        entries.withColumnRenamed("label", "home")
        .join(bucket_bounds.hint("merge"), "signature")
        .where(is_size_compatible & (F.col("home") != F.col("label")))
    )
    u_surplus = config.surplus(F.col("common"), F.col("u_size"))
    may_match = F.col("u_surplus") + F.col("v_surplus") >= 0
    return (
        _with_leader_overlap(probes.rows, sets, u_surplus=u_surplus)
        .where(may_match)
        .drop(*bound_aggs)
        .join(members.hint("merge"), bucket_keys)
        .where(is_size_compatible & may_match)
        .select(F.col("set_id").alias("u"), "v")
    )


def _find_cross_component_links(
    unresolved: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> ScratchTable:
    """Find all edges between different components, shuffling only the sets involved."""
    referenced_ids = F.explode(F.array("set_id", "label")).alias("set_id")
    ids = materialize(unresolved.select(referenced_ids).distinct())
    sets = materialize(
        lookup_join(sets, ids, ["set_id"], "left_semi", hot_keys=NO_HOT_KEYS)
    ).rows
    return _verified(
        _cross_component_candidates(unresolved, sets, config), sets, config
    )


def _component_labels(corpus: ShingledCorpus, config: SimilarityConfig) -> ScratchTable:
    """Return ``vertex, label`` for each ``set_id`` with at least one edge."""
    # A set whose overlap with the rest of the corpus is below the threshold cannot have a match.
    sets = materialize(corpus.shared_tokens(config.ratio, config.bucket_shingles))
    entries = _index(sets, config)
    hot = SampledHotKeys(entries.rows.select("signature"))
    labels = label_components(
        _verified(_pivot_pairs(entries.rows, hot), sets.rows, config)
    )
    unresolved = _find_unresolved_entries(entries.rows, labels, hot)
    if (
        unresolved.n_rows
        and (
            cross_edges := _find_cross_component_links(
                unresolved.rows, sets.rows, config
            )
        ).n_rows
    ):
        labels = label_components(
            materialize(union_by_name(labels.rows.toDF("u", "v"), cross_edges.rows))
        )
    for table in (sets, entries, unresolved):
        table.discard()
    return labels


def _groups(corpus: ShingledCorpus, config: SimilarityConfig) -> ScratchTable:
    """Map the ``digest`` of each set with duplicates or edges to its ``component_id`` and ``head``.

    ``head`` is the row key of the component's canonical row, the one with the smallest id.
    """
    labels = _component_labels(corpus, config)
    label_cols = [F.col("vertex").alias("set_id"), "label"]
    members = (
        lookup_join(
            corpus.sets.rows,
            labels,
            ["set_id"],
            "left",
            columns=label_cols,
            hot_keys=NO_HOT_KEYS,
        )
        .where(F.col("label").isNotNull() | (F.col("n_rows") > 1))
        .withColumn("label", F.coalesce("label", "set_id"))
    )
    sort_key = F.struct(F.col("first_id").isNull(), "example")
    components = materialize(
        members.groupBy("label").agg(
            F.min("first_id").alias("component_id"),
            F.min_by("example", sort_key).alias("head"),
        )
    )
    assignments = lookup_join(members, components, ["label"]).select(
        "digest", "component_id", "head"
    )
    return materialize(assignments, n_bytes=32 * F.count("*"))


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles`` and ``component_id`` (the component's smallest id) for each row.

    A text that is null or has no words has no shingles and forms its own component. Rows are
    matched on text and ids are only labels, so identical rows get the same result, and rows with
    the same id may be in different components. Null ids are never used as labels: ``component_id``
    is null only if no member has an id. Other columns are ignored.
    """
    corpus = ShingledCorpus.of(docs, config.width)
    rows = corpus.profiles.rows.select("doc_id", "n_shingles", "digest")
    return lookup_join(rows, _groups(corpus, config), ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with all its columns."""
    corpus = ShingledCorpus.of(docs, config.width)
    profiles = corpus.profiles.rows.select(*ROW_KEY, "digest")
    # A canonical row that occurs once passes the anti join. Repeated ones must be deduplicated.
    duplicate_keys = materialize(
        lookup_join(profiles, _groups(corpus, config), ["digest"])
        .groupBy(*ROW_KEY, (F.struct(*ROW_KEY) == F.col("head")).alias("is_head"))
        .count()
        .where(~F.col("is_head") | (F.col("count") > 1))
        .drop("count"),
        n_heads=F.count_if("is_head"),
    )
    rows = docs.select(*row_key(), F.struct("*").alias("row"))
    hot = SampledHotKeys(profiles.select(*ROW_KEY))
    unique_rows = lookup_join(
        rows, duplicate_keys, ROW_KEY, "left_anti", hot_keys=hot
    ).select("row.*")
    if not duplicate_keys.stats["n_heads"]:
        return unique_rows
    canonical_rows = lookup_join(rows, duplicate_keys, ROW_KEY, hot_keys=hot).where(
        "is_head"
    )
    return unique_rows.union(canonical_rows.dropDuplicates(ROW_KEY).select("row.*"))
