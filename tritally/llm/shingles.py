"""Builds the distinct shingle sets of a corpus and prunes each to the shingles it shares.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's set contains every
sequence of ``width`` consecutive words, or a single shingle of all its words if it has fewer.

Shingle frequencies are counted across all sets. Most shingles occur once and cannot be part of an
intersection, so only their count is kept. Every other shingle is encoded as a *token*, with
``floor(log2(frequency))`` in the high bits and 58 bits of its hash in the low bits, so tokens sort
from rare to frequent. Two different shingles collide with probability ``2 ** -58``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tritally import settings
from tritally.functions.numeric import total
from tritally.llm.arrays import (
    Ragged,
    ngram_sets,
    lengths_to_offsets,
    run_offsets,
    split_words,
    hash_strings,
)
from tritally.llm.lookups import lookup_join, lookup_id
from tritally.llm.tasks import map_texts, text_slices, sanitized_text
from tritally.operators.joins import SampledHotKeys
from tritally.storage.scratch import ScratchTable, materialize

ROW_KEY = ["lookup_id", "text_hash"]
HASH_BITS = 58
_MAX_MAGNITUDE = 31
# A shingle in at least this many texts of a slice may be a hot key, so it is counted pre-shuffle.
_MIN_FREQUENT_COUNT = 8
# Broadcast limit. Any other shingle has under 1/limit of the pre-shuffle counts, plus 8 per slice.
_MAX_HOT_SHINGLES = 100_000
# Shingles are assigned to buckets in chunks of this size, regardless of text length.
_POSTINGS_CHUNK_SIZE = 1 << 20
# Multiplicative hashing with a prime and its golden section, which spreads out evenly spaced ids.
_ID_MODULUS = 2**31 - 1
_ID_MULTIPLIER = 1_327_217_885

_PROFILE_SCHEMA = (
    "n_shingles long, digest binary, common array<long>, common_counts array<long>"
)
_POSTINGS_SCHEMA = "bucket int, set_ids array<long>, counts array<int>, shingles binary"


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    words, vocabulary = split_words(pc.ascii_lower(texts))
    sets = ngram_sets(words, hash_strings(vocabulary), width, HASH_BITS)
    return Ragged(sets.values.view(np.int64), sets.offsets)


def _search_sorted(
    sorted_keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find ``hashes`` in ``sorted_keys`` and return the indices of the matches in each array."""
    low_mask = (1 << 20) - 1
    prefilter = np.zeros(low_mask + 1, dtype=bool)
    prefilter[sorted_keys & low_mask] = True
    candidates = np.flatnonzero(prefilter[hashes & low_mask])
    key_indices = np.searchsorted(sorted_keys, hashes[candidates]).clip(
        max=len(sorted_keys) - 1
    )
    is_match = sorted_keys[key_indices] == hashes[candidates]
    return candidates[is_match], key_indices[is_match]


def _find_frequent_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes that occur at least ``_MIN_FREQUENT_COUNT`` times, with counts."""
    ordered = np.sort(hashes)
    lag = _MIN_FREQUENT_COUNT - 1
    frequent, excess = np.unique(
        ordered[lag:][ordered[lag:] == ordered[:-lag]], return_counts=True
    )
    return frequent, lag + excess


def _compute_profiles(texts: pa.Array, width: int) -> pa.Array:
    """Compute each set's size and digest.

    Each frequent shingle and its count are emitted once, with the first text that contains it.
    """
    sets = shingle_sets(texts, width)
    frequent, counts = _find_frequent_hashes(sets.values)
    positions, frequent_indices = _search_sorted(frequent, sets.values)
    first_matches = np.sort(np.unique(frequent_indices, return_index=True)[1])
    offsets = np.searchsorted(positions[first_matches], sets.offsets)
    columns = {
        "n_shingles": pa.array(sets.lengths),
        "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "common": Ragged(frequent[frequent_indices[first_matches]], offsets).to_lists(),
        "common_counts": Ragged(
            counts[frequent_indices[first_matches]], offsets
        ).to_lists(),
    }
    return pa.StructArray.from_arrays(columns.values(), columns)


def _find_hot_shingles(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, sorted by hash, and a lower bound on each count."""
    hot_shingles = (
        profiles.select(F.inline(F.arrays_zip("common", "common_counts")))
        .groupBy("common")
        .agg(F.sum("common_counts").alias("count"))
        .orderBy(F.desc("count"), "common")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("common")
    )
    return hot_shingles["common"].to_numpy(), hot_shingles["count"].to_numpy()


def _hash_set_ids(set_ids: Column | np.ndarray) -> Column | np.ndarray:
    """Return a non-negative hash that matches in Spark and NumPy, whose ``%`` semantics differ."""
    return (set_ids % _ID_MODULUS + _ID_MODULUS) * _ID_MULTIPLIER % _ID_MODULUS


def _pack_postings(
    sets: Ragged, set_ids: np.ndarray, bucket_keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Partition shingles by ``bucket_keys`` and pack them into one row per bucket, set by set."""
    buckets = (bucket_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    set_indices = sets.row_numbers[order]
    bucket_runs = run_offsets(buckets)
    set_runs = run_offsets(buckets, set_indices)
    bucket_offsets = np.searchsorted(set_runs, bucket_runs)
    return pa.record_batch(
        {
            "bucket": buckets[bucket_runs[:-1]].astype(np.int32),
            "set_ids": Ragged(
                set_ids[set_indices[set_runs[:-1]]], bucket_offsets
            ).to_lists(),
            "counts": Ragged(
                np.diff(set_runs).astype(np.int32), bucket_offsets
            ).to_lists(),
            "shingles": Ragged(sets.values[order], bucket_runs)
            .to_binaries()
            .cast(pa.binary()),
        }
    )


def _unpack_postings(postings: pa.Table) -> tuple[Ragged, np.ndarray]:
    """Unpack postings into set fragments and the set id of each fragment."""
    shingles = Ragged.of_bytes(postings["shingles"].combine_chunks()).values.view(
        np.int64
    )
    counts, set_ids = (
        Ragged.of_lists(postings[name]).values for name in ("counts", "set_ids")
    )
    return Ragged(shingles, lengths_to_offsets(counts)), set_ids


def _recurring_tokens(
    fragments: Ragged, hot_hashes: np.ndarray, hot_counts: np.ndarray
) -> Ragged:
    """Count the shingles of a complete bucket and encode those seen more than once as tokens."""
    order = np.argsort(fragments.values)
    run_lengths = np.diff(run_offsets(fragments.values[order])).astype(np.int32)
    frequencies = np.empty(len(order), np.float32)
    frequencies[order] = np.repeat(run_lengths, run_lengths)
    positions, hot_indices = _search_sorted(hot_hashes, fragments.values)
    frequencies[positions] = hot_counts[hot_indices]

    is_shared = frequencies > 1
    shared = fragments.where(is_shared)
    magnitudes = np.minimum(
        np.frexp(frequencies[is_shared])[1] - 1, _MAX_MAGNITUDE
    ).astype(np.int64)
    return Ragged(magnitudes << HASH_BITS | shared.values, shared.offsets)


def _assemble_token_sets(
    sets: pa.Table, postings: pa.Table, min_overlap: Fraction
) -> pa.Table:
    """Add each set's tokens from ``postings``; keep sets with at least ``min_overlap * size``."""
    sets = sets.sort_by("set_id")
    fragments, set_ids = _unpack_postings(postings)
    order = np.argsort(set_ids)
    set_starts = np.searchsorted(set_ids[order], sets["set_id"].to_numpy())
    tokens = (
        Ragged(order, np.append(set_starts, len(order))).expand(fragments).sorted_sets()
    )
    numerator, denominator = min_overlap.as_integer_ratio()
    has_min_overlap = (
        tokens.lengths * denominator >= sets["size"].to_numpy() * numerator
    )
    return sets.append_column("tokens", tokens.to_lists()).filter(has_min_overlap)


def _group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Group by bucket, partitioning round-robin, not by hash, as buckets are few and large."""
    n_partitions = min(n_buckets, settings.get_shuffle_partitions(df.sparkSession))
    return df.repartitionById(n_partitions, "bucket").groupBy("bucket")


def row_key() -> list[Column]:
    """Return the composite key that identifies corpus rows, even with null or duplicate ids."""
    return [lookup_id(), F.xxhash64("text").alias("text_hash")]


@dataclass(frozen=True)
class ShingledCorpus:
    """A corpus, with the size and digest of each row's shingle set stored in ``profiles``.

    ``sets`` has one row per distinct, non-empty set: ``digest``, ``set_id``, ``n_shingles``,
    ``n_rows`` (the number of rows with that set), ``first_id`` (their smallest ``doc_id``) and
    ``example`` (the :func:`row_key` of that representative row).

    A set that occurs in only one row uses that row's ``doc_id`` as its ``set_id``, provided the id
    is unique and non-negative. All other sets get a negative surrogate id.
    """

    docs: DataFrame
    width: int
    profiles: ScratchTable
    sets: ScratchTable

    @classmethod
    def of(cls, docs: DataFrame, width: int) -> "ShingledCorpus":
        profile = map_texts(
            docs.sparkSession,
            lambda texts: _compute_profiles(texts, width),
            _PROFILE_SCHEMA,
        )
        profiled = docs.select(
            F.col("doc_id").cast("long"), *row_key(), profile.alias("profile")
        )
        profiles = materialize(profiled.select("doc_id", *ROW_KEY, "profile.*"))
        nonempty = profiles.rows.where(F.col("n_shingles") > 0).drop(
            "common", "common_counts"
        )
        duplicate_ids = materialize(
            nonempty.groupBy("lookup_id").count().where(F.col("count") > 1)
        )
        has_usable_id = F.col("count").isNull() & (F.col("lookup_id") >= 0)
        sort_key = F.struct(F.col("doc_id").isNull(), *ROW_KEY)
        # Materialize the surrogate ids with the sets so that they are stable across later scans.
        sets = materialize(
            lookup_join(nonempty, duplicate_ids, ["lookup_id"], "left")
            .groupBy("digest", "n_shingles")
            .agg(
                F.count("*").alias("n_rows"),
                F.min("doc_id").alias("first_id"),
                F.min_by(F.struct(*ROW_KEY), sort_key).alias("example"),
                F.when(
                    (F.count("*") == 1) & F.every(has_usable_id), F.min("doc_id")
                ).alias("set_id"),
            )
            .withColumn(
                "set_id", F.coalesce("set_id", -1 - F.monotonically_increasing_id())
            ),
            n_shingles=total("n_shingles"),
        )
        return cls(docs, width, profiles, sets)

    def shared_tokens(self, min_overlap: Fraction, bucket_size: int) -> DataFrame:
        """Return the sets that share at least ``min_overlap`` of their shingles with other sets.

        The columns are ``set_id``, ``size`` and the sorted ``tokens``.

        Shingles are hash-partitioned into buckets of about ``bucket_size``, and each task counts
        one bucket at a time. Hot shingles are pre-counted, so their postings can go to any bucket.
        This is the only shuffle of all shingles, at 8 bytes each. A second shuffle, in the same
        packed format, regroups the shared shingles by set.
        """
        width = self.width
        n_buckets = max(math.ceil(self.sets.stats["n_shingles"] / bucket_size), 1)
        hot_bc = self.docs.sparkSession.sparkContext.broadcast(
            _find_hot_shingles(self.profiles.rows)
        )

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch[part] for batch in batches for part in text_slices(batch["text"])
            ):
                sets = shingle_sets(rows["text"], width)
                set_ids = rows["set_id"].to_numpy()
                for chunk, _ in sets.chunks(size=_POSTINGS_CHUNK_SIZE):
                    hot_indices, _ = _search_sorted(hot_bc.value[0], chunk.values)
                    bucket_keys = chunk.values.copy()
                    bucket_keys[hot_indices] = _hash_set_ids(set_ids)[
                        chunk.row_numbers[hot_indices]
                    ]
                    yield _pack_postings(chunk, set_ids, bucket_keys, n_buckets)

        def count_bucket(postings: pa.Table) -> pa.Table:
            fragments, set_ids = _unpack_postings(postings)
            tokens = _recurring_tokens(fragments, *hot_bc.value)
            bucket_keys = _hash_set_ids(set_ids)[tokens.row_numbers]
            return pa.table(_pack_postings(tokens, set_ids, bucket_keys, n_buckets))

        def assemble_sets(sets: pa.Table, postings: pa.Table) -> pa.Table:
            return _assemble_token_sets(
                sets.select(["set_id", "size"]), postings, min_overlap
            )

        postings_df = self._examples().mapInArrow(emit_postings, _POSTINGS_SCHEMA)
        tokens_df = _group_by_bucket(postings_df, n_buckets).applyInArrow(
            count_bucket, _POSTINGS_SCHEMA
        )
        set_bucket = (
            (_hash_set_ids(F.col("set_id")) % n_buckets).cast("int").alias("bucket")
        )
        sizes_df = self.sets.rows.select(
            set_bucket, "set_id", F.col("n_shingles").alias("size")
        )
        grouped = _group_by_bucket(sizes_df, n_buckets).cogroup(
            _group_by_bucket(tokens_df, n_buckets)
        )
        return grouped.applyInArrow(
            assemble_sets, "set_id long, size long, tokens array<long>"
        )

    def _examples(self) -> DataFrame:
        """Return one ``set_id, text`` row per set, plus texts with no words (and so no postings).

        Only rows of sets with a surrogate id are looked up. The broadcast therefore scales with the
        number of duplicates rather than the corpus size, and no other text is shuffled as long as
        the duplicates fit in it.
        """
        surrogate_sets = materialize(
            self.sets.rows.where(F.col("set_id") < 0).select(
                "digest", "example.*", "set_id"
            ),
            n_bytes=8 * F.count("*"),
        )
        profiles = self.profiles.rows.select(*ROW_KEY, "digest")
        members = lookup_join(
            profiles, surrogate_sets, ["digest"], "left_semi", columns=["digest"]
        )
        member_keys = materialize(members.select(*ROW_KEY).distinct())

        texts = self.docs.select(*row_key(), "text")
        hot_keys = SampledHotKeys(profiles.select(*ROW_KEY))
        singletons = lookup_join(
            texts, member_keys, ROW_KEY, "left_anti", hot_keys=hot_keys
        )
        examples = lookup_join(
            texts,
            surrogate_sets,
            ROW_KEY,
            columns=[*ROW_KEY, "set_id"],
            hot_keys=hot_keys,
        )
        return (
            singletons.withColumn("set_id", F.col("lookup_id"))
            .unionByName(examples.dropDuplicates(["set_id"]))
            .select("set_id", sanitized_text().alias("text"))
        )
