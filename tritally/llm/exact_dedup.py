"""Incremental exact deduplication of a corpus that arrives in batches.

Texts are duplicates if their bytes are equal after lowercasing A-Z. Null is treated as an empty
string. Within a duplicate group, the row with the largest ``doc_id`` is kept.

A batch is hashed once and can then be sealed as an immutable snapshot with binary fuse filters.
Digests of later batches are prefiltered with those filters, and only the positives are joined to
the snapshot's buckets. Duplicate digests within a new batch are found with a group-by on that
batch. Both steps only produce candidates, and only candidate texts are fetched and compared in full.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally import settings
from tritally.arguments import require_positive
from tritally.functions.numeric import total
from tritally.llm.arrays import Ragged
from tritally.llm.fuse_filter import FuseFilter
from tritally.llm.lookups import lookup_join, lookup_id
from tritally.llm.tasks import map_texts, sanitized_text
from tritally.operators.joins import SampledHotKeys, union_by_name
from tritally.storage.folders import Location
from tritally.storage.scratch import ScratchTable, materialize, new_scratch_path
from tritally.storage.tables import write_table
from tritally.workers import ship_package

_DIGEST_SCHEMA = "doc_id long, digest binary, key long"
_BUCKET_SCHEMA = "key long, n_rows long"
_FILTER_SCHEMA = "shard long, seed long, segment_length long, fingerprints binary"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _normalized_text() -> Column:
    return F.translate(sanitized_text(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _normalized_sha256(texts: pa.Array) -> pa.Array:
    """Compute ``sha2`` of :func:`_normalized_text` without its per-character ``translate``."""
    normalized = Ragged.of_bytes(pc.ascii_lower(texts))
    return pa.array((hashlib.sha256(text).digest() for text in normalized), pa.binary())


def _shard(n_shards: int) -> Column:
    return F.pmod("key", F.lit(n_shards)).alias("shard")


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(keys["key"].to_numpy())
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "seed": [fuse_filter.seed],
            "segment_length": [fuse_filter.segment_length],
            "fingerprints": [fuse_filter.fingerprints.tobytes()],
        }
    )


def _filter_keys(keys: pa.Table, filters: pa.Table) -> pa.Table:
    mask = np.zeros(len(keys), dtype=bool)
    for filter_row in filters.to_pylist():
        fingerprints = np.frombuffer(filter_row["fingerprints"], np.uint8)
        shard_filter = FuseFilter(
            filter_row["seed"], filter_row["segment_length"], fingerprints
        )
        mask |= shard_filter.may_contain(keys["key"].to_numpy())
    return keys.select(["key"]).filter(mask)


@dataclass(frozen=True)
class Batch:
    """Documents with their persisted ``digests`` and ``buckets`` (one row per distinct key)."""

    docs: DataFrame
    folder: Location
    digests: DataFrame
    buckets: DataFrame
    n_keys: int
    key_bytes: int

    @classmethod
    def digest(
        cls, docs: DataFrame, path: str | None = None, key_bytes: int = 8
    ) -> "Batch":
        """Hash each row of ``docs`` and write to a new directory, ``path`` (default: scratch).

        A key is the first ``key_bytes`` of a digest. Shorter keys are slower but give the same result.
        """
        if not 1 <= key_bytes <= 8:
            raise ValueError(f"key_bytes must be from 1 to 8, not {key_bytes}")
        spark = docs.sparkSession
        location = Location(spark, path or new_scratch_path(spark, "batch"))
        digest = map_texts(spark, _normalized_sha256, "binary").alias("digest")
        key = F.conv(F.hex(F.substring("digest", 1, key_bytes)), 16, -10).cast("long")
        rows = docs.select(F.col("doc_id").cast("long"), digest).withColumn("key", key)
        digests = write_table(rows, (location / "digests").path).rows
        key_counts = digests.groupBy("key").agg(F.count("*").alias("n_rows"))
        buckets = write_table(key_counts, (location / "buckets").path)
        return cls(docs, location, digests, buckets.rows, buckets.n_rows, key_bytes)

    def repeated_keys(self) -> DataFrame:
        return self.buckets.where(F.col("n_rows") > 1).select("key")

    def seal(self, keys_per_filter: int = 1_000_000) -> "Snapshot":
        """Build the filters. Keys are distinct and uniform, so duplicates cannot skew a shard."""
        require_positive(keys_per_filter=keys_per_filter)
        n_partitions = settings.get_shuffle_partitions(self.docs.sparkSession)
        n_shards = max(n_partitions, math.ceil(self.n_keys / keys_per_filter))
        shards = self.buckets.select("key", _shard(n_shards)).groupBy("shard")
        shards.applyInArrow(_build_filter, _FILTER_SCHEMA).write.parquet(
            (self.folder / "filters").path
        )
        (self.folder / "snapshot.json").write_json(
            {
                "n_keys": self.n_keys,
                "key_bytes": self.key_bytes,
                "n_shards": n_shards,
                "keys_per_filter": keys_per_filter,
            }
        )
        return Snapshot.open(self.docs, self.folder.path)


@dataclass(frozen=True)
class Snapshot(Batch):
    """An immutable batch. It references documents by id, so the documents must not change either."""

    n_shards: int
    keys_per_filter: int
    filters: DataFrame

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> "Snapshot":
        """Load the snapshot of ``docs`` that this or another job wrote to ``path``."""
        spark = docs.sparkSession
        ship_package(spark)
        location = Location(spark, path)
        schemas = {
            "digests": _DIGEST_SCHEMA,
            "buckets": _BUCKET_SCHEMA,
            "filters": _FILTER_SCHEMA,
        }
        tables = {
            name: spark.read.schema(schema).parquet((location / name).path)
            for name, schema in schemas.items()
        }
        return cls(docs, location, **tables, **(location / "snapshot.json").read_json())

    def screen(self, batch: Batch) -> DataFrame:
        """Return the keys of ``batch`` that pass the filters (false positive rate: 1 in 256)."""
        if batch.key_bytes != self.key_bytes:
            raise ValueError(
                "the batch and the snapshot have keys of different lengths"
            )
        # If the batch is much larger than the snapshot, salt its keys and replicate the filters.
        n_salts = batch.n_keys // (self.n_shards * self.keys_per_filter) + 1
        salt = F.pmod(F.hash("key"), F.lit(n_salts)).alias("piece")
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        keys = batch.buckets.select("key", _shard(self.n_shards), salt)
        filters = self.filters.withColumn("piece", all_salts)
        cogrouped = keys.groupBy("shard", "piece").cogroup(
            filters.groupBy("shard", "piece")
        )
        return cogrouped.applyInArrow(_filter_keys, "key long")

    def known_keys(self, batch: Batch) -> DataFrame:
        """Return the keys of ``batch`` that exist in this snapshot."""
        return self.screen(batch).join(
            self.buckets.select("key").hint("merge"), "key", "left_semi"
        )


def _find_duplicate_candidates(
    batches: Sequence[Batch], history: Sequence[Snapshot]
) -> ScratchTable:
    """Return the ``lookup_id`` of rows that share a key, where at least one is in ``batches``."""
    snapshots, shared_keys = list(history), []
    for batch in batches:
        shared_keys += [
            batch.repeated_keys(),
            *(snapshot.known_keys(batch) for snapshot in snapshots),
        ]
        if batch is not batches[-1]:
            snapshots.append(batch if isinstance(batch, Snapshot) else batch.seal())
    keys = materialize(union_by_name(*shared_keys).distinct())
    digests = union_by_name(*(source.digests for source in (*history, *batches)))
    return materialize(
        lookup_join(digests, keys, ["key"], "left_semi").select(lookup_id()).distinct()
    )


def group_duplicates(
    batches: Sequence[Batch], history: Sequence[Snapshot] = ()
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``batches``.

    Each batch is checked against ``history`` and against the preceding batches, which are sealed
    as a side effect. Rows of ``history`` count toward the groups but are not returned.

    Identical rows all count toward ``group_size`` and get the same result. A row with a null id is
    kept only if none of its duplicates has an id, in which case ``keep_id`` is null. Other columns
    are ignored.
    """
    candidates = _find_duplicate_candidates(batches, history)
    sources = [
        *((source, False) for source in history),
        *((source, True) for source in batches),
    ]
    docs = union_by_name(
        *(
            source.docs.select(
                lookup_id(), "doc_id", "text", F.lit(is_new).alias("is_new")
            )
            for source, is_new in sources
        )
    )
    hot_ids = SampledHotKeys(docs.select("lookup_id"))
    candidate_texts = materialize(
        lookup_join(docs, candidates, ["lookup_id"], "left_semi", hot_keys=hot_ids)
        .select(
            F.col("doc_id").cast("long"), "is_new", _normalized_text().alias("text")
        )
        .withColumn("route", F.xxhash64("text"))
    )
    groups = materialize(
        candidate_texts.rows.groupBy("route", F.col("text").alias("group_text"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .withColumn("text_sha256", F.sha2("group_text", 256)),
        n_bytes=total(F.octet_length("group_text") + 64),
    )
    verified_rows = (
        lookup_join(candidate_texts.rows.where("is_new"), groups, ["route"])
        .where(F.col("text") == F.col("group_text"))
        .select("doc_id", "keep_id", "group_size", "text_sha256")
    )
    digests = union_by_name(
        *(batch.digests.select("*", lookup_id()) for batch in batches)
    )
    unique_rows = lookup_join(
        digests, candidates, ["lookup_id"], "left_anti", hot_keys=hot_ids
    ).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return union_by_name(verified_rows, unique_rows).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def _split_into_batches(docs: DataFrame) -> list[Batch]:
    """Split a table into two batches by id. The split point does not affect the result."""
    median_id = docs.agg(F.percentile_approx("doc_id", 0.5, 100)).first()[0] or 0
    is_newer = F.col("doc_id") > median_id
    halves = docs.where(F.col("doc_id").isNull() | ~is_newer), docs.where(is_newer)
    return [Batch.digest(half) for half in halves]


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Run :func:`group_duplicates` on a single table, using its lower ids as the snapshot."""
    return group_duplicates(_split_into_batches(docs))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per distinct text, the one with the largest id, with all its columns."""
    candidates = _find_duplicate_candidates(_split_into_batches(docs), ())
    rows = docs.select(lookup_id(), F.struct("*").alias("row"))
    hot_ids = SampledHotKeys(docs.select(lookup_id()))
    deduplicated = (
        lookup_join(rows, candidates, ["lookup_id"], "left_semi", hot_keys=hot_ids)
        .select("*", "row.text")
        .groupBy(_normalized_text())
        .agg(F.max_by("row", "lookup_id").alias("row"))
    )
    unique_rows = lookup_join(
        rows, candidates, ["lookup_id"], "left_anti", hot_keys=hot_ids
    )
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))
