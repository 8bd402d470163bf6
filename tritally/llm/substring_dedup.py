"""Substring deduplication: remove passages that occur earlier in the same or a previous document.

A word is a run of characters delimited by ASCII whitespace. Texts are split into *anchors*, blocks
of half a window, so every duplicate of a full window covers an anchor of its earlier occurrence.

1. **Index and probe.** Anchors are indexed by hash, and the rolling block at every word probes that
   index. This is the only shuffle with a record per word, at four bytes each.
2. **Pair.** A common block can match a million anchors, so a hit is not extended against them all.
   For each window around the hit, any one earlier anchor with the same context is sufficient. The
   latest is used, so lookups for a frequent passage are not skewed toward its first occurrence.
3. **Extend.** Hits on consecutive anchors are chained. The words around those anchors are fetched,
   and each hit is extended in both directions while the words match. Overlapping or adjacent
   duplicates are merged into one maximal span, which is removed.

Texts are shuffled once, into *shards* of a few megabytes, which every stage reads. Each shard
resolves its internal duplicates locally and emits each distinct block or window only once, so even
a passage that makes up a third of the corpus creates no hot key. Nothing is broadcast or collected.

Words are never removed based on a hash match alone. A duplicate window is missed only if its 64-bit
fingerprint collides with one of the roughly one million others in its bucket.

See Bentley and McIlroy, "Data compression using long common strings", 1999.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tritally import settings
from tritally.arguments import require_positive
from tritally.functions.numeric import total
from tritally.llm.anchors import Seeds, Shard, anchor_block_length, hash_isin
from tritally.llm.arrays import Ragged, join_words, run_offsets
from tritally.llm.lookups import lookup_id
from tritally.llm.tasks import sanitized_text
from tritally.workers import ship_package

_OUTPUT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, length: long>>"
)


class _PackedRecords:
    """Packs fixed-width records into binary columns, with one row per ``sender`` and ``group``."""

    def __init__(self, **fields: type) -> None:
        self._fields = fields
        self.schema = ", ".join(
            ["group int, sender int", *(f"{name} binary" for name in fields)]
        )

    def pack(self, sender: int, groups: np.ndarray, **values: np.ndarray) -> pa.Table:
        order = np.argsort(
            groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
        )
        offsets = run_offsets(groups[order])
        columns = {"group": groups[order[offsets[:-1]]].astype(np.int32)}
        columns["sender"] = np.full_like(columns["group"], sender)
        for name, dtype in self._fields.items():
            packed = Ragged(values[name].astype(dtype)[order], offsets).to_binaries()
            columns[name] = packed.cast(pa.binary())
        return pa.table(columns)

    def unpack(self, packed: pa.Table) -> list[np.ndarray]:
        """Return an array of each record's sender, followed by one array per field."""
        columns = []
        for name, dtype in self._fields.items():
            raw = Ragged.of_bytes(packed[name].combine_chunks())
            columns.append(raw.values.view(dtype))
        counts = raw.lengths // columns[-1].itemsize
        return [np.repeat(packed["sender"].to_numpy(), counts), *columns]


# A block's *code* packs its bucket index, 31 bits of its hash, and an anchor flag bit.
_BLOCKS = _PackedRecords(code=np.uint32)
_WINDOWS = _PackedRecords(key=np.uint64, doc_id=np.int64, start=np.int32)
_PAIRS = _PackedRecords(start=np.int32, source_shard=np.int32, source=np.int32)
_SEEDS = _PackedRecords(start=np.int32, source=np.int32, length=np.int32)
_EXCERPT_SCHEMA = "group int, start int, lead int, excerpt string"
_GroupKey = tuple[pa.Scalar, ...]


@dataclass(frozen=True)
class _DedupStages:
    """The per-group function of each stage. There are ``n_groups`` shards and as many buckets."""

    window: int
    n_groups: int

    def post_blocks(self, key: _GroupKey, docs: pa.Table) -> pa.Table:
        """Emit a shard's distinct blocks to their buckets, flagging any that occur as an anchor."""
        _, shard = self._open(docs)
        codes = np.sort(self._codes(shard) | (shard.probes % shard.block == 0))
        codes = codes[run_offsets(codes >> 1)[1:] - 1]
        return _BLOCKS.pack(key[0].as_py(), codes >> 32, code=codes)

    def probe(self, key: _GroupKey, blocks: pa.Table) -> pa.Table:
        """Match a bucket's blocks against its anchors and emit each hit to the shards involved."""
        shards, codes = _BLOCKS.unpack(blocks)
        hits = np.flatnonzero(hash_isin(codes | 1, codes[codes & 1 == 1]))
        # Every anchor matches itself, so keep only codes that occur in at least two shards.
        _, inverse, counts = np.unique(
            codes[hits] | 1, return_inverse=True, return_counts=True
        )
        hits = hits[counts[inverse] > 1]
        return _BLOCKS.pack(key[0].as_py(), shards[hits], code=codes[hits] >> 1 << 1)

    def post_windows(self, key: _GroupKey, docs: pa.Table, hits: pa.Table) -> pa.Table:
        """Emit the windows around a shard's hits to their buckets, each with its first position."""
        docs, shard = self._open(docs)
        buckets, codes = _BLOCKS.unpack(hits)
        is_hit = hash_isin(self._codes(shard), buckets.astype(np.uint64) << 32 | codes)
        windows, keys, routing_keys = shard.surroundings(shard.probes[is_hit])
        order = np.argsort(windows.values[windows.offsets[:-1]])
        starts = windows.values[windows.offsets[order]]
        rows = shard.words.row_numbers[np.searchsorted(shard.positions, starts)]
        doc_ids = docs["lookup_id"].to_numpy()[rows]
        groups = routing_keys[order] % self.n_groups
        return _WINDOWS.pack(
            key[0].as_py(), groups, key=keys[order], doc_id=doc_ids, start=starts
        )

    def pair(self, key: _GroupKey, windows: pa.Table) -> pa.Table:
        """Pair each window in a bucket with the previous window that has the same fingerprint."""
        shards, keys, doc_ids, starts = _WINDOWS.unpack(windows)
        order = np.lexsort((shards, doc_ids, keys))
        matches = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        later = order[matches + 1]
        earlier = order[matches]
        pairs = {
            "start": starts[later],
            "source_shard": shards[earlier],
            "source": starts[earlier],
        }
        return _PAIRS.pack(key[0].as_py(), shards[later], **pairs)

    def chain(self, key: _GroupKey, pairs: pa.Table) -> pa.Table:
        """Chain a shard's hits on consecutive anchors and request each chain's source words."""
        seeds = Seeds.chained(
            *_PAIRS.unpack(pairs)[1:], anchor_block_length(self.window)
        )
        return _SEEDS.pack(key[0].as_py(), seeds.source_shard, **asdict(seeds))

    def quote(self, key: _GroupKey, docs: pa.Table, seeds: pa.Table) -> pa.Table:
        """Return excerpts of the words around the anchors that other shards requested."""
        _, shard = self._open(docs)
        requesters, starts, sources, lengths = _SEEDS.unpack(seeds)
        leads, words = shard.quote(sources, lengths)
        columns = (
            requesters,
            starts,
            leads.astype(np.int32),
            join_words(words, shard.vocabulary),
        )
        return pa.table(list(columns), names=["group", "start", "lead", "excerpt"])

    def cut(self, key: _GroupKey, docs: pa.Table, excerpts: pa.Table) -> pa.Table:
        """Extend a shard's hits against local and remote anchors and remove the duplicate spans."""
        docs, shard = self._open(docs)
        local_seeds = shard.own_seeds()
        is_duplicate = shard.extend(
            local_seeds.start, *shard.quote(local_seeds.source, local_seeds.length)
        )
        remote_words = shard.in_own_codes(excerpts["excerpt"].combine_chunks())
        is_duplicate |= shard.extend(
            excerpts["start"].to_numpy(), excerpts["lead"].to_numpy(), remote_words
        )

        remaining_words = shard.words.where(~is_duplicate[shard.positions])
        columns = {
            "doc_id": docs["doc_id"],
            "text": join_words(remaining_words, shard.vocabulary),
            "n_words": shard.words.lengths,
            "n_removed": shard.words.lengths - remaining_words.lengths,
            "removed": _duplicate_spans(shard, is_duplicate),
        }
        return pa.table(
            columns | {x: docs[x] for x in docs.column_names if x.startswith("kept_")}
        )

    def _open(self, docs: pa.Table) -> tuple[pa.Table, Shard]:
        """Build the shard in a deterministic order, so positions match across stages and retries."""
        docs = docs.sort_by(
            [(name, "ascending") for name in ("lookup_id", "checksum", "text")]
        )
        return docs, Shard(docs["text"].combine_chunks(), self.window)

    def _codes(self, shard: Shard) -> np.ndarray:
        hashes = shard.hashes[shard.probes]
        return (hashes >> 32) * self.n_groups >> 32 << 32 | hashes & 0xFFFF_FFFE


def _duplicate_spans(shard: Shard, is_duplicate: np.ndarray) -> pa.Array:
    """Return the maximal spans of duplicate words in each text."""
    bounds = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    starts = np.searchsorted(shard.positions, bounds[::2])
    by_text = Ragged(starts, np.searchsorted(starts, shard.words.offsets))
    fields = (
        starts - shard.words.offsets[by_text.row_numbers],
        bounds[1::2] - bounds[::2],
    )
    spans = pa.StructArray.from_arrays(map(pa.array, fields), ["start", "length"])
    return pa.ListArray.from_arrays(pa.array(by_text.offsets, pa.int32()), spans)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    *,
    keep: Sequence[str] = (),
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts at an earlier position.

    A position is earlier if it is in a document with a smaller id, or further left in the same
    document. Windows are matched against the original input, not the deduplicated output, and words
    are compared exactly.

    Returns one row per input row: ``doc_id``, ``text`` (the remaining words joined by single
    spaces), ``n_words`` (the original word count), ``n_removed``, the ``removed`` spans as a
    zero-based ``start`` and a ``length`` in words, and the columns listed in ``keep``.

    A null or blank text has no words. Null ids sort first. Rows that share an id are separate
    documents, ordered by the CRC-32 of ``<id>:<text>``, so only one of two identical rows keeps its
    passages. A task needs about thirty times the shard size in memory. ``shard_bytes`` sets the
    target shard size and does not affect the result. A text is never split across shards, and rows
    with the same id and text always share a shard. ``docs`` is scanned twice.
    """
    require_positive(window=window, shard_bytes=shard_bytes)
    spark = docs.sparkSession
    base_schema = StructType.fromDDL(_OUTPUT_SCHEMA)
    ship_package(spark)
    n_partitions = settings.get_shuffle_partitions(spark)
    n_bytes = docs.agg(total(F.octet_length(F.col("text").cast("string")) + 1)).first()[
        0
    ]
    stages = _DedupStages(window, max(math.ceil(n_bytes / shard_bytes), n_partitions))

    def partition_by_group(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_partitions, "group").groupBy("group")

    # Shards are checksum ranges, so the order of rows sharing an id is independent of shard count.
    checksum = F.crc32(F.concat_ws(":", F.col("doc_id").cast("long"), sanitized_text()))
    passthrough = {
        f"kept_{n}": name
        for n, name in enumerate(keep)
        if name not in base_schema.names
    }
    texts = docs.select(
        F.col("doc_id").cast("long"),
        lookup_id(),
        checksum.alias("checksum"),
        sanitized_text().alias("text"),
        *(docs[f"`{name}`"].alias(alias) for alias, name in passthrough.items()),
    ).withColumn(
        "group", F.shiftright(F.col("checksum") * stages.n_groups, 32).cast("int")
    )

    def apply_grouped(df: DataFrame, stage: Callable, schema: str) -> DataFrame:
        return partition_by_group(df).applyInArrow(
            lambda key, table: stage(key, table), schema
        )

    def apply_cogrouped(
        df: DataFrame, stage: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = partition_by_group(texts).cogroup(partition_by_group(df))
        return cogrouped.applyInArrow(
            lambda key, shard, table: stage(key, shard, table), schema
        )

    hits = apply_grouped(
        apply_grouped(texts, stages.post_blocks, _BLOCKS.schema),
        stages.probe,
        _BLOCKS.schema,
    )
    pairs = apply_grouped(
        apply_cogrouped(hits, stages.post_windows, _WINDOWS.schema),
        stages.pair,
        _PAIRS.schema,
    )
    excerpts = apply_cogrouped(
        apply_grouped(pairs, stages.chain, _SEEDS.schema), stages.quote, _EXCERPT_SCHEMA
    )
    schema = StructType([*base_schema, *(texts.schema[alias] for alias in passthrough)])
    return apply_cogrouped(excerpts, stages.cut, schema).toDF(
        *base_schema.names, *passthrough.values()
    )
