"""The best strangers of the *plain* vertices, which are those that are no hubs.

Each plain vertex sends the list of its neighbors to itself and to the plain ones among them. All
lists for one vertex reach the same task, which adds them up and keeps only the best strangers. So
a path through a plain vertex is never a row, and the work is bounded by the number of edges times
the largest plain degree. Every listed neighbor brings its hubs along, to count the shared ones.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.operators.parcels import offsets, pack, concat_ranges, unpack
from tritally.workers import ship_package

# The ids that a task holds to send its lists, and those that a bucket of vertices receives.
_IDS_PER_SENDER = 1_000_000
_IDS_PER_BUCKET = 4_000_000
_PARCEL = pa.schema({"bucket": pa.int64(), "parcel": pa.binary()})
_KNOWN = ["vertex", "candidate", "n_paths", "overlap"]
_BEST = ["vertex", "candidate", "common", "place"]


def find_top_non_neighbors(
    spokes: DataFrame, known: DataFrame, k: int, n_ids: int, n_copies: float
) -> DataFrame:
    """Each plain ``vertex`` with its ``k`` best ``candidate, common``, numbered in ``place``.

    ``spokes`` has a row for each plain ``vertex`` and ``neighbor``, which tells whether that one
    ``is_hub`` and lists the ``hubs`` that it follows. They hold about ``n_ids`` ids, and each goes
    to ``n_copies`` vertices on average. ``known`` has further pairs ``vertex, candidate`` with the
    ``overlap`` of their hubs and the ``n_paths`` through hubs that the candidate outranks.

    Rows with ``place`` 0 are for hubs. They include the ``k`` best of the plain strangers that such
    paths, or those through plain vertices, lead to.
    """
    ship_package(spokes.sparkSession)
    n_senders = max(math.ceil(n_ids / _IDS_PER_SENDER), 1)
    n_buckets = max(math.ceil(n_ids * n_copies / _IDS_PER_BUCKET), 1)

    def bucket(vertex: str) -> Column:
        return F.pmod(F.xxhash64(vertex), n_buckets)

    def rank(received: pa.Table, pairs: pa.Table) -> pa.Table:
        return _rank_candidates(received, pairs, k)

    parcels = (
        spokes.repartition(n_senders, "vertex")
        .withColumns({"own_bucket": bucket("vertex"), "far_bucket": bucket("neighbor")})
        .mapInArrow(_pack_lists_by_bucket, "bucket long, parcel binary")
    )
    pairs = known.select(bucket("vertex").alias("bucket"), *_KNOWN)
    left, right = (
        x.repartition(n_buckets, "bucket").groupBy("bucket") for x in (parcels, pairs)
    )
    return left.cogroup(right).applyInArrow(
        rank, ", ".join(f"{name} long" for name in _BEST)
    )


def _pack_lists_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """One parcel for each bucket, with the lists that its vertices get from those of this task."""
    if not (held := list(batches)):
        return
    spokes = pa.Table.from_batches(held)
    spokes = spokes.take(np.argsort(spokes["vertex"].to_numpy()))
    columns = ("vertex", "neighbor", "is_hub", "own_bucket", "far_bucket")
    owners, ends, is_hub, own_buckets, far_buckets = (
        spokes[x].to_numpy() for x in columns
    )
    followed = spokes["hubs"].combine_chunks()
    hubs = followed.flatten().to_numpy()
    n_hubs = followed.value_lengths().fill_null(0).to_numpy()
    hub_starts = offsets(n_hubs)
    marks = 2 * n_hubs + is_hub

    _, starts, sizes = np.unique(owners, return_index=True, return_counts=True)
    own_lists = np.arange(len(starts))
    lists = np.append(own_lists, np.repeat(own_lists, sizes)[~is_hub])
    askers = np.append(owners[starts], ends[~is_hub])
    buckets = np.append(own_buckets[starts], far_buckets[~is_hub])
    order = np.argsort(buckets, kind="stable")
    for sent in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        first = starts[lists[sent]]
        size = sizes[lists[sent]]
        entries = concat_ranges(first, size)
        is_own = sent < len(starts)
        their_hubs = hubs[
            concat_ranges(
                hub_starts[first], hub_starts[first + size] - hub_starts[first]
            )
        ]
        parcel = pack(
            askers[sent], is_own, size, ends[entries], marks[entries], their_hubs
        )
        yield pa.record_batch([buckets[sent[:1]], [parcel]], schema=_PARCEL)


def _count_common_neighbors(
    received: pa.Table, known: pa.Table
) -> tuple[np.ndarray, ...]:
    """The ids in a bucket, and its pairs in order, as ``vertex, candidate, common, is_hub``.

    The two ends of a pair are given by their positions among the ids, which are sorted.
    """
    contents = zip(
        *(unpack(parcel.as_py()) for parcel in received["parcel"]), strict=True
    )
    askers, is_own, sizes, ends, marks, hubs = map(np.concatenate, contents)
    near, far, n_paths, known_overlaps = (known[name].to_numpy() for name in _KNOWN)
    cuts = np.cumsum([len(askers), len(ends), len(hubs), len(near)])
    numbers, ids = pd.factorize(
        np.concatenate([askers, ends, hubs, near, far]), sort=True
    )
    askers, ends, hubs, near, far = np.split(numbers, cuts)

    rows = np.repeat(askers * len(ids), sizes)
    is_neighbor = np.repeat(is_own == 1, sizes)
    n_hubs, is_hub = marks >> 1, (marks & 1) == 1
    own_hubs = pd.Index((rows + ends)[is_neighbor & is_hub])
    is_shared = own_hubs.get_indexer(np.repeat(rows, n_hubs) + hubs) >= 0
    overlaps = np.diff(offsets(is_shared)[offsets(n_hubs)])

    pairs, pair_of = np.unique(
        np.append(rows + ends, near * len(ids) + far), return_inverse=True
    )
    listed, given = np.split(pair_of, [len(ends)])
    common = np.zeros(len(pairs), np.int64)
    to_hub = np.zeros(len(pairs), bool)
    common[listed], common[given] = overlaps, known_overlaps
    common += np.bincount(listed, minlength=len(pairs))
    np.add.at(common, given, n_paths)
    common[listed[is_neighbor]] = 0
    to_hub[listed[is_hub]] = to_hub[given[n_paths > 0]] = True
    vertices, candidates = np.divmod(pairs, len(ids))
    kept = (common > 0) & (vertices != candidates)
    return ids, vertices[kept], candidates[kept], common[kept], to_hub[kept]


def _rank_candidates(received: pa.Table, known: pa.Table, k: int) -> pa.Table:
    ids, vertices, candidates, common, is_hub = _count_common_neighbors(received, known)

    def best(askers: np.ndarray, offered: np.ndarray, merits: np.ndarray) -> np.ndarray:
        order = np.argsort(askers * (merits.max(initial=0) + 1) - merits, kind="stable")
        places = 1 + np.arange(len(order)) - offsets(np.bincount(askers))[askers[order]]
        kept = order[places <= k]
        return np.array(
            [ids[askers[kept]], ids[offered[kept]], merits[kept], places[places <= k]]
        )

    for_hubs = best(candidates[is_hub], vertices[is_hub], common[is_hub])
    for_hubs[-1] = 0
    return pa.table(
        list(np.hstack([best(vertices, candidates, common), for_hubs])), names=_BEST
    )
