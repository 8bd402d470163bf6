"""Importance resampling: sample the documents whose word distribution best matches a target corpus.

Features are word n-grams, hashed into buckets with CRC-32. A bucket's *log ratio* is the logarithm
of its relative frequency in the target over that in the corpus. A document's ``weight`` is the mean
log ratio of its features, and its ``score`` adds Gumbel noise, so that the top scores form a
weighted sample without replacement. All three are fixed-point integers (thousandths), so results
do not depend on summation order.

Word offsets come from an untrained regex pre-tokenizer of the ``tokenizers`` library. Tokenization
is the expensive step, so it runs once: each text's buckets are materialized, at two bytes per
feature, and reused for both the histogram and the weights. No text is shuffled.

See Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling",
2023.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from tritally.arguments import require_positive
from tritally.llm.arrays import Ragged, lengths_to_offsets
from tritally.llm.lookups import lookup_join
from tritally.llm.shingles import ROW_KEY, row_key
from tritally.llm.tasks import map_texts, text_slices
from tritally.operators.ordering import RowOrder
from tritally.storage.scratch import materialize

# Word separators after lowercasing A-Z: all non-alphanumeric ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The splitter uses about 50 bytes of memory per input byte, so limit its input size.
_CHUNK_BYTES = 1 << 14
# Offsets and n-gram windows use about 100 bytes per word, so build them one section at a time.
_SECTION_BYTES = 1 << 18
_MILLI = 1000


def word_offsets(text: bytes) -> np.ndarray:
    """Return the ``start, end`` byte offsets of each word in lowercased UTF-8 text."""
    splitter = Split(Regex(SEPARATORS), behavior="removed")

    def find_char_start(position: int) -> int:
        while text[position] & 0xC0 == 0x80:
            position -= 1
        return position

    chunk_offsets = [np.empty(0, np.int64)]
    for start, end in pairwise(
        [*map(find_char_start, range(0, len(text), _CHUNK_BYTES)), len(text)]
    ):
        chunk = PreTokenizedString(text[start:end].decode())
        splitter.pre_tokenize(chunk)
        spans = map(itemgetter(1), chunk.get_splits(offset_type="byte"))
        chunk_offsets.append(start + np.fromiter(chain.from_iterable(spans), np.int64))
    bounds = np.concatenate(chunk_offsets)
    # Spans are contiguous only where a chunk boundary split a word, so merge them.
    split_indices = np.flatnonzero(bounds[1:] == bounds[:-1])
    return np.delete(
        bounds, np.concatenate((split_indices, split_indices + 1))
    ).reshape(-1, 2)


def _iter_word_offset_chunks(text: np.ndarray) -> Iterator[np.ndarray]:
    """Yield word offsets one section at a time. ``text`` must end with a separator."""
    separators = re.compile(SEPARATORS.encode())
    start = 0
    while start < len(text):
        stop = separators.search(
            text.data, min(start + _SECTION_BYTES, len(text) - 1)
        ).end()
        yield start + word_offsets(text[start:stop].tobytes())
        start = stop


def _join_with_spaces(text: np.ndarray, words: np.ndarray) -> bytes:
    """Concatenate the given words, each followed by a space. ``text`` must end with a separator."""
    if not len(words):
        return b""
    text = text[words[0, 0] : words[-1, 1] + 1]
    words = words - words[0, 0]
    deltas = np.zeros(len(text), np.int8)
    deltas[words[:, 0]], deltas[words[:, 1]] = 1, -1
    keep_mask = np.cumsum(deltas, dtype=np.int8).view(bool)
    spaced_text = text.copy()
    keep_mask[words[:, 1]], spaced_text[words[:, 1]] = True, ord(" ")
    return spaced_text[keep_mask].tobytes()


@dataclass(frozen=True)
class NgramFeatures:
    """Space-joined n-grams of 1 to ``max_words`` words, hashed into ``n_buckets`` buckets."""

    max_words: int = 1
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        require_positive(max_words=self.max_words, n_buckets=self.n_buckets)

    def of(self, docs: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Return ``keep_cols``, ``n_words`` and the packed feature ``buckets`` for each row."""
        extracted = map_texts(
            docs.sparkSession, self._extract, "n_words long, buckets binary"
        )
        return (
            docs.select(*keep_cols, extracted.alias("found"))
            .select("*", "found.*")
            .drop("found")
        )

    def unpack(self, packed: pa.Array) -> Ragged:
        raw = Ragged.of_bytes(packed)
        dtype = self._bucket_type
        return Ragged(raw.values.view(dtype), raw.offsets // dtype.itemsize)

    def histogram(self, featurized: DataFrame) -> np.ndarray:
        """Count the features in each bucket, pre-aggregating per partition before the shuffle."""

        def count_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.n_buckets, np.int64)
            for packed in (
                batch[0][rows] for batch in batches for rows in text_slices(batch[0])
            ):
                for chunk, _ in self.unpack(packed).chunks():
                    counts += np.bincount(chunk.values, minlength=self.n_buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_counts = featurized.select("buckets").mapInArrow(
            count_buckets, "bucket long, n long"
        )
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(self.n_buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        return counts

    @property
    def _bucket_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_buckets)

    def _extract(self, texts: pa.Array) -> pa.Array:
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts).cast(pa.string()), "", " "
        )
        text = Ragged.of_bytes(terminated)
        n_words = np.zeros(len(text), np.int64)
        words = np.empty((0, 2), np.int64)
        chunks = []
        for section in _iter_word_offset_chunks(text.values):
            overlap = words[max(len(words) - self.max_words + 1, 0) :]
            words = np.concatenate((overlap, section))
            n_words += np.diff(np.searchsorted(section[:, 0], text.offsets))
            chunks.append(self._buckets(text, words, len(overlap)))
        columns = [
            pa.array(n_words),
            Ragged.of_chunks(chunks).to_binaries().cast(pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "buckets"])

    def _buckets(self, text: Ragged, words: np.ndarray, n_overlap: int) -> Ragged:
        """Return each text's buckets for the n-grams that end after the first ``n_overlap`` words."""
        spaced_text = _join_with_spaces(text.values, words)
        starts = lengths_to_offsets(words[:, 1] - words[:, 0] + 1)
        bounds = np.searchsorted(words[:, 0], text.offsets)
        n_preceding = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
        n_preceding[:n_overlap] = -1

        # Each n-gram window runs from the start of its first word to the end of its last word.
        last_words, lookbacks = np.nonzero(
            n_preceding[:, None] >= np.arange(self.max_words)
        )
        windows = map(
            slice,
            starts[last_words - lookbacks].data,
            (starts[last_words + 1] - 1).data,
        )
        hashes = np.fromiter(
            map(zlib.crc32, map(spaced_text.__getitem__, windows)),
            np.int64,
            len(last_words),
        )
        buckets = (hashes % self.n_buckets).astype(self._bucket_type)
        return Ragged(buckets, np.searchsorted(last_words, bounds))


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling ``percent`` (rounded down) of documents with at least ``min_words``."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024
    features: NgramFeatures = NgramFeatures()

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError(
                f"percent must lie between 0 and 100, not {self.percent!r}"
            )

    def noise(self) -> Column:
        """Return deterministic Gumbel noise derived only from the seed and ``doc_id``."""
        digest = F.sha2(F.concat_ws("", F.lit(f"{self.seed}:"), "doc_id"), 256)
        uniform = (F.conv(digest.substr(1, 8), 16, 10).cast("long") + 0.5) / 2**32
        return F.floor(-_MILLI * F.ln(-F.ln(uniform)))


def bucket_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-corpus log ratio in thousandths, with add-one smoothing."""
    numerator = (target + 1.0) * float(corpus.sum() + len(corpus))
    denominator = (corpus + 1.0) * float(target.sum() + len(target))
    return np.floor(_MILLI * np.log(numerator / denominator)).astype(np.int64)


def _importance_weight(features: NgramFeatures, log_ratios: np.ndarray) -> Column:
    @F.arrow_udf("n_features long, weight long")
    def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in (batch[rows] for batch in batches for rows in text_slices(batch)):
            buckets = features.unpack(packed)
            sums = sum(
                np.diff(lengths_to_offsets(log_ratios[x.values])[x.offsets])
                for x, _ in buckets.chunks()
            )
            columns = buckets.lengths, sums // np.maximum(buckets.lengths, 1)
            yield pa.StructArray.from_arrays(
                map(pa.array, columns), ["n_features", "weight"]
            )

    return compute_weights("buckets")


def _score_and_rank(
    docs: DataFrame, target: DataFrame, config: SamplingConfig
) -> tuple[DataFrame, DataFrame]:
    """Score all rows. Return the eligible rows, with a ``rank`` if sampled, and the too-short rows."""
    features = config.features
    is_eligible = F.col("n_words") >= config.min_words
    featurized = materialize(
        features.of(docs, F.col("doc_id").cast("long"), *row_key())
    )
    log_ratios = bucket_log_ratios(
        *map(features.histogram, (featurized.rows, features.of(target)))
    )
    scored = materialize(
        featurized.rows.withColumn("weighed", _importance_weight(features, log_ratios))
        .select("doc_id", *ROW_KEY, "n_words", "weighed.*")
        .withColumn("score", F.col("weight") + config.noise()),
        n_eligible=F.count_if(is_eligible),
    )
    featurized.discard()

    # Shard by score: noise limits any score to 0.04% of ids, and log scale keeps cardinality low.
    score_order = RowOrder(
        [F.asc_nulls_last("doc_id"), "text_hash"], shard=-F.col("score")
    )
    numbered = score_order.sum_before(scored.rows.where(is_eligible), ahead=F.lit(1))
    is_sampled = F.col("ahead") < scored.stats["n_eligible"] * config.percent // 100
    ranked = numbered.select(
        *scored.rows.columns, F.when(is_sampled, F.col("ahead") + 1).alias("rank")
    )
    return ranked, scored.rows.where(~is_eligible)


def rank_documents(
    docs: DataFrame, target: DataFrame, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return ``doc_id, n_features, weight, score, rank, n_words`` for each row of ``docs``.

    ``target`` only needs a ``text`` column. Sampled rows are ranked from 1 by descending score,
    with ties broken by ascending id. All other rows have a null rank.

    A null or empty text has no features and a weight of 0. An empty target is treated as a uniform
    distribution. Duplicate rows are counted and ranked individually. A null id is hashed as an
    empty string for the noise and sorts last in ties. Each task needs memory of about four times
    the size of its longest text.
    """
    ranked, too_short = _score_and_rank(docs, target, config)
    rows = ranked.unionByName(too_short, allowMissingColumns=True)
    return rows.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def resample(
    docs: DataFrame, target: DataFrame, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return the rows of ``docs`` sampled by :func:`rank_documents`, with all their columns.

    Rows with the same id and text are all returned if any one of them is sampled.
    """
    ranked, _ = _score_and_rank(docs, target, config)
    sampled_keys = materialize(
        ranked.where(F.col("rank").isNotNull()).select(*ROW_KEY).distinct()
    )
    rows = docs.select(*row_key(), F.struct("*").alias("row"))
    return lookup_join(rows, sampled_keys, ROW_KEY, "left_semi").select("row.*")
