"""Detect periodic runs: spans of text in which the same word sequence repeats consecutively.

Words are separated by ASCII whitespace. A *run* is a maximal periodic span: it cannot be extended
by a neighboring word without breaking its smallest period.

Words are scanned left to right. A word that also occurs ``lag`` positions earlier extends the match
on the *diagonal* for that lag. A diagonal that is not extended has ended, and is emitted
immediately if it is long enough. Only active diagonals are kept in memory.

Checking every earlier occurrence of every word is quadratic, both for prose and for ``a a a ...``.
However, a run of period ``q`` matches for at least ``2q`` words, and its spans of ``q`` or more
words recur only at multiples of ``q``. So for each width 1, 2, 4, ..., only the nearest earlier
occurrence of the same ``width``-word n-gram is checked. This misses no runs and leaves at most
``log n`` candidates per word. Words are compared exactly, not by hash. No shuffle is required.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.arguments import require_positive
from tritally.llm.arrays import Ragged, coverage_mask, join_words, split_words
from tritally.llm.tasks import map_texts

_RUN_FIELDS = ["start", "length", "period"]
_OUTPUT_TYPES = {
    "n_words": "long",
    "runs": "array<struct<start: long, length: long, period: long>>",
    "collapsed": "string",
}


@dataclass(frozen=True)
class RunCriteria:
    """Thresholds for reporting a run: at least ``min_length`` words and ``min_repeats`` periods."""

    min_length: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        require_positive(min_length=self.min_length)
        if self.min_repeats < 3:
            raise ValueError(
                f"min_repeats must be at least 3, not {self.min_repeats!r}"
            )

    def matches_needed(self, lag: np.ndarray | int) -> np.ndarray:
        return np.maximum(self.min_length, self.min_repeats * lag) - lag


@dataclass(frozen=True)
class _Contexts:
    """End positions of ``width``-word n-grams, grouped by n-gram and in text order within a group.

    ``is_again`` flags every occurrence after the first in its group. Positions fit in 32 bits
    because of Arrow's string size limit.
    """

    width: int
    ends: np.ndarray
    is_again: np.ndarray

    @classmethod
    def of(
        cls, width: int, ends: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> "_Contexts":
        """Group n-grams by the composite key ``left, right`` that identifies them."""
        keys = left.astype(np.int64) << 32 | right
        order = np.argsort(keys, kind="stable")
        keys.sort()
        is_duplicate = np.zeros(len(keys), dtype=bool)
        is_duplicate[1:] = keys[1:] == keys[:-1]
        return cls(width, ends[order], is_duplicate)

    def occurrences(self, criteria: RunCriteria) -> Iterator[tuple[int, int, int]]:
        """Yield ``position, lag, width`` in position order for the lags assigned to this width."""
        lags = np.diff(self.ends, prepend=self.ends[:1])
        nearby = np.flatnonzero(self.is_again & (lags < self.width))
        in_range = (criteria.matches_needed(np.arange(self.width)) // self.width == 1)[
            lags[nearby]
        ]
        ends = self.ends[nearby][in_range]
        lags = lags[nearby][in_range]
        order = np.argsort(ends)
        return zip(ends[order].data, lags[order].data, repeat(self.width))

    def halves(self, row_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return end positions and half ids of the double-width n-grams whose halves both recur."""
        ngram_ids = np.zeros(len(row_ids), np.int32)
        recurs = self.is_again | np.roll(self.is_again, -1)
        ngram_ids[self.ends] = np.cumsum(~self.is_again, dtype=np.int32) * recurs
        left = ngram_ids[: -self.width]
        right = ngram_ids[self.width :]
        is_candidate = (
            (left > 0) & (right > 0) & (row_ids[: -self.width] == row_ids[self.width :])
        )
        ends = np.arange(self.width, len(row_ids), dtype=np.int32)
        return ends[is_candidate], left[is_candidate], right[is_candidate]


def earlier_occurrences(
    words: Ragged, criteria: RunCriteria
) -> Iterator[tuple[int, int, int]]:
    """Yield ``position, lag, width`` in position order for matches that may be part of a run.

    The ``width`` words ending at ``position`` also occur ``lag`` positions earlier in the same row.
    Each lag is reported at only one width: the largest not exceeding its required match count.
    """
    row_ids = np.repeat(
        np.arange(len(words), dtype=np.min_scalar_type(len(words))), words.lengths
    )
    contexts = _Contexts.of(
        1, np.arange(len(row_ids), dtype=np.int32), row_ids, words.values
    )
    occurrences_by_width = []
    while contexts.is_again.any():
        occurrences_by_width.append(contexts.occurrences(criteria))
        contexts = _Contexts.of(2 * contexts.width, *contexts.halves(row_ids))
    return heapq.merge(*occurrences_by_width)


def iter_diagonal_runs(
    occurrences: Iterable[tuple[int, int, int]], criteria: RunCriteria
) -> Iterator[tuple[int, int, int]]:
    """Yield ``start, length, period`` for each run as soon as its diagonal ends."""
    active: dict[int, int] = {}
    end = 0
    for position, matches in chain(groupby(occurrences, itemgetter(0)), [(-1, ())]):
        extendable = active if position == end else {}
        next_active = {
            lag: extendable.pop(lag, width - 1) + 1 for _, lag, width in matches
        }
        for lag, n_matches in active.items():
            if n_matches >= criteria.matches_needed(lag):
                yield end - n_matches - lag, n_matches + lag, lag
        active, end = next_active, position + 1


def _analyze_runs(texts: pa.Array, criteria: RunCriteria) -> pa.Array:
    words, vocabulary = split_words(texts)
    spans = iter_diagonal_runs(earlier_occurrences(words, criteria), criteria)
    starts, lengths, periods = (
        np.array(sorted(spans, key=itemgetter(0, 2)), int).reshape(-1, 3).T
    )
    starts_by_text = Ragged(starts, np.searchsorted(starts, words.offsets))
    fields = starts - words.offsets[starts_by_text.row_numbers], lengths, periods
    runs = pa.StructArray.from_arrays(map(pa.array, fields), _RUN_FIELDS)
    is_dropped = coverage_mask(starts + periods, starts + lengths, len(words.values))
    columns = (
        pa.array(words.lengths),
        pa.ListArray.from_arrays(pa.array(starts_by_text.offsets, pa.int32()), runs),
        join_words(words.where(~is_dropped), vocabulary),
    )
    return pa.StructArray.from_arrays(columns, _OUTPUT_TYPES)


def find_runs(docs: DataFrame, criteria: RunCriteria = RunCriteria()) -> DataFrame:
    """Add ``n_words``, the ``runs`` of each text and the ``collapsed`` text.

    Each run has a ``start`` (zero-based word index), a ``length`` and a ``period``. Runs may
    overlap and are sorted by start, then period. The collapsed text drops every word that falls
    after the first period of any run and joins the remaining words with single spaces.

    Rows are processed independently, so ids and duplicate rows have no effect. A null or blank text
    has no runs and collapses to an empty string. For prose, a task needs about ten times the size
    of its longest text in memory.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _OUTPUT_TYPES.items()
    )
    result = map_texts(
        docs.sparkSession, lambda texts: _analyze_runs(texts, criteria), schema
    )
    return docs.withColumns({name: result[name] for name in _OUTPUT_TYPES})


def strongest_run(runs: Column | str = "runs") -> Column:
    """Return the first run with the highest exact ``length / period``, or null if there is none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)
