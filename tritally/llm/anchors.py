"""Seed-and-extend substring matching with fixed-block anchors, over the texts in a single task."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tritally.llm.arrays import (
    Ragged,
    coverage_mask,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    split_words,
    hash_strings,
)

_GAP, _FOREIGN_WORD = -1, -2


def anchor_block_length(window: int) -> int:
    """Return the largest block length such that any ``window`` words span a full aligned block."""
    return (window + 1) // 2


@dataclass(frozen=True)
class Seeds:
    """Chained hits on consecutive anchors, pairing ``length`` words at ``start`` and ``source``."""

    start: np.ndarray
    source_shard: np.ndarray
    source: np.ndarray
    length: np.ndarray

    @classmethod
    def chained(
        cls,
        start: np.ndarray,
        source_shard: np.ndarray,
        source: np.ndarray,
        block_length: int,
    ) -> "Seeds":
        """Chain window matches into seeds, anchoring each at its source's first aligned block."""
        diagonal = source - start
        start = start + -source % block_length
        order = np.lexsort((start, diagonal, source_shard))
        start = start[order]
        diagonal = diagonal[order]
        source_shard = source_shard[order]
        chain_offsets = run_offsets(
            source_shard, diagonal, np.cumsum(np.diff(start, prepend=0) > block_length)
        )
        first = chain_offsets[:-1]
        last = chain_offsets[1:] - 1
        length = start[last] + block_length - start[first]
        return cls(start[first], source_shard[first], (start + diagonal)[first], length)


class Shard:
    """Texts concatenated into a single array of word codes, with padding after each text.

    Each text starts at a multiple of the block length. Its *anchors*, the non-overlapping blocks it
    is split into, are therefore aligned too, and the distance to the next anchor can be computed
    from a position alone.
    """

    def __init__(self, texts: pa.Array, window: int) -> None:
        self.window = window
        self.block = anchor_block_length(window)
        self.words, self.vocabulary = split_words(texts)
        lengths = self.words.lengths
        self._text_starts = lengths_to_offsets((lengths // self.block + 1) * self.block)
        self.positions = concat_ranges(self._text_starts[:-1], lengths)
        self.codes = np.full(self._text_starts[-1], _GAP, np.int32)
        self.codes[self.positions] = self.words.values

    def fits(self, n_words: int) -> np.ndarray:
        """Return a mask of the positions with at least ``n_words`` remaining in their text."""
        starts = self._text_starts[:-1]
        stops = starts + np.maximum(self.words.lengths - n_words + 1, 0)
        return coverage_mask(starts, stops, len(self.codes))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of the block of words starting at each position."""
        hash_by_code = np.append(hash_strings(self.vocabulary), np.uint64(0))
        word_hashes = hash_by_code[
            np.append(self.codes, np.full(self.block, _GAP, np.int32))
        ]
        hashes = np.zeros(len(self.codes), np.uint64)
        for shift in range(self.block):
            hashes += word_hashes[shift : shift + len(hashes)]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> 32
        return hashes

    @cached_property
    def probes(self) -> np.ndarray:
        """The start position of every rolling block."""
        return np.flatnonzero(self.fits(self.block))

    @cached_property
    def anchors(self) -> np.ndarray:
        return self.probes[self.probes % self.block == 0]

    def own_hits(self) -> np.ndarray:
        """Return the hashes of anchors that match another block in this shard."""
        probe_hashes = np.sort(self.hashes[self.probes])
        anchor_hashes = self.hashes[self.anchors]
        return anchor_hashes[
            hash_isin(
                anchor_hashes, probe_hashes[1:][probe_hashes[1:] == probe_hashes[:-1]]
            )
        ]

    def surroundings(self, hits: np.ndarray) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Find windows whose first aligned block could be one of ``hits``, grouped by content.

        Returns the ascending window starts and two independent 64-bit fingerprints for each group.
        """
        is_candidate = coverage_mask(
            np.maximum(hits - self.block + 1, 0), hits + 1, len(self.codes)
        )
        starts = np.flatnonzero(is_candidate & self.fits(self.window))
        prefix_hashes = self.hashes[starts]
        suffix_hashes = self.hashes[starts + self.window - self.block]
        keys = mix64(prefix_hashes) + suffix_hashes
        order = np.argsort(keys, kind="stable")
        group_offsets = run_offsets(keys[order])
        first_indices = order[group_offsets[:-1]]
        return (
            Ragged(starts[order], group_offsets),
            keys[first_indices],
            prefix_hashes[first_indices] + mix64(keys[first_indices]),
        )

    def own_seeds(self) -> Seeds:
        """Return seeds within this shard, matching each window to its previous occurrence."""
        hits = self.probes[hash_isin(self.hashes[self.probes], self.own_hits())]
        windows, *_ = self.surroundings(hits)
        duplicate_indices = np.delete(
            np.arange(len(windows.values)), windows.offsets[:-1]
        )
        start = windows.values[duplicate_indices]
        source = windows.values[duplicate_indices - 1]
        return Seeds.chained(start, np.zeros_like(start), source, self.block)

    def quote(
        self, source: np.ndarray, length: np.ndarray
    ) -> tuple[np.ndarray, Ragged]:
        """Extract the words of the given anchors, plus the context needed to extend hits on them.

        Returns the number of words preceding the anchors in each excerpt, and the excerpts.
        """
        text_index = np.searchsorted(self._text_starts, source, "right") - 1
        excerpt_start = np.maximum(
            source - self.block + 1, self._text_starts[text_index]
        )
        text_end = self._text_starts[text_index] + self.words.lengths[text_index]
        lengths = (
            np.minimum(source + length + self.window - self.block, text_end)
            - excerpt_start
        )
        return source - excerpt_start, Ragged(
            self.codes[concat_ranges(excerpt_start, lengths)],
            lengths_to_offsets(lengths),
        )

    def in_own_codes(self, excerpts: pa.Array) -> Ragged:
        """Encode the words of ``excerpts`` using this shard's vocabulary."""
        words, vocabulary = split_words(excerpts)
        codes = (
            pc.index_in(vocabulary, self.vocabulary).fill_null(_FOREIGN_WORD).to_numpy()
        )
        return Ragged(codes[words.values], words.offsets)

    def extend(
        self, hits: np.ndarray, prefix_lengths: np.ndarray, excerpts: Ragged
    ) -> np.ndarray:
        """Return a mask of the positions inside a duplicate span of at least ``window`` words.

        Each hit is aligned with the excerpt around its anchor, then extended left and right up to
        the first mismatched word.
        """
        aligned_positions = concat_ranges(hits - prefix_lengths, excerpts.lengths)
        is_mismatch = (aligned_positions < 0) | (
            self.codes.take(aligned_positions, mode="clip") != excerpts.values
        )
        boundaries = np.concatenate(
            ([-1], np.flatnonzero(is_mismatch), [len(is_mismatch)])
        )
        anchor_offsets = excerpts.offsets[:-1] + prefix_lengths
        next_boundary = np.searchsorted(boundaries, anchor_offsets)
        left = np.minimum(
            anchor_offsets - boundaries[next_boundary - 1] - 1, prefix_lengths
        )
        right = (
            np.minimum(boundaries[next_boundary], excerpts.offsets[1:]) - anchor_offsets
        )
        meets_min_length = left + right >= self.window
        return coverage_mask(
            (hits - left)[meets_min_length],
            (hits + right)[meets_min_length],
            len(self.codes),
        )


def hash_isin(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test membership like ``numpy.isin``, but using hashing instead of sorting."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
