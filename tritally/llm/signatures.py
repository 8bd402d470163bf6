"""Prefix filtering with token combinations: any two similar sets share at least one signature.

A match with similarity ``t`` can be missing at most ``n - ceil(t * n)`` of a set's ``n`` shingles.
The set's tokens are divided into classes by frequency, and each class is hash-partitioned into
groups. A signature is a combination of ``k`` tokens from one group of class ``k``: a single token
in the rarest class, a pair in the next, and so on. A set that shares no signature has at most
``k - 1`` tokens of each group, so each additional token in that group implies one missing shingle.
The prefix is extended, from rare to frequent, until the implied misses exceed the allowed number.

The number of groups grows with the set size, which keeps the number of combinations linear. Sizes
are therefore bucketed into power-of-two tiers, and a pair is matched in its smaller set's tier.

See Wang et al., "Local similarity search for unstructured text", 2016.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tritally.llm.arrays import concat_ranges, run_offsets, mix64
from tritally.llm.shingles import HASH_BITS


@dataclass(frozen=True)
class PrefixScheme:
    """Generates prefix signatures for Jaccard similarities of at least ``threshold``.

    A token's class increases by one at each frequency ``2 ** m`` for ``m`` in ``class_magnitudes``.
    """

    threshold: Fraction
    class_magnitudes: tuple[int, ...] = (5, 12)

    def signatures(
        self, tokens: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of a set of ``size`` shingles, given its sorted shared ``tokens``.

        Also returns each signature's *reach*: the size of the largest matching set for which it can
        be the first shared signature. The later a signature occurs in the prefix, the more shingles
        are known to be missing, and the smaller the matching set must be.
        """
        min_match_size = math.ceil(self.threshold * size)
        tiers = range(size.bit_length() - 1, min_match_size.bit_length() - 2, -1)
        parts = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        for tier in tiers:
            parts += self._in_tier(tokens, size, tier, with_rarest=tier == tiers[0])
        signatures, n_missing = map(np.concatenate, zip(*parts, strict=True))
        numer, denom = self.threshold.as_integer_ratio()
        return (
            signatures.view(np.int64),
            (size - n_missing) * (numer + denom) // numer - size,
        )

    def _groups_per_step(self, tier: int) -> int:
        """Return ``g`` such that class ``k`` has ``(k - 1) * g`` groups; 0 disables combinations.

        The first ``k - 1`` tokens of each group imply no missing shingle, and even the smallest set
        in the tier must have enough other tokens to complete its prefix.
        """
        min_overlap = math.ceil(self.threshold * 2**tier)
        overhead = sum(step**2 for step in range(len(self.class_magnitudes) + 1))
        return min(
            max(1, (2**tier - min_overlap) // 4), (min_overlap - 1) // max(overhead, 1)
        )

    def _in_tier(
        self, tokens: np.ndarray, size: int, tier: int, with_rarest: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a tier's signatures and the number of shingles known to be missing before each."""
        groups_per_step = self._groups_per_step(tier)
        classes = 1 + np.searchsorted(
            self.class_magnitudes, tokens >> HASH_BITS, "right"
        )
        widths = classes if groups_per_step else np.ones_like(classes)
        group_ids = widths << 32 | tokens % np.maximum(
            (widths - 1) * groups_per_step, 1
        )
        order = np.argsort(group_ids, kind="stable")
        group_offsets = run_offsets(group_ids[order])
        group_starts = np.repeat(group_offsets[:-1], np.diff(group_offsets))

        implies_miss = np.empty(len(tokens), dtype=bool)
        implies_miss[order] = np.arange(len(tokens)) - group_starts >= widths[order] - 1
        n_missing = size - len(tokens) + np.cumsum(implies_miss) - implies_miss
        ends_signature = implies_miss & (
            n_missing <= size - math.ceil(self.threshold * size)
        )
        # The signatures of the rarest class are the same in every tier, so emit them only once.
        ends_signature &= with_rarest | (classes > 1)

        hashes = mix64(tokens[order].view(np.uint64))
        signature_widths = (widths * ends_signature)[order]
        for width in range(1, signature_widths.max(initial=0) + 1):
            last_indices = first_indices = np.flatnonzero(signature_widths == width)
            combined_hashes = hashes[last_indices] + np.uint64(tier * (width - 1))
            for _ in range(width - 1):
                n_choices = first_indices - group_starts[first_indices]
                first_indices = concat_ranges(group_starts[first_indices], n_choices)
                combined_hashes = (
                    np.repeat(combined_hashes, n_choices) + hashes[first_indices]
                )
                last_indices = np.repeat(last_indices, n_choices)
            yield combined_hashes, n_missing[order[last_indices]]
