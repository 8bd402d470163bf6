"""Static binary fuse filters: approximate set membership in about 9 bits per key.

Each key maps to three slots in consecutive segments of an array, whose bytes XOR to the key's
fingerprint. There are no false negatives, and the false positive rate is 1 in 256.

See Graf and Lemire, "Binary fuse filters: fast and smaller than xor filters", 2022.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np

from tritally.llm.arrays import mix64

_ARITY = 3


@dataclass(frozen=True)
class FuseFilter:
    """A binary fuse filter over 64-bit keys."""

    seed: int
    segment_length: int
    fingerprints: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter, retrying with new seeds until peeling succeeds. Retries are rare."""
        keys = np.unique(keys)
        # The segment length and size factor are those given in the paper for arity 3.
        n_keys = max(len(keys), 2)
        segment_length = 2 ** min(18, int(math.log(n_keys, 3.33) + 2.25))
        n_slots = n_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, n_keys))
        n_segments = max(_ARITY, math.ceil(n_slots / segment_length))
        for seed in itertools.count():
            size = (n_segments + seed // 4) * segment_length
            candidate = cls(seed, segment_length, np.zeros(size, np.uint8))
            if candidate._fill(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.fingerprints[slots], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys.astype(np.uint64) + np.uint64(self.seed))
        n_starts = len(self.fingerprints) // self.segment_length - _ARITY + 1
        steps = np.arange(_ARITY, dtype=np.uint64)
        segments = ((hashes >> 32) * np.uint64(n_starts) >> 32)[:, None] + steps
        offsets = mix64(hashes)[:, None] >> 20 * steps & self.segment_length - 1
        return (segments * self.segment_length + offsets).astype(
            np.int64
        ), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse. Return True on success."""
        slots, fingerprints = self._locate(keys)
        slot_counts = np.bincount(slots.ravel(), minlength=len(self.fingerprints))
        # When only one key remains in a slot, the slot's sum of key indices is that key's index.
        index_sums = np.zeros(len(slot_counts), np.int64)
        np.add.at(index_sums, slots.ravel(), np.repeat(np.arange(len(keys)), _ARITY))
        peel_rounds = []
        singleton_slots = np.flatnonzero(slot_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                index_sums[singleton_slots], return_index=True
            )
            peel_rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slots[peeled].ravel()
            np.subtract.at(slot_counts, affected_slots, 1)
            np.subtract.at(index_sums, affected_slots, np.repeat(peeled, _ARITY))
            singleton_slots = affected_slots[slot_counts[affected_slots] == 1]
        if slot_counts.any():
            return False
        for peeled, assigned_slots in reversed(peel_rounds):
            other_slots_xor = np.bitwise_xor.reduce(
                self.fingerprints[slots[peeled]], axis=1
            )
            self.fingerprints[assigned_slots] = fingerprints[peeled] ^ other_slots_xor
        return True
