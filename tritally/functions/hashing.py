"""Affine and xxHash-based hash families for colorings, bucketing and sketches.

All randomness comes from hashing values with explicit parameters, never from ``rand()``. Tasks
retried after an executor failure therefore produce the same output, and results do not depend on
partitioning or row order.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tritally.arguments import require_positive

DEFAULT_SEED = 42
DEFAULT_PRIME = 8191
# Up to this modulus, a * (x mod p) + b cannot overflow a 64-bit integer.
MAX_PRIME = 2**31 - 1

Coefficients = tuple[int, int]

# Default (multiplier, offset) pairs for the first five colorings or sketch rows. They are fixed so
# that separate jobs produce mergeable sketches and comparable estimates.
STANDARD_BUCKET_PAIRS = (
    (1237, 4321),
    (5003, 17),
    (2719, 7001),
    (6421, 999),
    (313, 2048),
)
STANDARD_SIGN_PAIRS = ((4099, 123), (757, 6007), (7333, 42), (1999, 3571), (5851, 808))


def residue(value: Column | str, prime: int = DEFAULT_PRIME) -> Column:
    """Return the non-negative ``value mod prime``. Affine hashes depend only on this residue."""
    return F.pmod(value, F.lit(prime).cast("long"))


def affine_hash(
    value: Column | str,
    a: Column | int,
    b: Column | int,
    size: Column | int,
    prime: int = DEFAULT_PRIME,
) -> Column:
    """Compute ``((a * value + b) mod prime) mod size`` without overflow for any 64-bit value.

    ``a`` and ``b`` must be in ``[0, prime)``.
    """
    return (residue(value, prime) * a + b) % prime % size


def _require_prime(prime: int) -> None:
    in_range = 2 <= prime <= MAX_PRIME
    if not in_range or any(
        prime % factor == 0 for factor in range(2, math.isqrt(prime) + 1)
    ):
        raise ValueError(
            f"the modulus must be a prime of at most {MAX_PRIME}, not {prime}"
        )


def require_coefficients(pairs: Sequence[Coefficients], prime: int) -> None:
    """Raise ``ValueError`` unless every pair defines an affine hash modulo ``prime``."""
    _require_prime(prime)
    for a, b in pairs:
        if not (1 <= a < prime and 0 <= b < prime):
            raise ValueError(
                f"({a}, {b}) must satisfy 1 <= a < {prime} and 0 <= b < {prime}"
            )


def generate_coefficient_pairs(
    count: int,
    seed: int | None = None,
    prime: int = DEFAULT_PRIME,
    standard: Sequence[Coefficients] = STANDARD_BUCKET_PAIRS,
) -> tuple[Coefficients, ...]:
    """Generate ``count`` coefficient pairs deterministically.

    With no seed and the default prime, the result starts with the ``standard`` pairs. Sequences
    generated for different ``standard`` pairs are independent, even with the same seed.
    """
    _require_prime(prime)
    pairs = list(standard[:count]) if seed is None and prime == DEFAULT_PRIME else []
    rng = random.Random(f"{seed}/{standard[0]}")
    while len(pairs) < count:
        pairs.append((rng.randrange(1, prime), rng.randrange(prime)))
    return tuple(pairs)


@dataclass(frozen=True)
class AffineHash:
    """A pairwise independent hash function with range ``[0, size)``.

    Values that are equal modulo ``prime`` always collide.
    """

    a: int
    b: int
    size: int
    prime: int = DEFAULT_PRIME

    def __post_init__(self) -> None:
        require_positive(size=self.size)
        require_coefficients([(self.a, self.b)], self.prime)

    def __call__(self, value: Column | str) -> Column:
        return affine_hash(value, self.a, self.b, self.size, self.prime)


@dataclass(frozen=True)
class RandomHash:
    """A seeded hash that maps each distinct tuple independently and uniformly to ``[0, size)``."""

    size: int
    seed: int = DEFAULT_SEED
    run: int = 0

    def __post_init__(self) -> None:
        require_positive(size=self.size)

    def __call__(self, *values: Column | str) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed), F.lit(self.run), *values), F.lit(self.size)
        )


Coloring = AffineHash | RandomHash


def affine_colorings(
    colors: int, runs: int, seed: int | None = None, prime: int = DEFAULT_PRIME
) -> tuple[AffineHash, ...]:
    """Return one coloring per run, each applying a single affine hash to all vertices."""
    require_positive(colors=colors, runs=runs)
    return tuple(
        AffineHash(a, b, colors, prime)
        for a, b in generate_coefficient_pairs(runs, seed, prime)
    )


def independent_colorings(
    colors: int, runs: int, seed: int = DEFAULT_SEED
) -> tuple[RandomHash, ...]:
    """Return one coloring per run, each assigning colors to vertices independently."""
    require_positive(colors=colors, runs=runs)
    return tuple(RandomHash(colors, seed, run) for run in range(runs))
