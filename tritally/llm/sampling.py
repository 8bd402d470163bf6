"""Deterministic hash-based sampling, unaffected by partitioning and task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(*keys: Column | str, seed: int = 0) -> Column:
    """Return a uniform value in (0, 1) that depends only on ``keys`` and ``seed``."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / 2.0**52


def sample_rows(df: DataFrame, n_rows: int, seed: int = 0) -> DataFrame:
    """Sample about ``n_rows`` rows by ``doc_id`` without a shuffle, or all if there are fewer."""
    return df.where(uniform("doc_id", seed=seed) * df.count() < n_rows)


def sample_ids(df: DataFrame, max_ids: int, seed: int = 0) -> DataFrame:
    """Uniformly sample ``max_ids`` distinct, non-null ``doc_id`` values, or slightly fewer."""
    ids = sample_rows(df.select("doc_id").dropna(), 2 * max_ids, seed=seed).distinct()
    return ids.orderBy(uniform("doc_id", seed=seed), "doc_id").limit(max_ids)


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id``, modulo ``n_folds``, equals ``fold``.

    Rows with a null id belong to no fold.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)
