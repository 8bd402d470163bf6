"""Write a Parquet table and collect its row count and statistics in a single pass."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WrittenTable:
    """A stored table: a DataFrame that reads it, its row count and the requested statistics."""

    rows: DataFrame
    n_rows: int
    stats: dict[str, Any]


def write_table(rows: DataFrame, path: str, **stats: Column) -> WrittenTable:
    """Write ``rows`` as Parquet to ``path``, which must not already exist.

    Each entry in ``stats`` is an aggregate over all rows. They are collected as observed metrics
    during the write, so they require no extra scan.
    """
    observation = Observation()
    metrics = [expr.alias(name) for name, expr in stats.items()]
    rows.observe(observation, F.count("*").alias("_n_rows"), *metrics).write.parquet(
        path
    )
    observed = dict(observation.get)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return WrittenTable(written_df, observed.pop("_n_rows"), observed)
