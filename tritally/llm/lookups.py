"""Lookup joins and connected component labelling for the deduplication operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.arguments import MIN_LONG
from tritally.operators.components import component_labels
from tritally.operators.joins import SampledHotKeys, skew_safe_join
from tritally.storage.scratch import ScratchTable, materialize


def lookup_id(column: str = "doc_id") -> Column:
    """Return a null-safe join and sort key that replaces null ids with ``MIN_LONG``."""
    return F.coalesce(F.col(column).cast("long"), F.lit(MIN_LONG)).alias("lookup_id")


def lookup_join(
    fact_df: DataFrame,
    table: ScratchTable,
    on: Sequence[str],
    how: str = "inner",
    *,
    columns: Sequence[Column | str] = ("*",),
    hot_keys: SampledHotKeys | None = None,
) -> DataFrame:
    """Join to the selected ``columns`` of a materialized table using :func:`skew_safe_join`.

    A table with string or array columns must report their size in the ``n_bytes`` statistic, which
    counts toward the broadcast threshold.
    """
    lookup_df = table.rows.select(*columns)
    effective_rows = table.n_rows + table.stats.get("n_bytes", 0) // (
        8 * len(lookup_df.columns)
    )
    return skew_safe_join(
        fact_df, lookup_df, on, how, table_rows=effective_rows, hot_keys=hot_keys
    )


def label_components(edges: ScratchTable) -> ScratchTable:
    """Label the connected components of a materialized edge list ``u, v``.

    Returns ``vertex, label`` for every endpoint. The label is the id of a vertex in the component.
    """
    labels = (
        component_labels(edges.rows)
        if edges.n_rows
        else edges.rows.toDF("vertex", "label")
    )
    return materialize(labels)
