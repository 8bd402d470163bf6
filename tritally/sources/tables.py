"""Input tables for the built-in queries, each a file or directory ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tritally.operators.graph import Graph
from tritally.sources.replay import Replay
from tritally.sources.streams import StreamSource

SCHEMAS = {
    "edge_lines": "line_id bigint, dataset string, line string",
    "graph_edges": "u bigint, v bigint",
    "edge_arrivals": "batch_id bigint, u bigint, v bigint",
    "vertex_draws": "vertex bigint, a bigint, b bigint",
    "item_lines": "line_id bigint, batch_id bigint, line string",
    "packed_lines": "line_id bigint, batch_id bigint, line string",
    "item_feed": "message_id bigint, port bigint, batch_id bigint, sent_at timestamp, item bigint",
    "item_probes": "probe_id bigint, item bigint",
    "range_requests": (
        "request_id bigint, port bigint, range_left bigint, range_right bigint, top_k int"
    ),
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read the ``graph_edges`` table as a simple undirected graph."""
    return Graph.from_edges(read_table(spark, data_dir, "graph_edges"))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> StreamSource:
    """Stream a table's files in place, for jobs that do not depend on row order."""
    return StreamSource.open(
        spark, "parquet", table_path(data_dir, name), SCHEMAS[name]
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *columns: str,
    slices: int | None = None,
) -> Replay:
    """Stream a table in ascending ``batch_id`` order, selecting ``columns`` (all by default)."""
    df = read_table(spark, data_dir, name).select(*(columns or ["*"]))
    return Replay.of(df, slices=slices, name=name)
