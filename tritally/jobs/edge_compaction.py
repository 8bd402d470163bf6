"""Clean raw edge files and remap their vertices to contiguous ids starting at 0."""

from pyspark.sql import DataFrame, SparkSession

from tritally.operators.graph import Graph, explode_endpoints, join_on_endpoints
from tritally.operators.ordering import add_row_positions
from tritally.sources.edge_text import (
    EdgeInput,
    get_invalid_lines,
    get_valid_edges,
    read_validated_lines,
)
from tritally.storage.layouts import TextFolders
from tritally.storage.scratch import scratch_scope
from tritally.storage.store import Commit, Store
from tritally.threads import run_concurrently


@scratch_scope()
def compact_edges(spark: SparkSession, source: EdgeInput, output_dir: str) -> Store:
    """Write each dataset as a simple graph, with new vertex ids that preserve the original order.

    The ``edges`` table is stored as text with one ``u,v`` per line (``u < v``) and one directory
    per dataset. Its path, ``store.folders("edges")[0]``, is valid input for any job that reads edge
    files. The ``vertices`` table maps each new ``vertex`` to its ``original_id``, and invalid lines
    go to ``quarantine``. Self-loops and duplicate edges are dropped, along with any vertex or
    dataset left without edges.
    """
    validated_lines = read_validated_lines(spark, source)
    store = Store(spark, output_dir)
    with store.commit() as commit:
        run_concurrently(
            spark,
            lambda: _write_renumbered(
                Graph.from_edges(get_valid_edges(validated_lines), ["dataset"]), commit
            ),
            lambda: commit.replace("quarantine", get_invalid_lines(validated_lines)),
        )
    return store


def _write_renumbered(graph: Graph, commit: Commit) -> None:
    ranked_vertices = add_row_positions(
        graph.edges.select("dataset", explode_endpoints()).distinct(),
        graph.by,
        ["vertex"],
    )
    id_mapping = ranked_vertices.selectExpr(
        "dataset", "position AS vertex", "vertex AS original_id"
    )
    vertices = commit.replace("vertices", id_mapping)
    id_lookup = vertices.rows.toDF("dataset", "number", "vertex")
    edges = join_on_endpoints(
        graph.edges, id_lookup, "number", vertices.n_rows, graph.by
    )
    renumbered_edges = edges.select("dataset", "u_number", "v_number").toDF(
        "dataset", "u", "v"
    )
    commit.lay_out("edges", renumbered_edges, TextFolders("dataset"))


def with_original_ids(store: Store) -> DataFrame:
    """Return the compacted edges with ``original_u`` and ``original_v`` columns added."""
    edges = store.read("edges")
    vertices = store.read("vertices")
    joined_df = join_on_endpoints(
        edges, vertices, "original_id", vertices.count(), ["dataset"]
    )
    return joined_df.selectExpr(
        *edges.columns, *(f"{x}_original_id AS original_{x}" for x in "uv")
    )
