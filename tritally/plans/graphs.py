"""Queries that profile, color, partition and decompose the graph in ``graph_edges``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tritally.functions.hashing import RandomHash
from tritally.jobs.edge_table import EdgeTable
from tritally.operators import buckets, coloring, components, graph, peeling
from tritally.operators.ordering import is_in_later_half
from tritally.operators.sketch_uses import estimate_hub_degrees
from tritally.plans.defaults import COLOR_COUNTS, COLORING, COLORS, COUNT_MIN, TOP_K
from tritally.sources.tables import read_graph, read_table
from tritally.storage.scratch import materialize, new_scratch_path


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_edges")


def _read_simple_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.to_simple_edges(_edges(spark, data_dir))


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with non-null endpoints in a single scan, including duplicates and self-loops."""
    return graph.count_edges(_edges(spark, data_dir))


def max_vertex_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest vertex id in a single scan."""
    return graph.get_max_vertex_id(_edges(spark, data_dir))


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the edge list: count incomplete rows, self-loops, distinct edges and vertices."""
    return graph.profile(_edges(spark, data_dir))


def undirected_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every vertex's distinct neighbors, in both directions."""
    return graph.build_adjacency(_edges(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree histogram, which shows how skewed the graph is."""
    return graph.compute_degree_histogram(
        graph.compute_degrees(_read_simple_edges(spark, data_dir))
    )


def hub_degrees_count_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the highest-degree vertices with their exact degrees and Count-Min estimates."""
    degrees = materialize(graph.compute_degrees(_read_simple_edges(spark, data_dir)))
    return estimate_hub_degrees(degrees.rows, COUNT_MIN, TOP_K)


def edge_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated edges, then upsert ``edge_arrivals`` in two incremental loads."""
    table = EdgeTable(spark, new_scratch_path(spark, "edges"))
    table.load_initial(_edges(spark, data_dir))
    new_edges = read_table(spark, data_dir, "edge_arrivals")
    is_later = is_in_later_half(new_edges)
    table.merge(new_edges.where(~is_later))
    table.merge(new_edges.where(is_later))
    return table.read()


def vertex_color_affine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Color every vertex with one shared affine hash."""
    return coloring.color_vertices(_edges(spark, data_dir), COLORING)


def vertex_color_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vertex an independent random color."""
    return coloring.color_vertices(_edges(spark, data_dir), RandomHash(COLORS))


def monochromatic_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep edges whose endpoints share a color, using the hash parameters in ``vertex_draws``."""
    colors = coloring.color_vertices_from_hash_params(
        read_table(spark, data_dir, "vertex_draws"), COLORS
    )
    return coloring.filter_monochromatic_by_table(_edges(spark, data_dir), colors)


def edge_buckets_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct edge to an independent random bucket."""
    return buckets.random_buckets(_read_simple_edges(spark, data_dir), COLORS)


def edge_buckets_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly partition the distinct edges into equal-sized buckets."""
    return buckets.balanced_buckets(read_graph(spark, data_dir), COLORS)


def edge_color_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate each edge to every color triple in which it could form a triangle."""
    return coloring.replicate_to_color_triples(_edges(spark, data_dir), COLORING)


def color_triple_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the color-triple subgraph sizes for several color counts."""
    colorings = [replace(COLORING, size=n_colors) for n_colors in COLOR_COUNTS]
    return coloring.summarize_color_triple_loads(
        _read_simple_edges(spark, data_dir), colorings
    )


def graph_k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 4-core, in which every vertex has at least four neighbors."""
    return peeling.k_core(read_graph(spark, data_dir), k=4)


def graph_k_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 4-truss, in which every edge belongs to at least two triangles."""
    return peeling.k_truss(read_graph(spark, data_dir), k=4)


def component_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and triangle count of each connected component."""
    return components.summarize_components(read_graph(spark, data_dir))


def triangle_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each community of triangles connected by shared edges."""
    return components.summarize_communities(read_graph(spark, data_dir))
