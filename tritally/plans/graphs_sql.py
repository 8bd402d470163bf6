"""Reference DuckDB SQL for the queries in :mod:`tritally.plans.graphs`."""

from tritally.plans.shared_sql import (
    GRAPH,
    MERGED_EDGES,
    HASHES,
    UNSIGNED_SKETCH,
    affine_hash,
    histogram,
)

_NON_NULL_EDGES = (
    "complete AS (SELECT u, v FROM graph_edges WHERE u IS NOT NULL AND v IS NOT NULL)"
)
_VERTICES = (
    "vertices AS (SELECT u AS vertex FROM complete UNION SELECT v FROM complete)"
)

EDGE_COUNT = f"WITH {_NON_NULL_EDGES} SELECT count(*) AS n_edges FROM complete"

MAX_VERTEX_ID = f"WITH {_NON_NULL_EDGES}, {_VERTICES} SELECT max(vertex) AS max_vertex_id FROM vertices"

GRAPH_PROFILE = f"""
WITH {_NON_NULL_EDGES}, {_VERTICES}, {GRAPH}
SELECT (SELECT count(*) FROM graph_edges WHERE u IS NULL OR v IS NULL) AS n_incomplete,
       (SELECT count(*) FROM complete) AS n_edges,
       (SELECT count(*) FROM complete WHERE u = v) AS n_loops,
       (SELECT count(*) FROM edges) AS n_distinct_edges,
       count(*) AS n_vertices, max(vertex) AS max_vertex_id
FROM vertices
"""

UNDIRECTED_ADJACENCY = f"""
WITH {_NON_NULL_EDGES} SELECT u AS vertex, v AS neighbor FROM complete UNION SELECT v, u FROM complete
"""

DEGREE_DISTRIBUTION = f"""
WITH {GRAPH}
SELECT degree, count(*) AS n_vertices,
       CAST(sum(count(*)) OVER (ORDER BY degree DESC) AS BIGINT) AS n_at_least
FROM degrees GROUP BY degree
"""

HUB_DEGREES_COUNT_MIN = f"""
WITH {GRAPH}, {HASHES}, items AS (SELECT unnest([u, v]) AS item FROM edges), {histogram()},
{UNSIGNED_SKETCH}
SELECT place, item AS vertex, freq AS degree, estimate
FROM freqs JOIN unsigned_estimates USING (item) WHERE place <= 13
"""

EDGE_TABLE_MERGE = (
    f"WITH {MERGED_EDGES} SELECT u, v, times_seen, since AS first_batch_id FROM grown"
)

VERTEX_COLOR_AFFINE = f"""
WITH {_NON_NULL_EDGES}, {_VERTICES} SELECT vertex, {affine_hash("vertex")} AS color FROM vertices
"""

MONOCHROMATIC_EDGES = f"""
WITH colors AS (SELECT vertex, {affine_hash("vertex", "a", "b")} AS color FROM vertex_draws)
SELECT x.color, u, v
FROM graph_edges JOIN colors x ON x.vertex = u JOIN colors y ON y.vertex = v
WHERE x.color = y.color
"""

EDGE_COLOR_TRIPLES = f"""
WITH {_NON_NULL_EDGES},
copies AS (
    SELECT u, v, list_sort([{affine_hash("u")}, {affine_hash("v")}, i]) AS c FROM complete, range(4) AS x(i))
SELECT c[1] AS c0, c[2] AS c1, c[3] AS c2, u, v FROM copies
"""

COLOR_TRIPLE_LOAD = f"""
WITH {GRAPH}, sizes(colors) AS (VALUES (2), (4), (8), (16)),
loads AS (
    SELECT colors, list_sort([{affine_hash("u", size="colors")}, {affine_hash("v", size="colors")}, i]),
           count(*) AS n
    FROM edges, (SELECT colors, unnest(range(colors)) AS i FROM sizes) GROUP BY ALL)
SELECT colors, count(n) AS n_triples, max(n) AS max_edges, min(n) AS min_edges,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_copies
FROM sizes LEFT JOIN loads USING (colors) GROUP BY colors
"""
