"""DuckDB reference SQL for the queries in :mod:`tritally.plans.triangles`."""

from tritally.plans.shared_sql import (
    COMMON_NEIGHBORS,
    EDGE_LINES,
    GRAPH,
    MERGED_EDGES,
    HASHES,
    TRIANGLE_EDGES,
    graph_ctes,
    affine_hash,
    is_monochromatic,
)

_RUNS = f"""runs AS (
    SELECT j AS run,
           (SELECT count(*) FROM edges WHERE {is_monochromatic("u", "v")}) AS n_kept_edges,
           (SELECT 16 * count(*) FROM triangles WHERE {is_monochromatic("u", "v", "w")}) AS estimate
    FROM hashes)"""
_TRIANGLE_VERTICES = (
    "corners AS (SELECT unnest([u, v, w]) AS vertex, u, v, w FROM triangles)"
)

TRIANGLE_COUNT_EXACT = f"WITH {GRAPH} SELECT count(*) AS triangles FROM triangles"

TRIANGLE_LISTING = f"WITH {GRAPH} SELECT u, v, w FROM triangles"

TRIANGLE_COUNT_BY_GROUP = f"""
WITH {graph_ctes("edge_arrivals", "batch_id")}
SELECT g AS batch_id, count(*) AS n_edges,
       (SELECT count(*) FROM triangles WHERE triangles.g = edges.g) AS triangles
FROM edges GROUP BY g
"""

TRIANGLE_COUNT_BY_COLOR_TRIPLE = f"""
WITH {GRAPH},
triples AS (
    SELECT DISTINCT list_sort([{affine_hash("u")}, {affine_hash("v")}, i]) AS c FROM edges, range(4) AS x(i)),
colored AS (SELECT list_sort([{affine_hash("u")}, {affine_hash("v")}, {affine_hash("w")}]) AS c, u FROM triangles)
SELECT c[1] AS c0, c[2] AS c1, c[3] AS c2, count(u) AS triangles
FROM triples LEFT JOIN colored USING (c) GROUP BY c
"""

TRIANGLE_COUNT_INCREMENTAL = f"""
WITH {MERGED_EDGES}
SELECT n_new_edges,
       (SELECT count(*) FROM grown_triangles WHERE list_count(since) = n_new_edges) AS triangles
FROM (VALUES (0), (1), (2), (3)) AS x(n_new_edges)
"""

PARTS_ORDERED_TOGETHER_TRIANGLES = f"""
WITH together AS (
    SELECT x.l_partkey AS u, y.l_partkey AS v FROM lineitem x JOIN lineitem y USING (l_orderkey)),
{graph_ctes("together")}, {HASHES}, {_RUNS}
SELECT (SELECT count(*) FROM edges) AS n_edges, (SELECT count(*) FROM triangles) AS triangles,
       median(estimate) AS median_estimate
FROM runs
"""

TRIANGLE_ESTIMATE_AFFINE_COLORS = f"WITH {GRAPH}, {HASHES}, {_RUNS} SELECT * FROM runs"

TRIANGLE_ESTIMATE_MEDIAN = f"""
WITH {GRAPH}, {HASHES}, {_RUNS} SELECT median(estimate) AS median_estimate FROM runs
"""

TRIANGLE_ESTIMATE_INDEPENDENT_COLORS = f"""
WITH colors AS (SELECT vertex, {affine_hash("vertex", "a", "b")} AS color FROM vertex_draws),
kept AS (
    SELECT x.color, u, v
    FROM graph_edges JOIN colors x ON x.vertex = u JOIN colors y ON y.vertex = v
    WHERE x.color = y.color),
{graph_ctes("kept", "color")}
SELECT color, (SELECT count(*) FROM edges WHERE g = color) AS n_edges,
       (SELECT count(*) FROM triangles WHERE g = color) AS triangles,
       (SELECT 16 * count(*) FROM triangles) AS estimate
FROM range(4) AS x(color)
"""

TRIANGLE_ACCURACY_BY_COLORS = f"""
WITH {GRAPH}, {HASHES},
estimates AS (
    SELECT colors, (SELECT count(*) FROM triangles) AS triangles,
           colors * colors * (
               SELECT count(*) FROM triangles WHERE {is_monochromatic("u", "v", "w", size="colors")}
           ) AS estimate
    FROM hashes, (VALUES (1), (2), (4), (8), (16)) AS x(colors) WHERE j < 4)
SELECT colors, min(estimate) AS min_estimate, median(estimate) AS median_estimate,
       max(estimate) AS max_estimate, triangles,
       abs(median(estimate) - triangles) / nullif(triangles, 0) AS relative_error
FROM estimates GROUP BY colors, triangles
"""

TRIANGLE_ESTIMATE_SPREAD = f"""
WITH {GRAPH}, {TRIANGLE_EDGES},
moments AS (
    SELECT (SELECT count(*) FROM triangles) AS triangles,
           CAST(coalesce(sum(n * (n - 1) // 2), 0) AS BIGINT) AS shared_edge_pairs
    FROM (SELECT count(*) AS n FROM sides GROUP BY u, v))
SELECT colors, triangles, shared_edge_pairs,
       sqrt((colors * colors - 1) * triangles + 2 * (colors - 1) * shared_edge_pairs) AS color_std,
       sqrt((colors * colors - 1) * triangles) AS bucket_std
FROM moments, (VALUES (2), (4), (8), (16)) AS x(colors)
"""

TOP_TRIANGLE_VERTICES = f"""
WITH {GRAPH}, {HASHES}, {_TRIANGLE_VERTICES},
estimates AS (
    SELECT vertex, j, count(*) AS triangles,
           16 * count(*) FILTER ({is_monochromatic("u", "v", "w")}) AS estimate
    FROM corners, hashes GROUP BY vertex, j)
SELECT CAST(row_number() OVER (ORDER BY triangles DESC, vertex) AS INT) AS place, vertex, triangles,
       median(estimate) AS median_estimate
FROM estimates GROUP BY vertex, triangles QUALIFY place <= 13
"""

EDGE_TRIANGLE_SUPPORT = f"""
WITH {GRAPH}, {TRIANGLE_EDGES}
SELECT u, v, count(third) AS support FROM edges LEFT JOIN sides USING (u, v) GROUP BY u, v
"""

VERTEX_CLUSTERING = f"""
WITH {GRAPH}, {_TRIANGLE_VERTICES}
SELECT vertex, degree, count(u) AS triangles,
       count(u) / nullif(degree * (degree - 1) / 2, 0) AS clustering
FROM degrees LEFT JOIN corners USING (vertex) GROUP BY vertex, degree
"""

DATASET_CLUSTERING_SUMMARY = f"""
WITH {EDGE_LINES}, {graph_ctes("valid", "dataset")},
sizes AS (
    SELECT g AS dataset, count(*) AS n_vertices,
           (SELECT count(*) FROM edges WHERE edges.g = degrees.g) AS n_edges,
           max(degree) AS max_degree, CAST(sum(degree * (degree - 1) // 2) AS BIGINT) AS wedges,
           (SELECT count(*) FROM triangles WHERE triangles.g = degrees.g) AS triangles
    FROM degrees GROUP BY g)
SELECT *, 3 * triangles / nullif(wedges, 0) AS transitivity FROM sizes
"""

TRIANGLE_CLOSING_SUGGESTIONS = f"""
WITH {GRAPH}, {COMMON_NEIGHBORS}
SELECT u AS vertex, CAST(row_number() OVER (PARTITION BY u ORDER BY n DESC, v) AS INT) AS place,
       v AS candidate, n AS common_neighbors
FROM common ANTI JOIN arcs USING (u, v)
QUALIFY place <= 5
"""

FOUR_CYCLE_ESTIMATE = f"""
WITH {GRAPH}, {HASHES}, {COMMON_NEIGHBORS},
kept AS (SELECT j, u, v FROM arcs, hashes WHERE {is_monochromatic("u", "v")}),
paths AS (
    SELECT x.j AS run, x.u, y.v, count(*) AS n
    FROM kept x JOIN kept y ON y.j = x.j AND y.u = x.v WHERE x.u <> y.v GROUP BY ALL),
runs AS (
    SELECT j AS run,
           (SELECT CAST(coalesce(sum(n * (n - 1)), 0) // 8 * 64 AS BIGINT)
            FROM paths WHERE paths.run = j) AS estimate
    FROM hashes),
totals AS (
    SELECT (SELECT median(estimate) FROM runs) AS median_estimate,
           (SELECT CAST(coalesce(sum(n * (n - 1)), 0) // 8 AS BIGINT) FROM common) AS four_cycles)
SELECT *, abs(median_estimate - four_cycles) / nullif(four_cycles, 0) AS relative_error
FROM runs, totals
"""
