"""Reference DuckDB SQL for the queries in :mod:`tritally.plans.edge_files`."""

from tritally.plans.shared_sql import (
    COMMON_NEIGHBORS,
    EDGE_LINES,
    HASHES,
    WHITESPACE_PATTERN,
    graph_ctes,
    is_monochromatic,
)

_DATASETS = """datasets AS (
    SELECT dataset, count(*) FILTER (is_edge) AS n_edges FROM parsed GROUP BY dataset)"""

EDGE_LIST_SCAN = f"WITH {EDGE_LINES} SELECT dataset, u, v FROM valid"

EDGE_FILES_VALIDATE = f"""
WITH {EDGE_LINES},
judged AS (SELECT *, coalesce(regexp_full_match(line, '{WHITESPACE_PATTERN}'), true) AS is_blank FROM parsed)
SELECT dataset, count(*) AS n_lines, count(*) FILTER (is_edge) AS n_edges,
       count(*) FILTER (is_blank) AS n_blank,
       count(*) FILTER (NOT is_blank AND len(parts) <> 2) AS n_wrong_fields,
       count(*) FILTER (NOT is_edge AND len(parts) = 2) AS n_bad_number,
       min(line_id) FILTER (NOT is_edge) AS first_bad_line_id, bool_and(is_edge) AS accepted
FROM judged GROUP BY dataset
"""

EDGE_FILES_COMPACT = f"""
WITH {EDGE_LINES}, {graph_ctes("valid", "dataset")},
numbers AS (SELECT *, row_number() OVER (PARTITION BY g ORDER BY vertex) - 1 AS n FROM degrees)
SELECT edges.g AS dataset, x.n AS u, y.n AS v, edges.u AS original_u, edges.v AS original_v
FROM edges
JOIN numbers x ON x.g = edges.g AND x.vertex = edges.u
JOIN numbers y ON y.g = edges.g AND y.vertex = edges.v
"""

# Summary of the partitioned edge table, excluding the partition id, which depends on Spark's hash.
EDGES_BY_FIRST_VERTEX = f"""
WITH {EDGE_LINES}
SELECT dataset, u, count(*) AS n_edges, count(DISTINCT v) AS n_targets FROM valid GROUP BY ALL
"""

TRIANGLE_JOB_EXACT = f"""
WITH {EDGE_LINES}, {graph_ctes("valid", "dataset")}, {_DATASETS}
SELECT dataset, n_edges, (SELECT count(*) FROM triangles WHERE g = dataset) AS triangles
FROM datasets
"""

TRIANGLE_JOB_APPROXIMATE = f"""
WITH {EDGE_LINES}, {graph_ctes("valid", "dataset")}, {_DATASETS}, {HASHES},
estimates AS (
    SELECT dataset, n_edges, j, 16 * count(*) FILTER ({is_monochromatic("u", "v", "w")}) AS estimate
    FROM datasets LEFT JOIN triangles ON g = dataset, hashes GROUP BY ALL)
SELECT dataset, n_edges, 4 AS colors, 5 AS runs, median(estimate) AS median_estimate
FROM estimates GROUP BY ALL
"""

FOUR_CYCLE_JOB = f"""
WITH {EDGE_LINES}, {graph_ctes("valid", "dataset")}, {_DATASETS}, {COMMON_NEIGHBORS}
SELECT dataset, n_edges,
       (SELECT CAST(coalesce(sum(n * (n - 1)), 0) // 8 AS BIGINT) FROM common WHERE g = dataset)
           AS four_cycles
FROM datasets
"""

FOUR_CLIQUE_JOB = f"""
WITH {EDGE_LINES}, {graph_ctes("valid", "dataset")}, {_DATASETS},
cliques AS (
    SELECT x.g
    FROM triangles x
    JOIN triangles y ON y.g = x.g AND y.u = x.v AND y.v = x.w
    JOIN edges z ON z.g = x.g AND z.u = x.u AND z.v = y.w)
SELECT dataset, n_edges, (SELECT count(*) FROM cliques WHERE g = dataset) AS four_cliques
FROM datasets
"""
