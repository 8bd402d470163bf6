"""Shared fragments for the reference DuckDB SQL queries.

The SQL implements the definitions directly, with 128-bit arithmetic and plain joins. It shares no
code or constants with the Spark implementation, so it can serve as an independent test oracle.
Most fragments are common table expressions (CTEs) for use in a ``WITH`` clause.
"""

IN_RANGE = "item BETWEEN 2 AND 2000000000"

# Row j holds the bucket hash (a, b) and sign hash (c, d) coefficients for run or sketch row j.
HASHES = """hashes(j, a, b, c, d) AS (VALUES
    (0, 1237, 4321, 4099, 123), (1, 5003, 17, 757, 6007), (2, 2719, 7001, 7333, 42),
    (3, 6421, 999, 1999, 3571), (4, 313, 2048, 5851, 808))"""

WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"


def affine_hash(x: str, a: str = "1237", b: str = "4321", size: str = "4") -> str:
    """Return SQL for ``((a * x + b) mod 8191) mod size`` with non-negative remainders."""
    return f"CAST((({a} * CAST({x} AS HUGEINT) + {b}) % 8191 + 8191) % 8191 % {size} AS BIGINT)"


def is_monochromatic(
    *vertices: str, a: str = "a", b: str = "b", size: str = "4"
) -> str:
    """Return a SQL predicate that is true when all vertices hash to the same color."""
    first, *others = (affine_hash(vertex, a, b, size) for vertex in vertices)
    return " AND ".join(f"{first} = {other}" for other in others)


def parse_integer(text: str) -> str:
    """Return SQL that parses ``text`` as a 64-bit integer, yielding NULL if it is invalid."""
    return f"TRY_CAST(regexp_extract({text}, '^{WHITESPACE_PATTERN}([+-]?[0-9]+){WHITESPACE_PATTERN}$', 1) AS BIGINT)"


def graph_ctes(table: str = "graph_edges", group: str = "0") -> str:
    """Build the ``edges``, ``degrees`` and ``triangles`` CTEs, keyed by ``group`` as ``g``."""
    return f"""
edges AS (
    SELECT DISTINCT {group} AS g, least(u, v) AS u, greatest(u, v) AS v FROM {table} WHERE u <> v),
degrees AS (
    SELECT g, vertex, count(*) AS degree
    FROM (SELECT g, unnest([u, v]) AS vertex FROM edges) GROUP BY ALL),
triangles AS (
    SELECT x.g, x.u, x.v, y.v AS w
    FROM edges x
    JOIN edges y ON y.g = x.g AND y.u = x.v
    JOIN edges z ON z.g = x.g AND z.u = x.u AND z.v = y.v)"""


GRAPH = graph_ctes()

TRIANGLE_EDGES = """sides AS (
    SELECT u, v, w AS third FROM triangles
    UNION ALL SELECT u, w, v FROM triangles
    UNION ALL SELECT v, w, u FROM triangles)"""

# All ordered pairs of distinct vertices with ``n > 0`` common neighbors.
COMMON_NEIGHBORS = """
arcs AS (SELECT g, u, v FROM edges UNION ALL SELECT g, v, u FROM edges),
common AS (
    SELECT x.g, x.u, y.v, count(*) AS n
    FROM arcs x JOIN arcs y ON y.g = x.g AND y.u = x.v WHERE x.u <> y.v GROUP BY ALL)"""

EDGE_LINES = f"""
fields AS (SELECT *, string_split(line, ',') AS parts FROM edge_lines),
parsed AS (
    SELECT *, {parse_integer("parts[1]")} AS u, {parse_integer("parts[2]")} AS v,
           coalesce(len(parts) = 2 AND u IS NOT NULL AND v IS NOT NULL, false) AS is_edge
    FROM fields),
valid AS (SELECT dataset, u, v FROM parsed WHERE is_edge)"""

# Deduplicated union of the initial graph and `edge_arrivals`; `since` is NULL for initial edges.
MERGED_EDGES = """
sightings AS (
    SELECT CAST(NULL AS BIGINT) AS batch_id, u, v FROM graph_edges
    UNION ALL SELECT batch_id, u, v FROM edge_arrivals),
grown AS (
    SELECT least(u, v) AS u, greatest(u, v) AS v, count(*) AS times_seen,
           CASE WHEN NOT bool_or(batch_id IS NULL) THEN min(batch_id) END AS since
    FROM sightings WHERE sightings.u <> sightings.v GROUP BY 1, 2),
grown_triangles AS (
    SELECT x.u, x.v, y.v AS w, [x.since, y.since, z.since] AS since
    FROM grown x JOIN grown y ON y.u = x.v JOIN grown z ON z.u = x.u AND z.v = y.v)"""

FEED_ITEMS = "items AS (SELECT * FROM item_feed WHERE item IS NOT NULL)"


def histogram(where: str = "true", group: str = "0") -> str:
    """Build the ``freqs`` CTE from ``items``.

    ``place`` is each item's row number and ``tied_place`` its rank, by frequency within group ``g``.
    """
    return f"""freqs AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY g ORDER BY freq DESC, item) AS INT) AS place,
           rank() OVER (PARTITION BY g ORDER BY freq DESC) AS tied_place
    FROM (SELECT {group} AS g, item, count(*) AS freq FROM items WHERE {where} GROUP BY ALL))"""


FEED_HISTOGRAM = f"{FEED_ITEMS}, {histogram()}"

SQUARED_FREQ = "CAST(freq AS HUGEINT) * freq"
SQUARED_COUNTER = "CAST(counter AS HUGEINT) * counter"


def decimal_sum(value: str) -> str:
    return f"CAST(coalesce(sum({value}), 0) AS DECIMAL(38, 0))"


def sketch(
    name: str,
    signed: bool,
    counts: str = "freqs",
    probes: str | None = None,
    depths: str = "[5]",
    widths: str = "[512]",
) -> str:
    """Build the CTEs for one sketch per group, depth and width.

    ``<name>_cells`` aggregates ``counts``, and ``<name>_estimates`` holds estimates for ``probes``.
    """
    bucket = affine_hash("item", "a", "b" if signed else "0", "width")
    sign = (
        f"CASE WHEN {affine_hash('item', 'c', 'd', '2')} = 0 THEN 1 ELSE -1 END"
        if signed
        else "1"
    )
    return f"""
{name}_rows AS (
    SELECT * FROM hashes, unnest({depths}) AS x(depth), unnest({widths}) AS y(width)
    WHERE j < depth),
{name}_cells AS (
    SELECT g, depth, width, j AS row_id, {bucket} AS bucket,
           CAST(sum(({sign}) * freq) AS BIGINT) AS counter
    FROM {counts}, {name}_rows GROUP BY ALL),
{name}_estimates AS (
    SELECT g, depth, width, item,
           {"median" if signed else "min"}(sign * coalesce(counter, 0)) AS estimate
    FROM (
        SELECT DISTINCT g, depth, width, item, j AS row_id, {bucket} AS bucket, {sign} AS sign
        FROM {probes or counts}, {name}_rows WHERE item IS NOT NULL)
    LEFT JOIN {name}_cells USING (g, depth, width, row_id, bucket)
    GROUP BY ALL)"""


SIGNED_SKETCH = sketch("signed", signed=True)
UNSIGNED_SKETCH = sketch("unsigned", signed=False)

TOP_K_ERROR = "avg(abs(freq - estimate) / freq) FILTER (tied_place <= 13)"
F2_NORMALIZED = "sum(pow(freq, 2)) / pow(sum(freq), 2)"
F2_ESTIMATE = "sum(pow(estimate, 2)) / pow(sum(freq), 2)"
