"""DuckDB reference SQL for the queries in :mod:`tritally.plans.sketches`."""

from tritally.plans.shared_sql import (
    F2_ESTIMATE,
    F2_NORMALIZED,
    FEED_HISTOGRAM,
    FEED_ITEMS,
    HASHES,
    IN_RANGE,
    SIGNED_SKETCH,
    SQUARED_COUNTER,
    SQUARED_FREQ,
    TOP_K_ERROR,
    UNSIGNED_SKETCH,
    histogram,
    sketch,
    decimal_sum,
)

_SKETCHES = f"{FEED_HISTOGRAM}, {HASHES}, {SIGNED_SKETCH}, {UNSIGNED_SKETCH}"
_PORT_HISTOGRAMS = f"{FEED_ITEMS}, {histogram(group='port')}, {HASHES}"
_PROBES = "probes AS (SELECT 0 AS g, item FROM item_probes)"
_PERIODS = """periods AS (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id) > count(*) OVER () // 2 AS is_later
    FROM (SELECT DISTINCT batch_id FROM item_feed)),
items AS (
    SELECT item, is_later FROM item_feed JOIN periods USING (batch_id) WHERE item IS NOT NULL)"""
_DOUBLING_WIDTHS = "[16, 32, 64, 128, 256, 512, 1024, 2048, 4096, 8192]"

COUNT_SKETCH_BUILD = (
    f"WITH {_SKETCHES} SELECT row_id, bucket, counter FROM signed_cells"
)

COUNT_MIN_BUILD = f"WITH {_SKETCHES} SELECT row_id, bucket, counter FROM unsigned_cells"

COUNT_SKETCH_ESTIMATE = f"""
WITH {FEED_HISTOGRAM}, {HASHES}, {_PROBES}, {sketch("signed", True, probes="probes", depths="[4]")}
SELECT probe_id, item, estimate FROM item_probes LEFT JOIN signed_estimates USING (item)
"""

COUNT_MIN_ESTIMATE = f"""
WITH {FEED_HISTOGRAM}, {HASHES}, {_PROBES}, {sketch("unsigned", False, probes="probes")}
SELECT probe_id, item, estimate FROM item_probes LEFT JOIN unsigned_estimates USING (item)
"""

F2_FROM_POINT_ESTIMATES = f"""
WITH {_SKETCHES} SELECT {F2_ESTIMATE} AS f2_estimate FROM freqs JOIN signed_estimates USING (item)
"""

F2_FROM_CELLS = f"""
WITH {_SKETCHES} SELECT {decimal_sum(SQUARED_COUNTER)} AS f2_cell_sum FROM unsigned_cells
"""

F2_ESTIMATORS_COMPARED = f"""
WITH {_SKETCHES},
row_sums AS (SELECT {decimal_sum(SQUARED_COUNTER)} AS squares FROM signed_cells GROUP BY row_id)
SELECT (SELECT {decimal_sum(SQUARED_FREQ)} FROM freqs) AS f2,
       (SELECT {decimal_sum("CAST(estimate AS HUGEINT) * CAST(estimate AS HUGEINT)")}
        FROM signed_estimates) AS f2_point,
       (SELECT coalesce(quantile_disc(squares, 0.5), 0) FROM row_sums) AS f2_row_median,
       (SELECT {decimal_sum(SQUARED_COUNTER)} FROM unsigned_cells) AS f2_cell_sum
"""

TOP_K_ITEMS = f"""
WITH {_SKETCHES}
SELECT place, item, freq, x.estimate AS count_sketch_estimate, y.estimate AS count_min_estimate
FROM freqs JOIN signed_estimates x USING (item) JOIN unsigned_estimates y USING (item)
WHERE place <= 13
"""

TOP_K_RELATIVE_ERROR = f"""
WITH {FEED_HISTOGRAM}, {HASHES}, top AS (SELECT * FROM freqs WHERE tied_place <= 13),
{sketch("signed", True, probes="top", depths="[1, 2, 5]", widths="[32, 512, 4096]")},
{sketch("unsigned", False, probes="top", depths="[1, 2, 5]", widths="[32, 512, 4096]")}
SELECT depth, width, count(freq) AS n_items,
       avg(abs(freq - x.estimate) / freq) AS count_sketch_error,
       avg(abs(freq - y.estimate) / freq) AS count_min_error
FROM (SELECT DISTINCT depth, width FROM signed_rows)
LEFT JOIN signed_estimates x USING (depth, width)
LEFT JOIN unsigned_estimates y USING (depth, width, item)
LEFT JOIN top USING (item)
GROUP BY depth, width
"""

PORT_SKETCH_REPORTS = f"""
WITH {FEED_ITEMS}, {histogram(IN_RANGE, "port")}, {HASHES}, {SIGNED_SKETCH},
lengths AS (
    SELECT port, count(*) AS n_total, count(*) FILTER ({IN_RANGE}) AS n_in_range,
           count(DISTINCT item) FILTER ({IN_RANGE}) AS n_distinct
    FROM items GROUP BY port),
errors AS (
    SELECT g AS port, {TOP_K_ERROR} AS avg_relative_error, {F2_NORMALIZED} AS f2_normalized,
           {F2_ESTIMATE} AS f2_estimate
    FROM freqs JOIN signed_estimates USING (g, item) GROUP BY g)
SELECT * FROM lengths LEFT JOIN errors USING (port)
"""

SKETCH_WIDTH_SEARCH = f"""
WITH {_PORT_HISTOGRAMS}, top AS (SELECT * FROM freqs WHERE tied_place <= 13),
{sketch("signed", True, probes="top", widths=_DOUBLING_WIDTHS)},
errors AS (
    SELECT g AS port, width, round({TOP_K_ERROR}, 9) <= 0.05 AS reached,
           {TOP_K_ERROR} AS avg_relative_error
    FROM top JOIN signed_estimates USING (g, item) GROUP BY g, width)
SELECT * FROM errors WHERE reached OR width = 8192
QUALIFY row_number() OVER (PARTITION BY port ORDER BY width) = 1
"""

SKETCH_MERGE = f"""
WITH items AS (
    SELECT unnest([CAST(port AS VARCHAR), 'all']) AS scope, item
    FROM item_feed WHERE item IS NOT NULL),
{histogram(group="scope")}, {HASHES}, {SIGNED_SKETCH}
SELECT g AS scope, row_id, bucket, counter FROM signed_cells
"""

SKETCH_JOIN_SIZE = f"""
WITH {_PORT_HISTOGRAMS}, {SIGNED_SKETCH},
ports AS (SELECT DISTINCT port FROM items),
pairs AS (SELECT x.port AS port_a, y.port AS port_b FROM ports x JOIN ports y ON x.port < y.port),
row_products AS (
    SELECT port_a, port_b, (
        SELECT {decimal_sum("CAST(x.counter AS HUGEINT) * y.counter")}
        FROM signed_cells x JOIN signed_cells y USING (row_id, bucket)
        WHERE x.g = port_a AND y.g = port_b AND row_id = j) AS product
    FROM pairs, hashes)
SELECT port_a, port_b, (
           SELECT {decimal_sum("CAST(x.freq AS HUGEINT) * y.freq")}
           FROM freqs x JOIN freqs y USING (item) WHERE x.g = port_a AND y.g = port_b) AS join_size,
       quantile_disc(product, 0.5) AS estimate
FROM row_products GROUP BY port_a, port_b
"""

SKETCH_HEAVY_CHANGERS = f"""
WITH {_PERIODS}, {HASHES},
changes AS (
    SELECT 0 AS g, item, count(*) FILTER (NOT is_later) AS earlier_freq,
           count(*) FILTER (is_later) AS later_freq, later_freq - earlier_freq AS freq
    FROM items GROUP BY item),
{sketch("signed", True, counts="changes")}
SELECT item, earlier_freq, later_freq, estimate AS change_estimate
FROM changes JOIN signed_estimates USING (item) ORDER BY abs(freq) DESC, item LIMIT 13
"""

LEARNED_COUNT_MIN = f"""
WITH {_PERIODS}, {HASHES}, {histogram(group="is_later")},
later AS (
    SELECT g, item, freq,
           item IN (SELECT item FROM freqs WHERE NOT g AND place <= 100) AS is_learned
    FROM freqs WHERE g),
unlearned AS (SELECT * FROM later WHERE NOT is_learned),
{sketch("plain", False, counts="later")}, {sketch("rest", False, counts="unlearned")}
SELECT item, freq, is_learned, x.estimate AS plain_estimate,
       CASE WHEN is_learned THEN freq ELSE y.estimate END AS estimate
FROM later JOIN plain_estimates x USING (item) LEFT JOIN rest_estimates y USING (item)
"""

_LIFTED_HASH_PARAMS = ", ".join(
    f"list_reduce(repeat([CAST({x} AS HUGEINT)], 8191), lambda y, z: y * z % prime) AS {x}"
    for x in "abcd"
)

SKETCH_PRIME_COMPARISON = f"""
WITH {FEED_HISTOGRAM}, {HASHES},
sizes AS (
    FROM unnest([8191::BIGINT, 131071, 2147483647]) AS x(prime),
         unnest([512, 4096, 32768]) AS y(width)),
raised AS MATERIALIZED (SELECT prime, width, j, {_LIFTED_HASH_PARAMS} FROM sizes, hashes),
placed AS (
    SELECT *, (item % prime + prime) % prime AS x, 1 - 2 * ((c * x + d) % prime % 2) AS sign
    FROM freqs, raised),
readings AS (
    SELECT prime, width, item, freq, tied_place,
           sign * sum(sign * freq) OVER (PARTITION BY prime, width, j, (a * x + b) % prime % width)
               AS signed,
           sum(freq) OVER (PARTITION BY prime, width, j, a * x % prime % width) AS unsigned
    FROM placed),
top AS (
    SELECT prime, width, item, freq, median(signed) AS signed, min(unsigned) AS unsigned
    FROM readings WHERE tied_place <= 13 GROUP BY ALL)
SELECT prime, width, count(item) AS n_items,
       avg(abs(freq - signed) / freq) AS count_sketch_error,
       avg(abs(freq - unsigned) / freq) AS count_min_error
FROM sizes LEFT JOIN top USING (prime, width) GROUP BY ALL
"""
