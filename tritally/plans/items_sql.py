"""Reference DuckDB SQL for the queries in :mod:`tritally.plans.items`."""

from tritally.plans.shared_sql import (
    F2_NORMALIZED,
    FEED_HISTOGRAM,
    FEED_ITEMS,
    IN_RANGE,
    SQUARED_FREQ,
    histogram,
    decimal_sum,
)

ITEM_RANGE_FILTER = f"SELECT message_id, item FROM item_feed WHERE {IN_RANGE}"

ITEM_COUNTS = f"""
SELECT count(item) AS n_total, count(*) FILTER ({IN_RANGE}) AS n_in_range,
       count(DISTINCT item) FILTER ({IN_RANGE}) AS n_distinct
FROM item_feed
"""

ITEM_FREQUENCIES = f"WITH {FEED_HISTOGRAM} SELECT item, freq FROM freqs"

DISTINCT_ITEM_COUNT = f"WITH {FEED_HISTOGRAM} SELECT count(*) AS n_distinct FROM freqs"

F2_EXACT = f"""
WITH {FEED_HISTOGRAM}
SELECT {decimal_sum(SQUARED_FREQ)} AS f2, {F2_NORMALIZED} AS f2_normalized FROM freqs
"""

KTH_LARGEST_FREQUENCY = f"""
WITH {FEED_HISTOGRAM}
SELECT k, (SELECT min(freq) FROM freqs WHERE place <= k) AS kth_freq
FROM (VALUES (1), (13), (20), (1000), (100000)) AS x(k)
"""

HEAVY_HITTERS_WITH_TIES = f"""
WITH {FEED_HISTOGRAM} SELECT item, freq FROM freqs WHERE tied_place <= 13
"""

HASH_ALIAS_AUDIT = f"""
WITH {FEED_HISTOGRAM}
SELECT (item % 8191 + 8191) % 8191 AS residue, count(*) AS n_distinct,
       CAST(sum(freq) AS BIGINT) AS total_freq, arg_min(item, place) AS top_item,
       max(freq) AS top_freq
FROM freqs GROUP BY residue HAVING count(*) > 1
"""

ITEM_RANK_FREQUENCY_FIT = f"""
WITH {FEED_ITEMS}, {histogram(group="port")}
SELECT g AS port, count(*) AS n_distinct, 0 - regr_slope(ln(freq), ln(place)) AS exponent,
       regr_intercept(ln(freq), ln(place)) AS intercept
FROM freqs GROUP BY g HAVING count(*) > 1
"""

RANGE_REQUEST_REPORT = f"""
WITH {FEED_ITEMS}, {histogram(group="port")},
valid AS (
    SELECT * FROM range_requests
    WHERE port IS NOT NULL AND range_left <= range_right AND top_k >= 1),
matched AS (
    SELECT request_id, port, top_k, freq,
           row_number() OVER (PARTITION BY request_id ORDER BY freq DESC) AS nth
    FROM valid LEFT JOIN freqs ON g = port AND item BETWEEN range_left AND range_right),
answers AS (
    SELECT request_id, (SELECT count(*) FROM items WHERE items.port = matched.port) AS n_total,
           CAST(coalesce(sum(freq), 0) AS BIGINT) AS n_in_range, count(freq) AS n_distinct,
           min(freq) FILTER (nth <= top_k) AS kth_freq, {F2_NORMALIZED} AS f2_normalized
    FROM matched GROUP BY request_id, port)
SELECT request_id, n_total IS NOT NULL AS is_valid, answers.* EXCLUDE (request_id)
FROM range_requests LEFT JOIN answers USING (request_id)
"""
