"""DuckDB reference SQL for the queries in :mod:`tritally.plans.streams`."""

from tritally.plans.shared_sql import (
    F2_ESTIMATE,
    F2_NORMALIZED,
    FEED_ITEMS,
    MERGED_EDGES,
    HASHES,
    IN_RANGE,
    SIGNED_SKETCH,
    SQUARED_COUNTER,
    SQUARED_FREQ,
    TOP_K_ERROR,
    UNSIGNED_SKETCH,
    histogram,
    parse_integer,
    is_monochromatic,
    decimal_sum,
)

_LINE_ITEMS = f"""line_items AS (
    SELECT line_id, batch_id, {parse_integer("line")} AS item FROM item_lines WHERE item IS NOT NULL),
batches AS (
    SELECT batch_id, count(*) AS n_items,
           CAST(sum(count(*)) OVER (ORDER BY batch_id) AS BIGINT) AS n_so_far
    FROM line_items GROUP BY batch_id)"""

_PACKED_ITEMS = f"""tokens AS (
    SELECT line_id, unnest(pieces) AS token, generate_subscripts(pieces, 1) - 1 AS token_index
    FROM (SELECT line_id, string_split(line, ' ') AS pieces FROM packed_lines)),
items AS (
    SELECT line_id, CAST(token_index AS INT) AS token_index, {parse_integer("token")} AS item
    FROM tokens WHERE item IS NOT NULL)"""

_WINDOWED_ITEMS = """timed AS (
    SELECT port, batch_id, item, make_timestamp(epoch_us(sent_at)) AS sent,
           time_bucket(INTERVAL 10 SECONDS, sent, TIMESTAMP '1970-01-01') AS window_start
    FROM item_feed WHERE item IS NOT NULL AND sent_at IS NOT NULL)"""

_SKETCHES = f"{histogram(IN_RANGE)}, {HASHES}, {SIGNED_SKETCH}, {UNSIGNED_SKETCH}"

_ITEM_COUNT_COLUMNS = """(SELECT count(*) FROM items) AS n_total,
       CAST(coalesce(sum(freq), 0) AS BIGINT) AS n_in_range, count(*) AS n_distinct"""


def _admitted_items_ctes(threshold: str) -> str:
    return f"""{_LINE_ITEMS},
items AS (
    SELECT * FROM line_items JOIN batches USING (batch_id)
    WHERE n_so_far - n_items < {threshold})"""


STREAM_ITEM_SOURCE = (
    f"WITH {_LINE_ITEMS} SELECT line_id, batch_id, item FROM line_items"
)

STREAM_TOKENIZE_ITEMS = (
    f"WITH {_PACKED_ITEMS} SELECT line_id, token_index, item FROM items"
)

STREAM_BATCH_SIZES = (
    f"WITH {_LINE_ITEMS} SELECT batch_id, n_items, n_so_far FROM batches"
)

STREAM_UNTIL_THRESHOLD = f"""
WITH {_admitted_items_ctes("(SELECT (60 * count(*) + 99) // 100 FROM line_items)")}
SELECT batch_id, item, count(*) AS freq FROM items WHERE {IN_RANGE} GROUP BY batch_id, item
"""

STREAM_REPORT = f"""
WITH {_admitted_items_ctes("10000000")}, {_SKETCHES}
SELECT {_ITEM_COUNT_COLUMNS}, {TOP_K_ERROR} AS avg_relative_error, {F2_NORMALIZED} AS f2_normalized,
       {F2_ESTIMATE} AS f2_estimate
FROM freqs JOIN signed_estimates USING (item)
"""

STREAM_TOP_ITEMS = f"""
WITH {_admitted_items_ctes("10000000")}, {_SKETCHES}
SELECT place, item, freq, estimate FROM freqs JOIN signed_estimates USING (item) WHERE place <= 13
"""

STREAM_COUNT_MIN_REPORT = f"""
WITH {_PACKED_ITEMS}, {_SKETCHES}
SELECT {_ITEM_COUNT_COLUMNS}, {TOP_K_ERROR} AS avg_relative_error, {decimal_sum(SQUARED_FREQ)} AS f2,
       (SELECT {decimal_sum(SQUARED_COUNTER)} FROM unsigned_cells) AS f2_cell_sum
FROM freqs JOIN unsigned_estimates USING (item)
"""

STREAM_COUNT_MIN_TOP_ITEMS = f"""
WITH {_PACKED_ITEMS}, {_SKETCHES}
SELECT place, item, freq, estimate FROM freqs JOIN unsigned_estimates USING (item) WHERE place <= 13
"""

STREAM_RESUME_AFTER_STOP = f"""
WITH {_LINE_ITEMS}, items AS (SELECT * FROM line_items), {_SKETCHES}
SELECT item, freq, estimate FROM freqs JOIN signed_estimates USING (item)
"""

STREAM_RUNNING_COUNTS = f"""
SELECT count(item) AS n_total, count(*) FILTER ({IN_RANGE}) AS n_in_range FROM item_feed
"""

STREAM_FREQUENCIES = (
    f"SELECT item, count(*) AS freq FROM item_feed WHERE {IN_RANGE} GROUP BY item"
)

STREAM_FREQUENCIES_DEDUPLICATED = f"""
WITH {FEED_ITEMS}
SELECT item, count(DISTINCT message_id) AS freq, count(*) - freq AS n_redelivered
FROM items GROUP BY item
"""

STREAM_COUNT_SKETCH = f"""
WITH {FEED_ITEMS}, {_SKETCHES} SELECT row_id, bucket, counter FROM signed_cells
"""

STREAM_COUNT_MIN = f"""
WITH {_PACKED_ITEMS}, {_SKETCHES} SELECT row_id, bucket, counter FROM unsigned_cells
"""

STREAM_F2_BY_BATCH = f"""
WITH {FEED_ITEMS},
prefixes AS (
    SELECT ends.batch_id, item, count(*) AS freq
    FROM (SELECT DISTINCT batch_id FROM items) AS ends JOIN items ON items.batch_id <= ends.batch_id
    GROUP BY ALL)
SELECT batch_id, CAST(sum(freq) AS BIGINT) AS n_items, count(*) AS n_distinct,
       {decimal_sum(SQUARED_FREQ)} AS f2
FROM prefixes GROUP BY batch_id
"""

STREAM_WINDOW_TOP_ITEMS = f"""
WITH {_WINDOWED_ITEMS}, items AS (SELECT * FROM timed), {histogram(group="window_start")}
SELECT g AS window_start, place, item, freq FROM freqs WHERE place <= 13
"""

STREAM_SLIDING_F2 = f"""
WITH {_WINDOWED_ITEMS},
freqs AS (
    SELECT port, window_start - to_seconds(back) AS start, item, count(*) AS freq
    FROM timed, (VALUES (0), (10), (20)) AS x(back) GROUP BY ALL)
SELECT port, start AS window_start, CAST(sum(freq) AS BIGINT) AS n_items, count(*) AS n_distinct,
       {F2_NORMALIZED} AS f2_normalized
FROM freqs GROUP BY port, start
"""

STREAM_LATE_ITEMS = f"""
WITH {_WINDOWED_ITEMS},
latest AS (SELECT batch_id, max(sent) AS sent FROM timed GROUP BY batch_id),
judged AS (
    SELECT window_start, item, EXISTS (
        SELECT 1 FROM latest
        WHERE latest.batch_id < timed.batch_id AND latest.sent >= window_start + INTERVAL 20 SECONDS
    ) AS is_late
    FROM timed)
SELECT window_start, count(*) FILTER (NOT is_late) AS n_on_time,
       count(*) FILTER (is_late) AS n_late,
       count(DISTINCT item) FILTER (NOT is_late) AS n_distinct
FROM judged GROUP BY window_start
"""

STREAM_TRIANGLE_COUNT = f"""
WITH {MERGED_EDGES}, completed AS (SELECT list_max(since) AS since FROM grown_triangles)
SELECT batch_id, (SELECT count(*) FROM grown WHERE since = batch_id) AS new_edges,
       (SELECT count(*) FROM completed WHERE since = batch_id) AS new_triangles,
       (SELECT count(*) FROM completed WHERE since IS NULL OR since <= batch_id) AS triangles
FROM (SELECT DISTINCT batch_id FROM edge_arrivals)
"""

STREAM_TRIANGLE_ESTIMATE = f"""
WITH {MERGED_EDGES},
kept AS (SELECT since FROM grown WHERE {is_monochromatic("u", "v", a="1237", b="4321")}),
completed AS (
    SELECT list_max(since) AS since
    FROM grown_triangles WHERE {is_monochromatic("u", "v", "w", a="1237", b="4321")})
SELECT batch_id,
       (SELECT count(*) FROM kept WHERE since IS NULL OR since <= batch_id) AS n_kept_edges,
       (SELECT 16 * count(*) FROM completed WHERE since IS NULL OR since <= batch_id) AS estimate
FROM (SELECT DISTINCT batch_id FROM edge_arrivals)
"""

STREAM_JOB_LOG = f"""
WITH {_admitted_items_ctes("10000000")}
SELECT 'item_lines' AS source, batch_id, n_items, n_so_far AS n_total,
       CAST(sum(count(*) FILTER ({IN_RANGE})) OVER (ORDER BY batch_id) AS BIGINT) AS n_in_range,
       n_so_far >= 10000000 AS threshold_reached
FROM items GROUP BY batch_id, n_items, n_so_far
"""
