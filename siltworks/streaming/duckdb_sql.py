"""DuckDB reference queries used by the tests to verify the final output of the streaming jobs."""

from siltworks.plans.warehouse.duckdb_sql import SCANNED_PRODUCTS, VALID_LOG_LINES

PRODUCT_FILE_SUMMARY = f"""
SELECT file_name, ingest_date, count(*) AS lines, count(*) FILTER (NOT corrupt) AS good_records,
       count(*) FILTER (corrupt) AS corrupt_records
FROM product_files LEFT JOIN ({SCANNED_PRODUCTS}) USING (line_id, ingest_date) GROUP BY ALL
"""

LANDED_LOGS = """
SELECT line_id, timezone('UTC', received_at) AS received_at, timezone('UTC', received_at)::DATE AS ingest_date, line
FROM nav_logs
"""

HOURLY_TRAFFIC = f"""
SELECT date_trunc('hour', ts) AS hour_start, event, count(DISTINCT (event_id, ts)) AS events
FROM ({VALID_LOG_LINES}) GROUP BY ALL
"""

SESSIONS = f"""
WITH distinct_events AS (SELECT DISTINCT event_id, user_id, event, ts FROM ({VALID_LOG_LINES})
       WHERE user_id IS NOT NULL),
     marked AS (SELECT *, if(ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, 0, 1) AS opens
                FROM distinct_events)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (event = 'purchase') AS purchases
FROM (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM marked)
GROUP BY user_id, session_no
"""

ABANDONED_CARTS = f"""
WITH lines AS (FROM ({VALID_LOG_LINES}) WHERE user_id IS NOT NULL AND sku IS NOT NULL)
SELECT DISTINCT user_id, sku, ts AS cart_ts FROM lines AS cart
WHERE event = 'cart' AND NOT EXISTS (
    FROM lines WHERE event = 'purchase' AND user_id = cart.user_id AND sku = cart.sku
                     AND ts BETWEEN cart.ts AND cart.ts + INTERVAL 60 MINUTE)
"""
