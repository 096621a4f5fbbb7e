"""DuckDB SQL reference queries that the tests use to verify the warehouse jobs."""

from siltworks.functions.duckdb_sql import json_object_sql, json_string_sql
from siltworks.plans.sales.duckdb_sql import (
    CATEGORY_NAMES,
    IMPORTANCE_OF_CATEGORY,
    PRICED_VALUE,
)
from siltworks.plans.warehouse.scans import PRODUCT_HEADER


def _extract_text_sql(path: str) -> str:
    return f"nullif({json_string_sql('doc', path)}, '')"


def _parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    return f"timezone('UTC', TRY_CAST(if(regexp_full_match({expr}, '{pattern}'), {expr}, NULL) AS TIMESTAMPTZ))"


def _parse_integer_sql(expr: str, data_type: str = "INT") -> str:
    return rf"TRY_CAST(regexp_extract({expr}, '^-?\d+$') AS {data_type})"


def _parse_decimal_sql(expr: str) -> str:
    return rf"TRY_CAST(regexp_extract({expr}, '^-?\d+(\.\d\d?)?$') AS DECIMAL(18, 2))"


def _coalesce_paths_sql(*paths: str) -> str:
    return (
        "coalesce("
        + ", ".join(f"json_extract_string(doc, '$.{path}')" for path in paths)
        + ")"
    )


SCANNED_TRANSACTIONS = f"""
SELECT line_id, ingest_date, doc IS NULL AS corrupt, {_extract_text_sql("_id.$oid")} AS transaction_id,
       {_extract_text_sql("user_id")} AS user_id, {_extract_text_sql("sku")} AS sku,
       coalesce({_parse_timestamp_sql(_extract_text_sql("transaction_date.$date"))},
                epoch_ms({_parse_integer_sql(_extract_text_sql("transaction_date.$date.$numberLong"), "BIGINT")})) AS sold_at,
       {_parse_integer_sql(f"coalesce({_extract_text_sql('quantity.$numberInt')}, {_coalesce_paths_sql('quantity')})")} AS quantity,
       {_parse_decimal_sql(f"coalesce({_extract_text_sql('price.$numberDecimal')}, {_coalesce_paths_sql('price')})")} AS price, {_extract_text_sql("channel")} AS channel
FROM (SELECT *, {json_object_sql("line")} AS doc FROM transaction_exports)
"""

USABLE_TRANSACTIONS = f"""
SELECT transaction_id, user_id, sku, sold_at, quantity, price, channel, ingest_date, line_id
FROM ({SCANNED_TRANSACTIONS})
WHERE transaction_id IS NOT NULL AND sku IS NOT NULL AND sold_at IS NOT NULL AND quantity IS NOT NULL
"""

MERGED_TRANSACTIONS = f"""
SELECT *, CASE WHEN ingest_date < '2024-02-01' THEN 'unchanged'
               WHEN min(ingest_date) OVER (PARTITION BY transaction_id) >= '2024-02-01' THEN 'inserted'
               ELSE 'updated' END AS change
FROM ({USABLE_TRANSACTIONS})
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_date DESC, line_id DESC) = 1
"""

STAGED_TRANSACTIONS = f"SELECT * EXCLUDE (change) FROM ({MERGED_TRANSACTIONS})"

SCANNED_PRODUCTS = f"""
WITH split AS (
         SELECT line_id, ingest_date, list_transform(
             regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
             lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS found
         FROM product_files WHERE line NOT IN ('', '{PRODUCT_HEADER}'))
SELECT line_id, ingest_date, fields IS NULL AS corrupt, fields[1] AS sku, fields[2] AS product_name,
       fields[3] AS category, fields[4] AS subcategory, {_parse_decimal_sql("fields[5]")} AS list_price
FROM (SELECT *, if(len(found) = 5, found, NULL) AS fields FROM split)
"""

USABLE_PRODUCTS = f"""
SELECT sku, product_name,
       coalesce(list_filter([{CATEGORY_NAMES}], lambda name: lower(name) = lower(category))[1],
                if(category = 'Clothng', 'Clothing', category)) AS category,
       subcategory, list_price, ingest_date, line_id
FROM (SELECT nullif(trim(COLUMNS('^(sku|product_name|category|subcategory)$'), ' '), ''), list_price, ingest_date,
       line_id
      FROM ({SCANNED_PRODUCTS}))
WHERE sku IS NOT NULL
"""

STAGED_PRODUCTS = f"""
FROM ({USABLE_PRODUCTS}) QUALIFY row_number() OVER (PARTITION BY sku ORDER BY ingest_date DESC, line_id DESC) = 1
"""


def _scan_logs_sql(relation: str) -> str:
    return f"""
FROM (SELECT {_extract_text_sql("event_id")} AS event_id, {_parse_timestamp_sql(_extract_text_sql("ts"))} AS ts, {_extract_text_sql("user_id")} AS user_id,
             {_extract_text_sql("device_id")} AS device_id, {_extract_text_sql("event")} AS event, {_extract_text_sql("page")} AS page,
             {_extract_text_sql("props.sku")} AS sku, {_extract_text_sql("props.source")} AS source,
             if(json_type(doc, '$.props.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
                TRY_CAST({_coalesce_paths_sql("props.value")} AS DECIMAL(18, 2)), NULL) AS value,
             line_id
      FROM (SELECT *, {json_object_sql("line")} AS doc FROM {relation}))
"""


def _valid_logs_sql(relation: str) -> str:
    return f"{_scan_logs_sql(relation)} WHERE event_id IS NOT NULL AND event IS NOT NULL AND ts IS NOT NULL"


def _deduplicate_logs_sql(relation: str) -> str:
    return f"FROM ({_valid_logs_sql(relation)}) QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_id) = 1"


VALID_LOG_LINES = _valid_logs_sql("nav_logs")

STAGED_LOGS = _deduplicate_logs_sql("nav_logs")

_EARLY_LINES = "(FROM nav_logs WHERE received_at < '2024-02-01 00:00:00Z')"

REPROCESSED_EVENT_COUNTS = f"""
SELECT ts::DATE AS day, event, count(*) AS events, reprocessed
FROM (SELECT *, true AS reprocessed FROM ({STAGED_LOGS})
      UNION ALL SELECT *, false FROM ({_deduplicate_logs_sql(_EARLY_LINES)}))
WHERE reprocessed = (day BETWEEN '2024-01-25' AND '2024-02-07') GROUP BY ALL
"""

STAGED_OFFERS = f"""
SELECT record_id, partner, ingest_date, {_coalesce_paths_sql("sku", "item.code", "productCode")} AS sku,
       if({_coalesce_paths_sql("price", "item.price")} IS NULL,
          TRY_CAST({_parse_integer_sql(_coalesce_paths_sql("priceCents"), "DECIMAL(30, 0)")} * 0.01 AS DECIMAL(18, 2)),
          {_parse_decimal_sql(_coalesce_paths_sql("price", "item.price"))}) AS price,
       {_parse_integer_sql(f"coalesce({_coalesce_paths_sql('stock', 'available', 'qty')}, '0')")} AS stock,
       {_parse_integer_sql(_coalesce_paths_sql("lead_days", "leadDays"))} AS lead_days
FROM (SELECT *, {json_object_sql("body")} AS doc FROM partner_feeds)
WHERE sku <> '' AND list_filter(json_type(doc, ['$.sku', '$.item.code', '$.productCode']),
                                lambda kind: kind <> 'NULL')[1] = 'VARCHAR'
"""

RAW_ROWS = """
SELECT 'transactions' AS source, ingest_date, line_id AS id, line AS payload FROM transaction_exports
UNION ALL SELECT 'products', ingest_date, line_id, line FROM product_files
UNION ALL SELECT 'logs', timezone('UTC', received_at)::DATE, line_id, line FROM nav_logs
UNION ALL SELECT 'api', ingest_date, record_id, body FROM partner_feeds
"""

RAW_INVENTORY = f"""
SELECT source, ingest_date, count(*) AS records, count(*) - count(payload) AS null_payloads,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM ({RAW_ROWS}) GROUP BY ALL
"""

RAW_ROW_OUTCOMES = f"""
WITH usable_ids AS (
         SELECT 'transactions' AS source, line_id AS id FROM ({USABLE_TRANSACTIONS})
         UNION SELECT 'products', line_id FROM ({USABLE_PRODUCTS})
         UNION SELECT 'logs', line_id FROM ({VALID_LOG_LINES}) UNION SELECT 'api', record_id FROM ({STAGED_OFFERS})),
     staged_ids AS (
         SELECT 'transactions' AS source, line_id AS id FROM ({STAGED_TRANSACTIONS})
         UNION SELECT 'products', line_id FROM ({STAGED_PRODUCTS})
         UNION SELECT 'logs', line_id FROM ({STAGED_LOGS}) UNION SELECT 'api', record_id FROM ({STAGED_OFFERS}))
SELECT source, ingest_date, raw_rows, staged, usable - staged AS superseded, raw_rows - usable - ignored AS rejected,
       ignored
FROM (SELECT source, ingest_date, count(*) AS raw_rows, count(DISTINCT staged_ids.id) AS staged,
             count(usable_ids.id) AS usable,
             count(*) FILTER (source = 'products'
                              AND coalesce(payload, '') IN ('', '{PRODUCT_HEADER}')) AS ignored
      FROM ({RAW_ROWS}) LEFT JOIN usable_ids USING (source, id) LEFT JOIN staged_ids USING (source, id) GROUP BY ALL)
"""


def _missing_columns_sql(*columns: str) -> str:
    return (
        "concat_ws(',', "
        + ", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in columns)
        + ")"
    )


REJECT_REASONS = f"""
WITH causes AS (
         SELECT 'transactions' AS source, line_id AS id,
                {_missing_columns_sql("transaction_id", "sku", "sold_at", "quantity")} AS missing FROM ({SCANNED_TRANSACTIONS})
         UNION SELECT 'products', line_id, 'sku' FROM ({SCANNED_PRODUCTS}) ANTI JOIN ({USABLE_PRODUCTS}) USING (line_id)
         UNION SELECT 'logs', line_id, {_missing_columns_sql("event_id", "event", "ts")} FROM ({_scan_logs_sql("nav_logs")})
         UNION SELECT 'api', record_id, 'sku' FROM partner_feeds ANTI JOIN ({STAGED_OFFERS}) USING (record_id))
SELECT source, missing, count(*) AS records, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen
FROM ({RAW_ROWS}) JOIN causes USING (source, id) WHERE missing <> '' GROUP BY ALL
"""

SESSION_EVENTS = f"""
SELECT *, user_id || '#' || session_no AS session_id,
       if(user_id IS NULL, NULL, min(ts) OVER (PARTITION BY user_id, session_no)) AS session_start
FROM (SELECT *, if(user_id IS NULL, NULL,
       sum(opens) OVER (PARTITION BY user_id ORDER BY ts, event_id))::BIGINT AS session_no
      FROM (SELECT *, if(ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) + INTERVAL 30 MINUTE, 0,
          1) AS opens
            FROM ({STAGED_LOGS})))
"""

EVENT_SESSION_IDS = f"SELECT event_id, user_id, ts, session_no, session_id, session_start FROM ({SESSION_EVENTS})"

PARTNER_FIELDS = f"""
WITH RECURSIVE fields AS (
         SELECT record_id, partner, ingest_date, NULL::VARCHAR AS path, {json_object_sql("body")} AS value
         FROM partner_feeds
         UNION ALL
         SELECT record_id, partner, ingest_date, concat_ws('.', path, unnest(json_keys(value))),
                unnest(json_extract(value, '$.*'))
         FROM fields WHERE json_type(value) = 'OBJECT')
SELECT partner, path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(value)) END AS json_type,
       count(DISTINCT record_id) AS records, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen
FROM fields WHERE path IS NOT NULL GROUP BY ALL
"""

PRODUCT_VERSIONS = f"""
WITH days AS (SELECT *, json_array(product_name, category, subcategory, list_price) AS content FROM ({USABLE_PRODUCTS})
              QUALIFY line_id = max(line_id) OVER (PARTITION BY sku, ingest_date))
SELECT sku, ingest_date AS valid_from, lead(ingest_date) OVER (PARTITION BY sku ORDER BY ingest_date) AS valid_to,
       product_name, category, subcategory, list_price
FROM (FROM days QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY sku ORDER BY ingest_date))
"""

SALES_FACT = f"""
SELECT transaction_id, user_id, sku, sold_at::DATE AS sale_day, category, products.sku IS NOT NULL AS known_product,
       quantity, price, {PRICED_VALUE}::DOUBLE AS line_value
FROM ({STAGED_TRANSACTIONS}) LEFT JOIN ({STAGED_PRODUCTS}) AS products USING (sku) WHERE quantity > 0
"""

REVENUE_RESTATEMENTS = f"""
WITH versions AS ({USABLE_TRANSACTIONS}),
     snapshots AS (
         SELECT export_day AS ingest_date, back, transaction_id, sold_at::DATE AS sale_day, quantity,
                {PRICED_VALUE} AS value
         FROM (SELECT DISTINCT ingest_date AS export_day, unnest([0, 1]) AS back FROM versions)
         JOIN versions ON versions.ingest_date <= export_day - back
         QUALIFY quantity > 0 AND row_number() OVER (
             PARTITION BY export_day, back, transaction_id ORDER BY versions.ingest_date DESC, line_id DESC) = 1)
SELECT sale_day, ingest_date, count(*) FILTER (was.back IS NULL) AS added,
       count(*) FILTER (now.back IS NULL) AS removed,
       count(*) FILTER (now.quantity <> was.quantity OR now.value <> was.value) AS corrected,
       coalesce(sum(now.value), 0) - coalesce(sum(was.value), 0) AS value_change,
       coalesce(sum(now.value), 0) AS value_after
FROM (FROM snapshots WHERE back = 0) AS now
FULL JOIN (FROM snapshots WHERE back = 1) AS was USING (sale_day, ingest_date, transaction_id)
GROUP BY ALL HAVING added + removed + corrected > 0
"""

PRODUCT_DIMENSION = f"""
SELECT sku, product_name, {IMPORTANCE_OF_CATEGORY} AS category_importance, category, subcategory,
       nullif(concat_ws(' > ', category_importance, category, subcategory), '') AS category_path, list_price
FROM ({STAGED_PRODUCTS})
"""

USER_DIMENSION = f"""
SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(DISTINCT ts::DATE) AS active_days, count(*) FILTER (event = 'purchase') AS purchases,
       coalesce(sum(value) FILTER (event = 'purchase'), 0)::DOUBLE AS spend
FROM ({SESSION_EVENTS}) WHERE user_id IS NOT NULL GROUP BY ALL
"""

DAILY_FUNNEL = f"""
WITH RECURSIVE visits AS MATERIALIZED (SELECT user_id, ts::DATE AS day, ts, event FROM ({STAGED_LOGS})
       WHERE user_id IS NOT NULL),
     steps AS (FROM (VALUES (1, 'view'), (2, 'cart'), (3, 'checkout'), (4, 'purchase')) AS listed (step_no, step)),
     reached AS (
         SELECT user_id, day, 1 AS step_no, min(ts) AS ts FROM visits WHERE event = 'view' GROUP BY user_id, day
         UNION ALL
         SELECT user_id, day, steps.step_no, min(visits.ts)
         FROM reached JOIN visits USING (user_id, day) JOIN steps ON steps.step_no = reached.step_no + 1
         WHERE event = step AND visits.ts > reached.ts GROUP BY ALL)
SELECT day, steps.step_no, step, count(*) FILTER (reached.step_no = steps.step_no) AS users FROM reached, steps
GROUP BY ALL
"""

CONVERSION_FUNNEL = f"""
SELECT *, user_days / nullif(lag(user_days) OVER in_order, 0) AS step_rate,
       user_days / first(user_days) OVER in_order AS overall_rate
FROM (SELECT step_no, step, sum(users)::BIGINT AS user_days FROM ({DAILY_FUNNEL}) GROUP BY ALL)
WINDOW in_order AS (ORDER BY step_no)
"""

SALES_BY_PERIOD = f"""
SELECT period_type, period_start, grouping(category) = 1 AS is_total, category, count(*) AS transactions,
       sum(quantity)::BIGINT AS quantity, sum(line_value) AS value
FROM (SELECT *, date_trunc(nullif(period_type, 'all'), sale_day)::DATE AS period_start
      FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS period_type FROM ({SALES_FACT})))
GROUP BY period_type, period_start, ROLLUP (category)
"""

PRODUCT_PERFORMANCE = f"""
SELECT sku, product_name, category, units, exact::DOUBLE AS revenue,
       revenue / nullif(sum(exact) OVER (PARTITION BY category), 0) AS revenue_share,
       rank() OVER (PARTITION BY category ORDER BY exact DESC) AS revenue_rank
FROM (SELECT sku, product_name, products.category, coalesce(sum(quantity), 0)::BIGINT AS units,
       sum({PRICED_VALUE}) AS exact
      FROM ({STAGED_PRODUCTS}) AS products FULL JOIN ({SALES_FACT}) USING (sku) GROUP BY ALL)
"""

SALES_AT_LIST_PRICE = f"""
SELECT transaction_id, sales.sku, sale_day, price, valid_from, list_price,
       if(price > 0 AND list_price > 0, (list_price - price)::DECIMAL(38, 2) * quantity, NULL)::DOUBLE AS discount_value
FROM ({SALES_FACT}) AS sales LEFT JOIN ({PRODUCT_VERSIONS}) AS versions
     ON sales.sku = versions.sku AND valid_from <= sale_day AND coalesce(valid_to > sale_day, true)
"""

REVENUE_BY_TRAFFIC_SOURCE = f"""
SELECT sold_at::DATE AS sale_day, source, count(*) AS transactions, sum({PRICED_VALUE})::DOUBLE AS revenue
FROM (SELECT sold_at, price, quantity, source
      FROM ({STAGED_TRANSACTIONS}) AS sales LEFT JOIN (FROM ({STAGED_LOGS}) WHERE source IS NOT NULL) AS touches
           ON sales.user_id = touches.user_id AND ts BETWEEN sold_at - INTERVAL 168 HOUR AND sold_at
      WHERE quantity > 0 QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ts DESC, event_id DESC) = 1)
GROUP BY ALL
"""

BEST_PARTNER_OFFERS = f"""
WITH current_offers AS (
         SELECT *, price > 0 AND stock > 0 AS available FROM ({STAGED_OFFERS})
         QUALIFY row_number() OVER (PARTITION BY partner, sku ORDER BY ingest_date DESC, record_id DESC) = 1)
SELECT sku, products.sku IS NOT NULL AS in_catalog, list_price, count(*) FILTER (available) AS available_offers,
       min(price) FILTER (available) AS best_price,
           first(partner ORDER BY price, partner) FILTER (available) AS best_partner,
       if(list_price > 0, best_price::DOUBLE / list_price::DOUBLE, NULL) AS price_ratio
FROM ({STAGED_PRODUCTS}) AS products FULL JOIN current_offers USING (sku) GROUP BY 1, 2, 3
"""

CATEGORY_ANCESTORS = """
WITH RECURSIVE walks AS (
         SELECT category, category AS reached, parent, [category] AS names FROM category_tree
         UNION ALL
         SELECT walks.category, above.category, above.parent, list_prepend(above.category, names)
         FROM walks JOIN category_tree AS above ON above.category = walks.parent
         WHERE NOT list_contains(names, above.category))
FROM walks
"""

CATEGORY_PATHS = f"""
SELECT category, CASE WHEN parent IS NULL THEN 'rooted' WHEN list_contains(names, parent) THEN 'cycle'
       ELSE 'orphan' END AS status,
       if(parent IS NULL, reached, NULL) AS root, if(parent IS NULL, len(names) - 1, NULL)::INT AS depth,
       if(parent IS NULL, array_to_string(names, ' > '), NULL) AS path
FROM ({CATEGORY_ANCESTORS}) QUALIFY len(names) = max(len(names)) OVER (PARTITION BY category)
"""

CATEGORY_TREE_REVENUE = f"""
SELECT reached AS category, count(DISTINCT sku) AS products, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(line_value), 0) AS revenue
FROM ({CATEGORY_ANCESTORS}) AS walks LEFT JOIN ({STAGED_PRODUCTS}) ON subcategory = walks.category
LEFT JOIN ({SALES_FACT}) USING (sku) GROUP BY reached
"""

RETENTION_COHORTS = f"""
WITH visits AS (SELECT user_id, date_trunc('week', ts)::DATE AS week,
       min(week) OVER (PARTITION BY user_id) AS cohort_week
                FROM ({STAGED_LOGS}) WHERE user_id IS NOT NULL),
     cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, count(DISTINCT user_id) AS active_users, cohort_size,
       active_users / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week_no, cohort_size
"""

VISITOR_IDENTITIES = f"""
WITH RECURSIVE pairs AS MATERIALIZED (SELECT DISTINCT 'user:' || user_id AS a, 'device:' || device_id AS b
       FROM ({STAGED_LOGS})),
     links AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
     reachable AS (
         SELECT a AS member, a AS other FROM links WHERE a IS NOT NULL
         UNION SELECT member, b FROM reachable JOIN links ON a = other WHERE b IS NOT NULL)
SELECT split_part(member, ':', 1) AS kind, member[length(kind) + 2:] AS identifier, min(other) AS visitor_id,
       count(*) FILTER (other LIKE 'user:%') AS users, count(*) FILTER (other LIKE 'device:%') AS devices
FROM reachable GROUP BY member
"""

PAGE_PURCHASE_PROBABILITIES = f"""
WITH RECURSIVE page_visits AS MATERIALIZED (
         SELECT page, event, lead(event) OVER in_order AS next_event, lead(page) OVER in_order AS next_page
         FROM ({SESSION_EVENTS}) WHERE page IS NOT NULL AND session_id IS NOT NULL
         WINDOW in_order AS (PARTITION BY session_id ORDER BY ts, event_id) QUALIFY event <> 'purchase'),
     chances AS (
         SELECT page, count(*) AS visits, 0::DOUBLE AS purchase_chance, 0 AS step FROM page_visits GROUP BY page
         UNION ALL
         SELECT v.page, count(*), avg(if(next_event = 'purchase', 1, coalesce(onward.purchase_chance, 0))), own.step + 1
         FROM page_visits AS v JOIN chances AS own USING (page) LEFT JOIN chances AS onward ON onward.page = next_page
         WHERE own.step < 10 GROUP BY v.page, own.step)
SELECT page, visits, purchase_chance FROM chances WHERE step = 10
"""

_DERIVED_TABLES = [
    ("staging", "stg_transactions", STAGED_TRANSACTIONS),
    ("staging", "stg_products", STAGED_PRODUCTS),
    ("staging", "stg_logs", STAGED_LOGS),
    ("staging", "stg_partner_offers", STAGED_OFFERS),
    ("analytics", "fct_sales", SALES_FACT),
    ("analytics", "dim_products", PRODUCT_DIMENSION),
    ("analytics", "dim_users", USER_DIMENSION),
    ("analytics", "agg_navigation", DAILY_FUNNEL),
    ("dashboard", "sales_by_period_category", SALES_BY_PERIOD),
    ("dashboard", "product_performance", PRODUCT_PERFORMANCE),
    ("dashboard", "conversion_funnel", CONVERSION_FUNNEL),
]

WAREHOUSE_ROW_COUNTS = f"""
SELECT 'raw' AS layer, table_name, count(source) AS row_count
FROM (SELECT unnest(['transactions', 'products', 'logs', 'api']) AS table_name) LEFT JOIN ({RAW_ROWS})
       ON source = table_name
GROUP BY table_name
""" + " ".join(
    f"UNION ALL SELECT '{layer}', '{name}', count(*) FROM ({sql})"
    for layer, name, sql in _DERIVED_TABLES
)
