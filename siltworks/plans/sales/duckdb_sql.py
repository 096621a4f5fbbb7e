"""DuckDB reference queries that the tests use to verify the output of the sales jobs."""

DATED_TRANSACTIONS = r"""
SELECT * EXCLUDE (written),
       CAST(TRY_CAST(written.day AS DATE)
            + to_minutes(coalesce(TRY_CAST(written.hour AS INT) * 60 + TRY_CAST(written.minute AS INT), 0))
            - to_minutes(coalesce(TRY_CAST(written.sign || written.zone_hour AS INT) * 60
                                  + TRY_CAST(written.sign || written.zone_minute AS INT), 0))
            AS DATE) AS transaction_day
FROM (
    SELECT *, regexp_extract(
        CASE WHEN transaction_date NOT LIKE '0000%' THEN transaction_date END,
        '^(\d{4}-\d\d-\d\d)(?:[ T]([01]\d|2[0-3]):([0-5]\d)(?::[0-5]\d(?:\.\d+)?)?'
        || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['day', 'hour', 'minute', 'sign', 'zone_hour', 'zone_minute']) AS written
    FROM shop_transactions)
"""

VALID_SALES = f"SELECT * FROM ({DATED_TRANSACTIONS}) WHERE quantity > 0"

CATEGORY_NAMES = "'Electronics', 'Books', 'Furniture', 'Stationery', 'Clothing', 'Toys'"

IMPORTANCE_OF_CATEGORY = """
CASE WHEN category = 'Electronics' THEN 'High' WHEN category = 'Books' THEN 'Medium'
     WHEN category IN ('Furniture', 'Stationery', 'Clothing', 'Toys') THEN 'Low' END
"""

PRICED_VALUE = "if(price > 0, price::DECIMAL(38, 2) * quantity, 0)"

REPAIRED_PRODUCTS = """
SELECT product_id, product_name, repaired AS category, repaired IS DISTINCT FROM original AS changed
FROM (SELECT product_id, product_name, category AS original,
             if(trim(category, ' ') = 'Clothng', 'Clothing', trim(category, ' ')) AS repaired
      FROM shop_products)
"""


def _sales_groups_sql(products: str) -> str:
    return f"""
SELECT product_name, category, transaction_day, {IMPORTANCE_OF_CATEGORY} AS category_importance,
       sum(quantity)::BIGINT AS total_quantity, sum({PRICED_VALUE})::DOUBLE AS total_value,
       coalesce(total_value / sum(quantity) FILTER (price > 0), 0) AS avg_ticket,
       CASE WHEN max(ingest_date) < '2024-02-01' THEN 'unchanged'
            WHEN min(ingest_date) >= '2024-02-01' THEN 'inserted' ELSE 'updated' END AS change
FROM ({VALID_SALES})
LEFT JOIN (SELECT product_id, product_name, trim(category, ' ') AS category FROM {products}) USING (product_id)
GROUP BY product_name, category, transaction_day
"""


MERGED_SALES_GROUPS = _sales_groups_sql("shop_products")

SALES_GROUPS = f"SELECT * EXCLUDE (change) FROM ({MERGED_SALES_GROUPS})"

DAILY_SALES = f"SELECT * EXCLUDE (category) FROM ({SALES_GROUPS})"

SALE_LINES = f"""
SELECT transaction_id, product_name, category, transaction_day, {IMPORTANCE_OF_CATEGORY} AS category_importance,
       quantity, price, {PRICED_VALUE}::DOUBLE AS line_value
FROM ({VALID_SALES})
LEFT JOIN (SELECT product_id, product_name, trim(category, ' ') AS category FROM shop_products) USING (product_id)
"""

PRODUCT_TICKETS = f"""
SELECT product_id, sum(quantity)::BIGINT AS total_quantity, sum({PRICED_VALUE})::DOUBLE AS total_value,
       coalesce(total_value / sum(quantity) FILTER (price > 0), 0) AS avg_ticket
FROM shop_transactions WHERE quantity > 0 GROUP BY product_id
"""

LEGACY_SALES = f"""
SELECT product_name, transaction_day,
       CASE WHEN category = 'Electonics' THEN 'High' WHEN category = 'Books' THEN 'Medium'
            WHEN category IN ('Furniture', 'Stationery', 'Clothing', 'toys') THEN 'Low' END AS category_importance,
       sum(quantity)::BIGINT AS total_quantity, sum(price::DECIMAL(38, 2) * quantity)::DOUBLE AS total_value,
       total_value / nullif(total_quantity, 0) AS avg_ticket
FROM ({DATED_TRANSACTIONS}) LEFT JOIN shop_products USING (product_id)
GROUP BY transaction_id, transaction_day, product_name, category
"""

BOTH_REPORTS = f"SELECT 'before' AS report, * FROM ({LEGACY_SALES}) UNION ALL SELECT 'after', * FROM ({DAILY_SALES})"

REPORT_FLAGS = f"""
WITH reports AS ({BOTH_REPORTS})
SELECT report, product_name, transaction_day, 'null_importance' AS issue FROM reports WHERE category_importance IS NULL
UNION ALL SELECT report, product_name, transaction_day, 'zero_value' FROM reports WHERE coalesce(total_value, 0) = 0
UNION ALL
SELECT report, product_name, transaction_day, 'zero_quantity' FROM reports WHERE coalesce(total_quantity, 0) = 0
"""

DUPLICATE_REPORT_KEYS = f"""
SELECT report, product_name, transaction_day, count(*) AS row_count FROM ({BOTH_REPORTS})
GROUP BY ALL HAVING count(*) > 1
"""

REPORT_COMPARISON = f"""
WITH legacy AS (SELECT * EXCLUDE (avg_ticket) FROM ({LEGACY_SALES})),
     corrected AS (SELECT * EXCLUDE (avg_ticket) FROM ({DAILY_SALES}))
SELECT (SELECT count(*) FROM legacy) AS rows_before, (SELECT count(*) FROM corrected) AS rows_after,
       (SELECT count(*) FROM (FROM legacy EXCEPT ALL FROM corrected)) AS only_before,
       (SELECT count(*) FROM (FROM corrected EXCEPT ALL FROM legacy)) AS only_after,
       (SELECT count(*) FROM ({REPORT_FLAGS}) WHERE report = 'before') AS flags_before
"""

SOURCE_DEFECTS = f"""
WITH valid AS (SELECT unnest([{CATEGORY_NAMES}]) AS name),
     suspects AS (
         -- Edit distance counts bytes here, so every other character becomes one that no category has.
         SELECT product_id, trim(category, ' ') AS trimmed, lower(regexp_replace(trimmed, '[^ -~]', '?', 'g')) AS folded
         FROM shop_products WHERE category IS NULL OR category NOT IN ({CATEGORY_NAMES})),
     matched AS (
         SELECT *, (SELECT name FROM valid WHERE levenshtein(folded, lower(name)) <= 2
                    ORDER BY levenshtein(folded, lower(name)), name LIMIT 1) AS suggestion
         FROM suspects),
     amounts AS (
         SELECT transaction_id, 'price' AS measure, sign(price) AS direction FROM shop_transactions
         UNION ALL SELECT transaction_id, 'quantity', sign(quantity) FROM shop_transactions)
SELECT 'products' AS table_name, product_id AS row_key,
       CASE WHEN coalesce(trimmed, '') = '' THEN 'missing_category' WHEN trimmed = suggestion THEN 'padded'
            WHEN folded = lower(suggestion) THEN 'wrong_case' WHEN suggestion IS NOT NULL THEN 'misspelled'
            ELSE 'unknown_category' END AS issue,
       suggestion
FROM matched
UNION ALL
SELECT 'transactions', transaction_id,
       CASE direction WHEN 0 THEN 'zero_' WHEN -1 THEN 'negative_' ELSE 'missing_' END || measure, NULL
FROM amounts WHERE direction IS DISTINCT FROM 1
"""

REPAIR_IMPACT = f"""
SELECT transaction_day, category_importance,
       count(*) FILTER (NOT repaired) AS rows_before, count(*) FILTER (repaired) AS rows_after,
       coalesce(sum(total_value) FILTER (NOT repaired), 0) AS value_before,
       coalesce(sum(total_value) FILTER (repaired), 0) AS value_after
FROM (SELECT false AS repaired, * FROM ({MERGED_SALES_GROUPS})
      UNION ALL SELECT true, * FROM ({_sales_groups_sql(f"({REPAIRED_PRODUCTS})")}))
GROUP BY ALL
"""

JOIN_INTEGRITY_VIOLATIONS = f"""
SELECT product_id, (SELECT count(*) FROM shop_products AS p WHERE p.product_id = sold.product_id) AS product_rows,
       transactions, true_value, true_value * greatest(listings, 1) AS reported_value
FROM (SELECT product_id, count(*) AS transactions, sum({PRICED_VALUE})::DOUBLE AS true_value
      FROM shop_transactions WHERE quantity > 0 GROUP BY ALL) AS sold
LEFT JOIN (SELECT product_id, count(*) AS listings FROM shop_products GROUP BY ALL) USING (product_id)
WHERE listings IS DISTINCT FROM 1
"""

DATE_QUALITY_METRICS = f"""
WITH dated AS ({DATED_TRANSACTIONS}),
     calendar AS (
         SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE AS day FROM dated)
SELECT day, count(transaction_id) AS arrived, count(transaction_id) - count(transaction_day) AS unreadable,
       count(*) FILTER (transaction_day < day) AS late, max(day - transaction_day)::INT AS max_delay_days,
       (SELECT count(*) FROM dated WHERE transaction_day = day) AS sold
FROM calendar LEFT JOIN dated ON ingest_date = day GROUP BY day
"""

DUPLICATE_SALES = f"""
SELECT transaction_id,
       min(transaction_id) OVER (PARTITION BY user_id, product_id, quantity, price, transaction_date) AS original_id,
       {PRICED_VALUE}::DOUBLE AS excess_value
FROM ({VALID_SALES}) WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_day IS NOT NULL
QUALIFY original_id < transaction_id
"""

PRICE_OUTLIERS = """
WITH priced AS (SELECT * FROM shop_transactions WHERE quantity > 0 AND price > 0),
     usual AS (SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
               FROM priced GROUP BY product_id HAVING count(*) >= 5)
SELECT transaction_id, product_id, price, median_price, if(price > median_price, 'high', 'low') AS direction
FROM priced JOIN usual USING (product_id)
WHERE price >= median_price::DECIMAL(38, 2) * 10 OR price::DECIMAL(38, 2) * 10 <= median_price
"""

UNPRICED_ESTIMATES = f"""
WITH sales AS ({VALID_SALES}),
     donors AS (SELECT * FROM sales WHERE price > 0
                QUALIFY transaction_id = max(transaction_id) OVER (PARTITION BY product_id, transaction_day))
SELECT s.transaction_id, s.product_id, s.transaction_day, d.transaction_id AS donor_id, d.price AS estimated_price,
       (d.price::DECIMAL(38, 2) * s.quantity)::DOUBLE AS estimated_value
FROM sales AS s LEFT JOIN donors AS d ON d.product_id = s.product_id AND d.transaction_day <= s.transaction_day
WHERE coalesce(s.price, 0) <= 0
QUALIFY row_number() OVER (PARTITION BY s.transaction_id ORDER BY d.transaction_day DESC) = 1
"""

PRODUCT_CSV_RECORDS = r"""
SELECT product_id, array_to_string(list_transform(
           [product_id::VARCHAR, product_name, category],
           lambda field: if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"',
                            coalesce(field, ''))), ',') AS record
FROM shop_products
"""

SALES_WITH_PRODUCTS = """
SELECT transaction_id, product_id, transaction_date, quantity, price, product_name, category
FROM shop_transactions LEFT JOIN shop_products USING (product_id)
"""

PAIRS_BOUGHT_TOGETHER = f"""
WITH contents AS (
         SELECT DISTINCT user_id, transaction_day, product_id FROM ({VALID_SALES})
         WHERE user_id IS NOT NULL AND transaction_day IS NOT NULL AND product_id IS NOT NULL),
     counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS own FROM contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*) * (SELECT count(DISTINCT (user_id, transaction_day)) FROM contents) / (a.own * b.own) AS lift
FROM counted AS a JOIN counted AS b USING (user_id, transaction_day)
WHERE a.product_id < b.product_id GROUP BY a.product_id, b.product_id, a.own, b.own HAVING count(*) >= 3
"""

EXACT_ACTIVE_BUYERS = f"""
WITH sales AS (SELECT * FROM ({VALID_SALES}) WHERE user_id IS NOT NULL AND transaction_day IS NOT NULL),
     windows AS (SELECT day, unnest([1, 7, 28]) AS window_days FROM (SELECT DISTINCT transaction_day AS day FROM sales))
SELECT day, window_days, count(*) AS transactions, count(DISTINCT user_id) AS buyers
FROM windows JOIN sales ON transaction_day BETWEEN day - (window_days - 1) AND day GROUP BY ALL
"""

SORTED_MONTHLY_PRICES = f"""
SELECT date_trunc('month', transaction_day)::DATE AS month, {IMPORTANCE_OF_CATEGORY} AS category_importance,
       list(price ORDER BY price) AS prices
FROM ({VALID_SALES})
LEFT JOIN (SELECT product_id, trim(category, ' ') AS category FROM shop_products) USING (product_id)
WHERE price > 0 AND transaction_day IS NOT NULL GROUP BY ALL
"""

MONTHLY_PRODUCT_COUNTS = f"""
SELECT date_trunc('month', transaction_day)::DATE AS month, product_id, count(*) AS transactions,
       (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS month_transactions
FROM ({VALID_SALES}) WHERE product_id IS NOT NULL AND transaction_day IS NOT NULL GROUP BY month, product_id
"""

DAILY_CATEGORY_UNITS = f"""
SELECT category, transaction_day AS day, sum(total_quantity)::BIGINT AS units FROM ({SALES_GROUPS})
WHERE category IN ({CATEGORY_NAMES}) AND transaction_day IS NOT NULL GROUP BY ALL
"""
