"""DuckDB reference queries for the history reports."""

from pricehouse.sql_parts import DAILY_CLOSES, stored, valid_on_sql

QUOTE_VERSIONS = f"""
WITH quotes AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM products)
SELECT q.product_id, price_date, loaded_at, product_key, valid_from, valid_to, base_price
FROM quotes AS q
LEFT JOIN dim_product AS v ON v.product_id = q.product_id AND {valid_on_sql("price_date", "v")}
QUALIFY row_number() OVER (PARTITION BY line ORDER BY valid_from DESC, product_key DESC) = 1
"""

CHANGE_LOG = """
SELECT product_key, lag(product_key) OVER w AS previous_key, product_id, valid_from AS changed_on,
       (valid_from - lag(valid_from) OVER w)::INTEGER AS days_since_previous,
       name IS DISTINCT FROM lag(name) OVER w AS name_changed,
       category IS DISTINCT FROM lag(category) OVER w AS category_changed,
       lag(base_price) OVER w AS old_price, base_price AS new_price,
       (base_price::DECIMAL(19, 4) - lag(base_price) OVER w)::DECIMAL(19, 4) AS price_change
FROM dim_product WINDOW w AS (PARTITION BY product_id ORDER BY valid_from, product_key)
QUALIFY previous_key IS NOT NULL
"""

ATTRIBUTE_RUNS = """
WITH marked AS (
    SELECT *, (name IS NOT DISTINCT FROM lag(name) OVER w
               AND category IS NOT DISTINCT FROM lag(category) OVER w
               AND valid_from = lag(valid_to) OVER w + 1) IS NOT TRUE AS starts
    FROM dim_product WHERE valid_to IS NULL OR valid_to >= valid_from
    WINDOW w AS (PARTITION BY product_id ORDER BY valid_from, product_key)
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY product_id
                                         ORDER BY valid_from, product_key) AS run
    FROM marked
)
SELECT first(product_key ORDER BY valid_from) AS first_product_key, product_id, name, category,
       min(valid_from) AS valid_from, last(valid_to ORDER BY valid_from) AS valid_to,
       count(*) AS version_count, min(base_price) AS min_price, max(base_price) AS max_price
FROM numbered GROUP BY product_id, run, name, category
"""

MONTH_END_CATALOGS = f"""
WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(valid_from)),
                                           max(valid_from), INTERVAL 1 MONTH))) AS snapshot_date
    FROM dim_product
)
SELECT snapshot_date, product_id, product_key, name, category, base_price,
       (snapshot_date - valid_from)::INTEGER AS price_age_days
FROM months JOIN dim_product AS v ON {valid_on_sql("snapshot_date", "v")}
QUALIFY row_number() OVER (PARTITION BY snapshot_date, product_id
                           ORDER BY valid_from DESC, product_key DESC) = 1
"""

TOLERANCE_OUTCOMES = f"""
WITH RECURSIVE closes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY price_date) AS step
    FROM (SELECT *, {stored("price_usd", 4)} AS price FROM ({DAILY_CLOSES}))
    WHERE price IS NOT NULL
), walk AS (
    SELECT unnest([0, 0.001, 0.01, 0.1, 1])::DECIMAL(18, 4) AS price_tolerance, product_id, step,
           price, true AS opens, price AS base
    FROM closes WHERE step = 1
    UNION ALL
    SELECT price_tolerance, c.product_id, c.step, c.price,
           abs(c.price - base) > price_tolerance AS due, if(due, c.price, base)
    FROM walk AS w JOIN closes AS c ON c.product_id = w.product_id AND c.step = w.step + 1
)
SELECT price_tolerance, count(DISTINCT product_id) AS product_count, count(*) AS close_count,
       count(*) FILTER (opens) AS version_count,
       sum(abs(price - base))::DECIMAL(38, 4) AS total_drift
FROM walk GROUP BY price_tolerance
"""
