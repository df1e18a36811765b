"""DuckDB reference queries for the star schema reports."""

from pricehouse.sql_parts import CURRENT_VERSIONS, FACT_DATE

DATE_DIMENSION = f"""
WITH facts AS (SELECT {FACT_DATE} AS d FROM fact_sales), calendar AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d, max(d) AS last
    FROM facts
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS calendar_date, d::VARCHAR AS date_text,
       year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month,
       day(d)::INTEGER AS day, isodow(d)::INTEGER AS weekday, (last - d)::INTEGER AS days_back,
       (SELECT count(*) FROM facts WHERE facts.d = calendar.d) AS fact_count
FROM calendar
"""

PRICE_LIST = f"""
WITH latest AS (
    SELECT product_id, count(*) OVER (PARTITION BY product_id) AS facts,
           date_key, price_usd, price_local, local_currency
    FROM fact_sales JOIN dim_product USING (product_key)
    QUALIFY row_number() OVER (PARTITION BY product_id
                               ORDER BY date_key DESC, loaded_at DESC, sale_id DESC) = 1
)
SELECT product_id, product_key, name, category, base_price,
       (SELECT count(*) FROM dim_product AS d
        WHERE d.product_id = c.product_id AND d.is_current = 0) AS historical_versions,
       coalesce(facts, 0) AS fact_count, date_key, price_usd, price_local, local_currency
FROM ({CURRENT_VERSIONS}) AS c LEFT JOIN latest USING (product_id)
"""


def _level(level: str, category_expr: str, month_expr: str) -> str:
    return f"""
    SELECT '{level}' AS level, coalesce(f.local_currency, 'N/A') AS local_currency,
           {category_expr} AS category, ({month_expr})::INTEGER AS month,
           count(*) AS fact_count, count(DISTINCT product_id) AS product_count,
           avg(price_usd) AS mean_price_usd, avg(price_local) AS mean_price_local,
           sum(volume)::DECIMAL(38, 2) AS total_volume,
           sum(price_usd::DOUBLE * volume) FILTER (volume > 0)
               / sum(volume) FILTER (volume > 0 AND price_usd IS NOT NULL) AS weighted_price_usd
    FROM fact_sales AS f JOIN dim_product AS d USING (product_key) GROUP BY 1, 2, 3, 4
    """


CATEGORY_MONTH_ROLLUP = f"""
{_level("month", "coalesce(d.category, 'N/A')", "date_key // 100")}
UNION ALL {_level("category", "coalesce(d.category, 'N/A')", "0")}
UNION ALL {_level("currency", "'ALL'", "0")}
"""

FLAT_PRICES = f"""
SELECT sale_id, {FACT_DATE} AS price_date, d.product_id, d.name, d.category, d.base_price,
       c.name AS current_name, c.category AS current_category, c.base_price AS current_base_price,
       CASE WHEN d.product_key IS NULL THEN 'orphan' WHEN c.product_key IS NULL THEN 'no_current'
            WHEN c.product_key = d.product_key THEN 'current' ELSE 'superseded'
       END AS version_status,
       price_usd, fx_rate, price_local, local_currency, volume, rating
FROM fact_sales AS f
LEFT JOIN dim_product AS d ON d.product_key = f.product_key
LEFT JOIN ({CURRENT_VERSIONS}) AS c ON c.product_id = d.product_id
"""
