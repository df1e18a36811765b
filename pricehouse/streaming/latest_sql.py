"""DuckDB reference queries for the upserted tables once their streams have processed all input."""

from pricehouse.sql_parts import RATE_ENTRIES, VALID_QUOTES

LATEST_RATES = f"""
SELECT code AS quote_currency, day AS price_date, fetched_at, payload_id, value AS fx_rate,
       count(*) OVER (PARTITION BY code) AS quote_count
FROM ({RATE_ENTRIES}) WHERE feed = 'fx_rates' AND value > 0
QUALIFY row_number() OVER (PARTITION BY code
                           ORDER BY day DESC, fetched_at DESC, payload_id DESC) = 1
"""

LATEST_PRICES = f"""
SELECT product_id, name, category, price_usd, price_date, loaded_at FROM ({VALID_QUOTES})
QUALIFY row_number() OVER (PARTITION BY product_id
                           ORDER BY price_date DESC, loaded_at DESC, price_usd DESC,
                                    name DESC NULLS LAST, category DESC NULLS LAST) = 1
"""

DAILY_SUMMARY = """
SELECT price_date, category, count(*) AS row_count, count(price) AS priced_rows,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
       max(loaded_at) AS last_loaded_at
FROM (SELECT price_date, coalesce(category, 'N/A') AS category,
             nullif(price_usd, 'NaN') AS price, loaded_at FROM products)
WHERE price_date IS NOT NULL GROUP BY ALL
"""
