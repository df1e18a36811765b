"""DuckDB reference queries for the output of the enrichment streams once their feeds have ended."""

from pricehouse.sql_parts import LOCAL_PRICE, clean_products_sql, local_rates_sql

LOCAL_PRICES = f"""
SELECT product_id, name, category, price_usd, fx_rate, {LOCAL_PRICE} AS price_local,
       'ARS' AS local_currency, price_date
FROM ({clean_products_sql()}) LEFT JOIN ({local_rates_sql("ARS", fallback=False)}) USING (price_date)
"""

PAIRED_QUOTES = """
SELECT q.product_id, q.price_date, nullif(price_usd, 'NaN') AS price_usd, q.loaded_at, rating,
       nullif(volume, 'NaN') AS volume, e.loaded_at AS extras_loaded_at
FROM products AS q
LEFT JOIN extras AS e ON e.product_id = q.product_id AND e.price_date = q.price_date
    AND e.loaded_at BETWEEN q.loaded_at - INTERVAL 24 HOURS AND q.loaded_at + INTERVAL 24 HOURS
WHERE q.product_id IS NOT NULL AND q.price_date IS NOT NULL
"""
