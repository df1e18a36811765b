"""DuckDB SQL for the extraction jobs' expected output."""

from pricehouse.sql_parts import RATE_ENTRIES, rating_as_of_sql, round_sql

PRICE_FROM_RATE = round_sql("CASE WHEN value > 0 THEN 1 / value ELSE 0 END", 4)

_DATED_ENTRIES = f"""
SELECT payload_id, feed, code, value,
       day - unnest(range(CASE WHEN price_date IS NULL THEN 7 ELSE 1 END))::INTEGER AS price_date
FROM ({RATE_ENTRIES})
"""

PAYLOAD_SHAPES = """
WITH parsed AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM rate_payloads
), shaped AS (
    SELECT *, CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
                   WHEN document IS NULL THEN 'malformed'
                   WHEN json_type(document) = 'ARRAY' THEN 'list'
                   WHEN json_type(document, '$.rates') = 'OBJECT' THEN 'flat'
                   WHEN json_type(document, '$.data.rates') = 'OBJECT' THEN 'nested'
                   ELSE 'other' END AS shape
    FROM parsed
)
SELECT payload_id, feed, shape,
       CASE shape WHEN 'list' THEN json_array_length(document)
                  WHEN 'flat' THEN len(json_keys(document, '$.rates'))
                  WHEN 'nested' THEN len(json_keys(document, '$.data.rates'))
       END::INTEGER AS record_count
FROM shaped
"""

EXTRACTED_PRODUCTS = f"""
SELECT payload_id, 'CURR_' || code AS product_id, 'Moneda ' || code AS name,
       {PRICE_FROM_RATE} AS price_usd, 'Forex' AS category, price_date
FROM ({_DATED_ENTRIES}) WHERE feed = 'products'
"""

EXTRACTED_RATES = f"""
SELECT payload_id, price_date, 'USD' AS base_currency, code AS quote_currency,
       {round_sql("value", 4)} AS fx_rate
FROM ({_DATED_ENTRIES}) WHERE feed = 'fx_rates'
"""

EXTRACTED_EXTRAS = f"""
SELECT payload_id, 'CRYPTO_' || code AS product_id, NULL::VARCHAR AS rating,
       {round_sql("value * 1000000", 2)} AS volume, price_date
FROM ({_DATED_ENTRIES}) WHERE feed = 'extras'
"""

RATED_EXTRAS = f"""
SELECT * REPLACE ({rating_as_of_sql("e.product_id", "e.price_date")} AS rating)
FROM ({EXTRACTED_EXTRAS}) AS e
"""

EXTRACT_COVERAGE = f"""
SELECT feed, count(*) AS row_count, count(DISTINCT price_date) AS day_count,
       count(*) // count(DISTINCT price_date) AS rows_per_day,
       min(price_date) AS first_date, max(price_date) AS last_date,
       any_value(payloads) - count(DISTINCT payload_id) AS unused_payloads
FROM ({_DATED_ENTRIES})
JOIN (SELECT feed, count(*) AS payloads FROM rate_payloads GROUP BY feed) USING (feed)
GROUP BY feed
"""
