"""DuckDB reference queries for the conversion reports."""

from pricehouse.sql_parts import DAILY_CLOSES, USD_RATES, LOCAL_PRICE, RATE_ENTRIES

_LOCAL_RATES = f"SELECT price_date, fx_rate FROM ({USD_RATES}) WHERE currency = 'ARS'"

PRICES_IN_ALL_CURRENCIES = f"""
SELECT product_id, currency AS local_currency, price_date, price_usd, fx_rate,
       {LOCAL_PRICE} AS price_local
FROM (FROM ({DAILY_CLOSES}) QUALIFY price_date = max(price_date) OVER (PARTITION BY product_id))
JOIN ({USD_RATES}) USING (price_date)
"""

PRICES_AT_LAST_KNOWN_RATE = f"""
SELECT product_id, q.price_date, price_usd, r.price_date AS rate_date,
       (q.price_date - r.price_date)::INTEGER AS rate_age_days, fx_rate,
       {LOCAL_PRICE} AS price_local
FROM (FROM products WHERE price_date IS NOT NULL AND NOT isnan(price_usd)) AS q
ASOF LEFT JOIN ({_LOCAL_RATES}) AS r ON q.price_date >= r.price_date
"""

REBASED_RATES = f"""
WITH usable AS (FROM ({RATE_ENTRIES}) WHERE feed = 'fx_rates' AND value > 0)
SELECT payload_id, e.day AS price_date, 'ARS' AS base_currency, e.code AS quote_currency,
       e.value / base.value AS fx_rate, base.value / e.value AS inverse_rate
FROM usable AS e JOIN usable AS base USING (payload_id) WHERE base.code = 'ARS'
"""

PRICE_ATTRIBUTION = f"""
SELECT *, price_factor * fx_factor AS local_factor
FROM (SELECT product_id, strftime(price_date, '%Y%m')::INTEGER AS month,
             min(price_date) AS first_date, max(price_date) AS last_date,
             arg_max(price_usd, price_date) / arg_min(price_usd, price_date) AS price_factor,
             arg_max(fx_rate, price_date) / arg_min(fx_rate, price_date) AS fx_factor
      FROM ({DAILY_CLOSES}) JOIN ({_LOCAL_RATES}) USING (price_date)
      GROUP BY ALL HAVING count(*) >= 2)
"""
