"""DuckDB SQL for the repair jobs' expected output."""

from pricehouse.sql_parts import (
    DATE_KEY,
    USD_RATES,
    FACT_DATE,
    fits_decimal_sql,
    stored,
    valid_on_sql,
)

FACTS_WITHOUT_RERUNS = """
FROM fact_sales
QUALIFY rank() OVER (PARTITION BY product_key, date_key, price_usd, fx_rate, price_local, volume,
                                  local_currency, rating, job_version ORDER BY loaded_at) = 1
"""

MONTHLY_FACT_TOTALS = """
SELECT date_key // 100 AS month, count(*) AS fact_count, sum(price_usd) AS price_usd_sum
FROM fact_sales GROUP BY month
"""

REKEYED_FACTS = f"""
SELECT sale_id, own.product_id, date_key, own.product_key AS old_product_key,
       other.product_key AS new_product_key,
       CASE WHEN other.product_key IS NULL THEN 'uncovered' ELSE 'rekeyed' END AS action
FROM (SELECT *, {FACT_DATE} AS day FROM fact_sales) AS f
JOIN dim_product AS own ON own.product_key = f.product_key
LEFT JOIN dim_product AS other ON other.product_id = own.product_id AND {valid_on_sql("day", "other")}
WHERE NOT {valid_on_sql("day", "own")}
QUALIFY row_number() OVER (PARTITION BY sale_id
                           ORDER BY other.valid_from DESC, other.product_key DESC) = 1
"""

_RESTATED_LOCAL_PRICE = "round_even(price_usd::VARCHAR::DOUBLE * new_fx_rate::VARCHAR::DOUBLE * 100, 0) / 100"

RESTATED_FACTS = f"""
SELECT sale_id, date_key, fx_rate AS old_fx_rate, new_fx_rate, price_local AS old_price_local,
       {stored(_RESTATED_LOCAL_PRICE, 2)} AS new_price_local
FROM fact_sales
JOIN (SELECT {DATE_KEY} AS date_key, {stored("fx_rate", 6)} AS new_fx_rate
      FROM ({USD_RATES}) WHERE currency = 'ARS') USING (date_key)
WHERE local_currency = 'ARS' AND new_fx_rate IS NOT NULL AND fx_rate IS DISTINCT FROM new_fx_rate
  AND {fits_decimal_sql(_RESTATED_LOCAL_PRICE, 2)}
"""

EXPIRED_VERSIONS = f"""
WITH seen AS (
    SELECT product_id, max(day) AS last_seen
    FROM (SELECT product_id, valid_from AS day FROM dim_product UNION ALL
          SELECT product_id, {FACT_DATE} FROM fact_sales JOIN dim_product USING (product_key))
    GROUP BY product_id
)
SELECT product_key, product_id, valid_from, DATE '2024-01-30' AS valid_to, last_seen,
       (DATE '2024-01-31' - last_seen)::INTEGER AS days_absent
FROM dim_product JOIN seen USING (product_id) ANTI JOIN staging USING (product_id)
WHERE is_current = 1 AND DATE '2024-01-31' - last_seen > 30
"""

INTERVAL_FIXES = """
WITH ended AS (
    SELECT *, coalesce(valid_to, DATE '9999-12-31') AS last_day FROM dim_product
), possible_ends AS (
    SELECT product_id, unnest([last_day, valid_from - 1]) AS day FROM ended
), winners AS (
    SELECT product_key, day FROM possible_ends JOIN ended USING (product_id)
    WHERE day BETWEEN valid_from AND last_day
    QUALIFY row_number() OVER (PARTITION BY product_id, day
                               ORDER BY valid_from DESC, product_key DESC) = 1
)
FROM (SELECT product_key, product_id, valid_from, valid_to AS old_valid_to,
             nullif(coalesce(last_won, least(valid_from, last_day)),
                    DATE '9999-12-31') AS new_valid_to,
             is_current AS old_is_current,
             (new_valid_to IS NULL OR is_current IS NOT DISTINCT FROM 1
              AND bool_and(valid_to IS NOT NULL) OVER (PARTITION BY product_id)
             )::SMALLINT AS new_is_current
      FROM ended LEFT JOIN (SELECT product_key, max(day) AS last_won FROM winners GROUP BY ALL)
                 USING (product_key))
WHERE old_valid_to IS DISTINCT FROM new_valid_to OR old_is_current IS DISTINCT FROM new_is_current
"""

ROLLED_BACK_DIMENSION = """
WITH remaining AS (
    FROM dim_product WHERE created_at IS NULL OR created_at < TIMESTAMP '2024-01-24'
), marked AS (
    SELECT *, product_key IN (
        SELECT max(product_key) FROM remaining
        WHERE is_current = 0 AND updated_at >= TIMESTAMP '2024-01-24'
          AND product_id NOT IN (SELECT product_id FROM remaining WHERE is_current = 1)
        GROUP BY product_id) AS reopened
    FROM remaining
)
SELECT product_key, product_id, name, category, base_price, valid_from,
       if(reopened, NULL, valid_to) AS valid_to,
       if(reopened, 1::SMALLINT, is_current) AS is_current, reopened,
       (SELECT count(*) FROM fact_sales AS f
        WHERE f.product_key = marked.product_key AND loaded_at < TIMESTAMP '2024-01-24')
           AS fact_count
FROM marked
"""
