"""DuckDB SQL for the cleaning and consolidation jobs' expected output, excluding run timestamps."""

from pricehouse.sql_parts import (
    LOCAL_PRICE,
    clean_extras_sql,
    clean_products_sql,
    local_rates_sql,
)

CLEAN_PRODUCTS = clean_products_sql()


def _cleaning_effects_sql(feed: str, measure_col: str, *string_cols: str) -> str:
    null_string_count = " + ".join(f"({name} IS NULL)::INTEGER" for name in string_cols)
    return f"""
    SELECT '{feed}' AS feed, (SELECT count(*) FROM {feed}) AS rows_in,
           (SELECT count(*) FROM {feed}) - count(*) AS duplicates_removed,
           count(*) FILTER (is_empty) AS empty_removed,
           count(*) FILTER (NOT is_empty) AS rows_out,
           count(*) FILTER (NOT is_empty AND number IS NULL) AS numbers_filled,
           coalesce(sum({null_string_count}) FILTER (NOT is_empty), 0)::BIGINT AS texts_filled
    FROM (SELECT *, number IS NULL AND price_date IS NULL
                    AND {null_string_count} = {len(string_cols)} AS is_empty
          FROM (SELECT DISTINCT nullif({measure_col}, 'NaN') AS number, price_date, {", ".join(string_cols)}
                FROM {feed}))
    """


CLEANING_EFFECTS = f"""
{_cleaning_effects_sql("products", "price_usd", "product_id", "name", "category")}
UNION ALL {_cleaning_effects_sql("fx_rates", "fx_rate", "base_currency", "quote_currency")}
UNION ALL {_cleaning_effects_sql("extras", "volume", "product_id", "rating")}
"""

CONSOLIDATED_PRICES = f"""
SELECT product_id, name, category, price_usd, fx_rate, {LOCAL_PRICE} AS price_local,
       'ARS' AS local_currency, price_date, rating, volume, '1.0' AS job_version
FROM ({clean_products_sql()})
LEFT JOIN ({local_rates_sql("ARS")}) USING (price_date)
LEFT JOIN ({clean_extras_sql()}) USING (product_id, price_date)
"""


def _last_week_sql(feed: str) -> str:
    return f"(FROM {feed} WHERE price_date BETWEEN DATE '2024-04-24' AND DATE '2024-04-30')"


CONSOLIDATED_WEEK = f"""
SELECT product_id, name, category, price_usd, fx_rate, {LOCAL_PRICE} AS price_local,
       'ARS' AS local_currency, q.price_date, rating, volume, e.price_date AS price_date_extra,
       '1.0' AS job_version
FROM ({clean_products_sql(_last_week_sql("products"))}) AS q
LEFT JOIN ({local_rates_sql("ARS", _last_week_sql("fx_rates"))}) AS r ON r.price_date = q.price_date
LEFT JOIN ({clean_extras_sql(_last_week_sql("extras"))}) AS e USING (product_id)
"""

FALLBACK_PRICES = f"""
SELECT product_id, name, category, price_usd, fx_rate, {LOCAL_PRICE} AS price_local,
       'XXX' AS local_currency, price_date
FROM ({clean_products_sql()}) LEFT JOIN ({local_rates_sql("XXX")}) USING (price_date)
"""

PRICE_SUMMARY = f"""
SELECT count(*) AS row_count, 12 AS column_count,
       min(price_usd) AS usd_min, max(price_usd) AS usd_max,
       avg(price_usd) AS usd_mean, median(price_usd) AS usd_median,
       min(price_local) AS local_min, max(price_local) AS local_max,
       avg(price_local) AS local_mean, median(price_local) AS local_median
FROM ({CONSOLIDATED_PRICES})
"""

RUN_METRICS = f"""
WITH raw AS (
    SELECT price_date, count(*) FILTER (feed = 1) AS product_rows,
           count(*) FILTER (feed = 2) AS fx_rows, count(*) FILTER (feed = 3) AS extras_rows,
           count(DISTINCT feed) = 3 AS ok
    FROM (SELECT 1 AS feed, price_date FROM products UNION ALL
          SELECT 2, price_date FROM fx_rates UNION ALL SELECT 3, price_date FROM extras)
    WHERE price_date IS NOT NULL GROUP BY price_date
), joined AS (
    SELECT price_date, count(*) AS pairs, count(rating) AS matched
    FROM ({CONSOLIDATED_PRICES}) GROUP BY price_date
)
SELECT price_date AS run_date, CASE WHEN ok THEN 'ok' ELSE 'failed' END AS status,
       product_rows, fx_rows, extras_rows, CASE WHEN ok THEN pairs END AS consolidated_rows,
       CASE WHEN ok THEN matched END AS rows_with_extras
FROM raw LEFT JOIN joined USING (price_date)
"""
