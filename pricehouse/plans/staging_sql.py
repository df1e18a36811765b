"""DuckDB SQL for the landing and staging jobs' expected output, excluding run timestamps."""

from pricehouse.plans.transform_sql import CONSOLIDATED_PRICES
from pricehouse.sql_parts import PRODUCT_FITS, fits_decimal_sql, short, stored


def _landing_totals_sql(
    feed: str, measure_col: str, scale: int, **max_lengths: int
) -> str:
    return f"""
    SELECT '{feed}' AS feed, loaded_at::DATE AS load_date, count(*) AS rows_read,
           count(*) FILTER (lands) AS rows_landed, count(*) FILTER (NOT lands) AS rows_rejected,
           (sum({stored(measure_col, scale)}) FILTER (lands))::DECIMAL(38, 6) AS value_sum
    FROM (SELECT *, {short(**max_lengths)} AND {fits_decimal_sql(measure_col, scale)} AS lands FROM {feed})
    GROUP BY load_date
    """


LANDING_TOTALS = f"""
{_landing_totals_sql("products", "price_usd", 4, product_id=50, name=200, category=100)}
UNION ALL {_landing_totals_sql("fx_rates", "fx_rate", 6, base_currency=10, quote_currency=10)}
UNION ALL {_landing_totals_sql("extras", "volume", 2, product_id=50, rating=10)}
"""

STAGING_REJECTIONS = f"""
SELECT CASE WHEN length(product_id) > 50 THEN 'product_id_too_long'
            WHEN length(name) > 200 THEN 'name_too_long'
            WHEN NOT {fits_decimal_sql("price_usd", 4)} THEN 'price_usd_out_of_range'
            WHEN NOT {fits_decimal_sql("fx_rate", 6)} THEN 'fx_rate_out_of_range'
            WHEN NOT {fits_decimal_sql("price_local", 2)} THEN 'price_local_out_of_range'
            WHEN length(category) > 100 THEN 'category_too_long'
            WHEN length(rating) > 10 THEN 'rating_too_long'
            WHEN NOT {fits_decimal_sql("volume", 2)} THEN 'volume_out_of_range' END AS reason,
       count(*) AS row_count, count(DISTINCT product_id) AS product_count,
       min(price_date) AS first_date, max(price_date) AS last_date
FROM ({CONSOLIDATED_PRICES}) GROUP BY reason HAVING reason IS NOT NULL
"""

STAGED_ROWS = f"""
SELECT product_id, name, {stored("c.price_usd", 4)} AS price_usd,
       {stored("c.fx_rate", 6)} AS fx_rate, {stored("c.price_local", 2)} AS price_local,
       local_currency, category, rating, {stored("c.volume", 2)} AS volume, price_date, job_version
FROM (FROM ({CONSOLIDATED_PRICES})
      WHERE {PRODUCT_FITS} AND {short(rating=10)}
        AND {fits_decimal_sql("fx_rate", 6)} AND {fits_decimal_sql("price_local", 2)} AND {fits_decimal_sql("volume", 2)}) AS c
"""
