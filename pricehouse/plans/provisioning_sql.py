"""DuckDB SQL for the expected contents of a provisioned warehouse."""

from pricehouse.plans.dimensional_sql import APPENDED_FACTS, MERGED_DIMENSION
from pricehouse.sql_parts import FACT_DATE, fits_decimal_sql, short, stored


def _landed_rows_sql(
    feed: str, measure_col: str, scale: int, **max_lengths: int
) -> str:
    return f"""
    SELECT '{feed}', price_date, {stored(measure_col, scale)}::DECIMAL(38, 6), NULL FROM {feed}
    WHERE {short(**max_lengths)} AND {fits_decimal_sql(measure_col, scale)}
    """


MONTHLY_TABLE_TOTALS = f"""
SELECT table_name, coalesce(strftime(day, '%Y%m')::INTEGER, 0) AS month, count(*) AS row_count,
       sum(value)::DECIMAL(38, 6) AS value_sum,
       CASE WHEN table_name = 'dim_product' THEN count(*) FILTER (flag = 1) END AS current_rows
FROM ({_landed_rows_sql("products", "price_usd", 4, product_id=50, name=200, category=100)}
      UNION ALL {_landed_rows_sql("fx_rates", "fx_rate", 6, base_currency=10, quote_currency=10)}
      UNION ALL {_landed_rows_sql("extras", "volume", 2, product_id=50, rating=10)}
      UNION ALL SELECT 'staging', price_date, price_usd, NULL FROM staging
      UNION ALL SELECT 'dim_product', valid_from, base_price, is_current FROM ({MERGED_DIMENSION})
      UNION ALL SELECT 'fact_sales', {FACT_DATE}, price_usd, NULL FROM fact_sales
      UNION ALL SELECT 'fact_sales', {FACT_DATE}, price_usd, NULL FROM ({APPENDED_FACTS})
) AS rows(table_name, day, value, flag)
GROUP BY 1, 2
"""
