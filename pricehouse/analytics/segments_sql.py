"""DuckDB reference query for the product clustering features."""

from pricehouse.analytics.price_series_sql import CLOSE_RATIOS

PRICE_BEHAVIOUR = f"""
SELECT product_id, geomean(price_usd) AS price_level, median(abs(ln(ratio))) AS typical_move,
       avg((ratio <> 1)::INTEGER) AS change_share
FROM ({CLOSE_RATIOS}) GROUP BY product_id HAVING count(*) >= 10
"""
