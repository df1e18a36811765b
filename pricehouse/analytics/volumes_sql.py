"""DuckDB reference query for the product-days that need a volume prediction."""

DAYS_TO_PREDICT = """
SELECT product_id, price_date, if(actual_volume IS NULL, 'missing', 'holdout') AS kind,
       actual_volume
FROM (SELECT product_id, price_date,
             last(volume ORDER BY loaded_at, volume) FILTER (nullif(volume, 'NaN') > 0)
                 AS actual_volume
      FROM extras WHERE product_id IS NOT NULL AND price_date IS NOT NULL GROUP BY ALL)
WHERE actual_volume IS NULL OR price_date >= DATE '2024-04-01'
"""
