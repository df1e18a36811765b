"""DuckDB reference queries for the feed health reports."""

from pricehouse.sql_parts import DAILY_CLOSES, VALID_QUOTES

LATEST_QUOTES = """
SELECT row_number() OVER (ORDER BY price_date DESC NULLS LAST, product_id NULLS LAST,
                                   name NULLS LAST, price_usd NULLS LAST)::INTEGER AS position, *
FROM (SELECT product_id, name, nullif(price_usd, 'NaN') AS price_usd, price_date FROM products)
QUALIFY position <= 10
"""

FEED_COVERAGE = """
SELECT feed, count(*) AS row_count, count(DISTINCT price_date) AS day_count,
       coalesce(row_count // nullif(day_count, 0), 0) AS rows_per_day,
       min(price_date) AS first_date, max(price_date) AS last_date,
       last_date - first_date + 1 - day_count AS missing_days
FROM (SELECT 'products' AS feed, price_date FROM products
      UNION ALL SELECT 'fx_rates', price_date FROM fx_rates
      UNION ALL SELECT 'extras', price_date FROM extras)
GROUP BY feed
"""

CATEGORY_PRICES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INTEGER AS position, category,
       count(*) AS row_count, count(price) AS priced_rows, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS mean_price, median(price) AS median_price
FROM (SELECT category, nullif(price_usd, 'NaN') AS price FROM products)
WHERE category IS NOT NULL GROUP BY category
"""

QUOTE_GAPS = f"""
WITH runs AS (
    SELECT product_id, price_date + 1 AS gap_start,
           lead(price_date) OVER (PARTITION BY product_id ORDER BY price_date) - 1 AS gap_end
    FROM (SELECT DISTINCT product_id, price_date FROM ({VALID_QUOTES}))
), missing AS (
    SELECT *, gap_start + unnest(range(gap_end - gap_start + 1))::INTEGER AS day FROM runs
)
SELECT product_id, gap_start, gap_end, count(*)::INTEGER AS missing_days,
       (count(*) FILTER (isodow(day) <= 5))::INTEGER AS missing_weekdays
FROM missing GROUP BY ALL HAVING missing_weekdays > 0
"""

STALE_PRICES = f"""
SELECT product_id, price_usd, min(price_date) AS first_date, max(price_date) AS last_date,
       count(*) AS close_count, max(price_date) = max(final_date) AS is_ongoing
FROM (SELECT *, max(price_date) OVER (PARTITION BY product_id) AS final_date,
             row_number() OVER (PARTITION BY product_id ORDER BY price_date)
             - row_number() OVER (PARTITION BY product_id, price_usd ORDER BY price_date) AS run
      FROM ({DAILY_CLOSES}))
GROUP BY product_id, price_usd, run HAVING count(*) >= 5
"""

LATE_ARRIVALS = """
WITH arrivals AS (
    SELECT *, loaded_at::DATE - price_date AS delay,
           100 * count(*) OVER (PARTITION BY feed, price_date ORDER BY loaded_at)
               >= 95 * count(*) OVER (PARTITION BY feed, price_date) AS nearly_complete
    FROM (SELECT 'products' AS feed, price_date, loaded_at FROM products
          UNION ALL SELECT 'fx_rates', price_date, loaded_at FROM fx_rates
          UNION ALL SELECT 'extras', price_date, loaded_at FROM extras)
    WHERE price_date IS NOT NULL
)
SELECT feed, price_date, count(*) AS row_count, count(*) FILTER (delay > 1) AS late_rows,
       max(delay)::INTEGER AS max_delay_days, min(loaded_at) AS first_loaded_at,
       min(loaded_at) FILTER (nearly_complete) AS complete_95_at, max(loaded_at) AS last_loaded_at
FROM arrivals GROUP BY ALL
"""

PRICE_OUTLIERS = """
WITH centred AS (
    SELECT *, median(price_usd) OVER product AS median_price FROM products
    WHERE product_id IS NOT NULL AND nullif(price_usd, 'NaN') > 0
    WINDOW product AS (PARTITION BY product_id) QUALIFY count(*) OVER product >= 5
)
SELECT product_id, price_date, loaded_at, price_usd, median_price,
       0.6745 * (price_usd - median_price) / greatest(
           median(abs(price_usd - median_price)) OVER (PARTITION BY product_id),
           0.01 * median_price) AS score
FROM centred QUALIFY abs(score) > 3.5
"""
