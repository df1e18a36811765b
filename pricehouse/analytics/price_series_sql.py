"""DuckDB reference queries for the price series reports."""

from pricehouse.sql_parts import CURRENT_VERSIONS, DAILY_CLOSES, VALID_QUOTES

CLOSE_RATIOS = f"""
SELECT *, price_usd / lag(price_usd) OVER (PARTITION BY product_id ORDER BY price_date) AS ratio
FROM ({DAILY_CLOSES})
"""

DAILY_MOVES = f"""
WITH closes AS MATERIALIZED ({DAILY_CLOSES})
SELECT c.product_id, c.price_date, p.price_usd AS previous_price, c.price_usd AS close_price,
       c.price_usd / p.price_usd AS price_ratio
FROM closes AS c JOIN closes AS p ON p.product_id = c.product_id AND p.price_date = c.price_date - 1
"""

WEEKLY_BARS = f"""
SELECT product_id, date_trunc('week', price_date)::DATE AS week_start,
       first(price_usd ORDER BY price_date, loaded_at, price_usd) AS open_price,
       max(price_usd) AS high_price, min(price_usd) AS low_price,
       last(price_usd ORDER BY price_date, loaded_at, price_usd) AS close_price,
       count(*) AS quote_count, count(DISTINCT price_date) AS day_count
FROM ({VALID_QUOTES}) GROUP BY ALL
"""

PRICE_CALENDAR = f"""
WITH closes AS MATERIALIZED ({DAILY_CLOSES}), calendar AS (
    SELECT product_id,
           unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS day
    FROM closes GROUP BY product_id
)
SELECT c.product_id, day AS price_date, price_usd, c.price_date AS source_date,
       (day - c.price_date)::INTEGER AS age_days
FROM calendar ASOF JOIN closes AS c ON calendar.product_id = c.product_id AND day >= c.price_date
"""

ROLLING_STATISTICS = f"""
SELECT product_id, price_date, price_usd AS close_price, ratio AS price_ratio,
       avg(price_usd) OVER week AS mean_7d, stddev_samp(ln(ratio)) OVER month AS volatility_30d,
       count(ratio) OVER month AS ratio_count
FROM ({CLOSE_RATIOS})
WINDOW week AS (PARTITION BY product_id ORDER BY price_date RANGE INTERVAL 6 DAYS PRECEDING),
       month AS (PARTITION BY product_id ORDER BY price_date RANGE INTERVAL 29 DAYS PRECEDING)
"""

TOP_MOVERS = f"""
WITH moves AS MATERIALIZED ({DAILY_MOVES}), ranked AS (
    SELECT *, 'up' AS direction,
           row_number() OVER (PARTITION BY price_date
                              ORDER BY price_ratio DESC, product_id) AS place
    FROM moves WHERE price_ratio > 1
    UNION ALL
    SELECT *, 'down', row_number() OVER (PARTITION BY price_date ORDER BY price_ratio, product_id)
    FROM moves WHERE price_ratio < 1
)
SELECT price_date, direction, place::INTEGER AS position, product_id, previous_price, close_price,
       price_ratio
FROM ranked WHERE place <= 10
"""

DRAWDOWNS = f"""
WITH closes AS MATERIALIZED (
    SELECT *, max(price_usd) OVER (PARTITION BY product_id ORDER BY price_date) AS peak
    FROM ({DAILY_CLOSES})
), troughs AS (
    FROM closes
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY price_usd / peak, price_date) = 1
)
SELECT product_id, price_usd / peak AS trough_ratio, peak AS peak_price,
       (SELECT min(c.price_date) FROM closes AS c
        WHERE c.product_id = t.product_id AND c.price_usd = t.peak) AS peak_date,
       price_date AS trough_date,
       (SELECT min(c.price_date) FROM closes AS c
        WHERE c.product_id = t.product_id AND c.price_date > t.price_date
          AND c.price_usd >= t.peak AND t.price_usd < t.peak) AS recovery_date
FROM troughs AS t
"""

CATEGORY_INDEX = f"""
SELECT *, 100 * product(day_factor) OVER (PARTITION BY category ORDER BY price_date) AS index_value
FROM (SELECT coalesce(v.category, 'N/A') AS category, price_date, count(*) AS product_count,
             geomean(price_ratio) AS day_factor
      FROM ({DAILY_MOVES}) LEFT JOIN ({CURRENT_VERSIONS}) AS v USING (product_id) GROUP BY 1, 2)
"""

SMOOTHED_VOLATILITY = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT product_id, price_date, ln(ratio) * ln(ratio) AS squared,
           row_number() OVER (PARTITION BY product_id ORDER BY price_date) AS step
    FROM ({CLOSE_RATIOS}) WHERE ratio IS NOT NULL
), walk AS (
    SELECT product_id, price_date, step, squared AS smoothed FROM moves WHERE step = 1
    UNION ALL
    SELECT m.product_id, m.price_date, m.step, 0.94 * smoothed + 0.06 * squared
    FROM walk AS w JOIN moves AS m ON m.product_id = w.product_id AND m.step = w.step + 1
)
SELECT product_id, price_date, sqrt(smoothed) AS volatility, step AS return_count FROM walk
"""

PRICE_TRENDS = f"""
SELECT product_id, count(*) AS close_count, exp(regr_slope(ln(price_usd), x)) AS daily_growth,
       max(price_date) + 7 AS forecast_date, exp(regr_intercept(ln(price_usd), x)) AS forecast_price
FROM (SELECT *, price_date - max(price_date) OVER (PARTITION BY product_id) - 7 AS x
      FROM ({DAILY_CLOSES}))
GROUP BY product_id HAVING count(*) >= 5
"""
