"""DuckDB reference query for price change events, using a recursive CTE over the ordered ticks."""

from pricehouse.sql_parts import VALID_QUOTES, stored

PRICE_CHANGE_EVENTS = f"""
WITH RECURSIVE ticks AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY loaded_at, price_date, price) AS step
    FROM (SELECT product_id, loaded_at, price_date, {stored("price_usd", 4)} AS price
          FROM ({VALID_QUOTES}) WHERE price_usd < 1e14
          QUALIFY price_date = max(price_date) OVER (PARTITION BY product_id
                                                     ORDER BY loaded_at, price_date))
), walk AS (
    SELECT product_id, step, true AS is_event, price AS announced FROM ticks WHERE step = 1
    UNION ALL
    SELECT t.product_id, t.step, abs(price - announced) > 0.01 AS due, if(due, price, announced)
    FROM walk AS w JOIN ticks AS t ON t.product_id = w.product_id AND t.step = w.step + 1
)
SELECT product_id, row_number() OVER w AS event_number, price_date, loaded_at,
       lag(price) OVER w AS old_price, price AS new_price
FROM walk JOIN ticks USING (product_id, step) WHERE is_event
WINDOW w AS (PARTITION BY product_id ORDER BY step)
"""
