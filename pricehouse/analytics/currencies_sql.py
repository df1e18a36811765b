"""DuckDB reference queries for the currency reports."""

from pricehouse.analytics.price_series_sql import DAILY_MOVES
from pricehouse.sql_parts import USD_RATES, PAIR_RATES, RATE_ENTRIES

SOURCE_RECONCILIATION = f"""
WITH polled AS (
    SELECT day AS price_date, code AS currency, median(value) AS polled_rate, count(*) AS polls
    FROM ({RATE_ENTRIES}) WHERE feed = 'fx_rates' AND value > 0 GROUP BY day, code
)
SELECT price_date, currency,
       CASE WHEN polls IS NULL THEN 'feed_only' WHEN fx_rate IS NULL THEN 'polled_only'
            WHEN abs(polled_rate - fx_rate) > 0.01 * fx_rate THEN 'differs'
            ELSE 'agrees' END AS status,
       fx_rate AS feed_rate, polled_rate, coalesce(polls, 0) AS poll_count
FROM polled FULL JOIN ({USD_RATES}) USING (price_date, currency)
WHERE price_date IN (SELECT price_date FROM polled)
"""

CROSS_RATE_CHECKS = f"""
WITH legs AS ({USD_RATES})
SELECT c.price_date, base_currency, quote_currency, c.fx_rate AS quoted_rate,
       q.fx_rate / b.fx_rate AS implied_rate, quoted_rate / implied_rate AS ratio,
       CASE WHEN implied_rate IS NULL THEN 'unchecked'
            WHEN ratio < 0.99 OR ratio > 1.01 THEN 'mispriced' ELSE 'consistent' END AS status
FROM ({PAIR_RATES}) AS c
LEFT JOIN legs AS b ON b.price_date = c.price_date AND b.currency = base_currency
LEFT JOIN legs AS q ON q.price_date = c.price_date AND q.currency = quote_currency
WHERE 'USD' NOT IN (base_currency, quote_currency)
"""

CONVERSION_ROUTES = f"""
WITH RECURSIVE quoted AS (
    SELECT price_date, base_currency AS origin, quote_currency AS currency, fx_rate AS rate
    FROM ({PAIR_RATES})
), steps AS MATERIALIZED (
    FROM quoted UNION ALL
    FROM (SELECT price_date, currency AS origin, origin AS currency, 1 / rate FROM quoted)
    ANTI JOIN quoted USING (price_date, origin, currency)
), routes (price_date, currency, hops, via, usd_rate) USING KEY (price_date, currency) AS (
    SELECT DISTINCT price_date, 'USD', 0, NULL::VARCHAR, 1::DOUBLE FROM steps
    UNION ALL
    SELECT s.price_date, s.currency, min(r.hops) + 1, min(origin),
           arg_min(r.usd_rate * rate, origin)
    FROM routes AS r JOIN steps AS s ON s.price_date = r.price_date AND origin = r.currency
    ANTI JOIN recurring.routes AS known
        ON known.price_date = s.price_date AND known.currency = s.currency
    GROUP BY s.price_date, s.currency
)
FROM (SELECT DISTINCT price_date, currency FROM steps WHERE currency <> 'USD')
LEFT JOIN routes USING (price_date, currency)
"""

_CURRENCY_RETURNS = f"""
WITH rates AS MATERIALIZED ({USD_RATES})
SELECT r.currency, r.price_date, ln(r.fx_rate / p.fx_rate) AS move
FROM rates AS r JOIN rates AS p ON p.currency = r.currency AND p.price_date = r.price_date - 1
"""

CURRENCY_CORRELATIONS = f"""
WITH moves AS MATERIALIZED ({_CURRENCY_RETURNS})
SELECT a.currency AS currency_a, b.currency AS currency_b, count(*) AS day_count,
       corr(a.move, b.move) AS correlation
FROM moves AS a JOIN moves AS b USING (price_date) WHERE a.currency < b.currency
GROUP BY ALL HAVING count(*) >= 30 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
"""

CURRENCY_BLOCS = f"""
WITH RECURSIVE strong AS MATERIALIZED (
    FROM ({CURRENCY_CORRELATIONS}) WHERE correlation >= 0.9
), links AS (
    SELECT currency_a AS a, currency_b AS b FROM strong
    UNION ALL SELECT currency_b, currency_a FROM strong
), reach AS (
    SELECT DISTINCT currency, currency AS member FROM ({USD_RATES})
    UNION SELECT currency, b FROM reach JOIN links ON a = member
)
SELECT currency, min(member) AS bloc, count(*) AS bloc_size,
       (SELECT count(*) FROM links WHERE a = currency) AS link_count
FROM reach GROUP BY currency
"""

CURRENCY_EXPOSURES = f"""
WITH pairs AS (
    SELECT product_id, currency, count(*) AS day_count, corr(ln(price_ratio), move) AS correlation,
           regr_slope(ln(price_ratio), move) AS beta
    FROM ({DAILY_MOVES}) JOIN ({_CURRENCY_RETURNS}) USING (price_date) GROUP BY ALL
    HAVING count(*) >= 20 AND min(price_ratio) < max(price_ratio) AND min(move) < max(move)
)
FROM (FROM pairs
      QUALIFY abs(correlation) >= max(abs(correlation)) OVER (PARTITION BY product_id) - 1e-9)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY currency) = 1
"""
