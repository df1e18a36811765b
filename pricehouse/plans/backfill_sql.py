"""DuckDB reference queries that replay the backfills day by day, omitting new surrogate keys."""

from pricehouse.plans.staging_sql import STAGED_ROWS
from pricehouse.sql_parts import (
    CURRENT_VERSIONS,
    DATE_KEY,
    FACT_DATE,
    PRODUCT_FITS,
    differs,
    stored,
    valid_on_sql,
)


def _opened_versions_ctes(observations_sql: str, current_versions_sql: str) -> str:
    """Build CTEs ending in ``opened``, the new SCD2 versions created by the observations."""
    return f"""
    WITH RECURSIVE current AS ({current_versions_sql}), days AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY price_date) AS step
        FROM (FROM ({observations_sql})
              QUALIFY row_number() OVER (
                  PARTITION BY product_id, price_date
                  ORDER BY loaded_at DESC, price_usd DESC, name DESC, category DESC) = 1)
    ), walk AS (
        SELECT product_id, 0::BIGINT AS step, product_key IS NULL AS is_new, false AS opens,
               name, category, base_price
        FROM (SELECT DISTINCT product_id FROM days) LEFT JOIN current USING (product_id)
        UNION ALL
        SELECT d.product_id, d.step, false, w.is_new OR coalesce({differs("d", "w")}, false) AS due,
               if(due, d.name, w.name), if(due, d.category, w.category),
               if(due, d.price_usd, w.base_price)
        FROM walk AS w JOIN days AS d ON d.product_id = w.product_id AND d.step = w.step + 1
    ), opened AS (
        SELECT product_id, days.name, days.category, price_usd AS base_price,
               price_date AS valid_from, lead(price_date) OVER next - 1 AS valid_to,
               (lead(price_date) OVER next IS NULL)::SMALLINT AS is_current
        FROM walk JOIN days USING (product_id, step) WHERE opens
        WINDOW next AS (PARTITION BY product_id ORDER BY step)
    )
    """


_NEW_QUOTES = f"""
FROM (SELECT coalesce(p.product_id, 'N/A') AS product_id, coalesce(p.name, 'N/A') AS name,
             coalesce(p.category, 'N/A') AS category,
             coalesce({stored("p.price_usd", 4)}, 0) AS price_usd, price_date, loaded_at
      FROM (FROM products WHERE price_date IS NOT NULL AND {PRODUCT_FITS}) AS p) AS q
WHERE NOT EXISTS (FROM dim_product AS d
                  WHERE d.product_id = q.product_id AND d.valid_from >= q.price_date)
"""

_EXTENDED_DIMENSION_CTES = f"""
{_opened_versions_ctes(_NEW_QUOTES, CURRENT_VERSIONS)}, closings AS (
    SELECT product_key, min(opened.valid_from) - 1 AS last_day
    FROM current JOIN opened USING (product_id) GROUP BY product_key
), extended AS MATERIALIZED (
    SELECT product_key, product_id, name, category, base_price, valid_from,
           coalesce(last_day, valid_to) AS valid_to,
           if(last_day IS NULL, is_current, 0::SMALLINT) AS is_current
    FROM dim_product LEFT JOIN closings USING (product_key)
    UNION ALL BY NAME FROM opened
)
"""

EXTENDED_DIMENSION = (
    f"{_EXTENDED_DIMENSION_CTES} SELECT * EXCLUDE (product_key) FROM extended"
)

BACKFILLED_FACTS = f"""
{_EXTENDED_DIMENSION_CTES}, staged AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM ({STAGED_ROWS}))
SELECT product_id, valid_from, base_price, {DATE_KEY} AS date_key, price_usd, fx_rate, price_local,
       volume, local_currency, rating, job_version
FROM staged JOIN extended AS v USING (product_id) WHERE {valid_on_sql("price_date", "v")}
QUALIFY row_number() OVER (PARTITION BY line ORDER BY valid_from DESC, product_key DESC) = 1
"""

_OBSERVATIONS = f"""
SELECT product_id, coalesce(o.name, 'N/A') AS name, coalesce(o.category, 'N/A') AS category,
       price_usd, price_date, loaded_at
FROM (SELECT product_id, name, category, price_usd, {FACT_DATE} AS price_date, loaded_at
      FROM fact_sales JOIN dim_product USING (product_key)
      UNION ALL
      SELECT product_id, name, category, {stored("price_usd", 4)}, price_date, loaded_at
      FROM products WHERE {PRODUCT_FITS}) AS o
WHERE product_id IS NOT NULL AND price_date IS NOT NULL AND price_usd IS NOT NULL
"""

REBUILT_DIMENSION = f"{_opened_versions_ctes(_OBSERVATIONS, 'FROM dim_product WHERE false')} FROM opened"
