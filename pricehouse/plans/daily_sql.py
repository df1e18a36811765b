"""DuckDB reference queries that replay the daily loads in order, omitting new surrogate keys."""

from pricehouse.plans.extraction_sql import PRICE_FROM_RATE
from pricehouse.sql_parts import (
    CURRENT_VERSIONS,
    DATE_KEY,
    LOCAL_PRICE,
    PAIRED_ENTRIES,
    PRODUCT_FITS,
    RATE_ENTRIES,
    differs,
    fits_decimal_sql,
    rating_as_of_sql,
    round_sql,
    short,
    stored,
)


def loaded_facts_sql(day_predicate: str = "true", paired: bool = False) -> str:
    """Build SQL for the facts from loading, in order, each complete day matching ``day_predicate``.

    The predicate filters on ``day``. Extras are joined to products only for ``paired`` payloads.
    """
    rating_sql = rating_as_of_sql("'CURR_' || code", "day") if paired else "NULL"
    return f"""
    WITH RECURSIVE latest AS MATERIALIZED (
        FROM ({PAIRED_ENTRIES if paired else RATE_ENTRIES}) WHERE {day_predicate}
        QUALIFY row_number() OVER (PARTITION BY day, feed, code
                                   ORDER BY fetched_at DESC, payload_id DESC) = 1
    ), priced AS (
        SELECT 'CURR_' || code AS product_id, 'Moneda ' || code AS name, 'Forex' AS category,
               {PRICE_FROM_RATE} AS price_usd, coalesce(rate, 1) AS fx_rate, day AS price_date,
               volume, rating
        FROM latest
        LEFT JOIN (SELECT day, code, {round_sql("value * 1000000", 2)} AS volume,
                          coalesce({rating_sql}, 'N/A') AS rating
                   FROM latest WHERE feed = 'extras' AND {paired}) USING (day, code)
        LEFT JOIN (SELECT day, {round_sql("value", 4)} AS rate FROM latest
                   WHERE feed = 'fx_rates' AND code = 'ARS') USING (day)
        WHERE feed = 'products'
          AND day IN (SELECT day FROM latest GROUP BY day HAVING count(DISTINCT feed) = 3)
    ), staged AS MATERIALIZED (
        SELECT * REPLACE ({stored("price_usd", 4)} AS price_usd, {stored("fx_rate", 6)} AS fx_rate,
                          {stored("price_local", 2)} AS price_local,
                          {stored("volume", 2)} AS volume),
               row_number() OVER (PARTITION BY product_id ORDER BY price_date) AS step
        FROM (FROM (SELECT *, {LOCAL_PRICE} AS price_local FROM priced)
              WHERE {PRODUCT_FITS} AND {fits_decimal_sql("fx_rate", 6)} AND {fits_decimal_sql("price_local", 2)}
                AND {fits_decimal_sql("volume", 2)} AND {short(rating=10)})
    ), walk AS (
        SELECT product_id, 0::BIGINT AS step, '' AS action,
               {{'name': name, 'category': category, 'base_price': base_price,
                 'valid_from': valid_from}} AS version
        FROM (SELECT DISTINCT product_id FROM staged)
        LEFT JOIN ({CURRENT_VERSIONS}) USING (product_id)
        UNION ALL
        SELECT s.product_id, s.step,
               CASE WHEN w.version.valid_from IS NULL THEN 'new'
                    WHEN {differs("s", "w.version")} THEN 'changed' ELSE 'kept' END AS taken,
               CASE WHEN taken = 'kept' THEN w.version
                    ELSE {{'name': s.name, 'category': s.category, 'base_price': s.price_usd,
                           'valid_from': s.price_date}} END
        FROM walk AS w JOIN staged AS s ON s.product_id = w.product_id AND s.step = w.step + 1
    )
    SELECT product_id, {DATE_KEY} AS date_key, action, version.valid_from,
           min(price_date - 1) FILTER (action <> 'kept') OVER later AS valid_to,
           version.base_price, price_usd, fx_rate, price_local, volume, rating
    FROM walk JOIN staged USING (product_id, step)
    WINDOW later AS (PARTITION BY product_id ORDER BY step
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    """


ONE_DAY_FACTS = f"""
SELECT product_id, action, valid_from, base_price, date_key, price_usd, fx_rate, price_local
FROM ({loaded_facts_sql("day = DATE '2024-02-01'")})
"""

DATABASE_STAGING = f"""
SELECT product_id, 'Moneda ' || product_id[6:] AS name, price_usd, fx_rate, price_local,
       'ARS' AS local_currency, 'Forex' AS category, rating, volume,
       DATE '2024-02-01' AS price_date, '1.0' AS job_version, action
FROM ({loaded_facts_sql("day = DATE '2024-02-01'", paired=True)})
"""
