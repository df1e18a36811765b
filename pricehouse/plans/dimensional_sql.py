"""DuckDB SQL for the dimensional jobs' expected output, excluding new keys and run timestamps."""

from pricehouse.sql_parts import CURRENT_VERSIONS, DATE_KEY, differs

_NULL_MISMATCH = """
(s.name IS NULL) <> (c.name IS NULL) OR (s.category IS NULL) <> (c.category IS NULL)
OR (s.price_usd IS NULL) <> (c.base_price IS NULL)
"""


def _merge_ctes(extra_change_condition: str = "false") -> str:
    """Build the CTEs for an SCD Type 2 merge. New versions get negative placeholder keys."""
    return f"""
    WITH current AS ({CURRENT_VERSIONS}), due AS (
        SELECT product_id, count(DISTINCT (s.name, s.category, s.price_usd)) AS states
        FROM staging AS s LEFT JOIN current AS c USING (product_id)
        WHERE product_id IS NOT NULL GROUP BY product_id
        HAVING bool_or(c.product_key IS NULL OR {differs("s", "c")} OR {extra_change_condition})
    ), opened AS MATERIALIZED (
        SELECT -row_number() OVER () AS product_key, *, DATE '2024-01-31' AS valid_from,
               NULL::DATE AS valid_to, 1::SMALLINT AS is_current
        FROM (SELECT DISTINCT product_id, name, category, price_usd AS base_price
              FROM staging JOIN due USING (product_id) WHERE states = 1)
    ), closed AS (
        SELECT * EXCLUDE (created_at, updated_at)
               REPLACE (DATE '2024-01-30' AS valid_to, 0::SMALLINT AS is_current)
        FROM current SEMI JOIN opened USING (product_id)
    ), merged AS (
        SELECT * EXCLUDE (created_at, updated_at)
        FROM dim_product ANTI JOIN closed USING (product_key)
        UNION ALL FROM closed UNION ALL FROM opened
    ), appended AS (
        SELECT product_key, product_id, valid_from, base_price, {DATE_KEY} AS date_key, price_usd,
               fx_rate, price_local, volume, local_currency, rating, job_version
        FROM staging
        JOIN (FROM opened UNION ALL BY NAME FROM current ANTI JOIN due USING (product_id))
        USING (product_id)
        WHERE price_date IS NOT NULL
    )
    """


PRODUCT_CHANGES = f"""
SELECT product_id,
       CASE WHEN NOT is_stored THEN 'new' WHEN staged_rows = 0 THEN 'absent'
            WHEN name_changed OR category_changed OR price_changed THEN 'changed'
            ELSE 'unchanged' END AS verdict,
       staged_rows, distinct_versions, name_changed, category_changed, price_changed
FROM (
    SELECT product_id, count(product_key) > 0 AS is_stored, count(s.product_id) AS staged_rows,
           count(DISTINCT (s.name, s.category, price_usd))
               FILTER (s.product_id IS NOT NULL) AS distinct_versions,
           coalesce(bool_or(s.name <> c.name), false) AS name_changed,
           coalesce(bool_or(s.category <> c.category), false) AS category_changed,
           coalesce(bool_or(abs(price_usd - base_price) > 0.01), false) AS price_changed
    FROM staging AS s FULL JOIN ({CURRENT_VERSIONS}) AS c USING (product_id)
    WHERE product_id IS NOT NULL GROUP BY product_id
)
"""

UNMATCHED_STATES = """
SELECT product_id, name, category, price_usd, count(*) AS staged_rows,
       EXISTS (FROM dim_product AS d
               WHERE d.is_current = 1 AND d.product_id = s.product_id) AS has_current
FROM staging AS s
WHERE NOT EXISTS (FROM dim_product AS d
                  WHERE d.is_current = 1 AND d.product_id = s.product_id AND d.name = s.name
                    AND d.category = s.category AND abs(d.base_price - s.price_usd) <= 0.01)
GROUP BY product_id, name, category, price_usd
"""

MERGED_DIMENSION = f"{_merge_ctes()} SELECT * EXCLUDE (product_key) FROM merged"

NULL_SAFE_CHANGES = f"""
{_merge_ctes(_NULL_MISMATCH)}
SELECT 'opened' AS action, * EXCLUDE (product_key) FROM opened
UNION ALL SELECT 'closed', * EXCLUDE (product_key) FROM closed
"""

APPENDED_FACTS = f"{_merge_ctes()} SELECT * EXCLUDE (product_key) FROM appended"

WAREHOUSE_STATUS = """
SELECT count(*) FILTER (is_current = 1) AS current_versions,
       count(*) FILTER (is_current = 0) AS historical_versions,
       (SELECT count(*) FROM fact_sales) AS fact_rows
FROM dim_product
"""

LOAD_STATUS = f"""
{_merge_ctes()}
SELECT (SELECT count(*) FROM merged WHERE is_current = 1) AS current_versions,
       (SELECT count(*) FROM merged WHERE is_current = 0) AS historical_versions,
       (SELECT count(*) FROM fact_sales) + count(*) AS fact_rows,
       (SELECT count(*) FROM opened) AS opened_versions,
       (SELECT count(*) FROM closed) AS closed_versions,
       count(*) AS appended_facts, (SELECT count(*) FROM staging) - count(*) AS rejected_rows
FROM appended
"""

FACT_TOTALS = f"""
{_merge_ctes()}
SELECT date_key, count(*) AS fact_count, count(DISTINCT product_key) AS version_count,
       count(*) FILTER (merged.product_id IS NULL) AS orphan_count,
       count(*) FILTER (product_key < 0) AS new_version_facts,
       sum(price_usd)::DECIMAL(38, 4) AS price_usd_sum
FROM (SELECT product_key, date_key, price_usd FROM fact_sales
      UNION ALL SELECT product_key, date_key, price_usd FROM appended)
LEFT JOIN merged USING (product_key)
GROUP BY date_key
"""
