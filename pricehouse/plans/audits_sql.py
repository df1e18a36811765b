"""DuckDB reference queries for the audits."""

from pricehouse.sql_parts import differs


def _constraint_checks_sql(
    table: str, not_null_cols: str, text_cols: str, **constraints: str
) -> str:
    max_lengths = {"product_id": 50, "name": 200, "category": 100}
    checks = [
        (name, "not_null", f"count(*) - count({name})")
        for name in not_null_cols.split()
    ]
    for name in text_cols.split():
        too_long = f"length({name}) > {max_lengths.get(name, 10)}"
        checks.append((name, "length", f"count(*) FILTER ({too_long})"))
    for name, constraint in constraints.items():
        if constraint == "unique":
            checks.append((name, "unique", f"count({name}) - count(DISTINCT {name})"))
        else:
            too_large = f"abs(nullif({name}, 'NaN')) >= {constraint}"
            checks.append((name, "range", f"count(*) FILTER ({too_large})"))
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{rule}' AS rule,
                   count(*) AS checked_rows, {count_sql} AS violations FROM {table}"""
        for name, rule, count_sql in checks
    )


_PRODUCT_TEXT_COLUMNS = "product_id name category"
_REQUIRED_VERSION_COLUMNS = "product_key product_id valid_from"
_CODE_COLUMNS = "local_currency rating job_version"

CONSTRAINT_VIOLATIONS = f"""
{_constraint_checks_sql("products", "product_id price_date", _PRODUCT_TEXT_COLUMNS, price_usd="1e14")}
UNION ALL {_constraint_checks_sql("fx_rates", "", "base_currency quote_currency", fx_rate="1e12")}
UNION ALL {_constraint_checks_sql("extras", "", "product_id rating", volume="1e16")}
UNION ALL {_constraint_checks_sql("staging", "product_id price_date", _PRODUCT_TEXT_COLUMNS + " " + _CODE_COLUMNS)}
UNION ALL {_constraint_checks_sql("dim_product", _REQUIRED_VERSION_COLUMNS, _PRODUCT_TEXT_COLUMNS, product_key="unique")}
UNION ALL {_constraint_checks_sql("fact_sales", "sale_id product_key date_key", _CODE_COLUMNS, sale_id="unique")}
"""

DUPLICATE_CURRENT_VERSIONS = f"""
WITH stored AS (
    SELECT product_id, count(*) AS stored_current, count(*) FILTER (is_kept) AS kept_current
    FROM (SELECT product_id, NOT EXISTS (FROM staging AS s WHERE s.product_id = d.product_id
                                           AND {differs("s", "d")}) AS is_kept
          FROM dim_product AS d WHERE is_current = 1)
    GROUP BY product_id
), staged AS (
    SELECT product_id, count(*) AS lines, count(DISTINCT (name, category, price_usd)) AS states
    FROM staging WHERE product_id IS NOT NULL GROUP BY product_id
)
FROM (SELECT product_id,
             CASE WHEN d.kept_current > 1 THEN 'stored' WHEN states = 1 THEN 'repeated'
                  ELSE 'conflicting' END AS cause,
             coalesce(d.stored_current, 0) AS stored_current,
             coalesce(d.kept_current, 0) AS kept_current,
             CASE WHEN d.kept_current > 0 THEN 0 ELSE lines END AS would_insert
      FROM stored AS d FULL JOIN staged USING (product_id))
WHERE kept_current + would_insert > 1
"""

ORPHAN_FACTS = """
SELECT sale_id, product_key, date_key, price_usd, loaded_at FROM fact_sales
WHERE product_key NOT IN (SELECT product_key FROM dim_product)
"""

INTERVAL_PROBLEMS = """
WITH reached AS (
    SELECT *, max(coalesce(valid_to, DATE '9999-12-31')) OVER (
                  PARTITION BY product_id ORDER BY valid_from, product_key
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM dim_product WHERE valid_to IS NULL OR valid_to >= valid_from
), problems AS (
    SELECT product_key, 'inverted' AS problem FROM dim_product WHERE valid_to < valid_from
    UNION ALL SELECT product_key, 'flag' FROM dim_product
    WHERE (is_current = 1 AND valid_to IS NULL OR is_current = 0 AND valid_to IS NOT NULL)
          IS NOT TRUE
    UNION ALL SELECT product_key, 'overlap' FROM reached WHERE valid_from <= reach
    UNION ALL SELECT product_key, 'gap' FROM reached WHERE valid_from - reach > 1
    UNION ALL SELECT last(product_key ORDER BY valid_from, product_key), 'no_current'
    FROM dim_product GROUP BY product_id HAVING count(*) FILTER (is_current = 1) = 0
)
SELECT product_key, problem, product_id, valid_from, valid_to
FROM problems JOIN dim_product USING (product_key)
"""

DRIFTED_VERSIONS = """
SELECT product_key, product_id, valid_from, base_price,
       min(price_usd) AS min_price, max(price_usd) AS max_price,
       max(abs(price_usd::DECIMAL(19, 4) - base_price))::DECIMAL(19, 4) AS drift
FROM fact_sales JOIN dim_product USING (product_key) GROUP BY ALL HAVING drift > 0.01
"""

AMOUNT_PROBLEMS = """
FROM (SELECT sale_id, date_key,
             CASE WHEN price_usd IS NULL THEN 'no_price'
                  WHEN coalesce(fx_rate, 0) <= 0 THEN 'no_rate'
                  WHEN price_local IS NULL THEN 'no_local_price'
                  WHEN abs(price_local - expected_local) > 0.01 THEN 'mismatch' END AS problem,
             price_local, expected_local
      FROM (SELECT *, round(price_usd::DECIMAL(20, 4) * fx_rate, 2)::DECIMAL(38, 2)
                          AS expected_local FROM fact_sales))
WHERE problem IS NOT NULL
"""
