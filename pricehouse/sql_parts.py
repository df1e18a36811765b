"""Shared DuckDB SQL fragments for the reference queries that define each job's expected output.

Every job module has a matching ``*_sql`` module. Those queries favor clarity over scalability
and share no code with the jobs; the tests compare the results of the two.
"""

from __future__ import annotations


def round_sql(expr: str, scale: int) -> str:
    """Build SQL that rounds a double based on its exact binary value."""
    return f"printf('%.{scale}f', {expr})::DOUBLE"


def stored(expr: str, scale: int) -> str:
    """Build SQL that casts a double to DECIMAL(18, scale), yielding null on overflow.

    The cast uses the double's shortest decimal representation.
    """
    # DuckDB does not detect overflow for strings in scientific notation, so narrow in a second cast.
    wide_decimal = f"TRY_CAST(({expr})::VARCHAR AS DECIMAL(38, {scale}))"
    return f"TRY_CAST({wide_decimal} AS DECIMAL(18, {scale}))"


def fits_decimal_sql(expr: str, scale: int) -> str:
    """Build a predicate checking that a double is null, NaN or fits DECIMAL(18, scale)."""
    return f"(nullif({expr}, 'NaN') IS NULL OR {stored(expr, scale)} IS NOT NULL)"


def short(**max_lengths: int) -> str:
    """Build a predicate checking that each string column is null or within its maximum length."""
    return " AND ".join(
        f"coalesce(length({column}), 0) <= {limit}"
        for column, limit in max_lengths.items()
    )


def differs(source_alias: str, version_alias: str) -> str:
    """Build a predicate checking whether a source row requires a new dimension version.

    It evaluates to null if no comparison detects a change and at least one involves a null.
    """
    return (
        f"({source_alias}.name <> {version_alias}.name OR {source_alias}.category <> {version_alias}.category"
        f" OR abs({source_alias}.price_usd::DECIMAL(38, 4) - {version_alias}.base_price) > 0.01)"
    )


def valid_on_sql(as_of_date: str, version_alias: str) -> str:
    """Build a predicate checking that a dimension version is valid on the given date."""
    return f"{as_of_date} BETWEEN {version_alias}.valid_from AND coalesce({version_alias}.valid_to, DATE '9999-12-31')"


def rating_as_of_sql(product_id: str, as_of_date: str) -> str:
    """Build a scalar subquery for a product's latest rating as of the given date."""
    return f"""(
    SELECT r.rating FROM ratings AS r WHERE r.product_id = {product_id} AND r.rated_on <= {as_of_date}
    ORDER BY r.rated_on DESC, r.loaded_at DESC, r.rating DESC NULLS LAST LIMIT 1
    )"""


def clean_products_sql(table: str = "products") -> str:
    """Build a query that deduplicates quotes, drops all-null rows and fills missing values."""
    return f"""
    SELECT coalesce(product_id, 'N/A') AS product_id, coalesce(name, 'N/A') AS name,
           coalesce(price_usd, 0) AS price_usd, coalesce(category, 'N/A') AS category, price_date
    FROM (SELECT DISTINCT product_id, name, nullif(price_usd, 'NaN') AS price_usd, category,
                 price_date FROM {table}) AS p
    WHERE coalesce(p.product_id, p.name, p.category, p.price_usd::VARCHAR,
                   p.price_date::VARCHAR) IS NOT NULL
    """


def clean_extras_sql(table: str = "extras") -> str:
    """Build a query for the cleaned extras (ratings and volumes)."""
    return f"""
    SELECT coalesce(product_id, 'N/A') AS product_id, coalesce(rating, 'N/A') AS rating,
           coalesce(volume, 0) AS volume, price_date
    FROM (SELECT DISTINCT product_id, rating, nullif(volume, 'NaN') AS volume, price_date
          FROM {table}) AS e
    WHERE coalesce(e.product_id, e.rating, e.volume::VARCHAR, e.price_date::VARCHAR) IS NOT NULL
    """


def local_rates_sql(
    currency: str, table: str = "fx_rates", fallback: bool = True
) -> str:
    """Build a query for the cleaned FX rates quoted in ``currency``.

    With ``fallback``, a currency that has no rates gets a rate of 1 on the run date.
    """
    return f"""
    SELECT price_date, coalesce(fx_rate, 0) AS fx_rate
    FROM (SELECT DISTINCT price_date, base_currency, nullif(fx_rate, 'NaN') AS fx_rate
          FROM {table} WHERE quote_currency = '{currency}')
    UNION ALL
    SELECT DATE '2024-04-30', 1::DOUBLE
    WHERE {fallback} AND NOT EXISTS (FROM {table} WHERE quote_currency = '{currency}')
    """


LOCAL_PRICE = "round_even(price_usd * fx_rate * 100, 0) / 100"
DATE_KEY = "strftime(price_date, '%Y%m%d')::INTEGER"
FACT_DATE = "try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE"
PRODUCT_FITS = f"{short(product_id=50, name=200, category=100)} AND {fits_decimal_sql('price_usd', 4)}"

CURRENT_VERSIONS = """
SELECT * FROM dim_product WHERE is_current = 1
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_key DESC) = 1
"""

VALID_QUOTES = """
SELECT * FROM products
WHERE product_id IS NOT NULL AND price_date IS NOT NULL AND nullif(price_usd, 'NaN') > 0
"""

DAILY_CLOSES = f"""
SELECT product_id, price_date, price_usd FROM ({VALID_QUOTES})
QUALIFY row_number() OVER (PARTITION BY product_id, price_date
                           ORDER BY loaded_at DESC, price_usd DESC) = 1
"""

PAIR_RATES = """
SELECT price_date, base_currency, quote_currency, fx_rate FROM fx_rates
WHERE price_date IS NOT NULL AND base_currency IS NOT NULL AND quote_currency IS NOT NULL
  AND nullif(fx_rate, 'NaN') > 0
QUALIFY row_number() OVER (PARTITION BY price_date, base_currency, quote_currency
                           ORDER BY loaded_at DESC, fx_rate DESC) = 1
"""

USD_RATES = f"""
SELECT price_date, quote_currency AS currency, fx_rate FROM ({PAIR_RATES})
WHERE base_currency = 'USD'
"""

_ENTRIES_TEMPLATE = """
WITH objects AS MATERIALIZED (
    SELECT payload_id, feed, price_date, fetched_at,
           coalesce(price_date, fetched_at::DATE) AS day,
           json_extract(CASE WHEN json_valid(body) THEN body END,
                        CASE feed WHEN 'extras' THEN '$.data.rates' ELSE '$.rates' END) AS rates
    FROM {archive} WHERE http_status BETWEEN 200 AND 299
), members AS (
    SELECT * EXCLUDE (rates), unnest(json_keys(rates)) AS code,
           unnest(json_extract_string(rates, '$.*')) AS text,
           generate_subscripts(json_keys(rates), 1) AS place
    FROM objects WHERE json_type(rates) = 'OBJECT'
)
SELECT * EXCLUDE (text, place), TRY_CAST(text AS DOUBLE) AS value FROM members
WHERE isfinite(TRY_CAST(text AS DOUBLE)) AND (feed <> 'extras' OR place <= 10)
"""
RATE_ENTRIES = _ENTRIES_TEMPLATE.format(archive="rate_payloads")
PAIRED_ENTRIES = _ENTRIES_TEMPLATE.format(archive="paired_payloads")
