"""Joining quotes with exchange rates and extras, and converting prices to a local currency.

Schema drift in the feeds is tolerated: unknown columns pass through, colliding names get a suffix,
and a step is skipped if its required columns are missing.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricehouse.defaults import JOB_VERSION, LOCAL_CURRENCY
from pricehouse.functions.dates import time_literal, utc_now
from pricehouse.functions.money import local_amount
from pricehouse.functions.names import named, resolve_name_collisions
from pricehouse.operators.cleaning import clean, fill_missing_text
from pricehouse.operators.joins import join_in_place, lookup_join
from pricehouse.operators.skew import (
    find_hot_keys,
    is_hot_key,
    many_to_many_join,
    repartition_hot_rows,
)
from pricehouse.sources.tables import Feeds, create_literal_df

log = logging.getLogger(__name__)

# The first columns of a consolidated table, in this order. All others keep their input order.
LEADING_COLUMNS = (
    "product_id",
    "name",
    "category",
    "price_usd",
    "fx_rate",
    "price_local",
    "local_currency",
    "price_date",
    "processed_at",
)
_COMPUTED_COLUMNS = (
    "fx_rate",
    "price_local",
    "local_currency",
    "processed_at",
    "job_version",
)
PRODUCT_DATE_KEYS = ("product_id", "price_date")
FALLBACK_RATE = 1.0


def _has_required_columns(df: DataFrame, step: str, *columns: str) -> bool:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        log.warning("skipping %s: no column %s", step, ", ".join(missing))
    return not missing


def with_default_date(quotes: DataFrame, run_date: date) -> DataFrame:
    """Add ``price_date``, set to the run date, if the column is missing."""
    if "price_date" in quotes.columns:
        return quotes
    return quotes.withColumn("price_date", F.lit(run_date))


def get_local_rates(
    fx_rates: DataFrame, currency: str, fallback_date: date | None = None
) -> DataFrame:
    """Return the cleaned (price_date, fx_rate) rows quoted in ``currency``, for any base currency.

    If the feed has none, fall back to a rate of 1 on ``fallback_date``, if given. The fallback
    never applies to other dates, whose prices stay unconverted rather than wrong.
    """
    rates_df = fx_rates.filter(F.col("quote_currency") == currency)
    if fallback_date is not None and rates_df.isEmpty():
        log.warning(
            "no %s rate found; using %s on %s", currency, FALLBACK_RATE, fallback_date
        )
        fallback = [(fallback_date, FALLBACK_RATE)]
        return create_literal_df(
            fx_rates.sparkSession, fallback, "price_date date, fx_rate double"
        )
    return clean(rates_df).select("price_date", "fx_rate")


def join_extras(
    quotes: DataFrame,
    extras: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Clean the extras and join each quote to every extras row matching on ``keys``.

    Colliding column names get the suffix ``_extra``. Hot keys are detected on the raw extras to
    avoid a shuffle. If there are none, quotes that were cleaned with the same ``partition_by``
    are not reshuffled.
    """
    raw_extras = fill_missing_text(extras)
    copartition = partition_by and not find_hot_keys(raw_extras, keys)
    cleaned_df = clean(extras, partition_by if copartition else ())
    non_key_columns = [name for name in cleaned_df.columns if name not in keys]
    renames = resolve_name_collisions(
        non_key_columns, [*quotes.columns, *_COMPUTED_COLUMNS], "_extra"
    )
    cleaned_df = cleaned_df.withColumnsRenamed(renames)
    if copartition:
        return join_in_place(quotes, cleaned_df, keys)
    return many_to_many_join(quotes, cleaned_df, keys, raw_extras)


def with_local_price(
    df: DataFrame,
    currency: str = LOCAL_CURRENCY,
    price_col: str = "price_usd",
    rate_col: str = "fx_rate",
) -> DataFrame:
    """Add ``price_local`` and ``local_currency`` if the price and rate columns exist."""
    if not _has_required_columns(df, "conversion", price_col, rate_col):
        return df
    amount = local_amount(named(price_col), named(rate_col))
    return df.withColumns({"price_local": amount, "local_currency": F.lit(currency)})


def with_audit_columns(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run's processing timestamp, truncated to seconds, and the job version."""
    processed_at = time_literal(run_time.replace(microsecond=0))
    return df.withColumns(
        {"processed_at": processed_at, "job_version": F.lit(JOB_VERSION)}
    )


def reorder_report_columns(df: DataFrame) -> DataFrame:
    """Move the leading columns, where present, to the front."""
    leading_columns = [name for name in LEADING_COLUMNS if name in df.columns]
    other_columns = [named(name) for name in df.columns if name not in leading_columns]
    return df.select(*leading_columns, *other_columns)


def convert_prices(
    quotes: DataFrame,
    fx_rates: DataFrame,
    run_date: date,
    currency: str = LOCAL_CURRENCY,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Clean the quotes and convert each price at every exchange rate for its date.

    A quote whose date has no rate is kept, with a null rate and local price. ``partition_by`` is
    passed to ``clean``.
    """
    quotes = quotes.withColumnsRenamed(
        resolve_name_collisions(quotes.columns, _COMPUTED_COLUMNS, "_quoted")
    )
    df = with_default_date(clean(quotes, partition_by), run_date)
    if _has_required_columns(
        fx_rates, "the rate join", "price_date", "quote_currency", "fx_rate"
    ):
        df = lookup_join(
            df, get_local_rates(fx_rates, currency, run_date), ["price_date"]
        )
    return reorder_report_columns(with_local_price(df, currency))


def consolidate(
    feeds: Feeds,
    run_date: date,
    currency: str = LOCAL_CURRENCY,
    run_time: datetime | None = None,
    extras_keys: Sequence[str] = PRODUCT_DATE_KEYS,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Clean the feeds and enrich each quote with its exchange rates, extras and local price.

    Extras are joined on product and date. With ``extras_keys=["product_id"]``, or if extras
    have no date column, a quote is joined to all of its product's extras.

    One shuffle by product and date serves both the cleaning and the extras join. Only quotes
    with a hot (product, date) key are repartitioned for each step. A caller that has already
    separated out the hot keys can set ``partition_by``, as in ``clean``.
    """
    quotes, fx_rates, extras = feeds
    keys = [key for key in extras_keys if key != "price_date" or key in extras.columns]

    def enrich_quotes(
        subset_df: DataFrame, partition_keys: Sequence[str] = ()
    ) -> DataFrame:
        df = convert_prices(subset_df, fx_rates, run_date, currency, partition_keys)
        if _has_required_columns(
            df, "the extras join", *keys
        ) and _has_required_columns(extras, "the extras join", *keys):
            df = join_extras(df, extras, keys, partition_keys)
        return df

    if partition_by is not None:
        df = enrich_quotes(quotes, partition_by)
    elif set(keys) != set(PRODUCT_DATE_KEYS) or not set(keys) <= set(quotes.columns):
        df = enrich_quotes(quotes)
    elif hot_keys := find_hot_keys(quotes, keys):
        is_skewed = is_hot_key(hot_keys, keys)
        skewed_df = repartition_hot_rows(enrich_quotes(quotes.filter(is_skewed)))
        df = enrich_quotes(quotes.filter(~is_skewed), keys).union(skewed_df)
    else:
        df = enrich_quotes(quotes, keys)
    return reorder_report_columns(with_audit_columns(df, run_time or utc_now()))
