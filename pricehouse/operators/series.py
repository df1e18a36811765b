"""Daily time series of prices and FX rates.

Each series first deduplicates the feed to one value per day. Downstream partitions by product or
currency therefore hold at most one row per calendar day, regardless of tick frequency.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricehouse.defaults import BASE_CURRENCY
from pricehouse.functions.dates import day_numbers
from pricehouse.functions.money import is_positive
from pricehouse.operators.grouping import greatest_per


def filter_valid_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the rows with non-null keys and a positive value."""
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys)).filter(
        is_positive(value_col)
    )


def get_latest_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most recently loaded positive value per key, breaking ties by highest value."""
    latest = greatest_per(
        filter_valid_values(df, keys, value_col), keys, ["loaded_at", value_col]
    )
    return latest.drop("loaded_at")


def get_daily_closes(products: DataFrame) -> DataFrame:
    """Return each product's closing ``price_usd`` per ``price_date``."""
    return get_latest_values(products, ["product_id", "price_date"], "price_usd")


def get_daily_pair_rates(fx_rates: DataFrame) -> DataFrame:
    """Return each currency pair's closing ``fx_rate`` per ``price_date``."""
    return get_latest_values(
        fx_rates, ["price_date", "base_currency", "quote_currency"], "fx_rate"
    )


def get_daily_usd_rates(fx_rates: DataFrame, currency: str | None = None) -> DataFrame:
    """Return the closing USD rate per ``currency`` and ``price_date``, for one currency or all."""
    quotes = fx_rates.filter(F.col("base_currency") == BASE_CURRENCY)
    if currency is not None:
        quotes = quotes.filter(F.col("quote_currency") == currency)
    quotes = quotes.withColumnRenamed("quote_currency", "currency")
    return get_latest_values(quotes, ["currency", "price_date"], "fx_rate")


def date_ordered_window(key: str = "product_id") -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by ``price_date``."""
    return Window.partitionBy(key).orderBy("price_date")


def cumulative_window(key: str = "product_id") -> WindowSpec:
    """Return a date-ordered window over a key's rows up to and including the current row."""
    return date_ordered_window(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def with_ratios(
    series: DataFrame, key: str = "product_id", value_col: str = "price_usd"
) -> DataFrame:
    """Add the ``previous`` value (of any age), the gap in ``days_apart`` and the ``ratio`` to it."""
    previous = F.lag(value_col).over(date_ordered_window(key))
    days_apart = F.datediff(
        "price_date", F.lag("price_date").over(date_ordered_window(key))
    )
    lagged = series.withColumns({"previous": previous, "days_apart": days_apart})
    return lagged.withColumn("ratio", F.col(value_col) / F.col("previous"))


def compute_daily_returns(
    series: DataFrame, key: str = "product_id", value_col: str = "price_usd"
) -> DataFrame:
    """Compute ``ratio`` and ``log_return``, dropping rows with no value on the previous day."""
    returns = with_ratios(series, key, value_col).filter("days_apart = 1")
    return returns.withColumn("log_return", F.ln("ratio"))


def forward_fill(series: DataFrame, key: str) -> DataFrame:
    """Forward-fill the days between a key's values; ``source_date`` holds the original date."""
    fill_end = F.coalesce(
        F.date_sub(F.lead("price_date").over(date_ordered_window(key)), 1), "price_date"
    )
    return (
        series.withColumns({"source_date": F.col("price_date"), "_until": fill_end})
        .withColumn("price_date", F.explode(day_numbers("source_date", "_until")))
        .withColumn("price_date", F.date_from_unix_date("price_date"))
        .drop("_until")
    )
