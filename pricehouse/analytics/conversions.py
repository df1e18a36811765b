"""Currency conversion reports that extend the daily run's exact-date conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.defaults import LOCAL_CURRENCY
from pricehouse.functions.dates import month_key
from pricehouse.functions.money import local_amount
from pricehouse.operators.grouping import greatest_per
from pricehouse.operators.joins import lookup_join
from pricehouse.operators.payloads import with_entries
from pricehouse.operators.series import (
    forward_fill,
    get_daily_usd_rates,
    filter_valid_values,
)
from pricehouse.sources.landing import payload_day
from pricehouse.sources.tables import read_table

# A product's latest close is the valid quote that sorts last by these columns.
_CLOSE_SORT_COLUMNS = ("price_date", "loaded_at", "price_usd")


def _read_valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = read_table(spark, data_dir, "products").select(
        "product_id", *_CLOSE_SORT_COLUMNS
    )
    return filter_valid_values(quotes, ["product_id", "price_date"], "price_usd")


def convert_all_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product's latest close to every currency that has a rate on the same date."""
    quotes = _read_valid_quotes(spark, data_dir)
    latest_closes = greatest_per(quotes, ["product_id"], _CLOSE_SORT_COLUMNS)
    rates = get_daily_usd_rates(read_table(spark, data_dir, "fx_rates"))
    return lookup_join(latest_closes, rates, ["price_date"], "inner").select(
        "product_id",
        F.col("currency").alias("local_currency"),
        "price_date",
        "price_usd",
        "fx_rate",
        local_amount(F.col("price_usd"), F.col("fx_rate")).alias("price_local"),
    )


def convert_at_last_known_rate(
    spark: SparkSession, data_dir: str, *, local_currency: str = LOCAL_CURRENCY
) -> DataFrame:
    """Convert every quote using the most recent rate on or before its date.

    Rates are forward-filled to one per calendar day, turning the as-of lookup into an equi-join.
    """
    quotes = read_table(spark, data_dir, "products").select(
        "product_id", "price_date", "price_usd"
    )
    rates = get_daily_usd_rates(read_table(spark, data_dir, "fx_rates"), local_currency)
    filled_rates = forward_fill(rates, "currency").selectExpr(
        "price_date AS rate_day", "source_date AS rate_date", "fx_rate"
    )
    last_rate_day = rates.agg(F.max("price_date")).scalar()
    priced_quotes = quotes.dropna(subset=["price_date", "price_usd"])
    keyed_quotes = priced_quotes.withColumn(
        "rate_day", F.least("price_date", last_rate_day)
    )
    return lookup_join(keyed_quotes, filled_rates, ["rate_day"]).select(
        *quotes.columns,
        "rate_date",
        F.datediff("price_date", "rate_date").alias("rate_age_days"),
        "fx_rate",
        local_amount(F.col("price_usd"), F.col("fx_rate")).alias("price_local"),
    )


def rebase_rate_snapshots(
    spark: SparkSession, data_dir: str, *, base_currency: str = LOCAL_CURRENCY
) -> DataFrame:
    """Rebase each polled snapshot to ``base_currency`` using the rate from the same snapshot.

    Snapshots without that currency produce no rows. The base rate is extracted before the
    entries are exploded, which avoids a shuffle.
    """
    payloads = read_table(spark, data_dir, "rate_payloads").filter("feed = 'fx_rates'")
    base_rate = F.get(
        F.filter("entries", lambda entry: entry["code"] == base_currency), 0
    )["value"]
    return (
        with_entries(payloads)
        .select(
            "payload_id",
            payload_day().alias("price_date"),
            "entries",
            base_rate.alias("base"),
        )
        .selectExpr(
            "payload_id", "price_date", "base", "inline(if(base > 0, entries, NULL))"
        )
        .filter("value > 0")
        .select(
            "payload_id",
            "price_date",
            F.lit(base_currency).alias("base_currency"),
            F.col("code").alias("quote_currency"),
            F.expr("value / base").alias("fx_rate"),
            F.expr("base / value").alias("inverse_rate"),
        )
    )


def local_price_attribution(
    spark: SparkSession, data_dir: str, *, local_currency: str = LOCAL_CURRENCY
) -> DataFrame:
    """Decompose each product's monthly local price change into a price factor and an FX factor.

    Only the month's first and last close with a rate are needed, so a single aggregation finds
    both without computing the intermediate daily closes.
    """
    rates = get_daily_usd_rates(read_table(spark, data_dir, "fx_rates"), local_currency)
    keys = ["product_id", "month"]
    quotes = _read_valid_quotes(spark, data_dir).withColumn(
        "month", month_key("price_date")
    )
    quotes_with_rates = lookup_join(quotes, rates, ["price_date"], "inner")
    negated_date = (-F.unix_date("price_date")).alias("earliness")
    return (
        quotes_with_rates.groupBy(keys)
        .agg(
            F.max(F.struct(negated_date, *_CLOSE_SORT_COLUMNS, "fx_rate")).alias(
                "opening"
            ),
            F.max(F.struct(*_CLOSE_SORT_COLUMNS, "fx_rate")).alias("closing"),
        )
        .selectExpr(
            "product_id",
            "month",
            "opening.price_date AS first_date",
            "closing.price_date AS last_date",
            "closing.price_usd / opening.price_usd AS price_factor",
            "closing.fx_rate / opening.fx_rate AS fx_factor",
        )
        .filter("first_date < last_date")
        .withColumn("local_factor", F.expr("price_factor * fx_factor"))
    )
