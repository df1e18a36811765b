"""Streaming upserts whose results do not depend on the order in which rows arrive.

Each micro-batch is merged into the stored table with an associative aggregation, so batch
boundaries do not affect the result. Partial aggregation before the shuffle avoids hot-key skew.
Micro-batches are stateless and can be any size. By default, one micro-batch reads all new files,
so the table is rewritten once per run regardless of the backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.functions.money import nan_to_null
from pricehouse.operators.cleaning import fill_missing_text
from pricehouse.operators.grouping import greatest_per
from pricehouse.operators.payloads import rate_entries
from pricehouse.operators.series import filter_valid_values
from pricehouse.session import run_concurrently
from pricehouse.sources.landing import payload_day
from pricehouse.sources.warehouse import Batch, Warehouse
from pricehouse.streaming.runner import commit_each_batch, stream_table, upsert

LATEST_RATES_TABLE = "latest_rates"
LATEST_PRICES_TABLE = "latest_prices"
DAILY_SUMMARY_TABLE = "daily_summary"

_RATE_SCHEMA = """
    quote_currency string, price_date date, fetched_at timestamp_ntz, payload_id bigint,
    fx_rate double, quote_count bigint
"""
_PRICE_SCHEMA = """
    product_id string, name string, category string, price_usd double, price_date date,
    loaded_at timestamp_ntz
"""
_SUMMARY_SCHEMA = """
    price_date date, category string, row_count bigint, priced_rows bigint, min_price double,
    max_price double, mean_price double, last_loaded_at timestamp_ntz
"""


def _get_latest_rates(quotes: DataFrame) -> DataFrame:
    latest_rate = F.max(F.struct("price_date", "fetched_at", "payload_id", "fx_rate"))
    return (
        quotes.groupBy("quote_currency")
        .agg(latest_rate.alias("newest"), F.sum("quote_count").alias("quote_count"))
        .select("quote_currency", "newest.*", "quote_count")
    )


def stream_latest_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert the latest rate per currency from polled snapshots and return the table.

    A late snapshot for an earlier date never replaces a newer rate. Invalid payloads are
    quarantined.
    """

    def process_batch(batch: Batch, payloads: DataFrame) -> None:
        entries = rate_entries(payloads)
        quotes = entries.filter("value > 0").select(
            F.col("code").alias("quote_currency"),
            payload_day().alias("price_date"),
            "fetched_at",
            "payload_id",
            F.col("value").alias("fx_rate"),
            F.lit(1).alias("quote_count"),
        )
        run_concurrently(
            spark,
            lambda: upsert(batch, LATEST_RATES_TABLE, quotes, _get_latest_rates),
            lambda: batch.quarantine(entries),
        )

    warehouse = Warehouse(spark, target)
    payloads = stream_table(spark, data_dir, "rate_payloads", bytes_per_trigger)
    commit_each_batch(
        payloads.filter("feed = 'fx_rates'"),
        warehouse,
        LATEST_RATES_TABLE,
        process_batch,
    )
    return warehouse.snapshot().table_or_empty(LATEST_RATES_TABLE, _RATE_SCHEMA)


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    order_cols = ["price_date", "loaded_at", "price_usd", "name", "category"]
    return greatest_per(quotes, ["product_id"], order_cols).select(
        "product_id", "name", "category", "price_usd", "price_date", "loaded_at"
    )


def stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert the latest quote per product from the quote stream and return the table.

    A same-day correction replaces the stored quote; a late quote for an earlier date does not.
    """

    def process_batch(batch: Batch, quotes: DataFrame) -> None:
        upsert(batch, LATEST_PRICES_TABLE, quotes, _get_latest_quotes)

    warehouse = Warehouse(spark, target)
    quotes = stream_table(spark, data_dir, "products", bytes_per_trigger)
    valid_quotes = filter_valid_values(
        quotes, ["product_id", "price_date"], "price_usd"
    )
    commit_each_batch(valid_quotes, warehouse, LATEST_PRICES_TABLE, process_batch)
    return warehouse.snapshot().table_or_empty(LATEST_PRICES_TABLE, _PRICE_SCHEMA)


def _merge_partial_summaries(parts: DataFrame) -> DataFrame:
    return parts.groupBy("price_date", "category").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("priced_rows").alias("priced_rows"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.try_divide(F.sum("price_sum"), F.sum("priced_rows")).alias("mean_price"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.sum("price_sum").alias("price_sum"),
    )


def stream_daily_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain price statistics per day and category from the quote stream and return the table.

    There is no watermark, so a quote updates its day's statistics no matter how late it arrives.
    """

    def process_batch(batch: Batch, parts: DataFrame) -> None:
        upsert(batch, DAILY_SUMMARY_TABLE, parts, _merge_partial_summaries)

    price = nan_to_null("price_usd")
    quotes = stream_table(spark, data_dir, "products", bytes_per_trigger)
    parts = fill_missing_text(quotes.filter("price_date IS NOT NULL")).select(
        "price_date",
        "category",
        F.lit(1).alias("row_count"),
        price.isNotNull().cast("int").alias("priced_rows"),
        *(
            price.alias(name)
            for name in ("min_price", "max_price", "mean_price", "price_sum")
        ),
        F.col("loaded_at").alias("last_loaded_at"),
    )
    warehouse = Warehouse(spark, target)
    commit_each_batch(parts, warehouse, DAILY_SUMMARY_TABLE, process_batch)
    return (
        warehouse.snapshot()
        .table_or_empty(DAILY_SUMMARY_TABLE, _SUMMARY_SCHEMA)
        .drop("price_sum")
    )
