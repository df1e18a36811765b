"""Time-series reports on product prices, built on one closing price per product and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pricehouse.functions.arrays import scan
from pricehouse.functions.dates import week_start
from pricehouse.operators.cleaning import fill_missing_text
from pricehouse.operators.grouping import greatest_per
from pricehouse.operators.scd2 import filter_current_versions
from pricehouse.operators.series import (
    date_ordered_window,
    forward_fill,
    get_daily_closes,
    compute_daily_returns,
    cumulative_window,
    filter_valid_values,
    with_ratios,
)
from pricehouse.sources.tables import read_table


def _read_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_daily_closes(read_table(spark, data_dir, "products"))


def _trailing_window(days: int) -> WindowSpec:
    date_window = Window.partitionBy("product_id").orderBy(F.unix_date("price_date"))
    return date_window.rangeBetween(1 - days, Window.currentRow)


def weekly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw quotes into weekly open, high, low and close (OHLC) bars per product."""
    products = read_table(spark, data_dir, "products")
    quotes = filter_valid_values(products, ["product_id", "price_date"], "price_usd")
    quote = F.struct("price_date", "loaded_at", "price_usd")
    # Count distinct days with a weekday bitmask to avoid a second shuffle.
    day_count = F.expr("bit_count(bit_or(shiftleft(1, weekday(price_date))))")
    weekly_quotes = quotes.withColumn("week_start", week_start("price_date"))
    return weekly_quotes.groupBy("product_id", "week_start").agg(
        F.min(quote)["price_usd"].alias("open_price"),
        F.max("price_usd").alias("high_price"),
        F.min("price_usd").alias("low_price"),
        F.max(quote)["price_usd"].alias("close_price"),
        F.count("*").alias("quote_count"),
        day_count.cast("bigint").alias("day_count"),
    )


def fill_price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each product's price for every day between its first and last close."""
    filled = forward_fill(_read_daily_closes(spark, data_dir), "product_id")
    return filled.withColumn("age_days", F.datediff("price_date", "source_date"))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price ratio, 7-day moving average and 30-day log-return volatility per close.

    Windows span calendar days; days without a close are skipped, not filled.
    """
    return with_ratios(_read_daily_closes(spark, data_dir)).select(
        "product_id",
        "price_date",
        F.col("price_usd").alias("close_price"),
        F.col("ratio").alias("price_ratio"),
        F.avg("price_usd").over(_trailing_window(7)).alias("mean_7d"),
        F.stddev_samp(F.ln("ratio")).over(_trailing_window(30)).alias("volatility_30d"),
        F.count("ratio").over(_trailing_window(30)).alias("ratio_count"),
    )


def top_daily_movers(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers by day-over-day return.

    Spark applies the top-N limit within each input partition before shuffling by day.
    """
    returns = compute_daily_returns(_read_daily_closes(spark, data_dir)).filter(
        "ratio != 1"
    )
    rank_window = Window.partitionBy("price_date", "direction").orderBy(
        F.expr("if(ratio > 1, -ratio, ratio)"), "product_id"
    )
    return (
        returns.withColumn("direction", F.expr("if(ratio > 1, 'up', 'down')"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .selectExpr(
            "price_date",
            "direction",
            "position",
            "product_id",
            "previous AS previous_price",
            "price_usd AS close_price",
            "ratio AS price_ratio",
        )
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's maximum drawdown with its peak, trough and recovery dates."""
    full_window = date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    drawdown = F.expr("struct(price_usd / peak AS ratio, price_date AS date, peak)")
    is_recovered = "ratio < 1 AND price_date > date AND price_usd >= peak"
    return (
        _read_daily_closes(spark, data_dir)
        .withColumn("peak", F.max("price_usd").over(cumulative_window()))
        .withColumn("deepest", F.min(drawdown).over(full_window))
        .select("product_id", "price_date", "price_usd", "deepest.*")
        .groupBy("product_id")
        .agg(
            F.min("ratio").alias("trough_ratio"),
            F.min("peak").alias("peak_price"),
            F.expr("min(price_date) FILTER (WHERE price_usd = peak)").alias(
                "peak_date"
            ),
            F.min("date").alias("trough_date"),
            F.expr(f"min(price_date) FILTER (WHERE {is_recovered})").alias(
                "recovery_date"
            ),
        )
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked, equal-weighted daily price index (base 100) per current category.

    A day's factor includes only products quoted on both that day and the day before, so the
    index does not jump when a product is added or removed.
    """
    current_products = filter_current_versions(
        read_table(spark, data_dir, "dim_product")
    )
    categories = greatest_per(
        current_products, ["product_id"], ["product_key"], ["category"]
    )
    returns = compute_daily_returns(_read_daily_closes(spark, data_dir)).join(
        categories, "product_id", "left"
    )
    return (
        fill_missing_text(returns)
        .groupBy("category", "price_date")
        .agg(
            F.count("*").alias("product_count"), F.avg("log_return").alias("log_factor")
        )
        .withColumn("day_factor", F.exp("log_factor"))
        .withColumn(
            "index_value",
            100 * F.exp(F.sum("log_factor").over(cumulative_window("category"))),
        )
        .drop("log_factor")
    )


def smoothed_volatility(
    spark: SparkSession, data_dir: str, *, decay: float = 0.94
) -> DataFrame:
    """Compute each product's exponentially weighted moving average (EWMA) volatility.

    The recurrence is evaluated over an array with one element per daily close of the product.
    """
    closes = F.sort_array(F.collect_list(F.struct("price_date", "price_usd"))).alias(
        "closes"
    )

    def update_variance(previous: Column, close: Column) -> Column:
        squared_return = F.pow(F.ln(close["price_usd"] / previous["price_usd"]), 2)
        ewma_variance = decay * previous["variance"] + (1 - decay) * squared_return
        return close.withField("variance", F.coalesce(ewma_variance, squared_return))

    initial = F.lit(None).cast(
        "struct<price_date: date, price_usd: double, variance: double>"
    )
    states = scan(F.col("closes"), initial, update_variance)
    return (
        _read_daily_closes(spark, data_dir)
        .groupBy("product_id")
        .agg(closes)
        .select("product_id", F.posexplode(states).alias("returns", "state"))
        .filter("returns > 0")
        .selectExpr(
            "product_id",
            "state.price_date",
            "sqrt(state.variance) AS volatility",
            "bigint(returns) AS return_count",
        )
    )


def forecast_price_trends(
    spark: SparkSession, data_dir: str, *, days_ahead: int = 7, min_closes: int = 5
) -> DataFrame:
    """Fit a log-linear trend to each product's closes and extrapolate past the last close."""
    observations = _read_daily_closes(spark, data_dir).selectExpr(
        "product_id", "price_date", "unix_date(price_date) AS x", "ln(price_usd) AS y"
    )
    return (
        observations.groupBy("product_id")
        .agg(
            F.count("*").alias("close_count"),
            F.regr_slope("y", "x").alias("slope"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            F.date_add(F.max("price_date"), days_ahead).alias("forecast_date"),
        )
        .filter(F.col("close_count") >= min_closes)
        .selectExpr(
            "product_id",
            "close_count",
            "exp(slope) AS daily_growth",
            "forecast_date",
            "exp(mean_y + slope * (unix_date(forecast_date) - mean_x)) AS forecast_price",
        )
    )
