"""Data quality reports on the raw feeds: profiling, gaps, late arrivals and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricehouse.functions.dates import epoch_micros, from_epoch_micros, weekdays_between
from pricehouse.functions.money import nan_to_null
from pricehouse.operators.grouping import union_with_label
from pricehouse.operators.joins import lookup_join
from pricehouse.operators.quantiles import large_groups, with_narrowed
from pricehouse.operators.ranking import take_top_n, with_global_row_number
from pricehouse.operators.series import (
    date_ordered_window,
    get_daily_closes,
    cumulative_window,
    filter_valid_values,
)
from pricehouse.operators.summary import date_coverage
from pricehouse.sources.storage import materialize
from pricehouse.sources.tables import read_feeds, read_table

# Makes the median absolute deviation comparable to a standard deviation (Iglewicz and Hoaglin).
_MAD_SCALE = 0.6745
_MIN_RELATIVE_SPREAD = 0.01


def preview_latest_quotes(
    spark: SparkSession, data_dir: str, *, rows: int = 10
) -> DataFrame:
    """Return the top ``rows`` raw quotes by descending date, with deterministic tie-breaking."""
    quotes = read_table(spark, data_dir, "products").select(
        "product_id", "name", nan_to_null("price_usd").alias("price_usd"), "price_date"
    )
    sort_order = [
        F.desc_nulls_last("price_date"),
        *map(F.asc_nulls_last, quotes.columns[:3]),
    ]
    return take_top_n(quotes, sort_order, rows)


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and number of missing days for each raw feed."""
    dates = {
        name: df.select("price_date")
        for name, df in read_feeds(spark, data_dir).items()
    }
    missing_days = F.datediff("last_date", "first_date") + 1 - F.col("day_count")
    return date_coverage(union_with_label("feed", dates), ["feed"]).withColumn(
        "missing_days", missing_days
    )


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by descending raw quote count, with exact price statistics."""
    quotes = read_table(spark, data_dir, "products").filter("category IS NOT NULL")
    prices = quotes.select("category", nan_to_null("price_usd").alias("price"))
    summary = (
        with_narrowed(prices, ["category"], "price", "middle")
        .groupBy("category")
        .agg(
            F.count("*").alias("row_count"),
            F.count("price").alias("priced_rows"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg("price").alias("mean_price"),
            F.median("middle").alias("median_price"),
        )
    )
    materialized, _ = materialize(summary, "categories")
    ranked = with_global_row_number(
        materialized, [F.desc("row_count"), "category"], "position"
    )
    return ranked.select(F.col("position").cast("int"), *summary.columns)


def find_quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's date ranges without a valid quote, to plan backfills.

    Weekend-only gaps are excluded.
    """
    keys = ["product_id", "price_date"]
    quotes = filter_valid_values(
        read_table(spark, data_dir, "products"), keys, "price_usd"
    )
    gaps = (
        quotes.select(keys)
        .distinct()
        .select(
            "product_id",
            F.date_add(F.lag("price_date").over(date_ordered_window()), 1).alias(
                "gap_start"
            ),
            F.date_sub("price_date", 1).alias("gap_end"),
        )
    )
    gap_lengths = {
        "missing_days": F.datediff("gap_end", "gap_start") + 1,
        "missing_weekdays": weekdays_between("gap_start", "gap_end"),
    }
    return gaps.withColumns(gap_lengths).filter(
        "missing_days > 0 AND missing_weekdays > 0"
    )


def find_stale_prices(
    spark: SparkSession, data_dir: str, *, min_closes: int = 5
) -> DataFrame:
    """List runs of identical closing prices, which may mean that a source stopped updating.

    A stale feed produces no gaps or new dimension versions, so no other check detects it.
    ``is_ongoing`` is true when the run includes the product's latest close.
    """
    price_changed = ~F.col("price_usd").eqNullSafe(
        F.lag("price_usd").over(date_ordered_window())
    )
    is_last = F.lead("price_date").over(date_ordered_window()).isNull()
    return (
        get_daily_closes(read_table(spark, data_dir, "products"))
        .withColumns(
            {"moved_on": F.when(price_changed, F.col("price_date")), "is_last": is_last}
        )
        .withColumn("first_date", F.max("moved_on").over(cumulative_window()))
        .groupBy("product_id", "price_usd", "first_date")
        .agg(
            F.max("price_date").alias("last_date"),
            F.count("*").alias("close_count"),
            F.max("is_last").alias("is_ongoing"),
        )
        .filter(F.col("close_count") >= min_closes)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving row counts and the exact p95 load timestamp per feed and price date.

    A row is late if it was loaded more than one calendar day after its price date.
    """
    keys = ["feed", "price_date"]
    feeds = {
        name: df.filter("price_date IS NOT NULL").select("price_date", "loaded_at")
        for name, df in read_feeds(spark, data_dir).items()
    }
    arrivals = union_with_label("feed", feeds).withColumn(
        "micros", epoch_micros(F.col("loaded_at"))
    )
    delay_days = F.datediff(F.col("loaded_at").cast("date"), "price_date")
    p95_micros = F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY tail)").cast(
        "bigint"
    )
    return (
        with_narrowed(arrivals, keys, "micros", "tail", fraction=0.95)
        .groupBy(keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay_days > 1).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
            F.min("loaded_at").alias("first_loaded_at"),
            from_epoch_micros(p95_micros).alias("complete_95_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def flag_price_outliers(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.5, min_prices: int = 5
) -> DataFrame:
    """Flag each product's price outliers before they create spurious dimension versions.

    Uses the modified z-score, based on the median absolute deviation (MAD), which is robust to
    outliers. The MAD is floored at 1% of the median so that flat price series can be scored.
    """
    keys = ["product_id"]
    quotes = filter_valid_values(
        read_table(spark, data_dir, "products"), keys, "price_usd"
    )
    quotes = quotes.select("product_id", "price_date", "loaded_at", "price_usd")
    hot_keys, metrics = materialize(large_groups(quotes, keys), "busy")
    quotes_with_stats = _with_mad_stats(
        lookup_join(quotes, hot_keys, keys, "left_anti")
    )
    if metrics["rows"]:
        hot_quotes, _ = materialize(
            lookup_join(quotes, hot_keys, keys, "left_semi"), "ticks"
        )
        quotes_with_stats = quotes_with_stats.unionByName(
            _with_mad_stats_for_hot_keys(hot_quotes)
        )
    deviation = F.col("price_usd") - F.col("median_price")
    floored_mad = F.greatest(
        "median_deviation", F.col("median_price") * _MIN_RELATIVE_SPREAD
    )
    return (
        quotes_with_stats.withColumn(
            "score", F.try_divide(_MAD_SCALE * deviation, floored_mad)
        )
        .filter((F.col("prices") >= min_prices) & (F.abs("score") > threshold))
        .select(*quotes.columns, "median_price", "score")
    )


def _with_mad_stats(quotes: DataFrame) -> DataFrame:
    """Add each product's price count, median and MAD in a single shuffle."""
    window = Window.partitionBy("product_id")
    stats = {
        "median_price": F.median("price_usd").over(window),
        "prices": F.count("*").over(window),
    }
    abs_deviation = F.abs(F.col("price_usd") - F.col("median_price"))
    return quotes.withColumns(stats).withColumn(
        "median_deviation", F.median(abs_deviation).over(window)
    )


def _with_mad_stats_for_hot_keys(quotes: DataFrame) -> DataFrame:
    """Add the ``_with_mad_stats`` columns for products with too many quotes for a single task."""
    keys = ["product_id"]

    def with_median(
        df: DataFrame, value_col: str, output_col: str, *extra_aggs: Column
    ) -> DataFrame:
        grouped = with_narrowed(df, keys, value_col, "middle").groupBy(keys)
        medians, _ = materialize(
            grouped.agg(F.median("middle").alias(output_col), *extra_aggs), "medians"
        )
        return lookup_join(df, medians, keys, "inner")

    quotes_with_median = with_median(
        quotes, "price_usd", "median_price", F.count("*").alias("prices")
    )
    deviations = quotes_with_median.withColumn(
        "distance", F.abs(F.col("price_usd") - F.col("median_price"))
    )
    return with_median(deviations, "distance", "median_deviation").drop("distance")
