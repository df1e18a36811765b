"""Reports built on the star schema. Facts are aggregated before joining wherever possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.functions.dates import (
    date_from_key,
    date_key,
    date_text,
    day_numbers,
    month_key,
)
from pricehouse.operators.cleaning import fill_missing_text
from pricehouse.operators.joins import lookup_join
from pricehouse.operators.scd2 import current_versions
from pricehouse.sources.tables import read_star, read_table
from pricehouse.sources.warehouse import Batch, Warehouse

DATE_DIMENSION = "dim_date"
PRICE_MART = "price_mart"


def build_calendar(facts: DataFrame) -> DataFrame:
    """Return one row per day from the earliest to the latest fact date, with its fact count."""
    fact_counts = facts.groupBy("date_key").agg(F.count("*").alias("fact_count"))
    dates = fact_counts.select(date_from_key(F.col("date_key")).alias("date"))
    day = F.date_from_unix_date("number")
    calendar = (
        dates.agg(F.min("date").alias("first"), F.max("date").alias("last"))
        .withColumn("number", F.explode(day_numbers("first", "last")))
        .select(
            date_key(day).alias("date_key"),
            day.alias("calendar_date"),
            date_text(day).alias("date_text"),
            F.year(day).alias("year"),
            F.quarter(day).alias("quarter"),
            F.month(day).alias("month"),
            F.dayofmonth(day).alias("day"),
            (F.weekday(day) + 1).alias("weekday"),
            F.datediff("last", day).alias("days_back"),
        )
    )
    return calendar.join(fact_counts, "date_key", "left").fillna(0, "fact_count")


def build_date_dimension(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the date dimension referenced by the fact table's date keys.

    Days without facts are included, so skipped runs show up as zero counts.
    """
    calendar = build_calendar(read_table(spark, data_dir, "fact_sales"))
    snapshot = Warehouse(spark, target).apply(
        lambda batch: batch.replace(DATE_DIMENSION, calendar)
    )
    return snapshot.table(DATE_DIMENSION)


def current_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current product with its latest fact, fact count and historical version count."""
    fact = F.struct(
        "date_key", "loaded_at", "sale_id", "price_usd", "price_local", "local_currency"
    )
    version_stats = (
        read_table(spark, data_dir, "fact_sales")
        .groupBy("product_key")
        .agg(F.count("*").alias("facts"), F.max(fact).alias("latest"))
    )
    version = F.struct("product_key", "name", "category", "base_price")
    return (
        read_table(spark, data_dir, "dim_product")
        .join(version_stats, "product_key", "left")
        .groupBy("product_id")
        .agg(
            F.max(F.when(F.col("is_current") == 1, version)).alias("current"),
            F.count_if(F.col("is_current") == 0).alias("historical_versions"),
            F.expr("coalesce(sum(facts), 0)").alias("fact_count"),
            F.max("latest").alias("latest"),
        )
        .filter("current IS NOT NULL")
        .select(
            "product_id", "current.*", "historical_versions", "fact_count", "latest.*"
        )
        .drop("loaded_at", "sale_id")
    )


def category_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices and volumes by currency, category and month, with subtotals.

    Totals never span currencies. Each fact uses the category of the product version it references.
    ``level`` distinguishes a subtotal from a category that happens to be named 'ALL'.
    """
    weight = F.expr("if(volume > 0 AND price_usd IS NOT NULL, double(volume), NULL)")
    version_stats = (
        read_table(spark, data_dir, "fact_sales")
        .groupBy(
            "product_key", "local_currency", F.expr("int(date_key div 100) AS month")
        )
        .agg(
            F.count("*").alias("facts"),
            F.sum("price_usd").alias("usd_sum"),
            F.count("price_usd").alias("usd_count"),
            F.sum("price_local").alias("local_sum"),
            F.count("price_local").alias("local_count"),
            F.sum("volume").alias("volume_sum"),
            F.sum(weight * F.col("price_usd")).alias("weighted_sum"),
            F.sum(weight).alias("weight_sum"),
        )
    )
    versions = read_table(spark, data_dir, "dim_product")
    joined = fill_missing_text(version_stats.join(versions, "product_key"))

    def divide_sums(numerator_col: str, denominator_col: str) -> Column:
        return F.try_divide(F.sum(numerator_col).cast("double"), F.sum(denominator_col))

    keys = ["local_currency", "category", "month"]
    return (
        joined.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            F.expr(
                "decode(grouping_id(), 0, 'month', 1, 'category', 'currency')"
            ).alias("level"),
            F.sum("facts").alias("fact_count"),
            F.count_distinct("product_id").alias("product_count"),
            divide_sums("usd_sum", "usd_count").alias("mean_price_usd"),
            divide_sums("local_sum", "local_count").alias("mean_price_local"),
            F.sum("volume_sum").cast("decimal(38,2)").alias("total_volume"),
            divide_sums("weighted_sum", "weight_sum").alias("weighted_price_usd"),
        )
        .fillna({"category": "ALL", "month": 0})
        .selectExpr("level", "* EXCEPT (level)")
    )


def denormalize_prices(dimension: DataFrame, facts: DataFrame) -> DataFrame:
    """Add point-in-time and current product attributes to facts with a single fact table join."""
    attributes = ["name", "category", "base_price"]
    version_status = (
        F.when(F.isnull("current"), "no_current")
        .when(F.col("current.product_key") == F.col("product_key"), "current")
        .otherwise("superseded")
    )
    versions = lookup_join(
        dimension, current_versions(dimension), ["product_id"]
    ).select(
        "product_key",
        "product_id",
        *attributes,
        *(F.col("current")[name].alias(f"current_{name}") for name in attributes),
        version_status.alias("version_status"),
    )
    measures = [
        "price_usd",
        "fx_rate",
        "price_local",
        "local_currency",
        "volume",
        "rating",
    ]
    price_date = date_from_key(F.col("date_key")).alias("price_date")
    return (
        lookup_join(facts, versions, ["product_key"])
        .select("sale_id", price_date, *versions.columns[1:], *measures)
        .fillna("orphan", "version_status")
    )


def publish_price_mart(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite and return the denormalized price mart, with one row per fact.

    The table is partitioned by month and sorted by date, so date range queries skip most
    unrelated data.
    """
    denormalized = denormalize_prices(*read_star(spark, data_dir))

    def overwrite_mart(batch: Batch) -> None:
        batch.clear(PRICE_MART)
        batch.append(PRICE_MART, denormalized, ["price_date"], month_key("price_date"))

    return Warehouse(spark, target).apply(overwrite_mart).table(PRICE_MART)
