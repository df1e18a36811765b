"""Approximate aggregates from fixed-size sketches, using one scan and no shuffle of input rows.

Input splits are first coalesced to one partition per core, so the number of sketches to merge
depends on cluster size rather than data volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.operators.cleaning import fill_missing_text
from pricehouse.operators.skew import get_parallelism
from pricehouse.sources.tables import read_table

# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5000
# Theta sketches are exact up to 2**14 ids, and have a standard error of 0.8% beyond.
_THETA_BITS = 14
_TRAILING_DAYS = (1, 7, 30)


def _read_quotes(spark: SparkSession, data_dir: str, condition: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "products")
        .filter(condition)
        .coalesce(get_parallelism(spark))
    )


def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate price percentiles per category and overall, with rank error well below 0.1%.

    Each estimate is an observed price from its group.
    """
    prices = fill_missing_text(
        _read_quotes(spark, data_dir, "price_usd IS NOT NULL AND NOT isnan(price_usd)")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        prices.rollup("category")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("price_usd", probabilities, _QUANTILE_ACCURACY).alias(
                "price"
            ),
            F.lit(list(percentiles)).alias("percentile"),
        )
        .selectExpr("category", "value_count", "inline(arrays_zip(percentile, price))")
        .selectExpr(
            "if(category IS NULL, 'all', 'category') AS scope",
            "coalesce(category, 'ALL') AS category",
            "percentile",
            "value_count",
            "price",
        )
    )


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products quoted per day and in the trailing 7 and 30 days.

    One sketch is built per day and merged into every window that contains that day. A theta
    sketch keeps the smallest hashes, so it is unaffected by duplicates or row order.
    """
    daily_sketches = (
        _read_quotes(
            spark, data_dir, "product_id IS NOT NULL AND price_date IS NOT NULL"
        )
        .groupBy("price_date")
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(F.xxhash64("product_id"), _THETA_BITS).alias("sketch"),
        )
    )
    age = F.col("age")
    estimates = [
        F.theta_sketch_estimate(
            F.theta_union_agg(F.when(age < days, F.col("sketch")), _THETA_BITS)
        )
        .cast("bigint")
        .alias(f"products_{days}d")
        for days in _TRAILING_DAYS
    ]
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(_TRAILING_DAYS) - 1)))
        )
        .groupBy(F.date_add("price_date", age).alias("price_date"))
        .agg(F.max(F.when(age == 0, F.col("row_count"))).alias("row_count"), *estimates)
        .filter("row_count IS NOT NULL")
    )


def approx_frequent_products(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find the most frequent products (heavy hitters) in the feed.

    Products with more than ``share`` of the rows are always included, and those with less than
    half of that never are. The count error is far smaller than the gap between these thresholds.
    """
    min_share = 0.75 * share
    top_k_expr = (
        f"approx_top_k(product_id, {math.ceil(2 / share)}, {math.ceil(30 / share)})"
    )
    return (
        _read_quotes(spark, data_dir, "product_id IS NOT NULL")
        .selectExpr("count(*) AS total_rows", f"{top_k_expr} AS heaviest")
        .selectExpr("inline(heaviest) AS (product_id, estimated_rows)", "total_rows")
        .filter(F.col("estimated_rows") >= F.col("total_rows") * min_share)
    )
