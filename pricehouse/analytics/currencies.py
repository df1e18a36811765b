"""Reports comparing exchange rates across currencies, across sources and with product prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricehouse.defaults import BASE_CURRENCY
from pricehouse.operators.correlation import correlate, correlate_pairwise
from pricehouse.operators.graphs import connected_components, find_shortest_routes
from pricehouse.operators.grouping import greatest_per
from pricehouse.operators.payloads import rate_entries
from pricehouse.operators.quantiles import with_narrowed
from pricehouse.operators.series import (
    get_daily_closes,
    get_daily_pair_rates,
    get_daily_usd_rates,
    compute_daily_returns,
)
from pricehouse.sources.landing import payload_day
from pricehouse.sources.storage import materialize
from pricehouse.sources.tables import read_table

# Treat correlations within this tolerance as tied, to allow for floating-point error in the sums.
_CORRELATION_TIE_TOLERANCE = 1e-9


def reconcile_fx_sources(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Compare the daily rate feed with the exact median of that day's polled snapshots.

    Only polled days are included. Rates are flagged as different when their absolute difference
    exceeds ``tolerance`` times the feed rate.
    """
    keys = ["price_date", "currency"]
    payloads = read_table(spark, data_dir, "rate_payloads").filter("feed = 'fx_rates'")
    entries = rate_entries(payloads).filter("value > 0")
    polls = entries.select(payload_day(), "code", "value").toDF(*keys, "value")
    polled_rates = (
        with_narrowed(materialize(polls, "polls")[0], keys, "value", "middle")
        .groupBy(keys)
        .agg(F.median("middle").alias("polled_rate"), F.count("*").alias("poll_count"))
    )
    polled_rates, _ = materialize(polled_rates, "polled-rates")
    feed_rates = (
        get_daily_usd_rates(read_table(spark, data_dir, "fx_rates"))
        .withColumnRenamed("fx_rate", "feed_rate")
        .join(polled_rates.select("price_date").distinct(), "price_date", "left_semi")
    )
    abs_diff = F.abs(F.col("polled_rate") - F.col("feed_rate"))
    status = (
        F.when(F.isnull("polled_rate"), "feed_only")
        .when(F.isnull("feed_rate"), "polled_only")
        .when(abs_diff > F.col("feed_rate") * tolerance, "differs")
        .otherwise("agrees")
    )
    return (
        feed_rates.join(polled_rates, keys, "full")
        .select(*keys, status.alias("status"), "feed_rate", "polled_rate", "poll_count")
        .fillna(0, "poll_count")
    )


def check_cross_rates(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Validate each quoted cross rate against the rate implied by its two USD legs."""
    fx_rates = read_table(spark, data_dir, "fx_rates")
    is_cross = (F.col("base_currency") != BASE_CURRENCY) & (
        F.col("quote_currency") != BASE_CURRENCY
    )
    crosses = get_daily_pair_rates(fx_rates.filter(is_cross))
    legs = get_daily_usd_rates(fx_rates)
    for side in ("base", "quote"):
        leg = legs.withColumnsRenamed(
            {"currency": f"{side}_currency", "fx_rate": f"{side}_leg"}
        )
        crosses = crosses.join(leg, ["price_date", f"{side}_currency"], "left")
    status = (
        F.when(F.isnull("implied_rate"), "unchecked")
        .when(F.col("ratio").between(1 - tolerance, 1 + tolerance), "consistent")
        .otherwise("mispriced")
    )
    return crosses.selectExpr(
        "price_date",
        "base_currency",
        "quote_currency",
        "fx_rate AS quoted_rate",
        "quote_leg / base_leg AS implied_rate",
        "try_divide(fx_rate, quote_leg / base_leg) AS ratio",
    ).withColumn("status", status)


def fx_conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each currency's daily USD rate, using cross rates where needed.

    A quote is inverted when the reverse pair has no direct quote. Currencies with no path
    to USD on a given day get nulls.
    """
    candidate_edges = get_daily_pair_rates(
        read_table(spark, data_dir, "fx_rates")
    ).selectExpr(
        "price_date",
        "stack(2, base_currency, quote_currency, true, fx_rate,"
        " quote_currency, base_currency, false, 1 / fx_rate) AS (currency, next, is_quoted, rate)",
    )
    edges = greatest_per(
        candidate_edges, ["price_date", "currency", "next"], ["is_quoted"], ["rate"]
    )
    routes = find_shortest_routes(edges.drop("is_quoted"), BASE_CURRENCY)
    return routes.withColumnRenamed("rate", "usd_rate")


def _compute_currency_returns(rates: DataFrame) -> DataFrame:
    return compute_daily_returns(rates, "currency", "fx_rate").select(
        "currency", "price_date", "log_return"
    )


def _correlate_currency_pairs(rates: DataFrame, min_days: int) -> DataFrame:
    pairs = correlate_pairwise(_compute_currency_returns(rates), min_days)
    return pairs.withColumnsRenamed({"left_id": "currency_a", "right_id": "currency_b"})


def currency_correlations(
    spark: SparkSession, data_dir: str, *, min_days: int = 30
) -> DataFrame:
    """Compute pairwise correlations between the currencies' daily log returns against USD.

    Pegged currencies are excluded because their correlation is undefined.
    """
    return _correlate_currency_pairs(
        get_daily_usd_rates(read_table(spark, data_dir, "fx_rates")), min_days
    )


def currency_blocs(
    spark: SparkSession,
    data_dir: str,
    *,
    min_days: int = 30,
    min_correlation: float = 0.9,
) -> DataFrame:
    """Group currencies into blocs: connected components linked by highly correlated returns."""
    rates = get_daily_usd_rates(read_table(spark, data_dir, "fx_rates"))
    correlated_pairs = _correlate_currency_pairs(rates, min_days).filter(
        F.col("correlation") >= min_correlation
    )
    symmetric_edges_expr = (
        "stack(2, currency_a, currency_b, currency_b, currency_a) AS (node, neighbour)"
    )
    edges, _ = materialize(correlated_pairs.selectExpr(symmetric_edges_expr), "links")
    labels = connected_components(edges)
    members = (
        labels.join(
            labels.groupBy("component").agg(F.count("*").alias("size")), "component"
        )
        .join(edges.groupBy("node").agg(F.count("*").alias("links")), "node")
        .withColumnRenamed("node", "currency")
    )
    currencies = rates.select("currency").distinct()
    return currencies.join(members, "currency", "left").selectExpr(
        "currency",
        "coalesce(component, currency) AS bloc",
        "coalesce(size, 1) AS bloc_size",
        "coalesce(links, 0) AS link_count",
    )


def product_currency_exposure(
    spark: SparkSession, data_dir: str, *, min_days: int = 20
) -> DataFrame:
    """Return each product's most strongly correlated currency by daily returns, with its beta."""
    product_returns = compute_daily_returns(
        get_daily_closes(read_table(spark, data_dir, "products"))
    )
    candidates = correlate(
        product_returns.select("product_id", "price_date", "log_return"),
        _compute_currency_returns(
            get_daily_usd_rates(read_table(spark, data_dir, "fx_rates"))
        ),
        min_days,
        near_best=_CORRELATION_TIE_TOLERANCE,
    ).withColumnsRenamed({"left_id": "product_id", "right_id": "currency"})
    abs_correlation = F.abs("correlation")
    return (
        candidates.withColumn(
            "best", F.max(abs_correlation).over(Window.partitionBy("product_id"))
        )
        .filter(abs_correlation >= F.col("best") - _CORRELATION_TIE_TOLERANCE)
        .groupBy("product_id")
        .agg(
            F.min(F.struct("currency", "day_count", "correlation", "beta")).alias(
                "first"
            )
        )
        .select("product_id", "first.*")
    )
