"""SCD Type 2 product history reports: point-in-time lookups, changes and tolerance trade-offs."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.functions.money import exceeds_tolerance, to_decimal
from pricehouse.operators.series import get_daily_closes
from pricehouse.operators.validity import (
    VERSION_ORDER,
    is_inverted,
    lookup_as_of,
    build_validity_spans,
    with_max_over_earlier_versions,
)
from pricehouse.schemas import PRICE
from pricehouse.sources.storage import materialize
from pricehouse.sources.tables import read_table

CANDIDATE_TOLERANCES = tuple(map(Decimal, ("0", "0.001", "0.01", "0.1", "1")))


def lookup_version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw quote to the product dimension version that was valid on its price date."""
    quotes = read_table(spark, data_dir, "products").select(
        "product_id", "price_date", "loaded_at"
    )
    joined = lookup_as_of(
        quotes, read_table(spark, data_dir, "dim_product"), carry=["base_price"]
    )
    return joined.select(
        *quotes.columns, "product_key", "valid_from", "valid_to", "base_price"
    )


def product_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive versions of each product."""
    dimension = read_table(spark, data_dir, "dim_product")
    version = F.struct(*VERSION_ORDER, "name", "category", "base_price")
    return (
        with_max_over_earlier_versions(dimension, dimension, previous=version)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "product_key",
            "previous.product_key AS previous_key",
            "product_id",
            "valid_from AS changed_on",
            "datediff(valid_from, previous.valid_from) AS days_since_previous",
            "NOT name <=> previous.name AS name_changed",
            "NOT category <=> previous.category AS category_changed",
            "previous.base_price AS old_price",
            "base_price AS new_price",
            "base_price - previous.base_price AS price_change",
        )
    )


def compact_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive versions that differ only in price into one row per name and category.

    A gap, an overlap or an open-ended version ends the run.
    """
    dimension = read_table(spark, data_dir, "dim_product").filter(~is_inverted())
    version = F.struct(*VERSION_ORDER, "valid_to", "name", "category")
    continues_run = F.expr(
        "name <=> previous.name AND category <=> previous.category"
        " AND datediff(valid_from, previous.valid_to) <=> 1"
    )
    flagged_versions = (
        with_max_over_earlier_versions(dimension, dimension, previous=version)
        .withColumn("own_start", F.when(~continues_run, F.struct(*VERSION_ORDER)))
        .drop("previous")
    )
    flagged_versions, _ = materialize(flagged_versions, "run-starts")
    return (
        with_max_over_earlier_versions(
            flagged_versions, dimension, earlier_start=F.col("own_start")
        )
        .withColumn(
            "first_product_key", F.coalesce("own_start", "earlier_start")["product_key"]
        )
        .groupBy("first_product_key", "product_id", "name", "category")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.count("*").alias("version_count"),
            F.min("base_price").alias("min_price"),
            F.max("base_price").alias("max_price"),
        )
    )


def month_end_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build month-end catalog snapshots through the month in which the latest version starts."""
    dimension = read_table(spark, data_dir, "dim_product")
    attributes = ["name", "category", "base_price"]
    cutoff_day = dimension.agg(F.unix_date(F.last_day(F.max("valid_from")))).scalar()

    def to_month_index(epoch_day: Column) -> Column:
        day = F.date_from_unix_date(epoch_day)
        return F.year(day) * 12 + F.month(day)

    # Count a span's month ends as the month boundaries between its start and its exclusive end.
    start = F.col("span_first")
    end_exclusive = F.least("span_last", cutoff_day) + 1
    snapshot_date = F.last_day(F.add_months(F.date_from_unix_date(start), "ahead"))
    return (
        build_validity_spans(dimension, attributes)
        .withColumn("month_ends", to_month_index(end_exclusive) - to_month_index(start))
        .filter("month_ends > 0")
        .withColumn("ahead", F.expr("explode(sequence(0, month_ends - 1))"))
        .select(
            snapshot_date.alias("snapshot_date"),
            "product_id",
            "product_key",
            *attributes,
            F.datediff(snapshot_date, "valid_from").alias("price_age_days"),
        )
    )


def _simulate_price_versions(prices: Column, tolerance: Decimal) -> Column:
    """Aggregate a product's ordered prices into a version count and total drift."""

    def build_state(base: Column, version_count: Column, drift: Column) -> Column:
        drift = drift.cast("decimal(28,4)")
        return F.struct(
            base.alias("base"), version_count.alias("versions"), drift.alias("drift")
        )

    def update_state(acc: Column, price: Column) -> Column:
        base = acc["base"]
        version_count = acc["versions"]
        drift = acc["drift"]
        return F.when(
            exceeds_tolerance(price, base, tolerance),
            build_state(price, version_count + 1, drift),
        ).otherwise(build_state(base, version_count, drift + F.abs(price - base)))

    return F.aggregate(prices, build_state(prices[0], F.lit(1), F.lit(0)), update_state)


def compare_price_tolerances(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerances: Sequence[Decimal] = CANDIDATE_TOLERANCES,
) -> DataFrame:
    """Simulate the version count and base price drift that each price tolerance would produce.

    ``total_drift`` sums ``abs(close - base price)``, measured after each close is applied.
    """
    closes = get_daily_closes(read_table(spark, data_dir, "products"))
    decimal_closes = closes.withColumn("price", to_decimal(F.col("price_usd"), PRICE))
    ordered_prices = F.sort_array(F.collect_list(F.struct("price_date", "price")))[
        "price"
    ]
    series = decimal_closes.groupBy("product_id").agg(
        F.array_compact(ordered_prices).alias("prices")
    )
    simulations = {
        f"replay_{i}": _simulate_price_versions(F.col("prices"), t)
        for i, t in enumerate(tolerances)
    }

    def sum_or_zero(value: Column | str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    outcomes = [
        F.struct(
            F.lit(tolerance).cast(PRICE).alias("price_tolerance"),
            F.count("*").alias("product_count"),
            sum_or_zero(F.size("prices")).alias("close_count"),
            sum_or_zero(f"{simulation_col}.versions").alias("version_count"),
            sum_or_zero(f"{simulation_col}.drift")
            .cast("decimal(38,4)")
            .alias("total_drift"),
        )
        for simulation_col, tolerance in zip(simulations, tolerances)
    ]
    simulated = series.filter("size(prices) > 0").withColumns(simulations)
    return simulated.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )
