"""Read-only data quality checks for the warehouse. Each returns its findings as a DataFrame."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricehouse.defaults import PRICE_TOLERANCE
from pricehouse.functions.money import exceeds_tolerance, nan_to_null
from pricehouse.operators.grouping import union_with_label
from pricehouse.operators.joins import lookup_join
from pricehouse.operators.rejects import first_rejection_reason, is_too_long
from pricehouse.operators.scd2 import (
    TRACKED_COLUMNS,
    ChangeRule,
    filter_current_versions,
    build_change_conditions,
    profile_staged_products,
)
from pricehouse.operators.validity import (
    VERSION_ORDER,
    is_inverted,
    last_valid_day,
    with_max_over_earlier_versions,
)
from pricehouse.schemas import (
    MEASURES,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    STORED_TYPES,
    WAREHOUSE_TABLES,
)
from pricehouse.sources.tables import read_table

# Nullable in quotes and staging, but required to load a row as a version or fact.
_REQUIRED_LOAD_COLUMNS = ("product_id", "price_date")
_NOT_NULL_COLUMNS = {
    "products": _REQUIRED_LOAD_COLUMNS,
    "staging": _REQUIRED_LOAD_COLUMNS,
    **REQUIRED_COLUMNS,
}

# Local prices are rounded as doubles but checked as decimals, so they may differ by a cent.
_ROUNDING_TOLERANCE = Decimal("0.01")


def count_constraint_violations(df: DataFrame, table: str) -> DataFrame:
    """Count the violations of each of a table's constraints in a single scan."""
    checks: dict[tuple[str, str], Column] = {}
    for name in _NOT_NULL_COLUMNS.get(table, ()):
        checks[name, "not_null"] = F.count_if(F.isnull(name))
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            checks[field.name, "length"] = F.count_if(is_too_long(field.name))
    if name := PRIMARY_KEYS.get(table):
        checks[name, "unique"] = F.count(name) - F.count_distinct(name)
    if name := MEASURES.get(table):
        limit = 10.0 ** (STORED_TYPES[name].precision - STORED_TYPES[name].scale)
        checks[name, "range"] = F.count_if(F.abs(nan_to_null(name)) >= limit)
    findings = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(rule).alias("rule"),
            n.alias("violations"),
        )
        for (name, rule), n in checks.items()
    ]
    counts = df.agg(
        F.count("*").alias("checked_rows"), F.array(*findings).alias("findings")
    )
    return counts.select("checked_rows", F.inline("findings")).select(
        "column_name", "rule", "checked_rows", "violations"
    )


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count existing and would-be load violations of key, null, length and range constraints."""
    tables = {name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}
    return union_with_label(
        "table_name",
        {name: count_constraint_violations(df, name) for name, df in tables.items()},
    )


def check_one_current_version(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal = PRICE_TOLERANCE
) -> DataFrame:
    """Find products that a merge without duplicate checks would leave with multiple current rows.

    The cause is 'stored' if the dimension already has them, and otherwise 'repeated' or
    'conflicting' staged rows, each of which would be inserted.
    """
    profiles = profile_staged_products(read_table(spark, data_dir, "staging"))
    current = filter_current_versions(read_table(spark, data_dir, "dim_product"))
    versions = current.select(
        "product_id", F.struct(*TRACKED_COLUMNS.values()).alias("version")
    )
    has_changed = F.greatest(
        *build_change_conditions(F.col("version"), ChangeRule(tolerance)).values()
    )
    current_counts = (
        lookup_join(versions, profiles, ["product_id"])
        .groupBy("product_id")
        .agg(
            F.count("*").alias("stored_current"),
            F.count_if(~has_changed).alias("kept_current"),
        )
    )
    return (
        current_counts.join(profiles, "product_id", "full")
        .fillna(0, ["stored_current", "kept_current", "staged_rows"])
        .selectExpr(
            "product_id",
            "if(kept_current > 1, 'stored', if(is_uniform, 'repeated', 'conflicting')) AS cause",
            "stored_current",
            "kept_current",
            "if(kept_current = 0, staged_rows, 0) AS would_insert",
        )
        .filter("kept_current + would_insert > 1")
    )


def check_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the facts whose product key is missing from the dimension."""
    facts = read_table(spark, data_dir, "fact_sales")
    projected_facts = facts.select(
        "sale_id", "product_key", "date_key", "price_usd", "loaded_at"
    )
    dimension_keys = read_table(spark, data_dir, "dim_product").select("product_key")
    return lookup_join(projected_facts, dimension_keys, ["product_key"], "left_anti")


def check_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each product's history for gaps, overlaps, inverted ranges and wrong current flags.

    Each version is compared with the maximum end date of all earlier versions, not just the
    previous one, so every overlap is reported when a long version spans several later ones.
    """
    dimension = read_table(spark, data_dir, "dim_product")
    end_day = F.when(~is_inverted(), last_valid_day())
    start_day = F.unix_date("valid_from")
    max_prior_end = F.when(~is_inverted(), F.col("reach"))
    checks = {
        "inverted": is_inverted(),
        "flag": ~F.col("is_current").eqNullSafe(F.isnull("valid_to").cast("smallint")),
        "overlap": start_day <= max_prior_end,
        "gap": start_day > max_prior_end + 1,
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    version_problems = with_max_over_earlier_versions(
        dimension, dimension, reach=end_day
    ).withColumn("problem", F.explode(failed_checks))
    missing_current = (
        dimension.groupBy("product_id")
        .agg(
            F.max(F.struct(*VERSION_ORDER, "valid_to")).alias("last"),
            F.count_if(F.col("is_current") == 1).alias("current_count"),
        )
        .filter("current_count = 0")
        .selectExpr("product_id", "last.*", "'no_current' AS problem")
    )
    columns = ["product_key", "problem", "product_id", "valid_from", "valid_to"]
    return version_problems.select(columns).union(missing_current.select(columns))


def check_base_price_drift(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal = PRICE_TOLERANCE
) -> DataFrame:
    """Find versions whose base price differs from a fact's price by more than ``tolerance``.

    A daily load opens a new version for such a price, so drift indicates a skipped merge, an
    edited dimension, or intraday quotes from a backfill.
    """
    price_ranges = (
        read_table(spark, data_dir, "fact_sales")
        .groupBy("product_key")
        .agg(
            F.min("price_usd").alias("min_price"), F.max("price_usd").alias("max_price")
        )
    )
    versions = read_table(spark, data_dir, "dim_product")
    return (
        versions.select("product_key", "product_id", "valid_from", "base_price")
        .join(price_ranges, "product_key")
        .withColumn(
            "drift", F.expr("greatest(max_price - base_price, base_price - min_price)")
        )
        .filter(F.col("drift") > tolerance)
    )


def check_fact_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the facts whose local price is missing or inconsistent with their USD price and rate."""
    expected = F.round(F.col("price_usd") * F.col("fx_rate"), 2)
    problem = first_rejection_reason(
        {
            "no_price": F.isnull("price_usd"),
            "no_rate": F.isnull("fx_rate") | (F.col("fx_rate") <= 0),
            "no_local_price": F.isnull("price_local"),
            "mismatch": exceeds_tolerance(
                F.col("price_local"), expected, _ROUNDING_TOLERANCE
            ),
        }
    )
    checked = read_table(spark, data_dir, "fact_sales").select(
        "sale_id",
        "date_key",
        problem.alias("problem"),
        "price_local",
        expected.cast("decimal(38,2)").alias("expected_local"),
    )
    return checked.dropna(subset="problem")
