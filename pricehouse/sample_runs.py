"""Date-dependent jobs preconfigured for the sample tables. None of these takes a target.

Jobs never infer their business date, so a real run must pass it explicitly. Each function here
is a runnable example that writes any output to a new scratch directory.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pricehouse.analytics import volumes
from pricehouse.plans import (
    backfill,
    daily,
    dimensional,
    provisioning,
    repairs,
    staging,
    transform,
)

ROLLBACK_CUTOFF = datetime(2024, 1, 24)
STAGING_DATE = date(2024, 1, 31)
PAYLOAD_DATE = date(2024, 2, 1)
HOLDOUT_START = date(2024, 4, 1)
FEED_DATE = date(2024, 4, 30)


def daily_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load end to end for the first payload date."""
    return daily.daily_warehouse_load(spark, data_dir, run_date=PAYLOAD_DATE)


def consolidate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the feeds as of the last feed date."""
    return transform.consolidate_prices(spark, data_dir, run_date=FEED_DATE)


def consolidate_history_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the last week of feed data, joining on product only."""
    return transform.consolidate_history_by_product(spark, data_dir, run_date=FEED_DATE)


def convert_with_fallback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert to an unquoted currency, using a fallback rate of 1 on the last feed date."""
    return transform.convert_with_fallback_rate(spark, data_dir, run_date=FEED_DATE)


def consolidate_with_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and summarise the prices as of the last feed date."""
    return transform.consolidate_with_summary(spark, data_dir, run_date=FEED_DATE)


def consolidate_vendor_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the second vendor's prices as of the last feed date."""
    return transform.consolidate_vendor_feeds(spark, data_dir, run_date=FEED_DATE)


def consolidate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the product listings, assigning them the last feed date."""
    return transform.consolidate_listings(spark, data_dir, run_date=FEED_DATE)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds into staging as of the last feed date."""
    return staging.load_staging(spark, data_dir, run_date=FEED_DATE)


def preview_staging_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a staging load would reject as of the last feed date."""
    return staging.preview_staging_rejections(spark, data_dir, run_date=FEED_DATE)


def backfill_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the star schema as of the last feed date."""
    return backfill.backfill_warehouse(spark, data_dir, run_date=FEED_DATE)


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SCD2 merge for the staging date."""
    return dimensional.scd2_merge(spark, data_dir, run_date=STAGING_DATE)


def scd2_merge_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SCD2 merge for the staging date, detecting changes to and from null."""
    return dimensional.scd2_merge_null_safe(spark, data_dir, run_date=STAGING_DATE)


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batch for the staging date and return its facts."""
    return dimensional.load_facts(spark, data_dir, run_date=STAGING_DATE)


def dimensional_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batch for the staging date and return the warehouse row counts."""
    return dimensional.dimensional_load_status(spark, data_dir, run_date=STAGING_DATE)


def provision_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the catalog tables, loading the staged batch for the staging date."""
    return provisioning.provision_warehouse(spark, data_dir, run_date=STAGING_DATE)


def expire_absent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire long-absent products as of the staging date."""
    return repairs.expire_absent_products(spark, data_dir, run_date=STAGING_DATE)


def roll_back_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the last week of stored runs."""
    return repairs.roll_back_warehouse(spark, data_dir, cutoff=ROLLBACK_CUTOFF)


def predict_trading_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trading volumes, using the last month of feed data as the holdout set."""
    return volumes.predict_trading_volume(spark, data_dir, holdout_start=HOLDOUT_START)
