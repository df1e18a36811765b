"""Jobs that extract the three feeds from landed rate responses.

Each job reads JSON files from ``landing``. If it is not set, the archived responses in ``data_dir``
are first written to a new landing directory, so replays use the same code path as live data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.defaults import BASE_CURRENCY, HISTORY_DAYS
from pricehouse.errors import EmptyInputError
from pricehouse.operators.grouping import union_with_label
from pricehouse.operators.payloads import (
    EXTRAS_ID_PREFIX,
    NOT_A_NUMBER,
    describe_payloads,
    extract_feed,
    with_ratings,
)
from pricehouse.operators.summary import date_coverage
from pricehouse.schemas import FEEDS
from pricehouse.session import run_concurrently
from pricehouse.sources.landing import land_payloads, read_landed
from pricehouse.sources.tables import read_ratings, read_table
from pricehouse.sources.warehouse import QUARANTINE_TABLE, Batch, Snapshot, Warehouse


def publish_feeds(warehouse: Warehouse, **feeds: DataFrame) -> Snapshot:
    """Overwrite each feed's table with its extract. Nothing is published if any extract is empty.

    Failed requests, malformed bodies and non-numeric entries are quarantined.
    """

    def write_feed(batch: Batch, feed: str) -> None:
        if not batch.replace(feed, feeds[feed])[feed]:
            raise EmptyInputError(f"the {feed} payloads gave no rows")

    def process_batch(batch: Batch) -> None:
        run_concurrently(
            batch.spark, *(partial(write_feed, batch, feed) for feed in feeds)
        )

    return warehouse.apply(process_batch)


def _read_landed_payloads(
    spark: SparkSession, data_dir: str, landing: str | None, *feeds: str
) -> DataFrame:
    if landing is None:
        archive_df = read_table(spark, data_dir, "rate_payloads")
        if feeds:
            landing = land_payloads(
                archive_df.filter(F.col("feed").isin(*feeds)), group_by=["feed"]
            )
        else:
            landing = land_payloads(archive_df)
    return read_landed(spark, landing)


def scan_payloads(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate each landed response and report its shape and record count.

    With ``strict``, evaluating the result fails on the first malformed body.
    """
    return describe_payloads(_read_landed_payloads(spark, data_dir, landing), strict)


def extract_products(
    spark: SparkSession,
    data_dir: str,
    *,
    history_days: int = HISTORY_DAYS,
    landing: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish one product per currency and day, priced at the inverse of its rate."""
    products_df = extract_feed(
        _read_landed_payloads(spark, data_dir, landing, "products"),
        "products",
        history_days,
    )
    snapshot = publish_feeds(Warehouse(spark, target), products=products_df)
    return snapshot.table("products").drop("loaded_at")


def extract_fx_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    history_days: int = HISTORY_DAYS,
    base_currency: str = BASE_CURRENCY,
    landing: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish one exchange rate per currency and day, rounded to four decimal places.

    ``base_currency`` only labels the rows with the requested base; it does not convert the rates.
    """
    payloads_df = _read_landed_payloads(spark, data_dir, landing, "fx_rates")
    fx_rates_df = extract_feed(
        payloads_df, "fx_rates", history_days, base_currency=base_currency
    )
    snapshot = publish_feeds(Warehouse(spark, target), fx_rates=fx_rates_df)
    return snapshot.table("fx_rates").drop("loaded_at")


def extract_extras(
    spark: SparkSession,
    data_dir: str,
    *,
    history_days: int = HISTORY_DAYS,
    id_prefix: str = EXTRAS_ID_PREFIX,
    landing: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish daily volumes from the first ten entries of each nested snapshot.

    Responses do not include ratings; ``extract_rated_extras`` adds them from a lookup table.
    """
    payloads_df = _read_landed_payloads(spark, data_dir, landing, "extras")
    extras_df = extract_feed(payloads_df, "extras", history_days, id_prefix=id_prefix)
    snapshot = publish_feeds(Warehouse(spark, target), extras=extras_df)
    return snapshot.table("extras").drop("loaded_at")


def extract_rated_extras(
    spark: SparkSession,
    data_dir: str,
    *,
    history_days: int = HISTORY_DAYS,
    id_prefix: str = EXTRAS_ID_PREFIX,
    ratings: str | None = None,
    landing: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish the daily volumes from ``extract_extras``, enriched with the rating as of each date.

    ``ratings`` points to a Parquet table of rating decisions, by default the one in ``data_dir``.
    """
    payloads_df = _read_landed_payloads(spark, data_dir, landing, "extras")
    extras_df = extract_feed(payloads_df, "extras", history_days, id_prefix=id_prefix)
    rated_df = with_ratings(extras_df, read_ratings(spark, data_dir, ratings))
    return (
        publish_feeds(Warehouse(spark, target), extras=rated_df)
        .table("extras")
        .drop("loaded_at")
    )


def extract_all_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    history_days: int = HISTORY_DAYS,
    landing: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish all three feeds in one commit and report each feed's date coverage."""
    payloads_df = _read_landed_payloads(spark, data_dir, landing, *FEEDS)
    extracts = {feed: extract_feed(payloads_df, feed, history_days) for feed in FEEDS}
    snapshot = publish_feeds(Warehouse(spark, target), **extracts)
    dates_df = union_with_label(
        "feed", {feed: snapshot.table(feed).select("price_date") for feed in FEEDS}
    )
    rejected_counts_df = (
        snapshot.written(QUARANTINE_TABLE)
        .filter(F.col("reason") != NOT_A_NUMBER)
        .groupBy(F.col("source").alias("feed"))
        .agg(F.count("*").alias("unused_payloads"))
    )
    return (
        date_coverage(dates_df, ["feed"])
        .join(rejected_counts_df, "feed", "left")
        .fillna(0)
    )
