"""Backfill jobs that build multiple days of product history in one run, by event date."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.defaults import LOCAL_CURRENCY, MISSING_TEXT, PRICE_TOLERANCE
from pricehouse.functions.dates import date_from_key
from pricehouse.operators.cleaning import fill_missing_numbers, fill_missing_text
from pricehouse.operators.consolidation import consolidate
from pricehouse.operators.facts import as_facts, key_to_own_date, with_versions
from pricehouse.operators.grouping import greatest_per
from pricehouse.operators.joins import REUSE_PARTITIONING_CONF, lookup_join
from pricehouse.operators.keys import fingerprint, fingerprint_input_files
from pricehouse.operators.rejects import (
    filter_accepted,
    conform_to_schema,
    first_rejection_reason,
    mark_rejected,
)
from pricehouse.operators.scd2 import ChangeRule, merge_daily_history
from pricehouse.operators.skew import (
    repartition_by_key,
    find_hot_keys,
    is_hot_key,
    repartition_hot_rows,
    hashed_key_window,
)
from pricehouse.operators.validity import lookup_as_of
from pricehouse.plans.staging import as_staged
from pricehouse.schemas import AUDIT_TIMES, SCHEMAS, stored_schema
from pricehouse.session import session_settings, run_concurrently
from pricehouse.sources import star, storage
from pricehouse.sources.tables import (
    Feeds,
    read_feeds,
    read_table,
    require_non_empty_feeds,
)
from pricehouse.sources.warehouse import Batch

_OBSERVATION_SCHEMA = stored_schema(SCHEMAS["products"])


def _union_product_ids(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.select("product_id").union(right.select("product_id"))


def _get_latest_daily_observations(
    observations: DataFrame, proxy_df: DataFrame
) -> DataFrame:
    """Return the latest observation for each product and day, partitioned by product."""
    order = ["loaded_at", "price_usd", "name", "category"]
    deduplicate = partial(greatest_per, keys=["product_id", "price_date"], order=order)
    next_day = F.lead("price_date").over(
        hashed_key_window("product_id").orderBy("price_date", *order)
    )
    return (
        repartition_by_key(observations, "product_id", deduplicate, proxy_df)
        .withColumn("next_day", next_day)
        .filter("next_day IS NULL OR next_day > price_date")
        .drop("next_day")
    )


def _fill_and_conform_quotes(products: DataFrame) -> DataFrame:
    validated = mark_rejected(
        products, "products", F.when(F.isnull("price_date"), "no_price_date")
    )
    return conform_to_schema(
        fill_missing_text(fill_missing_numbers(validated)),
        _OBSERVATION_SCHEMA,
        "products",
    )


def _catch_up(batch: Batch, quotes: DataFrame, rule: ChangeRule) -> None:
    """Merge the quotes dated after each product's latest ``valid_from`` into its history."""
    watermarks = (
        star.read_dimension(batch)
        .groupBy("product_id")
        .agg(F.max("valid_from").alias("known"))
    )
    new_observations = (
        _get_latest_daily_observations(filter_accepted(quotes), quotes)
        .join(watermarks, "product_id", "left")
        .filter("known IS NULL OR price_date > known")
    )
    star.write_versions(
        batch,
        merge_daily_history(
            star.read_current_versions(batch), new_observations, batch.run_time, rule
        ),
    )


def scd2_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: Decimal = PRICE_TOLERANCE,
    target: str | None = None,
) -> DataFrame:
    """Backfill the dimension from all dated quotes, as if merged day by day, and return it.

    Each day uses its most recently loaded quote. Stored history is never rewritten, so
    late-arriving quotes for days it already covers are skipped and the job is idempotent.
    """
    products = read_table(spark, data_dir, "products")
    quotes = _fill_and_conform_quotes(products)

    def process_batch(batch: Batch) -> None:
        run_concurrently(
            spark,
            lambda: _catch_up(batch, quotes, ChangeRule(tolerance)),
            lambda: batch.quarantine(quotes),
        )

    batch_id = f"versions-{tolerance}-{fingerprint_input_files(products)}"
    state = star.open_star(spark, data_dir, target).apply(process_batch, batch_id)
    return star.read_dimension(state).drop(*AUDIT_TIMES)


def _append_facts_from_feeds(
    batch: Batch, feeds: Feeds, run_date: date, local_currency: str
) -> None:
    """Consolidate the feeds and append each row as a fact keyed to the version valid on its date.

    Quotes are shuffled once by product, and that partitioning is reused for cleaning and for the
    joins to extras and versions. Only quotes for hot products are reshuffled at each step.
    """

    def build_keyed_rows(predicate: Column, by_product: bool) -> DataFrame:
        filtered_feeds = Feeds(
            feeds.products.filter(predicate),
            feeds.fx_rates,
            feeds.extras.filter(predicate),
        )
        partition_cols = ["product_id"] if by_product else []
        consolidated = consolidate(
            filtered_feeds,
            run_date,
            local_currency,
            batch.run_time,
            partition_by=partition_cols,
        )
        conformed = as_staged(
            consolidated if by_product else repartition_hot_rows(consolidated),
            batch.run_time,
        )
        return key_to_own_date(
            conformed, star.read_dimension(batch).filter(predicate), in_place=by_product
        )

    if hot_keys := find_hot_keys(
        fill_missing_text(_union_product_ids(feeds.products, feeds.extras)),
        ["product_id"],
    ):
        is_hot = is_hot_key(hot_keys, [f"coalesce(product_id, '{MISSING_TEXT}')"])
        staged = build_keyed_rows(~is_hot, by_product=True).union(
            build_keyed_rows(is_hot, by_product=False)
        )
    else:
        staged = build_keyed_rows(F.lit(True), by_product=True)
    with session_settings(batch.spark, REUSE_PARTITIONING_CONF):
        star.append_facts(batch, as_facts(staged))


def backfill_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date,
    local_currency: str = LOCAL_CURRENCY,
    tolerance: Decimal = PRICE_TOLERANCE,
    target: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Backfill the dimension and facts from the raw feeds, and return the appended facts.

    Each fact references the version valid on its event date. Rows that violate the schema, have no
    date or match no version are quarantined. The default batch ID is a fingerprint of the feeds'
    contents, so reruns are idempotent; pass ``batch_id`` to skip the fingerprinting scan.
    """
    feeds = require_non_empty_feeds(read_feeds(spark, data_dir))

    def process_batch(batch: Batch) -> None:
        _catch_up(
            batch, _fill_and_conform_quotes(feeds.products), ChangeRule(tolerance)
        )
        _append_facts_from_feeds(batch, feeds, run_date, local_currency)

    batch_id = batch_id or f"backfill-{local_currency}-{fingerprint(*feeds)}"
    state = star.open_star(spark, data_dir, target).apply(process_batch, batch_id)
    return with_versions(state.written(star.FACT_TABLE), star.read_dimension(state))


def _get_fact_observations(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Derive daily observations of product name, category and price from the stored facts."""
    priced_facts = facts.dropna(subset="price_usd")
    return (
        greatest_per(
            priced_facts, ["product_key", "date_key"], ["loaded_at", "price_usd"]
        )
        .join(dimension, "product_key")
        .withColumn("price_date", date_from_key(F.col("date_key")))
        .dropna(subset="price_date")
        .select(_OBSERVATION_SCHEMA.names)
    )


def _get_quote_observations(products: DataFrame) -> DataFrame:
    """Cast quotes without filling nulls, marking incomplete or nonconforming rows as rejected."""
    rejection_reason = first_rejection_reason(
        {
            "no_product_id": F.isnull("product_id"),
            "no_price_date": F.isnull("price_date"),
            "no_price": F.isnull("price_usd") | F.isnan("price_usd"),
        }
    )
    return conform_to_schema(
        mark_rejected(products, "products", rejection_reason),
        _OBSERVATION_SCHEMA,
        "products",
    )


def _rekey_facts(
    facts: DataFrame, old_dimension: DataFrame, new_dimension: DataFrame
) -> DataFrame:
    """Rekey each fact to the rebuilt version valid on its date, or mark it rejected if none is."""
    foreign_keys = ["product_key", "date_key"]
    product_days = (
        facts.select(foreign_keys)
        .distinct()
        .join(old_dimension.select("product_key", "product_id"), "product_key")
        .withColumn("price_date", date_from_key(F.col("date_key")))
        .withColumnRenamed("product_key", "old_key")
    )
    key_mapping = lookup_as_of(product_days, new_dimension, disjoint=True).selectExpr(
        "old_key AS product_key", "date_key", "product_key AS new_key"
    )
    joined = lookup_join(facts, key_mapping, foreign_keys)
    validated = mark_rejected(
        joined, "fact_sales", F.when(F.isnull("new_key"), "no_valid_version")
    )
    return validated.withColumn("product_key", F.col("new_key"))


def rebuild_product_history(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: Decimal = PRICE_TOLERANCE,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the dimension from all facts and quotes by event date, and return it.

    This applies late-arriving rows in the correct order. Stored facts are rekeyed to the new
    versions in the same commit; facts with no valid version are quarantined.
    """
    quotes = _get_quote_observations(read_table(spark, data_dir, "products"))

    def process_batch(batch: Batch) -> None:
        old_dimension = star.read_dimension(batch)
        facts = batch.table(star.FACT_TABLE)
        observations = fill_missing_text(
            _get_fact_observations(facts, old_dimension).unionByName(
                filter_accepted(quotes)
            )
        )
        product_ids = _union_product_ids(quotes, old_dimension)
        daily_observations = _get_latest_daily_observations(observations, product_ids)
        empty_dimension = old_dimension.filter(F.lit(False))
        new_dimension = merge_daily_history(
            empty_dimension, daily_observations, batch.run_time, ChangeRule(tolerance)
        )
        run_concurrently(
            spark,
            lambda: star.replace_dimension(batch, new_dimension),
            lambda: batch.quarantine(quotes),
        )
        star.replace_facts(
            batch, _rekey_facts(facts, old_dimension, star.read_dimension(batch))
        )

    warehouse = star.open_star(
        spark, data_dir, target, [star.DIMENSION_TABLE, star.FACT_TABLE]
    )
    state = warehouse.apply(process_batch, storage.unique_name(star.REBUILD))
    return star.read_dimension(state).drop(*AUDIT_TIMES)
