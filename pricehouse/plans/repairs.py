"""Idempotent jobs that repair the stored star schema."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.defaults import LOCAL_CURRENCY
from pricehouse.functions.dates import date_from_key, date_key, time_literal
from pricehouse.functions.money import local_amount, to_decimal
from pricehouse.operators.joins import lookup_join
from pricehouse.operators.scd2 import close_versions
from pricehouse.operators.series import get_daily_usd_rates
from pricehouse.operators.validity import (
    OPEN_END_DAY,
    lookup_as_of,
    build_validity_spans,
)
from pricehouse.schemas import AMOUNT, AUDIT_TIMES, RATE
from pricehouse.session import run_concurrently
from pricehouse.sources import star
from pricehouse.sources.tables import read_table
from pricehouse.sources.warehouse import Batch

# Each repair writes an audit log in the same commit as its changes.
REMOVED_RERUNS_TABLE = "removed_reruns"
KEY_MOVES_TABLE = "fact_key_moves"
RESTATEMENTS_TABLE = "fact_restatements"
EXPIRED_PRODUCTS_TABLE = "expired_products"
INTERVAL_FIXES_TABLE = "interval_fixes"
REOPENED_VERSIONS_TABLE = "reopened_versions"


def find_rerun_duplicates(facts_df: DataFrame) -> DataFrame:
    """Return facts that duplicate an earlier load's, ignoring ``sale_id`` and ``loaded_at``."""
    dedup_cols = [
        name for name in facts_df.columns if name not in ("sale_id", "loaded_at")
    ]
    keyed_df = facts_df.withColumn("contents", F.struct(*dedup_cols))
    reloaded_df = (
        keyed_df.groupBy("contents")
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
        )
        .filter("first_load < last_load")
    )
    is_rerun = F.col("loaded_at") > F.col("first_load")
    duplicates_df = lookup_join(
        keyed_df.drop(*dedup_cols), reloaded_df, ["contents"], "left_semi", is_rerun
    )
    return duplicates_df.select("sale_id", "loaded_at", "contents.*").select(
        facts_df.columns
    )


def remove_rerun_facts(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Remove duplicate facts appended by reruns, and return the fact table.

    Identical facts within a single run are legitimate and are kept. Removed rows are logged in
    full, and only the directories containing the affected dates are rewritten.
    """

    def remove_duplicates(duplicates_df: DataFrame, facts_df: DataFrame) -> DataFrame:
        return lookup_join(
            facts_df, duplicates_df.select("sale_id"), ["sale_id"], "left_anti"
        )

    def process_batch(batch: Batch) -> None:
        duplicates_df = find_rerun_duplicates(batch.table(star.FACT_TABLE))
        metrics = batch.append(
            REMOVED_RERUNS_TABLE, duplicates_df, days=F.collect_set("date_key")
        )
        batch.report(removed_facts=metrics[REMOVED_RERUNS_TABLE])
        if metrics["days"]:
            date_filter = F.col("date_key").isin(*metrics["days"])
            star.rewrite_facts(
                batch,
                date_filter,
                partial(remove_duplicates, batch.written(REMOVED_RERUNS_TABLE)),
            )

    return (
        star.open_star(spark, data_dir, target, [star.FACT_TABLE])
        .apply(process_batch)
        .table(star.FACT_TABLE)
    )


def cluster_facts(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Cluster the fact table by date and product, and return monthly control totals.

    Backfills and late-arriving rows spread a date across many files. After clustering, each file
    covers a narrow range, so date and product filters can skip data using Parquet statistics.
    ``sale_id`` is in the range key so that even a single product and date can span files.
    """

    def process_batch(batch: Batch) -> None:
        facts_df = batch.table(star.FACT_TABLE)
        star.replace_facts(
            batch, facts_df.repartitionByRange(*star.FACT_ORDER, "sale_id")
        )

    return (
        star.open_star(spark, data_dir, target, [star.FACT_TABLE])
        .apply(process_batch)
        .table(star.FACT_TABLE)
        .groupBy(F.expr("int(date_key div 100) AS month"))
        .agg(
            F.count("*").alias("fact_count"),
            F.sum("price_usd").cast("decimal(38,4)").alias("price_usd_sum"),
        )
    )


def build_rekey_mapping(facts_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Map each (product_key, date_key) outside its version's interval to the valid version.

    Only distinct key pairs are checked, which avoids shuffling the full fact rows.
    """
    versions_df = dimension_df.select(
        "product_key", "product_id", "valid_from", "valid_to"
    )
    mismatched_df = (
        facts_df.select("product_key", "date_key")
        .distinct()
        .withColumn("price_date", date_from_key(F.col("date_key")))
        .join(versions_df, "product_key")
        .filter("price_date < valid_from OR price_date > valid_to")
        .selectExpr("product_key AS old_key", "date_key", "product_id", "price_date")
    )
    return lookup_as_of(mismatched_df, dimension_df).selectExpr(
        "old_key AS product_key",
        "date_key",
        "product_id",
        "product_key AS new_product_key",
    )


def rekey_late_facts(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rekey facts to the dimension version valid on their date, and return the mismatched facts.

    The daily load assigns a late-arriving quote to the version current at load time. A fact with
    no valid version for its date is reported as 'uncovered' and keeps its key.
    """
    join_keys = ["product_key", "date_key"]

    def rekey(mapping_df: DataFrame, facts_df: DataFrame) -> DataFrame:
        new_key = F.coalesce("new_product_key", "product_key")
        return lookup_join(facts_df, mapping_df, join_keys).withColumn(
            "product_key", new_key
        )

    def process_batch(batch: Batch) -> None:
        mapping_df = build_rekey_mapping(
            batch.table(star.FACT_TABLE), star.read_dimension(batch)
        )
        covered_dates = F.collect_set(
            F.when(F.isnotnull("new_product_key"), F.col("date_key"))
        )
        if date_keys := batch.append(KEY_MOVES_TABLE, mapping_df, days=covered_dates)[
            "days"
        ]:
            date_filter = F.col("date_key").isin(*date_keys)
            star.rewrite_facts(
                batch, date_filter, partial(rekey, batch.written(KEY_MOVES_TABLE))
            )

    warehouse = star.open_star(
        spark, data_dir, target, [star.DIMENSION_TABLE, star.FACT_TABLE]
    )
    original_facts_df = warehouse.table(star.FACT_TABLE).select("sale_id", *join_keys)
    mapping_df = warehouse.apply(process_batch).written(KEY_MOVES_TABLE)
    return lookup_join(original_facts_df, mapping_df, join_keys, "inner").selectExpr(
        "sale_id",
        "product_id",
        "date_key",
        "product_key AS old_product_key",
        "new_product_key",
        "if(new_product_key IS NULL, 'uncovered', 'rekeyed') AS action",
    )


def with_restatements(
    facts_df: DataFrame, fx_rates_df: DataFrame, currency: str
) -> DataFrame:
    """Add the ``new_fx_rate``, ``new_price_local`` and ``is_restated`` columns to the facts."""
    daily_rates_df = get_daily_usd_rates(fx_rates_df, currency).select(
        F.col("currency").alias("local_currency"),
        date_key("price_date").alias("date_key"),
        to_decimal(F.col("fx_rate"), RATE).alias("new_fx_rate"),
    )
    amount = local_amount(F.col("price_usd"), F.col("new_fx_rate"))
    is_revised = F.expr("new_fx_rate IS NOT NULL AND NOT new_fx_rate <=> fx_rate")
    is_in_range = F.expr("price_usd IS NULL OR new_price_local IS NOT NULL")
    return (
        lookup_join(facts_df, daily_rates_df, ["local_currency", "date_key"])
        .withColumn("new_price_local", F.when(is_revised, to_decimal(amount, AMOUNT)))
        .withColumn("is_restated", is_revised & is_in_range)
    )


def restate_local_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    local_currency: str = LOCAL_CURRENCY,
    target: str | None = None,
) -> DataFrame:
    """Update facts with late-arriving or revised rates, and return their old and new values.

    A fact is left unchanged if a new value would overflow its decimal column.
    """
    fx_rates_df = read_table(spark, data_dir, "fx_rates")

    def restate(facts_df: DataFrame) -> DataFrame:
        column_updates = {
            "fx_rate": F.expr("if(is_restated, new_fx_rate, fx_rate)"),
            "price_local": F.expr("if(is_restated, new_price_local, price_local)"),
        }
        return with_restatements(facts_df, fx_rates_df, local_currency).withColumns(
            column_updates
        )

    def process_batch(batch: Batch) -> None:
        facts_df = with_restatements(
            batch.table(star.FACT_TABLE), fx_rates_df, local_currency
        )
        changes_df = facts_df.filter("is_restated").selectExpr(
            "sale_id",
            "date_key",
            "fx_rate AS old_fx_rate",
            "new_fx_rate",
            "price_local AS old_price_local",
            "new_price_local",
        )
        if date_keys := batch.append(
            RESTATEMENTS_TABLE, changes_df, days=F.collect_set("date_key")
        )["days"]:
            star.rewrite_facts(batch, F.col("date_key").isin(*date_keys), restate)

    return (
        star.open_star(spark, data_dir, target, [star.FACT_TABLE])
        .apply(process_batch)
        .written(RESTATEMENTS_TABLE)
    )


def last_seen(dimension_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return each product's latest version start date or fact date, whichever is later."""
    last_fact_date = F.max(date_from_key(F.col("date_key"))).alias("last_fact")
    return (
        dimension_df.join(
            facts_df.groupBy("product_key").agg(last_fact_date), "product_key", "left"
        )
        .groupBy("product_id")
        .agg(F.max(F.greatest("valid_from", "last_fact")).alias("last_seen"))
    )


def expire_absent_products(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date,
    absent_days: int = 30,
    target: str | None = None,
) -> DataFrame:
    """Close and return the current versions of products absent for more than ``absent_days``.

    The daily merge never expires these; it leaves products missing from the batch unchanged.
    """
    staged_ids_df = (
        read_table(spark, data_dir, "staging").select("product_id").distinct()
    )

    def process_batch(batch: Batch) -> None:
        current_df = star.read_current_versions(batch)
        expired_df = (
            last_seen(star.read_dimension(batch), batch.table(star.FACT_TABLE))
            .withColumn("days_absent", F.datediff(F.lit(run_date), "last_seen"))
            .filter(F.col("days_absent") > absent_days)
            .join(staged_ids_df, "product_id", "left_anti")
            .join(current_df.select("product_id").distinct(), "product_id", "left_semi")
        )
        if batch.append(EXPIRED_PRODUCTS_TABLE, expired_df)[EXPIRED_PRODUCTS_TABLE]:
            flagged_df = lookup_join(
                current_df, batch.written(EXPIRED_PRODUCTS_TABLE), ["product_id"]
            )
            end_date = F.when(F.isnotnull("last_seen"), F.lit(run_date - timedelta(1)))
            star.write_versions(
                batch, close_versions(flagged_df, end_date, batch.run_time)
            )

    snapshot = star.open_star(
        spark, data_dir, target, [star.DIMENSION_TABLE, star.FACT_TABLE]
    ).apply(process_batch)
    closed_df = lookup_join(
        snapshot.written(star.CLOSED_VERSIONS_TABLE),
        snapshot.written(EXPIRED_PRODUCTS_TABLE),
        ["product_id"],
    )
    return closed_df.select(
        "product_key",
        "product_id",
        "valid_from",
        "valid_to",
        "last_seen",
        "days_absent",
    )


def interval_fixes(dimension_df: DataFrame) -> DataFrame:
    """Return the old and new ``valid_to`` and ``is_current`` of each version that needs repair."""
    span_ends_df = (
        build_validity_spans(dimension_df)
        .groupBy("product_key")
        .agg(F.max("span_last").alias("last"))
    )
    has_open = F.bool_or(F.isnull("valid_to")).alias("has_open")
    products_df = dimension_df.groupBy("product_id").agg(has_open)
    new_valid_to = F.when(F.isnull("last"), F.least("valid_from", "valid_to")).when(
        F.col("last") < OPEN_END_DAY, F.date_from_unix_date("last")
    )
    is_fallback_current = ~F.col("has_open") & F.col("is_current").eqNullSafe(1)
    versions_df = lookup_join(
        dimension_df.join(span_ends_df, "product_key", "left"),
        products_df,
        ["product_id"],
    )
    return versions_df.select(
        "product_key",
        "product_id",
        "valid_from",
        F.col("valid_to").alias("old_valid_to"),
        new_valid_to.alias("new_valid_to"),
        F.col("is_current").alias("old_is_current"),
        (new_valid_to.isNull() | is_fallback_current)
        .cast("smallint")
        .alias("new_is_current"),
    ).filter(
        "NOT (old_valid_to <=> new_valid_to AND old_is_current <=> new_is_current)"
    )


def repair_version_intervals(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Close overlapping versions, correct ``is_current`` flags, and return the old and new values.

    As-of lookups are unaffected: each version ends on the last date that resolves to it, or on its
    start date if none does. A version therefore keeps the dates after an interval nested within
    it, and gaps and inverted intervals are preserved. The open-ended version becomes current; if
    a product has none, its existing current flag is kept.
    """

    def process_batch(batch: Batch) -> None:
        dimension_df = star.read_dimension(batch)
        if batch.append(INTERVAL_FIXES_TABLE, interval_fixes(dimension_df))[
            INTERVAL_FIXES_TABLE
        ]:
            fixes_df = batch.written(INTERVAL_FIXES_TABLE).drop(
                "product_id", "valid_from"
            )
            new_updated_at = F.when(
                F.isnotnull("new_is_current"), time_literal(batch.run_time)
            )
            column_updates = {
                "valid_to": F.coalesce("new_valid_to", "valid_to"),
                "is_current": F.coalesce("new_is_current", "is_current"),
                "updated_at": F.coalesce(new_updated_at, "updated_at"),
            }
            repaired_df = dimension_df.join(
                fixes_df, "product_key", "left"
            ).withColumns(column_updates)
            star.replace_dimension(batch, repaired_df)

    warehouse = star.open_star(spark, data_dir, target, [star.DIMENSION_TABLE])
    return warehouse.apply(process_batch).written(INTERVAL_FIXES_TABLE)


def roll_back_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime,
    target: str | None = None,
) -> DataFrame:
    """Roll back every run at or after ``cutoff``, and return the remaining versions.

    Removes the facts and versions those runs created, reopens the versions they closed, and allows
    their batches to be reloaded. A rebuild replaces every version, so it is rolled back by
    restoring the preceding snapshot. ``fact_count`` counts each version's remaining facts.
    """
    warehouse = star.open_star(
        spark, data_dir, target, [star.DIMENSION_TABLE, star.FACT_TABLE]
    )

    def is_since_cutoff(column: str) -> Column:
        return F.isnotnull(column) & (F.col(column) >= time_literal(cutoff))

    def restore_dimension(batch: Batch) -> None:
        remaining_df = star.read_dimension(batch).filter(~is_since_cutoff("created_at"))
        closed_since_cutoff = (F.col("is_current") == 0) & is_since_cutoff("updated_at")
        to_reopen_df = (
            remaining_df.groupBy("product_id")
            .agg(
                F.max(F.when(closed_since_cutoff, F.col("product_key"))).alias(
                    "product_key"
                ),
                (F.count_if(F.col("is_current") == 1) == 0).alias("reopened"),
            )
            .filter("reopened AND product_key IS NOT NULL")
        )
        batch.append(REOPENED_VERSIONS_TABLE, to_reopen_df.drop("product_id"))
        restored_df = remaining_df.join(
            batch.written(REOPENED_VERSIONS_TABLE), "product_key", "left"
        ).withColumns(
            {
                "valid_to": F.expr("if(reopened, NULL, valid_to)"),
                "is_current": F.expr("if(reopened, 1S, is_current)"),
                "updated_at": F.expr("if(reopened, created_at, updated_at)"),
            }
        )
        star.replace_dimension(batch, restored_df)

    def process_batch(batch: Batch) -> None:
        rollback_runs = {
            name: run_time
            for name, run_time in batch.run_times().items()
            if run_time >= cutoff
        }
        star.last_keys(batch)
        if rebuilds := [
            name for name in rollback_runs if name.startswith(star.REBUILD)
        ]:
            star.import_existing_files(
                batch,
                warehouse.preceding(
                    min(rebuilds, key=rollback_runs.get)
                ).commit.folders,
            )
        loaded_since_cutoff = is_since_cutoff("loaded_at")
        run_concurrently(
            spark,
            lambda: restore_dimension(batch),
            lambda: star.rewrite_facts(
                batch, loaded_since_cutoff, lambda df: df.filter(~loaded_since_cutoff)
            ),
        )
        batch.forget(*rollback_runs)

    snapshot = warehouse.apply(process_batch)
    fact_counts_df = (
        snapshot.table(star.FACT_TABLE)
        .groupBy("product_key")
        .agg(F.count("*").alias("fact_count"))
    )
    return (
        star.read_dimension(snapshot)
        .drop(*AUDIT_TIMES)
        .join(snapshot.written(REOPENED_VERSIONS_TABLE), "product_key", "left")
        .join(fact_counts_df, "product_key", "left")
        .fillna({"reopened": False, "fact_count": 0})
    )
