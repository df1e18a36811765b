"""Incremental, exactly-once loading of daily rate payloads into the star schema."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.defaults import LOCAL_CURRENCY
from pricehouse.functions.dates import time_literal
from pricehouse.operators.facts import as_facts, key_to_own_date, with_load_actions
from pricehouse.operators.grouping import greatest_per
from pricehouse.operators.payloads import PRODUCT_ID_PREFIX
from pricehouse.operators.rejects import first_rejection_reason
from pricehouse.operators.scd2 import merge_daily_history
from pricehouse.plans.daily import DailyExtract, DailyRules, day_batch_id, loaded_days
from pricehouse.session import run_concurrently
from pricehouse.sources import star
from pricehouse.sources.landing import reread_landed, stream_landed
from pricehouse.sources.tables import read_ratings
from pricehouse.sources.warehouse import Batch, Snapshot, Warehouse
from pricehouse.streaming.replay import DEFAULT_DELIVERIES, replay_payloads
from pricehouse.streaming.runner import commit_each_batch, stream_table

log = logging.getLogger(__name__)

WAREHOUSE_LOAD = "warehouse_load"
RATED_LOAD = "rated_load"


def _get_effective_versions(batch: Batch, first_day: date) -> DataFrame:
    """Return SCD2 versions dated so each day resolves to the version current after its merge.

    An existing version applies, regardless of its validity dates, until the batch opens a new one.
    """
    latest_versions = greatest_per(
        star.read_current_versions(batch),
        ["product_id"],
        ["product_key"],
        ["valid_from"],
    )
    valid_from = F.when(star.is_opened_in_batch(batch), F.col("valid_from")).otherwise(
        first_day - timedelta(1)
    )
    versions = latest_versions.unionByName(
        batch.written(star.CLOSED_VERSIONS_TABLE), allowMissingColumns=True
    )
    return versions.withColumn("valid_from", valid_from)


def _load_star(batch: Batch, first_day: date, staged: DataFrame) -> None:
    star.write_versions(
        batch,
        merge_daily_history(star.read_current_versions(batch), staged, batch.run_time),
    )

    def append_facts() -> None:
        keyed_df = key_to_own_date(
            staged, _get_effective_versions(batch, first_day), disjoint=True
        )
        star.append_facts(batch, as_facts(keyed_df))

    run_concurrently(
        batch.spark, lambda: star.verify_one_current_version(batch), append_facts
    )


@dataclass(frozen=True)
class _DailyStreamLoader:
    """Loads any number of days per commit, with the same result as one daily run per day.

    Received files are tracked in a table. Files dated after the last loaded day are reread, to
    complete partially delivered days and reload days that were rolled back.
    """

    warehouse: Warehouse
    name: str
    rules: DailyRules

    def run(
        self, data_dir: str, archive: str, landing: str | None, deliveries: int
    ) -> DataFrame:
        """Load new data from ``landing`` (or the archive) and return facts for all loaded days."""
        if landing is not None:
            self._catch_up(landing)
        else:
            payloads = stream_table(self.warehouse.spark, data_dir, archive)
            for landing_dir in replay_payloads(
                payloads, self.warehouse, self.name, deliveries
            ):
                self._catch_up(landing_dir)
        snapshot = self.warehouse.snapshot()
        load_times = map(
            time_literal, set(loaded_days(snapshot, self.rules.local_currency).values())
        )
        facts = snapshot.table(star.FACT_TABLE).filter(
            F.col("loaded_at").isin(*load_times)
        )
        return with_load_actions(facts, star.read_dimension(snapshot))

    def _catch_up(self, landing: str) -> None:
        initial_snapshot = self.warehouse.snapshot()
        stream = stream_landed(initial_snapshot.spark, landing)
        commit_each_batch(
            stream, self.warehouse, self.name, partial(self._receive, landing)
        )
        no_new_commits = self.warehouse.snapshot().commit == initial_snapshot.commit
        if no_new_commits and (pending_files := self._waiting_files(initial_snapshot)):
            extract = DailyExtract.parse(
                reread_landed(initial_snapshot.spark, landing, pending_files),
                self.rules,
            )
            if self._complete_days(initial_snapshot, extract):
                self.warehouse.apply(partial(self._load, extract))

    def _receive(self, landing: str, batch: Batch, payloads: DataFrame) -> None:
        if pending_files := self._waiting_files(batch):
            payloads = payloads.union(
                reread_landed(batch.spark, landing, pending_files)
            )
        extract = DailyExtract.parse(payloads, self.rules)
        batch.append(
            f"{self.name}_files",
            extract.entries.select("price_date", "file").distinct(),
        )
        self._load(extract, batch)

    def _last_loaded(self, snapshot: Snapshot) -> date:
        return max(loaded_days(snapshot, self.rules.local_currency), default=date.min)

    def _waiting_files(self, snapshot: Snapshot) -> list[str]:
        """Return previously received files for days that have not been loaded yet."""
        if not snapshot.has_table(f"{self.name}_files"):
            return []
        is_pending = F.col("price_date") > self._last_loaded(snapshot).isoformat()
        pending_df = snapshot.table(f"{self.name}_files").filter(is_pending)
        return sorted({row.file for row in pending_df.collect()})

    def _complete_days(self, snapshot: Snapshot, extract: DailyExtract) -> list[date]:
        last_loaded = self._last_loaded(snapshot)
        return [
            day
            for day in extract.counts
            if day > last_loaded and not extract.missing_feeds(day)
        ]

    def _load(self, extract: DailyExtract, batch: Batch) -> None:
        """Load complete days, leaving incomplete days pending until a later day is loaded.

        Skipped days and late-arriving payloads are quarantined, so history is never rewritten.
        """
        last_loaded = self._last_loaded(batch)
        complete_days = self._complete_days(batch, extract)
        cutoff_date = max(complete_days, default=last_loaded)
        price_date = F.col("price_date")
        for pending_day in sorted(day for day in extract.counts if day > cutoff_date):
            log.warning(
                "%s waits for %s",
                pending_day,
                ", ".join(extract.missing_feeds(pending_day)),
            )
        ready_extract = replace(
            extract,
            entries=extract.entries.filter(price_date <= cutoff_date.isoformat()),
        )
        reasons = {
            "late_for_its_day": price_date <= last_loaded.isoformat(),
            "incomplete_day": ~price_date.isin(complete_days),
        }
        if not complete_days:
            ready_extract.quarantine(batch, first_rejection_reason(reasons))
            return
        ready_extract.load(
            batch,
            complete_days,
            partial(_load_star, batch, min(complete_days)),
            first_rejection_reason(reasons),
        )
        for loaded_day in complete_days:
            batch.record(day_batch_id(loaded_day, self.rules.local_currency))


def stream_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    *,
    local_currency: str = LOCAL_CURRENCY,
    landing: str | None = None,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Load the days that have landed since the last run and return facts for all loaded days.

    Days must arrive in date order. A day with a missing feed stays pending until a later day is
    complete. Without a ``landing`` zone, new archive files in ``data_dir`` are replayed in
    ``deliveries`` batches, restarting the stream for each.
    """
    warehouse = star.open_star(spark, data_dir, target)
    loader = _DailyStreamLoader(warehouse, WAREHOUSE_LOAD, DailyRules(local_currency))
    return loader.run(data_dir, "rate_payloads", landing, deliveries).select(
        "sale_id",
        "product_key",
        "product_id",
        "date_key",
        "action",
        "valid_from",
        "valid_to",
        "base_price",
        "price_usd",
        "fx_rate",
        "price_local",
    )


def rated_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    *,
    local_currency: str = LOCAL_CURRENCY,
    product_prefix: str = PRODUCT_ID_PREFIX,
    extras_prefix: str = PRODUCT_ID_PREFIX,
    ratings: str | None = None,
    landing: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load all newly landed days and return the facts, enriched with volumes and ratings.

    A variant of ``stream_warehouse_load`` for sources whose extras and products share the same
    codes. A product with a matching extras row gets that row's volume and the rating effective on
    that day. Reads the ``paired_payloads`` and ``ratings`` tables in ``data_dir`` by default.
    """
    ratings_df = read_ratings(spark, data_dir, ratings)
    rules = DailyRules(local_currency, product_prefix, extras_prefix, ratings_df)
    loader = _DailyStreamLoader(
        star.open_star(spark, data_dir, target), RATED_LOAD, rules
    )
    return loader.run(data_dir, "paired_payloads", landing, deliveries=1).select(
        "sale_id",
        "product_key",
        "product_id",
        "date_key",
        "action",
        "valid_from",
        "base_price",
        "price_usd",
        "fx_rate",
        "price_local",
        "volume",
        "rating",
    )
