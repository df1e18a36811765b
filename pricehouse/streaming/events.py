"""Streaming job that emits price change events."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pricehouse.defaults import PRICE_TOLERANCE
from pricehouse.operators.price_events import (
    EVENT_SCHEMA,
    STATE_SCHEMA,
    detect_price_events,
    build_tick_chunks,
    update_product_state,
)
from pricehouse.sources.storage import materialize
from pricehouse.sources.warehouse import Batch, Warehouse
from pricehouse.streaming.replay import DEFAULT_DELIVERIES, replay_arrivals
from pricehouse.streaming.runner import commit_each_batch, stream_table

PRICE_EVENTS_TABLE = "price_change_events"
ANNOUNCED_PRICES_TABLE = "announced_prices"


def stream_price_change_events(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: Decimal = PRICE_TOLERANCE,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    live: bool = False,
) -> DataFrame:
    """Emit an event when a price differs from the last emitted price by more than ``tolerance``.

    Small changes accumulate, and late quotes for earlier dates are ignored. Each product's last
    price is stored in a table committed atomically with the events. Per-key streaming state would
    instead send all ticks for a hot product through a single task.

    Files added since the last run are replayed in arrival order, or processed in one batch if
    ``live`` is set. Returns all events so far.
    """

    def process_batch(batch: Batch, quotes: DataFrame) -> None:
        state = batch.table_or_empty(ANNOUNCED_PRICES_TABLE, STATE_SCHEMA)
        chunks, _ = materialize(build_tick_chunks(quotes, state), "ticks")
        batch.append(PRICE_EVENTS_TABLE, detect_price_events(chunks, tolerance))
        batch.replace(
            ANNOUNCED_PRICES_TABLE,
            update_product_state(state, chunks, batch.written(PRICE_EVENTS_TABLE)),
        )

    warehouse = Warehouse(spark, target)
    columns = ["product_id", "price_usd", "price_date", "loaded_at"]
    quotes = stream_table(spark, data_dir, "products").select(columns)
    streams = (
        [quotes]
        if live
        else replay_arrivals(quotes, warehouse, PRICE_EVENTS_TABLE, deliveries)
    )
    for stream in streams:
        commit_each_batch(stream, warehouse, PRICE_EVENTS_TABLE, process_batch)
    return warehouse.snapshot().table_or_empty(PRICE_EVENTS_TABLE, EVENT_SCHEMA)
