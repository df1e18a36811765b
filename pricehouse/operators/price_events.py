"""Detect ticks whose price differs from the last emitted price by more than a tolerance.

Each event depends on the previous one. To avoid processing all of a product's ticks in a single
task, they are split into chunks and processed in three steps:

1. Compute each chunk's end state for every possible first event. Only a tick that sets a new
   high or low can be the first event, and only until the price range exceeds twice the
   tolerance, so there are few candidates.
2. Fold over the small per-chunk summaries to get each chunk's start state.
3. Emit each chunk's events.

Prices are scaled to integer ten-thousandths, which is exact and much cheaper than decimals.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricehouse.functions.arrays import scan
from pricehouse.functions.dates import epoch_micros
from pricehouse.functions.money import exceeds_tolerance, to_decimal
from pricehouse.operators.series import filter_valid_values
from pricehouse.operators.skew import (
    BLOCK_COLUMN,
    find_hot_keys,
    is_hot_key,
    get_parallelism,
    with_preceding_max,
)
from pricehouse.schemas import PRICE

EVENT_SCHEMA = (
    "product_id string, event_number bigint, price_date date, loaded_at timestamp_ntz,"
    " old_price decimal(18,4), new_price decimal(18,4)"
)
# Per-product state: the last emitted event and the latest quote date.
STATE_SCHEMA = "product_id string, announced struct<events: bigint, price: bigint>, latest_date date"

MIN_CHUNK_TICKS = 512
_PRICE_SCALE_FACTOR = 10**PRICE.scale
_TICK_SORT_COLUMNS = ("loaded_at", "price_date", "price")


def build_tick_chunks(quotes: DataFrame, product_state: DataFrame) -> DataFrame:
    """Split each product's ticks into ordered chunks and join them to the product's state.

    Late ticks, whose price date is older than that of an earlier tick, are dropped. The chunk
    size is about the square root of the tick count, which limits both the size of each chunk and
    the number of chunks per product.
    """
    scaled_price = (to_decimal(F.col("price_usd"), PRICE) * _PRICE_SCALE_FACTOR).cast(
        "bigint"
    )
    ticks = (
        filter_valid_values(quotes, ["product_id", "price_date"], "price_usd")
        .filter(F.col("price_usd") < 10.0 ** (PRICE.precision - PRICE.scale))
        .select("product_id", "loaded_at", "price_date", scaled_price.alias("price"))
    )
    arrival = epoch_micros(F.col("loaded_at"))
    tick_count, min_arrival, max_arrival = (
        ticks.agg(F.count("*"), F.min(arrival), F.max(arrival)).fillna(0).first()
    )
    chunk_size = max(MIN_CHUNK_TICKS, math.isqrt(tick_count))
    block_duration = (max_arrival - min_arrival) // (
        16 * get_parallelism(quotes.sparkSession)
    ) + 1
    block = ((arrival - min_arrival) / block_duration).cast("int")

    hot_keys = find_hot_keys(ticks, ["product_id"])
    if hot_keys:
        # Deduplicate hot keys' ticks: duplicates never emit events, and they share a timestamp,
        # so time blocks cannot split them.
        is_hot = is_hot_key(hot_keys, ["product_id"])
        ticks = ticks.filter(~is_hot).union(ticks.filter(is_hot).distinct())
    max_columns = {"seen": F.col("price_date")}
    ordered = with_preceding_max(
        ticks, "product_id", _TICK_SORT_COLUMNS, block, max_columns, hot_keys
    )
    row_number = F.row_number().over(
        Window.partitionBy("product_id", BLOCK_COLUMN).orderBy(*_TICK_SORT_COLUMNS)
    )
    return (
        ordered.filter("seen IS NULL OR price_date >= seen")
        .withColumn("number", ((row_number - 1) / chunk_size).cast("int"))
        .groupBy("product_id", BLOCK_COLUMN, "number")
        .agg(F.sort_array(F.collect_list(F.struct(*_TICK_SORT_COLUMNS))).alias("ticks"))
        .join(product_state, "product_id", "left")
        .selectExpr(
            "product_id",
            f"struct({BLOCK_COLUMN} AS block, number) AS place",
            f"{BLOCK_COLUMN} IS NOT NULL OR number > 0 OR size(ticks) = {chunk_size} AS is_chained",
            "filter(ticks, t -> latest_date IS NULL OR t.price_date >= latest_date) AS ticks",
            "coalesce(announced, struct(0L AS events, bigint(NULL) AS price)) AS announced",
        )
    )


def _build_event_state(event_count: Column, price: Column) -> Column:
    return F.struct(event_count.alias("events"), price.alias("price"))


def _is_event(state: Column, price: Column, tolerance: int) -> Column:
    return F.coalesce(exceeds_tolerance(price, state["price"], tolerance), F.lit(True))


def _make_state_transition(tolerance: int):
    def update_state(state: Column, price: Column) -> Column:
        next_state = _build_event_state(state["events"] + 1, price)
        return F.when(_is_event(state, price, tolerance), next_state).otherwise(state)

    return update_state


def _compute_chunk_end_states(tolerance: int) -> Column:
    """Pair each candidate first event in ``prices`` with the chunk's resulting end state."""
    candidate_indices = F.expr(f"""
        aggregate(
            transform(prices, (price, index) -> struct(price, index)),
            struct(get(prices, 0) AS low, get(prices, 0) AS high, array_repeat(0, 0) AS found),
            (s, t) -> if(
                t.index = 0 OR s.high - s.low <= {2 * tolerance}
                    AND t.price NOT BETWEEN s.low AND s.high,
                struct(
                    least(s.low, t.price) AS low,
                    greatest(s.high, t.price) AS high,
                    concat(s.found, array(t.index)) AS found),
                s)
        ).found
        """)

    def compute_outcome(index: Column) -> Column:
        remaining_prices = F.slice("prices", index + 1, F.size("prices"))
        initial_state = _build_event_state(F.expr("0L"), F.expr("bigint(NULL)"))
        end_state = F.aggregate(
            remaining_prices, initial_state, _make_state_transition(tolerance)
        )
        return F.struct(F.get("prices", index).alias("trigger"), end_state.alias("end"))

    return F.transform(candidate_indices, compute_outcome)


def _compute_chunk_start_states(chunks: DataFrame, tolerance: int) -> DataFrame:
    """Compute the start state of each chunk for products that span multiple chunks."""

    def apply_chunk(state: Column, outcomes: Column) -> Column:
        triggered = F.filter(
            outcomes, lambda outcome: _is_event(state, outcome["trigger"], tolerance)
        )
        end_state = F.get(triggered, 0)["end"]
        next_state = _build_event_state(
            state["events"] + end_state["events"], end_state["price"]
        )
        return F.when(end_state.isNull(), state).otherwise(next_state)

    summary = F.struct("place", _compute_chunk_end_states(tolerance).alias("outcomes"))
    products = (
        chunks.filter("is_chained")
        .groupBy("product_id", "announced")
        .agg(F.sort_array(F.collect_list(summary)).alias("summaries"))
    )
    end_states = scan(
        F.col("summaries"),
        F.col("announced"),
        lambda state, chunk: apply_chunk(state, chunk["outcomes"]),
    )
    start_states = F.concat(F.array("announced"), end_states).alias("start")
    chunk_starts = F.arrays_zip(F.col("summaries.place").alias("place"), start_states)
    return products.select("product_id", F.inline(chunk_starts))


def detect_price_events(chunks: DataFrame, tolerance: Decimal) -> DataFrame:
    """Return one row per event, numbered from 1 per product, with the previously emitted price."""
    scaled_tolerance = int(tolerance * _PRICE_SCALE_FACTOR)
    chunks = chunks.withColumn("prices", F.col("ticks.price"))

    def to_decimal_price(scaled_column: str) -> Column:
        return (F.col(scaled_column) * F.lit(1 / Decimal(_PRICE_SCALE_FACTOR))).cast(
            PRICE
        )

    return (
        chunks.join(
            _compute_chunk_start_states(chunks, scaled_tolerance),
            ["product_id", "place"],
            "left",
        )
        .withColumn("start", F.coalesce("start", "announced"))
        .withColumn(
            "after",
            scan(
                F.col("prices"),
                F.col("start"),
                _make_state_transition(scaled_tolerance),
            ),
        )
        .withColumn("before", F.concat(F.array("start"), "after"))
        .select("product_id", F.inline(F.arrays_zip("ticks", "before", "after")))
        .filter("after.events > before.events")
        .select(
            "product_id",
            F.col("after.events").alias("event_number"),
            "ticks.price_date",
            "ticks.loaded_at",
            to_decimal_price("before.price").alias("old_price"),
            to_decimal_price("after.price").alias("new_price"),
        )
    )


def update_product_state(
    product_state: DataFrame, chunks: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the per-product state updated with the given chunks and their events."""
    event_state = _build_event_state(
        F.col("event_number"), (F.col("new_price") * _PRICE_SCALE_FACTOR).cast("bigint")
    )
    event_updates = events.select("product_id", event_state.alias("announced"))
    date_updates = chunks.select(
        "product_id", F.array_max("ticks.price_date").alias("latest_date")
    )
    return (
        product_state.unionByName(event_updates, allowMissingColumns=True)
        .unionByName(date_updates, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.max("announced").alias("announced"),
            F.max("latest_date").alias("latest_date"),
        )
    )
