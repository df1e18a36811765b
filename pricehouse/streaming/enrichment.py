"""Streaming jobs that convert quotes to local currency and join them with their extras."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.defaults import LOCAL_CURRENCY
from pricehouse.functions.dates import epoch_micros
from pricehouse.functions.money import nan_to_null
from pricehouse.operators.cleaning import ARRIVAL_TIME_COLUMN, clean
from pricehouse.operators.consolidation import (
    PRODUCT_DATE_KEYS,
    reorder_report_columns,
    get_local_rates,
    with_local_price,
)
from pricehouse.operators.grouping import union_with_label
from pricehouse.operators.joins import lookup_join
from pricehouse.session import run_concurrently
from pricehouse.sources.storage import materialize
from pricehouse.sources.tables import read_table
from pricehouse.sources.warehouse import MICRO_BATCH_PREFIX, Batch, Warehouse
from pricehouse.streaming.replay import DEFAULT_DELIVERIES, replay_arrivals
from pricehouse.streaming.runner import (
    append_stream,
    commit_each_batch,
    read_appended,
    stream_table,
)

LOCAL_PRICES_TABLE = "local_prices"
PAIRED_QUOTES_TABLE = "paired_quotes"
JOIN_BUFFER_TABLE = "held_for_pairing"

# Cap the micro-batch size because every row passes through the state store.
BYTES_PER_TRIGGER = 64 * 2**30

_MICROS_PER_HOUR = timedelta(hours=1) // timedelta(microseconds=1)
_JOIN_WINDOW_MICROS = 24 * _MICROS_PER_HOUR
_MAX_WATERMARK = 2**62
_END_OF_FEEDS_BATCH_ID = f"{MICRO_BATCH_PREFIX}{PAIRED_QUOTES_TABLE}-end"
_JOIN_BUFFER_SCHEMA = """
    feed string, product_id string, price_date date, loaded_at timestamp_ntz, price_usd double,
    rating string, volume double, time bigint
"""
_PAIRED_QUOTES_SCHEMA = """
    product_id string, price_date date, price_usd double, loaded_at timestamp_ntz, rating string,
    volume double, extras_loaded_at timestamp_ntz
"""


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch before the shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication, so it would send every copy of a
    heavily duplicated row to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def stream_local_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    local_currency: str = LOCAL_CURRENCY,
    target: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
    day_slices: int = 32,
) -> DataFrame:
    """Clean, deduplicate and convert streaming quotes to local currency; return all output so far.

    Duplicates are dropped no matter how late they arrive, so the state holds one key per distinct
    quote. State is stored on disk and partitioned evenly by all quote columns. Stateful streams
    have no adaptive query execution, so each date is salted into ``day_slices`` buckets for the
    join with the FX rates.
    """
    quotes = stream_table(spark, data_dir, "products", bytes_per_trigger).drop(
        ARRIVAL_TIME_COLUMN
    )
    quotes = clean(_deduplicate_within_batches(quotes))
    quotes = quotes.withColumn(
        "slice", F.pmod(F.hash(*quotes.columns), F.lit(day_slices))
    )
    rates = get_local_rates(read_table(spark, data_dir, "fx_rates"), local_currency)
    salts = F.explode(F.sequence(F.lit(0), F.lit(day_slices - 1)))
    rates, _ = materialize(rates.withColumn("slice", salts), "rates")
    quotes_with_rates = quotes.join(rates, ["price_date", "slice"], "left").drop(
        "slice"
    )
    prices = reorder_report_columns(with_local_price(quotes_with_rates, local_currency))
    warehouse = Warehouse(spark, target)
    # A run without a target is never resumed, so match its state partitions to the current cores.
    num_partitions = spark.sparkContext.defaultParallelism if target is None else None
    append_stream(prices, warehouse, LOCAL_PRICES_TABLE, num_partitions)
    return read_appended(prices, warehouse, LOCAL_PRICES_TABLE)


def _union_quotes_and_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    def read_feed(table_name: str, measure_col: str, *other_cols: str) -> DataFrame:
        df = stream_table(spark, data_dir, table_name)
        return df.select(
            *PRODUCT_DATE_KEYS,
            ARRIVAL_TIME_COLUMN,
            *other_cols,
            nan_to_null(measure_col).alias(measure_col),
        )

    quotes = read_feed("products", "price_usd")
    extras = read_feed("extras", "volume", "rating")
    return union_with_label("feed", {"quotes": quotes, "extras": extras})


def _join_new_rows(df: DataFrame, expiry_cutoff: int) -> DataFrame:
    """Return the matches that involve a new row, plus expired quotes that have no match."""
    quotes = (
        df.filter("feed = 'quotes'")
        .dropna(subset=PRODUCT_DATE_KEYS)
        .drop("rating", "volume")
    )
    extras = df.filter("feed = 'extras'").selectExpr(
        *PRODUCT_DATE_KEYS,
        "rating",
        "volume",
        "loaded_at AS extras_loaded_at",
        "time AS extras_time",
        "is_new AS extras_is_new",
    )
    within_window = F.abs(F.col("time") - F.col("extras_time")) <= _JOIN_WINDOW_MICROS
    is_new = F.col("is_new") | F.col("extras_is_new")
    matched = lookup_join(
        quotes, extras, PRODUCT_DATE_KEYS, "inner", within_window & is_new
    )

    # If any extras row in a time bucket is within a quote's join window, so is the bucket's
    # earliest or latest row, so only those two need checking.
    extras_bounds = (
        extras.groupBy(
            *PRODUCT_DATE_KEYS, F.floor(F.col("extras_time") / _JOIN_WINDOW_MICROS)
        )
        .agg(F.array(F.min("extras_time"), F.max("extras_time")).alias("times"))
        .select(*PRODUCT_DATE_KEYS, F.explode("times").alias("extras_time"))
    )
    expired_quotes = quotes.filter(F.col("time") < expiry_cutoff)
    unmatched = lookup_join(
        expired_quotes, extras_bounds, PRODUCT_DATE_KEYS, "left_anti", within_window
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *PRODUCT_DATE_KEYS,
        "price_usd",
        "loaded_at",
        "rating",
        "volume",
        "extras_loaded_at",
    )


def _emit_and_buffer(batch: Batch, df: DataFrame, watermark: int) -> None:
    """Append the join output and evict expired rows from the join buffer.

    Quotes are buffered while matching extras can still arrive, and extras are buffered while a
    quote they could match is.
    """
    retention_windows = F.when(F.col("feed") == "quotes", 1).otherwise(2)
    buffered = df.filter(
        F.col("time") >= watermark - retention_windows * _JOIN_WINDOW_MICROS
    ).drop("is_new")
    run_concurrently(
        batch.spark,
        lambda: batch.append(
            PAIRED_QUOTES_TABLE, _join_new_rows(df, watermark - _JOIN_WINDOW_MICROS)
        ),
        lambda: batch.replace(JOIN_BUFFER_TABLE, buffered),
    )


def _read_join_buffer(batch: Batch) -> DataFrame:
    return batch.table_or_empty(JOIN_BUFFER_TABLE, _JOIN_BUFFER_SCHEMA).withColumn(
        "is_new", F.lit(False)
    )


def _join_micro_batch(disorder: int, batch: Batch, arrived: DataFrame) -> None:
    if _END_OF_FEEDS_BATCH_ID in batch.commit.batches:
        raise ValueError(f"rows arrived after the feeds of {batch.root} were ended")
    new_rows = arrived.withColumns(
        {"time": epoch_micros(F.col(ARRIVAL_TIME_COLUMN)), "is_new": F.lit(True)}
    )
    max_time_exprs = {
        feed: F.coalesce(
            F.max(F.when(F.col("feed") == feed, F.col("time"))), F.lit(-_MAX_WATERMARK)
        )
        for feed in ("quotes", "extras")
    }
    combined, max_times = materialize(
        _read_join_buffer(batch).unionByName(new_rows), "arrivals", **max_time_exprs
    )
    _emit_and_buffer(
        batch, combined, min(max_times[feed] for feed in max_time_exprs) - disorder
    )


def stream_join_extras(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    disorder_hours: float = 1.0,
    end_feeds: bool = False,
    deliveries: int = DEFAULT_DELIVERIES,
    live: bool = False,
) -> DataFrame:
    """Left join quotes to ratings and volumes arriving within 24 hours; return all output so far.

    Files added since the last run are replayed in arrival order, or processed in one batch if
    ``live`` is set. An unmatched quote is emitted once both feeds have advanced 24 hours plus
    ``disorder_hours`` (the watermark delay) past it. A quote that arrives later than that is still
    emitted, joined with any extras left in the buffer. ``end_feeds``, implied when there is no
    target, flushes the remaining quotes; rows that arrive afterwards raise an error.

    The join buffer is a table committed atomically with the output. Spark's built-in stream-stream
    join would drop late rows and could not split a hot product key in either feed across tasks.
    """
    warehouse = Warehouse(spark, target)
    feeds = _union_quotes_and_extras(spark, data_dir)
    process_batch = partial(_join_micro_batch, round(disorder_hours * _MICROS_PER_HOUR))
    streams = (
        [feeds]
        if live
        else replay_arrivals(feeds, warehouse, PAIRED_QUOTES_TABLE, deliveries)
    )
    for stream in streams:
        commit_each_batch(stream, warehouse, PAIRED_QUOTES_TABLE, process_batch)
    if end_feeds or target is None:
        warehouse.apply(
            lambda batch: _emit_and_buffer(
                batch, _read_join_buffer(batch), _MAX_WATERMARK
            ),
            _END_OF_FEEDS_BATCH_ID,
        )
    return warehouse.snapshot().table_or_empty(
        PAIRED_QUOTES_TABLE, _PAIRED_QUOTES_SCHEMA
    )
