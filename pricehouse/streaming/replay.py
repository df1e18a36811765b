"""Replay archived rows in time order for order-sensitive streams.

Archive files are unordered. A replay reads the unprocessed files, partitions their rows into
consecutive time ranges ("deliveries"), and moves these one at a time into the stream's input
folder. A checkpoint tracks the processed files and every other step is a rename, so a replay can
safely be rerun after an interruption or when the archive has new files.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehouse.functions.dates import epoch_micros
from pricehouse.sources import storage
from pricehouse.sources.landing import land_payloads, payload_day
from pricehouse.sources.warehouse import Warehouse
from pricehouse.streaming.runner import run_available_now

DEFAULT_DELIVERIES = 2
# Large backlogs are split into more deliveries than requested to limit reprocessing on failure.
ROWS_PER_DELIVERY = 2_000_000_000
_DELIVERY = "delivery"


def replay_arrivals(
    archive: DataFrame, warehouse: Warehouse, stream_name: str, deliveries: int
) -> Iterator[DataFrame]:
    """Replay rows in ``loaded_at`` order, yielding the ordered stream after each delivery."""

    def write_deliveries(df: DataFrame, path: str) -> None:
        df.write.partitionBy(_DELIVERY).parquet(path)

    arrival_time = epoch_micros(F.col("loaded_at"))
    for input_dir in _replay(
        archive, warehouse, stream_name, arrival_time, write_deliveries, deliveries
    ):
        reader = warehouse.spark.readStream.schema(archive.schema)
        yield reader.parquet(input_dir, recursiveFileLookup=True)


def replay_payloads(
    archive: DataFrame, warehouse: Warehouse, stream_name: str, deliveries: int
) -> Iterator[str]:
    """Replay payloads in date order, yielding the landing zone path after each delivery."""
    write_deliveries = partial(land_payloads, group_by=[_DELIVERY])
    return _replay(
        archive,
        warehouse,
        stream_name,
        F.unix_date(payload_day()),
        write_deliveries,
        deliveries,
    )


def _replay(
    archive: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    time_col: Column,
    write_deliveries: Callable[[DataFrame, str], object],
    deliveries: int,
) -> Iterator[str]:
    """Yield the stream's input folder after each delivery, or once if none are pending.

    Rows with the same ``time_col`` value are delivered together.
    """
    spark = warehouse.spark
    input_dir = f"{warehouse.root}/inbox/{stream_name}"
    staging_dir = f"{input_dir}-pending"

    def stage_deliveries(df: DataFrame, batch_id: int) -> None:
        row_count, min_time, max_time = (
            df.agg(F.count("*"), F.min(time_col), F.max(time_col)).fillna(0).first()
        )
        bucket_width = (max_time - min_time) // max(
            deliveries, math.ceil(row_count / ROWS_PER_DELIVERY)
        ) + 1
        delivery_id = F.format_string(
            f"{batch_id:08d}-%06d", F.floor((time_col - min_time) / bucket_width)
        )
        bucketed = df.withColumn(_DELIVERY, delivery_id)
        storage.write_atomically(
            spark, f"{staging_dir}/{batch_id:08d}", partial(write_deliveries, bucketed)
        )

    run_available_now(
        archive.writeStream.foreachBatch(stage_deliveries),
        warehouse,
        f"{stream_name}-replay",
    )
    storage.make_folder(spark, input_dir)
    pending_deliveries = [
        (batch_dir, delivery_dir)
        for batch_dir in storage.list_names(spark, staging_dir)
        for delivery_dir in storage.list_names(spark, f"{staging_dir}/{batch_dir}")
    ]
    for batch_dir, delivery_dir in pending_deliveries:
        storage.move(
            spark,
            f"{staging_dir}/{batch_dir}/{delivery_dir}",
            f"{input_dir}/{delivery_dir}",
        )
        yield input_dir
    if not pending_deliveries:
        yield input_dir
