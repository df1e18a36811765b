"""Helpers for running streaming queries over available files with exactly-once semantics.

Each job processes all available data and then stops, so it is safe to schedule at any frequency.
Checkpoints are stored in the target directory, alongside the tables they track.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricehouse.schemas import SCHEMAS
from pricehouse.session import session_settings
from pricehouse.sources import storage
from pricehouse.sources.warehouse import MICRO_BATCH_PREFIX, Batch, Warehouse

# State can exceed the executor heap, so use RocksDB unless the session configures a state store.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_query_start_lock = threading.Lock()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a file stream. Without ``bytes_per_trigger``, a batch reads all new files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    path = storage.table_path(data_dir, name)
    if storage.is_file(spark, path):
        # The file source only accepts a single file when it is given as a glob pattern.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.parquet(path).select(SCHEMAS[name].names)


def _start_query(
    writer: DataStreamWriter, spark: SparkSession, state_partitions: int | None
) -> StreamingQuery:
    """Start a query with temporary session settings, which the query copies on startup."""
    with _query_start_lock:
        defaults = (
            {}
            if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            else _ROCKSDB_STATE_SETTINGS
        )
        settings = {
            key: spark.conf.get(key, None) or value for key, value in defaults.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with session_settings(spark, settings):
            return writer.start()


def run_available_now(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Process all data available since checkpoint ``name``, then stop the query."""
    writer = writer.option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
    query = _start_query(
        writer.trigger(availableNow=True), warehouse.spark, state_partitions
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def commit_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Batch, DataFrame], object],
) -> None:
    """Run ``process_batch`` on each micro-batch in a single warehouse commit.

    On restart, Spark replays the last micro-batch with the same batch ID, and the warehouse skips
    it if already committed. Earlier batches are never replayed, so their IDs can be discarded.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        def apply_batch(batch: Batch) -> None:
            process_batch(batch, batch_df)
            batch.forget(f"{MICRO_BATCH_PREFIX}{name}-{batch_id - 1}")

        warehouse.apply(apply_batch, f"{MICRO_BATCH_PREFIX}{name}-{batch_id}")

    run_available_now(stream.writeStream.foreachBatch(commit_batch), warehouse, name)


def upsert(
    batch: Batch, name: str, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
) -> None:
    """Upsert ``df`` into a table. ``combine`` reduces rows with that schema to one per key."""
    if batch.has_table(name):
        df = batch.table(name).unionByName(df)
    batch.replace(name, combine(df))


def append_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to the target's Parquet directory ``name`` using Spark's file sink.

    ``state_partitions`` defaults to the session's shuffle partitions and is fixed by the first run.
    """
    writer = stream.writeStream.format("parquet").option(
        "path", f"{warehouse.root}/{name}"
    )
    return run_available_now(writer, warehouse, name, state_partitions)


def read_appended(stream: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Read all rows committed by ``append_stream`` for this stream."""
    return warehouse.spark.read.schema(stream.schema).parquet(
        f"{warehouse.root}/{name}"
    )
