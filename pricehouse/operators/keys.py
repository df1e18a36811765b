"""Surrogate keys and batch fingerprints."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehouse.operators.skew import get_parallelism
from pricehouse.sources.storage import path_of

_PARTITIONS_PER_TASK_SLOT = 4
_ROW_BITS = 33


def row_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)


def with_surrogate_keys(df: DataFrame, key_column: str, after: int) -> DataFrame:
    """Fill nulls in ``key_column`` with unique keys greater than ``after``, without a shuffle.

    Keys are interleaved across partitions, so they have small gaps. They depend on row position:
    assign them in the stage that writes the table, and have downstream steps read them from that
    table. A retried task then replaces its whole file, so a key never identifies two different rows.
    """
    max_partitions = _PARTITIONS_PER_TASK_SLOT * get_parallelism(df.sparkSession)
    key = row_in_partition() * max_partitions + F.spark_partition_id() + (after + 1)
    return df.coalesce(max_partitions).withColumn(
        key_column, F.coalesce(key_column, key)
    )


def fingerprint(*dfs: DataFrame) -> str:
    """Return a short content hash of the DataFrames, independent of row order and partitioning."""
    hashed = [
        df.select(F.xxhash64(F.lit(index), *_with_null_flags(df)).alias("hash"))
        for index, df in enumerate(dfs)
    ]
    hash_sum = F.sum(F.col("hash").cast("decimal(28,0)"))
    count, checksum = (
        reduce(DataFrame.union, hashed).agg(F.count("*"), hash_sum).first()
    )
    return hashlib.sha256(f"{count}:{checksum}".encode()).hexdigest()[:16]


def fingerprint_input_files(df: DataFrame) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    listing = df.sparkSession.read.format("binaryFile").load(
        [*map(path_of, df.inputFiles())]
    )
    return fingerprint(listing.drop("content"))


def _with_null_flags(df: DataFrame) -> list[Column]:
    """Return each column preceded by an is-null flag.

    Spark's hash skips nulls, so (null, 1) and (1, null) would otherwise collide.
    """
    return [column for name in df.columns for column in (F.isnull(name), F.col(name))]
