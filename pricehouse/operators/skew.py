"""Skew handling for cases AQE does not cover: windows and the right side of a left outer join.

Hot keys are detected with a fixed-size sketch, and only their rows get the extra processing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pricehouse.functions.names import named
from pricehouse.operators.joins import lookup_join
from pricehouse.sources.storage import materialize

# Any key outside the 1,000 most frequent holds less than 0.1% of the rows, so it gets no
# skew handling.
_MAX_HOT_KEYS = 1000
_SKETCH_SLOTS = 20_000
MIN_SLICE_ROWS = 1000

SALT_COLUMN = "_salt"
BLOCK_COLUMN = "_block"


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs."""
    parallelism = get_parallelism(df.sparkSession)
    hashes = df.select(F.xxhash64(*keys).alias("hash")).coalesce(parallelism)
    top_k_expr = F.expr(f"approx_top_k(hash, {_MAX_HOT_KEYS}, {_SKETCH_SLOTS})")
    total_rows, top_keys = hashes.agg(F.count("*"), top_k_expr).first()
    bucket_size = max(MIN_SLICE_ROWS, total_rows / (4 * parallelism))
    return {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in top_keys or ()
        if count > bucket_size
    }


def is_hot_key(hot_keys: dict[int, int], keys: Sequence[str]) -> Column:
    """Return true for rows with a hot key. Hash collisions are harmlessly treated as hot."""
    return F.expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_keys)})"
    )


def repartition_by_key(
    df: DataFrame,
    key: str,
    pre_aggregate: Callable[[DataFrame], DataFrame],
    proxy_df: DataFrame,
) -> DataFrame:
    """Repartition by ``key`` so that later windows, aggregates and joins on it share one shuffle.

    Hot-key rows first go through ``pre_aggregate``, which must reduce each key to fit one task.
    ``proxy_df`` is a cheap DataFrame that approximates the key distribution of ``df``.
    """
    if hot_keys := find_hot_keys(proxy_df, [key]):
        is_hot = is_hot_key(hot_keys, [key])
        df = df.filter(~is_hot).unionByName(pre_aggregate(df.filter(is_hot)))
    return df.repartition(key)


def repartition_hot_rows(df: DataFrame) -> DataFrame:
    """Repartition hot-key rows round-robin across all tasks.

    These rows compress so well that Spark, which sizes partitions by bytes, would use too few.
    """
    return df.repartition(get_parallelism(df.sparkSession))


def hashed_key_window(key: str) -> WindowSpec:
    """Return a window per string key. The hash comes first as common prefixes are slow to sort."""
    return Window.partitionBy(F.xxhash64(key), key)


def _slice_count(hot_keys: dict[int, int], keys: Sequence[str]) -> Column:
    bucket_counts = F.expr(
        "map("
        + ", ".join(f"{key_hash}L, {n}" for key_hash, n in hot_keys.items())
        + ")"
    )
    return F.when(
        is_hot_key(hot_keys, keys), bucket_counts[F.xxhash64(*keys)]
    ).otherwise(1)


def _get_hashable_columns(df: DataFrame) -> list[Column]:
    return [
        named(name) for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], proxy_df: DataFrame
) -> DataFrame:
    """Left outer join to a DataFrame of distinct rows, allowing hot keys on either side.

    Hot-key rows on the right are salted into buckets. Left rows are replicated only for non-empty
    buckets, so unmatched rows are never duplicated. Hot keys are detected on ``proxy_df``, a
    cheaper DataFrame that approximates the key distribution of ``right``.
    """
    hot_keys = find_hot_keys(proxy_df, keys)
    if not hot_keys:
        return lookup_join(left, right, keys)
    salted = right.withColumn(
        SALT_COLUMN,
        F.pmod(F.hash(*_get_hashable_columns(right)), _slice_count(hot_keys, keys)),
    )
    buckets = (
        salted.filter(is_hot_key(hot_keys, keys)).select(*keys, SALT_COLUMN).distinct()
    )
    replicated = lookup_join(left, materialize(buckets, "slices")[0], keys).fillna(
        0, SALT_COLUMN
    )
    return lookup_join(replicated, salted, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def with_preceding_max(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    block: Column,
    values: dict[str, Column],
    hot_keys: dict[int, int],
) -> DataFrame:
    """Add the running maximum of each named value over the key's preceding rows in ``order``.

    A struct that starts with the order columns yields the previous row, like ``lag``. Hot keys
    are split by ``block``, which must be non-decreasing in ``order``: each block is scanned by
    its own task, and a second window over one row per block propagates the maximum across blocks.
    The result is partitioned by the key and ``BLOCK_COLUMN``, which is null for non-hot keys.
    """

    def preceding_window(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    if not hot_keys:
        max_exprs = {
            name: F.max(v).over(preceding_window([key], order))
            for name, v in values.items()
        }
        return df.withColumns({**max_exprs, BLOCK_COLUMN: F.lit(None).cast("int")})

    with_blocks = df.withColumn(
        BLOCK_COLUMN, F.when(is_hot_key(hot_keys, [key]), block)
    )
    prior_max_cols = {name: f"_carried_{name}" for name in values}
    across_blocks = preceding_window([key], [BLOCK_COLUMN])
    within_block = preceding_window([key, BLOCK_COLUMN], order)
    prior_block_maxima = (
        with_blocks.filter(F.isnotnull(BLOCK_COLUMN))
        .groupBy(key, BLOCK_COLUMN)
        .agg(*(F.max(v).alias(prior_max_cols[name]) for name, v in values.items()))
        .withColumns(
            {name: F.max(name).over(across_blocks) for name in prior_max_cols.values()}
        )
    )
    max_exprs = {
        name: F.greatest(F.max(v).over(within_block), prior_max_cols[name])
        for name, v in values.items()
    }
    joined = with_blocks.join(prior_block_maxima, [key, BLOCK_COLUMN], "left")
    return joined.withColumns(max_exprs).select(*df.columns, *values, BLOCK_COLUMN)
