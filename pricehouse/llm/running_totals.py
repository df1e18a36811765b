"""Distributed running totals for data too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricehouse.operators.joins import join_null_safe
from pricehouse.sources.storage import materialize


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: Sequence[Column | str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running total of ``value`` by ``order``, which must have no ties.

    Rows are range-partitioned, which also splits large ``per`` groups. Each range is summed
    independently and offset by the totals of the preceding ranges; a group has at most one range
    per shuffle partition. The partitioned rows are materialized because Spark resamples the range
    boundaries for every query.
    """
    partitioned = df.repartitionByRange(*per, *order).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned, _ = materialize(partitioned, "ranges")
    range_keys = [*per, "range"]
    preceding_ranges = (
        Window.partitionBy(*per)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(range_keys)
        .agg(F.sum(value).alias("total"))
        .select(
            *range_keys,
            F.coalesce(F.sum("total").over(preceding_ranges), F.lit(0)).alias("offset"),
        )
    )
    cumulative_window = (
        Window.partitionBy(range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("offset") + F.sum(value).over(cumulative_window)
    return (
        join_null_safe(partitioned, offsets, range_keys)
        .withColumn(output_col, total)
        .drop("range", "offset")
    )
