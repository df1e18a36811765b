"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehouse.operators.keys import row_in_partition
from pricehouse.sources.storage import materialize


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1 and sorted by ``order``.

    Rows are range-partitioned, sorted and numbered within each partition, then materialized so
    that the partition boundaries cannot change. Only per-partition counts are collected to the
    driver, to compute the offsets.
    """
    helper_columns = {"_partition": F.spark_partition_id(), "_row": row_in_partition()}
    numbered, _ = materialize(df.orderBy(*order).withColumns(helper_columns), "sorted")
    partition_sizes = dict(numbered.groupBy("_partition").count().collect())
    starts = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offsets = F.expr("array(" + ", ".join(f"{start}L" for start in starts) + ")")
    return numbered.withColumn(
        output_column, F.get(offsets, "_partition") + F.col("_row")
    ).drop(*helper_columns)


def take_top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with a leading one-based ``position`` column.

    Each task keeps only its local top rows, which are merged into a single sorted partition.
    """
    position = (row_in_partition() + 1).cast("int").alias("position")
    return df.orderBy(*order).limit(n).coalesce(1).select(position, "*")
