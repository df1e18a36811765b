"""Helpers for aggregating and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greatest_per(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the ``order`` and ``carry`` columns of each key's greatest row by ``order``.

    Nulls rank lowest. Unlike a ranking window, partial aggregation reduces each key to one row
    per input partition before the shuffle, however many rows the key has.
    """
    max_row = F.max(F.struct(*order, *carry)).alias("_winner")
    return rows.groupBy(*keys).agg(max_row).select(*keys, "_winner.*")


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, recording each one's name in a leading ``label_column``.

    Columns are matched by name, and missing columns are filled with nulls.
    """
    labelled = (
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)
