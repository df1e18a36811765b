"""Join helpers for data with potentially skewed keys.

None of these force a broadcast. Spark broadcasts a side that is below its size threshold, and
otherwise adaptive query execution (AQE) splits skewed partitions across several tasks.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from pricehouse.functions.names import named, resolve_name_collisions

# Avoid a shuffle even when the input is partitioned by only a subset of the join keys.
REUSE_PARTITIONING_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def _join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
    keys_equal: Callable[[Column, Column], Column],
) -> DataFrame:
    key_aliases = resolve_name_collisions(
        keys, [*rows.columns, *other.columns], "_attached"
    )
    conditions = [keys_equal(named(key), named(key_aliases[key])) for key in keys]
    if where is not None:
        conditions.append(where)
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_null_safe(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, allowing AQE to split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. An aggregation on the same keys, before
    or after the join, would normally prevent the split. Null-safe keys are partitioned
    differently, which avoids the problem.
    """
    return _join(
        rows, other, keys, how, where, lambda left, right: left.eqNullSafe(right)
    )


def _drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    for key in keys:
        rows = rows.filter(named(key).isNotNull())
    return rows


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti ``join_null_safe`` in which null keys never match."""
    return join_null_safe(rows, _drop_null_keys(lookup, keys), keys, how, where)


def join_in_place(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Left join like ``lookup_join``, without shuffling ``rows`` if partitioned by ``keys``.

    AQE cannot split skewed partitions in this join, so the input must not have hot keys.
    """
    return _join(rows, _drop_null_keys(lookup, keys), keys, "left", where, operator.eq)
