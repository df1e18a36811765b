"""Correlation between large sets of daily series, computed as a blocked matrix product.

Joining the two sides on date would shuffle one row per pair and day. Instead, each series is
shuffled as a single row of arrays. Each task holds one bounded block of right-hand series in
memory as a matrix and streams its share of the left-hand series against it.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehouse.operators.skew import get_parallelism
from pricehouse.sources.storage import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SERIES = 512
_CORRELATION_SCHEMA = (
    "left_id string, right_id string, day_count bigint, correlation double, beta double"
)

# Below this fraction of the sum of squares, a one-pass variance has lost too much precision.
_CONDITIONING_THRESHOLD = 1e-4


def correlate(
    left: DataFrame,
    right: DataFrame,
    min_days: int,
    near_best: float | None = None,
) -> DataFrame:
    """Compute the Pearson correlation and slope of each left series on each right series.

    Both DataFrames have the columns (id, date, value), with one row per id and date. A pair is
    compared over its common dates: it needs at least ``min_days`` of them, and neither side may
    be constant over them. If ``near_best`` is set, pairs known to be more than that margin below
    the left series' highest absolute correlation are pruned.
    """
    right_series, num_right_blocks = _materialize_series(right)
    return _correlate_blocks(
        _collect_series_arrays(left),
        right_series,
        num_right_blocks,
        F.lit(0),
        min_days,
        near_best,
    )


def correlate_pairwise(series: DataFrame, min_days: int) -> DataFrame:
    """Correlate each pair of distinct series once, with the smaller id first.

    Works like ``correlate`` but omits the slope. Each series is compared only with its own block
    and later blocks, which halves the computation and the shuffle.
    """
    series_arrays, num_blocks = _materialize_series(series)
    pairs = _correlate_blocks(
        series_arrays,
        series_arrays,
        num_blocks,
        _block("id", num_blocks),
        min_days,
        None,
    )
    id_columns = ("left_id", "right_id")
    left_key, right_key = (
        F.struct(_block(name, num_blocks), F.col(name).alias("id"))
        for name in id_columns
    )
    ordered_ids = {"left_id": F.least(*id_columns), "right_id": F.greatest(*id_columns)}
    return pairs.filter(left_key < right_key).withColumns(ordered_ids).drop("beta")


def _materialize_series(series: DataFrame) -> tuple[DataFrame, int]:
    """Materialize one row of arrays per series and return the result with its block count."""
    series_arrays, metrics = materialize(_collect_series_arrays(series), "series")
    return series_arrays, max(1, math.ceil(metrics["rows"] / BLOCK_SERIES))


def _block(id_column: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(num_blocks)).cast("int")


def _correlate_blocks(
    left_series: DataFrame,
    right_series: DataFrame,
    num_right_blocks: int,
    first_right_block: Column,
    min_days: int,
    near_best: float | None,
) -> DataFrame:
    """Correlate each left series with the right blocks from ``first_right_block`` onwards."""
    num_partitions = get_parallelism(left_series.sparkSession)
    num_left_blocks = math.ceil(num_partitions / num_right_blocks)
    tile_rows = F.explode(F.sequence(F.lit(0), F.lit(num_left_blocks - 1)))
    tile_columns = F.explode(F.sequence(first_right_block, F.lit(num_right_blocks - 1)))
    tiles = (
        right_series.select(
            "*", F.lit(False), tile_rows, _block("id", num_right_blocks)
        )
        .union(
            left_series.select(
                "*", F.lit(True), _block("id", num_left_blocks), tile_columns
            )
        )
        .toDF("id", "days", "values", "is_left", "row", "column")
        .withColumn("tile", F.col("row") * num_right_blocks + F.col("column"))
    )

    def correlate_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _correlate_tiles(batches, min_days, near_best)

    partitioned = tiles.repartitionById(num_partitions, "tile").sortWithinPartitions(
        "tile", "is_left"
    )
    return partitioned.mapInPandas(correlate_tiles, _CORRELATION_SCHEMA)


def _collect_series_arrays(series: DataFrame) -> DataFrame:
    points = F.collect_list(F.struct(F.unix_date("date").alias("day"), "value")).alias(
        "points"
    )
    grouped = series.toDF("id", "date", "value").groupBy("id").agg(points)
    return grouped.selectExpr("id", "points.day AS days", "points.value AS values")


class _SeriesMatrix:
    """A series-by-day matrix, mean-centred per series, with missing days filled with zero."""

    def __init__(self, series: pd.DataFrame, days: np.ndarray | None = None):
        observed_days = np.concatenate(series["days"].to_list())
        self.ids = series["id"].to_numpy()
        self.days = np.unique(observed_days) if days is None else days
        row_indices = np.repeat(np.arange(len(series)), series["days"].map(len))
        column_indices = np.searchsorted(self.days, observed_days).clip(
            max=len(self.days) - 1
        )
        on_axis = self.days[column_indices] == observed_days
        self.values = np.full((len(series), len(self.days)), np.nan)
        self.values[row_indices[on_axis], column_indices[on_axis]] = np.concatenate(
            series["values"].to_list()
        )[on_axis]
        self.present = (~np.isnan(self.values)).astype(float)
        means = np.nansum(self.values, axis=1) / self.present.sum(axis=1).clip(min=1)
        self.centred = np.nan_to_num(self.values - means[:, None])


def _correlate_tiles(
    batches: Iterator[pd.DataFrame], min_days: int, near_best: float | None
) -> Iterator[pd.DataFrame]:
    """Yield correlations per tile. Rows must be sorted by tile, with right-hand series first."""
    current_tile = None
    right_batches = []
    right = None
    for batch in batches:
        is_eligible = batch["values"].map(
            lambda v: len(v) >= min_days and v.min() < v.max()
        )
        for (tile, is_left), series in batch[is_eligible].groupby(
            ["tile", "is_left"], sort=False
        ):
            if tile != current_tile:
                current_tile = tile
                right_batches = []
                right = None
            if not is_left:
                right_batches.append(series)
            elif right_batches:
                right = right or _SeriesMatrix(pd.concat(right_batches))
                for start in range(0, len(series), BLOCK_SERIES):
                    left = _SeriesMatrix(
                        series.iloc[start : start + BLOCK_SERIES], right.days
                    )
                    yield _correlate_block(left, right, min_days, near_best)


def _correlate_block(
    left: _SeriesMatrix, right: _SeriesMatrix, min_days: int, near_best: float | None
) -> pd.DataFrame:
    day_counts = left.present @ right.present.T
    left_sum = left.centred @ right.present.T
    right_sum = left.present @ right.centred.T
    left_sum_sq = left.centred**2 @ right.present.T
    right_sum_sq = left.present @ (right.centred**2).T
    divisor = day_counts.clip(min=1)
    left_m2 = left_sum_sq - left_sum**2 / divisor
    right_m2 = right_sum_sq - right_sum**2 / divisor
    co_moment = left.centred @ right.centred.T - left_sum * right_sum / divisor

    is_eligible = day_counts >= min_days
    is_ill_conditioned = (left_m2 <= _CONDITIONING_THRESHOLD * left_sum_sq) | (
        right_m2 <= _CONDITIONING_THRESHOLD * right_sum_sq
    )
    for i, j in np.argwhere(is_eligible & is_ill_conditioned):
        moments = _compute_two_pass_moments(left.values[i], right.values[j])
        left_m2[i, j], right_m2[i, j], co_moment[i, j] = moments
    is_eligible &= (left_m2 > 0) & (right_m2 > 0)

    denominator = np.sqrt(np.where(is_eligible, left_m2 * right_m2, np.inf))
    correlation = (co_moment / denominator).clip(-1, 1)
    if near_best is not None:
        abs_correlation = np.abs(correlation)
        is_eligible &= (
            abs_correlation >= abs_correlation.max(axis=1, keepdims=True) - near_best
        )
    i, j = np.nonzero(is_eligible)
    return pd.DataFrame(
        {
            "left_id": left.ids[i],
            "right_id": right.ids[j],
            "day_count": day_counts[i, j].astype("int64"),
            "correlation": correlation[i, j],
            "beta": co_moment[i, j] / right_m2[i, j],
        }
    )


def _compute_two_pass_moments(
    left: np.ndarray, right: np.ndarray
) -> tuple[float, float, float]:
    """Return two-pass sums of squares and cross products, or zeros if either side is constant."""
    common = ~(np.isnan(left) | np.isnan(right))
    x, y = left[common], right[common]
    if x.min() == x.max() or y.min() == y.max():
        return 0.0, 0.0, 0.0
    x, y = x - x.mean(), y - y.mean()
    return x @ x, y @ y, x @ y
