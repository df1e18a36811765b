"""Point-in-time lookups of product versions.

Stored versions may overlap, leave gaps or end before they start. Resolving that once on the
dimension leaves at most one match per date, so the large side is joined once and never ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricehouse.operators.grouping import greatest_per
from pricehouse.operators.joins import join_in_place, lookup_join
from pricehouse.operators.skew import (
    BLOCK_COLUMN,
    repartition_by_key,
    find_hot_keys,
    with_preceding_max,
)

OPEN_END_DAY = 2**30
VERSION_ORDER = ("valid_from", "product_key")

_VERSION_COLUMNS = ("product_id", "valid_from", "valid_to", "product_key")
_KEY_BLOCKS = 1024
_MAX_PERIODS = 64
_MIN_PERIOD_DAYS = 64


def last_valid_day() -> Column:
    """Return ``valid_to`` in epoch days, or a sentinel later than any date if it is null."""
    return F.coalesce(F.unix_date("valid_to"), F.lit(OPEN_END_DAY))


def is_inverted() -> Column:
    """Return true if a version ends before it starts, as after a second change on the same day."""
    return last_valid_day() < F.unix_date("valid_from")


def with_max_over_earlier_versions(
    versions: DataFrame, dimension: DataFrame, **values: Column
) -> DataFrame:
    """Add each value's maximum over the product's earlier versions, by start date, then key.

    ``versions`` is derived from ``dimension``, which is used to detect hot product IDs.
    """
    bounds_expr = F.struct(
        F.min("product_key").alias("low"), F.max("product_key").alias("high")
    )
    key_range = dimension.agg(bounds_expr).scalar()
    normalized_key = (F.col("product_key") - key_range["low"]) / (
        key_range["high"] - key_range["low"] + 1
    )
    block = F.struct("valid_from", F.floor(normalized_key * _KEY_BLOCKS).alias("keys"))
    hot_keys = find_hot_keys(dimension, ["product_id"])
    return with_preceding_max(
        versions, "product_id", VERSION_ORDER, block, values, hot_keys
    ).drop(BLOCK_COLUMN)


def contending_versions(dimension: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the candidate versions that may be in effect on some day, partitioned by product.

    Each validity range is covered by two intervals of power-of-two length, one from each end. A
    version outranked on both is never in effect and is pruned. This leaves at most one version per
    day and power of two, and no task receives all of a product's versions before pruning.
    """
    start_day = F.unix_date("valid_from")
    end_day = last_valid_day()
    level = F.length(F.bin(end_day - start_day + 1)) - 1
    interval_starts = F.array(start_day, end_day + 1 - F.expr("shiftleft(1, _level)"))
    intervals = (
        dimension.filter(~is_inverted())
        .withColumn("_level", level)
        .withColumn("_stretch", F.explode(F.array_distinct(interval_starts)))
    )
    passthrough_cols = ["valid_to", *carry]
    candidates = greatest_per(
        intervals, ["product_id", "_level", "_stretch"], VERSION_ORDER, passthrough_cols
    )
    return (
        candidates.select(*_VERSION_COLUMNS, *carry)
        .repartition("product_id")
        .distinct()
    )


def build_validity_spans(dimension: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build non-overlapping date spans per product, each with the version in effect throughout.

    Overlaps are resolved by latest start date, then highest key. ``span_first`` and ``span_last``
    are in epoch days. Windows over hot products and the gap-filling join use only
    ``contending_versions``, so both scale with the number of days rather than the number of
    versions.
    """
    columns = [*_VERSION_COLUMNS, *carry]
    start_day = F.unix_date("valid_from")
    non_inverted = dimension.filter(~is_inverted()).select(columns)
    versions = repartition_by_key(
        non_inverted, "product_id", partial(contending_versions, carry=carry), dimension
    )
    version_window = Window.partitionBy("product_id").orderBy(*VERSION_ORDER)
    full_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versions = versions.withColumns(
        {
            "_end": last_valid_day(),
            "_until": F.lead(start_day, default=OPEN_END_DAY + 1).over(version_window)
            - 1,
            "_earliest": F.min(start_day).over(full_window),
            "_latest": F.max(start_day).over(full_window),
        }
    )

    # A version is in effect from its start until it expires or the next version starts.
    initial_spans = versions.withColumns(
        {"span_first": start_day, "span_last": F.least("_end", "_until")}
    )

    def to_period(day_number: Column) -> Column:
        """Bucket a day within its product's history, giving a join key that splits up a product."""
        elapsed = F.least(day_number, "_latest") - F.col("_earliest")
        return F.floor(
            elapsed / (F.col("_latest") - F.col("_earliest") + 1) * _MAX_PERIODS
        )

    # Fill any gap after a version expires with superseded but still valid versions, newest first.
    gaps = (
        versions.filter("_end < _until")
        .withColumn("_period", to_period(F.col("_end") + 1))
        .selectExpr(
            "product_id", "_period", "_end + 1 AS _hole_first", "_until AS _hole_last"
        )
    )
    covered_periods = F.sequence(to_period(start_day), to_period(F.col("_end")))
    superseded = contending_versions(
        versions.filter("_end > _until"), [*carry, "_end", "_earliest", "_latest"]
    ).withColumn("_period", F.explode(covered_periods))
    newer_versions_window = (
        Window.partitionBy("product_id", "_hole_first")
        .orderBy(F.desc("valid_from"), F.desc("product_key"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_fill_spans = (
        lookup_join(superseded, gaps, ["product_id", "_period"], "inner")
        .filter("_hole_first BETWEEN unix_date(valid_from) AND _end")
        .withColumn(
            "span_first",
            F.greatest("_hole_first", F.max("_end").over(newer_versions_window) + 1),
        )
        .withColumn("span_last", F.least("_end", "_hole_last"))
    )
    spans = initial_spans.unionByName(gap_fill_spans, allowMissingColumns=True)
    return spans.select(*columns, "span_first", "span_last").filter(
        "span_first <= span_last"
    )


def _get_stored_spans(dimension: DataFrame, carry: Sequence[str]) -> DataFrame:
    span_bounds = [
        F.unix_date("valid_from").alias("span_first"),
        last_valid_day().alias("span_last"),
    ]
    return dimension.select(*_VERSION_COLUMNS, *carry, *span_bounds)


def lookup_as_of(
    df: DataFrame,
    dimension: DataFrame,
    date_col: str = "price_date",
    carry: Sequence[str] = (),
    disjoint: bool = False,
    in_place: bool = False,
) -> DataFrame:
    """Add the key, dates and ``carry`` columns of the version valid as of each row's ``date_col``.

    Each row is returned once, with nulls if no version is valid. Dates are bucketed into periods
    that form part of the join key, so a row is compared only with its product's versions in that
    period. Set ``disjoint`` to skip overlap resolution if versions are known not to overlap. Set
    ``in_place`` to avoid reshuffling ``df`` if it is partitioned by product and has no hot keys.
    """
    start_day = F.unix_date("valid_from")
    min_start, max_start = (
        dimension.agg(F.min(start_day), F.max(start_day)).fillna(0).first()
    )
    period_days = max(
        _MIN_PERIOD_DAYS, math.ceil((max_start - min_start + 1) / _MAX_PERIODS)
    )

    def to_period(day_number: Column) -> Column:
        clamped = F.least(F.greatest(day_number, F.lit(min_start)), F.lit(max_start))
        return ((clamped - min_start) / period_days).cast("int")

    covered_periods = F.sequence(
        to_period(F.col("span_first")), to_period(F.col("span_last"))
    )
    spans = (
        _get_stored_spans(dimension, carry)
        if disjoint
        else build_validity_spans(dimension, carry)
    )
    day_number = F.unix_date(date_col)
    join_fn = join_in_place if in_place else lookup_join
    return join_fn(
        df.withColumn("_period", to_period(day_number)),
        spans.withColumn("_period", F.explode(covered_periods)),
        ["product_id", "_period"],
        where=day_number.between(F.col("span_first"), F.col("span_last")),
    ).drop("_period", "span_first", "span_last")
