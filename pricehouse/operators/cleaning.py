"""Schema-agnostic cleaning for batch and streaming DataFrames, selecting columns by data type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from pricehouse.defaults import MISSING_TEXT
from pricehouse.functions.money import nan_to_null
from pricehouse.functions.names import named

# A redelivered row differs from the original only in its arrival time.
ARRIVAL_TIME_COLUMN = "loaded_at"


def _get_columns_by_type(df: DataFrame, *data_types: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def _null_count(columns: list[str]) -> Column:
    return sum((named(name).isNull().cast("int") for name in columns), F.lit(0))


def _normalize_contents(df: DataFrame) -> DataFrame:
    """Drop the arrival time column, and normalize NaN to null and -0.0 to 0.0."""
    df = df.drop(ARRIVAL_TIME_COLUMN)
    return df.withColumns(
        {
            name: (nan_to_null(named(name)) + 0.0).cast(df.schema[name].dataType)
            for name in _get_columns_by_type(df, DoubleType, FloatType)
        }
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows on their normalized contents. Missing values compare as equal."""
    return _normalize_contents(df).dropDuplicates()


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop the rows in which every column is null."""
    return df.filter(_null_count(df.columns) < len(df.columns))


def fill_missing_numbers(df: DataFrame) -> DataFrame:
    """Replace missing numbers with 0."""
    return df.fillna(0)


def fill_missing_text(df: DataFrame) -> DataFrame:
    """Replace nulls in string columns, including keys, with 'N/A'."""
    return df.fillna(MISSING_TEXT)


def clean(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Drop duplicate and all-null rows, then fill missing numbers and text.

    The order matters: rows that become equal only after filling are all kept. Missing dates stay
    null, so they match nothing in a join.

    With ``partition_by``, the deduplication shuffle also partitions the result by those columns,
    so a join on them needs no further shuffle. These columns must not contain hot keys.
    """
    if not partition_by:
        return fill_missing_text(
            fill_missing_numbers(drop_empty_rows(deduplicate_rows(df)))
        )
    # Null keys are filled before the shuffle; flags distinguish them from real key values.
    keys = list(partition_by)
    null_flags = {f"_lacks_{key}": F.isnull(key) for key in keys}
    flagged_df = drop_empty_rows(_normalize_contents(df)).withColumns(null_flags)
    partitioned_df = (
        flagged_df.fillna(0, keys).fillna(MISSING_TEXT, keys).repartition(*keys)
    )
    return fill_missing_text(
        fill_missing_numbers(deduplicate_rows(partitioned_df).drop(*null_flags))
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_rows``, adding each row's occurrence count as ``_copies``."""
    normalized_df = _normalize_contents(df)
    return normalized_df.groupBy(*map(named, normalized_df.columns)).agg(
        F.count("*").alias("_copies")
    )


def compute_cleaning_stats(df: DataFrame) -> DataFrame:
    """Return a single row counting the rows ``clean`` removes and the values it fills."""
    contents_df = df.drop(ARRIVAL_TIME_COLUMN)
    distinct_df = deduplicate_with_counts(df)
    is_empty = _null_count(contents_df.columns) == len(contents_df.columns)

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    def count_filled(data_type: type) -> Column:
        return sum_or_zero(
            F.when(~is_empty, _null_count(_get_columns_by_type(contents_df, data_type)))
        )

    return distinct_df.agg(
        sum_or_zero(F.col("_copies")).alias("rows_in"),
        sum_or_zero(F.col("_copies") - 1).alias("duplicates_removed"),
        F.count_if(is_empty).alias("empty_removed"),
        F.count_if(~is_empty).alias("rows_out"),
        count_filled(NumericType).alias("numbers_filled"),
        count_filled(StringType).alias("texts_filled"),
    )
