"""Read the input tables.

A data directory holds one Parquet file or directory per table. The target of an earlier job can
be used instead, so jobs can be chained and reports can run on a loaded warehouse.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricehouse.errors import EmptyInputError
from pricehouse.schemas import FEEDS, SCHEMAS
from pricehouse.session import run_concurrently
from pricehouse.sources import star, storage
from pricehouse.sources.warehouse import QUARANTINE_TABLE, Warehouse


class Feeds(NamedTuple):
    """The three feeds that are consolidated into priced rows."""

    products: DataFrame
    fx_rates: DataFrame
    extras: DataFrame

    def items(self) -> Iterable[tuple[str, DataFrame]]:
        """Return a (name, DataFrame) pair for each feed."""
        return zip(self._fields, self)


def read_table(
    spark: SparkSession, data_dir: str, name: str, evolving: bool = False
) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from file footers.

    If ``evolving`` is set, merge the file schemas instead to include every column.
    """
    path = storage.table_path(data_dir, name)
    if storage.exists(spark, path):
        if evolving:
            return spark.read.option("mergeSchema", True).parquet(path)
        return (
            spark.read.schema(SCHEMAS[name]).parquet(path).select(SCHEMAS[name].names)
        )
    snapshot = Warehouse(spark, data_dir).snapshot()
    if name == star.DIMENSION_TABLE and snapshot.has_table(star.CURRENT_VERSIONS_TABLE):
        return star.read_dimension(snapshot)
    if not snapshot.has_table(name):
        raise EmptyInputError(f"{name} is missing: nothing at {path}")
    return snapshot.table(name).select("*" if evolving else SCHEMAS[name].names)


def read_star(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the dimension and fact tables. For a warehouse, both come from the same snapshot."""
    if snapshot := star.get_latest_star_snapshot(spark, data_dir):
        return star.read_dimension(snapshot), snapshot.table(star.FACT_TABLE)
    return read_table(spark, data_dir, star.DIMENSION_TABLE), read_table(
        spark, data_dir, star.FACT_TABLE
    )


def read_ratings(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read ratings from the Parquet table at ``path``, defaulting to the one in ``data_dir``."""
    if path is None:
        return read_table(spark, data_dir, "ratings")
    return spark.read.parquet(path).select(SCHEMAS["ratings"].names)


def read_feeds(spark: SparkSession, data_dir: str, evolving: bool = False) -> Feeds:
    """Read the three raw feeds."""
    return Feeds(*(read_table(spark, data_dir, name, evolving) for name in FEEDS))


def register_views(spark: SparkSession, target: str) -> None:
    """Register each table in the latest warehouse snapshot as a temp view of the same name."""
    snapshot = Warehouse(spark, target).snapshot()
    for name in {*snapshot.commit.schemas, QUARANTINE_TABLE} - {
        star.CURRENT_VERSIONS_TABLE,
        star.CLOSED_VERSIONS_TABLE,
    }:
        snapshot.table(name).createOrReplaceTempView(name)
    if snapshot.has_table(star.CURRENT_VERSIONS_TABLE):
        star.read_dimension(snapshot).createOrReplaceTempView(star.DIMENSION_TABLE)


def require_rows(rows: DataFrame | None, name: str) -> DataFrame:
    """Return ``rows``, or raise ``EmptyInputError`` if it is None or empty."""
    if rows is None or rows.isEmpty():
        raise EmptyInputError(f"{name} has no rows")
    return rows


def require_non_empty_feeds(feeds: Feeds) -> Feeds:
    """Return the feeds, or raise ``EmptyInputError`` if any of them is empty."""
    checks = (partial(require_rows, df, name) for name, df in feeds.items())
    return Feeds(*run_concurrently(feeds.products.sparkSession, *checks))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as counts or settings, without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(values), schema).coalesce(1)
