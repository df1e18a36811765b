"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType
from pricehouse.schemas import SCHEMAS
from pricehouse.sources.warehouse import QUARANTINE_TABLE, Warehouse


def day(day_number: int) -> date:
    """Return the given day of January 2024. Values outside 1 to 31 roll over into other months."""
    return date(2023, 12, 31) + timedelta(day_number)


def timestamp_at(day_number: int, hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` after midnight on ``day(day_number)``."""
    return datetime(2023, 12, 31) + timedelta(day_number, hours=hours)


# Default column values, which tests can override. Other columns default to null.
_DEFAULTS = {
    "product_id": "P",
    "name": "n",
    "category": "c",
    "price_usd": 1,
    "base_price": 1,
    "price_date": day(1),
    "date_key": 20240101,
    "base_currency": "USD",
    "quote_currency": "ARS",
    "local_currency": "ARS",
    "fx_rate": 1000,
    "rating": "A",
    "volume": 5,
    "valid_from": day(1),
    "is_current": 1,
    "http_status": 200,
    "fetched_at": timestamp_at(1),
    "loaded_at": timestamp_at(1),
    "created_at": timestamp_at(1),
    "updated_at": timestamp_at(1),
}
_AUTO_INCREMENT_COLUMNS = ("payload_id", "product_key", "sale_id")


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named schema, filling in defaults and 1-based keys."""
    filled_rows = [
        {**_DEFAULTS, **dict.fromkeys(_AUTO_INCREMENT_COLUMNS, row_number), **row}
        for row_number, row in enumerate(rows, 1)
    ]
    for field in SCHEMAS[table_name]:
        if isinstance(field.dataType, DecimalType):
            for row in filled_rows:
                if row.get(field.name) is not None:
                    row[field.name] = Decimal(str(row[field.name]))
    return pa.Table.from_pylist(filled_rows, to_arrow_schema(SCHEMAS[table_name]))


def create_df(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Build a DataFrame from ``rows`` using the named table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_payload(feed: str, rates: Mapping, day_number: int = 32, **overrides) -> dict:
    """Build a mock response for ``day(day_number)`` in the given feed's format."""
    body = {"data": {"rates": rates}} if feed == "extras" else {"rates": rates}
    dates = {"price_date": day(day_number), "fetched_at": timestamp_at(day_number, 6)}
    return {"feed": feed, "body": json.dumps(body), **dates, **overrides}


def make_daily_payloads(day_number: int, **rates: float) -> list[dict]:
    """Build one day's mock responses for all three feeds."""
    return [
        make_payload("products", rates, day_number),
        make_payload("fx_rates", {"ARS": 1000 + day_number}, day_number),
        make_payload("extras", {"COIN": "0.5"}, day_number),
    ]


class Tables:
    """Builder that appends Parquet files to tables in a test data directory."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)

    def add(self, table_name: str, *rows: Mapping) -> Tables:
        return self.add_file(table_name, create_arrow_table(table_name, rows))

    def add_file(self, table_name: str, table: pa.Table) -> Tables:
        table_dir = Path(self.path, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
        return self


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: Sequence) -> list:
    return [(value is not None, 0 if value is None else value) for value in row]


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values if one column is given, otherwise sorted tuples. Nulls sort first."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def read_quarantine_reasons(spark: SparkSession, target: str) -> list[str]:
    """Return the rejection reason for each row in the target's quarantine table."""
    return values(Warehouse(spark, target).table(QUARANTINE_TABLE), "reason")


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and allowing a float tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )

    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        columns = (table[field.name].to_pylist() for field in sort_fields)
        return sorted(zip(*columns), key=_sort_key)

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-13)
        return a == b

    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the result of a DuckDB query against ``data_dir``."""
    assert_same_rows(df.toArrow(), run_sql(data_dir, sql))
