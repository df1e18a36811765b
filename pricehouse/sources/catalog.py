"""Register warehouse tables in the session catalog for SQL access."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from pricehouse.schemas import REQUIRED_COLUMNS, text_limit

TABLE_COMMENTS = {
    "products": "Raw price quotes as they arrived",
    "fx_rates": "Raw daily exchange rates as they arrived",
    "extras": "Raw ratings and volumes as they arrived",
    "staging": "The consolidated batch that awaits the dimensional load",
    "dim_product": "Product versions, kept as a type-2 slowly changing dimension",
    "fact_sales": "One price observation per staged row and run",
}
COLUMN_COMMENTS = {
    "product_id": "Business key of the product",
    "product_key": "Surrogate key of a product version",
    "sale_id": "Surrogate key of a fact",
    "name": "Product name",
    "category": "Product category",
    "price_usd": "Price in US dollars",
    "base_price": "Price in US dollars when the version opened",
    "price_local": "Price in the local currency",
    "local_currency": "Currency of price_local",
    "base_currency": "Currency of which one unit is priced",
    "quote_currency": "Currency in which the rate is given",
    "fx_rate": "Units of the quoted currency per unit of the base",
    "rating": "Product rating",
    "volume": "Amount traded",
    "price_date": "The day quoted",
    "date_key": "The day quoted, as YYYYMMDD",
    "valid_from": "First day on which the version is valid",
    "valid_to": "Last day on which the version is valid; null while it is open",
    "is_current": "1 for the current version, 0 for a historical one",
    "job_version": "Version of the job that wrote the row",
    "processed_at": "When the row was consolidated (UTC)",
    "loaded_at": "When the row was loaded (UTC)",
    "created_at": "When the version opened (UTC)",
    "updated_at": "When the version was last written (UTC)",
}
_NOW = "convert_timezone('UTC', localtimestamp())"
COLUMN_DEFAULTS = {
    "loaded_at": _NOW,
    "created_at": _NOW,
    "updated_at": _NOW,
    "is_current": "1",
}

# Parquet tables do not preserve NOT NULL, so required columns are stored in a table property.
_REQUIRED_PROPERTY = "pricehouse.required"
_CONTENTS_PROPERTY = "pricehouse.contents"


def checked_identifier(name: str) -> str:
    """Return ``name`` if it is a plain SQL identifier, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column_definition(field: StructField) -> str:
    is_string = isinstance(field.dataType, StringType)
    sql_type = (
        f"varchar({text_limit(field.name)})"
        if is_string
        else field.dataType.simpleString()
    )
    parts = [checked_identifier(field.name), sql_type]
    if field.name in COLUMN_DEFAULTS:
        parts += ["DEFAULT", COLUMN_DEFAULTS[field.name]]
    if field.name in COLUMN_COMMENTS:
        parts += ["COMMENT", _quote_sql_string(COLUMN_COMMENTS[field.name])]
    return " ".join(parts)


def build_location_glob(root: str, folders: Sequence[str]) -> str:
    """Build a glob matching exactly these folders under ``root``, to avoid copying them."""
    relative_paths = ",".join(folder.removeprefix(f"{root}/") for folder in folders)
    return f"{root}/{{{relative_paths}}}"


def create_external_table(
    spark: SparkSession, name: str, schema: StructType, root: str, location: str
) -> None:
    """Create ``database.table`` at ``location`` with comments, defaults and enforced length limits.

    The table is external, so dropping it deletes no files. It is recreated rather than altered,
    because changing the location makes Spark's built-in catalog lose the VARCHAR types.
    """
    database, table = map(checked_identifier, name.split("."))
    # Dropping a database deletes its directory, so its location must not be the warehouse root.
    db_location = f"{root}/catalog"
    properties = {
        _REQUIRED_PROPERTY: ",".join(REQUIRED_COLUMNS.get(table, ())),
        _CONTENTS_PROPERTY: hashlib.sha256(location.encode()).hexdigest(),
    }
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(db_location)}"
    )
    if (
        spark.catalog.tableExists(name)
        and properties.items() <= _get_table_properties(spark, name).items()
    ):
        return
    properties_sql = ", ".join(
        f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
        for key, value in properties.items()
    )
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({', '.join(map(_column_definition, schema))}) USING parquet"
        f" LOCATION {_quote_sql_string(location)} COMMENT {_quote_sql_string(TABLE_COMMENTS[table])}"
        f" TBLPROPERTIES ({properties_sql})"
    )


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def describe_columns(spark: SparkSession, database: str, table: str) -> list[tuple]:
    """Return each column's name, position, data type, required flag and maximum length."""
    name = f"{checked_identifier(database)}.{checked_identifier(table)}"
    required_columns = (
        _get_table_properties(spark, name).get(_REQUIRED_PROPERTY, "").split(",")
    )
    column_metadata = []
    # In DESCRIBE output, a blank row separates the columns from the sections that follow.
    columns = takewhile(
        lambda row: row.col_name, spark.sql(f"DESCRIBE {name}").collect()
    )
    for position, (column, data_type, _) in enumerate(columns, 1):
        match = re.fullmatch(r"varchar\((\d+)\)", data_type)
        data_type, max_length = (
            ("string", int(match[1])) if match else (data_type, None)
        )
        column_metadata.append(
            (column, position, data_type, column in required_columns, max_length)
        )
    return column_metadata
