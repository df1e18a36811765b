"""Test typed tables stored in files, the Spark catalog and a relational database."""

import json
import logging
import uuid

import pytest
from pyspark.sql import functions as F

from pricehouse.errors import EmptyInputError
from pricehouse.functions.dates import utc_now
from pricehouse.plans.provisioning import create_warehouse_tables
from pricehouse.plans.repairs import roll_back_warehouse
from pricehouse.schemas import SCHEMAS, WAREHOUSE_TABLES
from pricehouse.session import session_settings
from pricehouse.sources.database import (
    SETTINGS_PREFIX,
    Database,
    read_database_table,
    reload_table,
)
from pricehouse.sources.tables import read_table
from tests.support import create_df, values


@pytest.fixture
def one_quote(tables):
    return (
        tables.add("products", {}).add("fx_rates", {}).add("extras", {"volume": 1.005})
    )


def test_tables_are_recreated_empty_with_comments_defaults_and_limits(
    spark, awkward_dir, target
):
    database = f"test_{uuid.uuid4().hex}"

    def create_tables():
        return create_warehouse_tables(
            spark, awkward_dir, database=database, target=target
        )

    column_metadata = values(create_tables())
    assert {row[:3] for row in column_metadata} == {
        (table, name, position)
        for table in WAREHOUSE_TABLES
        for position, name in enumerate(SCHEMAS[table].names, 1)
    }
    assert (
        "fx_rates",
        "fx_rate",
        4,
        "decimal(18,6)",
        False,
        None,
        0,
    ) in column_metadata
    assert ("dim_product", "product_id", 2, "string", True, 50, 0) in column_metadata
    assert ("extras", "rating", 2, "string", False, 10, 0) in column_metadata
    assert sum(row[4] for row in column_metadata) == 6

    table = f"{database}.dim_product"
    started_at = utc_now()
    insert_sql = f"INSERT INTO {table} (product_key, product_id, valid_from) VALUES (1, ?, now())"
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        spark.sql(insert_sql, ["P"])
    [version] = spark.table(table).collect()
    assert version.is_current == 1 and started_at <= version.created_at <= utc_now()
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(insert_sql, ["x" * 51])
    assert spark.catalog.getTable(table).description
    assert all(column.description for column in spark.catalog.listColumns(table))
    assert values(create_tables()) == column_metadata


def test_reload_preserves_schema_and_rejects_empty_batch(spark, database):
    df = create_df(spark, "staging", {}, {})
    reload_table(df.withColumn("note", F.lit(None).cast("int")), database, "staging")
    assert reload_table(df, database, "staging") == 2
    with pytest.raises(EmptyInputError):
        reload_table(create_df(spark, "staging"), database, "staging")
    stored_df = read_database_table(spark, database, "staging", "price_usd", [1.0])
    assert values(stored_df, "note") == [None, None]


def test_production_database_is_selected_by_config_and_requires_credentials(spark):
    # The URL and credentials are placeholders; no connection is opened.
    production = {
        "url": "jdbc:postgresql://db.invalid/prices",
        "schema": "s",
        "user": "someone",
    }
    settings = {f"{SETTINGS_PREFIX}.production.{k}": v for k, v in production.items()}
    with session_settings(
        spark, {f"{SETTINGS_PREFIX}.environment": "production", **settings}
    ):
        with pytest.raises(ValueError, match="production.password"):
            Database.from_settings(spark)
        with session_settings(
            spark, {f"{SETTINGS_PREFIX}.production.password": "made-up"}
        ):
            database = Database.from_settings(spark)
    assert database.url == production["url"] and "made-up" not in repr(database)
