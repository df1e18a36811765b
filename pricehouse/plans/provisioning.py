"""Jobs that register warehouse tables in the catalog so committed data can be queried with SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.functions.dates import month_key
from pricehouse.operators.grouping import union_with_label
from pricehouse.plans.dimensional import load_staged
from pricehouse.plans.staging import LANDED, STAGING, land_feeds
from pricehouse.schemas import MEASURES, WAREHOUSE_TABLES, stored_schema
from pricehouse.sources import catalog, star, storage
from pricehouse.sources.tables import create_literal_df, read_feeds, read_table
from pricehouse.sources.warehouse import Batch, Warehouse

DATABASE = "pricehouse"

# Maps each catalog table to its underlying warehouse tables.
_CATALOG_TABLE_PARTS = {
    **{feed: (table,) for feed, table in LANDED.items()},
    STAGING: (STAGING,),
    **star.TABLE_PARTS,
}


def _recreate_tables(warehouse: Warehouse, data_dir: str, database: str) -> None:
    spark, database = warehouse.spark, catalog.checked_identifier(database)

    def process_batch(batch: Batch) -> None:
        for table, parts in _CATALOG_TABLE_PARTS.items():
            schema = stored_schema(
                read_table(spark, data_dir, table, evolving=True).schema
            )
            empty_dir = f"{warehouse.root}/catalog/{storage.unique_name(table)}"
            storage.make_folder(spark, empty_dir)
            table_definition = {
                "schema": schema.jsonValue(),
                "parts": list(parts),
                "empty": empty_dir,
            }
            batch.commit.catalog[f"{database}.{table}"] = table_definition
            for part in parts:
                batch.drop(part)
        batch.commit.last_keys.clear()
        batch.forget(*batch.run_times())

    warehouse.apply(process_batch)


def create_warehouse_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str = DATABASE,
    target: str | None = None,
) -> DataFrame:
    """Drop and recreate the six warehouse tables in a catalog database, and list their columns.

    Schemas are read from the files in ``data_dir``, which are not modified. The tables and
    ``target`` start empty, and the tables reflect all subsequent commits to ``target``.
    """
    _recreate_tables(Warehouse(spark, target), data_dir, database)
    columns, row_counts = [], {}
    for table in WAREHOUSE_TABLES:
        columns += [
            (table, *column)
            for column in catalog.describe_columns(spark, database, table)
        ]
        row_counts[table] = spark.table(f"{database}.{table}").agg(
            F.count("*").alias("row_count")
        )
    columns_df = create_literal_df(
        spark,
        columns,
        "table_name string, column_name string, position int, data_type string,"
        " required boolean, max_length int",
    )
    return columns_df.join(union_with_label("table_name", row_counts), "table_name")


def compute_monthly_totals(df: DataFrame, table: str) -> DataFrame:
    """Compute a warehouse table's row count, measure total and current version count per month."""
    month = month_key("price_date")
    measure_col = MEASURES.get(table, "price_usd")
    current_count = F.lit(None)
    if table == star.FACT_TABLE:
        month = F.expr("int(date_key div 100)")
    elif table == star.DIMENSION_TABLE:
        month = month_key("valid_from")
        measure_col = "base_price"
        current_count = F.count_if(F.col("is_current") == 1)
    return df.groupBy(F.coalesce(month, F.lit(0)).alias("month")).agg(
        F.count("*").alias("row_count"),
        F.sum(measure_col).cast("decimal(38,6)").alias("value_sum"),
        current_count.cast("bigint").alias("current_rows"),
    )


def provision_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date,
    database: str = DATABASE,
    target: str | None = None,
) -> DataFrame:
    """Create and populate the six tables, and return control totals read through the catalog.

    Lands the feeds, imports the staging, dimension and fact tables from ``data_dir``, and loads
    the staged batch. Rows with a null date are counted under month 0.
    """
    warehouse = Warehouse(spark, target)
    feeds = read_feeds(spark, data_dir)
    staged_df = read_table(spark, data_dir, STAGING)

    def populate_tables(batch: Batch) -> None:
        land_feeds(feeds, batch)
        batch.replace(STAGING, staged_df)

    _recreate_tables(warehouse, data_dir, database)
    warehouse.apply(populate_tables)
    load_staged(spark, data_dir, run_date, warehouse.root)
    tables = {table: spark.table(f"{database}.{table}") for table in WAREHOUSE_TABLES}
    return union_with_label(
        "table_name",
        {name: compute_monthly_totals(df, name) for name, df in tables.items()},
    )
