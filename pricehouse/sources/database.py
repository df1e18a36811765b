"""Load relational warehouse tables over JDBC.

Session settings select the target, so the same job runs in development and production::

    spark.pricehouse.database.environment           development (default) or production
    spark.pricehouse.database.<environment>.url     JDBC URL
    spark.pricehouse.database.<environment>.schema
    spark.pricehouse.database.<environment>.user, .password    required in production
"""

from __future__ import annotations

from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from pricehouse.errors import EmptyInputError
from pricehouse.schemas import TEXT, TIME, text_limit
from pricehouse.sources.catalog import checked_identifier

SETTINGS_PREFIX = "spark.pricehouse.database"
INSERT_BATCH_ROWS = 1000
MAX_CONNECTIONS = 8

_REQUIRED_SETTINGS = {
    "development": ("url", "schema"),
    "production": ("url", "schema", "user", "password"),
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings for one schema of a relational database."""

    url: str = field(repr=False)
    schema: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)

    @classmethod
    def from_settings(
        cls, spark: SparkSession, environment: str | None = None
    ) -> Database:
        """Read connection settings from the session. Raise ``ValueError`` if incomplete."""
        environment = environment or spark.conf.get(
            f"{SETTINGS_PREFIX}.environment", "development"
        )
        if environment not in _REQUIRED_SETTINGS:
            raise ValueError(f"unknown environment {environment!r}")
        prefix = f"{SETTINGS_PREFIX}.{environment}"
        names = ("url", "schema", "user", "password")
        values = {name: spark.conf.get(f"{prefix}.{name}", None) for name in names}
        missing = [
            f"{prefix}.{n}" for n in _REQUIRED_SETTINGS[environment] if not values[n]
        ]
        if missing:
            raise ValueError(f"missing settings: {', '.join(missing)}")
        return cls(**values)

    def options(self, table: str) -> dict[str, str]:
        """Return the Spark JDBC options for a table in this schema."""
        schema = self.schema.replace('"', '""')
        options = {
            "url": self.url,
            "dbtable": f'"{schema}".{checked_identifier(table)}',
            "user": self.user,
            "password": self.password,
            "preferTimestampNTZ": "true",
            "fetchsize": str(INSERT_BATCH_ROWS),
        }
        return {name: value for name, value in options.items() if value}


def create_missing_table(
    spark: SparkSession, database: Database, table: str, schema: StructType
) -> None:
    """Create the table if unreadable, with exact types, length limits and a ``loaded_at`` default.

    If the read failed for another reason, such as a wrong password, creation surfaces that error.
    """
    options = database.options(table)
    try:
        spark.read.format("jdbc").options(**options).load()
    except (Py4JJavaError, PySparkException):
        is_derby = database.url.startswith("jdbc:derby:")
        columns_ddl = ", ".join(
            _column_definition(column, is_derby) for column in schema
        )
        options["sessionInitStatement"] = (
            f"CREATE TABLE {options.pop('dbtable')} ({columns_ddl})"
        )
        options["query"] = "SELECT 1 AS one" + (
            " FROM SYSIBM.SYSDUMMY1" if is_derby else ""
        )
        spark.read.format("jdbc").options(**options).load().collect()


def _column_definition(column: StructField, is_derby: bool) -> str:
    if column.dataType == TEXT:
        # Spark sends strings to Derby as CLOBs, and Derby counts up to two units per code point.
        max_length = text_limit(column.name)
        sql_type = f"CLOB({2 * max_length})" if is_derby else f"VARCHAR({max_length})"
    else:
        sql_type = (
            "TIMESTAMP" if column.dataType == TIME else column.dataType.simpleString()
        )
    default_clause = " DEFAULT CURRENT_TIMESTAMP" if column.name == "loaded_at" else ""
    return f'"{checked_identifier(column.name)}" {sql_type}{default_clause}'


def reload_table(
    df: DataFrame,
    database: Database,
    table: str,
    max_connections: int = MAX_CONNECTIONS,
) -> int:
    """Truncate a table, preserving its definition, insert ``df``, and return the row count.

    An empty batch is rejected before truncation. Each task inserts its rows in one
    transaction, so a failed task leaves no partial writes.
    """
    row_count = df.count()
    if not row_count:
        raise EmptyInputError(f"refusing to replace {table} with an empty batch")
    writer = df.write.format("jdbc").options(**database.options(table))
    writer.options(
        truncate=True, batchsize=INSERT_BATCH_ROWS, numPartitions=max_connections
    )
    writer.mode("overwrite").save()

    # A task that is lost just after committing is retried and inserts duplicate rows.
    stored_count = _count_table_rows(df.sparkSession, database, table)
    if stored_count != row_count:
        raise RuntimeError(
            f"{table} holds {stored_count} rows after loading {row_count}; load it again"
        )
    return row_count


def _count_table_rows(spark: SparkSession, database: Database, table: str) -> int:
    options = database.options(table)
    options["query"] = f"SELECT COUNT(*) AS stored_rows FROM {options.pop('dbtable')}"
    return spark.read.format("jdbc").options(**options).load().first()[0]


def read_database_table(
    spark: SparkSession,
    database: Database,
    table: str,
    partition_column: str,
    bounds: list[float],
) -> DataFrame:
    """Read a table range-partitioned on a numeric column at ``bounds``, one connection per range."""
    column = f'"{checked_identifier(partition_column)}"'
    bounds = sorted(set(bounds)) or [0.0]
    predicates = [
        f"{column} IS NULL OR {column} < {bounds[0]:f}",
        *(
            f"{column} >= {low:f} AND {column} < {high:f}"
            for low, high in zip(bounds, bounds[1:])
        ),
        f"{column} >= {bounds[-1]:f}",
    ]
    options = database.options(table)
    url = options.pop("url")
    qualified_name = options.pop("dbtable")
    return spark.read.jdbc(
        url, qualified_name, predicates=predicates, properties=options
    )
