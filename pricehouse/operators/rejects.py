"""Flag invalid rows and conform valid rows to a table's schema.

Rejected rows stay in the DataFrame, with the reason and original values in the ``rejection``
column. Warehouse writes route them to quarantine in the same pass that writes the valid rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from pricehouse.functions.money import to_decimal
from pricehouse.functions.names import named
from pricehouse.schemas import text_limit

REJECTION_COLUMN = "rejection"
REJECTION_TYPE = "struct<source: string, reason: string, record: string>"


def first_rejection_reason(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching rule, or null if none match."""
    return F.coalesce(*(F.when(condition, name) for name, condition in rules.items()))


def mark_rejected(df: DataFrame, source: str | Column, reason: Column) -> DataFrame:
    """Mark rows with a non-null ``reason`` as rejected, preserving any earlier rejection."""
    data_columns = [named(name) for name in df.columns if name != REJECTION_COLUMN]
    rejection = F.when(
        reason.isNotNull(),
        F.struct(
            F.lit(source).alias("source"),
            reason.alias("reason"),
            F.to_json(F.struct(*data_columns)).alias("record"),
        ),
    )
    if REJECTION_COLUMN in df.columns:
        rejection = F.coalesce(REJECTION_COLUMN, rejection)
    return df.withColumn(REJECTION_COLUMN, rejection)


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that were not rejected, without the rejection column."""
    return df.filter(F.col(REJECTION_COLUMN).isNull()).drop(REJECTION_COLUMN)


def select_rejections(df: DataFrame) -> DataFrame:
    """Return only the rejection records, ready to be written to quarantine."""
    return df.select(REJECTION_COLUMN).filter(F.col(REJECTION_COLUMN).isNotNull())


def is_too_long(column: str) -> Column:
    """Check whether a string exceeds the warehouse column's length limit, in code points."""
    # Check the byte length first: it needs no string scan and rules out nearly every value.
    limit = text_limit(column)
    return F.expr(f"octet_length({column}) > {limit} AND length({column}) > {limit}")


def build_rejection_rules(df: DataFrame, schema: StructType) -> dict[str, Column]:
    """Build rejection rules for the schema's string length limits and decimal ranges."""
    rules = {}
    for field in schema:
        if field.name not in df.columns:
            continue
        value = F.col(field.name)
        if isinstance(field.dataType, StringType):
            rules[f"{field.name}_too_long"] = is_too_long(field.name)
        elif isinstance(field.dataType, DecimalType):
            # Only values large enough to risk overflow need the expensive exact cast.
            check_threshold = 10.0 ** (
                field.dataType.precision - field.dataType.scale - 1
            )
            overflows = (F.abs(value) > check_threshold) & value.try_cast(
                field.dataType
            ).isNull()
            rules[f"{field.name}_out_of_range"] = ~F.isnan(value) & overflows
    return rules


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Cast ``df`` to ``schema``, matching columns by name, and reject rows that exceed its limits.

    Extra columns are dropped and missing ones are null. Oversized values are never truncated.
    """
    input_types = {field.name: field.dataType for field in df.schema}

    def cast_field(field: StructField) -> Column:
        if field.name not in input_types:
            return F.lit(None).cast(field.dataType)
        if (
            isinstance(field.dataType, DecimalType)
            and input_types[field.name] == DoubleType()
        ):
            return to_decimal(F.col(field.name), field.dataType)
        return F.col(field.name).try_cast(field.dataType)

    marked = mark_rejected(
        df, source, first_rejection_reason(build_rejection_rules(df, schema))
    )
    return marked.select(
        *(cast_field(field).alias(field.name) for field in schema), REJECTION_COLUMN
    )
