"""Table schemas and warehouse column constraints."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()
PRICE = DecimalType(18, 4)
RATE = DecimalType(18, 6)
AMOUNT = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "rate_payloads": _build_schema(
        payload_id=LongType(),
        feed=TEXT,
        price_date=DAY,
        fetched_at=TIME,
        http_status=IntegerType(),
        body=TEXT,
    ),
    "products": _build_schema(
        product_id=TEXT,
        name=TEXT,
        price_usd=DoubleType(),
        category=TEXT,
        price_date=DAY,
        loaded_at=TIME,
    ),
    "fx_rates": _build_schema(
        price_date=DAY,
        base_currency=TEXT,
        quote_currency=TEXT,
        fx_rate=DoubleType(),
        loaded_at=TIME,
    ),
    "extras": _build_schema(
        product_id=TEXT,
        rating=TEXT,
        volume=DoubleType(),
        price_date=DAY,
        loaded_at=TIME,
    ),
    "staging": _build_schema(
        product_id=TEXT,
        name=TEXT,
        price_usd=PRICE,
        fx_rate=RATE,
        price_local=AMOUNT,
        local_currency=TEXT,
        category=TEXT,
        rating=TEXT,
        volume=AMOUNT,
        price_date=DAY,
        processed_at=TIME,
        job_version=TEXT,
        loaded_at=TIME,
    ),
    "dim_product": _build_schema(
        product_key=LongType(),
        product_id=TEXT,
        name=TEXT,
        category=TEXT,
        base_price=PRICE,
        valid_from=DAY,
        valid_to=DAY,
        is_current=ShortType(),
        created_at=TIME,
        updated_at=TIME,
    ),
    "fact_sales": _build_schema(
        sale_id=LongType(),
        product_key=LongType(),
        date_key=IntegerType(),
        price_usd=PRICE,
        fx_rate=RATE,
        price_local=AMOUNT,
        volume=AMOUNT,
        local_currency=TEXT,
        rating=TEXT,
        loaded_at=TIME,
        job_version=TEXT,
    ),
    "ratings": _build_schema(
        product_id=TEXT, rating=TEXT, rated_on=DAY, loaded_at=TIME
    ),
}
SCHEMAS["paired_payloads"] = SCHEMAS["rate_payloads"]

FEEDS = ("products", "fx_rates", "extras")
WAREHOUSE_TABLES = (*FEEDS, "staging", "dim_product", "fact_sales")

# Each feed's floating-point measure column, and the decimal type used to store it.
MEASURES = {"products": "price_usd", "fx_rates": "fx_rate", "extras": "volume"}
STORED_TYPES = {"price_usd": PRICE, "fx_rate": RATE, "volume": AMOUNT}

# Maximum lengths in Unicode code points. Currencies, ratings and version labels are short codes.
TEXT_LIMITS = {"product_id": 50, "name": 200, "category": 100}
CODE_LIMIT = 10

AUDIT_TIMES = ("created_at", "updated_at")
PRIMARY_KEYS = {"dim_product": "product_key", "fact_sales": "sale_id"}
REQUIRED_COLUMNS = {
    "dim_product": ("product_key", "product_id", "valid_from"),
    "fact_sales": ("sale_id", "product_key", "date_key"),
}


def text_limit(column: str) -> int:
    """Return the maximum length of a warehouse string column, in code points."""
    return TEXT_LIMITS.get(column, CODE_LIMIT)


def stored_schema(schema: StructType) -> StructType:
    """Return the schema with measure columns converted to the warehouse's decimal types."""
    return _build_schema(
        **{f.name: STORED_TYPES.get(f.name, f.dataType) for f in schema}
    )
