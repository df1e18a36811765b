"""Tests for feed cleaning, currency conversion and consolidation."""

from decimal import Decimal

import pyarrow as pa
import pytest
from pricehouse.operators.cleaning import clean
from pricehouse.operators.consolidation import (
    consolidate,
    convert_prices,
    with_local_price,
)
from pricehouse.sources.tables import Feeds, create_literal_df
from tests.support import timestamp_at, day, create_df, values

NAN = float("nan")


@pytest.fixture
def feeds(spark):
    """Return feeds with one price quote and matching FX rate and extras rows."""
    return Feeds(*(create_df(spark, name, {}) for name in Feeds._fields))


def test_clean_removes_duplicates(spark):
    df = create_literal_df(
        spark, [(1, "A"), (2, "B"), (2, "B"), (3, "C")], "id long, name string"
    )
    assert values(clean(df)) == [(1, "A"), (2, "B"), (3, "C")]


def test_clean_keeps_duplicates_created_by_filling_nulls(spark):
    rows = [(None, "x"), (NAN, "x"), (0.0, "x"), (-0.0, "x"), (None, None), (NAN, None)]
    assert (
        values(clean(create_literal_df(spark, rows, "n double, t string")))
        == [(0, "x")] * 2
    )


def test_clean_selects_columns_by_type_regardless_of_name(spark):
    df = spark.sql(
        "SELECT true AS flag, int(NULL) AS `a.b`, float('NaN') AS `c.d`, string(NULL) AS `e.f`,"
        " cast(NULL AS decimal(5,1)) AS amount, date(NULL) AS day"
    )
    assert values(clean(df)) == [(True, 0, 0.0, "N/A", Decimal(0), None)]
    assert clean(df).dtypes == df.dtypes


def test_with_local_price_applies_fx_rate_and_adds_currency(spark):
    df = create_literal_df(spark, [(100, 1000)], "price_usd long, fx_rate long")
    assert values(with_local_price(df), "price_local", "local_currency") == [
        (100000.0, "ARS")
    ]
    assert with_local_price(df.drop("fx_rate")).columns == ["price_usd"]


def test_local_price_is_null_for_unmatched_date_and_zero_for_null_rate(spark):
    quotes = create_df(
        spark, "products", *({"price_date": d} for d in (day(1), day(2), None))
    )
    rates = create_df(spark, "fx_rates", {"fx_rate": None}, {"price_date": None})
    converted_df = convert_prices(quotes, rates, day(2))
    assert values(converted_df, "price_date", "price_local") == [
        (None, None),
        (day(1), 0),
        (day(2), None),
    ]


def test_fallback_rate_applies_only_to_run_date_and_is_logged(spark, feeds, caplog):
    quotes = create_df(spark, "products", {}, {"price_date": day(2)})
    convert_prices(quotes, feeds.fx_rates, day(2))
    assert not caplog.messages
    converted_df = convert_prices(quotes, feeds.fx_rates, day(2), "CLP")
    assert values(converted_df, "price_date", "fx_rate") == [
        (day(1), None),
        (day(2), 1),
    ]
    assert "no CLP rate" in caplog.text


def test_missing_price_date_column_defaults_to_run_date(spark, feeds):
    quotes = create_df(
        spark, "products", {"price_date": day(7)}, {"price_date": day(8)}
    )
    converted_df = convert_prices(quotes.drop("price_date"), feeds.fx_rates, day(1))
    assert values(converted_df, "price_date", "price_local") == [(day(1), 1000)]
    assert values(convert_prices(quotes, feeds.fx_rates, day(1)), "price_date") == [
        day(7),
        day(8),
    ]


def test_extras_join_keys_include_date_unless_overridden_or_missing(spark, feeds):
    daily_rows = [{"price_date": day(n), "volume": n} for n in (1, 2, 3)]
    daily_feeds = Feeds(
        create_df(spark, "products", *daily_rows),
        feeds.fx_rates,
        create_df(spark, "extras", *daily_rows),
    )
    assert consolidate(daily_feeds, day(3)).count() == 3
    assert consolidate(daily_feeds, day(3), extras_keys=["product_id"]).count() == 9
    assert (
        consolidate(
            daily_feeds._replace(extras=daily_feeds.extras.drop("price_date")), day(3)
        ).count()
        == 9
    )


def test_processed_at_is_truncated_to_seconds(feeds):
    run_time = timestamp_at(5, 1).replace(microsecond=999_999)
    assert values(consolidate(feeds, day(1), run_time=run_time), "processed_at") == [
        timestamp_at(5, 1)
    ]
