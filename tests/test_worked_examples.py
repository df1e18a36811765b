"""Test reports and audits against hand-calculated results covering ties, nulls and thresholds."""

import math
from decimal import Decimal

from pytest import approx

from pricehouse.analytics import (
    conversions,
    feed_health,
    history,
    price_series,
    star_reports,
)
from pricehouse.plans import audits
from tests.support import timestamp_at, day, make_payload, values

NAN = float("nan")


def quotes(prices, product="P", **columns):
    """Build one quote row for each entry in a {day number: price} mapping."""
    common_columns = {"product_id": product, **columns}
    return [
        {"price_date": day(n), "price_usd": price, **common_columns}
        for n, price in prices.items()
    ]


def rates(rates_by_day, **columns):
    return [
        {"price_date": day(n), "fx_rate": rate, **columns}
        for n, rate in rates_by_day.items()
    ]


def version(first, last=None, **columns):
    dates = {"valid_from": day(first), "valid_to": last and day(last)}
    return {**dates, "is_current": int(last is None), **columns}


def test_weekly_bars_start_on_monday_and_break_ties_by_price(spark, tables):
    tables.add(
        "products",
        *quotes({1: 3, 4: 9, 7: 5, 8: 6}),
        *quotes({1: 2, 2: NAN, 3: 0, 7: 4}),
    )
    assert values(price_series.weekly_price_bars(spark, tables.path)) == [
        ("P", day(1), 2, 9, 2, 5, 5, 3),
        ("P", day(8), 6, 6, 6, 6, 1, 1),
    ]


def test_price_calendar_forward_fills_latest_loaded_close(spark, tables):
    tables.add(
        "products",
        *quotes({1: 9, 2: None, 3: 4}),
        *quotes({1: 2}, loaded_at=timestamp_at(2)),
    )
    filled_df = price_series.fill_price_calendar(spark, tables.path)
    expected = [(day(1), 2, 0), (day(2), 2, 1), (day(3), 4, 0)]
    assert values(filled_df, "price_date", "price_usd", "age_days") == expected


def test_rolling_windows_count_calendar_days(spark, tables):
    tables.add("products", *quotes({1: 1, 7: 2, 8: 8, 37: 8}))
    stats_df = price_series.rolling_price_stats(spark, tables.path)
    assert values(
        stats_df, "price_date", "mean_7d", "ratio_count", "volatility_30d"
    ) == [
        (day(1), 1, 0, None),
        (day(7), 1.5, 1, None),
        (day(8), 5, 2, approx(math.log(2) / math.sqrt(2))),
        (day(37), 8, 2, approx(math.log(4) / math.sqrt(2))),
    ]


def test_top_movers_require_consecutive_days_and_break_ties_by_product_id(
    spark, tables
):
    later_prices_by_product = {
        "B": {2: 8},
        "A": {2: 8},
        "flat": {2: 4},
        "gap": {3: 99},
        "dip": {2: 3},
        "fall": {2: 1},
    }
    for product, later_prices in later_prices_by_product.items():
        tables.add("products", *quotes({1: 4, **later_prices}, product))
    movers_df = price_series.top_daily_movers(spark, tables.path, top=1)
    expected = [("down", "fall", 0.25), ("up", "A", 2)]
    assert values(movers_df, "direction", "product_id", "price_ratio") == expected


def test_max_drawdown_picks_earliest_on_tie_and_recovers_at_peak_price(spark, tables):
    tables.add(
        "products", *quotes({1: 4, 2: 4, 3: 2, 4: 4, 5: 2}), *quotes({1: 1, 2: 2}, "up")
    )
    assert values(price_series.max_drawdown(spark, tables.path)) == [
        ("P", 0.5, 4, day(1), day(3), day(4)),
        ("up", 1, 1, day(1), day(1), None),
    ]


def test_price_index_uses_geometric_mean_and_excludes_new_products(spark, tables):
    tables.add("products", *quotes({1: 1, 2: 8, 3: 4}), *quotes({1: 2, 2: 1}, "Q"))
    tables.add("products", *quotes({3: 500}, "new")).add("dim_product")
    index_df = price_series.category_price_index(spark, tables.path)
    assert values(
        index_df, "price_date", "category", "product_count", "index_value"
    ) == [
        (day(2), "N/A", 2, approx(200)),
        (day(3), "N/A", 1, approx(100)),
    ]


def test_smoothed_volatility_starts_at_first_return_and_decays(spark, tables):
    tables.add("products", *quotes({1: 1, 2: math.e, 9: math.e}))
    volatility_df = price_series.smoothed_volatility(spark, tables.path)
    assert values(volatility_df, "return_count", "volatility") == [
        (1, approx(1)),
        (2, approx(0.94**0.5)),
    ]


def test_trend_forecast_requires_five_closes(spark, tables):
    doubling_prices = {n: 2**n for n in range(1, 6)}
    tables.add(
        "products", *quotes(doubling_prices), *quotes(doubling_prices, "short")[:4]
    )
    trends_df = price_series.forecast_price_trends(spark, tables.path)
    assert values(trends_df) == [("P", 5, approx(2), day(12), approx(4096))]


def test_as_of_lookup_uses_inclusive_bounds_and_prefers_latest_start_then_highest_key(
    spark, tables
):
    tables.add(
        "dim_product", version(2, 9), version(4, 5), version(4, 4), version(7, 6)
    )
    tables.add(
        "products",
        *quotes(dict.fromkeys([1, 2, 4, 5, 7, 9, 10], 1)),
        {"price_date": None},
    )
    rows = values(
        history.lookup_version_as_of(spark, tables.path), "price_date", "product_key"
    )
    assert [key for _, key in rows] == [None, None, 1, 3, 2, 1, 1, None]


def test_change_log_orders_same_day_versions_by_key_and_is_null_safe(spark, tables):
    null_name_columns = {"name": None, "base_price": 3}
    tables.add(
        "dim_product",
        version(1),
        version(4, **null_name_columns),
        version(4, **null_name_columns, category="d"),
    )
    change_log_df = history.product_change_log(spark, tables.path)
    columns = "previous_key", "days_since_previous", "name_changed", "category_changed"
    assert values(change_log_df, *columns, "price_change") == [
        (1, 3, True, False, 2),
        (2, 0, False, True, 0),
    ]


def test_history_compaction_splits_on_one_day_gap_or_name_change(spark, tables):
    tables.add("dim_product", version(1, 2), version(3, 4, base_price=5), version(6, 7))
    tables.add("dim_product", version(8, name="m", product_key=4))
    compacted_df = history.compact_attribute_history(spark, tables.path)
    assert values(
        compacted_df, "valid_from", "valid_to", "version_count", "max_price"
    ) == [
        (day(1), day(4), 2, 5),
        (day(6), day(7), 1, 1),
        (day(8), None, 1, 1),
    ]


def test_month_end_catalogs_include_versions_starting_or_ending_on_snapshot_date(
    spark, tables
):
    tables.add("dim_product", version(1, 31), version(32, 59), version(60))
    catalogs_df = history.month_end_catalogs(spark, tables.path)
    expected = [(day(31), 1, 30), (day(60), 3, 0)]
    assert (
        values(catalogs_df, "snapshot_date", "product_key", "price_age_days")
        == expected
    )


def test_price_change_equal_to_tolerance_creates_no_version(spark, tables):
    tables.add("products", *quotes({1: 1, 2: 1.01, 3: 1.0101}))
    tolerances = [Decimal(0), Decimal("0.01")]
    comparison_df = history.compare_price_tolerances(
        spark, tables.path, tolerances=tolerances
    )
    assert values(comparison_df, "version_count", "total_drift") == [
        (2, Decimal("0.01")),
        (3, 0),
    ]


def test_preview_sorts_latest_dates_first_and_nulls_last(spark, tables):
    tables.add(
        "products", {"price_date": None}, *quotes({1: 1, 2: NAN}), *quotes({2: 5})
    )
    tables.add("products", *quotes({2: 3}, None))
    preview_df = feed_health.preview_latest_quotes(spark, tables.path, rows=4)
    assert values(preview_df, "position", "price_usd") == [
        (1, 5),
        (2, None),
        (3, 3),
        (4, 1),
    ]


def test_coverage_includes_null_dates_in_row_count_but_not_day_count(spark, tables):
    tables.add("products", *quotes({1: 1, 4: 1}), {"price_date": None})
    coverage_df = feed_health.feed_coverage(
        spark, tables.add("fx_rates").add("extras").path
    )
    assert values(coverage_df) == [("products", 3, 2, 1, day(1), day(4), 2)]


def test_category_summary_breaks_ties_by_name_and_excludes_missing_prices_from_median(
    spark, tables
):
    tables.add(
        "products", *quotes({1: 1, 2: 4, 3: NAN}, category="b"), {"category": None}
    )
    tables.add("products", *quotes(dict.fromkeys([1, 2, 3]), category="a"))
    assert values(feed_health.category_price_summary(spark, tables.path)) == [
        (1, "a", 3, 0, None, None, None, None),
        (2, "b", 3, 2, 1, 4, 2.5, 2.5),
    ]


def test_weekend_only_gaps_are_not_reported(spark, tables):
    tables.add("products", *quotes({5: 1, 8: 1, 9: 0, 10: 1, 11: 1, 15: 1}))
    gaps_df = feed_health.find_quote_gaps(spark, tables.path)
    assert values(gaps_df) == [
        ("P", day(9), day(9), 1, 1),
        ("P", day(12), day(14), 3, 1),
    ]


def test_stale_prices_require_five_consecutive_equal_closes(spark, tables):
    tables.add("products", *quotes(dict(enumerate([7] * 5 + [8] + [7] * 4, 1))))
    stale_df = feed_health.find_stale_prices(spark, tables.path)
    assert values(stale_df) == [("P", 7, day(1), day(5), 5, False)]


def test_next_day_arrival_is_not_late_and_p95_is_19th_of_20_rows(spark, tables):
    load_times = [timestamp_at(1)] * 18 + [timestamp_at(2, 23.9), timestamp_at(3)]
    tables.add("products", *({"loaded_at": loaded_at} for loaded_at in load_times)).add(
        "fx_rates"
    ).add("extras")
    report_df = feed_health.late_arrival_report(spark, tables.path)
    assert values(report_df) == [
        (
            "products",
            day(1),
            20,
            1,
            2,
            timestamp_at(1),
            timestamp_at(2, 23.9),
            timestamp_at(3),
        )
    ]


def test_outliers_require_five_prices_and_must_exceed_threshold(spark, tables):
    tables.add("products", *quotes(dict(enumerate([100, 100, 100, 101, 98]))))
    tables.add("products", *quotes(dict(enumerate([100, 100, 100, 500])), "four"))
    outliers_df = feed_health.flag_price_outliers(spark, tables.path, threshold=0.6745)
    assert values(outliers_df, "price_usd", "median_price", "score") == [
        (98, 100, -1.349)
    ]


def test_latest_close_joins_only_same_day_usd_rates(spark, tables):
    tables.add("products", *quotes({1: 9, 2: 0.5}))
    tables.add(
        "fx_rates", *rates({1: 7, 2: 0.25}), *rates({1: 3}, quote_currency="OLD")
    )
    tables.add("fx_rates", *rates({2: 3}, base_currency="EUR", quote_currency="CROSS"))
    converted_df = conversions.convert_all_currencies(spark, tables.path)
    assert values(converted_df) == [("P", "ARS", day(2), 0.5, 0.25, 0.12)]


def test_rates_are_forward_filled_but_not_backward_filled(spark, tables):
    tables.add("products", *quotes(dict.fromkeys([1, 2, 3, 9], 1)))
    tables.add("fx_rates", *rates({2: 5, 3: 0, 4: 6}))
    converted_df = conversions.convert_at_last_known_rate(spark, tables.path)
    assert values(converted_df, "fx_rate", "rate_age_days") == [
        (None, None),
        (5, 0),
        (5, 1),
        (6, 5),
    ]


def test_rebasing_requires_positive_base_rate_in_same_snapshot(spark, tables):
    snapshots = [{"USD": 1, "ARS": 4, "NIL": 0}, {"USD": 1}, {"USD": 1, "ARS": 0}]
    tables.add(
        "rate_payloads", *(make_payload("fx_rates", snapshot) for snapshot in snapshots)
    )
    rebased_df = conversions.rebase_rate_snapshots(spark, tables.path)
    expected = [(1, "ARS", 1, 1), (1, "USD", 0.25, 4)]
    assert (
        values(rebased_df, "payload_id", "quote_currency", "fx_rate", "inverse_rate")
        == expected
    )


def test_attribution_uses_first_and_last_close_with_fx_rate(spark, tables):
    tables.add(
        "products",
        *quotes({1: 9, 2: 9, 31: 6, 32: 1}),
        *quotes({2: 2}, loaded_at=timestamp_at(3)),
    )
    tables.add("fx_rates", *rates({2: 10, 31: 20, 32: 30}))
    attribution_df = conversions.local_price_attribution(spark, tables.path)
    assert values(attribution_df) == [("P", 202401, day(2), day(31), 3, 2, 6)]


def test_duplicate_current_versions_are_classified_by_cause(spark, tables):
    tables.add(
        "dim_product",
        *(
            {"product_id": product_id}
            for product_id in ("twice", "twice", "near", "far")
        ),
    )
    prices = {
        "near": ["1.01", "0.99"],
        "far": ["1.0101", "1"],
        "new": ["1", "1"],
        "one": ["1"],
    }
    tables.add(
        "staging",
        *({"product_id": p, "price_usd": x} for p in prices for x in prices[p]),
    )
    assert values(audits.check_one_current_version(spark, tables.path)) == [
        ("far", "conflicting", 1, 0, 2),
        ("new", "repeated", 0, 0, 2),
        ("twice", "stored", 2, 2, 0),
    ]


def test_table_constraints_at_boundary_values(spark, tables):
    tables.add("products", {"name": "🌱" * 200, "price_usd": NAN}, {"name": "x" * 201})
    tables.add(
        "products", {"price_usd": -1e14}, {"price_usd": 1e14 - 1, "price_date": None}
    )
    tables.add("dim_product", *[{"product_key": 1}] * 3)
    for empty_table in ("fx_rates", "extras", "staging", "fact_sales"):
        tables.add(empty_table)
    violations_df = audits.check_table_constraints(spark, tables.path).filter(
        "violations > 0"
    )
    assert values(violations_df) == [
        ("dim_product", "product_key", "unique", 3, 2),
        ("products", "name", "length", 4, 1),
        ("products", "price_date", "not_null", 4, 1),
        ("products", "price_usd", "range", 4, 1),
    ]


def test_fact_amount_check_allows_one_cent_tolerance_on_local_price(spark, tables):
    tables.add(
        "fact_sales",
        *({"price_local": amount} for amount in ("1000.01", "1000.02", None)),
        {"fx_rate": 0},
        {"price_usd": None, "fx_rate": None},
    )
    problems = values(
        audits.check_fact_amounts(spark, tables.path), "sale_id", "problem"
    )
    assert problems == [
        (2, "mismatch"),
        (3, "no_local_price"),
        (4, "no_rate"),
        (5, "no_price"),
    ]


def test_rollup_weights_by_positive_volume_and_excludes_orphan_facts(spark, tables):
    tables.add(
        "dim_product", {"category": "ALL"}, {"category": None}, {"category": None}
    )
    tables.add(
        "fact_sales", {"volume": 3}, {"price_usd": 5, "volume": 1}, {"volume": -1}, {}
    )
    rollup_df = star_reports.category_month_rollup(spark, tables.path).filter(
        "level != 'month'"
    )
    columns = "level", "category", "fact_count", "product_count", "total_volume"
    assert values(rollup_df, *columns, "weighted_price_usd") == [
        ("category", "ALL", 1, 1, 3, 1),
        ("category", "N/A", 2, 1, 0, 5),
        ("currency", "ALL", 3, 1, 3, 2),
    ]


def test_price_mart_includes_historical_and_current_product_attributes(spark, tables):
    tables.add(
        "dim_product",
        {"name": "old"},
        {"name": None},
        version(1, 2, product_id="retired"),
    )
    tables.add("fact_sales", {}, {}, {}, {"date_key": 20240230})
    mart_df = star_reports.publish_price_mart(spark, tables.path)
    assert values(
        mart_df, "sale_id", "price_date", "name", "current_name", "version_status"
    ) == [
        (1, day(1), "old", None, "superseded"),
        (2, day(1), None, None, "current"),
        (3, day(1), "n", None, "no_current"),
        (4, None, None, None, "orphan"),
    ]
