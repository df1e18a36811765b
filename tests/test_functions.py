"""Test column expressions against Python's numeric and date arithmetic."""

import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricehouse.functions import dates, money
from pricehouse.functions.arrays import filter_changes, scan
from pricehouse.functions.names import resolve_name_collisions
from pricehouse.schemas import AMOUNT, PRICE, RATE
from pricehouse.session import session_settings
from tests.support import day


def evaluate_expression(spark, build_expr, inputs):
    df = spark.createDataFrame(pa.table({"x": inputs}))
    return df.select(build_expr(F.col("x"))).toArrow().column(0).to_pylist()


def generate_rounding_edge_cases(places):
    """Return decimal rounding ties and their adjacent floats across many magnitudes."""
    rng = random.Random(places)
    integers = [
        rng.randrange(10**digits) for digits in range(1, 20) for _ in range(300)
    ]
    ties = np.array([float(Decimal(10 * n + 5).scaleb(-places - 1)) for n in integers])
    variants = [
        ties,
        np.nextafter(ties, 0),
        np.nextafter(ties, np.inf),
        -ties,
        ties * 0.7,
    ]
    return [
        *np.concatenate(variants).tolist(),
        0.0,
        0.03125,
        0.125,
        0.375,
        5e-324,
        1.7e308,
    ]


@pytest.mark.parametrize("places", [2, 4])
def test_round_exact_matches_python_round_on_ties(spark, places):
    numbers = generate_rounding_edge_cases(places)
    rounded = evaluate_expression(
        spark, lambda x: money.round_exact(x, places), numbers
    )
    assert rounded == [round(number, places) for number in numbers]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=50, max_size=200))
def test_round_exact_matches_python_round_on_any_double(spark, numbers):
    rounded = evaluate_expression(spark, lambda x: money.round_exact(x, 4), numbers)
    assert rounded == [round(number, 4) for number in numbers]


@pytest.mark.parametrize("kind", [AMOUNT, PRICE, RATE], ids=str)
def test_to_decimal_rounds_shortest_repr_half_up(spark, kind):
    def to_expected_decimal(number):
        if not abs(number) < 10 ** (kind.precision - kind.scale):
            return None
        return Decimal(repr(number)).quantize(
            Decimal(1).scaleb(-kind.scale), ROUND_HALF_UP
        )

    numbers = [
        *generate_rounding_edge_cases(kind.scale),
        1.005,
        float("nan"),
        float("inf"),
    ]
    converted = evaluate_expression(spark, lambda x: money.to_decimal(x, kind), numbers)
    assert converted == list(map(to_expected_decimal, numbers))


def test_local_amount_rounds_like_numpy(spark):
    numbers = [0.125, 0.375, 1.015, 2.675, *generate_rounding_edge_cases(2)[:3000]]
    amounts = evaluate_expression(
        spark, lambda x: money.local_amount(x, F.lit(1)), numbers
    )
    assert amounts[:4] == [0.12, 0.38, 1.01, 2.68]
    assert amounts == np.round(numbers, 2).tolist()


def test_inverse_of_non_positive_rate_is_zero(spark):
    assert evaluate_expression(spark, money.inverse_rate, [0.8, 0.0, -2.0]) == [
        1.25,
        0,
        0,
    ]


def test_date_keys_round_trip_and_invalid_keys_return_null(spark):
    days = [date(2024, 2, 29), date(1, 1, 1), date(9999, 12, 31)]
    keys = evaluate_expression(spark, dates.date_key, days)
    assert keys == [20240229, 10101, 99991231]
    invalid_keys = [20230229, 20241301, 20240100, 101, -20240101, 2024010100]
    assert (
        evaluate_expression(spark, dates.date_from_key, keys + invalid_keys)
        == days + [None] * 6
    )


def test_weekdays_between_matches_numpy_busday_count(spark):
    starts = [date(1969, 12, 20) + timedelta(n) for n in range(21)]
    ranges = [[start, start + timedelta(n)] for start in starts for n in range(16)]
    counts = evaluate_expression(
        spark, lambda x: dates.weekdays_between(x[0], x[1]), ranges
    )
    assert counts == [
        np.busday_count(start, end + timedelta(1)) for start, end in ranges
    ]


@pytest.mark.parametrize(
    "days, expected", [(3, [day(1), day(0), day(-1)]), (0, []), (-2, [])]
)
def test_trailing_days_are_in_descending_order(spark, days, expected):
    assert evaluate_expression(
        spark, lambda x: dates.trailing_days(x, days), [day(1)]
    ) == [expected]


def test_timestamps_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 31, 2, 30, 0, 123456)
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        timestamp_col = dates.time_literal(dst_gap_time)
        [micros] = evaluate_expression(
            spark, lambda _: dates.epoch_micros(timestamp_col), [0]
        )
        assert evaluate_expression(spark, dates.from_epoch_micros, [micros]) == [
            dst_gap_time
        ]
    assert datetime(1970, 1, 1) + timedelta(microseconds=micros) == dst_gap_time


def test_scan_accumulates_across_block_boundaries(spark):
    arrays = [list(range(1, size + 1)) for size in (0, 1, 127, 128, 129, 256, 700)]
    sums = evaluate_expression(
        spark, lambda x: scan(x, F.expr("0L"), lambda acc, n: acc + n), arrays
    )
    assert sums == [list(accumulate(array)) for array in arrays]


def test_filter_changes_compares_with_last_retained_item(spark):
    rng = random.Random(3)
    sizes = (1, 2, 16, 17, 18, 33, 289, 5000)
    walks = [list(accumulate(rng.choices(range(-3, 4), k=size))) for size in sizes]

    def get_expected_changes(walk):
        retained = walk[:1]
        for item in walk[1:]:
            if abs(item - retained[-1]) > 2:
                retained.append(item)
        return retained[1:]

    actual = evaluate_expression(
        spark, lambda x: filter_changes(x, lambda a, b: F.abs(a - b) > 2), walks
    )
    assert actual == [get_expected_changes(walk) for walk in walks]


def test_suffixes_do_not_create_new_name_collisions():
    renamed = resolve_name_collisions(["Name", "name_x", "other"], ["name"], "_x")
    assert renamed == {"Name": "Name_x_x"}
