"""Test sketch estimates against exact results, and models against held-out data."""

import logging
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from pricehouse.analytics import sketches
from pricehouse.analytics.ratings import predict_missing_ratings
from pricehouse.analytics.segments import segment_products
from pricehouse.analytics.volumes import predict_trading_volume
from pricehouse.defaults import RATINGS
from pricehouse.session import session_settings
from pricehouse.sources.warehouse import Warehouse
from tests.support import Tables, day, run_sql, values

NAN = float("nan")


@pytest.fixture(scope="module")
def quotes():
    """Quotes that exceed the sketches' capacity, with a few heavy hitters, nulls and NaNs."""
    rng = random.Random(6)
    rows = [
        {
            "product_id": str(int(rng.paretovariate(0.8)) if n % 4 == 0 else -n),
            "category": rng.choice(["a", "a", "a", "A", "ALL", None]),
            "price_usd": rng.choice([0.0, rng.lognormvariate(0, 3), n - 500.0]),
            "price_date": day(rng.choice([*range(1, 33), 70])),
        }
        for n in range(100_000)
    ]
    invalid = [
        {"product_id": None},
        {"price_usd": None},
        {"price_usd": NAN},
        {"price_date": None},
    ]
    return rows + [{**rows[0], **override} for override in invalid] * 200


@pytest.fixture(scope="module")
def quotes_dir(tmp_path_factory, quotes):
    tables = Tables(tmp_path_factory.mktemp("quotes"))
    for part in range(3):
        tables.add("products", *quotes[part::3])
    return tables.path


def test_quantiles_are_within_rank_error(spark, quotes, quotes_dir):
    estimates = sketches.approx_price_quantiles(spark, quotes_dir).collect()
    assert len(estimates) == 25
    for row in estimates:
        category_quotes = [
            q for q in quotes if (q["category"] or "N/A") == row.category
        ]
        group = quotes if row.scope == "all" else category_quotes
        prices = sorted(
            q["price_usd"] for q in group if q["price_usd"] not in (None, NAN)
        )
        min_rank = bisect_left(prices, row.price) + 1
        max_rank = bisect_right(prices, row.price)
        target_rank = len(prices) * row.percentile / 100
        tolerance = 1 + len(prices) / 1000
        assert row.value_count == len(prices)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_active_product_counts_are_close_and_ignore_duplicates(
    spark, quotes, quotes_dir, tables
):
    valid_quotes = [q for q in quotes if q["product_id"] and q["price_date"]]
    estimates = values(sketches.approx_active_products(spark, quotes_dir))
    assert {row[0]: row[1] for row in estimates} == Counter(
        q["price_date"] for q in valid_quotes
    )
    for date, _, *counts in estimates:
        for window_days, estimate in zip((1, 7, 30), counts):
            start = date - timedelta(window_days)
            exact = len(
                {
                    q["product_id"]
                    for q in valid_quotes
                    if start < q["price_date"] <= date
                }
            )
            assert abs(estimate - exact) <= 0.05 * exact
    tables.add("products", *reversed(quotes), *quotes[::7])
    with_duplicates = values(sketches.approx_active_products(spark, tables.path))
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in estimates]


def test_frequent_products_include_all_heavy_hitters_and_no_rare_items(
    spark, quotes, quotes_dir
):
    exact = Counter(q["product_id"] for q in quotes if q["product_id"])
    total = exact.total()
    results = sketches.approx_frequent_products(spark, quotes_dir).collect()
    assert {row.product_id for row in results} >= {
        p for p, n in exact.items() if n > total / 1000
    }
    for product_id, estimate, total_rows in results:
        assert exact[product_id] >= total / 2000 >= abs(estimate - exact[product_id])
        assert total_rows == total


def write_rated_product_tables(data_dir, relabel=None):
    """Write products whose rating tracks their volatility, plus some with mostly missing data."""
    rng = random.Random(7)
    products, extras = [], []
    for index in range(160):
        product, price = {"product_id": f"P{index}"}, 10.0
        for n in range(1, 30):
            price *= math.exp(rng.gauss(0, 0.002 * 3 ** (index % 4)))
            products.append({**product, "price_date": day(n), "price_usd": price})
        rating = RATINGS[index % 4] if index < 120 else None
        extras.append({**product, "rating": rating, "volume": rng.uniform(1, 9)})
    extras[0]["rating"] = relabel or extras[0]["rating"]
    products += [
        {"product_id": "bare", "price_usd": NAN, "category": None},
        {"product_id": None},
    ]
    extras += [
        {"product_id": "bare", "rating": "a", "volume": -1},
        {"product_id": None},
    ]
    return Tables(data_dir).add("products", *products).add("extras", *extras).path


def test_missing_ratings_are_predicted_without_label_leakage(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "pricehouse")
    data_dir = write_rated_product_tables(tmp_path / "true")
    predictions = {
        row[0]: row[1:] for row in values(predict_missing_ratings(spark, data_dir))
    }
    assert sum(predictions[f"P{n}"][1] == RATINGS[n % 4] for n in range(120, 160)) >= 36
    assert len(predictions) == 161 and "held_out_accuracy" in caplog.text
    assert all(
        rating in RATINGS and 0.25 <= prob <= 1
        for _, rating, prob in predictions.values()
    )

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        without_aqe = values(predict_missing_ratings(spark, data_dir))
    assert {row[0]: row[1:] for row in without_aqe} == predictions
    relabelled_df = predict_missing_ratings(
        spark, write_rated_product_tables(tmp_path / "false", relabel="B+")
    )
    assert values(relabelled_df)[0] == ("P0", "B+", *predictions["P0"][1:])


def test_rating_model_beats_majority_class_baseline_on_sample_data(
    spark, sample_dir, target
):
    labelled = (
        predict_missing_ratings(spark, sample_dir, target=target).dropna().collect()
    )
    [(_, majority_count)] = Counter(row.known_rating for row in labelled).most_common(1)
    correct_count = sum(row.known_rating == row.predicted_rating for row in labelled)
    assert (correct_count - majority_count) / len(labelled) >= 0.15
    report = Warehouse(spark, target).snapshot().commit.report
    assert report == {"held_out_accuracy": correct_count / len(labelled)}


def test_volume_model_beats_constant_baseline_on_sample_data(spark, sample_dir, target):
    predicted = predict_trading_volume(
        spark, sample_dir, holdout_start=day(92), target=target
    )
    holdout_df = predicted.filter("kind = 'holdout'")
    actual, predicted = np.log(
        values(holdout_df, "actual_volume", "predicted_volume")
    ).T
    training_sql = (
        "FROM extras WHERE nullif(volume, 'NaN') > 0 AND price_date < DATE '2024-04-01'"
    )
    baseline = np.log(np.median(run_sql(sample_dir, training_sql)["volume"]))
    errors = [np.abs(estimate - actual).mean() for estimate in (predicted, baseline)]
    assert errors[0] <= 0.6 * errors[1]
    report = Warehouse(spark, target).snapshot().commit.report
    assert [report["holdout_error"], report["constant_error"]] == pytest.approx(
        errors, rel=0.01
    )


def test_volume_predictions_ignore_holdout_values_and_outliers(spark, tmp_path):
    train = [
        {"price_date": day(n), "volume": v}
        for n, v in enumerate([90, 100, 100, 110, 1e17])
    ]

    def predict(volume):
        holdout = [
            {"product_id": p, "price_date": day(100), "volume": volume} for p in "PQ"
        ]
        tables = Tables(tmp_path / str(volume)).add("extras", *train, *holdout)
        return values(
            predict_trading_volume(spark, tables.path, holdout_start=day(92)),
            "predicted_volume",
        )

    assert predict(5.0) == predict(NAN) == pytest.approx([100, 100])


def assert_compact_clusters(rows):
    features = np.array([(math.log(row[1]), row[2], row[3]) for row in rows])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels, assignments = np.unique([row.segment for row in rows], return_inverse=True)
    centroids = np.array(
        [points[assignments == n].mean(axis=0) for n in range(len(labels))]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) <= set(range(6))
    assert (sq_distances.argmin(axis=1) == assignments).mean() >= 0.9
    assert (
        sq_distances[range(len(assignments)), assignments].sum()
        <= 0.35 * (points**2).sum()
    )


def test_segments_are_compact_on_sample_data(spark, sample_dir):
    assert_compact_clusters(segment_products(spark, sample_dir).collect())


def test_segmentation_recovers_synthetic_clusters(spark, tables):
    profiles = [
        (base_price, amplitude)
        for base_price in (0.01, 1e4)
        for amplitude in (0, 0.01, 0.3)
    ]
    rows = [
        {
            "product_id": f"{cluster_id} {member}",
            "price_date": day(n),
            "price_usd": base_price * (1 + member / 100) * (1 + amplitude * (n % 2)),
        }
        for cluster_id, (base_price, amplitude) in enumerate(profiles)
        for member in range(8)
        for n in range(10)
    ]
    tables.add("products", *rows, {"product_id": "too few"}, {"price_usd": NAN})
    segments = segment_products(spark, tables.path).collect()
    assert len(segments) == 48 and len({row.segment for row in segments}) == 6
    assert len({(row.product_id[0], row.segment) for row in segments}) == 6
    assert_compact_clusters(segments)


def test_models_handle_insufficient_training_data(spark, tables):
    tables.add("products", {"price_usd": None}).add(
        "extras", {"rating": None, "volume": None}
    )
    assert values(predict_missing_ratings(spark, tables.path)) == [
        ("P", None, "A+", 0.25)
    ]
    volumes_df = predict_trading_volume(spark, tables.path, holdout_start=day(92))
    assert values(volumes_df, "predicted_volume") == [1]
    assert segment_products(spark, tables.path).isEmpty()
    tables.add("products", *({"price_date": day(n)} for n in range(10)))
    assert values(segment_products(spark, tables.path)) == [("P", 1, 0, 0, 0)]
