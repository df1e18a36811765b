"""Tests for multi-block correlations and multi-iteration FX routing and connected components."""

import random
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest

from pricehouse.analytics.currencies import fx_conversion_routes
from pricehouse.operators import correlation
from pricehouse.operators.graphs import connected_components
from pricehouse.session import session_settings
from pricehouse.sources.tables import create_literal_df
from tests.support import day, values


def test_blockwise_correlations_match_numpy_reference(spark):
    rng = random.Random(9)
    series = {
        f"S{i}": {n: rng.gauss(0, 1) for n in rng.sample(range(30), 18)}
        for i in range(20)
    }
    series["early"] = {n: rng.gauss(0, 1) for n in range(15)}
    series["flat early"] = {n: 0.1 if n < 15 else rng.gauss(0, 1) for n in range(30)}
    series["late spike"] = {
        n: 1e6 if n == 29 else rng.gauss(0, 1e-6) for n in range(30)
    }
    series["flat"] = dict.fromkeys(range(30), 0.3)

    expected = {}
    for left, ys in series.items():
        for right, xs in series.items():
            x, y = (
                [observations[n] for n in xs.keys() & ys.keys()]
                for observations in (xs, ys)
            )
            if len(x) >= 10 and len(set(x)) > 1 and len(set(y)) > 1:
                slope = np.cov(x, y)[0, 1] / np.var(x, ddof=1)
                stats = (len(x), np.corrcoef(x, y)[0, 1], slope)
                expected[left, right] = pytest.approx(stats, rel=1e-9)

    points = [
        (name, day(n), value)
        for name, observations in series.items()
        for n, value in observations.items()
    ]
    left, right = (
        create_literal_df(spark, points, "id string, date date, value double")
        for _ in "lr"
    )
    with (
        mock.patch.object(correlation, "BLOCK_SERIES", 2),
        session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}),
    ):
        actual = values(correlation.correlate(left, right, min_days=10))
        unique_pairs = values(correlation.correlate_pairwise(left, min_days=10))
    assert len(actual) == len(expected) and ("early", "flat early") not in expected
    assert {row[:2]: row[2:] for row in actual} == expected
    expected_pairs = {
        row[:2]: pytest.approx(row[2:4], rel=1e-9) for row in actual if row[0] < row[1]
    }
    assert (
        len(unique_pairs) == len(expected_pairs)
        and {row[:2]: row[2:] for row in unique_pairs} == expected_pairs
    )


def test_conversion_routes_traverse_long_chain_of_direct_and_inverse_rates(
    spark, tables
):
    chain = ["USD", *(f"C{n:02d}" for n in range(1, 11))]
    for i, (src, dst) in enumerate(pairwise(chain)):
        base, quote, rate = (src, dst, 2) if i % 2 else (dst, src, 0.5)
        tables.add(
            "fx_rates",
            {"base_currency": base, "quote_currency": quote, "fx_rate": rate},
        )
    tables.add("fx_rates", {"base_currency": "X", "quote_currency": "Y"})
    routes = values(fx_conversion_routes(spark, tables.path).drop("price_date"))
    assert routes[:10] == [(chain[n], n, chain[n - 1], 2.0**n) for n in range(1, 11)]
    assert routes[10:] == [("X", None, None, None), ("Y", None, None, None)]


def test_connected_components_converge_on_long_chains_with_random_ids(spark):
    nodes = random.Random(10).sample(range(300), 300)
    chains = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    edges_df = create_literal_df(
        spark, edges + [edge[::-1] for edge in edges], "node long, neighbour long"
    )
    expected = sorted((node, min(chain)) for chain in chains for node in chain)
    assert values(connected_components(edges_df)) == expected
