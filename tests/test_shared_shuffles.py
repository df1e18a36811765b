"""Test that steps share one shuffle, and that hot keys bypass it with identical results."""

from unittest import mock

import pytest

from pricehouse import sample_runs
from pricehouse.operators.cleaning import clean
from pricehouse.operators.consolidation import PRODUCT_DATE_KEYS, consolidate
from pricehouse.operators.validity import lookup_as_of
from pricehouse.session import session_settings
from pricehouse.sources import star
from pricehouse.sources.tables import read_feeds, read_table
from tests.support import day, create_df, values


@pytest.fixture
def only_rates_are_small(spark, tables):
    """Tables with no hot keys, where only the FX rates fit under the broadcast threshold."""
    products = [{"product_id": f"P{index}"} for index in range(20_000)]
    tables.add("products", *({**product, "price_date": day(2)} for product in products))
    tables.add("extras", *products).add("dim_product", *products).add("fx_rates", {})
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "4k",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield tables.path


@pytest.fixture
def shuffles(capsys):
    def count_shuffles(df, column):
        """Return the number of shuffles downstream of each scan that reads ``column``."""
        df.explain()
        counts, stack = [], []
        for line in capsys.readouterr().out.splitlines():
            node = line.lstrip(" :+-")
            depth = len(line) - len(node)
            stack = [(level, text) for level, text in stack if level < depth] + [
                (depth, node)
            ]
            if node.startswith("FileScan") and f"{column}#" in node:
                counts.append(sum(text.startswith("Exchange") for _, text in stack))
        return counts

    return count_shuffles


def test_cleaning_and_extras_join_share_a_shuffle(
    spark, only_rates_are_small, shuffles
):
    df = consolidate(read_feeds(spark, only_rates_are_small), day(2))
    assert shuffles(df, "price_usd") == shuffles(df, "volume") == [1]


def test_as_of_lookup_scans_dimension_once(spark, only_rates_are_small, shuffles):
    quotes_df = read_table(spark, only_rates_are_small, "products")
    dim_df = read_table(spark, only_rates_are_small, "dim_product")
    assert shuffles(lookup_as_of(quotes_df, dim_df), "valid_from") == [2]


@pytest.mark.parametrize("step", ["write_versions", "append_facts"])
def test_backfill_shuffles_quotes_once_per_table(
    spark, only_rates_are_small, shuffles, step
):
    original_write = getattr(star, step)
    shuffle_counts = []

    def spy_on_write(batch, df):
        shuffle_counts.extend(shuffles(df, "price_usd"))
        original_write(batch, df)

    with mock.patch.object(star, step, spy_on_write):
        assert (
            sample_runs.backfill_warehouse(spark, only_rates_are_small).count()
            == 20_000
        )
    assert shuffle_counts == [1]


def test_partitioned_cleaning_deduplicates_before_filling_nulls(spark):
    null_id = {"product_id": None}
    null_date = {"price_date": None}
    all_null = dict.fromkeys([*PRODUCT_DATE_KEYS, "name", "category", "price_usd"])
    df = create_df(
        spark, "products", *[null_id, {"product_id": "N/A"}, null_date, all_null] * 2
    )
    assert values(clean(df, PRODUCT_DATE_KEYS), *PRODUCT_DATE_KEYS) == [
        ("N/A", day(1))
    ] * 2 + [("P", None)]
