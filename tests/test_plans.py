"""Test physical plan optimizations that timings on small tables cannot reveal."""

import re

import pytest

from pricehouse import sample_runs
from pricehouse.analytics import feed_health, price_series
from pricehouse.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_currency_and_date_filters_are_pushed_down(spark, awkward_dir, plan):
    plan_text = plan(
        sample_runs.consolidate_history_by_product(spark, awkward_dir), "formatted"
    )
    assert "EqualTo(quote_currency,ARS)" in plan_text
    assert plan_text.count("GreaterThanOrEqual(price_date,2024-04-24)") == 3


def test_closing_prices_prune_columns_and_top_n_is_applied_before_shuffle(
    spark, awkward_dir, plan
):
    plan_text = plan(price_series.top_daily_movers(spark, awkward_dir), "formatted")
    assert (
        "struct<product_id:string,price_usd:double,price_date:date,loaded_at:"
        in plan_text
    )
    assert "row_number(), 10, Partial" in plan_text
    assert "TakeOrderedAndProject" in plan(
        feed_health.preview_latest_quotes(spark, awkward_dir)
    )
