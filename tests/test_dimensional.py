"""Tests for SCD Type 2 versioning of the product dimension and fact table appends."""

import random
from unittest import mock

import pytest

from pricehouse.errors import EmptyInputError
from pricehouse.plans import backfill
from pricehouse.plans.audits import check_orphan_facts, check_version_intervals
from pricehouse.sources import star
from pricehouse.sources.tables import read_table
from pricehouse.sources.warehouse import Warehouse
from tests.support import Tables, day, read_quarantine_reasons, values

# Maps product ID to (staging rows, expected version count, expected fact count).
# Each product starts with one existing version: ("n", "c", 1.0000).
PRICE_CHANGE_CASES = {
    "same": ([{}], 1, 1),
    "boundary": ([{"price_usd": "1.01"}], 1, 1),
    "over": ([{"price_usd": "1.0101"}], 2, 1),
    "renamed": ([{"name": "m", "price_usd": "1.005"}], 2, 1),
    "moved": ([{"category": "d"}], 2, 1),
    "absent": ([], 1, 0),
    "null name": ([{"name": None}], 1, 1),
    "null and price": ([{"name": None, "price_usd": 2}], 2, 1),
    "twins": ([{"price_usd": 2}] * 2, 2, 2),
    "near twins": ([{"price_usd": "1.001"}, {"price_usd": "1.002"}], 1, 2),
    "conflict": ([{"price_usd": 2}, {"price_usd": 3}], 1, 0),
    "half conflict": ([{}, {"price_usd": 3}], 1, 0),
    "undated": ([{"price_usd": 2, "price_date": None}], 2, 0),
}
PRODUCT_HISTORY_COLUMNS = (
    "product_id",
    "name",
    "base_price",
    "valid_from",
    "valid_to",
    "is_current",
)


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    staging_rows = [
        {"product_id": name, **row}
        for name, (rows, _, _) in PRICE_CHANGE_CASES.items()
        for row in rows
    ]
    tables = Tables(tmp_path_factory.mktemp("cases"))
    tables.add("staging", *staging_rows, {"product_id": "new"}, {"product_id": None})
    tables.add("dim_product", *({"product_id": name} for name in PRICE_CHANGE_CASES))
    return tables.add("fact_sales", {"sale_id": 500}).path


def test_cumulative_drift_from_base_price_creates_new_version(spark, tables):
    prices = {1: 1.0, 2: 1.006, 3: 1.012}
    tables.add(
        "products", *({"price_date": day(n), "price_usd": p} for n, p in prices.items())
    )
    versions = backfill.scd2_backfill(spark, tables.path)
    assert values(versions, "valid_from", "valid_to") == [
        (day(1), day(2)),
        (day(3), None),
    ]


def test_multi_year_backfill_creates_all_versions(spark, tables):
    drifting_quotes = (
        {"price_date": day(n), "price_usd": 1 + n * 0.004} for n in range(1500)
    )
    versions = backfill.scd2_backfill(
        spark, tables.add("products", *drifting_quotes).path
    )
    assert values(versions, "valid_from") == [day(n) for n in range(0, 1500, 3)]


def test_backfill_is_atomic_and_idempotent_and_quarantines_invalid_rows(
    spark, tables, target
):
    quotes = [{"price_date": d, "price_usd": 9} for d in (day(1), day(5), day(9), None)]
    tables.add("products", *quotes, {"name": "x" * 201}).add("fx_rates", {})
    tables.add("dim_product", {"valid_from": day(5)}).add("fact_sales", {})
    with pytest.raises(EmptyInputError):
        backfill.backfill_warehouse(
            spark, tables.path, run_date=day(121), target=target
        )
    tables.add("extras", {})
    with mock.patch.object(star, "append_facts", side_effect=OSError), pytest.raises(
        OSError
    ):
        backfill.backfill_warehouse(
            spark, tables.path, run_date=day(121), target=target
        )
    assert read_table(spark, target, "dim_product").count() == 1

    facts = backfill.backfill_warehouse(
        spark, tables.path, run_date=day(121), target=target
    )
    assert values(facts, "date_key", "base_price") == [(20240105, 1), (20240109, 9)]
    commit = Warehouse(spark, target).snapshot().commit
    rerun_facts = backfill.backfill_warehouse(
        spark, tables.path, run_date=day(121), target=target
    )
    assert values(rerun_facts) == values(facts)
    assert Warehouse(spark, target).snapshot().commit == commit
    assert read_quarantine_reasons(spark, target) == [
        "name_too_long",
        "no_price_date",
        "no_valid_version",
    ]


def test_rebuild_remaps_fact_keys_and_quarantines_unmatched_facts(
    spark, tables, target
):
    late_fact = {"date_key": 20240103, "price_usd": 5}
    null_price_fact = {"price_usd": None}
    tables.add(
        "fact_sales",
        {"date_key": 20240105},
        late_fact,
        null_price_fact,
        {"product_key": 77},
    )
    tables.add("dim_product", {"valid_from": day(5)})
    tables.add("products", {"price_date": day(4), "price_usd": 7}, {"price_usd": None})
    tables.add(
        "dim_product", *({"product_key": key, "is_current": 0} for key in (2, 3))
    )
    rebuilt_versions = backfill.rebuild_product_history(
        spark, tables.path, target=target
    )
    assert values(rebuilt_versions, "valid_from", "base_price") == [
        (day(3), 5),
        (day(4), 7),
        (day(5), 1),
    ]
    facts = read_table(spark, target, "fact_sales").join(
        rebuilt_versions, "product_key"
    )
    assert values(facts, "sale_id", "valid_from") == [(1, day(5)), (2, day(3))]
    assert check_orphan_facts(spark, target).isEmpty()
    assert read_quarantine_reasons(spark, target) == [
        "no_price",
        "no_valid_version",
        "no_valid_version",
    ]
