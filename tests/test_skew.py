"""Test that skew handling distributes hot keys across tasks without changing results."""

import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricehouse.operators.joins import lookup_join
from pricehouse.operators.ranking import with_global_row_number
from pricehouse.operators.skew import BLOCK_COLUMN, find_hot_keys, with_preceding_max
from pricehouse.operators.validity import (
    contending_versions,
    lookup_as_of,
    build_validity_spans,
)
from pricehouse.session import session_settings
from tests.support import day, create_df, values

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """A DataFrame in which half of the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 != 0 THEN id END AS key"
    return spark.range(ROW_COUNT, numPartitions=24).selectExpr("id", key_expr)


def get_max_partition_size(spark, df):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(count["counts"].as_py() for count in partition_ids.value_counts())


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert len(find_hot_keys(skewed, ["key"])) == 1
    assert (
        find_hot_keys(skewed, ["id"])
        == find_hot_keys(skewed.filter("id < 0"), ["key"])
        == {}
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(900).selectExpr("nullif(id div 2, 7) AS key", "id AS found")
    expected_df = skewed.join(lookup_df, "key", how)
    assert values(
        lookup_join(skewed, lookup_df, ["key"], how), *expected_df.columns
    ) == values(expected_df)


def test_preceding_max_matches_window_function_and_reduces_skew(spark, skewed):
    df = skewed.dropna().withColumn(
        "value", F.expr("if(id % 7 = 0, id + hash(id) % 900, NULL)")
    )
    block = F.expr("id div 50")
    hot_keys = find_hot_keys(df, ["key"])
    result_df = with_preceding_max(
        df, "key", ["id"], block, {"top": F.col("value")}, hot_keys
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert values(result_df.drop(BLOCK_COLUMN)) == values(
        df.select("*", F.max("value").over(window))
    )
    assert get_max_partition_size(spark, result_df) < ROW_COUNT / 3


def test_global_row_numbers_are_consecutive_across_partitions(spark, skewed):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_global_row_number(skewed, [F.desc("id")], "position")
    assert values(numbered_df, "id", "position") == [
        (n, ROW_COUNT - n) for n in range(ROW_COUNT)
    ]


def test_as_of_lookup_matches_linear_search_on_overlapping_versions(spark):
    rng = random.Random(8)
    versions = []
    for key in range(1, 300):
        start = rng.randrange(0, 400, 10)
        length = rng.choice([-1, 0, 5, 9, 10, 35, 120, None])
        versions.append(
            {
                "product_key": key,
                "product_id": str(min(rng.randrange(30), 20)),
                "valid_from": day(start),
                "valid_to": None if length is None else day(start + length),
            }
        )
    probes = [
        (str(product), day(n)) for product in range(22) for n in range(-3, 560, 3)
    ]

    def find_expected_key(product_id, date):
        matches = [
            (version["valid_from"], version["product_key"])
            for version in versions
            if version["product_id"] == product_id
            and version["valid_from"] <= date <= (version["valid_to"] or date)
        ]
        return max(matches)[1] if matches else None

    quotes_df = create_df(
        spark, "products", *({"product_id": p, "price_date": d} for p, d in probes)
    )
    result_df = lookup_as_of(quotes_df, create_df(spark, "dim_product", *versions))
    expected = [(*probe, find_expected_key(*probe)) for probe in sorted(probes)]
    assert values(result_df, "product_id", "price_date", "product_key") == expected


@pytest.mark.parametrize("key", ["id", "-id", "xxhash64(id)"])
def test_heavily_overlapping_versions_are_pruned_and_resolved_exactly(spark, key):
    days = 256
    dim_df = spark.range(days * days).selectExpr(
        "'hot' AS product_id",
        f"{key} AS product_key",
        f"date_from_unix_date(int(id div {days})) AS valid_from",
        f"date_from_unix_date(int(id % {days})) AS valid_to",
    )
    dim_df = dim_df.filter("unix_date(valid_from) % 7 < 4")
    assert contending_versions(dim_df).count() <= days * 8

    expected_key_by_day = {}
    intervals_df = dim_df.select(
        F.unix_date("valid_from"), "product_key", F.unix_date("valid_to")
    )
    for start, product_key, end in sorted(intervals_df.collect()):
        expected_key_by_day.update(dict.fromkeys(range(start, end + 1), product_key))
    spans = (
        build_validity_spans(dim_df)
        .select("span_first", "span_last", "product_key")
        .collect()
    )
    actual = [
        (n, span_key) for start, end, span_key in spans for n in range(start, end + 1)
    ]
    assert sorted(actual) == sorted(expected_key_by_day.items())
