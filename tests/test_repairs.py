"""Test the output and idempotency of the repair jobs."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from pricehouse.errors import EmptyInputError
from pricehouse.operators.validity import build_validity_spans
from pricehouse.plans import repairs
from pricehouse.plans.audits import check_orphan_facts, check_version_intervals
from pricehouse.session import session_settings
from pricehouse.sources.tables import read_table
from pricehouse.sources.warehouse import Warehouse
from tests.support import timestamp_at, day, values


def read_rows_by_key(spark, data_dir, table):
    return {
        row[0]: row.asDict() for row in read_table(spark, data_dir, table).collect()
    }


def test_removes_and_counts_reruns_but_keeps_same_load_duplicates(
    spark, tables, target
):
    original = {"product_key": 1}
    rerun = {"product_key": 1, "loaded_at": timestamp_at(2)}
    tables.add(
        "fact_sales", original, original, rerun, rerun, {**rerun, "volume": None}
    )
    for removed_count in (2, 0):
        deduplicated_df = repairs.remove_rerun_facts(spark, tables.path, target=target)
        assert values(deduplicated_df, "sale_id") == [1, 2, 5]
        assert (
            Warehouse(spark, target).snapshot().commit.report["removed_facts"]
            == removed_count
        )


def test_removing_reruns_logs_them_and_rewrites_only_affected_partitions(
    spark, tables, target
):
    february = {"product_key": 1, "date_key": 20240201}
    tables.add(
        "fact_sales",
        {"date_key": 20240101},
        february,
        {**february, "loaded_at": timestamp_at(2)},
    )
    repairs.cluster_facts(spark, tables.path, target=target)
    original_files = set(read_table(spark, target, "fact_sales").inputFiles())

    deduplicated_df = repairs.remove_rerun_facts(spark, target, target=target)
    assert values(deduplicated_df, "sale_id") == [1, 2]
    assert values(
        Warehouse(spark, target).table(repairs.REMOVED_RERUNS_TABLE), "sale_id"
    ) == [3]
    (reused_file,) = original_files.intersection(deduplicated_df.inputFiles())
    assert values(spark.read.parquet(reused_file), "date_key") == [20240101]
    second_run_df = repairs.remove_rerun_facts(spark, target, target=target)
    assert set(second_run_df.inputFiles()) == set(deduplicated_df.inputFiles())


def test_clustering_preserves_facts_and_writes_disjoint_date_ranges(
    spark, awkward_dir, target
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repairs.cluster_facts(spark, awkward_dir, target=target)
    assert read_rows_by_key(spark, target, "fact_sales") == read_rows_by_key(
        spark, awkward_dir, "fact_sales"
    )
    by_file = read_table(spark, target, "fact_sales").groupBy(F.input_file_name())
    ranges = values(
        by_file.agg(F.min("date_key").alias("a"), F.max("date_key").alias("b")),
        "a",
        "b",
    )
    assert len(ranges) > 1 and all(
        left[1] <= right[0] for left, right in pairwise(ranges)
    )


def test_rekeying_changes_only_the_reported_keys(spark, awkward_dir, target):
    expected = read_rows_by_key(spark, awkward_dir, "fact_sales")
    changes = repairs.rekey_late_facts(spark, awkward_dir, target=target).collect()
    assert {change.action for change in changes} == {"rekeyed", "uncovered"}
    for change in changes:
        expected[change.sale_id]["product_key"] = (
            change.new_product_key or change.old_product_key
        )
    assert read_rows_by_key(spark, target, "fact_sales") == expected
    second_run_df = repairs.rekey_late_facts(spark, awkward_dir, target=target)
    assert set(values(second_run_df, "action")) == {"uncovered"}


def test_restating_changes_only_the_reported_amounts(spark, awkward_dir, target):
    expected = read_rows_by_key(spark, awkward_dir, "fact_sales")
    changes = repairs.restate_local_prices(spark, awkward_dir, target=target).collect()
    assert changes
    for change in changes:
        expected[change.sale_id]["fx_rate"] = change.new_fx_rate
        expected[change.sale_id]["price_local"] = change.new_price_local
    assert read_rows_by_key(spark, target, "fact_sales") == expected
    assert repairs.restate_local_prices(spark, awkward_dir, target=target).isEmpty()


@pytest.mark.parametrize("rate, price", [(1e12, 1), (1e11, 100_000)])
def test_restating_skips_facts_on_decimal_overflow(spark, tables, rate, price):
    tables.add("fx_rates", {"fx_rate": rate}).add("fact_sales", {"price_usd": price})
    assert repairs.restate_local_prices(spark, tables.path).isEmpty()


def test_expires_only_products_absent_for_over_thirty_days(spark, tables, target):
    starts = {"has a fact": 0, "gone": 0, "on the limit": 1, "staged": 0}
    tables.add(
        "dim_product",
        *({"product_id": p, "valid_from": day(n)} for p, n in starts.items()),
    )
    tables.add("fact_sales", {}, {"date_key": 20241399}).add(
        "staging", {"product_id": "staged"}
    )
    expired_df = repairs.expire_absent_products(
        spark, tables.path, run_date=day(31), target=target
    )
    assert values(expired_df) == [(2, "gone", day(0), day(30), day(0), 31)]
    dim_df = read_table(spark, target, "dim_product")
    assert values(dim_df, "product_key", "is_current") == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 1),
    ]
    assert repairs.expire_absent_products(
        spark, tables.path, run_date=day(31), target=target
    ).isEmpty()


@pytest.mark.parametrize("tables_dir", ["awkward_dir", "sample_dir"])
def test_interval_repair_adds_no_violations_and_preserves_lookups(
    request, spark, tables_dir, target
):
    paths = request.getfixturevalue(tables_dir), target
    fixes_df = repairs.repair_version_intervals(spark, paths[0], target=target)
    before, after = (read_rows_by_key(spark, path, "dim_product") for path in paths)
    assert before.keys() == after.keys()
    changed_keys = sorted(key for key in before if before[key] != after[key])
    assert changed_keys == values(fixes_df, "product_key")
    audit_dfs = (check_version_intervals(spark, path) for path in paths)
    issues_before, issues_after = (
        set(values(df, "product_key", "problem")) for df in audit_dfs
    )
    assert issues_after < issues_before
    span_dfs = (
        build_validity_spans(read_table(spark, path, "dim_product")) for path in paths
    )
    old_spans, new_spans = (
        values(df, "product_key", "span_first", "span_last") for df in span_dfs
    )
    assert old_spans == new_spans
    assert repairs.repair_version_intervals(spark, paths[0], target=target).isEmpty()


def test_inverted_successors_and_nested_versions_do_not_truncate_intervals(
    spark, tables
):
    def make_version(product_id, start_day, end_day, is_current=0):
        dates = {"valid_from": day(start_day), "valid_to": end_day and day(end_day)}
        return {"product_id": product_id, "is_current": is_current, **dates}

    tables.add(
        "dim_product",
        *(
            make_version("inverted successor", 1, None, 1),
            make_version("inverted successor", 9, 8),
        ),
        *(
            make_version("nested", 1, 30),
            make_version("nested", 5, 8),
            make_version("nested", 20, None, 1),
        ),
        *(make_version("left open", 1, None, 1), make_version("left open", 5, None)),
        make_version("only flag", 1, 5, 1),
    )
    fixes_df = repairs.repair_version_intervals(spark, tables.path)
    expected = [(3, day(19), 0), (6, day(4), 0), (7, None, 1)]
    assert values(fixes_df, "product_key", "new_valid_to", "new_is_current") == expected


def test_repair_fails_if_table_is_missing(spark, tables):
    with pytest.raises(EmptyInputError, match="fact_sales is missing"):
        repairs.remove_rerun_facts(spark, tables.add("dim_product", {}).path)


def get_reused_month_partitions(spark, source, target):
    source_files, target_files = (
        set(read_table(spark, path, "fact_sales").inputFiles())
        for path in (source, target)
    )
    return {re.search(r"part=(\d+)", file)[1] for file in source_files & target_files}
