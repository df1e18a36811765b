"""Tests for source mixing and the running totals it depends on."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from pricehouse.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    schedule_mix,
)
from pricehouse.llm.queries import source_mix
from pricehouse.llm.running_totals import with_running_total
from pricehouse.session import session_settings
from pricehouse.sources.tables import create_literal_df
from tests.llm.prose import split_words

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_weights_df(spark, **weights):
    return create_literal_df(
        spark, list(weights.items()), "source string, weight double"
    )


def test_sample_mix_approximates_source_targets(spark, sample_dir, sample_texts):
    rows = source_mix(spark, sample_dir).collect()
    sizes = {doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()}
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(rows_by_source))}
    for source, source_rows in rows_by_source.items():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        share = weights[source] / sum(weights.values())
        assert source_rows[0].target == pytest.approx(share * sum(sizes.values()))
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)
    assert all(row.taken <= 3 * row.size for row in rows)


def test_schedule_matches_in_memory_reference(spark, corpus):
    docs = corpus(
        [(i, "w " * (1 + i % 7), "en", "aaaabbc"[i % 11 % 7]) for i in range(300)]
    )
    weights = create_weights_df(spark, a=1, b=2, c=3)
    with session_settings(spark, NO_COALESCE_SETTINGS):
        rows = schedule_mix(docs.repartition(5), weights, MixConfig(seed=7)).collect()
    sort_keys = dict(docs.select("doc_id", F.xxhash64(F.lit(7), "doc_id")).collect())
    source_totals, queue = Counter(), []
    for row in sorted(rows, key=lambda row: sort_keys[row.doc_id]) * 3:
        source_totals[row.source] += row.size
        queue.append(
            (source_totals[row.source] / row.target, sort_keys[row.doc_id], row)
        )
    offset, expected = 0, defaultdict(list)
    for *_, row in sorted(queue):
        if offset + row.size <= source_totals.total() / 3:
            expected[row.doc_id].append(offset)
        offset += row.size
    assert {row.doc_id: row.positions for row in rows if row.positions} == expected


def test_redistributes_shortfall_from_small_sources(spark, corpus):
    docs = corpus(
        [
            (i, "word", "en", source)
            for i, source in enumerate("a" * 2 + "b" * 13 + "c" * 85)
        ]
    )
    weights = create_weights_df(spark, a=1, b=1, c=1, absent=5)
    rows = schedule_mix(docs, weights).collect()
    assert {row.source: row.target for row in rows} == {"a": 6, "b": 39, "c": 55}
    source_counts = Counter(
        row.source for row in mix_documents(docs, weights).collect()
    )
    assert source_counts == {"a": 6, "b": 39, "c": 55}


def test_weights_cycle_by_code_point_with_null_last(corpus):
    docs = corpus(
        [(0, "", "en", source) for source in (None, "a", "😀", "Z", "\uffee", "", "a")]
    )
    expected = {"": 1, "Z": 2, "a": 3, "\uffee": 1, "😀": 2, None: 3}
    assert dict(assign_cyclic_weights(docs).collect()) == expected


def test_handles_edge_case_rows(spark, corpus):
    rows = [(None, "a b", None, None), (1, None, "en", None), (2, "", "en", "blank")]
    rows += [(3, "w " * 200_000, "en", None)] * 2 + [
        (4, "left out", "en", "unweighted")
    ]
    conflicting_columns = ("size", "turn", "weight", "lot", "epoch", "last_turn")
    docs = corpus(rows).withColumns(
        {name: F.lit("extra") for name in conflicting_columns}
    )
    weights = create_literal_df(
        spark, [(None, 1.0), ("blank", 1.0)], "source string, weight double"
    )
    config = MixConfig(budget=400_002)
    schedule = schedule_mix(docs, weights, config).collect()
    actual = {row.doc_id: (row.size, len(row.positions)) for row in schedule}
    assert actual == {None: (2, 1), 1: (0, 0), 2: (0, 0), 3: (400_000, 1), 4: (2, 0)}
    mixed_df = mix_documents(docs, weights, config)
    assert mixed_df.columns == docs.columns
    row_counts = Counter(mixed_df.select("doc_id", "turn").collect())
    assert row_counts == {(None, "extra"): 1, (3, "extra"): 2}
    assert schedule_mix(corpus([]), assign_cyclic_weights(corpus([]))).count() == 0


def test_running_totals_span_range_partitions(spark):
    df = spark.range(1000).withColumn("key", F.when(F.col("id") % 10 == 0, "rare"))
    with session_settings(spark, NO_COALESCE_SETTINGS):
        totals = with_running_total(
            df, "total", F.col("id"), ["id"], per=["key"]
        ).collect()
    for key in ("rare", None):
        key_totals = sorted((row.id, row.total) for row in totals if row.key == key)
        assert [total for _, total in key_totals] == list(
            accumulate(value for value, _ in key_totals)
        )
