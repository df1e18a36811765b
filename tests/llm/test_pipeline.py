"""Tests for each corpus pipeline stage. Symbol-heavy texts are intentionally low quality."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricehouse.llm import queries
from tests.llm.prose import generate_text


def test_each_stage_produces_expected_output(spark, corpus, tmp_path):
    clean_rows = [
        (i, generate_text(100, i), "en", "a" if i < 24 else None) for i in range(30)
    ]
    passage = generate_text(60, "passage")
    long_text = generate_text(30_000, "long")
    edge_case_rows = [
        (100, None, None, None),
        (101, ""),
        (102, generate_text(100, "junk").replace(" ", "### "), "en", "a"),
        (103, clean_rows[0][1], "en", "a"),
        (104, clean_rows[1][1] + " more", "en", "a"),
        (105, f"{generate_text(60, 105)}\n{passage}", "en", "a"),
        (106, f"{passage}\n{generate_text(60, 106)}", "en", "a"),
        (None, long_text, None, "long"),
        clean_rows[2],
    ]
    colliding_columns = {
        name: F.lit("extra")
        for name in ("content", "turn", "size", "ids", "removed_lines")
    }
    docs = corpus(clean_rows + edge_case_rows).withColumns(
        {"n_chars": F.length("text").cast("long"), **colliding_columns}
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())

    filtered, passage_deduped, doc_deduped, mixed, packed = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )
    assert filtered == Counter([*range(30), 2, 103, 104, 105, 106, None])
    assert filtered - passage_deduped == Counter([103])
    assert {row.doc_id for row in stage_outputs[1] if passage in row.text} == {105}
    assert all(row.n_chars == len(row.text) for row in stage_outputs[1])
    assert passage_deduped - doc_deduped == Counter([2, 104])
    assert set(mixed) <= set(doc_deduped) and {mixed[i] for i in range(24, 30)} == {3}
    assert set(packed) == set(mixed)
    for doc_id, num_copies in mixed.items():
        chunks = [row for row in stage_outputs[4] if row.doc_id == doc_id]
        assert (
            sum(chunk.length for chunk in chunks) == num_copies * chunks[0].doc_tokens
        )


def test_empty_corpus_produces_empty_output(spark, corpus, tmp_path):
    corpus([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("name", ["quality_rules", "source_mixing"])
def test_per_source_stages_broadcast_instead_of_shuffling_text(
    spark, sample_dir, name, capsys
):
    stage = dict(corpus_pipeline.STAGES)[name]
    stage(spark, queries.read_documents(spark, sample_dir), sample_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


@pytest.mark.parametrize(
    "query", [queries.personal_data_report, queries.secrets_report]
)
def test_scans_avoid_shuffles_and_prune_columns(spark, sample_dir, query, capsys):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan
    assert plan.count("EvalPython") == (query is queries.secrets_report)
